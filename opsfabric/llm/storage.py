"""Intermediate tables of the corpus jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from opsfabric.session import checkpoint_root

# Folders that this process has made, by the id of the table that reads each.
_made: dict[int, str] = {}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and joins are planned from its real size.  The folder stays until
    it is discarded or the checkpoint folder is cleaned, because lazy results
    may still read it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[id(stored)] = path
    return stored


def store_dealt(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Like ``store``, but dealt into buckets by ``columns``: joins on them don't shuffle the table again."""
    spark, table = df.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    path, buckets = f"{checkpoint_root(spark)}/{table}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, *columns).write.format("parquet").bucketBy(buckets, *columns).option("path", path).saveAsTable(table)
    stored = spark.table(table)
    # The catalog tells the reader about the buckets; the files stay when it forgets them.
    spark.sql(f"DROP TABLE {table}")
    _made[id(stored)] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the folder of a stored table that nothing reads any more."""
    jvm, sc = stored.sparkSession.sparkContext._jvm, stored.sparkSession.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(_made.pop(id(stored)))
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    free_shuffles(stored)


def free_shuffles(df: DataFrame) -> None:
    """Have the shuffle files of finished steps deleted; large jobs would else fill the disks.

    Spark does so when the driver collects garbage.
    """
    df.sparkSession.sparkContext._jvm.System.gc()
