"""The current owner, team and status of every case, kept up to date by a stream of audits.

The newest value of a column is an aggregate over a case's audits, and Spark
keeps its state between batches.  Late audits, repeated ones and any split
into batches therefore give the same board.  The state has one row for each
case; for very many cases use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from opsfabric.functions.timestamps import iso_to_utc
from opsfabric.sinks.files import stream_id
from opsfabric.sinks.keyed import KeyedTable
from opsfabric.sinks.warehouse import JdbcWarehouse, ensure_keyed_table, merge_by_key
from opsfabric.sources.topic import stream_path
from opsfabric.streaming.user_stream import AVAILABLE_NOW, start

AUDITS = "audit_id bigint, _new_case_value bigint, createdon string, new_textsystemuser string, new_textteam string, new_casestatus string"
# Columns of the board whose newest non-null value counts, and where they come from.
LATEST = {"case_owner": "new_textsystemuser", "team": "new_textteam", "case_status": "new_casestatus"}
COLUMNS = ["case_id", "changed_at", *LATEST]
BOARD = "case_id bigint, changed_at timestamp_ntz, case_owner string, team string, case_status string, audits bigint"


def stream_audits(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """The audit files under ``path`` as a stream that picks up new files."""
    return spark.readStream.schema(AUDITS).options(**(options or {})).parquet(stream_path(path))


def board_rows(audits: DataFrame) -> DataFrame:
    """One row per case: time of its newest audit, and each column's newest non-null value.

    ``audits`` counts the rows behind a case.  It only ever grows, so it tells
    which of two rows of a case is the newer.  Audits without a case are left
    out; text that is no timestamp stops the job.
    """
    timed = audits.where("_new_case_value IS NOT NULL").select(
        F.col("_new_case_value").alias("case_id"), F.struct(iso_to_utc("createdon").alias("at"), "audit_id").alias("place"), *LATEST.values())
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(name) for name, c in LATEST.items()]
    return timed.groupBy("case_id").agg(F.max("place.at").alias("changed_at"), *newest, F.count(F.lit(1)).alias("audits"))


def board_table(spark: SparkSession, path: str) -> KeyedTable:
    """The board as a keyed table of files."""
    return KeyedTable(spark, path, "case_id", COLUMNS, ["audits"], BOARD).create_if_absent()


def sql_board(warehouse: JdbcWarehouse, table: str) -> Callable[[DataFrame, int, str], None]:
    """A writer of the board to the SQL table ``table``, which is created if absent."""
    layout = (table, "case_id", COLUMNS, {"audits": "BIGINT"}, "BIGINT", {"changed_at": "TIMESTAMP_NTZ"})
    ensure_keyed_table(warehouse, *layout)
    return lambda rows, batch_id, stream: merge_by_key(warehouse, rows, *layout)


def follow_cases(spark: SparkSession, audits: DataFrame, checkpoint: str, upsert: Callable[[DataFrame, int, str], None],
                 trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream audits into the board.

    ``upsert`` gets the rows to insert or replace by ``case_id``, the number
    of the batch and the id of the stream; any keyed store's writer will do.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, stream_id(spark, checkpoint))

    return start(board_rows(audits).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
