"""Message topics: a Kafka topic, or Parquet files of the same shape.

A topic row is ``key binary, value binary, topic string, partition int,
offset bigint, timestamp``.  Production reads Kafka from the earliest offset;
tests and single-machine runs read Parquet files holding the same columns
(a dump of the topic), either as a batch or as a file stream that picks up
new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp_ntz")
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def stream_path(path: str) -> str:
    """A glob naming ``path`` itself, so a file stream accepts a single file or a folder."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def read_topic(spark: SparkSession, location: str, topic: str) -> DataFrame:
    """Batch read of one topic from Parquet topic files."""
    return spark.read.parquet(location).where(F.col("topic") == topic).select(*TOPIC_COLUMNS)


def stream_topic(spark: SparkSession, location: str, topic: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset.

    ``fmt='kafka'`` reads a broker (``location`` is the bootstrap servers);
    ``fmt='parquet'`` streams topic files under ``location``.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load().withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
        return df.select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(stream_path(location)).where(F.col("topic") == topic).select(*TOPIC_COLUMNS)


def write_topic(messages: DataFrame, location: str, topic: str, fmt: str = "parquet") -> None:
    """Publish ``key``/``value`` rows to ``topic``.

    ``fmt='kafka'`` sends them to a broker (``location`` is the bootstrap
    servers), which assigns partitions and offsets.  ``fmt='parquet'``
    appends them to topic files under ``location``; the rows must then carry
    ``partition``, ``offset`` and ``timestamp`` themselves.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", location).option("topic", topic).save())
        return
    messages.withColumn("topic", F.lit(topic)).select(*TOPIC_COLUMNS).write.mode("append").parquet(location)
