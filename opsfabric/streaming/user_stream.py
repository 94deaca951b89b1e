"""Structured Streaming jobs of the user pipeline.

    user service responses --(publish)--> users_created topic
    users_created topic --(parse)--> Parquet landing --(every 60 s)--> SQL table
    users_created topic --(adapt, upsert by id)--> keyed user table / SQL table

Every query has its own checkpoint folder, apart from any output folder, so
a stopped query resumes from its stored offsets.  Sinks are exactly-once:
the Parquet file sink commits files through its log; ``foreachBatch`` sinks
make each batch idempotent (keyed upserts by version, SQL appends through a
load log), because a batch may run again after a failure.

``trigger`` is either ``"available_now"`` (process what is there, then stop:
bounded runs, daily schedules) or a processing-time interval such as
``"60 seconds"`` (the query keeps running and is returned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsfabric.functions import users as u
from opsfabric.plans.users import adapt_frame, classify_frame, parse_messages_frame
from opsfabric.sinks.files import batch_folder, stream_id, write_batch_once
from opsfabric.sinks.keyed import KeyedTable, newest_per_key
from opsfabric.sinks.warehouse import JdbcWarehouse, append_once, ensure_keyed_table, merge_by_key
from opsfabric.sources.topic import stream_topic

AVAILABLE_NOW = "available_now"
LANDED_COLUMNS = u.USER_TABLE_COLUMNS
VERSION = ["_v_ts", "_v_topic", "_v_partition", "_v_offset"]
VERSION_SQL_TYPES = {"_v_ts": "BIGINT", "_v_topic": "VARCHAR(255)", "_v_partition": "INT",
                     "_v_offset": "BIGINT"}
KEYED_SCHEMA = (u.USER_TABLE_DDL + ", _v_ts bigint, _v_topic string, _v_partition int, _v_offset bigint")


def start(writer: DataStreamWriter, trigger: str) -> StreamingQuery:
    """Start a query; an ``available_now`` run is awaited and its failure raised."""
    if trigger == AVAILABLE_NOW:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.trigger(processingTime=trigger).start()


def with_version(df: DataFrame, topic: F.Column | None = None) -> DataFrame:
    """Version of a message: (timestamp in microseconds, topic, partition, offset)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return df.select(
        "*",
        F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp")).alias("_v_ts"),
        (topic if topic is not None else F.col("topic")).alias("_v_topic"),
        F.col("partition").alias("_v_partition"), F.col("offset").alias("_v_offset"))


# --------------------------------------------------------------------------
# Topic -> Parquet landing -> SQL table
# --------------------------------------------------------------------------

def copy_topic(spark: SparkSession, topic_location: str, topic: str, output: str, checkpoint: str,
               trigger: str = AVAILABLE_NOW, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> StreamingQuery:
    """Subscribe to ``topic`` from its earliest offset and keep every message as it is.

    ``options`` go to the topic's reader, such as a broker's login or
    ``maxOffsetsPerTrigger``.
    """
    stream = stream_topic(spark, topic_location, topic, fmt, options)
    return start(stream.writeStream.format("parquet").option("path", output)
                 .option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def land_user_messages(spark: SparkSession, topic_location: str, landing: str, checkpoint: str,
                       trigger: str = AVAILABLE_NOW, fmt: str = "parquet",
                       topic: str = "users_created", options: dict[str, str] | None = None) -> StreamingQuery:
    """Parse flat user messages and append them to a Parquet landing folder.

    Null and malformed messages land as all-null rows, re-sent messages land
    again: the landing keeps one row per message.  The file sink's log makes
    each message land exactly once across stops and restarts.  ``options`` go
    to the topic's reader.
    """
    if checkpoint.rstrip("/").startswith(landing.rstrip("/") + "/"):
        raise ValueError("the checkpoint must not live inside the landing folder")
    parsed = parse_messages_frame(stream_topic(spark, topic_location, topic, fmt, options)).select(*LANDED_COLUMNS)
    return start(parsed.writeStream.format("parquet").option("path", landing)
                 .option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed rows; the file sink's log decides which files are committed data."""
    return spark.read.schema(u.USER_TABLE_DDL).parquet(landing)


def load_landed_files(spark: SparkSession, landing: str, checkpoint: str, warehouse: JdbcWarehouse,
                      table: str = "users_landed", trigger: str = "60 seconds") -> StreamingQuery:
    """Append rows of newly landed files to a SQL table, every ``trigger`` interval.

    The file source remembers which files it has read; the load log in the
    database makes a replayed batch add nothing.  Load errors stop the query.
    """
    landed = spark.readStream.schema(u.USER_TABLE_DDL).parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        append_once(warehouse, batch, table, batch_id, stream=stream_id(spark, checkpoint))

    return start(landed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------
# Topic -> keyed user table
# --------------------------------------------------------------------------

def keyed_user_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "id", LANDED_COLUMNS, VERSION, KEYED_SCHEMA).create_if_absent()


def adapted_with_version(df: DataFrame, topic: F.Column | None = None) -> DataFrame:
    """User-table rows of flat messages with their version; null ids dropped."""
    rows = adapt_frame(with_version(df, topic), keep=VERSION)
    return rows.where(F.col("id").isNotNull())


def upsert_users(spark: SparkSession, stream: DataFrame, table: KeyedTable, checkpoint: str,
                 trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream user-table rows into the keyed table, newest version per id winning.

    Several streams, each with its own checkpoint, may fill one table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, stream_id(spark, checkpoint))

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def merge_users_jdbc(spark: SparkSession, stream: DataFrame, warehouse: JdbcWarehouse, table: str,
                     checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream user-table rows into a SQL table with primary key id."""
    ensure_keyed_table(warehouse, table, "id", LANDED_COLUMNS, VERSION_SQL_TYPES)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = newest_per_key(batch, "id", LANDED_COLUMNS, VERSION)
        merge_by_key(warehouse, newest, table, "id", LANDED_COLUMNS, VERSION_SQL_TYPES)

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------
# Responses -> users_created (the producer)
# --------------------------------------------------------------------------

PUBLISHED_SCHEMA = ("source_partition int, source_offset bigint, topic string, key binary, "
                    "value binary, timestamp timestamp_ntz")
PUBLISHED_FIELDS = [f for f in u.FLAT_FIELDS if f != "password"]


def publish_responses(spark: SparkSession, topic_location: str, published: str, rejected: str,
                      checkpoint: str, trigger: str = AVAILABLE_NOW, fmt: str = "parquet",
                      sink_servers: str | None = None, options: dict[str, str] | None = None,
                      sink_options: dict[str, str] | None = None, log: str | None = None) -> StreamingQuery:
    """Flatten good responses and publish them, without password, as keyless JSON messages.

    Rejected responses go to ``rejected`` with their reason.  With
    ``sink_servers`` the messages go to a Kafka broker (at-least-once);
    otherwise to Parquet topic files under ``published`` (exactly-once).
    Run daily with ``available_now``: each run handles only responses not
    yet published and does not replay missed days one by one.  ``options`` go
    to the topic's reader, ``sink_options`` to the broker's writer.  A ``log``
    folder gets the number of responses of each day and outcome.
    """
    classified = classify_frame(stream_topic(spark, topic_location, "user_responses", fmt, options))
    message = u.encode_json(PUBLISHED_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch, stream = batch.persist(), stream_id(spark, checkpoint)
        try:
            good = batch.where(F.col("status") == "ok").select(
                F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                F.lit("users_created").alias("topic"), F.lit(None).cast("binary").alias("key"),
                message.alias("value"), "timestamp")
            bad = batch.where(F.col("status") != "ok").select("partition", "offset", "reason")
            if sink_servers:
                (good.select("key", "value").write.format("kafka").options(**(sink_options or {}))
                 .option("kafka.bootstrap.servers", sink_servers).option("topic", "users_created").save())
            else:
                write_batch_once(good, batch_folder(published, batch_id, stream))
            write_batch_once(bad, batch_folder(rejected, batch_id, stream))
            if log:
                counted = batch.groupBy(F.to_date("timestamp").alias("day"), "reason").agg(F.count(F.lit(1)).alias("responses"))
                write_batch_once(counted, batch_folder(log, batch_id, stream))
        finally:
            batch.unpersist()

    return start(classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                 trigger)


def read_published(spark: SparkSession, published: str) -> DataFrame:
    return (spark.read.schema(f"{PUBLISHED_SCHEMA}, batch string").option("basePath", published)
            .parquet(f"{published}/batch=*").drop("batch"))


REJECT_REASONS = ("null_message", "malformed", "no_result", "missing_field")


def read_intake_log(spark: SparkSession, log: str) -> DataFrame:
    """One row a day: how many responses came in, were published, and were rejected for each reason."""
    counted = spark.read.schema("day date, reason string, responses bigint").option("recursiveFileLookup", "true").parquet(log)

    def number(which: F.Column, name: str) -> F.Column:
        return F.sum(F.when(which, F.col("responses")).otherwise(0)).alias(name)

    return counted.groupBy("day").agg(
        F.sum("responses").alias("responses"), number(F.col("reason").isNull(), "published"),
        *[number(F.col("reason") == reason, reason) for reason in REJECT_REASONS])


def published_as_topic(spark: SparkSession, published: str) -> DataFrame:
    """A stream of published messages in topic shape, versioned by their source response."""
    stream = (spark.readStream.schema(f"{PUBLISHED_SCHEMA}, batch string")
              .option("basePath", published).parquet(f"{published}/batch=*"))
    return stream.select(F.col("key"), F.col("value"), F.lit("user_responses").alias("topic"),
                         F.col("source_partition").alias("partition"),
                         F.col("source_offset").alias("offset"), "timestamp")

