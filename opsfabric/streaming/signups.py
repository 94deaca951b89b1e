"""New users per day and country, kept up to date by a stream.

Distinct counts can't be added up over micro-batches.  Each batch therefore
stores who was seen on which day and where, once, and counts the days that it
touched anew from all that is stored.  Late, re-sent and replayed messages so
end in the same table as a single run over everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from opsfabric.functions import users as u
from opsfabric.sinks.files import batch_folder, stream_id, write_batch_once
from opsfabric.sinks.keyed import KeyedTable
from opsfabric.streaming.user_stream import AVAILABLE_NOW, start

SEEN = "day date, country string, id string, messages bigint"
TOTALS = "place struct<day:date,country:string>, day date, country string, messages bigint, users bigint"


def signup_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of totals.  Messages are only ever added, so the row with the most of them is the newest."""
    return KeyedTable(spark, path, "place", ["place", "day", "country", "messages", "users"], ["messages"], TOTALS).create_if_absent()


def signup_rows(messages: DataFrame) -> DataFrame:
    """Day, country and user id of the flat user messages that name a user."""
    text = u.message_text("value")
    user = F.when(F.coalesce(u.is_json_object(text), F.lit(False)), F.from_json(text, u.FLAT_MESSAGE_SCHEMA))
    # Out of a generator, so that the filter doesn't repeat the parse.
    parsed = messages.select("timestamp", F.explode(F.array(user)).alias("user"))
    return parsed.select(F.to_date("timestamp").alias("day"), F.col("user.country").alias("country"),
                         u.user_id(F.col("user.username"), F.col("user.email")).alias("id")).where("id IS NOT NULL")


def count_signups(spark: SparkSession, messages: DataFrame, seen: str, checkpoint: str,
                  upsert: Callable[[DataFrame, int, str], None], trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream user messages into totals per day and country.

    ``upsert`` gets the rows to insert or replace, with the number of the
    batch and the id of the stream; any keyed store's writer will do.  They
    are keyed by ``place``, which is the day and the country together.  The
    ``seen`` folder keeps one row for each user, day and country of a batch.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        fresh = batch_folder(seen, batch_id, stream)
        write_batch_once(signup_rows(batch).groupBy("day", "country", "id").agg(F.count(F.lit(1)).alias("messages"))
                         .sortWithinPartitions("day"), fresh)
        days = spark.read.schema(SEEN).parquet(fresh).select("day").distinct()
        first, last = days.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        # The range lets the scan skip files and row groups of other days.
        stored = (spark.read.schema(SEEN).option("recursiveFileLookup", "true").parquet(seen)
                  .where(F.col("day").between(first, last)).join(days, "day", "left_semi"))
        totals = stored.groupBy("day", "country").agg(F.sum("messages").alias("messages"), F.count_distinct("id").alias("users"))
        upsert(totals.select(F.struct("day", "country").alias("place"), "*"), batch_id, stream)

    return start(messages.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), trigger)
