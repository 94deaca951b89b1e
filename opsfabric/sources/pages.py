"""Landed pages of paged (OData-style) exports, read as records.

Each landed fetch is a row: ``run_id`` (one export run, a chain of pages),
``page_url``, ``fetched_at``, HTTP ``status`` and the JSON ``body``.  A good
body has a ``value`` array of records and, except on the run's last page,
an ``@odata.nextLink`` naming the next page's URL.  Records are ragged: keys
differ between records and pages, nulls may be omitted or explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from opsfabric.operators.joins import bounded_broadcast
from opsfabric.session import checkpoint_root

NEXT_LINK = "@odata.nextLink"

# Records as maps of key -> value: once as variants (the value's JSON kind)
# and once as text (the value exactly as written).
_BODY_VARIANTS = f"struct<value: array<map<string, variant>>, `{NEXT_LINK}`: string>"
_BODY_TEXT = "struct<value: array<map<string, string>>>"


def landed_once(fetches: DataFrame) -> DataFrame:
    """One row per (run_id, page_url): the only fetch, or the smallest body of several."""
    keys = ["run_id", "page_url"]
    fetches = fetches.select(*keys, "body")
    several = bounded_broadcast(fetches.groupBy(*keys).agg(F.count(F.lit(1)).alias("_fetches")).where("_fetches > 1")
                                .select(F.col("run_id").alias("_run"), F.col("page_url").alias("_url")))
    same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("page_url").eqNullSafe(F.col("_url"))
    smallest = fetches.join(several, same, "left_semi").groupBy(*keys).agg(F.min("body").alias("body"))
    every = fetches.join(several, same, "left_anti").unionByName(smallest)
    # The generator keeps Spark from copying the parse that follows into both parts of the union.
    return every.select(*keys, F.explode(F.array("body")).alias("body"))


def page_links(pages: DataFrame) -> DataFrame:
    """Each effective page's next link and number of records, stored once for jobs that read them often."""
    checkpoint_root(pages.sparkSession)
    return effective_pages(pages).select("run_id", "page_url", "next_link", "records").checkpoint()


def effective_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_url) with a successful fetch, its body taken once.

    Failed fetches (any status but 200) contribute nothing; a page landed
    twice counts once.  Bodies are large and few pages land twice, so only
    the bodies of those are shuffled.
    """
    parsed = landed_once(pages.where(F.col("status") == 200)).withColumn("_p", F.from_json("body", _BODY_VARIANTS))
    records = F.col("_p.value")
    return parsed.select(
        "run_id", "page_url", "body",
        F.col(f"_p.`{NEXT_LINK}`").alias("next_link"),
        F.when(records.isNull(), F.lit(0)).otherwise(F.size(records)).alias("records"),
        records.alias("value"))


def page_records(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per record of every effective page: run_id, page_url, position, record.

    ``record`` maps each key to its value as a variant; with ``with_text``
    a second map, ``record_text``, gives each value exactly as written.
    The outer generator plus a filter above it keeps Spark from inferring a
    non-empty-array filter below it, which would parse each body again.
    """
    eff = effective_pages(pages)
    if with_text:
        text = F.from_json("body", _BODY_TEXT)["value"]
        eff = eff.withColumn("_pairs", F.arrays_zip(F.col("value").alias("record"),
                                                    text.alias("record_text")))
        exploded = (eff.select("run_id", "page_url", F.posexplode_outer("_pairs").alias("position", "_r"))
                    .where(F.col("position").isNotNull()))
        return exploded.select("run_id", "page_url", F.col("position").cast("int").alias("position"),
                               F.col("_r.record").alias("record"),
                               F.col("_r.record_text").alias("record_text"))
    exploded = (eff.select("run_id", "page_url", F.posexplode_outer("value").alias("position", "record"))
                .where(F.col("position").isNotNull()))
    return exploded.withColumn("position", F.col("position").cast("int"))


def field(record: Column | str, key: str, type_name: str) -> Column:
    """The record's value for ``key`` cast to ``type_name``; null if absent or not castable."""
    record = F.col(record) if isinstance(record, str) else record
    return F.try_variant_get(record[key], "$", type_name)
