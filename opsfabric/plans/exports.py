"""Jobs over landed export pages (table ``audit_pages``): records, schema, chain audits.

The export API is paged: each page carries records and a link to the next
page.  Pages are landed as fetched, failures and retries included; these
jobs turn them into record tables and check that every run's chain of pages
is whole before its records replace anything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.functions.timestamps import iso_to_utc
from opsfabric.operators.chains import order_chains
from opsfabric.sinks.warehouse import CatalogWarehouse
from opsfabric.sources.pages import field, page_links, page_records
from opsfabric.sources.tables import read_table


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_pages", ["run_id", "page_url", "status", "body"])


_EFFECTIVE_SQL = """
eff AS (SELECT run_id, page_url, min(body) AS body FROM audit_pages WHERE status = 200
        GROUP BY run_id, page_url),
arr AS (SELECT run_id, page_url, CAST(json_extract(body, '$.value') AS JSON[]) AS recs,
               json_extract_string(body, '$."@odata.nextLink"') AS next_link FROM eff),
rec AS (SELECT run_id, page_url, CAST(i AS INTEGER) AS position, recs[i + 1] AS r
        FROM arr, LATERAL (SELECT * FROM range(0, coalesce(len(arr.recs), 0))) t(i))"""


def odata_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each successfully fetched page, with its position."""
    recs = page_records(pages(spark, folder))
    return recs.select("run_id", "page_url", "position",
                       field("record", "new_caseauditid", "bigint").alias("new_caseauditid"))


ODATA_PAGE_INGEST_SQL = f"""
WITH {_EFFECTIVE_SQL}
SELECT run_id, page_url, position, TRY_CAST(json_extract_string(r, '$.new_caseauditid') AS BIGINT)
       AS new_caseauditid FROM rec"""


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every run, by column name; keys a record lacks are null."""
    recs = page_records(pages(spark, folder))
    return recs.select("run_id",
                       field("record", "new_caseauditid", "bigint").alias("new_caseauditid"),
                       field("record", "statecode", "string").alias("statecode"),
                       field("record", "new_claimpaymentstatus", "string").alias("new_claimpaymentstatus"))


UNION_PAGES_SQL = f"""
WITH {_EFFECTIVE_SQL}
SELECT run_id, TRY_CAST(json_extract_string(r, '$.new_caseauditid') AS BIGINT) AS new_caseauditid,
       json_extract_string(r, '$.statecode') AS statecode,
       json_extract_string(r, '$.new_claimpaymentstatus') AS new_claimpaymentstatus FROM rec"""


def cast_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Export records with their ISO text timestamps as UTC timestamps; bad text fails the job."""
    recs = page_records(pages(spark, folder))
    return recs.select("run_id", "page_url", "position",
                       field("record", "new_caseauditid", "bigint").alias("new_caseauditid"),
                       iso_to_utc(field("record", "createdon", "string")).alias("createdon"),
                       iso_to_utc(field("record", "new_dateresolved", "string")).alias("new_dateresolved"))


def _duck_iso(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN regexp_matches({c}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            f"THEN timezone('UTC', CAST({c} AS TIMESTAMPTZ)) ELSE CAST({c} AS TIMESTAMP) END")


CAST_TIMESTAMPS_SQL = f"""
WITH {_EFFECTIVE_SQL}
SELECT run_id, page_url, position, TRY_CAST(json_extract_string(r, '$.new_caseauditid') AS BIGINT) AS new_caseauditid,
       {_duck_iso("json_extract_string(r, '$.createdon')")} AS createdon,
       {_duck_iso("json_extract_string(r, '$.new_dateresolved')")} AS new_dateresolved
FROM rec"""


def field_types(records: DataFrame) -> DataFrame:
    """Per key of ragged records: type, records having it, records where it is non-null.

    A value's kind comes from its JSON token; numbers written with a fraction
    or exponent are doubles.  Per key the kinds merge as JSON schema
    inference does: integers and doubles give double, any other mix string.
    Each key's kinds are a handful of flags, combined per partition.
    """
    kv = records.select(F.explode("record").alias("field", "v"), "record_text")
    t = F.schema_of_variant("v")
    text = F.col("record_text")[F.col("field")]
    kind = (F.when(t == "VOID", "null")
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.when(text.rlike("[.eE]"), "double").otherwise("bigint"))
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("OBJECT"), "struct")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("string"))
    kv = kv.withColumn("_kind", kind)
    has = {k: F.max(F.col("_kind") == k).alias(f"has_{k}")
           for k in ("bigint", "double", "boolean", "string", "struct", "array")}
    g = kv.groupBy("field").agg(F.count(F.lit(1)).alias("present"),
                                F.count_if(F.col("_kind") != "null").alias("non_null"), *has.values())
    n_kinds = sum(F.col(f"has_{k}").cast("int") for k in has)
    numeric_only = ~(F.col("has_boolean") | F.col("has_string") | F.col("has_struct") | F.col("has_array"))
    type_ = (F.when(F.col("non_null") == 0, "null")
             .when(numeric_only & F.col("has_double"), "double")
             .when(numeric_only, "bigint")
             .when(n_kinds == 1, F.when(F.col("has_boolean"), "boolean")
                   .when(F.col("has_struct"), "struct").when(F.col("has_array"), "array")
                   .otherwise("string"))
             .otherwise("string"))
    return g.select("field", type_.alias("type"), "present", "non_null")


def infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The column set ragged records imply: each key, its type and how often it is set."""
    return field_types(page_records(pages(spark, folder), with_text=True))


INFER_RECORD_SCHEMA_SQL = f"""
WITH {_EFFECTIVE_SQL},
kv AS (SELECT k AS field, json_type(r, '$."' || k || '"') AS t FROM rec, unnest(json_keys(r)) u(k)),
kinds AS (SELECT field, CASE WHEN t = 'NULL' THEN 'null'
                             WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bigint'
                             WHEN t = 'DOUBLE' THEN 'double'
                             WHEN t = 'BOOLEAN' THEN 'boolean'
                             WHEN t = 'OBJECT' THEN 'struct'
                             WHEN t = 'ARRAY' THEN 'array' ELSE 'string' END AS kind FROM kv)
SELECT field,
  CASE WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'null'
       WHEN bool_and(kind IN ('bigint', 'null')) THEN 'bigint'
       WHEN bool_and(kind IN ('bigint', 'double', 'null')) THEN 'double'
       WHEN count(DISTINCT kind) FILTER (WHERE kind <> 'null') = 1 THEN max(kind) FILTER (WHERE kind <> 'null')
       ELSE 'string' END AS type,
  count(*) AS present, count(*) FILTER (WHERE kind <> 'null') AS non_null
FROM kinds GROUP BY field"""


def page_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: pages, failed fetches, records, dangling next-links, last pages, completeness."""
    return page_chain_check_frame(pages(spark, folder))


def page_chain_check_frame(raw: DataFrame) -> DataFrame:
    eff = page_links(raw)
    runs = raw.select("run_id").distinct()
    failed = raw.where(F.col("status") != 200).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("failed_fetches"))
    per_run = eff.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"),
                                        F.sum("records").alias("records"),
                                        F.count_if(F.col("next_link").isNull()).alias("last_pages"))
    landed = eff.select("run_id", F.col("page_url").alias("next_link"))
    missing = (eff.where(F.col("next_link").isNotNull()).select("run_id", "next_link").distinct()
               .join(landed, ["run_id", "next_link"], "left_anti")
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_pages")))
    out = runs.join(per_run, "run_id", "left").join(failed, "run_id", "left").join(missing, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero).cast("bigint").alias(c)
            for c in ("pages", "failed_fetches", "records", "missing_pages", "last_pages")}
    return out.select("run_id", *cols.values()).withColumn(
        "complete", (F.col("missing_pages") == 0) & (F.col("last_pages") == 1))


PAGE_CHAIN_CHECK_SQL = f"""
WITH {_EFFECTIVE_SQL},
runs AS (SELECT DISTINCT run_id FROM audit_pages),
failed AS (SELECT run_id, count(*) AS n FROM audit_pages WHERE status <> 200 GROUP BY run_id),
per_run AS (SELECT run_id, count(*) AS pages, sum(coalesce(len(recs), 0)) AS records,
                   count(*) FILTER (WHERE next_link IS NULL) AS last_pages FROM arr GROUP BY run_id),
missing AS (SELECT run_id, count(DISTINCT next_link) AS n FROM arr a
            WHERE next_link IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM eff e WHERE e.run_id = a.run_id AND e.page_url = a.next_link)
            GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(p.pages, 0) AS BIGINT) AS pages, CAST(coalesce(f.n, 0) AS BIGINT) AS failed_fetches,
       CAST(coalesce(p.records, 0) AS BIGINT) AS records, CAST(coalesce(m.n, 0) AS BIGINT) AS missing_pages,
       CAST(coalesce(p.last_pages, 0) AS BIGINT) AS last_pages,
       coalesce(m.n, 0) = 0 AND coalesce(p.last_pages, 0) = 1 AS complete
FROM runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN failed f USING (run_id)
LEFT JOIN missing m USING (run_id)"""


def page_chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each effective page's chain start and hop, following next-links as the pager did."""
    return order_chains(page_links(pages(spark, folder)), "run_id", "page_url", "next_link").select(
        "run_id", "page_url", "chain_start", "hop")


PAGE_CHAIN_ORDER_SQL = f"""
WITH RECURSIVE {_EFFECTIVE_SQL.strip()},
links AS (SELECT a.run_id, b.page_url AS node, min(a.page_url) AS pred
          FROM arr a JOIN arr b ON a.run_id = b.run_id AND a.next_link = b.page_url GROUP BY a.run_id, b.page_url),
starts AS (SELECT a.run_id, a.page_url FROM arr a
           WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.run_id = a.run_id AND l.node = a.page_url)),
walk(run_id, page_url, chain_start, hop) AS (
  SELECT run_id, page_url, page_url, 0 FROM starts
  UNION ALL
  SELECT w.run_id, l.node, w.chain_start, w.hop + 1 FROM walk w
  JOIN links l ON l.run_id = w.run_id AND l.pred = w.page_url)
SELECT a.run_id, a.page_url, w.chain_start, CAST(w.hop AS INTEGER) AS hop
FROM arr a LEFT JOIN walk w ON w.run_id = a.run_id AND w.page_url = a.page_url"""


# --------------------------------------------------------------------------
# Raw table refresh
# --------------------------------------------------------------------------

# Spark column type of each inferred record type; nested values stay JSON text.
COLUMN_TYPES = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string",
                "struct": "string", "array": "string", "null": "string"}
RAW_TABLE = "new_caseaudits_raw"


def latest_complete_run(raw_pages: DataFrame) -> int:
    """The newest export run whose page chain is whole; fails if there is none."""
    checks = page_chain_check_frame(raw_pages)
    run = checks.where("complete").agg(F.max("run_id")).first()[0]
    if run is None:
        raise RuntimeError("no export run has a complete page chain; the raw table is left as it is")
    return run


def raw_entity_load(spark: SparkSession, folder: str, warehouse=None, table: str = RAW_TABLE) -> DataFrame:
    """Fully refresh the entity's raw table from its newest complete export run.

    Columns are the union of the run's record keys with their inferred
    types (one small schema table reaches the driver); a record lacking a
    key gets null.  A run with a missing page or a broken chain is never
    loaded, so a partial extract cannot replace the table.
    """
    raw = pages(spark, folder)
    run = latest_complete_run(raw)
    recs = page_records(raw.where(F.col("run_id") == run), with_text=True)
    schema = sorted((r["field"], r["type"]) for r in field_types(recs).collect())
    cols = [field("record", name, COLUMN_TYPES[t]).alias(name) for name, t in schema]
    rows = recs.select(*cols)
    wh = warehouse if warehouse is not None else CatalogWarehouse(spark)
    return wh.replace(rows, table)
