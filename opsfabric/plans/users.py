"""Batch jobs over the user topic (table ``user_topic``).

Topic ``user_responses`` carries raw user-service responses; topic
``users_created`` carries the producer's flat 25-field messages.  The
``*_frame`` functions take a topic DataFrame, batch or streaming, so the
streaming jobs reuse them unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.functions import users as u
from opsfabric.sources.tables import table_path
from opsfabric.sources.topic import read_topic

RESPONSES = "user_responses"
CREATED = "users_created"


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "user_topic"), name)


# --------------------------------------------------------------------------
# Responses: first user, flattening, rejects
# --------------------------------------------------------------------------

def responses_frame(df: DataFrame) -> DataFrame:
    """Adds ``_text``, ``_object`` (valid JSON object), ``_results``, ``_user`` (results[0]) and
    ``_pos`` (0 when there is a first user).

    The first user comes out of a generator over ``results``: the response
    is parsed once below it, and filters on the user's fields (the reject
    checks) stay above it instead of being pushed down next to the parse,
    which would repeat the parse once per field they name.
    """
    parsed = (df.withColumn("_text", u.message_text("value"))
              .withColumn("_object", F.coalesce(u.is_json_object(F.col("_text")), F.lit(False)))
              .withColumn("_parsed", F.when(F.col("_object"), u.parse_response(F.col("_text")))))
    first = (parsed.select("*", F.posexplode_outer("_parsed.results").alias("_pos", "_user"))
             .where(F.col("_pos").isNull() | (F.col("_pos") == 0)))
    return first.withColumn("_results", F.size(F.col("_parsed.results")))


def user_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """First user of each landed response; bad or empty responses give null fields."""
    r = responses_frame(topic(spark, folder, RESPONSES))
    return r.select("partition", "offset", F.col("_results").cast("int").alias("results"),
                    F.col("_user.login.username").alias("username"),
                    F.col("_user.email").alias("email"),
                    F.col("_user.name.first").alias("first_name"))


def flatten_frame(df: DataFrame) -> DataFrame:
    """partition, offset and the 25 flat fields of messages with a first user."""
    r = responses_frame(df).where(F.col("_pos") == 0)
    return r.select("partition", "offset", *u.flat_fields(F.col("_user")))


def flatten_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each response's first user flattened into the producer's 25 fields."""
    return flatten_frame(topic(spark, folder, RESPONSES))


def concat_street(spark: SparkSession, folder: str) -> DataFrame:
    """Each first user's street line: house number, a space, street name."""
    r = responses_frame(topic(spark, folder, RESPONSES)).where(F.col("_pos") == 0)
    return r.select("partition", "offset", u.street_line(F.col("_user")).alias("street"))


def classify_frame(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Adds ``status`` ('ok'/'rejected'), ``reason`` and the 25 flat fields.

    The first failing check names the reason: null_message, malformed,
    no_result, missing_field (a required flat field is null).
    """
    required = list(required) if required is not None else list(u.FLAT_FIELDS)
    r = responses_frame(df)
    flat = r.select("*", *u.flat_fields(F.col("_user")))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    reason = (F.when(F.col("value").isNull(), "null_message")
              .when(~F.col("_object"), "malformed")
              .when(F.coalesce(F.col("_results"), F.lit(0)) < 1, "no_result")
              .when(missing, "missing_field"))
    return (flat.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")))


def skip_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every response marked ok or rejected, with the reason for rejects."""
    c = classify_frame(topic(spark, folder, RESPONSES))
    return c.select("partition", "offset", "status", "reason")


def encode_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each flattened user as UTF-8 JSON bytes, nulls written as JSON null."""
    flat = flatten_users(spark, folder)
    return flat.select("partition", "offset", u.encode_json(list(u.FLAT_FIELDS)).alias("value"))


# --------------------------------------------------------------------------
# Flat messages: parsing and the user-table adapter
# --------------------------------------------------------------------------

def parse_messages_frame(df: DataFrame) -> DataFrame:
    """partition, offset and the user table's eleven strings read from each message; all null if it is malformed."""
    text = u.message_text("value")
    parsed = F.when(F.coalesce(u.is_json_object(text), F.lit(False)), F.from_json(text, u.USER_TABLE_SCHEMA))
    return df.select("partition", "offset", parsed.alias("_m")).select(
        "partition", "offset", *[F.col(f"_m.{c}").alias(c) for c in u.USER_TABLE_COLUMNS])


def parse_user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flat user messages parsed against the fixed eleven-string user schema."""
    return parse_messages_frame(topic(spark, folder, CREATED))


def adapt_frame(df: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Flat messages (valid JSON objects only) mapped onto the user table's columns."""
    text = u.message_text("value")
    m = df.where(F.coalesce(u.is_json_object(text), F.lit(False))).withColumn(
        "_m", F.from_json(text, u.FLAT_MESSAGE_SCHEMA))
    return m.select(*keep, *u.user_table_row(F.col("_m")))


def user_record_adapter(spark: SparkSession, folder: str) -> DataFrame:
    """Flat messages as user-table rows with a stable derived id; password dropped."""
    return adapt_frame(topic(spark, folder, CREATED))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB over the same tables)
# --------------------------------------------------------------------------

_RESPONSES_SQL = """
WITH m AS (SELECT "partition", "offset", value IS NULL AS is_null, try(decode(value)) AS t
           FROM user_topic WHERE topic = 'user_responses'),
j AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM m),
r AS (SELECT *, CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_array_length(j, '$.results') END
                AS n, json_extract(j, '$.results[0]') AS u FROM j)"""


def _flat_sql(name: str, path: str | None) -> str:
    if path is None:
        return ("CASE WHEN json_extract_string(u, '$.location.street.number') IS NOT NULL "
                "AND json_extract_string(u, '$.location.street.name') IS NOT NULL "
                "THEN json_extract_string(u, '$.location.street.number') || ' ' || "
                "json_extract_string(u, '$.location.street.name') END")
    if name in ("age", "registered_age"):
        return (f"CASE WHEN json_type(u, '$.{path}') IN ('BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract_string(u, '$.{path}') AS INTEGER) END")
    return f"json_extract_string(u, '$.{path}')"


_FLAT_SQL = ",\n  ".join(f"{_flat_sql(n, p)} AS {n}" for n, p in u.FLAT_FIELDS.items())

USER_RESPONSE_INGEST_SQL = _RESPONSES_SQL + """
SELECT "partition", "offset", CAST(n AS INTEGER) AS results,
  json_extract_string(u, '$.login.username') AS username, json_extract_string(u, '$.email') AS email,
  json_extract_string(u, '$.name.first') AS first_name FROM r"""

FLATTEN_USERS_SQL = _RESPONSES_SQL + f"""
SELECT "partition", "offset",
  {_FLAT_SQL}
FROM r WHERE n > 0"""

CONCAT_STREET_SQL = _RESPONSES_SQL + f"""
SELECT "partition", "offset", {_flat_sql('street', None)} AS street FROM r WHERE n > 0"""

SKIP_BAD_RECORDS_SQL = _RESPONSES_SQL + f""",
f AS (SELECT "partition", "offset", is_null, j, n, {_FLAT_SQL} FROM r),
c AS (SELECT "partition", "offset", CASE WHEN is_null THEN 'null_message' WHEN j IS NULL THEN 'malformed'
        WHEN coalesce(n, 0) < 1 THEN 'no_result'
        WHEN {' OR '.join(f'{c} IS NULL' for c in u.FLAT_FIELDS)} THEN 'missing_field' END AS reason FROM f)
SELECT "partition", "offset", CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM c"""

_CREATED_SQL = """
WITH m AS (SELECT "partition", "offset", try(decode(value)) AS t FROM user_topic
           WHERE topic = 'users_created'),
j AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM m)"""

CREATED_MESSAGES_SQL = """
WITH t AS (SELECT "timestamp", try(decode(value)) AS t FROM user_topic WHERE topic = 'users_created'),
created AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM t)"""

PARSE_USER_MESSAGES_SQL = _CREATED_SQL + "\nSELECT \"partition\", \"offset\", " + ", ".join(
    f"json_extract_string(j, '$.{c}') AS {c}" for c in u.USER_TABLE_COLUMNS) + " FROM j"


def _msg(c: str) -> str:
    return f"json_extract_string(j, '$.{c}')"


_ADDRESS_PARTS = [_msg(c) for c in ("street", "city", "state", "country")]

USER_RECORD_ADAPTER_SQL = _CREATED_SQL + f"""
SELECT "partition", "offset",
  CASE WHEN {_msg('username')} IS NOT NULL AND {_msg('email')} IS NOT NULL THEN
    substr(md5({_msg('username')} || ':' || {_msg('email')}), 1, 8) || '-' ||
    substr(md5({_msg('username')} || ':' || {_msg('email')}), 9, 4) || '-' ||
    substr(md5({_msg('username')} || ':' || {_msg('email')}), 13, 4) || '-' ||
    substr(md5({_msg('username')} || ':' || {_msg('email')}), 17, 4) || '-' ||
    substr(md5({_msg('username')} || ':' || {_msg('email')}), 21, 12) END AS id,
  {_msg('first_name')} AS first_name, {_msg('last_name')} AS last_name, {_msg('gender')} AS gender,
  CASE WHEN {' OR '.join(p + ' IS NOT NULL' for p in _ADDRESS_PARTS)}
       THEN concat_ws(', ', {', '.join(_ADDRESS_PARTS)}) END AS address,
  {_msg('postcode')} AS post_code, {_msg('email')} AS email, {_msg('username')} AS username,
  {_msg('registered_date')} AS registered_date, {_msg('phone')} AS phone, {_msg('picture_large')} AS picture
FROM j WHERE j IS NOT NULL"""
