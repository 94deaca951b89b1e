"""Timestamp and day-count expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from opsfabric.functions.columns import as_column

# ISO-8601 text ends in a zone designator: 'Z', or an offset such as +03:00.
ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# A whole date and a time of day; Spark alone would also read a month or a year as its first day.
DATE_AND_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}"
EPOCH = "1970-01-01 00:00:00"


def iso_to_utc(text: Column | str) -> Column:
    """ISO-8601 text as the UTC wall time of the instant it names.

    Text with an offset or 'Z' is read as that instant; text without a zone
    is already UTC.  Null stays null, and text that does not parse or lacks
    the day or the time stops the job with an error instead of silently
    becoming null or another time.
    """
    text = as_column(text)
    # The instant's microseconds since the epoch, added to the zone-less epoch,
    # give its UTC wall time whatever the session time zone is.
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(text.try_cast("timestamp")),
                            F.lit(EPOCH).cast("timestamp_ntz"))
    plain = text.try_cast("timestamp_ntz")
    parsed = F.when(text.rlike(DATE_AND_TIME), F.when(text.rlike(ZONE_SUFFIX), zoned).otherwise(plain))
    # coalesce evaluates the parse once; only unparseable text reaches the error.
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(
        F.concat(F.lit("unparseable timestamp text: "), text))))


def iso_to_utc_sql(text: str) -> str:
    """``iso_to_utc`` of the SQL expression ``text``, as SQL text for views."""
    return (f"coalesce(CASE WHEN {text} RLIKE r'{DATE_AND_TIME}' THEN CASE WHEN {text} RLIKE r'{ZONE_SUFFIX}' "
            f"THEN timestampadd(MICROSECOND, unix_micros(try_cast({text} AS TIMESTAMP)), TIMESTAMP_NTZ '{EPOCH}') "
            f"ELSE try_cast({text} AS TIMESTAMP_NTZ) END END, "
            f"CASE WHEN {text} IS NOT NULL THEN raise_error(concat('unparseable timestamp text: ', {text})) END)")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end``: 23:59 to 00:01 is one day.

    Null when either side is null; negative when ``end`` is earlier.
    """
    return F.datediff(F.to_date(as_column(end)), F.to_date(as_column(start)))
