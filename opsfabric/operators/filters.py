"""Row filters used by the case reports and the ledger jobs.

All are plain predicates, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) wherever the column comes straight from a file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from opsfabric.functions.columns import as_column


def positive(c: Column | str) -> Column:
    """c > 0, with NaN treated as missing (Spark orders NaN above every number)."""
    c = as_column(c)
    return (c > 0) & ~F.isnan(c)


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    return df.where(positive(column))


def keep_present(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named column is non-null; empty strings count as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def not_listed(c: Column | str, excluded: Iterable[str]) -> Column:
    """Non-null and equal to no listed value (exact text: case and spaces matter)."""
    c = as_column(c)
    excluded = list(excluded)
    return c.isNotNull() & ~c.isin(excluded) if excluded else c.isNotNull()


def keep_since(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows at or after ``cutoff`` (a timestamp literal such as '2024-04-01 00:00:00')."""
    return df.where(F.col(column) >= F.lit(cutoff).cast("timestamp_ntz"))


def keep_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is in the list; null never matches."""
    return df.where(F.col(column).isin(list(values)))


def membership_rule(team_count: Column | str, team_name: Column | str,
                    default_team: str) -> Column:
    """Keep a membership unless it is the default team of an owner with several teams."""
    n, name = as_column(team_count), as_column(team_name)
    return (n == 1) | ((n > 1) & name.isNotNull() & (name != F.lit(default_team)))
