"""Join helpers: counted lookups, size-checked broadcasts and a left join safe for hot right keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from opsfabric.session import checkpoint_root

# Largest number of rows this package broadcasts on its own initiative.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no; the join then falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key, repeats included (partial counts are combined map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def attach_count(df: DataFrame, on_column: str, counts: DataFrame, counts_key: str,
                 name: str) -> DataFrame:
    """Left-join a per-key count onto ``df``; keys with no rows get 0, never null.

    Equivalent to the correlated ``(SELECT COUNT(1) ... WHERE key = outer.col)``,
    computed once and joined instead of being evaluated per row.
    """
    c = counts.withColumnRenamed(counts_key, "_count_key")
    return (df.join(c, df[on_column] == c["_count_key"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
            .drop("_count_key"))


def left_join_spread(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                     materialize_left: bool = False) -> DataFrame:
    """``left LEFT JOIN right ON left_on = right_on``, planned to survive a hot right key.

    Adaptive execution splits a skewed partition on either side of an inner
    join but only on the left side of a left join, so a key repeated by a
    large share of ``right`` would land in one task.  The join is planned as
    the inner join plus the left rows whose key has no match (an anti join
    against ``right``'s distinct keys, combined per partition), with
    ``right``'s columns null.  Column names of the two sides must differ.

    ``left`` is read by both parts.  When it is costly to compute (not a
    plain scan), ``materialize_left`` checkpoints it once to the shared
    checkpoint folder first.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    if materialize_left:
        checkpoint_root(left.sparkSession)
        left = left.checkpoint()
    matched = left.join(right, left[left_on] == right[right_on], "inner")
    keys = right.select(F.col(right_on).alias("_right_key")).distinct()
    unmatched = left.join(keys, left[left_on] == keys["_right_key"], "left_anti")
    unmatched = unmatched.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)
