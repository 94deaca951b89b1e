"""Ordering rows within groups: numbering, first rows, the first k hops.

One case number can hold a large share of all audit rows, so none of these
operators sends a whole group to one task:

* ``first_per_group`` and ``hops_per_group`` are plain aggregates, combined
  map-side before the shuffle.
* ``first_k_per_group`` filters ``row_number() <= k``, which Spark plans as a
  partial window group limit: each map task forwards at most k rows per key.
* ``number_within_groups`` numbers every row.  Groups above ``split_rows``
  rows are cut into contiguous ranges of their ordering by Spark's range
  partitioner, numbered range by range in parallel, then shifted by the
  row counts of the earlier ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from opsfabric.session import checkpoint_root


def _key_match(left: DataFrame, right: DataFrame, key: str, right_key: str) -> Column:
    # Null keys form a group of their own, so they must match each other.
    return left[key].eqNullSafe(right[right_key])


def number_within_groups(df: DataFrame, key: str, order: Sequence[str], name: str = "rn",
                         split_rows: int = 4_000_000) -> DataFrame:
    """``row_number() OVER (PARTITION BY key ORDER BY order...)`` for skewed keys.

    Groups of more than ``split_rows`` rows are numbered in ranges, all others
    by an ordinary window.  Rows equal in every ordering column are numbered
    in either order.
    """
    order = list(order)
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(F.col(key).alias("_hkey")).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") > split_rows).checkpoint()
    heavy_total = heavy.agg(F.sum("_rows")).first()[0]
    window = Window.partitionBy(key).orderBy(*order)
    if heavy_total is None:
        return df.withColumn(name, F.row_number().over(window))

    match = _key_match(df, heavy, key, "_hkey")
    light = df.join(heavy, match, "left_anti").withColumn(name, F.row_number().over(window))
    # Spark's range partitioner samples the heavy rows for bounds, so every
    # heavy group is cut into contiguous, similar-sized ranges.  The sample
    # differs from run to run: the ranges are stored, because both the
    # numbering and the offsets must see the same ones.
    ranged = (df.join(heavy, match, "left_semi")
              .repartitionByRange(max(2, math.ceil(heavy_total / split_rows)), key, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)))

    # Rows in earlier ranges of the same group.
    earlier = Window.partitionBy("_okey").orderBy("_orange").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(F.col(key).alias("_okey"), F.col("_range").alias("_orange"))
               .agg(F.count(F.lit(1)).alias("_in_range"))
               .withColumn("_offset", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0))).drop("_in_range"))
    joined = local.join(offsets, _key_match(local, offsets, key, "_okey") & (local["_range"] == offsets["_orange"]))
    numbered = joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
    return light.unionByName(numbered.select(*light.columns))


def number_runs(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "run",
                split_rows: int = 4_000_000) -> DataFrame:
    """Number the runs of equal ``value`` in each group's order: 1, 2, ... without gaps.

    Adds ``name`` and ``{name}_start``, true for the first row of a run.  A
    group of more than ``split_rows`` rows is numbered in parts that tasks
    share; a run that goes on into the next part is counted once.
    """
    numbered = (number_within_groups(df, key, order, "_n", split_rows)
                .withColumn("_part", F.floor((F.col("_n") - 1) / split_rows)))
    window = Window.partitionBy(key, "_part").orderBy("_n")
    starts = F.lag(F.lit(True)).over(window).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(window))
    local = numbered.withColumn(f"{name}_start", starts)
    local = local.withColumn(name, F.sum(F.col(f"{name}_start").cast("int")).over(window).cast("int"))
    sizes = df.groupBy(F.col(key).alias("_rkey")).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = sizes.where(F.col("_rows") > split_rows).select("_rkey")
    if heavy.isEmpty():
        return local.drop("_n", "_part")

    local = local.checkpoint()
    parts = (local.join(heavy, _key_match(local, heavy, key, "_rkey"), "left_semi")
             .groupBy(F.col(key).alias("_rkey"), F.col("_part").alias("_rpart"))
             .agg(F.min_by(value, "_n").alias("_first"), F.max_by(value, "_n").alias("_last"), F.max(name).alias("_runs")))
    ordered = Window.partitionBy("_rkey").orderBy("_rpart")
    goes_on = (F.col("_rpart") > 0) & F.col("_first").eqNullSafe(F.lag("_last").over(ordered))
    parts = parts.withColumn("_goes_on", goes_on)
    before = F.sum(F.col("_runs")).over(ordered) - F.col("_runs") - F.sum(F.col("_goes_on").cast("int")).over(ordered)
    parts = parts.select("_rkey", "_rpart", "_goes_on", before.alias("_before"))
    joined = local.join(parts, _key_match(local, parts, key, "_rkey") & (local["_part"] == parts["_rpart"]), "left")
    same_run = F.coalesce(F.col("_goes_on"), F.lit(False)) & (F.col(name) == 1)
    return (joined.withColumn(f"{name}_start", F.col(f"{name}_start") & ~same_run)
            .withColumn(name, (F.col(name) + F.coalesce(F.col("_before"), F.lit(0))).cast("int"))
            .drop("_n", "_part", "_rkey", "_rpart", "_goes_on", "_before"))


def first_k_per_group(df: DataFrame, key: str, order: Sequence[str], k: int,
                      name: str = "rn") -> DataFrame:
    """Rows numbered 1..k of each group, numbered as ``number_within_groups``."""
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def first_per_group(df: DataFrame, key: str, order: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """The first row of each group by ``order`` (ties broken by ``columns``).

    ``min`` over a struct led by the ordering columns is an ordinary
    aggregate, so it is combined per partition before any shuffle.
    """
    order = list(order)
    rest = [c for c in columns if c not in order and c != key]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return (df.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]))


def hops_per_group(df: DataFrame, key: str, time: str, row_id: str) -> DataFrame:
    """Per group: rows, distinct row ids, first and last time."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("audits"),
        F.count_distinct(row_id).alias("distinct_audits"),
        F.min(time).alias("first_audit"),
        F.max(time).alias("last_audit"),
    )


def pivot_hops(ranked: DataFrame, key: str, rn: str, k: int,
               fields: Sequence[str], prefix: str = "hop") -> DataFrame:
    """One row per group with hop ``i``'s ``fields`` as a struct ``{prefix}{i}``.

    ``ranked`` holds at most ``k`` numbered rows per group, so the aggregate
    is small.  A null key is a group whose hops after the first never match
    (as in an equality self-join), so only its first hop is filled.
    """
    aggs = []
    for i in range(1, k + 1):
        hit = F.col(rn) == i
        if i > 1:
            hit = hit & F.col(key).isNotNull()
        aggs.append(F.max(F.when(hit, F.struct(*[F.col(f) for f in fields]))).alias(f"{prefix}{i}"))
    return ranked.groupBy(key).agg(*aggs)
