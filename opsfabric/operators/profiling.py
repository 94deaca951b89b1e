"""Column profiles as tables: pairwise correlation, a histogram and a kernel density.

Each profile is an aggregation over the data whose partial results are
combined per partition before any shuffle.  The histogram and the density
first fetch the few scalar statistics they depend on (range, count,
deviation) in one small aggregate; no data rows reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, diagonal included.

    Each pair uses the rows where both values are non-null.  The result is
    null when fewer than two such rows exist or either side has zero variance
    there; corr(a, b) and corr(b, a) come from the same sums, so they agree.
    """
    columns = list(columns)
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(y, x).alias(f"n_{i}_{b}"), F.regr_sxy(y, x).alias(f"sxy_{i}_{b}"),
                     F.regr_sxx(y, x).alias(f"sxx_{i}_{b}"), F.regr_syy(y, x).alias(f"syy_{i}_{b}")]
    sums = df.agg(*aggs)

    def corr(i: int, a: str, b: str) -> Column:
        n, sxy = F.col(f"n_{i}_{b}"), F.col(f"sxy_{i}_{b}")
        sxx, syy = F.col(f"sxx_{i}_{b}"), F.col(f"syy_{i}_{b}")
        valid = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy)
        return F.when(valid, value)

    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = (i, b) if i <= j else (j, a)
            first = columns[lo]
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  corr(lo, first, hi).cast("double").alias("corr")))
    return sums.select(F.inline(F.array(*cells)))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of non-null values in ``bins`` equal-width bins from min to max.

    Bins are closed on the left; the last also holds the maximum.  A constant
    range is widened by 0.5 each way.  Every bin appears, empty ones with 0.
    The range comes from one small aggregate; the counts from one more pass.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("bigint").alias("count"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def lower(k: Column) -> Column:
        return F.lit(lo) + (k - 1) * F.lit(width)

    x = F.col("x")
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    # Float division can land a value one bin off near an edge; correct it
    # against the edges as they are printed.
    k = (F.when(x < lower(guess), guess - 1)
         .when((guess < bins) & (x >= lower(guess + 1)), guess + 1)
         .otherwise(guess))
    counts = values.groupBy(k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = all_bins.join(counts, "bin", "left")
    b = F.col("bin")
    return out.select("bin", lower(b).alias("lower"), (F.lit(lo) + b * F.lit(width)).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the non-null values on ``points`` grid points.

    Bandwidth is Scott's rule, stddev_samp x n^(-1/5).  Every value adds one
    term to each grid point; the terms are summed per point with partial
    aggregation, so the work is n x points multiply-adds, spread over all
    tasks, and only ``points`` sums per task are shuffled.  No rows when
    n < 2 or the variance is zero.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    n, lo, hi, sd = values.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.stddev_samp("x")).first()
    if n < 2 or not sd:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** -0.2
    step = (hi - lo) / (points - 1)
    terms = values.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "x")
    g = F.lit(lo) + F.col("point") * F.lit(step)
    sums = terms.groupBy("point").agg(
        F.sum(F.exp(F.lit(-0.5) * F.pow((g - F.col("x")) / F.lit(h), 2))).alias("s"))
    norm = n * h * math.sqrt(2 * math.pi)
    return sums.select(F.col("point").cast("int").alias("point"), g.alias("x"),
                       (F.col("s") / F.lit(norm)).alias("density"))
