"""Least squares over categories, without a column for each category of each row.

Rows of equal categories are added up first.  What the fit needs is then how
often two categories meet and how much each one's rows sum up to: a system as
large as the categories, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, functions as F


def solve_symmetric(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a sparse, symmetric and possibly singular system by conjugate gradients.

    The diagonal scales the unknowns.  The right side must lie in the range of
    the matrix, as it does for normal equations; some solution is then found.
    """
    scale = 1 / np.sqrt(values[rows == columns][np.argsort(rows[rows == columns])])
    values, x = values * scale[rows] * scale[columns], np.zeros(len(right))
    rest = right * scale
    step, size = rest.copy(), rest @ rest
    goal = size * 1e-28
    for _ in range(20 * len(right) + 100):
        if size <= goal:
            break
        moved = np.bincount(rows, values * step[columns], len(right))
        length = size / (step @ moved)
        x, rest = x + length * step, rest - length * moved
        size, last = rest @ rest, size
        step = rest + size / last * step
    return x * scale


def fit_effects(training: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One effect for each category of each feature, and an intercept: ``feature``, ``category``, ``effect``.

    Ordinary least squares of ``label``.  Null is a category like others; the
    intercept has the empty feature name.  No training rows are an error.
    """
    # A struct keeps null apart from the text of any value.
    known = F.array(F.struct(F.lit("").alias("feature"), F.lit(None).cast("string").alias("category")),
                    *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features])
    alike = training.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("total")).select(known.alias("known"), "n", "total")
    totals = alike.select(F.explode("known").alias("a"), "n", "total").groupBy("a").agg(F.sum("total").alias("total")).orderBy("a").collect()
    if not totals:
        raise ValueError("empty training set")
    at = {tuple(r.a): i for i, r in enumerate(totals)}
    met = (alike.select(F.explode("known").alias("a"), "known", "n").select("a", F.explode("known").alias("b"), "n")
           .groupBy("a", "b").agg(F.sum("n").alias("n")).collect())
    i, j, n = (np.array(x) for x in zip(*[(at[tuple(r.a)], at[tuple(r.b)], float(r.n)) for r in met]))
    effects = solve_symmetric(i, j, n, np.array([float(r.total) for r in totals]))
    rows = [(*r.a, float(e)) for r, e in zip(totals, effects)]
    return training.sparkSession.createDataFrame(rows, "feature string, category string, effect double")


def add_effects(rows: DataFrame, effects: DataFrame, features: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the sum of their categories' effects as ``name``; null if a category has none."""
    total = F.lit(effects.where("feature = ''").first()["effect"])
    for i, feature in enumerate(features):
        own = effects.where(F.col("feature") == feature).select(F.col("category").alias(f"_c{i}"), F.col("effect").alias(f"_e{i}"))
        rows = rows.join(own, F.col(feature).cast("string").eqNullSafe(F.col(f"_c{i}")), "left")
        total = total + F.col(f"_e{i}")
    made = {f"_{x}{i}" for i in range(len(features)) for x in "ce"}
    return rows.select(*[c for c in rows.columns if c not in made], total.alias(name))
