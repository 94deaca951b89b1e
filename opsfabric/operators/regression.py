"""Straight-line regression as Spark jobs: split, scale, fit, score and evaluate.

The fit is ordinary least squares with an intercept, solved from the
normal equations.  Their sums (means, covariances) come from one
aggregation over the training rows; only that k x k system, for k
features, reaches the driver.  Scaling features by mean and deviation does
not change least-squares predictions, so the fit works in original units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def hash_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod ``buckets``.

    It depends on the key alone, so the split is the same under any
    partitioning or row order.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def is_test_row(key: Column | str, seed: int = 42, test_percent: int = 30) -> Column:
    return hash_bucket(key, seed) < test_percent


def select_features(df: DataFrame, features: Sequence[str], label: str,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the features as an array of doubles, and the label.

    A null feature value fails the job.
    """
    feats = [F.col(f).cast("double") for f in features]
    any_null = F.lit(False)
    for f in feats:
        any_null = any_null | f.isNull()
    checked = F.when(any_null, F.raise_error(F.lit(f"null value in features {list(features)}"))) \
        .otherwise(F.array(*feats))
    return df.select(*keep, checked.alias("features"), F.col(label).cast("double").alias("label"))


def standard_scale(df: DataFrame, column: str, train: Column) -> Column:
    """(x - m) / s with the training rows' mean and population deviation (s = 0 -> 1).

    Without training rows there is nothing to scale by, and the result is null.
    """
    m, s = df.where(train).agg(F.avg(column), F.stddev_pop(column)).first()
    if m is None:
        return F.lit(None).cast("double")
    return (F.col(column) - F.lit(m)) / F.lit(s if s else 1.0)


@dataclass(frozen=True)
class LinearFit:
    """Fitted line: prediction = intercept + sum(coefficients[i] * features[i])."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    train_rows: int

    def predict(self) -> Column:
        out = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            out = out + F.lit(coef) * F.col(name).cast("double")
        return out


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """OLS with intercept over ``train``, from one aggregation pass.

    A feature with zero variance gets coefficient 0 (the intercept absorbs
    it).  An empty training set is an error.
    """
    features = list(features)
    y = F.col(label).cast("double")
    xs = [F.col(f).cast("double") for f in features]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(x, y).alias(f"cy{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}")
             for i in range(len(xs)) for j in range(i, len(xs))]
    row = train.agg(*aggs).first()
    n = row["n"]
    if not n:
        raise ValueError("empty training set")
    k = len(features)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    cxy = np.array([row[f"cy{i}"] or 0.0 for i in range(k)])
    live = [i for i in range(k) if cov[i, i] > 0]
    coef = np.zeros(k)
    if live:
        sub = cov[np.ix_(live, live)]
        coef[live] = np.linalg.lstsq(sub, cxy[live], rcond=None)[0]
    means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    intercept = float(row["my"] - coef @ means)
    return LinearFit(tuple(features), intercept, tuple(float(c) for c in coef), int(n))


def error_summary(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: test_rows, mse and mae (null when there are no rows)."""
    err = F.col(actual) - F.col(predicted)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
