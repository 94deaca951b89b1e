"""Column-set operations: renaming, projecting and checking required columns.

All of them work on the schema only, so they fail before any job starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


def normalize_names(df: DataFrame) -> DataFrame:
    """Replace every space in each column name with '_'; fail if two names collide."""
    names = [c.replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def require_columns(df: DataFrame, target: str, others: Sequence[str]) -> DataFrame:
    """Fail naming the target if it is missing, else naming all missing ``others``."""
    if target not in df.columns:
        raise KeyError(f"missing target column: {target}")
    missing = [c for c in others if c not in df.columns]
    if missing:
        raise KeyError(f"missing columns: {', '.join(missing)}")
    return df


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep only ``columns`` (old name -> new name), in that order."""
    return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
