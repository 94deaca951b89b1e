"""Reading the warehouse's raw tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; naming ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns is not None else df
