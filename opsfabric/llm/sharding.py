"""Reproducible shuffle of a table into shards, by a permutation of its row numbers.

Rows are numbered in a fixed order; a Feistel network permutes the numbers.
It permutes a power of four, so results beyond the number of rows are
permuted again until they fall inside (cycle walking).  Dealing the permuted
numbers out in turn gives each row its shard and slot: shard sizes differ by
one row at most, and ``place_of`` computes the place of any row number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.llm.batches import free_names
from opsfabric.session import checkpoint_root
from opsfabric.sources.tables import read_table

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """The places of ``numbers`` (0 to rows - 1) in a pseudo-random order of all ``rows``."""
    half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in range(ROUNDS):
            mixed = (right + np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= rows]
    return out.astype(np.int64)


def place_of(number: int, rows: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of one row number."""
    place = int(permute(np.array([number]), rows, seed)[0])
    return place % shards, place // shards


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with gapless numbers from 0 in the given order, and the number of rows.

    The sorted rows are stored once; each partition's start follows from the
    row counts of those before it (one small row for each partition).
    """
    checkpoint_root(df.sparkSession)
    at, first_part, first = free_names(df, "_at", "_part", "_start")
    ordered = df.orderBy(*order).withColumn(at, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(at, 33)
    starts, rows = {}, 0
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts[row["part"]] = rows
        rows += row["count"]
    offsets = df.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], f"`{first_part}` long, `{first}` long")
    numbered = ordered.join(F.broadcast(offsets), part == F.col(first_part))
    return numbered.withColumn(name, F.col(first) + F.col(at).bitwiseAND(F.lit((1 << 33) - 1))).drop(
        at, first_part, first), rows


def assign_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The same rows, order and seed give the same places, however the table is
    partitioned.  Rows equal in every ordering column may swap places.  Nulls
    are rows like others, an empty table stays empty, and input columns named
    ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    number, placed = free_names(df, "_number", "_place")
    numbered, rows = number_rows(df, order, number)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    return (numbered.withColumn(placed, place(number))
            .withColumn("shard", (F.col(placed) % shards).cast("int"))
            .withColumn("slot", F.floor(F.col(placed) / shards)).drop(number, placed))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, numbered by id, then by size and checksum.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes and 16 more), ``text_crc32``,
    ``law`` (``rows``: shards differ by one row at most), ``shard``, ``slot``
    and a null ``grown_shard`` (places depend on the number of rows).
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, ["doc_id", "size", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
