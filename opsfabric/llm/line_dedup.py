"""Removal of passages that an earlier document, or the same one further up, already has.

A passage is any stretch of ``least`` characters.  Every line of a quarter of that
length has a hash, wherever it starts, and winnowing keeps the smallest of each
passage's lines as its fingerprint: two places that share a passage share a
fingerprint for certain.  Fingerprints are joined by value.  Around one, all that its
passages reach to both sides is compared as a whole first.  Where that differs, at
the ends of a repeat, the passages are compared in smaller groups, then one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from opsfabric.llm.batches import map_text, text_chunks
from opsfabric.llm.storage import free_shuffles, store, store_dealt
from opsfabric.sources.tables import read_table

# Shorter repeats are left alone: set phrases, addresses.
LEAST_CHARACTERS = 160
BASE = 0x9E3779B97F4A7C15
# Characters hashed together: few enough for the arrays about them to stay in a processor's cache.
HASHED_TOGETHER = 30_000
# The text that a row is about: documents go by id, and texts of one id by their hash.
TEXT = ["place", "key"]


def sliding(values: np.ndarray, width: int, pick: np.ufunc, beyond: int) -> np.ndarray:
    """The ``pick`` (minimum or maximum) of each ``width`` values from every position on; ``beyond`` follows the last."""
    picked, covered = np.append(values, np.full(width - 1, beyond, values.dtype)), 1
    while covered < width:
        step = min(covered, width - covered)
        picked = pick(picked[:-step], picked[step:])
        covered += step
    return picked


class Stretches:
    """Hashes of any stretch of some texts, which stand one after the other."""

    def __init__(self, texts: list[str]):
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.back = np.multiply.accumulate(np.full(len(codes) + 1, pow(BASE, -1, 1 << 64), np.uint64))
        codes *= np.multiply.accumulate(np.full(len(codes), BASE, np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(codes))

    def hashes(self, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the stretches between two lists of positions."""
        value = (self.sums[end] - self.sums[first]) * self.back[first]
        return (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def fingerprints(all_: Stretches, least: int, line: int) -> np.ndarray:
    """Positions of the lines that are the smallest of some passage that they lie in."""
    n, width = int(all_.sizes.sum()), least - line + 1
    if n < least:
        return np.zeros(0, np.int64)
    ends = np.repeat(all_.starts + all_.sizes, all_.sizes)
    lines = np.zeros(n, np.uint64)
    lines[:n - line + 1] = all_.hashes(slice(0, n - line + 1), slice(line, n + 1))
    smallest = sliding(lines, width, np.minimum, 2**64 - 1)
    smallest[np.arange(n) + least > ends] = 0
    return np.flatnonzero((sliding(smallest[::-1], width, np.maximum, 0)[::-1] == lines) & (np.arange(n) + line <= ends))


def describe(all_: Stretches, at: np.ndarray, width: int, least: int) -> dict[str, np.ndarray]:
    """Groups of ``width`` passages that start one after the other from ``at`` on.

    ``core`` is the hash of what all of them share, ``around`` that of all they
    cover.  At the ends of a text only what is left of a group counts.
    """
    text = np.maximum(all_.starts.searchsorted(at + width - 1, "right") - 1, 0)
    first, end = np.maximum(at, all_.starts[text]), np.minimum(at + width - 1 + least, all_.starts[text] + all_.sizes[text])
    around = all_.hashes(first, end) + (first - at).astype(np.uint64) * np.uint64(BASE)
    return {"number": text, "at": at - all_.starts[text], "core": all_.hashes(at + width - 1, at + least), "around": around}


def map_groups(texts: DataFrame, width: int, least: int, positions: Callable[[Stretches, list], np.ndarray]) -> DataFrame:
    """Groups of passages of all ``texts``, made inside the tasks; the last column of ``texts`` goes to ``positions``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in text_chunks(text.as_py() for text in whole.column(2)):
                batch, parts = whole.slice(start, stop - start), []
                text, asked = batch.column(2).to_pylist(), batch.column(3).to_pylist()
                for a, b in text_chunks(text, HASHED_TOGETHER):
                    all_ = Stretches(text[a:b])
                    parts.append(describe(all_, positions(all_, asked[a:b]), width, least))
                    parts[-1]["number"] += a
                made = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
                place, key = [batch.column(i).to_numpy(zero_copy_only=False)[made["number"]] for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(key), pa.array(made["at"].astype(np.int32)), pa.array(made["core"].view(np.int64)),
                     pa.array(made["around"].view(np.int64))], ["place", "key", "at", "core", "around"])

    return texts.mapInArrow(run, "place long, key long, at int, core long, around long")


def compare(groups: DataFrame, least: int) -> DataFrame:
    """Groups whose core stands in several places: those that ``stand`` wholly before as well, and those left ``open``.

    All that have one core meet in one shuffle.  A group stays open if others with its core differ from it.
    """
    core, order = Window.partitionBy("core"), ["place", "key", "at"]
    alike, same = core.orderBy("around", *order), Window.partitionBy("core", "around").orderBy(*order)
    met = groups.withColumn("lone", F.lag("at").over(alike).isNull() & F.lead("at").over(alike).isNull()).where("NOT lone")
    met = met.withColumn("first", F.first(F.struct(*order)).over(same))
    other = (F.col("place") != F.col("first.place")) | (F.col("key") != F.col("first.key"))
    met = met.withColumn("stands", other | (F.col("at") >= F.col("first.at") + least))
    met = met.withColumn("open", ~F.col("stands") & (F.sum((~F.col("stands")).cast("int")).over(core) > 1))
    return store(met.where("stands OR open").select(*order, "stands"), "compared-passages")


def find_repeats(rows: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Stretches of the texts of ``rows`` that repeat earlier ones: ``place``, ``key`` and ``cuts``, each 2**32 * first + end."""
    texts = rows.select(*TEXT, "text").where(F.length("text") >= least)
    line = max(least // 4, 1)
    width = least - line + 1
    groups = map_groups(texts.withColumn("asked", F.lit(None).cast("int")), width, least, lambda all_, _: fingerprints(all_, least, line) - width + 1)
    found = []
    while True:
        met = compare(groups, least)
        free_shuffles(met)
        first, end = F.greatest("at", F.lit(0)).cast("long"), F.col("at") + width - 1 + least
        found.append(met.where("stands").select(*TEXT, (F.shiftleft(first, 32) + end).alias("cut")))
        if width == 1:
            break
        # Groups that differ may share some passages: these are cut smaller.
        asked = met.where("NOT stands").groupBy(*TEXT).agg(F.collect_set("at").alias("asked"))
        groups = map_groups(texts.join(asked, TEXT).select("place", "key", "text", "asked"), *finer(width, least))
        width = finer(width, least)[0]
    return reduce(DataFrame.unionByName, found).groupBy(*TEXT).agg(F.collect_set("cut").alias("cuts"))


def finer(width: int, least: int) -> tuple[int, int, Callable[[Stretches, list], np.ndarray]]:
    """How groups of ``width`` passages are cut into smaller ones: their width, ``least`` and their positions."""
    small = math.isqrt(width) if width > 3 else 1

    def positions(all_: Stretches, asked: list[list[int]]) -> np.ndarray:
        out = [np.zeros(0, np.int64)]
        for start, size, at in zip(all_.starts, all_.sizes, asked):
            near = np.unique(np.add.outer(np.array(at, np.int64), np.arange(0, width, small)))
            # Groups need not start in the text, but one of their passages must lie in it.
            out.append(near[(near + small > 0) & (near + least <= size)] + start)
        return np.concatenate(out)

    return small, least, positions


def cut(text: str, cuts: list[int]) -> tuple[str, int]:
    """``text`` without the stretches, and the number of passages that they form."""
    out, end, passages = [], 0, 0
    for both in sorted(cuts):
        first, stop = both >> 32, both & 0xFFFFFFFF
        if first > end or not passages:
            out.append(text[end:first])
            passages += 1
        end = max(end, stop)
    return "".join([*out, text[end:]]), passages


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` without the characters of repeated passages of ``least`` characters.

    A passage is repeated if it also stands wholly before its place: in a
    document of a smaller id, or further up in the same text.  Null ids come
    last, texts of one id go by their hash, and rows equal in both are one
    text.  Repeats are judged on the texts as given.  New columns:
    ``removed_characters`` and ``removed_passages``.  Texts without repeats,
    null and short ones stay as they are.
    """
    # The row travels as one column, so its names can't clash with the ones made here.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"), docs[text].alias("text"),
                       F.coalesce(docs[doc_id].cast("long"), F.lit(2**63 - 1)).alias("place"), F.xxhash64(docs[text]).alias("key"))
    # Every comparison and the last step join the texts with some positions, so they are dealt out once for all.
    rows = store_dealt(rows, TEXT, "texts")
    free_shuffles(rows)
    repeats = store(find_repeats(rows, least), "repeats")
    joined = rows.join(repeats, TEXT, "left").select("row", F.struct("text", "cuts").alias("source"))
    schema = T.StructType([T.StructField("clean", T.StringType()), T.StructField("passages", T.IntegerType()), T.StructField("removed", T.IntegerType())])

    def work(sources):
        done = [cut(s["text"], s["cuts"]) if s["cuts"] else (s["text"], 0) for s in sources]
        return {"clean": [t for t, _ in done], "passages": [n for _, n in done], "removed": [len(s["text"] or "") - len(t or "") for s, (t, _) in zip(sources, done)]}

    made = {"removed_characters": F.col("removed"), "removed_passages": F.col("passages")}
    kept = [(F.col("clean") if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c not in made]
    return map_text(joined, "source", schema, work, drop_text=True).select(*kept, *[value.alias(name) for name, value in made.items()])


def document_line_dedup(spark: SparkSession, folder: str, least: int = LEAST_CHARACTERS) -> DataFrame:
    """All documents without the passages that earlier ones have: ``doc_id``, ``clean_text``, ``removed_chars``."""
    clean = remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]), least=least)
    return clean.select("doc_id", F.col("text").alias("clean_text"), F.col("removed_characters").cast("long").alias("removed_chars"))
