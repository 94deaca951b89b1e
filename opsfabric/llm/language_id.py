"""Languages of a document as a mixture.

A text may hold several languages.  Each labelled language has a distribution
over letter trigrams, counted over all its documents.  For a text,
expectation-maximisation finds the shares of the languages that make its
trigrams likeliest, for its best one, two, ... languages; the set is chosen
by likelihood less a penalty for each further language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text, text_chunks
from opsfabric.sources.tables import read_table

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]")
# Trigrams are hashed into so many counters for each language.
BUCKETS = 1 << 16


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from; false for a null id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the bucket of every letter trigram; white space and symbols count as one blank."""
    parts = [(t or "").lower() for t in texts]
    # Every text stands between blanks, the first one too.
    codes = np.frombuffer(("  " + "".join(p + "  " for p in parts)).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(p) + 2 + 2 * (i == 0) for i, p in enumerate(parts)])
    letter = letter_table()[codes]
    keep = letter | np.concatenate([[True], letter[:-1]])
    codes, owner, letter = np.where(letter, codes, 32)[keep].astype(np.uint32), owner[keep], letter[keep]
    if len(codes) < 3:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    buckets = mixed * np.uint32(0xC2B2AE3D) >> np.uint32(16)
    middle = letter[1:-1]
    return owner[1:-1][middle], buckets[middle]


_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """Whether each code point is a letter; made once in each worker."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


class LanguageModel:
    """Trigram distributions of the languages, smoothed by one trigram in each bucket."""

    def __init__(self, counts: dict[str, np.ndarray], penalty: float = 3.0):
        self.languages = sorted(counts)
        table = np.array([counts[x] + 1.0 for x in self.languages]).reshape(len(counts), BUCKETS)
        self.table = (table / table.sum(axis=1, keepdims=True)).T.copy()
        self.penalty = penalty

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """A row of language shares for each text; zeros for a text without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        owner, buckets = trigrams(texts)
        if not len(owner) or not self.languages:
            return out
        keys, counts = np.unique(owner.astype(np.uint64) << np.uint64(16) | buckets, return_counts=True)
        rows, first, owner = np.unique(keys >> np.uint64(16), return_index=True, return_inverse=True)
        chances, size = self.table[keys & np.uint64(0xFFFF)], np.add.reduceat(counts, first)

        def climb(weights: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(rounds):
                joint = chances * weights[owner]
                joint *= (counts / joint.sum(axis=1))[:, None]
                weights = np.add.reduceat(joint, first, axis=0) / size[:, None]
            return weights, np.add.reduceat(counts * np.log((chances * weights[owner]).sum(axis=1)), first)

        full, _ = climb(np.full((len(rows), len(self.languages)), 1 / len(self.languages)), 10)
        order = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        best, value = full, np.full(len(rows), -np.inf)
        for k in range(1, len(self.languages) + 1):
            some = np.where(order < k, full + 1e-9, 0)
            weights, likelihood = climb(some / some.sum(axis=1, keepdims=True), 4 if k > 1 else 0)
            likelihood -= self.penalty * k * np.log(size + 1)
            better = likelihood > value
            best, value = np.where(better[:, None], weights, best), np.maximum(value, likelihood)
        out[rows.astype(np.int64)] = best
        return out


def count_trigrams(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Trigram counts of each language over all ``docs``, summed inside the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for a, b in text_chunks(texts):
                owner, buckets = trigrams(texts[a:b])
                for name in set(labels[a:b]):
                    found = np.bincount(buckets[(labels[a:b] == name)[owner]], minlength=BUCKETS)
                    sums[name] = sums.get(name, 0) + found
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(total[at], pa.int64())], ["name", "bucket", "n"])

    known = docs.where(docs[text].isNotNull() & docs[language].isNotNull()).select(docs[text], docs[language])
    rows = (known.mapInArrow(run, "name string, bucket int, n long").groupBy("name", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("name").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))
    out = {}
    for name, counts in rows.toLocalIterator():
        out[name] = np.zeros(BUCKETS)
        at, n = zip(*counts)
        out[name][list(at)] = n
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, its share ``score``, and all ``languages`` found.

    A text that is null or has no letter gives ``und``, score 0 and no
    languages; equal shares go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.ArrayType(T.StringType()))])

    def work(texts):
        names, shares = shared.value.languages, shared.value.shares(texts)
        best = shares.argmax(axis=1) if names else np.zeros(len(texts), int)
        known = shares.any(axis=1)
        return {"lang_pred": [names[k] if ok else UNDETERMINED for k, ok in zip(best, known)],
                "score": np.clip(shares.max(axis=1, initial=0), 0, 1),
                "languages": [[names[k] for k in np.argsort(-row, kind="stable") if row[k] > 0.02] for row in shares]}

    return map_text(docs, text, schema, work, drop_text=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents not held out.

    Columns: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``languages``.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    learned = docs.where(~held_out() & F.col("doc_id").isNotNull())
    found = identify_languages(docs.select("doc_id", "text"), LanguageModel(count_trigrams(learned)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
