"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers write the same bytes, so a token's span follows from the bytes
that it stands for, also where a character is spread over several tokens or a
piece falls back to single bytes.  Wherever a token of each ends at the same
byte, the text is cut; the tokens between two cuts form a group, and each token
of one side is linked with each of the other.  How many documents of the corpus
link two ids tells which translation of an id is its usual one.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text
from opsfabric.llm.byte_pairs import load_ranks
from opsfabric.llm.packing import PIECES
from opsfabric.llm.storage import store
from opsfabric.operators.joins import bounded_broadcast
from opsfabric.sources.tables import read_table

# An id pair is one number: the id of the first tokenizer, times this, plus the id of the second.
PAIR = 1 << 20
ALIGNED = T.StructType([
    *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("groups", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(sorted_keys)))


class Aligner:
    """Aligns byte-pair tokens (side a) with sentence pieces (side b)."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("aligned", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.b)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        ids = [np.arange(len(self.a_sizes)), np.arange(len(self.b_sizes))]
        # Every id as text, followed by what may follow it in a list of groups.
        self.names = [f"{i}{end}" for numbers, ends in zip(ids, (",|", ",;")) for end in ends for i in numbers]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a leading blank and the text on both sides; none if the two don't write the same bytes."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            if t and b"".join(map(self.b_bytes.__getitem__, b[i])) != b" " + t.encode():
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Counts, groups and linked id pairs of each text, as columns."""
        ids = self.encode(texts)
        sizes = [np.array([len(x) for x in side]) for side in ids]
        a, b = [np.fromiter((i for x in side for i in x), np.int64, n.sum()) for side, n in zip(ids, sizes)]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # A group ends with the tokens that end at a common byte; texts always end with one.
        cuts = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        a_group, b_group = cuts.searchsorted(a_ends), cuts.searchsorted(b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        owner = np.repeat(np.arange(len(texts)), sizes[0])[np.cumsum(n_a) - 1]
        groups = np.bincount(owner, minlength=len(texts))
        pairs, times, found = self.links(a, b, a_group, b_group, owner, len(texts))
        split = np.cumsum(found)[:-1]
        return {"n_a": sizes[0], "n_b": sizes[1], "n_groups": groups,
                "n_links": np.bincount(owner, n_a * n_b, len(texts)).astype(np.int64),
                "groups": self.write(a, b, a_group, b_group, n_a, n_b, sizes[0] + sizes[1]),
                "pairs": np.split(pairs, split), "times": np.split(times, split)}

    def links(self, a, b, a_group, b_group, owner, n_texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs text by text, how often each is linked, and how many pairs each text has."""
        sides = []
        # Equal ids of a group are counted first, so a long run of one token makes one pair.
        for ids, group in ((a, a_group), (b, b_group)):
            keys = np.sort(group * PAIR + ids)
            starts, n = runs(keys)
            sides.append((keys[starts] // PAIR, keys[starts] % PAIR, n))
        (ga, ia, na), (gb, ib, nb) = sides
        first, there = gb.searchsorted(ga), np.bincount(gb, minlength=len(owner))[ga]
        left = np.repeat(np.arange(len(ga)), there)
        right = np.arange(len(left)) - np.repeat(np.cumsum(there) - there, there) + first[left]
        text, pair, n = owner[ga[left]], ia[left] * PAIR + ib[right], na[left] * nb[right]
        order = np.lexsort([pair, text])
        text, pair, n = text[order], pair[order], n[order]
        starts = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])])) if len(text) else np.zeros(0, np.int64)
        return pair[starts], np.add.reduceat(n, starts) if len(starts) else n, np.bincount(text[starts], minlength=n_texts)

    def write(self, a, b, a_group, b_group, n_a, n_b, sizes) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2``."""
        a_last, b_last = [np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (a_group, b_group)]
        place = np.empty(len(a) + len(b), np.int64)
        place[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a_group]] = a + len(self.a_sizes) * a_last
        place[np.arange(len(b)) + np.cumsum(n_a)[b_group]] = b + 2 * len(self.a_sizes) + len(self.b_sizes) * b_last
        names, out, at = list(map(self.names.__getitem__, place.tolist())), [], 0
        for n in sizes.tolist():
            out.append("".join(names[at:at + n])[:-1])
            at += n
        return out


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the alignment of its tokens.

    New columns: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (token pairs that
    share a group), ``groups`` (ids as ``a1,a2|b1;a3|b2``), and the distinct
    linked id ``pairs`` with the number of ``times`` each is linked.  A text
    that is null, empty or written differently by a tokenizer has no tokens.
    """
    with open(model_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((load_ranks(ranks_path), model.read()))
    made: list[Aligner] = []

    def work(texts):
        if not made:
            made.append(Aligner(*files.value))
        return made[0].align(texts)

    return map_text(docs, text, ALIGNED, work, drop_text=True)


def rate_links(aligned: DataFrame, row: str) -> DataFrame:
    """For each ``row`` with links: ``n_best``, links to an id's usual partner, and ``count_sum``.

    The count of an id pair is the number of rows that link it; ``count_sum``
    adds it up over all links.  The usual partners of an id of the first
    tokenizer are those of the highest count, ties included.
    """
    links = aligned.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(row, "link.pairs", "link.times")
    counts = store(links.groupBy("pairs").agg(F.count("*").alias("n")), "pair-counts")
    source = F.floor(F.col("pairs") / PAIR)
    highest = counts.groupBy(source.alias("a")).agg(F.max("n").alias("highest"))
    rated = store(counts.join(highest, source == F.col("a")).select("pairs", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ratings")
    return links.join(bounded_broadcast(rated, 4_000_000), "pairs").groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between byte-pair tokens and sentence pieces, with a digest of its groups.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``, which is empty without
    tokens.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = store(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    return aligned.drop("pairs", "times").join(rate_links(aligned, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
