"""Packing tokenized documents into training sequences of a fixed length.

A document's tokens end with an end mark.  Documents longer than a sequence
are cut into full sequences, with a shorter first piece.  Pieces are packed by
best-fit decreasing: the longest first, each into the open sequence with the
least room that still holds it.  A segment tree over the possible amounts of
room finds that sequence in logarithmic time.

Pieces are dealt at random into groups of a bounded size, which are packed in
parallel; each group leaves about one sequence partly filled.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import free_names, map_text
from opsfabric.llm.byte_pairs import load_ranks
from opsfabric.sources.tables import read_table

END_MARK = 2
# A word, number or run of symbols with one leading blank, white space, or an English contraction.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text whose pieces are packed by one task; bounds its memory.
GROUP_BYTES = 32_000_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item; no item may be longer than ``capacity``."""
    leaves = 1 << capacity.bit_length()
    # open_bins[r]: bins with r units of room; tree[k]: how many there are below node k.
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    tree = [0] * (2 * leaves)
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def count(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        node = size + leaves
        if not tree[node]:
            # Up to the first subtree to the right that has an open bin, then down its left edge.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while node and node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            chosen = open_bins[room].pop()
            count(room, -1)
        else:
            room, chosen = capacity, made
            made += 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            open_bins[room - size].append(chosen)
            count(room - size, 1)
    return bins, offsets


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``token_ids`` (little-endian unsigned 32-bit), the end mark included."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    made: list[tiktoken.Encoding] = []

    def work(texts):
        if not made:
            made.append(tiktoken.Encoding("documents", pat_str=PIECES, mergeable_ranks=ranks.value, special_tokens={}))
        return {"token_ids": [np.array([*made[0].encode_ordinary(t or ""), END_MARK], "<u4").tobytes() for t in texts]}

    return map_text(docs, text, T.StructType([T.StructField("token_ids", T.BinaryType())]), work, drop_text=True)


def cut_pieces(tokenized: DataFrame, capacity: int, ids: str = "token_ids") -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens: ``piece``, ``start``, ``length`` and its own ids."""
    total = (F.octet_length(ids) / 4).cast("int")
    first = (total - 1) % capacity + 1
    starts = F.transform(F.sequence(F.lit(0), F.floor((total - 1) / capacity).cast("int")),
                         lambda k: F.when(k == 0, 0).otherwise(first + (k - 1) * capacity))
    rest = [c for c in tokenized.columns if c not in (ids, "piece", "start", "length")]
    shorter, = free_names(tokenized, "_first")
    rows = tokenized.select(*rest, ids, first.alias(shorter), F.posexplode(starts).alias("piece", "start"))
    length = F.when(F.col("piece") == 0, F.col(shorter)).otherwise(capacity)
    return rows.select(*rest, "piece", F.col("start").cast("long").alias("start"), length.cast("long").alias("length"),
                       F.substring(ids, F.col("start") * 4 + 1, length * 4).alias(ids))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, text: str = "text") -> DataFrame:
    """``docs`` without the text, one row a piece, with its tokens and its place.

    New columns: ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``token_ids``, ``sequence_id`` and ``offset`` (tokens of
    the sequence before it).  A null or empty text is its end mark alone;
    repeated rows are packed like others, and an empty table stays empty.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    pieces = cut_pieces(tokenize(docs, ranks_path, text), capacity).drop("sequence_id", "offset")
    dealt_to, = free_names(pieces, "_group")
    dealt = pieces.withColumn(dealt_to, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        group = table[dealt_to][0].as_py()
        return (table.drop_columns([dealt_to]).append_column("sequence_id", pa.array(bins * groups + group, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return dealt.groupBy(dealt_to).applyInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens: one row a piece, with a checksum of its ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.  ``tokenizer_dir`` defaults to the environment
    variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
