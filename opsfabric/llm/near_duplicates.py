"""Groups of near-duplicate texts, by circulant MinHash and exact confirmation.

A text is the set of its word shingles.  Two random permutations give all
signature coordinates: the first scatters the shingles, the second is applied
once for each coordinate to their circularly shifted positions.  Texts that
agree in a band of coordinates are candidates, and their whole sets decide.

Equal sets are one node from the start.  Every bucket has a hub, its first
node, and the nodes that share buckets with one hub are compared together: all
with the hub, and the ones that this leaves apart with all others.  Only links
that connect something new come out, so a group of thousands of variants never
becomes millions of pairs.  Large groups are compared in blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text
from opsfabric.llm.storage import store
from opsfabric.sources.tables import read_table

# A pair of similarity 0.8 shares no band with a chance of (1 - 0.8 ** 4) ** 32, or 5 in 100 million.
BANDS, ROWS = 32, 4
# Shingles of the texts that one task compares; bounds its memory.
BLOCK_SHINGLES = 4_000_000
# Shingles handled together, so that they stay in the processor's cache.
CACHED = 16_384


class WordHashes(dict):
    """Remembered 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; fewer words are one shingle.

    Words are separated by ASCII white space, and only A to Z is lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width, mixed = min(width, len(h)), np.uint64(0)
    for k in range(width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - width + 1 + k]
    return np.unique(scatter(mixed + np.uint64(width)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of signature coordinates for each set; no set may be empty."""
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    start = 0
    while start < len(sets):
        stop, size = start, 0
        while stop < len(sets) and (stop == start or size + len(sets[stop]) <= CACHED):
            size += len(sets[stop])
            stop += 1
        places = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum([0, *(len(s) for s in sets[start:stop - 1])])
        for k in range(BANDS * ROWS):
            x = places + np.uint32(k)
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(13)
            x *= np.uint32(0xC2B2AE35)
            out[start:stop, k] = np.minimum.reduceat(x, first)
        start = stop
    return out


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature, different for different bands."""
    mixed = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signed), 1))
    for row in range(ROWS):
        mixed = scatter(mixed + signed[:, row::ROWS])
    return mixed.view(np.int64)


def sign_texts(docs: DataFrame, text: str, width: int) -> DataFrame:
    """``docs`` without the text, with ``n_shingles``, ``set_id`` (equal for equal sets) and ``bands``."""
    schema = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    hashes = WordHashes()

    def work(texts):
        sets = [shingle_set(t, width, hashes) for t in texts]
        full = [k for k, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        for k, band in zip(full, band_hashes(signatures([sets[k] for k in full]))):
            bands[k] = band
        return {"n_shingles": [len(s) for s in sets], "bands": bands,
                "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]}

    return map_text(docs, text, schema, work, drop_text=True)


def shingle_column(docs: DataFrame, text: str, width: int) -> DataFrame:
    """``docs`` without the text, with the array ``shingles`` of its set."""
    hashes = WordHashes()

    def work(texts):
        return {"shingles": [shingle_set(t, width, hashes).view(np.int64) for t in texts]}

    return map_text(docs, text, T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))]), work, drop_text=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a`` and ``b``.

    Each round points all larger neighbours of a node, then all smaller ones,
    to the smallest of them, until the links form stars.  A round's links are
    stored, and there are about as many rounds as the longest chain has digits
    in binary.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = store(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                      .union(least.select("a", "least")).distinct(), "links")


def link_sets(sets: list[np.ndarray], asked: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect every two sets of ``similarity`` percent, if one of them is ``asked``; as few as do.

    If all are asked, a set that is already connected with the first one, the
    hub, needs no comparison of its own: the others are each compared with all.
    Sets that are not asked compare nothing, so then every asked one has to.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group, links, all_asked = np.arange(len(sets)), [], asked.all()
    for k in np.flatnonzero(asked):
        if k and group[k] == group[0] and all_asked:
            continue
        low, high = values.searchsorted(sets[k]), values.searchsorted(sets[k], "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(owner[at], minlength=len(sets))
        for other in np.flatnonzero(both * 100 >= similarity * (sizes + sizes[k] - both)):
            if group[other] != group[k]:
                links.append((int(k), int(other)))
                group[group == group[other]] = group[k]
    return links


def compare_groups(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` within each ``task`` of ``members`` (``task``, ``node``, ``asked``, ``hub``)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "descending"), ("node", "ascending")])
        nodes, rows = table["node"].to_numpy(), table["shingles"].combine_chunks()
        values, cuts = rows.flatten().to_numpy(), rows.offsets.to_numpy() - rows.offsets[0].as_py()
        found = link_sets(np.split(values, cuts[1:-1]), table["asked"].to_numpy(), similarity)
        return pa.table({k: pa.array([int(nodes[x[i]]) for x in found], pa.int64()) for i, k in enumerate("ab")})

    rows = members.join(sets, "node").select("task", "node", "asked", (F.col("node") == F.col("hub")).alias("first"), "shingles")
    return rows.groupBy("task").applyInArrow(compare, "a long, b long")


def link_neighbours(near: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All links between nodes near the same hub, or others that connect the same nodes.

    ``near`` has a row for each ``hub`` and ``node`` near it, itself included,
    with its ``n_shingles``.  A group too large for one task is dealt into
    blocks that all have the hub.  What is then still apart from the hub is
    compared with every other block.
    """
    blocks = near.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = near.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    everywhere = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = dealt.select("hub", "node", F.lit(True).alias("asked"), F.explode(everywhere).alias("part"))
    links = store(compare_groups(first.withColumn("task", F.struct("hub", "part")), sets, similarity), "links")

    large = store(dealt.where("blocks > 1"), "large-groups")
    if large.isEmpty():
        return links
    placed = large.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    centre = placed.where("node = hub").select("hub", F.col("component").alias("centre"))
    placed = store(placed.join(centre, "hub").withColumn("apart", F.col("component") != F.col("centre")), "placed-groups")
    apart = placed.where("apart").groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    rest = placed.join(apart, "hub").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    to_all = rest.where("apart").select("hub", "node", F.lit(True).alias("asked"), "part",
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    others = rest.select("hub", "node", F.lit(False).alias("asked"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "block")
    second = to_all.union(others).groupBy("hub", "part", "block", "node").agg(F.max("asked").alias("asked"))
    return links.union(compare_groups(second.withColumn("task", F.struct("hub", "part", "block")), sets, similarity))


def group_texts(docs: DataFrame, doc_id: str, text: str, width: int, similarity: int) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``component_id`` and ``first`` for every row of ``docs``.

    ``first`` marks the one id and text that stand for the group, even if ids
    are null or repeated.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    signed = store(sign_texts(source, "text", width), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    # The numbers are stored, because they would change with the way later jobs split the files.
    nodes = store(nodes.select(F.monotonically_increasing_id().alias("node"), "set_id", "first.doc_id", "first.text_key",
                               "n_shingles", "bands"), "shingle-sets")

    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = store(buckets.join(hubs, "bucket").select("hub", "node", "n_shingles").distinct(), "neighbours")
    wanted = near.select("node").distinct().join(nodes, "node").select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    # The texts are far larger than the keys at any size that matters, so the join is planned alike at all sizes.
    texts = source.join(store(wanted, "wanted-texts").hint("merge"), source["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    sets = store(shingle_column(texts.select("node", "text"), "text", width).dropDuplicates(["node"]), "neighbour-sets")
    parts = connected_components(link_neighbours(near, sets, similarity))

    named = nodes.select("node", "set_id", "doc_id", "text_key").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("least"))
    named = store(named.join(least, "component").select("set_id", F.col("least.doc_id").alias("component_id"),
                                                        F.col("least.text_key").alias("component_key")), "components")
    found = signed.select("doc_id", "text_key", "n_shingles", "set_id").join(named, "set_id", "left")
    alone = F.col("set_id").isNull()
    return found.select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                        (alone | F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))).alias("first"))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                          similarity: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked if their sets of ``width``-word shingles have at least
    ``similarity`` percent in common; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the row that has it.  Texts without a
    word have no links.  Null ids come last; repeated rows get equal results.
    """
    groups = group_texts(docs, doc_id, text, width, similarity)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles at 80 percent similarity."""
    return group_near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), width=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id; repeated rows become one.

    Rows are told apart by id and text, so null and repeated ids do no harm.
    """
    groups = group_texts(docs, "doc_id", "text", 5, 80)
    dropped = store(groups.where("NOT first").select(F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_dropped_key")).distinct(),
                    "near-duplicates")
    keyed = docs.withColumn("_text_key", F.xxhash64(docs["text"]))
    same = keyed["doc_id"].eqNullSafe(dropped["_dropped"]) & (keyed["_text_key"] == dropped["_dropped_key"])
    return keyed.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
