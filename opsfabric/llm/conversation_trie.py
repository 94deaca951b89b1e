"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  The trie is built as a burst
trie.  Suffixes of conversations lie in containers under trie heads; a container
with too many suffixes bursts by the next turn, which makes nodes of those turns
and puts the rest of the suffixes under them.  Containers of a bounded size
remain; they are dealt to shards, sorted and swept into nodes.

A node's key is made of the hashes of its turns, so a conversation of any length
is cut into stretches that are swept apart, and equal suffixes count as one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from opsfabric.llm.storage import store
from opsfabric.operators.sequences import number_within_groups
from opsfabric.sources.tables import read_table

# Turns in a stretch of a conversation, and suffixes in a container.
STRETCH = 256
CONTAINER = 20_000
# Key of the root, which has no turns.
ROOT = "struct(0L AS a, 0L AS b)"
NODE = "key struct<a:long,b:long>, parent struct<a:long,b:long>, depth long, conv_id long, n_convs long, n_ends long, n_bytes long, before long"


def order_turns(turns: DataFrame) -> DataFrame:
    """Turns as ``conv_id``, ``n`` (from 1, null turns first), ``turn_key`` and ``n_bytes`` of the text.

    Null roles and texts count as empty, rows without a conversation are left
    out, and rows of one turn number go by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Null turns come first in Spark's ascending order.
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")).alias("turn_key"), text.alias("text"))
    return number_within_groups(rows, "conv_id", ["turn", "role", "text"], "n").select("conv_id", "n", "turn_key", "n_bytes")


def borrow_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin with turns of another: the conversations (``conv_id``, ``size``) and their turns.

    Conversation c takes its first h turns from conversation c - c % 5, where h
    is the checksum of c modulo 9, and goes on with its own turns after the h-th.
    """
    own = turns.groupBy("conv_id").agg(F.count("*").alias("own"))
    source = F.col("conv_id") - F.col("conv_id") % 5
    wanted = own.select("conv_id", "own", source.alias("source"), (F.crc32(F.col("conv_id").cast("string")) % 9).alias("h"))
    sizes = own.select(F.col("conv_id").alias("source"), F.col("own").alias("there"))
    convs = wanted.join(sizes, "source", "left").select(
        "conv_id", "source", "h", F.least("h", F.coalesce("there", F.lit(0))).alias("taken"), F.greatest(F.col("own") - F.col("h"), F.lit(0)).alias("left"))
    convs = store(convs.select("*", (F.col("taken") + F.col("left")).alias("size")), "conversations")
    opening = turns.where("n <= 8").withColumnRenamed("conv_id", "source").join(convs, "source").where("n <= h")
    rest = turns.join(convs, "conv_id").where("n > h")
    return convs.select("conv_id", "size"), opening.select("conv_id", F.col("n").cast("long").alias("depth"), "turn_key", "n_bytes").unionByName(
        rest.select("conv_id", (F.col("n") - F.col("h") + F.col("taken")).alias("depth"), "turn_key", "n_bytes"))


def prefix_keys(turns: DataFrame) -> DataFrame:
    """Stretches of conversations, each turn with the ``key`` of the node it leads to and the bytes ``before`` it.

    Columns: ``conv_id``, ``head`` (key of the node before the stretch) and
    ``nodes``.  A key joins the hashes of all turns so far with their depths.
    """
    hashes = [F.xxhash64("depth", "turn_key.a", "turn_key.b"), F.xxhash64("turn_key.b", "depth", "turn_key.a")]
    rows = turns.select("conv_id", ((F.col("depth") - 1) / STRETCH).cast("long").alias("stretch"),
                        F.struct("depth", hashes[0].alias("a"), hashes[1].alias("b"), "n_bytes").alias("turn"))
    own = rows.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"),
        F.sum("turn.n_bytes").alias("bytes"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in (
        ("a", F.bit_xor("a").over(earlier)), ("b", F.bit_xor("b").over(earlier)), ("before", F.sum("bytes").over(earlier)))])

    def step(done: Column, x: Column) -> Column:
        last = F.coalesce(F.get(done, F.size(done) - 1), F.struct(
            F.struct(F.col("start.a"), F.col("start.b")).alias("key"), F.lit(0).cast("long").alias("depth"),
            F.lit(0).cast("long").alias("n_bytes"), F.col("start.before").alias("before")))
        key = F.struct(last["key"]["a"].bitwiseXOR(x["a"]).alias("a"), last["key"]["b"].bitwiseXOR(x["b"]).alias("b"))
        return F.concat(done, F.array(F.struct(key.alias("key"), x["depth"].alias("depth"), x["n_bytes"].alias("n_bytes"),
                                               (last["before"] + last["n_bytes"]).alias("before"))))

    nodes = F.aggregate("turns", F.expr("cast(array() AS array<struct<key:struct<a:long,b:long>,depth:long,n_bytes:long,before:long>>)"), step)
    return own.select("conv_id", "turns", start.alias("start")).select(
        "conv_id", F.struct("start.a", "start.b").alias("head"), nodes.alias("nodes"))


def sweep(table: pa.Table) -> pa.Table:
    """Nodes of the containers of one shard: suffixes are sorted, and a new node starts wherever one leaves the last."""
    rows = [(h["a"], h["b"], [(n["key"]["a"], n["key"]["b"]) for n in nodes], nodes, conv, n, ends) for h, nodes, conv, n, ends in
            zip(*[table[c].to_pylist() for c in ("head", "nodes", "conv_id", "n_convs", "n_ends")])]
    rows.sort(key=lambda r: r[:3])
    made, path, under = [], [], None
    for a, b, keys, nodes, conv, n, ends in rows:
        shared = 0
        if under == (a, b):
            while shared < len(path) and shared < len(keys) and path[shared]["at"] == keys[shared]:
                shared += 1
        under = (a, b)
        del path[shared:]
        for node, at in zip(nodes[shared:], keys[shared:]):
            parent = path[-1]["key"] if path else {"a": a, "b": b}
            path.append({**node, "at": at, "parent": parent, "conv_id": conv, "n_convs": 0, "n_ends": 0})
            made.append(path[-1])
        for node in path:
            node["n_convs"] += n
            node["conv_id"] = min(node["conv_id"], conv)
        path[-1]["n_ends"] += ends
    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.Table.from_pylist([{k: v for k, v in node.items() if k != "at"} for node in made], pa.schema(
        [("key", key), ("parent", key), *[(c, pa.int64()) for c in ("depth", "conv_id", "n_convs", "n_ends", "n_bytes", "before")]]))


def build_nodes(stretches: DataFrame, sizes: DataFrame, container: int = CONTAINER) -> DataFrame:
    """All nodes below the root with their parents, members, smallest member and conversations that end there."""
    pieces = stretches.join(sizes, "conv_id").select(
        "head", "nodes", "conv_id", F.lit(1).cast("long").alias("n_convs"),
        (F.element_at("nodes", -1)["depth"] == F.col("size")).cast("long").alias("n_ends"))

    def merged(df: DataFrame) -> DataFrame:
        # Equal suffixes under a head end in the same node, so its key and their length tell them apart.
        return (df.groupBy("head", F.element_at("nodes", -1)["key"].alias("last"), F.size("nodes").alias("length"))
                .agg(F.first("nodes").alias("nodes"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
                .drop("last", "length"))

    pieces, burst, levels = store(merged(pieces), "suffixes"), [], 1
    while True:
        crowded = pieces.groupBy("head").agg(F.count("*").alias("n")).where(F.col("n") > container).select("head")
        crowded = store(crowded, "crowded")
        if crowded.isEmpty():
            break
        full, calm = pieces.join(crowded, "head", "left_semi"), pieces.join(crowded, "head", "left_anti")
        # Twice as many turns burst in each round, so that long shared openings take few rounds.
        popped = full.select("head", "conv_id", "n_convs", "n_ends", F.size("nodes").alias("size"), F.posexplode(F.slice("nodes", 1, levels)).alias("i", "node"), "nodes")
        burst.append(store(popped.select(
            F.col("node.key").alias("key"), F.when(F.col("i") == 0, F.col("head")).otherwise(F.get("nodes", F.col("i") - 1)["key"]).alias("parent"),
            "node.depth", "conv_id", "n_convs", F.when(F.col("i") == F.col("size") - 1, F.col("n_ends")).otherwise(0).alias("n_ends"), "node.n_bytes", "node.before"), "burst"))
        rest = full.where(F.size("nodes") > levels).select(
            F.get("nodes", F.lit(levels - 1))["key"].alias("head"), F.slice("nodes", F.lit(levels + 1), F.size("nodes")).alias("nodes"), "conv_id", "n_convs", "n_ends")
        pieces, levels = store(calm.unionByName(merged(rest)), "suffixes"), 2 * levels
    shards = max(1, math.ceil(pieces.count() / container))
    swept = pieces.groupBy(F.pmod(F.xxhash64("head"), F.lit(shards))).applyInArrow(sweep, NODE)
    for rows in burst:
        swept = swept.unionByName(rows)
    return (swept.groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
        F.first("n_bytes").alias("n_bytes"), F.first("before").alias("before")))


def digest_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each ``key``; ids pass through one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest, done = None, None, []
        for batch in batches:
            for a, b, conv in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                if at == (a, b):
                    digest.update(b",%d" % conv)
                else:
                    done.append((at, digest))
                    at, digest = (a, b), hashlib.sha256(b"%d" % conv)
            yield rows(done)
            done = []
        yield rows([(at, digest)])

    def rows(done: list) -> pa.RecordBatch:
        done = [(*at, digest.hexdigest()) for at, digest in done if at]
        return pa.RecordBatch.from_pylist([dict(zip("abd", x)) for x in done], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("d", pa.string())]))

    sorted_ends = ends.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return sorted_ends.mapInArrow(run, "a long, b long, d string").select(F.struct("a", "b").alias("key"), F.col("d").alias("ends_sha256"))


def prefix_trie(sizes: DataFrame, turns: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row a node for conversations (``conv_id``, ``size``) with ``turns`` numbered by ``depth``.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes that the
    subtree's conversations would repeat) and ``ends_sha256`` (digest of the
    members that end here).  No conversations give no rows.
    """
    stretches = store(prefix_keys(turns), "stretches")
    nodes = store(build_nodes(stretches, sizes, container), "nodes")
    root = F.expr(ROOT)
    # A conversation is the smallest member of its nodes from some depth on.  The bytes before that depth are
    # repeated ones, so a subtree saves what its members hold between the node and that depth.
    owned = nodes.groupBy("conv_id").agg(F.min_by("before", "depth").alias("before"), F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaf"))
    last = stretches.select("conv_id", F.element_at("nodes", -1).alias("node")).join(sizes, "conv_id").where("node.depth = size")
    ended = store(last.join(owned, "conv_id", "left").select(
        "conv_id", F.col("node.key").alias("key"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce("before", F.col("node.before") + F.col("node.n_bytes")).alias("repeated")), "ends")
    members = stretches.select("conv_id", F.explode("nodes").alias("node")).join(ended.select("conv_id", "leaf", "repeated"), "conv_id")
    below = members.groupBy("node.key").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("repeated") - F.col("node.before"), F.lit(0))).alias("saved_tokens"))

    silent = sizes.where("size = 0").select("conv_id")
    top = (sizes.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
           .crossJoin(ended.agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("repeated"), F.lit(0)).alias("saved_tokens")))
           .select(root.alias("key"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                   "n_convs", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All first turns have one parent, which needs no join.
    deep = nodes.where("depth > 1").join(parents, "parent").select("key", "conv_id", "depth", "parent_conv_id", "n_convs")
    first = nodes.where("depth = 1").select("key", "conv_id", "depth", "n_convs").crossJoin(top.select(F.col("conv_id").alias("parent_conv_id")))
    rows = deep.unionByName(first).join(below, "key").unionByName(top)
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    digests = digest_members(ended.select("key", "conv_id").unionByName(silent.select(root.alias("key"), "conv_id")))
    return rows.join(children, "key", "left").join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each beginning with turns of the first one of its five."""
    turns = store(order_turns(read_table(spark, folder, "conversations")), "turns")
    return prefix_trie(*borrow_openings(turns))
