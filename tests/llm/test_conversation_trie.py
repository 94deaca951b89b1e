"""The conversation trie against a plain one built turn by turn."""

import hashlib
import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opsfabric.llm import conversation_trie as trie
from opsfabric.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members = defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = turns.get(c - int(math.fmod(c, 5)), [])[:h] + own[h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append((c, d == len(rebuilt)))
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c, end in sorted(convs) if end)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        out.append((min(convs)[0], len(node), parent, len(convs), sum(len(n) == len(node) + 1 for n in below),
                    sum(all(end for _, end in members[n]) for n in below) if turns else 0,
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(turns, container):
    numbered = trie.order_turns(turns)
    return sorted([tuple(r) for r in trie.prefix_trie(*trie.borrow_openings(numbered), container).collect()], key=str)


@pytest.mark.parametrize("container", [3, 20_000])
def test_trie_equals_a_plain_one(spark, container, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 4)
    random.seed(3)
    # Made-up chat turns: few different ones, so that openings repeat, with nulls, equal turn numbers and copies.
    rows = [(conv, random.choice([None, turn, turn, turn]), random.choice(["user", None]), random.choice(["a", "é", "", None, "long text"][:1 + turn % 5]))
            for conv in [*range(-3, 60), 100] for turn in range(random.randrange(1, 14))]
    rows += [(500 + i, t, "user", "same") for i in range(40) for t in range(12)] + [(None, 1, "user", "no id")]
    assert built(spark.createDataFrame(rows, SCHEMA), container) == plain_trie(rows)


def test_no_conversations_and_silent_ones(spark):
    assert built(spark.createDataFrame([], SCHEMA), 5) == []
    # Conversation 1 takes its opening from 0, which isn't there, and has no turns after it.
    rows = [(1, 1, "user", "a")]
    assert built(spark.createDataFrame(rows, SCHEMA), 5) == plain_trie(rows)


def test_given_tables(spark, small, odd):
    for folder in (small, odd):
        turns = read_table(spark, folder, "conversations")
        rows = [tuple(r) for r in turns.where(F.col("conv_id") < 150).select("conv_id", "turn", "role", "text").collect()]
        assert built(turns.where(F.col("conv_id") < 150), 50) == plain_trie(rows)
