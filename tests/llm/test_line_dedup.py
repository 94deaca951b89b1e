"""Removal of repeated passages against a comparison of every passage with all earlier ones."""

import random
import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from opsfabric.llm import line_dedup
from opsfabric.sources.tables import read_table


def plain_removal(rows, least):
    seen, out = {}, []
    for doc_id, text in sorted(rows):
        gone = [False] * len(text or "")
        here = {}
        for at in range(len(gone) - least + 1):
            passage = text[at:at + least]
            if passage in seen or here.setdefault(passage, at) + least <= at:
                gone[at:at + least] = [True] * least
        seen.update(here)
        out.append((doc_id, text and "".join(c for c, g in zip(text, gone) if not g), sum(gone)))
    return out


def removed(df, least):
    clean = line_dedup.remove_repeats(df, least=least)
    return sorted((r.doc_id, r.text, r.removed_characters) for r in clean.collect())


@pytest.mark.parametrize("least", [8, 11])
def test_removal_equals_comparing_every_passage(spark, least):
    random.seed(least)
    passages = ["".join(random.choices("abé 😀", k=random.randrange(3, 40))) for _ in range(12)]
    # Made-up texts of a few passages, so that repeats start and end anywhere; runs of one or two characters; copies.
    texts = ["".join(random.choices([*passages, "x", "yz"], k=random.randrange(9))) for _ in range(250)]
    texts += ["a" * 50, "ab" * 30, "", None, "a" * 7, texts[0], texts[0], "aab" * 20]
    rows = list(enumerate(texts))
    assert removed(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), least) == plain_removal(rows, least)


def test_given_documents(spark, small):
    docs = read_table(spark, small, "documents", ["doc_id", "text"])
    rows = [tuple(r) for r in docs.collect() if r.text is None or len(r.text) < 20_000]
    got = removed(docs.where("text IS NULL OR length(text) < 20000"), 160)
    assert got == plain_removal(rows, 160)
    assert sum(n > 0 for _, _, n in got) > 5


def test_odd_rows(spark):
    # Null and repeated ids, columns named like new ones.
    text = "A made-up licence line that is much longer than forty characters. "
    rows = [(None, text, 1), (None, text, 1), (3, text + "More.", 1), (3, text + "More.", 1), (2, "Before. " + text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_characters int")
    got = [tuple(r) for r in line_dedup.remove_repeats(docs, least=40).select("doc_id", "text").collect()]
    assert sorted(got, key=str) == sorted([(None, ""), (None, ""), (3, "More."), (3, "More."), (2, "Before. " + text)], key=str)
    assert line_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_each_comparison_shuffles_its_passages_once(spark, monkeypatch):
    random.seed(3)
    texts = ["".join(random.choices("abcdefgh ", k=300)) for _ in range(6)]
    docs = spark.createDataFrame([(i, texts[i % 6][i:]) for i in range(24)], "doc_id long, text string")
    store, shuffles = line_dedup.store, {}

    def store_and_count(df, name):
        shuffles.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(core"))
        return store(df, name)

    monkeypatch.setattr(line_dedup, "store", store_and_count)
    assert removed(docs, 160) == plain_removal([tuple(r) for r in docs.collect()], 160)
    assert {*shuffles.pop("compared-passages")} == {1} and not any(sum(n) for n in shuffles.values())


def test_hashing_many_texts_takes_little_memory():
    class Texts:
        """Hands back the function that would run in the tasks."""

        def mapInArrow(self, run, schema):
            return run

    random.seed(5)
    texts = ["".join(random.choices("abcdefgh ", k=2000)) for _ in range(700)]
    ids = list(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array(texts), pa.nulls(len(texts), pa.int32())], ["place", "key", "text", "asked"])
    run = line_dedup.map_groups(Texts(), 121, 160, lambda all_, _: line_dedup.fingerprints(all_, 160, 40) - 120)
    tracemalloc.start()
    try:
        groups = pa.Table.from_batches(run([batch]))
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
    # Texts hashed together have the groups that each has alone.
    alone = pa.concat_tables(pa.Table.from_batches(run([batch.slice(i, 1)])) for i in range(0, 700, 70))
    assert groups.filter(pc.is_in(groups["place"], pa.array(range(0, 700, 70)))).equals(alone.combine_chunks())
