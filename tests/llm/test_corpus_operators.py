"""Corpus operators on small odd tables, against brute force, round trips and public tokenizers."""

import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from opsfabric.llm import (
    byte_pairs, language_id, line_dedup, near_duplicates, nearest_neighbours, packing, personal_data, quality_rules,
    sharding, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, bands int, `_key` int"
PROSE = "The quick brown fox jumps over a lazy dog, and then it sleeps near the river until morning comes. "
# Made-up texts: null, empty, blank, symbols, a very long one, a repeated row, repeated and null ids.
ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "### $$$"), (5, "word " * 60_000), (6, "x" * 20_000), (7, PROSE * 9), (7, PROSE * 9),
        (7, "Another text under the same id."), (None, "No id here. " * 5), (8, PROSE * 9 + "One more."), (9, "😀 日本語 Ünï\x00")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", None, "clash", 1, 2) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


JOBS = {
    "codec": lambda d, p: byte_pairs.decode_column(byte_pairs.encode_column(d, p), p),
    "near_duplicates": lambda d, p: near_duplicates.group_near_duplicates(d),
    "quality": lambda d, p: quality_rules.judge_quality(d),
    "lines": lambda d, p: line_dedup.remove_repeats(d),
    "languages": lambda d, p: language_id.identify_languages(d, language_id.LanguageModel(language_id.count_trigrams(d))),
    "toxicity": lambda d, p: toxicity.score_toxicity(d, toxicity.ToxicModel({"stupi": 8.0})),
    "personal_data": lambda d, p: personal_data.find_personal_data(d),
    "shards": lambda d, p: sharding.assign_shards(d, ["doc_id", "text"], 3),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_and_empty_tables_keep_their_rows(docs, ranks_path, name):
    assert JOBS[name](docs, ranks_path).count() == len(ROWS)
    assert JOBS[name](docs.limit(0), ranks_path).count() == 0


def test_codec_equals_a_public_tokenizer(ranks_path):
    ranks = byte_pairs.load_ranks(ranks_path)
    ours = byte_pairs.BytePairCodec(ranks)
    public = tiktoken.Encoding("test", pat_str=packing.PIECES, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    bits = ["a", "th", "'s", "'ll", " ", "  ", "\n", "é", "1", "!", "''", "　", "日本", "😀", "the", "\x1c"]
    texts = ["".join(random.choices(bits, k=random.randrange(30))) for _ in range(3000)] + ["ab" * 900, "a" * 999, " " * 700, None]
    for text, ids in zip(texts, ours.encode_all(texts)):
        assert ids.tolist() == public.encode_ordinary(text or "")
        assert ours.decode(ids) == (text or "").encode()


def components(links, count):
    group = list(range(count))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return [group.index(g) for g in group]


def test_links_equal_brute_force():
    random.seed(2)
    for _ in range(60):
        base = random.sample(range(60), 15)
        sets = [{x for x in base if random.random() < 0.95} | {random.randrange(80)} for _ in range(20)]

        want = [(a, b) for a in range(20) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
        found = near_duplicates.link_sets([np.array(sorted(s)) for s in sets], np.ones(20, bool), 80)
        assert components(found, 20) == components(want, 20)
        asked = np.array([random.random() < 0.5 for _ in sets])
        found = near_duplicates.link_sets([np.array(sorted(s)) for s in sets], asked, 80)
        assert components(found, 20) == components([(a, b) for a, b in want if asked[a] or asked[b]], 20)


def test_groups_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    # Twenty chains of four sets, each similar to the next one only; the hub comes first, then the far end.
    sets = [list(range(1000 * hub + 4 * k, 1000 * hub + 4 * k + 40)) for hub in range(20) for k in (0, 3, 2, 1)]
    stored = spark.createDataFrame(list(enumerate(sets)), "node long, shingles array<long>")
    near = stored.select((F.col("node") - F.col("node") % 4).alias("hub"), "node", F.size("shingles").cast("long").alias("n_shingles"))
    links = near_duplicates.link_neighbours(near, stored, 80).collect()
    assert components([(r["a"], r["b"]) for r in links], 80) == [k - k % 4 for k in range(80)]


def test_near_copies_share_a_component(spark):
    random.seed(3)
    base = [f"w{k}" for k in range(200)]
    copies = [" ".join(base[:k * 9] + ["new"] + base[k * 9 + 1:]) for k in range(20)]
    docs = spark.createDataFrame([*enumerate(copies, 10), (5, "something else entirely"), (40, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs, width=4).collect()}
    assert {rows[k]["component_id"] for k in range(10, 30)} == {10}
    assert [k for k, r in rows.items() if r["kept"]] == sorted([5, 10, 40]) or {k for k, r in rows.items() if r["kept"]} == {5, 10, 40}


def test_null_and_repeated_ids_lose_no_other_text(spark):
    texts = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, texts["a"]), (None, texts["a"]), (None, texts["b"]), (None, texts["c"]), (None, texts["c"] + " more"), (2, texts["d"]),
            (2, "Another text under the same id."), (3, None), (3, None)]
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    ends = [r for r in kept if r[1] in (texts["c"], texts["c"] + " more")]
    assert len(ends) == 1 and {*kept} - {*ends} == {rows[0], rows[2], *rows[5:8]} and len(kept) == 6


@pytest.mark.parametrize("module, job", [(near_duplicates, near_duplicates.group_near_duplicates), (line_dedup, line_dedup.remove_repeats)])
def test_results_do_not_depend_on_how_files_are_split(spark, monkeypatch, module, job):
    random.seed(6)
    texts = [" ".join(random.choice(["sea", "stone", "made", "tree"]) + str(random.randrange(999)) for _ in range(80)) for _ in range(60)]
    docs = spark.createDataFrame([(i, texts[i % 60] + " Copy." * (i // 60)) for i in range(120)], "doc_id long, text string").repartition(8, "doc_id")
    want = sorted(job(docs).collect())
    store, costs = module.store, itertools.cycle(["1", "1g"])

    def store_and_split_anew(df, name):
        out = store(df, name)
        spark.conf.set("spark.sql.files.openCostInBytes", next(costs))
        return out

    monkeypatch.setattr(module, "store", store_and_split_anew)
    try:
        assert sorted(job(docs).collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_packing_fits_and_loses_nothing(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs.select("doc_id", "text"), path, capacity=64).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, at, n), (s2, at2, _) in zip(places, places[1:]):
        assert at + n <= 64 and (at2 == at + n if s == s2 else at2 == 0)
    tokens = sum(len(x) // 4 for (x,) in packing.tokenize(docs, path).select("token_ids").collect())
    assert sum(r["length"] for r in rows) == tokens


def test_a_repeated_passage_stays_once(spark):
    random.seed(4)
    word = lambda: random.choice(["sea", "stone", "light", "tree", "bird", "over", "made", "fall"]) + random.choice("aeiou") + str(random.randrange(99))
    passage = " ".join(word() for _ in range(60)) + "."
    texts = [" ".join(word() for _ in range(40)) + " " + passage + " " + " ".join(word() for _ in range(40)) for _ in range(5)]
    cleaned = line_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    middle = " ".join(passage.split()[15:45])
    assert [middle in r["text"] for r in cleaned] == [True, False, False, False, False]
    assert cleaned[0]["text"] == texts[0]
    assert all(r["text"][:120] == t[:120] for r, t in zip(cleaned, texts))


@pytest.mark.parametrize("endings", [["in", "auf", "mit", "noch", "zu"], ["o", "i", "u", "on"], ["and", "by", "er", "\n"], None])
def test_passages_of_55_words_are_found_whatever_their_endings(spark, endings):
    random.seed(7)
    word = lambda: random.choice("bdfgklmprst") + random.choice("aeiou") + str(random.randrange(999)) + random.choice(endings or ["ast"])
    passage = " ".join(["stand"] * 55 if endings is None else [word() for _ in range(55)])
    texts = [" ".join(word() for _ in range(30)) + f" {passage} " + " ".join(word() for _ in range(30)) for _ in range(3)]
    cleaned = line_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    middle = " ".join(passage.split(" ")[15:40])
    # A run of one word keeps its first 160 characters, which nothing stands before.
    assert [middle in r["text"] for r in cleaned] == [True, False, False]


def test_permutation_is_complete():
    for rows in (1, 2, 3, 17, 1000):
        assert sorted(sharding.permute(np.arange(rows), rows, 7)) == list(range(rows))


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(3000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = nearest_neighbours.nearest_neighbours(table, table.where("id % 100 = 0"), 10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 270


def test_models_reach_their_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_text_may_mix_all_languages():
    random.seed(8)
    texts = {name: " ".join("".join(random.choices(letters, k=5)) for _ in range(400)) for name, letters in
             {"a": "abcdef", "b": "ghijkl", "c": "mnopqr", "d": "stuvwx"}.items()}
    counts = {name: np.bincount(language_id.trigrams([t])[1], minlength=language_id.BUCKETS) for name, t in texts.items()}
    shares = language_id.LanguageModel(counts).shares([" ".join(texts.values()), texts["b"]])
    assert (shares[0] > 0.2).all() and shares[1].round(2).tolist() == [0, 1, 0, 0]


def test_personal_data_is_replaced(spark):
    # Addresses and numbers are made up for the test.
    text = "Ask jo@mail.example.com or +1 (555) 010-9999 at 10.0.0.1, card 4111 1111 1111 1111, not 300.1.1.1."
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert row["clean_text"] == "Ask [email] or [phone] at [ip], card [card], not 300.1.1.1."


def test_names_beside_an_address_are_removed_whatever_repeats(spark):
    # Names and addresses are made up for the test.
    signed = [f"Report {k} is ready. Regards, Zelmira Quandt, zq@mail.example.com" for k in range(30)]
    copied = [f"{word} Orvokki at ok@mail.example.com" for word in ("Call", "Ask", "Meet", "Write to")] * 50
    other = [f"Report {k} is ready. Regards, call, ask, meet or write to nobody at all." for k in range(2000)]
    once = ["Regards, Tamsin, ts@mail.example.com"]
    docs = spark.createDataFrame([(t,) for t in signed + copied + other + once], "text string")
    found = personal_data.find_personal_data(docs.withColumn("source", F.col("text")))
    clean = {r["source"]: r["clean_text"] for r in found.collect()}
    assert clean[signed[3]] == "Report 3 is ready. Regards,  , [email]"
    assert clean[copied[0]] == "Call  at [email]"
    assert clean[other[0]] == other[0] and clean[once[0]] == "Regards, Tamsin, [email]"


def test_names_beside_addresses_that_occur_once_are_removed(spark):
    # Names and addresses are made up for the test.
    signed = [f"{first} Quandt sent report {k}, write to {first.lower()}.quandt@mail{k}.example.com" for k, first in enumerate(["Zelmira", "Orvo", "Tamsin", "Ilka", "Bertil"])]
    other = [f"Report {k} is ready, write to nobody at all about what was sent." for k in range(500)]
    docs = spark.createDataFrame([(t,) for t in signed + other], "text string")
    clean = {r["source"]: r["clean_text"] for r in personal_data.find_personal_data(docs.withColumn("source", F.col("text"))).collect()}
    assert clean[signed[2]] == "Tamsin  sent report 2, write to [email]"
    assert clean[other[0]] == other[0]


def test_languages_do_not_depend_on_the_place_in_a_batch():
    texts = ["a", "ab", "le chat", "der Hund", "", None, "1"]
    counts = {name: np.bincount(language_id.trigrams([t])[1], minlength=language_id.BUCKETS) for name, t in {"x": "ab ab a le", "y": "der Hund ba b"}.items()}
    model = language_id.LanguageModel(counts)
    for turn in range(len(texts)):
        moved = texts[turn:] + texts[:turn]
        assert np.array_equal(model.shares(moved), np.roll(model.shares(texts), -turn, axis=0))
    assert model.shares(["a"]).any() and not model.shares(["1"]).any()


def test_equal_vectors_go_by_id(spark):
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(7, 33)) * 1e3
    rows = [(int(i), base[i % 7].tolist()) for i in random_.permutation(700)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest_neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0"), 20).collect()
    for query in range(0, 700, 50):
        products = {i: (np.array(v) * base[query % 7]).sum() for i, v in rows if i != query}
        want = sorted(products, key=lambda i: (-products[i], i))[:20]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns and out.count() <= before, name
