"""Quality measures, packing, sharding and personal data against plain Python, and tables with clashing columns."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsfabric.llm import packing, personal_data, quality_rules, sharding

# Made-up texts: null, empty, blanks of all kinds, repeated lines and windows, symbols, other scripts.
TEXTS = [None, "", " \t\x0b\n", "a b c a b c", "a a a a a", "one\none \none\n\n\ntwo", "## $5 <b> | & 100%", "É é!? WORD JOINED \U0001F600 x",
         "the end of the end of the end", "x y\nx y\r\nx y", "日本語 日本語 日本語 日本語"]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_plain_ones(spark):
    random.seed(5)
    texts = TEXTS + ["".join(random.choice("ab \n#") for _ in range(random.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = quality_rules.measure_texts(docs).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in got] == [plain_measures(t) for t in texts]


def test_estimation_finds_the_bad_documents():
    random.seed(6)
    truth, votes = [], []
    for _ in range(4000):
        bad = random.random() < 0.2
        truth.append(bad)
        # Each rule is right four times in five and abstains now and then.
        votes.append("".join("-" if random.random() < 0.2 else "1" if (random.random() < 0.8) == bad else "0" for _ in quality_rules.RULES))
    prior, weights = quality_rules.fit_accuracies(list(Counter(votes).items()))
    assert all(w["1"] < 0 < w["0"] for w in weights)
    judged = [prior + sum(w.get(v, 0.0) for w, v in zip(weights, p)) < 0 for p in votes]
    assert np.mean([a == b for a, b in zip(judged, truth)]) > 0.9
    assert quality_rules.fit_accuracies([])[0] == 0.0


def plain_best_fit(lengths, capacity):
    """Room left in each bin when the longest items go first, each into the fullest bin that holds it."""
    rooms = []
    for size in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(capacity - size)
    return sorted(rooms)


@pytest.mark.parametrize("capacity", [1, 7, 64, 1000])
def test_packing_equals_plain_best_fit(capacity):
    rng = np.random.default_rng(capacity)
    for n in (0, 1, 5, 300):
        lengths = rng.integers(1, capacity + 1, n)
        bins, offsets = packing.best_fit(lengths, capacity)
        filled = Counter()
        for b, at, size in sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist())):
            assert at == filled[b]
            filled[b] += size
        assert sorted(capacity - x for x in filled.values()) == plain_best_fit(lengths.tolist(), capacity)


def test_shards_have_no_gaps_and_their_places_can_be_computed(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("id")).repartition(5)
    rows = sharding.assign_shards(df, ["id"], 7, seed=3).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} == {142, 143}
    assert all((r.shard, r.slot) == sharding.place_of(r.id, 1000, 7, 3) for r in rows)


def plain_spans(text):
    """The fixed patterns alone, read off their definition."""
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if fits(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_patterns_equal_plain_ones(spark):
    # Made-up addresses and numbers; 4111... and 5500... are public test card numbers.
    parts = ["ann.lee@mail.example.org", "a@b", "@x.y", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "5500000000000004", "+254 700 (123) 456", "+1 23", "+49", "\U0001F600", "٣٤", "and", "\n", "-", "."]
    random.seed(7)
    texts = [None, ""] + ["".join(random.choice(parts) + random.choice([" ", "", ", "]) for _ in range(random.randrange(1, 12))) for _ in range(200)]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.personal_spans if s.kind != "term"] for r in got] == [plain_spans(t) for t in texts]


def test_clashing_columns_keep_their_values(spark):
    names = ["_at", "_part", "_start", "_number", "_place", "_text", "_words", "_lines", "_votes", "_first", "_group", "clean_text"]
    docs = spark.createDataFrame([(i, "some words " * i, *[f"{n}{i}" for n in names]) for i in range(4)], ["doc_id", "text", *names])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [sharding.assign_shards(docs, ["doc_id"], 2), quality_rules.judge_quality(docs), packing.pack_documents(docs, ranks), personal_data.find_personal_data(docs)]
    for df in results:
        assert len(set(df.columns)) == len(df.columns)
        for row in df.collect():
            assert all(row[n] == f"{n}{row.doc_id}" for n in names[:-1])
    # The one name that an operator gives itself holds its own result.
    assert {r.clean_text for r in results[-1].collect()} == {"some words " * i for i in range(4)}
