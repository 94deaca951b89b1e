"""The language model's counts against plain ones, and what its scores tell apart."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from opsfabric.llm import language_model
from opsfabric.sources.tables import read_table

# Made-up texts: null, empty, blank, odd characters, one long word, repeats, equal rows.
TEXTS = [None, "", " \n\t\x0b", "The cat and THE hat", "the cat and the hat\r\nÉté été", "x" * 5000, "😀\x00 a b",
         "the dog sat on the mat. " * 40, "the dog sat on the mat. " * 40] * 3


@pytest.fixture(scope="module")
def folder_of(spark, tmp_path_factory):
    def write(texts):
        folder = tmp_path_factory.mktemp("documents")
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        return str(folder)
    return write


def plain_scores(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for row, out in zip(words, held) if not out for w in row)
    total = counts.total()
    return [(out, len(row), sum(counts[w] > 0 for w in row), total,
             sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in row)) for row, out in zip(words, held)]


def same(got, texts):
    assert len(got) == len(texts)
    for row, want in zip(got, plain_scores(texts)):
        assert tuple(row)[1:5] == want[:4]
        assert row.base_score == pytest.approx(want[4], rel=1e-9)
        assert math.isfinite(row.score) and row.score < 0


@pytest.mark.parametrize("batch_bytes", [2000, 12_000_000])
def test_counts_equal_plain_ones(spark, folder_of, monkeypatch, batch_bytes):
    monkeypatch.setattr(language_model, "BATCH_BYTES", batch_bytes)
    same(language_model.document_scores(spark, folder_of(TEXTS)).orderBy("doc_id").collect(), TEXTS)


def test_empty_table(spark, folder_of):
    assert language_model.document_scores(spark, folder_of([])).count() == 0


def test_given_documents_are_likelier_than_shuffled_letters(spark, odd, folder_of):
    rows = [r.text for r in read_table(spark, odd, "documents", ["text"]).collect()]
    random = np.random.default_rng(5)
    mixed = ["".join(random.permutation(list(t))) for t in rows if t and 500 < len(t) < 3000][:50]
    got = language_model.document_scores(spark, folder_of(rows + mixed)).orderBy("doc_id").collect()
    same(got, rows + mixed)
    prose, noise = [np.median([r.bits_per_byte for r in part if r.held_out and r.n_tokens > 50]) for part in (got[:len(rows)], got[len(rows):])]
    assert prose < 2.4 < noise


def test_chances_of_spellings_add_up_to_one_at_most():
    odds = language_model.log_odds(language_model.count_spelling(["ab", "abc", "b", "bca"]))
    # Each word once, in a text of its own; capitals would be read as small letters.
    every = [chr(a) for a in range(33, 128) if chr(a).islower() or not chr(a).isalpha()]
    asked = every + [a + b for a in every for b in every]
    words, ends = language_model.spell(asked, np.zeros(len(asked), bool), odds)
    assert len(words) == len(ends) == len(asked)
    assert 0.2 < np.exp(words).sum() <= 1 + 1e-4


def test_words_are_likelier_after_what_learned_texts_have_before_them(spark):
    # Made-up texts; the last two have the same words, and only the first of them in a learned order.
    rows = [(i, f"the silver kettle {i}") for i in range(200)] + [(200, "silver kettle"), (201, "kettle silver")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id < 200).where("doc_id >= 200").collect()}
    assert got[200].base_score == pytest.approx(got[201].base_score)
    assert got[200].score > got[201].score + 1
