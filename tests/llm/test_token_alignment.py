"""Token alignment against public tokenizers and a plain loop over bytes."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from opsfabric.llm import token_alignment
from opsfabric.sources.tables import read_table

# Made-up texts: null, empty, blanks, characters of several tokens, long runs, special tokens as plain text, copies.
TEXTS = [None, "", " ", "\n\n  x", "The quick brown fox", "The quick brown fox", "é日本😀 ünï\x00‍", "a" * 300 + " " * 77 + "=" * 99,
         "<|endoftext|> </s> <unk>", "has ▁ in it", "Straße, Größe.\r\n\tÇa va?", "1234567 12.5%", "ﬁ Ａ½"]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and b"".join(bytes_b) != b" " + text.encode():
            ids_a = ids_b = bytes_b = []
        ends = {}
        total = 0
        for j, x in enumerate(bytes_b):
            total += len(x)
            ends[total] = j + 1
        groups, at_a, at_b, total = [], 0, 0, 0
        for i, token in enumerate(ids_a):
            total += token_size(a, token)
            if total in ends:
                groups.append((ids_a[at_a:i + 1], ids_b[at_b:ends[total]]))
                at_a, at_b = i + 1, ends[total]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        counts.update(links.keys())
        rows.append((ids_a, ids_b, groups, links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(len(ids_a), len(ids_b), len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
             sum(n * counts[p] for p, n in links.items()),
             hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups).encode()).hexdigest() if ids_a else "")
            for ids_a, ids_b, groups, links in rows]


def token_size(tokenizer, token):
    # In byte-level vocabularies every character of an entry stands for one byte.
    return len(tokenizer.id_to_token(token))


@pytest.fixture(scope="module")
def folder_of(spark, tmp_path_factory):
    def write(texts):
        folder = tmp_path_factory.mktemp("documents")
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        return str(folder)
    return write


def test_alignment_equals_a_plain_one(spark, folder_of):
    got = token_alignment.document_token_alignment(spark, folder_of(TEXTS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(TEXTS)


def test_empty_table_and_given_documents(spark, folder_of, odd):
    assert token_alignment.document_token_alignment(spark, folder_of([])).count() == 0
    rows = read_table(spark, odd, "documents", ["text"]).collect()
    texts = [r.text for r in rows if r.text is None or len(r.text) < 5000][:200]
    got = token_alignment.document_token_alignment(spark, folder_of(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts)
