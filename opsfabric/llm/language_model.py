"""Scores of texts by a language model that mixes contexts and learns from the whole corpus.

A text is a sequence of lower-case words, each with a blank after it, and an end
mark.  Every letter of it is spelled by yes-or-no choices, few for common letters.
Several predictors look up how often a choice was yes after the same context, the
last two, three, four or six letters, in all learned texts.  Their log-odds are
added with weights, and each block of letters refines the weights after it was scored.

The chance of a word, so spelled, is then mixed with how often the corpus has the
word, how often the text had it so far, and what followed the same word further up.

Word counts grow with the corpus and are never held in one place.  Documents are
dealt into batches, and each batch fetches the counts of its own words only.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from opsfabric.llm.batches import text_chunks
from opsfabric.llm.storage import store
from opsfabric.sources.tables import read_table

# Bytes of text in a batch; bounds the memory of a task.
BATCH_BYTES = 8_000_000
# Letters that each predictor's context has, and counters of each predictor.
ORDERS = (2, 3, 4, 6)
PREDICTORS, SLOT_BITS = len(ORDERS), 19
SLOTS = 1 << SLOT_BITS
# Counters that travel together, and tasks whose counters are added up at once.
SLICE, TOGETHER = 8192, 256
# Different cases counted at once, and those scored between two refinements of the weights.
COUNT_CASES, BLOCK_CASES = 1 << 19, 1 << 16
# The size of a refinement's step.
STEP = 0.3
# What stands before a text, a byte that no text has, and after its last word.
BEFORE, LAST = b"\xff" * 8, b"\n"
# Letters from common to rare in European languages; they only decide how few choices spell a letter.
COMMON = b" eaintrsoldhucmpgfbvwykz.,\xc3\xd0\xd1-\n0123456789jxq"
# Words whose keys are made at once.
HASHED_WORDS = 65536
END = np.uint64(0)
MIX = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the tenth of documents that the model doesn't learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


class Words:
    """The words of some texts: where they lie in ``buffer``, whose they are and a 64-bit key of each."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() + b" " for t in texts]
        self.buffer = np.frombuffer(b" " + b"".join(parts).lower(), np.uint8)
        blank = (self.buffer == 32) | ((self.buffer >= 9) & (self.buffer <= 13))
        self.starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        self.sizes = np.flatnonzero(~blank[:-1] & blank[1:]) + 1 - self.starts
        self.owner = np.cumsum([1] + [len(p) for p in parts]).searchsorted(self.starts, "right") - 1
        powers, sums = np.multiply.accumulate(np.full(self.sizes.max(initial=1), MIX)), [np.zeros(0, np.uint64)]
        for at in range(0, len(self.starts), HASHED_WORDS):
            which = np.arange(at, min(at + HASHED_WORDS, len(self.starts)))
            letters, place, _ = self.letters(which)
            sums.append(np.add.reduceat((letters + np.uint64(1)) * powers[place], np.cumsum(self.sizes[which]) - self.sizes[which]))
        sums = np.concatenate(sums)
        self.keys = np.maximum((sums ^ (sums >> np.uint64(29))) * MIX, np.uint64(1))

    def letters(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the given words in a row, the place of each in its word, and the word's number."""
        sizes = self.sizes[words]
        number = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.buffer[np.repeat(self.starts[words], sizes) + place].astype(np.uint64), place, number


def letter_choices() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman code of all bytes that texts have: the number of choices for each, and by depth the node and the choice."""
    ranks = {letter: rank for rank, letter in enumerate(COMMON)}
    heap = [(0.87 ** ranks.get(letter, 40), letter, [letter]) for letter in range(255)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    for node in range(256, 510):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        for choice, (_, _, letters) in enumerate((low, high)):
            for letter in letters:
                paths[letter].append((node, choice))
        heapq.heappush(heap, (low[0] + high[0], node, low[2] + high[2]))
    sizes = np.array([len(p) for p in paths])
    nodes, choices = np.zeros((sizes.max(), 256), np.uint32), np.zeros((sizes.max(), 256), np.uint8)
    for letter, path in enumerate(paths):
        for depth, (node, choice) in enumerate(reversed(path)):
            nodes[depth, letter], choices[depth, letter] = node * 0x9E3779B1 & 0xFFFFFFFF, choice
    return sizes, nodes, choices


SIZES, NODES, CHOICES = letter_choices()


def spelled(texts: list[str | None], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the texts in a row, and a number for each that holds the letters before it, latest first, itself and ``learned``.

    What stands before a text is among the letters, but no choices spell it.
    """
    parts = [BEFORE + b" ".join([*(t or "").encode().lower().split(), LAST]) for t in texts]
    buffer = b"".join(parts)
    letters = np.frombuffer(buffer, np.uint8)[len(BEFORE):]
    # Any eight letters in a row are read as one number, whose highest byte is the last letter.
    cases = np.ndarray(len(letters), "<u8", buffer, strides=(1,)) & np.uint64(2**64 - 2**(64 - 8 * ORDERS[-1]))
    cases |= letters.astype(np.uint16) << np.uint16(8)
    cases |= np.repeat(learned.astype(np.uint8), [len(p) for p in parts])[len(BEFORE):]
    return letters, cases


def spelled_choices(cases: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The choices that spell the letters of ``cases``, by depth: whose they are, their values, and the counters of each predictor."""
    hashed = np.array([(cases >> np.uint64(64 - 8 * k)) * MIX >> np.uint64(32) for k in ORDERS]).astype(np.uint32)
    codes, which = (cases >> np.uint64(8) & np.uint64(255)).astype(np.intp), np.arange(len(cases))
    for depth in range(len(NODES)):
        more = np.flatnonzero(SIZES.take(codes) > depth)
        if len(more) < len(codes):
            hashed, codes, which = hashed.take(more, axis=1), codes.take(more), which.take(more)
        yield depth, which, CHOICES[depth].take(codes), (hashed + NODES[depth].take(codes)) * np.uint32(0x85EBCA77) >> np.uint32(32 - SLOT_BITS)


def count_spelling(texts: list[str | None]) -> np.ndarray:
    """How often each counter saw a no and a yes in all letters of the texts."""
    counts = np.zeros((PREDICTORS, 2 * SLOTS), np.int64)
    cases, times = np.unique(spelled(texts, np.ones(len(texts), bool))[1], return_counts=True)
    for first in range(0, len(cases), COUNT_CASES):
        part = slice(first, first + COUNT_CASES)
        seen = [(slots * np.uint32(2) + choice, times[part].take(which)) for _, which, choice, slots in spelled_choices(cases[part])]
        number = np.concatenate([n for _, n in seen]).astype(np.float64)
        for k in range(PREDICTORS):
            counts[k] += np.bincount(np.concatenate([at[k] for at, _ in seen]), number, 2 * SLOTS).astype(np.int64)
    return counts


def log_odds(counts: np.ndarray) -> np.ndarray:
    """What each counter predicts: as it is, and without one no or one yes that it saw."""
    no, yes = counts.reshape(PREDICTORS, SLOTS, 2).astype(np.float32).transpose(2, 0, 1)
    odds = np.zeros((PREDICTORS, SLOTS, 4), np.float32)
    for i, (less_no, less_yes) in enumerate([(0, 0), (1, 0), (0, 1)]):
        odds[:, :, i] = np.log((np.maximum(yes - less_yes, 0) + 0.2) / (np.maximum(no - less_no, 0) + 0.2))
    return odds.reshape(PREDICTORS, -1)


def spell(texts: list[str | None], learned: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log of the chance of each word after all that stands before it in its text, and of each text's end.

    Texts marked ``learned`` are among the counted ones, so each letter is taken
    off the counts that predict it, and they refine the weights of later blocks.
    """
    letters, every = spelled(texts, learned)
    # Equal letters after equal ones have the same chance, which is worked out once.
    inverse, cases = pd.factorize(every)
    times = np.bincount(inverse, minlength=len(cases))
    # One set of weights where the longest context is new, one where it was seen.
    weights = np.full((len(NODES), 2, PREDICTORS), 0.3, np.float32)
    chances, blocks = np.zeros(len(cases), np.float32), math.ceil(len(cases) / BLOCK_CASES)
    for block in range(blocks):
        here, number = cases[block::blocks], times[block::blocks].astype(np.float32)
        teachers, total = number * (here & np.uint64(1)).astype(np.float32), np.zeros(len(here), np.float32)
        for depth, which, choice, slots in spelled_choices(here):
            teacher, choice = teachers.take(which), choice.astype(np.float32)
            at = slots * np.uint32(4) + ((choice + 1) * (teacher > 0)).astype(np.uint32)
            told = np.empty(at.shape, np.float32)
            for k in range(PREDICTORS):
                odds[k].take(at[k], out=told[k], mode="clip")
            seen = (told[-1] != 0).astype(np.float32)
            new_context, old_context = weights[depth] @ told
            mixed = np.minimum(np.maximum(new_context + seen * (old_context - new_context), -12), 12)
            yes = 1 / (1 + np.exp(-mixed))
            total[which] += np.log(np.abs(1 - choice - yes))
            error, bend, squares = (choice - yes) * teacher, yes * (1 - yes) * teacher, told * told
            for i, share in enumerate((1 - seen, seen)):
                weights[depth, i] += STEP * (told @ (error * share)) / (squares @ (bend * share) + 20)
        chances[block::blocks] = total
    ends = np.flatnonzero((letters == 32) | (letters == LAST[0]))
    tokens = np.add.reduceat(chances.take(inverse), np.append(0, ends[:-1] + 1)[:len(ends)], dtype=np.float64)
    last = letters[ends] == LAST[0]
    return tokens[~last], tokens[last]


def earlier_equal(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, int)
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return out


def count_batch(table: pa.Table) -> pa.Table:
    """Words of one batch with their number in learned texts."""
    learn = np.array(table["learn"].to_pylist(), bool)
    words = Words(table["text"].to_pylist())
    keys, inverse = np.unique(words.keys, return_inverse=True)
    n = np.bincount(inverse, learn[words.owner], len(keys)).astype(np.int64)
    return pa.table({"batch": np.full(len(keys) + 1, table["batch"][0].as_py()),
                     "key": np.append(keys.view(np.int64), END.view(np.int64)), "n": np.append(n, learn.sum())})


def learn_spelling(texts: DataFrame) -> np.ndarray:
    """Spelling counts of all ``texts``: each task counts its own, and they are added up slice by slice, ``TOGETHER`` tasks at once."""
    schema = "task long, key long, counts array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PREDICTORS, 2 * SLOTS), np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for a, b in text_chunks(rows):
                total += count_spelling(rows[a:b])
        if total.any():
            slices = total.reshape(-1, SLICE)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slices), TaskContext.get().partitionId())), pa.array(np.arange(len(slices))),
                                              pa.array(list(slices), pa.list_(pa.int64()))], ["task", "key", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, SLICE).sum(axis=0)
        return pa.table({"task": [table["task"][0].as_py() // TOGETHER], "key": [table["key"][0].as_py()], "counts": [total]})

    counts = texts.mapInArrow(count, schema)
    for _ in range(2):
        counts = counts.groupBy("key", F.floor(F.col("task") / TOGETHER)).applyInArrow(add, schema)
    total = np.zeros((PREDICTORS * 2 * SLOTS // SLICE, SLICE), np.int64)
    made = counts.select("key", "counts").toArrow()
    for key, row in zip(made["key"].to_pylist(), made["counts"]):
        total[key] += row.values.to_numpy()
    return total.reshape(PREDICTORS, -1)


class Scorer:
    """Scores the texts of a batch from the counts of its words and the corpus totals."""

    def __init__(self, tokens: int, types: int, odds: np.ndarray):
        self.tokens, self.types, self.odds = tokens, types, odds

    def score(self, texts: list[str | None], learn: np.ndarray, known: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        words, n_texts = Words(texts), len(texts)
        order = np.argsort(known["key"])
        table, totals = known["key"][order], known["n"][order]

        def look_up(keys):
            at = np.minimum(table.searchsorted(keys), len(table) - 1) if len(table) else np.zeros(len(keys), int)
            return np.where(table[at] == keys, totals[at], 0) if len(table) else at

        unique, inverse = np.unique(words.keys, return_inverse=True)
        n, end = look_up(unique), look_up(np.array([END]))[0]
        spelling, ending = [np.exp(c) for c in spell(texts, learn, self.odds)]
        smooth = math.log10(self.tokens + 0.1 * (self.types + 1))
        tokens = np.bincount(words.owner, minlength=n_texts) + 1
        base = np.bincount(words.owner, np.log10(n + 0.1)[inverse], n_texts) + math.log10(end + 0.1) - tokens * smooth

        # Learned texts must not vouch for their own words where they tell how far a prediction is trusted.
        shares = np.array([n[inverse], n[inverse] - learn[words.owner]]) / max(self.tokens, 1)
        teacher = learn[words.owner].astype(float)
        common = self.trust(np.zeros(len(inverse), np.int64), shares[1], spelling, teacher)[0]
        corpus = common * shares + (1 - common) * spelling
        # First what the text said so far, then what followed the same word in it.
        before = np.append(0, inverse[:-1] + 1)[:len(inverse)]
        before[np.append(True, words.owner[1:] != words.owner[:-1])[:len(inverse)]] = 0
        chance = self.recall(words.owner, inverse, corpus, teacher)
        _, context = np.unique(words.owner * (len(unique) + 1) + before, return_inverse=True)
        chance = self.recall(context, inverse, chance, teacher)[0]
        last = common * end / max(self.tokens, 1) + (1 - common) * ending
        score = np.bincount(words.owner, np.log10(np.maximum(chance, 1e-300)), n_texts) + np.log10(last)
        return {"n_tokens": tokens, "n_known": np.bincount(words.owner, n[inverse] > 0, n_texts).astype(np.int64) + int(end > 0),
                "base_score": base, "score": score}

    @staticmethod
    def trust(gate: np.ndarray, share: np.ndarray, chance: np.ndarray, teacher: np.ndarray) -> np.ndarray:
        """For each gate, how far ``share`` is trusted against ``chance``, as the ``teacher`` words tell."""
        trust = np.full(20, 0.2)
        for _ in range(4):
            credit = trust[gate] * share
            credit /= np.maximum(credit + (1 - trust[gate]) * chance, 1e-300)
            trust = (np.bincount(gate, credit * teacher, 20) + 0.1) / (np.bincount(gate, teacher, 20) + 1)
        return trust

    def recall(self, context: np.ndarray, word: np.ndarray, chance: np.ndarray, teacher: np.ndarray) -> np.ndarray:
        """Mixes in the share of each word among those that followed equal contexts before; ``teacher`` words tell how far that is trusted.

        ``chance`` has the chances by the other predictions, and those to compare with for the teachers.
        """
        seen = earlier_equal(context)
        same = earlier_equal(context.astype(np.uint64) * np.uint64(word.max(initial=0) + 1) + word.astype(np.uint64))
        repeat = same / np.maximum(seen, 1)
        # Trust depends on how often the context was seen, and on whether it was right just before.
        gate = np.minimum(np.log2(seen + 1).astype(np.int64), 9) + 10 * np.append(False, same[:-1] > 0)[:len(same)]
        trust = self.trust(gate, repeat, chance[1], teacher)
        return np.where(seen > 0, trust[gate] * repeat + (1 - trust[gate]) * chance, chance)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``docs`` without the text, scored by a model of the rows where ``learn`` holds.

    New columns: ``n_tokens`` (words and the end mark), ``n_known`` (those
    that learned texts have), ``train_tokens``, ``base_score`` (log10 of the
    chance by smoothed word counts alone), ``score`` (by the model) and
    ``bits_per_byte``.  A null text counts as empty; an empty table gives none.
    """
    names = [c for c in docs.columns if c != text]
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    batches = max(1, math.ceil(size / BATCH_BYTES))
    row = F.struct(*[docs[c] for c in names]) if names else F.struct(F.lit(1).alias("_"))
    rows = docs.select(row.alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), docs[text].alias("text"))
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("row", "text"), F.lit(batches)))
    met = store(rows.select("batch", "learn", "text").groupBy("batch").applyInArrow(count_batch, "batch long, key long, n long"), "word-counts")

    odds = log_odds(learn_spelling(docs.where(learn).select(docs[text])))
    totals = store(met.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("batch").alias("batches")), "word-totals")
    tokens, types = totals.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer(tokens, types, odds))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                         F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_bytes")).schema

    def score(asked: pa.Table, known: pa.Table) -> pa.Table:
        texts, learned = asked["text"].to_pylist(), np.array(asked["learn"].to_pylist(), bool)
        made = scorer.value.score(texts, learned, {"key": known["key"].to_numpy().view(np.uint64), "n": known["n"].to_numpy()})
        out = pa.table({"row": asked["row"], **made})
        return out.append_column("n_bytes", pa.array([len((t or "").encode()) for t in texts], pa.int64()))

    answers = totals.where("n > 0").select(F.explode("batches").alias("batch"), "key", "n")
    scored = rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    bits = -F.col("score") / math.log10(2) / F.greatest("n_bytes", F.lit(1))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).withColumn("bits_per_byte", bits).select(
        *[F.col("row")[c].alias(c) for c in names if c not in made], *made)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those not held out.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score``, ``bits_per_byte``.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = score_texts(docs, ~held_out() & F.col("doc_id").isNotNull())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
