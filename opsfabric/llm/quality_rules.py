"""Document quality by weak supervision: rules vote, and their accuracies are estimated, not set.

Each rule looks at one measure of a text and votes that the document is bad
(1), good (0), or abstains (null).  Expectation-maximisation over the counts
of vote patterns (at most 3 to the number of rules) estimates how often each
rule casts each vote on good and on bad documents.  The posterior probability
of a good document then decides, instead of every rule having a veto.

Everything that touches documents is a built-in Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from opsfabric.llm.batches import free_names
from opsfabric.session import checkpoint_root
from opsfabric.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
BAD, GOOD, ABSTAINS = "1", "0", "-"

# Rule name: (measure as a share, good up to, bad from); between the two the rule abstains.
RULES: dict[str, tuple[Callable[[], Column], float, float]] = {
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), 0.02, 0.1),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.25, 0.4),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.05, 0.3),
    "capitals": (lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.15, 0.4),
    "marks": (lambda: F.col("n_marks") / F.col("n_words"), 0.05, 0.3),
    "word_length": (lambda: F.abs(F.log2(F.col("word_chars") / F.col("n_words") / 6)), 1.0, 1.5),
}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """How many of ``words`` lie in a window of ``width`` words that occurs at least twice.

    Windows are sorted by hash, so equal ones are neighbours: n log n for a
    text of n words, however repetitive it is.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))

    def repeated(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.when(i == 0, width).otherwise(F.least(x - F.get(at, i - 1), F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return bound(bound(F.sort_array(windows), repeated), covered)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the ``MEASURES`` of it as bigints; a null text counts as empty.

    ``n_capitals`` counts upper-case letters, ``n_marks`` exclamation and
    question marks, ``n_lines`` lines with a word.
    """
    rest = [docs[c] for c in docs.columns if c not in (text, *MEASURES)]
    whole, words, lines = free_names(docs, "_text", "_words", "_lines")
    source = docs.select(*rest, F.coalesce(docs[text], F.lit("")).alias(whole))
    split = source.select("*", F.array_remove(F.split(whole, BLANKS), "").alias(words),
                          F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias(lines))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": words_in_repeated_windows(F.col(words)),
        "n_lines": F.size(lines),
        "n_capitals": F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")),
        "n_marks": F.length(F.regexp_replace(whole, r"[^!?]+", "")),
    }
    return split.select(*[source[c] for c in source.columns if c != whole],
                        *[value.cast("long").alias(name) for name, value in found.items()])


def vote(rule: str) -> Column:
    """The rule's vote on a measured document."""
    value, good, bad = RULES[rule]
    return F.when(value() >= bad, BAD).when(value() <= good, GOOD).otherwise(ABSTAINS)


def fit_accuracies(patterns: list[tuple[str, int]], rounds: int = 50) -> tuple[float, list[dict[str, float]]]:
    """Prior log-odds of a good document, and each rule's log-odds of good by vote.

    ``patterns``: each combination of votes, one character a rule, with its
    number of documents.  The start takes any bad vote as a sign of a bad
    document; counts are smoothed by one document.  Abstaining says nothing.
    """
    good = {p: 0.1 if BAD in p else 0.95 for p, _ in patterns}
    prior, weights = 0.0, [{BAD: 0.0, GOOD: 0.0} for _ in RULES]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        n_good = sum(n * good[p] for p, n in patterns)
        prior = math.log((n_good + 1) / (total - n_good + 1))
        for k, weight in enumerate(weights):
            on_good = {v: 1 + sum(n * good[p] for p, n in patterns if p[k] == v) for v in weight}
            on_bad = {v: 1 + sum(n * (1 - good[p]) for p, n in patterns if p[k] == v) for v in weight}
            for v in weight:
                weight[v] = math.log(on_good[v] / sum(on_good.values())) - math.log(on_bad[v] / sum(on_bad.values()))
        for p, _ in patterns:
            odds = prior + sum(weight.get(v, 0.0) for weight, v in zip(weights, p))
            good[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return prior, weights


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the text, with its measures, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows.  ``quality``: posterior probability of a good
    document given the rules' votes (of all documents that pass the base
    check); ``kept``: it reaches ``threshold`` and the base check passes.
    An empty table stays empty; input columns of these names are replaced.
    """
    votes, = free_names(docs, "_votes")
    checkpoint_root(docs.sparkSession)
    measured = measure_texts(docs, text).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    measured = measured.withColumn(votes, F.when(~F.col("base_failed"), F.concat(*[vote(r) for r in RULES]))).checkpoint()
    patterns = measured.where(F.col(votes).isNotNull()).groupBy(votes).count().collect()
    prior, weights = fit_accuracies([(p, n) for p, n in patterns])
    odds = F.lit(prior)
    for k, weight in enumerate(weights):
        cast = F.substring(votes, k + 1, 1)
        odds = odds + F.when(cast == BAD, weight[BAD]).when(cast == GOOD, weight[GOOD]).otherwise(0.0)
    quality = F.when(F.col("base_failed"), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return measured.withColumn("quality", quality).withColumn("kept", F.col("quality") >= threshold).drop(votes)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed``, ``quality``, ``kept``."""
    return judge_quality(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
