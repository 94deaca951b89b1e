"""Toxic passages by maximum-scoring segments.

Labelled documents give every token (a word's first letters) the log-odds of
toxic against other text, smoothed by a Dirichlet prior in proportion to the
token's overall frequency.  In toxic documents a token counts once for each
token that follows it somewhere, so copies of one text count once.  Tokens that clearly speak for toxicity score their
log-odds, all others a small loss, so a passage dense in toxic tokens is a
segment of high score.  One linear scan finds all maximal segments.  Extreme-
value theory tells how many segments as strong a harmless text of the same
length would hold by chance, which turns the best segments into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text, text_chunks
from opsfabric.llm.language_id import held_out
from opsfabric.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
# Letters of a word that make its token: inflected forms share one.
STEM = 5
# At most about this many labelled documents are learned from (a broadcast of their ids and labels).
TRAINING_DOCUMENTS = 1_000_000


def stems(text: str | None) -> list[str]:
    return [w[:STEM] for w in WORD.findall((text or "").lower())]


@dataclass
class ToxicModel:
    """Scores of toxic tokens, the loss of any other, and the extreme-value parameters."""

    scores: dict[str, float] = field(default_factory=dict)
    loss: float = 0.1
    decay: float = 1.0
    scale: float = 1.0

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments as (first word, end, score), and the number of words.

        The scan keeps a list of candidate segments, each with the running
        sum before and after it, and joins a new one to an earlier one
        whenever the stretch between them costs less than it gains.
        """
        words = stems(text)
        found: list[tuple[int, int, float, float]] = []
        total, last = 0.0, 0
        for at, score in enumerate(map(self.scores.get, words)):
            if score is None:
                continue
            before = total - self.loss * (at - last)
            total, last = before + score, at + 1
            start, low = at, before
            while found:
                k = len(found) - 1
                while k >= 0 and found[k][2] >= low:
                    k -= 1
                if k < 0 or found[k][3] >= total:
                    break
                start, low = found[k][0], found[k][2]
                del found[k:]
            found.append((start, at + 1, low, total))
        return [(a, b, high - low) for a, b, low, high in found], len(words)

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability of a toxic text, and its significant segments.

        With e chance segments expected to reach a segment's score, exp(-e)
        is the chance of none; the strongest r segments together are weighed
        by the sum of their normalised scores.
        """
        segments, words = self.segments(text)
        if not segments:
            return 0.0, []
        excess = sorted((self.decay * s - math.log(self.scale * words) for _, _, s in segments), reverse=True)
        chance, together = -math.expm1(-math.exp(min(-excess[0], 700.0))), excess[0]
        for r, x in enumerate(excess[1:], 2):
            together += x
            if x <= 0 or together <= r:
                break
            log_chance = (r - 1) * math.log(together) - together - math.lgamma(r + 1) - math.lgamma(r)
            chance = min(chance, math.exp(min(0.0, log_chance)))
        return 1.0 - chance, [s for s in segments if self.decay * s[2] > math.log(self.scale * words)]


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   label: str = "toxic", evidence: float = 40.0) -> ToxicModel:
    """Fit token scores on the documents that have a 0/1 label.

    Up to ``TRAINING_DOCUMENTS`` labels are used, picked by hash of the id
    when there are more; their number bounds the broadcast and the model.
    A token counts as toxic if its log-likelihood ratio against chance
    reaches ``evidence``.
    """
    known = labels.where(labels[label].isin(0, 1)).groupBy(labels[doc_id].alias("_id")).agg(F.max(labels[label]).alias("_toxic"))
    share = TRAINING_DOCUMENTS / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    labelled = docs.select(docs[doc_id].alias("_id"), docs[text].alias("_text")).join(F.broadcast(known), "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in text_chunks(texts):
                pairs, counts = set(), Counter()
                for t, x in zip(texts[a:b], toxic[a:b]):
                    words = stems(t)
                    if x:
                        pairs.update(zip(words, [*words[1:], ""]))
                    else:
                        counts.update(words)
                rows = [*((w, after, 0) for w, after in pairs), *((w, None, n) for w, n in counts.items())]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                                  pa.array(columns[2], pa.int64())], ["token", "after", "n"])

    counts = (labelled.select("_text", "_toxic").mapInArrow(run, "token string, after string, n long")
              .groupBy("token", "after").agg(F.sum("n").alias("n"))
              .groupBy("token").agg(F.count("after").alias("bad"), F.sum("n").alias("good")).persist())
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        counts.unpersist()
        return ToxicModel()
    # Prior: a pseudo-text of both kinds together, as long as a hundredth of the toxic text.
    weight = max(1.0, bad / 100) / (bad + good)
    prior = (F.col("bad") + F.col("good")) * weight
    a, b = F.col("bad") + prior, F.col("good") + prior
    odds = F.log(a / (bad * 1.01 - a)) - F.log(b / (good + bad / 100 - b))
    expected = (F.col("bad") + F.col("good")) * (bad / (bad + good))
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / expected)
                 + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (F.col("bad") + F.col("good") - expected))).otherwise(0))
    toxic = counts.where(F.col("bad") > 0).select("token", "good", odds.alias("odds"), ratio.alias("ratio")).where(
        (F.col("ratio") >= evidence) & (F.col("odds") > 2)).collect()
    counts.unpersist()
    model = ToxicModel({r["token"]: r["odds"] for r in toxic})
    if toxic:
        harmless = [((r["good"] + 0.5) / (good + 1), r["odds"]) for r in toxic]
        hit = min(0.5, sum(p for p, _ in harmless))

        def drift(x: float) -> float:
            return sum(p * math.exp(x * s) for p, s in harmless) + (1 - hit) * math.exp(-x * model.loss) - 1

        low, high = 0.0, 50.0 / max(s for _, s in harmless)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if drift(middle) < 0 else (low, middle)
        model.decay = max(low, 1e-3)
        model.scale = sum(p * math.exp(model.decay * s) for p, s in harmless)
    return model


def score_toxicity(docs: DataFrame, model: ToxicModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the probability ``toxicity`` and the toxic ``passages`` (first word, end, score).

    A null or empty text has probability 0 and no passages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()),
                            T.StructField("score", T.DoubleType())])
    schema = T.StructType([T.StructField("toxicity", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))])

    def work(texts):
        judged = [shared.value.judge(t) for t in texts]
        return {"toxicity": [p for p, _ in judged],
                "passages": [[{"first_word": a, "end_word": b, "score": s} for a, b, s in found] for _, found in judged]}

    return map_text(docs, text, schema, work, drop_text)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents not held out.

    Columns: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from
    ``threshold`` on) and the ``passages`` found.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out())
    scored = score_toxicity(docs, learn_toxicity(docs, labels), drop_text=True)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "passages")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic; the model learns from the labels in ``folder``."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out())
    model = learn_toxicity(docs, labels)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    return score_toxicity(keyed, model, drop_text=True).where(F.col("toxicity") < threshold).select("row.*")
