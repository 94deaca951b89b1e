"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  All but the last return the
columns of ``documents``; the last returns the pieces of the documents with
their tokens and their places in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.llm.line_dedup import remove_repeats
from opsfabric.llm.near_duplicates import drop_near_duplicates
from opsfabric.llm.packing import pack_documents
from opsfabric.llm.personal_data import find_personal_data
from opsfabric.llm.storage import store
from opsfabric.llm.toxicity import drop_toxic
from opsfabric.sources.tables import read_table


def with_text(df: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The ``columns`` of ``df`` with the text replaced by column ``text``, and its length in ``n_chars``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with toxic passages."""
    return drop_toxic(spark, docs, folder)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that earlier documents have; documents of which nothing is left go."""
    cleaned = remove_repeats(docs)
    left = cleaned.where((F.col("removed_passages") == 0) | F.col("text").rlike(r"\S"))
    return with_text(left, docs.columns, "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and remove the terms that reveal it."""
    return with_text(find_personal_data(docs), docs.columns, "clean_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs.select("doc_id", "text"), ranks)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; every stage's result is stored and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
