"""From raw documents to training windows: toxicity, near-duplicates, repeated passages, secrets, packing.

Every stage takes and, but for the last, returns the columns of
``documents``.  Null and empty texts pass through all stages as they are
(near-duplicate removal keeps one of them) and give a window piece that
holds only the end mark.  Texts are processed whole, however long.
Repeated rows are near-duplicates of each other, so one stays.  Empty
tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetry.llm import packing, queries, repeats, secrets, simhash, toxicity
from budgetry.llm.texts import read_documents
from budgetry.sources.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity is below one half."""
    scored = toxicity.score_toxicity(docs, queries.read_table(spark, folder, "labels"), F.lit(True))
    return scored.where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.CLOSE_BITS)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occurred before."""
    return repeats.remove_repeated_passages(docs).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.mask_secrets(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows of token ids."""
    return packing.pack_documents(docs, queries.word_tokenizer(), queries.WINDOW_TOKENS, queries.DOCUMENT_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each stage's result is stored and read again."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
