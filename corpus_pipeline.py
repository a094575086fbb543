"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage reads what the one before it kept, as a table written in the shared folder, so a lost
executor never costs more than the stage at work. Every stage takes an empty table, nulls in any column and texts of any length; a
null text counts as an empty one. doc_ids may be null or repeat: rows are judged by their texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import byte_bpe, exact_dedup, quality_classifier, queries, simhash_dedup, source_mixing
from heatwatch.sources.tables import load_table
from heatwatch.sources.workspace import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENTS_PER_BATCH = 2000
# Pre-tokens that a worker remembers, fewer than usual: it keeps them while the other stages run.
REMEMBERED = 150_000


def in_small_batches(stage: Stage) -> Stage:
    """Hand whole documents to the Python workers in batches of some megabytes, for the rest of the session."""

    @wraps(stage)
    def staged(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)
        return stage(spark, documents, data_dir)

    return staged


@in_small_batches
def keep_good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; equal texts share their fate. Without labels all stay."""
    classifier = queries.trained_quality(documents, load_table(spark, data_dir, "labels"))
    return documents.where(quality_classifier.quality(F.col("text"), classifier) >= queries.QUALITY_THRESHOLD)


@in_small_batches
def drop_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, whatever the case of A to Z: the one with the largest doc_id."""
    return exact_dedup.without_copies(documents)


@in_small_batches
def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest doc_id, null ones last."""
    return simhash_dedup.without_near_copies(documents)


@in_small_batches
def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, at most three times; a null source is one of its own."""
    return source_mixing.mixed_documents(documents)


@in_small_batches
def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token count of every row, with digests of its ids and of what they decode to; an empty text has no token."""
    return queries.token_digests(documents, byte_bpe.Tokenizer(spark, remembered=REMEMBERED))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_copies),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    documents = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
