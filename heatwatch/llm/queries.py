"""One job per corpus operation, from the stored tables of a data folder to its result table.

Models learn from a fixed part of the documents, told by a checksum of doc_id; the rest is held out,
and the results say which is which, so that accuracy can be measured on what no model has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import (
    byte_bpe,
    exact_dedup,
    html_extraction,
    language_id,
    license_scan,
    personal_data,
    quality_classifier,
    simhash_dedup,
    source_mixing,
    substring_dedup,
)
from heatwatch.sources.tables import load_table

QUALITY_THRESHOLD = 0.3


def checksum_is(parts: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known language."""
    documents = load_table(spark, data_dir, "documents")
    model = language_id.fit(documents.where(~checksum_is(4, 2)))
    found = documents.select("doc_id", checksum_is(4, 2).alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def trained_quality(documents: DataFrame, labels: DataFrame) -> quality_classifier.Classifier | None:
    """A quality classifier from four fifths of the labelled documents."""
    learned = labels.where(~checksum_is(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.fit(documents, learned)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    documents = load_table(spark, data_dir, "documents")
    classifier = trained_quality(documents, load_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", checksum_is(5, 0).alias("held_out"), quality_classifier.quality(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.copy_groups(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    mix = source_mixing.mix(load_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it is in."""
    return simhash_dedup.near_copy_groups(load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that also stand earlier."""
    kept = substring_dedup.without_repeats(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.main_text(load_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain finds, their digest, and all spans."""
    found = personal_data.personal_spans(load_table(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind.name) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def token_digests(documents: DataFrame, tokenizer: byte_bpe.Tokenizer) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return documents.select("doc_id", tokenizer.digests(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all stored documents."""
    return token_digests(load_table(spark, data_dir, "documents"), byte_bpe.Tokenizer(spark))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: the certain phrases' places, and all labels.

    score is the largest share of a notice found in the text, 0 without any.
    """
    documents = load_table(spark, data_dir, "documents")
    found = documents.select("doc_id", license_scan.licenses(F.col("text"), license_scan.fit(documents)).alias("x")).select("doc_id", "x.*")
    found = found.withColumn("base", F.filter("places", lambda p: p["whole"]))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"),
        F.array_max(F.col("base")["start"]).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"),
    )
