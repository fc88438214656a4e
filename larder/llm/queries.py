"""Each operator over the whole table of a folder that holds ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    language_id,
    license_scan,
    mixing,
    ngram_join,
    packing,
    passage_dedup,
    personal_data,
    spot_signatures,
    token_counts,
    toxicity,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned without every fourth document by id hash."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = language_id.learn_dictionaries(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), learned)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        F.col("identified.score").alias("score"),
        F.col("identified.accepted").alias("accepted"),
    )


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike fingerprints stay when a quarter of a text changes."""
    return spot_signatures.compare_with_edits(_documents(spark, folder))


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and mentions of every text."""
    found = license_scan.scan_licenses(_documents(spark, folder).select("doc_id", "text"))
    notices, all_found = F.col("licenses.notices"), F.col("licenses.detections")

    def labels(*lists) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")

    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(notices).cast("long").alias("n_base"),
        F.array_min(notices["start"]).cast("long").alias("first_word"),
        F.array_max(notices["start"]).cast("long").alias("last_word"),
        labels(notices["label"]).alias("base_labels"),
        labels(notices["label"], all_found["label"]).alias("labels"),
        F.coalesce(F.array_max(all_found["score"]), F.lit(0.0)).alias("score"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document already has."""
    return passage_dedup.repeated_passages(_documents(spark, folder))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(_documents(spark, folder)).drop("source")


def find_personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    documents = _documents(spark, folder)
    model = personal_data.train_span_model(documents)
    found = personal_data.find_personal_data(documents.select("doc_id", "text"), model)
    exact = F.col("personal.exact")

    def told(spans) -> F.Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> F.Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(told(exact), 256).alias("base_sha256"),
        told(F.col("personal.all")).alias("spans"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and whether they exceed a short context of 512."""
    counted = token_counts.count_tokens(_documents(spark, folder))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word 5-grams."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder))


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every text is, learned without every fifth document by id hash."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    found = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    score = F.col("toxicity.score")
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"),
    )
