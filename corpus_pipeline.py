"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table. The result is
written as Parquet and read again as the next stage's ``docs``, so a stage never
repeats the work of those before it. All but the last return the columns of
``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import language_id, mixing, ngram_join, packing, personal_data
from larder.sources.scratch import new_scratch_path, remove_scratch
from larder.sources.workspace import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no recognisable language, and name the language where it is missing.

    A few words can belong to several languages; with a label they stay.
    """
    learned = language_id.learn_dictionaries(docs)
    found = language_id.identify_languages(docs.select(*COLUMNS), learned)
    few_words = F.col("lang").isNotNull() & (F.length("text") <= language_id.SHORT_CHARS)
    has_letters = F.col("identified.language") != language_id.UNKNOWN
    return found.where(F.col("identified.accepted") | (few_words & has_letters)).select(
        "doc_id",
        "text",
        F.coalesce("lang", "identified.language").alias("lang"),
        "source",
        "n_chars",
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one of least id.

    Rows that share an id, or have none, are rows of their own. They are told
    apart by a key, which is stored with them so that it cannot change.
    """
    space = Workspace(spark, "keyed-rows")
    keyed = space.keep(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")))
    groups = ngram_join.near_duplicate_groups(keyed, "row_key")
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(
        keyed.select("row_key", "doc_id"), "row_key"
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = members.groupBy("component_id").agg(F.min(order)["row_key"].alias("first_key"))
    copies = members.join(first, "component_id").where("row_key <> first_key").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    model = personal_data.train_span_model(docs)
    masked = personal_data.mask_personal_data(docs.select(*COLUMNS), model)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their weights.

    Rows that share an id, or have none, are repeated equally often.
    """
    mix = mixing.mix_sources(docs)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)
    taken = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(copies).cast("int").alias("copies"))
    repeated = docs.select(*COLUMNS).join(
        taken.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id"))
    )
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces.

    Tables between stages lie in the folder of ``spark.checkpoint.dir``. Each is
    removed once the next is written; the result stays for the caller to read.
    """
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES:
        path = new_scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        if written:
            remove_scratch(spark, written)
        docs, written = spark.read.parquet(path), path
    return docs
