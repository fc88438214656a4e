"""A catalogue kept current by a stream of edited records.

The catalogue shows the newest record of each barcode. Which one is newest does not
depend on the order of arrival, so updates are only stored as they come, reduced to
the newest of each batch, and weighed against the catalogue when it is read.
``fold_updates`` merges them into the stored catalogue now and then, so that readers
do not meet an ever longer list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.products import MAIN_LANGUAGE
from larder.sources.layers import ANALYTICAL, read_table, table_path, write_table

CURRENT = "current_products"
UPDATES = "product_updates"
# In order of weight: the greatest struct of these is the newest record.
VERSION_FIELDS = ("edited_t", "from_update", "brands", "main_name", "nutriscore_score")


def record_versions(products: DataFrame, from_update: bool) -> DataFrame:
    """``code`` and ``version`` of each record; records with a null or empty code are left out.

    The edit time is ``last_modified_t``, or ``created_t`` where that is null. The main
    name is the text of the first ``product_name`` entry in the main language.
    """
    main = F.get(F.filter("product_name", lambda n: n["lang"] == MAIN_LANGUAGE), F.lit(0))
    version = F.struct(
        F.coalesce("last_modified_t", "created_t").alias("edited_t"),
        F.lit(from_update).alias("from_update"),
        "brands",
        main["text"].alias("main_name"),
        "nutriscore_score",
    )
    return products.where(F.col("code") != "").select("code", version.alias("version"))


def newest(versions: DataFrame) -> DataFrame:
    """The greatest version of each code: newest first, then updates, then by value, nulls last.

    Tasks reduce their own rows first, so a code with many records costs no more than others.
    """
    return versions.groupBy("code").agg(F.max("version").alias("version"))


def store_catalog(products: DataFrame, root: str) -> None:
    """Store the newest record of each code as the catalogue that updates apply to."""
    write_table(newest(record_versions(products, from_update=False)), root, ANALYTICAL, CURRENT)


def take_updates(updates: DataFrame, root: str, checkpoint: str) -> None:
    """Store what the stream ``updates`` has to offer, then return.

    ``checkpoint`` remembers what was taken, so that a later call goes on from there. A
    batch that is repeated after a failure replaces itself, and records that are
    delivered again are no newer than those stored.
    """
    folder = table_path(root, ANALYTICAL, UPDATES)

    def store(batch: DataFrame, number: int) -> None:
        newest(batch).write.mode("overwrite").parquet(f"{folder}/batch={number}")

    query = (
        record_versions(updates, from_update=True)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _versions(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Catalogue and updates not yet folded into it, and the number of the last batch."""
    stored = read_table(spark, root, ANALYTICAL, CURRENT)
    folded = -1
    if "folded_batch" in stored.columns:
        folded = stored.agg(F.max("folded_batch")).first()[0]
        folded = -1 if folded is None else folded
    stored = stored.select("code", "version")
    folder = table_path(root, ANALYTICAL, UPDATES)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return stored, folded
    # The batch is part of the path, so folded batches are not even opened.
    waiting = spark.read.schema(stored.schema.add("batch", "long")).parquet(folder)
    last = waiting.select("batch").where(F.col("batch") > folded).agg(F.max("batch")).first()[0]
    fresh = waiting.where((F.col("batch") > folded) & (F.col("batch") <= (folded if last is None else last)))
    return stored.unionByName(fresh.drop("batch")), folded if last is None else last


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row for each code: its newest record in the catalogue or its updates."""
    versions, _ = _versions(spark, root)
    return newest(versions).select("code", *[F.col(f"version.{name}").alias(name) for name in VERSION_FIELDS])


def fold_updates(spark: SparkSession, root: str) -> None:
    """Merge the stored updates into the stored catalogue, which is replaced in one step."""
    versions, last = _versions(spark, root)
    write_table(newest(versions).withColumn("folded_batch", F.lit(last).cast("long")), root, ANALYTICAL, CURRENT)
