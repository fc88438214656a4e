"""What teams take from the catalogue: country cuts, rejected records, nutrition and shopping lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.expressions import ENGLISH_PREFIX, delete_all
from larder.functions.ids import dense_ids
from larder.operators.ingredients import ING
from larder.operators.products import MAIN_LANGUAGE, staged_rows
from larder.sources.layers import ANALYTICAL, STAGING, read_table, write_table
from larder.sources.tables import PRODUCT_COLUMNS, select_product_columns
from larder.sources.workspace import Workspace

KEY = "logical_product_key"
COUNTRY_TABLE = "country_products"
QUARANTINE_TABLE = "quarantined_products"
# Stands before the country in the stored partition's name, which may not be empty.
_PREFIX = "country:"


def store_country_catalogs(products: DataFrame, root: str) -> None:
    """Store the products of each country in ``countries_tags`` as a catalogue of its own.

    A record is in the catalogue of every country that its list names, once. One write
    stores all catalogues and replaces the earlier ones together, so a country that no
    longer occurs is gone. Rows are dealt out by country and large countries are split.
    """
    country = F.explode(F.array_compact(F.array_distinct("countries_tags"))).alias("country")
    by_country = products.select(*PRODUCT_COLUMNS, country).select(
        *PRODUCT_COLUMNS, F.concat(F.lit(_PREFIX), "country").alias("catalog")
    )
    write_table(by_country.hint("rebalance", "catalog"), root, ANALYTICAL, COUNTRY_TABLE, ["catalog"])


def read_country_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all stored catalogues with their ``country``; a filter on it reads one."""
    stored = read_table(spark, root, ANALYTICAL, COUNTRY_TABLE)
    country = F.substring("catalog", F.lit(len(_PREFIX) + 1), F.length("catalog"))
    return stored.select(*PRODUCT_COLUMNS, country.alias("country"))


def country_catalog(spark: SparkSession, root: str, country: str) -> DataFrame:
    """One country's stored catalogue; only its files are read."""
    stored = read_table(spark, root, ANALYTICAL, COUNTRY_TABLE)
    return stored.where(F.col("catalog") == _PREFIX + country).select(*PRODUCT_COLUMNS)


def country_sizes(catalogs: DataFrame) -> DataFrame:
    """Per country: product rows, staged rows, logical products and those with several rows."""
    rows = catalogs.groupBy("country").agg(F.count("*").alias("product_rows"))
    groups = staged_rows(catalogs, carried=["country"]).groupBy("country", KEY).agg(F.count("*").alias("n"))
    keyed = F.col(KEY).isNotNull()
    sizes = groups.groupBy("country").agg(
        F.sum("n").alias("barcode_rows"),
        F.count(KEY).alias("logical_products"),
        F.count_if(keyed & (F.col("n") > 1)).alias("duplicate_groups"),
    )
    names = ("barcode_rows", "logical_products", "duplicate_groups")
    return rows.join(sizes, "country", "left").select(
        "country", "product_rows", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names]
    )


def quarantined_records(products: DataFrame) -> DataFrame:
    """The records that staging drops, whole, each with the first ``reason`` that applies."""
    has_main = F.exists("product_name", lambda n: n["lang"].eqNullSafe(MAIN_LANGUAGE))
    reason = (
        F.when(F.col("code").isNull(), "no code")
        .when(F.col("product_name").isNull(), "no names")
        .when(~has_main, "no main name")
    )
    return select_product_columns(products).withColumn("reason", reason).where("reason IS NOT NULL")


def store_quarantine(products: DataFrame, root: str) -> DataFrame:
    """Store ``quarantined_records``, replacing those of an earlier run, and read them back."""
    write_table(quarantined_records(products), root, STAGING, QUARANTINE_TABLE)
    return read_table(products.sparkSession, root, STAGING, QUARANTINE_TABLE)


def product_nutrition(barcodes: DataFrame) -> DataFrame:
    """Count, exact median, least and greatest value of each nutrient of a logical product.

    Null and NaN values do not count. Values are put in order over all tasks and
    numbered, so the middle ones are found by number and the values of a product are
    never gathered in one place, however many there are.
    """
    space = Workspace(barcodes.sparkSession, "nutrition")
    entry = F.explode("nutriments").alias("entry")
    values = (
        barcodes.where(F.col(KEY).isNotNull())
        .select(KEY, "barcode", entry)
        .select(KEY, F.col("entry.name").alias("nutrient"), F.col("entry.value").alias("value"), "barcode")
        .where("nutrient IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    )
    # The barcode lets equal values of one product lie in several tasks.
    order = [KEY, "nutrient", "value", "barcode"]
    numbered = dense_ids(values, order, "place", f"{space.path}/numbered").drop("barcode")
    first, count = F.min("place"), F.count("*")
    groups = numbered.groupBy(KEY, "nutrient").agg(
        count.alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.array_distinct(
            F.array(first + F.floor((count - 1) / 2), first + F.floor(count / 2))
        ).alias("middle"),
    )
    middle = groups.withColumn("place", F.explode("middle")).join(numbered.select("place", "value"), "place")
    result = middle.groupBy(KEY, "nutrient", "value_count", "min_value", "max_value").agg(
        F.avg("value").alias("median_value")
    )
    return space.finish(
        result.select(KEY, "nutrient", "value_count", "median_value", "min_value", "max_value")
    )


def shopping_list(recipe_ing: DataFrame, barcodes: DataFrame) -> DataFrame:
    """The healthiest product made mainly of each ingredient of each recipe.

    A product's main ingredient is the first of its tags. Its score is the least of its
    rows; the lowest score is best and none at all comes last, then the key decides.
    Ingredients that no product is made of have no product and a count of 0.
    """
    main = delete_all(F.get("ingredients_original_tags", F.lit(0)), ENGLISH_PREFIX)
    candidates = barcodes.where(F.col(KEY).isNotNull()).select(main.alias(ING), KEY, "nutriscore")
    scored = candidates.where(F.col(ING).isNotNull()).groupBy(ING, KEY).agg(F.min("nutriscore").alias("score"))
    best = scored.groupBy(ING).agg(
        F.min(F.struct(F.col("score").isNull().alias("unscored"), "score", KEY)).alias("best"),
        F.count("*").alias("candidates"),
    )
    wanted = recipe_ing.select("recipe_id", ING).distinct()
    return wanted.join(best, ING, "left").select(
        "recipe_id",
        ING,
        F.col(f"best.{KEY}").alias(KEY),
        F.col("best.score").alias("nutriscore"),
        F.coalesce("candidates", F.lit(0).cast("long")).alias("candidate_count"),
    )
