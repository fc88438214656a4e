"""Readers for the two raw inputs: the product export and the recipe list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The product columns that the later jobs read, in the order the raw layer keeps
# them. Every other column of the export is dropped at load.
PRODUCT_COLUMNS = (
    "brands",
    "code",
    "data_quality_errors_tags",
    "food_groups_tags",
    "ingredients_original_tags",
    "nutriments",
    "nutriscore_score",
    "product_name",
)

# Recipe list columns and their types, as in the CSV header.
RECIPE_COLUMNS = (("id", "bigint"), ("name", "string"), ("url", "string"), ("ingredients", "string"))
RECIPES_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RECIPE_COLUMNS)


# Text that the CSV reader takes as NULL besides an empty unquoted field.
NULL_MARKER = "\u0000"


def select_product_columns(products: DataFrame) -> DataFrame:
    """Keep the eight used product columns, values unchanged; fail if one is missing."""
    missing = [c for c in PRODUCT_COLUMNS if c not in products.columns]
    if missing:
        raise ValueError(f"product export lacks required columns: {', '.join(missing)}")
    return products.select(*PRODUCT_COLUMNS)


def load_products(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet product export, keeping only the eight used columns.

    No rows are filtered: the export is taken to be cut to the wanted market
    already. Column pruning reaches the Parquet reader, so the dropped columns
    are never decoded.
    """
    return select_product_columns(spark.read.parquet(path))


def load_recipes(
    spark: SparkSession,
    path: str,
    schema: str | None = RECIPES_SCHEMA,
    multiline: bool = True,
) -> DataFrame:
    """Read a recipe CSV with a header line and doubled-quote escaping.

    The ingredient list is quoted text such as ``"[""en:oats"", ""en:salt""]"``;
    with the doubled quote as the escape it is read whole instead of being cut
    at its first inner comma. An empty unquoted field is NULL and ``""`` is an
    empty string. ``multiline`` allows line ends inside quoted fields; it makes
    each file one read task, which suits a recipe list of bounded size. Pass
    ``schema=None`` to infer column types instead. Malformed lines, and a header
    whose names are not those of the schema in its order, fail the read.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multiline).option("mode", "FAILFAST")
    # Spark reads both an empty unquoted field and "" as NULL unless the NULL
    # marker is some other text; U+0000 never occurs in recipe text, so only
    # the unquoted empty field becomes NULL and "" stays an empty string.
    reader = reader.option("nullValue", NULL_MARKER)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        # Otherwise columns would be taken by place, whatever the header says.
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def load_recipes_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a recipe list stored as Parquet, with the CSV reader's columns and types."""
    recipes = spark.read.parquet(path)
    return recipes.select(*[F.col(name).cast(kind).alias(name) for name, kind in RECIPE_COLUMNS])
