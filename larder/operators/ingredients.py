"""Ingredient-side table builders and the recipe-to-product ingredient match.

Recipe ingredients come from list-like text (``["en:oats", "en:salt"]``) and
product ingredients from tag lists. Both are reduced to a
``normalized_ingredient`` by deleting every ``en:``; the match is then exact,
case- and space-sensitive equality.

The recipe side is small: a recipe list does not grow with the catalogue.
Joins against it broadcast it after checking its size, so the product side,
which does grow, is streamed without a shuffle. Past the size limit the same
joins fall back to shuffled joins, where adaptive execution splits the
partitions of hot ingredients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.expressions import ENGLISH_PREFIX, delete_all, trim_spaces

RECIPE_INGREDIENT_COLUMNS = (
    "recipe_id",
    "recipe_name",
    "recipe_url",
    "ingredient_tag",
    "normalized_ingredient",
)
PRODUCT_INGREDIENT_COLUMNS = ("record_id", "barcode", "normalized_ingredient")
MATCH_COLUMNS = (
    "recipe_id",
    "recipe_name",
    "recipe_url",
    "normalized_ingredient",
    "record_id",
    "barcode",
    "normalized_ingredient_1",
)

# Largest recipe-side input, in bytes of text, that joins broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

ING = "normalized_ingredient"


def recipe_ingredients(recipes: DataFrame, prefix: str = ENGLISH_PREFIX) -> DataFrame:
    """Split each recipe's ingredient text into one cleaned row per mention.

    Every ``[`` and ``]`` is deleted and the rest is split at every comma,
    inside quotes too. Each piece loses every double quote and is trimmed,
    giving ``ingredient_tag``; empty tags are dropped. ``normalized_ingredient``
    is the tag with every ``prefix`` deleted and nothing else changed, so
    ``en: sugar`` gives `` sugar`` and a bare ``en:`` gives an empty string.
    NULL text and ``[]`` give no row; repeated mentions are kept.
    """
    pieces = recipes.select(
        F.col("id").alias("recipe_id"),
        F.col("name").alias("recipe_name"),
        F.col("url").alias("recipe_url"),
        F.explode(F.split(F.translate("ingredients", "[]", ""), ",")).alias("piece"),
    )
    tag = trim_spaces(F.translate("piece", '"', ""))
    return (
        pieces.select("recipe_id", "recipe_name", "recipe_url", tag.alias("ingredient_tag"))
        .where(F.col("ingredient_tag") != F.lit(""))
        .select(
            "recipe_id",
            "recipe_name",
            "recipe_url",
            "ingredient_tag",
            delete_all("ingredient_tag", prefix).alias(ING),
        )
    )


def product_ingredients(barcodes: DataFrame, prefix: str = ENGLISH_PREFIX) -> DataFrame:
    """One row per ingredient tag of each staged record, groupable or not.

    ``normalized_ingredient`` is the tag with every ``prefix`` deleted and
    nothing else: no trim, no case folding, other prefixes stay. NULL and
    empty lists give no row; a NULL tag gives a NULL ingredient.
    """
    return barcodes.select(
        "record_id", "barcode", F.explode("ingredients_original_tags").alias("tag")
    ).select("record_id", "barcode", delete_all("tag", prefix).alias(ING))


def _text_bytes(df: DataFrame) -> int:
    """Bytes of text plus 16 bytes per row, measured in one pass over ``df``."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    width = sum(text[1:], text[0]) if text else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int((row["b"] or 0) + 16 * (row["n"] or 0))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """True when ``df``, measured on the data, is within ``limit_bytes``.

    Pass the rows before any ``distinct``: their size bounds the distinct
    values from above and is measured without a shuffle.
    """
    return _text_bytes(df) <= limit_bytes


def ingredient_matches(
    recipe_ing: DataFrame,
    product_ing: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Pair every recipe mention with every product mention of the same ingredient.

    An ingredient with r recipe rows and p product rows gives r * p rows;
    NULL matches nothing. ``normalized_ingredient_1`` is the product side's
    copy of the key. When the recipe side is within ``broadcast_limit_bytes``
    it is broadcast and the product side is streamed, so a hot ingredient
    costs no shuffle at all.
    """
    recipe_side = recipe_ing.select("recipe_id", "recipe_name", "recipe_url", ING).where(
        F.col(ING).isNotNull()
    )
    product_side = product_ing.select(
        "record_id", "barcode", F.col(ING).alias("product_ingredient")
    )
    if fits_broadcast(recipe_side, broadcast_limit_bytes):
        recipe_side = F.broadcast(recipe_side)
    joined = product_side.join(
        recipe_side, product_side["product_ingredient"] == recipe_side[ING]
    )
    return joined.select(
        "recipe_id",
        "recipe_name",
        "recipe_url",
        ING,
        "record_id",
        "barcode",
        F.col("product_ingredient").alias("normalized_ingredient_1"),
    )


def _mentions(recipe_ing: DataFrame) -> DataFrame:
    return recipe_ing.where(F.col(ING).isNotNull()).select(ING)


def recipe_vocabulary(recipe_ing: DataFrame) -> DataFrame:
    """Distinct non-NULL recipe ingredients."""
    return _mentions(recipe_ing).distinct()


def product_vocabulary_within(
    product_ing: DataFrame,
    recipe_ing: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Distinct product ingredients that also occur among the recipe ingredients.

    The semi-join runs before the distinct, so the product side shrinks to at
    most the size of the recipe vocabulary before anything is shuffled. The
    vocabulary is broadcast when the recipe mentions it comes from fit.
    """
    vocabulary = recipe_vocabulary(recipe_ing)
    if fits_broadcast(_mentions(recipe_ing), broadcast_limit_bytes):
        vocabulary = F.broadcast(vocabulary)
    return product_ing.select(ING).join(vocabulary, ING, "left_semi").distinct()


def unmatched_ingredients(
    recipe_ing: DataFrame,
    product_ing: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Distinct recipe ingredients that no product ingredient equals, sorted.

    Equality is exact; the empty string is a value like any other. The result
    and the matched ingredients split the recipe vocabulary with no overlap.
    """
    present = product_vocabulary_within(product_ing, recipe_ing, broadcast_limit_bytes)
    return (
        recipe_vocabulary(recipe_ing)
        .join(present, ING, "left_anti")
        .orderBy(F.col(ING).asc())
    )


def match_fanout_by_ingredient(
    recipe_ing: DataFrame,
    product_ing: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Per ingredient on both sides: recipe mentions, product mentions, match rows.

    ``match_rows`` is their product, the rows the ingredient contributes to
    ``ingredient_matches``; summed, it gives that table's size without
    building it. Product mentions are filtered to the recipe vocabulary
    (broadcast when small) and then counted with map-side partial
    aggregation, so a hot ingredient reaches the shuffle as one row per task.
    """
    recipe_counts = (
        recipe_ing.where(F.col(ING).isNotNull())
        .groupBy(ING)
        .agg(F.count(F.lit(1)).alias("recipe_mentions"))
    )
    vocabulary = recipe_counts.select(ING)
    if fits_broadcast(_mentions(recipe_ing), broadcast_limit_bytes):
        vocabulary = F.broadcast(vocabulary)
    product_counts = (
        product_ing.select(ING)
        .join(vocabulary, ING, "left_semi")
        .groupBy(ING)
        .agg(F.count(F.lit(1)).alias("product_mentions"))
    )
    return recipe_counts.join(product_counts, ING).select(
        ING,
        "recipe_mentions",
        "product_mentions",
        (F.col("recipe_mentions") * F.col("product_mentions")).alias("match_rows"),
    )
