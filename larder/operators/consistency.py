"""Reports on how well brand-and-name keys and the exports hold together.

They test the design question behind logical products from other angles: a
barcode that lands in several logical products means the key splits a real
product; many raw brand spellings under one key show how much normalization
merges; ingredient coverage per recipe shows how far recipes can be served
from the catalogue; and barcode changes between two exports show what a
refresh replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.expressions import rounded_percentage
from larder.operators.ingredients import (
    BROADCAST_LIMIT_BYTES,
    ING,
    product_vocabulary_within,
)


def _keyed(barcodes: DataFrame) -> DataFrame:
    return barcodes.where(F.col("logical_product_key").isNotNull())


def barcode_collisions(barcodes: DataFrame) -> DataFrame:
    """Barcodes whose keyed staged rows fall into more than one logical product.

    Columns: ``barcode``, ``logical_products`` (distinct keys) and
    ``barcode_rows`` (keyed rows with that barcode). The distinct count first
    deduplicates (barcode, key) pairs on the map side, so a barcode carried by
    a large share of all rows is spread over tasks by its keys.
    """
    return (
        _keyed(barcodes)
        .groupBy("barcode")
        .agg(
            F.count_distinct("logical_product_key").alias("logical_products"),
            F.count(F.lit(1)).alias("barcode_rows"),
        )
        .where(F.col("logical_products") > 1)
    )


def brand_spelling_variants(barcodes: DataFrame) -> DataFrame:
    """Logical products whose rows spell the brand in more than one raw way.

    Columns: ``logical_product_key``, ``brand_spellings`` (distinct raw brand
    values, compared exactly) and ``barcode_count``.
    """
    return (
        _keyed(barcodes)
        .groupBy("logical_product_key")
        .agg(
            F.count_distinct("brands").alias("brand_spellings"),
            F.count(F.lit(1)).alias("barcode_count"),
        )
        .where(F.col("brand_spellings") > 1)
    )


def ingredient_coverage_by_recipe(
    recipes: DataFrame,
    recipe_ing: DataFrame,
    product_ing: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Per recipe id: distinct ingredients, how many some product tag matches, and the share.

    Columns: ``recipe_id``, ``distinct_ingredients``, ``matched_ingredients``
    and ``coverage_percentage`` (rounded like the other rates). Rows of a
    repeated recipe id count together; a recipe without ingredients has zero
    counts and a NULL share. The product side is reduced to the
    recipe vocabulary before anything is shuffled.
    """
    present = product_vocabulary_within(product_ing, recipe_ing, broadcast_limit_bytes).select(
        ING, F.lit(True).alias("matched")
    )
    pairs = recipe_ing.where(F.col(ING).isNotNull()).select("recipe_id", ING).distinct()
    flagged = pairs.join(present, ING, "left")
    counts = flagged.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("distinct_ingredients"),
        F.count_if(F.col("matched").isNotNull()).cast("long").alias("matched_ingredients"),
    )
    ids = recipes.select(F.col("id").alias("recipe_id")).distinct()
    return ids.join(counts, "recipe_id", "left").fillna(0, counts.columns[1:]).select(
        "recipe_id",
        "distinct_ingredients",
        "matched_ingredients",
        rounded_percentage("matched_ingredients", "distinct_ingredients").alias(
            "coverage_percentage"
        ),
    )


def export_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How many distinct barcodes a later export adds, keeps and removes.

    Columns: ``change`` (``added``, ``kept``, ``removed``) and ``barcodes``.
    NULL codes are left out; the empty code is a barcode like any other.
    Both sides are deduplicated with map-side partial aggregation before the
    outer join, so a barcode repeated many times costs one row per task, and
    the join reuses the partitioning of the two deduplications.
    """
    before = (
        earlier.where(F.col("code").isNotNull())
        .select("code")
        .distinct()
        .withColumn("in_earlier", F.lit(True))
    )
    after = (
        later.where(F.col("code").isNotNull())
        .select("code")
        .distinct()
        .withColumn("in_later", F.lit(True))
    )
    change = (
        F.when(F.col("in_earlier").isNull(), F.lit("added"))
        .when(F.col("in_later").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return (
        before.join(after, "code", "full_outer")
        .groupBy(change.alias("change"))
        .agg(F.count(F.lit(1)).alias("barcodes"))
    )


def logical_product_changes(earlier_barcodes: DataFrame, later_barcodes: DataFrame) -> DataFrame:
    """Per logical product key, its staged rows before and after a refresh.

    Columns: ``logical_product_key``, ``barcodes_before`` and
    ``barcodes_after`` (0 when the key is absent from that side) and
    ``change``: ``added``, ``removed``, ``grown``, ``shrunk`` or ``same``.
    Each side is grouped with map-side partial aggregation before the outer
    join, which then reuses that partitioning.
    """
    before = (
        _keyed(earlier_barcodes)
        .groupBy("logical_product_key")
        .agg(F.count(F.lit(1)).alias("barcodes_before"))
    )
    after = (
        _keyed(later_barcodes)
        .groupBy("logical_product_key")
        .agg(F.count(F.lit(1)).alias("barcodes_after"))
    )
    joined = before.join(after, "logical_product_key", "full_outer").select(
        "logical_product_key",
        F.coalesce("barcodes_before", F.lit(0).cast("long")).alias("barcodes_before"),
        F.coalesce("barcodes_after", F.lit(0).cast("long")).alias("barcodes_after"),
    )
    b, a = F.col("barcodes_before"), F.col("barcodes_after")
    change = (
        F.when(b == 0, F.lit("added"))
        .when(a == 0, F.lit("removed"))
        .when(a > b, F.lit("grown"))
        .when(a < b, F.lit("shrunk"))
        .otherwise(F.lit("same"))
    )
    return joined.select("*", change.alias("change"))


def canonical_name_conflicts(barcodes: DataFrame) -> DataFrame:
    """Multi-row logical products where no single row holds both canonical values.

    The canonical brand and name are two independent least values, so they can
    come from different rows. A row holding both exists exactly when the least
    (brand, name) pair, compared brand first, carries the least name; one
    aggregation per key decides it, with no join back to the rows. Columns:
    ``logical_product_key``, ``canonical_brand``, ``canonical_product_name``,
    ``barcode_count``.
    """
    groups = (
        _keyed(barcodes)
        .groupBy("logical_product_key")
        .agg(
            F.min("brands").alias("canonical_brand"),
            F.min("normalized_product_name").alias("canonical_product_name"),
            F.count(F.lit(1)).alias("barcode_count"),
            F.min(F.struct("brands", "normalized_product_name")).alias("least_pair"),
        )
    )
    conflict = F.col("least_pair").getField("normalized_product_name") != F.col(
        "canonical_product_name"
    )
    return groups.where((F.col("barcode_count") > 1) & conflict).select(
        "logical_product_key", "canonical_brand", "canonical_product_name", "barcode_count"
    )
