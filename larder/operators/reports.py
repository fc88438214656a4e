"""Data-quality and coverage reports over the built tables, and the row-count audits.

Every report is a lazy DataFrame. Rates count the matching rows and all rows
in one pass (``count_if`` beside ``count``), and the top lists are ``ORDER BY
... LIMIT`` plans that Spark runs as a per-task top-k followed by a small
merge. Ties at a cut are broken by the group key, so each top list is a fixed
set of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.expressions import is_blank, rounded_percentage
from larder.operators.ingredients import (
    ING,
    match_fanout_by_ingredient,
    unmatched_ingredients,
)
from larder.sources.layers import ANALYTICAL, RAW, STAGING

# Length of the three top lists.
TOP_N = 20

# Report labels, in the order the analysis job produces them.
REPORT_NAMES = (
    "barcode_count",
    "duplicate_group_count",
    "missing_brand_rate",
    "quality_error_rate",
    "empty_name_rate",
    "top_duplicate_groups",
    "nutriscore_variants",
    "top_ingredients",
    "unmatched_ingredients",
)


def _count_all():
    return F.count(F.lit(1))


def _rate(df: DataFrame, predicate, count_name: str, pct_name: str) -> DataFrame:
    counted = df.agg(
        F.count_if(predicate).cast("long").alias(count_name), _count_all().alias("_total")
    )
    return counted.select(
        count_name, rounded_percentage(F.col(count_name), F.col("_total")).alias(pct_name)
    )


def barcode_count(barcodes: DataFrame) -> DataFrame:
    """``barcode_rows``: the number of staged rows; 0 on empty input."""
    return barcodes.agg(_count_all().alias("barcode_rows"))


def duplicate_group_count(logical: DataFrame) -> DataFrame:
    """``duplicate_groups``: logical products holding more than one staged row.

    It counts groups, not barcodes; a group whose rows share one barcode
    still counts.
    """
    return logical.where(F.col("barcode_count") > 1).agg(
        _count_all().alias("duplicate_groups")
    )


def missing_brand_rate(barcodes: DataFrame) -> DataFrame:
    """Staged rows whose brand is NULL or blank, and their share of all staged rows.

    Blank means empty after trimming Unicode spaces; a brand of one tab is
    present.
    """
    return _rate(barcodes, is_blank("brands"), "missing_brands_rows", "missing_percentage")


def quality_error_rate(barcodes: DataFrame) -> DataFrame:
    """Staged rows flagged with quality errors (an empty error list included)."""
    return _rate(
        barcodes,
        F.col("has_quality_errors"),
        "rows_with_quality_errors",
        "percentage_quality_errors",
    )


def empty_name_rate(df: DataFrame) -> DataFrame:
    """Rows whose ``product_name`` list has no element; a NULL list is not empty.

    On staged rows this is always 0, since staging keeps only records with a
    main name; on the raw product table it measures records without names.
    """
    return _rate(
        df,
        F.array_size("product_name") == F.lit(0),
        "empty_product_name_rows",
        "empty_product_name_percent",
    )


def top_duplicate_groups(logical: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` logical products with the most staged rows, among those with more than one."""
    return (
        logical.where(F.col("barcode_count") > 1)
        .orderBy(F.col("barcode_count").desc(), F.col("logical_product_key").asc())
        .limit(n)
        .select("canonical_brand", "canonical_product_name", "barcode_count")
    )


def nutriscore_variants(barcodes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Multi-row logical products ranked by their number of distinct nutrition scores.

    Groups with more than one row are kept even with 0 or 1 distinct scores.
    The distinct count first deduplicates (key, score) pairs, so a hot key is
    spread over tasks by its scores before the per-key count.
    """
    groups = (
        barcodes.where(F.col("logical_product_key").isNotNull())
        .groupBy("logical_product_key")
        .agg(
            _count_all().alias("barcode_count"),
            F.count_distinct("nutriscore").alias("nutriscore_variants"),
        )
    )
    return (
        groups.where(F.col("barcode_count") > 1)
        .orderBy(
            F.col("nutriscore_variants").desc(),
            F.col("barcode_count").desc(),
            F.col("logical_product_key").asc(),
        )
        .limit(n)
        .select("logical_product_key", "barcode_count", "nutriscore_variants")
    )


def top_ingredients(product_ing: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent product ingredients, counted by mention.

    NULL forms a group of its own and sorts last among equal frequencies.
    """
    return (
        product_ing.groupBy(ING)
        .agg(_count_all().alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col(ING).asc_nulls_last())
        .limit(n)
    )


def barcode_row_stats(barcodes: DataFrame) -> DataFrame:
    """One row with every count the four staged-row reports need, from one scan."""
    return barcodes.agg(
        _count_all().alias("_total"),
        F.count_if(is_blank("brands")).cast("long").alias("missing_brands_rows"),
        F.count_if(F.col("has_quality_errors")).cast("long").alias("rows_with_quality_errors"),
        F.count_if(F.array_size("product_name") == F.lit(0))
        .cast("long")
        .alias("empty_product_name_rows"),
    )


def _from_stats(stats: DataFrame, count_name: str, pct_name: str) -> DataFrame:
    return stats.select(
        count_name, rounded_percentage(F.col(count_name), F.col("_total")).alias(pct_name)
    )


def analysis_reports(
    barcodes: DataFrame,
    logical: DataFrame,
    recipe_ing: DataFrame,
    product_ing: DataFrame,
) -> dict[str, DataFrame]:
    """The nine reports, labelled, over the staged and analytical tables.

    The four reports over all staged rows are made from one row of counts, which
    is computed here and now, so every call reports the tables as they are.
    """
    counts = barcode_row_stats(barcodes)
    stats = barcodes.sparkSession.createDataFrame([counts.first()], counts.schema)
    return {
        "barcode_count": stats.select(F.col("_total").alias("barcode_rows")),
        "duplicate_group_count": duplicate_group_count(logical),
        "missing_brand_rate": _from_stats(stats, "missing_brands_rows", "missing_percentage"),
        "quality_error_rate": _from_stats(
            stats, "rows_with_quality_errors", "percentage_quality_errors"
        ),
        "empty_name_rate": _from_stats(
            stats, "empty_product_name_rows", "empty_product_name_percent"
        ),
        "top_duplicate_groups": top_duplicate_groups(logical),
        "nutriscore_variants": nutriscore_variants(barcodes),
        "top_ingredients": top_ingredients(product_ing),
        "unmatched_ingredients": unmatched_ingredients(recipe_ing, product_ing),
    }


def _row_count(df: DataFrame, label_column: str, label: str) -> DataFrame:
    return df.agg(_count_all().alias("row_count")).select(
        F.lit(label).alias(label_column), "row_count"
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """One row per labelled table: ``label_column`` and ``row_count``.

    Each count is its own small aggregation; the union of one-row results
    never moves table rows.
    """
    parts = [_row_count(df, label_column, label) for label, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_audit(products: DataFrame, recipes: DataFrame) -> DataFrame:
    """Row counts of the two raw tables, as the load check."""
    return row_counts({f"{RAW}.products": products, f"{RAW}.recipes": recipes})


def transform_audit(
    barcodes: DataFrame,
    recipe_ing: DataFrame,
    product_ing: DataFrame,
    logical: DataFrame,
    mapping: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Row counts of the six built tables, plus the multi-row logical product count.

    The ``duplicate_groups`` row counts groups, not barcodes.
    """
    counts = row_counts(
        {
            f"{STAGING}.barcodes": barcodes,
            f"{STAGING}.recipe_ingredients": recipe_ing,
            f"{STAGING}.product_ingredient_mapping": product_ing,
            f"{ANALYTICAL}.logical_products": logical,
            f"{ANALYTICAL}.product_barcode_mapping": mapping,
            f"{ANALYTICAL}.ingredient_tag_match": matches,
        }
    )
    groups = duplicate_group_count(logical).select(
        F.lit("duplicate_groups").alias("table_name"),
        F.col("duplicate_groups").alias("row_count"),
    )
    return counts.unionByName(groups)


def expected_transform_audit(
    barcodes: DataFrame, recipe_ing: DataFrame, product_ing: DataFrame, logical: DataFrame
) -> DataFrame:
    """``transform_audit`` without the two joined tables, whose sizes follow from counts.

    The barcode mapping has a row for each row of a logical product, and the
    ingredient match has recipe mentions times product mentions for each
    ingredient, so neither join is run to count its rows.
    """
    fanout = match_fanout_by_ingredient(recipe_ing, product_ing)

    def summed(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("row_count"))

    built = row_counts(
        {
            f"{STAGING}.barcodes": barcodes,
            f"{STAGING}.recipe_ingredients": recipe_ing,
            f"{STAGING}.product_ingredient_mapping": product_ing,
            f"{ANALYTICAL}.logical_products": logical,
        }
    )
    joined = {
        f"{ANALYTICAL}.product_barcode_mapping": summed(logical, "barcode_count"),
        f"{ANALYTICAL}.ingredient_tag_match": summed(fanout, "match_rows"),
        "duplicate_groups": duplicate_group_count(logical).toDF("row_count"),
    }
    for label, count in joined.items():
        built = built.unionByName(count.select(F.lit(label).alias("table_name"), "row_count"))
    return built


def report_sizes(reports: Mapping[str, DataFrame]) -> DataFrame:
    """One row per report: ``report_name`` and its ``row_count``."""
    return row_counts(reports, label_column="report_name")
