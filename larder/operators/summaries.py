"""The catalogue summed up: totals by dimension, and its records over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.products import staged_rows
from larder.streaming.catalog_updates import newest, record_versions

KEY = "logical_product_key"
DIMENSIONS = {"brand": "all_brands", "food_group": "all_food_groups", "created_year": "all_years"}


def catalog_cube(products: DataFrame) -> DataFrame:
    """Staged rows totalled by brand, first food group and year of creation, at every level.

    A flag for each dimension tells a total over it from rows in which it is null. Rows
    are added up by product first, so that only those sums are repeated for each level,
    and a large brand's products are counted in many tasks.
    """
    staged = staged_rows(products, carried=["created_t"]).select(
        F.col("normalized_brand").alias("brand"),
        F.get("food_groups_tags", F.lit(0)).alias("food_group"),
        F.year("created_t").alias("created_year"),
        KEY,
        "has_quality_errors",
        "nutriscore",
    )
    sums = staged.groupBy(*DIMENSIONS, KEY).agg(
        F.count("*").alias("n"),
        F.count_if("has_quality_errors").alias("errors"),
        F.sum("nutriscore").alias("score"),
        F.count("nutriscore").alias("scored"),
    )
    levels = sums.cube(*DIMENSIONS).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in DIMENSIONS.items()],
        F.sum("n").alias("barcode_rows"),
        F.count_distinct(KEY).alias("logical_products"),
        F.sum("errors").alias("quality_error_rows"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("mean_nutriscore"),
    )
    measures = ("barcode_rows", "logical_products", "quality_error_rows", "mean_nutriscore")
    return levels.select(*DIMENSIONS.values(), *DIMENSIONS, *measures)


def product_history(products: DataFrame, later: DataFrame) -> DataFrame:
    """Every version of each barcode's record over two exports, with the period it held.

    Of records with one code and edit time the later export's counts, then the greatest.
    A record that shows the same as the one before it continues its version. The last
    version has no ``valid_to``. Repeated records are merged before the shuffle.
    """
    versions = record_versions(products, False).unionByName(record_versions(later, True))
    # A struct as the code keeps one record for each edit time.
    edits = newest(versions.withColumn("code", F.struct("code", "version.edited_t")))
    shown = F.struct("version.brands", "version.main_name", "version.nutriscore_score")
    edits = edits.select("code.code", F.col("code.edited_t").alias("valid_from"), shown.alias("shown"))
    in_time = Window.partitionBy("code").orderBy("valid_from")
    changes = edits.withColumn("before", F.lag("shown").over(in_time)).where("NOT shown <=> before")
    return changes.select(
        "code", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "shown.*"
    )
