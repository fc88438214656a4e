"""Plan checks: pushdown, pruning, parallel numbering, no Python and no cartesian joins."""

import pytest
from pyspark.sql import functions as F

from larder.operators.ingredients import ingredient_matches, product_ingredients, recipe_ingredients
from larder.operators.products import product_barcode_mapping, stage_barcodes, staged_rows
from larder.operators.reports import nutriscore_variants, top_ingredients
from larder.sources.tables import load_products
from tests import fixtures

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _products(spark, tmp_path):
    path = str(tmp_path / "products.parquet")
    fixtures.products(spark).write.parquet(path)
    return load_products(spark, path)


def test_staging_pushes_filters_and_prunes_columns(spark, tmp_path):
    plan = _plan(staged_rows(_products(spark, tmp_path)).select("barcode", "brands"))
    assert "PushedFilters: [IsNotNull(code), IsNotNull(product_name)]" in plan
    assert "countries_tags" not in plan and "nutriments" not in plan


def test_staging_stays_in_generated_code(spark, tmp_path):
    plan = _plan(staged_rows(_products(spark, tmp_path)))
    assert "Generate explode" in plan
    generate_line = next(line for line in plan.splitlines() if "Generate explode" in line)
    assert "*(" in generate_line


def test_numbering_range_partitions_instead_of_one_task(spark, tmp_path):
    products = _products(spark, tmp_path)
    staged = staged_rows(products)
    from larder.operators.products import record_order

    plan = _plan(staged.orderBy(*record_order(staged)))
    assert "rangepartitioning" in plan


def test_no_python_or_cartesian_work(spark, tmp_path):
    products = _products(spark, tmp_path)
    barcodes = stage_barcodes(products)
    recipe_ing = recipe_ingredients(fixtures.recipes(spark))
    product_ing = product_ingredients(barcodes)
    for df in (
        barcodes,
        ingredient_matches(recipe_ing, product_ing),
        ingredient_matches(recipe_ing, product_ing, broadcast_limit_bytes=0),
        nutriscore_variants(barcodes),
        top_ingredients(product_ing),
    ):
        plan = _plan(df)
        assert not any(word in plan for word in FORBIDDEN), plan


def test_small_recipe_side_is_broadcast_and_product_side_streamed(spark, tmp_path):
    barcodes = stage_barcodes(_products(spark, tmp_path))
    matches = ingredient_matches(recipe_ingredients(fixtures.recipes(spark)), product_ingredients(barcodes))
    matches.collect()
    plan = _plan(matches)
    assert "BroadcastHashJoin" in plan


def test_the_only_global_window_runs_over_partition_counts(spark, tmp_path):
    numbered = stage_barcodes(_products(spark, tmp_path))
    lines = _plan(numbered).splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows
    for i in windows:
        below = next(line for line in lines[i + 1 :] if "Aggregate" in line)
        assert "keys=[__larder_part" in below


@pytest.fixture
def low_skew_limits(spark):
    """Lets a few kilobytes count as a skewed partition, and keeps joins from broadcasting."""
    limits = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _with_a_hot_value(spark, rows=40_000):
    """Half of all rows say ``hot``; the others share a hundred values."""
    value = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("v"), F.col("id") % 100))
    return spark.range(0, rows, 1, 8).select(
        F.col("id").alias("record_id"), F.col("id").cast("string").alias("barcode"), value.alias("value")
    )


def test_mapping_splits_a_hot_logical_product(spark, low_skew_limits):
    barcodes = _with_a_hot_value(spark).withColumnRenamed("value", "logical_product_key")
    keys = [("hot", 0), *[(f"v{i}", i) for i in range(1, 100, 2)]]
    logical = spark.createDataFrame(keys, "logical_product_key string, logical_product_id long")
    mapping = product_barcode_mapping(barcodes, logical)
    assert len(mapping.collect()) == 40_000
    assert "skew=true" in _plan(mapping)


def test_shuffled_match_splits_a_hot_ingredient(spark, low_skew_limits):
    products = _with_a_hot_value(spark).withColumnRenamed("value", "normalized_ingredient")
    recipes = spark.createDataFrame(
        [(1, "soup", None, "hot"), (2, "stew", None, "v1")],
        "recipe_id long, recipe_name string, recipe_url string, normalized_ingredient string",
    )
    matches = ingredient_matches(recipes, products, broadcast_limit_bytes=0)
    assert len(matches.collect()) == 20_000 + 400
    assert "skew=true" in _plan(matches)
