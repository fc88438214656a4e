import shutil

import pytest
from pyspark.errors import AnalysisException

from larder.operators.ingredients import product_ingredients, recipe_ingredients
from larder.operators.products import logical_groups, stage_barcodes
from larder.operators.reports import REPORT_NAMES, expected_transform_audit
from larder.plans import jobs
from larder.sources import layers
from tests import fixtures

TRANSFORM_COUNTS = {
    "staging_layer.barcodes": 13,
    "staging_layer.recipe_ingredients": 9,
    "staging_layer.product_ingredient_mapping": 10,
    "analytical_layer.logical_products": 6,
    "analytical_layer.product_barcode_mapping": 10,
    "analytical_layer.ingredient_tag_match": 13,
    "duplicate_groups": 3,
}
ALL_COUNTS = {"raw_layer.products": 16, "raw_layer.recipes": 5, **TRANSFORM_COUNTS}


def _table_rows(spark, root):
    out = {}
    for layer, names in layers.LAYER_TABLES.items():
        for name in names:
            rows = layers.read_table(spark, root, layer, name).collect()
            out[(layer, name)] = sorted(map(repr, rows))
    return out


def test_full_refresh_twice_gives_the_same_tables(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    root = str(tmp_path / "store")
    first = dict(map(tuple, jobs.run_all_phases(spark, products_path, recipes_path, root).collect()))
    tables = _table_rows(spark, root)
    second = dict(map(tuple, jobs.run_all_phases(spark, products_path, recipes_path, root).collect()))
    assert first == second == ALL_COUNTS
    assert _table_rows(spark, root) == tables
    reports = layers.read_reports(spark, root, REPORT_NAMES)
    assert reports["unmatched_ingredients"].count() == 4
    layers.register_layers(spark, root)
    assert spark.table("analytical_layer.logical_products").count() == 6


def test_extract_fails_on_a_missing_product_column(spark, tmp_path):
    folder = str(tmp_path / "in")
    products_path, recipes_path = fixtures.write_inputs(spark, folder)
    broken = f"{folder}/broken.parquet"
    spark.read.parquet(products_path).drop("brands").write.parquet(broken)
    with pytest.raises(ValueError):
        jobs.run_extract(spark, broken, recipes_path, str(tmp_path / "store"))


class _Stop(Exception):
    pass


def test_rerun_after_a_stop_equals_a_clean_run(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    clean, stopped = str(tmp_path / "clean"), str(tmp_path / "stopped")
    for root in (clean, stopped):
        jobs.run_extract(spark, products_path, recipes_path, root)
    jobs.run_transform(spark, clean)

    def stop(layer, table):
        if table == "product_barcode_mapping":
            raise _Stop()

    with pytest.raises(_Stop):
        jobs.run_transform(spark, stopped, on_table_written=stop)
    audit = dict(map(tuple, jobs.run_transform(spark, stopped).collect()))
    assert audit == TRANSFORM_COUNTS
    assert _table_rows(spark, stopped) == _table_rows(spark, clean)


def test_a_new_export_replaces_every_table(spark, tmp_path):
    folder = str(tmp_path / "in")
    products_path, recipes_path = fixtures.write_inputs(spark, folder)
    later = f"{folder}/later.parquet"
    spark.read.parquet(products_path).where("code in ('001', '010')").write.parquet(later)
    root, fresh = str(tmp_path / "store"), str(tmp_path / "fresh")
    jobs.run_all_phases(spark, products_path, recipes_path, root)
    refreshed = dict(map(tuple, jobs.run_all_phases(spark, later, recipes_path, root).collect()))
    clean = dict(map(tuple, jobs.run_all_phases(spark, later, recipes_path, fresh).collect()))
    assert refreshed == clean
    assert refreshed["staging_layer.barcodes"] == 3
    assert _table_rows(spark, root) == _table_rows(spark, fresh)


def test_analysis_fails_instead_of_skipping_a_report(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    root = str(tmp_path / "store")
    jobs.run_extract(spark, products_path, recipes_path, root)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.run_analysis(spark, root)


def test_unknown_recipe_format_is_refused(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    with pytest.raises(ValueError, match="recipe format"):
        jobs.run_extract(spark, products_path, recipes_path, str(tmp_path / "s"), "json")


def test_failed_extract_keeps_the_earlier_tables(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    root = str(tmp_path / "store")
    jobs.run_extract(spark, products_path, recipes_path, root)
    # Deliberately malformed: the id is no number.
    (tmp_path / "bad.csv").write_text("id,name,url,ingredients\nno number,n,u,[]\n")
    fewer = str(tmp_path / "fewer.parquet")
    spark.read.parquet(products_path).limit(1).write.parquet(fewer)
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.run_extract(spark, fewer, str(tmp_path / "bad.csv"), root)
    assert layers.read_table(spark, root, layers.RAW, "products").count() == 16
    assert layers.read_table(spark, root, layers.RAW, "recipes").count() == 5


def test_analysis_reports_tables_replaced_from_outside(spark, tmp_path):
    products_path, recipes_path = fixtures.write_inputs(spark, str(tmp_path / "in"))
    root, changed = str(tmp_path / "store"), str(tmp_path / "changed")
    jobs.run_extract(spark, products_path, recipes_path, root)
    jobs.run_transform(spark, root)
    counted = ("barcode_count", "missing_brand_rate", "quality_error_rate", "empty_name_rate")
    reports = jobs.run_analysis(spark, root)
    assert [reports[name].first()[0] for name in counted] == [13, 2, 3, 0]
    barcodes = layers.read_table(spark, root, layers.STAGING, "barcodes")
    barcodes.where("barcode IN ('002', '004')").write.parquet(changed)
    stored = layers.table_path(root, layers.STAGING, "barcodes")
    shutil.rmtree(stored)
    shutil.copytree(changed, stored)
    reports = jobs.run_analysis(spark, root)
    assert [reports[name].first()[0] for name in counted] == [2, 1, 1, 0]


def test_expected_audit_equals_that_of_built_tables(spark):
    barcodes = stage_barcodes(fixtures.products(spark))
    recipe_ing = recipe_ingredients(fixtures.recipes(spark))
    audit = expected_transform_audit(
        barcodes, recipe_ing, product_ingredients(barcodes), logical_groups(barcodes)
    )
    assert list(map(tuple, audit.collect())) == list(TRANSFORM_COUNTS.items())
