from pyspark.sql import functions as F

from larder.operators.products import (
    BARCODE_COLUMNS,
    logical_products,
    product_barcode_mapping,
    stage_barcodes,
    staged_rows,
)
from tests import fixtures


def _staged(spark):
    return stage_barcodes(fixtures.products(spark))


def test_staging_keeps_one_row_per_main_name(spark):
    rows = _staged(spark).orderBy("record_id").collect()
    assert [r["barcode"] for r in rows] == [
        "001", "002", "003", "004", "005", "010", "010", "011", "012", "013", "014", "015", "015",
    ]
    assert [r["record_id"] for r in rows] == list(range(1, 14))
    assert [r["normalized_product_name"] for r in rows[5:7]] == ["a", "b"]


def test_staged_columns_and_types(spark):
    staged = _staged(spark)
    assert tuple(staged.columns) == BARCODE_COLUMNS
    types = dict(staged.dtypes)
    assert types["record_id"] == "bigint"
    assert types["quality_error_count"] == "bigint"
    assert types["nutriscore"] == "int"


def test_quality_flags_treat_empty_error_lists_as_flagged(spark):
    rows = {r["barcode"]: r for r in _staged(spark).where("barcode in ('001','002','003')").collect()}
    assert (rows["001"]["has_quality_errors"], rows["001"]["quality_error_count"]) == (False, 0)
    assert (rows["002"]["has_quality_errors"], rows["002"]["quality_error_count"]) == (True, 0)
    assert (rows["003"]["has_quality_errors"], rows["003"]["quality_error_count"]) == (True, 2)


def test_grouping_key_rules(spark):
    rows = {
        (r["barcode"], r["normalized_product_name"]): r
        for r in _staged(spark).collect()
    }
    assert rows[("002", "oat bar")]["logical_product_key"] == "acme_oat bar"
    assert rows[("004", "milk")]["is_groupable"] is False
    assert rows[("005", "milk")]["is_groupable"] is False
    assert rows[("011", None)]["is_groupable"] is True
    assert rows[("011", None)]["logical_product_key"] is None
    assert rows[("012", "")]["logical_product_key"] == "acme_"
    assert rows[("013", "a")]["logical_product_key"] == rows[("014", "y_a")]["logical_product_key"]


def test_logical_products_in_full(spark):
    logical = logical_products(_staged(spark)).orderBy("logical_product_id")
    assert [tuple(r) for r in logical.collect()] == [
        (1, "acme_", "Acme", "", 1),
        (2, "acme_oat bar", " ACME ", "oat bar", 3),
        (3, "duo_a", "Duo", "a", 1),
        (4, "duo_b", "Duo", "b", 1),
        (5, "solo_tea", "Solo", "tea", 2),
        (6, "x_y_a", "x", "a", 2),
    ]


def test_logical_products_do_not_need_record_ids(spark):
    staged = staged_rows(fixtures.products(spark))
    with_ids = logical_products(_staged(spark))
    assert sorted(map(tuple, logical_products(staged).collect())) == sorted(
        map(tuple, with_ids.collect())
    )


def test_mapping_links_every_keyed_row(spark):
    staged = _staged(spark)
    logical = logical_products(staged)
    mapping = product_barcode_mapping(staged, logical)
    pairs = sorted((r["record_id"], r["logical_product_id"]) for r in mapping.collect())
    assert pairs == [(1, 2), (2, 2), (3, 2), (6, 3), (7, 4), (9, 1), (10, 6), (11, 6), (12, 5), (13, 5)]
    assert mapping.count() == logical.agg(F.sum("barcode_count")).first()[0]


def test_staging_of_an_empty_export(spark):
    empty = fixtures.products(spark).limit(0)
    assert stage_barcodes(empty).count() == 0
    assert logical_products(stage_barcodes(empty)).count() == 0


def test_ids_do_not_depend_on_the_columns_kept(spark):
    products = fixtures.products(spark)
    wide = stage_barcodes(products).select("record_id", "barcode", "nutriscore")
    narrow = stage_barcodes(products, columns=("record_id", "barcode", "nutriscore"))
    assert sorted(wide.collect(), key=lambda r: r[0]) == sorted(narrow.collect(), key=lambda r: r[0])
