from larder.operators import reports as rep
from larder.operators.ingredients import product_ingredients, recipe_ingredients
from larder.operators.products import logical_products, product_barcode_mapping, stage_barcodes
from larder.operators.ingredients import ingredient_matches
from tests import fixtures


def _tables(spark):
    barcodes = stage_barcodes(fixtures.products(spark))
    logical = logical_products(barcodes)
    recipe_ing = recipe_ingredients(fixtures.recipes(spark))
    product_ing = product_ingredients(barcodes)
    return barcodes, logical, recipe_ing, product_ing


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_rates(spark):
    barcodes, logical, _, _ = _tables(spark)
    assert _rows(rep.barcode_count(barcodes)) == [(13,)]
    assert _rows(rep.duplicate_group_count(logical)) == [(3,)]
    assert _rows(rep.missing_brand_rate(barcodes)) == [(2, 15.38)]
    assert _rows(rep.quality_error_rate(barcodes)) == [(3, 23.08)]
    assert _rows(rep.empty_name_rate(barcodes)) == [(0, 0.0)]
    assert _rows(rep.empty_name_rate(fixtures.products(spark))) == [(1, 6.25)]


def test_rates_on_an_empty_table(spark):
    empty = stage_barcodes(fixtures.products(spark).limit(0))
    assert _rows(rep.barcode_count(empty)) == [(0,)]
    assert _rows(rep.missing_brand_rate(empty)) == [(0, None)]


def test_top_lists(spark):
    barcodes, logical, _, product_ing = _tables(spark)
    assert _rows(rep.top_duplicate_groups(logical)) == [
        (" ACME ", "oat bar", 3),
        ("Solo", "tea", 2),
        ("x", "a", 2),
    ]
    assert _rows(rep.nutriscore_variants(barcodes)) == [
        ("acme_oat bar", 3, 2),
        ("solo_tea", 2, 1),
        ("x_y_a", 2, 0),
    ]
    assert _rows(rep.top_ingredients(product_ing)) == [
        ("oats", 3),
        ("salt", 3),
        ("fr:sel", 1),
        ("gretea", 1),
        ("milk", 1),
        (None, 1),
    ]


def test_top_ingredients_cut_puts_null_last(spark):
    tags = [[f"en:t{i:02d}"] for i in range(20)] + [[None]]
    df = spark.createDataFrame(
        [(i + 1, "b", t) for i, t in enumerate(tags)],
        "record_id bigint, barcode string, ingredients_original_tags array<string>",
    )
    top = rep.top_ingredients(product_ingredients(df))
    assert None not in [r[0] for r in top.collect()]
    assert top.count() == 20


def test_audits(spark):
    barcodes, logical, recipe_ing, product_ing = _tables(spark)
    assert sorted(_rows(rep.load_audit(fixtures.products(spark), fixtures.recipes(spark)))) == [
        ("raw_layer.products", 16),
        ("raw_layer.recipes", 5),
    ]
    audit = dict(
        _rows(
            rep.transform_audit(
                barcodes,
                recipe_ing,
                product_ing,
                logical,
                product_barcode_mapping(barcodes, logical),
                ingredient_matches(recipe_ing, product_ing),
            )
        )
    )
    assert audit == {
        "staging_layer.barcodes": 13,
        "staging_layer.recipe_ingredients": 9,
        "staging_layer.product_ingredient_mapping": 10,
        "analytical_layer.logical_products": 6,
        "analytical_layer.product_barcode_mapping": 10,
        "analytical_layer.ingredient_tag_match": 13,
        "duplicate_groups": 3,
    }


def test_analysis_reports_are_labelled_in_order(spark):
    reports = rep.analysis_reports(*_tables(spark))
    assert tuple(reports) == rep.REPORT_NAMES
    sizes = dict(_rows(rep.report_sizes(reports)))
    assert sizes["unmatched_ingredients"] == 4 and sizes["barcode_count"] == 1


def test_reports_do_not_depend_on_input_partitioning(spark):
    one = rep.analysis_reports(*_tables(spark))
    products = fixtures.products(spark).repartition(7)
    barcodes = stage_barcodes(products)
    logical = logical_products(barcodes)
    many = rep.analysis_reports(
        barcodes, logical, recipe_ingredients(fixtures.recipes(spark).repartition(3)),
        product_ingredients(barcodes),
    )
    for name in rep.REPORT_NAMES:
        assert _rows(one[name]) == _rows(many[name]), name
