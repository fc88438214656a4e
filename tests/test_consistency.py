from larder.operators.consistency import (
    barcode_collisions,
    brand_spelling_variants,
    export_changes,
    ingredient_coverage_by_recipe,
    logical_product_changes,
    canonical_name_conflicts,
)
from larder.operators.ingredients import product_ingredients, recipe_ingredients
from larder.operators.products import staged_rows
from tests import fixtures


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_barcode_in_two_logical_products(spark):
    staged = staged_rows(fixtures.products(spark))
    assert _rows(barcode_collisions(staged)) == [("010", 2, 2)]


def test_brand_spellings_merged_by_normalization(spark):
    staged = staged_rows(fixtures.products(spark))
    assert _rows(brand_spelling_variants(staged)) == [("acme_oat bar", 2, 3), ("x_y_a", 2, 2)]


def test_recipe_coverage(spark):
    recipes = fixtures.recipes(spark)
    recipe_ing = recipe_ingredients(recipes)
    staged = staged_rows(fixtures.products(spark)).selectExpr("CAST(NULL AS BIGINT) AS record_id", "*")
    product_ing = product_ingredients(staged)
    expected = [
        (1, 2, 2, 100.0),
        (2, 3, 1, 33.33),
        (3, 3, 1, 33.33),
        (4, 0, 0, None),
        (5, 0, 0, None),
    ]
    assert _rows(ingredient_coverage_by_recipe(recipes, recipe_ing, product_ing)) == expected
    shuffled = ingredient_coverage_by_recipe(recipes, recipe_ing, product_ing, broadcast_limit_bytes=0)
    assert _rows(shuffled) == expected


def test_export_changes(spark):
    earlier = fixtures.products(spark)
    later = earlier.where("code in ('001', '010')").unionByName(
        earlier.where("code = '001'").selectExpr("'999' AS code", *[c for c in earlier.columns if c != "code"])
    )
    assert _rows(export_changes(earlier, later)) == [("added", 1), ("kept", 2), ("removed", 12)]


def test_logical_product_changes(spark):
    earlier = staged_rows(fixtures.products(spark))
    later_products = fixtures.products(spark).where("code in ('001', '002', '013')").unionByName(
        fixtures.products(spark).where("code = '001'")
    )
    later = staged_rows(later_products)
    assert _rows(logical_product_changes(earlier, later)) == [
        ("acme_", 1, 0, "removed"),
        ("acme_oat bar", 3, 3, "same"),
        ("duo_a", 1, 0, "removed"),
        ("duo_b", 1, 0, "removed"),
        ("solo_tea", 2, 0, "removed"),
        ("x_y_a", 2, 1, "shrunk"),
    ]
    grown = staged_rows(fixtures.products(spark).unionByName(fixtures.products(spark).where("code = '010'")))
    changes = {r[0]: r[3] for r in logical_product_changes(earlier, grown).collect()}
    assert changes["duo_a"] == "grown" and changes["acme_"] == "same"


def test_canonical_values_from_different_rows(spark):
    # The least brand " ACME " sits on the row named "oat bar", which is also the
    # least name, so that group has a row with both; "x_y_a" does not.
    staged = staged_rows(fixtures.products(spark))
    assert _rows(canonical_name_conflicts(staged)) == [("x_y_a", "x", "a", 2)]
