from pyspark.sql import functions as F

from larder.operators.ingredients import (
    ingredient_matches,
    match_fanout_by_ingredient,
    product_ingredients,
    recipe_ingredients,
    unmatched_ingredients,
)
from larder.operators.products import stage_barcodes
from tests import fixtures


def _sides(spark):
    recipe_ing = recipe_ingredients(fixtures.recipes(spark))
    product_ing = product_ingredients(stage_barcodes(fixtures.products(spark)))
    return recipe_ing, product_ing


def test_recipe_text_splits_into_cleaned_mentions(spark):
    rows = recipe_ingredients(fixtures.recipes(spark)).collect()
    got = sorted((r["recipe_id"], r["ingredient_tag"], r["normalized_ingredient"]) for r in rows)
    assert got == [
        (1, "en:oats", "oats"),
        (1, "en:salt", "salt"),
        (1, "en:salt", "salt"),
        (2, "en: sugar", " sugar"),
        (2, "en:milk", "milk"),
        (2, "turmeric", "turmeric"),
        (3, "coarse", "coarse"),
        (3, "en:salt", "salt"),
        (3, "en:tofu", "tofu"),
    ]


def test_bare_prefix_gives_an_empty_ingredient(spark):
    df = spark.createDataFrame([(9, "x", None, '["en:"]')], fixtures.RECIPES_SCHEMA)
    assert [r["normalized_ingredient"] for r in recipe_ingredients(df).collect()] == [""]


def test_product_tags_keep_nulls_and_repeats(spark):
    _, product_ing = _sides(spark)
    values = sorted((r["normalized_ingredient"] or "<null>") for r in product_ing.collect())
    assert values == sorted(
        ["oats", "salt", "oats", "oats", "fr:sel", "milk", "salt", "salt", "<null>", "gretea"]
    )


def test_matches_multiply_repeats_on_both_sides(spark):
    recipe_ing, product_ing = _sides(spark)
    matches = ingredient_matches(recipe_ing, product_ing)
    counts = {r[0]: r[1] for r in matches.groupBy("normalized_ingredient").count().collect()}
    assert counts == {"oats": 3, "salt": 9, "milk": 1}
    assert matches.where("normalized_ingredient <> normalized_ingredient_1").count() == 0


def test_shuffled_match_equals_broadcast_match(spark):
    recipe_ing, product_ing = _sides(spark)
    small = ingredient_matches(recipe_ing, product_ing)
    large = ingredient_matches(recipe_ing, product_ing, broadcast_limit_bytes=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_unmatched_and_matched_split_the_vocabulary(spark):
    recipe_ing, product_ing = _sides(spark)
    unmatched = [r[0] for r in unmatched_ingredients(recipe_ing, product_ing).collect()]
    assert unmatched == [" sugar", "coarse", "tofu", "turmeric"]
    matched = {r[0] for r in ingredient_matches(recipe_ing, product_ing).select("normalized_ingredient").distinct().collect()}
    vocabulary = {r[0] for r in recipe_ing.select("normalized_ingredient").distinct().collect()}
    assert matched.isdisjoint(unmatched) and matched | set(unmatched) == vocabulary
    shuffled = unmatched_ingredients(recipe_ing, product_ing, broadcast_limit_bytes=0)
    assert [r[0] for r in shuffled.collect()] == unmatched


def test_fanout_sums_to_the_match_table(spark):
    recipe_ing, product_ing = _sides(spark)
    fanout = match_fanout_by_ingredient(recipe_ing, product_ing)
    assert sorted(map(tuple, fanout.collect())) == [
        ("milk", 1, 1, 1),
        ("oats", 1, 3, 3),
        ("salt", 3, 3, 9),
    ]
    total = fanout.agg(F.sum("match_rows")).first()[0]
    assert total == ingredient_matches(recipe_ing, product_ing).count()
