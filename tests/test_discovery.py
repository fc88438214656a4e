"""Pack sizes as people write them, and stored documents that are replaced."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators import discovery, food_groups
from larder.operators.products import staged_rows
from tests import fixtures


def test_written_pack_sizes(spark):
    sizes = {
        "330 ml": ("330.0", "ml"),
        "33cl": ("330.0", "ml"),
        " 6 X 0,33 L ": ("1980.0", "ml"),
        "1.25 Grams": ("1.3", "g"),
        "2 oz": ("56.7", "g"),
        "0.04999995 g": ("0.0", "g"),
        "00000000000000000000000001 kg": ("1000.0", "g"),
        "99999999999999999 g": ("99999999999999999.0", "g"),
        "100000000000000000 g": None,
        "99999999999999999999999999999999999999999999 x 9 g": None,
        "about 5 g": None,
        "5": None,
        "5 g\n": None,
        "1.5 x 5 g": None,
        "٥ g": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(text,) for text in sizes], "quantity string")
    read = rows.select("quantity", discovery.pack_amount(F.col("quantity")).alias("size"))
    for row in read.collect():
        amount, unit = row["size"]
        assert (None if amount is None else (str(amount), unit)) == sizes[row["quantity"]], row


def test_stored_documents_are_replaced(spark, store):
    staged = staged_rows(fixtures.products(spark))
    first = discovery.store_product_documents(staged, store).collect()
    again = discovery.store_product_documents(staged.union(staged), store)
    assert sorted(again.collect()) == sorted(first)
    oats = next(r for r in first if r["logical_product_key"] == "acme_oat bar")
    assert oats["barcodes"] == ["001", "002", "003"]
    assert oats["ingredients"] == ["fr:sel", "oats", "salt"]
    assert oats["nutriscores"] == [3, 5]
    no_values = next(r for r in first if r["logical_product_key"] == "x_y_a")
    assert no_values["ingredients"] == no_values["nutriscores"] == []
    only = discovery.store_product_documents(staged.where("barcode = '015'"), store)
    assert [r["logical_product_key"] for r in only.collect()] == ["solo_tea"]


def test_search_without_words_or_products(spark):
    staged = staged_rows(fixtures.products(spark))
    titles = spark.createDataFrame([("Oat & oat BAR",), ("...",), (None,), ("Oat & oat BAR",)], "recipe_name string")
    found = discovery.search_products(titles, staged).collect()
    assert [(r["recipe_name"], r["position"], r["logical_product_key"]) for r in found] == [
        ("Oat & oat BAR", 1, "acme_oat bar")
    ]
    assert discovery.search_products(titles, staged.limit(0)).count() == 0


def test_food_groups_are_learned_from_other_records(spark):
    # Made-up records: every third has no group, and the words around them are shared.
    kinds = {"en:beverages": ("juice", "en:water"), "en:cheese": ("brie", "en:milk"), "en:bread": ("loaf", "en:rye")}
    rows, truth = [], {}
    for i in range(90):
        group, (word, tag) = list(kinds.items())[i % 3]
        known = i % 9 > 2
        name = [None, {"lang": "main", "text": f"Fine {word.upper()} {i % 7}"}, {"lang": "fr", "text": None}]
        nutrients = [None, {"name": "salt_100g", "value": float("nan")}, {"name": "fat_100g", "value": i % 5 / 2}]
        rows.append((str(i), name, [None, group] if known else [None, []][i % 2], [tag, None, "en:salt"], nutrients))
        if not known:
            truth[str(i)] = group
    rows.append(("nothing", None, None, None, None))
    columns = ("code", "product_name", "food_groups_tags", "ingredients_original_tags", "nutriments")
    schema = fixtures.products(spark).select(*columns).schema
    products = spark.createDataFrame(rows, schema)
    predicted = {r["code"]: r for r in food_groups.predict_food_groups(products).collect()}
    assert predicted.keys() == {*truth, "nothing"}
    assert all(predicted[code]["food_group"] == group for code, group in truth.items())
    assert all(0 < r["probability"] <= 1 for r in predicted.values())
    none_known = food_groups.predict_food_groups(products.where("code IN ('0', 'nothing')")).collect()
    assert [r["food_group"] for r in none_known] == [None, None]
