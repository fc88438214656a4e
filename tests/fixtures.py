"""Small hand-built inputs that exercise every edge case of the catalogue jobs.

All rows are made up for the tests. Products cover NULL, empty and blank
values, names without or with two main entries, separator collisions in the
grouping key and repeated barcodes; recipes cover spaces after the prefix,
commas inside quotes, empty items, ``[]`` and NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCTS_SCHEMA = (
    "code string, brands string, product_name array<struct<lang:string,text:string>>, "
    "countries_tags array<string>, data_quality_errors_tags array<string>, "
    "food_groups_tags array<string>, ingredients_original_tags array<string>, "
    "nutriments array<struct<name:string,value:double>>, nutriscore_score int"
)

RECIPES_SCHEMA = "id bigint, name string, url string, ingredients string"


def _names(*entries):
    if entries == (None,):
        return None
    return [{"lang": lang, "text": text} for lang, text in entries]


def _row(code, brands, names, errors, tags, score):
    return (
        code,
        brands,
        names,
        ["en:canada"],
        errors,
        ["en:snacks"],
        tags,
        [{"name": "fat_100g", "value": 1.5}],
        score,
    )


PRODUCT_ROWS = [
    _row("001", "Acme", _names(("main", "Oat Bar"), ("fr", "Barre")), None, ["en:oats", "en:salt"], 3),
    _row("002", " ACME ", _names(("main", " oat bar ")), [], ["en:oats", "en:oats"], 5),
    _row("003", "Acme", _names(("main", "OAT BAR")), ["e1", "e2"], ["fr:sel"], None),
    _row("004", None, _names(("main", "Milk")), None, ["en:milk"], 0),
    _row("005", "  ", _names(("main", "Milk")), None, [], 0),
    _row(None, "Acme", _names(("main", "Ghost")), None, ["en:tofu"], 1),
    _row("007", "Acme", None, None, None, 1),
    _row("008", "Acme", [], None, None, 1),
    _row("009", "Acme", _names(("fr", "Lait")), None, None, 1),
    _row("010", "Duo", _names(("main", "A"), ("main", "B")), None, ["en:salt"], 2),
    _row("011", "Acme", _names(("main", None)), None, None, 1),
    _row("012", "Acme", _names(("main", " ")), None, [None], 1),
    _row("013", "x_y", _names(("main", "a")), None, None, None),
    _row("014", "x", _names(("main", "y_a")), None, None, None),
    _row("015", "Solo", _names(("main", "Tea")), ["e1"], ["en:green:tea"], -2),
    _row("015", "Solo", _names(("main", "tea")), None, None, -2),
]

RECIPE_ROWS = [
    (1, "porridge", "https://example.org/recipes/1", '["en:oats", "en:salt","en:salt"]'),
    (2, "milk tea", "https://example.org/recipes/2", '["en:milk", "en: sugar", "turmeric"]'),
    (3, "tofu bowl", "https://example.org/recipes/3", '["en:tofu", "en:salt, coarse", ""]'),
    (4, "nothing", "https://example.org/recipes/4", "[]"),
    (5, "unknown", None, None),
]


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRODUCT_ROWS, PRODUCTS_SCHEMA)


def recipes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RECIPE_ROWS, RECIPES_SCHEMA)


def write_inputs(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Write the products as Parquet and the recipes as a header CSV; return both paths."""
    products_path = f"{folder}/products.parquet"
    recipes_path = f"{folder}/recipes_csv"
    products(spark).write.mode("overwrite").parquet(products_path)
    (
        recipes(spark)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(recipes_path)
    )
    return products_path, recipes_path
