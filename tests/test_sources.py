import pytest

from larder.sources import layers
from larder.sources.tables import PRODUCT_COLUMNS, load_products, load_recipes
from tests import fixtures


def test_load_products_keeps_the_eight_columns(spark, tmp_path):
    path = str(tmp_path / "products.parquet")
    fixtures.products(spark).write.parquet(path)
    loaded = load_products(spark, path)
    assert tuple(loaded.columns) == PRODUCT_COLUMNS
    assert loaded.count() == len(fixtures.PRODUCT_ROWS)
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "countries_tags" not in plan


def test_load_products_rejects_a_missing_column(spark, tmp_path):
    path = str(tmp_path / "products.parquet")
    fixtures.products(spark).drop("nutriscore_score").write.parquet(path)
    with pytest.raises(ValueError, match="nutriscore_score"):
        load_products(spark, path)


def test_recipe_csv_round_trip_keeps_text_whole(spark, tmp_path):
    # Titles with quotes, commas, a line end and non-ASCII letters, made up for the test.
    rows = fixtures.RECIPE_ROWS + [
        (6, 'Grandma\'s "best", crème brûlée', "https://example.org/r/6", '["en:milk", "en:egg"]'),
        (7, "two\nlines", "", '["en:oats"]'),
        (8, "  led and trailed\t", None, "[]"),
    ]
    df = spark.createDataFrame(rows, fixtures.RECIPES_SCHEMA)
    path = str(tmp_path / "recipes_csv")
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    with open(next((tmp_path / "recipes_csv").glob("*.csv"))) as handle:
        assert handle.readline().strip() == "id,name,url,ingredients"
    loaded = load_recipes(spark, path)
    assert dict(loaded.dtypes)["id"] == "bigint"
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_write_twice_replaces(spark, store):
    recipes = fixtures.recipes(spark)
    layers.write_table(recipes, store, layers.RAW, "recipes")
    layers.write_table(recipes, store, layers.RAW, "recipes")
    back = layers.read_table(spark, store, layers.RAW, "recipes")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        fixtures.RECIPE_ROWS, key=lambda r: r[0]
    )


def test_register_layers_is_idempotent_and_follows_the_store(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    layers.write_table(fixtures.recipes(spark), first, layers.RAW, "recipes")
    layers.write_table(fixtures.recipes(spark).limit(2), second, layers.RAW, "recipes")
    assert layers.register_layers(spark, first) == [(layers.RAW, "recipes")]
    assert layers.register_layers(spark, first) == [(layers.RAW, "recipes")]
    assert spark.table("raw_layer.recipes").count() == 5
    layers.register_layers(spark, second)
    assert spark.table("raw_layer.recipes").count() == 2
    counts = layers.registered_row_counts(spark, [(layers.RAW, "recipes")]).collect()
    assert [tuple(r) for r in counts] == [("raw_layer", "recipes", 2)]


def test_export_reports_replaces_each_report(spark, store):
    reports = {"a": fixtures.recipes(spark), "b": fixtures.recipes(spark).limit(1)}
    layers.export_reports(reports, store)
    layers.export_reports(reports, store)
    back = layers.read_reports(spark, store, ["a", "b"])
    assert back["a"].count() == 5 and back["b"].count() == 1


def test_recipe_types_can_be_inferred(spark, tmp_path):
    path = str(tmp_path / "recipes_csv")
    (
        fixtures.recipes(spark)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )
    loaded = load_recipes(spark, path, schema=None)
    assert dict(loaded.dtypes)["id"] in ("int", "bigint")
    assert loaded.where("id = 1").first()["ingredients"] == '["en:oats", "en:salt","en:salt"]'


def test_register_only_the_layers_asked_for(spark, tmp_path):
    root = str(tmp_path / "store")
    layers.write_table(fixtures.recipes(spark), root, layers.RAW, "recipes")
    layers.write_table(fixtures.recipes(spark), root, layers.STAGING, "recipe_ingredients")
    got = layers.register_layers(spark, root, (layers.STAGING,))
    assert got == [(layers.STAGING, "recipe_ingredients")]
    assert layers.registered_row_counts(spark, []).count() == 0


def test_register_follows_a_store_with_other_columns(spark, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    narrow = fixtures.recipes(spark).select("id", "name")
    layers.write_table(narrow, first, layers.STAGING, "recipe_ingredients")
    layers.register_layers(spark, first, (layers.STAGING,), {(layers.STAGING, "recipe_ingredients"): narrow.schema})
    wide = fixtures.recipes(spark)
    layers.write_table(wide, second, layers.STAGING, "recipe_ingredients")
    layers.register_layers(spark, second, (layers.STAGING,), {(layers.STAGING, "recipe_ingredients"): wide.schema})
    assert spark.table("staging_layer.recipe_ingredients").columns == wide.columns
    assert layers.read_table(spark, first, layers.STAGING, "recipe_ingredients").count() == 5


def test_recipe_header_in_another_order_is_refused(spark, tmp_path):
    (tmp_path / "recipes.csv").write_text("id,url,name,ingredients\n1,u,n,[]\n")
    with pytest.raises(Exception, match="CSV header does not conform|header"):
        load_recipes(spark, str(tmp_path / "recipes.csv")).collect()


def test_register_picks_up_a_changed_type_and_jobs_leave_other_stores_alone(spark, tmp_path):
    here, elsewhere = str(tmp_path / "here"), str(tmp_path / "elsewhere")
    recipes = fixtures.recipes(spark)
    layers.write_table(recipes, here, layers.RAW, "recipes")
    layers.register_layers(spark, here)
    layers.write_table(recipes.selectExpr("CAST(id AS STRING) AS id", "name"), here, layers.RAW, "recipes")
    layers.register_layers(spark, here)
    assert spark.table("raw_layer.recipes").dtypes == [("id", "string"), ("name", "string")]
    layers.write_table(recipes.limit(1), elsewhere, layers.RAW, "recipes")
    layers.register_layers(spark, elsewhere, repoint=False)
    assert spark.table("raw_layer.recipes").count() == 5


def test_a_version_is_used_only_once_it_is_complete(spark, store):
    recipes = fixtures.recipes(spark)

    def stored():
        return layers.read_table(spark, store, layers.RAW, "recipes").count()

    layers.write_table(recipes, store, layers.RAW, "recipes")
    pending = layers.write_version(recipes.limit(3), store, layers.RAW, "recipes")
    assert stored() == 5
    failing = recipes.selectExpr("id", "raise_error('stopped while writing') AS name")
    with pytest.raises(Exception, match="stopped while writing"):
        layers.write_table(failing, store, layers.RAW, "recipes")
    assert stored() == 5
    assert pending == layers.write_version(recipes.limit(3), store, layers.RAW, "recipes")
    layers.take_into_use(spark, [pending])
    assert stored() == 3


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark, store):
    layers.write_table(fixtures.recipes(spark), store, layers.RAW, "recipes")
    for left in (4, 3, 2):
        smaller = layers.read_table(spark, store, layers.RAW, "recipes").orderBy("id").limit(left)
        layers.write_table(smaller, store, layers.RAW, "recipes")
        assert layers.read_table(spark, store, layers.RAW, "recipes").count() == left
