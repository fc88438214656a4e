"""Ready-made runs over a folder of exports: ``products.parquet``, ``recipes.parquet``
and optionally ``products_next.parquet``.

Each function takes ``(spark, folder)`` and returns a DataFrame, so a team can
run any table builder, report or job over an export folder in one call. Jobs
that store tables write them to a fresh layer store under the session's shared
checkpoint folder. Reports that do not show ``record_id`` stage the products
without numbering them, which saves the numbering sort; the row set is the
same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import catalogs as cat
from larder.operators import consistency as con
from larder.operators import discovery as disc
from larder.operators import food_groups as food
from larder.operators import ingredients as ing
from larder.operators import products as prod
from larder.operators import reports as rep
from larder.operators import similarity as sim
from larder.operators import summaries as summ
from larder.plans import jobs
from larder.sources import layers
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import load_products as read_products
from larder.sources.tables import load_recipes_parquet
from larder.streaming import catalog_updates as upd

PRODUCTS_FILE = "products.parquet"
PRODUCTS_NEXT_FILE = "products_next.parquet"
RECIPES_FILE = "recipes.parquet"


def _file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_products(spark, _file(folder, PRODUCTS_FILE))


def _recipes(spark: SparkSession, folder: str) -> DataFrame:
    return load_recipes_parquet(spark, _file(folder, RECIPES_FILE))


def _unnumbered(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with a NULL ``record_id``, for results that never show it."""
    staged = prod.staged_rows(_products(spark, folder))
    return staged.select(F.lit(None).cast("long").alias("record_id"), *staged.columns)


def _numbered_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Product ingredients with record ids, which only the columns in use are numbered for."""
    columns = ("record_id", "barcode", "ingredients_original_tags")
    return ing.product_ingredients(prod.stage_barcodes(_products(spark, folder), columns=columns))


def _store(spark: SparkSession, label: str) -> str:
    return new_scratch_path(spark, f"store-{label}")


def _built_store(spark: SparkSession, folder: str, label: str) -> str:
    root = _store(spark, label)
    jobs.run_extract(
        spark, _file(folder, PRODUCTS_FILE), _file(folder, RECIPES_FILE), root, "parquet"
    )
    jobs.run_transform(spark, root)
    return root


# Sources and sinks


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product export with its eight used columns."""
    return _products(spark, folder)


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the recipe list as ``raw_layer.recipes`` twice and read it back."""
    root = _store(spark, "write-table")
    recipes = _recipes(spark, folder)
    layers.write_table(recipes, root, layers.RAW, "recipes")
    layers.write_table(recipes, root, layers.RAW, "recipes")
    return layers.read_table(spark, root, layers.RAW, "recipes")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Extract into a new store, then read ``raw_layer.products`` back."""
    root = _store(spark, "read-table")
    jobs.run_extract(
        spark, _file(folder, PRODUCTS_FILE), _file(folder, RECIPES_FILE), root, "parquet"
    )
    return layers.read_table(spark, root, layers.RAW, "products")


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store, store the nine reports twice, and size the stored copies."""
    root = _built_store(spark, folder, "export-reports")
    layers.export_reports(jobs.run_analysis(spark, root), root)
    reports = jobs.run_analysis(spark, root)
    layers.export_reports(reports, root)
    schemas = {label: df.schema for label, df in reports.items()}
    return jobs.stored_report_sizes(spark, root, rep.REPORT_NAMES, schemas)


# Table builders


def stage_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return prod.stage_barcodes(_products(spark, folder))


def logical_products(spark: SparkSession, folder: str) -> DataFrame:
    return prod.logical_products(_unnumbered(spark, folder))


def product_barcode_mapping(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("record_id", "barcode", "brands", "normalized_product_name", "logical_product_key")
    barcodes = prod.stage_barcodes(_products(spark, folder), columns=columns)
    return prod.product_barcode_mapping(barcodes, prod.logical_products(barcodes))


def recipe_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return ing.recipe_ingredients(_recipes(spark, folder))


def product_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return _numbered_ingredients(spark, folder)


def ingredient_matches(spark: SparkSession, folder: str) -> DataFrame:
    recipe_ing = ing.recipe_ingredients(_recipes(spark, folder))
    return ing.ingredient_matches(recipe_ing, _numbered_ingredients(spark, folder))


def match_fanout_by_ingredient(spark: SparkSession, folder: str) -> DataFrame:
    recipe_ing = ing.recipe_ingredients(_recipes(spark, folder))
    product_ing = ing.product_ingredients(_unnumbered(spark, folder))
    return ing.match_fanout_by_ingredient(recipe_ing, product_ing)


# Reports


def barcode_count(spark: SparkSession, folder: str) -> DataFrame:
    return rep.barcode_count(_unnumbered(spark, folder))


def duplicate_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return rep.duplicate_group_count(prod.logical_groups(_unnumbered(spark, folder)))


def missing_brand_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rep.missing_brand_rate(_unnumbered(spark, folder))


def quality_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rep.quality_error_rate(_unnumbered(spark, folder))


def empty_name_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rep.empty_name_rate(_unnumbered(spark, folder))


def empty_name_rate_raw(spark: SparkSession, folder: str) -> DataFrame:
    return rep.empty_name_rate(_products(spark, folder))


def top_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_duplicate_groups(prod.logical_groups(_unnumbered(spark, folder)))


def nutriscore_variants(spark: SparkSession, folder: str) -> DataFrame:
    return rep.nutriscore_variants(_unnumbered(spark, folder))


def top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_ingredients(ing.product_ingredients(_unnumbered(spark, folder)))


def unmatched_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    recipe_ing = ing.recipe_ingredients(_recipes(spark, folder))
    product_ing = ing.product_ingredients(_unnumbered(spark, folder))
    return ing.unmatched_ingredients(recipe_ing, product_ing)


# Consistency reports


def barcode_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return con.barcode_collisions(_unnumbered(spark, folder))


def brand_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return con.brand_spelling_variants(_unnumbered(spark, folder))


def ingredient_coverage_by_recipe(spark: SparkSession, folder: str) -> DataFrame:
    recipes = _recipes(spark, folder)
    product_ing = ing.product_ingredients(_unnumbered(spark, folder))
    return con.ingredient_coverage_by_recipe(recipes, ing.recipe_ingredients(recipes), product_ing)


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode changes from ``products.parquet`` to ``products_next.parquet``."""
    later = read_products(spark, _file(folder, PRODUCTS_NEXT_FILE))
    return con.export_changes(_products(spark, folder), later)


def canonical_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return con.canonical_name_conflicts(_unnumbered(spark, folder))


def logical_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Logical product sizes in ``products.parquet`` against ``products_next.parquet``."""
    later = prod.staged_rows(read_products(spark, _file(folder, PRODUCTS_NEXT_FILE)))
    return con.logical_product_changes(_unnumbered(spark, folder), later)


# Finding and merging products


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    return sim.similar_products(_unnumbered(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    return sim.product_families(prod.logical_groups(_unnumbered(spark, folder)))


def suggest_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    recipe_ing = ing.recipe_ingredients(_recipes(spark, folder))
    return sim.suggest_ingredients(recipe_ing, ing.product_ingredients(_unnumbered(spark, folder)))


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The products whose names match each recipe's title best."""
    titles = _recipes(spark, folder).select(F.col("name").alias("recipe_name"))
    return disc.search_products(titles, _unnumbered(spark, folder))


def pack_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return disc.pack_sizes(spark.read.parquet(_file(folder, PRODUCTS_FILE)))


def predict_food_groups(spark: SparkSession, folder: str) -> DataFrame:
    return food.predict_food_groups(_products(spark, folder))


# Catalogues for other teams


def product_documents(spark: SparkSession, folder: str) -> DataFrame:
    return disc.store_product_documents(_unnumbered(spark, folder), _store(spark, "documents"))


def country_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Store one catalogue per country and size each from its stored rows."""
    root = _store(spark, "country-catalogs")
    cat.store_country_catalogs(spark.read.parquet(_file(folder, PRODUCTS_FILE)), root)
    return cat.country_sizes(cat.read_country_catalogs(spark, root))


def quarantine_products(spark: SparkSession, folder: str) -> DataFrame:
    return cat.store_quarantine(_products(spark, folder), _store(spark, "quarantine"))


def product_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return cat.product_nutrition(_unnumbered(spark, folder))


def shopping_list(spark: SparkSession, folder: str) -> DataFrame:
    recipe_ing = ing.recipe_ingredients(_recipes(spark, folder))
    return cat.shopping_list(recipe_ing, _unnumbered(spark, folder))


def apply_catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue of ``products.parquet`` after all of ``products_next.parquet`` streamed in."""
    root = _store(spark, "catalog-updates")
    updates = _file(folder, PRODUCTS_NEXT_FILE)
    upd.store_catalog(spark.read.parquet(_file(folder, PRODUCTS_FILE)), root)
    # A stream reads folders or patterns; in braces, a single file's name is a pattern too.
    pattern = _file(folder, f"{{{PRODUCTS_NEXT_FILE}}}")
    stream = spark.readStream.schema(spark.read.parquet(updates).schema).parquet(pattern)
    upd.take_updates(stream, root, f"{root}/updates-taken")
    return upd.current_catalog(spark, root)


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    return summ.catalog_cube(spark.read.parquet(_file(folder, PRODUCTS_FILE)))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    exports = (spark.read.parquet(_file(folder, f)) for f in (PRODUCTS_FILE, PRODUCTS_NEXT_FILE))
    return summ.product_history(*exports)


# Audits and jobs


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rep.load_audit(_products(spark, folder), _recipes(spark, folder))


def transform_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the six built tables, computed without storing, numbering or joining them."""
    barcodes = _unnumbered(spark, folder)
    return rep.expected_transform_audit(
        barcodes,
        ing.recipe_ingredients(_recipes(spark, folder)),
        ing.product_ingredients(barcodes),
        prod.logical_groups(barcodes),
    )


def run_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Extract into a new store, run the transform job and return its audit."""
    root = _built_store(spark, folder, "run-transform")
    return jobs.transform_audit_of(spark, root)


def run_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new store and return the size of each of the nine reports."""
    root = _built_store(spark, folder, "run-analysis")
    return rep.report_sizes(jobs.run_analysis(spark, root))
