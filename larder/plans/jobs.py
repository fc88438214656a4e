"""The three jobs that build the layer store, and the end-to-end refresh.

``run_extract`` loads the raw inputs, ``run_transform`` builds the staging and
analytical tables from the raw layer, and ``run_analysis`` computes the nine
reports. Each job writes whole tables, takes them into use together once all
are written, and returns its audit as a DataFrame read back from the stored
tables. Exceptions propagate: a failed step fails the job and leaves the earlier
tables in use, and a stopped job is recovered by running it again, because every
table is rebuilt from the layer below it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.operators.ingredients import (
    ingredient_matches,
    product_ingredients,
    recipe_ingredients,
)
from larder.operators.products import (
    logical_products,
    product_barcode_mapping,
    stage_barcodes,
)
from larder.operators.reports import (
    analysis_reports,
    load_audit,
    report_sizes,
    transform_audit,
)
from larder.sources.layers import (
    ANALYTICAL,
    RAW,
    STAGING,
    export_reports,
    read_reports,
    read_table,
    register_layers,
    replace_tables,
    take_into_use,
    write_version,
)
from larder.sources.scratch import new_scratch_path, remove_scratch
from larder.sources.tables import load_products, load_recipes, load_recipes_parquet

# Called with (layer, table) after each table is stored.
TableWritten = Callable[[str, str], None]


def _noop(layer: str, table: str) -> None:
    return None


def run_extract(
    spark: SparkSession,
    products_path: str,
    recipes_path: str,
    root: str,
    recipes_format: str = "csv",
) -> DataFrame:
    """Load the product export and the recipe list into the raw layer.

    Products are read from Parquet, keeping the eight used columns; a missing
    one fails the job. Recipes are read from a header CSV with doubled-quote
    escaping, or from Parquet with ``recipes_format="parquet"``. Both tables
    replace earlier contents, but only after both inputs were read in full, so
    a bad file leaves the earlier tables as they are. Tables that the session
    catalog lacks are registered. Returns the load audit over the stored tables.
    """
    products = load_products(spark, products_path)
    if recipes_format == "csv":
        recipes = load_recipes(spark, recipes_path)
    elif recipes_format == "parquet":
        recipes = load_recipes_parquet(spark, recipes_path)
    else:
        raise ValueError(f"unknown recipe format: {recipes_format}")
    replace_tables(spark, {(RAW, "products"): products, (RAW, "recipes"): recipes}, root)
    register_layers(
        spark,
        root,
        (RAW,),
        {(RAW, "products"): products.schema, (RAW, "recipes"): recipes.schema},
        repoint=False,
    )
    return load_audit(
        read_table(spark, root, RAW, "products", schema=products.schema),
        read_table(spark, root, RAW, "recipes", schema=recipes.schema),
    )


def stored_transform_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables built by ``run_transform``, read from the store."""
    return {
        "barcodes": read_table(spark, root, STAGING, "barcodes"),
        "recipe_ingredients": read_table(spark, root, STAGING, "recipe_ingredients"),
        "product_ingredients": read_table(spark, root, STAGING, "product_ingredient_mapping"),
        "logical": read_table(spark, root, ANALYTICAL, "logical_products"),
        "mapping": read_table(spark, root, ANALYTICAL, "product_barcode_mapping"),
        "matches": read_table(spark, root, ANALYTICAL, "ingredient_tag_match"),
    }


def transform_audit_of(spark: SparkSession, root: str) -> DataFrame:
    """The transform audit over the tables currently stored under ``root``."""
    t = stored_transform_tables(spark, root)
    return transform_audit(
        t["barcodes"],
        t["recipe_ingredients"],
        t["product_ingredients"],
        t["logical"],
        t["mapping"],
        t["matches"],
    )


def run_transform(
    spark: SparkSession, root: str, on_table_written: TableWritten = _noop
) -> DataFrame:
    """Build the staging and analytical tables from the raw layer.

    Barcodes are staged and stored first; every later table reads the stored
    copy, so record ids are computed once and every table agrees on them.
    The tables replace earlier contents together, once all are written, and tables
    that the session catalog lacks are registered. ``on_table_written`` is told
    about each written table, for progress reporting. Returns the transform
    audit.
    """
    raw_products = read_table(spark, root, RAW, "products")
    raw_recipes = read_table(spark, root, RAW, "recipes")

    versions = []

    def store(df: DataFrame, layer: str, name: str) -> DataFrame:
        versions.append(write_version(df, root, layer, name))
        on_table_written(layer, name)
        return spark.read.schema(df.schema).parquet(versions[-1])

    ids_scratch = new_scratch_path(spark, "transform-ids")
    try:
        barcodes = store(
            stage_barcodes(raw_products, scratch_path=f"{ids_scratch}/barcodes"),
            STAGING,
            "barcodes",
        )
        logical = store(
            logical_products(barcodes, scratch_path=f"{ids_scratch}/logical"),
            ANALYTICAL,
            "logical_products",
        )
        mapping = store(
            product_barcode_mapping(barcodes, logical), ANALYTICAL, "product_barcode_mapping"
        )
        recipe_ing = store(recipe_ingredients(raw_recipes), STAGING, "recipe_ingredients")
        product_ing = store(product_ingredients(barcodes), STAGING, "product_ingredient_mapping")
        matches = store(
            ingredient_matches(recipe_ing, product_ing), ANALYTICAL, "ingredient_tag_match"
        )
        take_into_use(spark, versions)
    finally:
        remove_scratch(spark, ids_scratch)
    written = {
        (STAGING, "barcodes"): barcodes,
        (STAGING, "recipe_ingredients"): recipe_ing,
        (STAGING, "product_ingredient_mapping"): product_ing,
        (ANALYTICAL, "logical_products"): logical,
        (ANALYTICAL, "product_barcode_mapping"): mapping,
        (ANALYTICAL, "ingredient_tag_match"): matches,
    }
    register_layers(
        spark,
        root,
        (STAGING, ANALYTICAL),
        {key: df.schema for key, df in written.items()},
        repoint=False,
    )
    return transform_audit(barcodes, recipe_ing, product_ing, logical, mapping, matches)


def run_analysis(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine reports over the tables that ``run_transform`` stored, labelled.

    Only the four tables the reports read are opened.
    """
    return analysis_reports(
        read_table(spark, root, STAGING, "barcodes"),
        read_table(spark, root, ANALYTICAL, "logical_products"),
        read_table(spark, root, STAGING, "recipe_ingredients"),
        read_table(spark, root, STAGING, "product_ingredient_mapping"),
    )


def run_all_phases(
    spark: SparkSession,
    products_path: str,
    recipes_path: str,
    root: str,
    recipes_format: str = "csv",
) -> DataFrame:
    """Extract, transform and analyse, in that order, as one refresh.

    Each phase finishes before the next starts; the reports are stored under
    ``root/reports``. A table already registered over another store stays there;
    ``register_layers`` points it at this one. Returns the two load audit rows and the seven
    transform audit rows.
    """
    extract = run_extract(spark, products_path, recipes_path, root, recipes_format)
    transform = run_transform(spark, root)
    export_reports(run_analysis(spark, root), root)
    return extract.unionByName(transform)


def stored_report_sizes(
    spark: SparkSession, root: str, labels, schemas: dict | None = None
) -> DataFrame:
    """Report sizes read back from the reports stored under ``root``."""
    return report_sizes(read_reports(spark, root, labels, schemas=schemas))
