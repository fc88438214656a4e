"""What a shop or a search page needs: documents, text search and pack sizes of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.expressions import ENGLISH_PREFIX, delete_all, lower_text
from larder.operators.products import logical_groups, staged_rows
from larder.sources.layers import ANALYTICAL, current_path, write_table
from larder.sources.workspace import Workspace

KEY = "logical_product_key"
DOCUMENT_TABLE = "product_documents"

# A number and a unit, after an optional count such as in "6 x 33 cl".
QUANTITY = (
    r"(?i)\A[ \u00a0]*(?:([0-9]+)[ \u00a0]*x[ \u00a0]*)?([0-9]+(?:[.,][0-9]+)?)"
    r"[ \u00a0]*(g|grams?|kg|oz|ml|cl|l)[ \u00a0]*\z"
)
# Each unit in grams or millilitres.
UNITS = {
    "g": ("1", "g"),
    "gram": ("1", "g"),
    "grams": ("1", "g"),
    "kg": ("1000", "g"),
    "oz": ("28.349523125", "g"),
    "ml": ("1", "ml"),
    "cl": ("10", "ml"),
    "l": ("1000", "ml"),
}
AMOUNT_TYPE = "decimal(18,1)"

WORD = r"[\p{L}\p{N}]+"


def product_documents(barcodes: DataFrame) -> DataFrame:
    """One row per logical product with the distinct values of all its rows, in order.

    Values are made distinct before they are gathered, so a product with very many rows
    sends each of its names, barcodes, ingredients, food groups and scores once.
    """

    def texts(kind: str, values: Column) -> Column:
        """Null lists and null texts give no value."""
        return F.transform(
            F.coalesce(F.array_compact(values), F.array().cast("array<string>")),
            lambda v: _value(kind, text=v),
        )

    names = F.filter("product_name", lambda n: n["lang"].isNotNull() & n["text"].isNotNull())
    ingredients = F.transform("ingredients_original_tags", lambda t: delete_all(t, ENGLISH_PREFIX))
    values = F.concat(
        F.transform(names, lambda n: _value("name", n["lang"], n["text"])),
        texts("brand", F.array("brands")),
        texts("main name", F.array("normalized_product_name")),
        texts("barcode", F.array("barcode")),
        texts("ingredient", ingredients),
        texts("food group", F.col("food_groups_tags")),
        F.array(_value("score", score=F.col("nutriscore"))),
    )
    keyed = barcodes.where(F.col(KEY).isNotNull())
    found = keyed.select(KEY, F.explode(values).alias("value")).select(KEY, "value.*").distinct()

    def gathered(kind: str, value: str | Column) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, value)))

    return found.groupBy(KEY).agg(
        F.min(F.when(F.col("kind") == "brand", F.col("text"))).alias("canonical_brand"),
        F.min(F.when(F.col("kind") == "main name", F.col("text"))).alias("canonical_product_name"),
        gathered("name", F.struct("lang", "text")).alias("names"),
        gathered("barcode", F.col("text")).alias("barcodes"),
        gathered("ingredient", F.col("text")).alias("ingredients"),
        gathered("food group", F.col("text")).alias("food_groups"),
        gathered("score", F.col("score")).alias("nutriscores"),
    )


def _value(kind: str, lang: Column | None = None, text: Column | None = None, score: Column | None = None) -> Column:
    missing = F.lit(None)
    return F.struct(
        F.lit(kind).alias("kind"),
        (missing if lang is None else lang).cast("string").alias("lang"),
        (missing if text is None else text).cast("string").alias("text"),
        (missing if score is None else score).cast("int").alias("score"),
    )


def store_product_documents(barcodes: DataFrame, root: str) -> DataFrame:
    """Store each product as one line of JSON, replacing earlier documents, and read them back."""
    documents = product_documents(barcodes)
    write_table(documents, root, ANALYTICAL, DOCUMENT_TABLE, file_format="json")
    spark = barcodes.sparkSession
    stored = spark.read.schema(documents.schema).option("mode", "FAILFAST")
    return stored.json(current_path(spark, root, ANALYTICAL, DOCUMENT_TABLE))


def pack_amount(quantity: Column) -> Column:
    """A struct of ``amount``, in grams or millilitres to one decimal, and ``unit``.

    Both are null if the text is not a number and a unit, or if the amount does not fit.
    """
    part = [F.regexp_extract(quantity, QUANTITY, group) for group in (1, 2, 3)]
    unit = F.lower(part[2])
    factor, base = F.lit(None).cast("decimal(13,9)"), F.lit(None).cast("string")
    for name, (size, measured_in) in UNITS.items():
        factor = F.when(unit == name, F.lit(size).cast("decimal(13,9)")).otherwise(factor)
        base = F.when(unit == name, measured_in).otherwise(base)
    number = F.translate(part[1], ",", ".").try_cast("decimal(29,12)")
    one = F.try_multiply(number, factor).try_cast("decimal(33,16)")
    all_of_them = F.try_multiply(one, part[0].try_cast("decimal(17,0)"))
    amount = F.when(part[0] == "", F.round(one, 1).try_cast(AMOUNT_TYPE)).otherwise(
        F.round(all_of_them, 1).try_cast(AMOUNT_TYPE)
    )
    return F.struct(amount.alias("amount"), F.when(amount.isNotNull(), base).alias("unit"))


def pack_sizes(products: DataFrame) -> DataFrame:
    """Staged rows of each logical product by pack size; unreadable sizes are null."""
    staged = staged_rows(products, carried=["quantity"]).where(F.col(KEY).isNotNull())
    # Equal texts are added up first, so each is read once for a product and task.
    texts = staged.groupBy(KEY, "quantity").agg(F.count("*").alias("n"))
    sized = texts.select(KEY, pack_amount(F.col("quantity")).alias("size"), "n")
    return sized.groupBy(KEY, "size.amount", "size.unit").agg(F.sum("n").alias("barcode_rows"))


def _words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lower_text)


def search_products(titles: DataFrame, barcodes: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` logical products whose names match each title best, by BM25.

    ``titles`` has a column ``recipe_name``; nulls and repeats are left out. Products of
    one name score alike, so each distinct name is scored once, and only the best names
    of a title are turned back into products. Equal scores are ordered by key.
    """
    space = Workspace(barcodes.sparkSession, "search")
    products = space.keep(logical_groups(barcodes).select(KEY, F.col("canonical_product_name").alias("name")))
    names = products.groupBy("name").agg(F.count("*").alias("products"), F.min(KEY).alias("first_key"))
    names = space.keep(names.withColumn("words", _words("name")).withColumn("length", F.size("words")))
    total = names.agg(
        F.sum("products").alias("all_products"),
        (F.sum(F.col("length") * F.col("products")) / F.sum("products")).alias("mean_length"),
    )

    wanted = titles.select("recipe_name").where("recipe_name IS NOT NULL").distinct()
    wanted = wanted.select("recipe_name", F.explode(F.array_distinct(_words("recipe_name"))).alias("word"))
    uses = names.select("name", "products", "first_key", "length", F.explode("words").alias("word"))
    uses = uses.join(wanted.select("word").distinct(), "word", "left_semi")
    uses = space.keep(uses.groupBy("name", "products", "first_key", "length", "word").agg(F.count("*").alias("f")))
    known_in = uses.groupBy("word").agg(F.sum("products").alias("n"))

    # One row of totals joins the words, of which there are few, not the products.
    rarity = F.ln(1 + (F.col("all_products") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = known_in.join(F.broadcast(total)).select("word", rarity.alias("rarity"), "mean_length")
    f, length = F.col("f"), F.col("length") / F.col("mean_length")
    score = F.round(F.sum(F.col("rarity") * 2.2 * f / (f + 0.3 + 0.9 * length)), 6)
    scored = (
        wanted.join(weights, "word")
        .join(uses, "word")
        .groupBy("recipe_name", "name", "first_key")
        .agg(score.alias("score"))
    )

    def best(rows: DataFrame, group: str, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
        return rows.withColumn("position", place).where(F.col("position") <= most)

    by_score = F.desc("score")
    names_found = space.keep(best(scored, "recipe_name", by_score, F.asc("first_key")).drop("position"))
    candidates = products.join(names_found.select("name").distinct(), "name", "left_semi")
    candidates = best(candidates, "name", F.asc(KEY)).drop("position")
    found = best(names_found.join(candidates, "name"), "recipe_name", by_score, F.asc(KEY))
    return space.finish(
        found.select(
            "recipe_name",
            F.col("position").cast("long").alias("position"),
            KEY,
            F.col("name").alias("canonical_product_name"),
            "score",
        )
    )
