"""Product-side table builders: staged barcodes, logical products and their link.

A *logical product* is the set of barcode records that share a normalized
brand and main name. The grouping key is exact: ``brand + "_" + name`` after
trimming and lower-casing, with no escaping of the separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, ArrayType, DataType

from larder.functions.expressions import normalize_text, trim_spaces
from larder.functions.ids import dense_ids

# Output columns of the staged barcode table, in order.
BARCODE_COLUMNS = (
    "record_id",
    "brands",
    "normalized_brand",
    "barcode",
    "normalized_product_name",
    "data_quality_errors_tags",
    "has_quality_errors",
    "quality_error_count",
    "food_groups_tags",
    "ingredients_original_tags",
    "nutriments",
    "nutriscore",
    "product_name",
    "is_groupable",
    "logical_product_key",
)

LOGICAL_PRODUCT_COLUMNS = (
    "logical_product_id",
    "logical_product_key",
    "canonical_brand",
    "canonical_product_name",
    "barcode_count",
)

# Short columns that staged rows are numbered by, before the hash of their content.
SORT_COLUMNS = ("barcode", "normalized_product_name", "brands", "nutriscore")
_CONTENT = "__larder_content"

# The name entry whose text is a record's main name.
MAIN_LANGUAGE = "main"

# Joins the normalized brand and name into the grouping key.
KEY_SEPARATOR = "_"


def staged_rows(
    products: DataFrame, lang: str = MAIN_LANGUAGE, carried: Sequence[str] = ()
) -> DataFrame:
    """Stage products without numbering them: every column but ``record_id``.

    Columns of ``products`` named in ``carried`` are added at the end, unchanged.

    One row per record and ``product_name`` entry whose ``lang`` equals
    ``lang`` exactly. A record without such an entry gives no row and one with
    two gives two. Records with a NULL ``code`` or NULL name list are dropped;
    an empty ``code`` stays. The NULL filter is written before the unnest, so
    it reaches the Parquet scan; the language test follows the unnest as a
    plain filter, which keeps the whole stage in generated code (a lambda
    inside the unnest would not be).
    """
    unnested = (
        products.where(F.col("code").isNotNull() & F.col("product_name").isNotNull())
        .select(
            "brands",
            "code",
            "data_quality_errors_tags",
            "food_groups_tags",
            "ingredients_original_tags",
            "nutriments",
            "nutriscore_score",
            "product_name",
            *carried,
            F.explode("product_name").alias("main_name"),
        )
        .where(F.col("main_name").getField("lang") == F.lit(lang))
    )
    brand = normalize_text("brands")
    name = normalize_text(F.col("main_name").getField("text"))
    trimmed_brand = trim_spaces("brands")
    groupable = trimmed_brand.isNotNull() & (trimmed_brand != F.lit(""))
    key = F.when(groupable, F.concat(brand, F.lit(KEY_SEPARATOR), name))
    errors = F.col("data_quality_errors_tags")
    return unnested.select(
        "brands",
        brand.alias("normalized_brand"),
        F.col("code").alias("barcode"),
        name.alias("normalized_product_name"),
        errors,
        errors.isNotNull().alias("has_quality_errors"),
        F.coalesce(F.array_size(errors).cast("long"), F.lit(0).cast("long")).alias(
            "quality_error_count"
        ),
        "food_groups_tags",
        "ingredients_original_tags",
        "nutriments",
        F.col("nutriscore_score").alias("nutriscore"),
        "product_name",
        groupable.alias("is_groupable"),
        key.alias("logical_product_key"),
        *carried,
    )


def _hashable(data_type: DataType) -> bool:
    if isinstance(data_type, MapType):
        return False
    if isinstance(data_type, ArrayType):
        return _hashable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_hashable(f.dataType) for f in data_type.fields)
    return True


def record_order(staged: DataFrame) -> list:
    """Sort order behind ``record_id``.

    Barcode, then normalized name with NULL last; brand and score break most
    remaining ties, and a hash of the row's content breaks the rest, so only
    rows with identical content can swap ids. That keeps the numbering
    repeatable when a task is recomputed.
    """
    content = [
        c
        for c in (
            "brands",
            "product_name",
            "data_quality_errors_tags",
            "food_groups_tags",
            "ingredients_original_tags",
            "nutriments",
            "nutriscore",
        )
        if _hashable(staged.schema[c].dataType)
    ]
    return [*[F.col(c).asc_nulls_last() for c in SORT_COLUMNS], F.xxhash64(*content)]


def stage_barcodes(
    products: DataFrame,
    lang: str = MAIN_LANGUAGE,
    scratch_path: str | None = None,
    columns: Sequence[str] = BARCODE_COLUMNS,
) -> DataFrame:
    """The staged barcode table: ``staged_rows`` numbered 1..N by ``record_order``.

    Numbering needs one range shuffle of the staged rows; see ``dense_ids``. With
    fewer ``columns``, only those and the short sort columns are shuffled and kept;
    the ids stay the same.
    """
    staged = staged_rows(products, lang)
    *short, content = record_order(staged)
    kept = [c for c in staged.columns if c in columns or c in SORT_COLUMNS]
    rows = staged.select(*kept, content.alias(_CONTENT))
    return dense_ids(rows, [*short, F.col(_CONTENT).asc()], "record_id", scratch_path).select(*columns)


def logical_groups(barcodes: DataFrame) -> DataFrame:
    """One row per grouping key, with canonical values and the group size, unnumbered.

    ``canonical_brand`` is the least raw brand and ``canonical_product_name``
    the least normalized name, in code-point order; the two may come from
    different rows. ``barcode_count`` counts rows, so repeated records and
    repeated barcodes count every time. Aggregation is partial on the map side,
    so a key that holds a large share of all rows reaches the shuffle as one
    row per task. Reports that never show the id use this directly.
    """
    return (
        barcodes.where(F.col("logical_product_key").isNotNull())
        .groupBy("logical_product_key")
        .agg(
            F.min("brands").alias("canonical_brand"),
            F.min("normalized_product_name").alias("canonical_product_name"),
            F.count(F.lit(1)).alias("barcode_count"),
        )
    )


def logical_products(barcodes: DataFrame, scratch_path: str | None = None) -> DataFrame:
    """``logical_groups`` numbered 1..N in key order as ``logical_product_id``."""
    return dense_ids(
        logical_groups(barcodes),
        [F.col("logical_product_key").asc()],
        "logical_product_id",
        scratch_path,
    ).select(*LOGICAL_PRODUCT_COLUMNS)


def product_barcode_mapping(barcodes: DataFrame, logical: DataFrame) -> DataFrame:
    """Link each keyed staged row to its logical product id.

    Rows without a key give no row, so the result has ``sum(barcode_count)``
    rows. The logical side holds one row per key; a hot key on the barcode side
    is split across tasks by adaptive skew handling, and a small logical table
    is broadcast at run time on its measured size.
    """
    keyed = barcodes.where(F.col("logical_product_key").isNotNull()).select(
        "record_id", "barcode", "logical_product_key"
    )
    ids = logical.select("logical_product_key", "logical_product_id")
    return keyed.join(ids, "logical_product_key").select(
        "record_id", "barcode", "logical_product_id"
    )
