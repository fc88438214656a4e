"""The layered table store: Parquet tables under ``root/layer/table``.

A run replaces whole tables, never appends or merges, so a job that stopped part way
is recovered by running it again. A table folder has room for two versions. A new one
is written beside the one in use and comes into use through an empty marker file, so
whatever fails before or during the switch leaves the old version in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW = "raw_layer"
STAGING = "staging_layer"
ANALYTICAL = "analytical_layer"
LAYERS = (RAW, STAGING, ANALYTICAL)

# Tables of each layer, in the order the jobs build them.
LAYER_TABLES = {
    RAW: ("products", "recipes"),
    STAGING: ("barcodes", "recipe_ingredients", "product_ingredient_mapping"),
    ANALYTICAL: ("logical_products", "product_barcode_mapping", "ingredient_tag_match"),
}

REPORTS_FOLDER = "reports"

# The two versions of a table, and the marker whose highest number tells the one in use.
VERSION_FOLDERS = ("first", "second")
IN_USE = "_in_use_"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _version_in_use(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and folder of the version in use; 0 and None if there is none."""
    fs, pattern = _file_system(spark, f"{table}/*/{IN_USE}*")
    found = [status.getPath() for status in fs.globStatus(pattern) or ()]
    numbered = [(int(path.getName().removeprefix(IN_USE)), path.getParent().getName()) for path in found]
    number, folder = max(numbered, default=(0, None))
    return number, folder and f"{table}/{folder}"


def current_path(spark: SparkSession, root: str, layer: str, name: str) -> str:
    """The folder that holds the table's files: its version in use.

    Parquet files that something else put into the table folder itself count as the
    table if there is no version.
    """
    table = table_path(root, layer, name)
    return _version_in_use(spark, table)[1] or table


def write_version(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> str:
    """Write the table's next version without taking it into use; return its folder."""
    table = table_path(root, layer, name)
    _, used = _version_in_use(df.sparkSession, table)
    first, second = (f"{table}/{folder}" for folder in VERSION_FOLDERS)
    path = second if used == first else first
    df.write.mode("overwrite").partitionBy(*partition_by).format(file_format).save(path)
    return path


def take_into_use(spark: SparkSession, versions: Iterable[str]) -> None:
    """Switch tables to versions that ``write_version`` wrote.

    Each switch is the creation of one empty file. Pass versions that belong together
    in one call, so that all of them are complete before the first switch.
    """
    for version in versions:
        number, _ = _version_in_use(spark, version.rpartition("/")[0])
        fs, marker = _file_system(spark, f"{version}/{IN_USE}{number + 1}")
        fs.create(marker).close()


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Store ``df`` as table ``name`` of ``layer``, replacing earlier contents.

    ``df`` may read the table that it replaces.
    """
    take_into_use(df.sparkSession, [write_version(df, root, layer, name, partition_by, file_format)])


def replace_tables(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame], root: str
) -> None:
    """Store several (layer, table) results, but none unless all could be written."""
    take_into_use(
        spark, [write_version(df, root, layer, name) for (layer, name), df in tables.items()]
    )


def read_table(
    spark: SparkSession, root: str, layer: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Scan a table that an earlier step or job stored.

    A caller that knows the schema (because it just wrote the table) passes it,
    which spares the job Spark otherwise runs to read Parquet footers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_path(spark, root, layer, name))


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_stored(spark: SparkSession, location: str) -> bool:
    fs, path = _file_system(spark, location)
    return fs.exists(path)


def _table_details(spark: SparkSession, qualified: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    return {row[0]: row[1] for row in rows if row[0] in ("Location", "Type")}


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _same_location(registered: str | None, wanted: str) -> bool:
    if registered is None:
        return False
    return _plain(registered) == _plain(wanted)


def _inside(registered: str | None, table: str) -> bool:
    return registered is not None and (_plain(registered) + "/").startswith(_plain(table) + "/")


def _plain(path: str) -> str:
    path = path.removeprefix("file://").removeprefix("file:")
    return "/" + path.strip("/")


def register_layers(
    spark: SparkSession,
    root: str,
    layers: tuple[str, ...] = LAYERS,
    schemas: Mapping[tuple[str, str], StructType] | None = None,
    repoint: bool = True,
) -> list[tuple[str, str]]:
    """Make every stored table queryable as ``layer.table`` in the session catalog.

    Each of ``layers`` becomes a namespace whose location is the layer folder,
    and each stored table an external Parquet table over its folder. Both are
    created only if absent. A registered table follows its store's version in use. One
    registered over another store is pointed at this one, unless ``repoint`` is false:
    then it stays as it is. When
    the stored columns are no longer the registered ones and the table is
    external, it is registered afresh (its files stay). Tables not yet stored are
    skipped. ``schemas`` maps (layer, table) to the schema a job just wrote, which
    spares reading Parquet footers to infer it. Returns the stored and
    registered (layer, table) pairs.
    """
    schemas = schemas or {}
    registered = []
    for layer in layers:
        layer_dir = f"{root.rstrip('/')}/{layer}"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote(layer)} LOCATION {_literal(layer_dir)}"
        )
        for name in LAYER_TABLES[layer]:
            location = current_path(spark, root, layer, name)
            if not _is_stored(spark, location):
                continue
            qualified = f"{_quote(layer)}.{_quote(name)}"
            if not spark.catalog.tableExists(f"{layer}.{name}"):
                spark.catalog.createTable(
                    f"{layer}.{name}",
                    path=location,
                    source="parquet",
                    schema=schemas.get((layer, name)),
                )
            else:
                details = _table_details(spark, qualified)
                here = _same_location(details.get("Location"), location)
                if repoint or _inside(details.get("Location"), table_path(root, layer, name)):
                    wanted = schemas.get((layer, name)) or spark.read.parquet(location).schema
                    changed = _columns(spark.table(qualified).schema) != _columns(wanted)
                    if changed and details.get("Type") == "EXTERNAL":
                        # Dropping an external table leaves its files alone.
                        spark.sql(f"DROP TABLE {qualified}")
                        spark.catalog.createTable(
                            f"{layer}.{name}", path=location, source="parquet", schema=wanted
                        )
                    elif not here:
                        spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_literal(location)}")
                spark.sql(f"REFRESH TABLE {qualified}")
            registered.append((layer, name))
    return registered


def registered_row_counts(spark: SparkSession, tables) -> DataFrame:
    """Row counts of registered tables, each found by its ``layer.table`` name.

    ``tables`` is a sequence of (layer, table) pairs, such as the result of
    ``register_layers``. Returns ``namespace``, ``table_name``, ``row_count``.
    """
    parts = [
        spark.table(f"{_quote(layer)}.{_quote(name)}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("namespace"), F.lit(name).alias("table_name"), "row_count")
        for layer, name in tables
    ]
    if not parts:
        return spark.createDataFrame([], "namespace string, table_name string, row_count bigint")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def export_reports(
    reports: Mapping[str, DataFrame], root: str, folder: str = REPORTS_FOLDER
) -> None:
    """Store each labelled report as its own table ``root/folder/label``.

    Storing again replaces the earlier reports, once all of them are written.
    """
    versions = [write_version(report, root, folder, label) for label, report in reports.items()]
    if versions:
        take_into_use(next(iter(reports.values())).sparkSession, versions)


def read_reports(
    spark: SparkSession,
    root: str,
    labels,
    folder: str = REPORTS_FOLDER,
    schemas: Mapping[str, StructType] | None = None,
) -> dict[str, DataFrame]:
    """Read back reports stored by ``export_reports``.

    ``schemas`` maps labels to known report schemas, which spares the footer reads.
    """
    schemas = schemas or {}
    return {label: read_table(spark, root, folder, label, schemas.get(label)) for label in labels}
