"""Command line: run the catalogue jobs against a layer store.

    python -m larder all --products exports/products.parquet \
        --recipes exports/recipes.csv --root /data/catalogue
    python -m larder extract --products ... --recipes ... --root ...
    python -m larder transform --root ...
    python -m larder analysis --root ...

Each command prints its audit or report sizes; ``analysis`` and ``all`` also
store the nine reports under ``root/reports``. Spark settings come from the
usual ``spark-submit`` or ``--conf`` mechanisms plus ``RECOMMENDED_CONF``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from larder.operators.reports import report_sizes
from larder.plans import jobs
from larder.session import build_session
from larder.sources.layers import export_reports


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m larder", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("all", "extract"):
        command = commands.add_parser(name)
        command.add_argument("--products", required=True, help="product export, Parquet")
        command.add_argument("--recipes", required=True, help="recipe list, header CSV")
        command.add_argument("--recipes-format", default="csv", choices=("csv", "parquet"))
        command.add_argument("--root", required=True, help="layer store folder")
    for name in ("transform", "analysis"):
        commands.add_parser(name).add_argument("--root", required=True, help="layer store folder")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or build_session("larder")
    if args.command == "all":
        result = jobs.run_all_phases(
            spark, args.products, args.recipes, args.root, args.recipes_format
        )
    elif args.command == "extract":
        result = jobs.run_extract(
            spark, args.products, args.recipes, args.root, args.recipes_format
        )
    elif args.command == "transform":
        result = jobs.run_transform(spark, args.root)
    else:
        reports = jobs.run_analysis(spark, args.root)
        export_reports(reports, args.root)
        result = report_sizes(reports)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
