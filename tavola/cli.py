"""Command-line entry point for the write jobs.

    spark-submit --py-files tavola.zip tavola/cli.py delivery-reports \\
        --source /data/restaurant --tables /warehouse/tavola/tables --out /warehouse/tavola/reports

Commands: ``loyalty-reports``, ``delivery-reports``, ``load-loyalty``,
``load-delivery``, ``replace-ratings``, ``extend-catalogue`` and ``refresh``,
which does all of these in turn.  New catalogue rows are given as
``--pizza 3=Supreme --recipe "3=1, 5, 13" --topping 13=Olives``.  Prints how
many rows each table or report holds after the run.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from tavola.plans import loading, reports
from tavola.sources.tables import table_path

COMMANDS = {
    "load-loyalty": ["source"],
    "load-delivery": ["source"],
    "replace-ratings": ["ratings"],
    "extend-catalogue": [],
    "loyalty-reports": ["source", "out"],
    "delivery-reports": ["source", "out"],
    "refresh": ["source", "ratings", "out"],
}


def _row(text: str) -> tuple[int, str]:
    key, value = text.split("=", 1)
    return int(key), value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tavola")
    parser.add_argument("command", choices=list(COMMANDS))
    parser.add_argument("--source", help="folder holding <table>.parquet inputs")
    parser.add_argument("--tables", required=True, help="folder for loaded and cleaned tables")
    parser.add_argument("--out", help="folder for report outputs (report commands)")
    parser.add_argument("--sort", action="store_true", help="write reports in their display order")
    parser.add_argument("--ratings", help="Parquet file or folder of ratings that replace the stored ones")
    for table in ("pizza", "recipe", "topping"):
        parser.add_argument(f"--{table}", type=_row, action="append", default=[], metavar="ID=TEXT", help=f"new {table} row")
    args = parser.parse_args(argv)
    for option in COMMANDS[args.command]:
        if getattr(args, option) is None:
            parser.error(f"{args.command} needs --{option}")
    added = (args.pizza, args.recipe, args.topping)
    spark = SparkSession.builder.appName(f"tavola {args.command}").getOrCreate()
    if args.command == "loyalty-reports":
        summary = reports.run_loyalty_reports(spark, args.source, args.tables, args.out, args.sort)
    elif args.command == "delivery-reports":
        summary = reports.run_delivery_reports(spark, args.source, args.tables, args.out, args.sort)
    elif args.command == "load-loyalty":
        summary = loading.load_loyalty_tables(spark, args.source, args.tables)
    elif args.command == "load-delivery":
        summary = loading.load_delivery_tables(spark, args.source, args.tables)
    elif args.command == "extend-catalogue":
        summary = loading.extend_catalogue(spark, args.tables, *added)
    else:
        ratings = spark.read.parquet(args.ratings)
        if args.command == "refresh":
            summary = reports.refresh_all_reports(spark, args.source, args.tables, args.out, ratings, *added, args.sort)
        else:
            stored = loading.replace_ratings(ratings, table_path(args.tables, "runner_ratings"))
            summary = spark.createDataFrame([("runner_ratings", stored.count())], "name string, rows long")
    for row in summary.collect():
        print("\t".join(map(str, row)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
