"""Command line: run one report or job over a folder of raw exports.

    python -m marketstar monthly_revenue --tables s3://bucket/exports --out s3://bucket/reports/monthly
    python -m marketstar --list

Without ``--out`` the first rows are printed. The Spark session comes from
the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketstar.plans import runs
from marketstar.streaming import runs as stream_runs


def available() -> dict:
    """Report and job names mapped to their ``(spark, tables_dir)`` functions."""
    found = {}
    for module in (runs, stream_runs):
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketstar", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="report or job to run")
    parser.add_argument("--tables", help="folder holding raw_orders.parquet and the other raw exports")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the available names")
    args = parser.parse_args(argv)

    names = available()
    if args.list or not args.name:
        print("\n".join(sorted(names)))
        return
    if args.name not in names:
        parser.error(f"unknown name {args.name!r}; use --list")
    if not args.tables:
        parser.error("--tables is required")
    spark = SparkSession.builder.appName(f"marketstar-{args.name}").getOrCreate()
    result = names[args.name](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
