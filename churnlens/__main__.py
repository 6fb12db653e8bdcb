"""Run a named report or job: ``python -m churnlens NAME SOURCE [--output PATH] [--show N]``.

``SOURCE`` is the folder holding the bank's tables. Without ``--output`` the
result is shown; with it, it is written there as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnlens.catalog import catalog


def main(argv: list[str] | None = None) -> int:
    names = catalog()
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__)
    parser.add_argument("name", choices=sorted(names), metavar="NAME", help="report or job to run")
    parser.add_argument("source", help="folder holding the bank's Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"churnlens-{args.name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = names[args.name](spark, args.source)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
