"""Command line: run one query over a folder of tables.

    python -m loadshape list
    python -m loadshape run next_day_labels /data/tables --out /shared/results/labels
    python -m loadshape run regression_metrics /data/tables --show 20

``--out`` writes the result as Parquet (overwriting that folder); ``--show`` prints
rows. The session takes its settings (master, checkpoint folder, ...) from the
environment it is started in, as ``spark-submit`` provides them; the web UI is off.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from loadshape.plans.catalog import QUERIES

    parser = argparse.ArgumentParser(prog="loadshape")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("tables", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    spark = (
        SparkSession.builder.appName(f"loadshape {args.query}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = QUERIES[args.query](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
