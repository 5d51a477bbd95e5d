"""Run one job by name: ``python -m tabfit JOB TABLES_DIR [--out PATH]``.

The session comes from ``spark-submit`` or the environment; the result is
written as Parquet to ``--out`` or, for small results, shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabfit.jobs import jobs


def main(argv=None) -> None:
    names = jobs()
    parser = argparse.ArgumentParser(prog="python -m tabfit", description=__doc__)
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=50, help="rows to show when --out is absent")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabfit {args.job}").getOrCreate()
    result = names[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
