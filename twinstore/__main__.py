"""Run one job over a folder of tables and write its result.

usage: python -m twinstore plans.reports:key_diff_both_ways TABLES_DIR OUT_DIR [--format parquet|json|csv]

The job is named as module:function under the twinstore package (any
runner taking (spark, tables_dir)).  The result is written by the
executors to OUT_DIR, replacing it; nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="twinstore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under twinstore, e.g. plans.sync:sync_plan_preview")
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out_dir", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"twinstore.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"twinstore {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
