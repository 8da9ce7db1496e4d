"""Run one job from the command line.

    python -m kestrel weblog_jobs.requests_by_status /data/tables --out /data/status_counts

The job is ``<module>.<function>`` from :mod:`kestrel.plans`, called with the
session and the tables folder.  With ``--out`` the result is written as
Parquet (an existing folder is an error); otherwise the first rows are shown.
Under ``spark-submit`` the session comes from the submitted configuration.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kestrel")
    parser.add_argument("job", help="<module>.<function> in kestrel.plans, e.g. weblog_jobs.requests_by_status")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    # Jobs report sizes, inferred schemas and holdout metrics through logging.
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("kestrel").setLevel(logging.INFO)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"kestrel.plans.{module_name}"), function_name)
    # A batch run needs no web UI; keep it off unless the caller set it.
    builder = SparkSession.builder.appName(f"kestrel {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
