"""Run one job from the command line.

    python -m pitreport credit_report /data/raw
    python -m pitreport missing_periods /data/raw --output /data/out/missing_periods
    spark-submit --py-files pitreport.zip pitreport/__main__.py export_report s3://bank/raw

Without ``--output`` the job's result rows are counted (the job itself may
publish tables, as the report jobs do); with it, the result is written as
Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pitreport.plans import jobs
from pitreport.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every public ``job(spark, source)`` function of the job modules."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"] and fn.__module__ in (module.__name__, jobs.__name__):
                found[name] = fn
    found.pop("build", None)
    found.pop("run_parameter_table", None)
    found.pop("read_run_date", None)
    return found


def main(argv: list[str] | None = None) -> int:
    all_jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="pitreport", description="Run a pitreport job over a source directory.")
    parser.add_argument("job", choices=sorted(all_jobs))
    parser.add_argument("source", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pitreport-{args.job}").getOrCreate()
    result = all_jobs[args.job](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
