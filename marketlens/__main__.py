"""Command line: ``python -m marketlens JOB DATA_DIR [--output DIR] [--write PATH]``.

Runs one job from :mod:`marketlens.jobs` on the raw tables in DATA_DIR.  Jobs
that write (build_star_schema, run_data_tests, profile_raw_tables,
detect_all_anomalies, kpi_reports, nightly_run) write under ``--output``;
other jobs print their first rows or, with ``--write``, replace a Parquet
table with their result.  ``run_data_tests`` exits with status 1 when an
error-severity rule failed, after storing every result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs
from marketlens.plans.validation import DataTestError, raise_for_errors
from marketlens.session import OUTPUT_DIR_CONF, build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--output", help="output root for jobs that write tables or documents")
    parser.add_argument("--write", help="Parquet path to replace with the job's result")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    conf = {OUTPUT_DIR_CONF: args.output} if args.output else {}
    spark = build_session(f"marketlens-{args.job}", args.master, conf)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "run_data_tests":
        try:
            raise_for_errors(result)
        except DataTestError as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
