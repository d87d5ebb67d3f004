"""Command line: run one job over a data folder.

    python -m claimguard run_checks /data/claims --as-of 2026-12-31 --master "local[8]"
    spark-submit --py-files claimguard.zip claimguard/__main__.py \
        full_qa_run /data/claims --out /reports/run-2026-12-31

The job's result is shown on the console, or written as Parquet with
``--write``.  Run parameters can also come from ``--conf`` settings
(``spark.claimguard.asOf``, ``spark.claimguard.runTs``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from claimguard import jobs
from claimguard.session import AS_OF_CONF, RUN_TS_CONF, build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="job", help="job to run")
    parser.add_argument("data_dir", help="folder holding the claims tables")
    parser.add_argument("--as-of", help="reporting date, yyyy-MM-dd")
    parser.add_argument("--run-ts", help="time stamped on written rows, ISO format")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--write", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show on the console")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session(
        app_name=f"claimguard-{args.job}",
        master=args.master,
        extra={"spark.ui.showConsoleProgress": "false"},
    )
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    if args.run_ts:
        spark.conf.set(RUN_TS_CONF, args.run_ts)
    fn = getattr(jobs, args.job)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.out:
        for name in ("out_dir", "store_dir", "log_dir"):
            if name in params:
                kwargs[name] = args.out
    result = fn(spark, args.data_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.rows, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
