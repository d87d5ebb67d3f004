"""The full quality run: every check, the analytics and the score, written as report tables.

The sixteen-row check result is computed once and checkpointed; every
report table is derived from it or from one aggregate over the claims, and
is itself checkpointed once so that checking, writing and exporting it do
not compute it again.
Each run writes its report tables and their CSV copies into a version folder of
its own and makes it the current one when it is complete.  Readers never see a
part of a run, nor a report that only an earlier run had.  Running again with
the same as-of date gives the same rows and files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.plans import analytics as A
from claimguard.plans import report as R
from claimguard.plans import suite as S
from claimguard.session import checkpoint_root, run_timestamp_for
from claimguard.sources.csv_export import export_results_csv
from claimguard.sources.store import current_version, new_version, path_exists, switch_to, version_path
from claimguard.sources.tables import ClaimsTables

RUN_STATUS = "run_status"


def report_tables(t: ClaimsTables, results: DataFrame, grain: str = "check") -> dict[str, DataFrame]:
    """The named result tables of one quality run."""
    summary = S.issue_summary(results, grain)
    return {
        "Check Results": results,
        "Issue Summary": summary,
        "Issues By Severity": S.issues_by_severity(summary),
        "Priority Issues": R.priority_issues(summary),
        "Recommendations": R.recommendations(summary),
        "Executive Summary": R.executive_summary(t, results),
        "Summary Statistics": R.summary_statistics(t, results),
        "Status Distribution": A.status_distribution(t),
        "Provider Performance": A.provider_performance(t),
        "Temporal Patterns": A.temporal_patterns(t),
        "Provider Patterns": A.provider_patterns(t),
        "Top Patients": A.top_patients(t),
        "Monthly Trends": A.monthly_trends(t),
    }


def folder_name(result_name: str) -> str:
    return result_name.lower().replace(" ", "_")


def _write_status(spark: SparkSession, out_dir: str, as_of: _dt.date, status: str, error: str | None) -> None:
    row = spark.createDataFrame(
        [(as_of, status, error)], "as_of date, status string, error string"
    ).withColumn("finished_at", F.lit(run_timestamp_for(as_of)).cast("timestamp"))
    row.coalesce(1).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{RUN_STATUS}")


def full_qa_run(t: ClaimsTables, as_of: _dt.date, out_dir: str) -> DataFrame:
    """Run everything, write the report tables, record the outcome; return the check rows.

    A check that fails to evaluate fails the run (recorded as 'failed'); it
    is never reported as zero.
    """
    spark = t.claims.sparkSession
    checkpoint_root(spark)
    version = new_version()
    base = version_path(out_dir, version)
    # A run that is stopped must not leave an earlier run's success standing.
    _write_status(spark, out_dir, as_of, "running", None)
    try:
        results = S.run_checks(t, as_of).checkpoint()
        # Each report is computed once; the writes below read the checkpoint.
        tables = {name: df.checkpoint() for name, df in report_tables(t, results).items()}
        for name, df in tables.items():
            if not df.isEmpty():
                df.write.parquet(f"{base}/{folder_name(name)}")
        export_results_csv(spark, tables, f"{base}/csv")
        switch_to(spark, out_dir, version)
    except Exception as exc:
        _write_status(spark, out_dir, as_of, "failed", str(exc))
        raise
    _write_status(spark, out_dir, as_of, "succeeded", None)
    return read_report(spark, out_dir, "Check Results").select("check_name", "issue_count", "severity")


def read_report(spark: SparkSession, out_dir: str, result_name: str) -> DataFrame | None:
    """A report table of the last complete run, or None if that run had no rows for it."""
    path = f"{version_path(out_dir, current_version(spark, out_dir))}/{folder_name(result_name)}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def run_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{RUN_STATUS}")
