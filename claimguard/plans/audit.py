"""The daily audit and the quality-log history it appends to.

Three checks run on the claims table every day (orphaned claims, groups of
reused claim numbers, future-dated claims) and each result becomes one row
of the ``data_quality_log`` table.  The log gains three rows a day, so it
is kept unpartitioned: each append adds one small file instead of one
folder per day.

Appending is safe to repeat: a run whose rows (same check time and names)
are already in the log appends nothing.  Only one writer may append at a
time; it holds a lease on the log folder, which ends by itself if the writer
dies.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimguard.functions.columns import ci_ai
from claimguard.plans import checks as C
from claimguard.schema import DATA_QUALITY_LOG
from claimguard.session import checkpoint_root
from claimguard.sources.lease import LeaseHeld, lease
from claimguard.sources.store import delete_own_folder, list_names, path_exists, publish_own_path
from claimguard.sources.tables import ClaimsTables

# The daily checks in log order: (check name, severity, sentence holding the count).
DAILY_CHECKS = (
    ("Orphaned Claims Check", "High", "Found {n} claims without a valid patient"),
    ("Duplicate Claims Check", "Medium", "Found {n} claim numbers used by more than one claim"),
    ("Future Service Dates", "Critical", "Found {n} claims with a service date in the future"),
)


def daily_counts(t: ClaimsTables, as_of: _dt.date) -> DataFrame:
    """The three daily counts as rows (ordinal, n) in log order."""
    orphans = C.orphaned_claims(t).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(1).alias("ordinal"), "n"
    )
    groups = (
        t.claims.groupBy(ci_ai("claim_number").alias("_k"))
        .count()
        .filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(2).alias("ordinal"), "n")
    )
    future = t.claims.agg(F.count_if(C._future(as_of)).alias("n")).select(
        F.lit(3).alias("ordinal"), "n"
    )
    return orphans.unionByName(groups).unionByName(future)


def daily_log_rows(t: ClaimsTables, run_ts: _dt.datetime, first_log_id: int | None = None) -> DataFrame:
    """The three log rows of one run; ids from ``first_log_id`` on (or ordinal order)."""
    spark = t.claims.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, name, sev, text) for i, (name, sev, text) in enumerate(DAILY_CHECKS)],
        "ordinal int, check_name string, severity string, template string",
    )
    counts = daily_counts(t, run_ts.date())
    base = 0 if first_log_id is None else first_log_id - 1
    return (
        meta.join(counts, "ordinal")
        .select(
            (F.lit(base) + F.col("ordinal")).cast("long").alias("log_id"),
            F.lit(run_ts).cast("timestamp").alias("check_date"),
            "check_name",
            F.lit("claims").alias("table_name"),
            F.col("n").cast("long").alias("issue_count"),
            "severity",
            F.replace(F.col("template"), F.lit("{n}"), F.col("n").cast("string")).alias("details"),
            F.lit(False).alias("is_resolved"),
            F.lit(None).cast("timestamp").alias("resolution_date"),
        )
        .orderBy("log_id")
    )


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(DATA_QUALITY_LOG).parquet(log_dir).select(*DATA_QUALITY_LOG.names)


def start_log(history: DataFrame, log_dir: str) -> None:
    """Create the log table from an earlier history (done once, before the first append)."""
    history.select(*DATA_QUALITY_LOG.names).write.mode("errorifexists").parquet(log_dir)


def _append(spark: SparkSession, rows: DataFrame, log_dir: str, first_id: int) -> None:
    """Add one file to the log, named by its first id.

    A writer that outlived its lease finds that name taken if another one has
    numbered its rows from the same id, and fails instead of using ids twice.
    """
    base = log_dir.rstrip("/")
    new = f"{base}/_new-{uuid.uuid4().hex[:12]}"
    rows.coalesce(1).write.parquet(new)
    (part,) = [n for n in list_names(spark, new) if n.startswith("part-")]
    added = publish_own_path(spark, f"{new}/{part}", f"{base}/rows-{first_id:012d}.parquet")
    delete_own_folder(spark, new)
    if not added:
        raise LeaseHeld(f"another writer has appended to {base}")


def append_quality_log(
    spark: SparkSession, rows: DataFrame, log_dir: str, run_ts: _dt.datetime
) -> DataFrame:
    """Append check results to the log once; return them as stored.

    ``rows`` holds at least check_name and issue_count (table_name,
    severity, details optional).  Each gets the next log_id in row order of
    ``check_name``, ``check_date`` = run_ts, the declared defaults (severity
    Medium, not resolved) for absent columns, and no resolution date.  Rows
    whose (check_date, check_name) are already stored are not appended
    again.  The rows are few (one per check), so they are numbered after a
    sort in one partition.
    """
    # Counted before the lease starts, so that it covers no more than the append.
    checkpoint_root(spark)
    rows = rows.checkpoint()
    with lease(spark, log_dir):
        existing = read_log(spark, log_dir)
        stored = existing.filter(F.col("check_date") == F.lit(run_ts)).select("check_name")
        fresh = rows.join(stored, "check_name", "left_anti")
        filled = fresh
        for column, value in (("table_name", None), ("severity", "Medium"), ("details", None)):
            if column not in filled.columns:
                filled = filled.withColumn(column, F.lit(value).cast("string"))
        top = existing.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
        order = [F.col("_order")] if "_order" in filled.columns else [F.col("check_name")]
        new_rows = filled.select(
            (F.lit(top) + F.row_number().over(Window.orderBy(*order))).cast("long").alias("log_id"),
            F.lit(run_ts).cast("timestamp").alias("check_date"),
            "check_name",
            "table_name",
            F.col("issue_count").cast("long"),
            "severity",
            "details",
            F.lit(False).alias("is_resolved"),
            F.lit(None).cast("timestamp").alias("resolution_date"),
        )
        if not fresh.isEmpty():
            _append(spark, new_rows, log_dir, top + 1)
    names = rows.select("check_name")
    return (
        read_log(spark, log_dir)
        .filter(F.col("check_date") == F.lit(run_ts))
        .join(names, "check_name", "left_semi")
        .select(*DATA_QUALITY_LOG.names)
        .orderBy("log_id")
    )


def append_daily_audit(
    spark: SparkSession, t: ClaimsTables, run_ts: _dt.datetime, log_dir: str
) -> DataFrame:
    """Append this run's three rows to the log (once) and return them as stored."""
    rows = daily_log_rows(t, run_ts).select(
        "check_name", "table_name", "issue_count", "severity", "details", F.col("log_id").alias("_order")
    )
    return append_quality_log(spark, rows, log_dir, run_ts)


def ensure_log(spark: SparkSession, history: DataFrame, log_dir: str) -> None:
    """Start the log from ``history`` unless there is one.

    The history is copied beside the log and moved into place when complete,
    so a stop while copying leaves no log that lacks a part of it.
    """
    if path_exists(spark, log_dir):
        return
    copy = f"{log_dir.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    start_log(history, copy)
    if not publish_own_path(spark, copy, log_dir):  # another run was faster
        delete_own_folder(spark, copy)
