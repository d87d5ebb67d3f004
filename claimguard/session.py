"""Spark session settings and run parameters shared by every job.

Jobs never build their own session; they take the caller's.  ``build_session``
is a convenience for command-line use and tests.  Run parameters (the as-of
date of a quality run and the timestamp stamped on written rows) are read from
the session configuration so that a scheduler can pass them with ``--conf``.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.claimguard.asOf"
RUN_TS_CONF = "spark.claimguard.runTs"

# Environment variable for the as-of date of all sessions of a process.
AS_OF_ENV = "CLAIMGUARD_AS_OF"

# Settings every job relies on: UTC for dates, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast only when the measured
# side is small).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "claimguard",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def as_of_date(spark: SparkSession, as_of: _dt.date | str | None = None) -> _dt.date:
    """The as-of date of a run: the argument, else the session's or the process's setting, else today (UTC)."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_ENV) or _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return as_of


def run_timestamp(
    spark: SparkSession, run_ts: _dt.datetime | str | None = None
) -> _dt.datetime:
    """The timestamp stamped on rows a run writes (UTC).

    Defaults to the session setting, else to 06:00 UTC on the as-of date, so
    that a rerun of the same job writes the same rows.
    """
    if run_ts is None:
        run_ts = spark.conf.get(RUN_TS_CONF, None)
    if run_ts is None:
        run_ts = run_timestamp_for(as_of_date(spark))
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def run_timestamp_for(as_of: _dt.date) -> _dt.datetime:
    """The default run time of a run as of a date: 06:00 UTC that day."""
    return _dt.datetime(as_of.year, as_of.month, as_of.day, 6, 0, 0)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  It must
    be set on a cluster; only a local session without it gets a fresh
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        import tempfile

        configured = tempfile.mkdtemp(prefix="claimguard-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's work."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
