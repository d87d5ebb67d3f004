"""Structured Streaming jobs over arriving claims and inbound claim files.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder under the output folder, and writes results so that a
restart after a stop resumes from the last committed micro-batch without
losing or double-counting rows:

* running check counts and monthly trends are aggregations without a
  watermark: no month is ever closed, so a late claim for an old month
  updates that month.  Their state is one row per check or per month.
  Each micro-batch writes the complete result into a folder named by its
  batch id (rewritten as a whole if the batch is replayed); readers take
  the newest complete batch.
* orphaned claims are a stream-static anti join against the patients
  table, appended through the file sink, which commits each batch exactly
  once through its own log.
* inbound files go through the same validation and restart-safe load as
  the batch intake; a row already in the load ledger is never loaded again,
  even when its file is delivered twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.functions.columns import year_month
from claimguard.operators import loads as L
from claimguard.operators.joins import anti_join_nonnull
from claimguard.plans import checks as C
from claimguard.schema import CLAIM_INTAKE, CLAIMS
from claimguard.sources.store import delete_own_folder, is_file, list_names


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can list: a folder as is, a single file as a one-file glob."""
    if any(ch in path for ch in "*?[{") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files as a stream; each micro-batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_snapshot(out_dir: str):
    """foreachBatch writer: the complete result of a batch into ``batch=<id>``.

    Once a newer snapshot is complete, the snapshots this run wrote before
    it are removed; snapshots of earlier runs are left as they are.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/result/batch={batch_id:020d}"
        batch.coalesce(1).write.mode("overwrite").parquet(path)
        for older in written:
            if older != path:
                delete_own_folder(batch.sparkSession, older)
        written[:] = [path]

    return write


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete per-batch result (written last, so it holds every row so far)."""
    batches = [n for n in list_names(spark, f"{out_dir}/result") if n.startswith("batch=")]
    complete = [n for n in batches if "_SUCCESS" in list_names(spark, f"{out_dir}/result/{n}")]
    if not complete:
        return None
    return spark.read.parquet(f"{out_dir}/result/{complete[-1]}")


# ---------------------------------------------------------------- running check counts

STREAM_CHECKS = (
    ("2.4 Negative Amounts (claims)", "neg"),
    ("3.3 Future Dates", "future"),
    ("3.4 Date Logic Errors", "reversed"),
    ("3.5 Missing Claim Numbers", "no_number"),
)


def running_check_counts(claims: DataFrame, as_of: _dt.date) -> DataFrame:
    """One global row of running counts of the row-local claim checks."""
    return claims.agg(
        (
            F.count_if(F.col("claim_amount") < 0) + F.count_if(F.col("paid_amount") < 0)
        ).alias("neg"),
        F.count_if(C._future(as_of)).alias("future"),
        F.count_if(C._reversed()).alias("reversed"),
        F.count_if(F.col("claim_number").isNull()).alias("no_number"),
    )


def _check_rows(spark: SparkSession, counts: DataFrame | None) -> DataFrame:
    names = spark.createDataFrame(
        [(i, name, col) for i, (name, col) in enumerate(STREAM_CHECKS)],
        "ordinal int, check_name string, col string",
    )
    if counts is None:
        return names.orderBy("ordinal").select("check_name", F.lit(0).cast("long").alias("issue_count"))
    long_counts = counts.unpivot([], [c for _, c in STREAM_CHECKS], "col", "n")
    return (
        names.join(long_counts, "col", "left")
        .orderBy("ordinal")
        .select("check_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issue_count"))
    )


def streaming_claim_checks(
    spark: SparkSession, claims_path: str, out_dir: str, as_of: _dt.date
) -> DataFrame:
    """Run the stream to the end of its input; return the final running counts."""
    counts = running_check_counts(read_stream(spark, claims_path, CLAIMS), as_of)
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_write_snapshot(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _check_rows(spark, latest_snapshot(spark, out_dir))


# ---------------------------------------------------------------- monthly trends


def running_monthly_trends(claims: DataFrame) -> DataFrame:
    return claims.groupBy(year_month("service_start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").alias("total_amount"),
    )


def streaming_monthly_trends(spark: SparkSession, claims_path: str, out_dir: str) -> DataFrame:
    """Maintain claims and billed amount per service month; return the final table."""
    trends = running_monthly_trends(read_stream(spark, claims_path, CLAIMS))
    query = (
        trends.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_write_snapshot(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    result = latest_snapshot(spark, out_dir)
    if result is None:
        return spark.createDataFrame([], "month string, claim_count long, total_amount decimal(20,2)")
    return result.select("month", "claim_count", "total_amount").orderBy("month")


# ---------------------------------------------------------------- orphaned claims


def flag_orphans(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Arriving claims whose patient is null or unknown (stream-static anti join)."""
    known = patients.select("patient_id").filter(F.col("patient_id").isNotNull())
    arriving = claims.select("claim_id", "patient_id", "created_date")
    return anti_join_nonnull(arriving, known, "patient_id", spread="claim_id")


def streaming_orphaned_claims(
    spark: SparkSession, claims_path: str, patients: DataFrame, out_dir: str
) -> DataFrame:
    """Append each orphaned claim once to ``out_dir/orphans``; return the output table."""
    flagged = flag_orphans(read_stream(spark, claims_path, CLAIMS), patients)
    query = (
        flagged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/orphans")
    )
    _run(query)
    return spark.read.parquet(f"{out_dir}/orphans").select("claim_id", "patient_id", "created_date")


# ---------------------------------------------------------------- inbound files


def stream_claim_intake(
    spark: SparkSession, intake_path: str, out_dir: str, run_ts: _dt.datetime
) -> DataFrame:
    """Load inbound files as they arrive; return one verdict per distinct intake row.

    Each micro-batch is a load of its own (``load_id`` = stream batch id): a
    replayed batch rewrites its own partitions, and rows already in the
    ledger from an earlier batch are skipped.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        L.load_batch(batch, run_ts, out_dir, f"stream-{batch_id:020d}")

    query = (
        read_stream(spark, intake_path, CLAIM_INTAKE)
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return L.loaded_verdicts(spark, out_dir)


def streaming_claim_checks_sql(as_of: _dt.date) -> str:
    """DuckDB statement of the final running counts, over the whole claims table."""
    return f"""
SELECT check_name, issue_count FROM (
  SELECT 1 AS o, '2.4 Negative Amounts (claims)' AS check_name,
         (SELECT COUNT(*) FILTER (WHERE claim_amount < 0) + COUNT(*) FILTER (WHERE paid_amount < 0)
          FROM claims) AS issue_count
  UNION ALL SELECT 2, '3.3 Future Dates',
         (SELECT COUNT(*) FROM claims WHERE service_start_date > DATE '{as_of.isoformat()}')
  UNION ALL SELECT 3, '3.4 Date Logic Errors',
         (SELECT COUNT(*) FROM claims WHERE service_end_date < service_start_date)
  UNION ALL SELECT 4, '3.5 Missing Claim Numbers',
         (SELECT COUNT(*) FROM claims WHERE claim_number IS NULL)
) ORDER BY o
"""
