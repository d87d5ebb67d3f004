"""Streaming jobs: files arrive in several deliveries, the job restarts between them."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimguard.operators import intake as I
from claimguard.plans import analytics as A
from claimguard.plans import checks as C
from claimguard.schema import CLAIM_INTAKE, CLAIMS
from claimguard.sources.tables import load_claims_tables, read_table
from claimguard.streaming import claims_stream as STR

AS_OF = dt.date(2026, 12, 31)
RUN_TS = dt.datetime(2026, 12, 31, 6, 0, 0)


def split_into_files(df, parts):
    """Write ``parts`` Parquet files into a staging folder, by arrival order."""
    staging = os.path.join(tempfile.mkdtemp(prefix="stage-"), "parts")
    ordered = df.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("created_date", df.columns[0]))
    )
    ordered.write.partitionBy("_part").parquet(staging)
    files = []
    for i in range(1, parts + 1):
        part_dir = os.path.join(staging, f"_part={i}")
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                files.append(os.path.join(part_dir, name))
    return files


def deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(folder, f"delivery-{len(os.listdir(folder)):04d}-{i}.parquet"))


def test_stream_checks_and_months_survive_restart(spark, sf001_dir):
    claims = read_table(spark, sf001_dir, "claims")
    files = split_into_files(claims, 6)
    source = tempfile.mkdtemp(prefix="src-")
    out_checks, out_months = tempfile.mkdtemp(prefix="sc-"), tempfile.mkdtemp(prefix="sm-")
    deliver(files[:2], source)
    STR.streaming_claim_checks(spark, source, out_checks, AS_OF)
    STR.streaming_monthly_trends(spark, source, out_months)
    deliver(files[2:], source)
    got = {r[0]: r[1] for r in STR.streaming_claim_checks(spark, source, out_checks, AS_OF).collect()}
    months = STR.streaming_monthly_trends(spark, source, out_months)
    t = load_claims_tables(spark, sf001_dir)
    neg = t.claims.filter("claim_amount < 0").count() + t.claims.filter("paid_amount < 0").count()
    assert got == {
        "2.4 Negative Amounts (claims)": neg,
        "3.3 Future Dates": C.future_service_dates(t, AS_OF).count(),
        "3.4 Date Logic Errors": C.date_logic_errors(t).count(),
        "3.5 Missing Claim Numbers": t.claims.filter("claim_number is null").count(),
    }
    assert sorted(months.collect(), key=repr) == sorted(A.monthly_trends(t).collect(), key=repr)


def test_stream_checks_without_input_report_zero(spark):
    source = tempfile.mkdtemp(prefix="empty-src-")
    spark.createDataFrame([], CLAIMS).write.mode("overwrite").parquet(os.path.join(source, "x"))
    got = STR.streaming_claim_checks(spark, os.path.join(source, "x"), tempfile.mkdtemp(), AS_OF).collect()
    assert [r[1] for r in got] == [0, 0, 0, 0]


def test_stream_orphans_emitted_once_across_restarts(spark, sf001_dir):
    claims = read_table(spark, sf001_dir, "claims")
    patients = read_table(spark, sf001_dir, "patients")
    files = split_into_files(claims, 4)
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="orph-")
    deliver(files[:1], source)
    STR.streaming_orphaned_claims(spark, source, patients, out)
    STR.streaming_orphaned_claims(spark, source, patients, out)
    deliver(files[1:], source)
    got = STR.streaming_orphaned_claims(spark, source, patients, out)
    want = C.orphaned_claims(load_claims_tables(spark, sf001_dir))
    assert got.count() == want.count() == got.select("claim_id").distinct().count()
    assert sorted(r[0] for r in got.select("claim_id").collect()) == sorted(
        r[0] for r in want.select("claim_id").collect()
    )


def test_stream_intake_loads_redelivered_files_once(spark, sf001_dir):
    raw = read_table(spark, sf001_dir, "claim_intake")
    files = split_into_files(raw.withColumn("created_date", F.col("row_number")), 3)
    stripped = []
    for f in files:
        df = spark.read.parquet(f).drop("created_date", "_part").select(*CLAIM_INTAKE.names)
        path = tempfile.mkdtemp(prefix="intake-file-")
        df.coalesce(1).write.mode("overwrite").parquet(path)
        stripped.append(next(os.path.join(path, n) for n in os.listdir(path) if n.endswith(".parquet")))
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="load-")
    deliver(stripped[:2], source)
    STR.stream_claim_intake(spark, source, out, RUN_TS)
    deliver(stripped[1:], source)
    got = STR.stream_claim_intake(spark, source, out, RUN_TS)
    want = I.validate_intake(raw)
    assert got.count() == want.count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
