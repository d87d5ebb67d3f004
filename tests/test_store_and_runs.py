"""Store tables, CSV round trips, the quality log, the full run and SQL checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from claimguard import jobs
from claimguard.plans import audit as AU
from claimguard.plans import run as RUN
from claimguard.plans import sqlcheck as SQ
from claimguard.plans import suite as S
from claimguard.schema import LOAD_TABLES, SCHEMAS, STORE_TABLES
from claimguard.session import AS_OF_CONF, as_of_date
from claimguard.sources import csv_export as CSV
from claimguard.sources import store as ST
from claimguard.sources.lease import LeaseHeld, lease
from claimguard.sources.tables import ClaimsTables, load_claims_tables, read_table

AS_OF = dt.date(2026, 12, 31)
RUN_TS = dt.datetime(2026, 12, 31, 6, 0, 0)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_create_tables_lists_columns_and_is_repeatable(spark):
    store = fresh("store-")
    listing = ST.create_tables(spark, store, {n: SCHEMAS[n] for n in STORE_TABLES})
    rows = listing.collect()
    assert len(rows) == sum(len(SCHEMAS[n].fields) for n in STORE_TABLES)
    first = [r for r in rows if r["table_name"] == "claims"][:1][0]
    assert (first["ordinal"], first["column_name"], first["data_type"]) == (1, "claim_id", "bigint")
    money = [r for r in rows if r["column_name"] == "claim_amount"][0]
    assert money["data_type"] == "decimal(10,2)"
    assert spark.read.parquet(f"{store}/claims").count() == 0
    ST.create_tables(spark, store, {"claims": SCHEMAS["claims"]})
    with pytest.raises(ST.SchemaMismatch):
        ST.create_tables(spark, store, {"claims": SCHEMAS["patients"]})


def test_reload_switches_all_tables_together(spark, sf001_dir, tiny_dir):
    store = fresh("reload-")
    first = {n: read_table(spark, tiny_dir, n) for n in LOAD_TABLES}
    counts = {r[0]: r[1] for r in ST.reload_tables(spark, store, first).collect()}
    assert counts == {n: df.count() for n, df in first.items()}
    v1 = ST.current_version(spark, store)

    class Boom(Exception):
        pass

    second = {n: read_table(spark, sf001_dir, n) for n in LOAD_TABLES}
    broken = dict(second)
    broken["procedure_codes"] = second["procedure_codes"].withColumn(
        "typical_cost", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception):
        ST.reload_tables(spark, store, broken)
    assert ST.current_version(spark, store) == v1
    assert ST.read_stored(spark, store, "claims").count() == first["claims"].count()
    ST.reload_tables(spark, store, second)
    assert ST.read_stored(spark, store, "claims").count() == second["claims"].count()
    for name in ("patients", "claims"):
        stored = ST.read_stored(spark, store, name)
        assert stored.schema == second[name].schema
        assert sorted(stored.collect(), key=repr) == sorted(second[name].collect(), key=repr)
    months = os.listdir(os.path.join(store, "versions", ST.current_version(spark, store), "claims"))
    assert any(m.startswith("service_month=2025-") for m in months)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_csv_export_round_trip(spark, sf001_dir, odd_dir, which):
    folder = sf001_dir if which == "sf" else odd_dir
    tables = {n: read_table(spark, folder, n) for n in LOAD_TABLES}
    out = fresh("csv-")
    counts = {r[0]: r[1] for r in CSV.export_tables_csv(spark, tables, out).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count()
        back = CSV.read_csv(spark, f"{out}/{name}", df.schema)
        # Empty strings come back as null.
        norm = df.select(
            *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
              for c, t in df.dtypes]
        )
        assert sorted(back.collect(), key=repr) == sorted(norm.collect(), key=repr)
    header = open(next(
        os.path.join(f"{out}/providers", f) for f in os.listdir(f"{out}/providers") if f.endswith(".csv")
    )).readline().strip()
    assert header == ",".join(SCHEMAS["providers"].names)
    CSV.export_tables_csv(spark, tables, out)


def test_results_csv_skips_empty(spark):
    out = fresh("res-")
    results = {
        "Top Patients": spark.createDataFrame([(1, "a")], "patient_id long, first_name string"),
        "Nothing Here": spark.createDataFrame([], "x long"),
    }
    rows = [tuple(r) for r in CSV.export_results_csv(spark, results, out).collect()]
    assert rows == [("Top Patients", "top_patients.csv", 1)]
    assert os.path.isdir(f"{out}/top_patients.csv") and not os.path.exists(f"{out}/nothing_here.csv")


def test_daily_audit_appends_once(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    history = read_table(spark, sf001_dir, "data_quality_log")
    log = os.path.join(fresh("log-"), "data_quality_log")
    AU.ensure_log(spark, history, log)
    rows = AU.append_daily_audit(spark, t, RUN_TS, log).collect()
    again = AU.append_daily_audit(spark, t, RUN_TS, log).collect()
    assert rows == again and len(rows) == 3
    top = history.agg(F.max("log_id")).first()[0]
    assert [r["log_id"] for r in rows] == [top + 1, top + 2, top + 3]
    assert [r["severity"] for r in rows] == ["High", "Medium", "Critical"]
    assert all(str(r["issue_count"]) in r["details"] for r in rows)
    stored = AU.read_log(spark, log)
    assert stored.count() == history.count() + 3
    assert stored.exceptAll(history).count() == 3
    later = AU.append_daily_audit(spark, t, RUN_TS + dt.timedelta(days=1), log).collect()
    assert len({r["log_id"] for r in later} | {r["log_id"] for r in rows}) == 6
    counts = {r["check_name"]: r["issue_count"] for r in rows}
    dup_groups = t.claims.groupBy(F.lower("claim_number")).count().filter("count > 1").count()
    assert counts["Duplicate Claims Check"] == dup_groups


def test_one_writer_at_a_time_and_dead_ones_lose_their_lease(spark, tiny_dir):
    folder = fresh("lease-")
    with lease(spark, folder):
        with pytest.raises(LeaseHeld):
            with lease(spark, folder):
                pass
        # With no time left the holder counts as dead, and the next writer's lease holds.
        with lease(spark, folder, seconds=0):
            with pytest.raises(LeaseHeld):
                with lease(spark, folder):
                    pass
    # The holder that was taken for dead removed only its own lease.
    assert not [n for n in os.listdir(folder) if n.startswith("_lease-")]
    with lease(spark, folder):
        pass
    ST.create_file(spark, f"{folder}/_lease-000000007", "dead")
    with pytest.raises(LeaseHeld):
        with lease(spark, folder):
            pass
    with lease(spark, folder, seconds=0):
        pass


def test_two_runs_at_once_append_once(spark, tiny_dir):
    t = load_claims_tables(spark, tiny_dir)
    history = read_table(spark, tiny_dir, "data_quality_log")
    log = os.path.join(fresh("log-"), "data_quality_log")
    AU.ensure_log(spark, history, log)

    def run(_):
        try:
            return len(AU.append_daily_audit(spark, t, RUN_TS, log).collect())
        except LeaseHeld:
            return None

    with ThreadPoolExecutor(3) as pool:
        done = list(pool.map(run, range(3)))
    assert 3 in done and set(done) <= {3, None}
    stored = AU.read_log(spark, log)
    assert stored.count() == history.count() + 3
    assert stored.select("log_id").distinct().count() == stored.count()


def test_a_writer_past_its_lease_cannot_reuse_ids(spark, tiny_dir):
    history = read_table(spark, tiny_dir, "data_quality_log")
    log = os.path.join(fresh("log-"), "data_quality_log")
    AU.ensure_log(spark, history, log)
    rows = history.limit(1)
    AU._append(spark, rows, log, 5000)
    with pytest.raises(LeaseHeld):
        AU._append(spark, rows, log, 5000)
    assert AU.read_log(spark, log).count() == history.count() + 1


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_jobs_read_a_reloaded_store(spark, tiny_dir, scheme):
    store = fresh("jobs-store-")
    jobs.reload_claims_tables(spark, tiny_dir, store)
    want = sorted(jobs.run_checks(spark, tiny_dir).collect())
    assert sorted(jobs.run_checks(spark, f"{scheme}{store}").collect()) == want
    version = ST.version_path(store, ST.current_version(spark, store))
    assert sorted(jobs.run_checks(spark, f"{scheme}{version}/").collect()) == want
    assert sorted(jobs.table_counts(spark, f"{scheme}{store}").collect()) == sorted(jobs.table_counts(spark, tiny_dir).collect())


def test_future_claims_open_only_their_months(spark, tiny_dir):
    store = fresh("months-")
    jobs.reload_claims_tables(spark, tiny_dir, store)
    found = jobs.future_service_dates(spark, store)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(service_month" in plan and ">= 2026-12)" in plan
    assert sorted(found.collect()) == sorted(jobs.future_service_dates(spark, tiny_dir).collect()) != []


def test_stored_months_have_few_files(spark, tiny_dir):
    store = fresh("files-")
    tables = {n: read_table(spark, tiny_dir, n) for n in LOAD_TABLES}
    tables["claims"] = tables["claims"].repartition(40)
    ST.reload_tables(spark, store, tables)
    claims = os.path.join(ST.version_path(store, ST.current_version(spark, store)), "claims")
    months = [m for m in os.listdir(claims) if m.startswith("service_month=")]
    assert len(months) > 12
    assert all(len([f for f in os.listdir(os.path.join(claims, m)) if f.endswith(".parquet")]) == 1 for m in months)


def test_today_is_the_default_as_of_date(spark, monkeypatch):
    monkeypatch.delenv("CLAIMGUARD_AS_OF", raising=False)
    set_before = spark.conf.get(AS_OF_CONF)
    spark.conf.unset(AS_OF_CONF)
    try:
        assert abs((as_of_date(spark) - dt.datetime.now(dt.timezone.utc).date()).days) <= 1
        monkeypatch.setenv("CLAIMGUARD_AS_OF", "2025-02-03")
        assert as_of_date(spark) == dt.date(2025, 2, 3)
    finally:
        spark.conf.set(AS_OF_CONF, set_before)
    assert as_of_date(spark) == AS_OF and as_of_date(spark, "2024-01-01") == dt.date(2024, 1, 1)


def test_full_run_writes_reports_and_matches_checks(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    out = fresh("run-")
    got = sorted(RUN.full_qa_run(t, AS_OF, out).collect())
    want = S.run_checks(t, AS_OF).select("check_name", "issue_count", "severity")
    assert got == sorted(want.collect())
    for name in ("summary_statistics", "top_patients", "issues_by_severity", "priority_issues"):
        assert RUN.read_report(spark, out, name).count() > 0
    assert RUN.run_status(spark, out).first()["status"] == "succeeded"
    again = RUN.full_qa_run(t, AS_OF, out)
    assert sorted(again.collect()) == got


def test_a_report_that_became_empty_is_gone(spark, tiny_dir):
    t = load_claims_tables(spark, tiny_dir)
    out = fresh("rerun-")
    RUN.full_qa_run(t, AS_OF, out)
    assert RUN.read_report(spark, out, "Priority Issues").count() > 0
    nothing = ClaimsTables(*(df.limit(0) for df in t.as_dict().values()))
    RUN.full_qa_run(nothing, AS_OF, out)
    assert RUN.read_report(spark, out, "Priority Issues") is None
    assert {r["issue_count"] for r in RUN.read_report(spark, out, "Check Results").collect()} == {0}
    # A run that stops halfway leaves the last complete one standing.
    broken = ClaimsTables(t.patients, t.providers.withColumn("provider_name", F.raise_error(F.lit("stopped"))), t.claims, t.claim_lines)
    with pytest.raises(Exception, match="stopped"):
        RUN.full_qa_run(broken, AS_OF, out)
    assert RUN.read_report(spark, out, "Priority Issues") is None and RUN.run_status(spark, out).first()["status"] == "failed"


def test_full_run_failure_is_recorded(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    bad = t.__class__(
        patients=t.patients,
        providers=t.providers,
        claims=t.claims.withColumn("claim_amount", F.raise_error(F.lit("unreadable file"))),
        claim_lines=t.claim_lines,
    )
    out = fresh("run-fail-")
    with pytest.raises(Exception):
        RUN.full_qa_run(bad, AS_OF, out)
    assert RUN.run_status(spark, out).first()["status"] == "failed"


def test_sql_checks_keep_going(spark, sf001_dir):
    tables = {n: read_table(spark, sf001_dir, n) for n in LOAD_TABLES}
    checks = SQ.standard_sql_checks(AS_OF) + [
        ("Broken", "SELEC nothing FROM nowhere"),
        ("No Severity", "SELECT 3 AS issue_count UNION ALL SELECT 4"),
    ]
    summary, kept = SQ.run_sql_checks(spark, tables, checks)
    rows = {r["check_name"]: r for r in summary.collect()}
    assert rows["Broken"]["status"] == "error" and rows["Broken"]["error_message"]
    assert rows["Broken"]["issue_count"] is None
    assert rows["No Severity"]["issue_count"] == 7 and rows["No Severity"]["severity"] == "Unknown"
    assert rows["Lines Per Claim"]["issue_count"] is None and rows["Lines Per Claim"]["severity"] is None
    assert rows["Future Dates"]["issue_count"] == 245 or rows["Future Dates"]["status"] == "ok"
    assert "Broken" not in kept and kept["Orphaned Claims"].count() == 1


def test_generic_log_append(spark, sf001_dir):
    log = os.path.join(fresh("log-"), "data_quality_log")
    history = read_table(spark, sf001_dir, "data_quality_log")
    AU.ensure_log(spark, history, log)
    rows = spark.createDataFrame([("Ad-hoc Width Check", 7)], "check_name string, issue_count long")
    out = AU.append_quality_log(spark, rows, log, RUN_TS).collect()
    AU.append_quality_log(spark, rows, log, RUN_TS)
    assert len(out) == 1 and out[0]["severity"] == "Medium" and out[0]["is_resolved"] is False
    assert out[0]["log_id"] == history.agg(F.max("log_id")).first()[0] + 1
    assert AU.read_log(spark, log).count() == history.count() + 1


def test_views_answer_sql(spark, sf001_dir):
    from claimguard.plans.views import register_views

    names = register_views(spark, sf001_dir)
    assert "claim_summary" in names
    n = spark.sql("SELECT COUNT(*) FROM claim_summary WHERE amount_validation = 'Mismatch'").first()[0]
    assert n > 0
    labels = {r[0] for r in spark.sql("SELECT DISTINCT action_required FROM qa_summary_report").collect()}
    assert labels <= {"Immediate Action Required", "Needs Review", "Passed", "Monitor"}


def test_a_stop_while_copying_the_history_loses_none_of_it(spark, tiny_dir, tmp_path):
    history = read_table(spark, tiny_dir, "data_quality_log")
    log_dir = str(tmp_path / "log")
    stopped = history.repartition(4).withColumn(
        "details", F.when(F.col("log_id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("details"))
    )
    with pytest.raises(Exception, match="stopped"):
        AU.ensure_log(spark, stopped, log_dir)
    AU.ensure_log(spark, history, log_dir)
    AU.ensure_log(spark, history, log_dir)
    assert AU.read_log(spark, log_dir).count() == history.count()
    own = tmp_path / "later"
    AU.start_log(history, str(own))
    assert not ST.publish_own_path(spark, str(own), log_dir)
