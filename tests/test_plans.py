"""Plan properties: no Python in the plans, no whole-table windows, partition-independent results."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from claimguard.operators.constraints import unique_violations
from claimguard.operators.joins import anti_join_nonnull, left_join_nonnull
from claimguard.plans import analytics as A
from claimguard.plans import checks as C
from claimguard.plans import findings as FD
from claimguard.plans import suite as S
from claimguard.sources.tables import ClaimsTables, load_claims_tables

AS_OF = dt.date(2026, 12, 31)

PLANS = {
    "run_checks": lambda t: S.run_checks(t, AS_OF),
    "claim_findings": lambda t: FD.claim_findings(t, AS_OF),
    "back_to_back": C.back_to_back_duplicates,
    "timing": C.unusual_submission_timing,
    "dashboard": lambda t: A.quality_dashboard(t, AS_OF),
    "status": A.status_distribution,
    "top_patients": A.top_patients,
    "claim_summary": A.claim_summary,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_global_window(spark, sf001_dir, name):
    plan = physical_plan(PLANS[name](load_claims_tables(spark, sf001_dir)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert marker not in plan
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), f"window without partition keys in {name}"


def test_filters_reach_the_scan(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    plan = physical_plan(C.future_service_dates(t, AS_OF))
    assert "PushedFilters: [IsNotNull(service_start_date), GreaterThan(service_start_date," in plan
    assert "ReadSchema: struct<claim_id:bigint,claim_number:string,service_start_date:date>" in plan


def test_joins_to_parents_read_the_claims_once(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    parents = t.patients.groupBy("patient_id").count()
    joined = left_join_nonnull(t.claims.select("claim_id", "patient_id"), parents, "patient_id", "claim_id")
    scans = lambda df: len(re.findall(r"FileScan parquet .*/claims\.parquet", physical_plan(df)))
    assert scans(joined) == 1
    assert scans(FD.claim_findings(t, AS_OF)) <= 6
    assert scans(S.run_checks(t, AS_OF)) <= 4


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle both sides, as they do when neither is small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_columns(df) -> list[set[str]]:
    """The names of the columns that each shuffle of the plan moves."""
    query = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(query, "formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_only_keys_amounts_and_flags_of_claims_are_shuffled(spark, sf001_dir, shuffled_joins):
    t = load_claims_tables(spark, sf001_dir)
    for plan in (FD.provider_quality_scorecard, FD.claim_findings, FD.monthly_quality_trend):
        shuffles = shuffled_columns(plan(t, AS_OF))
        assert any("fails_2_4" in columns for columns in shuffles)
        assert not set.union(*shuffles) & {"diagnosis_codes", "paid_amount", "submitted_date"}


def test_claims_leave_keys_behind_once_they_are_joined(spark, sf001_dir, shuffled_joins):
    t = load_claims_tables(spark, sf001_dir)
    claims = [c for c in shuffled_columns(FD.claim_findings(t, AS_OF)) if "fails_2_4" in c]
    keys = ["claim_number", "service_end_date", "service_start_date", "provider_id", "patient_id", "claim_id"]
    # How many shuffles of the claims move each key.
    assert [sum(key in columns for columns in claims) for key in keys] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("plan", [FD.monthly_quality_trend, FD.claim_findings, FD.provider_quality_scorecard])
def test_claims_are_not_joined_by_collation_keys(spark, sf001_dir, plan):
    # A sort for such a join works out two collation keys for each comparison.
    assert "collationkey" not in physical_plan(plan(load_claims_tables(spark, sf001_dir), AS_OF)).lower()


def test_ends_of_ranges_do_not_travel_with_the_claims(spark, sf001_dir):
    plan = physical_plan(C.back_to_back_duplicates(load_claims_tables(spark, sf001_dir)))
    window = plan.index("Window [")
    assert "Subquery" in plan[:window] and "_lasts" not in plan[window:].split("Subqueries")[0]


def test_null_keys_are_spread_and_match_nothing(spark):
    left = spark.range(2000).selectExpr("id AS claim_id", "IF(id < 1000, NULL, id % 3) AS k")
    right = spark.createDataFrame([(0, "a"), (1, "b"), (None, "c")], "k long, name string")
    joined = left_join_nonnull(left, right, "k", "claim_id")
    counts = {r["name"]: r["count"] for r in joined.groupBy("name").count().collect()}
    assert joined.columns == ["claim_id", "k", "name"]
    assert counts == {"a": 333, "b": 334, None: 1333}


def test_grouping_claims_by_status_and_lines_by_id_needs_no_sort(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    # The innermost aggregate, the last line of its kind, reads the table.
    first = lambda df: re.findall(r"\w+Aggregate\b", physical_plan(df))[-1]
    assert first(A._status_groups(t.claims)) == "HashAggregate"
    assert first(unique_violations(t.as_dict()).filter("table_name = 'claim_lines'")) == "HashAggregate"


def test_numbers_are_dealt_out_before_they_are_counted(spark, sf001_dir):
    plan = physical_plan(unique_violations(load_claims_tables(spark, sf001_dir).as_dict()).filter("table_name = 'claim_lines'"))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("REPARTITION_BY_NUM"):]


def test_results_survive_repartitioning(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    shuffled = ClaimsTables(
        t.patients.repartition(5),
        t.providers.repartition(2),
        t.claims.repartition(11, "claim_number"),
        t.claim_lines.repartition(17),
    )
    a = sorted(tuple(r) for r in S.run_checks(t, AS_OF).collect())
    b = sorted(tuple(r) for r in S.run_checks(shuffled, AS_OF).collect())
    assert a == b
    fa = sorted((r[0], tuple(r[1])) for r in FD.claim_findings(t, AS_OF).collect())
    fb = sorted((r[0], tuple(r[1])) for r in FD.claim_findings(shuffled, AS_OF).collect())
    assert fa == fb


def test_hot_patient_and_null_keys(spark):
    """A third of all claims on one patient and one day, another third without a patient.

    The claims and patients are made up for the test.
    """
    from tests.test_boundaries import make

    claims = []
    for i in range(1, 601):
        pid = 7 if i % 3 == 0 else (None if i % 3 == 1 else 100 + i)
        start = dt.date(2025, 1, 1) if i % 3 == 0 else dt.date(2025, 1, 1) + dt.timedelta(days=i % 40)
        claims.append({"claim_id": i * 13 % 1009, "patient_id": pid, "service_start_date": start,
                       "claim_number": None if i % 5 == 0 else f"N{i % 50}"})
    patients = [{"patient_id": 7, "gender": "M"}] + [{"patient_id": 100 + i} for i in range(2, 601, 3)]
    t = ClaimsTables(
        make(spark, "patients", patients), make(spark, "providers", []),
        make(spark, "claims", claims), make(spark, "claim_lines", []),
    )
    got = {r[0]: r[3] for r in C.back_to_back_duplicates(t).collect()}
    by_group = {}
    for c in claims:
        by_group.setdefault((c["patient_id"], c["service_start_date"]), []).append(c["claim_id"])
    want = {}
    for ids in by_group.values():
        ids.sort()
        for prev, cur in zip(ids, ids[1:]):
            want[cur] = prev
    assert got == want
    counts = {r["check_name"][:3]: r["issue_count"] for r in S.run_checks(t, AS_OF).collect()}
    assert counts["6.2"] == len(want)
    assert counts["1.1"] == sum(1 for c in claims if c["patient_id"] is None)
    flagged = {r[0]: r[1] for r in FD.claim_findings(t, AS_OF).collect()}
    numbers = {}
    for c in claims:
        key = c["claim_number"].lower() if c["claim_number"] else None
        numbers.setdefault(key, []).append(c["claim_id"])
    surplus = {cid for ids in numbers.values() for cid in ids if cid != min(ids)}
    assert {cid for cid, checks in flagged.items() if "2.2" in checks} == surplus


def test_anti_join_deals_out_null_keys(spark):
    left = spark.range(4000).select(F.col("id").alias("row"), F.when(F.col("id") % 2 == 0, F.col("id") % 10).alias("k"))
    right = spark.createDataFrame([(0,), (4,), (4,)], "k long")
    # Both sides are shuffled, as they are when neither is small.
    joined = anti_join_nonnull(left, right.hint("shuffle_merge"), "k", "row")
    assert joined.columns == ["row", "k"]
    assert {r["k"] for r in joined.collect()} == {None, 2, 6, 8}
    assert joined.count() == 2000 + 3 * 400
    assert re.search(r"hashpartitioning\(k#\w+, _salt#", physical_plan(joined))


def test_dashboard_reads_each_table_once(spark, sf001_dir):
    plan = physical_plan(A.quality_dashboard(load_claims_tables(spark, sf001_dir), AS_OF))
    assert plan.count("FileScan parquet") == 2
