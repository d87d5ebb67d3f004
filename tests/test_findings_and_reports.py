"""Per-claim findings and report tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimguard.plans import checks as C
from claimguard.plans import findings as FD
from claimguard.plans import report as R
from claimguard.plans import suite as S
from claimguard.sources.tables import ClaimsTables, load_claims_tables, read_table
from tests.conftest import assert_same_rows
from tests.test_boundaries import make

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def tables(spark, sf001_dir):
    return load_claims_tables(spark, sf001_dir)


@pytest.fixture(scope="module")
def results(tables):
    return S.run_checks(tables, AS_OF).cache()


def test_claim_findings_match_sql(tables, duck_sf001):
    assert_same_rows(FD.claim_findings(tables, AS_OF), duck_sf001, FD.claim_findings_sql(AS_OF))


def test_claim_findings_on_odd_rows(spark, odd_dir, duck_odd):
    t = load_claims_tables(spark, odd_dir)
    assert_same_rows(FD.claim_findings(t, AS_OF), duck_odd, FD.claim_findings_sql(AS_OF))


def test_scorecard_matches_sql(tables, duck_sf001):
    assert_same_rows(
        FD.provider_quality_scorecard(tables, AS_OF),
        duck_sf001,
        FD.provider_quality_scorecard_sql(AS_OF),
    )


def test_monthly_quality_trend_matches_sql(tables, duck_sf001):
    assert_same_rows(
        FD.monthly_quality_trend(tables, AS_OF), duck_sf001, FD.monthly_quality_trend_sql(AS_OF)
    )


def test_both_grains_have_the_same_total(results):
    by_check = S.issue_summary(results, "check").agg({"issue_count": "sum"}).first()[0]
    by_group = S.issue_summary(results, "group").collect()
    assert by_check == sum(r["issue_count"] for r in by_group)
    names = {r["check_name"] for r in by_group}
    assert names <= {
        "1.1 Orphaned Claims", "2.1 Claim Total Mismatch", "3.1 Gender-Diagnosis Conflict",
        "4.1 Exact Duplicate Claims", "6.1 Unusual Submission Timing", "6.2 Back-to-Back Duplicates",
    }


def test_issues_by_severity_is_zero_filled(spark):
    summary = spark.createDataFrame(
        [("x", 3, "High"), ("y", 2, "High"), ("z", 5, "Unknown")],
        "check_name string, issue_count long, severity string",
    )
    rows = [tuple(r) for r in S.issues_by_severity(summary).collect()]
    assert rows == [("Critical", 1, 0), ("High", 2, 5), ("Medium", 3, 0), ("Low", 4, 0)]


def test_quality_score_and_statistics_agree(tables, results):
    score = S.quality_score(results, tables.claims).first()
    stats = R.summary_statistics(tables, results).first()
    total = sum(r["issue_count"] for r in results.collect())
    assert score["total_issues"] == total == stats["total_issues"]
    expected = max(0.0, 100 - 100 * total / score["claims_count"])
    assert score["quality_score"] == pytest.approx(round(expected, 2))
    assert stats["quality_score"] == score["quality_score"]


def test_score_is_zero_without_claims(spark):
    results = spark.createDataFrame([("a", 0)], "check_name string, issue_count long")
    claims = spark.createDataFrame([], "claim_id long")
    row = S.quality_score(results, claims).first()
    assert (row["total_issues"], row["claims_count"], row["quality_score"]) == (0, 0, 0.0)


def test_priority_and_recommendations(spark):
    summary = spark.createDataFrame(
        [
            ("3.3 Future Dates", 4, "Critical"),
            ("1.3 Invalid Providers", 7, "High"),
            ("4.2 Duplicate Patients", 1, "Medium"),
        ],
        "check_name string, issue_count long, severity string",
    )
    pri = [tuple(r) for r in R.priority_issues(summary).collect()]
    assert pri == [
        ("3.3 Future Dates", 4, "Critical", 1, "Immediate investigation required"),
        ("1.3 Invalid Providers", 7, "High", 2, None),
    ]
    recs = [r["recommendation_id"] for r in R.recommendations(summary).collect()]
    assert recs == ["stop_processing", "remove_duplicates", "correct_future_dates"]


def test_group_grain_never_advises_on_future_dates(results):
    recs = [r["recommendation_id"] for r in R.recommendations(S.issue_summary(results, "group")).collect()]
    assert "correct_future_dates" not in recs


def test_executive_summary_formats(spark, tables, results):
    row = R.executive_summary(tables, results).first()
    assert row["total_billed_text"].startswith("$") and "," in row["total_billed_text"]
    assert row["quality_score_text"].endswith("%")
    neg = spark.createDataFrame([(-1234.56,)], "v double").selectExpr("cast(v as decimal(20,2)) v")
    from claimguard.functions.columns import money_text
    from pyspark.sql import functions as F

    assert neg.select(money_text(F.col("v"))).first()[0] == "$-1,234.56"


def test_log_action_report(spark, sf001_dir, duck_sf001):
    log = read_table(spark, sf001_dir, "data_quality_log")
    report = R.log_action_report(log)
    assert_same_rows(report, duck_sf001, R.LOG_ACTION_REPORT_SQL)
    dates = [r["check_date"] for r in report.collect()]
    assert dates == sorted(dates, reverse=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_claim_repair_suggestions_match_sql(spark, sf001_dir, odd_dir, duck_sf001, duck_odd, which):
    folder, con = (sf001_dir, duck_sf001) if which == "sf" else (odd_dir, duck_odd)
    t = load_claims_tables(spark, folder)
    got = FD.claim_repair_suggestions(t)
    assert_same_rows(got, con, FD.CLAIM_REPAIR_SUGGESTIONS_SQL)
    assert got.count() == C.claim_total_mismatch(t).count()


def test_findings_of_repeated_ids_and_missing_keys(spark):
    """Claims with the same id are judged one by one; the rows are made up for the test."""
    first, second, day = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 2, 1)
    columns = ("claim_id", "claim_number", "patient_id", "provider_id", "service_start_date",
               "service_end_date", "claim_amount", "diagnosis_codes")
    claims = [
        (1, "Zoé", 1, 1, first, second, Decimal(5), "O80"),
        (1, "ZOE", None, 1, None, None, Decimal(-1), None),
        (2, "zoe", None, 1, None, None, Decimal(-1), None),
        (3, None, 1, None, first, second, Decimal(5), ""),
        (4, None, 9, 1, second, first, Decimal(7), "o"),
        (4, None, 1, 1, first, second, Decimal(5), None),
        (5, "x", 2, 1, day, day, Decimal(1), "A"),
    ]
    t = ClaimsTables(
        make(spark, "patients", [{"patient_id": 1, "gender": g} for g in ("M", "F")] + [{"patient_id": 2}]),
        make(spark, "providers", [{"provider_id": 1}]),
        make(spark, "claims", [dict(zip(columns, c)) for c in claims]),
        make(spark, "claim_lines", [{"line_id": 1, "claim_id": 1, "line_total": Decimal(5)}]),
    )
    assert sorted((r[0], r[1]) for r in FD.claim_findings(t, AS_OF).collect()) == [
        (1, ["1.1", "2.1", "2.4", "4.1"]),
        (1, ["3.1", "4.1"]),
        (2, ["1.1", "2.2", "2.4", "4.1"]),
        (3, ["1.3", "3.5", "6.2"]),
        (4, ["1.1", "2.2", "3.4", "3.5"]),
        (4, ["2.2", "3.5", "4.1", "6.2"]),
    ]
    assert [tuple(r) for r in FD.provider_quality_scorecard(t, AS_OF).collect()] == [(1, True, 6, 5, Decimal("83.33"))]
    assert [tuple(r) for r in FD.monthly_quality_trend(t, AS_OF).collect()] == [
        (None, 2, 2, Decimal(100)), ("2025-01", 4, 4, Decimal(100)), ("2025-02", 1, 0, Decimal(0)),
    ]


def test_only_days_shared_by_claims_have_a_first_claim(spark):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    claims = [(5, 1, first), (3, 1, first), (4, 1, second), (7, None, second), (6, None, second), (1, 2, None), (2, 2, None)]
    columns = ("claim_id", "patient_id", "service_start_date")
    days = FD.first_of_shared_days(make(spark, "claims", [dict(zip(columns, c)) for c in claims]))
    assert {tuple(r) for r in days.collect()} == {(1, first, 3), (None, second, 6)}


def test_findings_without_claims(spark):
    t = ClaimsTables(*(make(spark, name, []) for name in ("patients", "providers", "claims", "claim_lines")))
    for plan in (FD.claim_findings, FD.provider_quality_scorecard, FD.monthly_quality_trend):
        assert plan(t, AS_OF).collect() == []
