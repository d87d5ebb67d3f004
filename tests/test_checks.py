"""Each quality check against an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimguard.operators.ordering import _ranged, with_previous
from claimguard.plans import checks as C
from claimguard.plans import suite as S
from claimguard.sources.tables import load_claims_tables
from tests.conftest import assert_same_rows

AS_OF = dt.date(2026, 12, 31)

CHECK_FUNCS = {
    "orphaned_claims": C.orphaned_claims,
    "orphaned_claim_lines": C.orphaned_claim_lines,
    "invalid_providers": C.invalid_providers,
    "claim_total_mismatch": C.claim_total_mismatch,
    "duplicate_claim_numbers": C.duplicate_claim_numbers,
    "line_calculation_errors": C.line_calculation_errors,
    "negative_amounts": C.negative_amounts,
    "gender_diagnosis_conflict": C.gender_diagnosis_conflict,
    "age_inappropriate_service": C.age_inappropriate_service,
    "future_service_dates": lambda t: C.future_service_dates(t, AS_OF),
    "date_logic_errors": C.date_logic_errors,
    "missing_critical_fields": C.missing_critical_fields,
    "exact_duplicate_claims": C.exact_duplicate_claims,
    "duplicate_patients": C.duplicate_patients,
    "unusual_submission_timing": C.unusual_submission_timing,
    "back_to_back_duplicates": C.back_to_back_duplicates,
}


@pytest.mark.parametrize("name", sorted(CHECK_FUNCS))
def test_check_matches_sql(spark, sf001_dir, duck_sf001, name):
    t = load_claims_tables(spark, sf001_dir)
    assert_same_rows(CHECK_FUNCS[name](t), duck_sf001, C.check_sql(name, AS_OF))


@pytest.mark.parametrize("name", sorted(CHECK_FUNCS))
def test_check_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    t = load_claims_tables(spark, odd_dir)
    assert_same_rows(CHECK_FUNCS[name](t), duck_odd, C.check_sql(name, AS_OF))


def test_run_checks_matches_sql(spark, sf001_dir, duck_sf001):
    t = load_claims_tables(spark, sf001_dir)
    result = S.run_checks(t, AS_OF)
    assert result.count() == 16
    assert_same_rows(
        result, duck_sf001, C.run_checks_sql(AS_OF), ["check_name", "issue_count", "severity"]
    )


def test_back_to_back_does_not_depend_on_ranges(spark, sf001_dir):
    t = load_claims_tables(spark, sf001_dir)
    found = sorted(C.back_to_back_duplicates(t).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        assert sorted(C.back_to_back_duplicates(t).collect()) == found
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_day_with_sparse_ids_is_spread_over_tasks(spark):
    ids = [i * 1_000_003 for i in range(4000)]
    day = spark.createDataFrame([(1, dt.date(2025, 1, 1), i) for i in ids], "patient_id long, day date, claim_id long")
    rows = with_previous(day, ["patient_id", "day", "claim_id"]).withColumn("task", F.spark_partition_id()).collect()
    assert {r["claim_id"]: r["_previous"] and r["_previous"]["claim_id"] for r in rows} == dict(zip(ids, [None, *ids]))
    share = Counter(r["task"] for r in _ranged(day, ["patient_id", "day", "claim_id"]).withColumn("task", F.spark_partition_id()).collect())
    assert len(share) == 8 and max(share.values()) < 1500
