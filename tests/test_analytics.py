"""Analytics against independent DuckDB statements of them."""

from __future__ import annotations

import datetime as dt

import pytest

from claimguard.plans import analytics as A
from claimguard.sources.tables import load_claims_tables
from tests.conftest import assert_same_rows

AS_OF = dt.date(2026, 12, 31)

FUNCS = {
    "quality_dashboard": lambda t: A.quality_dashboard(t, AS_OF),
    "status_distribution": A.status_distribution,
    "status_counts": A.status_counts,
    "provider_performance": A.provider_performance,
    "provider_patterns": A.provider_patterns,
    "temporal_patterns": A.temporal_patterns,
    "monthly_trends": A.monthly_trends,
    "claim_date_range": A.claim_date_range,
    "financial_summary": A.financial_summary,
    "table_counts": A.table_counts,
    "patient_claims_summary": A.patient_claims_summary,
    "top_patients": A.top_patients,
    "claim_summary": A.claim_summary,
}


@pytest.mark.parametrize("name", sorted(FUNCS))
def test_analytics_match_sql(spark, sf001_dir, duck_sf001, name):
    t = load_claims_tables(spark, sf001_dir)
    assert_same_rows(FUNCS[name](t), duck_sf001, A.analytics_sql(name, AS_OF))


@pytest.mark.parametrize("name", sorted(FUNCS))
def test_analytics_match_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    t = load_claims_tables(spark, odd_dir)
    assert_same_rows(FUNCS[name](t), duck_odd, A.analytics_sql(name, AS_OF))


def test_top_patients_order(spark, sf001_dir):
    rows = A.top_patients(load_claims_tables(spark, sf001_dir), 5).collect()
    billed = [r["total_billed"] for r in rows]
    assert len(rows) == 5
    assert billed == sorted(billed, reverse=True)
