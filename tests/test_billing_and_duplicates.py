"""Billing reports against their SQL, and the removal of duplicates against its promises."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimguard import jobs
from claimguard.plans import billing as B
from claimguard.plans import checks as C
from claimguard.operators.deduplicate import remove_duplicates
from claimguard.schema import SCHEMAS
from claimguard.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.adjudication_conflicts, B.ADJUDICATION_CONFLICTS_SQL),
        (jobs.code_usage, B.CODE_USAGE_SQL),
        (jobs.claims_lag_triangle, B.CLAIMS_LAG_TRIANGLE_SQL),
    ],
)
def test_reports_match_their_sql(spark, sf001_dir, odd_dir, duck_sf001, duck_odd, which, job, sql):
    folder, con = (sf001_dir, duck_sf001) if which == "sf" else (odd_dir, duck_odd)
    assert_same_rows(job(spark, folder), con, sql)


def _rows(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_duplicates_found_through_merged_patients(spark):
    # Made up for the test: 3, 2 and 1 are one person, linked through both spellings of 2.
    born, day = dt.date(1980, 1, 1), dt.date(2026, 1, 1)
    people = [(3, "Zoë", "Li"), (2, "ZOE", "li"), (2, "Zo", "Li"), (1, "zo", "LI"), (4, "Zo ", "Li"), (5, None, "Li"), (5, None, "Li")]
    patients = _rows(spark, "patients", [dict(patient_id=i, first_name=f, last_name=n, date_of_birth=born) for i, f, n in people])
    claim = dict(provider_id=1, service_start_date=day, service_end_date=day, claim_amount=Decimal("5.00"))
    claims = [dict(claim, claim_id=i, patient_id=p) for i, p in [(10, 3), (11, 1), (12, 4), (13, None), (14, None), (None, 1)]]
    lines = [dict(line_id=i, claim_id=c) for i, c in [(1, 10), (2, 11), (3, 11), (4, None), (4, None)]]
    out = remove_duplicates(patients, _rows(spark, "claims", claims), _rows(spark, "claim_lines", lines))
    assert {tuple(r) for r in out["removed"].collect()} == {("patients", 2, 1), ("patients", 3, 1), ("claims", 11, 10)}
    assert sorted(r["patient_id"] for r in out["patients"].collect()) == [1, 4, 5]
    kept = {(r["claim_id"], r["patient_id"]) for r in out["claims"].collect()}
    assert kept == {(10, 1), (12, 4), (13, None), (14, None), (None, 1)}
    assert sorted(r["line_id"] for r in out["claim_lines"].collect()) == [1, 4]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_second_run_removes_nothing(spark, sf001_dir, odd_dir, tmp_path, which):
    out = str(tmp_path / "clean")
    removed = jobs.remove_duplicate_records(spark, sf001_dir if which == "sf" else odd_dir, out).collect()
    assert removed and len({(r["table_name"], r["removed_id"]) for r in removed}) == len(removed)
    gone = {(r["table_name"], r["removed_id"]) for r in removed}
    assert not any((r["table_name"], r["kept_id"]) in gone for r in removed)
    assert jobs.remove_duplicate_records(spark, out, str(tmp_path / "again")).count() == 0
    left = read_table(spark, out, "claims").dropna(subset=list(C.EXACT_DUPLICATE_KEYS))
    assert left.groupBy(*C.EXACT_DUPLICATE_KEYS).count().filter("count > 1").count() == 0


def test_clean_data_set(spark, tiny_dir):
    rows = jobs.clean_claims_dataset(spark, tiny_dir, seed=5)
    n = read_table(spark, tiny_dir, "claims").count()
    got = rows.collect()
    assert sorted(r["claim_id"] for r in got) == list(range(1, n + 1))
    assert all(r["claim_amount"] == r["calculated_total"] and 1 <= r["line_count"] <= 5 for r in got)
    assert sorted(got) == sorted(jobs.clean_claims_dataset(spark, tiny_dir, seed=5).collect())
