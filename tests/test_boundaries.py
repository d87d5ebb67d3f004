"""Boundary cases of the checks and analytics on small tables built here.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimguard.operators import constraints as K
from claimguard.plans import analytics as A
from claimguard.plans import audit as AU
from claimguard.plans import checks as C
from claimguard.plans import report as R
from claimguard.plans import suite as S
from claimguard.schema import SCHEMAS
from claimguard.sources.tables import ClaimsTables

AS_OF = dt.date(2024, 4, 1)
D = dt.date


def make(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables(spark, patients=(), providers=(), claims=(), lines=()):
    return ClaimsTables(
        make(spark, "patients", patients),
        make(spark, "providers", providers),
        make(spark, "claims", claims),
        make(spark, "claim_lines", lines),
    )


def counts(t):
    return {r["check_name"].split(" ")[0]: r["issue_count"] for r in S.run_checks(t, AS_OF).collect()}


def test_empty_tables_give_sixteen_zero_rows(spark):
    t = tables(spark)
    rows = S.run_checks(t, AS_OF).collect()
    assert len(rows) == 16 and all(r["issue_count"] == 0 for r in rows)
    assert S.quality_score(S.run_checks(t, AS_OF), t.claims).first()["quality_score"] == 0.0


def test_null_patient_is_orphan_but_no_foreign_key_violation(spark):
    t = tables(spark, patients=[{"patient_id": 1}], claims=[{"claim_id": 1, "patient_id": None, "claim_number": "A"}])
    assert C.orphaned_claims(t).count() == 1
    store = t.as_dict()
    assert K.foreign_key_violations(store).filter("column_name = 'patient_id'").count() == 0
    nn = K.not_null_violations(store).filter("table_name = 'claims' AND column_name = 'patient_id'")
    assert nn.count() == 1


def test_one_cent_edges(spark):
    lines = [
        {"line_id": 1, "claim_id": 1, "units": 2, "unit_price": Decimal("10.00"), "line_total": Decimal("20.01")},
        {"line_id": 2, "claim_id": 1, "units": 2, "unit_price": Decimal("10.00"), "line_total": Decimal("20.02")},
    ]
    t = tables(spark, lines=lines)
    assert [r["line_id"] for r in C.line_calculation_errors(t).collect()] == [2]
    # A tolerance below a cent is taken as given.
    assert sorted(r["line_id"] for r in C.line_calculation_errors(t, tol=0.005).collect()) == [1, 2]
    exact = K.row_check_violations(t.as_dict()).filter("rule_name = 'line_total_exact'")
    assert sorted(r["record_key"] for r in exact.collect()) == ["1", "2"]


def test_claims_without_lines_or_amount_are_not_mismatches(spark):
    claims = [
        {"claim_id": 1, "claim_number": "A", "patient_id": 1, "provider_id": 1, "claim_amount": Decimal("5.00")},
        {"claim_id": 2, "claim_number": "B", "patient_id": 1, "provider_id": 1, "claim_amount": None},
        {"claim_id": 3, "claim_number": "C", "patient_id": 1, "provider_id": 1, "claim_amount": Decimal("5.00")},
    ]
    lines = [
        {"line_id": 1, "claim_id": 2, "line_total": Decimal("9.00")},
        {"line_id": 2, "claim_id": 3, "line_total": Decimal("5.01")},
    ]
    t = tables(spark, patients=[{"patient_id": 1}], providers=[{"provider_id": 1}], claims=claims, lines=lines)
    assert C.claim_total_mismatch(t).count() == 0
    flags = {r["claim_id"]: r["amount_validation"] for r in A.claim_summary(t).collect()}
    assert flags == {1: "Match", 2: "Match", 3: "Match"}


def test_claim_number_repeats_and_nulls(spark):
    claims = [{"claim_id": i, "claim_number": n} for i, n in enumerate(["X-1", "x-1", "X-1", None, None], 1)]
    t = tables(spark, claims=claims)
    rows = {r["claim_number"]: (r["claim_count"], r["surplus"]) for r in C.duplicate_claim_numbers(t).collect()}
    assert rows == {"X-1": (3, 2), None: (2, 1)}
    assert counts(t)["2.2"] == 3
    assert C.missing_critical_fields(t).filter("table_name = 'claims'").count() == 2
    uniq = K.unique_violations(t.as_dict()).filter("column_name = 'claim_number'").collect()
    assert [(r["key_value"], r["row_count"]) for r in uniq] == [("X-1", 3)]
    daily = {r["ordinal"]: r["n"] for r in AU.daily_counts(t, AS_OF).collect()}
    assert daily[2] == 2


def test_negative_cells(spark):
    claims = [{"claim_id": 1, "claim_amount": Decimal("-5.00"), "paid_amount": Decimal("-1.00")}]
    lines = [{"line_id": 1, "claim_id": 1, "line_total": Decimal("1.00"), "paid_amount": Decimal("-3.00")}]
    t = tables(spark, claims=claims, lines=lines)
    assert C.negative_amounts(t).count() == 2
    assert counts(t)["2.4"] == 2


def test_gender_case_and_null(spark):
    patients = [{"patient_id": 1, "gender": "m"}, {"patient_id": 2, "gender": None}, {"patient_id": 3, "gender": " M"}]
    claims = [
        {"claim_id": 1, "patient_id": 1, "diagnosis_codes": "I10,o20.0"},
        {"claim_id": 2, "patient_id": 2, "diagnosis_codes": "O20.0"},
        {"claim_id": 3, "patient_id": 3, "diagnosis_codes": "O20.0"},
    ]
    t = tables(spark, patients=patients, claims=claims)
    assert [r["claim_id"] for r in C.gender_diagnosis_conflict(t).collect()] == [1]
    assert counts(t)["3.1"] == 1


def test_age_edges(spark):
    patients = [
        {"patient_id": 1, "date_of_birth": D(2006, 4, 2)},
        {"patient_id": 2, "date_of_birth": D(2006, 4, 1)},
        {"patient_id": 3, "date_of_birth": D(1904, 3, 1)},
        {"patient_id": 4, "date_of_birth": D(1903, 3, 1)},
        {"patient_id": 5, "date_of_birth": D(2008, 2, 29)},
    ]
    claims = [
        {"claim_id": 1, "patient_id": 1, "service_start_date": AS_OF},
        {"claim_id": 2, "patient_id": 2, "service_start_date": AS_OF},
        {"claim_id": 3, "patient_id": 3, "service_start_date": AS_OF},
        {"claim_id": 4, "patient_id": 4, "service_start_date": AS_OF},
        {"claim_id": 5, "patient_id": 5, "service_start_date": D(2026, 2, 28)},
    ]
    lines = [
        {"line_id": 1, "claim_id": 1, "procedure_code": "27447"},
        {"line_id": 2, "claim_id": 2, "procedure_code": "27447"},
        *[{"line_id": 10 + i, "claim_id": 3, "procedure_code": "99213"} for i in range(3)],
        *[{"line_id": 20 + i, "claim_id": 4, "procedure_code": "99213"} for i in range(3)],
        {"line_id": 30, "claim_id": 5, "procedure_code": "27486"},
    ]
    t = tables(spark, patients=patients, claims=claims, lines=lines)
    got = sorted((r["line_id"], r["age"]) for r in C.age_inappropriate_service(t).collect())
    assert got == [(1, 17), (20, 121), (21, 121), (22, 121), (30, 17)]


def test_dates_on_the_edges_pass(spark):
    claims = [{"claim_id": 1, "service_start_date": AS_OF, "service_end_date": AS_OF}]
    t = tables(spark, claims=claims)
    assert C.future_service_dates(t, AS_OF).count() == 0
    assert C.date_logic_errors(t).count() == 0


def test_missing_names_count_once_and_empty_names_pass(spark):
    patients = [{"patient_id": 1}, {"patient_id": 2, "first_name": "", "last_name": ""}]
    t = tables(spark, patients=patients)
    assert [r["record_key"] for r in C.missing_critical_fields(t).collect()] == ["1"]


def test_accented_names_are_one_person(spark):
    patients = [
        {"patient_id": 1, "first_name": "José", "last_name": "Ruiz", "date_of_birth": D(1980, 1, 1)},
        {"patient_id": 2, "first_name": "jose", "last_name": "Ruiz", "date_of_birth": D(1980, 1, 1)},
        {"patient_id": 3, "first_name": "Jose ", "last_name": "Ruiz", "date_of_birth": D(1980, 1, 1)},
    ]
    rows = C.duplicate_patients(tables(spark, patients=patients)).collect()
    assert [(r["first_name"], r["patient_count"]) for r in rows] == [("José", 2)]


def test_equal_delays_have_no_outliers(spark):
    claims = [
        {"claim_id": i, "service_start_date": D(2024, 1, i), "submitted_date": D(2024, 1, i + 3)} for i in range(1, 9)
    ]
    assert C.unusual_submission_timing(tables(spark, claims=claims)).count() == 0


def test_provider_edges(spark):
    providers = [{"provider_id": 1, "provider_name": "Idle"}, {"provider_id": 2, "provider_name": "One"},
                 {"provider_id": 3, "provider_name": "Zero"}]
    claims = [
        {"claim_id": 1, "provider_id": 2, "claim_amount": Decimal("10.00"), "paid_amount": Decimal("5.00")},
        {"claim_id": 2, "provider_id": 3, "claim_amount": Decimal("0.00"), "paid_amount": Decimal("0.00")},
    ]
    t = tables(spark, providers=providers, claims=claims)
    perf = {r["provider_id"]: r for r in A.provider_performance(t).collect()}
    assert perf[1]["total_claims"] == 0 and perf[1]["total_billed"] is None and perf[1]["denial_count"] == 0
    assert perf[2]["payment_rate"] == Decimal("50.00")
    assert perf[3]["payment_rate"] is None
    pat = {r["provider_id"]: r for r in A.provider_patterns(t).collect()}
    assert 1 not in pat and pat[2]["std_dev_claim"] == 0.0


def test_log_labels(spark):
    log = make(spark, "data_quality_log", [
        {"log_id": 1, "check_date": dt.datetime(2024, 1, 2), "severity": "High", "issue_count": None},
        {"log_id": 2, "check_date": dt.datetime(2024, 1, 1), "severity": "Critical", "issue_count": 0},
        {"log_id": 3, "check_date": dt.datetime(2024, 1, 1), "severity": "critical", "issue_count": 4},
    ])
    rows = [(r["log_id"], r["action_required"]) for r in R.log_action_report(log).collect()]
    assert rows == [(1, "Monitor"), (3, "Immediate Action Required"), (2, "Passed")]


@pytest.mark.parametrize("grain", ["check", "group"])
def test_grains_share_the_total(spark, grain):
    claims = [{"claim_id": 1, "patient_id": 9, "claim_amount": Decimal("-1.00"), "service_start_date": D(2025, 1, 1)}]
    t = tables(spark, claims=claims)
    results = S.run_checks(t, AS_OF)
    total = sum(r["issue_count"] for r in results.collect())
    assert sum(r["issue_count"] for r in S.issue_summary(results, grain).collect()) == total
