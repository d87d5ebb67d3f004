"""Property: on random small tables, every fused count equals its detail check's count.

The tables are generated with tiny key domains, so nulls, repeated keys,
repeated rows, orphans and same-day claims occur often.  All values are
made up by the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimguard.plans import checks as C
from claimguard.plans import suite as S
from tests.test_boundaries import tables

AS_OF = dt.date(2025, 6, 1)

small_id = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
day = st.one_of(st.none(), st.dates(min_value=dt.date(2025, 5, 25), max_value=dt.date(2025, 6, 5)))
money = st.one_of(
    st.none(), st.decimals(min_value=-50, max_value=50, places=2, allow_nan=False, allow_infinity=False)
)

patient = st.fixed_dictionaries({
    "patient_id": st.integers(min_value=1, max_value=6),
    "first_name": st.sampled_from([None, "Ann", "ann", "Ánn", "Bo"]),
    "last_name": st.sampled_from([None, "Lee", "LEE"]),
    "date_of_birth": st.sampled_from([None, dt.date(2010, 6, 1), dt.date(1900, 1, 1), dt.date(1980, 5, 5)]),
    "gender": st.sampled_from([None, "M", "m", "F"]),
})
provider = st.fixed_dictionaries({
    "provider_id": st.integers(min_value=1, max_value=3),
    "npi_number": st.sampled_from([None, "1", "2"]),
})
claim = st.fixed_dictionaries({
    "claim_id": st.integers(min_value=1, max_value=40),
    "claim_number": st.sampled_from([None, "A", "a", "B", "B "]),
    "patient_id": small_id,
    "provider_id": small_id,
    "service_start_date": day,
    "service_end_date": day,
    "submitted_date": day,
    "claim_amount": money,
    "paid_amount": money,
    "diagnosis_codes": st.sampled_from([None, "I10", "O20.0", "i10,o20.0"]),
})
line = st.fixed_dictionaries({
    "line_id": st.integers(min_value=1, max_value=60),
    "claim_id": st.one_of(st.none(), st.integers(min_value=1, max_value=45)),
    "procedure_code": st.sampled_from([None, "27447", "99213"]),
    "units": st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    "unit_price": money,
    "line_total": money,
})


def unique_by(key):
    return lambda rows: list({r[key]: r for r in rows}.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(
    patients=st.lists(patient, max_size=8),
    providers=st.lists(provider, max_size=3).map(unique_by("provider_id")),
    claims=st.lists(claim, max_size=25).map(unique_by("claim_id")),
    lines=st.lists(line, max_size=30),
)
def test_fused_counts_equal_detail_counts(spark, patients, providers, claims, lines):
    t = tables(spark, patients=patients, providers=providers, claims=claims, lines=lines)
    fused = {r["check_name"].split(" ")[0]: r["issue_count"] for r in S.run_checks(t, AS_OF).collect()}
    detail = {
        "1.1": C.orphaned_claims(t).count(),
        "1.2": C.orphaned_claim_lines(t).count(),
        "1.3": C.invalid_providers(t).count(),
        "2.1": C.claim_total_mismatch(t).count(),
        "2.2": sum(r["surplus"] for r in C.duplicate_claim_numbers(t).collect()),
        "2.3": C.line_calculation_errors(t).count(),
        "2.4": C.negative_amounts(t).count(),
        "3.1": C.gender_diagnosis_conflict(t).count(),
        "3.2": C.age_inappropriate_service(t).count(),
        "3.3": C.future_service_dates(t, AS_OF).count(),
        "3.4": C.date_logic_errors(t).count(),
        "3.5": C.missing_critical_fields(t).count(),
        "4.1": C.exact_duplicate_claims(t).count(),
        "4.2": C.duplicate_patients(t).count(),
        "6.1": C.unusual_submission_timing(t).count(),
        "6.2": C.back_to_back_duplicates(t).count(),
    }
    assert fused == detail
    # Check 2.1 by hand, from the rows as generated.
    sums = {}
    for ln in lines:
        if ln["claim_id"] is not None:
            sums.setdefault(ln["claim_id"], [])
            if ln["line_total"] is not None:
                sums[ln["claim_id"]].append(ln["line_total"])
    want = sum(
        1 for c in claims
        if c["claim_amount"] is not None and sums.get(c["claim_id"])
        and abs(c["claim_amount"] - sum(sums[c["claim_id"]], Decimal(0))) > Decimal("0.01")
    )
    assert fused["2.1"] == want
