"""The sixteen claims quality checks.

Each check returns the offending rows (or groups) as a lazy DataFrame, and
``CHECKS`` describes how to count them: rows, cells, pair rows, groups or
surplus rows depending on the check.  The numbering follows the check groups
of the audit: 1.x references, 2.x money, 3.x clinical and date logic,
4.x duplicates, 6.x timing outliers.

Scale notes: every join keeps its null keys out of the shuffle (a null key
never matches, so such rows are decided without a join); aggregates run
partially before the shuffle; the one global statistic (check 6.1) is a
single row, used as a scalar subquery.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.functions.columns import as_text, ci_ai, completed_years
from claimguard.operators.ordering import with_previous
from claimguard.sources.tables import ClaimsTables

DEFAULT_TOL = Decimal("0.01")
DEFAULT_K = 2.0
# Knee replacement procedures, implausible for a patient under 18.
KNEE_REPLACEMENT_CODES = ("27447", "27486")
MIN_AGE_FOR_KNEE_REPLACEMENT = 18
MAX_PLAUSIBLE_AGE = 120


def _tol(tol) -> Column:
    return F.lit(Decimal(str(tol)))


def _missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key.

    Null keys cannot match, so they skip the shuffle; only non-null keys are
    anti-joined.  Parent repeats do not multiply anything in an anti join.
    """
    nulls = child.filter(F.col(key).isNull())
    keys = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull())
    unmatched = child.filter(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")
    return nulls.unionByName(unmatched)


# ---------------------------------------------------------------- 1.x references


def orphaned_claims(t: ClaimsTables) -> DataFrame:
    """1.1: claims whose patient is null or unknown."""
    claims = t.claims.select("claim_id", "claim_number", "patient_id")
    return _missing_parent(claims, "patient_id", t.patients, "patient_id")


def orphaned_claim_lines(t: ClaimsTables) -> DataFrame:
    """1.2: claim lines whose claim is null or unknown (one row per copy)."""
    lines = t.claim_lines.select("line_id", "claim_id")
    return _missing_parent(lines, "claim_id", t.claims, "claim_id")


def invalid_providers(t: ClaimsTables) -> DataFrame:
    """1.3: claims whose provider is null or unknown; inactive providers are valid."""
    claims = t.claims.select("claim_id", "claim_number", "provider_id")
    return _missing_parent(claims, "provider_id", t.providers, "provider_id")


# ---------------------------------------------------------------- 2.x money


def line_totals_per_claim(claim_lines: DataFrame) -> DataFrame:
    """Exact sum of non-null line totals per claim id (each copy counted)."""
    return (
        claim_lines.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.sum("line_total").alias("calculated_total"))
    )


def claim_total_mismatch(t: ClaimsTables, tol=DEFAULT_TOL) -> DataFrame:
    """2.1: claims whose header differs from the sum of their lines by more than tol.

    Lines are summed per claim before the join, so the join sees one row per
    claim instead of one per line.
    """
    totals = line_totals_per_claim(t.claim_lines)
    claims = t.claims.filter(F.col("claim_amount").isNotNull()).select(
        "claim_id", "claim_number", F.col("claim_amount").alias("header_amount")
    )
    return (
        claims.join(totals, on="claim_id", how="inner")
        .filter(F.abs(F.col("header_amount") - F.col("calculated_total")) > _tol(tol))
        .select("claim_id", "claim_number", "header_amount", "calculated_total")
    )


def duplicate_claim_numbers(t: ClaimsTables) -> DataFrame:
    """2.2: claim numbers used more than once (case/accent-insensitive), with surplus rows."""
    return (
        t.claims.groupBy(ci_ai("claim_number").alias("_key"))
        .agg(F.min("claim_number").alias("claim_number"), F.count(F.lit(1)).alias("claim_count"))
        .filter(F.col("claim_count") >= 2)
        .select(
            "claim_number",
            "claim_count",
            (F.col("claim_count") - 1).alias("surplus"),
        )
    )


def _line_error(tol) -> Column:
    expected = F.col("units") * F.col("unit_price")
    return (
        F.col("units").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("line_total").isNotNull()
        & (F.abs(F.col("line_total") - expected) > _tol(tol))
    )


def line_calculation_errors(t: ClaimsTables, tol=DEFAULT_TOL) -> DataFrame:
    """2.3: lines whose total differs from units x unit price by more than tol."""
    return t.claim_lines.filter(_line_error(tol)).select(
        "line_id",
        "claim_id",
        "units",
        "unit_price",
        "line_total",
        (F.col("units") * F.col("unit_price")).alias("expected_total"),
    )


NEGATIVE_CELLS = {
    "claims": ("claim_id", ("claim_amount", "paid_amount")),
    "claim_lines": ("line_id", ("line_total", "unit_price")),
}


def _negative_cells(df: DataFrame, table: str) -> DataFrame:
    key, cols = NEGATIVE_CELLS[table]
    any_negative = None
    for c in cols:
        cond = F.col(c) < 0
        any_negative = cond if any_negative is None else any_negative | cond
    # One scan per table: keep rows with any negative cell, then one row per cell.
    return (
        df.filter(any_negative)
        .select(as_text(key).alias("record_key"), *cols)
        .unpivot("record_key", list(cols), "column_name", "amount")
        .filter(F.col("amount") < 0)
        .select(
            F.lit(table).alias("table_name"),
            "record_key",
            "column_name",
            F.col("amount").cast("decimal(10,2)").alias("amount"),
        )
    )


def negative_amounts(t: ClaimsTables) -> DataFrame:
    """2.4: negative money cells of claims and claim lines, one row per cell."""
    return _negative_cells(t.claims, "claims").unionByName(
        _negative_cells(t.claim_lines, "claim_lines")
    )


# ---------------------------------------------------------------- 3.x clinical and dates


def _male(gender: Column) -> Column:
    return F.lower(gender) == F.lit("m")


def _has_letter_o(codes: Column) -> Column:
    return F.lower(codes).contains("o")


def gender_diagnosis_conflict(t: ClaimsTables) -> DataFrame:
    """3.1: claims of male patients whose diagnosis list holds the letter O anywhere.

    Both sides are filtered before the join, so only candidate rows shuffle.
    """
    claims = t.claims.filter(_has_letter_o(F.col("diagnosis_codes"))).select(
        "claim_id", "patient_id", "diagnosis_codes"
    )
    males = t.patients.filter(_male(F.col("gender"))).select("patient_id", "gender")
    return claims.filter(F.col("patient_id").isNotNull()).join(males, "patient_id").select(
        "claim_id", "patient_id", "gender", "diagnosis_codes"
    )


def age_inappropriate_service(t: ClaimsTables) -> DataFrame:
    """3.2: lines with knee replacement under 18, or any procedure over 120.

    Claims are paired with patient rows first and narrowed to implausible
    ages.  Of the lines, the largest table, only knee replacements meet claims
    of minors, and all procedures only the few claims of the very old.
    """
    claims = t.claims.filter(
        F.col("patient_id").isNotNull() & F.col("service_start_date").isNotNull()
    ).select("claim_id", "patient_id", "service_start_date")
    births = t.patients.filter(
        F.col("patient_id").isNotNull() & F.col("date_of_birth").isNotNull()
    ).select("patient_id", "date_of_birth")
    ages = (
        claims.join(births, "patient_id")
        .select(
            "claim_id",
            "patient_id",
            completed_years("date_of_birth", "service_start_date").alias("age"),
        )
        .filter(
            (F.col("age") < MIN_AGE_FOR_KNEE_REPLACEMENT) | (F.col("age") > MAX_PLAUSIBLE_AGE)
        )
    )
    lines = t.claim_lines.filter(
        F.col("claim_id").isNotNull() & F.col("procedure_code").isNotNull()
    ).select("line_id", "claim_id", "procedure_code")
    minors = lines.filter(F.col("procedure_code").isin(*KNEE_REPLACEMENT_CODES)).join(
        ages.filter(F.col("age") < MIN_AGE_FOR_KNEE_REPLACEMENT), "claim_id"
    )
    aged = lines.join(ages.filter(F.col("age") > MAX_PLAUSIBLE_AGE), "claim_id")
    return minors.unionByName(aged).select("line_id", "claim_id", "patient_id", "procedure_code", "age")


def _future(as_of: _dt.date) -> Column:
    return F.col("service_start_date") > F.lit(as_of)


def future_service_dates(t: ClaimsTables, as_of: _dt.date) -> DataFrame:
    """3.3: claims starting strictly after the as-of date."""
    return t.claims.filter(_future(as_of)).select(
        "claim_id", "claim_number", "service_start_date"
    )


def _reversed() -> Column:
    return F.col("service_end_date") < F.col("service_start_date")


def date_logic_errors(t: ClaimsTables) -> DataFrame:
    """3.4: claims ending strictly before they start."""
    return t.claims.filter(_reversed()).select(
        "claim_id",
        "service_start_date",
        "service_end_date",
        F.datediff("service_start_date", "service_end_date").alias("days_reversed"),
    )


def missing_critical_fields(t: ClaimsTables) -> DataFrame:
    """3.5: patients lacking a name, claims lacking a number, providers lacking an NPI."""
    patients = t.patients.filter(
        F.col("first_name").isNull() | F.col("last_name").isNull()
    ).select(F.lit("patients").alias("table_name"), as_text("patient_id").alias("record_key"))
    claims = t.claims.filter(F.col("claim_number").isNull()).select(
        F.lit("claims").alias("table_name"), as_text("claim_id").alias("record_key")
    )
    providers = t.providers.filter(F.col("npi_number").isNull()).select(
        F.lit("providers").alias("table_name"), as_text("provider_id").alias("record_key")
    )
    return patients.unionByName(claims).unionByName(providers)


# ---------------------------------------------------------------- 4.x duplicates

EXACT_DUPLICATE_KEYS = (
    "patient_id",
    "provider_id",
    "service_start_date",
    "service_end_date",
    "claim_amount",
)


def exact_duplicate_claims(t: ClaimsTables) -> DataFrame:
    """4.1: groups of claims sharing patient, provider, both dates and amount."""
    return (
        t.claims.groupBy(*EXACT_DUPLICATE_KEYS)
        .agg(F.count(F.lit(1)).alias("claim_count"))
        .filter(F.col("claim_count") >= 2)
    )


def duplicate_patients(t: ClaimsTables) -> DataFrame:
    """4.2: groups of patient rows with the same names (case/accent-insensitive) and birth date."""
    return (
        t.patients.groupBy(
            ci_ai("first_name").alias("_first"),
            ci_ai("last_name").alias("_last"),
            "date_of_birth",
        )
        .agg(
            F.min("first_name").alias("first_name"),
            F.min("last_name").alias("last_name"),
            F.count(F.lit(1)).alias("patient_count"),
        )
        .filter(F.col("patient_count") >= 2)
        .select("first_name", "last_name", "date_of_birth", "patient_count")
    )


# ---------------------------------------------------------------- 6.x timing


def submission_delays(claims: DataFrame) -> DataFrame:
    return claims.filter(
        F.col("service_start_date").isNotNull() & F.col("submitted_date").isNotNull()
    ).withColumn(
        "delay_days", F.datediff("submitted_date", "service_start_date").cast("int")
    )


def delay_statistics(delays: DataFrame) -> Column:
    """Mean and population deviation of ``delay_days``, as one scalar struct.

    A scalar subquery: computed once by a global aggregate and used as a
    value in the scan, without a join.
    """
    return delays.agg(
        F.struct(
            F.avg("delay_days").cast("double").alias("mean_delay"),
            F.stddev_pop("delay_days").cast("double").alias("sd_delay"),
        )
    ).scalar()


def unusual_submission_timing(t: ClaimsTables, k: float = DEFAULT_K) -> DataFrame:
    """6.1: claims whose submission delay lies more than k population deviations from the mean."""
    delays = submission_delays(t.claims).select("claim_id", "delay_days")
    return (
        delays.withColumn("_stats", delay_statistics(delays))
        .select(
            "claim_id",
            "delay_days",
            F.col("_stats.mean_delay").alias("mean_delay"),
            F.col("_stats.sd_delay").alias("sd_delay"),
        )
        .filter(
            F.abs(F.col("delay_days") - F.col("mean_delay")) > F.lit(float(k)) * F.col("sd_delay")
        )
    )


def back_to_back_duplicates(t: ClaimsTables) -> DataFrame:
    """6.2: claims starting on the same date as the same patient's previous claim.

    Within one (patient, start date) group every claim but the smallest id is
    returned, with the claim just before it.  A single patient (or the null
    patient) may hold a large share of all claims, even of one day, so the claims
    are compared in ranges of their order and no task needs a whole group.
    """
    order = ["patient_id", "service_start_date", "claim_id"]
    claims = t.claims.filter(F.col("service_start_date").isNotNull()).select(*order)
    before = F.col("_previous")
    return (
        with_previous(claims, order)
        .filter(before.isNotNull() & before["patient_id"].eqNullSafe(F.col("patient_id")) & (before["service_start_date"] == F.col("service_start_date")))
        .select("claim_id", "patient_id", "service_start_date", before["claim_id"].alias("previous_claim_id"))
    )


# ---------------------------------------------------------------- registry


@dataclass(frozen=True)
class Check:
    """A configured check: its number, label, severity and how its findings count."""

    number: str
    label: str
    severity: str
    description: str

    @property
    def name(self) -> str:
        return f"{self.number} {self.label}"


CHECKS: tuple[Check, ...] = (
    Check("1.1", "Orphaned Claims", "Critical",
          "Claims whose patient reference is missing or points to no patient"),
    Check("1.2", "Orphaned Claim Lines", "Critical",
          "Claim lines whose claim reference is missing or points to no claim"),
    Check("1.3", "Invalid Providers", "High",
          "Claims whose provider reference is missing or points to no provider"),
    Check("2.1", "Claim Total Mismatch", "High",
          "Claim headers that differ from the sum of their lines by more than a cent"),
    Check("2.2", "Duplicate Claims", "High",
          "Extra claims that reuse a claim number already in use"),
    Check("2.3", "Line Calculation Errors", "Medium",
          "Claim lines whose total is not units times unit price within a cent"),
    Check("2.4", "Negative Amounts", "High",
          "Negative billed, paid, line total or unit price values"),
    Check("3.1", "Gender-Diagnosis Conflict", "High",
          "Pregnancy-related diagnosis codes on claims of male patients"),
    Check("3.2", "Age-Inappropriate Service", "Medium",
          "Knee replacements for minors, or any service for patients over 120"),
    Check("3.3", "Future Dates", "Critical",
          "Claims whose service starts after the as-of date"),
    Check("3.4", "Date Logic Errors", "High",
          "Claims whose service ends before it starts"),
    Check("3.5", "Missing Critical Fields", "Medium",
          "Patients without a name, claims without a number, providers without an NPI"),
    Check("4.1", "Exact Duplicate Claims", "Medium",
          "Groups of claims with the same patient, provider, dates and amount"),
    Check("4.2", "Duplicate Patients", "Medium",
          "Groups of patient records with the same name and birth date"),
    Check("6.1", "Unusual Submission Timing", "Low",
          "Claims submitted unusually early or late relative to all claims"),
    Check("6.2", "Back-to-Back Duplicates", "Medium",
          "Claims starting on the same day as the patient's previous claim"),
)

CHECKS_BY_NUMBER = {c.number: c for c in CHECKS}


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of what each check returns, over tables
# registered under their own names.  Tests compare the Spark results with
# them.  ``{as_of}`` is an ISO date.

ORPHANED_CLAIMS_SQL = """
SELECT c.claim_id, c.claim_number, c.patient_id
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
"""

ORPHANED_CLAIM_LINES_SQL = """
SELECT l.line_id, l.claim_id
FROM claim_lines l
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = l.claim_id)
"""

INVALID_PROVIDERS_SQL = """
SELECT c.claim_id, c.claim_number, c.provider_id
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
"""

CLAIM_TOTAL_MISMATCH_SQL = """
SELECT c.claim_id, c.claim_number, c.claim_amount AS header_amount,
       CAST(s.total AS DECIMAL(20,2)) AS calculated_total
FROM claims c
JOIN (SELECT claim_id, SUM(line_total) AS total FROM claim_lines GROUP BY claim_id) s
  ON s.claim_id = c.claim_id
WHERE ABS(c.claim_amount - s.total) > 0.01
"""

DUPLICATE_CLAIM_NUMBERS_SQL = """
SELECT MIN(claim_number) AS claim_number, COUNT(*) AS claim_count, COUNT(*) - 1 AS surplus
FROM claims
GROUP BY lower(strip_accents(claim_number))
HAVING COUNT(*) >= 2
"""

LINE_CALCULATION_ERRORS_SQL = """
SELECT line_id, claim_id, units, unit_price, line_total,
       CAST(units * unit_price AS DECIMAL(21,2)) AS expected_total
FROM claim_lines
WHERE units IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND ABS(line_total - units * unit_price) > 0.01
"""

NEGATIVE_AMOUNTS_SQL = """
SELECT 'claims' AS table_name, CAST(claim_id AS VARCHAR) AS record_key,
       'claim_amount' AS column_name, claim_amount AS amount
FROM claims WHERE claim_amount < 0
UNION ALL
SELECT 'claims', CAST(claim_id AS VARCHAR), 'paid_amount', paid_amount
FROM claims WHERE paid_amount < 0
UNION ALL
SELECT 'claim_lines', CAST(line_id AS VARCHAR), 'line_total', line_total
FROM claim_lines WHERE line_total < 0
UNION ALL
SELECT 'claim_lines', CAST(line_id AS VARCHAR), 'unit_price', unit_price
FROM claim_lines WHERE unit_price < 0
"""

GENDER_DIAGNOSIS_CONFLICT_SQL = """
SELECT c.claim_id, c.patient_id, p.gender, c.diagnosis_codes
FROM claims c JOIN patients p ON p.patient_id = c.patient_id
WHERE lower(p.gender) = 'm' AND lower(c.diagnosis_codes) LIKE '%o%'
"""

AGE_INAPPROPRIATE_SERVICE_SQL = """
WITH aged AS (
  SELECT c.claim_id, c.patient_id,
         CAST(year(c.service_start_date) - year(p.date_of_birth)
              - CASE WHEN month(c.service_start_date) * 100 + day(c.service_start_date)
                        < month(p.date_of_birth) * 100 + day(p.date_of_birth)
                     THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM claims c JOIN patients p ON p.patient_id = c.patient_id
  WHERE c.service_start_date IS NOT NULL AND p.date_of_birth IS NOT NULL
)
SELECT l.line_id, l.claim_id, a.patient_id, l.procedure_code, a.age
FROM claim_lines l JOIN aged a ON a.claim_id = l.claim_id
WHERE (a.age < 18 AND l.procedure_code IN ('27447', '27486'))
   OR (a.age > 120 AND l.procedure_code IS NOT NULL)
"""

FUTURE_SERVICE_DATES_SQL = """
SELECT claim_id, claim_number, service_start_date
FROM claims WHERE service_start_date > DATE '{as_of}'
"""

DATE_LOGIC_ERRORS_SQL = """
SELECT claim_id, service_start_date, service_end_date,
       CAST(service_start_date - service_end_date AS INTEGER) AS days_reversed
FROM claims WHERE service_end_date < service_start_date
"""

MISSING_CRITICAL_FIELDS_SQL = """
SELECT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS record_key
FROM patients WHERE first_name IS NULL OR last_name IS NULL
UNION ALL
SELECT 'claims', CAST(claim_id AS VARCHAR) FROM claims WHERE claim_number IS NULL
UNION ALL
SELECT 'providers', CAST(provider_id AS VARCHAR) FROM providers WHERE npi_number IS NULL
"""

EXACT_DUPLICATE_CLAIMS_SQL = """
SELECT patient_id, provider_id, service_start_date, service_end_date, claim_amount,
       COUNT(*) AS claim_count
FROM claims
GROUP BY patient_id, provider_id, service_start_date, service_end_date, claim_amount
HAVING COUNT(*) >= 2
"""

DUPLICATE_PATIENTS_SQL = """
SELECT MIN(first_name) AS first_name, MIN(last_name) AS last_name, date_of_birth,
       COUNT(*) AS patient_count
FROM patients
GROUP BY lower(strip_accents(first_name)), lower(strip_accents(last_name)), date_of_birth
HAVING COUNT(*) >= 2
"""

UNUSUAL_SUBMISSION_TIMING_SQL = """
WITH d AS (
  SELECT claim_id, CAST(submitted_date - service_start_date AS INTEGER) AS delay_days
  FROM claims
  WHERE service_start_date IS NOT NULL AND submitted_date IS NOT NULL
), s AS (
  SELECT AVG(delay_days) AS mean_delay, STDDEV_POP(delay_days) AS sd_delay FROM d
)
SELECT d.claim_id, d.delay_days, s.mean_delay, s.sd_delay
FROM d, s
WHERE ABS(d.delay_days - s.mean_delay) > 2 * s.sd_delay
"""

BACK_TO_BACK_DUPLICATES_SQL = """
WITH o AS (
  SELECT claim_id, patient_id, service_start_date,
         LAG(claim_id) OVER (PARTITION BY patient_id ORDER BY service_start_date, claim_id)
           AS previous_claim_id,
         LAG(service_start_date) OVER (PARTITION BY patient_id
                                       ORDER BY service_start_date, claim_id) AS previous_start
  FROM claims
)
SELECT claim_id, patient_id, service_start_date, previous_claim_id
FROM o WHERE service_start_date = previous_start
"""

RUN_CHECKS_SQL = """
SELECT check_name, issue_count, severity FROM (
  SELECT 1 AS o, '1.1 Orphaned Claims' AS check_name, 'Critical' AS severity,
         (SELECT COUNT(*) FROM ({orphaned_claims})) AS issue_count
  UNION ALL SELECT 2, '1.2 Orphaned Claim Lines', 'Critical',
         (SELECT COUNT(*) FROM ({orphaned_claim_lines}))
  UNION ALL SELECT 3, '1.3 Invalid Providers', 'High',
         (SELECT COUNT(*) FROM ({invalid_providers}))
  UNION ALL SELECT 4, '2.1 Claim Total Mismatch', 'High',
         (SELECT COUNT(*) FROM ({claim_total_mismatch}))
  UNION ALL SELECT 5, '2.2 Duplicate Claims', 'High',
         (SELECT COALESCE(SUM(surplus), 0) FROM ({duplicate_claim_numbers}))
  UNION ALL SELECT 6, '2.3 Line Calculation Errors', 'Medium',
         (SELECT COUNT(*) FROM ({line_calculation_errors}))
  UNION ALL SELECT 7, '2.4 Negative Amounts', 'High',
         (SELECT COUNT(*) FROM ({negative_amounts}))
  UNION ALL SELECT 8, '3.1 Gender-Diagnosis Conflict', 'High',
         (SELECT COUNT(*) FROM ({gender_diagnosis_conflict}))
  UNION ALL SELECT 9, '3.2 Age-Inappropriate Service', 'Medium',
         (SELECT COUNT(*) FROM ({age_inappropriate_service}))
  UNION ALL SELECT 10, '3.3 Future Dates', 'Critical',
         (SELECT COUNT(*) FROM ({future_service_dates}))
  UNION ALL SELECT 11, '3.4 Date Logic Errors', 'High',
         (SELECT COUNT(*) FROM ({date_logic_errors}))
  UNION ALL SELECT 12, '3.5 Missing Critical Fields', 'Medium',
         (SELECT COUNT(*) FROM ({missing_critical_fields}))
  UNION ALL SELECT 13, '4.1 Exact Duplicate Claims', 'Medium',
         (SELECT COUNT(*) FROM ({exact_duplicate_claims}))
  UNION ALL SELECT 14, '4.2 Duplicate Patients', 'Medium',
         (SELECT COUNT(*) FROM ({duplicate_patients}))
  UNION ALL SELECT 15, '6.1 Unusual Submission Timing', 'Low',
         (SELECT COUNT(*) FROM ({unusual_submission_timing}))
  UNION ALL SELECT 16, '6.2 Back-to-Back Duplicates', 'Medium',
         (SELECT COUNT(*) FROM ({back_to_back_duplicates}))
) ORDER BY o
"""

CHECK_SQL = {
    "orphaned_claims": ORPHANED_CLAIMS_SQL,
    "orphaned_claim_lines": ORPHANED_CLAIM_LINES_SQL,
    "invalid_providers": INVALID_PROVIDERS_SQL,
    "claim_total_mismatch": CLAIM_TOTAL_MISMATCH_SQL,
    "duplicate_claim_numbers": DUPLICATE_CLAIM_NUMBERS_SQL,
    "line_calculation_errors": LINE_CALCULATION_ERRORS_SQL,
    "negative_amounts": NEGATIVE_AMOUNTS_SQL,
    "gender_diagnosis_conflict": GENDER_DIAGNOSIS_CONFLICT_SQL,
    "age_inappropriate_service": AGE_INAPPROPRIATE_SERVICE_SQL,
    "future_service_dates": FUTURE_SERVICE_DATES_SQL,
    "date_logic_errors": DATE_LOGIC_ERRORS_SQL,
    "missing_critical_fields": MISSING_CRITICAL_FIELDS_SQL,
    "exact_duplicate_claims": EXACT_DUPLICATE_CLAIMS_SQL,
    "duplicate_patients": DUPLICATE_PATIENTS_SQL,
    "unusual_submission_timing": UNUSUAL_SUBMISSION_TIMING_SQL,
    "back_to_back_duplicates": BACK_TO_BACK_DUPLICATES_SQL,
}


def check_sql(name: str, as_of: _dt.date) -> str:
    """One check's DuckDB statement with the as-of date filled in."""
    return CHECK_SQL[name].replace("{as_of}", as_of.isoformat())


def run_checks_sql(as_of: _dt.date) -> str:
    """DuckDB statement of the sixteen-row check result (without descriptions)."""
    parts = {name: check_sql(name, as_of).strip() for name in CHECK_SQL}
    return RUN_CHECKS_SQL.format(**parts)
