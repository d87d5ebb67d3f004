"""Claims analytics: dashboards, distributions and per-provider / per-patient figures.

Claims are always aggregated to the grain of the dimension (patient or
provider) before they meet the dimension, so joins carry one row per key
instead of one per claim.  Shares of a total divide by a scalar subquery
(a global count computed once and used as a value), never by an
unpartitioned window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.functions.columns import equals_ignore_case, year_month
from claimguard.sources.tables import ClaimsTables

AVG = "decimal(14,6)"


def _avg_money(col: str) -> Column:
    """Mean of a money column, rounded half up to six places."""
    return F.avg(col).cast(AVG)


def _share(count: Column, total: Column, scale: int) -> Column:
    """count * 100 / total, exact decimal, rounded half up to ``scale`` places."""
    pct = F.try_divide(count.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.round(pct, scale)


def _claims_total(claims: DataFrame) -> Column:
    """Number of claims, as a scalar subquery."""
    return claims.agg(F.count(F.lit(1))).scalar()


def row_count(df: DataFrame) -> Column:
    """Row count of a table, as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


# ---------------------------------------------------------------- dashboard


def quality_dashboard(t: ClaimsTables, as_of: _dt.date) -> DataFrame:
    """One-row dashboard over patient rows paired with their claims.

    A patient row with k claims counts k times (a patient without claims
    counts once, as an empty claim).  Patients and claims are both summarised
    per patient id first, so each is read once and the join carries one row per
    patient.
    """
    per_patient = (
        t.claims.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(
                F.col("claim_amount").isNull() | (F.col("claim_amount") == 0)
            ).alias("n_zero"),
            F.count_if(F.col("diagnosis_codes").isNull()).alias("n_nodiag"),
            F.sum("claim_amount").alias("amount_sum"),
            F.count("claim_amount").alias("amount_n"),
        )
    )
    # A patient id can stand on several rows.
    people = t.patients.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date_of_birth") > F.lit(as_of)).alias("n_future"),
        F.count_if(F.col("gender").isNull()).alias("n_no_gender"),
    )
    # Without claims, a patient row makes one pair with an empty claim.
    claims_each = F.coalesce(F.col("n"), F.lit(1))
    totals = people.join(per_patient, "patient_id", "left").agg(
        F.count("patient_id").alias("total_patients"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_claims"),
        F.sum(F.col("n_future") * claims_each).alias("future_dob"),
        F.sum(F.col("n_no_gender") * claims_each).alias("no_gender"),
        F.sum(F.col("n_rows") * F.coalesce("n_zero", F.lit(1))).alias("zero"),
        F.sum(F.col("n_rows") * F.coalesce("n_nodiag", F.lit(1))).alias("nodiag"),
        F.sum(F.col("n_rows") * F.col("amount_sum")).cast("decimal(20,2)").alias("amount_sum"),
        F.sum(F.col("n_rows") * F.col("amount_n")).alias("amount_n"),
    )
    return totals.select(
        F.lit("Data Quality Dashboard").alias("report_name"),
        F.lit(as_of).alias("report_date"),
        F.col("total_patients").cast("long").alias("total_patients"),
        F.col("total_claims").cast("long").alias("total_claims"),
        F.coalesce(F.col("future_dob"), F.lit(0)).cast("long").alias("future_dob_count"),
        F.coalesce(F.col("no_gender"), F.lit(0)).cast("long").alias("missing_gender_count"),
        F.coalesce(F.col("zero"), F.lit(0)).cast("long").alias("zero_claims"),
        F.coalesce(F.col("nodiag"), F.lit(0)).cast("long").alias("missing_diagnosis"),
        F.try_divide(F.col("amount_sum"), F.col("amount_n").cast("decimal(20,0)"))
        .cast(AVG)
        .alias("avg_claim_amount"),
    )


# ---------------------------------------------------------------- status


def _status_groups(claims: DataFrame) -> DataFrame:
    """Claims grouped by status ignoring case (blanks significant; null its own group).

    Each spelling is counted first, so the least spelling of a group is found
    among a few rows and the claims themselves need no sort.
    """
    spellings = claims.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("claim_amount").alias("amount"), F.count("claim_amount").alias("n_amount")
    )
    total = F.sum("amount").cast("decimal(20,2)")
    return spellings.groupBy(F.lower("status").alias("_status")).agg(
        F.min("status").alias("status"),
        F.sum("n").alias("claim_count"),
        total.alias("total_amount"),
        F.try_divide(total, F.sum("n_amount").cast("decimal(20,0)")).cast(AVG).alias("avg_amount"),
    )


def status_distribution(t: ClaimsTables) -> DataFrame:
    """Claims per status with billed total, average and share as '22.00%' text."""
    groups = _status_groups(t.claims)
    return (
        groups.withColumn("_all", _claims_total(t.claims))
        .select(
            "status",
            "claim_count",
            "total_amount",
            "avg_amount",
            F.concat(
                F.format_number(_share(F.col("claim_count"), F.col("_all"), 2), 2), F.lit("%")
            ).alias("percentage"),
        )
        .orderBy(F.desc("claim_count"), F.asc_nulls_first("status"))
    )


def status_counts(t: ClaimsTables) -> DataFrame:
    """Claims per status and each status's share to one decimal, as charted."""
    groups = _status_groups(t.claims)
    return (
        groups.withColumn("_all", _claims_total(t.claims))
        .select(
            "status",
            "claim_count",
            _share(F.col("claim_count"), F.col("_all"), 1).cast("decimal(4,1)").alias("share_pct"),
        )
        .orderBy(F.desc("claim_count"), F.asc_nulls_first("status"))
    )


# ---------------------------------------------------------------- providers


def provider_performance(t: ClaimsTables) -> DataFrame:
    """Per provider, idle ones included: claims, billed, paid, payment rate, denials."""
    rate = F.when(
        F.col("paid_amount").isNotNull()
        & F.col("claim_amount").isNotNull()
        & (F.col("claim_amount") != 0),
        F.col("paid_amount").cast("decimal(20,2)") * F.lit(100)
        / F.col("claim_amount").cast("decimal(20,2)"),
    )
    per_provider = (
        t.claims.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.sum("claim_amount").alias("total_billed"),
            F.sum("paid_amount").alias("total_paid"),
            F.avg(rate).alias("_rate"),
            F.count_if(equals_ignore_case("status", "Denied")).alias("denial_count"),
        )
    )
    return (
        t.providers.select("provider_id", "provider_name", "provider_type")
        .join(per_provider, "provider_id", "left")
        .select(
            "provider_id",
            "provider_name",
            "provider_type",
            F.coalesce(F.col("total_claims"), F.lit(0)).cast("long").alias("total_claims"),
            "total_billed",
            "total_paid",
            F.round(F.col("_rate"), 2).cast("decimal(12,2)").alias("payment_rate"),
            F.coalesce(F.col("denial_count"), F.lit(0)).cast("long").alias("denial_count"),
        )
        .orderBy(F.desc_nulls_last("total_billed"), "provider_id")
    )


def provider_patterns(t: ClaimsTables) -> DataFrame:
    """Billing pattern per provider with claims: count, mean, population deviation, range."""
    per_provider = (
        t.claims.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            _avg_money("claim_amount").alias("avg_claim"),
            F.stddev_pop("claim_amount").cast("double").alias("std_dev_claim"),
            F.min("claim_amount").alias("min_claim"),
            F.max("claim_amount").alias("max_claim"),
        )
    )
    return (
        t.providers.select("provider_id", "provider_name", "provider_type")
        .join(per_provider, "provider_id", "inner")
        .select(
            "provider_id", "provider_name", "provider_type", "claim_count",
            "avg_claim", "std_dev_claim", "min_claim", "max_claim",
        )
        .orderBy(F.desc_nulls_last("avg_claim"), "provider_id")
    )


# ---------------------------------------------------------------- time


def temporal_patterns(t: ClaimsTables) -> DataFrame:
    """Claim arrivals by hour of day and day of week (Sunday = 1) of created_date, UTC."""
    return (
        t.claims.groupBy(
            F.hour("created_date").cast("int").alias("hour_of_day"),
            F.dayofweek("created_date").cast("int").alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("claim_count"))
        .orderBy("day_of_week", "hour_of_day")
    )


def monthly_trends(t: ClaimsTables) -> DataFrame:
    """Claims and billed amount per 'yyyy-MM' of service start; empty months absent."""
    return (
        t.claims.groupBy(year_month("service_start_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").alias("total_amount"),
        )
        .orderBy("month")
    )


def claim_date_range(t: ClaimsTables) -> DataFrame:
    """Earliest and latest service start over all claims."""
    return t.claims.agg(
        F.min("service_start_date").alias("min_claim_date"),
        F.max("service_start_date").alias("max_claim_date"),
    )


def financial_summary(t: ClaimsTables) -> DataFrame:
    """Totals billed and paid, mean claim, denied and paid counts over all claims."""
    return t.claims.agg(
        F.sum("claim_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        _avg_money("claim_amount").alias("avg_claim"),
        F.count_if(equals_ignore_case("status", "Denied")).alias("denied_count"),
        F.count_if(equals_ignore_case("status", "Paid")).alias("paid_count"),
    )


def table_counts(t: ClaimsTables) -> DataFrame:
    """Row counts of the four tables, repeats and invalid rows included, in one row."""
    return t.patients.agg(F.count(F.lit(1)).alias("patients_count")).select(
        "patients_count",
        row_count(t.providers).alias("providers_count"),
        row_count(t.claims).alias("claims_count"),
        row_count(t.claim_lines).alias("claim_lines_count"),
    )


# ---------------------------------------------------------------- patients


def _patient_claim_figures(t: ClaimsTables) -> DataFrame:
    """Per patient id present in patients with claims: names and claim figures."""
    per_patient = (
        t.claims.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.sum("claim_amount").alias("total_billed"),
            _avg_money("claim_amount").alias("avg_claim"),
            F.min("service_start_date").alias("first_service_date"),
            F.max("service_start_date").alias("last_service_date"),
        )
    )
    names = t.patients.groupBy("patient_id").agg(
        F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name")
    )
    return names.join(per_patient, "patient_id", "inner").select(
        "patient_id",
        "first_name",
        "last_name",
        "total_claims",
        "total_billed",
        "avg_claim",
        F.datediff("last_service_date", "first_service_date").cast("int").alias("active_days"),
        "first_service_date",
        "last_service_date",
    )


def patient_claims_summary(t: ClaimsTables) -> DataFrame:
    """Every patient with claims: count, billed total, mean claim, active days, first and last service."""
    return _patient_claim_figures(t)


def top_patients(t: ClaimsTables, n: int = 20) -> DataFrame:
    """The n patients with the highest billed total (ties by patient id)."""
    return (
        _patient_claim_figures(t)
        .orderBy(F.desc_nulls_last("total_billed"), F.asc("patient_id"))
        .limit(n)
        .select(
            "patient_id", "first_name", "last_name", "total_claims",
            "total_billed", "avg_claim", "active_days",
        )
    )


# ---------------------------------------------------------------- per-claim view


def claim_summary(t: ClaimsTables, tol=None) -> DataFrame:
    """Per claim with a known patient and provider: details, line total and Match / Mismatch."""
    from claimguard.plans.checks import DEFAULT_TOL, _tol, line_totals_per_claim

    tol = DEFAULT_TOL if tol is None else tol
    claims = t.claims.filter(
        F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
    ).select(
        "claim_id", "claim_number", "patient_id", "provider_id",
        "claim_amount", "paid_amount", "status",
    )
    patients = t.patients.select("patient_id", "first_name", "last_name", "date_of_birth")
    providers = t.providers.select("provider_id", "provider_name")
    gap = F.abs(F.col("claim_amount") - F.col("calculated_total"))
    return (
        claims.join(patients, "patient_id")
        .join(providers, "provider_id")
        .join(line_totals_per_claim(t.claim_lines), "claim_id", "left")
        .select(
            "claim_id", "claim_number", "first_name", "last_name", "date_of_birth",
            "provider_name", "claim_amount", "paid_amount", "status", "calculated_total",
            F.when(gap > _tol(tol), F.lit("Mismatch")).otherwise(F.lit("Match")).alias(
                "amount_validation"
            ),
        )
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the analytics, over tables registered under
# their own names; ``{as_of}`` is an ISO date.  Shares use integer arithmetic
# so that half-up rounding is exact.

QUALITY_DASHBOARD_SQL = """
WITH pairs AS (
  SELECT p.patient_id, p.date_of_birth, p.gender, c.claim_id, c.claim_amount, c.diagnosis_codes,
         c.claim_id IS NULL AS no_claim
  FROM patients p LEFT JOIN claims c ON c.patient_id = p.patient_id
)
SELECT 'Data Quality Dashboard' AS report_name, DATE '{as_of}' AS report_date,
       COUNT(DISTINCT patient_id) AS total_patients,
       COUNT(DISTINCT claim_id) AS total_claims,
       COUNT(*) FILTER (WHERE date_of_birth > DATE '{as_of}') AS future_dob_count,
       COUNT(*) FILTER (WHERE gender IS NULL) AS missing_gender_count,
       COUNT(*) FILTER (WHERE no_claim OR claim_amount IS NULL OR claim_amount = 0) AS zero_claims,
       COUNT(*) FILTER (WHERE no_claim OR diagnosis_codes IS NULL) AS missing_diagnosis,
       CAST(AVG(claim_amount) AS DECIMAL(14,6)) AS avg_claim_amount
FROM pairs
"""

STATUS_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT MIN(status) AS status, COUNT(*) AS claim_count, SUM(claim_amount) AS total_amount,
         CAST(AVG(claim_amount) AS DECIMAL(14,6)) AS avg_amount
  FROM claims GROUP BY lower(status)
), t AS (SELECT COUNT(*) AS total FROM claims)
SELECT status, claim_count, total_amount, avg_amount,
       printf('%.2f%%', ((claim_count * 20000 + total) // (2 * total)) / 100.0) AS percentage
FROM g, t
"""

STATUS_COUNTS_SQL = """
WITH g AS (
  SELECT MIN(status) AS status, COUNT(*) AS claim_count FROM claims GROUP BY lower(status)
), t AS (SELECT COUNT(*) AS total FROM claims)
SELECT status, claim_count,
       CAST(((claim_count * 2000 + total) // (2 * total)) / 10.0 AS DECIMAL(4,1)) AS share_pct
FROM g, t
"""

PROVIDER_PERFORMANCE_SQL = """
WITH a AS (
  SELECT provider_id, COUNT(*) AS total_claims, SUM(claim_amount) AS total_billed,
         SUM(paid_amount) AS total_paid,
         AVG(CASE WHEN claim_amount <> 0 THEN paid_amount * 100.0 / claim_amount END) AS rate,
         COUNT(*) FILTER (WHERE lower(status) = 'denied') AS denial_count
  FROM claims GROUP BY provider_id
)
SELECT p.provider_id, p.provider_name, p.provider_type,
       COALESCE(a.total_claims, 0) AS total_claims, a.total_billed, a.total_paid,
       CAST(ROUND(a.rate, 2) AS DECIMAL(12,2)) AS payment_rate,
       COALESCE(a.denial_count, 0) AS denial_count
FROM providers p LEFT JOIN a ON a.provider_id = p.provider_id
"""

PROVIDER_PATTERNS_SQL = """
SELECT p.provider_id, p.provider_name, p.provider_type, COUNT(*) AS claim_count,
       CAST(AVG(c.claim_amount) AS DECIMAL(14,6)) AS avg_claim,
       STDDEV_POP(c.claim_amount) AS std_dev_claim,
       MIN(c.claim_amount) AS min_claim, MAX(c.claim_amount) AS max_claim
FROM providers p JOIN claims c ON c.provider_id = p.provider_id
GROUP BY p.provider_id, p.provider_name, p.provider_type
"""

TEMPORAL_PATTERNS_SQL = """
SELECT CAST(hour(created_date) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(created_date) + 1 AS INTEGER) AS day_of_week,
       COUNT(*) AS claim_count
FROM claims GROUP BY 1, 2
"""

MONTHLY_TRENDS_SQL = """
SELECT strftime(service_start_date, '%Y-%m') AS month, COUNT(*) AS claim_count,
       SUM(claim_amount) AS total_amount
FROM claims GROUP BY 1
"""

CLAIM_DATE_RANGE_SQL = """
SELECT MIN(service_start_date) AS min_claim_date, MAX(service_start_date) AS max_claim_date
FROM claims
"""

FINANCIAL_SUMMARY_SQL = """
SELECT SUM(claim_amount) AS total_billed, SUM(paid_amount) AS total_paid,
       CAST(AVG(claim_amount) AS DECIMAL(14,6)) AS avg_claim,
       COUNT(*) FILTER (WHERE lower(status) = 'denied') AS denied_count,
       COUNT(*) FILTER (WHERE lower(status) = 'paid') AS paid_count
FROM claims
"""

TABLE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM patients) AS patients_count,
       (SELECT COUNT(*) FROM providers) AS providers_count,
       (SELECT COUNT(*) FROM claims) AS claims_count,
       (SELECT COUNT(*) FROM claim_lines) AS claim_lines_count
"""

PATIENT_CLAIMS_SUMMARY_SQL = """
WITH n AS (
  SELECT patient_id, MIN(first_name) AS first_name, MIN(last_name) AS last_name
  FROM patients GROUP BY patient_id
), c AS (
  SELECT patient_id, COUNT(*) AS total_claims, SUM(claim_amount) AS total_billed,
         CAST(AVG(claim_amount) AS DECIMAL(14,6)) AS avg_claim,
         MIN(service_start_date) AS first_service_date,
         MAX(service_start_date) AS last_service_date
  FROM claims WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT n.patient_id, n.first_name, n.last_name, c.total_claims, c.total_billed, c.avg_claim,
       CAST(c.last_service_date - c.first_service_date AS INTEGER) AS active_days,
       c.first_service_date, c.last_service_date
FROM n JOIN c ON c.patient_id = n.patient_id
"""

TOP_PATIENTS_SQL = """
SELECT patient_id, first_name, last_name, total_claims, total_billed, avg_claim, active_days
FROM ({patient_claims_summary})
ORDER BY total_billed DESC NULLS LAST, patient_id
LIMIT 20
"""

CLAIM_SUMMARY_SQL = """
WITH s AS (SELECT claim_id, SUM(line_total) AS total FROM claim_lines GROUP BY claim_id)
SELECT c.claim_id, c.claim_number, p.first_name, p.last_name, p.date_of_birth,
       v.provider_name, c.claim_amount, c.paid_amount, c.status,
       CAST(s.total AS DECIMAL(20,2)) AS calculated_total,
       CASE WHEN ABS(c.claim_amount - s.total) > 0.01 THEN 'Mismatch' ELSE 'Match' END
         AS amount_validation
FROM claims c
JOIN patients p ON p.patient_id = c.patient_id
JOIN providers v ON v.provider_id = c.provider_id
LEFT JOIN s ON s.claim_id = c.claim_id
"""

ANALYTICS_SQL = {
    "quality_dashboard": QUALITY_DASHBOARD_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "provider_performance": PROVIDER_PERFORMANCE_SQL,
    "provider_patterns": PROVIDER_PATTERNS_SQL,
    "temporal_patterns": TEMPORAL_PATTERNS_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "claim_date_range": CLAIM_DATE_RANGE_SQL,
    "financial_summary": FINANCIAL_SUMMARY_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "patient_claims_summary": PATIENT_CLAIMS_SUMMARY_SQL,
    "top_patients": TOP_PATIENTS_SQL,
    "claim_summary": CLAIM_SUMMARY_SQL,
}


def analytics_sql(name: str, as_of: _dt.date) -> str:
    sql = ANALYTICS_SQL[name].replace("{as_of}", as_of.isoformat())
    if name == "top_patients":
        sql = sql.replace("{patient_claims_summary}", PATIENT_CLAIMS_SUMMARY_SQL.strip())
    return sql
