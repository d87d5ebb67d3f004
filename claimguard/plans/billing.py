"""Billing reports: contradictory decisions, use of codes, and how late claims arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.functions.columns import year_month
from claimguard.schema import CLAIM_STATUSES


def _blank(name: str) -> Column:
    return F.trim(F.coalesce(F.col(name), F.lit(""))) == ""


def adjudication_conflicts(claims: DataFrame) -> DataFrame:
    """Claims whose status contradicts their payment, denial reason or dates, with the broken rules.

    Statuses are compared without case and surrounding blanks.  An unknown or
    missing status can only break the rules on amounts and dates alone.
    """
    status = F.lower(F.trim("status"))
    declared = status.isin([s.lower() for s in CLAIM_STATUSES])
    paid, denied = status == "paid", status == "denied"
    decided = status.isin("approved", "denied", "paid")
    rules = {
        "amount_without_paid": declared & ~paid & (F.col("paid_amount") != 0),
        "date_without_decision": declared & ~decided & F.col("processed_date").isNotNull(),
        "decided_without_date": decided & F.col("processed_date").isNull(),
        "denied_without_reason": denied & _blank("denial_reason"),
        "paid_over_claimed": F.col("paid_amount") > F.col("claim_amount"),
        "paid_without_amount": paid & F.col("paid_amount").isNull(),
        "processed_before_submitted": F.col("processed_date") < F.col("submitted_date"),
        "reason_without_denied": declared & ~denied & ~_blank("denial_reason"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in sorted(rules.items())]))
    return claims.select("claim_id", "status", broken.alias("conflicts")).filter(F.size("conflicts") > 0)


def _usage(code_type: str, rows: DataFrame, codes: Column, amount: str, lookup: DataFrame, key: str) -> DataFrame:
    """Rows and amounts per code; ``codes`` is an array, and a row counts once for each different code."""
    cleaned = F.array_distinct(F.transform(codes, lambda c: F.upper(F.trim(c))))
    used = (
        rows.select(F.explode(cleaned).alias("code"), F.col(amount).alias("_amount"))
        .filter("code <> ''")
        .groupBy("code")
        .agg(F.count("*").alias("record_count"), F.sum("_amount").cast("decimal(20,2)").alias("total_amount"))
    )
    known = (
        lookup.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("code"))
        .agg(F.min("description").alias("description"), F.lit(True).alias("known"))
    )
    return used.join(known, "code", "full").select(
        F.lit(code_type).alias("code_type"),
        "code",
        F.coalesce("known", F.lit(False)).alias("known"),
        "description",
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        "total_amount",
    )


def code_usage(claims: DataFrame, claim_lines: DataFrame, diagnosis_codes: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """Per diagnosis and procedure code: whether its lookup knows it, rows that name it, and their amount.

    Codes that are never billed have 0 rows.  A claim counts in full under
    each of its diagnoses, so their amounts don't add up to the billed total.
    """
    diagnoses = _usage(
        "diagnosis", claims, F.split("diagnosis_codes", ","), "claim_amount", diagnosis_codes, "diagnosis_code"
    )
    procedures = _usage(
        "procedure", claim_lines, F.array("procedure_code"), "line_total", procedure_codes, "procedure_code"
    )
    return diagnoses.unionByName(procedures)


def claims_lag_triangle(claims: DataFrame) -> DataFrame:
    """Claims per month of service and months until submission, with the share that had arrived by then."""
    start, sent = F.col("service_start_date"), F.col("submitted_date")
    lag = (F.year(sent) - F.year(start)) * 12 + F.month(sent) - F.month(start)
    cells = (
        claims.filter(start.isNotNull() & sent.isNotNull())
        .groupBy(year_month(start).alias("service_month"), lag.cast("int").alias("lag_months"))
        .agg(F.count("*").alias("claim_count"), F.sum("claim_amount").cast("decimal(20,2)").alias("billed_amount"))
    )
    month = Window.partitionBy("service_month")
    so_far = month.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cells.withColumn("cumulative_count", F.sum("claim_count").over(so_far))
        .withColumn("_all", F.sum("claim_count").over(month))
        # Whole hundredths of a percent, rounded half up without leaving integers.
        .withColumn("_share", F.expr("(20000 * cumulative_count + _all) div (2 * _all)"))
        .withColumn("completion_pct", (F.col("_share") / F.lit(100).cast("decimal(3,0)")).cast("decimal(5,2)"))
        .drop("_all", "_share")
    )


ADJUDICATION_CONFLICTS_SQL = """
WITH c AS (
  SELECT *, lower(trim(status)) AS s, trim(coalesce(denial_reason, '')) AS reason,
         lower(trim(status)) IN ('submitted', 'in-process', 'approved', 'denied', 'paid', 'rejected') AS declared
  FROM claims
), r AS (
  SELECT claim_id, status, list_filter([
    CASE WHEN declared AND s <> 'paid' AND paid_amount <> 0 THEN 'amount_without_paid' END,
    CASE WHEN declared AND s NOT IN ('approved', 'denied', 'paid') AND processed_date IS NOT NULL
         THEN 'date_without_decision' END,
    CASE WHEN s IN ('approved', 'denied', 'paid') AND processed_date IS NULL THEN 'decided_without_date' END,
    CASE WHEN s = 'denied' AND reason = '' THEN 'denied_without_reason' END,
    CASE WHEN paid_amount > claim_amount THEN 'paid_over_claimed' END,
    CASE WHEN s = 'paid' AND paid_amount IS NULL THEN 'paid_without_amount' END,
    CASE WHEN processed_date < submitted_date THEN 'processed_before_submitted' END,
    CASE WHEN declared AND s <> 'denied' AND reason <> '' THEN 'reason_without_denied' END
  ], lambda x: x IS NOT NULL) AS conflicts FROM c
)
SELECT * FROM r WHERE len(conflicts) > 0
"""

CODE_USAGE_SQL = """
WITH named AS (
  SELECT DISTINCT 'diagnosis' AS code_type, n, upper(trim(code)) AS code, amount FROM (
    SELECT row_number() OVER () AS n, claim_amount AS amount, unnest(string_split(diagnosis_codes, ',')) AS code FROM claims)
  UNION ALL
  SELECT 'procedure', 0, upper(trim(procedure_code)), line_total FROM claim_lines
), used AS (
  SELECT code_type, code, COUNT(*) AS record_count, SUM(amount) AS total_amount FROM named WHERE code <> '' GROUP BY ALL
), known AS (
  SELECT 'diagnosis' AS code_type, diagnosis_code AS code, MIN(description) AS description
  FROM diagnosis_codes WHERE diagnosis_code IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'procedure', procedure_code, MIN(description) FROM procedure_codes WHERE procedure_code IS NOT NULL GROUP BY ALL
)
SELECT code_type, code, known.code IS NOT NULL AS known, description, coalesce(record_count, 0) AS record_count, total_amount
FROM used FULL JOIN known USING (code_type, code)
"""

CLAIMS_LAG_TRIANGLE_SQL = """
WITH cells AS (
  SELECT strftime(service_start_date, '%Y-%m') AS service_month,
         date_diff('month', service_start_date, submitted_date) AS lag_months,
         COUNT(*) AS claim_count, SUM(claim_amount) AS billed_amount
  FROM claims WHERE service_start_date IS NOT NULL AND submitted_date IS NOT NULL GROUP BY ALL
), sums AS (
  SELECT *, SUM(claim_count) OVER (PARTITION BY service_month ORDER BY lag_months) AS cumulative_count,
         SUM(claim_count) OVER (PARTITION BY service_month) AS total
  FROM cells
)
SELECT service_month, lag_months, claim_count, billed_amount, cumulative_count,
       ((20000 * cumulative_count + total) // (2 * total)) / 100.0 AS completion_pct
FROM sums
"""
