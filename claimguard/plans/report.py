"""Report tables of a quality run: summary statistics, priorities, advice and log labels.

All inputs are the small sixteen-row check result or one-row aggregates, except
the quality log, which is labelled row by row and sorted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.columns import money_text
from claimguard.plans import analytics as A
from claimguard.plans.suite import score_expression
from claimguard.schema import SEVERITY_ORDER
from claimguard.sources.tables import ClaimsTables


def summary_statistics(t: ClaimsTables, results: DataFrame) -> DataFrame:
    """One 13-column row: table counts, date range, money totals, issues and score."""
    claims_row = t.claims.agg(
        F.count(F.lit(1)).alias("claims_count"),
        F.min("service_start_date").alias("min_claim_date"),
        F.max("service_start_date").alias("max_claim_date"),
        F.sum("claim_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.avg("claim_amount").cast("decimal(14,6)").alias("avg_claim"),
        F.count_if(F.lower("status") == "denied").alias("denied_count"),
        F.count_if(F.lower("status") == "paid").alias("paid_count"),
    )
    issues = results.agg(F.coalesce(F.sum("issue_count"), F.lit(0)).cast("long")).scalar()
    return claims_row.withColumn("total_issues", issues).select(
        A.row_count(t.patients).alias("patients_count"),
        A.row_count(t.providers).alias("providers_count"),
        "claims_count",
        A.row_count(t.claim_lines).alias("claim_lines_count"),
        "min_claim_date",
        "max_claim_date",
        "total_billed",
        "total_paid",
        "avg_claim",
        "denied_count",
        "paid_count",
        "total_issues",
        score_expression(F.col("total_issues"), F.col("claims_count")).alias("quality_score"),
    )


def priority_issues(summary: DataFrame) -> DataFrame:
    """Critical findings with an action note, then High ones, by priority and name."""
    priority = (
        F.when(F.col("severity") == "Critical", F.lit(1))
        .when(F.col("severity") == "High", F.lit(2))
    )
    return (
        summary.filter(F.col("severity").isin("Critical", "High"))
        .select(
            "check_name",
            "issue_count",
            "severity",
            priority.cast("int").alias("priority"),
            F.when(
                F.col("severity") == "Critical", F.lit("Immediate investigation required")
            ).alias("action_note"),
        )
        .orderBy("priority", "check_name")
    )


# Advice rules in rank order: (id, what makes it fire, message).
RECOMMENDATION_RULES = (
    ("stop_processing", "critical",
     "Hold claim processing until the critical findings are resolved."),
    ("fix_references", "Orphaned",
     "Repair or remove claims and lines that point to missing patients or claims."),
    ("remove_duplicates", "Duplicate",
     "Merge or void duplicate claims and patient records."),
    ("correct_future_dates", "Future",
     "Correct service dates that lie after the reporting date."),
)


def recommendations(summary: DataFrame) -> DataFrame:
    """Up to four advice rows chosen from the checks with findings."""
    flags = summary.agg(
        *[
            (
                F.bool_or(F.col("severity") == "Critical")
                if needle == "critical"
                else F.bool_or(F.col("check_name").contains(needle))
            ).alias(rid)
            for rid, needle, _ in RECOMMENDATION_RULES
        ]
    )
    ids = [rid for rid, _, _ in RECOMMENDATION_RULES]
    rules = summary.sparkSession.createDataFrame(
        [(rid, i + 1, msg) for i, (rid, _, msg) in enumerate(RECOMMENDATION_RULES)],
        "recommendation_id string, rank int, message string",
    )
    fired = (
        flags.unpivot([], ids, "recommendation_id", "fires")
        .filter(F.coalesce(F.col("fires"), F.lit(False)))
        .select("recommendation_id")
    )
    return rules.join(fired, "recommendation_id", "left_semi").orderBy("rank")


def executive_summary(t: ClaimsTables, results: DataFrame) -> DataFrame:
    """Headline figures: claims, patients, billed total as '$1,234.56', score as '21.83%'."""
    claims_row = t.claims.agg(
        F.count(F.lit(1)).alias("total_claims"), F.sum("claim_amount").alias("_billed")
    )
    issues = results.agg(F.coalesce(F.sum("issue_count"), F.lit(0))).scalar()
    score = score_expression(F.col("_issues"), F.col("total_claims"))
    return claims_row.withColumn("_issues", issues).select(
        "total_claims",
        A.row_count(t.patients).alias("total_patients"),
        money_text(F.col("_billed")).alias("total_billed_text"),
        F.concat(F.format_number(score, 2), F.lit("%")).alias("quality_score_text"),
    )


def log_action_report(log: DataFrame) -> DataFrame:
    """Every quality-log entry with the action it calls for, newest first."""
    sev = F.lower("severity")
    action = (
        F.when((sev == "critical") & (F.col("issue_count") > 0), F.lit("Immediate Action Required"))
        .when((sev == "high") & (F.col("issue_count") > 0), F.lit("Needs Review"))
        .when(F.col("issue_count") == 0, F.lit("Passed"))
        .otherwise(F.lit("Monitor"))
    )
    # Unknown or null severities sort before Critical (position 0).
    order = F.coalesce(
        F.array_position(
            F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity")
        ),
        F.lit(0),
    )
    return log.select(
        "log_id",
        "check_date",
        "check_name",
        "table_name",
        "issue_count",
        "severity",
        "is_resolved",
        action.alias("action_required"),
        order.alias("_order"),
    ).orderBy(F.desc("check_date"), "_order", "log_id").drop("_order")


# ---------------------------------------------------------------- DuckDB statements

LOG_ACTION_REPORT_SQL = """
SELECT log_id, check_date, check_name, table_name, issue_count, severity, is_resolved,
  CASE WHEN lower(severity) = 'critical' AND issue_count > 0 THEN 'Immediate Action Required'
       WHEN lower(severity) = 'high' AND issue_count > 0 THEN 'Needs Review'
       WHEN issue_count = 0 THEN 'Passed' ELSE 'Monitor' END AS action_required
FROM data_quality_log
"""


def summary_statistics_sql(run_checks_sql: str) -> str:
    """DuckDB statement of the summary row over the sixteen-check result."""
    return f"""
WITH r AS ({run_checks_sql}), i AS (SELECT SUM(issue_count) AS total_issues FROM r),
c AS (
  SELECT COUNT(*) AS claims_count, MIN(service_start_date) AS min_claim_date,
         MAX(service_start_date) AS max_claim_date, SUM(claim_amount) AS total_billed,
         SUM(paid_amount) AS total_paid, CAST(AVG(claim_amount) AS DECIMAL(14,6)) AS avg_claim,
         COUNT(*) FILTER (WHERE lower(status) = 'denied') AS denied_count,
         COUNT(*) FILTER (WHERE lower(status) = 'paid') AS paid_count
  FROM claims)
SELECT (SELECT COUNT(*) FROM patients) AS patients_count,
       (SELECT COUNT(*) FROM providers) AS providers_count,
       c.claims_count, (SELECT COUNT(*) FROM claim_lines) AS claim_lines_count,
       c.min_claim_date, c.max_claim_date, c.total_billed, c.total_paid, c.avg_claim,
       c.denied_count, c.paid_count, i.total_issues,
       CASE WHEN c.claims_count = 0 THEN 0.0
            ELSE round_even(greatest(0.0, 100.0 - 100.0 * i.total_issues / c.claims_count), 2)
       END AS quality_score
FROM c, i
"""


def priority_issues_sql(run_checks_sql: str) -> str:
    return f"""
SELECT check_name, issue_count, severity,
       CASE severity WHEN 'Critical' THEN 1 ELSE 2 END AS priority,
       CASE WHEN severity = 'Critical' THEN 'Immediate investigation required' END AS action_note
FROM ({run_checks_sql})
WHERE issue_count > 0 AND severity IN ('Critical', 'High')
"""


def executive_summary_sql(run_checks_sql: str) -> str:
    return f"""
WITH c AS (SELECT COUNT(*) AS n, SUM(claim_amount) AS billed FROM claims),
i AS (SELECT SUM(issue_count) AS issues FROM ({run_checks_sql}))
SELECT c.n AS total_claims, (SELECT COUNT(*) FROM patients) AS total_patients,
       CASE WHEN c.billed IS NULL THEN NULL
            ELSE '$' || format('{{:,.2f}}', CAST(c.billed AS DOUBLE)) END AS total_billed_text,
       format('{{:.2f}}', CASE WHEN c.n = 0 THEN 0.0
              ELSE round_even(greatest(0.0, 100.0 - 100.0 * i.issues / c.n), 2) END) || '%'
         AS quality_score_text
FROM c, i
"""
