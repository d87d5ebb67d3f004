"""Per-line findings, per-file intake figures and the quality-log trend.

* ``line_findings`` lists, for every claim line, the line-level checks it
  fails (1.2 orphan line, 2.3 calculation error, 2.4 negative total or unit
  price, 3.2 age-inappropriate service), a repair list next to the per-claim
  findings.  Repeated copies of a line appear once.
* ``intake_file_report`` summarises each inbound file: rows delivered,
  distinct rows, how often it was delivered, accepted and rejected rows and
  its most common rejection reason.
* ``quality_log_trend`` follows each logged check month by month: runs, mean
  issue count and the change against the previous month with runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.functions.columns import completed_years, year_month
from claimguard.operators.intake import INTAKE_KEYS, validate_intake
from claimguard.plans import checks as C
from claimguard.sources.tables import ClaimsTables


def line_findings(t: ClaimsTables, tol=C.DEFAULT_TOL) -> DataFrame:
    """Lines failing any line-level check: line_id, claim_id and the sorted checks."""
    # Per claim: whether any patient row makes it a minor or over the plausible age.
    ages = (
        t.claims.filter(F.col("patient_id").isNotNull() & F.col("service_start_date").isNotNull())
        .select("claim_id", "patient_id", "service_start_date")
        .join(
            t.patients.filter(F.col("date_of_birth").isNotNull()).select("patient_id", "date_of_birth"),
            "patient_id",
        )
        .select("claim_id", completed_years("date_of_birth", "service_start_date").alias("age"))
        .groupBy("claim_id")
        .agg(
            F.bool_or(F.col("age") < C.MIN_AGE_FOR_KNEE_REPLACEMENT).alias("_minor"),
            F.bool_or(F.col("age") > C.MAX_PLAUSIBLE_AGE).alias("_too_old"),
        )
    )
    claims = t.claims.filter(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.lit(True).alias("_known_claim")
    )
    lines = t.claim_lines.dropDuplicates(["line_id"]).select(
        "line_id", "claim_id", "procedure_code", "units", "unit_price", "line_total"
    )
    joined = lines.join(claims, "claim_id", "left").join(ages, "claim_id", "left")
    conditions = {
        "1.2": F.col("_known_claim").isNull(),
        "2.3": C._line_error(tol),
        "2.4": (F.col("line_total") < 0) | (F.col("unit_price") < 0),
        "3.2": (
            F.col("_minor") & F.col("procedure_code").isin(*C.KNEE_REPLACEMENT_CODES)
        ) | (F.col("_too_old") & F.col("procedure_code").isNotNull()),
    }
    labels = F.array_compact(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conditions.items()])
    )
    return (
        joined.select("line_id", "claim_id", F.array_sort(labels).cast("array<string>").alias("checks"))
        .filter(F.size("checks") > 0)
    )


def intake_file_report(intake: DataFrame) -> DataFrame:
    """Per inbound file: rows, distinct rows, deliveries, accepted, rejected, top reason."""
    per_row = intake.groupBy(*INTAKE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    delivered = per_row.groupBy("file_name").agg(
        F.sum("_copies").alias("rows_delivered"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("deliveries"),
    )
    verdicts = validate_intake(intake)
    outcome = verdicts.groupBy("file_name").agg(
        F.count_if("accepted").alias("accepted_rows"),
        F.count_if(~F.col("accepted")).alias("rejected_rows"),
    )
    reasons = (
        verdicts.select("file_name", F.explode("reasons").alias("reason"))
        .groupBy("file_name", "reason")
        .count()
    )
    # One row per (file, reason): a window over one file is bounded by the reasons list.
    best = Window.partitionBy("file_name").orderBy(F.desc("count"), F.asc("reason"))
    top = (
        reasons.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("file_name", F.col("reason").alias("top_reason"))
    )
    return (
        delivered.join(outcome, "file_name")
        .join(top, "file_name", "left")
        .select(
            "file_name", "rows_delivered", "distinct_rows", "deliveries",
            "accepted_rows", "rejected_rows", "top_reason",
        )
    )


def quality_log_trend(log: DataFrame) -> DataFrame:
    """Per check name and month of the log: runs, mean issue count, change on the month before."""
    monthly = log.groupBy("check_name", year_month("check_date").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("issue_count").alias("mean_issues"),
    )
    # After grouping, one check's partition holds one row per month.
    previous = Window.partitionBy("check_name").orderBy("month")
    return monthly.withColumn(
        "change", F.col("mean_issues") - F.lag("mean_issues").over(previous)
    ).select("check_name", "month", "runs", "mean_issues", "change")


# ---------------------------------------------------------------- DuckDB statements


def line_findings_sql(as_of) -> str:
    """DuckDB statement of the per-line findings, from the checks' own statements."""
    q = {name: C.check_sql(name, as_of).strip() for name in C.CHECK_SQL}
    parts = [
        f"SELECT line_id, claim_id, '1.2' AS chk FROM ({q['orphaned_claim_lines']})",
        f"SELECT line_id, claim_id, '2.3' FROM ({q['line_calculation_errors']})",
        "SELECT l.line_id, l.claim_id, '2.4' FROM claim_lines l WHERE l.line_total < 0 OR l.unit_price < 0",
        f"SELECT line_id, claim_id, '3.2' FROM ({q['age_inappropriate_service']})",
    ]
    return f"""
WITH f AS ({' UNION ALL '.join(parts)})
SELECT line_id, any_value(claim_id) AS claim_id, list_sort(list(DISTINCT chk)) AS checks
FROM f GROUP BY line_id
"""


QUALITY_LOG_TREND_SQL = """
WITH m AS (
  SELECT check_name, strftime(check_date, '%Y-%m') AS month, COUNT(*) AS runs,
         AVG(issue_count) AS mean_issues
  FROM data_quality_log GROUP BY 1, 2
)
SELECT check_name, month, runs, mean_issues,
       mean_issues - LAG(mean_issues) OVER (PARTITION BY check_name ORDER BY month) AS change
FROM m
"""


def intake_file_report_sql(load_claim_intake_sql: str) -> str:
    """DuckDB statement of the per-file intake report, over the intake verdicts."""
    return f"""
WITH per_row AS (SELECT file_name, row_number, COUNT(*) AS c FROM claim_intake GROUP BY 1, 2),
d AS (SELECT file_name, SUM(c) AS rows_delivered, COUNT(*) AS distinct_rows, MAX(c) AS deliveries
      FROM per_row GROUP BY 1),
v AS ({load_claim_intake_sql}),
o AS (SELECT file_name, COUNT(*) FILTER (WHERE accepted) AS accepted_rows,
             COUNT(*) FILTER (WHERE NOT accepted) AS rejected_rows FROM v GROUP BY 1),
rc AS (SELECT file_name, reason, COUNT(*) AS n
       FROM (SELECT file_name, unnest(reasons) AS reason FROM v) GROUP BY 1, 2),
t AS (SELECT file_name, reason FROM rc
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, reason) = 1)
SELECT d.file_name, d.rows_delivered, d.distinct_rows, d.deliveries, o.accepted_rows,
       o.rejected_rows, t.reason AS top_reason
FROM d JOIN o ON o.file_name = d.file_name LEFT JOIN t ON t.file_name = d.file_name
"""
