"""Evaluating the checks together, and the summaries built on their counts.

``run_checks`` evaluates all sixteen checks as one Spark job.  Eleven of
them come from one pass over the claims joined at key grain (see
``claim_pass``), and three more groupings answer the others.  Each
source contributes partial counts as rows ``(number, n)``, and the partial
counts are summed per check.  Every check keeps its row, with 0 when it
found nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.operators.joins import left_join_nonnull
from claimguard.plans import checks as C
from claimguard.schema import SEVERITY_ORDER
from claimguard.sources.tables import ClaimsTables


def _partials(agg: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Turn one aggregate row into ``(number, n)`` rows, one per listed column."""
    cols = list(mapping)
    return (
        agg.select(*[F.col(c).cast("long").alias(c) for c in cols])
        .unpivot([], cols, "_col", "n")
        .select(
            F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(mapping[c]))])[
                F.col("_col")
            ].alias("number"),
            "n",
        )
    )


def _counted(number: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(number).alias("number"), "n")


def check_catalog(spark: SparkSession) -> DataFrame:
    """The sixteen checks as a small literal table."""
    rows = [(i, c.number, c.name, c.description, c.severity) for i, c in enumerate(C.CHECKS)]
    return spark.createDataFrame(
        rows, "ordinal int, number string, check_name string, description string, severity string"
    )


def line_facts(t: ClaimsTables, tol=C.DEFAULT_TOL) -> DataFrame:
    """One row per claim id of the lines (null id included): totals and line-level counts."""
    return t.claim_lines.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("line_total").alias("calculated_total"),
        F.count_if(C._line_error(tol)).alias("calc"),
        (F.count_if(F.col("line_total") < 0) + F.count_if(F.col("unit_price") < 0)).alias("neg_line"),
        F.count("procedure_code").alias("coded"),
        F.count_if(F.col("procedure_code").isin(*C.KNEE_REPLACEMENT_CODES)).alias("knees"),
    )


def patient_facts(patients: DataFrame) -> DataFrame:
    """One row per patient id: its rows, its male rows and how often it has each birth date."""
    births = (
        patients.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "date_of_birth")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(C._male(F.col("gender"))).alias("males"))
    )
    return births.groupBy("patient_id").agg(
        F.sum("n").alias("p_rows"),
        F.sum("males").alias("p_male"),
        F.collect_list(F.struct("date_of_birth", "n")).alias("births"),
    )


def repeat_counts(claims: DataFrame) -> DataFrame:
    """Groups of exact duplicates (4.1) and claims on a day that their patient already has (6.2).

    The finest grouping feeds the coarser one, so the claims are read once.
    """
    exact = claims.groupBy(*C.EXACT_DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    days = exact.groupBy("patient_id", "service_start_date").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") >= 2).alias("repeated")
    )
    return days.agg(
        F.coalesce(F.sum("repeated"), F.lit(0)).alias("c41"),
        F.coalesce(F.sum(F.when(F.col("service_start_date").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("c62"),
    )


def unusual_delays(claims: DataFrame, k: float) -> DataFrame:
    """How many claims check 6.1 finds, from one row that lists how often each delay occurs."""
    delays = C.submission_delays(claims).groupBy(F.col("delay_days").cast("double").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    listed = delays.agg(F.collect_list(F.struct("d", "n")).alias("h"), F.sum("n").alias("claims"), F.sum(F.col("d") * F.col("n")).alias("days"))

    def total(value):
        return F.aggregate("h", F.lit(0.0), lambda a, x: a + value(x))

    return (
        listed.withColumn("mean", F.try_divide("days", "claims"))
        .withColumn("sd", F.sqrt(F.try_divide(total(lambda x: x["n"] * F.pow(x["d"] - F.col("mean"), F.lit(2.0))), "claims")))
        .select(total(lambda x: F.when(F.abs(x["d"] - F.col("mean")) > F.lit(float(k)) * F.col("sd"), x["n"]).otherwise(0)).alias("c61"))
    )


def _patients_aged(fits) -> Column:
    """Patient rows of a claim whose age at service start ``fits``."""

    def add(n, birth):
        age = C.completed_years(birth["date_of_birth"], "service_start_date")
        return n + F.when(fits(age), birth["n"]).otherwise(0)

    return F.coalesce(F.aggregate("births", F.lit(0).cast("long"), add), F.lit(0))


def claim_pass(t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL) -> DataFrame:
    """Counts of the checks answered by one pass over claims joined at key grain.

    Claims meet one row per patient id (rows, male rows, birth dates), one row
    per provider id and one row per claim id of the lines, so every join is
    one-to-one; the lines side is a full outer join, which also finds lines
    of unknown claims.  Checks 1.1, 1.2, 1.3, 2.1, 2.3, 2.4, 3.1 to 3.4 and
    the claims part of 3.5 come out of a single aggregate.
    """
    providers = (
        t.providers.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.lit(True).alias("known_provider"))
    )
    claims = (
        t.claims.select(
            "claim_id", "patient_id", "provider_id", "claim_number", "claim_amount",
            "paid_amount", "service_start_date", "service_end_date", "diagnosis_codes",
        )
        .withColumn("is_claim", F.lit(True))
    )
    claims = left_join_nonnull(claims, patient_facts(t.patients), "patient_id", "claim_id")
    claims = left_join_nonnull(claims, providers, "provider_id", "claim_id")
    claims = claims.select(
        "*",
        _patients_aged(lambda age: age < C.MIN_AGE_FOR_KNEE_REPLACEMENT).alias("minors"),
        _patients_aged(lambda age: age > C.MAX_PLAUSIBLE_AGE).alias("aged"),
    ).drop("births")
    both = claims.join(line_facts(t, tol), "claim_id", "full")
    claim = F.col("is_claim").isNotNull()

    def count_claims(cond):
        return F.count_if(claim & F.coalesce(cond, F.lit(False)))

    mismatch = F.abs(F.col("claim_amount") - F.col("calculated_total")) > C._tol(tol)
    return both.agg(
        count_claims(F.col("p_rows").isNull()).alias("c11"),
        F.coalesce(F.sum(F.when(~claim, F.col("n_lines"))), F.lit(0)).alias("c12"),
        count_claims(F.col("known_provider").isNull()).alias("c13"),
        count_claims(mismatch).alias("c21"),
        F.coalesce(F.sum("calc"), F.lit(0)).alias("c23"),
        (
            count_claims(F.col("claim_amount") < 0)
            + count_claims(F.col("paid_amount") < 0)
            + F.coalesce(F.sum("neg_line"), F.lit(0))
        ).alias("c24"),
        F.coalesce(
            F.sum(F.when(claim & C._has_letter_o(F.col("diagnosis_codes")), F.col("p_male"))), F.lit(0)
        ).alias("c31"),
        F.coalesce(F.sum(F.when(claim, F.col("minors") * F.col("knees") + F.col("aged") * F.col("coded"))), F.lit(0)).alias("c32"),
        count_claims(C._future(as_of)).alias("c33"),
        count_claims(C._reversed()).alias("c34"),
        count_claims(F.col("claim_number").isNull()).alias("c35"),
    )


def partial_counts(
    t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Partial issue counts ``(number, n)`` from every source, to be summed per check."""
    patients_row = t.patients.agg(
        F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("no_name")
    )
    providers_row = t.providers.agg(F.count_if(F.col("npi_number").isNull()).alias("no_npi"))
    surplus = C.duplicate_claim_numbers(t).agg(F.sum("surplus").alias("n")).select(
        F.lit("2.2").alias("number"), "n"
    )
    fused = {
        "c11": "1.1", "c12": "1.2", "c13": "1.3", "c21": "2.1", "c23": "2.3", "c24": "2.4",
        "c31": "3.1", "c32": "3.2", "c33": "3.3", "c34": "3.4", "c35": "3.5",
    }
    parts = [
        _partials(claim_pass(t, as_of, tol), fused),
        _partials(patients_row, {"no_name": "3.5"}),
        _partials(providers_row, {"no_npi": "3.5"}),
        surplus,
        _partials(repeat_counts(t.claims), {"c41": "4.1", "c62": "6.2"}),
        _counted("4.2", C.duplicate_patients(t)),
        _partials(unusual_delays(t.claims, k), {"c61": "6.1"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(
    t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """All sixteen checks, one row each: check_name, issue_count, description, severity."""
    spark = t.claims.sparkSession
    sums = partial_counts(t, as_of, tol, k).groupBy("number").agg(F.sum("n").alias("n"))
    return (
        check_catalog(spark)
        .join(F.broadcast(sums), "number", "left")
        .orderBy("ordinal")
        .select(
            "check_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issue_count"),
            "description",
            "severity",
        )
    )


# ---------------------------------------------------------------- summaries of a result

# The audit's statement groups: each group is reported under its first member.
CHECK_GROUPS = {
    "1.1": "1.1", "1.2": "1.1", "1.3": "1.1",
    "2.1": "2.1", "2.2": "2.1", "2.3": "2.1", "2.4": "2.1",
    "3.1": "3.1", "3.2": "3.1", "3.3": "3.1", "3.4": "3.1", "3.5": "3.1",
    "4.1": "4.1", "4.2": "4.1",
    "6.1": "6.1",
    "6.2": "6.2",
}


def issue_summary(results: DataFrame, grain: str = "check") -> DataFrame:
    """Checks with findings: check_name, issue_count, severity.

    ``grain='group'`` sums checks into the audit's statement groups, named
    and rated after each group's first member.  Both grains have the same total.
    """
    if grain == "check":
        return results.filter(F.col("issue_count") > 0).select(
            "check_name", "issue_count", "severity"
        )
    if grain != "group":
        raise ValueError(f"grain must be 'check' or 'group', not {grain!r}")
    spark = results.sparkSession
    leaders = {c.number: c for c in C.CHECKS}
    groups = spark.createDataFrame(
        [
            (c.name, leaders[CHECK_GROUPS[c.number]].name, leaders[CHECK_GROUPS[c.number]].severity)
            for c in C.CHECKS
        ],
        "check_name string, group_name string, group_severity string",
    )
    return (
        results.join(F.broadcast(groups), "check_name")
        .groupBy("group_name", "group_severity")
        .agg(F.sum("issue_count").cast("long").alias("issue_count"))
        .filter(F.col("issue_count") > 0)
        .select(
            F.col("group_name").alias("check_name"),
            "issue_count",
            F.col("group_severity").alias("severity"),
        )
    )


def severity_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(s, i + 1) for i, s in enumerate(SEVERITY_ORDER)], "severity string, severity_rank int"
    )


def issues_by_severity(summary: DataFrame) -> DataFrame:
    """Issue totals for Critical, High, Medium and Low, zero-filled, in that order."""
    totals = summary.groupBy("severity").agg(F.sum("issue_count").alias("n"))
    return (
        severity_dimension(summary.sparkSession)
        .join(totals, "severity", "left")
        .orderBy("severity_rank")
        .select(
            "severity",
            "severity_rank",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("issue_count"),
        )
    )


def score_expression(total_issues, claims_count):
    """max(0, 100 - 100 * issues / claims), two places half to even; 0 without claims."""
    raw = F.lit(100.0) - F.lit(100.0) * total_issues.cast("double") / claims_count.cast("double")
    return F.when(claims_count > 0, F.bround(F.greatest(F.lit(0.0), raw), 2)).otherwise(
        F.lit(0.0)
    ).cast("double")


def quality_score(results: DataFrame, claims: DataFrame) -> DataFrame:
    """total_issues, claims_count and the clamped quality score, in one row."""
    issues = results.agg(F.coalesce(F.sum("issue_count"), F.lit(0)).cast("long").alias("total_issues"))
    count = claims.agg(F.count(F.lit(1))).scalar()
    return issues.withColumn("claims_count", count).select(
        "total_issues",
        "claims_count",
        score_expression(F.col("total_issues"), F.col("claims_count")).alias("quality_score"),
    )


# ---------------------------------------------------------------- DuckDB statements


def issue_summary_sql(run_checks_sql: str) -> str:
    return f"SELECT check_name, issue_count, severity FROM ({run_checks_sql}) WHERE issue_count > 0"


def issues_by_severity_sql(run_checks_sql: str) -> str:
    return f"""
WITH s AS ({issue_summary_sql(run_checks_sql)}),
d AS (SELECT * FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4))
      AS d(severity, severity_rank))
SELECT d.severity, d.severity_rank, COALESCE(SUM(s.issue_count), 0) AS issue_count
FROM d LEFT JOIN s ON s.severity = d.severity
GROUP BY d.severity, d.severity_rank
"""


def quality_score_sql(run_checks_sql: str) -> str:
    return f"""
WITH i AS (SELECT SUM(issue_count) AS total_issues FROM ({run_checks_sql})),
c AS (SELECT COUNT(*) AS claims_count FROM claims)
SELECT i.total_issues, c.claims_count,
       CASE WHEN c.claims_count = 0 THEN 0.0
            ELSE round_even(greatest(0.0, 100.0 - 100.0 * i.total_issues / c.claims_count), 2)
       END AS quality_score
FROM i, c
"""
