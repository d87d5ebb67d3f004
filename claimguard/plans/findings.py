"""Per-claim findings: which claim-level checks each claim fails.

The claim-level checks (1.1, 1.3, 2.1, 2.2, 2.4, 3.1, 3.3, 3.4, 3.5, 4.1,
6.1, 6.2) are evaluated as flags on the claims table itself.  Everything a
flag needs from another table is first reduced to one row per join key
(patient id, provider id, claim id, claim-number group, duplicate group), so
each join is one-to-one with the claims.  A check is settled as soon as the
claims have met the facts it needs, so that the rows get narrower from one
shuffle to the next.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.functions.columns import ci_ai, year_month
from claimguard.operators.joins import left_join_nonnull
from claimguard.plans import checks as C
from claimguard.plans.suite import line_facts
from claimguard.sources.tables import ClaimsTables


# The checks that a single claim can fail, sorted.
CLAIM_CHECKS = ("1.1", "1.3", "2.1", "2.2", "2.4", "3.1", "3.3", "3.4", "3.5", "4.1", "6.1", "6.2")


def _flag(number: str) -> str:
    """Name of the column that says whether a claim fails a check."""
    return f"fails_{number.replace('.', '_')}"


def first_of_shared_days(claims: DataFrame) -> DataFrame:
    """The smallest claim id of each patient and start date that several claims share.

    Most claims are alone on their day and repeat nothing, so those days are left
    out before they are shuffled again to meet the claims.
    """
    return (
        claims.filter(F.col("service_start_date").isNotNull())
        .groupBy("patient_id", "service_start_date")
        .agg(F.min("claim_id").alias("_first_of_day"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )


def claim_flags(
    t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Every claim with ``checks``: the sorted claim-level checks it fails (maybe empty)."""
    # What the claim alone decides is settled where it is read, so that its codes,
    # payment and submission date stay out of all shuffles.
    delay = F.datediff("submitted_date", "service_start_date")
    decided = {
        "2.4": (F.col("claim_amount") < 0) | (F.col("paid_amount") < 0),
        "3.3": C._future(as_of),
        "3.4": C._reversed(),
        "3.5": F.col("claim_number").isNull(),
        "6.1": F.abs(delay - F.col("_stats.mean_delay")) > F.lit(float(k)) * F.col("_stats.sd_delay"),
    }
    claims = t.claims.withColumn("_stats", C.delay_statistics(C.submission_delays(t.claims))).select(
        "claim_id", "claim_number", "patient_id", "provider_id", "service_start_date",
        "service_end_date", "claim_amount",
        C._has_letter_o(F.col("diagnosis_codes")).alias("_letter_o"),
        *[failed.alias(_flag(number)) for number, failed in decided.items()],
    )
    # One row per patient id: it exists, and whether any of its rows is male.
    patients = t.patients.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.bool_or(C._male(F.col("gender"))).alias("_any_male")
    ).withColumn("_known_patient", F.lit(True))
    providers = t.providers.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.lit(True).alias("_known_provider")
    )
    # First claim id of each claim-number group (case/accent-insensitive) that has
    # several claims, by the spellings in it: plain text joins without working out
    # a collation key for every comparison.  The null group is one value, so its
    # claims need no join.
    same_number = Window.partitionBy(ci_ai("claim_number"))
    number_groups = (
        t.claims.filter(F.col("claim_number").isNotNull())
        .groupBy("claim_number")
        .agg(F.min("claim_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(
            "claim_number",
            F.min("_first").over(same_number).alias("_first_in_number"),
            F.sum("_n").over(same_number).alias("_n"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    first_unnumbered = (
        t.claims.filter(F.col("claim_number").isNull()).agg(F.min("claim_id")).scalar()
    )
    exact_groups = (
        t.claims.groupBy(*C.EXACT_DUPLICATE_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select(*[F.col(c).alias(f"_g_{c}") for c in C.EXACT_DUPLICATE_KEYS], F.lit(True).alias("_exact_dup"))
    )
    totals = C.line_totals_per_claim(t.claim_lines)
    # A claim repeats its patient's start date unless it is the first claim of that day.
    first_of_day = first_of_shared_days(t.claims).select(
        F.col("patient_id").alias("_d_patient"),
        F.col("service_start_date").alias("_d_start"),
        "_first_of_day",
    )

    # Each join settles its checks at once, so that its key can be dropped.  Claim
    # numbers, the widest key, go first; patients and providers, which the duplicate
    # checks need as well, follow those.
    first_in_number = F.when(F.col("claim_number").isNull(), first_unnumbered).otherwise(
        F.col("_first_in_number")
    )
    judged = left_join_nonnull(claims, number_groups, "claim_number", "claim_id").withColumn(
        _flag("2.2"), F.col("claim_id") > first_in_number
    )
    judged = judged.join(
        exact_groups,
        [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in C.EXACT_DUPLICATE_KEYS],
        "left",
    ).withColumn(_flag("4.1"), F.col("_exact_dup").isNotNull())
    judged = judged.join(
        first_of_day,
        [
            F.col("patient_id").eqNullSafe(F.col("_d_patient")),
            F.col("service_start_date") == F.col("_d_start"),
        ],
        "left",
    ).withColumn(_flag("6.2"), F.col("claim_id") > F.col("_first_of_day"))
    judged = left_join_nonnull(judged, providers, "provider_id", "claim_id").withColumn(
        _flag("1.3"), F.col("_known_provider").isNull()
    )
    judged = left_join_nonnull(judged, patients, "patient_id", "claim_id").withColumns(
        {
            _flag("1.1"): F.col("_known_patient").isNull(),
            _flag("3.1"): F.col("_any_male") & F.col("_letter_o"),
        }
    )
    judged = judged.join(totals, "claim_id", "left").withColumn(
        _flag("2.1"), F.abs(F.col("claim_amount") - F.col("calculated_total")) > C._tol(tol)
    )
    labels = F.array_compact(
        F.array(*[F.when(F.col(_flag(number)), F.lit(number)) for number in CLAIM_CHECKS])
    )
    return judged.select(
        "claim_id", "provider_id", "service_start_date",
        (~F.col(_flag("1.3"))).alias("provider_known"),
        labels.cast("array<string>").alias("checks"),
    )


def claim_findings(t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K) -> DataFrame:
    """Claims failing any claim-level check, with the sorted list of those checks."""
    return claim_flags(t, as_of, tol, k).filter(F.size("checks") > 0).select("claim_id", "checks")


def _flagged_share(flagged: str, count: str):
    pct = F.try_divide(
        F.col(flagged).cast("decimal(20,0)") * F.lit(100), F.col(count).cast("decimal(20,0)")
    )
    return F.round(pct, 2).cast("decimal(5,2)")


def provider_quality_scorecard(
    t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Per billing provider id (known or not): claims, flagged claims and flagged share."""
    flags = claim_flags(t, as_of, tol, k).filter(F.col("provider_id").isNotNull())
    return (
        flags.groupBy("provider_id")
        .agg(
            F.bool_or("provider_known").alias("provider_known"),
            F.count(F.lit(1)).alias("claim_count"),
            F.count_if(F.size("checks") > 0).alias("flagged_claims"),
        )
        .select(
            "provider_id", "provider_known", "claim_count", "flagged_claims",
            _flagged_share("flagged_claims", "claim_count").alias("flagged_pct"),
        )
    )


def monthly_quality_trend(
    t: ClaimsTables, as_of: _dt.date, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Per service month: claims, flagged claims and flagged share."""
    flags = claim_flags(t, as_of, tol, k)
    return (
        flags.groupBy(year_month("service_start_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.count_if(F.size("checks") > 0).alias("flagged_claims"),
        )
        .select(
            "month", "claim_count", "flagged_claims",
            _flagged_share("flagged_claims", "claim_count").alias("flagged_pct"),
        )
        .orderBy("month")
    )


# ---------------------------------------------------------------- DuckDB statements
# Per-claim findings rebuilt from the detail rows of each check; ``{checks}``
# is replaced by the union of the checks' claim ids.

CLAIM_FINDINGS_SQL = """
WITH f AS ({flag_union})
SELECT claim_id, list_sort(list(DISTINCT chk)) AS checks
FROM f GROUP BY claim_id
"""


def claim_findings_sql(as_of: _dt.date) -> str:
    """DuckDB statement of the per-claim findings, built from the checks' own SQL."""
    q = {name: C.check_sql(name, as_of).strip() for name in C.CHECK_SQL}
    parts = [
        f"SELECT claim_id, '1.1' AS chk FROM ({q['orphaned_claims']})",
        f"SELECT claim_id, '1.3' FROM ({q['invalid_providers']})",
        f"SELECT claim_id, '2.1' FROM ({q['claim_total_mismatch']})",
        """SELECT claim_id, '2.2' FROM (
             SELECT claim_id, MIN(claim_id) OVER (PARTITION BY lower(strip_accents(claim_number)))
               AS first_id FROM claims) WHERE claim_id > first_id""",
        "SELECT CAST(record_key AS BIGINT), '2.4' FROM ("
        + q["negative_amounts"] + ") WHERE table_name = 'claims'",
        f"SELECT claim_id, '3.1' FROM ({q['gender_diagnosis_conflict']})",
        f"SELECT claim_id, '3.3' FROM ({q['future_service_dates']})",
        f"SELECT claim_id, '3.4' FROM ({q['date_logic_errors']})",
        "SELECT claim_id, '3.5' FROM claims WHERE claim_number IS NULL",
        """SELECT claim_id, '4.1' FROM (
             SELECT claim_id, COUNT(*) OVER (PARTITION BY patient_id, provider_id,
               service_start_date, service_end_date, claim_amount) AS n FROM claims) WHERE n >= 2""",
        f"SELECT claim_id, '6.1' FROM ({q['unusual_submission_timing']})",
        f"SELECT claim_id, '6.2' FROM ({q['back_to_back_duplicates']})",
    ]
    return CLAIM_FINDINGS_SQL.replace("{flag_union}", "\nUNION ALL\n".join(parts))


def provider_quality_scorecard_sql(as_of: _dt.date) -> str:
    return f"""
WITH f AS ({claim_findings_sql(as_of)})
SELECT c.provider_id,
       bool_or(p.provider_id IS NOT NULL) AS provider_known,
       COUNT(*) AS claim_count,
       COUNT(f.claim_id) AS flagged_claims,
       CAST(((COUNT(f.claim_id) * 20000 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(5,2))
         AS flagged_pct
FROM claims c
LEFT JOIN f ON f.claim_id = c.claim_id
LEFT JOIN (SELECT DISTINCT provider_id FROM providers) p ON p.provider_id = c.provider_id
WHERE c.provider_id IS NOT NULL
GROUP BY c.provider_id
"""


def monthly_quality_trend_sql(as_of: _dt.date) -> str:
    return f"""
WITH f AS ({claim_findings_sql(as_of)})
SELECT strftime(c.service_start_date, '%Y-%m') AS month,
       COUNT(*) AS claim_count,
       COUNT(f.claim_id) AS flagged_claims,
       CAST(((COUNT(f.claim_id) * 20000 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(5,2))
         AS flagged_pct
FROM claims c LEFT JOIN f ON f.claim_id = c.claim_id
GROUP BY 1
"""


def claim_repair_suggestions(t: ClaimsTables, tol=C.DEFAULT_TOL) -> DataFrame:
    """Per claim whose header does not reconcile with its lines: the amount it would reconcile to.

    ``suggested_amount`` is the line sum when it fits the money type.
    ``lines_suspect`` marks claims whose own lines break a line check
    (calculation error or a negative total or price): there the lines, not
    the header, should be reviewed first.  Lines are summarised per claim
    before the join, so the join carries one row per claim.
    """
    facts = line_facts(t, tol).filter(F.col("claim_id").isNotNull())
    return (
        t.claims.filter(F.col("claim_amount").isNotNull())
        .select("claim_id", "claim_number", F.col("claim_amount").alias("header_amount"))
        .join(facts, "claim_id")
        .filter(F.abs(F.col("header_amount") - F.col("calculated_total")) > C._tol(tol))
        .select(
            "claim_id",
            "claim_number",
            "header_amount",
            "calculated_total",
            (F.col("header_amount") - F.col("calculated_total")).alias("difference"),
            F.col("calculated_total").try_cast("decimal(10,2)").alias("suggested_amount"),
            ((F.col("calc") + F.col("neg_line")) > 0).alias("lines_suspect"),
        )
    )


CLAIM_REPAIR_SUGGESTIONS_SQL = """
WITH s AS (
  SELECT claim_id, SUM(line_total) AS total,
         COUNT(*) FILTER (WHERE units IS NOT NULL AND unit_price IS NOT NULL
                          AND line_total IS NOT NULL AND ABS(line_total - units * unit_price) > 0.01)
         + COUNT(*) FILTER (WHERE line_total < 0) + COUNT(*) FILTER (WHERE unit_price < 0) AS bad
  FROM claim_lines WHERE claim_id IS NOT NULL GROUP BY claim_id
)
SELECT c.claim_id, c.claim_number, c.claim_amount AS header_amount,
       CAST(s.total AS DECIMAL(20,2)) AS calculated_total,
       CAST(c.claim_amount - s.total AS DECIMAL(21,2)) AS difference,
       TRY_CAST(s.total AS DECIMAL(10,2)) AS suggested_amount,
       s.bad > 0 AS lines_suspect
FROM claims c JOIN s ON s.claim_id = c.claim_id
WHERE c.claim_amount IS NOT NULL AND ABS(c.claim_amount - s.total) > 0.01
"""
