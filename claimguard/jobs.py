"""Scheduled entry points: each job reads a data folder of claims tables.

Every function here takes ``(spark, data_dir)`` plus optional run parameters.
Jobs that only compute return a lazy DataFrame; jobs that write (loads,
exports, the quality log, streams, the full run) perform their writes and
return what they read back.  No job gathers table rows on the driver.  The
data folder holds one Parquet dataset per table (``patients.parquet``, ...).
The as-of date and run timestamp default to the session settings
``spark.claimguard.asOf`` and ``spark.claimguard.runTs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.operators import approx as AP
from claimguard.operators import changes as CH
from claimguard.operators import clusters as CL
from claimguard.operators import constraints as K
from claimguard.operators import deduplicate as D
from claimguard.operators import intake as I
from claimguard.operators import loads as L
from claimguard.operators import synth as SY
from claimguard.plans import analytics as A
from claimguard.plans import audit as AU
from claimguard.plans import billing as B
from claimguard.plans import checks as C
from claimguard.plans import findings as FD
from claimguard.plans import line_findings as LF
from claimguard.plans import report as R
from claimguard.plans import run as RUN
from claimguard.plans import sqlcheck as SQ
from claimguard.plans import suite as S
from claimguard.schema import CORE_TABLES, LOAD_TABLES, SCHEMAS, STORE_TABLES
from claimguard.session import as_of_date, run_timestamp, scratch_path
from claimguard.sources import csv_export as CSV
from claimguard.sources import store as ST
from claimguard.sources.tables import load_claims_tables, read_table, table_path, tables_folder
from claimguard.streaming import claims_stream as STR


# ---------------------------------------------------------------- quality checks


def orphaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 1.1: claims whose patient is missing or unknown."""
    return C.orphaned_claims(load_claims_tables(spark, data_dir))


def orphaned_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 1.2: claim lines whose claim is missing or unknown."""
    return C.orphaned_claim_lines(load_claims_tables(spark, data_dir))


def invalid_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 1.3: claims whose provider is missing or unknown."""
    return C.invalid_providers(load_claims_tables(spark, data_dir))


def claim_total_mismatch(spark: SparkSession, data_dir: str, tol=C.DEFAULT_TOL) -> DataFrame:
    """Check 2.1: claim headers that do not reconcile with their lines."""
    return C.claim_total_mismatch(load_claims_tables(spark, data_dir), tol)


def duplicate_claim_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 2.2: reused claim numbers with their surplus rows."""
    return C.duplicate_claim_numbers(load_claims_tables(spark, data_dir))


def line_calculation_errors(spark: SparkSession, data_dir: str, tol=C.DEFAULT_TOL) -> DataFrame:
    """Check 2.3: lines whose total is not units x unit price."""
    return C.line_calculation_errors(load_claims_tables(spark, data_dir), tol)


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 2.4: negative money cells."""
    return C.negative_amounts(load_claims_tables(spark, data_dir))


def gender_diagnosis_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3.1: pregnancy codes on claims of male patients."""
    return C.gender_diagnosis_conflict(load_claims_tables(spark, data_dir))


def age_inappropriate_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3.2: services implausible for the patient's age."""
    return C.age_inappropriate_service(load_claims_tables(spark, data_dir))


def future_service_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Check 3.3: claims starting after the as-of date."""
    day = as_of_date(spark, as_of)
    return C.future_service_dates(load_claims_tables(spark, data_dir, since=day), day)


def date_logic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3.4: claims ending before they start."""
    return C.date_logic_errors(load_claims_tables(spark, data_dir))


def missing_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3.5: rows lacking names, claim numbers or NPIs."""
    return C.missing_critical_fields(load_claims_tables(spark, data_dir))


def exact_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 4.1: groups of identical claims."""
    return C.exact_duplicate_claims(load_claims_tables(spark, data_dir))


def duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 4.2: groups of patient records with one name and birth date."""
    return C.duplicate_patients(load_claims_tables(spark, data_dir))


def unusual_submission_timing(spark: SparkSession, data_dir: str, k: float = C.DEFAULT_K) -> DataFrame:
    """Check 6.1: submission delays far from the mean."""
    return C.unusual_submission_timing(load_claims_tables(spark, data_dir), k)


def back_to_back_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 6.2: claims on the same day as the patient's previous claim."""
    return C.back_to_back_duplicates(load_claims_tables(spark, data_dir))


def run_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All sixteen checks, one row each, in one Spark job."""
    return S.run_checks(load_claims_tables(spark, data_dir), as_of_date(spark, as_of))


# ---------------------------------------------------------------- analytics


def quality_dashboard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One-row dashboard of patients and their claims."""
    return A.quality_dashboard(load_claims_tables(spark, data_dir), as_of_date(spark, as_of))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per status with totals and percentage text."""
    return A.status_distribution(load_claims_tables(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per status with a one-decimal share."""
    return A.status_counts(load_claims_tables(spark, data_dir))


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: claims, billed, paid, payment rate and denials."""
    return A.provider_performance(load_claims_tables(spark, data_dir))


def provider_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider with claims: amount statistics."""
    return A.provider_patterns(load_claims_tables(spark, data_dir))


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim arrivals by hour and weekday."""
    return A.temporal_patterns(load_claims_tables(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and billed amount per service month."""
    return A.monthly_trends(load_claims_tables(spark, data_dir))


def claim_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest service start."""
    return A.claim_date_range(load_claims_tables(spark, data_dir))


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, paid, mean claim, denied and paid counts."""
    return A.financial_summary(load_claims_tables(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four claims tables."""
    return A.table_counts(load_claims_tables(spark, data_dir))


def patient_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim figures for every patient with claims."""
    return A.patient_claims_summary(load_claims_tables(spark, data_dir))


def top_patients(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n patients with the highest billed totals."""
    return A.top_patients(load_claims_tables(spark, data_dir), n)


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim with known patient and provider: details and Match / Mismatch."""
    return A.claim_summary(load_claims_tables(spark, data_dir))


# ---------------------------------------------------------------- per-claim findings


def claim_findings(
    spark: SparkSession, data_dir: str, as_of=None, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Claims failing claim-level checks, with the list of checks: a repair list."""
    return FD.claim_findings(load_claims_tables(spark, data_dir), as_of_date(spark, as_of), tol, k)


def provider_quality_scorecard(
    spark: SparkSession, data_dir: str, as_of=None, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Per billing provider id: claims, flagged claims and flagged share."""
    return FD.provider_quality_scorecard(load_claims_tables(spark, data_dir), as_of_date(spark, as_of), tol, k)


def monthly_quality_trend(
    spark: SparkSession, data_dir: str, as_of=None, tol=C.DEFAULT_TOL, k: float = C.DEFAULT_K
) -> DataFrame:
    """Per service month: claims, flagged claims and flagged share."""
    return FD.monthly_quality_trend(load_claims_tables(spark, data_dir), as_of_date(spark, as_of), tol, k)


# ---------------------------------------------------------------- summaries and reports


def _results(spark: SparkSession, data_dir: str, as_of):
    t = load_claims_tables(spark, data_dir)
    return t, S.run_checks(t, as_of_date(spark, as_of))


def issue_summary(spark: SparkSession, data_dir: str, as_of=None, grain: str = "check") -> DataFrame:
    """Checks with findings, per check or per statement group."""
    _, results = _results(spark, data_dir, as_of)
    return S.issue_summary(results, grain)


def issues_by_severity(spark: SparkSession, data_dir: str, as_of=None, grain: str = "check") -> DataFrame:
    """Issue totals for Critical, High, Medium, Low, zero-filled."""
    _, results = _results(spark, data_dir, as_of)
    return S.issues_by_severity(S.issue_summary(results, grain))


def quality_score(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Total issues and the clamped quality score."""
    t, results = _results(spark, data_dir, as_of)
    return S.quality_score(results, t.claims)


def summary_statistics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The run's one-row summary statistics."""
    t, results = _results(spark, data_dir, as_of)
    return R.summary_statistics(t, results)


def priority_issues(spark: SparkSession, data_dir: str, as_of=None, grain: str = "check") -> DataFrame:
    """Critical then High findings, with action notes."""
    _, results = _results(spark, data_dir, as_of)
    return R.priority_issues(S.issue_summary(results, grain))


def recommendations(spark: SparkSession, data_dir: str, as_of=None, grain: str = "check") -> DataFrame:
    """Advice rows chosen from the findings."""
    _, results = _results(spark, data_dir, as_of)
    return R.recommendations(S.issue_summary(results, grain))


def executive_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline figures for the report."""
    t, results = _results(spark, data_dir, as_of)
    return R.executive_summary(t, results)


def log_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality-log entry labelled with the action it calls for."""
    return R.log_action_report(read_table(spark, data_dir, "data_quality_log"))


# ---------------------------------------------------------------- declared constraints


def _store(spark: SparkSession, data_dir: str, names=STORE_TABLES) -> dict[str, DataFrame]:
    folder = tables_folder(spark, data_dir)
    return {name: read_table(spark, folder, name) for name in names}


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per null cell in a required column."""
    return K.not_null_violations(_store(spark, data_dir, CORE_TABLES))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and unique key values held by several rows."""
    return K.unique_violations(_store(spark, data_dir, CORE_TABLES))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent."""
    return K.foreign_key_violations(_store(spark, data_dir, CORE_TABLES))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their allowed lists."""
    return K.domain_violations(_store(spark, data_dir, K.DOMAIN_TABLES))


def row_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a declared row check."""
    return K.row_check_violations(_store(spark, data_dir, ("claims", "claim_lines")))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width."""
    return K.width_violations(_store(spark, data_dir, K.WIDTH_TABLES))


def enforce_constraints(
    spark: SparkSession, data_dir: str, mode: str = "quarantine", out_dir: str | None = None
) -> DataFrame:
    """Split claims into accepted and quarantined outputs; return each claim's verdict.

    Writes both below ``out_dir`` (a fresh folder under the checkpoint root by
    default) and reads the verdicts back.
    """
    out = out_dir or scratch_path(spark, "enforce-constraints")
    K.write_enforced(read_table(spark, data_dir, "claims"), out, mode)
    accepted = K.read_enforced(spark, out, True).select(
        "claim_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = K.read_enforced(spark, out, False).select("claim_id", F.lit(False).alias("accepted"), "reasons")
    return accepted.unionByName(rejected)


def cascade_delete_claims(
    spark: SparkSession, data_dir: str, claim_ids: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete the given claims and all their lines; return the claim lines that remain.

    Both remaining tables are written below ``out_dir`` and read back.
    """
    out = out_dir or scratch_path(spark, "cascade-delete")
    claims, lines = K.cascade_delete(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claim_lines"), claim_ids
    )
    claims.write.mode("overwrite").parquet(f"{out}/claims")
    lines.write.mode("overwrite").parquet(f"{out}/claim_lines")
    return spark.read.schema(SCHEMAS["claim_lines"]).parquet(f"{out}/claim_lines")


def apply_patient_changes(
    spark: SparkSession, data_dir: str, run_ts=None, out_dir: str | None = None
) -> DataFrame:
    """Merge the newest patient changes; write merged and rejected rows; return the merge."""
    out = out_dir or scratch_path(spark, "patient-changes")
    CH.write_patient_merge(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "patient_changes"),
        run_timestamp(spark, run_ts),
        f"{out}/patients",
        f"{out}/rejected_changes",
    )
    return spark.read.schema(SCHEMAS["patients"]).parquet(f"{out}/patients")


# ---------------------------------------------------------------- intake


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw intake with missing markers turned into nulls."""
    return I.nan_to_null(read_table(spark, data_dir, "claim_intake"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw intake parsed to the typed claims columns."""
    return I.conform_types(read_table(spark, data_dir, "claim_intake"))


def apply_defaults(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Intake rows with the declared claims defaults for omitted columns."""
    filled = I.apply_defaults(
        read_table(spark, data_dir, "claim_intake"), "claims", run_timestamp(spark, run_ts)
    )
    return filled.select("file_name", "row_number", "claim_id", "status", "created_date")


def assign_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids for intake rows, new consecutive ones where none is usable."""
    return I.assign_claim_ids(
        read_table(spark, data_dir, "claim_intake"), read_table(spark, data_dir, "claims")
    )


def load_claim_intake(
    spark: SparkSession, data_dir: str, run_ts=None, out_dir: str | None = None
) -> DataFrame:
    """Validate inbound claims, append accepted ones and quarantine the rest.

    Returns one verdict row per distinct intake row, read back from the
    written outputs.
    """
    out = out_dir or scratch_path(spark, "claim-intake")
    ts = run_timestamp(spark, run_ts)
    L.load_intake(read_table(spark, data_dir, "claim_intake"), ts, out)
    return L.loaded_verdicts(spark, out)


# ---------------------------------------------------------------- approximations and linkage


def approx_distinct_patients_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider id: claims and an estimate of distinct patients (within 5%)."""
    return AP.approx_distinct_patients_by_provider(read_table(spark, data_dir, "claims"))


def approx_submission_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim type: approximate median, p90 and p99 submission delay."""
    return AP.approx_submission_delay_quantiles(read_table(spark, data_dir, "claims"))


def patient_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of patient ids linked by SSN or by name and birth date."""
    return CL.patient_duplicate_clusters(read_table(spark, data_dir, "patients"))


# ---------------------------------------------------------------- store, exports and runs


def create_claims_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the seven empty typed tables of the store, shaped like the given tables."""
    out = store_dir or scratch_path(spark, "store")
    schemas = {name: read_table(spark, data_dir, name).schema for name in STORE_TABLES}
    return ST.create_tables(spark, out, schemas)


def reload_claims_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored data set with the six given tables as one unit."""
    out = store_dir or scratch_path(spark, "store")
    return ST.reload_tables(spark, out, _store(spark, data_dir, LOAD_TABLES))


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the six claims tables as CSV folders; rows written per table."""
    out = out_dir or scratch_path(spark, "csv-export")
    return CSV.export_tables_csv(spark, _store(spark, data_dir, LOAD_TABLES), out)


def export_check_results_csv(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Write every non-empty result table of a quality run as a CSV file."""
    out = out_dir or scratch_path(spark, "results-csv")
    t, results = _results(spark, data_dir, as_of)
    results = results.checkpoint()
    tables = {name: df.checkpoint() for name, df in RUN.report_tables(t, results).items()}
    return CSV.export_results_csv(spark, tables, out)


def daily_qa_audit(
    spark: SparkSession, data_dir: str, run_ts=None, log_dir: str | None = None
) -> DataFrame:
    """Run the three daily checks and append them to the quality log once.

    ``log_dir`` is the log table; when it does not exist yet it is started
    from the history stored with the data.
    """
    out = log_dir or scratch_path(spark, "quality-log")
    ts = run_timestamp(spark, run_ts)
    AU.ensure_log(spark, read_table(spark, data_dir, "data_quality_log"), out)
    return AU.append_daily_audit(spark, load_claims_tables(spark, data_dir), ts, out)


def full_qa_run(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Every check, analytics and score; report tables written; the sixteen check rows returned."""
    out = out_dir or scratch_path(spark, "qa-run")
    return RUN.full_qa_run(load_claims_tables(spark, data_dir), as_of_date(spark, as_of), out)


def sql_check(spark: SparkSession, data_dir: str, checks=None, as_of=None) -> DataFrame:
    """Run SQL checks (the standard pack by default) by name and tally their issue counts."""
    chosen = checks if checks is not None else SQ.standard_sql_checks(as_of_date(spark, as_of))
    summary, _ = SQ.run_sql_checks(spark, _store(spark, data_dir, LOAD_TABLES), chosen)
    return summary


# ---------------------------------------------------------------- streaming


def streaming_claim_checks(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Running counts of the row-local claim checks over the claims read as a stream."""
    out = out_dir or scratch_path(spark, "stream-checks")
    return STR.streaming_claim_checks(spark, table_path(spark, data_dir, "claims"), out, as_of_date(spark, as_of))


def streaming_monthly_trends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Claims and billed amount per service month, maintained as claims stream in."""
    out = out_dir or scratch_path(spark, "stream-months")
    return STR.streaming_monthly_trends(spark, table_path(spark, data_dir, "claims"), out)


def streaming_orphaned_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving claims with an unknown patient, appended once each."""
    out = out_dir or scratch_path(spark, "stream-orphans")
    patients = read_table(spark, data_dir, "patients")
    return STR.streaming_orphaned_claims(spark, table_path(spark, data_dir, "claims"), patients, out)


def stream_claim_intake(spark: SparkSession, data_dir: str, run_ts=None, out_dir: str | None = None) -> DataFrame:
    """Inbound claim files loaded as they arrive, each row once."""
    out = out_dir or scratch_path(spark, "stream-intake")
    return STR.stream_claim_intake(
        spark, table_path(spark, data_dir, "claim_intake"), out, run_timestamp(spark, run_ts)
    )


# ---------------------------------------------------------------- generated data


def code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis and procedure lookups: the stored ones completed with the built-in codes."""
    d, p = SY.merged_lookups(
        spark, read_table(spark, data_dir, "diagnosis_codes"), read_table(spark, data_dir, "procedure_codes")
    )
    return d.select(
        F.lit("diagnosis_codes").alias("lookup"), F.col("diagnosis_code").alias("code"), "description", "category"
    ).unionByName(
        p.select(F.lit("procedure_codes").alias("lookup"), F.col("procedure_code").alias("code"), "description", "category")
    )


def generate_claim_lines(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Lines for the stored claims, priced from the stored procedure lookup."""
    lines = SY.generate_claim_lines(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "procedure_codes"), seed
    )
    return lines.select(
        "line_id", "claim_id", "line_number", "procedure_code", "units", "unit_price", "line_total", "service_date"
    )


def inject_defects(spark: SparkSession, data_dir: str, rules=SY.CLAIM_HEADER_DEFECTS) -> DataFrame:
    """The stored claims with the header defects planted by claim id."""
    claims = read_table(spark, data_dir, "claims")
    return SY.inject_defects(claims, "claim_id", rules).select("claim_id", "patient_id", "claim_amount")


def inject_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines with a 5% raise planted on every tenth reconciling claim."""
    out = SY.inject_total_mismatch(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claim_lines"))
    return out.select("line_id", "claim_id", "line_total", "raised")


def generate_claims_dataset(
    spark: SparkSession, data_dir: str, seed: int = 42, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Generate a defect-seeded data set as large as the stored one, export it as CSV and load it.

    The sizes are the stored tables' row counts and the lookups are the
    stored ones completed with the built-in codes.  Returns the row counts
    of the loaded tables.
    """
    out = out_dir or scratch_path(spark, "generated")
    today = as_of_date(spark, as_of)
    sizes = {
        name: read_table(spark, data_dir, name).count() for name in ("patients", "providers", "claims")
    }
    d, p = SY.merged_lookups(
        spark, read_table(spark, data_dir, "diagnosis_codes"), read_table(spark, data_dir, "procedure_codes")
    )
    tables = SY.generate_dataset(
        spark, sizes["patients"], sizes["providers"], sizes["claims"], seed, today, d, p
    )
    CSV.export_tables_csv(spark, tables, f"{out}/csv")
    return ST.reload_tables(spark, f"{out}/store", tables)


# ---------------------------------------------------------------- further reports


def line_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines failing line-level checks, with the list of checks."""
    return LF.line_findings(load_claims_tables(spark, data_dir))


def intake_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbound file: deliveries, distinct rows, accepted and rejected rows, top reason."""
    return LF.intake_file_report(read_table(spark, data_dir, "claim_intake"))


def quality_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged check and month: runs, mean issue count and monthly change."""
    return LF.quality_log_trend(read_table(spark, data_dir, "data_quality_log"))


def provider_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of provider ids linked by a shared NPI or tax id."""
    return CL.provider_duplicate_clusters(read_table(spark, data_dir, "providers"))


def claim_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose header does not reconcile: the line-sum amount and whether the lines look wrong."""
    return FD.claim_repair_suggestions(load_claims_tables(spark, data_dir))


def adjudication_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose status contradicts their payment, denial reason or processing date."""
    return B.adjudication_conflicts(read_table(spark, data_dir, "claims"))


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and for how much each diagnosis and procedure code is billed."""
    names = ("claims", "claim_lines", "diagnosis_codes", "procedure_codes")
    return B.code_usage(*[read_table(spark, data_dir, name) for name in names])


def claims_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How claims of each service month arrive over the following months."""
    return B.claims_lag_triangle(read_table(spark, data_dir, "claims"))


def remove_duplicate_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write patients, claims and lines without duplicates; return the removed ids and what replaces them.

    The result is a data folder of its own with the removed ids beside the
    tables; the input stays as it is.
    """
    out = (out_dir or scratch_path(spark, "deduplicated")).rstrip("/")
    names = ("patients", "claims", "claim_lines")
    for name, table in D.remove_duplicates(*[read_table(spark, data_dir, name) for name in names]).items():
        table.write.parquet(f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/removed.parquet")


def clean_claims_dataset(
    spark: SparkSession, data_dir: str, seed: int = 42, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Generate as many claims as are stored, without any defect, and prove it with all checks.

    Writes the four tables as a data folder of its own and fails if a check
    finds something in them.  Returns one row per claim with the patient's
    gender and the count and sum of its lines.
    """
    out = (out_dir or scratch_path(spark, "clean")).rstrip("/")
    today = as_of_date(spark, as_of)
    n = read_table(spark, data_dir, "claims").count()
    lookups = [read_table(spark, data_dir, name) for name in ("diagnosis_codes", "procedure_codes")]
    # A patient has at most one claim on each day of the year.
    tables = SY.generate_dataset(spark, -(-n // 366), -(-n // 1000), n, seed, today, *lookups, defects=False)
    for name in CORE_TABLES:
        tables[name].write.parquet(f"{out}/{name}.parquet")
    t = load_claims_tables(spark, out)
    found = S.run_checks(t, today).filter("issue_count > 0").collect()
    if found:
        raise RuntimeError(f"the generated data set has defects: {[(r.check_name, r.issue_count) for r in found]}")
    lines = t.claim_lines.groupBy("claim_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").cast("decimal(20,2)").alias("calculated_total")
    )
    return t.claims.join(t.patients.select("patient_id", "gender"), "patient_id").join(lines, "claim_id").select(
        "claim_id", "claim_number", "patient_id", "gender", "provider_id", "claim_type", "service_start_date",
        "service_end_date", "submitted_date", "claim_amount", "paid_amount", "status", "diagnosis_codes",
        "line_count", "calculated_total",
    )
