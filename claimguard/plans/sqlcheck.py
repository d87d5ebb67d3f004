"""Caller-supplied SQL checks over the claims tables.

Each check is a Spark SQL statement over the tables registered as temporary
views under their own names.  A statement that returns an ``issue_count``
column is a check: its counts are summed and the severity is taken from
the first row (``Unknown`` when it has no severity column).  A statement
that fails to parse or run gives an error row; the others still run.
The statements run one after another, each as its own Spark job; the data
never passes through the driver, only the one-row tallies do.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("result_rows", T.LongType()),
        T.StructField("issue_count", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _tally(df: DataFrame) -> tuple[int, int | None, str | None]:
    cols = [c.lower() for c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if "issue_count" in cols:
        aggs.append(F.sum(F.col(df.columns[cols.index("issue_count")])).cast("long").alias("_issues"))
    row = df.agg(*aggs).first()
    rows = row["_rows"]
    if "issue_count" not in cols:
        return rows, None, None
    issues = row["_issues"] if row["_issues"] is not None else 0
    if "severity" in cols:
        first = df.select(df.columns[cols.index("severity")]).first()
        severity = first[0] if first is not None else None
    else:
        severity = "Unknown"
    return rows, issues, severity


def run_sql_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list[tuple[str, str]]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run each (name, SQL) check; return the tally rows and the results kept by name."""
    register_views(tables)
    summary, kept = [], {}
    for name, sql in checks:
        try:
            df = spark.sql(sql)
            rows, issues, severity = _tally(df)
            kept[name] = df
            summary.append((name, "ok", rows, issues, severity, None))
        except Exception as exc:
            summary.append((name, "error", None, None, None, str(exc).strip()))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA), kept


def standard_sql_checks(as_of: _dt.date) -> list[tuple[str, str]]:
    """A ready-made pack of checks written in SQL, in the audit's result shape."""
    day = as_of.isoformat()
    return [
        (
            "Orphaned Claims",
            """SELECT '1.1 Orphaned Claims' AS check_name, COUNT(*) AS issue_count,
                      'Claims without a valid patient' AS description, 'Critical' AS severity
               FROM claims c LEFT ANTI JOIN patients p ON p.patient_id = c.patient_id""",
        ),
        (
            "Invalid Providers",
            """SELECT '1.3 Invalid Providers' AS check_name, COUNT(*) AS issue_count,
                      'Claims without a valid provider' AS description, 'High' AS severity
               FROM claims c LEFT ANTI JOIN providers p ON p.provider_id = c.provider_id""",
        ),
        (
            "Future Dates",
            f"""SELECT '3.3 Future Dates' AS check_name, COUNT(*) AS issue_count,
                       'Claims starting after the as-of date' AS description, 'Critical' AS severity
                FROM claims WHERE service_start_date > DATE '{day}'""",
        ),
        (
            "Date Logic Errors",
            """SELECT '3.4 Date Logic Errors' AS check_name, COUNT(*) AS issue_count,
                      'Claims ending before they start' AS description, 'High' AS severity
               FROM claims WHERE service_end_date < service_start_date""",
        ),
        (
            "Unknown Procedures",
            """SELECT procedure_code, COUNT(*) AS issue_count
               FROM claim_lines l LEFT ANTI JOIN procedure_codes p
                 ON p.procedure_code = l.procedure_code
               GROUP BY procedure_code""",
        ),
        (
            "Lines Per Claim",
            """SELECT claim_id, COUNT(*) AS line_count FROM claim_lines GROUP BY claim_id""",
        ),
    ]
