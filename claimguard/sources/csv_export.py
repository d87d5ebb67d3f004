"""CSV exports: the claims tables for hand-off, and the result tables of a quality run.

Tables are written as CSV folders in parallel (one part file per task), with
a header line, null as an empty field and quoting of values holding commas,
quotes or line breaks.  Booleans are written True / False, dates
yyyy-MM-dd, timestamps with microseconds, money with its two decimals, so
that reading a folder back with the table's schema returns the same rows
(except that empty strings come back as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quoteAll": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    # Leading and trailing blanks are data (a padded claim number is not the plain one).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True / False text; everything else keeps its type."""
    return df.select(
        *[
            F.when(F.col(f.name), F.lit("True"))
            .when(~F.col(f.name), F.lit("False"))
            .alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Write a table and return its number of rows, counted as they are written."""
    written = Observation()
    counted = _csv_ready(df).observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return written.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_tables_csv(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """One CSV folder per table (overwriting an earlier export); data lines per table."""
    counts = [(name, write_csv(df, f"{out_dir.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def result_file_name(result_name: str) -> str:
    """'Top Patients' -> 'top_patients.csv'."""
    return result_name.lower().replace(" ", "_") + ".csv"


def export_results_csv(
    spark: SparkSession, results: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write every non-empty result as CSV named from its result name; list what was written.

    Each becomes a folder of that name with one or more part files.
    """
    written = []
    for name, df in results.items():
        if df.isEmpty():
            continue
        file_name = result_file_name(name)
        written.append((name, file_name, write_csv(df, f"{out_dir.rstrip('/')}/{file_name}")))
    return spark.createDataFrame(
        written, "result_name string, file_name string, row_count long"
    )
