"""Declared table constraints, evaluated as Spark jobs after the rows have landed.

A claims system declares not-null columns, unique keys, foreign keys,
enumerated domains, row checks and column widths.  Dirty rows must load
before they can be counted, so every rule here returns the violating rows
(one row per offending cell, key or rule) instead of rejecting a write.
``enforce_constraints`` tags every claim with its row-local violations and
splits the table into accepted and quarantined rows.

Each table is scanned once per operator: rules over several columns become
one ``explode`` of the failing column names, after a filter that keeps only
rows with at least one failure (pushed into the Parquet scan where possible).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard.functions.columns import as_text, ci_ai, in_domain
from claimguard.operators.joins import anti_join_nonnull
from claimguard.schema import CLAIM_STATUSES, CLAIM_TYPES, CLAIMS, FOREIGN_KEYS, RULES, SCHEMAS


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _failing_names(df: DataFrame, table: str, key: str, failures: dict[str, Column], name_col: str,
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (row, failing rule): table_name, record_key and the rule's name."""
    labels = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in failures.items()])
    )
    return (
        df.filter(_any([F.coalesce(c, F.lit(False)) for c in failures.values()]))
        .select(
            F.lit(table).alias("table_name"),
            as_text(key).alias("record_key"),
            F.explode(labels).alias(name_col),
            *[v.alias(k) for k, v in (extra or {}).items()],
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per null cell in a required column: table_name, record_key, column_name."""
    parts = []
    for table in ("patients", "providers", "claims", "claim_lines"):
        rules = RULES[table]
        failures = {c: F.col(c).isNull() for c in rules.required}
        parts.append(_failing_names(tables[table], table, rules.key, failures, "column_name"))
    return _union(parts)


def unique_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values of primary and unique keys held by two or more rows.

    Text keys compare case- and accent-insensitively (blanks significant) and
    report the smallest raw spelling; numeric keys report decimal text.
    Nulls never collide.
    """
    numbers, repeated = [], []
    for table in ("patients", "providers", "claims", "claim_lines"):
        for column in RULES[table].unique:
            keys = tables[table].filter(F.col(column).isNotNull()).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("_key")
            )
            if SCHEMAS[table][column].dataType.simpleString() == "string":
                groups = keys.groupBy("table_name", "column_name", ci_ai("_key").alias("_group"))
                repeated.append(groups.agg(F.min("_key").alias("key_value"), F.count(F.lit(1)).alias("row_count")).drop("_group"))
            else:
                numbers.append(keys)
    # Nearly all numbers differ, so counting them before the shuffle would only take
    # memory.  They are so small that tasks sized by bytes would hold too many of them.
    tasks = int(numbers[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (
        _union(numbers)
        .repartition(tasks, "_key")
        .groupBy("table_name", "column_name", "_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("table_name", "column_name", as_text("_key").alias("key_value"), "row_count")
    )
    return _union([*repeated, counted]).filter(F.col("row_count") >= 2)


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        key = RULES[child].key
        parents = tables[parent].select(F.col(parent_column).alias(column)).filter(
            F.col(column).isNotNull()
        )
        parts.append(
            tables[child]
            .filter(F.col(column).isNotNull())
            .select(key, column)
            .join(parents, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                as_text(key).alias("record_key"),
                F.col(column).alias("missing_key"),
            )
        )
    return _union(parts)


DOMAIN_TABLES = ("patients", "providers", "claims", "data_quality_log")


def domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null values outside their allowed list, compared ignoring case only."""
    parts = []
    for table in DOMAIN_TABLES:
        rules = RULES[table]
        failures = {
            c: F.col(c).isNotNull() & ~in_domain(c, allowed) for c, allowed in rules.domains.items()
        }
        values = F.create_map(
            *[x for c in rules.domains for x in (F.lit(c), F.col(c))]
        )
        part = _failing_names(
            tables[table], table, rules.key, failures, "column_name",
            extra={"_values": values},
        ).select(
            "table_name", "record_key", "column_name",
            F.col("_values")[F.col("column_name")].alias("value"),
        )
        parts.append(part)
    return _union(parts)


def row_check_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking a declared row check; a check over a null is unknown and passes."""
    claims = _failing_names(
        tables["claims"], "claims", "claim_id",
        {
            "end_not_before_start": F.col("service_end_date") < F.col("service_start_date"),
            "amount_not_negative": F.col("claim_amount") < 0,
        },
        "rule_name",
    )
    lines = _failing_names(
        tables["claim_lines"], "claim_lines", "line_id",
        {"line_total_exact": F.col("line_total") != F.col("units") * F.col("unit_price")},
        "rule_name",
    )
    return claims.unionByName(lines)


WIDTH_TABLES = (
    "patients", "providers", "claims", "claim_lines",
    "diagnosis_codes", "procedure_codes", "data_quality_log",
)


def width_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values longer (in characters) than their declared width."""
    parts = []
    for table in WIDTH_TABLES:
        rules = RULES[table]
        if not rules.widths:
            continue
        failures = {c: F.length(c) > n for c, n in rules.widths.items()}
        lengths = F.create_map(*[x for c in rules.widths for x in (F.lit(c), F.length(c))])
        limits = F.create_map(*[x for c, n in rules.widths.items() for x in (F.lit(c), F.lit(n))])
        parts.append(
            _failing_names(
                tables[table], table, rules.key, failures, "column_name",
                extra={"_len": lengths, "_max": limits},
            ).select(
                "table_name", "record_key", "column_name",
                F.col("_len")[F.col("column_name")].cast("int").alias("length"),
                F.col("_max")[F.col("column_name")].cast("int").alias("max_length"),
            )
        )
    return _union(parts)


# ---------------------------------------------------------------- enforcement

CLAIM_NUMBER_WIDTH = RULES["claims"].widths["claim_number"]


def claim_reasons(claims: DataFrame) -> Column:
    """Sorted, distinct row-local constraint failures of a claims row."""
    rules = RULES["claims"]
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in rules.required]
    checks += [
        ("domain:claim_type", F.col("claim_type").isNotNull() & ~in_domain("claim_type", CLAIM_TYPES)),
        ("domain:status", F.col("status").isNotNull() & ~in_domain("status", CLAIM_STATUSES)),
        ("width:claim_number", F.length("claim_number") > CLAIM_NUMBER_WIDTH),
        ("end_not_before_start", F.col("service_end_date") < F.col("service_start_date")),
        ("amount_not_negative", F.col("claim_amount") < 0),
    ]
    labels = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(labels))).cast("array<string>")


def tag_claims(claims: DataFrame) -> DataFrame:
    """Every claims column plus ``reasons`` and ``accepted``."""
    return claims.withColumn("reasons", claim_reasons(claims)).withColumn(
        "accepted", F.size("reasons") == 0
    )


def enforce_constraints(claims: DataFrame) -> DataFrame:
    """One row per claim: claim_id, accepted, reasons."""
    return tag_claims(claims).select("claim_id", "accepted", "reasons")


class ConstraintViolation(RuntimeError):
    """Raised in 'fail' mode when a load holds a row breaking a constraint."""


def write_enforced(claims: DataFrame, out_dir: str, mode: str = "quarantine") -> dict[str, int]:
    """Write claims split into accepted rows and quarantined rows with reasons; count both.

    One write makes both parts, so they appear together and hold every row once.
    In 'fail' mode nothing is written when any row is rejected; the error names
    the smallest rejected claim id.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError(f"mode must be 'quarantine' or 'fail', not {mode!r}")
    tagged = tag_claims(claims)
    if mode == "fail":
        rejected = tagged.filter(~F.col("accepted")).agg(F.count(F.lit(1)).alias("n"), F.min("claim_id").alias("first")).first()
        if rejected["n"]:
            raise ConstraintViolation(f"claim {rejected['first']} breaks a declared constraint")
    written = Observation()
    counts = (F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("quarantined"))
    tagged.observe(written, *counts).write.mode("overwrite").partitionBy("accepted").parquet(out_dir)
    return written.get


def read_enforced(spark: SparkSession, out_dir: str, accepted: bool) -> DataFrame:
    """The accepted claims as they were, or the quarantined ones with their ``reasons``."""
    schema = T.StructType([*CLAIMS.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(out_dir).filter(F.col("accepted") == F.lit(accepted)).drop("accepted")
    return rows.drop("reasons") if accepted else rows


def cascade_delete(claims: DataFrame, claim_lines: DataFrame, claim_ids: DataFrame):
    """Remove the given claims and every line of them (even lines of absent claims).

    Returns ``(remaining_claims, remaining_lines)``; lines with a null claim id stay.
    """
    ids = claim_ids.select(F.col(claim_ids.columns[0]).alias("claim_id")).filter(
        F.col("claim_id").isNotNull()
    )
    return (
        claims.join(ids, "claim_id", "left_anti"),
        anti_join_nonnull(claim_lines, ids, "claim_id", spread="line_id"),
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements, generated from the same declared rules.


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def not_null_violations_sql() -> str:
    parts = []
    for table in ("patients", "providers", "claims", "claim_lines"):
        rules = RULES[table]
        for c in rules.required:
            parts.append(
                f"SELECT '{table}' AS table_name, CAST({rules.key} AS VARCHAR) AS record_key, "
                f"'{c}' AS column_name FROM {table} WHERE {c} IS NULL"
            )
    return _sql_union(parts)


def unique_violations_sql() -> str:
    parts = []
    for table in ("patients", "providers", "claims", "claim_lines"):
        for c in RULES[table].unique:
            is_text = SCHEMAS[table][c].dataType.simpleString() == "string"
            key = f"lower(strip_accents({c}))" if is_text else c
            shown = f"MIN({c})" if is_text else f"CAST(MIN({c}) AS VARCHAR)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {shown} AS key_value, "
                f"COUNT(*) AS row_count FROM {table} WHERE {c} IS NOT NULL "
                f"GROUP BY {key} HAVING COUNT(*) >= 2"
            )
    return _sql_union(parts)


def foreign_key_violations_sql() -> str:
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        key = RULES[child].key
        parts.append(
            f"SELECT '{child}' AS table_name, '{column}' AS column_name, "
            f"CAST(c.{key} AS VARCHAR) AS record_key, c.{column} AS missing_key FROM {child} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"
        )
    return _sql_union(parts)


def domain_violations_sql() -> str:
    parts = []
    for table in DOMAIN_TABLES:
        rules = RULES[table]
        for c, allowed in rules.domains.items():
            values = ", ".join(f"'{v.lower()}'" for v in allowed)
            parts.append(
                f"SELECT '{table}' AS table_name, CAST({rules.key} AS VARCHAR) AS record_key, "
                f"'{c}' AS column_name, {c} AS value FROM {table} "
                f"WHERE {c} IS NOT NULL AND lower({c}) NOT IN ({values})"
            )
    return _sql_union(parts)


ROW_CHECK_VIOLATIONS_SQL = """
SELECT 'claims' AS table_name, CAST(claim_id AS VARCHAR) AS record_key,
       'end_not_before_start' AS rule_name
FROM claims WHERE service_end_date < service_start_date
UNION ALL
SELECT 'claims', CAST(claim_id AS VARCHAR), 'amount_not_negative' FROM claims WHERE claim_amount < 0
UNION ALL
SELECT 'claim_lines', CAST(line_id AS VARCHAR), 'line_total_exact'
FROM claim_lines WHERE line_total <> units * unit_price
"""


def width_violations_sql() -> str:
    parts = []
    for table in WIDTH_TABLES:
        rules = RULES[table]
        for c, n in rules.widths.items():
            parts.append(
                f"SELECT '{table}' AS table_name, CAST({rules.key} AS VARCHAR) AS record_key, "
                f"'{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
                f"{n} AS max_length FROM {table} WHERE length({c}) > {n}"
            )
    return _sql_union(parts)


def enforce_constraints_sql() -> str:
    rules = RULES["claims"]
    types = ", ".join(f"'{v.lower()}'" for v in CLAIM_TYPES)
    statuses = ", ".join(f"'{v.lower()}'" for v in CLAIM_STATUSES)
    items = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in rules.required]
    items += [
        f"CASE WHEN claim_type IS NOT NULL AND lower(claim_type) NOT IN ({types}) THEN 'domain:claim_type' END",
        f"CASE WHEN status IS NOT NULL AND lower(status) NOT IN ({statuses}) THEN 'domain:status' END",
        f"CASE WHEN length(claim_number) > {CLAIM_NUMBER_WIDTH} THEN 'width:claim_number' END",
        "CASE WHEN service_end_date < service_start_date THEN 'end_not_before_start' END",
        "CASE WHEN claim_amount < 0 THEN 'amount_not_negative' END",
    ]
    return f"""
WITH r AS (
  SELECT claim_id, list_sort(list_distinct(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)))
    AS reasons
  FROM claims)
SELECT claim_id, len(reasons) = 0 AS accepted, reasons FROM r
"""
