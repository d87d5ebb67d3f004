"""Loading inbound claim files: text cleanup, typing, validation, ids and defaults.

Inbound files deliver every claims field as raw text.  The steps are plain
column expressions (no Python per row):

* ``nan_to_null`` turns empty, blank and 'NaN' markers into nulls;
* ``conform_types`` trims and parses the text into the typed claims columns;
* ``intake_reasons`` lists why a row cannot be accepted;
* ``assign_claim_ids`` numbers rows that arrive without a usable id;
* ``apply_defaults`` fills declared defaults into omitted columns.

A file delivered twice repeats its rows exactly, so a load keeps one row per
``(file_name, row_number)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.functions.columns import canonical_domain
from claimguard.schema import CLAIM_STATUSES, CLAIM_TYPES, CLAIMS, RULES, RUN_TS, SCHEMAS
from claimguard.operators.ordering import number_in_order

INTAKE_KEYS = ("file_name", "row_number")
ID_COLUMNS = ("claim_id", "patient_id", "provider_id")
DATE_COLUMNS = (
    "service_start_date", "service_end_date", "submitted_date", "received_date", "processed_date",
)
MONEY_COLUMNS = ("claim_amount", "paid_amount", "patient_responsibility")
DOMAIN_COLUMNS = {"claim_type": CLAIM_TYPES, "status": CLAIM_STATUSES}
REQUIRED_COLUMNS = (
    "claim_id", "claim_number", "patient_id", "provider_id", "claim_type",
    "service_start_date", "service_end_date", "submitted_date", "claim_amount",
)
# Largest magnitude a decimal(10,2) holds.
MONEY_LIMIT = "99999999.99"
CLAIM_NUMBER_WIDTH = RULES["claims"].widths["claim_number"]

_BLANKS = r"^\s+|\s+$"


def _trim(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(c, _BLANKS, "")


def _is_marker(c: Column) -> Column:
    t = F.lower(_trim(c))
    return (t == "") | (t == "nan")


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "file_name"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Empty, blank and 'NaN' text becomes null; every other value is kept exactly."""
    text = set(_text_columns(df))
    return df.select(
        *[
            F.when(_is_marker(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in text
            else F.col(c)
            for c in df.columns
        ]
    )


def _clean(c: str) -> Column:
    """Trimmed text with missing markers as null."""
    col = F.col(c)
    return F.when(_is_marker(col), F.lit(None).cast("string")).otherwise(_trim(col))


def parse_id(text: Column) -> Column:
    """Digits only, as a long; anything else (or too large) is null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else null."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"),
    )


def parse_money(text: Column) -> Column:
    """Optional minus, digits and optional fraction, rounded half up to cents.

    Only the first three fraction digits decide half-up rounding to two
    places, so the text is cut there before the exact decimal cast.  Values
    beyond decimal(10,2) are null.
    """
    parts = F.regexp_extract(text, r"^(-?[0-9]+)(\.([0-9]+))?$", 1)
    frac = F.regexp_extract(text, r"^(-?[0-9]+)(\.([0-9]+))?$", 3)
    exact = F.concat(parts, F.lit("."), F.rpad(F.substring(frac, 1, 3), 3, "0")).try_cast(
        "decimal(38,3)"
    )
    rounded = F.round(exact, 2)
    return F.when(
        text.rlike(r"^-?[0-9]+(\.[0-9]+)?$") & (F.abs(rounded) <= F.lit(MONEY_LIMIT).cast("decimal(10,2)")),
        rounded.cast("decimal(10,2)"),
    )


TYPED_COLUMNS = (*INTAKE_KEYS, *[c for c in CLAIMS.names if c != "created_date"])


def conform_types(intake: DataFrame) -> DataFrame:
    """Raw intake text to the typed claims columns (all but created_date), with file keys."""
    return intake.select(*[conform_types_column(c).alias(c) for c in TYPED_COLUMNS])


def intake_reasons(intake: DataFrame) -> DataFrame:
    """Typed rows plus ``reasons`` (sorted) and ``accepted``.

    'unparsable:COL' is a non-null value that fails to parse or match its
    domain; 'missing:COL' a null required field; 'width:claim_number',
    'end_before_start' and 'negative_amount' check the typed values.
    """
    raw = {f"_raw_{c}": _clean(c) for c in SCHEMAS["claim_intake"].names if c not in INTAKE_KEYS}
    projected = intake.select(
        *[conform_types_column(c).alias(c) for c in TYPED_COLUMNS],
        *[v.alias(k) for k, v in raw.items()],
    )
    checks = []
    for c in (*ID_COLUMNS, *DATE_COLUMNS, *MONEY_COLUMNS):
        checks.append((f"unparsable:{c}", F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()))
    for c, allowed in DOMAIN_COLUMNS.items():
        unmatched = canonical_domain(F.col(f"_raw_{c}"), allowed).isNull()
        checks.append((f"unparsable:{c}", F.col(f"_raw_{c}").isNotNull() & unmatched))
    for c in REQUIRED_COLUMNS:
        checks.append((f"missing:{c}", F.col(f"_raw_{c}").isNull()))
    checks += [
        ("width:claim_number", F.length("claim_number") > CLAIM_NUMBER_WIDTH),
        ("end_before_start", F.col("service_end_date") < F.col("service_start_date")),
        ("negative_amount", F.col("claim_amount") < 0),
    ]
    labels = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        projected.withColumn("reasons", F.array_sort(F.array_compact(labels)).cast("array<string>"))
        .withColumn("accepted", F.size("reasons") == 0)
        .drop(*raw.keys())
    )


def conform_types_column(name: str) -> Column:
    """The typed value of one intake column (keys pass through)."""
    if name in INTAKE_KEYS:
        return F.col(name)
    text = _clean(name)
    dtype = CLAIMS[name].dataType
    if name in ID_COLUMNS:
        value = parse_id(text)
    elif name in DATE_COLUMNS:
        value = parse_date(text)
    elif name in MONEY_COLUMNS:
        value = parse_money(text)
    elif name in DOMAIN_COLUMNS:
        value = F.coalesce(canonical_domain(text, DOMAIN_COLUMNS[name]), text)
    else:
        value = text
    return value.cast(dtype)


def distinct_intake(intake: DataFrame) -> DataFrame:
    """One row per (file_name, row_number): a re-delivered file counts once."""
    return intake.dropDuplicates(list(INTAKE_KEYS))


def validate_intake(intake: DataFrame) -> DataFrame:
    """One row per distinct intake row: file keys, parsed claim_id, accepted, reasons."""
    return intake_reasons(distinct_intake(intake)).select(
        *INTAKE_KEYS, "claim_id", "accepted", "reasons"
    )


def apply_defaults(df: DataFrame, table: str, run_ts: _dt.datetime) -> DataFrame:
    """Add declared defaults for columns the input omits; explicit nulls stay null."""
    schema = SCHEMAS[table]
    out = df
    for column, default in RULES[table].defaults.items():
        if column in df.columns:
            continue
        value = F.lit(run_ts) if default is RUN_TS else F.lit(default)
        out = out.withColumn(column, value.cast(schema[column].dataType))
    return out


def assign_claim_ids(intake: DataFrame, claims: DataFrame) -> DataFrame:
    """Consecutive new claim ids for distinct intake rows without a usable id.

    Usable ids (digits only once trimmed) are kept, with ``assigned`` false.
    The others get m+1, m+2, ... in (file_name, row_number) order, m being
    the largest stored claim id.  Numbering never runs in one task: rows are
    range-partitioned by the order key and checkpointed, each partition's
    count becomes an offset (one small row per partition), and a row's id is
    its partition offset plus its position inside the partition.
    """
    rows = distinct_intake(intake).select(
        *INTAKE_KEYS, parse_id(_trim(F.col("claim_id"))).alias("_parsed")
    )
    kept = rows.filter(F.col("_parsed").isNotNull()).select(
        *INTAKE_KEYS, F.col("_parsed").alias("claim_id"), F.lit(False).alias("assigned")
    )
    need = rows.filter(F.col("_parsed").isNull()).select(*INTAKE_KEYS)
    numbered = number_in_order(need, list(INTAKE_KEYS))
    top = claims.agg(F.coalesce(F.max("claim_id"), F.lit(0)).cast("long")).scalar()
    assigned = numbered.withColumn("_m", top).select(
        *INTAKE_KEYS, (F.col("_m") + F.col("_seq")).alias("claim_id"), F.lit(True).alias("assigned")
    )
    return kept.unionByName(assigned)


def accepted_claims(validated_rows: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Accepted typed rows in claims column order, stamped with created_date."""
    return (
        validated_rows.filter("accepted")
        .withColumn("created_date", F.lit(run_ts).cast("timestamp"))
        .select(*CLAIMS.names)
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the intake parsing rules.


def _sql_clean(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN lower({t}) IN ('', 'nan') THEN NULL ELSE {t} END)"


def nan_to_null_sql() -> str:
    cols = []
    for name in SCHEMAS["claim_intake"].names:
        if name in INTAKE_KEYS:
            cols.append(name)
        else:
            t = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
            cols.append(f"CASE WHEN lower({t}) IN ('', 'nan') THEN NULL ELSE {name} END AS {name}")
    return "SELECT " + ", ".join(cols) + " FROM claim_intake"


def _sql_typed(name: str) -> str:
    t = _sql_clean(name)
    if name in ID_COLUMNS:
        return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    if name in DATE_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS DATE) END"
        )
    if name in MONEY_COLUMNS:
        ip = f"regexp_extract({t}, '^(-?[0-9]+)(\\.([0-9]+))?$', 1)"
        fp = f"regexp_extract({t}, '^(-?[0-9]+)(\\.([0-9]+))?$', 3)"
        exact = f"TRY_CAST({ip} || '.' || rpad(substr({fp}, 1, 3), 3, '0') AS DECIMAL(38,3))"
        rounded = f"round({exact}, 2)"
        return (
            f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') AND abs({rounded}) <= {MONEY_LIMIT} "
            f"THEN CAST({rounded} AS DECIMAL(10,2)) END"
        )
    if name in DOMAIN_COLUMNS:
        cases = " ".join(f"WHEN lower({t}) = '{v.lower()}' THEN '{v}'" for v in DOMAIN_COLUMNS[name])
        return f"COALESCE(CASE {cases} END, {t})"
    return t


def conform_types_sql() -> str:
    cols = [
        c if c in INTAKE_KEYS else f"{_sql_typed(c)} AS {c}" for c in TYPED_COLUMNS
    ]
    return "SELECT " + ", ".join(cols) + " FROM claim_intake"


def load_claim_intake_sql() -> str:
    items = []
    for c in (*ID_COLUMNS, *DATE_COLUMNS, *MONEY_COLUMNS):
        items.append(f"CASE WHEN raw_{c} IS NOT NULL AND {c} IS NULL THEN 'unparsable:{c}' END")
    for c, allowed in DOMAIN_COLUMNS.items():
        vals = ", ".join(f"'{v.lower()}'" for v in allowed)
        items.append(
            f"CASE WHEN raw_{c} IS NOT NULL AND lower(raw_{c}) NOT IN ({vals}) THEN 'unparsable:{c}' END"
        )
    for c in REQUIRED_COLUMNS:
        items.append(f"CASE WHEN raw_{c} IS NULL THEN 'missing:{c}' END")
    items += [
        f"CASE WHEN length(claim_number) > {CLAIM_NUMBER_WIDTH} THEN 'width:claim_number' END",
        "CASE WHEN service_end_date < service_start_date THEN 'end_before_start' END",
        "CASE WHEN claim_amount < 0 THEN 'negative_amount' END",
    ]
    typed = ", ".join(f"{_sql_typed(c)} AS {c}" for c in TYPED_COLUMNS if c not in INTAKE_KEYS)
    raws = ", ".join(
        f"{_sql_clean(c)} AS raw_{c}" for c in SCHEMAS["claim_intake"].names if c not in INTAKE_KEYS
    )
    return f"""
WITH d AS (SELECT DISTINCT ON (file_name, row_number) * FROM claim_intake),
t AS (SELECT file_name, row_number, {typed}, {raws} FROM d),
r AS (SELECT file_name, row_number, claim_id,
             list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)) AS reasons FROM t)
SELECT file_name, row_number, claim_id, len(reasons) = 0 AS accepted, reasons FROM r
"""


def apply_defaults_sql(run_ts: _dt.datetime) -> str:
    return (
        "SELECT file_name, row_number, claim_id, status, "
        f"TIMESTAMP '{run_ts.isoformat(sep=' ')}' AS created_date FROM claim_intake"
    )


ASSIGN_CLAIM_IDS_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, row_number) file_name, row_number,
                  regexp_replace(claim_id, '^\\s+|\\s+$', '', 'g') AS t
           FROM claim_intake),
u AS (SELECT file_name, row_number,
             CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS id FROM d),
m AS (SELECT COALESCE(MAX(claim_id), 0) AS top FROM claims)
SELECT file_name, row_number,
       COALESCE(id, top + row_number() OVER (PARTITION BY id IS NULL ORDER BY file_name, row_number))
         AS claim_id,
       id IS NULL AS assigned
FROM u, m
"""
