"""Declared layout of the claims store.

Every column is nullable in Spark: dirty rows must land before they can be
counted.  The declared rules (required columns, widths, domains, keys, row
checks and defaults) are data here and are enforced by the constraint
operators after loading, never by the schema itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("ssn", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("insurance_id", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", T.LongType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("provider_type", T.StringType()),
        T.StructField("npi_number", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("claim_number", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("service_start_date", T.DateType()),
        T.StructField("service_end_date", T.DateType()),
        T.StructField("submitted_date", T.DateType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("processed_date", T.DateType()),
        T.StructField("claim_amount", MONEY),
        T.StructField("paid_amount", MONEY),
        T.StructField("patient_responsibility", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("denial_reason", T.StringType()),
        T.StructField("diagnosis_codes", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)

CLAIM_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("procedure_code", T.StringType()),
        T.StructField("procedure_description", T.StringType()),
        T.StructField("diagnosis_pointer", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("line_total", MONEY),
        T.StructField("allowed_amount", MONEY),
        T.StructField("paid_amount", MONEY),
        T.StructField("denial_reason", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)

DIAGNOSIS_CODES = T.StructType(
    [
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_chronic", T.BooleanType()),
        T.StructField("is_preventable", T.BooleanType()),
    ]
)

PROCEDURE_CODES = T.StructType(
    [
        T.StructField("procedure_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("typical_cost", MONEY),
    ]
)

DATA_QUALITY_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("check_date", T.TimestampType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("issue_count", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("is_resolved", T.BooleanType()),
        T.StructField("resolution_date", T.TimestampType()),
    ]
)

_PATIENT_IMAGE = [
    f for f in PATIENTS.fields if f.name not in ("patient_id", "created_date", "last_updated")
]

PATIENT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("change_ts", T.TimestampType()),
        *_PATIENT_IMAGE,
    ]
)

# Inbound claim files: every claims column except created_date, as raw text.
CLAIM_INTAKE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        *[
            T.StructField(f.name, T.StringType())
            for f in CLAIMS.fields
            if f.name != "created_date"
        ],
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
    "diagnosis_codes": DIAGNOSIS_CODES,
    "procedure_codes": PROCEDURE_CODES,
    "data_quality_log": DATA_QUALITY_LOG,
    "patient_changes": PATIENT_CHANGES,
    "claim_intake": CLAIM_INTAKE,
}

# The four tables every quality run reads.
CORE_TABLES = ("patients", "providers", "claims", "claim_lines")
# The six tables of one full load of the store.
LOAD_TABLES = CORE_TABLES + ("diagnosis_codes", "procedure_codes")
# The seven tables of the store.
STORE_TABLES = LOAD_TABLES + ("data_quality_log",)

# Allowed values of enumerated columns.
GENDERS = ("M", "F", "O")
PROVIDER_TYPES = ("Hospital", "Clinic", "Individual", "Pharmacy", "Lab")
CLAIM_TYPES = ("Professional", "Institutional", "Pharmacy")
CLAIM_STATUSES = ("Submitted", "In-Process", "Approved", "Denied", "Paid", "Rejected")
SEVERITIES = ("Low", "Medium", "High", "Critical")
# Display order of severities, most urgent first.
SEVERITY_ORDER = ("Critical", "High", "Medium", "Low")


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table, checked after the rows have landed."""

    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


RUN_TS = object()  # placeholder default: the run's timestamp

RULES: dict[str, TableRules] = {
    "patients": TableRules(
        key="patient_id",
        required=("first_name", "last_name", "date_of_birth"),
        unique=("patient_id", "ssn"),
        widths={
            "first_name": 50, "last_name": 50, "gender": 1, "ssn": 11, "city": 50,
            "state": 2, "zip_code": 10, "phone": 15, "email": 100,
            "insurance_provider": 100, "insurance_id": 50,
        },
        domains={"gender": GENDERS},
        defaults={"created_date": RUN_TS, "last_updated": RUN_TS},
    ),
    "providers": TableRules(
        key="provider_id",
        required=("provider_name", "provider_type", "npi_number"),
        unique=("provider_id", "npi_number"),
        widths={
            "provider_name": 200, "npi_number": 20, "tax_id": 20, "city": 50,
            "state": 2, "zip_code": 10, "phone": 15, "email": 100, "specialty": 100,
        },
        domains={"provider_type": PROVIDER_TYPES},
        defaults={"is_active": True, "created_date": RUN_TS},
    ),
    "claims": TableRules(
        key="claim_id",
        required=(
            "claim_number", "patient_id", "provider_id", "claim_type",
            "service_start_date", "service_end_date", "submitted_date", "claim_amount",
        ),
        unique=("claim_id", "claim_number"),
        widths={"claim_number": 50},
        domains={"claim_type": CLAIM_TYPES, "status": CLAIM_STATUSES},
        defaults={"status": "Submitted", "created_date": RUN_TS},
    ),
    "claim_lines": TableRules(
        key="line_id",
        required=(
            "claim_id", "line_number", "procedure_code", "service_date",
            "unit_price", "line_total",
        ),
        unique=("line_id",),
        widths={"procedure_code": 20, "diagnosis_pointer": 50},
        defaults={"units": 1, "created_date": RUN_TS},
    ),
    "diagnosis_codes": TableRules(
        key="diagnosis_code",
        required=("description",),
        unique=("diagnosis_code",),
        widths={"diagnosis_code": 10, "category": 100},
        defaults={"is_chronic": False, "is_preventable": False},
    ),
    "procedure_codes": TableRules(
        key="procedure_code",
        required=("description",),
        unique=("procedure_code",),
        widths={"procedure_code": 20, "category": 100},
    ),
    "data_quality_log": TableRules(
        key="log_id",
        widths={"check_name": 100, "table_name": 50},
        domains={"severity": SEVERITIES},
        defaults={
            "check_date": RUN_TS, "severity": "Medium", "is_resolved": False,
        },
    ),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("claims", "patient_id", "patients", "patient_id"),
    ("claims", "provider_id", "providers", "provider_id"),
    ("claim_lines", "claim_id", "claims", "claim_id"),
)
