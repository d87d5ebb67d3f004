"""Merging the patient change feed into the patients table.

Each change row carries the full new image of a patient.  The newest change
per patient wins (latest ``change_ts``, ties to the larger ``change_id``);
late-arriving older changes lose.  A patients row takes the winning image
only when something really differs, and only then gets a new
``last_updated``.  The winner is picked with one ``max_by`` aggregate per
patient, which runs partially before the shuffle, so a patient with very
many changes costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.schema import PATIENT_CHANGES, PATIENTS

PATIENT_COLUMNS = tuple(PATIENTS.names)
IMAGE_COLUMNS = tuple(
    f.name for f in PATIENT_CHANGES.fields if f.name not in ("change_id", "patient_id", "change_ts")
)


def latest_images(changes: DataFrame) -> DataFrame:
    """The winning change per patient id: patient_id, change_id and the image columns."""
    distinct = changes.dropDuplicates(["change_id"])
    winner = F.max_by(
        F.struct("change_id", *IMAGE_COLUMNS), F.struct("change_ts", "change_id")
    ).alias("_w")
    return (
        distinct.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(winner)
        .select("patient_id", "_w.*")
    )


def apply_patient_changes(
    patients: DataFrame, changes: DataFrame, run_ts: _dt.datetime
) -> DataFrame:
    """Patients with the newest change applied where it differs; same columns and rows."""
    images = latest_images(changes).select(
        "patient_id", *[F.col(c).alias(f"_new_{c}") for c in IMAGE_COLUMNS]
    )
    joined = patients.join(images.withColumn("_has_image", F.lit(True)), "patient_id", "left")
    differs = F.lit(False)
    for c in IMAGE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    changed = F.coalesce(F.col("_has_image"), F.lit(False)) & differs
    out = [
        F.when(changed, F.col(f"_new_{f.name}")).otherwise(F.col(f.name)).alias(f.name)
        if f.name in IMAGE_COLUMNS
        else (
            F.when(changed, F.lit(run_ts)).otherwise(F.col(f.name)).alias(f.name)
            if f.name == "last_updated"
            else F.col(f.name)
        )
        for f in patients.schema.fields
    ]
    return joined.select(*out)


def unknown_patient_changes(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows (distinct) whose patient id matches no patients row."""
    ids = patients.select("patient_id").filter(F.col("patient_id").isNotNull())
    return changes.dropDuplicates(["change_id"]).join(ids, "patient_id", "left_anti")


def write_patient_merge(
    patients: DataFrame, changes: DataFrame, run_ts: _dt.datetime, merged_path: str, rejected_path: str
) -> None:
    """Write the merged patients table and the changes naming unknown patients.

    Both outputs are overwritten, so a rerun with the same inputs and
    ``run_ts`` writes the same table.
    """
    apply_patient_changes(patients, changes, run_ts).write.mode("overwrite").parquet(merged_path)
    unknown_patient_changes(patients, changes).write.mode("overwrite").parquet(rejected_path)


def apply_patient_changes_sql(run_ts: _dt.datetime) -> str:
    """DuckDB statement of the merge, for tests."""
    differs = " OR ".join(f"p.{c} IS DISTINCT FROM w.{c}" for c in IMAGE_COLUMNS)
    cols = []
    for f in PATIENT_COLUMNS:
        if f in IMAGE_COLUMNS:
            cols.append(f"CASE WHEN changed THEN w.{f} ELSE p.{f} END AS {f}")
        elif f == "last_updated":
            cols.append(f"CASE WHEN changed THEN TIMESTAMPTZ '{run_ts.isoformat()}+00:00' ELSE p.last_updated END AS last_updated")
        else:
            cols.append(f"p.{f}")
    return f"""
WITH d AS (SELECT DISTINCT * FROM patient_changes),
w AS (SELECT * FROM d QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY change_ts DESC, change_id DESC) = 1),
j AS (SELECT p.*, w.patient_id IS NOT NULL AND ({differs}) AS changed,
             {', '.join(f'w.{c} AS w_{c}' for c in IMAGE_COLUMNS)}
      FROM patients p LEFT JOIN w ON w.patient_id = p.patient_id)
SELECT {', '.join(c.replace('w.', 'w_').replace('p.', '') for c in cols)}
FROM j
"""
