"""Removal of duplicate patients, claims and claim lines.

Patients come first, because claims of one person filed under two patient ids
only turn out to be equal once they carry the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.operators.clusters import same_name_edges, star_edges
from claimguard.operators.graph import connected_components
from claimguard.operators.joins import left_join_nonnull
from claimguard.plans.checks import EXACT_DUPLICATE_KEYS


def _replacements(edges: DataFrame, key: str) -> DataFrame:
    """``key, kept_id`` for every linked id but the smallest of its component."""
    found = connected_components(edges).filter("node <> component")
    return found.select(F.col("node").alias(key), F.col("component").alias("kept_id"))


def _without_removed(table: DataFrame, removed: DataFrame, key: str, spread: str) -> DataFrame:
    return left_join_nonnull(table, removed, key, spread).filter("kept_id IS NULL").drop("kept_id")


def remove_duplicates(patients: DataFrame, claims: DataFrame, claim_lines: DataFrame) -> dict[str, DataFrame]:
    """The three tables without duplicates, and ``removed``: table_name, removed_id, kept_id.

    Patient ids with equal names (ignoring case and accents) and birth date
    are one person, transitively; the smallest id stays and takes over the
    claims of the others.  Claim ids that then agree in patient, provider,
    dates and amount are one claim; the smallest stays, the others go with
    their lines.  A null in any of these columns equals nothing, and rows
    without an id stay.  At last, identical rows of patients and of lines
    become one.
    """
    people = _replacements(same_name_edges(patients), "patient_id")
    moved = left_join_nonnull(claims, people, "patient_id", "claim_id").select(
        *[F.coalesce("kept_id", c).alias(c) if c == "patient_id" else c for c in claims.columns]
    )
    comparable = moved.dropna(subset=["claim_id", *EXACT_DUPLICATE_KEYS])
    repeats = _replacements(star_edges(comparable, [F.col(k) for k in EXACT_DUPLICATE_KEYS], "claim_id"), "claim_id")
    return {
        "patients": _without_removed(patients, people, "patient_id", "ssn").distinct(),
        "claims": _without_removed(moved, repeats, "claim_id", "claim_number"),
        "claim_lines": _without_removed(claim_lines, repeats, "claim_id", "line_id").distinct(),
        "removed": people.select(F.lit("patients").alias("table_name"), F.col("patient_id").alias("removed_id"), "kept_id").union(
            repeats.select(F.lit("claims"), "claim_id", "kept_id")
        ),
    }
