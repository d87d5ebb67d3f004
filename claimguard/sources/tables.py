"""Reading the claims store.

Each table is one Parquet dataset named after the table inside a data folder,
which may also be a store that full loads write to, named by path or URL.
Reads apply the declared schema, so a column missing from a file comes back
as a typed null column and the scan reads only the columns a plan uses.
The store's timestamps are UTC, and hours, weekdays and months of them are
reported in UTC, so reading a table pins the session time zone to UTC.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimguard.schema import SCHEMAS
from claimguard.sources.store import PARTITIONING, current_version, path_exists, starting_from, version_path


def tables_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds the tables: that of the current version if ``data_dir`` is a store."""
    version = current_version(spark, data_dir)
    return version_path(data_dir, version) if version else data_dir.rstrip("/")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a table: ``<name>.parquet`` in a data folder, ``<name>`` in a store or one of its versions."""
    exported = f"{data_dir.rstrip('/')}/{name}.parquet"
    if path_exists(spark, exported):
        return exported
    stored = f"{tables_folder(spark, data_dir)}/{name}"
    return stored if path_exists(spark, stored) else exported


def read_table(spark: SparkSession, data_dir: str, name: str, since: _dt.date | None = None) -> DataFrame:
    """Scan a stored table with its declared schema; of claims, those that start on ``since`` or later if given."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(table_path(spark, data_dir, name))
    if since is not None:
        table = starting_from(table, name, since)
    return table.drop(PARTITIONING[name][0]) if name in PARTITIONING else table


@dataclass(frozen=True)
class ClaimsTables:
    """The four tables every quality run reads."""

    patients: DataFrame
    providers: DataFrame
    claims: DataFrame
    claim_lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "patients": self.patients,
            "providers": self.providers,
            "claims": self.claims,
            "claim_lines": self.claim_lines,
        }


def load_claims_tables(spark: SparkSession, data_dir: str, since: _dt.date | None = None) -> ClaimsTables:
    """The four tables, all of one version; ``since`` bounds the claims only."""
    folder = tables_folder(spark, data_dir)
    return ClaimsTables(
        patients=read_table(spark, folder, "patients"),
        providers=read_table(spark, folder, "providers"),
        claims=read_table(spark, folder, "claims", since),
        claim_lines=read_table(spark, folder, "claim_lines"),
    )
