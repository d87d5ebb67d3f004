"""The claims store on shared storage: typed empty tables and all-or-nothing reloads.

A store folder holds one Parquet dataset per table (claims partitioned by
service month).  Full reloads never
overwrite a table in place: each load writes all six tables into a new
version folder, and only then creates a commit marker naming that version.
Creating a new file is the single atomic step, so readers always see either
the previous set of tables or the new one, never a mix.  A load that stops
before its marker leaves the previous version current and can simply run
again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard.schema import LOAD_TABLES

COLUMN_LISTING = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


class SchemaMismatch(RuntimeError):
    """A table exists with a schema other than the declared one."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a new small file atomically; False when it already exists."""
    fs, jpath = _fs(spark, path)
    try:
        out = fs.create(jpath, False)
    except Exception as exc:  # the Hadoop client raises when the file exists
        if fs.exists(jpath):
            return False
        raise exc
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file, hidden ones included."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own_file(spark: SparkSession, path: str) -> None:
    """Remove a marker file this run created."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, False)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote and no longer needs."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def publish_own_path(spark: SparkSession, path: str, target: str) -> bool:
    """Move a file or folder this run wrote to ``target`` in one step; False when that already exists."""
    jvm = spark.sparkContext._jvm
    fs, source = _fs(spark, path)
    _, place = _fs(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(source), fs.makeQualified(place), options)
    except Exception as exc:  # the Hadoop client raises when the target exists
        if fs.exists(place):
            return False
        raise exc
    return True


def modified_at(spark: SparkSession, path: str) -> float | None:
    """When a file was written, in seconds since 1970; None if it is gone."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() / 1000 if fs.exists(jpath) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def create_tables(
    spark: SparkSession, store_dir: str, schemas: dict[str, T.StructType]
) -> DataFrame:
    """Create each table empty with its schema (all columns nullable); list the columns.

    An existing table with the same schema is left as it is; a different
    schema is an error.
    """
    for name, schema in schemas.items():
        path = f"{store_dir.rstrip('/')}/{name}"
        wanted = nullable(schema)
        if path_exists(spark, path):
            found = nullable(spark.read.parquet(path).schema)
            if [(f.name, f.dataType) for f in found.fields] != [
                (f.name, f.dataType) for f in wanted.fields
            ]:
                raise SchemaMismatch(f"table {name} exists with another schema")
            continue
        spark.createDataFrame([], wanted).write.parquet(path)
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, COLUMN_LISTING)


def _commits(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/_commits"


def current_version(spark: SparkSession, store_dir: str) -> str | None:
    """The version named by the newest commit marker, or None for an empty store."""
    markers = list_names(spark, _commits(store_dir))
    return markers[-1] if markers else None


def version_path(store_dir: str, version: str) -> str:
    return f"{store_dir.rstrip('/')}/versions/{version}"


def new_version(now: _dt.datetime | None = None) -> str:
    """A name that no other version has and that sorts after all earlier ones."""
    stamp = (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def switch_to(spark: SparkSession, store_dir: str, version: str) -> None:
    """Make a completely written version the current one, in one step."""
    if not create_file(spark, f"{_commits(store_dir)}/{version}", version):
        raise RuntimeError(f"version {version} was committed twice")


# Stored claims are partitioned by service month, so reads bounded by
# service date skip whole folders; the month column is dropped on read.
PARTITIONING = {"claims": ("service_month", "service_start_date")}


def _for_storage(name: str, df: DataFrame):
    """A writer for the table.  Rebalancing gives a month as many files as its rows need, not one from each task."""
    if name not in PARTITIONING:
        return df.write
    column, source = PARTITIONING[name]
    by_month = df.withColumn(column, F.date_format(source, "yyyy-MM")).hint("rebalance", column)
    return by_month.write.partitionBy(column)


def starting_from(stored: DataFrame, name: str, since: _dt.date) -> DataFrame:
    """Stored rows dated ``since`` or later; of a partitioned table only those months are opened."""
    column, source = PARTITIONING[name]
    if column in stored.columns:
        stored = stored.filter(F.col(column) >= since.strftime("%Y-%m"))
    return stored.filter(F.col(source) >= F.lit(since))


def read_stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A table of the current version of the store, with its own columns only."""
    version = current_version(spark, store_dir)
    if version is None:
        raise FileNotFoundError(f"no committed load in {store_dir}")
    df = spark.read.parquet(f"{version_path(store_dir, version)}/{name}")
    if name in PARTITIONING:
        df = df.drop(PARTITIONING[name][0])
    return df


def reload_tables(
    spark: SparkSession, store_dir: str, tables: dict[str, DataFrame], now: _dt.datetime | None = None
) -> DataFrame:
    """Replace the stored data set with ``tables`` as one unit; list stored row counts."""
    missing = [n for n in LOAD_TABLES if n not in tables]
    if missing:
        raise ValueError(f"a full load needs every table; missing {missing}")
    version = new_version(now)
    base = version_path(store_dir, version)
    for name in LOAD_TABLES:
        _for_storage(name, tables[name]).mode("errorifexists").parquet(f"{base}/{name}")
    switch_to(spark, store_dir, version)
    counts = None
    for name in LOAD_TABLES:
        part = spark.read.parquet(f"{base}/{name}").groupBy().count().selectExpr(
            f"'{name}' AS table_name", "count AS row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


# DuckDB statement of the row counts a full load or export of the six tables reports.
LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in LOAD_TABLES
)
