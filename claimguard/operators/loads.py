"""Restart-safe loading of inbound claim files.

A load writes three partitioned datasets under one folder, each partition
named by the load (``load_id=...``):

* ``claims``     accepted rows, typed, with ``created_date`` = the run time;
* ``quarantine`` rejected rows with their typed values and reasons;
* ``ledger``     one verdict per intake row: file keys, claim id, accepted, reasons.

A load is named by its run time and by the rows delivered, so two deliveries
never share a name.  The ledger partition is written last, and claims are read
only for loads that the ledger holds: a load that stops part-way leaves
nothing visible, and running it again, at whatever time, adds each row once.
Rows already in the ledger under another load are skipped, so a file delivered
again is loaded only once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard.operators.intake import INTAKE_KEYS, accepted_claims, distinct_intake, intake_reasons
from claimguard.schema import CLAIMS

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("load_id", T.StringType()),
    ]
)


def load_id_for(intake: DataFrame, run_ts: _dt.datetime) -> str:
    """Names a delivery by run time and the set of its file rows."""
    rows = distinct_intake(intake).agg(
        F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64(*INTAKE_KEYS)), F.lit(0)).alias("h")
    ).first()
    return f"{run_ts:%Y%m%dT%H%M%S}-{rows['n']}-{rows['h'] & (2**64 - 1):016x}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/ledger"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _write_partition(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(path)
    )


def load_batch(intake: DataFrame, run_ts: _dt.datetime, out_dir: str, load_id: str) -> None:
    """Validate one delivery of intake rows and write its three partitions."""
    spark = intake.sparkSession
    earlier = read_ledger(spark, out_dir).filter(F.col("load_id") != load_id).select(*INTAKE_KEYS)
    fresh = distinct_intake(intake).join(earlier, list(INTAKE_KEYS), "left_anti")
    verdicts = intake_reasons(fresh).withColumn("load_id", F.lit(load_id)).checkpoint()
    _write_partition(
        accepted_claims(verdicts, run_ts).withColumn("load_id", F.lit(load_id)), f"{out_dir}/claims"
    )
    _write_partition(verdicts.filter(~F.col("accepted")).drop("accepted"), f"{out_dir}/quarantine")
    _write_partition(
        verdicts.select(*INTAKE_KEYS, "claim_id", "accepted", "reasons", "load_id"),
        f"{out_dir}/ledger",
    )


def load_intake(intake: DataFrame, run_ts: _dt.datetime, out_dir: str) -> None:
    """Load raw intake as one delivery."""
    load_batch(intake, run_ts, out_dir, load_id_for(intake, run_ts))


def loaded_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One verdict per intake row ever loaded: file keys, claim_id, accepted, reasons."""
    return read_ledger(spark, out_dir).select(*INTAKE_KEYS, "claim_id", "accepted", "reasons")


def loaded_claims(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted claims of all finished loads, in the claims schema."""
    stored = T.StructType([*CLAIMS.fields, T.StructField("load_id", T.StringType())])
    finished = read_ledger(spark, out_dir).select("load_id").distinct()
    claims = spark.read.schema(stored).parquet(f"{out_dir}/claims")
    return claims.join(finished, "load_id", "left_semi").select(*CLAIMS.names)
