"""SQL views over a data folder, for analysts who query the store with Spark SQL.

``register_views`` registers the tables under their own names plus two
reporting views: ``claim_summary`` (claims with patient, provider and line
totals, flagged Match or Mismatch) and ``qa_summary_report`` (the quality
log with the action each entry calls for).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from claimguard.plans import analytics as A
from claimguard.plans import report as R
from claimguard.schema import STORE_TABLES
from claimguard.sources.tables import load_claims_tables, read_table


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    names = []
    for name in STORE_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    A.claim_summary(load_claims_tables(spark, data_dir)).createOrReplaceTempView("claim_summary")
    R.log_action_report(read_table(spark, data_dir, "data_quality_log")).createOrReplaceTempView(
        "qa_summary_report"
    )
    return names + ["claim_summary", "qa_summary_report"]
