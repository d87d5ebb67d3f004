"""Approximate aggregates with a stated error, for figures that do not need exact answers.

Both run as ordinary partial aggregations: the sketches (HyperLogLog for
distinct counts, a quantile summary for percentiles) are merged after the
shuffle, so a provider or claim type holding a large share of all claims
costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.plans.checks import submission_delays

# Logarithm of the sketch's registers: a standard deviation of 0.8%.  A sketch
# starts as a short list, so a provider with few patients takes little memory.
DISTINCT_REGISTERS_LOG2 = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
DELAY_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_patients_by_provider(claims: DataFrame, registers_log2: int = DISTINCT_REGISTERS_LOG2) -> DataFrame:
    """Per billing provider id: exact claim count and estimated distinct patients."""
    return (
        claims.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", registers_log2)).cast("double").alias("approx_patients"),
        )
    )


def approx_submission_delay_quantiles(
    claims: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per claim type: claims taking part and approximate p50, p90, p99 submission delay."""
    q = F.percentile_approx("delay_days", list(DELAY_QUANTILES), accuracy)
    return (
        submission_delays(claims)
        .groupBy("claim_type")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select(
            "claim_type",
            "claims",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
