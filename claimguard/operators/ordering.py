"""Order-dependent numbering without a single-partition window.

Consecutive numbers and running totals in a global order are computed the
way a distributed sort would: rows are range-partitioned by the order key
and checkpointed (so partition contents are fixed even if a task is
retried), each partition is numbered or summed locally, and a tiny table
with one row per partition supplies each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.session import checkpoint_root


def _ranged(df: DataFrame, order: list[str]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()


def _offsets(located: DataFrame, size: str) -> DataFrame:
    sizes = located.groupBy("_part").agg(F.sum(size).alias("_n"))
    # One row per partition: a window over it is bounded by the partition count.
    return sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")


def number_in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_seq`` = 1, 2, ... in ``order``.

    Positions inside a checkpointed partition come from
    ``monotonically_increasing_id`` (partition index in the upper bits,
    record index in the lower 33), so no extra shuffle is needed.
    """
    located = (
        _ranged(df, order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33) + 1,
        )
        .withColumn("_one", F.lit(1))
    )
    offsets = _offsets(located, "_one")
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn("_seq", (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset", "_one")
    )


def running_offsets(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``_before``: the sum of ``size`` over all rows earlier in ``order``."""
    located = _ranged(df, order).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = located.withColumn("_local", F.coalesce(F.sum(size).over(in_part), F.lit(0)))
    offsets = _offsets(located, size)
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("_before", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def with_previous(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_previous``: the ``order`` columns of the row just before, null for the first row.

    Rows that share all but the last order column may be any part of the
    table; ranges split them wherever their values lie.  The first row of a range
    takes the last row of the nearest range before it.
    """
    row = F.struct(*order)
    located = _ranged(df, order).withColumn("_part", F.spark_partition_id())
    # One entry for each range, so the array is as long as there are partitions.
    last = located.groupBy("_part").agg(F.max(row).alias("_row"))
    lasts = last.agg(F.collect_list(F.struct("_part", "_row"))).scalar()
    in_part = Window.partitionBy("_part").orderBy(*order)
    # Only the first row of a range looks at the array, which must not travel with the rows.
    return (
        located.withColumn("_previous", F.lag(row).over(in_part))
        .withColumn("_lasts", lasts)
        .withColumn(
            "_previous",
            F.coalesce(
                "_previous", F.array_max(F.filter("_lasts", lambda r: r["_part"] < F.col("_part")))["_row"]
            ),
        )
        .drop("_part", "_lasts")
    )
