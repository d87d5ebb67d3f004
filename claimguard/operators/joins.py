"""Left and anti joins that spread null keys over all tasks.

A null key never matches in an equi-join, yet hash partitioning sends every
null-key row to the same task.  When a table has many rows with a null key
(a third of all claims without a patient, say), that one task does all the
work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _salted(left: DataFrame, right: DataFrame, key: str, spread: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a second key: 0 for all rows that can match, a hash of ``spread`` for null keys."""
    salt = F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.lit(0).cast("long"))
    # Always 0, but not a constant, which the optimizer would take out of the join keys.
    zero = F.pmod(F.xxhash64(key), F.lit(1).cast("long"))
    return left.withColumn("_salt", salt), right.withColumn("_salt", zero)


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``; null-key rows are dealt out by ``spread``.

    ``right`` must hold ``key`` plus the columns to bring over; the result
    has ``left``'s columns followed by ``right``'s other columns, which are
    null for unmatched and null-key rows.  ``left`` is read once.
    """
    extra = [c for c in right.columns if c != key]
    salted, known = _salted(left, right, key, spread)
    return salted.join(known, [key, "_salt"], "left").select(*left.columns, *extra)


def anti_join_nonnull(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """Rows of ``left`` without a match in ``right``, null keys included; ``left`` may be a stream."""
    salted, known = _salted(left, right.select(key), key, spread)
    return salted.join(known, [key, "_salt"], "left_anti").select(*left.columns)
