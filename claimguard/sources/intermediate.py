"""Intermediate results written below the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimguard.session import scratch_path
from claimguard.sources.store import delete_own_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written since the innermost ``finished`` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark jobs inside remove their shuffle files when they end, not when the driver collects garbage."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it as read back.

    Cuts the lineage: later jobs read these files, whatever executors were
    lost meanwhile, and values drawn at random stay as they were drawn.
    """
    path = scratch_path(df.sparkSession, purpose)
    if (made := _made.get()) is not None:
        made.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """``written`` for what ``build`` returns; the folders that ``build`` itself wrote are removed."""
    outer, made = _made.get(), []
    _made.set(made)
    try:
        result = build()
        _made.set(outer)
        return written(result, purpose)
    finally:
        _made.set(outer)
        for path in made:
            delete_own_folder(spark, path)
