"""Helpers shared by the corpus operators: table access, written intermediates, counting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.sources.intermediate import finished as finished, shuffles_removed as shuffles_removed, written as written
from claimguard.sources.tables import read_table

# White space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, conversations, embeddings)."""
    return read_table(spark, data_dir, name)


def unit_random(*keys: Column) -> Column:
    """A number in (0, 1) that depends on nothing but ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") + 0.5) / float(1 << 53)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``.

    An expression named twice inside a lambda is computed twice for every
    element; a lambda's own variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that do not clash with ``names`` (Spark ignores case)."""
    taken = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]


def content_keys(df: DataFrame) -> list[Column]:
    """Two hashes over all columns, ``_key_a`` and ``_key_b``, that tell different rows apart (96 bits)."""
    columns = without(df, [])
    return [F.xxhash64(*columns).alias("_key_a"), F.hash(*columns).alias("_key_b")]
