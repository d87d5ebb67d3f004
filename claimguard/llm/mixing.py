"""Mixing sources to target weights by balanced sampling.

Each source has a target number of words.  A document is taken a whole number
of times: if a source must give 1.3 times its size, each of its documents is
taken once and three in ten a second time.  Which ones is decided by the cube
method: every document starts with the same inclusion probability, and small
sets of documents move their probabilities together, along directions that
leave both the expected words and the expected number of documents as they
are, until each is 0 or 1.  The sample then matches both totals but for one or
two documents per source.

Blocks of documents are settled in parallel.  Each leaves at most two
undecided documents per source, which meet again in the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimguard.llm.common import content_keys, corpus_table, without, written

WEIGHTS = (5.0, 2.0, 1.0)
# How often a document may be used at most.
MAX_REPEATS = 3
# Documents that one block settles by itself.
BLOCK_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: the share of all words that each source gets.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, weigh ``weights`` in turn.  Targets are
    proportional to weight, but end at ``repeats`` times the source's size;
    what that leaves over goes to the others by weight.  Equivalent to raising
    a common level until the targets fill the total: the level is found from
    running sums over sources ordered by where they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1)
    rated = sizes.withColumn("weight", pick).withColumn("full", F.lit(repeats) * F.col("source_size") / F.col("weight"))
    by_limit = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(repeats * F.col("source_size")).over(before), F.lit(0))
    levels = rated.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.coalesce("level", F.lit(0.0)) * F.col("weight"), repeats * F.col("source_size").cast("double")).alias("target"),
    )


def _direction(sizes: list[float]) -> list[float]:
    """Keeps both the number of documents and their words when added to three probabilities."""
    a, b, c = sizes
    if a == b:
        return [1.0, -1.0, 0.0]
    return [b - c, c - a, a - b]


def _step(chance: list[float], way: list[float], u: float) -> None:
    """Move ``chance`` along ``way`` or against it until one becomes 0 or 1; its mean stays."""
    forward = min((1 - p) / w if w > 0 else -p / w for p, w in zip(chance, way) if w)
    back = min(p / w if w > 0 else (p - 1) / w for p, w in zip(chance, way) if w)
    size = forward if u * (forward + back) < back else -back
    for i, w in enumerate(way):
        p = chance[i] + size * w
        chance[i] = 0.0 if p < EDGE else 1.0 if p > 1 - EDGE else p


def _settle(batches: Iterator[pd.DataFrame], seed: int, landing: bool) -> Iterator[pd.DataFrame]:
    """Cube method over rows that come group by group.  Keeps three rows in memory besides the batch."""
    group, rng = None, None
    places: list[int] = []
    sizes: list[float] = []
    chance: list[float] = []
    done: list[tuple[int, float]] = []

    def release() -> None:
        for i in reversed(range(len(places))):
            if chance[i] in (0.0, 1.0):
                done.append((places.pop(i), chance.pop(i)))
                sizes.pop(i)

    def close() -> None:
        if landing and len(places) == 2:
            _step(chance, [1.0, -1.0], rng.random())
            release()
        if landing and places:
            chance[0] = float(rng.random() < chance[0])
        done.extend(zip(places, chance))
        places.clear(), sizes.clear(), chance.clear()

    for batch in batches:
        rows = zip(batch["group"], batch["place"].tolist(), batch["size"].tolist(), batch["chance"].tolist())
        for g, place, size, p in rows:
            if g != group:
                close()
                group, rng = g, np.random.default_rng([seed, abs(int(g))])
            places.append(place), sizes.append(float(size)), chance.append(p)
            if len(places) == 3:
                _step(chance, _direction(sizes), rng.random())
                release()
        if done:
            yield pd.DataFrame(done, columns=["place", "chance"])
            done.clear()
    close()
    if done:
        yield pd.DataFrame(done, columns=["place", "chance"])


def balanced_sample(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``place, taken`` (0 or 1) for rows with ``place, source, size, chance, key``.

    ``chance`` is the probability to be taken.  Of each source the number of
    rows taken and their summed size are near their expected values.  ``key``
    orders the rows, so equal keys and chances give equal results.
    """
    parts, open_rows = [], rows
    while True:
        counts = open_rows.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("n"))
        blocks = counts.select("name", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
        last = blocks.filter(F.col("blocks") > 1).isEmpty()
        named = open_rows.join(blocks, F.col("source").eqNullSafe(F.col("name"))).select(
            "place", "size", "chance", "key",
            F.xxhash64(F.struct("source"), F.pmod("key", "blocks")).alias("group"),
        )
        settled = written(
            named.repartition("group")
            .sortWithinPartitions("group", "key", "place")
            .select("group", "place", "size", "chance")
            .mapInPandas(partial(_settle, seed=seed, landing=last), "place long, chance double"),
            "mixing",
        )
        parts.append(settled.filter(F.col("chance").isin(0.0, 1.0)))
        if last:
            break
        undecided = settled.filter(~F.col("chance").isin(0.0, 1.0))
        open_rows = written(
            undecided.join(open_rows.drop("chance"), "place").select("place", "source", "size", "chance", "key"), "mixing"
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("place", F.col("chance").cast("int").alias("taken"))


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    repeats: int = MAX_REPEATS,
    seed: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``copies``, how often the mix uses each one.

    Needs ``source`` and ``size``; see ``source_targets`` for the targets.
    Documents of size 0 follow their source like others.  Repeated rows are
    decided one by one.  The same rows give the same mix however they are
    spread over files.  Which ones it takes follows from ``order``, a hash that
    is made of all columns unless given.  Input columns with the new names are
    replaced; an empty table stays empty.
    """
    kept = without(documents, ["source_size", "target", "copies"])
    stored = written(
        documents.select(
            F.struct(*kept).alias("row"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("place"),
            (F.xxhash64(F.lit(seed), *kept) if order is None else order).alias("key"),
        ),
        "mixing",
    )
    targets = written(
        source_targets(stored.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("rate") + EDGE).cast("int"))
        .withColumnRenamed("source", "name"),
        "targets",
    )
    rest = F.col("rate") - F.col("whole")
    rated = stored.select("place", "source", "size", "key").join(targets, F.col("source").eqNullSafe(F.col("name")))
    open_rows = rated.filter(rest > EDGE).select("place", "source", "size", rest.alias("chance"), "key")
    more = balanced_sample(written(open_rows, "mixing"), seed).filter(F.col("taken") == 1)
    return (
        stored.select("row", "source", "place")
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .join(more, "place", "left")
        .select("row.*", "source_size", "target", (F.col("whole") + F.coalesce("taken", F.lit(0))).alias("copies"))
    )


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``documents`` as often as it uses them, with all their columns.

    The mix is decided on hashes and sizes; whole documents are moved once, at the end.
    """
    row, keys = F.struct(*without(documents, [])), ["_key_a", "_key_b"]
    sized = documents.select(*content_keys(documents), "source", word_count(F.col("text")).alias("size"), row.alias("row"))
    hashed = sized.select(*keys, "source", "size", F.xxhash64(F.lit(seed), "row", "source", "size").alias("order"))
    used = mix_sources(hashed, weights, seed=seed, order=F.col("order")).filter(F.col("copies") > 0)
    # Equal rows are one row here, used as often as all of them together.
    totals = used.groupBy(*keys).agg(F.sum("copies").alias("copies"))
    different = documents.select(*content_keys(documents), row.alias("row")).groupBy(*keys).agg(F.first("row").alias("row"))
    return different.join(totals, keys).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source"
    )
