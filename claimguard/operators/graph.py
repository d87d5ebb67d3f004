"""Connected components of an edge list, as iterative DataFrame jobs.

Each round every node joins the first of itself and its neighbours, in an
order drawn anew for the round.  Nodes that joined the same one become one, and
only edges between different ones stay, so nodes and edges shrink by a constant
share per round, whatever the shape of the graph, and all rounds together cost
little more than the first.  The last few edges, a fixed number at most, are
followed in one task instead of many more rounds; the result is exact.  Every
round is written below the shared checkpoint folder to keep the
plan short and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimguard.sources.intermediate import finished, written

# So many edges are followed in one task.
LAST_EDGES = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge; component = smallest node id."""
    return finished(edges.sparkSession, partial(_components, edges), "components")


def _components(edges: DataFrame) -> DataFrame:
    joined = written(_contracted(edges), "joined")
    smallest = joined.groupBy("label").agg(F.min("node").alias("component"))
    return joined.join(smallest, "label").select("node", "component")


def _between(a: str, b: str) -> list[Column]:
    """An edge with its smaller node first."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _ranked(node: str, turn: int) -> Column:
    """A node behind its place in the order of a round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("label"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, label`` from a few edges, all in one task."""
    above: dict = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            above[top(a)] = top(b)
    if above:
        nodes = list(above)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], ["node", "label"])


def _contracted(edges: DataFrame) -> DataFrame:
    """``node, label``: nodes of one component share their label."""
    left = written(edges.filter("src <> dst").select(*_between("src", "dst")).distinct(), "edges")
    rounds = []
    for turn in count():
        if left.count() <= LAST_EDGES:
            break
        both = left.select("a", "b").union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_ranked("b", turn)).alias("near"))
        labels = written(
            nearest.select(F.col("a").alias("node"), F.least("near", _ranked("a", turn))["label"].alias("label")), "labels"
        )
        rounds.append(labels)
        left = written(
            left.join(labels.toDF("a", "to_a"), "a")
            .join(labels.toDF("b", "to_b"), "b")
            .filter("to_a <> to_b")
            .select(*_between("to_a", "to_b"))
            .distinct(),
            "edges",
        )
    kind = left.schema["a"].dataType
    found = left.coalesce(1).mapInArrow(_follow, StructType().add("node", kind).add("label", kind))
    # What a node joined may itself have joined another one in a later round.
    for labels in reversed(rounds):
        found = labels.join(found.toDF("label", "last"), "label", "left").select(
            "node", F.coalesce("last", "label").alias("label")
        )
    return found
