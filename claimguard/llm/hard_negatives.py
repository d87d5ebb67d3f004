"""Hard negatives for training on pairs: near vectors of another label.

An anchor's positives are its nearest vectors of its own label.  For each, the
nearest vectors of other labels are wanted whose score lies in a window below the
positive's: near enough to be hard, not so near as to be doubtful.  Vectors are
rounded to integers, so scores are exact inner products.

Anchors meet all vectors in blocks.  A block is stored by columns, one for each
dimension, and an anchor reads them from its largest component to its smallest.
The least and largest values of the columns not read yet bound what they can
still add to a score; vectors whose bounds exclude them leave the candidates, and
the columns that follow are read for the others only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimguard.llm.common import written

POSITIVES = 5
NEGATIVES = 3
# A negative's score in percent of the positive's, both ends included.
LEAST_PERCENT, MOST_PERCENT = 50, 95
SCALE = 256
# Vectors in a block and anchors that meet it at once, about.
BLOCK_ROWS = 8192
ANCHOR_ROWS = 512
# Columns read between two looks at the bounds.
STEP = 8


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, which have one length, as columns."""
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(table.num_rows, -1).T)


def _scan(anchor: np.ndarray, columns: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are left when all columns are read, and their scores.

    ``keep`` gets the least and the largest score that each candidate can still
    reach and says which candidates stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack([columns.min(1), columns.max(1)])[:, order]
    # What the columns from a place on add at least and at most.
    rest = np.zeros((2, len(order) + 1))
    rest[:, :-1] = np.stack([ends.min(0), ends.max(0)])[:, ::-1].cumsum(1)[:, ::-1]
    rows, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        part = columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows]
        scores = scores + anchor[read] @ part
        least, most = rest[:, min(at + STEP, len(order))]
        stay = keep(scores + least, scores + most)
        if not stay.all():
            rows, scores = rows[stay], scores[stay]
        if not len(rows):
            break
    return rows, scores


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, -n)[-n] if len(values) >= n else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _positives(anchors: pa.Table, block: pa.Table, n: int) -> Iterator[tuple]:
    """``anchor_id, positive_id, score``: each anchor's best rows of its label in a block."""
    ids, labels, columns = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block)
    by_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    same = {label: (ids[rows], np.ascontiguousarray(columns[:, rows])) for label, rows in by_label.items()}
    for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors).T):
        if label not in same:
            continue
        known, near = same[label]
        # One more than wanted, as an anchor meets itself.
        rows, scores = _scan(vector, near, lambda least, most: most >= _nth_largest(least, n + 1))
        others = known[rows] != anchor
        rows, scores = rows[others], scores[others]
        for i in _best(known[rows], scores, n):
            yield anchor, known[rows[i]], int(scores[i])


def _negatives(anchors: pa.Table, block: pa.Table, n: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """``anchor_id, positive_id, positive_score, negative_id, negative_score``: the best rows of a block for each window."""
    ids, labels, columns = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block)
    other = {}
    for anchor, label, vector, positives in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors).T, anchors["positives"].to_pylist()):
        if label not in other:
            rows = np.flatnonzero(labels != label)
            other = {label: (ids[rows], np.ascontiguousarray(columns[:, rows]))}
        known, near = other[label]
        if not len(known):
            continue
        # 100 * score lies between both percentages of the positive's score.
        windows = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]

        def keep(least, most):
            stay = np.zeros(len(least), bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                stay |= (most >= max(low, _nth_largest(sure, n))) & (least <= high)
            return stay

        rows, scores = _scan(vector, near, keep)
        for p, (low, high) in zip(positives, windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[_best(known[rows[inside]], scores[inside], n)]:
                yield anchor, p["id"], p["score"], known[rows[i]], int(scores[i])


def _met(anchors: DataFrame, vectors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """What ``find`` yields for every group of anchors and every block of vectors."""
    blocks = vectors.agg(F.max("part")).scalar()
    groups = anchors.agg(F.max("part")).scalar()
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), blocks))).withColumnRenamed("part", "group")
    right = vectors.withColumn("group", F.explode(F.sequence(F.lit(0), groups))).withColumnRenamed("part", "block")
    names = [f.split()[0] for f in schema.split(", ")]

    def meet(some: pa.Table, block: pa.Table) -> pa.Table:
        rows = list(find(some, block)) if some.num_rows and block.num_rows else []
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names), names)

    keys = ["width", "group", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def _in_parts(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``part``, a number that about ``size`` of them share."""
    parts = F.ceil(rows.agg(F.count("*")).scalar() / size)
    return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.greatest(parts, F.lit(1))).cast("int"))


def hard_negatives(
    vectors: DataFrame, anchor_step: int, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id``, ``label`` and ``vector``.  Ids that ``anchor_step``
    divides are anchors; all vectors are searched.  Components become
    floor(256 * x).  Higher scores come first, then smaller ids.  Fewer rows than
    wanted come back only if there are no more.

    Rows without id, label or vector and rows with a null or infinite component or
    NaN take no part.  Of several rows with one id that with the smallest label,
    then vector, counts.  Vectors of different lengths don't meet.  Sums of products
    must stay below 2^53.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = (
        vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector"))).alias("row"))
        .select("id", "row.label", F.transform("row.vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))
        .withColumn("width", F.size("vector"))
    )
    known = written(known, "vectors")
    blocks = _in_parts(known, BLOCK_ROWS)
    anchors = _in_parts(known.filter(F.col("id") % anchor_step == 0), ANCHOR_ROWS)
    best = lambda keys, score, other: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    near = (
        _met(anchors, blocks, lambda a, b: _positives(a, b, positives), "anchor_id long, id long, score long")
        .withColumn("place", best(["anchor_id"], "score", "id"))
        .filter(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    anchors = written(anchors.join(near, "id"), "anchors")
    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return (
        _met(anchors, blocks, lambda a, b: _negatives(a, b, negatives, percent), columns)
        .withColumn("rank", best(["anchor_id", "positive_id"], "negative_score", "negative_id"))
        .filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
