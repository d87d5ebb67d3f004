"""A Merkle manifest of a data set: one digest that changes with any record.

Records are leaves.  Neighbours form runs, a run's digests hashed together are
its parent, and so on up to one digest for each group of records and one for
the whole data set.  Every record comes with its proof, the digests beside its
way to the top: whoever holds the root can check a record without the others.

The tree is built a block of leaves at a time.  A node is kept on the row of
its first leaf, so the other nodes of its run lie at fixed distances before and
after it, where ``lag`` and ``lead`` find them; one sort serves all levels of a
block.  The digests of whole blocks are the leaves of the next, far smaller tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimguard.llm.common import written
from claimguard.operators.ordering import number_in_order

# Consecutive nodes that share a parent.
RUN = 2
# Levels that one pass over the sorted rows builds.
LEVELS = 10

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a record: each value with its length in bytes before it, ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _in_blocks(nodes: DataFrame, run: int, levels: int) -> tuple[DataFrame, Window, list[str]]:
    """``nodes`` by blocks, with a step for each level and, on a block's first row, its digest as ``node``."""
    rows = Window.partitionBy("group", "block").orderBy("place")
    tree, steps = nodes.withColumn("node", F.col("digest")), []
    for level in range(levels):
        apart = run**level
        slot = F.expr(f"place div {apart} % {run}")
        several = F.col("size") > apart
        before = [F.when(slot >= j, F.lag("node", j * apart).over(rows)) for j in range(run - 1, 0, -1)]
        after = [F.when(slot < run - j, F.lead("node", j * apart).over(rows)) for j in range(1, run)]
        step = f"step_{level}"
        parent = F.when(several, F.sha2(F.concat("node", f"{step}.right"), 256)).otherwise(F.col("node"))
        tree = tree.withColumn(
            step, F.when(F.col("node").isNotNull() & several, F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right")))
        ).withColumn("node", F.when(F.col("place") % (apart * run) == 0, parent))
        steps.append(step)
    return tree, rows, steps


def grown(nodes: DataFrame, run: int = RUN, levels: int = LEVELS) -> list[DataFrame]:
    """Tables of nodes from the leaves to the roots, each with the digests of the blocks of the one before.

    ``nodes`` has ``group, place, size, digest``; places count from 0 without gaps
    in each group of ``size`` nodes.  The last table has one node for each group.
    """
    tables = [nodes]
    while not tables[-1].filter("size > 1").isEmpty():
        block = run**levels
        tree = _in_blocks(tables[-1].withColumn("block", F.expr(f"place div {block}")), run, levels)[0]
        tops = tree.filter(F.col("node").isNotNull())
        tables.append(written(tops.select("group", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("node").alias("digest")), "tree"))
    return tables


def proofs(tables: list[DataFrame], above: DataFrame, run: int = RUN, levels: int = LEVELS) -> DataFrame:
    """The leaves of ``grown`` tables with their ``path`` to the root and all other columns of ``above``.

    A path has one step for each level, with the digests of the run before
    (``left``) and after the node (``right``), both empty if it is alone.  ``above``
    has a row for each ``group`` with the ``path`` that goes on from the group's root.
    """
    if len(tables) == 1:
        return tables[0].join(above, "group")
    above = above.withColumn("block", F.lit(0).cast("long"))
    for depth, nodes in reversed([*enumerate(tables[:-1])]):
        # Joined before the steps are there: leaves are moved once, while they are small.
        placed = nodes.withColumn("block", F.expr(f"place div {run**levels}")).join(above.withColumnRenamed("path", "rest"), ["group", "block"])
        tree, rows, steps = _in_blocks(placed, run, levels)
        # A leaf's ancestor at a level is the last node of that level up to its own row.
        own = F.array(*[F.last(s, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0)) for s in steps])
        tree = tree.withColumn("own", own).withColumn("path", F.concat(F.filter("own", lambda s: s.isNotNull()), "rest")).drop("block", "node", "own", "rest", *steps)
        if depth:
            above = written(tree.drop("size", "digest").withColumnRenamed("place", "block"), "paths")
    return tree


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, lang, leaf, received_leaf, path, subroot, root`` for every document.

    Languages have a tree each, in order of ``doc_id``; their roots, the null
    language first, are the leaves of the tree above.  ``received`` names, for
    fields that a reader got with possibly other values, the columns with those
    values; ``received_leaf`` is the digest of the record as it was received.

    Nulls are values of their own, so null ids and languages have places like any
    other.  Rows with one id are ordered by their digests.  No documents give no rows.
    """
    got = {name: (received or {}).get(name, name) for name in DOCUMENT_FIELDS}
    leaves = written(
        docs.select(
            "doc_id",
            "lang",
            record_digest([F.col(f"`{c}`") for c in DOCUMENT_FIELDS]).alias("leaf"),
            record_digest([F.col(f"`{c}`") for c in got.values()]).alias("received_leaf"),
            # Spreads equal rows, among which the order makes no difference.
            F.monotonically_increasing_id().alias("row"),
        ),
        "leaves",
    )
    placed = number_in_order(leaves, ["lang", "doc_id", "leaf", "received_leaf", "row"])
    langs = number_in_order(placed.groupBy("lang").agg(F.count("*").alias("size"), F.min("_seq").alias("first")), ["lang"])
    langs = langs.select(F.col("lang").alias("_lang"), "size", "first", F.col("_seq").alias("group"))
    leaves = written(
        placed.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select(
            "doc_id", "lang", F.col("leaf").alias("digest"), "received_leaf", "group", "size", (F.col("_seq") - F.col("first")).alias("place")
        ),
        "leaves",
    )
    trees = grown(leaves)
    count = langs.agg(F.count("*")).scalar()
    top = grown(written(trees[-1].select(F.lit(0).alias("group"), (F.col("group") - 1).alias("place"), count.alias("size"), "digest"), "roots"))
    end = top[-1].select("group", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    above = proofs(top, end).select((F.col("place") + 1).alias("group"), "path", F.col("digest").alias("subroot"), "root")
    return proofs(trees, written(above, "roots")).select("doc_id", "lang", F.col("digest").alias("leaf"), "received_leaf", "path", "subroot", "root")


def verified(manifest: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: whether each record as received fits the root."""
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received_leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
