import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from claimguard.llm.manifest import document_manifest, folded, grown, proofs, verified

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received int, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(digests, run=2):
    """Root, and for each leaf the digests beside its way to it, by one plain loop over the levels."""
    beside, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, node in enumerate(at):
            start = node // run * run
            beside[leaf] += [d for i, d in enumerate(digests[start : start + run], start) if i != node]
        digests = [digest(*digests[i : i + run]) for i in range(0, len(digests), run)]
        at = [node // run for node in at]
    return digests[0], ["".join(b) for b in beside]


def expected(rows):
    """Results by doc_id and leaf."""
    leaves = sorted(((r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r[:5])) for r in rows))
    trees = [(list(g), *plain_tree([x[4] for x in g])) for g in ([*g] for _, g in groupby(leaves, key=lambda x: x[:2]))]
    root, above = plain_tree([t[1] for t in trees])
    out = [
        (x[3] if x[2] else None, x[4], subroot, root, digest(way + up))
        for (members, subroot, ways), up in zip(trees, above)
        for x, way in zip(members, ways)
    ]
    return sorted(out, key=str)


def documents(n):
    langs = ["en", "en", "en", "de", None, "é", "z"]
    rows = [(i, "web", langs[i % 7], i, f"text {i}", i + (i % 5 == 0), "other") for i in range(n)]
    odd = [(None, None, "en", None, None, None, None), (3, None, "en", 1, "", 1, ""), (4, "a", "lonely", 2, "ü" * 3000, 2, "")]
    return rows + odd + odd[:1] * 2


def test_trees_match_a_plain_loop(spark):
    rows = documents(300)
    out = verified(document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), {"n_chars": "received"})).collect()
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in out), key=str)
    assert got == expected(rows)
    changed = {leaf_of(r[:5]) for r in rows if r[3] != r[5]}
    assert changed and all(r.verified == (r.leaf not in changed) for r in out)


@pytest.mark.parametrize("run, levels", [(2, 2), (3, 1), (4, 2)])
def test_trees_over_many_blocks(spark, run, levels):
    sizes = [1, 2, 3, 4, 5, 16, 17, 40]
    rows = [(g, p, n, digest(f"{g}-{p}")) for g, n in enumerate(sizes) for p in range(n)]
    nodes = spark.createDataFrame(rows, "group int, place long, size long, digest string")
    sides = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    tables = grown(nodes, run, levels)
    end = tables[-1].select("group", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    out = proofs(tables, end, run, levels)
    got = {(r.group, r.place): (r.root, r.sides, r.folded) for r in out.select("*", sides.alias("sides"), folded(F.col("digest"), F.col("path")).alias("folded")).collect()}
    want = {}
    for g, n in enumerate(sizes):
        root, beside = plain_tree([r[3] for r in rows if r[0] == g], run)
        want |= {(g, p): (root, beside[p], root) for p in range(n)}
    assert got == want


def test_no_documents(spark):
    assert verified(document_manifest(spark.createDataFrame([], SCHEMA))).count() == 0
