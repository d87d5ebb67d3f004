import math
import random

import pytest

from claimguard.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<float>, anchor_id string"


def plain(rows, step, positives=5, negatives=3):
    known = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in known.items()}
    out = []
    for a, (label, v) in known.items():
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up_vectors():
    rng = random.Random(3)
    # Multiples of 1/4, so that scores tie often and single precision holds them exactly.
    vector = lambda n: [rng.randrange(-6, 7) / 4 for _ in range(n)]
    rows = [(i, i % 4, vector(20), "x") for i in range(400)]
    rows += [(1000 + i, i % 2, rows[8][2], "x") for i in range(60)]
    rows += [(2000 + i, i % 2, vector(3), "x") for i in range(12)]
    nan, inf = float("nan"), float("inf")
    odd = [[None] + [1.0] * 19, [nan] + [1.0] * 19, [-inf] + [1.0] * 19, None, []]
    rows += [(3000 + i, 1, v, "x") for i, v in enumerate(odd)] + [(None, 1, rows[0][2], "x"), (3010, None, rows[0][2], "x")]
    return rows + [rows[8], (8, 3, rows[9][2], "x"), (4000, 77, vector(20), "x"), (4010, 1, [0.0] * 20, "x")]


@pytest.mark.parametrize("block, group", [(64, 7), (8192, 512)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "ANCHOR_ROWS", group)
    rows = made_up_vectors()
    got = sorted(tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA), 8).collect())
    want = plain(rows, 8)
    assert len(want) > 300 and got == want


def test_no_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), 8).count() == 0
