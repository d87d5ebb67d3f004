import math
import random
from collections import Counter

import numpy as np
import pytest

from claimguard.llm import near_duplicates
from claimguard.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

SCHEMA = "doc_id long, text string, copies string"


def brute_force_classes(texts):
    """Classes by comparing all pairs of texts, with exact document counts."""
    bags = []
    for text in texts:
        w = (text or "").split()
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))))
    held = Counter(s for bag in bags for s in bag)
    weight = lambda s: 0.75 + 0.25 * math.log(min(1, max(0.01, held[s] / len(texts)))) / math.log(0.01)
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            b = bags[j]
            low = sum(min(a[s], b[s]) * weight(s) for s in a.keys() & b.keys())
            high = sum(max(a[s], b[s]) * weight(s) for s in a.keys() | b.keys())
            if low >= 0.8 * high and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def variants(rng, n_texts, edits):
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    passage = [word() for _ in range(30)]
    out = []
    for _ in range(n_texts):
        base = [word() for _ in range(rng.randrange(3, 200))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out


def test_classes_equal_brute_force(spark):
    rng = random.Random(11)
    texts = variants(rng, 70, 6) + ["", None, " \n", "one two", "one  two", "one three"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_classes(texts)


def revised_family():
    """Made-up texts: edited copies of one text, and later revisions of some of them."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))

    def edited(words, edits):
        copy = list(words)
        for i in rng.sample(range(len(copy)), edits):
            copy[i] = word()
        return copy

    base = [word() for _ in range(200)]
    family = [edited(base, rng.randrange(1, 3)) for _ in range(150)]
    # Most revisions resemble only the member that they come from.
    return [" ".join(words) for words in family + [edited(member, 3) for member in family[:60]]]


def test_later_revisions_in_a_large_family_equal_brute_force(spark):
    texts = revised_family()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_classes(texts)


@pytest.mark.parametrize("limit, value", [("GROUP_TEXTS", 40), ("GROUP_WORDS", 10_000)])
def test_groups_too_large_for_one_task_lose_no_link(spark, monkeypatch, limit, value):
    monkeypatch.setattr(near_duplicates, limit, value)
    texts = revised_family()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_classes(texts)


def test_a_group_gives_fewer_links_than_it_has_texts(spark):
    texts = revised_family()[:150]
    table = np.zeros((2, near_duplicates.CELLS), np.float32)
    rows = spark.createDataFrame([(7, str(i).encode(), t) for i, t in enumerate(texts)], "key long, text_key binary, text string")
    links = near_duplicates._compare_groups(rows.drop("text"), rows.drop("key"), table).collect()
    assert len(links) == len({bytes(r["src"]) for r in links}) == 149


def test_large_groups_of_copies_and_a_common_passage(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = [" ".join(base)] * 300
    for _ in range(300):
        copy = list(base)
        copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(60)] + passage) for _ in range(300)]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    classes = {r["doc_id"]: r for r in near_duplicate_classes(df).collect()}
    assert all(classes[i]["class_id"] == 0 and classes[i]["copies"] == 600 for i in range(600))
    assert all(classes[i]["class_id"] == i for i in range(600, 900))


def test_one_document_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(3, long, "a"), (2, long + " end", "b"), (2, long + " end", "b"), (None, "other words", "c"), (7, None, "d")]
    out = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "copies"]
    assert sorted(r["copies"] for r in out.collect()) == ["b", "c", "d"]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_groups_meet_pair_by_pair_and_large_ones_through_their_first(spark):
    rows = [(0, 7, k, "a", 4) for k in "bcd"] + [(1, 7, k, "a", 9) for k in "bcdefghi"]
    met = spark.createDataFrame(rows, "band int, key long, text_key string, leader string, n long")
    pairs = {(r["leader"], r["text_key"]) for r in near_duplicates._pairs(met, 8).collect()}
    assert pairs == {("a", k) for k in "bcdefghi"} | {("b", "c"), ("b", "d"), ("c", "d")}
