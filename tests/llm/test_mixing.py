import random
from collections import Counter

from pyspark.sql import functions as F

from claimguard.llm import mixing
from claimguard.llm.common import written
from claimguard.llm.mixing import mix_sources, mixed_documents, source_targets


def reshared(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by the rule as told: share by weight, cut, share the excess again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(target[s] - repeats * sizes[s] for s in free if target[s] > repeats * sizes[s])
        for s in [s for s in free if target[s] >= repeats * sizes[s]]:
            target[s] = repeats * sizes[s]
            free.discard(s)
    return target


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(4)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 3, 50, 4000, 90000]) for i in range(rng.randrange(1, 12))} | {None: 70}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        want = reshared(sizes)
        for r in source_targets(df).collect():
            assert abs(r["target"] - want[r["source"]]) < 1e-6 * sum(sizes.values()) + 1e-6


def test_words_and_documents_meet_their_totals(spark):
    rng = random.Random(2)
    rows = [(i, "abcd"[min(rng.randrange(9), 3)], rng.randrange(1, 900), "x") for i in range(3000)]
    rows += [(9000, None, 40, "x")] * 30 + [(9001, "a", 0, None)] * 5
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")
    mixed = mix_sources(df).collect()
    assert len(mixed) == len(rows)
    assert max(r["copies"] for r in mixed) <= 3
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        rate = own[0]["target"] / own[0]["source_size"]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 2 * 900
        assert abs(sum(r["copies"] for r in own) - rate * len(own)) <= 2
    again = mix_sources(df.repartition(5)).collect()
    key = lambda r: (r["doc_id"], r["copies"])
    assert sorted(map(key, mixed)) == sorted(map(key, again))


def test_many_blocks_meet_again(spark, monkeypatch):
    monkeypatch.setattr("claimguard.llm.mixing.BLOCK_ROWS", 50)
    df = spark.range(2000).select("id", F.lit("a").alias("source"), (F.col("id") % 97 + 1).alias("size"))
    df = df.unionByName(spark.range(300).select("id", F.lit("b").alias("source"), F.lit(5).alias("size")))
    for r in mix_sources(df).groupBy("source", "target").agg(F.sum(F.expr("copies * size")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 200


def test_empty_tables_and_empty_texts(spark):
    schema = "doc_id long, source string, size long"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert [r["copies"] for r in mix_sources(spark.createDataFrame([(1, "a", None), (2, None, 0)], schema)).collect()] == [0, 0]


def test_the_mix_keeps_whole_rows_without_storing_texts(spark, monkeypatch):
    rows = [(i, "abc"[i % 3], f"text {i} " * (i % 7 + 1)) for i in range(300)] + [(1000, "c", "same words")] * 40
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    stored = []
    monkeypatch.setattr(mixing, "written", lambda part, purpose: stored.append(part.schema.simpleString()) or written(part, purpose))
    mixed = Counter(map(tuple, mixed_documents(df).collect()))
    assert stored and not any("text:" in schema for schema in stored)
    given = Counter(rows)
    assert all(n <= 3 * given[row] for row, n in mixed.items())
    used = mix_sources(df.withColumn("size", mixing.word_count(F.col("text")))).select("source", "target").distinct()
    for source, target in used.collect():
        assert abs(sum(n * len(row[2].split()) for row, n in mixed.items() if row[1] == source) - target) <= 28
