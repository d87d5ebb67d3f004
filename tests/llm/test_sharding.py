from math import comb

from pyspark.sql import functions as F

from claimguard.llm.common import unit_random
from claimguard.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_distribution(spark):
    k, good, total, n = 7, 9, 20, 20000
    drawn = (
        spark.range(n)
        .select(hypergeometric(F.lit(k), F.lit(good), F.lit(total), unit_random(F.col("id"))).alias("x"))
        .groupBy("x")
        .count()
    )
    seen = {r["x"]: r["count"] for r in drawn.collect()}
    for x in range(k + 1):
        want = n * comb(good, x) * comb(total - good, k - x) / comb(total, k)
        assert abs(seen.get(x, 0) - want) < 5 * want**0.5 + 5


def test_matrix_has_exact_margins(spark):
    sizes = [0, 1, 17, 400, 33, 1000, 5]
    df = spark.createDataFrame(list(enumerate(sizes)), "part int, n long")
    rows = {r["part"]: r["counts"] for r in communication_matrix(df, 9, seed=3).collect()}
    assert [sum(rows[p]) for p in range(len(sizes))] == sizes
    by_shard = [sum(c[s] for c in rows.values()) for s in range(9)]
    assert sum(by_shard) == sum(sizes) and max(by_shard) - min(by_shard) <= 1


def test_counts_over_a_billion_keep_their_sum(spark):
    df = spark.createDataFrame([(0, 3_000_000_000), (1, 5_000_000_001)], "part int, n long")
    rows = {r["part"]: r["counts"] for r in communication_matrix(df, 3).collect()}
    assert sum(rows[0]) == 3_000_000_000 and sum(rows[1]) == 5_000_000_001
    assert all(abs(c - 1e9) < 1e6 for c in rows[0])


def test_every_row_gets_one_place_and_sizes_are_even(spark):
    df = spark.range(1003).select((F.col("id") % 50).alias("k"), F.lit("x").alias("shard"), F.lit(None).alias("slot"))
    out = shuffle_into_shards(df.repartition(7), 8).collect()
    assert len(out) == 1003
    slots: dict[int, list[int]] = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted({len(s) for s in slots.values()}) == [125, 126]


def test_neighbours_part_and_order_is_random(spark):
    out = shuffle_into_shards(spark.range(4000).coalesce(4), 4, seed=5).orderBy("shard", "slot").collect()
    first = [r["id"] for r in out if r["shard"] == 0]
    assert abs(sum(i < 2000 for i in first) - 500) < 100
    assert abs(sum(a < b for a, b in zip(first, first[1:])) - 500) < 100


def test_empty_and_tiny_tables(spark):
    assert shuffle_into_shards(spark.range(0), 5).count() == 0
    assert shuffle_into_shards(spark.range(1), 5).count() == 1
    nulls = spark.createDataFrame([(None, None)] * 6, "doc_id long, text string")
    assert sorted(r["shard"] for r in shuffle_into_shards(nulls, 3).collect()) == [0, 0, 1, 1, 2, 2]
