import random

import duckdb
from pyspark.sql import functions as F

from claimguard.llm.hamming_search import NEAREST_CODES_SQL, nearest_codes, nearest_embeddings, sign_code
from tests.conftest import assert_same_rows


def test_neighbours_match_sql_over_all_pairs(spark, sf001_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf001_dir}/embeddings.parquet')")
    assert_same_rows(nearest_embeddings(spark, sf001_dir), con, NEAREST_CODES_SQL)


def test_repeated_and_far_codes(spark):
    rng = random.Random(8)
    codes = {i: [7, 7] for i in range(200)} | {200 + i: [rng.getrandbits(16), rng.getrandbits(16)] for i in range(60)}
    df = spark.createDataFrame([(i, c, "x") for i, c in codes.items()] + [(1, [7, 7], "x"), (None, [7, 7], "x"), (900, None, "x"), (901, [7], "x")],
                               "id long, code array<int>, distance string")
    got = {}
    for r in nearest_codes(df, df.filter("id IN (0, 150, 205, 900, 901)"), k=4).orderBy("query_id", "place").collect():
        got.setdefault(r["query_id"], []).append((r["distance"], r["neighbour_id"]))
    bits = lambda a, b: sum((x ^ y).bit_count() for x, y in zip(a, b))
    want = {q: sorted((bits(codes[q], c), i) for i, c in codes.items() if i != q)[:4] for q in (0, 150, 205)}
    assert got == want


def test_ids_with_several_codes_count_once(spark):
    rng = random.Random(9)
    rows = [(0, [0, 0])] + [(1, [1 << b, 0]) for b in range(16)] + [(i, [rng.getrandbits(6), 0]) for i in range(2, 12) for _ in range(3)]
    df = spark.createDataFrame(rows, "id long, code array<int>")
    nearest = {}
    for i, code in rows[1:]:
        nearest[i] = min(nearest.get(i, 99), code[0].bit_count())
    got = [(r["distance"], r["neighbour_id"]) for r in nearest_codes(df, df.filter("id = 0"), k=3).orderBy("place").collect()]
    assert got == sorted((d, i) for i, d in nearest.items())[:3]


def test_signs_and_empty_tables(spark):
    df = spark.createDataFrame([([1.0, -1.0, 0.0, None, float("nan"), 2.0] + [0.0] * 11 + [3.0],)], "v array<float>")
    assert df.select(sign_code(F.col("v")).alias("c")).first()["c"] == [0b100001, 0b10]
    none = spark.createDataFrame([], "id long, code array<int>")
    assert nearest_codes(none, none).count() == 0
