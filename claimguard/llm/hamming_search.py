"""Exact nearest neighbours of binary codes by Hamming distance.

A vector's code has one bit per coordinate, its sign.  Codes are cut into
segments of 16 bits, and an index lists the codes by each segment's value.  A
search looks up a query's segments first as they are, then with one bit
changed, then two, and so on.  After radius r every code not seen yet differs
by more than r bits in each segment, so its distance is at least
(r + 1) * segments; a query is finished once its k-th neighbour is nearer.

Equal codes are one entry with its k smallest ids, which are all that a search
can return, so vectors repeated a million times cost no more than k.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimguard.llm.common import corpus_table, written

SEGMENT_BITS = 16
NEIGHBOURS = 10
# Every hundredth vector is a query.
QUERY_STEP = 100

NEAREST_CODES_SQL = """
WITH codes AS (
  SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0, false)) AS bits
  FROM embeddings WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
), pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
         len(list_filter(list_zip(q.bits, c.bits), lambda p: p[1] <> p[2])) AS distance
  FROM codes q JOIN codes c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id AND len(q.bits) = len(c.bits)
), ranked AS (
  SELECT DISTINCT *, dense_rank() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS place FROM pairs
)
SELECT query_id, place, neighbour_id, distance FROM ranked WHERE place <= 10
"""


def sign_code(vector: Column) -> Column:
    """Signs of a vector as an array of 16-bit segments; zero, null and NaN count as negative."""
    bit = lambda i, b: F.when((F.get(vector, i + b) > 0) & ~F.isnan(F.get(vector, i + b)), F.lit(1 << b)).otherwise(F.lit(0))
    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(SEGMENT_BITS))
    return F.transform(starts, lambda i: sum((bit(i, b) for b in range(1, SEGMENT_BITS)), bit(i, 0)))


def _differing(a: Column, b: Column) -> Column:
    """Differing bits by segment."""
    return F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, place, neighbour_id, distance``: the ``k`` nearest other ids of each query.

    Both tables have ``id`` and ``code`` (16-bit segments).  Ties go to the
    smaller id.  Ids count once, rows without id or code are left out, and
    codes are compared with codes of the same length.  Fewer than ``k`` rows
    come back only if there are no more.
    """
    known = codes.filter(F.col("id").isNotNull() & (F.size("code") > 0)).select("id", "code").distinct()
    asked = queries.filter(F.col("id").isNotNull() & (F.size("code") > 0)).select("id", "code").distinct()
    # One more than k: a query may find itself.
    first = Window.partitionBy("code").orderBy("id")
    entries = written(
        known.withColumn("n", F.row_number().over(first))
        .filter(F.col("n") <= k + 1)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "codes",
    )
    index = written(entries.select("code", "ids", F.posexplode("code").alias("segment", "value")), "index")
    open_queries = written(asked.select(F.col("code").alias("query")).distinct(), "queries")
    answers = None
    best = None
    for radius in range(SEGMENT_BITS + 1):
        masks = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        probes = open_queries.select("query", F.posexplode("query").alias("segment", "own")).select(
            "query", "segment", F.explode(F.transform(F.lit(masks), lambda m: m.bitwiseXOR(F.col("own")))).alias("value")
        )
        apart = _differing(F.col("query"), F.col("code"))
        found = (
            # Spark takes the probes for few, as it sees them before they are made; they must not be broadcast.
            probes.hint("merge").join(index, ["segment", "value"])
            .filter(F.size("query") == F.size("code"))
            .withColumn("apart", apart)
            # A code is met through several segments; the first of the nearest counts.
            .filter(F.array_position("apart", F.array_min("apart")) == F.col("segment") + 1)
            .filter(F.array_min("apart") == radius)
            .select("query", F.aggregate("apart", F.lit(0), lambda a, x: a + x).alias("distance"), F.explode("ids").alias("neighbour_id"))
        )
        if best is not None:
            found = found.unionByName(best.join(open_queries, "query", "left_semi"))
        # An id with several vectors is one neighbour, as near as the nearest of them.
        found = found.groupBy("query", "neighbour_id").agg(F.min("distance").alias("distance"))
        nearest = Window.partitionBy("query").orderBy("distance", "neighbour_id")
        best = written(found.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1).drop("n"), "nearest")
        reached = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"))
        covered = (F.col("n") == k + 1) & (F.col("farthest") < (radius + 1) * F.size("query"))
        finished = reached.filter(covered).select("query")
        last = radius == SEGMENT_BITS
        done = best if last else best.join(finished, "query", "left_semi")
        answers = done if answers is None else answers.unionByName(done)
        open_queries = written(open_queries.join(finished, "query", "left_anti"), "queries")
        if open_queries.isEmpty():
            break
    place = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        asked.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
        .join(answers, "query")
        .filter(F.col("query_id") != F.col("neighbour_id"))
        .groupBy("query_id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(place))
        .filter(F.col("place") <= k)
        .select("query_id", "place", "neighbour_id", "distance")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by the signs of their coordinates."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    codes = written(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")), "codes")
    return nearest_codes(codes, codes.filter(F.col("id") % QUERY_STEP == 0))
