"""Uniform shuffle of a table into shards of exact size.

Every order of the rows is equally likely, and shard sizes differ by one row
at most.  The shuffle follows the communication-matrix scheme for random
permutations on many machines:

1. each input partition puts its rows into random order on its own;
2. a matrix says how many rows each partition sends to each shard.  Its rows
   sum to the partition sizes, its columns to the shard sizes, and it is drawn
   from the distribution a uniform permutation would give (multivariate
   hypergeometric);
3. the rows move once, and each shard puts what it received into random order.

The matrix is drawn without the driver: starting with all partitions, the set
is halved again and again, and the rows of one half are shared out among the
shards by exact hypergeometric draws.  The halves are independent, so the
work spreads over the cluster as the tree widens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimguard.llm.common import corpus_table, let, unit_random, without, written

# Rows that one task numbers inside a shard; larger shards use more tasks.
ROWS_PER_TASK = 200_000

# Half-width of the summed probability range, in standard deviations.  What
# lies outside has a probability below 1e-20 and is never drawn.
REACH = 10.0

DOCUMENT_SHARDS = 40


def hypergeometric(draws: Column, good: Column, total: Column, u: Column) -> Column:
    """How many of ``draws`` balls are good, drawn without replacement from ``total``.

    Inverts the distribution function at ``u``.  Probabilities are relative to
    the mode's, from the ratio of neighbouring ones, so that no factorial is
    needed and counts may exceed a billion.
    """

    def outcome(a: Column) -> Column:
        k, g, n = (a[x].cast("double") for x in ("k", "g", "n"))
        low, high = F.greatest(F.lit(0.0), k + g - n), F.least(k, g)
        mode = F.greatest(low, F.least(high, F.floor((k + 1) * (g + 1) / (n + 2)).cast("double")))
        spread = F.sqrt(k * g / n * (1 - g / n) * (n - k) / F.greatest(n - 1, F.lit(1.0)))
        reach = F.ceil(spread * REACH).cast("double") + 30
        ranged = F.struct(
            k.alias("k"), g.alias("g"), n.alias("n"), a["u"].alias("u"), mode.alias("mode"),
            F.least(high - mode, reach).cast("long").alias("up"),
            F.least(mode - low, reach).cast("long").alias("down"),
        )
        return F.when((a["n"] <= 0) | (a["k"] <= 0) | (a["g"] <= 0), F.lit(0).cast("long")).otherwise(
            let(ranged, invert)
        )

    def walk(b: Column, steps: Column, way: int, target: Column) -> Column:
        """Sum the probabilities from the mode outwards; count the sums below ``target``."""

        def step(s: Column, i: Column) -> Column:
            x = b["mode"] + way * i
            if way > 0:
                ratio = (b["g"] - x + 1) * (b["k"] - x + 1) / (x * (b["n"] - b["g"] - b["k"] + x))
            else:
                ratio = (x + 1) * (b["n"] - b["g"] - b["k"] + x + 1) / ((b["g"] - x) * (b["k"] - x))
            p = F.when(i == 0, F.lit(1.0)).otherwise(s["p"] * ratio)
            return let(
                F.struct(p.alias("p"), s["sum"].alias("sum"), s["below"].alias("below")),
                lambda t: let(
                    t["sum"] + (t["p"] if way > 0 else F.when(i == 0, F.lit(0.0)).otherwise(t["p"])),
                    lambda total: F.struct(
                        t["p"].alias("p"),
                        total.alias("sum"),
                        (t["below"] + (total < target).cast("long")).alias("below"),
                    ),
                ),
            )

        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
        return F.aggregate(F.sequence(F.lit(0).cast("long"), steps), start, step)

    def invert(b: Column) -> Column:
        nothing = F.lit(0.0)
        sums = F.struct(
            walk(b, b["up"], 1, nothing)["sum"].alias("above"),
            walk(b, b["down"], -1, nothing)["sum"].alias("under"),
        )

        def find(s: Column) -> Column:
            target = b["u"] * (s["above"] + s["under"])
            return let(
                target,
                lambda t: F.when(
                    t <= s["above"],
                    b["mode"].cast("long") + F.least(walk(b, b["up"], 1, t)["below"], b["up"]),
                ).otherwise(
                    b["mode"].cast("long") - F.least(walk(b, b["down"], -1, t - s["above"])["below"], b["down"])
                ),
            )

        return let(sums, find)

    return let(
        F.struct(
            draws.cast("long").alias("k"), good.cast("long").alias("g"), total.cast("long").alias("n"), u.alias("u")
        ),
        outcome,
    )


def _share_out(first: Column, rows: Column, room: Column, seed: int) -> Column:
    """Rows of one half of the partitions that go to each shard; ``room``: places left by shard."""
    start = F.struct(
        rows.cast("long").alias("k"),
        F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
        F.array().cast("array<bigint>").alias("out"),
    )

    def shard(s: Column, places: Column) -> Column:
        u = unit_random(F.lit(seed), first, F.size(room), s["k"], s["n"], F.size(s["out"]))
        return let(
            hypergeometric(s["k"], places, s["n"], u),
            lambda x: F.struct(
                (s["k"] - x).alias("k"), (s["n"] - places).alias("n"), F.concat(s["out"], F.array(x)).alias("out")
            ),
        )

    return F.aggregate(room, start, shard, lambda s: s["out"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``part, counts``: rows that each partition sends to each shard.

    ``sizes`` has ``part`` and ``n``, one row per partition.  ``counts`` is an
    array with one number per shard.  An empty ``sizes`` gives no rows.
    """
    total = F.aggregate("ns", F.lit(0).cast("long"), lambda a, x: a + x)
    nodes = (
        sizes.agg(F.sort_array(F.collect_list(F.struct("part", F.col("n").cast("long").alias("n")))).alias("parts"))
        .filter(F.size("parts") > 0)
        .select("parts", F.transform("parts", lambda p: p["n"]).alias("ns"))
        .select("parts", total.alias("total"))
        .select(
            "parts",
            F.transform(
                F.sequence(F.lit(0), F.lit(shards - 1)),
                lambda s: F.floor(F.col("total") / shards).cast("long") + (s < F.col("total") % shards).cast("long"),
            ).alias("room"),
        )
    )
    levels = math.ceil(math.log2(max(1, sizes.count())))
    for level in range(levels):
        if level % 5 == 4:  # 16 times as many halves as at the last spread
            nodes = nodes.repartition(F.col("parts")[0]["part"])
        half = F.ceil(F.size("parts") / 2).cast("int")
        left = F.slice("parts", F.lit(1), half)
        rows = F.aggregate(left, F.lit(0).cast("long"), lambda a, p: a + p["n"])
        drawn = nodes.select("parts", "room", left.alias("left"), rows.alias("rows")).select(
            "parts", "room", "left",
            F.when(F.size("parts") > 1, _share_out(F.col("parts")[0]["part"], F.col("rows"), F.col("room"), seed + level))
            .otherwise(F.col("room")).alias("sent"),
        )
        right = F.slice("parts", F.size("left") + 1, F.size("parts"))
        remains = F.zip_with("room", "sent", lambda a, b: a - b)
        nodes = (
            drawn.select(
                F.explode(
                    F.array(
                        F.struct(F.col("left").alias("parts"), F.col("sent").alias("room")),
                        F.struct(right.alias("parts"), remains.alias("room")),
                    )
                ).alias("node")
            )
            .select("node.*")
            .filter(F.size("parts") > 0)
        )
    return nodes.select(F.col("parts")[0]["part"].alias("part"), F.col("room").alias("counts"))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    Counts per shard differ by one at most, and every arrangement of the rows
    is equally likely.  Rows are told apart by their place, not by their
    values: repeated rows and nulls are dealt like any others, and input
    columns named ``shard`` or ``slot`` are replaced.  An empty table stays
    empty.  The rows are written once to the shared checkpoint folder, which
    fixes their random order; select only the columns to be moved.
    """
    kept = without(df, ["shard", "slot"])
    place = F.monotonically_increasing_id()
    placed = written(
        df.select(F.struct(*kept).alias("row"), F.rand(seed).alias("u"))
        .sortWithinPartitions("u")
        .select("row", F.spark_partition_id().alias("part"), place.alias("place")),
        "shuffle",
    ).withColumn("seat", F.col("place").bitwiseAND((1 << 33) - 1))

    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    ends = communication_matrix(sizes, shards, seed).select(
        "part",
        F.aggregate(
            "counts",
            F.array(F.lit(0).cast("long")),
            lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)),
        ).alias("ends"),
    )
    # Binary search: the last shard whose first seat is not above this row's.
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, shards.bit_length())))])
    shard = F.aggregate(
        halves,
        F.lit(0),
        lambda at, h: F.when(F.coalesce(F.get("ends", at + h) <= F.col("seat"), F.lit(False)), at + h).otherwise(at),
    )
    rows = placed.count()
    groups = max(1, math.ceil(rows / shards / ROWS_PER_TASK))
    dealt = (
        placed.join(ends, "part")
        .select("row", "place", shard.alias("shard"), F.xxhash64(F.lit(seed), F.lit("slot"), "place").alias("key"))
        .withColumn("group", F.pmod("key", F.lit(groups)))
    )
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("shard", "group")
        .agg(F.count("*").alias("n"))
        .select("shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("shard", "group").orderBy("key", "place")
    return (
        dealt.withColumn("at", F.row_number().over(inside) - 1)
        .join(before, ["shard", "group"])
        .select("row.*", "shard", (F.col("before") + F.col("at")).cast("long").alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal count, with size and checksum of each text.

    A missing text counts as empty.  ``size`` is what the document takes in a
    shard file: its UTF-8 bytes and a 16-byte frame.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(narrow, DOCUMENT_SHARDS, seed=7).select(
        "doc_id", "size", "text_crc32",
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
