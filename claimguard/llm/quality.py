"""Quality rules for documents: fixed text rules, then outliers among peers.

A text is measured once (words, characters, symbols, repeated lines and
passages).  Two fixed rules reject very short and highly repetitive texts.
Everything else is judged against documents of the same language and source:
three statistics, made comparable by logarithms, are summed up by a minimum
covariance determinant estimate, and a document far from the centre by
Mahalanobis distance is rejected.

The estimate rests on the three quarters of a group whose scatter is smallest,
so junk does not shift it as long as it stays below a quarter of the group.
It is found by concentration steps: measure distances, keep the nearest three
quarters, estimate again, until nothing improves.  Only sums, counts and
quantile summaries per group move between executors, so one source may hold
any share of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table, let, without, written

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Share of a group that the estimate rests on.
CORE_SHARE = 0.75
# Squared distance beyond which a document is rejected.  A normal distribution
# would put one in fifty million documents there; real text has longer tails.
MAX_DISTANCE = 36.0
# A statistic's scatter counts as this much at least (in log units), so that a
# group of very uniform texts does not reject harmless variation.
LEAST_SCATTER = 0.2
# Characters of average text mixed into each document's shares, which keeps
# short texts from standing out by chance.
PRIOR_CHARS = 300
# Sources with fewer documents in a language are judged by all documents of the language.
MIN_GROUP = 50
# Steps end when no determinant shrinks by more than this share.
LEAST_GAIN = 0.01

BLANKS = "[ \t\n\x0b\f\r]+"
STATISTICS = ("symbols", "capitals", "length")


def repeated_words(words: Column) -> Column:
    """Words inside runs of five that occur twice or more in the text, the first occurrence included."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(
            s, lambda e, j: e["h"].eqNullSafe(F.get(s, j - 1)["h"]) | e["h"].eqNullSafe(F.get(s, j + 1)["h"])
        )
        starts = let(placed, lambda s: F.sort_array(F.transform(again(s), lambda e: e["i"])))
        zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            starts,
            zero,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    def runs(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(
        let(hashed, runs),
        lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)),
    )


def measure_texts(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, plus its measures.  A missing text has no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_capitals`` (A to Z) cover the whole text.
    """
    text = F.coalesce("text", F.lit(""))
    kept = without(
        documents, ["text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    )
    marks = F.regexp_replace(text, r"[^#*$%&|<>A-Z]+", "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, BLANKS, "") != "")
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    measures = let(
        F.struct(words.alias("words"), lines.alias("lines"), marks.alias("marks")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t["marks"], "[A-Z]+", "")).cast("long").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(t["marks"], "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        ),
    )
    return documents.select(*kept, measures.alias("measures")).select(*kept, "measures.*")


def _statistics(df: DataFrame) -> DataFrame:
    share = lambda n, usual: F.log((F.col(n) + usual * PRIOR_CHARS) / (F.col("word_chars") + PRIOR_CHARS))
    usual_words = PRIOR_CHARS / 5
    return df.select(
        "*",
        share("n_symbols", 0.01).alias("symbols"),
        share("n_capitals", 0.03).alias("capitals"),
        F.log((F.col("word_chars") + PRIOR_CHARS) / (F.col("n_words") + usual_words)).alias("length"),
    )


def _with_peers(df: DataFrame) -> DataFrame:
    """Add ``peers``, the group that judges a row, and ``pools``, the groups whose estimates it takes part in.

    A source is judged by its own documents of the language, a small one by all
    documents of the language.  ``peers`` is null if those are too few as well.
    """
    df = df.withColumn("own", F.to_json(F.struct("lang", "source")))
    sizes = df.groupBy("own", "lang").agg(F.count("*").alias("n"))
    sizes = sizes.select("own", "n", F.concat(F.lit("all "), F.to_json(F.struct("lang"))).alias("wide"))
    langs = sizes.groupBy("wide").agg(F.sum("n").alias("together"), F.min("n").alias("least"))
    own = F.when(F.col("n") >= MIN_GROUP, F.col("own"))
    wide = F.when(F.col("together") >= MIN_GROUP, F.col("wide"))
    pools = F.array_compact(F.array(own, F.when(F.col("least") < MIN_GROUP, wide)))
    groups = written(sizes.join(langs, "wide").select("own", F.coalesce(own, wide).alias("peers"), pools.alias("pools")), "groups")
    return df.join(groups, "own").drop("own")


def _distance() -> Column:
    """Squared Mahalanobis distance to ``centre`` under the inverse scatter ``inv`` (xx, yy, zz, xy, xz, yz)."""
    x, y, z = (F.col(s) - F.col("centre")[i] for i, s in enumerate(STATISTICS))
    inv = [F.col("inv")[i] for i in range(6)]
    return x * x * inv[0] + y * y * inv[1] + z * z * inv[2] + 2 * (x * y * inv[3] + x * z * inv[4] + y * z * inv[5])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, inverse scatter and determinant of each group and start from its core rows."""
    pairs = [(0, 0), (1, 1), (2, 2), (0, 1), (0, 2), (1, 2)]
    cov = [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i, j in pairs]
    sums = core.groupBy("peers", "start").agg(*[F.avg(s).alias(s) for s in STATISTICS], *cov)
    a, b, c = (F.col(f"c{i}{i}") + LEAST_SCATTER**2 for i in range(3))
    d, e, f = F.col("c01"), F.col("c02"), F.col("c12")
    det = a * b * c + 2 * d * e * f - a * f * f - b * e * e - c * d * d
    minors = (b * c - f * f, a * c - e * e, a * b - d * d, e * f - c * d, d * f - b * e, d * e - a * f)
    return sums.select(
        "peers", "start", F.array(*STATISTICS).alias("centre"), F.array(*[m / det for m in minors]).alias("inv"),
        det.alias("det"),
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``peers, centre, inv``: the minimum covariance determinant estimate of each group.

    ``rows`` has ``peers`` and the three statistics and is read several times,
    so pass a written table.  What is known of each group is written too: Spark
    then sees how small it is and broadcasts it, and no group's rows have to
    meet in one task.  Two starts (distance from the medians, with and
    without scaling) are improved side by side; the smaller determinant wins.
    """
    middle = [F.percentile_approx(s, 0.5, 1000).alias(s) for s in STATISTICS]
    medians = written(rows.groupBy("peers").agg(*middle).select("peers", F.array(*STATISTICS).alias("centre")), "medians")
    away = rows.join(medians, "peers").select(
        "peers", "centre", *[F.abs(F.col(s) - F.col("centre")[i]).alias(s) for i, s in enumerate(STATISTICS)]
    )
    spread = away.groupBy("peers").agg(F.first("centre").alias("centre"), *middle)
    none = F.lit(0.0)
    scaled = F.array(*[1 / F.pow(1.4826 * F.col(s) + LEAST_SCATTER, F.lit(2)) for s in STATISTICS], none, none, none)
    plain = F.array(*[F.lit(1.0)] * 3, none, none, none)
    best = written(
        spread.select("peers", "centre", F.posexplode(F.array(scaled, plain)).alias("start", "inv")).withColumn(
            "det", F.lit(float("inf"))
        ),
        "estimates",
    )
    while True:
        near = rows.join(best, "peers").withColumn("distance", _distance())
        edge = written(
            near.groupBy("peers", "start").agg(
                F.percentile_approx("distance", CORE_SHARE, 10000).alias("edge"), F.first("det").alias("before")
            ),
            "edges",
        )
        core = near.join(edge, ["peers", "start"]).filter(F.col("distance") <= F.col("edge"))
        found = _estimate(core)
        step = written(
            found.join(edge.select("peers", "start", "before"), ["peers", "start"]), "estimates"
        )
        best = step.drop("before")
        if step.filter(F.col("det") < F.col("before") * (1 - LEAST_GAIN)).isEmpty():
            break
    return best.groupBy("peers").agg(F.min_by(F.struct("centre", "inv"), "det").alias("e")).select("peers", "e.*")


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its columns but ``text``, the measures, ``base_failed``, ``distance`` and ``kept``.

    ``documents`` needs ``text``, ``lang`` and ``source``; nulls in ``lang`` or
    ``source`` form groups of their own.  ``distance`` is null, and only the
    fixed rules count, where a language has under 50 documents to compare with.
    """
    rows = _with_peers(_statistics(written(measure_texts(documents), "measures")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # Only the statistics are read again and again, not the documents' other columns.
    statistics = written(rows.select("pools", *STATISTICS), "statistics")
    estimates = written(robust_estimates(statistics.select(F.explode("pools").alias("peers"), *STATISTICS)), "estimates")
    judged = rows.join(estimates, "peers", "left").select(
        *without(rows, ["peers", "pools", *STATISTICS]), failed.alias("base_failed"), _distance().alias("distance")
    )
    near = F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns.

    Documents are stored once, beside their measures, and never shuffled.
    """
    rows = documents.select(F.struct(*without(documents, [])).alias("row"), "text", "lang", "source")
    return judge_quality(rows).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance",
    )
