import random
import re
from collections import Counter

from claimguard.llm.quality import document_quality, judge_quality, keep_good_documents, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def plain_measures(text: str | None) -> tuple:
    """The measures of one text, written without Spark."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def measured(df) -> dict:
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {r["doc_id"]: tuple(r[n] for n in names) for r in df.collect()}


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    parts = ["a", "b", "ß", "😀", "#x", "<|>", "\xa0", "\x1c", " "]
    gaps = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", " \n "]
    made = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts = [None, "", " \n", "same line\nsame line\n", "a b c d e " * 3, "w " * 50_000, *made]
    df = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], SCHEMA)
    assert measured(measure_texts(df)) == {i: plain_measures(t) for i, t in enumerate(texts)}


def usual_text(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(rng.randrange(40, 120)))


def test_outliers_among_peers_go_and_others_stay(spark):
    rng = random.Random(2)
    rows = [(i, usual_text(rng), "en", "web" if i % 3 else None) for i in range(600)]
    # Made-up junk: text between symbols.
    rows += [(1000 + i, " ".join(f"#${w}%&|" for w in usual_text(rng).split()), "en", "web") for i in range(60)]
    judged = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(judged) == 660
    assert all(judged[i]["kept"] for i in range(600))
    assert not any(judged[1000 + i]["kept"] or judged[1000 + i]["base_failed"] for i in range(60))


def test_small_sources_are_judged_by_their_language(spark):
    rng = random.Random(3)
    junk = lambda: " ".join(f"#${w}%&|" for w in usual_text(rng).split())
    rows = [(i, usual_text(rng), "en", "web") for i in range(400)]
    # Made-up junk in a tiny source, beside usual texts in another one.
    rows += [(1000 + i, junk(), "en", "tiny") for i in range(10)] + [(2000 + i, usual_text(rng), "en", None) for i in range(10)]
    # A language with too few documents to compare with.
    rows += [(3000 + i, junk(), "de", "web") for i in range(10)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {r[0] for r in rows if not 1000 <= r[0] < 2000}


def test_odd_rows_have_a_verdict(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = document_quality(spark, odd_dir).collect()
    assert len(rows) == documents.count()
    assert all(r["kept"] is not None for r in rows)
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_kept_rows_keep_their_columns_and_repeats(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "en", None, 7), (1, text, "en", None, 7), (2, "short", "en", None, 7), (3, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA + ", Distance int")
    kept = keep_good_documents(df)
    assert kept.columns == df.columns
    assert [tuple(r) for r in kept.collect()] == rows[:2]
    assert keep_good_documents(df.limit(0)).count() == 0


def test_documents_are_not_shuffled_to_be_kept(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        plan = keep_good_documents(documents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
