import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from claimguard.llm.repeated_passages import REPEATED_PASSAGES_SQL, documents_without_repeats, remove_repeated_passages
from tests.conftest import assert_same_rows

SMALL = 12


def plain(docs):
    """Kept words by a dictionary of all windows."""
    words = [(doc_id, [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]) for doc_id, text in docs]
    first = {}
    for doc_id, ws in words:
        for i in range(len(ws) - 12):
            key = tuple(ws[i : i + 13])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, ws in words:
        gone = {p for i in range(len(ws) - 12) if doc_id is not None and first[tuple(ws[i : i + 13])] < doc_id for p in range(i, i + 13)}
        out.append((doc_id, " ".join(w for p, w in enumerate(ws) if p not in gone), len(ws), len(gone)))
    return sorted(out, key=str)


def made_up_documents():
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 60)]
    docs = []
    for i in range(120):
        parts = [[word() for _ in range(rng.randrange(30))] for _ in range(3)]
        parts[1:1] = rng.choices(passages, k=rng.randrange(3))
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    same = docs[7][1]
    return docs + [(7, same), (7, same + " end"), (None, same), (None, None), (500, None), (501, ""), (502, " \n\x0b "), (503, same), (-1, "ä b " * 20), (504, "ä b " * 13)]


# A sketch with hardly any room calls every window repeated, which must not matter.
@pytest.mark.parametrize("cell_bits", [SMALL, 3, 24])
def test_kept_words_match_a_dictionary_of_windows(spark, cell_bits):
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit("other")).repartition(5)
    got = sorted((tuple(r) for r in remove_repeated_passages(df, cell_bits).collect()), key=str)
    assert got == plain(docs)


def test_long_text_and_no_documents(spark):
    # More than one batch of text, every window repeated by the next document.
    text = " ".join(map(str, np.random.default_rng(1).integers(0, 10**9, 500_000)))
    df = spark.createDataFrame([(1, text), (2, text), (3, "short")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, len(r.text)) for r in remove_repeated_passages(df, SMALL).collect()}
    assert got == {1: (500_000, 0, len(text)), 2: (500_000, 500_000, 0), 3: (1, 0, 5)}
    assert remove_repeated_passages(df.limit(0), SMALL).count() == 0


def test_stored_documents_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd_dir}/documents.parquet')")
    assert_same_rows(documents_without_repeats(spark, odd_dir), con, REPEATED_PASSAGES_SQL)
