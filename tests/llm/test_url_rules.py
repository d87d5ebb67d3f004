import fnmatch
import random

import duckdb
import pytest

from claimguard.llm.url_rules import URL_VERDICTS_SQL, GlobAutomaton, UrlRule, judge_urls, url_verdicts
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_verdicts_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{path}/pages.parquet')")
    assert_same_rows(url_verdicts(spark, path), con, URL_VERDICTS_SQL)


def test_automaton_agrees_with_fnmatch_over_several_words():
    rng = random.Random(1)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    globs = [draw("abc*?", 9) for _ in range(60)]
    texts = [draw("abc", 12) for _ in range(400)]
    automaton = GlobAutomaton(globs)
    assert automaton.words > 2
    want = [next((i for i, g in enumerate(globs) if fnmatch.fnmatchcase(t, g)), -1) for t in texts]
    assert automaton.first_match(texts).tolist() == want


def test_single_star_stops_at_slash_and_backslash_is_literal():
    assert GlobAutomaton(["*.com/x"]).first_match([".a.com/x", ".a/b.com/x", ".com/x"]).tolist() == [0, -1, 0]
    assert GlobAutomaton(["a\\*b"]).first_match(["a*b", "acb"]).tolist() == [0, -1]
    assert GlobAutomaton([]).first_match(["a", ""]).tolist() == [-1, -1]


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?x=/fr/", "http://a.net", "http://net/es/é",
            "x://evil.org/.com/", "http://examplexcom/", "http://a.com/" + "y" * 200_000, "http://h.com#/fr/"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(df).collect()}
    assert [rows[i]["rule"] for i in range(len(urls))] == [
        None, None, None, None, "www.example.com/en/", None, "net/es/", None, None, "com/", None]
    assert rows[4]["host"] == "www.example.com" and rows[4]["path"] == "/en/a"
    assert rows[6]["verdict"] == "block" and rows[0]["verdict"] == "allow"
    assert judge_urls(df.limit(0)).count() == 0
    assert {r["verdict"] for r in judge_urls(df, (UrlRule("com", "/", "allow"),), "block").collect()} == {"allow", "block"}
