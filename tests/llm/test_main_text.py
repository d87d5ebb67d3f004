import html
import re
import tracemalloc

import pytest

from claimguard.llm.main_text import Page, extract, extract_main_text, page_texts

# Made up for the test: pages with menus, adverts and reader comments around an article.
FRAME = (
    '<html><head><title>T</title><script>var a="</p><p>x";</script></head><body class="has-sidebar">'
    '<nav><a href="/">Menu</a></nav><div class="wrap sidebar-left"><div class="ad-box">Buy now</div>'
    '<div class="post-{n}"><h1>Title {n}</h1>{body}<div id="comments"><p>First! {noise}</p></div></div>'
    "</div><form>Name<input></form><footer>&copy; me</footer></body></html>"
)


def test_article_without_its_surroundings():
    page = FRAME.format(n=12, body="<p>One <b>t</b>wo&amp;&nbsp;three<br>four<p>five", noise="bla " * 200)
    assert extract(page, None) == "Title 12 One two& three four five"
    assert Page(page).best_path() == "html>body.has-sidebar>div.sidebar-left.wrap>div.post-N"


# Made up for the test, as are the pages below.
LONG = "A sentence of the article that goes on for a while. " * 8


@pytest.mark.parametrize(
    "body, expected",
    [
        (f"<article><h1>T</h1><p>Intro<section><p>{LONG}</section><p>End</article>", f"T Intro {LONG}End"),
        (f"<div class=x><h1>T</h1>Before<table><tr><td>{LONG}<td>b</table><p>After</div>", f"T Before {LONG}b After"),
        (f"<div class=a><h1>T</h1><p>{LONG}</div><div class=b><p>Rest</div>", f"T {LONG}Rest"),
        (f"<article class='share notice'><p>{LONG}</article><p>x", LONG),
        (f"<h1>T</h1><div class='related'><p>{LONG}</div>", f"T {LONG}"),
        (f"<header><h1>Site</h1></header><article><h2>T</h2><p>{LONG}</article>", f"T {LONG}"),
        (f"<article><header><h1>T</h1></header><p>{LONG}</article>", f"T {LONG}"),
        (f"<div class=sidebar><h1>About</h1><p>me</div><div class=text><p>{LONG}</div>", LONG),
        (f"<div><div class=site-header><h1>Site</h1></div><p>{LONG}</div>", LONG),
        (f"<p>{LONG}<span class=advert>Buy <span>now</span></span> on<p>z", f"{LONG}on z"),
        (f"<p>{LONG}<span class=advert>Buy<p>z", f"{LONG}z"),
        (f"<div class=cookieBanner>We use cookies</div><p>{LONG}", LONG),
        (f"<form id=page><div><h1>T</h1><p>{LONG}</div></form>", f"T {LONG}"),
        (f"<form>Name<input></form><ul><li class=ad>Buy<li>{LONG}</ul>", LONG),
        ("<html><head><title>x</title><p>No body tag", "No body tag"),
        ("<div id=comments><article>" + LONG + "</article></div><div class=post><p>Short</div>", "Short"),
    ],
)
def test_whole_article_and_nothing_else(body, expected):
    assert extract(body, None) == expected.strip()


def test_deep_nesting_takes_little_memory():
    tracemalloc.start()
    assert extract("<div class='a b'>" * 100_000 + "deep" + "</i></p></div>" * 100_000, None) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()


def test_hosts_agree_on_the_path(spark):
    side = "<div class=box>{}</div>"
    good = [(i, "http://h/x", FRAME.format(n=i, body="<p>" + "words " * 50, noise="").replace("<form>", side.format("side") + "<form>")) for i in range(5)]
    short = (9, "http://H/y", FRAME.format(n=9, body="<p>tiny", noise="").replace("<form>", side.format("side " * 90) + "<form>"))
    odd = [(20, None, None), (21, "http://h/z", ""), (22, "http://h/z", "plain <text"), (23, "http://h/", "<p>" * 5000 + "deep")]
    df = spark.createDataFrame(good + [short] + odd, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in extract_main_text(df).collect()}
    assert got[9]["text"] == "Title 9 tiny"
    assert got[0]["text"].startswith("Title 0 words") and "side" not in got[0]["text"]
    assert (got[20]["text"], got[20]["n_chars"], got[21]["text"]) == ("", 0, "")
    assert got[22]["text"].startswith("plain") and got[23]["text"] == "deep"
    assert extract_main_text(df.limit(0)).count() == 0


def test_articles_of_the_table(spark, sf001_dir):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001_dir}/pages.parquet").collect()}
    for r in page_texts(spark, sf001_dir).collect():
        body = re.search(r"<article>(.*?)(</article>|<footer>|$)", pages[r["page_id"]], re.S)[1]
        blocks = re.sub(r"</?b>", "", body)
        assert r["text"] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", blocks)).split())
