"""Main text of web pages, with each host's pages agreeing on where it is.

Every page names the container that seems to hold its article: menus, adverts,
reader comments and the like are set aside, and the container is the lowest one
around all prose that remains.  The answer is a path of tags and classes with
numbers generalised, such as ``html>body>div.post-N``.  Spark counts the answers
of each host, and the text is then taken from the host's winning path, so that
a page with a short article or a long box of unnamed extras follows its
neighbours.  A page without text at that path keeps its own answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimguard.llm.common import corpus_table, without, written
from claimguard.llm.url_rules import split_url

# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("title style script base link meta noscript template".split())
# Elements that an opening tag ends, if they are still open.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Never part of the article.
DROPPED = frozenset(
    "head title script style template noscript nav aside footer button select textarea iframe object svg math canvas "
    "audio video dialog menu".split()
)
# Elements whose text counts as prose however short it is.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre figcaption caption section article main".split())
LONG_BLOCK = 80
# Words of a class, id or role that name something other than the article.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs footer header login masthead menu "
    "modal nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# The same for parts that are often longer than the article.
LONG_PARTS = frozenset("comment comments consent cookie cookies disqus".split())
# Words that name an article.
ARTICLES = frozenset("article entry hentry post story".split())
NUMBER = re.compile(r"\d+")
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def _words(name: str) -> set[str]:
    """``cookieBanner-2`` gives cookie and banner."""
    return {w.lower() for w in WORD.findall(name)}


class _Element:
    """An open or closed element; sizes count the characters outside links."""

    __slots__ = tuple(
        "tag parent label words side lasting article in_article dropped owner "
        "size titles articles menus plain plain_articles".split()
    )

    def __init__(self, tag: str, parent: _Element | None, attrs: list):
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        classes = NUMBER.sub("N", ".".join(sorted(values.get("class", "").split()))).replace(">", "_")
        self.tag, self.parent = tag, parent
        self.label = tag + (f".{classes}" if classes else "")
        names = [_words(n) for v in values.values() for n in v.split()]
        self.words = set().union(*names)
        wrapper = tag in ("", "html", "body", "main")
        self.lasting = not wrapper and (tag == "form" or not LONG_PARTS.isdisjoint(self.words))
        self.side = self.lasting or not wrapper and (tag == "header" or not OTHER_PARTS.isdisjoint(self.words))
        named = any(n & ARTICLES and not n & (OTHER_PARTS | LONG_PARTS) for n in names)
        self.article = not self.lasting and tag not in INLINE and (tag in ("main", "article") or named)
        self.in_article = bool(parent) and (parent.in_article or parent.article)
        self.dropped = tag in DROPPED
        self.size = self.titles = self.articles = self.menus = self.plain = self.plain_articles = 0


class Page(HTMLParser):
    """A page's blocks of text with the element that each begins in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = _Element("", None, [])
        self.open = [self.top]
        self.open_tags: Counter[str] = Counter()
        self.elements = [self.top]
        self.blocks: list[tuple[str, _Element, int]] = []
        self.pieces: list[str] = []
        self.link, self.linked = False, 0
        self.muted: tuple[str, _Element] | None = None  # an advert or the like inside a line
        self.muted_depth = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._set_aside()

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((text, self.open[-1], max(0, len(text) - self.linked)))
            self.pieces, self.linked = [], 0

    def _close_last(self) -> None:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if self.muted and self.muted[1] is element:
            self.muted = None

    def _start_inline(self, tag: str, attrs: list) -> None:
        if tag == "a" and any(k == "href" for k, _ in attrs):
            self.link = True
        if self.muted:
            self.muted_depth += tag == self.muted[0]
        elif tag not in VOID and attrs and _Element(tag, None, attrs).side:
            self.muted, self.muted_depth = (tag, self.open[-1]), 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self._start_inline(tag, attrs)
            return
        self._end_block()
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close_last()
        if tag in VOID:
            return
        if self.open[-1].tag == "p":
            self._close_last()
        while self.open[-1].tag in ENDS.get(tag, ()):
            self._close_last()
        self.open.append(_Element(tag, self.open[-1], attrs))
        self.open_tags[tag] += 1
        self.elements.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes only void elements, which are never opened

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = False
            if self.muted and self.muted[0] == tag:
                self.muted_depth -= 1
                if not self.muted_depth:
                    self.muted = None
            return
        self._end_block()
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data: str) -> None:
        if self.muted:
            return
        self.pieces.append(data)
        if self.link:
            self.linked += len(data)

    def _is_title(self, e: _Element) -> bool:
        """Whether a header holds the article's title, not the site's name."""
        if "site" in e.words or e.menus or not e.titles or e.lasting:
            return False
        return e.in_article or (e.titles == self.top.titles and not self.top.articles)

    def _set_aside(self) -> None:
        """Mark what isn't part of the article as dropped.

        Elements whose names tell of other parts go, but not one that itself
        holds the article: it has an article inside where the rest of the page
        has none, or more text than the rest.
        """
        for e in self.elements[1:]:
            e.dropped |= e.parent.dropped
        for _, e, size in self.blocks:
            e.size += 0 if e.dropped else size
            e.plain = e.size
        for e in reversed(self.elements[1:]):
            p = e.parent
            p.size += e.size
            p.titles += e.titles + (e.tag == "h1" and not e.dropped)
            p.menus += e.menus + (e.tag == "nav")
            e.articles += e.article and not e.dropped and e.size > 0
            p.articles += e.articles
        named = []
        for e in self.elements:
            if e.side and (e.tag == "header" or "header" in e.words) and self._is_title(e):
                e.side = False
            e.owner = e if e.side or e.parent is None else e.parent.owner
            if e.owner is not e:
                e.owner.plain += e.plain
            e.owner.plain_articles += e.article and not e.dropped and e.size > 0
            if e.side and not e.dropped:
                named.append(e)
        text, articles = self.top.plain, self.top.plain_articles
        for e in sorted(named, key=lambda e: -e.size):  # an element comes before those inside it
            if e.parent.owner.dropped:
                e.dropped = True
            elif e.lasting:
                e.dropped = bool(articles) or not (e.titles or (e.articles and not text))
            elif bool(e.articles) != bool(articles):
                e.dropped = bool(articles) or not (e.titles or e.size > text)
            else:
                e.dropped = e.size <= text
            if not e.dropped:
                text, articles = text + e.plain, articles + e.plain_articles
        for e in self.elements[1:]:
            e.dropped |= e.parent.dropped

    def _container(self) -> _Element:
        """The lowest element around all prose of the article."""
        kept = [(e, size) for _, e, size in self.blocks if not e.dropped]
        prose = [e for e, size in kept if e.tag == "h1" or size >= LONG_BLOCK or (size and e.tag in PROSE)]
        article = {self.top: None}  # the outermost article around each element
        for e in self.elements[1:]:
            article[e] = article[e.parent] or (e if e.tag in ("main", "article") else None)
        found = {article[e] for e in prose if e.tag == "h1"} or {article[e] for e in prose} - {None}
        if len(found) == 1 and None not in found:  # one article, and no title outside it
            prose = [e for e in prose if article[e] in found]
        ends = prose or [e for e, _ in kept]
        inside = Counter(ends)
        at = self.top
        for e in reversed(self.elements[1:]):
            if ends and inside[e] == len(ends):
                at = e
                break
            inside[e.parent] += inside[e]
        while at.tag in PROSE and at.tag not in ("section", "article", "main", "td"):
            at = at.parent  # a lone paragraph is no container
        return at

    def best_path(self) -> str:
        """Path of the container that holds the article."""
        labels, e = [], self._container()
        while e.parent:
            labels.append(e.label)
            e = e.parent
        return ">".join(reversed(labels))

    def text(self, path: str) -> str:
        """The article's text inside elements at ``path``; empty if there is none."""
        labels = path.split(">") if path else []
        reached = {self.top: 0}  # elements on the path, with the labels matched so far
        for e in self.elements[1:]:
            n = reached.get(e.parent)
            if n is not None and (n == len(labels) or labels[n] == e.label):
                reached[e] = min(n + 1, len(labels))
        return " ".join(t for t, e, _ in self.blocks if not e.dropped and reached.get(e) == len(labels))


def extract(html: str | None, path: str | None) -> str:
    """The main text of a page, from ``path`` if it has text there."""
    page = Page(html or "")
    return (page.text(path) if path else "") or page.text(page.best_path())


@F.pandas_udf(StringType())
def _best_paths(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(lambda h: Page(h or "").best_path(), na_action=None)


@F.pandas_udf(StringType())
def _texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for html, paths in batches:
        yield pd.Series([extract(h, None if pd.isna(p) else p) for h, p in zip(html, paths)], dtype=object)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the path that most pages of a host name, the first by name among equals.

    Pages without any text do not vote.
    """
    host, _ = split_url(F.col("url"))
    votes = pages.select(host.alias("host"), _best_paths("html").alias("path")).groupBy("host", "path").agg(F.count("*").alias("n"))
    # No filter on the path here: Spark would move it below the grouping and parse every page twice.
    ranked = F.when(F.col("path") != "", F.struct((-F.col("n")).alias("n"), "path"))
    return votes.groupBy("host").agg(F.min_by("path", ranked).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each ``html``, and ``n_chars``, its code points.

    Needs ``url`` and ``html``.  White space inside a block becomes one blank,
    and blocks are joined by one.  Without html or without an article the text
    is empty; pages without a host vote together.  Columns named ``text`` or
    ``n_chars`` are replaced.
    """
    kept = without(pages, ["text", "n_chars"])
    # Written first, so that Spark knows its size: a small one is broadcast and the html stays where it is.
    paths = written(host_paths(pages), "host_paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    host, _ = split_url(F.col("url"))
    found = pages.withColumn("_host", host).join(paths, "_host", "left").select(*kept, _texts("html", "_path").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
