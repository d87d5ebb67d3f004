"""URL filtering with all rules simulated at once.

Rules are glob patterns over the canonical form of a URL, a dot followed by
host and path: ``*`` stands for any run without a slash, ``**`` for any run,
``?`` for one character and a backslash takes the next character literally.

All patterns together form one automaton whose states are bits packed into
64-bit words (Shift-And).  One character moves every pattern of every URL in a
batch by a shift, two masks and an OR, so the cost per character depends on
the number of words, not on how the rules look.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table, without

ONE = np.uint64(1)
TOP = np.uint64(63)
SLASH = ord("/")
# Words of automaton state that a batch of URLs may hold at once (32 MB).
STATE_WORDS = 4_000_000


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        literal = "".join("\\" + c if c in "*?\\" else c for c in self.name)
        return f"*.{literal}**"


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)
DEFAULT_VERDICT = "allow"

URL_VERDICTS_SQL = r"""
WITH cut AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), hosts AS (
  SELECT page_id, rest, regexp_extract(rest, '^[^/?#]*') AS raw FROM cut
), parts AS (
  SELECT page_id,
         translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(substr(rest, length(raw) + 1), '^[^?#]*') AS path
  FROM hosts
), rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT p.page_id, p.host, p.path,
       (SELECT r.host || r.path FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM parts p
"""


class GlobAutomaton:
    """Matches many glob patterns against whole strings, a batch at a time."""

    def __init__(self, globs: list[str]):
        steps = []  # per state: bytes that enter it (none for a start), bytes that keep it
        self.starts, self.ends = [], []
        for glob in globs:
            self.starts.append(len(steps))
            steps.append([None, None])
            raw, i = glob.encode(), 0
            while i < len(raw):
                c = raw[i : i + 1]
                if c == b"*":
                    wide = raw[i + 1 : i + 2] == b"*"
                    steps[-1][1] = "any" if wide or steps[-1][1] == "any" else "name"
                    i += 1 + wide
                    continue
                if c == b"\\" and i + 1 < len(raw):
                    i += 1
                    steps.append([raw[i], None])
                else:
                    steps.append(["any" if c == b"?" else raw[i], None])
                i += 1
            self.ends.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.enter = np.zeros((self.words, 256), np.uint64)
        self.stay = np.zeros((self.words, 256), np.uint64)
        self.first = np.zeros(self.words, np.uint64)
        for state, (enter, stay) in enumerate(steps):
            word, bit = state // 64, ONE << np.uint64(state % 64)
            if enter == "any":
                self.enter[word] |= bit
            elif enter is not None:
                self.enter[word, enter] |= bit
            if stay is not None:
                self.stay[word] |= bit
                if stay == "name":
                    self.stay[word, SLASH] &= ~bit
        for state in self.starts:
            self.first[state // 64] |= ONE << np.uint64(state % 64)

    def first_match(self, texts: list[str]) -> np.ndarray:
        """Index of the first pattern that matches each text, or -1."""
        out = np.full(len(texts), -1, np.int32)
        size = max(1, STATE_WORDS // self.words)
        for at in range(0, len(texts), size):
            out[at : at + size] = self._run([t.encode() for t in texts[at : at + size]])
        return out

    def _run(self, raw: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(-lengths, kind="stable")  # running texts stay in front
        offsets = (np.cumsum(lengths) - lengths)[order]
        chars = np.frombuffer(b"".join(raw), np.uint8)
        running = len(raw) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        state = np.repeat(self.first[:, None], len(raw), axis=1)
        for i, n in enumerate(running):
            now, c = state[:, :n], chars[offsets[:n] + i]
            moved = now << ONE
            moved[1:] |= now[:-1] >> TOP
            state[:, :n] = (moved & self.enter[:, c]) | (now & self.stay[:, c])
        found = np.full(len(raw), -1, np.int32)
        for k in reversed(range(len(self.ends))):
            end = self.ends[k]
            found[order[(state[end // 64] >> np.uint64(end % 64)) & ONE == ONE]] = k
        return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    The longest matching rule decides, the earlier one among equally long.
    Without a match ``rule`` is null and ``verdict`` the default; so it is for
    a null or malformed URL.  Input columns with these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = [r.glob for r in ranked]

    @F.pandas_udf("int")
    def match(urls: pd.Series) -> pd.Series:
        return pd.Series(GlobAutomaton(globs).first_match(urls.tolist()))

    host, path = split_url(F.col("url"))
    kept = without(pages, ["host", "path", "rule", "verdict"])
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    hit = parts.withColumn("hit", match(F.concat(F.lit("."), "host", "path")))
    pick = lambda values: F.get(F.array(*map(F.lit, values)).cast("array<string>"), F.col("hit"))
    return hit.select(
        *kept, "host", "path",
        pick([r.name for r in ranked]).alias("rule"),
        F.coalesce(pick([r.verdict for r in ranked]), F.lit(default)).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their URL."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
