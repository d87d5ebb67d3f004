"""Removes passages that documents repeat from one another.

A window is 13 consecutive words.  Every word goes that lies in a window which
a document with a smaller id has as well, so the first document keeps a shared
passage and the others lose it, wherever it stands in them.

Most windows occur once, and grouping them all would move more bytes than the
texts have.  A first pass counts windows in count-min sketches, one for each
batch of texts, whose sum may count too many but never too few.  Only windows
that the sum calls repeated are grouped, by exact 128-bit digests, so windows
that it calls repeated by mistake change nothing.

The sketch has a fixed size, whatever the corpus has: past a few hundred million
different windows it lets more and more of the others through, and the exact
grouping does their work.  ``cell_bits`` widens it where executors have the memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table, shuffles_removed, written

WINDOW = 13
# Each of the sketch's two rows has two to this power counters.  A counter has two
# bits, "seen" and "seen again", as nothing above two matters.
CELL_BITS = 28
# A sketch travels in slices of so many counters.
SLICE = 1 << 23
# Texts are hashed in batches of about this size, windows are counted in batches of this number.
BATCH_BYTES = 1_000_000
BATCH_WINDOWS = 4_000_000
# The digest of letters or words is a polynomial modulo 2^64 in one of these odd
# numbers, whose coefficients are random numbers for the letters; two make 128 bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "u8")
LETTERS = np.random.default_rng(13).integers(0, 1 << 64, (2, 256), "u8", endpoint=False)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS r, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
  SELECT r, doc_id, i, array_to_string(words[i:i + 12], ' ') AS w FROM (SELECT *, unnest(range(1, len(words) - 11)) AS i FROM texts)
), later AS (
  SELECT r, i FROM (SELECT *, min(doc_id) OVER (PARTITION BY w) AS first FROM windows) WHERE doc_id > first
), removed AS (
  SELECT r, list(DISTINCT p) AS places FROM (SELECT r, unnest(range(i, i + 13)) AS p FROM later) GROUP BY r
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
       sha256(array_to_string(list_filter(words, lambda w, i: places IS NULL OR NOT list_contains(places, i)), ' ')) AS kept_sha256
FROM texts LEFT JOIN removed USING (r)
"""


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """128-bit digests of the words of some texts, and how many words each text has."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(texts.buffers()[2] or b"", "u1")[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = np.append(~SPACE[letters], False)
    starts = inside & ~np.roll(inside, 1)
    # A word ends with its text, even if the next text starts with a letter.
    starts[ends] = inside[ends]
    starts = starts[:-1]
    first = np.flatnonzero(starts[inside[:-1]])
    letters = letters[inside[:-1]]
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    digests = np.zeros((len(first), 2), "u8")
    for half in range(2) if len(first) else ():
        powers = np.cumprod(np.full(lengths.max(), MIX[half]))
        digests[:, half] = np.add.reduceat(LETTERS[half][letters] * powers[place], first)
    return digests, np.diff(np.append(0, np.cumsum(starts))[ends])


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """128-bit digests of all windows of some texts, and the number of the text each is from."""
    words, counts = _words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    n = max(len(words) - WINDOW + 1, 0)
    # Two words, then four and eight, and 13 = 8 + 4 + 1.
    two = words[:-1] * MIX + words[1:]
    four = two[:-2] * MIX**2 + two[2:]
    eight = four[:-4] * MIX**4 + four[4:]
    digests = (eight[:n] * MIX**4 + four[8 : 8 + n]) * MIX + words[12:]
    whole = text[:n] == text[WINDOW - 1 :]
    return digests[whole], text[:n][whole]


def _batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size (one text at least)."""
    for part in parts:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(zero_copy_only=False), dtype="i8")
        cuts = [0, *np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1, part.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield part.slice(start, end - start)


# ---------------------------------------------------------------- counting


def _slices(bits: int) -> int:
    return max((1 << bits) // SLICE, 1)


def _cells(digests: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counters of some windows in a row of the sketch, by the upper bits of their digests."""
    return (digests[:, row] >> np.uint64(64 - bits)).astype("i8")


def _sketched(digests: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The sketch of some windows, by slices: bitmaps of counters above zero and above one."""
    rows = []
    for row in range(2):
        cell = np.sort(_cells(digests, row, bits))
        again = cell[1:][cell[1:] == cell[:-1]]
        for number in range(_slices(bits)):
            of_slice = [c[slice(*np.searchsorted(c, [number * SLICE, (number + 1) * SLICE]))] - number * SLICE for c in (cell, again)]
            if len(of_slice[0]):
                rows.append((row * _slices(bits) + number, *(_packed(_bitmap(c)) for c in of_slice)))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["slice", "seen", "again"])


def _bitmap(cells: np.ndarray) -> np.ndarray:
    """Sorted cells as the bits of a slice."""
    bits = np.zeros(SLICE // 8, "u1")
    if len(cells):
        byte = cells >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        bits[byte[first]] = np.bitwise_or.reduceat((1 << (cells & 7)).astype("u1"), first)
    return bits


def _packed(bits: np.ndarray) -> bytes:
    return pa.compress(bits.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, SLICE // 8, codec="zstd", asbytes=True), "u1")


def repeated_cells(texts: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch: a bitmap of counters above one for each of its rows."""

    def count(parts):
        waiting, n = [], 0
        for rows in _batches(parts):
            waiting.append(_windows(rows["text"])[0])
            n += len(waiting[-1])
            if n >= BATCH_WINDOWS:
                yield from _sketched(np.concatenate(waiting), bits)
                waiting, n = [], 0
        if n:
            yield from _sketched(np.concatenate(waiting), bits)

    def merge(parts):
        merged = {}
        for part in parts:
            for number, seen, again in zip(*(part[c].to_pylist() for c in ("slice", "seen", "again"))):
                have = merged.setdefault(number, np.zeros((2, SLICE // 8), "u1"))
                seen = _unpacked(seen)
                have[1] |= _unpacked(again) | (have[0] & seen)
                have[0] |= seen
        for number, (_, again) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([_packed(again)], pa.binary())], ["slice", "again"])

    slices = _slices(bits)
    sketches = texts.select("text").mapInArrow(count, "slice int, seen binary, again binary")
    total = np.zeros((2 * slices, SLICE // 8), "u1")
    # One bit for each counter reaches the driver, however large the corpus is.
    with shuffles_removed(texts.sparkSession):
        for part in sketches.repartition(2 * slices, "slice").mapInArrow(merge, "slice int, again binary").collect():
            total[part["slice"]] = _unpacked(part["again"])
    return total.reshape(2, -1)


def _maybe_repeated(digests: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Places of the windows that the sketch calls repeated."""
    found = np.arange(len(digests))
    for row in range(2):
        cell = _cells(digests[found], row, bits)
        found = found[(sketch[row][cell >> 3] >> (cell & 7).astype("u1") & 1).astype(bool)]
    return found


# ---------------------------------------------------------------- removal


def _suspects(docs: DataFrame, sketch: Broadcast, bits: int) -> DataFrame:
    """``a, b, doc_id, part``: digests of the windows that the sketch calls repeated, with their documents."""

    def find(parts):
        for rows in _batches(parts):
            digests, text = _windows(rows["text"])
            found = _maybe_repeated(digests, sketch.value, bits)
            a, b = np.ascontiguousarray(digests[found].T).view("i8")
            text = pa.array(text[found])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), rows["doc_id"].take(text), rows["part"].take(text)], ["a", "b", "doc_id", "part"])

    return docs.filter("doc_id IS NOT NULL").mapInArrow(find, "a long, b long, doc_id long, part int")


def _without_passages(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _batches(parts):
        # Bytes split at the same white space as the digests do.
        texts = [t.split() if t else [] for t in rows["text"].cast(pa.binary()).to_pylist()]
        digests, text = _windows(rows["text"])
        starts = np.searchsorted(text, np.arange(len(texts) + 1))
        kept, removed = [], []
        for i, (words, repeated) in enumerate(zip(texts, rows["repeated"])):
            gone = np.zeros(len(words) + 1, "i8")
            if repeated.is_valid:
                window = np.flatnonzero(np.isin(digests[starts[i] : starts[i + 1], 0].view("i8"), repeated.values.to_numpy()))
                gone[window] += 1
                gone[window + WINDOW] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            kept.append(b" ".join(w for w, g in zip(words, gone) if not g) if gone.any() else b" ".join(words))
            removed.append(int(gone.sum()))
        columns = [rows["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: the words each document keeps, joined by blanks.

    ``docs`` has ``doc_id`` and ``text``.  Null and blank texts have no words,
    texts under 13 words no windows.  A null id is neither smaller nor larger than
    another, so such documents keep all words and take none from others.  So do
    documents of one id among each other.
    """
    # Documents with one id and many texts are spread by their texts.
    texts = docs.select("doc_id", "text", F.hash("text").alias("part"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts, cell_bits))
    suspects = _suspects(texts, sketch, cell_bits)
    shared = written(
        suspects.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last"), "shared"
    )
    repeated = written(
        suspects.join(shared, ["a", "b"]).filter("doc_id > first").groupBy("doc_id", "part").agg(F.collect_set("a").alias("repeated")), "repeated"
    )
    return (
        texts.join(repeated, ["doc_id", "part"], "left")
        .select("doc_id", "text", "repeated")
        .mapInArrow(_without_passages, "doc_id long, text string, n_words long, n_removed long")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for all documents."""
    kept = remove_repeated_passages(corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
