"""Near-duplicate documents by weighted samples of their five-word shingles.

A text is a weighted set: each run of five words counts as often as it occurs,
a little less if many documents hold it.  Two texts are near duplicates if the
weighted Jaccard similarity of these sets (shared weight by total weight) is
0.8 or more.

1. One pass counts in how many documents each shingle occurs, in a table of
   fixed size.  It tells common shingles from rare ones, which is all that the
   weights use, and its error stays the same share of the documents however
   many there are.
2. Improved consistent weighted sampling draws samples from each text such
   that two texts draw the same one with a probability equal to their
   similarity.  Three samples form a band; texts that agree in a band meet.
3. The texts of a group that met are compared in one task, each with all others, by
   their full texts.  Only links that hold its similar texts together come out.
4. Groups with too many texts or words for one task are joined where they overlap,
   and each text is compared with the most central one.  It is then sampled anew
   by what sets it apart from that text, mostly its own edits, and the third step
   is repeated with these samples: a variant and its later revision meet again.
5. Linked texts form a class.  Equal texts are one text all along, so a text
   copied a million times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table, finished, without, written
from claimguard.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the limit meets in one band at least with a probability of 99.996 %.
BANDS, BAND_SAMPLES = 14, 3

# Cells of the frequency table, twice over; each cell sums up several shingles.
CELLS = 1 << 18
CHUNK = 1 << 14
# Shingles in more than this share of all documents weigh less, down to
# LEAST_WEIGHT for one that is in every document.
COMMON_SHARE = 0.01
LEAST_WEIGHT = 0.75

# Words handled at once; keeps arrays inside the processor's cache.
BLOCK_WORDS = 100_000
# Groups of up to so many texts and words are compared in one task.
GROUP_TEXTS, GROUP_WORDS = 2000, 1 << 20
# Texts of a larger group compared with one copy of its central text.
MEMBERS_PER_TASK = 500
# So few texts are compared pair by pair, however long they are.
FEW = 8
# Shingles that more texts of a group share are added up by a matrix product, so many at once.
SHARED_BY_FEW, COLUMNS = 16, 1024

_rng = np.random.default_rng(20)
_ODD = _rng.integers(1, 1 << 63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAMMA = _rng.gamma(2.0, size=1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_rng.gamma(2.0, size=1 << 16)).astype(np.float32)
_LOW = np.uint64(0xFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """The words of a text as an array of 64-bit hashes; a null text has none."""
    words = F.split(F.coalesce(text, F.lit("")), "[ \t\n\x0b\f\r]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several texts: 44-bit hashes, how often they occur, where each text begins.

    ``words`` holds the word hashes of all texts, ``ends`` where each text
    ends.  A text of fewer than five words is one shingle, and so is an empty
    one, so every text has at least one.
    """
    counts = np.diff(ends, prepend=0)
    short = np.flatnonzero(counts < SHINGLE_WORDS)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(rolled)]
    text = np.repeat(np.arange(len(ends)), counts)[: len(rolled)]
    inside = np.arange(len(rolled)) + SHINGLE_WORDS <= ends[text] if len(rolled) else np.zeros(0, bool)
    tiny = [hash((int(counts[i]), *words[ends[i] - counts[i] : ends[i]].tolist())) & (2**64 - 1) for i in short]
    hashes = np.concatenate([_mix(rolled[inside]), np.array(tiny, np.uint64)]) >> np.uint64(20)
    owner = np.concatenate([text[inside], short]).astype(np.uint64)
    keys = np.sort((owner << np.uint64(44)) | hashes)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    times = np.diff(first, append=len(keys))
    distinct = keys[first]
    starts = np.searchsorted(distinct, np.arange(len(ends), dtype=np.uint64) << np.uint64(44))
    return distinct & np.uint64((1 << 44) - 1), times, starts


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(CELLS - 1), (hashes >> np.uint64(20)) & np.uint64(CELLS - 1)


def _blocks(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and text ends of slices of about BLOCK_WORDS words."""
    offsets = np.asarray(column.offsets).astype(np.int64)
    values = np.asarray(column.values).view(np.uint64)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_WORDS, side="right")) - 1)
        stop = min(stop, row + (1 << 19), len(column))
        yield row, values[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        for _, words, ends in _blocks(batch.column("words")):
            for row, cells in zip(table, _cells(shingles(words, ends)[0])):
                row += np.bincount(cells.astype(np.int64), minlength=CELLS)
    chunks = table.reshape(-1, CHUNK)
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(len(chunks)), pa.int32()), "counts": [c.tobytes() for c in chunks]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch["chunk"], batch["counts"]):
            sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
    yield pd.DataFrame({"chunk": list(sums), "counts": [c.tobytes() for c in sums.values()]})


def common_shingle_weights(words: DataFrame) -> np.ndarray:
    """Log weight by table cell, from all documents; the table's size is fixed (2 MB)."""
    schema = "chunk int, counts binary"
    parts = 2 * CELLS // CHUNK
    summed = words.select("words").mapInArrow(_count, schema).repartition(parts, "chunk").mapInPandas(_add_up, schema)
    table = np.zeros((2 * CELLS // CHUNK, CHUNK))
    for r in summed.collect():
        table[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    share = table.reshape(2, CELLS) / max(1, words.count())
    rarity = np.log(np.clip(share, COMMON_SHARE, 1.0)) / np.log(COMMON_SHARE)
    return np.log(LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity).astype(np.float32)


def _log_weights(hashes: np.ndarray, times: np.ndarray, table: np.ndarray) -> np.ndarray:
    one, two = _cells(hashes)
    return np.log(times.astype(np.float32)) + np.maximum(table[0][one], table[1][two])


def _draw(hashes: np.ndarray, odd: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    """What each shingle offers for a sample: the smallest wins, and its lower half names the sample.

    Gamma and uniform variates are looked up by the bits of a shingle's hash.
    """
    x = hashes * odd
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    r = _GAMMA[x & _LOW]
    beta = ((x >> np.uint64(16)) & _LOW).astype(np.float32) / np.float32(65536)
    level = np.floor(log_weight / r + beta)
    rank = _LOG_GAMMA[(x >> np.uint64(32)) & _LOW] - r * (level - beta + 1)
    name = (x + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((rank + np.float32(256)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | name


def weighted_samples(hashes: np.ndarray, log_weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys by text."""
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for k, odd in enumerate(_ODD):
        won = np.minimum.reduceat(_draw(hashes, odd, log_weight), starts) & np.uint64(0xFFFFFFFF)
        band = k // BAND_SAMPLES
        bands[:, band] = _mix(bands[:, band] + won + np.uint64(k + 1))
    return bands


def _sign(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = []
        for _, words, ends in _blocks(batch.column("words")):
            hashes, times, starts = shingles(words, ends)
            signed.append(weighted_samples(hashes, _log_weights(hashes, times, table), starts))
        flat = np.concatenate(signed).view(np.int64) if signed else np.zeros((0, BANDS), np.int64)
        bands = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, BANDS, dtype=np.int32), flat.ravel())
        size = pa.array(np.diff(np.asarray(batch.column("words").offsets)), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), bands, size], ["doc_id", "text_key", "bands", "size"]
        )


def _difference_bands(own: np.ndarray, weight: np.ndarray, other: np.ndarray, other_weight: np.ndarray, similar: bool) -> np.ndarray:
    """Single samples of what sets a text apart from another one; none if nothing does.

    What the text has more counts always, what it lacks only in every second
    sample and only if the two are ``similar``: all texts lack most of a long one.
    """
    both = np.union1d(own, other)
    more = np.zeros(len(both), np.float32)
    more[np.searchsorted(both, own)] = weight
    more[np.searchsorted(both, other)] -= other_weight
    bands = np.zeros((2, len(_ODD)), np.uint64)
    kinds = [more > 0, (more != 0) if similar else more > 0]
    for kind, at in enumerate(map(np.flatnonzero, kinds)):
        if len(at):
            keys = _mix(both[at] * np.uint64(2) + (more[at] > 0))
            won = _draw(keys, _ODD[:, None], np.log(np.abs(more[at]))).min(1) & np.uint64(0xFFFFFFFF)
            bands[kind] = _mix(won + np.arange(1, len(_ODD) + 1, dtype=np.uint64))
    if not bands.any():
        return bands[0, :0].view(np.int64)
    # A text that only lacks something is found by that alone.
    bands[0] = np.where(bands[0] == 0, bands[1], bands[0])
    bands[0, 1::2] = bands[1, 1::2]
    return bands[0].view(np.int64)


def _shared_weight(hashes: np.ndarray, times: np.ndarray, weights: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The weight that each two of ``n`` texts share, above the diagonal.

    A shingle counts as often as both texts have it, so its first, second and
    further occurrences are shared one by one.
    """
    row = np.repeat(np.arange(len(hashes)), times)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    shingle = hashes[row] | (nth.astype(np.uint64) << np.uint64(44))
    order = np.argsort(shingle, kind="stable")
    shingle, text, weight = shingle[order], text[row[order]], weights[row[order]].astype(np.float64)
    first = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]))
    holders = np.diff(first, append=len(shingle))
    many = np.repeat(holders > SHARED_BY_FEW, holders)
    shared = np.zeros(n * n)
    for apart in range(1, min(n, SHARED_BY_FEW)):
        at = np.flatnonzero((shingle[apart:] == shingle[:-apart]) & ~many[apart:])
        if not len(at):
            break
        shared += np.bincount(text[at] * n + text[at + apart], weight[at], n * n)
    shared = shared.reshape(n, n)
    column = np.repeat(np.cumsum(holders > SHARED_BY_FEW) - 1, holders)[many]
    text, weight = text[many], np.sqrt(weight[many])
    for begin in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        held = np.zeros((n, COLUMNS))
        held[text[a:b], column[a:b] - begin] = weight[a:b]
        shared += held @ held.T
    return np.triu(shared, 1)


def similar_groups(words: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each of several texts the first one that it is linked with, directly or through others."""
    n = len(ends)
    hashes, times, starts = shingles(words, ends)
    text = np.repeat(np.arange(n), np.diff(starts, append=len(hashes)))
    weights = np.exp(_log_weights(hashes, np.ones(len(hashes)), table))
    total = np.bincount(text, weights * times, n)
    shared = _shared_weight(hashes, times, weights, text, n)
    # Shared by total weight, with the total as the sum of both less what they share.
    least = SIMILARITY - 1e-6
    shared *= 1 + least
    linked = shared >= least * np.add.outer(total, total)
    linked |= linked.T
    found = np.full(n, -1)
    for i in range(n):
        reached = np.array([i]) if found[i] < 0 else found[:0]
        while len(reached):
            found[reached] = i
            reached = np.flatnonzero(linked[reached].any(0) & (found < 0))
    return found


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Text keys, word hashes and text ends of each group; its rows follow each other."""
    group, names, words, counts = None, [], [], []
    for batch in batches:
        keys, column = np.asarray(batch.column("key")), batch.column("words")
        offsets, values = np.asarray(column.offsets).astype(np.int64), np.asarray(column.values).view(np.uint64)
        begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        for a, b in zip(begins, np.append(begins[1:], len(keys))):
            if names and keys[a] != group:
                yield names, np.concatenate(words), np.cumsum(np.concatenate(counts))
                names, words, counts = [], [], []
            group = keys[a]
            names += batch.column("text_key")[a:b].to_pylist()
            words.append(values[offsets[a] : offsets[b]].copy())
            counts.append(np.diff(offsets[a : b + 1]))
    if names:
        yield names, np.concatenate(words), np.cumsum(np.concatenate(counts))


def _link(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for names, words, ends in _groups(batches):
        first = similar_groups(words, ends, table)
        linked = np.flatnonzero(first != np.arange(len(first)))
        if len(linked):
            ends_of_links = [[names[i] for i in linked], [names[i] for i in first[linked]]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in ends_of_links], ["src", "dst"])


def _similar(batches: Iterator[pa.RecordBatch], table: np.ndarray, differences: bool) -> Iterator[pa.RecordBatch]:
    """Compare each text with the first of its group, which comes right before the group's members."""
    first = None
    for batch in batches:
        members, groups, similarity, apart, size = [], batch.column("leader").to_pylist(), [], [], []
        keys, column = batch.column("text_key").to_pylist(), batch.column("words")
        for row, words, ends in _blocks(column):
            hashes, times, starts = shingles(words, ends)
            weights = np.exp(_log_weights(hashes, times, table))
            stops = np.append(starts[1:], len(hashes))
            for i, (a, b) in enumerate(zip(starts, stops)):
                own, weight = hashes[a:b], weights[a:b]
                if keys[row + i] == groups[row + i]:
                    first = own.copy(), weight.copy()
                    continue
                at = np.minimum(np.searchsorted(first[0], own), len(first[0]) - 1)
                shared = np.minimum(weight, first[1][at])[first[0][at] == own].sum()
                members.append(row + i)
                similarity.append(float(shared / (weight.sum() + first[1].sum() - shared)))
                if differences:
                    # Half as near as near duplicates: what links one of them may still be similar to both.
                    apart.append(_difference_bands(own, weight, *first, similarity[-1] >= 2 * SIMILARITY - 1))
                    size.append(int(ends[i] - (ends[i - 1] if i else 0)))
        columns = {
            "text_key": pa.array([keys[i] for i in members], pa.binary()),
            "leader": pa.array([groups[i] for i in members], pa.binary()),
            "similarity": pa.array(similarity, pa.float64()),
        }
        if differences:
            columns |= {"bands": pa.array(apart, pa.list_(pa.int64())), "size": pa.array(size, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def _compare(pairs: DataFrame, texts: DataFrame, table: np.ndarray, differences: bool = False) -> DataFrame:
    """``text_key, leader, similarity, same`` for pairs of text keys, by their full texts.

    ``pairs`` has ``text_key, leader`` and ``n``, the size of the group in which they met.
    With ``differences`` also ``bands``, samples of how the text differs from the leader, and its ``size`` in words.
    """
    schema = "text_key binary, leader binary, similarity double" + ", bands array<long>, size long" * differences
    salted = pairs.withColumn("part", F.pmod(F.xxhash64("text_key"), F.ceil(F.col("n") / MEMBERS_PER_TASK)))
    leaders = salted.select("leader", "part").distinct().select(F.col("leader").alias("text_key"), "leader", "part")
    wanted = salted.select("text_key", "leader", "part").unionByName(leaders)
    return (
        wanted.join(texts, "text_key")
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", F.col("text_key") != F.col("leader"))
        .select("text_key", "leader", word_hashes(F.col("text")).alias("words"))
        .mapInArrow(partial(_similar, table=table, differences=differences), schema)
        .withColumn("same", F.col("similarity") >= SIMILARITY - 1e-6)
    )


def _pairs(met: DataFrame, few: int) -> DataFrame:
    """``text_key, leader, n``: each text with the first of its group, and in groups of up to ``few`` texts with all others."""
    small = met.filter(F.col("n") <= few).groupBy("band", "key").agg(F.sort_array(F.collect_set("text_key")).alias("texts"))
    others = small.select("texts", F.posexplode("texts").alias("place", "leader")).select(
        F.explode(F.slice("texts", F.col("place") + 2, F.lit(few))).alias("text_key"), "leader", F.lit(few).cast("long").alias("n")
    )
    return met.select("text_key", "leader", "n").union(others).groupBy("text_key", "leader").agg(F.max("n").alias("n"))


def _meetings(signed: DataFrame) -> DataFrame:
    """``text_key, band, key, n, words``: texts that agree in a band, with the number and words of their group.

    Of groups with the same texts only one is kept.
    """
    rows = signed.select("text_key", "size", F.posexplode("bands").alias("band", "key"))
    members = [F.bit_xor(F.xxhash64(F.lit(i), "text_key")).alias(f"members_{i}") for i in range(2)]
    groups = rows.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("size").alias("words"), *members).filter("n > 1")
    named = groups.groupBy("n", "words", "members_0", "members_1").agg(F.min(F.struct("band", "key")).alias("group"))
    return rows.join(named.select("group.*", "n", "words"), ["band", "key"]).select("text_key", "band", "key", "n", "words")


def _compare_groups(met: DataFrame, texts: DataFrame, table: np.ndarray) -> DataFrame:
    """``src, dst``: links that hold the similar texts of each group together."""
    return (
        met.select("key", "text_key")
        .join(texts, "text_key")
        .repartition("key")
        .sortWithinPartitions("key")
        .select("key", "text_key", word_hashes(F.col("text")).alias("words"))
        .mapInArrow(partial(_link, table=table), "src binary, dst binary")
    )


def _around_centres(large: DataFrame) -> DataFrame:
    """``band, key, text_key, leader, n``: texts of large groups, each with the central text of all that overlap."""
    firsts = large.groupBy("band", "key").agg(F.min("text_key").alias("dst"))
    families = connected_components(large.join(firsts, ["band", "key"]).select(F.col("text_key").alias("src"), "dst"))
    # The text that agrees with most others has the fewest edits of its own.
    members = large.groupBy("text_key").agg(F.sum("n").alias("met")).join(families.withColumnRenamed("node", "text_key"), "text_key")
    centres = members.groupBy("component").agg(
        F.max_by("text_key", F.struct("met", "text_key")).alias("leader"), F.count("*").alias("size")
    )
    centred = members.join(centres, "component").filter(F.col("text_key") != F.col("leader")).select("text_key", "leader", "size")
    return large.join(centred, "text_key").select(
        "band", "key", "text_key", "leader", F.when(F.col("n") > FEW, F.col("size")).otherwise(F.col("n")).alias("n")
    )


def _links(signed: DataFrame, documents: DataFrame, table: np.ndarray) -> DataFrame | None:
    """``src, dst``: text keys whose texts are similar, enough of them to connect every class."""
    rows = signed.groupBy("text_key").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
    links, texts, samples = [], None, 1
    fits = (F.col("n") <= GROUP_TEXTS) & (F.col("words") <= GROUP_WORDS)
    # Every turn takes the central text out of each large group and asks for agreement in
    # more samples of the differences, so the groups come to an end.
    while not (met := written(_meetings(rows), "meetings")).isEmpty():
        if texts is None:
            # Only texts that met another one are read again; later turns need no others.
            keyed = documents.select(_text_key().alias("text_key"), "text")
            needed = met.select("text_key").distinct()
            texts = written(
                keyed.join(needed, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text")), "texts"
            )
        links.append(written(_compare_groups(met.filter(fits), texts, table), "links"))
        large = met.filter(~fits)
        if large.isEmpty():
            break
        centred = written(_around_centres(large), "centred")
        apart = written(_compare(_pairs(centred, FEW), texts, table, differences=True), "differences")
        links.append(apart.filter("same").select(F.col("text_key").alias("src"), F.col("leader").alias("dst")))
        # Two texts that resemble each other share most of what sets them apart from a third one.
        keys = [F.xxhash64("leader", F.lit(i), F.slice("bands", i + 1, samples)) for i in range(0, len(_ODD), samples)]
        further = centred.filter(F.col("n") > FEW).select("text_key", "leader")
        differing = apart.join(further, ["text_key", "leader"], "left_semi").filter(F.size("bands") > 0)
        rows = differing.select("text_key", F.array(*keys).alias("bands"), "size")
        samples = min(2 * samples, len(_ODD))
    return reduce(DataFrame.unionByName, links) if links else None


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_id, copies``: one row per document.

    Documents of one class are linked by near-duplicate texts; ``class_id`` is
    its smallest ``doc_id`` and ``copies`` its number of documents.  A null
    text counts as empty, texts without words are alike, and texts of fewer
    than five words match only if all words do.  Repeated rows stay.
    ``documents`` needs ``doc_id`` and ``text`` and is read three times.
    """
    rows = finished(documents.sparkSession, lambda: _classified(documents), "classes")
    named = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    return rows.join(named, "component").select("doc_id", "text_key", "class_id", "copies")


def _classified(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, component``: one row per document; documents of a class share their component."""
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), word_hashes(F.col("text")).alias("words"))
    table = common_shingle_weights(keyed)
    signed = written(
        keyed.mapInArrow(partial(_sign, table=table), "doc_id long, text_key binary, bands array<long>, size long"), "signatures"
    )
    links = _links(signed, documents, table)
    rows = signed.select("doc_id", "text_key")
    if links is None:
        return rows.withColumn("component", F.col("text_key"))
    classes = connected_components(links).withColumnRenamed("node", "text_key")
    return rows.join(classes, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, whole and with all its columns: the one with the smallest ``doc_id``."""
    named = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    classes = near_duplicate_classes(documents)
    first = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    # A repeated doc_id can bring several texts into a class: one is enough.
    chosen = first.groupBy(named.alias("id"), "class_id").agg(F.min("text_key").alias("key")).select("id", "key")
    keyed = documents.select(F.struct(*without(documents, [])).alias("row"), named.alias("id"), _text_key().alias("key"))
    return keyed.join(chosen, ["id", "key"], "left_semi").groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(corpus_table(spark, data_dir, "documents")).select("doc_id", "class_id", "copies")
