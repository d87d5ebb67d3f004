"""Packing documents into training sequences of fixed length with few gaps.

Texts become token ids with an end mark.  Only documents longer than a
sequence are cut.  Pieces are then packed into as few sequences as possible:
best fit in order of size first, then a local search.  It takes the emptiest
sequence and shifts tokens from it to fuller ones by moving a piece, by
exchanging one piece for a smaller one, or two for one, which raises the sum
of squared fills with every step, until the sequence is empty and the next
one's turn comes.

Pieces are dealt to groups at random and groups are packed in parallel.  A
group wastes less than one sequence beyond what its total needs in practice,
so larger groups only save a fraction of a percent.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table, without, written
from claimguard.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces that are packed together.  The search runs to its end, and its time
# grows faster than the group.
GROUP_PIECES = 5_000


def _cut(batches: Iterator[pd.DataFrame], path: str, tokens: int) -> Iterator[pd.DataFrame]:
    encode = partial(encoder(path).encode, allowed_special="all")
    for batch in batches:
        rows = []
        for row, text in enumerate(batch["text"]):
            ids = np.array([*encode(text or ""), END_ID], "<u4")
            total = len(ids)
            start, piece = 0, 0
            while start < total:
                # All pieces but the first are full.
                end = start + ((total - start) % tokens or tokens)
                rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                start, piece = end, piece + 1
        out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy()[out["row"]])
        yield out.drop(columns="row").astype({"doc_id": "Int64"})


def token_pieces(documents: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document as pieces of at most ``tokens`` ids.

    A null text is empty and still gives its end mark.  Other columns of
    ``documents`` are ignored; repeated rows give repeated pieces.
    """
    return documents.select("doc_id", "text").mapInPandas(
        partial(_cut, path=tokenizer_path(tokenizer), tokens=tokens),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g: some bin has a gap of g
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            found = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, found = capacity, len(bins)
            bins.append([])
        bins[found].append(item)
        by_gap[gap - size].append(found)
        gaps |= 1 << (gap - size)
    return bins


def _sums(items: list[int], lengths: list[int]) -> tuple[list[tuple], list[tuple]]:
    """One item of each length, and pairs of them, with their total."""
    distinct = list({lengths[i]: i for i in items}.values())
    one = [(lengths[i], (i,)) for i in distinct]
    two = [(lengths[i] + lengths[j], (i, j)) for k, i in enumerate(distinct) for j in distinct[k + 1 :]]
    return one, two


def _best_exchange(giver: list[int], taker: list[int], gap: int, lengths: list[int]) -> tuple | None:
    """Items to give and to take back that fill most of the taker's ``gap``."""
    one, two = _sums(giver, lengths)
    back_one, back_two = _sums(taker, lengths)
    best, found = 0, None
    for given, returned in ((one + two, [(0, ())] + back_one), (one, back_two)):
        given = sorted(given)
        totals = [g[0] for g in given]
        for size, back in returned:
            at = bisect_right(totals, size + gap) - 1
            if at >= 0 and totals[at] - size > best:
                best, found = totals[at] - size, (given[at][1], back)
    return found


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """A number of bins that no packing can undercut.

    Items over half the capacity never share a bin.  For each size k, those
    over ``capacity - k`` stay without items of k or more, so what the other
    large ones leave free must hold the rest of k or more.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.append(0, count.cumsum()), np.append(0, (count * np.arange(capacity + 1)).cumsum())
    half = capacity // 2 + 1  # the smallest size over half
    k = np.arange(half)
    large = number[-1] - number[half]
    free = (number[capacity - k + 1] - number[half]) * capacity - (total[capacity - k + 1] - total[half])
    rest = total[half] - total[k] - free
    return int(large + max(0, (-(-rest // capacity)).max()))


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: shift items from the emptiest bin to fuller ones until it is empty; repeat.

    If the emptiest bin can give nothing, the next one tries, which changes
    the gaps that the first one meets.  Ends when no packing can do with fewer
    bins or when no exchange is left.  Bins filled with the same lengths are
    alike, so an exchange that fails with one is not tried with the others.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    filling = [tuple(sorted(lengths[i] for i in b)) for b in bins]
    least = fewest_bins(lengths, capacity)
    left = len(bins)
    hopeless: set[tuple] = set()

    def shift(giver: int, taker: int) -> bool:
        pair = filling[giver], filling[taker]
        if pair in hopeless:
            return False
        exchange = _best_exchange(bins[giver], bins[taker], capacity - fill[taker], lengths)
        if not exchange:
            hopeless.add(pair)
            return False
        for items, source, target in ((exchange[0], giver, taker), (exchange[1], taker, giver)):
            for i in items:
                bins[source].remove(i)
                bins[target].append(i)
        for b in (giver, taker):
            filling[b] = tuple(sorted(lengths[i] for i in bins[b]))
            fill[b] = sum(filling[b])
        return True

    moved = True
    while left > least and moved:
        moved = False
        alike: dict[tuple, list[int]] = {}
        for b in sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], filling[b])):
            alike.setdefault(filling[b], []).append(b)
        kinds = list(alike.values())
        for at, givers in enumerate(kinds):
            giver = givers[0]
            for takers in reversed(kinds[at:]):
                for taker in takers:
                    if taker == giver:
                        continue
                    gave = False
                    while 0 < fill[giver] <= fill[taker] < capacity and shift(giver, taker):
                        moved = gave = True
                    if not gave:
                        break
            if moved:
                break
        left -= moved and fill[giver] == 0
    return [b for b in bins if b]


def _pack(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lengths = group["length"].tolist()
    number, offset = [0] * len(lengths), [0] * len(lengths)
    base = int(group["group"].iloc[0]) << 32
    for k, items in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for i in items:
            number[i], offset[i] = base + k, at
            at += lengths[i]
    return group.assign(sequence_id=number, offset=offset)[["place", "sequence_id", "offset"]]


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each piece begins in its sequence.

    Needs ``length``.  Pieces of ``capacity`` or more fill a sequence alone.
    Sequence ids are unique but not consecutive.  Input columns with the new
    names are replaced; an empty table stays empty.
    """
    kept = without(pieces, ["sequence_id", "offset"])
    stored = written(
        pieces.select(
            F.struct(*kept).alias("row"), F.col("length").cast("long").alias("length"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "pieces",
    )
    full = F.col("length") >= capacity
    short = stored.filter(~full)
    groups = max(1, math.ceil(short.count() / GROUP_PIECES))
    placed = (
        short.select("place", "length", F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInPandas(partial(_pack, capacity=capacity), "place long, sequence_id long, offset long")
    )
    packed = short.select("row", "place").join(placed, "place").select("row.*", "sequence_id", "offset")
    alone = stored.filter(full).select("row.*", (-1 - F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    return pack_sequences(token_pieces(corpus_table(spark, data_dir, "documents")))
