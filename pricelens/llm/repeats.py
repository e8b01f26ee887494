"""Remove passages that occur more than once in a corpus, to the byte.

A byte is removed if any string of ``LENGTH`` bytes that covers it also starts somewhere else, in any text.  Texts are
UTF-8 bytes, a null text is empty, and passages never cross texts.

A suffix array of the whole corpus would not fit one machine, so equal strings are first brought together:

1. Among the ``GRAM``-byte substrings of each string of ``LENGTH`` bytes, the one with the smallest hash is its anchor.
   Equal strings have equal anchors.  Neighbouring strings mostly share one, and together they form a segment.
2. An anchor that occurs once rules its segment out.  A segment that occurs twice as a whole is repeated as a whole.
3. What is left are different segments around one anchor, at the ends of repeated passages.  They are joined to one text
   for each group of anchors, with its suffix array and Burrows-Wheeler transform.  Intervals of suffixes are extended
   backward, breadth first.  This yields the lengths of common prefixes in increasing order, and stops at ``LENGTH``.
   Neighbours in the suffix array without a length by then have at least ``LENGTH`` bytes in common.

An anchor with very many different segments is split: its strings are dealt out by their own hashes, which keeps
equal ones together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

LENGTH = 200
GRAM = 32
GROUP_BYTES = 500_000  # text of one suffix array, about
MOST_SEGMENTS = 20_000  # of one anchor in one group
SEPARATOR = b"\xff"  # no byte of UTF-8

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
PLACE_BITS = np.uint64(31)


class RollingHash:
    """64-bit hashes of any substrings of a text, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            RollingHash.powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * len(data), BASE, np.uint64)])
            inverse = pow(BASE, -1, 2**64)
            RollingHash.inverses = np.cumprod(np.r_[np.uint64(1), np.full(2 * len(data), inverse, np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)])]

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverses[: len(self.sums)][starts]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def segments(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first byte and length in bytes of each segment of a text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    rolling = RollingHash(data)
    count = len(data) - GRAM + 1
    grams = rolling.of(slice(0, count), slice(GRAM, GRAM + count))
    keys = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
    least = sliding_least(keys, LENGTH - GRAM + 1)
    places = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    ends = np.r_[starts[1:], len(places)] - 1 + LENGTH
    return grams[places[starts]].view(np.int64), rolling.of(starts, ends).view(np.int64), starts, ends - starts


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a text sorted by at least ``depth`` bytes from there, by doubling the compared length.

    The text's beginning follows its end, as in the Burrows-Wheeler transform.
    """
    n = len(text)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(text, -k)
    order, slots, rank, length = np.arange(n), np.arange(n), np.zeros(n, np.uint64), 8
    while True:
        # Only places that are still tied with others are sorted again, within their share of the order.
        by_key = np.argsort(key)
        order[slots] = order[slots][by_key]
        key = key[by_key]
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0)).astype(np.uint64)
        slots = slots[~(new & np.r_[new[1:], True])]
        if length >= depth or not len(slots):
            return order
        places = order[slots]
        key = rank[places] << np.uint64(32) | rank[(places + length) % n]
        length *= 2


def repeated_places(text: np.ndarray, length: int) -> np.ndarray:
    """Places from which ``length`` bytes occur elsewhere in ``text`` too.

    ``step[r]`` leads from the suffix of rank r to the one that begins a byte earlier.  Within an interval of suffixes that
    share a prefix, those preceded by the same byte land next to each other and form the interval of the longer prefix.
    """
    n = len(text)
    order = suffix_order(text, length)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    step = rank[order - 1]  # the first place is preceded by the last
    back = np.empty(n, np.int64)
    back[step] = np.arange(n)
    first = text[order]
    # The rank whose step is the next or previous one, if that suffix begins with the same byte.
    same = first[1:] == first[:-1]
    after, before = np.r_[np.where(same, back[1:], n), n], np.r_[-1, np.where(same, back[:-1], -1)]
    known = np.zeros(n + 1, bool)  # whether the common prefix of ranks r - 1 and r is known to be shorter than length
    known[[0, n]] = True
    low, high = np.zeros(1, np.int64), np.full(1, n - 1)
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low + 1
        offsets = np.cumsum(sizes) - sizes
        members = np.arange(sizes.sum()) + np.repeat(low - offsets, sizes)
        steps = step[members]
        ends = np.sort(steps[~inside(after[steps], low, high, sizes)])
        starts = np.sort(steps[~inside(before[steps], low, high, sizes)])
        new = ~known[ends + 1]
        low, high = starts[new], ends[new]
        known[high + 1] = True
    shared = ~known[:n]
    return np.unique(np.r_[order[shared], order[np.flatnonzero(shared) - 1]])


def inside(ranks: np.ndarray, low: np.ndarray, high: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each rank lies in the interval of its member."""
    return (ranks >= np.repeat(low, sizes)) & (ranks <= np.repeat(high, sizes))


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as separate spans in order; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.r_[True, starts[1:] > reach[:-1]]
    return starts[first], reach[np.r_[np.flatnonzero(first)[1:] - 1, len(reach) - 1]]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of repeated bytes: ``doc_id``, ``start`` and ``end``; they may overlap."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *segments(text)) for i, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "content", "start", "length"])

    arrays = "anchor array<long>, content array<long>, start array<int>, length array<int>"
    found = docs.mapInPandas(cut, f"doc_id long, {arrays}").checkpoint()
    rows = found.select("doc_id", F.explode(F.arrays_zip("anchor", "content", "start", "length")).alias("s")).select("doc_id", "s.*")
    often = rows.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    live = rows.join(often.hint("shuffle_hash"), "anchor").checkpoint()
    distinct = live.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "length")).alias("one")
    )
    whole = live.join(distinct.where("times > 1").select("anchor", "content"), ["anchor", "content"])
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return whole.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).union(
        partly_repeated(docs, distinct.join(kinds, "anchor").select("anchor", "kinds", "times", "one.*"))
    )


def partly_repeated(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Spans of segments that occur once but share strings with other segments of their anchor."""
    mixed = mixed.checkpoint()
    total = mixed.agg(F.sum("length")).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "kinds", "times", "start", "length")).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
                data = text.encode()
                for s in wanted:
                    segment = data[s["start"] : s["start"] + s["length"]]
                    if s["kinds"] <= MOST_SEGMENTS:
                        rows.append((s["anchor"] % groups, doc_id, s["start"], s["times"] == 1, segment))
                        continue
                    for k in range(len(segment) - LENGTH + 1):
                        string = segment[k : k + LENGTH]
                        part = int.from_bytes(hashlib.blake2b(string, digest_size=6).digest(), "big")
                        rows.append((part % groups, doc_id, s["start"] + k, s["times"] == 1, string))
            yield pd.DataFrame(rows, columns=["part", "doc_id", "start", "once", "segment"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        text = np.frombuffer(SEPARATOR.join(group["segment"]) + SEPARATOR, np.uint8)
        sizes = group["segment"].map(len).to_numpy()
        begins = np.cumsum(sizes + 1) - sizes - 1
        places = repeated_places(text, LENGTH)
        owner = np.searchsorted(begins, places, side="right") - 1
        # Strings that run over a separator are none.
        keep = (places + LENGTH <= begins[owner] + sizes[owner]) & group["once"].to_numpy()[owner]
        places, owner = places[keep], owner[keep]
        start = group["start"].to_numpy()[owner] + places - begins[owner]
        run = np.r_[True, (np.diff(places) != 1) | (np.diff(owner) != 0)] if len(places) else np.zeros(0, bool)
        last = np.r_[np.flatnonzero(run)[1:] - 1, len(places) - 1] if len(places) else np.zeros(0, int)
        return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[owner[run]], "start": start[run], "end": start[last] + LENGTH})

    return (
        docs.join(wanted, "doc_id")
        .mapInPandas(fetch, "part long, doc_id long, start int, once boolean, segment binary")
        .groupBy("part")
        .applyInPandas(search, "doc_id long, start int, end int")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    ``docs`` has a unique ``doc_id`` and a ``text``.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs).distinct().groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
                data, kept = (text or "").encode(), []
                if starts is None:
                    rows.append((doc_id, data, len(data), 0, 0))
                    continue
                first, last = covered(np.asarray(starts), np.asarray(ends))
                for a, b in zip(np.r_[0, last], np.r_[first, len(data)]):
                    kept.append(data[a:b])
                rows.append((doc_id, b"".join(kept), len(data), int((last - first).sum()), len(first)))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "doc_id", "left").mapInPandas(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
