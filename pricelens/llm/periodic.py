"""Find stretches of words that repeat themselves again and again, as loops of generated text or broken pages do.

A square is a sequence of words that stands twice in a row.  In the sorted suffixes of a text (its suffix array), two
suffixes that have exactly d words in common and start d words apart begin such a square that can't be moved on by one
word.  The places where neighbours in the array have d words in common split the array into two sides each, and it is enough
to ask for each suffix of the smaller side whether the one d words before or after it lies on the other side.  Moving a
square back word by word, as long as it stays a square, gives its whole run.

Ranks of all substrings whose lengths are powers of two, by which the suffixes are sorted, also tell how far two places agree.
So every step works on arrays, for many texts at once, and a text of n words takes about n log n steps however it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.session import ship_package

WORDS_AT_ONCE = 1 << 17  # texts are handled together up to so many words; a longer one is handled alone
CHECKS_AT_ONCE = 1 << 21
RUNS = "array<struct<start:long,length:long,period:long>>"


def rank_tables(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k the ranks of all substrings of ``2**k`` symbols; equal ones have equal ranks.

    The last symbol must occur only once.  In the last table all ranks differ, so it tells each suffix's place in the array.
    """
    order = np.argsort(symbols, kind="stable")
    places, at, keys = np.arange(len(symbols)), order, symbols[order]
    ranks, tables = np.empty(len(symbols), np.int64), []
    while True:
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(first, append=len(keys))
        ranks = ranks.copy()
        ranks[at] = np.repeat(places[first], sizes)
        tables.append(ranks)
        shared = np.repeat(sizes > 1, sizes)
        places, at = places[shared], at[shared]
        if not len(at):
            return order, tables
        keys = ranks[at] * len(symbols) + ranks[at + (1 << len(tables) - 1)]
        within = np.argsort(keys, kind="stable")
        at, keys = at[within], keys[within]
        order[places] = at


def agreement(tables: list[np.ndarray], one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from ``one`` and ``other`` on are equal; if ``back``, how many before them."""
    length = np.zeros(len(one), np.int64)
    for k in reversed(range(len(tables) - 1)):
        first, second = (one - length - (1 << k), other - length - (1 << k)) if back else (one + length, other + length)
        inside = np.minimum(first, second) >= 0
        length += (inside & (tables[k][first] == tables[k][second])).astype(np.int64) << k
    return length


def sides(common: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest earlier place with a smaller value and the next one with a value no greater."""
    before, after, waiting = [0] * len(common), [len(common)] * len(common), [0]
    for i in range(1, len(common)):
        value = common[i]
        while waiting and common[waiting[-1]] >= value:
            after[waiting.pop()] = i
        before[i] = waiting[-1] if waiting else 0
        waiting.append(i)
    return np.array(before, np.int64), np.array(after, np.int64)


def branching_squares(order: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that is none any more one word further on."""
    place = tables[-1]
    common = np.zeros(len(order), np.int64)
    alike = np.flatnonzero(tables[0][order[1:]] == tables[0][order[:-1]]) + 1
    common[alike] = agreement(tables, order[alike - 1], order[alike])
    # Only stretches of suffixes that share their first word matter; a zero before each keeps them apart.
    kept = np.union1d(alike, alike - 1)
    left, right = sides(common[kept].tolist())
    split = np.flatnonzero(common[kept])
    # Within a stretch kept places follow each other, so distances there are those of the whole array.
    here = kept[split]
    low, high = here - (split - left[split]), here + (right[split] - split)
    depth, smaller_left = common[here], here - low <= high - here
    start = np.where(smaller_left, low, here)
    count = np.where(smaller_left, here - low, high - here)
    other_low, other_high = np.where(smaller_left, here, low), np.where(smaller_left, high, here)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(count)
    cuts = np.searchsorted(ends, np.arange(CHECKS_AT_ONCE, ends[-1] if len(ends) else 0, CHECKS_AT_ONCE))
    for part in np.split(np.arange(len(here)), np.unique(cuts)):
        n = count[part]
        own = np.repeat(part, n)
        suffix = order[start[own] + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)]
        d = depth[own]
        for ahead in (d, -d):
            partner = suffix + ahead
            there = place[np.clip(partner, 0, len(place) - 1)]
            found = (partner >= 0) & (partner < len(place)) & (there >= other_low[own]) & (there < other_high[own])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(d[found])
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all stretches that hold their period twice or more, by start and period."""
    order, tables = rank_tables(symbols)
    start, period = branching_squares(order, tables)
    end = start + 2 * period
    start = start - agreement(tables, start, start + period, back=True)
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # A run is found once for each multiple of its period that fits in twice.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def together(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The texts' words, in groups of few words."""
    group, size = [], 0
    for text in texts:
        words = text.split()
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    yield group


def describe(group: list[list[bytes]], repeats: int, least: int) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text the rows (start, length, period) of its runs, and the text without what the runs repeat."""
    counts = np.array([len(words) for words in group])
    ids = pa.array([word for words in group for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    # Each text has symbols of its own, and one more that ends it; so texts are never compared with each other.
    owner = np.repeat(np.arange(len(group)), counts + 1)
    ends = np.cumsum(counts + 1) - 1
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    symbols = owner * (int(ids.max(initial=0)) + 2)
    symbols[inside] += ids + 1
    start, length, period = runs_of(symbols)
    long = length >= np.maximum(least, repeats * period)
    start, length, period = start[long], length[long], period[long]
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    first = ends - counts
    rows = np.stack([start - first[owner[start]], length, period], axis=1)
    own = np.split(rows, np.searchsorted(start, first[1:]))
    texts = [
        b" ".join([w for w, k in zip(words, kept[a : a + len(words)].tolist()) if k] if len(found) else words)
        for words, a, found in zip(group, first.tolist(), own)
    ]
    return own, texts


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """Find runs in each ``text`` of ``docs`` and cut them down to their first period.

    A run is a stretch of at least ``least`` words that equals itself moved by its smallest period, holds the period at least
    ``repeats`` times (two or more), and can't be made longer on either side.  Words are what ASCII white space leaves between.

    Returns ``doc_id``, ``runs`` (start as word number from 0, length and period in words; by start, then period) and
    ``collapsed``: the words that are in no run or in the first period of all their runs, joined by a blank.  A null or
    empty text has no runs and collapses to an empty one.  Repeated rows give repeated results; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            done = 0
            for group in together(texts) if texts else ():
                own, collapsed = describe(group, repeats, least)
                rows = np.concatenate(own)
                fields = [pa.array(rows[:, i]) for i in range(3)]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, own)]), pa.int32()),
                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
                )
                ids = batch["doc_id"].slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays(
                    [ids, runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")
