"""Exact similarity join of documents on word n-grams, with prefixes that adapt to their cost.

Two sets whose Jaccard similarity reaches a threshold must share at least one element among the first few of each, in
any order of elements that is the same for all.  If the prefixes are k - 1 elements longer, they must share k.  A longer
prefix costs more lookups but leaves fewer pairs to compare, so each document chooses its k by estimated cost.

Steps:

1. Each text becomes the set of its n-grams' 64-bit hashes.  Texts with equal sets form one class, which goes on as
   its smallest document.
2. Elements are ordered from rare to frequent.  For this the documents of each element are counted, for the part of the
   hash range (``POOL`` prefixes wide) that prefixes are taken from; elements beyond it come later, by hash.
3. Each document is compared with the one document that leads most of its prefix elements' lists.  So a large group of
   near copies is tied together by as many comparisons as it has members.
4. What is left are pairs from different groups that share enough prefix elements.  All of them are compared.
5. Connected documents form a component.

All comparisons use the whole sets.  Nothing is sampled or capped, so every link between different sets is respected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.session import checkpoint_dir, ship_package

MOST_SHARED = 4  # greatest k that a document may choose
POOL = 1.5  # width of the counted hash range, in prefixes
BITS = 512  # size of a set's parities
COMPARE_COST = 10  # cost of comparing a pair, in list entries read
BROADCAST_ROWS = 1_000_000  # rows of one id; a larger side is joined by a shuffle

# Odd multipliers that give each place in an n-gram a weight of its own.
WEIGHT = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(WEIGHT), -1, 2**64))
MIX = np.uint64(0xD6E8FEB86659FD93)

# What each byte adds to the hash of a word: a fixed random number, the same for A-Z as for a-z, and nothing for white space.
BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE[BLANK] = 0
WORDS_AT_ONCE = 1 << 12  # bounds the memory for a long text
POWERS, INVERSES = (np.cumprod(np.full(1 << 16, base)) for base in (WEIGHT, INVERSE))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word in turn: its bytes' numbers, each times a power of ``WEIGHT`` that tells its place in the word."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    blank = BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        first = starts[i : i + WORDS_AT_ONCE]
        block = raw[first[0] : ends[i + len(first) - 1]]
        first = first - first[0]
        powers, inverses = POWERS, INVERSES
        if len(block) > len(powers):
            powers, inverses = (np.cumprod(np.full(len(block), base)) for base in (WEIGHT, INVERSE))
        # Powers count from the start of the block; dividing by that of a word's first byte makes them count from there.
        hashes[i : i + len(first)] = np.add.reduceat(BYTE[block] * powers[: len(block)], first) * inverses[first]
    return hashes ^ (hashes >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorts in place, which is faster than ``np.unique``."""
    values.sort()
    return values[np.diff(values, prepend=~values[:1]) != 0]


def ngram_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word n-grams; of the whole sequence if it has fewer words.

    Words are what ASCII white space leaves between, with A-Z in lower case.  A null text or one without words has none.
    """
    hashes = word_hashes((text or "").encode())
    span = min(width, len(hashes))
    if not span:
        return hashes
    total = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        total = total * WEIGHT + hashes[k : len(hashes) - span + 1 + k]
        total ^= total >> np.uint64(29)
    total *= MIX
    return distinct(total ^ (total >> np.uint64(32)))


def prefix_length(n: int | Column, percent: int) -> int | Column:
    """Elements among which similar sets must share one: n less the least number that they have in common, plus one."""
    if isinstance(n, int):
        return n - (percent * n + 99) // 100 + 1
    return n - F.floor((percent * n + 99) / 100) + 1


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and hash of its set, the ``pool`` first elements by hash, and ``counted`` of them to be counted."""
    share = min(1.0, POOL * (100 - percent) / 100)
    limit = np.uint64(int(share * (2**64 - 1)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                elements = ngram_set(text, width)
                counted = int(np.searchsorted(elements, limit, side="right"))
                needed = prefix_length(len(elements), percent) + MOST_SHARED - 1
                digest = xxh3_64_intdigest(elements.tobytes()) - 2**63
                rows.append((doc_id, len(elements), digest, counted, elements[: max(counted, needed)].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "counted", "pool"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n long, digest long, counted int, pool array<long>"
    )


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, all ``elements`` of its set and their ``parities``."""

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(text, width) for text in batch["text"]]
            own = {"elements": [s.view(np.int64) for s in sets], "parities": list(map(parities, sets))}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **own})

    return docs.select("doc_id", "text").mapInPandas(elements, "doc_id long, elements array<long>, parities array<long>")


def parities(elements: np.ndarray) -> np.ndarray:
    """For each of ``BITS`` parts of the hash range, whether it holds an odd number of elements, packed into longs.

    Two sets differ in at least as many elements as their parities differ in bits.
    """
    odd = np.bincount((elements % np.uint64(BITS)).astype(np.int64), minlength=BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def small(side: DataFrame) -> DataFrame:
    """Mark a join side for broadcast if a count shows it to be small."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets reach the threshold."""
    pairs = pairs.checkpoint()
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id")
    sets = whole_sets(docs.join(small(wanted), "doc_id", "left_semi"), width).drop("parities").checkpoint()
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    both = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sizes"))
        .where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def prefixes(classes: DataFrame, percent: int) -> DataFrame:
    """The inverted lists: ``element``, ``doc_id``, ``n``, ``k`` (how many elements a similar document must share) and
    ``shareable`` (how many it can share at most, as the others are known to be in no second document).

    Elements that only one document has lead to no pair and are left out.
    """
    place = F.posexplode("pool").alias("place", "element")
    # A counted element's place is yet to be found.  Leaving it out keeps the shuffled rows small, as does adding what is
    # known of the document only after elements of a single one are gone.
    pool = classes.select("doc_id", "counted", place).select(
        "doc_id", "element", F.when(F.col("place") >= F.col("counted"), F.col("place")).alias("place")
    )
    shared = pool.groupBy("element").agg(F.count("*").alias("docs")).where("docs > 1")
    listed = pool.join(shared.hint("shuffle_hash"), "element")
    listed = listed.join(classes.select("doc_id", "n", "counted").hint("merge"), "doc_id")
    # Within the counted range rare elements come first, and before them those left out.
    of_doc = Window.partitionBy("doc_id")
    counted = F.col("place").isNull()
    order = of_doc.orderBy(~counted, F.when(counted, F.col("docs")), F.when(counted, F.col("element")))
    alone = F.col("counted") - F.sum(counted.cast("int")).over(of_doc)
    ranked = listed.withColumn("rank", F.row_number().over(order)).withColumn("alone", alone)
    ranked = ranked.withColumn("place", F.coalesce("place", F.col("alone") + F.col("rank") - 1))
    first = prefix_length(F.col("n"), percent)
    most = F.least(F.lit(MOST_SHARED), F.col("n") - first + 1)
    costs = []
    for k in range(1, MOST_SHARED + 1):
        entries = F.sum(F.when(F.col("place") < first + k - 1, F.col("docs") - 1).otherwise(0)).over(of_doc)
        costs.append(F.when(most >= k, F.struct((entries * (1 + COMPARE_COST / k)).alias("cost"), F.lit(k).alias("k"))))
    return (
        ranked.withColumn("k", F.array_min(F.array_compact(F.array(*costs)))["k"])
        .where(F.col("place") < first + F.col("k") - 1)
        .select("element", "doc_id", "n", "k", (F.col("n") - F.col("alone")).alias("shareable"))
    )


def leading_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the one that leads most of its lists, being the smallest in them."""
    leaders = lists.groupBy("element").agg(F.min("doc_id").alias("leader"))
    return (
        lists.join(leaders, "element")
        .where("leader != doc_id")
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
        .select(F.col("doc_id").alias("a"), "b")
    )


def open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists whose members belong to more than one group, each member with its ``own`` group and the list's ``largest``."""
    member = lists.join(groups.toDF("doc_id", "own"), "doc_id", "left").withColumn("own", F.coalesce("own", "doc_id"))
    largest = (
        member.groupBy("element", "own")
        .count()
        .groupBy("element")
        .agg(F.max_by("own", F.struct("count", "own")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .drop("groups")
    )
    return member.join(largest, "element").checkpoint()


def remaining_pairs(lists: DataFrame, groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs from different groups that may be similar.

    The documents in question get new lists from their whole sets, counted among themselves.  This tells exactly
    how much each can share, and pairs that are too far apart by size or parities are never made.  Of each list, only members outside its largest group look for partners, so one large group is
    never paired with itself.
    """
    in_question = open_lists(lists, groups).select("doc_id").distinct().checkpoint()
    sets = whole_sets(docs.join(small(in_question), "doc_id", "left_semi"), width).checkpoint()
    size = F.size("elements")
    whole = sets.select("doc_id", size.cast("long").alias("n"), size.alias("counted"), F.col("elements").alias("pool"))
    members = open_lists(prefixes(whole, percent).checkpoint(), groups).join(sets.select("doc_id", "parities"), "doc_id")
    about = ["doc_id", "n", "k", "shareable", "own", "parities"]
    one = members.where("own != largest").select("element", F.struct(*about).alias("x"))
    other = members.select("element", F.struct(*about, (F.col("own") == F.col("largest")).alias("in_largest")).alias("y"))
    # Two upper bounds of what a pair has in common, neither of which misses a similar pair.
    apart = " + ".join(f"bit_count(x.parities[{i}] ^ y.parities[{i}])" for i in range(BITS // 64))
    both = f"least(x.shareable, y.shareable, (x.n + y.n - ({apart})) div 2)"
    near = F.expr(
        f"x.own != y.own and (y.in_largest or x.doc_id < y.doc_id) and 100 * {both} >= {percent} * (x.n + y.n - {both})"
    )
    return (
        one.join(other, "element")
        .where(near)
        .groupBy(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("x.k", "y.k")).alias("k"))
        .where("shared >= k")
        .select("a", "b")
    )


def similarity_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100 on ``width``-word n-grams.

    ``docs`` has a unique ``doc_id`` and a ``text``.  Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest document that can be reached by links.  A document without words is linked with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    sets = described(docs, width, percent).checkpoint()
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("class_id")).checkpoint()
    first = sets.join(small(classes.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
    lists = prefixes(first, percent).checkpoint()
    links = similar(leading_pairs(lists), docs, width, percent).checkpoint()
    more = similar(remaining_pairs(lists, connected_components(links), docs, width, percent), docs, width, percent)
    groups = connected_components(links.union(more)).toDF("class_id", "component")
    members = sets.join(classes, ["digest", "n"], "left")
    return members.join(groups, "class_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id", "doc_id").alias("component_id")
    )
