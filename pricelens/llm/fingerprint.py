"""Fingerprints of documents as multisets of paragraphs, which can be added, subtracted and compared.

Each paragraph is hashed into a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors, each
coordinate modulo 2^61.  So the order of paragraphs doesn't matter, and inserting or deleting one adds or subtracts its vector
without reading the rest.

Two coordinates are 61 bits of a hash each.  They tell different multisets apart: two of them agree in both by a chance of
about 2^-122.  The other ``2 * 60`` are single bits, whose sums no text can fill, and serve to compare texts.  The last number
counts the paragraphs.

The excess of zeros over ones in a coordinate of single bits is a random walk with a step for each paragraph.  So the mean square of the
difference between two fingerprints estimates how many paragraphs differ, which gives their likeness.

A paragraph is a line, cut after each sentence, so that texts of one line can be compared too.  Equal texts have equal
fingerprints.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = r"\n|(?<=[.!?]) "
HASHES = 2
COORDINATES = 60  # single bits from each hash
MODULUS = 1 << 61
# While paragraphs are summed, four coordinates share one number, 15 bits apart.  AT_ONCE paragraphs can't fill a field.
FIELD_BITS = 15
FIELDS = sum(1 << FIELD_BITS * i for i in range(4))  # the lowest bit of each of a number's four coordinates
AT_ONCE = (1 << FIELD_BITS) - 1


def fingerprint(text: Column) -> Column:
    """The vector of a text: an array of longs."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    return F.concat(*(summed(paragraphs, seed) for seed in range(HASHES)), F.array(F.size(paragraphs).cast("long")))


def summed(paragraphs: Column, seed: int) -> Column:
    """60 coordinates of single bits and a wide one, summed from one 64-bit hash of each paragraph."""

    def numbers(hashes: Column) -> Column:
        def number(k: Column) -> Column:
            return F.aggregate(
                hashes,
                F.lit(0).cast("long"),
                lambda total, h: total + F.call_function("shiftright", h, k).bitwiseAND(F.lit(FIELDS)),
            )

        shared = F.transform(F.sequence(F.lit(0), F.lit(FIELD_BITS - 1)), number)
        return F.flatten(F.transform(shared, lambda v: F.array(*(coordinate(v, i) for i in range(4)))))

    def total(hashes: Column) -> Column:
        begins = F.sequence(F.lit(1), F.size(hashes), F.lit(AT_ONCE))
        zeros = F.array_repeat(F.lit(0).cast("long"), COORDINATES)
        bits = F.aggregate(begins, zeros, lambda sums, at: added(sums, numbers(F.slice(hashes, at, AT_ONCE))))
        wide = F.aggregate(hashes, F.lit(0).cast("long"), lambda sums, h: reduced(sums + reduced(h)))
        return F.concat(bits, F.array(wide))

    # As an element of an array the hashes are computed once, not again for each number.
    hashes = F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(seed)))
    return F.get(F.transform(F.array(hashes), total), F.lit(0))


def reduced(number: Column) -> Column:
    """``number`` modulo ``MODULUS``, never negative; sums of two such numbers fit a long."""
    return number.bitwiseAND(F.lit(MODULUS - 1))


def added(one: Column, other: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: reduced(a + b))


def removed(one: Column, other: Column) -> Column:
    """The fingerprint of the first text without the second's paragraphs."""
    return F.zip_with(one, other, lambda a, b: reduced(a - b))


def written(vector: Column) -> Column:
    """A fingerprint as text: its numbers in hexadecimal digits, comma-joined."""
    return F.array_join(F.transform(vector, F.hex), ",")


def coordinate(number: Column, i: int) -> Column:
    """One of the four coordinates that share a number."""
    return F.shiftright(number, FIELD_BITS * i).bitwiseAND(F.lit((1 << FIELD_BITS) - 1))


def single_bits(vector: Column) -> Column:
    """The coordinates of a fingerprint that count single bits."""
    return F.concat(*(F.slice(vector, 1 + i * (COORDINATES + 1), COORDINATES) for i in range(HASHES)))


def squares(one: Column, other: Column) -> Column:
    """Sum over all coordinates of single bits of the squared difference of their excess of zeros over ones."""
    apart = F.element_at(one, -1) - F.element_at(other, -1)
    excess = F.zip_with(single_bits(one), single_bits(other), lambda a, b: (apart - 2 * (a - b)).cast("double"))
    return F.aggregate(excess, F.lit(0.0), lambda total, v: total + v * v)


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, estimated, from 0 to 1; 1 for equal ones."""
    none = F.array_repeat(F.lit(0).cast("long"), (COORDINATES + 1) * HASHES + 1)
    both = squares(one, none) + squares(other, none)
    share = 1 - squares(one, other) / F.when(both > 0, both)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(share, F.lit(0.0))))
