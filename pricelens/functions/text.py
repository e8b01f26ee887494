"""Column expressions over listing text.

Every function maps Columns to a Column and runs inside the JVM (regular
expressions, higher-order array functions), so a whole feature block is one
projection with no Python worker and no shuffle.

Conventions: ``o`` is the original text with NULL read as ``''``; ``t`` is ``o``
lower-cased.  ``[0-9]`` is used where a pattern means ASCII digits; Unicode
classes are spelled out (``\\p{L}``, ``\\p{Nd}``) where letters of any script count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions import lexicons as lx

WORD_CHARS = r"[\p{L}\p{Nd}_]"


def original(text: Column) -> Column:
    """The listing text with NULL read as the empty string."""
    return F.coalesce(text, F.lit(""))


def lowered(text: Column) -> Column:
    """Lower-cased listing text, NULL read as the empty string."""
    return F.lower(original(text))


def _lit_re(s: str) -> str:
    return re.escape(s)


def after_first(text: Column, marker: str, capture: str) -> Column:
    """Capture ``capture`` right after the first occurrence of ``marker`` (or ``''``).

    The atomic group pins the match to the first occurrence of the marker, so a
    later occurrence is never used when the first one is not followed by the
    captured shape.
    """
    pattern = r"(?s)^(?>.*?" + _lit_re(marker) + r")" + capture
    return F.regexp_extract(text, pattern, 1)


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def _try_long(c: Column) -> Column:
    return c.try_cast("bigint")


def leftmost_group(text: Column, pattern: str) -> Column:
    """Group 1 of the leftmost match of ``pattern``; ``''`` when there is none."""
    return F.regexp_extract(text, pattern, 1)


def strip_blank(c: Column) -> Column:
    """Remove white space (Unicode-aware, carriage returns included) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def contains_any(t: Column, terms: list[str]) -> Column:
    """True when any term occurs in ``t`` as a substring."""
    cond = F.lit(False)
    for term in terms:
        cond = cond | t.contains(term)
    return cond


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 int."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def count_present(t: Column, terms: list[str]) -> Column:
    """How many distinct terms occur in ``t`` as substrings."""
    total = F.lit(0)
    for term in dict.fromkeys(terms):
        total = total + flag(t.contains(term))
    return total.cast("int")


def whole_word_regex(words: list[str]) -> str:
    """Unicode-aware whole-word alternation."""
    return whole_words("|".join(map(_lit_re, words)), "".join(w[0] for w in words))


def whole_words(pattern: str, initials: str) -> str:
    """Unicode-aware whole-word match of ``pattern``, whose matches begin with one of the letters ``initials``.

    Letters are looked at first, as a test for a Unicode word boundary at every character takes far longer.
    """
    return rf"(?U)(?=[{initials}])\b(?:{pattern})\b"


# ---------------------------------------------------------------- tabular preset


def brand(o: Column) -> Column:
    """First name token after the first ``Item Name:`` (case-sensitive); else ``Unknown``."""
    token = after_first(o, "Item Name:", r"\s*([\p{L}\p{Nd}_'&]+)")
    return F.when(token != "", token).otherwise(F.lit("Unknown"))


def strict_value(o: Column) -> Column:
    """Digits and dots after the first ``Value:`` as a double; NULL when not a number."""
    raw = after_first(o, "Value:", r"\s*([0-9.]+)")
    return F.when(raw != "", _try_double(raw))


def strict_unit(o: Column) -> Column:
    """Letters and spaces after the first ``Unit:``, trimmed and lower-cased; NULL when none."""
    raw = after_first(o, "Unit:", r"\s*([A-Za-z ]+)")
    return F.when(raw != "", F.lower(F.trim(raw)))


def scale_quantity(qty: Column, unit: Column) -> Column:
    """Convert to base units: kg/liter/litres/l ×1000, mg ÷1000, tb ×1024; others unchanged."""
    out = None
    for units, factor in lx.QUANTITY_SCALE:
        cond = unit.isin(*units)
        out = F.when(cond, qty * F.lit(factor)) if out is None else out.when(cond, qty * F.lit(factor))
    return out.otherwise(qty)


def tabular_pack_count(t: Column) -> Column:
    """Integer right after the first ``pack of`` (text already lower-cased); else 1."""
    raw = after_first(t, "pack of", r" ([0-9]+)")
    return F.when(raw != "", _try_long(raw)).otherwise(F.lit(1).cast("bigint"))


def first_keyword(t: Column, keywords: list[str], default: str = "other") -> Column:
    """First keyword in list order that occurs in ``t``; else ``default``."""
    out = None
    for k in keywords:
        out = F.when(t.contains(k), F.lit(k)) if out is None else out.when(t.contains(k), F.lit(k))
    return out.otherwise(F.lit(default))


# ---------------------------------------------------------------- lenient value and unit


def lenient_value(t: Column) -> Column:
    """Number after the leftmost ``value:`` that has one; 0.0 when none."""
    raw = leftmost_group(t, r"value:\s*([0-9]+\.?[0-9]*)")
    return F.coalesce(F.when(raw != "", _try_double(raw)), F.lit(0.0))


def lenient_unit(t: Column) -> Column:
    """Rest of the line after the first ``unit:`` (leading white space skipped), stripped; else ``unknown``."""
    rest = F.regexp_extract(t, r"(?s)^(?>.*?unit:)\s*([^\n]*)", 1)
    has_unit = F.instr(t, "unit:") > 0
    return F.when(has_unit, strip_blank(rest)).otherwise(F.lit("unknown"))


def unit_class(unit: Column, classes=lx.UNIT_CLASSES_GROCERY) -> Column:
    """First class whose terms occur in the unit string; else ``other``."""
    out = None
    for name, terms in classes:
        cond = contains_any(unit, terms)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


def unit_class_words(t: Column) -> Column:
    """Robust preset unit class from whole words anywhere in the text."""
    out = None
    for name, pattern, initials in lx.UNIT_WORD_PATTERNS_ROBUST:
        cond = t.rlike(whole_words(pattern, initials))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


# ---------------------------------------------------------------- pack counts and measures


def accepted_first(t: Column, patterns: list[str], lo, hi, cast: str, default) -> Column:
    """Try each pattern at its leftmost match; the first value within [lo, hi] wins."""
    candidates = []
    for p in patterns:
        # As an element of an array the match is looked for once, not again for each comparison.
        found = F.transform(F.array(leftmost_group(t, p)), lambda raw: F.when(raw != "", raw.try_cast(cast)))
        candidates.append(F.get(F.filter(found, lambda x: x.between(lo, hi)), F.lit(0)))
    candidates.append(F.lit(default).cast(cast))
    return F.coalesce(*candidates)


def pack_count(t: Column, rule: str = "grocery") -> Column:
    """Items per pack under a preset's pattern list (``grocery``, ``image`` or ``general``)."""
    names, lo, hi = lx.PACK_RULES[rule]
    return accepted_first(t, [lx.PACK_PATTERNS[n] for n in names], lo, hi, "bigint", 1)


def robust_pack(t: Column) -> Column:
    lo, hi = lx.PACK_RANGE_ROBUST
    return accepted_first(t, lx.PACK_PATTERNS_ROBUST, lo, hi, "bigint", 1)


def robust_measure(t: Column) -> Column:
    lo, hi = lx.MEASURE_RANGE_ROBUST
    return accepted_first(t, lx.MEASURE_PATTERNS_ROBUST, lo, hi, "double", 0.0)


# ---------------------------------------------------------------- statistics


def tokens(t: Column) -> Column:
    """White-space separated tokens (empty tokens dropped)."""
    return F.regexp_extract_all(t, F.lit(r"(?U)\S+"), 0)


def text_stat_columns(text: Column) -> dict[str, Column]:
    """Length, word, character-class and structure statistics."""
    o = original(text)
    t = F.lower(o)
    toks = tokens(t)
    text_len = F.length(t)
    words = F.size(toks)
    return {
        "text_len": text_len.cast("int"),
        "word_count": words.cast("int"),
        "unique_words": F.size(F.array_distinct(toks)).cast("int"),
        "avg_word_len": text_len.cast("double") / F.greatest(words, F.lit(1)),
        "capital_ratio": F.regexp_count(o, F.lit(r"\p{Lu}")).cast("double")
        / F.greatest(F.length(o), F.lit(1)),
        "digit_ratio": F.regexp_count(t, F.lit(r"\p{Nd}")).cast("double") / F.greatest(text_len, F.lit(1)),
        "bullet_count": F.regexp_count(o, F.lit("Bullet Point")).cast("int"),
        "has_description": flag(t.contains("product description")),
    }


def number_stat_columns(t: Column, with_range: bool = False) -> dict[str, Column]:
    """Statistics over the numbers 0 < x < 1e6 written in ``t``."""
    nums = F.sort_array(
        F.filter(
            F.transform(F.regexp_extract_all(t, F.lit(r"[0-9]+\.?[0-9]*"), 0), lambda s: s.cast("double")),
            lambda x: (x > 0) & (x < 1_000_000),
        )
    )
    n = F.size(nums)
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    # As an element of an array the mean is computed once, not again for each number.
    squares = F.transform(F.array(mean), lambda m: F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)))
    var = F.get(squares, F.lit(0)) / n
    mid_hi = F.element_at(nums, (n / 2).cast("int") + 1)
    mid_lo = F.element_at(nums, F.greatest((n / 2).cast("int"), F.lit(1)))
    median = F.when(n % 2 == 1, mid_hi).otherwise((mid_lo + mid_hi) / 2)
    nmax = F.element_at(nums, -1)
    nmin = F.element_at(nums, 1)
    has = n > 0
    out = {
        "num_count": n.cast("int"),
        "num_max": F.when(has, nmax).otherwise(0.0),
        "num_min": F.when(has, nmin).otherwise(0.0),
        "num_mean": F.when(has, mean).otherwise(0.0),
        "num_median": F.when(has, median).otherwise(0.0),
        "num_std": F.when(n > 1, F.sqrt(var)).otherwise(0.0),
        "num_sum": F.when(has, total).otherwise(0.0),
    }
    if with_range:
        out["num_range"] = F.when(has, nmax - nmin).otherwise(0.0)
    return out


def storage_gb(t: Column) -> Column:
    """Sum of every ``<n> gb|tb|mb`` mention in gigabytes (tb ×1000, mb ×0.001)."""
    pattern = F.lit(r"([0-9]+)\s*(gb|tb|mb)")
    nums = F.regexp_extract_all(t, pattern, 1)
    units = F.regexp_extract_all(t, pattern, 2)
    scaled = F.zip_with(
        nums,
        units,
        lambda n, u: n.cast("double")
        * F.when(u == "tb", F.lit(1000.0)).when(u == "mb", F.lit(0.001)).otherwise(F.lit(1.0)),
    )
    return F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x)


def ram_gb(t: Column) -> Column:
    """Digits of the leftmost ``<n> gb ram``; 0 when none."""
    raw = leftmost_group(t, r"([0-9]+)\s*gb\s*ram")
    return F.coalesce(F.when(raw != "", _try_long(raw)), F.lit(0).cast("bigint"))


def weighted_presence(t: Column, weights: list[tuple[str, int]]) -> tuple[Column, Column]:
    """Sum of weights and count of the terms present in ``t``."""
    score = F.lit(0)
    count = F.lit(0)
    for term, w in weights:
        hit = flag(t.contains(term))
        score = score + hit * w
        count = count + hit
    return score.cast("int"), count.cast("int")


def primary_category(t: Column, categories=lx.CATEGORIES_GENERAL) -> Column:
    """Category with the most distinct keyword hits; ties go to the earlier; ``other`` if none."""
    ranked = [
        F.struct(count_present(t, words).alias("hits"), F.lit(-i).alias("pos"), F.lit(name).alias("name"))
        for i, (name, words) in enumerate(categories)
    ]
    best = F.greatest(*ranked)
    return F.when(best["hits"] > 0, best["name"]).otherwise(F.lit("other"))


# ---------------------------------------------------------------- tokens for TF-IDF


def word_tokens(t: Column) -> Column:
    """Maximal runs of two or more word characters (Unicode letters, decimal digits, underscore)."""
    return F.regexp_extract_all(t, F.lit(WORD_CHARS + "{2,}"), 0)


def ngrams(toks: Column, lo: int, hi: int) -> Column:
    """All n-grams for n in lo..hi, unigrams first, each in text order, joined by one space."""
    parts = []
    for n in range(lo, hi + 1):
        if n == 1:
            parts.append(toks)
            continue
        # Shifted copies side by side, so that the work grows with the text and not with its square.
        count = F.greatest(F.size(toks) - (n - 1), F.lit(0))
        grams = F.slice(toks, F.lit(1), count)
        for k in range(1, n):
            grams = F.zip_with(grams, F.slice(toks, F.lit(k + 1), count), lambda left, right: F.concat_ws(" ", left, right))
        parts.append(grams)
    return parts[0] if len(parts) == 1 else F.concat(*parts)
