"""Operators on vectors, and the search for runs of words, against brute force on small rows made up for the tests."""

import math
import random

import numpy as np
import pytest

from pricelens.llm import periodic, vector_codes, vector_links


def groups_of_vectors():
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(10):
        middle = rng.normal(size=6)
        for _ in range(rng.integers(1, 40)):
            rows.append((3 * len(rows), (middle + rng.normal(size=6) * rng.choice([0.02, 0.1, 0.3])).tolist()))
    rows += [(5000 + i, rows[7][1]) for i in range(9)]  # copies
    odd = [None, [], [0.0] * 6, [1.0, None], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [2.0, 4.0], [1e300] * 6, [3e-300] * 6]
    return rows + [(6000 + i, v) for i, v in enumerate(odd)]


def linked_by_brute_force(rows, cosine):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    linked = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= cosine
    near = [{j for j, b in enumerate(units) if i != j and linked(a, b)} for i, a in enumerate(units)]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min(least[j] for j in {i, *near[i]}) for i in range(len(rows))]
    return {row[0]: (len(near[i]), least[i]) for i, row in enumerate(rows)}


@pytest.mark.parametrize("block", [30, 16_384])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = groups_of_vectors()
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, copies int")
    found = vector_links.link_vectors(table).collect()
    assert len(found) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == linked_by_brute_force(rows, 0.95)


def test_linked_vectors_of_an_empty_table(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def coded_by_brute_force(rows, parts, entries, rounds):
    rows = sorted((i, np.floor(4096 * np.array(v)).astype(int).reshape(parts, -1)) for i, v in rows)
    book = [[v[p] for _, v in rows[:entries]] for p in range(parts)]
    nearest = lambda part, p: min((int(((part - e) ** 2).sum()), k) for k, e in enumerate(book[p]))
    for _ in range(rounds):
        own = [[nearest(v[p], p)[1] for _, v in rows] for p in range(parts)]
        for p in range(parts):
            for k in range(len(book[p])):
                if members := [v[p] for (_, v), code in zip(rows, own[p]) if code == k]:
                    book[p][k] = sum(members) // len(members)
    found = {i: [nearest(v[p], p) for p in range(parts)] for i, v in rows}
    written = ",".join(str(x) for own in book for entry in own for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, written


@pytest.mark.parametrize("many", [5, 300])
def test_vector_codes_equal_brute_force(spark, many):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 12))
    rows = [(i, (middles[rng.integers(6)] + rng.normal(size=12) * 0.05).tolist()) for i in range(many)]
    rows += [(1000 + i, rows[i][1]) for i in range(4)]  # copies
    odd = [(-3, None), (-2, [None] * 12), (-1, [math.nan] * 12), (2000, [math.inf] * 12), (2001, [1.0]), (2002, [1e9] * 12)]
    table = spark.createDataFrame([(*r, "x", 7) for r in [*odd, *rows]], "vec_id long, embedding array<double>, label string, code int")
    coded, books = vector_codes.compress(table, parts=4, entries=8, rounds=3, keep=("label",))
    expected, written = coded_by_brute_force(rows, 4, 8, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.where("label = 'x'").collect()} == expected
    assert books.written() == written


def test_vector_codes_of_an_empty_table(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.written() == ""


def test_hilbert_neighbours_lie_side_by_side():
    grid = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    along = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_blocks_of_similar_parts_need_few_comparisons():
    rng = np.random.default_rng(6)
    middles = rng.integers(-4000, 4000, (8, 4))
    blocks = vector_codes.Blocks.of(np.repeat(middles, 64, axis=0) + rng.integers(-9, 9, (512, 4)))
    assert np.median(blocks.shortlists(middles).sum(axis=1)) == 1  # but for those between two groups


def runs_by_brute_force(words, repeats, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least, repeats * p))


@pytest.mark.parametrize(("repeats", "least"), [(2, 2), (4, 6)])
def test_runs_equal_brute_force(monkeypatch, corpus, repeats, least):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", 50)
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "A a A a A a A a", " ".join("ab" * 900), "é é é é é é é é é é é é"]
    for _ in range(150):
        words = rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(1, 30))
        texts.append(" ".join(words + words[-rng.randrange(1, 6) :] * rng.randrange(6)))
    rows = periodic.collapse_runs(corpus(list(enumerate(texts))), repeats, least).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = runs_by_brute_force(words, repeats, least)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_loops_take_little_time():
    for words in ([b"a"] * 200_000, [b"a", b"b", b"c"] * 60_000):
        (runs,), (text,) = periodic.describe([words], 4, 6)
        period = len(set(words))
        assert runs.tolist() == [[0, len(words), period]] and text.split() == words[:period]


def test_runs_of_an_empty_table(corpus):
    assert periodic.collapse_runs(corpus([])).count() == 0
