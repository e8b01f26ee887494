"""Operators that compare texts with each other, against brute force on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from pricelens.llm import decontaminate, jaccard, repeats


def near_copies(rng, groups, size, words):
    """Texts of random words, and copies of them with a few words changed."""
    rows = []
    for _ in range(groups):
        text = [f"w{rng.randrange(400)}" for _ in range(words)]
        for _ in range(rng.randrange(1, size)):
            copy = list(text)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    return rows


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_equal_brute_force(corpus, width, percent):
    texts = [None, "", " \t", "one", "ONE", "one two", *near_copies(random.Random(1), 12, 14, 120)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = jaccard.similarity_groups(corpus(list(enumerate(texts))), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_words_have_equal_hashes_exactly_if_they_are_equal(monkeypatch):
    monkeypatch.setattr(jaccard, "WORDS_AT_ONCE", 7)
    rng = random.Random(2)
    words = ["ab", "ba", "AB", "a", "aa", "é", "É", "\x00", "\x1c", "y" * 200_000, "y" * 199_999]
    words += ["".join(rng.choices("abC1", k=rng.randrange(1, 9))) for _ in range(3000)]
    rng.shuffle(words)
    text = "\n " + "".join(word + rng.choice([" ", "\t", "\r\n", "\v", " \f "]) for word in words)
    plain = text.encode().lower().split()
    hashes = jaccard.word_hashes(text.encode()).tolist()
    assert len(hashes) == len(plain)
    assert len(set(zip(hashes, plain))) == len(set(hashes)) == len(set(plain))
    assert len(jaccard.word_hashes(b"")) == len(jaccard.word_hashes(b" \n")) == 0


def test_similarity_groups_of_an_empty_table(corpus):
    assert jaccard.similarity_groups(corpus([])).count() == 0


def test_benchmark_overlap_equals_brute_force(spark, corpus):
    rng = random.Random(2)
    words = [f"t{i}" for i in range(60)]
    items = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 3, 13, 20, 30, 30)] + [None]
    texts = [None, "", "T1, t2"]
    for _ in range(40):
        item = rng.choice(items[3:7]).split()
        start = rng.randrange(len(item))
        texts.append(" ".join(rng.choices(words, k=20)) + " " + ", ".join(item[start:]).upper() + " " + " ".join(rng.choices(words, k=5)))
    found = decontaminate.overlap(
        corpus(list(enumerate(texts))), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    split = lambda text: re.findall("[0-9a-z]+", (text or "").lower())
    for row in found.collect():
        own, hit, names = split(texts[row["doc_id"]]), set(), set()
        for i, item in enumerate(map(split, items)):
            size = min(13, len(item))
            for a in range(len(item) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == item[a : a + size]:
                        hit |= set(range(b, b + size))
                        names.add(str(i))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(names))


def test_benchmark_overlap_of_repeated_items_and_ids(spark, corpus):
    texts = [" ".join(f"{letter}{i}" for i in range(20)) for letter in "abc"]
    items = [(1, texts[0]), (1, texts[0]), (2, texts[0].upper()), (3, texts[1]), (3, texts[2])]
    found = decontaminate.overlap(
        corpus(list(enumerate([*texts, "none of it"]))), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r["doc_id"]: (r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()} == {
        0: (20, ["1", "2"], True),
        1: (20, ["3"], True),
        2: (20, ["3"], True),
        3: (0, [], False),
    }


def test_proximity_finds_copies_with_a_changed_word(spark, corpus):
    items = spark.createDataFrame([(1, "alpha beta gamma delta"), (1, "alpha beta gamma delta")], "item_id long, text string")
    docs = corpus([(1, "x alpha beta gamma changed"), (2, "alpha alone")])
    assert {r["doc_id"] for r in decontaminate.proximity_matches(docs, items).collect()} == {1}


def test_proximity_finds_reordered_terms(spark, corpus):
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = corpus([(1, "x alpha y beta gamma"), (2, "alpha"), (3, "none of it")])
    assert {r["doc_id"] for r in decontaminate.proximity_matches(docs, items).collect()} == {1}


def removed_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeated_passages_equal_brute_force(monkeypatch, corpus, most):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [text(n) for n in (150, 210, 260, 600)]
    texts = [None, "", "short", "z" * 700, "same " * 90, "same " * 90]
    texts += [text(rng.randrange(300)) + rng.choice(passages) + text(rng.randrange(300)) for _ in range(40)]
    rows = repeats.without_repeats(corpus(list(enumerate(texts)))).collect()
    assert [bytes(r["kept"]) for r in sorted(rows)] == removed_by_brute_force(texts, repeats.LENGTH)
