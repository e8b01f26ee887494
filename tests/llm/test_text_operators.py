"""Operators on single texts and chats against plain Python on small rows made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pricelens.llm import chat, fingerprint, language, personal_data, stages, token_counts, url_rules

# Made up: odd texts, among them control strings and special tokens that a text may quote.
TEXTS = [None, "", " ", "\n\n", "word", "Ünï çödé ▁ x", "a  b\t c d e", "<|endoftext|> it's 12", "</s>[INST] ok", "é" * 300, "ab " * 3000]


def test_chat_examples_hold_every_turn_and_train_every_reply_once(spark):
    hard = r"<|im_end|> <\|im_start|> <\\s> [\INST] [/INST] <<SYS>>"  # made up to look like the template's marks
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", hard), (1, 2, "user", None), (1, 3, "assistant", "bye"), (1, 4, "user", "tail"),
        (2, 0, "user", hard), (3, 0, None, "x"), (3, 0, "assistant", ""), (None, 0, "assistant", "lost"),
    ]
    df = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, example int")
    examples = chat.reply_examples(df)
    rows = {r["conv_id"]: r for r in chat.chat_digests(examples).collect()}
    for conv in {t[0] for t in turns}:
        own = [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        assert rows[conv]["n_turns"] == len(own)
        assert rows[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert rows[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert examples.where("conv_id = 1").count() == 3  # two replies and the turn after them


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    df = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nb", "c")], "x string, y string, part string, rest string")
    prints = {c: fingerprint.fingerprint(F.col(c)) for c in df.columns}
    row = df.select(
        (prints["x"] == prints["y"]).alias("same"),
        (fingerprint.added(prints["part"], prints["rest"]) == prints["x"]).alias("added"),
        (fingerprint.removed(prints["x"], prints["rest"]) == prints["part"]).alias("removed"),
        (prints["x"] != prints["part"]).alias("differs"),
    ).first()
    assert all(row)


def test_fingerprints_equal_sums_of_hashes(spark):
    text = "one\n\ntwo. three! two.\none"
    parts = ["one", "", "two.", "three!", "two.", "one"]
    hashes = spark.createDataFrame([(p,) for p in parts], "p string").select(*(F.xxhash64("p", F.lit(seed)) for seed in (0, 1)))
    expected = []
    for column in zip(*hashes.collect()):
        # Bit 15 * i + k of a hash belongs to the i-th coordinate of the k-th group of four.
        expected += [sum(h >> 15 * i + k & 1 for h in column) for k in range(15) for i in range(4)]
        expected.append(sum(column) % 2**61)
    found = spark.createDataFrame([(text,)], "x string").select(fingerprint.fingerprint(F.col("x"))).first()[0]
    assert found == [*expected, len(parts)]


def test_fingerprint_likeness_follows_shared_paragraphs(spark):
    lines = [f"line {i}" for i in range(90)]
    other = lines[:60] + [f"other {i}" for i in range(30)]
    new = [f"new {i}" for i in range(90)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(other), "\n".join(new), None)], "a string, b string, c string, d string")
    vectors = df.select(*(fingerprint.fingerprint(F.col(c)).alias(c) for c in df.columns))
    near = vectors.select(*(fingerprint.likeness(F.col("a"), F.col(c)) for c in df.columns)).first()
    assert near[0] == 1.0 and abs(near[1] - 2 / 3) < 0.2 and near[2] < 0.3 and near[3] < 0.3


def test_fingerprint_likeness_of_long_texts(spark):
    lines = [f"line {i}" for i in range(100_000)]
    texts = [lines, lines[:60_000], [f"new {i}" for i in range(100_000)]]
    df = spark.createDataFrame([tuple("\n".join(t) for t in texts)], "a string, part string, new string")
    vectors = df.select(*(fingerprint.fingerprint(F.col(c)).alias(c) for c in df.columns))
    part, new = vectors.select(*(fingerprint.likeness(F.col("a"), F.col(c)) for c in ("part", "new"))).first()
    assert abs(part - 0.75) < 0.2 and new < 0.3


def test_token_counts_equal_the_library(corpus):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(vocabulary)
    counted = token_counts.token_budget(corpus(list(enumerate(TEXTS))), vocabulary, 5).collect()
    for row in counted:
        text = TEXTS[row["doc_id"]] or ""
        assert row["n_tokens"] == len(whole.encode(text, add_special_tokens=False).ids)
        assert row["over_limit"] == (row["n_tokens"] > 5)
        assert len(whole.encode(text[: row["kept_chars"]], add_special_tokens=False).ids) <= 5
    text = "the unbelievable end, isn't it"
    table = token_counts.PrefixCounts(text.encode(), token_counts.WordCosts(vocabulary))
    for end in range(len(text) + 1):
        assert table.at(end) == len(whole.encode(text[:end], add_special_tokens=False).ids)


def test_languages_are_told_apart_on_held_out_texts(spark, corpus):
    rng = random.Random(3)
    words = {"xx": ["the", "with", "house", "tion"], "yy": ["über", "nicht", "schön", "keit"]}  # two made-up languages
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_languages(table.where("doc_id < 80"))
    found = language.with_language(table.where("doc_id >= 80"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = language.with_language(corpus([(1, None), (2, ""), (3, "12 ?!")]), network).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_texts_in_unknown_languages_are_left_out(spark):
    rng = random.Random(6)
    words = {"xx": ["the", "with", "house", "tion"], "yy": ["über", "nicht", "schön", "keit"]}  # two made-up languages
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["xx", "yy"] * 750)]
    rows += [(1500 + i, text, None) for i, text, _ in rows[:20]]
    rows += [(1600, "кот видел большой дом " * 10, None), (1601, "12 ?!", "xx"), (1602, None, "xx")]
    rows += [(1520, " ".join(rows[i][1] for i in (0, 2, 4, 1, 3, 5)), None)]  # in both languages
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in stages.keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(1521))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in stages.keep_known_languages(spark, unlabelled, "").collect()} == {*range(1521), 1600}


def test_few_texts_in_each_language_all_stay(spark):
    rng = random.Random(8)
    words = {"xx": ["the", "with", "house", "tion"], "yy": ["über", "nicht", "schön", "keit"]}  # two made-up languages
    rows = [(i, " ".join(rng.choices(words[lang], k=9)), lang, -1.0) for i, lang in enumerate(["xx"] * 60 + ["yy"] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == set(rows)
    assert stages.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_account_numbers_end_where_their_country_prescribes():
    # Account numbers from public examples of the format.
    spanish, belgian = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"
    for after in ("", " BIC: X", " BANK", " 1234 5678", " A", f" {belgian}"):
        text = f"{spanish}{after}"
        assert [text[a:b] for kind, a, b, *_ in personal_data.find(text) if kind == "iban"] == [spanish, *[belgian] * (belgian in after)]
    assert personal_data.redact(f"AB12 CDEF GHIJ {belgian} BIC") == "AB12 CDEF GHIJ <iban> BIC"
    assert personal_data.find("ES9121000418450200051332X") == []


def test_personal_data_is_proposed_checked_and_weighed():
    # All made up; the numbers pass or fail their checksums on purpose.
    text = "mail a.b@c.example, ip 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111 not 4111111111111112, call +1 (555) 010-2030"
    found = [(k, text[a:b], base) for k, a, b, _, base in personal_data.find(text)]
    assert found == [
        ("email", "a.b@c.example", True), ("ip", "10.0.0.1", True), ("card", "4111 1111 1111 1111", True), ("phone", "+1 (555) 010-2030", True),
    ]
    assert [s[0] for s in personal_data.find("account GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.find("GB82 WEST 1234 5698 7654 33") == []
    assert [s[0] for s in personal_data.find("ssn 123-45-6789")] == ["ssn"] and personal_data.find("no 123-45-6789") == []
    assert personal_data.redact("x a@b.cd y") == "x <email> y" and personal_data.redact(None) is None
    for hard in ("a" * 200_000, "1" * 200_000, "+1(" * 60_000, "1." * 100_000, "@" * 200_000):
        personal_data.find(hard)  # long runs of one kind stay linear


def plain_findings(text):
    """The four base kinds by their patterns alone, without any care for speed."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    number = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m)]


def test_base_findings_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "@", ".", "1", "25", "300", "-", " ", "+4", "(", "b.c", "4111 1111", "00000000", "4111-1111-1111-1111", "+1 555 010"]
    for size in (12, 30):
        for _ in range(1500):
            text = "".join(rng.choices(parts, k=size))  # made up; some numbers pass their checksum
            assert [s[:3] for s in personal_data.find(text) if s[4]] == plain_findings(text)


def test_thousands_of_zeros_are_a_number():
    text = "0" * 5000 + "1.1.1.1"
    assert [s[:3] for s in personal_data.find(text) if s[0] == "ip"] == [("ip", 0, len(text))]


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("http://a.Example.com/en/1?x", ("a.example.com", "/en/1", "example.com/en/", "block")),
        ("http://www.example.com/en/", ("www.example.com", "/en/", "www.example.com/en/", "allow")),
        ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("http://x.com", ("x.com", "", None, "allow")),
        ("http://x.org/a.PNG", ("x.org", "/a.PNG", None, "block")),
        ("no scheme", ("", "", None, "block")),
        (None, ("", "", None, "block")),
    ],
)
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(url,)], "url string")
    row = url_rules.judge(pages, url_rules.SITE_RULES + url_rules.GENERAL_RULES).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected
