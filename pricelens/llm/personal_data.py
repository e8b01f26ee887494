"""Find personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Four kinds rest on a fixed pattern and check alone and are always reported
(``base`` is true): e-mail addresses, IPv4 addresses, card numbers that pass the
Luhn test, and international phone numbers.  Other findings start from a weaker
proposal.  Their score rises when a word that names such data stands shortly
before them, and they are reported from ``KEEP`` on: IBANs (mod-97), social
security numbers, access tokens, and card or phone numbers inside a longer run
of digits that failed as a whole.

Every scan is linear in the text, so one very long text can't stall a task.
A null or empty text has no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import ship_package

KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "secret"]
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"

KEEP = 0.5  # least score of a reported finding
CONTEXT_CHARS = 40  # how far before a finding a context word may stand
CONTEXT_GAIN = 0.4

# Words that name a kind of data, in the languages of the corpora at hand.
CONTEXT = {
    "card": re.compile(r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(phone|call|mobile|tel|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"),
    "ssn": re.compile(r"(?i)\b(ssn|social security|tax id)\b"),
    "secret": re.compile(r"(?i)(token|secret|password|passwd|api.?key|access.?key)"),
}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits unless it also begins with the run,
# so the lookbehind changes no match and keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
CARD_PART = re.compile(r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PHONE_PART = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
# As a lookahead it proposes at every word, also inside an earlier proposal that ran on into the next number.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,64}(?![A-Za-z0-9])")

Span = tuple[str, int, int, float, bool]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The check digit rule of bank account numbers."""
    packed = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def ibans(text: str) -> Iterator[Span]:
    """Account numbers, each as long as its country prescribes; a word in capitals or a number may follow."""
    free = 0
    for m in IBAN.finditer(text):
        start, end = m.span(1)
        if start < free:
            continue
        if length := IBAN_LENGTHS.get(text[start : start + 2]):
            places = [i for i in range(start, end) if text[i] != " "]
            if len(places) < length or places[length:] and places[length] == places[length - 1] + 1:
                continue  # too short, or the prescribed length ends within a word
            end = places[length - 1] + 1
        if passes_mod97(text[start:end]):
            free = end
            yield "iban", start, end, score(text, "iban", start, 0.6), False


def emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``; looking back from it keeps long words linear."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (host := MAIL_HOST.match(text, at + 1)):
            free = host.end()
            yield "email", start, free, 1.0, True
        at = text.find("@", at + 1)


def score(text: str, kind: str, start: int, at_first: float) -> float:
    near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
    return min(1.0, at_first + CONTEXT_GAIN) if near else at_first


def numbers(text: str) -> Iterator[Span]:
    """Card and phone numbers; a run that fails as a whole is searched for a number that stands apart in it."""
    for m in CARD.finditer(text):
        if m.end() - m.start() < 13:
            continue
        if 16 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            yield "card", m.start(), m.end(), 1.0, True
            continue
        for part in CARD_PART.finditer(text, m.start(), m.end()):
            if passes_luhn(digits(part[0])):
                at_first = 0.6 if len(digits(part[0])) == 16 else 0.3
                yield "card", part.start(), part.end(), score(text, "card", part.start(), at_first), False
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(digits(m[0])) <= 15:
                yield "phone", m.start(), m.end(), 1.0, True
            elif part := PHONE_PART.match(text, m.start(), m.end()):
                yield "phone", part.start(), part.end(), score(text, "phone", part.start(), 0.6), False


def find(text: str | None) -> list[Span]:
    """All findings of one text, by kind and then by start, in code points with the end exclusive."""
    if not text:
        return []
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.groups()]  # int() refuses thousands of zeros
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end(), 1.0, True))
    found += numbers(text)
    found += ibans(text)
    for kind, pattern in (("ssn", SSN), ("secret", SECRET)):
        for m in pattern.finditer(text):
            found.append((kind, m.start(), m.end(), score(text, kind, m.start(), 0.2), False))
    found = [s for s in found if s[3] >= KEEP]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """The text with each finding replaced by its kind in angle brackets; overlapping findings give one mark."""
    if not text:
        return text
    pieces, done = [], 0
    for kind, start, end, _, _ in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def with_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add the array of findings in ``text`` as column ``out``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(find, texts)), dtype=object)

    return docs.withColumn(out, spans(F.col(text)))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data in ``text`` replaced by marks such as ``<email>``; null stays null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(redact, texts)), dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def joined(spans: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
