"""Exact token counts of every prefix of a text, without encoding the text again.

A token of the supported vocabularies never spans white space.  So the count
of a prefix that ends with a word is the count of the prefix one word shorter
plus the tokens of the last word.  This recurrence runs over the words of a text
and keeps each value.  The table then answers how long the text is, whether it
fits a budget and where to cut it.  Only words not seen before are encoded.

The counts equal those of the ``tokenizers`` library over the whole text
without added special tokens.  A null text counts as empty.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from pricelens.session import ship_package

WORD = re.compile(rb"[^ \t-\r]+")
REMEMBERED = 1_000_000  # words a worker keeps; later it starts anew
LONGEST_REMEMBERED = 64  # bytes; longer words hardly repeat


class WordCosts:
    """Token counts by word, encoded in batches and kept up to a bound."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def encoded(self, words: list[bytes]) -> list[int]:
        texts = [w.decode() for w in words]
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, words: list[bytes]) -> list[int]:
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self.encoded(new)))
        costs = [known[w] for w in words]
        for w in new:
            if len(w) > LONGEST_REMEMBERED:
                del known[w]
        return costs


class PrefixCounts:
    """The token count of every prefix of one text that ends with a word (entry k: the first k words)."""

    def __init__(self, text: bytes, costs: WordCosts):
        self.text, self.costs = text, costs
        self.counts = list(accumulate(costs.of(text.split()), initial=0))

    def total(self) -> int:
        return self.counts[-1]

    def ends(self) -> list[int]:
        """Byte offset at which each prefix ends."""
        return [0, *(m.end() for m in WORD.finditer(self.text))]

    def at(self, end: int) -> int:
        """Tokens of the first ``end`` bytes; a word cut in two is the only part encoded."""
        words = self.text[:end].split()
        whole = len(words) - bool(words and end < len(self.text) and WORD.match(self.text[end - 1 : end]))
        return self.counts[whole] + sum(self.costs.of(words[whole:]))

    def cut(self, limit: int) -> int:
        """Bytes of the longest prefix of whole words with at most ``limit`` tokens; the whole text if it fits."""
        if self.total() <= limit:
            return len(self.text)
        low, high = 0, len(self.counts) - 1  # counts never fall from word to word
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.counts[middle] <= limit else (low, middle)
        return self.ends()[low]


def token_budget(docs: DataFrame, vocabulary: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``kept_chars``.

    ``vocabulary`` is a ``tokenizers`` JSON file on the driver; Spark ships it to the executors.
    ``kept_chars`` is the length in code points of the longest prefix of whole words within ``limit``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = WordCosts(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for row_key, row_text in zip(batch["key"], batch["text"]):
                data = (row_text or "").encode()
                table = PrefixCounts(data, costs)
                kept = len(data[: table.cut(limit)].decode())
                rows.append((row_key, len(data), table.total(), table.total() > limit, kept))
            yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_tokens", "over_limit", "kept_chars"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_tokens long, over_limit boolean, kept_chars long"
    return docs.selectExpr(f"`{key}` as key", f"`{text}` as text").mapInPandas(count, schema).withColumnRenamed("key", key)
