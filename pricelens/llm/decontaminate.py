"""Find passages of benchmark items in training documents with a positional inverted index.

The index holds postings (term, document, position) of training tokens.  Only terms that a lookup starts from are
stored: in every run of ``window`` consecutive item words, the ``ANCHORS`` terms that are rarest in the training texts.
A posting's position minus the term's place in the item tells where in the document the item would begin.  Lists of one
item that agree on it intersect there, and only those places are compared word by word.

Words are runs of ASCII letters, digits and any other character from U+0080 on, with A-Z in lower case.  An item with
fewer words than ``window`` is looked up whole, and one without words is never found.  Null texts have no words.

Items may be repeated, and an ``item_id`` may have several texts.  So each distinct sequence of words is one phrase with a
key of its own, and the ids of its items come back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANCHORS = 2
BROADCAST_ROWS = 200_000  # rows of a few dozen bytes; a larger side is joined by a shuffle


def raw_words(text: Column) -> Column:
    """The words of a text, still with their capitals; lowering single words is cheaper than whole texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def lowered(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, UPPER.lower()))


def small(side: DataFrame) -> DataFrame:
    """Mark a join side for broadcast if a count shows it to be small."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def tokens(docs: DataFrame) -> DataFrame:
    """One row per word of each document: ``doc_id``, ``at`` (from 0) and ``term``."""
    return docs.select("doc_id", F.posexplode(raw_words(F.col("text"))).alias("at", "word")).select(
        "doc_id", "at", lowered(F.col("word")).alias("term")
    )


def item_phrases(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct texts of items as ``phrase`` (a key) and ``words``, and which items have them: ``item_id``, ``phrase``."""
    worded = items.select("item_id", F.transform(raw_words(F.col("text")), lowered).alias("words")).where(F.size("words") > 0)
    # The checkpoint keeps the keys as they were first dealt out.
    phrases = worded.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words").checkpoint()
    return phrases, worded.distinct().join(small(phrases), "words").select("item_id", "phrase").checkpoint()


def anchor_terms(phrases: DataFrame, docs: DataFrame, window: int, exact: bool = True) -> DataFrame:
    """The places from which phrases are looked up: ``phrase``, ``place``, ``term``.

    If ``exact``, a term that no document holds rules out all windows around it.
    """
    placed = phrases.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    terms = placed.select("term").distinct()
    counts = tokens(docs).join(small(terms), "term").groupBy("term").count()
    # A place belongs to each window that begins up to window - 1 words before it and ends within the phrase.
    first = F.greatest(F.lit(0), F.col("place") - window + 1)
    last = F.greatest(F.lit(0), F.least(F.col("place"), F.col("n") - window))
    in_windows = placed.join(counts, "term").select("phrase", "n", "place", "term", "count", F.explode(F.sequence(first, last)).alias("begins"))
    rarest = Window.partitionBy("phrase", "begins").orderBy("count", "place")
    complete = Window.partitionBy("phrase", "begins")
    ranked = in_windows.withColumn("rank", F.row_number().over(rarest)).withColumn("found", F.count("*").over(complete))
    if exact:
        ranked = ranked.where(F.col("found") == F.least(F.lit(window), F.col("n")))
    return ranked.where(F.col("rank") <= ANCHORS).select("phrase", "place", "term").distinct()


def phrase_matches(docs: DataFrame, phrases: DataFrame, window: int = 13) -> DataFrame:
    """Exact matches of at least ``window`` consecutive words of a phrase, or of a whole shorter one.

    ``docs`` has unique ``doc_id`` and ``text``, ``phrases`` comes from ``item_phrases``.  Returns ``doc_id``, ``phrase``,
    ``begins`` (document word at which the match begins) and ``n_words``.
    """
    docs = docs.select("doc_id", "text")
    anchors = anchor_terms(phrases, docs, window).checkpoint()
    index = tokens(docs).join(small(anchors.select("term").distinct()), "term")
    starts = (
        index.join(small(anchors), "term")
        .groupBy("doc_id", "phrase", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.count("*").alias("agree"))
    )
    sizes = phrases.select("phrase", "words", F.least(F.lit(window), F.size("words")).alias("least"))
    likely = (
        starts.join(small(sizes.drop("words")), "phrase")
        .where(F.col("agree") >= F.least(F.lit(ANCHORS), F.col("least")))
        .join(small(sizes.drop("least")), "phrase")
        .checkpoint()
    )
    # The phrase's words beside the document's.  A phrase may begin before the document does; those words have no counterpart.
    ahead = F.greatest(F.lit(0), -F.col("shift"))
    there = F.slice(raw_words(F.col("text")), F.greatest(F.lit(1), F.col("shift") + 1), F.size("words") - ahead)
    texts = docs.join(small(likely), "doc_id").select(
        "doc_id", "phrase", "shift", "least",
        F.zip_with("words", F.concat(F.array_repeat(F.lit(""), ahead), there), lambda word, other: F.when(lowered(other) == word, "1").otherwise("0")).alias("agreement"),
    )
    marked = texts.withColumn("marks", F.array_join("agreement", "")).where(F.contains("marks", F.expr("repeat('1', least)")))
    # Runs of equal words: what remains between the differing ones, each with its place.
    runs = marked.select("doc_id", "phrase", "shift", "least", F.posexplode(F.split("marks", "0")).alias("zeros", "run"), "marks")
    before = F.length(F.expr("substring_index(marks, '0', zeros)")) + F.least(F.col("zeros"), F.lit(1))
    return runs.where(F.length("run") >= F.col("least")).select(
        "doc_id", "phrase", (F.col("shift") + before).alias("begins"), F.length("run").alias("n_words")
    )


def proximity_matches(docs: DataFrame, items: DataFrame, slop: int = 5, window: int = 13) -> DataFrame:
    """Places where the rarest terms of an item stand close to their distances in the item, exact or not.

    Returns ``doc_id``, ``item_id``, ``begins`` and ``terms``: how many of the item's anchors agree on a beginning up to
    ``slop`` words.  At least two must, or one for an item of one word.
    """
    phrases, owners = item_phrases(items)
    anchors = anchor_terms(phrases, docs, window, exact=False).checkpoint()
    starts = tokens(docs).join(small(anchors), "term").select("doc_id", "phrase", "term", (F.col("at") - F.col("place")).alias("begins"))
    near = Window.partitionBy("doc_id", "phrase").orderBy("begins").rangeBetween(0, slop)
    sizes = phrases.select("phrase", F.least(F.lit(ANCHORS), F.size("words")).alias("least"))
    return (
        starts.withColumn("terms", F.size(F.collect_set("term").over(near)))
        .join(small(sizes), "phrase")
        .where(F.col("terms") >= F.col("least"))
        .join(small(owners), "phrase")
        .groupBy("doc_id", "item_id", "begins")
        .agg(F.max("terms").alias("terms"))
    )


def overlap(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside matches, ``items`` found (sorted as strings) and ``contaminated``.

    A document is contaminated if at least one in ``share`` of its words is hit.
    """
    phrases, owners = item_phrases(items)
    matches = phrase_matches(docs, phrases, window)
    hit = matches.select("doc_id", F.explode(F.sequence("begins", F.col("begins") + F.col("n_words") - 1)).alias("at"))
    owned = matches.select("doc_id", "phrase").distinct().join(small(owners), "phrase")
    found = owned.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = hit.distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    sizes = docs.select("doc_id", F.size(raw_words(F.col("text"))).cast("long").alias("n_words"))
    return (
        sizes.join(hits.join(found, "doc_id"), "doc_id", "left")
        .withColumns(
            {
                "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
                "items": F.coalesce("items", F.array().cast("array<string>")),
            }
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
    )
