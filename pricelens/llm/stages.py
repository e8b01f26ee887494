"""Stages of corpus preparation: each takes (spark, docs, data_dir) and returns the documents that go on.

``docs`` has the columns of ``documents``, and all stages but the last return them.  Rows are left out by their
``doc_id``, so a row without one always stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontaminate, jaccard, language, personal_data, pieces
from pricelens.llm.jobs import tokenizer_file
from pricelens.session import checkpoint_dir, load_table

SHORT = 50  # characters; too few to tell a language from


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``unwanted``."""
    return docs.join(jaccard.small(unwanted.select("doc_id").checkpoint()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without any letter, and those that are in none of the languages that ``lang`` names.

    The network learns from nine tenths of the labelled texts; the others show how clear texts in each language are.
    A text below that stays only if the network agrees with its label, or never learned the label's language.  Nothing is
    left out for being unclear in a language that the network does not tell reliably, or for being ``SHORT``.  Without any
    label all texts with letters stay.
    """
    labelled = docs.where(F.col("lang") != language.UNKNOWN).select("doc_id", "text", "lang")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    network = language.fit_languages(labelled.where(~held_out))
    if network.languages == [language.UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    reached = F.lit(True)
    for lang, least in language.least_clarity(labelled.where(held_out), network).items():
        reached = F.when(F.col("lang_pred") == lang, F.col("clarity") >= least).otherwise(reached)
    label = F.nullif(F.col("lang"), F.lit(language.UNKNOWN))
    confirmed = F.coalesce((label == F.col("lang_pred")) | ~label.isin(network.languages), F.lit(False))
    rows = docs.select("text", "lang", F.struct("*").alias("row"))  # whatever the columns of ``docs`` are called
    found = language.with_language(rows, network).where(F.col("lang_pred") != language.UNKNOWN)
    return found.where(confirmed | reached | (F.length("text") < SHORT)).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word sequences, keep the first by ``doc_id``."""
    groups = jaccard.similarity_groups(docs, width=5, percent=80)
    return without(docs, groups.where("component_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items."""
    checkpoint_dir(spark)
    found = decontaminate.overlap(docs, load_table(spark, data_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks, and bring ``n_chars`` up to date."""
    clean = personal_data.redacted(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts as piece ids: ``doc_id`` and ``ids``."""
    return pieces.encode(docs, pieces.read_pieces(tokenizer_file("piece_bpe_32k.model")))
