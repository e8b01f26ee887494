"""Jobs over a corpus folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontaminate, jaccard, language, personal_data, pieces, repeats, token_counts, vector_codes, vector_links
from pricelens.session import checkpoint_dir, load_table

TOKEN_LIMIT = 2048  # tokens of a training sequence


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact length in tokens of every document, and whether it exceeds a training sequence."""
    docs = load_table(spark, data_dir, "documents")
    return token_counts.token_budget(docs, tokenizer_file("word_bpe_49k.json"), TOKEN_LIMIT)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs).drop("text")
    base = F.filter("spans", lambda s: s["base"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(counted, personal_data.BASE_KINDS),
        F.sha2(personal_data.joined(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.joined(F.col("spans")).alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    network = language.fit_languages(docs.where(~held_out))
    return language.with_language(docs.drop("lang"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word by word."""
    checkpoint_dir(spark)
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.overlap(docs, load_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard.similarity_groups(docs, width=3, percent=90)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with its length and a digest of what the ids decode to."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode(docs, vocabulary)
    text = pieces.decoded(F.col("ids"), vocabulary, spark)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2(text.cast("binary"), 256).alias("decoded_sha256")
    )


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages that the corpus holds more than once."""
    found = repeats.without_repeats(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight codes of one byte, with its error and that of all vectors with its label."""
    coded, books = vector_codes.compress(load_table(spark, data_dir, "embeddings"), keep=("label",))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(books.written().encode()).hexdigest()
    return coded.join(jaccard.small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many others each vector is nearly parallel to, and which one of its group to keep."""
    found = vector_links.link_vectors(load_table(spark, data_dir, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
