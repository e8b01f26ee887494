"""Text-vector jobs: n-grams, accent stripping, vocabulary, TF-IDF and SVD (robust preset settings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import vectors as vec
from pricelens.plans.context import Tables
from pricelens.sources.catalog import write_table

ROBUST_VOCAB = {"min_df": 5, "max_df": 0.9, "k": 100}
ROBUST_RANK = 60


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word unigrams then bigrams of each listing."""
    products = Tables(spark, data_dir).products
    return products.select("sample_id", vec.ngram_column(F.col("catalog_content"), 1, 2).alias("ngrams"))


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing text with accents removed (NFKD, non-spacing marks dropped)."""
    products = Tables(spark, data_dir).products
    text = F.coalesce(F.col("catalog_content"), F.lit(""))
    return products.select("sample_id", vec.strip_accents_column(text).alias("stripped"))


def _docs(tb: Tables) -> DataFrame:
    return tb.products.select(
        "sample_id", "split", vec.ngram_column(F.col("catalog_content"), 1, 2).alias("ngrams")
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust preset's 100-term vocabulary fitted on train listings."""
    tb = Tables(spark, data_dir)
    docs = _docs(tb).where(F.col("split") == "train")
    vocab = vec.fit_vocabulary(docs, "ngrams", **ROBUST_VOCAB)
    return spark.read.parquet(write_table(vocab.terms, tb.out("vectors", "robust_vocabulary")))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sublinear, smoothed, L2-normalized TF-IDF weights of every listing, long form."""
    tb = Tables(spark, data_dir)
    docs = _docs(tb).persist()
    vocab = vec.fit_vocabulary(docs.where(F.col("split") == "train"), "ngrams", **ROBUST_VOCAB)
    return vec.tfidf_long(docs, "ngrams", vocab).select("sample_id", "term", "weight")


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's TF-IDF vector projected on the top 60 right singular vectors of the train matrix."""
    tb = Tables(spark, data_dir)
    proj, _, _ = vec.svd_features(tb.products, "catalog_content", ROBUST_VOCAB, ROBUST_RANK)
    return proj.select("sample_id", F.posexplode("svd").alias("component", "value")).select(
        "sample_id", F.col("component").cast("int"), "value"
    )
