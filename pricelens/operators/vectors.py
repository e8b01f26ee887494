"""Text vectors: n-grams, vocabulary, TF-IDF and truncated SVD.

* The vocabulary is fitted with two map-side-combined counts (occurrences and
  documents per term), a distributed top-k and a distributed ranking of the
  kept terms; no step gathers the vocabulary on the driver.
* TF-IDF is computed in long form ``(sample_id, term, weight)`` on products
  already hash-partitioned by ``sample_id``: the vocabulary is broadcast when
  its counted size allows (it is the parameter k in every preset), so counting
  terms per document and normalizing per document need no further shuffle.
* SVD sums up the Gram matrix of the training TF-IDF rows, or its product
  with a few columns, in one pass or a handful, and solves a small
  eigenproblem on the driver.  The projection multiplies each Arrow batch of
  sparse rows by the broadcast k-column basis.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricelens.functions import text as tx
from pricelens.operators.encoding import ordered_index
from pricelens.session import cut_lineage, join_lookup, ship_package

GRAM_TERMS = 2048  # 32 MB for the whole Gram matrix
PASSES = 4
EXTRA = 20  # columns beyond the components wanted


def ngram_column(text: Column, lo: int = 1, hi: int = 2) -> Column:
    """Lower-cased word n-grams (tokens of two or more word characters), n in lo..hi."""
    return tx.ngrams(tx.word_tokens(tx.lowered(text)), lo, hi)


def strip_accents_column(text: Column) -> Column:
    """NFKD-decompose and drop non-spacing marks (Arrow-batched Python; Spark has no NFKD)."""

    @F.pandas_udf(T.StringType())
    def _strip(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            return "".join(ch for ch in unicodedata.normalize("NFKD", v) if unicodedata.category(ch) != "Mn")

        return s.map(one)

    return _strip(text)


@dataclass
class Vocabulary:
    """Kept terms with their index, document frequency and total count, and the number of documents."""

    terms: DataFrame
    n_docs: int

    @property
    def size(self) -> int:
        return self.terms.count()


def fit_vocabulary(
    docs: DataFrame, ngrams: str, min_df: int = 1, max_df: float = 1.0, k: int | None = None
) -> Vocabulary:
    """Terms with min_df ≤ df ≤ max_df × N, the k with the greatest total (ties: smaller term).

    ``index`` is the kept term's rank in code-point order, assigned by a
    distributed ranking, so a vocabulary without ``k`` never passes through
    the driver.
    """
    bag = docs.select(ngrams).persist()
    n = bag.count()
    total = bag.select(F.explode(ngrams).alias("term")).groupBy("term").agg(F.count("*").alias("total"))
    df = bag.select(F.explode(F.array_distinct(ngrams)).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    stats = df.join(total, "term")
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n))
    if k is not None:
        kept = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(k)
    kept = cut_lineage(kept)
    bag.unpersist()
    terms = ordered_index(kept, "term", "index").join(kept, "term").select(
        "term", F.col("index").cast("int"), F.col("df").cast("long"), F.col("total").cast("long")
    )
    return Vocabulary(terms=cut_lineage(terms), n_docs=n)


def tfidf_long(docs: DataFrame, ngrams: str, vocab: Vocabulary) -> DataFrame:
    """(sample_id, term, index, weight): sublinear tf × smoothed idf, L2-normalized per document.

    ``docs`` should be partitioned by ``sample_id`` (as deduplicated products
    are); the broadcast vocabulary keeps every later step within partitions.
    """
    idf = vocab.terms.select(
        "term",
        "index",
        (F.log((F.lit(1.0 + vocab.n_docs)) / (F.col("df") + 1)) + 1).alias("idf"),
    )
    tokens = docs.select("sample_id", F.explode(ngrams).alias("term"))
    kept = join_lookup(tokens, idf, "term", how="inner", rows=vocab.size)
    tf = kept.groupBy("sample_id", "term", "index", "idf").agg(F.count("*").alias("tf"))
    raw = tf.withColumn("raw", (1 + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("sample_id")))
    return raw.select("sample_id", "term", "index", (F.col("raw") / norm).alias("weight"))


def sparse_rows(long: DataFrame) -> DataFrame:
    """Long form to one row per document: parallel arrays of term indices and weights."""
    return long.groupBy("sample_id").agg(
        F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_e")
    ).select("sample_id", F.col("_e.index").alias("indices"), F.col("_e.weight").alias("values"))


@dataclass
class SvdModel:
    """Right singular vectors (n_terms × k), signed so each column's largest loading is positive."""

    basis: np.ndarray
    singular_values: np.ndarray

    @property
    def k(self) -> int:
        return self.basis.shape[1]


def gram_times(rows: DataFrame, n_terms: int, factor: np.ndarray | None) -> np.ndarray:
    """AᵀA times ``factor`` (or AᵀA itself) for the matrix A of sparse ``rows``, in one pass.

    Each task adds up its own rows first, so one row per task and term is shuffled.
    """
    shared = rows.sparkSession.sparkContext.broadcast(factor)
    ship_package(rows.sparkSession)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = shared.value
        total = np.zeros((n_terms, n_terms if factor is None else factor.shape[1]))
        for batch in batches:
            for own, weights in zip(batch["indices"], batch["values"]):
                if factor is None:
                    total[np.ix_(own, own)] += np.outer(weights, weights)
                else:
                    total[own] += np.outer(weights, weights @ factor[own])
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"term": used, "sums": list(total[used])})

    parts = rows.select("indices", "values").mapInPandas(add, "term int, sums array<double>")
    sums = parts.groupBy("term").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    width = n_terms if factor is None else factor.shape[1]
    result = np.zeros((n_terms, width))
    found = sums.toArrow()  # as many rows as the vocabulary has terms
    result[found["term"].to_numpy()] = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return result


def fit_svd(rows: DataFrame, n_terms: int, k: int) -> SvdModel:
    """Top-k right singular vectors of the (uncentred) matrix of sparse rows.

    Up to ``GRAM_TERMS`` terms they come from the whole Gram matrix.  Beyond, a random subspace is multiplied by it
    ``PASSES`` times (N. Halko and others, 2011), which leaves small errors in the last components.
    """
    k = max(0, min(k, n_terms))
    if k == 0:
        return SvdModel(np.zeros((n_terms, 0)), np.zeros(0))
    if n_terms <= GRAM_TERMS:
        squares, vectors = np.linalg.eigh(gram_times(rows, n_terms, None))
    else:
        basis = np.random.default_rng(42).normal(size=(n_terms, min(n_terms, k + EXTRA)))
        for _ in range(PASSES):
            basis, _ = np.linalg.qr(gram_times(rows, n_terms, basis))
        squares, turned = np.linalg.eigh(basis.T @ gram_times(rows, n_terms, basis))
        vectors = basis @ turned
    s = np.sqrt(np.maximum(squares[::-1][:k], 0))
    v = vectors[:, ::-1][:, :k]
    keep = s > 1e-6 * s[0]
    s, v = s[keep], v[:, keep]
    largest = np.abs(v).argmax(axis=0)
    return SvdModel(basis=v * np.where(v[largest, np.arange(v.shape[1])] < 0, -1.0, 1.0), singular_values=s)


def project(rows: DataFrame, model: SvdModel, out: str = "svd") -> DataFrame:
    """Each sparse row times the basis, as ``array<double>`` of length k (batched in NumPy)."""
    spark = rows.sparkSession
    ship_package(spark)
    basis = spark.sparkContext.broadcast(model.basis)
    k = model.k

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = basis.value
        for b in batches:
            vals = []
            for idx, w in zip(b["indices"], b["values"]):
                if idx is None or len(idx) == 0:
                    vals.append(np.zeros(k))
                else:
                    vals.append(np.asarray(w, dtype=np.float64) @ v[np.asarray(idx, dtype=np.int64)])
            yield pd.DataFrame({"sample_id": b["sample_id"], out: [list(map(float, x)) for x in vals]})

    schema = T.StructType(
        [T.StructField("sample_id", T.LongType()), T.StructField(out, T.ArrayType(T.DoubleType()))]
    )
    return rows.select("sample_id", "indices", "values").mapInPandas(run, schema)


def svd_features(
    products: DataFrame, text_col: str, vocab_kwargs: dict, k: int, ngram_range=(1, 2), strip_accents=False,
    out: str = "svd",
) -> tuple[DataFrame, Vocabulary, SvdModel]:
    """Fit vocabulary, TF-IDF and SVD on train rows and return k components for every product.

    Products without a kept term get a zero vector.
    """
    text = F.col(text_col)
    if strip_accents:
        # The Python step runs in its own projection, before the JVM-side tokenizer.
        products = products.select("sample_id", "split", strip_accents_column(text).alias("_stripped"))
        text = F.col("_stripped")
    docs = products.select("sample_id", "split", ngram_column(text, *ngram_range).alias("ngrams")).persist()
    vocab = fit_vocabulary(docs.where(F.col("split") == "train"), "ngrams", **vocab_kwargs)
    n_terms = vocab.size
    long = tfidf_long(docs, "ngrams", vocab)
    rows = sparse_rows(long)
    train_rows = rows.join(docs.where(F.col("split") == "train").select("sample_id"), "sample_id", "left_semi").persist()
    model = fit_svd(train_rows, n_terms, k)
    all_rows = docs.select("sample_id").join(rows, "sample_id", "left")
    proj = project(all_rows, model, out)
    return proj, vocab, model
