"""The fitted steps of a price model, as pipeline stages that can be saved and loaded.

A product goes in as a row of the catalog, with the numbers of its image if it has one.  Three blocks of numbers come out (text,
text components and image), then one scaled vector, then a price.  Every step holds all that was fitted for it, so a loaded
``PipelineModel`` needs no other table, and every row's result depends on that row alone: the same steps serve batches and
streams.  Steps read ``catalog_content`` and ``image`` and add columns; they move no row.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import features as fx
from pricelens.operators import models as mdl
from pricelens.operators import vectors as vec
from pricelens.session import ship_package

BLOCKS = ["text_block", "svd_block", "image_block"]


def sanitize(c: Column) -> Column:
    """NULL, NaN and ±Inf become 0."""
    x = c.cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def numbers(values) -> Column:
    """A literal array of doubles."""
    return F.array(*map(F.lit, map(float, values))).cast("array<double>")


def save_matrix(spark: SparkSession, path: str, matrix: np.ndarray) -> None:
    rows = [(i, row) for i, row in enumerate(matrix.tolist())]
    spark.createDataFrame(rows, "place int, numbers array<double>").coalesce(1).write.parquet(os.path.join(path, "basis"))


def load_matrix(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(os.path.join(path, "basis")).orderBy("place").collect()
    return np.array([r["numbers"] for r in rows]).reshape(len(rows), -1)


class StepWriter(MLWriter):
    def __init__(self, step: "Step"):
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        DefaultParamsWriter.saveMetadata(self.step, path, spark, extraMetadata={"state": self.step.state})
        self.step.save_parts(spark, path)


class StepReader(MLReader):
    def __init__(self, kind: type["Step"]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> "Step":
        spark = SparkSession.active()
        step = self.kind(**DefaultParamsReader.loadMetadata(path, spark)["state"])
        step.load_parts(spark, path)
        return step


class Step(Transformer, MLWritable, MLReadable):
    """A fitted step.  ``state`` is saved as JSON; larger parts are up to ``save_parts`` and ``load_parts``."""

    def __init__(self, **state):
        super().__init__()
        self.state = state

    def write(self) -> StepWriter:
        return StepWriter(self)

    @classmethod
    def read(cls) -> StepReader:
        return StepReader(cls)

    def save_parts(self, spark: SparkSession, path: str) -> None:
        pass

    def load_parts(self, spark: SparkSession, path: str) -> None:
        pass


class TextBlock(Step):
    """A preset's handcrafted text columns as ``text_block``, its label coded as on the training rows."""

    @staticmethod
    def fit(train: DataFrame, preset: str) -> "TextBlock":
        label = fx.PRESET_COLUMNS[preset][1]
        if label is None:
            return TextBlock(preset=preset, labels=[])
        # Presets tell a handful of units or categories apart, whatever the size of the catalog.
        found = fx.preset_raw(train, preset, keep=["sample_id"]).select(label).where(F.col(label).isNotNull()).distinct()
        return TextBlock(preset=preset, labels=sorted(r[0] for r in found.collect()))

    def names(self) -> list[str]:
        builder, label, coded, _ = fx.PRESET_COLUMNS[self.state["preset"]]
        return [coded if c == label else c for c in builder()]

    def _transform(self, df: DataFrame) -> DataFrame:
        builder, label, _, unseen = fx.PRESET_COLUMNS[self.state["preset"]]
        raw = {f"_text_{name}": column for name, column in builder().items()}
        columns = []
        for name in raw:
            column = F.col(name)
            if name == f"_text_{label}":
                place = F.array_position(F.array(*map(F.lit, self.state["labels"])).cast("array<string>"), column)
                column = F.when(place > 0, place - 1).otherwise(unseen)
            columns.append(sanitize(column))
        # The raw columns stay a projection of their own.  Written into the array, each would be worked out anew wherever
        # ``sanitize`` or a later step reads it.
        return fx.with_text(df).withColumns(raw).withColumn("text_block", F.array(*columns)).drop("_o", "_t", *raw)


class TermBlock(Step):
    """The text's TF-IDF vector over the fitted terms, projected on the fitted components, as ``svd_block``."""

    basis: np.ndarray

    @staticmethod
    def fit(train: DataFrame, vocab: dict, rank: int, ngram: tuple[int, int], strip_accents: bool) -> "TermBlock":
        step = TermBlock(ngram=list(ngram), strip_accents=strip_accents, terms=[], idf=[])
        docs = train.select("sample_id", step.ngrams(train).alias("ngrams")).persist()
        fitted = vec.fit_vocabulary(docs, "ngrams", **vocab)
        rows = fitted.terms.orderBy("index").select("term", "df").collect()  # a preset's number of terms
        step.state["terms"] = [r["term"] for r in rows]
        step.state["idf"] = [float(np.log((1 + fitted.n_docs) / (1 + r["df"])) + 1) for r in rows]
        step.basis = np.eye(len(rows))
        if rows:
            weights = docs.select(step.projected(F.col("ngrams"), sparse=True).alias("w")).select("w.*").persist()
            step.basis = vec.fit_svd(weights, len(rows), rank).basis
            weights.unpersist()
        docs.unpersist()
        return step

    def ngrams(self, df: DataFrame) -> Column:
        text = F.col("catalog_content")
        return vec.ngram_column(vec.strip_accents_column(text) if self.state["strip_accents"] else text, *self.state["ngram"])

    def projected(self, ngrams: Column, sparse: bool = False) -> Column:
        """The components of each list of n-grams; if ``sparse``, its weights before they are projected."""
        spark = SparkSession.active()
        ship_package(spark)
        shared = spark.sparkContext.broadcast(
            ({t: i for i, t in enumerate(self.state["terms"])}, np.array(self.state["idf"]), None if sparse else self.basis)
        )

        def weighed(grams) -> tuple[np.ndarray, np.ndarray]:
            places, idf, _ = shared.value
            counts = Counter(places[g] for g in grams if g in places)
            own = np.array(sorted(counts), np.int64)
            weights = (1 + np.log([counts[i] for i in own])) * idf[own] if len(own) else np.zeros(0)
            return own, weights / (np.sqrt((weights**2).sum()) or 1.0)

        if sparse:

            @F.pandas_udf("indices array<int>, values array<double>")
            def weigh(rows: pd.Series) -> pd.DataFrame:
                return pd.DataFrame([weighed(r) for r in rows], columns=["indices", "values"])

            return weigh(ngrams)

        @F.pandas_udf("array<double>")
        def project(rows: pd.Series) -> pd.Series:
            basis = shared.value[2]
            return pd.Series([weights @ basis[own] for own, weights in map(weighed, rows)], dtype=object)

        return project(ngrams)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("svd_block", self.projected(self.ngrams(df)))

    def save_parts(self, spark: SparkSession, path: str) -> None:
        save_matrix(spark, path, self.basis)

    def load_parts(self, spark: SparkSession, path: str) -> None:
        self.basis = load_matrix(spark, path)


class ImageBlock(Step):
    """The image's numbers as ``image_block``; a product without a valid image gets fixed ones.

    With a ``flag`` a last number tells whether there was an image.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        flag = [1.0] if self.state["flag"] else []
        own = F.concat(F.transform("image", sanitize), numbers(flag))
        return df.withColumn("image_block", F.coalesce(own, numbers([*self.state["missing"], *(0.0 for _ in flag)])))


class PixelBlock(Step):
    """The thumbnail in ``image_block`` by its principal components."""

    basis: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        basis = df.sparkSession.sparkContext.broadcast(self.basis)

        @F.pandas_udf("array<double>")
        def project(rows: pd.Series) -> pd.Series:
            return pd.Series([row @ basis.value for row in rows], dtype=object)

        return df.withColumn("image_block", project("image_block"))

    def save_parts(self, spark: SparkSession, path: str) -> None:
        save_matrix(spark, path, self.basis)

    def load_parts(self, spark: SparkSession, path: str) -> None:
        self.basis = load_matrix(spark, path)


class Scale(Step):
    """Every position of the blocks less its centre, divided by its spread; all of them together are ``features``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        for block in self.state["blocks"]:
            center, spread = (numbers(self.state[k][block]) for k in ("center", "spread"))
            shifted = F.zip_with(block, center, lambda x, c: x - c)
            df = df.withColumn(block, F.zip_with(shifted, spread, lambda x, s: x / s))
        return df.withColumn("features", array_to_vector(F.concat(*self.state["blocks"])))


class FoldBlend(Step):
    """``price``: the mean over the folds of their members' weighted sum, within the bounds of the preset.

    ``models[f][m]`` is member m of fold f; an ensemble fitted once has a single fold.
    """

    models: list[list[GBTRegressionModel]]

    def _transform(self, df: DataFrame) -> DataFrame:
        folds, names = [], []
        for f, members in enumerate(self.models):
            own = [f"_price_{f}_{m}" for m in range(len(members))]
            for name, model in zip(own, members):
                df = model.setPredictionCol(name).transform(df)
            folds.append(sum(mdl.from_log(F.col(n)) * F.lit(w) for n, w in zip(own, self.state["weights"])))
            names += own
        price = mdl.floor_at(sum(folds) / F.lit(float(len(folds))), self.state["floor"])
        if self.state["bounds"]:
            low, high = self.state["bounds"]
            price = F.when(price < low, low).when(price > high, high).otherwise(price)
        return df.withColumn("price", price).drop(*names)

    def paths(self, path: str) -> list[tuple[int, int, str]]:
        folds, members = self.state["folds"], len(self.state["weights"])
        return [(f, m, os.path.join(path, f"fold={f}", f"member={m}")) for f in range(folds) for m in range(members)]

    def save_parts(self, spark: SparkSession, path: str) -> None:
        mdl.run_parallel([lambda f=f, m=m, p=p: self.models[f][m].save(p) for f, m, p in self.paths(path)])

    def load_parts(self, spark: SparkSession, path: str) -> None:
        loaded = mdl.run_parallel([lambda p=p: GBTRegressionModel.load(p) for _, _, p in self.paths(path)])
        members = len(self.state["weights"])
        self.models = [loaded[i : i + members] for i in range(0, len(loaded), members)]
