"""Image and text vectors: from given networks, or fitted to the catalog.

A network is an ONNX file that the caller names: a headless CNN taking N×3×224×224 normalized input, or a language model taking
``input_ids`` and ``attention_mask`` of length 64, with its tokenizer.  It is loaded once per Python worker.

Without one, vectors are learned from the tables themselves: principal components of all images' thumbnails, and averages of
word vectors trained on all texts.  These tell similar pictures and texts apart from others, but know nothing beyond the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import images as im
from pricelens.functions import text as tx
from pricelens.session import ship_package
from pricelens.sources.assets import described

IMAGE_SIZE = 224
# Channel mean and standard deviation of the normalization the CNN was trained with.
IMAGE_MEAN = np.array([0.485, 0.456, 0.406])
IMAGE_STD = np.array([0.229, 0.224, 0.225])
TEXT_LENGTH = 64
BATCH_TEXTS = 16

THUMBNAIL = 16  # pixels on each side
GREY = [128 / 255] * (THUMBNAIL * THUMBNAIL * 3)  # stands for a missing image
IMAGE_COMPONENTS = 128
WORD_DIMENSIONS = 100
TEXTS_PER_TASK = 50_000  # Word2Vec trains in each partition on its own and averages

_SESSIONS: dict[str, object] = {}


def session(model_path: str):
    """The network, loaded once per Python worker."""
    if model_path not in _SESSIONS:
        import onnxruntime

        _SESSIONS[model_path] = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
    return _SESSIONS[model_path]


def preprocess(pixels: np.ndarray) -> np.ndarray:
    """RGB uint8 image → 1×3×224×224 float32, scaled to [0, 1] and normalized per channel."""
    x = (im.resize(pixels, IMAGE_SIZE) / 255.0 - IMAGE_MEAN) / IMAGE_STD
    return np.transpose(x, (2, 0, 1)).astype(np.float32)[None]


def image_numbers(files: DataFrame, model_path: str | None = None) -> DataFrame:
    """``path``, ``is_valid`` and ``numbers`` of each listed file: the network's output, or the thumbnail's pixels from 0 to 1."""

    def describe(pixels: np.ndarray) -> dict:
        if model_path is None:
            return {"numbers": (im.resize(pixels, THUMBNAIL) / 255.0).ravel()}
        network = session(model_path)
        return {"numbers": network.run(None, {network.get_inputs()[0].name: preprocess(pixels)})[0].ravel().astype(np.float64)}

    return described(files, describe, "path string, is_valid boolean, numbers array<double>")


def pixel_components(numbers: DataFrame, column: str) -> np.ndarray:
    """The directions in which thumbnails differ most, one column each (at most ``IMAGE_COMPONENTS``)."""
    rows = numbers.where(F.col(column).isNotNull()).select(array_to_vector(column).alias("v"))
    if rows.isEmpty():
        return np.zeros((len(GREY), 0))
    return PCA(k=IMAGE_COMPONENTS, inputCol="v", outputCol="c").fit(rows).pc.toArray()


def image_embeddings(files: DataFrame, model_path: str | None = None) -> DataFrame:
    """``path`` and ``embedding`` of each valid image."""
    found = image_numbers(files, model_path).where("is_valid")
    if model_path:
        return found.select("path", F.col("numbers").alias("embedding"))
    # Thumbnails as numbers take several times the room of the files, so they are made again for each pass and not kept.
    basis = found.sparkSession.sparkContext.broadcast(pixel_components(found, "numbers"))

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows) @ basis.value) if len(rows) else [], dtype=object)

    return found.select("path", project("numbers").alias("embedding"))


def fit_word_vectors(texts: DataFrame, text: str) -> Word2VecModel:
    """Train word vectors on all ``texts``, each word by the company it keeps."""
    words = texts.select(tx.word_tokens(tx.lowered(F.col(text))).alias("words")).persist()
    tasks = max(1, words.count() // TEXTS_PER_TASK)
    trainer = Word2Vec(vectorSize=WORD_DIMENSIONS, minCount=3, maxIter=3, numPartitions=tasks, seed=42)
    return trainer.setInputCol("words").setOutputCol("vector").fit(words)


def text_embeddings(df: DataFrame, text: str, model_path: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """``sample_id`` and ``embedding``: the network's first hidden state over 64 tokens, or the mean of the text's word vectors."""
    if not (model_path and tokenizer_path):
        words = df.select("sample_id", tx.word_tokens(tx.lowered(F.col(text))).alias("words"))
        return fit_word_vectors(df, text).transform(words).select("sample_id", vector_to_array("vector").alias("embedding"))
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.enable_truncation(TEXT_LENGTH)
        tokenizer.enable_padding(length=TEXT_LENGTH)
        for batch in batches:
            texts, out = [t or "" for t in batch[text]], []
            for at in range(0, len(texts), BATCH_TEXTS):
                coded = tokenizer.encode_batch(texts[at : at + BATCH_TEXTS])
                ids, mask = (np.array([getattr(e, c) for e in coded], np.int64) for c in ("ids", "attention_mask"))
                out += list(session(model_path).run(None, {"input_ids": ids, "attention_mask": mask})[0][:, 0, :].astype(np.float64))
            yield pd.DataFrame({"sample_id": batch["sample_id"], "embedding": out})

    return df.select("sample_id", text).mapInPandas(run, "sample_id long, embedding array<double>")
