"""Language identification by a small convolutional network over bytes.

The network reads windows of ``WINDOW`` bytes.  Filters of several widths slide over a window; each filter keeps its
greatest response (max pooling), and a softmax layer turns these into language probabilities.  It is trained with numpy
on the driver, on a bounded, seeded sample of labelled texts, and applied in batches to every window of every text.
A text's language is the one with the greatest sum of log probabilities over its windows.

Texts that are null or hold no letter have the language ``und`` and the score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.topk import top_k
from pricelens.session import ship_package

UNKNOWN = "und"
WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 10  # of each width
SURE = 0.9  # a clarity that tells a known language, however much higher those of a few held-out texts are
BATCH_TEXTS = 256  # copied into windows at once
BATCH_WINDOWS = 64  # bounds a worker's memory, however long a text is

TEXTS_PER_LANGUAGE = 1500  # the training sample's bound
WINDOWS_PER_TEXT = 4
EPOCHS = 8
LEAST_STEPS = 600  # a small sample is passed over more often
TOLD = 0.95  # share of a language's held-out texts that must be told rightly before clarity may judge its texts
LEAST_HELD_OUT = 20


@dataclass(frozen=True)
class LanguageNetwork:
    """``filters[w][k]`` holds, for each byte, its contribution at place k to the filters of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter in each window, and where it is."""
        best, places = [], []
        for width, table in self.filters.items():
            span = windows.shape[1] - width + 1
            response = table[0][windows[:, :span]]
            for k in range(1, width):
                response += table[k][windows[:, k : k + span]]
            places.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0])
        return np.hstack(best), np.hstack(places)



class FastNetwork:
    """The same network with the contributions of two neighbouring bytes summed in advance, which halves the lookups."""

    def __init__(self, network: LanguageNetwork):
        self.network = network
        self.tables = []
        for width, table in network.filters.items():
            pairs = [
                (k, (table[k][:, None] + table[k + 1][None]).reshape(1 << 16, -1)) for k in range(0, width - 1, 2)
            ]
            self.tables.append((width, pairs, table[width - 1] if width % 2 else None))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pair = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        single = windows.astype(np.intp)
        best = []
        for width, pairs, last in self.tables:
            span = windows.shape[1] - width + 1
            response = None
            for k, table in pairs:
                part = table.take(pair[:, k : k + span], axis=0, mode="clip")
                response = part if response is None else np.add(response, part, out=response)
            if last is not None:
                response += last.take(single[:, width - 1 :], axis=0, mode="clip")
            while span > 1:  # the greatest value, by folding both halves onto each other
                half = (span + 1) // 2
                response = np.maximum(response[:, :half], response[:, span - half : span])
                span = half
            best.append(response[:, 0])
        model = self.network
        active = np.maximum(np.hstack(best) + model.bias, 0)
        return log_softmax(active @ model.weights + model.offset)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def windows_of(data: bytes) -> np.ndarray:
    """The text cut into windows, one row each; the last is filled up with blanks."""
    count = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(count * WINDOW), np.uint8).reshape(count, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> LanguageNetwork:
    """Fit the network by Adam on cross-entropy; equal inputs give equal networks."""
    rng = np.random.default_rng(seed)
    sizes = {w: FILTERS for w in WIDTHS}
    hidden = sum(sizes.values())
    values = {f"f{w}": rng.normal(0, 0.3, (w, 256, n)).astype(np.float32) for w, n in sizes.items()}
    values |= {
        "bias": np.zeros(hidden, np.float32),
        "weights": rng.normal(0, 0.3, (hidden, len(languages))).astype(np.float32),
        "offset": np.zeros(len(languages), np.float32),
    }
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}

    def network() -> LanguageNetwork:
        return LanguageNetwork(
            languages, {w: values[f"f{w}"] for w in WIDTHS}, values["bias"], values["weights"], values["offset"]
        )

    step = 0
    steps_per_pass = -(-len(windows) // 256)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // steps_per_pass)) if steps_per_pass else 0):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 256):
            batch, truth = windows[order[at : at + 256]], labels[order[at : at + 256]]
            rows = np.arange(len(batch))
            pooled, places = network().pooled(batch)
            active = np.maximum(pooled + values["bias"], 0)
            error = np.exp(log_softmax(active @ values["weights"] + values["offset"]))
            error[rows, truth] -= 1
            error /= len(batch)
            back = (error @ values["weights"].T) * (active > 0)
            slopes = {"weights": active.T @ error, "offset": error.sum(0), "bias": back.sum(0)}
            done = 0
            for w in WIDTHS:
                own = slice(done, done + sizes[w])
                done += sizes[w]
                slope = np.zeros_like(values[f"f{w}"])
                for k in range(w):  # only the bytes under the greatest response learn
                    seen = batch[rows[:, None], places[:, own] + k]
                    np.add.at(slope[k], (seen, np.arange(sizes[w])), back[:, own])
                slopes[f"f{w}"] = slope
            step += 1
            for name, slope in slopes.items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope * slope
                move = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                values[name] = (values[name] - 0.01 * move).astype(np.float32)
    return network()


def fit_languages(labelled: DataFrame) -> LanguageNetwork:
    """Train on ``labelled`` (``doc_id``, ``text``, ``lang``): at most ``TEXTS_PER_LANGUAGE`` texts of each language.

    The sample is the texts with the smallest hashes of ``doc_id``, and of each up to ``WINDOWS_PER_TEXT`` windows at
    even distances over its whole length reach the driver.  Without any labelled text every language is unknown.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A language may hold most of the corpus, so its documents are not ranked in one task.
    ranked = top_k(known.select("doc_id", "lang"), ["lang"], order, TEXTS_PER_LANGUAGE, ["doc_id"])
    chosen = ranked.select("doc_id").distinct()
    ship_package(labelled.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                windows = windows_of(text.encode())
                for i in np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int)):
                    rows.append((key, int(i), windows[i].tobytes(), lang))
            yield pd.DataFrame(rows, columns=["doc_id", "place", "window", "lang"])

    sample = (
        known.join(F.broadcast(chosen), "doc_id", "left_semi")  # bounded by texts per language
        .select("doc_id", "text", "lang")
        .mapInPandas(cut, "doc_id long, place int, window binary, lang string")
        .toPandas()
        .sort_values(["doc_id", "place", "lang"])
    )
    if sample.empty:
        return train(np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), [UNKNOWN])
    languages = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, sample["lang"]), languages)


def with_language(docs: DataFrame, network: LanguageNetwork, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``clarity``.

    ``score`` is the geometric mean over all windows of the language's probability, ``clarity`` that of each window's
    greatest one.  So a text in several known languages is clear, too.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def told(texts: pd.Series, fast: FastNetwork) -> pd.DataFrame:
        model = fast.network
        data = [t.encode() for t in texts]
        counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data], int)
        totals = np.zeros((len(data), len(model.languages)))
        greatest = np.zeros(len(data))
        owner = np.repeat(np.arange(len(data)), counts)
        windows = np.frombuffer(b"".join(d.ljust(n * WINDOW) for d, n in zip(data, counts)), np.uint8).reshape(-1, WINDOW)
        for at in range(0, len(windows), BATCH_WINDOWS):
            own = slice(at, at + BATCH_WINDOWS)
            found = fast.log_probabilities(windows[own])
            np.add.at(totals, owner[own], found)
            np.add.at(greatest, owner[own], found.max(axis=1))
        best = totals.argmax(axis=1) if len(data) else np.zeros(0, int)
        score = np.exp(totals[np.arange(len(data)), best] / counts)
        clarity = np.exp(greatest / counts)
        return pd.DataFrame(
            {"lang": [model.languages[i] for i in best], "score": np.clip(score, 0.0, 1.0), "clarity": np.clip(clarity, 0.0, 1.0)}
        )

    @F.pandas_udf("struct<lang:string,score:double,clarity:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fast = FastNetwork(shared.value)
        for texts in batches:
            parts = [told(texts.iloc[i : i + BATCH_TEXTS], fast) for i in range(0, max(1, len(texts)), BATCH_TEXTS)]
            yield pd.concat(parts, ignore_index=True)

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", identify(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumns(
        {
            "lang_pred": F.when(readable, F.col("_found.lang")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
            "clarity": F.when(readable, F.col("_found.clarity")).otherwise(0.0),
        }
    ).drop("_found")


def least_clarity(held_out: DataFrame, network: LanguageNetwork) -> dict[str, float]:
    """For each language that is told reliably, the clarity that 999 of 1000 rightly told texts reach, but at most ``SURE``.

    ``held_out`` has labelled texts (``text``, ``lang``) that the network has not seen.  A language is told reliably if at
    least ``LEAST_HELD_OUT`` of its texts are held out and a share of ``TOLD`` gets its name.  The others are missing.
    """
    right = F.col("lang_pred") == F.col("lang")
    least = F.least(F.percentile_approx(F.when(right, F.col("clarity")), 0.001), F.lit(SURE))
    told = with_language(held_out.select("text", "lang"), network).groupBy("lang").agg(
        least.alias("least"), F.avg(right.cast("int")).alias("told"), F.count("*").alias("n")
    )
    return dict(told.where((F.col("told") >= TOLD) & (F.col("n") >= LEAST_HELD_OUT)).select("lang", "least").collect())
