"""Operators checked against brute-force versions on small rows built here.

Each case includes odd rows: NULLs, ties, repeated keys and one hot group that
holds most of the rows.
"""

import math
import os
import tempfile
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pricelens.functions import images, text
from pricelens.operators import encoding, features, models, stats, topk, vectors
from pricelens.operators.steps import Scale, TextBlock
from pricelens.plans.presets import PRESETS, TABULAR_PROFILE
from pricelens.sources import catalog, keyed_table


def _linear_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_match_sorted_values(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.integers(0, 50, 3000)]  # many ties
    rows += [("small", 1.0), ("small", None), ("small", 3.0), ("one", 5.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r["g"]: r for r in stats.quantile_rows(df, "v", probs, ["g"])}
    assert set(got) == {"hot", "small", "one"}
    for g in got:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for p, q in zip(probs, got[g]["q"]):
            assert q == pytest.approx(_linear_quantile(vals, p))


def test_column_quantiles_one_pass(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0, None], "b": [10.0, 10.0, 20.0, None, None]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double")
    got = stats.column_quantiles(df, ["a", "b"], [0.25, 0.5])
    assert got["a"] == pytest.approx([1.75, 2.5])
    assert got["b"] == pytest.approx([10.0, 10.0])


def test_top_k_matches_full_sort_with_hot_group(spark):
    rng = np.random.default_rng(3)
    n = 5000
    pdf = pd.DataFrame(
        {
            "g": np.where(np.arange(n) < 4000, "hot", np.where(np.arange(n) % 2 == 0, "a", "b")),
            "id": np.arange(n),
            "score": rng.integers(0, 20, n).astype(float),
        }
    )
    df = spark.createDataFrame(pdf)
    got = topk.top_k(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 7, salt_cols=["id"]).toPandas()
    want = (
        pdf.sort_values(["g", "score", "id"], ascending=[True, False, True])
        .groupby("g")
        .head(7)
        .assign(rank=lambda d: d.groupby("g").cumcount() + 1)
    )
    key = ["g", "rank"]
    got = got.sort_values(key).reset_index(drop=True)[["g", "id", "score", "rank"]]
    want = want.sort_values(key).reset_index(drop=True)[["g", "id", "score", "rank"]]
    assert got["id"].tolist() == want["id"].tolist()
    assert got["rank"].tolist() == want["rank"].tolist()


def test_ordered_index_is_code_point_rank(spark):
    labels = ["b", "a", "Z", "é", "a", None, "ä", "10", "9", "b"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r["label"]: r["code"] for r in encoding.ordered_index(df, "label").collect()}
    distinct = sorted({x for x in labels if x is not None})
    assert got == {x: i for i, x in enumerate(distinct)}


def test_apply_codes_gives_unseen_to_new_and_null(spark):
    train = spark.createDataFrame([("x",), ("y",), ("y",)], "c string")
    codes = encoding.fit_codes(train, "c")
    df = spark.createDataFrame([(1, "y"), (2, "new"), (3, None)], "id int, c string")
    got = {r["id"]: r["code"] for r in encoding.apply_codes(df, codes, "c", "code", -1).collect()}
    assert got == {1: 1, 2: -1, 3: -1}


def _brute_tfidf(docs, vocab_terms, n_docs, df_of):
    out = {}
    for sid, grams in docs:
        raw = {}
        for t in set(grams):
            if t in vocab_terms:
                tf = grams.count(t)
                idf = math.log((1 + n_docs) / (df_of[t] + 1)) + 1
                raw[t] = (1 + math.log(tf)) * idf
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            out[(sid, t)] = v / norm
    return out


def test_vocabulary_and_tfidf_match_brute_force(spark):
    docs = [
        (1, ["red", "apple", "red apple", "red"]),
        (2, ["green", "apple", "green apple"]),
        (3, ["red", "red", "red"]),
        (4, []),
        (5, ["apple", "pie", "apple pie", "apple"]),
        (5, ["apple", "pie", "apple pie", "apple"]),
    ]
    unique_docs = list(dict(docs).items())
    df = spark.createDataFrame(unique_docs, "sample_id long, ngrams array<string>")
    vocab = vectors.fit_vocabulary(df, "ngrams", min_df=1, max_df=0.9, k=4)
    doc_freq, total = {}, {}
    for _, grams in unique_docs:
        for t in grams:
            total[t] = total.get(t, 0) + 1
        for t in set(grams):
            doc_freq[t] = doc_freq.get(t, 0) + 1
    n = len(unique_docs)
    allowed = [t for t in doc_freq if doc_freq[t] <= 0.9 * n]
    top = sorted(allowed, key=lambda t: (-total[t], t))[:4]
    terms = {r["term"]: r for r in vocab.terms.collect()}
    assert set(terms) == set(top)
    assert [t for t, _ in sorted(((t, r["index"]) for t, r in terms.items()), key=lambda x: x[1])] == sorted(top)
    got = {(r["sample_id"], r["term"]): r["weight"] for r in vectors.tfidf_long(df, "ngrams", vocab).collect()}
    want = _brute_tfidf(unique_docs, set(top), n, doc_freq)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_vocabulary_without_limit_keeps_every_allowed_term(spark):
    docs = [(i, [f"t{i % 7}", f"u{i % 3}", "common"]) for i in range(40)]
    df = spark.createDataFrame(docs, "sample_id long, ngrams array<string>")
    vocab = vectors.fit_vocabulary(df, "ngrams", min_df=2, max_df=0.9)
    got = sorted((r["index"], r["term"]) for r in vocab.terms.collect())
    want = sorted({f"t{i % 7}" for i in range(40)} | {f"u{i % 3}" for i in range(40)})
    assert [t for _, t in got] == want
    assert [i for i, _ in got] == list(range(len(want)))


def test_svd_projection_matches_dense_numpy(spark):
    rng = np.random.default_rng(11)
    n_terms, n_rows, k = 12, 60, 4
    dense = np.where(rng.random((n_rows, n_terms)) < 0.3, rng.random((n_rows, n_terms)), 0.0)
    dense[5] = 0.0  # a document with no kept term
    rows = []
    for i, r in enumerate(dense):
        idx = np.nonzero(r)[0]
        rows.append((i, [int(x) for x in idx], [float(r[x]) for x in idx]))
    df = spark.createDataFrame(rows, "sample_id long, indices array<int>, values array<double>")
    model = vectors.fit_svd(df, n_terms, k)
    _, s, vt = np.linalg.svd(dense, full_matrices=False)
    assert model.singular_values == pytest.approx(s[:k], rel=1e-6)
    basis = model.basis
    assert basis.T @ basis == pytest.approx(np.eye(k), abs=1e-8)
    for j in range(k):
        ref = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] > 0 else -vt[j]
        assert basis[:, j] == pytest.approx(ref, abs=1e-6)
    got = {r["sample_id"]: r["svd"] for r in vectors.project(df, model).collect()}
    want = dense @ basis
    for i in range(n_rows):
        assert got[i] == pytest.approx(want[i].tolist(), abs=1e-9)


def test_keyed_table_merge_upserts_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    keyed_table.merge(first, path, ["k"])
    keyed_table.merge(first, path, ["k"])
    assert keyed_table.versions(spark, path) == [0]
    keyed_table.merge(spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), path, ["k"])
    got = sorted(tuple(r) for r in keyed_table.read(spark, path).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]


def steps_of_price(spark, n, noise):
    """Made-up rows whose label is a step function of two features, plus noise that nothing explains."""
    from pyspark.ml.functions import array_to_vector

    x, y = F.rand(1), F.rand(2)
    rows = spark.range(n).select("id", x.alias("x"), y.alias("y"))
    label = F.floor(8 * F.col("x")) + F.floor(4 * F.col("y")) + noise * F.randn(3)
    return rows.select(F.col("id").alias("sample_id"), array_to_vector(F.array("x", "y")).alias("features"), label.alias("label")).persist()


def test_boosting_stops_when_validation_errors_no_longer_fall(spark):
    profile = models.Profile("p", rounds=60, step=0.3, depth=3, patience=4, seed=1)
    found = {}
    for noise in (0.0, 3.0):
        rows = steps_of_price(spark, 400, noise)
        fitting, stopping = rows.where("sample_id % 4 != 0"), rows.where("sample_id % 4 = 0")
        model, errors = models.fit_until_worse(fitting, stopping, profile)
        best = errors.index(min(errors)) + 1
        assert model.getNumTrees == best and len(errors) == min(profile.rounds, best + profile.patience)
        assert model.evaluateEachIteration(stopping, "squared") == pytest.approx(errors[:best])
        found[noise] = best
    assert found[3.0] < found[0.0]  # noise is learned by heart, which the rows held back reveal


def test_best_round_does_not_depend_on_how_many_are_fitted_at_once(spark, monkeypatch):
    errors = [5.0, 3.0, 4.0, 4.0, 1.0, 2.0]  # after round 2 two rounds bring no gain, so round 5 is never reached
    assert models.rounds_until_worse(errors, 2) == models.rounds_until_worse(errors[:4], 2) == (2, True)
    assert models.rounds_until_worse(errors, 3) == (5, False)
    rows = steps_of_price(spark, 400, 3.0)
    fitting, stopping = rows.where("sample_id % 4 != 0"), rows.where("sample_id % 4 = 0")
    profile, found = models.Profile("p", rounds=60, step=0.3, depth=3, patience=4, seed=1), []
    for look in (1, 15):
        monkeypatch.setattr(models, "FIRST_LOOK", look)
        found.append(models.fit_until_worse(fitting, stopping, profile)[1])
    assert found[0] == pytest.approx(found[1])


def test_fit_that_is_best_after_some_patience_is_not_started_again(spark, monkeypatch):
    fits = []

    class Booster:  # stands for a model whose error is lowest after round 35
        def __init__(self, rounds):
            self.rounds = rounds

        def fit(self, _):
            fits.append(self.rounds)
            return self

        def evaluateEachIteration(self, *_):
            return [abs(35.0 - i) for i in range(1, self.rounds + 1)]

    monkeypatch.setattr(models.Profile, "estimator", lambda profile, *_: Booster(profile.rounds))
    monkeypatch.setattr(models, "truncated", lambda model, rounds: rounds)
    rows = spark.range(models.SOME_ROWS)
    best, errors = models.fit_until_worse(rows, rows, models.Profile("p", rounds=200, patience=10))
    assert (best, len(errors), len(fits)) == (35, 45, 1)


def test_colour_statistics_equal_their_plain_formulas():
    pixels = np.random.default_rng(5).integers(0, 256, (64, 64, 3)).astype(float)
    for v in (pixels, np.full((64, 64, 3), 7.0)):
        found = images.color_stats(v)
        assert [found[f"mean_{c}"] for c in "rgb"] == pytest.approx(v.mean(axis=(0, 1)))
        assert [found[f"std_{c}"] for c in "rgb"] == pytest.approx(v.std(axis=(0, 1)))
        assert (found["bright"], found["contrast"]) == pytest.approx((v.mean(), v.std()))
        assert found["sat"] == pytest.approx((v.max(axis=2) - v.min(axis=2)).mean())
        assert found["edges"] == pytest.approx(np.abs(np.diff(v, axis=0)).mean() + np.abs(np.diff(v, axis=1)).mean())


def test_training_rows_have_no_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    rows = models.packed(spark.range(0, 100 * cores, 1, 3 * cores))
    assert rows.rdd.getNumPartitions() == cores and rows.count() == 100 * cores


def test_presets_boost_in_proportion_to_what_they_state():
    from pricelens.plans.presets import STEP

    robust = PRESETS["robust"].profiles[0]
    assert (robust.rounds * STEP, robust.patience * STEP) == pytest.approx((4000 * 0.005, 400 * 0.005))
    assert 2**robust.depth <= 80 and 2**TABULAR_PROFILE.depth <= 127


def test_singular_vectors_equal_numpy(spark, monkeypatch):
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(40, 12)) * (rng.random((40, 12)) < 0.4) * 0.5 ** np.arange(12)
    rows = [([int(i) for i in np.flatnonzero(r)], [float(x) for x in r[r != 0]]) for r in dense]
    table = spark.createDataFrame(rows, "indices array<int>, values array<double>")
    _, s, v = np.linalg.svd(dense)
    for whole in (2048, 5):  # from the whole Gram matrix, and by repeated products
        monkeypatch.setattr(vectors, "GRAM_TERMS", whole)
        model = vectors.fit_svd(table, 12, 4)
        assert model.singular_values == pytest.approx(s[:4], rel=1e-3)
        assert np.abs((model.basis * v[:4].T).sum(axis=0)) == pytest.approx(np.ones(4), rel=1e-3)
        assert (model.basis[np.abs(model.basis).argmax(axis=0), range(4)] > 0).all()


def test_a_value_that_most_rows_share_is_a_single_row(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 4900, 0).otherwise(F.col("id")).cast("double").alias("v"))
    ranks = stats.counted(df, "v", []).orderBy("v").collect()
    assert len(ranks) == 101 and (ranks[0]["_first"], ranks[0]["_last"], ranks[-1]["_last"]) == (0, 4899, 4999)


@pytest.mark.parametrize("n", [1, 2, 7, 35, 36, 464, 999, 1000, 1001])
def test_approximate_quantiles_take_the_nearest_rank(spark, n):
    points = [0.25, 0.5, 0.75, 0.95, 0.99]
    rows = spark.range(n).select(F.col("id").cast("double").alias("x"))
    found = rows.agg(stats.approx_quantiles(F.col("x"), points, 20000).alias("q")).first()["q"]
    for p, rank in zip(points, found):
        assert abs(rank - p * (n - 1)) <= (0.5 if n <= 1000 else 1)


def test_approximate_quantiles_of_nothing(spark):
    rows = spark.createDataFrame([("a", None), ("b", 3.0), ("b", None)], "g string, x double")
    found = rows.groupBy("g").agg(stats.approx_quantiles(F.col("x"), [0.5], 100).alias("q")).collect()
    assert {r["g"]: r["q"] for r in found} == {"a": None, "b": [3.0]}


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text('price,note,image_link,catalog_content,sample_id\n2.5,x,,"two ""quoted""\nlines, one item",7\n,y,,,8\n')
    rows = catalog.read_catalog_csv(spark, str(path), split="train").orderBy("sample_id").collect()
    assert [tuple(r) for r in rows] == [(7, 'two "quoted"\nlines, one item', None, 2.5, "train"), (8, None, None, None, "train")]
    prices = tmp_path / "prices.csv"
    prices.write_text("price,sample_id\n2.5,7\n")
    assert [tuple(r) for r in catalog.read_predictions(spark, str(prices)).collect()] == [(7, 2.5)]


def test_catalog_reads_as_its_last_complete_version(spark, tmp_path):
    path = str(tmp_path / "catalog")
    rows = spark.createDataFrame([(i, "a", None, 1.0, "train") for i in range(5)], catalog.CATALOG_SCHEMA)
    catalog.write_catalog(rows, path)
    catalog.write_catalog(rows, path)
    assert catalog.read_catalog(spark, path).count() == 5
    stopped = catalog.write_catalog(rows.limit(2), path)
    os.remove(os.path.join(stopped, "_SUCCESS"))  # as a run leaves it that stops midway
    assert catalog.read_catalog(spark, path).count() == 5


def test_png_filters_are_undone():
    def guess(kind, left, up, corner):
        nearest = min((left, up, corner), key=lambda x: abs(left + up - corner - x))
        return [0, left, up, (left + up) // 2, nearest][kind]

    rng = np.random.default_rng(3)
    for kinds in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [4, 4, 4], [3, 1, 4, 2, 0, 4, 3]):
        pixels = rng.integers(0, 256, (len(kinds), 5, 3))
        around = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
        rows = [
            [[p - guess(kind, around[y + 1, x, c], around[y, x + 1, c], around[y, x, c]) for c, p in enumerate(pixel)] for x, pixel in enumerate(row)]
            for y, (kind, row) in enumerate(zip(kinds, pixels))
        ]
        filtered = (np.array(rows) % 256).astype(np.uint8)
        assert (images.unfiltered(np.array(kinds, np.uint8), filtered) == pixels).all()


def png_file(pixels: np.ndarray) -> bytes:
    """A PNG file with these RGB pixels, each line filtered by its left neighbours."""
    def part(kind: bytes, data: bytes) -> bytes:
        return len(data).to_bytes(4) + kind + data + zlib.crc32(kind + data).to_bytes(4)

    height, width, _ = pixels.shape
    lines = np.diff(pixels.astype(int), axis=1, prepend=0).astype(np.uint8).reshape(height, -1)
    data = zlib.compress(np.insert(lines, 0, 1, axis=1).tobytes())
    header = width.to_bytes(4) + height.to_bytes(4) + b"\x08\x02\x00\x00\x00"
    return images.PNG_SIGNATURE + part(b"IHDR", header) + part(b"IDAT", data) + part(b"IEND", b"")


def test_size_of_an_image_needs_no_pixels(monkeypatch):
    pixels = np.random.default_rng(6).integers(0, 256, (5, 7, 3)).astype(np.uint8)
    file = png_file(pixels)
    assert (images.png(file) == pixels).all()
    monkeypatch.delattr(images, "unfiltered")
    assert images.png_outline(file).shape == pixels.shape
    assert images.png_outline(file[:-20]) is None  # cut short for this test


def test_resized_images_equal_the_product_with_all_weights():
    rng = np.random.default_rng(8)
    for height, width in ((1, 1), (64, 30), (75, 100), (160, 64), (300, 200)):
        pixels = rng.integers(0, 256, (height, width, 3)).astype(np.uint8)
        across = np.einsum("ow,hwc->hoc", images._weights(width, 64), pixels) if width != 64 else pixels
        across = np.clip(np.rint(across), 0, 255)
        down = np.einsum("oh,hwc->owc", images._weights(height, 64), across) if height != 64 else across
        assert np.abs(images.resize(pixels, 64) - np.clip(np.rint(down), 0, 255)).max() <= 1
        assert (images.resize(pixels, 64) == np.clip(np.rint(down), 0, 255)).mean() > 0.999


def test_scaled_text_columns_are_worked_out_once(spark):
    listings = spark.createDataFrame([(1, "train", "Value: 12 oz, pack of 6 (made up for this test)")], "sample_id long, split string, catalog_content string")
    block = TextBlock(preset="robust", labels=["weight"])
    width = len(block.names())
    scale = Scale(blocks=["text_block"], center={"text_block": [0.0] * width}, spread={"text_block": [1.0] * width})
    scaled = scale.transform(block.transform(listings)).select("features")

    def patterns(df):
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("expressions.RegExp")

    assert 0 < patterns(scaled) <= patterns(features.preset_raw(listings, "robust"))
    assert scaled.first()[0].toArray()[[0, 4, 6, 7, -1]].tolist() == [12.0, 6.0, 2.0, 72.0, 0.0]


def test_whole_words_are_found_at_word_boundaries_only(spark):
    texts = ["12 oz", "dozen", "éoz", "oz", "fl  oz", "10ct", "a piece.", "kg_", "(kg)", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text.unit_class_words(F.col("t"))).collect()]
    assert got == ["weight", "other", "other", "weight", "weight", "other", "count", "other", "weight", "other"]


def test_large_tables_get_all_rounds_at_once_with_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense(x), float(x[0] + rng.normal())) for x in rng.random((400, 2))]
    df = spark.createDataFrame(rows, ["features", "label"]).coalesce(1).persist()
    profile = models.Profile("small", rounds=20, depth=2, patience=2)
    fits, estimator = [], models.Profile.estimator
    monkeypatch.setattr(models.Profile, "estimator", lambda self, *names: fits.append(self.rounds) or estimator(self, *names))
    few = models.fit_until_worse(df, df, profile)[1]
    assert fits[0] == 6
    fits.clear()
    monkeypatch.setattr(models, "MANY_ROWS", 400)
    assert models.fit_until_worse(df, df, profile)[1] == few
    assert fits == [20]
