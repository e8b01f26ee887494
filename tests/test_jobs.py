"""Jobs without a SQL restatement, checked by their laws, round trips and restarts."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.functions import text
from pricelens.plans import asset_jobs, catalog_jobs, embedding_jobs, ensemble, fetch_jobs, image_jobs, model_jobs, stream_jobs
from pricelens.plans.context import Tables
from pricelens.plans.presets import PRESETS
from pricelens.session import work_dir
from pricelens.sources import assets, keyed_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _png_bytes(data_dir: str) -> bytes:
    files = pq.read_table(os.path.join(data_dir, "image_files.parquet")).column("content").to_pylist()
    return next(c for c in files if c and c.startswith(b"\x89PNG\r\n\x1a\n"))


def _write_catalog(folder: str, png: bytes) -> None:
    # Made-up catalog: links whose host part says how the fake host answers.
    listings = pa.table(
        {
            "sample_id": pa.array([1, 2, 3, 4, 5, 6, 7, 7, 8], pa.int64()),
            "catalog_content": pa.array(["Item Name: a"] * 9),
            "image_link": pa.array(
                [
                    "https://img.example/good/1.jpg",
                    "https://img.example/good/2.jpg",
                    "https://img.example/missing/3.jpg",
                    "https://img.example/flaky/4.jpg",
                    None,
                    "https://img.example/good/6.jpg",
                    "https://img.example/boom/7.jpg",
                    "https://img.example/boom/7.jpg",
                    "https://img.example/good/8.jpg",
                ]
            ),
            "price": pa.array([1.0, 2.0, 3.0, 4.0, 5.0, None, None, None, None], pa.float64()),
            "split": pa.array(["train"] * 5 + ["test"] * 4),
        }
    )
    pq.write_table(listings, os.path.join(folder, "listings.parquet"))
    files = pa.table(
        {
            "path": pa.array(["/srv/store/images/train/000/2.jpg"]),
            "modified_at": pa.array([0], pa.timestamp("us", tz="UTC")),
            "length": pa.array([len(png)], pa.int64()),
            "content": pa.array([png], pa.binary()),
        }
    )
    pq.write_table(files, os.path.join(folder, "image_files.parquet"))


def test_fetch_resumes_after_a_stop_without_fetching_twice(spark, odd, monkeypatch):
    monkeypatch.setattr(fetch_jobs, "LINKS_PER_FILE", 1)
    monkeypatch.setattr(fetch_jobs, "FILES_AT_ONCE", 1)
    png = _png_bytes(os.path.join(os.path.dirname(odd), "sf0.001"))
    folder = _scratch()
    _write_catalog(folder, png)
    tb = Tables(spark, folder)
    requests = os.path.join(folder, "requests")

    def host(stops):
        """A made-up image host that notes every request, and may bring the job down."""

        def answer(url, timeout):
            with open(requests, "a") as log:
                log.write(url + "\n")
            if stops and "/boom/" in url:
                raise RuntimeError("made-up crash of the fetch job")
            if "/good/" in url or "/boom/" in url:
                return 200, "image/png", png, None
            return (404, None, None, "HTTP 404") if "/missing/" in url else (None, None, None, "timeout")

        return answer

    def asked():
        with open(requests) as log:
            return log.read().split()

    with pytest.raises(Exception):
        fetch_jobs.fetch_missing(tb, fetcher=host(stops=True))
    committed = {r["url"] for r in fetch_jobs.fetched_images(tb).collect()}
    before = asked()
    fetch_jobs.fetch_missing(tb, fetcher=host(stops=False))
    assert not committed & set(asked()[len(before) :])
    done = asked()
    latest = {r["sample_id"]: r for r in fetch_jobs.fetch_missing(tb, fetcher=host(stops=False)).collect()}
    assert {url.split("/")[3] for url in asked()[len(done) :]} == {"flaky"}  # only what may have passed is tried again

    every = fetch_jobs.fetched_images(tb)
    assert {r["sample_id"]: r["count"] for r in every.where("ok").groupBy("sample_id").count().collect()} == {1: 1, 6: 1, 7: 1, 8: 1}
    assert set(latest) == {1, 3, 4, 6, 7, 8}  # 2 is stored already, 5 has no link
    assert latest[3]["status"] == 404 and latest[3]["attempts"] == 1
    assert latest[4]["status"] is None and latest[4]["attempts"] == 3

    images = {r["sample_id"]: r for r in embedding_jobs.images_with_fallback(spark, folder).collect()}
    assert {i: r["source"] for i, r in images.items()} == {
        1: "fetched", 2: "stored", 3: "placeholder", 4: "placeholder", 5: "placeholder", 6: "fetched", 7: "fetched", 8: "fetched",
    }
    assert all(len(r["pixels"]) == 3 * r["width"] * r["height"] for r in images.values())


def _encoded(spark, kind):
    """A made-up picture, red on the left and dark on the right, as a file of the given kind."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(60, 40, 1)
    for x in range(60):
        for y in range(40):
            image.setRGB(x, y, 0xC81E1E if x < 30 else 0x101010)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def test_jpeg_and_png_of_one_photo_are_alike(spark, odd):
    folder = _scratch()
    jpeg, png = _encoded(spark, "jpg"), _encoded(spark, "png")
    _write_catalog(folder, png)
    contents = {"1.jpg": jpeg, "2.jpg": png, "3.png": jpeg[:300], "4.jpg": b"", "_5.jpg": b"GIF89a"}
    rows = [(f"/srv/store/images/train/000/{name}", len(c), c) for name, c in contents.items()]
    pq.write_table(
        pa.table(
            {
                "path": [r[0] for r in rows],
                "modified_at": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
                "length": pa.array([r[1] for r in rows], pa.int64()),
                "content": pa.array([r[2] for r in rows], pa.binary()),
            }
        ),
        os.path.join(folder, "image_files.parquet"),
    )
    shapes = {r["path"][-5:]: (r["width"], r["height"]) for r in image_jobs.image_geometry(spark, folder).collect()}
    assert shapes == {"1.jpg": (60, 40), "2.jpg": (60, 40)}
    status = {r["original"]: r["status"] for r in asset_jobs.image_audit_log(spark, folder).collect()}
    assert status == {"1.jpg": "SUCCESS", "2.jpg": "SUCCESS", "3.png": "FAILED", "4.jpg": "FAILED", "_5.jpg": "NO_MATCH"}
    first, second = sorted(image_jobs.image_color_stats(spark, folder).collect())
    assert first["mean_r"] == pytest.approx(second["mean_r"], abs=1.5) and first["red_dominant"] == second["red_dominant"] == 1


def test_png_images_are_decoded_where_they_are_read(spark, odd):
    files = Tables(spark, odd).table("image_files")
    assert assets.decode(files).rdd.getNumPartitions() == files.rdd.getNumPartitions()


def test_similar_images_and_texts_have_similar_vectors(spark, sf001):
    def likeness(rows, same):
        vectors = {k: np.array(v) / (np.linalg.norm(v) or 1) for k, v in rows}
        keys = sorted(vectors)
        pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 : i + 40]]
        near = [float(vectors[a] @ vectors[b]) for a, b in pairs if same(a, b)]
        far = [float(vectors[a] @ vectors[b]) for a, b in pairs if not same(a, b)]
        return np.mean(near), np.mean(far)

    tb = Tables(spark, sf001)
    contents = {r["path"]: bytes(r["content"]) for r in tb.table("image_files").select("path", "content").collect()}
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    images = [tuple(r) for r in embedding_jobs.image_embeddings(spark, sf001).collect()]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= kept  # thumbnails are larger than their files
    near, far = likeness(images, lambda a, b: contents[a] == contents[b])
    assert near == pytest.approx(1.0) and far < 0.999
    category = dict(map(tuple, catalog_jobs.primary_category(spark, sf001).where("primary_category != 'other'").collect()))
    texts = [tuple(r) for r in embedding_jobs.text_embeddings(spark, sf001).collect() if r["sample_id"] in category]
    near, far = likeness(texts, lambda a, b: category[a] == category[b])
    assert near > far


def test_clean_log_stream_survives_restart_and_new_files(spark, odd):
    folder = _scratch()
    shutil.copy(os.path.join(odd, "fetch_log.parquet"), os.path.join(folder, "fetch_log.parquet"))
    log = pq.read_table(os.path.join(folder, "fetch_log.parquet"))
    first = stream_jobs.fetch_log_dedup_stream(spark, folder)
    assert first.count() == len(set(log.column("attempt_id").to_pylist()))
    again = stream_jobs.fetch_log_dedup_stream(spark, folder)
    assert again.count() == first.count()
    assert again.groupBy("attempt_id").count().where("count > 1").count() == 0


def test_download_state_has_one_row_per_product(spark, odd):
    folder = _scratch()
    shutil.copy(os.path.join(odd, "fetch_log.parquet"), os.path.join(folder, "fetch_log.parquet"))
    state = stream_jobs.download_state_stream(spark, folder)
    products = pq.read_table(os.path.join(folder, "fetch_log.parquet")).column("sample_id").to_pylist()
    assert state.count() == len(set(products))
    assert state.select("sample_id").distinct().count() == state.count()
    again = stream_jobs.download_state_stream(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_decode_images_flags_bad_files_instead_of_failing(spark, odd):
    got = image_jobs.decode_images(spark, odd).collect()
    paths = [r["path"] for r in got]
    assert len(paths) == len(set(paths))
    for r in got:
        if r["is_valid"]:
            assert len(r["pixels"]) == r["width"] * r["height"] * 3
        else:
            assert r["pixels"] is None


def test_image_features_per_listing_cover_every_product(spark, odd):
    feats = image_jobs.image_features_per_listing(spark, odd)
    products = Tables(spark, odd).products.select("sample_id").distinct().count()
    assert feats.count() == products
    missing = feats.where(F.col("img_found") == 0).drop("sample_id", "img_found")
    for r in missing.collect():
        assert all(v == 0 for v in r)


def test_tabular_features_one_row_per_product_on_repeated_rows(spark, odd):
    feats = catalog_jobs.extract_tabular_features(spark, odd)
    ids = [r["sample_id"] for r in feats.select("sample_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["sample_id"] for r in Tables(spark, odd).products.select("sample_id").collect()}


def _smape(pairs):
    terms = [0.0 if a + p == 0 else abs(a - p) / ((abs(a) + abs(p)) / 2) for a, p in pairs]
    return 100 * sum(terms) / len(terms)


def test_booster_is_deterministic_and_beats_the_median(spark, sf001):
    a = sorted(tuple(r) for r in model_jobs.fit_booster(spark, sf001).collect())
    b = sorted(tuple(r) for r in model_jobs.fit_booster(spark, sf001).collect())
    assert a == b and a
    assert all(p is not None and p == p for _, _, p in a)
    holdout = model_jobs.holdout_split(spark, sf001).where("role = 'fit'").select("sample_id")
    prices = Tables(spark, sf001).train_priced.join(holdout, "sample_id").select("price")
    median = sorted(r["price"] for r in prices.collect())
    mid = median[len(median) // 2] if len(median) % 2 else (median[len(median) // 2 - 1] + median[len(median) // 2]) / 2
    assert _smape([(price, pred) for _, price, pred in a]) < _smape([(price, mid) for _, price, _ in a])


def test_cross_fit_predicts_each_priced_product_once(spark, sf001):
    oof = model_jobs.cross_fit_oof(spark, sf001)
    priced = Tables(spark, sf001).train_priced.select("sample_id").distinct().count()
    assert oof.count() == priced
    assert oof.select("sample_id").distinct().count() == priced
    assert {r["fold"] for r in oof.select("fold").distinct().collect()} <= set(range(5))
    assert oof.where(F.col("blend").isNull() | F.isnan("blend")).count() == 0


def test_saved_model_gives_every_test_product_the_same_price_again(spark, sf001):
    got = {r["sample_id"]: r["price"] for r in model_jobs.robust_price_ensemble(spark, sf001).collect()}
    tb = Tables(spark, sf001)
    test = tb.products.where("split = 'test'")
    assert set(got) == {r["sample_id"] for r in test.select("sample_id").collect()}
    assert all(p is not None and 0.01 <= p < float("inf") for p in got.values())
    model = ensemble.model_in_use(tb)  # read from storage
    again = model.transform(ensemble.with_images(tb, PRESETS["robust"], test)).select("sample_id", "price").collect()
    assert len(again) == len(got)
    for row in again:
        assert row["price"] == pytest.approx(got[row["sample_id"]], rel=1e-9)
    errors = keyed_table.read(spark, tb.out("reports", "robust", "cv")).where("scope = 'all'").first()
    prices = [r["price"] for r in tb.train_priced.select("price").collect()]
    assert errors["smape_blend"] < _smape([(p, sorted(prices)[len(prices) // 2]) for p in prices])


def test_log_files_in_reverse_order_lose_no_attempt(spark, odd, tmp_path):
    log = spark.read.parquet(os.path.join(odd, "fetch_log.parquet"))
    middle = log.selectExpr("percentile_approx(logged_at, 0.5)").first()[0]
    folder = str(tmp_path / "late")
    log.where(F.col("logged_at") > middle).coalesce(1).write.parquet(f"{folder}/fetch_log.parquet")
    stream_jobs.fetch_log_dedup_stream(spark, folder)
    log.where(F.col("logged_at") <= middle).coalesce(1).write.mode("append").parquet(f"{folder}/fetch_log.parquet")
    found = stream_jobs.fetch_log_dedup_stream(spark, folder)
    assert found.count() == found.select("attempt_id").distinct().count() == log.select("attempt_id").distinct().count()


def test_outputs_are_found_again_by_the_next_application(spark):
    assert work_dir(spark) == os.path.join(spark.conf.get("spark.checkpoint.dir"), "pricelens")


def test_number_stats_and_ngrams_of_a_long_text(spark):
    df = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20000)), lambda i: i.cast("string")), " ").alias("t"))
    stats = text.number_stat_columns(F.col("t"))
    row = df.select(stats["num_std"].alias("std"), F.size(text.ngrams(text.word_tokens(F.col("t")), 1, 2)).alias("grams")).first()
    assert abs(row["std"] - ((20000**2 - 1) / 12) ** 0.5) < 1e-6
    assert row["grams"] == 2 * (20000 - 9) - 1  # one-digit numbers are no tokens
