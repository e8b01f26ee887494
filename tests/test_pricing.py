"""Jobs that use a saved price model, checked by their laws, restarts and plain restatements."""

import math
import os
import shutil
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pricelens.plans import asset_jobs, fetch_jobs, model_jobs
from pricelens.plans.context import Tables


@pytest.fixture(scope="module")
def shop(spark):
    """A copy of the catalog that tests may add to, and the prices that fitting the robust model gave."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("image_files", "price_submissions", "fetch_log"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    listings = pq.read_table(os.path.join(source, "listings.parquet"))
    os.mkdir(os.path.join(folder, "listings.parquet"))
    pq.write_table(listings.slice(0, 600), os.path.join(folder, "listings.parquet", "1.parquet"))
    pq.write_table(listings.slice(600), os.path.join(folder, "listings.parquet", "2.parquet"))
    prices = {r["sample_id"]: r["price"] for r in model_jobs.robust_price_ensemble(spark, folder).collect()}
    return folder, prices


def same_prices(rows, prices):
    assert len(rows) == len({r["sample_id"] for r in rows})
    for r in rows:
        assert r["price"] == pytest.approx(prices[r["sample_id"]], rel=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_retry_worklist_holds_failures_that_may_pass(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    attempts = {r["attempt_id"]: r for r in pq.read_table(os.path.join(folder, "fetch_log.parquet")).to_pylist()}
    products = defaultdict(list)
    for r in attempts.values():
        products[r["sample_id"]].append((r["fetched_at"], r["attempt"], r["attempt_id"], r["url"], r["status"]))
    expected = {}
    for product, own in products.items():
        *_, url, status = max(own)
        if status is None or status == 429 or 500 <= status <= 599:
            expected[product] = (url, len(own), status)
    rows = fetch_jobs.fetch_retry_worklist(spark, folder).collect()
    assert {r["sample_id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_missing_image_has_a_cause(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = fetch_jobs.missing_image_causes(spark, folder).collect()
    missing = asset_jobs.reconcile_ids(spark, folder).where("state = 'catalog_only'").collect()
    assert sorted((r["split"], r["sample_id"]) for r in rows) == sorted((r["split"], r["sample_id"]) for r in missing)
    fetched = {r["sample_id"]: r for r in fetch_jobs.fetch_outcomes_by_product(spark, folder).collect()}
    links = {r["sample_id"]: r["image_link"] for r in Tables(spark, folder).products.collect()}
    bad = {(r["split"], r["sample_id"]) for r in asset_jobs.image_audit_log(spark, folder).where("status = 'FAILED'").collect()}
    for r in rows:
        log, link = fetched.get(r["sample_id"]), links[r["sample_id"]]
        cause = "not_fetched" if log is None else "not_matched" if log["succeeded"] else "fetch_failed"
        cause = cause if link and link.strip() else "no_link"
        assert r["cause"] == ("bad_file" if (r["split"], r["sample_id"]) in bad else cause)
        assert r["last_status"] == (log["last_status"] if log else None)
