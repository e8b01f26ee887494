"""Image-store jobs: naming, listing, matching, auditing, publishing and reconciling.

The reconciliation flow is: asset names → URL key map → file listing →
resolution of each file to a product → validity from decoding → audit log →
publish valid files keyed by product → id reconciliation → report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import assets as ops
from pricelens.operators import topk
from pricelens.plans.context import Tables
from pricelens.sources import assets as store
from pricelens.sources import keyed_table
from pricelens.sources.catalog import write_table


def asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's image file name and URL id, from its link."""
    return ops.asset_names(Tables(spark, data_dir).products)


def list_image_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of the store with their names, stems and numeric ids."""
    return store.list_assets(Tables(spark, data_dir).table("image_files"))


def pending_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a link and no stored image yet: the work list of a resumable fetch."""
    tb = Tables(spark, data_dir)
    return ops.pending(tb.products, store.list_assets(tb.table("image_files")))


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's stored image path, at most one."""
    tb = Tables(spark, data_dir)
    return ops.attach(tb.products, store.list_assets(tb.table("image_files")))


def url_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product per (split, URL id); the greatest sample_id wins."""
    tb = Tables(spark, data_dir)
    return ops.url_key_map(ops.asset_names(tb.products))


def _resolved(tb: Tables) -> DataFrame:
    listed = store.list_assets(tb.table("image_files"))
    key_map = ops.url_key_map(ops.asset_names(tb.products))
    return ops.resolve(listed, key_map)


def resolve_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product each stored file belongs to."""
    return _resolved(Tables(spark, data_dir)).drop("ext")


def _audit(tb: Tables) -> DataFrame:
    decoded = store.decode(tb.table("image_files"))
    return ops.audit(_resolved(tb), decoded)


def image_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored file: product, new name and SUCCESS / FAILED / NO_MATCH; written per split."""
    tb = Tables(spark, data_dir)
    written = write_table(_audit(tb), tb.out("assets", "audit_log"), partition_by=["split"])
    return spark.read.parquet(written).select("split", "path", "original", "renamed", "sample_id", "status")


def reconcile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ids against catalog ids, per split."""
    tb = Tables(spark, data_dir)
    return ops.reconcile(_audit(tb), tb.products)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six reconciliation counts for Train, Test and Total."""
    tb = Tables(spark, data_dir)
    log = _audit(tb).persist()
    return ops.report(log, ops.reconcile(log, tb.products))


def _publish(tb: Tables, log: DataFrame) -> DataFrame:
    files = tb.table("image_files")
    listed = store.list_assets(files)
    chosen = ops.chosen_files(log, listed)
    rows = chosen.join(files.select("path", "length", "content"), "path").select(
        "split", "sample_id", "path", "length", "content"
    )
    return keyed_table.merge(rows, tb.out("assets", "published"), ["split", "sample_id"])


def publish_images_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each matched valid image into a table keyed by (split, sample_id)."""
    tb = Tables(spark, data_dir)
    return _publish(tb, _audit(tb))


def reconcile_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: audit log per split, publish by id, report per split.

    The store's original files are only read, never changed.
    """
    tb = Tables(spark, data_dir)
    log = spark.read.parquet(write_table(_audit(tb), tb.out("assets", "audit_log"), partition_by=["split"]))
    _publish(tb, log)
    rep = ops.report(log, ops.reconcile(log, tb.products))
    written = write_table(rep, tb.out("assets", "reconciliation_report"))
    write_table(spark.read.parquet(written), tb.out("assets", "reconciliation_report_csv"), fmt="csv")
    return spark.read.parquet(written)


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of products with an attached image, per split and overall."""
    tb = Tables(spark, data_dir)
    return ops.coverage(ops.attach(tb.products, store.list_assets(tb.table("image_files"))))


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five products by id, and up to five ids per split missing from the store."""
    tb = Tables(spark, data_dir)
    first = (
        tb.products.select("split", "sample_id")
        .orderBy("sample_id")
        .limit(5)
        .select(F.lit("first").alias("kind"), "split", "sample_id")
    )
    missing = ops.reconcile(_audit(tb), tb.products).where(F.col("state") == "catalog_only")
    top = topk.top_k(missing, ["split"], [F.col("sample_id").asc()], 5, salt_cols=["sample_id"])
    return first.unionByName(top.select(F.lit("missing").alias("kind"), "split", "sample_id"))


def placeholder_link_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links shared by two or more products, with their share of the catalog."""
    products = Tables(spark, data_dir).products.persist()
    n = products.agg(F.count("*")).scalar()
    linked = products.where(F.col("image_link").isNotNull() & (F.col("image_link") != ""))
    shared = linked.groupBy("image_link").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    ).where(F.col("products") >= 2)
    return shared.select(
        "image_link",
        F.col("products").cast("bigint"),
        F.col("train").cast("bigint"),
        F.col("test").cast("bigint"),
        (F.col("products") / n).alias("share"),
    )


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct links and URL ids per split (HyperLogLog++, 0.5% relative error)."""
    rows = Tables(spark, data_dir).listings.select("split", "image_link")
    url_file = F.substring_index(F.col("image_link"), "/", -1)
    asset_id = F.substring_index(url_file, ".", 1)
    return rows.groupBy("split").agg(
        F.approx_count_distinct("image_link", 0.005).cast("bigint").alias("links"),
        F.approx_count_distinct(F.when(asset_id != "", asset_id), 0.005).cast("bigint").alias("asset_ids"),
    )
