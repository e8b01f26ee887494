"""Image jobs: decoding, geometry, colour and texture statistics, per-product image features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import assets as asset_ops
from pricelens.operators import image_features as imf
from pricelens.plans.context import Tables
from pricelens.sources import assets as store


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed image file decoded to RGB bytes, or flagged invalid."""
    files = Tables(spark, data_dir).table("image_files")
    return store.decode(files, with_pixels=True).select("path", "is_valid", "width", "height", "pixels")


def image_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, height, aspect ratio and area of each valid stored image."""
    files = Tables(spark, data_dir).table("image_files")
    return imf.geometry(store.decode(files))


def _stats(tb: Tables) -> DataFrame:
    return store.decode(tb.table("image_files"), with_stats=True)


def image_color_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour statistics of each valid image after a 64×64 bicubic resize."""
    s = _stats(Tables(spark, data_dir)).where(F.col("is_valid"))
    return s.select(
        "path", "bright", "contrast", "mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b",
        "ratio_r", "ratio_g", "ratio_b", "sat", "red_dominant",
    )


def image_texture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge strength and complexity of each valid image after a 64×64 resize."""
    s = _stats(Tables(spark, data_dir)).where(F.col("is_valid"))
    return s.select("path", "edges", "complexity")


def found_images(tb: Tables, columns=imf.ROBUST_IMAGE_COLUMNS) -> DataFrame:
    """Statistics of the valid stored image of every id that has one, per split."""
    files = tb.table("image_files")
    stats = imf.with_geometry(store.decode(files, with_stats=True))
    return imf.by_product(asset_ops.best_files(store.list_assets(files)), stats, columns)


def image_features_of(tb: Tables, columns=imf.ROBUST_IMAGE_COLUMNS, found: str = "img_found") -> DataFrame:
    return imf.per_listing(tb.products, found_images(tb, columns), found)


def image_features_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust preset's 19 image columns per product; no valid image gives zeros and found 0."""
    return image_features_of(Tables(spark, data_dir))


def impute_images_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without an image take the medians of train products with one; the flag is kept."""
    tb = Tables(spark, data_dir)
    feats = image_features_of(tb).persist()
    train = feats.join(tb.products.where(F.col("split") == "train").select("sample_id"), "sample_id", "left_semi")
    cols = [name for name, _ in imf.ROBUST_IMAGE_COLUMNS]
    return imf.impute_by_flag(feats, cols, "img_found", train)
