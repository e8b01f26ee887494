"""Preparation jobs: median fill, scaling, and the incrementally maintained text-statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import prep, stats
from pricelens.plans import catalog_jobs
from pricelens.plans.context import Tables
from pricelens.sources import append_table

TEXT_STAT_COLUMNS = [
    "text_len", "word_count", "unique_words", "avg_word_len", "capital_ratio", "digit_ratio", "bullet_count",
    "has_description",
]


def impute_quantity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tabular quantities take the train median; unit quantity is recomputed."""
    tb = Tables(spark, data_dir)
    feats = catalog_jobs.extract_tabular_features(spark, data_dir)
    train_ids = tb.products.where(F.col("split") == "train").select("sample_id")
    train = feats.join(train_ids, "sample_id", "left_semi")
    m = stats.quantiles(train, "quantity", [0.5])
    qty = prep.median_fill(feats, "quantity", m[0] if m else None)
    return feats.select(
        "sample_id",
        "brand",
        qty.alias("quantity"),
        "pack_count",
        F.when(F.col("pack_count") != 0, qty / F.col("pack_count")).alias("unit_quantity"),
        "category",
    )


def _text_stats_with_split(tb: Tables) -> DataFrame:
    stats_df = catalog_jobs.text_stats_of(tb.products)
    return stats_df.join(tb.products.select("sample_id", "split"), "sample_id")


def standard_scale_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics standardized by train means and population deviations."""
    df = _text_stats_with_split(Tables(spark, data_dir)).persist()
    scaler = prep.fit_standard(df.where(F.col("split") == "train"), TEXT_STAT_COLUMNS)
    return scaler.transform(df.drop("split"), TEXT_STAT_COLUMNS)


def robust_scale_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics scaled by train median and interquartile range; rare flags keep their 1s."""
    df = _text_stats_with_split(Tables(spark, data_dir)).persist()
    scaler = prep.fit_robust(df.where(F.col("split") == "train"), TEXT_STAT_COLUMNS)
    return scaler.transform(df.drop("split"), TEXT_STAT_COLUMNS)


def incremental_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add text statistics for products not yet in the table; each run commits atomically."""
    tb = Tables(spark, data_dir)
    path = tb.out("incremental", "text_stats")
    return update_text_stats(tb.products, path)


def update_text_stats(products: DataFrame, path: str) -> DataFrame:
    """Compute statistics only for sample_ids missing from the table at ``path`` and append them."""
    spark = products.sparkSession
    current = append_table.read(spark, path)
    todo = products if current is None else products.join(current.select("sample_id"), "sample_id", "left_anti")
    append_table.append(catalog_jobs.text_stats_of(todo), path)
    return append_table.read(spark, path)
