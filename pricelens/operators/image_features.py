"""Image feature blocks built on the decoding pass of the image store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators import stats

# The robust preset's image columns, in order, and the statistic each one takes.
ROBUST_IMAGE_COLUMNS = [
    ("img_w", "width"),
    ("img_h", "height"),
    ("img_aspect", "aspect"),
    ("img_area_log", "area_log"),
    ("img_bright", "bright"),
    ("img_contrast", "contrast"),
    ("img_r", "mean_r"),
    ("img_g", "mean_g"),
    ("img_b", "mean_b"),
    ("img_r_std", "std_r"),
    ("img_g_std", "std_g"),
    ("img_b_std", "std_b"),
    ("img_r_ratio", "ratio_r"),
    ("img_g_ratio", "ratio_g"),
    ("img_b_ratio", "ratio_b"),
    ("img_sat", "sat"),
    ("img_edges", "edges"),
    ("img_complexity", "complexity"),
]

# The simple-image preset's 14 columns.
SIMPLE_IMAGE_COLUMNS = [
    ("img_width", "width"),
    ("img_height", "height"),
    ("img_aspect_ratio", "aspect"),
    ("img_area", "area"),
    ("img_mean_r", "mean_r"),
    ("img_mean_g", "mean_g"),
    ("img_mean_b", "mean_b"),
    ("img_std_r", "std_r"),
    ("img_std_g", "std_g"),
    ("img_std_b", "std_b"),
    ("img_brightness", "bright"),
    ("img_contrast", "contrast"),
    ("img_red_dominant", "red_dominant"),
]


def geometry(decoded: DataFrame) -> DataFrame:
    """Width, height, aspect ratio and area of each valid image."""
    w, h = F.col("width"), F.col("height")
    area = (w.cast("bigint") * h.cast("bigint"))
    return decoded.where(F.col("is_valid")).select(
        "path",
        "width",
        "height",
        (w.cast("double") / F.greatest(h, F.lit(1))).alias("aspect"),
        area.alias("area"),
        F.log1p(area.cast("double")).alias("area_log"),
    )


def with_geometry(decoded_stats: DataFrame) -> DataFrame:
    """Decoded statistics of valid images plus their geometry columns."""
    w, h = F.col("width"), F.col("height")
    area = w.cast("bigint") * h.cast("bigint")
    return decoded_stats.where(F.col("is_valid")).select(
        "*",
        (w.cast("double") / F.greatest(h, F.lit(1))).alias("aspect"),
        area.alias("area"),
        F.log1p(area.cast("double")).alias("area_log"),
    )


def by_product(best: DataFrame, image_stats: DataFrame, columns=ROBUST_IMAGE_COLUMNS) -> DataFrame:
    """``split``, ``sample_id`` and the statistics of each product's file (``img_path``), if that is a valid image."""
    stats = image_stats.select(F.col("path").alias("img_path"), *[F.col(src).cast("double").alias(name) for name, src in columns])
    return best.join(stats, "img_path").drop("img_path")


def per_listing(products: DataFrame, found_images: DataFrame, found="img_found") -> DataFrame:
    """One row per product: its image's statistics, or zeros and found 0."""
    names = [c for c in found_images.columns if c not in ("split", "sample_id")]
    joined = products.select("split", "sample_id").join(found_images.withColumn(found, F.lit(1)), ["split", "sample_id"], "left")
    return joined.select("sample_id", *names, found).fillna(0, [*names, found])


def impute_by_flag(df: DataFrame, cols: list[str], flag: str, fit_rows: DataFrame) -> DataFrame:
    """Rows with ``flag`` = 0 take, in every column, the median over ``fit_rows`` with ``flag`` = 1."""
    medians = stats.column_quantiles(fit_rows.where(F.col(flag) == 1), cols, [0.5])
    if all(v is None for v in medians.values()):
        return df
    out = []
    for c in cols:
        m = medians[c]
        if m is None:
            out.append(F.col(c))
        else:
            out.append(F.when(F.col(flag) == 0, F.lit(float(m[0]))).otherwise(F.col(c)).alias(c))
    others = [c for c in df.columns if c not in cols]
    ordered = {c: F.col(c) for c in others}
    ordered.update({c: e for c, e in zip(cols, out)})
    return df.select(*[ordered[c].alias(c) for c in df.columns])
