"""Embedding jobs, and the image of every product from wherever there is one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import assets as asset_ops
from pricelens.operators import embeddings as emb
from pricelens.plans.context import Tables
from pricelens.sources import assets as store

IMAGE_MODEL_CONF = "pricelens.image.model"
TEXT_MODEL_CONF = "pricelens.text.model"
TOKENIZER_CONF = "pricelens.text.tokenizer"


def image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every valid stored image."""
    return emb.image_embeddings(Tables(spark, data_dir).table("image_files"), spark.conf.get(IMAGE_MODEL_CONF, None))


def text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every listing text."""
    text = Tables(spark, data_dir).products.select("sample_id", F.coalesce("catalog_content", F.lit("")).alias("text"))
    return emb.text_embeddings(text, "text", spark.conf.get(TEXT_MODEL_CONF, None), spark.conf.get(TOKENIZER_CONF, None))


def images_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's image as RGB ``pixels``: its valid stored file, else what its link gives, else a grey placeholder.

    Links are fetched first for products without a stored file, as in ``fetch_missing_images``.
    """
    from pricelens.plans.fetch_jobs import fetch_missing

    tb = Tables(spark, data_dir)
    fetched = fetch_missing(tb).where("ok")
    own = F.concat(F.lit("fetched/"), "split", F.lit("/"), "sample_id", F.lit(".jpg"))
    files = tb.table("image_files").select("path", "content").union(fetched.select(own, "content"))
    images = store.decode(files, with_pixels=True).where("is_valid").drop("is_valid")
    stored = asset_ops.best_files(store.list_assets(tb.table("image_files"))).withColumn("source", F.lit("stored"))
    paths = stored.union(fetched.select("split", "sample_id", own, F.lit("fetched")))
    found = paths.join(images.withColumnRenamed("path", "img_path"), "img_path").groupBy("split", "sample_id")
    best = found.agg(F.max_by(F.struct("source", "img_path", "width", "height", "pixels"), "source").alias("i"))
    size = emb.IMAGE_SIZE
    grey = F.lit(bytes([128]) * (3 * size * size))
    return tb.products.select("sample_id", "split").join(best, ["split", "sample_id"], "left").select(
        "sample_id",
        "split",
        F.coalesce("i.source", F.lit("placeholder")).alias("source"),
        "i.img_path",
        F.coalesce("i.width", F.lit(size)).alias("width"),
        F.coalesce("i.height", F.lit(size)).alias("height"),
        F.coalesce("i.pixels", grey).alias("pixels"),
    )
