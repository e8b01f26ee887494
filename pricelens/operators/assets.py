"""Matching stored image files to products, auditing them and reconciling ids.

All matching is equi-joins on ``(split, key)``.  The one hot key of the data
(the shared placeholder link) only ever appears on the grouped side of a
``max``/``min`` aggregation, which Spark combines map-side, so it never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import strip_blank


def ext_rank() -> Column:
    """Preference among a product's files: jpg, then jpeg, then png."""
    return F.when(F.col("ext") == "jpg", 0).when(F.col("ext") == "jpeg", 1).otherwise(2)


def asset_names(products: DataFrame) -> DataFrame:
    """url_file (after the last '/'), asset_id (up to its first '.'), canonical ``<id>.jpg``."""
    url_file = F.substring_index(F.col("image_link"), "/", -1)
    asset_id = F.substring_index(url_file, ".", 1)
    return products.where(F.col("image_link").isNotNull()).select(
        "sample_id",
        "split",
        url_file.alias("url_file"),
        F.when(asset_id != "", asset_id).alias("asset_id"),
        F.concat(F.col("sample_id").cast("string"), F.lit(".jpg")).alias("canonical_name"),
    )


def has_link(c: Column) -> Column:
    return c.isNotNull() & (strip_blank(c) != "")


def pending(products: DataFrame, listed: DataFrame) -> DataFrame:
    """Products with a link and no stored file named by their id in their split folder."""
    stored = listed.where(F.col("stem_id").isNotNull()).select("split", F.col("stem_id").alias("sample_id"))
    return (
        products.where(has_link(F.col("image_link")))
        .join(stored, ["split", "sample_id"], "left_anti")
        .select("sample_id", "split", "image_link")
    )


def best_files(listed: DataFrame) -> DataFrame:
    """The file named by each id, per split: jpg, then jpeg, then png, then smallest path."""
    return (
        listed.where(F.col("stem_id").isNotNull())
        .groupBy("split", F.col("stem_id").alias("sample_id"))
        .agg(F.min(F.struct(ext_rank().alias("r"), F.col("path").alias("p"))).alias("best"))
        .select("split", "sample_id", F.col("best.p").alias("img_path"))
    )


def attach(products: DataFrame, listed: DataFrame) -> DataFrame:
    """Each product's stored image path, at most one."""
    return products.select("sample_id", "split").join(best_files(listed), ["split", "sample_id"], "left").select(
        "sample_id", "split", "img_path"
    )


def url_key_map(names: DataFrame) -> DataFrame:
    """One product per (split, URL id): the greatest sample_id."""
    return (
        names.where(F.col("asset_id").isNotNull())
        .groupBy("split", "asset_id")
        .agg(F.max("sample_id").alias("sample_id"))
    )


def resolve(listed: DataFrame, key_map: DataFrame) -> DataFrame:
    """Product of each listed file: URL id, else an all-digit stem, else a known first digit run."""
    by_url = key_map.select("split", F.col("asset_id").alias("stem"), F.col("sample_id").alias("_by_url"))
    known = key_map.select("split", F.col("sample_id").alias("_run")).distinct().withColumn("_known", F.lit(True))
    digits = F.regexp_extract(F.col("stem"), "[0-9]+", 0)
    step = listed.join(by_url, ["split", "stem"], "left").withColumn(
        "_run", F.when(digits != "", digits.try_cast("bigint"))
    )
    step = step.join(known, ["split", "_run"], "left")
    sample_id = F.coalesce(
        F.col("_by_url"),
        F.when(F.col("stem").rlike("^[0-9]+$"), F.col("stem").try_cast("bigint")),
        F.when(F.col("_known"), F.col("_run")),
    )
    return step.select("path", "split", "file_name", sample_id.alias("sample_id"), "ext")


def audit(resolved: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per file: original name, new name, product and status SUCCESS / FAILED / NO_MATCH."""
    valid = decoded.select("path", "is_valid")
    status = (
        F.when(F.col("sample_id").isNull(), F.lit("NO_MATCH"))
        .when(F.coalesce(F.col("is_valid"), F.lit(False)), F.lit("SUCCESS"))
        .otherwise(F.lit("FAILED"))
    )
    return resolved.join(valid, "path", "left").select(
        "split",
        "path",
        F.col("file_name").alias("original"),
        F.when(F.col("sample_id").isNotNull(), F.concat(F.col("sample_id").cast("string"), F.lit(".jpg"))).alias(
            "renamed"
        ),
        "sample_id",
        status.alias("status"),
    )


def reconcile(audit_log: DataFrame, products: DataFrame) -> DataFrame:
    """Per split and id: in both, only in the store (SUCCESS files), or only in the catalog."""
    store = (
        audit_log.where(F.col("status") == "SUCCESS").select("split", "sample_id").distinct().withColumn("_s", F.lit(1))
    )
    catalog = products.select("split", "sample_id").distinct().withColumn("_c", F.lit(1))
    state = (
        F.when(F.col("_s").isNotNull() & F.col("_c").isNotNull(), F.lit("both"))
        .when(F.col("_s").isNotNull(), F.lit("store_only"))
        .otherwise(F.lit("catalog_only"))
    )
    return store.join(catalog, ["split", "sample_id"], "full_outer").select("split", "sample_id", state.alias("state"))


def report(audit_log: DataFrame, states: DataFrame) -> DataFrame:
    """Six reconciliation counts for Train, Test and Total."""
    files = audit_log.groupBy("split").agg(
        F.count("*").alias("Original_Count"),
        F.count_if(F.col("status") == "SUCCESS").alias("Renamed_Success"),
        F.count_if(F.col("status") != "SUCCESS").alias("Renamed_Failed"),
    )
    ids = states.groupBy("split").agg(
        F.count_if(F.col("state") == "both").alias("CSV_Matched"),
        F.count_if(F.col("state") == "store_only").alias("Extra_in_Folder"),
        F.count_if(F.col("state") == "catalog_only").alias("Missing_from_Folder"),
    )
    splits = F.array(
        F.struct(F.lit("train").alias("split"), F.lit("Train").alias("Dataset"), F.lit(0).alias("o")),
        F.struct(F.lit("test").alias("split"), F.lit("Test").alias("Dataset"), F.lit(1).alias("o")),
    )
    spark = audit_log.sparkSession
    frame = spark.range(1).select(F.explode(splits).alias("s")).select("s.*")
    counts = ["Original_Count", "Renamed_Success", "Renamed_Failed", "CSV_Matched", "Extra_in_Folder",
              "Missing_from_Folder"]
    per = (
        frame.join(files, "split", "left")
        .join(ids, "split", "left")
        .select("Dataset", "o", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )
    total = per.agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]).select(
        F.lit("Total").alias("Dataset"), F.lit(2).alias("o"), *counts
    )
    return per.unionByName(total).orderBy("o").drop("o")


def chosen_files(audit_log: DataFrame, listed: DataFrame) -> DataFrame:
    """Per (split, product) with a SUCCESS file, the file to publish: jpg, jpeg, png, then path."""
    ok = audit_log.where(F.col("status") == "SUCCESS").select("split", "sample_id", "path").join(
        listed.select("path", "ext"), "path"
    )
    return ok.groupBy("split", "sample_id").agg(
        F.min(F.struct(ext_rank().alias("r"), F.col("path").alias("p"))).getField("p").alias("path")
    )


def coverage(attached: DataFrame) -> DataFrame:
    """Products and products with an image, per split and overall ('all')."""
    agg = attached.rollup("split").agg(
        F.count("*").cast("bigint").alias("products"),
        F.count("img_path").cast("bigint").alias("with_image"),
        F.grouping("split").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        "products",
        "with_image",
        (F.col("with_image") * 100.0 / F.col("products")).alias("pct"),
    )
