"""Catalog jobs: ingest, tabular features and the handcrafted text-feature blocks.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that the pipeline persists (clean
catalog, feature tables, code maps) write under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import text as tx
from pricelens.operators import encoding, features as fx
from pricelens.plans.context import Tables
from pricelens.sources import catalog as cat


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog: one row per product with a valid split, written partitioned by split.

    Rows with any other split go to a quarantine table.  Each run writes a new
    version of both tables, so a rerun yields the same rows.
    """
    tb = Tables(spark, data_dir)
    raw = tb.listings.select(
        *[F.col(f.name).cast(f.dataType) for f in cat.CATALOG_SCHEMA.fields]
    )
    cat.write_table(cat.quarantined(raw), tb.out("catalog_quarantine"))
    written = cat.write_catalog(cat.clean_catalog(raw), tb.out("catalog"))
    return cat.read_catalog(spark, written)


# ---------------------------------------------------------------- tabular


def tabular_codes(tb: Tables, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the brand and category code maps on train rows and save them."""
    train = raw.where(F.col("split") == "train")
    brand_codes = encoding.fit_codes(train, "brand")
    category_codes = encoding.fit_codes(train, "category")
    brand_saved = encoding.save_codes(brand_codes, tb.out("tabular", "brand_codes"))
    category_saved = encoding.save_codes(category_codes, tb.out("tabular", "category_codes"))
    return (
        encoding.load_codes(tb.spark, brand_saved),
        encoding.load_codes(tb.spark, category_saved),
    )


def encode_tabular(raw: DataFrame, brand_codes: DataFrame, category_codes: DataFrame) -> DataFrame:
    out = encoding.apply_codes(raw, brand_codes, "brand", "brand_code", -1)
    out = encoding.apply_codes(out, category_codes, "category", "category_code", -1)
    return out.select(
        "sample_id",
        F.col("brand_code").alias("brand"),
        "quantity",
        "pack_count",
        "unit_quantity",
        F.col("category_code").alias("category"),
    )


def extract_tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-column tabular rows: brand code, quantity, pack count, unit quantity, category code."""
    tb = Tables(spark, data_dir)
    raw = fx.tabular_raw(tb.products)
    brand_codes, category_codes = tabular_codes(tb, raw)
    feats = encode_tabular(raw, brand_codes, category_codes)
    return spark.read.parquet(cat.write_table(feats, tb.out("tabular", "features")))


# ---------------------------------------------------------------- grocery building blocks


def listing_value_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient value, unit string and unit class, grocery rules."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return fx.project(df, fx.value_unit_columns())


def pack_count_grocery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per pack under the grocery preset's nine patterns."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return df.select("sample_id", tx.pack_count(fx.t_col(), "grocery").alias("pack_count"))


def quantity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item and total quantities and their transforms, grocery preset."""
    df = fx.with_text(Tables(spark, data_dir).products)
    df = df.select("sample_id", tx.lenient_value(fx.t_col()).alias("_v"), tx.pack_count(fx.t_col(), "grocery").alias("_p"))
    return fx.project(df, fx.quantity_columns(F.col("_v"), F.col("_p")))


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word, character-class and structure statistics of each listing."""
    return text_stats_of(Tables(spark, data_dir).products)


def text_stats_of(products: DataFrame) -> DataFrame:
    return products.select("sample_id", *[c.alias(n) for n, c in tx.text_stat_columns(F.col("catalog_content")).items()])


def number_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over all plausible numbers written in each listing."""
    df = fx.with_text(Tables(spark, data_dir).products)
    cols = tx.number_stat_columns(fx.t_col(), with_range=True)
    return fx.project(df, cols)


def storage_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total storage in GB (RAM included) and RAM size mentioned in each listing."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return fx.project(df, fx.storage_columns())


def keyword_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery substring signals: brand score, category flags, premium/budget counts, diet flags."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return fx.project(df, fx.keyword_columns())


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category with the most distinct keyword hits, general lexicon."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return df.select("sample_id", tx.primary_category(fx.t_col()).alias("primary_category"))


def robust_measure_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure value, whole-word unit class and pack count under the robust rules."""
    df = fx.with_text(Tables(spark, data_dir).products)
    return df.select(
        "sample_id",
        tx.robust_measure(fx.t_col()).alias("val"),
        tx.unit_class_words(fx.t_col()).alias("unit"),
        tx.robust_pack(fx.t_col()).alias("pack"),
    )


# ---------------------------------------------------------------- whole preset blocks


def encoded_preset(tb: Tables, preset: str, products: DataFrame | None = None) -> DataFrame:
    """A preset's text block with its label column encoded on train rows.

    The fitted code map is saved next to the block so scoring reuses it.
    """
    _, label, out, unseen = fx.PRESET_COLUMNS[preset]
    raw = fx.preset_raw(products if products is not None else tb.products, preset)
    if label is None:
        return raw.drop("split")
    raw = raw.persist()
    codes_path = tb.out("codes", preset)
    saved = encoding.save_codes(encoding.fit_codes(raw.where(F.col("split") == "train"), label), codes_path)
    codes = encoding.load_codes(tb.spark, saved)
    cols = [c for c in raw.columns if c not in ("split", label)]
    return encoding.apply_codes(raw, codes, label, out, unseen).select(*cols, out)


def robust_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust preset's 18 text columns, unit encoded on train (unseen −1)."""
    return encoded_preset(Tables(spark, data_dir), "robust")


def grocery_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grocery preset's 45 text columns, unit class encoded on train (unseen 0)."""
    return encoded_preset(Tables(spark, data_dir), "grocery")


def general_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general presets' 58 text columns with the primary category encoded on train."""
    return encoded_preset(Tables(spark, data_dir), "general")
