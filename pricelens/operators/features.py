"""Handcrafted text feature blocks, one projection each.

Each block is an ordered mapping of output column to expression over the
pre-projected columns ``_o`` (original text, NULL read as '') and ``_t`` (it
lower-cased).  The text is lower-cased once per row; every block is a narrow
transformation with no shuffle and no Python worker.  Label codes (units,
categories) are fitted separately on training rows; see ``encoding``.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import lexicons as lx
from pricelens.functions import text as tx


def o_col() -> Column:
    """The original text column added by ``with_text``."""
    return F.col("_o")


def t_col() -> Column:
    """The lower-cased text column added by ``with_text``."""
    return F.col("_t")


def with_text(df: DataFrame, text_col: str = "catalog_content") -> DataFrame:
    """Add ``_o`` and ``_t`` once; every block below reads them."""
    return df.withColumn("_o", tx.original(F.col(text_col))).withColumn("_t", F.lower(F.col("_o")))


def project(df: DataFrame, cols: "OrderedDict[str, Column]", keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["sample_id"]
    return df.select(*[F.col(k) for k in keep], *[c.alias(n) for n, c in cols.items()])


def log1p(c: Column) -> Column:
    return F.log1p(c.cast("double"))


# ---------------------------------------------------------------- tabular


def tabular_raw_columns() -> "OrderedDict[str, Column]":
    qty = tx.strict_value(o_col())
    unit = tx.strict_unit(o_col())
    pack = tx.tabular_pack_count(t_col())
    scaled = tx.scale_quantity(qty, unit)
    return OrderedDict(
        brand=tx.brand(o_col()),
        quantity=scaled,
        pack_count=pack,
        _pack=pack,
        category=tx.first_keyword(t_col(), lx.TABULAR_CATEGORIES),
    )


def tabular_raw(df: DataFrame) -> DataFrame:
    """brand and category as strings, quantity, pack_count and unit_quantity."""
    base = project(with_text(df), tabular_raw_columns(), keep=["sample_id", "split"])
    return base.withColumn(
        "unit_quantity", F.when(F.col("pack_count") != 0, F.col("quantity") / F.col("pack_count"))
    ).drop("_pack")


# ---------------------------------------------------------------- grocery building blocks


def value_unit_columns(classes=lx.UNIT_CLASSES_GROCERY) -> "OrderedDict[str, Column]":
    unit = tx.lenient_unit(t_col())
    return OrderedDict(value=tx.lenient_value(t_col()), unit=unit, unit_type=tx.unit_class(unit, classes))


def quantity_columns(value: Column, pack: Column) -> "OrderedDict[str, Column]":
    unit_q = value / F.greatest(pack, F.lit(1)).cast("double")
    total = value * pack.cast("double")
    return OrderedDict(
        value_log=log1p(value),
        value_sqrt=F.sqrt(value),
        value_sq=value * value,
        pack_count_log=log1p(pack),
        is_multipack=tx.flag(pack > 1),
        unit_quantity=unit_q,
        unit_quantity_log=log1p(unit_q),
        total_volume=total,
        total_volume_log=log1p(total),
    )


def keyword_columns() -> "OrderedDict[str, Column]":
    score, count = tx.weighted_presence(t_col(), lx.BRAND_WEIGHTS_GROCERY)
    cols = OrderedDict(brand_score=score, brand_count=count)
    for name, words in lx.CATEGORIES_GROCERY:
        cols[f"cat_{name}"] = tx.flag(tx.contains_any(t_col(), words))
    prem = tx.count_present(t_col(), lx.PREMIUM_GROCERY)
    budg = tx.count_present(t_col(), lx.BUDGET_GROCERY)
    cols["premium_count"] = prem
    cols["budget_count"] = budg
    cols["quality_score"] = (prem - budg).cast("int")
    for name, words in lx.DIET_GROCERY:
        cols[name] = tx.flag(tx.contains_any(t_col(), words))
    return cols


def storage_columns() -> "OrderedDict[str, Column]":
    gb = tx.storage_gb(t_col())
    return OrderedDict(
        storage_gb=gb, storage_log=F.log1p(gb), has_storage=tx.flag(gb > 0), ram_gb=tx.ram_gb(t_col())
    )


def grocery_columns() -> "OrderedDict[str, Column]":
    """The grocery preset's 44 numeric text columns plus ``unit_type`` (encoded later)."""
    vu = value_unit_columns()
    value = vu["value"]
    pack = tx.pack_count(t_col(), "grocery")
    q = quantity_columns(value, pack)
    stats = tx.text_stat_columns(F.col("_o"))
    nums = tx.number_stat_columns(t_col())
    st = storage_columns()
    kw = keyword_columns()
    cols = OrderedDict(value=value)
    for k in ("value_log", "value_sqrt", "value_sq"):
        cols[k] = q[k]
    cols.update(stats)
    cols["pack_count"] = pack
    for k in ("pack_count_log", "is_multipack", "unit_quantity", "unit_quantity_log", "total_volume",
              "total_volume_log"):
        cols[k] = q[k]
    cols.update(nums)
    cols["storage_gb"] = st["storage_gb"]
    cols["storage_log"] = st["storage_log"]
    cols.update(kw)
    cols["unit_type"] = vu["unit_type"]
    return cols


# ---------------------------------------------------------------- robust preset


def robust_columns() -> "OrderedDict[str, Column]":
    """The robust preset's 17 numeric text columns plus ``unit`` (encoded later)."""
    val = tx.robust_measure(t_col())
    pack = tx.robust_pack(t_col())
    packd = pack.cast("double")
    cols = OrderedDict(
        val=val,
        val_log=F.log1p(val),
        val_sqrt=F.sqrt(val),
        val_sq=val * val,
        pack=pack,
        pack_log=F.log1p(packd),
        unit_qty=val / packd,
        total_vol=val * packd,
        total_vol_log=F.log1p(val * packd),
        val_x_pack=val * packd,
    )
    for name, words in lx.WORD_FLAGS_ROBUST:
        cols[name] = tx.flag(t_col().rlike(tx.whole_word_regex(words)))
    cols["premium"] = F.regexp_count(t_col(), F.lit(tx.whole_word_regex(lx.PREMIUM_WORDS_ROBUST))).cast("int")
    cols["txt_len"] = F.length(t_col()).cast("int")
    cols["word_cnt"] = F.size(tx.tokens(t_col())).cast("int")
    cols["digit_cnt"] = F.regexp_count(t_col(), F.lit(r"\p{Nd}")).cast("int")
    cols["unit"] = tx.unit_class_words(t_col())
    return cols


# ---------------------------------------------------------------- other presets


def deep_image_columns() -> "OrderedDict[str, Column]":
    vu = value_unit_columns()
    value = vu["value"]
    pack = tx.pack_count(t_col(), "image")
    stats = tx.text_stat_columns(F.col("_o"))
    cols = OrderedDict(
        value=value,
        value_log=log1p(value),
        value_sqrt=F.sqrt(value),
        text_len=stats["text_len"],
        word_count=stats["word_count"],
        unique_words=stats["unique_words"],
        bullet_count=stats["bullet_count"],
        has_description=stats["has_description"],
        pack_count=pack,
        pack_count_log=log1p(pack),
        unit_quantity=value / F.greatest(pack, F.lit(1)).cast("double"),
        total_volume=value * pack.cast("double"),
    )
    for name, words in lx.CATEGORIES_DEEP_IMAGE:
        cols[f"cat_{name}"] = tx.flag(tx.contains_any(t_col(), words))
    cols["premium_count"] = tx.count_present(t_col(), lx.PREMIUM_DEEP_IMAGE)
    cols["gluten_free"] = tx.flag(tx.contains_any(t_col(), ["gluten free", "gluten-free"]))
    cols["organic"] = tx.flag(t_col().contains("organic"))
    cols["unit_type"] = vu["unit_type"]
    return cols


def simple_image_columns() -> "OrderedDict[str, Column]":
    vu = value_unit_columns(lx.UNIT_CLASSES_SIMPLE)
    value = vu["value"]
    pack = tx.pack_count(t_col(), "image")
    total = value * pack.cast("double")
    cols = OrderedDict(
        value=value,
        value_log=log1p(value),
        value_sqrt=F.sqrt(value),
        pack_count=pack,
        pack_log=log1p(pack),
        unit_qty=value / F.greatest(pack, F.lit(1)).cast("double"),
        total_vol=total,
        total_vol_log=log1p(total),
    )
    for name, words in lx.CATEGORIES_SIMPLE:
        cols[f"cat_{name}"] = tx.flag(tx.contains_any(t_col(), words))
    cols["premium"] = tx.count_present(t_col(), lx.PREMIUM_SIMPLE)
    cols["organic"] = tx.flag(t_col().contains("organic"))
    cols["gluten_free"] = tx.flag(t_col().contains("gluten"))
    cols["unit_type"] = vu["unit_type"]
    return cols


def text_wide_columns() -> "OrderedDict[str, Column]":
    stats = tx.text_stat_columns(F.col("_o"))
    return OrderedDict((k, stats[k]) for k in ("text_len", "word_count", "digit_ratio", "has_description"))


def general_columns() -> "OrderedDict[str, Column]":
    """The general presets' 57 numeric text columns plus ``primary_category`` (encoded later)."""
    stats = tx.text_stat_columns(F.col("_o"))
    cols = OrderedDict(
        (k, stats[k])
        for k in ("text_len", "word_count", "unique_words", "avg_word_len", "capital_ratio", "digit_ratio")
    )
    ipq = tx.pack_count(t_col(), "general")
    cols["ipq"] = ipq
    cols["ipq_log"] = log1p(ipq)
    cols["ipq_sqrt"] = F.sqrt(ipq.cast("double"))
    cols["ipq_sq"] = (ipq * ipq).cast("double")
    cols["is_multipack"] = tx.flag(ipq > 1)
    cols.update(tx.number_stat_columns(t_col(), with_range=True))
    st = storage_columns()
    cols.update(st)
    score, count = tx.weighted_presence(t_col(), lx.BRAND_WEIGHTS_GENERAL)
    cols["brand_score"] = score
    cols["brand_count"] = count
    cols["has_premium_brand"] = tx.flag(score >= 4)
    for b in lx.BRAND_FLAGS_GENERAL:
        cols[f"brand_{b}"] = tx.flag(t_col().contains(b))
    for name, words in lx.CATEGORIES_GENERAL:
        cols[f"cat_{name}"] = tx.flag(tx.contains_any(t_col(), words))
    prem = tx.count_present(t_col(), lx.PREMIUM_GENERAL)
    budg = tx.count_present(t_col(), lx.BUDGET_GENERAL)
    cols["premium_count"] = prem
    cols["budget_count"] = budg
    cols["quality_score"] = (prem - budg).cast("int")
    cols["is_premium"] = tx.flag(prem > budg)
    for name, words in lx.FEATURE_FLAGS_GENERAL:
        cols[name] = tx.flag(tx.contains_any(t_col(), words))
    for name, words in lx.MATERIAL_FLAGS_GENERAL:
        cols[name] = tx.flag(tx.contains_any(t_col(), words))
    cols["color_count"] = tx.count_present(t_col(), lx.COLORS_GENERAL)
    cols["has_size"] = tx.flag(tx.contains_any(t_col(), lx.SIZE_WORDS_GENERAL))
    cols["primary_category"] = tx.primary_category(t_col())
    return cols


PRESET_COLUMNS = {
    "grocery": (grocery_columns, "unit_type", "unit_type_encoded", 0),
    "deep_image": (deep_image_columns, "unit_type", "unit_type_encoded", 0),
    "simple_image": (simple_image_columns, "unit_type", "unit_enc", 0),
    "robust": (robust_columns, "unit", "unit_enc", -1),
    "text_wide": (text_wide_columns, None, None, None),
    "general": (general_columns, "primary_category", "primary_category_encoded", -1),
}


def preset_raw(df: DataFrame, preset: str, keep: list[str] | None = None) -> DataFrame:
    """A preset's text block with its label column still a string."""
    builder = PRESET_COLUMNS[preset][0]
    return project(with_text(df), builder(), keep=keep or ["sample_id", "split"])
