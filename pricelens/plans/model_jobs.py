"""Model jobs: folds and holdout, the tabular model, single boosters, cross-fitting and the presets.

Fits hold back some of their training rows and stop by their error; see ``operators.models``.  Saved models are versions
of which the newest complete one is in use; see ``sources.model_store``.
"""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.hashing import fold_of, holdout_role
from pricelens.operators import encoding, models as mdl, stats
from pricelens.operators import features as fx
from pricelens.operators.steps import FoldBlend, Scale, TextBlock
from pricelens.plans import catalog_jobs
from pricelens.plans.context import Tables
from pricelens.plans.ensemble import clipped_target, fit_features, priced, run_preset
from pricelens.plans.presets import PRESETS, TABULAR_PROFILE
from pricelens.session import cut_lineage, new_run_id
from pricelens.sources import keyed_table, model_store
from pricelens.sources.catalog import read_predictions, write_predictions, write_table

TABULAR_FEATURES = ["brand", "quantity", "pack_count", "unit_quantity", "category"]
ROBUST = PRESETS["robust"]


def _priced_train(tb: Tables) -> DataFrame:
    return tb.products.where(
        (F.col("split") == "train") & F.col("price").isNotNull()
    ).select("sample_id", "price")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded cross-validation folds of the priced training products."""
    return _priced_train(Tables(spark, data_dir)).select("sample_id", fold_of(F.col("sample_id"), 5).alias("fold"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 20% validation split of the priced training products."""
    return _priced_train(Tables(spark, data_dir)).select("sample_id", holdout_role(F.col("sample_id")).alias("role"))


# ---------------------------------------------------------------- tabular model


def _tabular_path(tb: Tables) -> str:
    return tb.out("models", "tabular")


def fit_tabular(tb: Tables) -> DataFrame:
    """Fit the tabular booster on the fitting rows and save it with its median and code maps, as one version."""
    spark = tb.spark
    raw = fx.tabular_raw(tb.products).persist()
    train = raw.where(F.col("split") == "train")
    codes = {c: cut_lineage(encoding.fit_codes(train, c)) for c in ("brand", "category")}
    labelled = catalog_jobs.encode_tabular(raw, codes["brand"], codes["category"]).join(
        tb.train_priced.select("sample_id", "price"), "sample_id"
    )
    labelled = cut_lineage(labelled.withColumn("role", holdout_role(F.col("sample_id"))))
    raw.unpersist()
    m = stats.quantiles(labelled.where(F.col("role") == "fit"), "quantity", [0.5])
    median = float(m[0]) if m else None
    ready = mdl.packed(_tabular_ready(labelled, median).withColumn("log_price", mdl.to_log(F.col("price"))))
    model = mdl.fit(ready.where(F.col("role") == "fit"), TABULAR_PROFILE, label="log_price")

    def save(folder: str) -> None:
        for name, table in codes.items():
            table.write.parquet(os.path.join(folder, f"{name}_codes"))
        spark.createDataFrame([(median,)], "median double").write.parquet(os.path.join(folder, "quantity_median"))
        model.save(os.path.join(folder, "booster"))

    model_store.publish(spark, _tabular_path(tb), save)
    valid = model.transform(ready.where(F.col("role") == "valid"))
    return valid.select("sample_id", "price", mdl.from_log(F.col("prediction")).alias("predicted"))


def _tabular_ready(feats: DataFrame, median: float | None) -> DataFrame:
    qty = F.col("quantity") if median is None else F.coalesce(F.col("quantity"), F.lit(median))
    filled = feats.withColumn("quantity", qty).withColumn(
        "unit_quantity", F.when(F.col("pack_count") != 0, F.col("quantity") / F.col("pack_count"))
    )
    clean = filled
    for c in TABULAR_FEATURES:
        x = F.col(c).cast("double")
        clean = clean.withColumn(c, F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x))
    return VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(clean)


def fit_tabular_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tabular booster on median-filled train features; score the seeded 20% holdout."""
    tb = Tables(spark, data_dir)
    out = fit_tabular(tb)
    return spark.read.parquet(write_table(out, tb.out("reports", "tabular_holdout")))


def score_prices_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test product with the saved tabular model and write a new prediction run."""
    tb = Tables(spark, data_dir)
    if keyed_table.current(spark, _tabular_path(tb)) is None:
        fit_tabular(tb)
    folder = keyed_table.current(spark, _tabular_path(tb))
    part = lambda name: os.path.join(folder, name)
    median = spark.read.parquet(part("quantity_median")).head()["median"]
    feats = catalog_jobs.encode_tabular(
        fx.tabular_raw(tb.products.where(F.col("split") == "test")),
        spark.read.parquet(part("brand_codes")),
        spark.read.parquet(part("category_codes")),
    )
    scored = GBTRegressionModel.load(part("booster")).transform(_tabular_ready(feats, median)).select(
        "sample_id", mdl.from_log(F.col("prediction")).alias("price")
    )
    path = write_predictions(scored, tb.out("predictions", "tabular"), new_run_id("tabular"))
    return read_predictions(spark, path)


# ---------------------------------------------------------------- single boosters on robust text features


def text_vectors(products: DataFrame) -> tuple[list, DataFrame]:
    """The steps from a text to the robust preset's vector of text features, and every product's row with it."""
    steps = [TextBlock.fit(products.where(F.col("split") == "train"), "robust")]
    width = len(steps[0].names())
    steps.append(Scale(blocks=["text_block"], center={"text_block": [0.0] * width}, spread={"text_block": [1.0] * width}))
    return steps, PipelineModel(steps).transform(products).select("sample_id", "split", "price", "features")


def fitting_rows(tb: Tables) -> DataFrame:
    """Priced train products with their text features, the price and its logarithm, and their role in the holdout."""
    _, frame = text_vectors(tb.products)
    rows = priced(frame).withColumn("role", holdout_role(F.col("sample_id")))
    return mdl.packed(rows.select("sample_id", "role", "price", "features", mdl.to_log(F.col("price")).alias("log_label")))


def fit_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One booster of price on the robust text features, fitted on 'fit' rows, scored on 'valid' rows."""
    tb = Tables(spark, data_dir)
    data = fitting_rows(tb)
    model = mdl.fit(data.where(F.col("role") == "fit"), ROBUST.profiles[0], label="log_label")
    model_store.publish(spark, tb.out("models", "robust_text_booster"), lambda folder: model.save(os.path.join(folder, "booster")))
    return model.transform(data.where(F.col("role") == "valid")).select(
        "sample_id", "price", mdl.from_log(F.col("prediction")).alias("predicted")
    )


def early_stopped_booster(spark: SparkSession, data_dir: str, rounds: int | None = None, patience: int | None = None) -> DataFrame:
    """Validation RMSE of the price per boosting round until ``patience`` rounds brought no gain; saves the best round's model."""
    tb = Tables(spark, data_dir)
    data = fitting_rows(tb)
    profile = ROBUST.profiles[0]
    profile = replace(profile, rounds=rounds or profile.rounds, patience=patience or profile.patience)
    # Fitted to the price itself, so that the errors are those of prices.
    fitting, valid = data.where(F.col("role") == "fit"), data.where(F.col("role") == "valid")
    model, errors = mdl.fit_until_worse(fitting, valid, profile, label="price")
    model_store.publish(
        spark, tb.out("models", "robust_text_booster_best"), lambda folder: model.save(os.path.join(folder, "booster"))
    )
    best = errors.index(min(errors))
    rows = [(i + 1, float(e) ** 0.5, i == best) for i, e in enumerate(errors)]
    return spark.createDataFrame(rows, "round int, valid_rmse double, is_best boolean")


def cross_fit_robust_text(tb: Tables) -> DataFrame:
    """Cross-fit the three members on text features; save the steps and all fold models as one pipeline."""
    steps, frame = text_vectors(tb.products)
    train = priced(frame).withColumn("label", F.col("price")).withColumn("fold", fold_of(F.col("sample_id"), 5))
    models, oof = mdl.cross_fit(train, ROBUST.profiles, ROBUST.weights, 5)
    blend = FoldBlend(weights=ROBUST.weights, folds=5, floor=ROBUST.floor, bounds=None)
    blend.models = models
    model_store.publish(tb.spark, tb.out("models", "robust_text_folds"), PipelineModel([*steps, blend]).save)
    return oof


def cross_fit_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of three members over five folds, and their 0.5/0.3/0.2 blend."""
    oof = cross_fit_robust_text(Tables(spark, data_dir))
    return oof.select("sample_id", "fold", F.col("label").alias("price"), "pred_m1", "pred_m2", "pred_m3", "blend")


def fold_average_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prices as the mean of the five fold blends, floored at 0.01, by the saved fold models."""
    tb = Tables(spark, data_dir)
    path = tb.out("models", "robust_text_folds")
    if keyed_table.current(spark, path) is None:
        cross_fit_robust_text(tb)
    return model_store.load(spark, path).transform(tb.products.where(F.col("split") == "test")).select("sample_id", "price")


def fit_full_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member fitted once on all priced train rows; test prices are the fixed-weight blend."""
    tb = Tables(spark, data_dir)
    steps, frame = text_vectors(tb.products)
    blend = FoldBlend(weights=ROBUST.weights, folds=1, floor=ROBUST.floor, bounds=None)
    blend.models = [mdl.fit_full(priced(frame).withColumn("label", F.col("price")), ROBUST.profiles)]
    model_store.publish(spark, tb.out("models", "robust_text_full"), PipelineModel([*steps, blend]).save)
    return blend.transform(frame.where(F.col("split") == "test")).select("sample_id", "price")


def tune_booster(spark: SparkSession, data_dir: str, trials: int = 6) -> DataFrame:
    """Seeded random search minimizing validation SMAPE; the best profile is refitted on all rows."""
    tb = Tables(spark, data_dir)
    data = fitting_rows(tb)
    fitting, valid = data.where(F.col("role") == "fit"), data.where(F.col("role") == "valid")
    candidates = mdl.random_profiles(ROBUST.profiles[0], trials)
    fitted = mdl.run_parallel([lambda p=p: mdl.fit(fitting, p, label="log_label") for p in candidates])
    scores = [
        mdl.smape_value(m.transform(valid).withColumn("price_hat", mdl.from_log(F.col("prediction"))), "price", "price_hat")
        for m in fitted
    ]
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    final = mdl.fit(data, candidates[best], label="log_label")
    model_store.publish(spark, tb.out("models", "robust_text_tuned"), lambda folder: final.save(os.path.join(folder, "booster")))
    rows = [
        (i, p.depth, float(p.step), p.min_leaf, float(p.subsample), float(s), i == best)
        for i, (p, s) in enumerate(zip(candidates, scores))
    ]
    return spark.createDataFrame(
        rows,
        "trial int, depth int, step double, min_leaf int, subsample double, valid_smape double, is_best boolean",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten features of a booster on the robust preset's features, and each block's share of gain."""
    tb = Tables(spark, data_dir)
    features = fit_features(tb, ROBUST, tb.products)
    train = clipped_target(priced(features.frame)).select("sample_id", "features", mdl.to_log(F.col("label")).alias("log_label"))
    found = mdl.fit(mdl.packed(train), ROBUST.profiles[0], label="log_label").featureImportances.toArray()
    names = [(n, block.removesuffix("_block")) for block, own in features.names.items() for n in own]
    gain = np.pad(found, (0, len(names) - len(found)))  # it ends at the last feature that a tree uses
    ranked = sorted(range(len(gain)), key=lambda i: (-gain[i], i))[:10]
    rows = [("feature", *names[i], r + 1, float(gain[i])) for r, i in enumerate(ranked)]
    for block in dict.fromkeys(b for _, b in names):
        share = sum(gain[i] for i, (_, b) in enumerate(names) if b == block) / (gain.sum() or 1.0)
        rows.append(("block", block, block, None, float(share)))
    return spark.createDataFrame(rows, "kind string, name string, block string, rank int, importance double")


# ---------------------------------------------------------------- preset ensembles


def _preset_prices(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_preset(Tables(spark, data_dir), PRESETS[name])


def robust_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented preset: robust text, TF-IDF/SVD and image features, clipped target, 5 folds × 3 members."""
    return _preset_prices(spark, data_dir, "robust")


def grocery_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery preset: 45 text columns and 100 SVD components, 5 folds, blend .45/.35/.20."""
    return _preset_prices(spark, data_dir, "grocery")


def simple_image_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple-image preset: 14 text columns, 80 SVD components, 13 pixel statistics and a found flag."""
    return _preset_prices(spark, data_dir, "simple_image")


def deep_image_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-image preset: 22 text columns, 80 SVD components and 1280-wide image embeddings, 7 folds."""
    return _preset_prices(spark, data_dir, "deep_image")


def text_wide_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-text preset: four text statistics and 200 SVD components of 1–3-grams, 5 folds, equal thirds."""
    return _preset_prices(spark, data_dir, "text_wide")


def lsa_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-only preset: 300 SVD components, three members fitted once on all rows, blend .4/.3/.3."""
    return _preset_prices(spark, data_dir, "lsa_only")


def general_duo_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """General preset, two members: 58 text columns and 120 SVD components, 7 folds, quantile-clipped."""
    return _preset_prices(spark, data_dir, "general_duo")


def general_trio_price_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """General preset, three members with accent stripping: 58 text columns and 150 SVD components."""
    return _preset_prices(spark, data_dir, "general_trio")
