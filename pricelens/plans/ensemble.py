"""The price model shared by all presets: fit, save, load and price.

Missing images are fetched first.  Then come the text block, the TF-IDF/SVD block and the image block, one scaled vector, the
(optionally clipped) target, key-hash folds and the members' fits.  Vocabulary, SVD and scaler are fitted on the training rows
before the folds are cut.  All that was fitted is one ``PipelineModel``; its newest complete version is the one in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.hashing import fold_of
from pricelens.operators import assets as asset_ops
from pricelens.operators import embeddings
from pricelens.operators import image_features as imf
from pricelens.operators import models as mdl
from pricelens.operators import stats
from pricelens.operators.steps import FoldBlend, ImageBlock, PixelBlock, Scale, Step, TermBlock, TextBlock
from pricelens.plans.context import Tables
from pricelens.plans.embedding_jobs import IMAGE_MODEL_CONF
from pricelens.plans.fetch_jobs import fetch_missing
from pricelens.plans.image_jobs import found_images
from pricelens.plans.presets import PRESETS, Preset
from pricelens.session import cut_lineage, new_run_id
from pricelens.sources import assets as store
from pricelens.sources import keyed_table, model_store
from pricelens.sources.catalog import read_predictions, write_predictions, write_table

# Columns of the image blocks that are made of named statistics.
IMAGE_STATISTICS = {"robust": imf.ROBUST_IMAGE_COLUMNS, "simple": imf.SIMPLE_IMAGE_COLUMNS}


def with_images(tb: Tables, preset: Preset, products: DataFrame) -> DataFrame:
    """``products`` (a table or a stream) with the numbers of each one's stored image as ``image``; NULL without a valid one."""
    if preset.image is None:
        return products
    if preset.image == "embedding":
        files = tb.table("image_files")
        numbers = embeddings.image_numbers(files, tb.spark.conf.get(IMAGE_MODEL_CONF, None)).where("is_valid")
        best = asset_ops.best_files(store.list_assets(files)).withColumnRenamed("img_path", "path")
        images = best.join(numbers, "path").select("split", "sample_id", F.col("numbers").alias("image"))
    else:
        columns = IMAGE_STATISTICS[preset.image]
        images = found_images(tb, columns).select("split", "sample_id", F.array(*(n for n, _ in columns)).alias("image"))
    return products.join(images, ["split", "sample_id"], "left")


def fit_image_steps(preset: Preset, train: DataFrame) -> tuple[list[Step], list[str]]:
    """The steps of the image block, and its names.

    Products without an image get the medians of those with one (robust statistics), a grey picture, or zeros.
    """
    if preset.image == "embedding":
        if train.sparkSession.conf.get(IMAGE_MODEL_CONF, None):
            first = train.where("image is not null").select(F.size("image")).first()
            width = first[0] if first else 0
            return [ImageBlock(missing=[0.0] * width, flag=False)], [f"image_{j}" for j in range(width)]
        components = PixelBlock()
        components.basis = embeddings.pixel_components(train, "image")
        return [ImageBlock(missing=embeddings.GREY, flag=False), components], [f"image_{j}" for j in range(components.basis.shape[1])]
    names = [n for n, _ in IMAGE_STATISTICS[preset.image]]
    medians = stats.position_quantiles(train, "image", [0.5]) if preset.image == "robust" else {}
    missing = [medians[i][0] if i in medians else 0.0 for i in range(len(names))]
    return [ImageBlock(missing=missing, flag=True)], [*names, "img_found"]


def fit_scale(preset: Preset, blocks: list[str], train: DataFrame) -> Scale:
    """Median and interquartile range of each position, or mean and population deviation; a spread of 0 becomes 1."""
    center, spread = {}, {}
    for block in blocks:
        if preset.scaler == "robust":
            fitted = {i: (m, high - low) for i, (low, m, high) in stats.position_quantiles(train, block, [0.25, 0.5, 0.75]).items()}
        else:
            places = train.select(F.posexplode(block).alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x"))
            fitted = {i: (m, s) for i, m, s in places.collect()}  # one row for each position
        center[block] = [fitted[i][0] for i in range(len(fitted))]
        spread[block] = [fitted[i][1] or 1.0 for i in range(len(fitted))]
    return Scale(blocks=blocks, center=center, spread=spread)


@dataclass
class Features:
    """The fitted steps up to the vector, and every product's row: sample_id, split, price, the blocks and ``features``."""

    steps: list
    frame: DataFrame
    names: dict[str, list[str]]  # by block


def fit_features(tb: Tables, preset: Preset, products: DataFrame) -> Features:
    """Fit the feature steps on the ``products`` of the train split and apply them to all."""
    frame = with_images(tb, preset, products).persist()
    is_train = F.col("split") == "train"
    train, steps, names = frame.where(is_train), [], {}
    if preset.text:
        steps.append(TextBlock.fit(train, preset.text))
        names["text_block"] = steps[-1].names()
    if preset.rank:
        steps.append(TermBlock.fit(train, preset.vocab, preset.rank, preset.ngram, preset.strip_accents))
        names["svd_block"] = [f"svd_{j}" for j in range(steps[-1].basis.shape[1])]
    if preset.image:
        image_steps, names["image_block"] = fit_image_steps(preset, train)
        steps += image_steps
    blocks = cut_lineage(PipelineModel(steps).transform(frame).select("sample_id", "split", "price", *names))
    frame.unpersist()
    scale = fit_scale(preset, list(names), blocks.where(is_train))
    return Features([*steps, scale], scale.transform(blocks), names)


def priced(frame: DataFrame) -> DataFrame:
    """Train rows with a price that is a number."""
    return frame.where((F.col("split") == "train") & F.col("price").isNotNull() & ~F.isnan("price"))


def clipped_target(frame: DataFrame) -> DataFrame:
    """``label``: the price, moved to the fences that lie three interquartile ranges beyond the quartiles."""
    q = stats.quantiles(frame, "price", [0.25, 0.75])
    if q is None:
        return frame.withColumn("label", F.col("price"))
    low, high = q[0] - 3 * (q[1] - q[0]), q[1] + 3 * (q[1] - q[0])
    price = F.col("price")
    return frame.withColumn("label", F.when(price < low, low).when(price > high, high).otherwise(price))


def fit_price_model(tb: Tables, preset: Preset, products: DataFrame) -> tuple[PipelineModel, DataFrame | None, Features]:
    """The whole fitted model, its out-of-fold predictions (if the preset has folds) and the features it was fitted on."""
    features = fit_features(tb, preset, products)
    train = priced(features.frame).select("sample_id", "price", "features")
    train = clipped_target(train) if preset.clip_target_iqr else train.withColumn("label", F.col("price"))
    oof = None
    if preset.folds:
        train = train.withColumn("fold", fold_of(F.col("sample_id"), preset.folds))
        models, oof = mdl.cross_fit(train, preset.profiles, preset.weights, preset.folds)
    else:
        models = [mdl.fit_full(train, preset.profiles)]
    bounds = stats.quantiles(train, "price", [0.001, 0.999]) if preset.clip_pred_quantiles else None
    blend = FoldBlend(weights=preset.weights, folds=len(models), floor=preset.floor, bounds=bounds)
    blend.models = models
    return PipelineModel([*features.steps, blend]), oof, features


def run_preset(tb: Tables, preset: Preset) -> DataFrame:
    """Fit a preset, put its model into use, report its out-of-fold errors and write a run of test prices."""
    if preset.image:
        fetch_missing(tb)
    model, oof, features = fit_price_model(tb, preset, tb.products)
    model_store.publish(tb.spark, model_path(tb, preset), model.save)
    if oof is not None:
        write_table(oof, tb.out("reports", preset.name, "out_of_fold"))
        write_table(member_errors(oof, len(preset.profiles)), tb.out("reports", preset.name, "cv"))
    scored = model.stages[-1].transform(features.frame.where(F.col("split") == "test"))
    path = write_predictions(scored, tb.out("predictions", preset.name), new_run_id(preset.name))
    return read_predictions(tb.spark, path)


def model_path(tb: Tables, preset: Preset) -> str:
    return tb.out("models", preset.name)


def model_in_use(tb: Tables, name: str = "robust") -> PipelineModel:
    """The saved model of a preset; fitted first only if there is none yet."""
    path = model_path(tb, PRESETS[name])
    if keyed_table.current(tb.spark, path) is None:
        run_preset(tb, PRESETS[name])
    return model_store.load(tb.spark, path)


def smape_term(actual, predicted):
    """One row's share of SMAPE in percent; 0 where both are 0."""
    size = (F.abs(actual) + F.abs(predicted)) / 2
    return F.when(size == 0, 0.0).otherwise(100 * F.abs(actual - predicted) / size)


def member_errors(oof: DataFrame, members: int) -> DataFrame:
    """Out-of-fold SMAPE of each member and the blend, per fold and over all rows ('all')."""
    columns = [f"pred_m{i + 1}" for i in range(members)] + ["blend"]
    errors = [F.avg(smape_term(F.col("label"), F.col(c))).alias(f"smape_{c.removeprefix('pred_')}") for c in columns]
    by_fold = oof.rollup("fold").agg(F.count("*").alias("products"), *errors)
    return by_fold.withColumn("scope", F.coalesce(F.col("fold").cast("string"), F.lit("all"))).drop("fold")
