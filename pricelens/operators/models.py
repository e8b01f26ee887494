"""Boosted-tree price models: profiles, fits stopped by validation error, cross-fitting and random search.

Every fit is an MLlib ``GBTRegressor`` (squared error).  The three booster flavours an ensemble mixes (leaf-wise,
level-wise, symmetric) are three parameter profiles of it.  Some training rows are held back from each fit, and it keeps as
many rounds as price these rows best.  Fits over folds and members are independent Spark jobs, so they are submitted from a
small thread pool and share one checkpointed training frame.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.hashing import holdout_role
from pricelens.session import cut_lineage

PARALLEL_FITS = 24  # more than there are cores: a fit has no task to run between its many small jobs
FIRST_LOOK = 3  # times the patience: the rounds of a fit that may stop early; then twice as many, and so on
LATER_LOOK = 5  # the same for fits on ``SOME_ROWS`` or more, most of which are best after two to four times the patience
SOME_ROWS = 20_000
MANY_ROWS = 200_000  # fits on so many rows go on getting better, so they get all their rounds at once
STOP_SHARE = 0.15  # of the training rows, held back to tell when to stop
STOP_SEED = 7
ROWS_PER_TASK = 50_000  # each round of a fit runs several jobs over all tasks, and each task sends its own sums


@dataclass(frozen=True)
class Profile:
    """Parameters of one boosted-tree member; without ``patience`` all rounds are fitted."""

    name: str
    rounds: int = 100
    step: float = 0.1
    depth: int = 6
    min_leaf: int = 1
    subsample: float = 1.0
    feature_subset: str = "all"
    seed: int = 42
    max_bins: int = 64
    patience: int | None = None
    least_depth: int | None = None

    def estimator(self, features: str = "features", label: str = "label", prediction: str = "prediction"):
        return GBTRegressor(
            featuresCol=features,
            labelCol=label,
            predictionCol=prediction,
            lossType="squared",
            maxIter=self.rounds,
            stepSize=self.step,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=self.feature_subset,
            seed=self.seed,
            maxBins=self.max_bins,
        )


def smape_value(df: DataFrame, label: str, prediction: str) -> float:
    """SMAPE (percent) of a prediction column; a zero denominator counts 0."""
    a, p = F.col(label), F.col(prediction)
    den = (F.abs(a) + F.abs(p)) / 2
    term = F.when(den == 0, 0.0).otherwise(F.abs(a - p) / den)
    return float(df.agg(F.avg(term) * 100).collect()[0][0] or 0.0)


class SmapeEvaluator(Evaluator):
    """SMAPE as an MLlib evaluator (smaller is better)."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self.labelCol = labelCol
        self.predictionCol = predictionCol

    def _evaluate(self, dataset: DataFrame) -> float:
        return smape_value(dataset, self.labelCol, self.predictionCol)

    def isLargerBetter(self) -> bool:
        return False


def to_log(c: Column) -> Column:
    """Training label: ln(1 + price).  Squared error in log space fits relative price errors."""
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def from_log(c: Column) -> Column:
    """Price from a log-space prediction."""
    return F.expm1(c)


def floor_at(c: Column, floor: float) -> Column:
    """Lower bound that leaves NULL and NaN visible."""
    return F.when(c.isNull() | F.isnan(c), c).when(c < floor, F.lit(floor)).otherwise(c)


def run_parallel(jobs):
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        return list(pool.map(lambda job: job(), jobs))


def packed(train: DataFrame) -> DataFrame:
    """The checkpointed rows in as few partitions as ``ROWS_PER_TASK`` allows, cached for the rounds of many fits.

    There is at most one partition for each core: what a round shuffles grows with the partitions, not with the rows.
    """
    kept = cut_lineage(train)
    tasks = min(-(-kept.count() // ROWS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism)
    return kept.coalesce(max(1, tasks)).persist()


def rounds_until_worse(errors: list[float], patience: int) -> tuple[int, bool]:
    """The best round before ``patience`` rounds in a row brought no lower error, and whether that many were seen."""
    best = 1
    for i, error in enumerate(errors, 1):
        if error < errors[best - 1]:
            best = i
        elif i - best >= patience:
            return best, True
    return best, False


def truncated(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds."""
    spark = SparkSession.active()
    jvm, regression = spark.sparkContext._jvm, "org.apache.spark.ml.regression"
    trees = spark.sparkContext._gateway.new_array(getattr(jvm, f"{regression}.DecisionTreeRegressionModel"), rounds)
    weights = spark.sparkContext._gateway.new_array(jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree._java_obj, weight
    first = GBTRegressionModel(getattr(jvm, f"{regression}.GBTRegressionModel")(model.uid, trees, weights))
    return first.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def fit_until_worse(
    fitting: DataFrame, stopping: DataFrame, profile: Profile, features: str = "features", label: str = "label"
) -> tuple[GBTRegressionModel, list[float]]:
    """Boost until ``patience`` rounds brought no lower squared error on ``stopping``, and keep the best round's model.

    Returns the model and the error after each round looked at: the last is the best one plus the patience, or the
    profile's last.
    """
    rows = fitting.count()
    look = LATER_LOOK if rows >= SOME_ROWS else FIRST_LOOK
    rounds = profile.rounds if rows >= MANY_ROWS else min(look * profile.patience, profile.rounds)
    while True:
        model = replace(profile, rounds=rounds).estimator(features, label).fit(fitting)
        errors = model.evaluateEachIteration(stopping, "squared")
        best, is_worse = rounds_until_worse(errors, profile.patience)
        if rounds == profile.rounds or is_worse:
            break
        rounds = min(2 * rounds, profile.rounds)
    return truncated(model, best) if best < rounds else model, errors[: best + profile.patience]


def fit(train: DataFrame, profile: Profile, features: str = "features", label: str = "label") -> GBTRegressionModel:
    """Fit one member on ``train``, of which some rows (by ``sample_id``) only tell when to stop.

    MLlib gives the first tree its full weight, so a deep one may overfit a small table before boosting begins.  With a
    ``least_depth``, shallower trees down to it are tried as long as they do better on the rows held back.
    """
    if profile.patience is None:
        return profile.estimator(features, label).fit(train)
    role = holdout_role(F.col("sample_id"), STOP_SHARE, STOP_SEED)
    fitting, stopping = train.where(role == "fit"), train.where(role == "valid")
    if fitting.isEmpty() or stopping.isEmpty():
        return profile.estimator(features, label).fit(train)
    model, errors = fit_until_worse(fitting, stopping, profile, features, label)
    while profile.least_depth and profile.depth - 2 >= profile.least_depth:
        profile = replace(profile, depth=profile.depth - 2)
        shallow, others = fit_until_worse(fitting, stopping, profile, features, label)
        if min(others) >= min(errors):
            break
        model, errors = shallow, others
    return model


def cross_fit(
    train: DataFrame, profiles: list[Profile], weights: list[float], k: int
) -> tuple[list[list[GBTRegressionModel]], DataFrame]:
    """Fit every member on every fold's complement; return the models by fold and member, and out-of-fold predictions.

    ``train`` has ``sample_id``, ``fold``, ``label`` (the price) and ``features``.  Members are fitted on the price's
    logarithm and their predictions mapped back.  The out-of-fold frame has one row per training row: sample_id, fold, label,
    pred_m1 … pred_mN and the weighted blend.
    """
    data = packed(train.select("sample_id", "fold", "label", "features", to_log(F.col("label")).alias("log_label")))
    jobs = [
        lambda f=f, p=p: fit(data.where(F.col("fold") != f), p, label="log_label") for f in range(k) for p in profiles
    ]
    fitted = run_parallel(jobs)
    models = [fitted[i : i + len(profiles)] for i in range(0, len(fitted), len(profiles))]
    oof = None
    names = [f"pred_m{m + 1}" for m in range(len(profiles))]
    for f, members in enumerate(models):
        scored = data.where(F.col("fold") == f)
        for name, model in zip(names, members):
            scored = model.setPredictionCol(name).transform(scored)
        oof = scored if oof is None else oof.unionByName(scored)
    oof = oof.select("sample_id", "fold", "label", *[from_log(F.col(n)).alias(n) for n in names])
    blend = sum(F.col(n) * F.lit(w) for n, w in zip(names, weights))
    return models, cut_lineage(oof.withColumn("blend", blend))


def fit_full(train: DataFrame, profiles: list[Profile]) -> list[GBTRegressionModel]:
    """Fit each member once on all rows (in parallel), on the log of the price ``label``."""
    data = packed(train.select("sample_id", "features", to_log(F.col("label")).alias("log_label")))
    return run_parallel([lambda p=p: fit(data, p, label="log_label") for p in profiles])


def random_profiles(base: Profile, trials: int, seed: int = 42) -> list[Profile]:
    """Seeded random draws over depth, rate (log scale), minimum leaf size and row sampling."""
    rng = random.Random(seed)
    out = []
    for i in range(trials):
        out.append(
            replace(
                base,
                name=f"{base.name}_trial{i}",
                depth=rng.randint(3, max(3, base.depth)),
                step=round(10 ** rng.uniform(-1.3, -0.4), 5),
                min_leaf=rng.randint(1, 20),
                subsample=round(rng.uniform(0.6, 1.0), 3),
                seed=base.seed + i,
            )
        )
    return out
