"""Regression model presets on the log1p target.

Every preset is fitted the same way: preprocessing constants from the
training rows, the feature vector, ``z = log1p(label)``, a regressor, and a
final ``expm1``. The fitted model takes raw fields and returns ``prediction``
on the raw scale. Ridge is an MLlib regressor in a ``PipelineModel``; see
``boosting``, ``forest`` and ``mlp`` for the others.

Presets (seed 42):
    ridge            L2 linear regression, alpha = 1, intercept unpenalised.
    random_forest    300 trees, all features at every split, depth <= 30, leaves >= 1 row.
    gbt_histogram    100 rounds, rate 0.1, up to 31 leaves, >= 20 rows per leaf, 255 bins.
    gbt_subsampled   600 rounds, rate 0.05, depth 6, 90% of rows and of features per tree.
    gbt_wide         600 rounds, rate 0.05, up to 63 leaves, >= 20 rows per leaf.
    gbt_deep         800 rounds, rate 0.05, depth 8.
    mlp_regressor    ReLU network (128, 64) with early stopping (see ``mlp``).

Leaves have no L2 penalty, so search grids leave it out.

Ridge: MLlib's normal-equation solver standardises the label internally and
divides the penalty by the label's deviation, so ``regParam = alpha * sd / n``
reproduces the closed-form minimiser of sum (z - b - w.x)^2 + alpha |w|^2.
"""

from __future__ import annotations

from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab
from .boosting import BoostedModel, fit_boosted
from .features import FeatureStats, fit_feature_stats, preprocessing_stages
from .forest import ForestModel, fit_forest
from .mlp import MLPModel, fit_mlp

MODEL_ORDER = ["ridge", "gbt_histogram", "random_forest", "gbt_subsampled", "gbt_wide", "gbt_deep",
               "mlp_regressor"]
QUICK_MODELS = ["ridge", "gbt_histogram"]

DEFAULTS: dict[str, dict[str, Any]] = {
    "ridge": {"alpha": 1.0},
    "random_forest": {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 1,
                      "featureSubsetStrategy": "all", "subsamplingRate": 1.0},
    "gbt_histogram": {"maxIter": 100, "stepSize": 0.1, "maxLeaves": 31, "minInstancesPerNode": 20,
                      "maxBins": 255},
    "gbt_subsampled": {"maxIter": 600, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 0.9,
                       "featureShare": 0.9},
    "gbt_wide": {"maxIter": 600, "stepSize": 0.05, "maxLeaves": 63, "minInstancesPerNode": 20},
    "gbt_deep": {"maxIter": 800, "stepSize": 0.05, "maxDepth": 8},
    "mlp_regressor": {"hidden": [128, 64], "lr": 1e-3, "batch_size": 256, "epochs": 300, "patience": 25},
}

# Random-search grids around the defaults.
GRIDS: dict[str, dict[str, list]] = {
    "ridge": {"alpha": [10 ** (-3 + 6 * i / 24) for i in range(25)]},
    "gbt_histogram": {"stepSize": [0.02, 0.05, 0.1, 0.2], "maxIter": [200, 400, 800],
                      "maxLeaves": [15, 31, 63], "minInstancesPerNode": [10, 20, 40],
                      "subsamplingRate": [0.8, 1.0], "featureShare": [0.8, 1.0]},
    "random_forest": {"numTrees": [200, 400, 800], "maxDepth": [30, 10, 20],
                      "minInstancesPerNode": [1, 2, 5], "featureSubsetStrategy": ["0.5", "0.8", "all"]},
    "gbt_subsampled": {"maxIter": [300, 600, 1000], "stepSize": [0.02, 0.05, 0.1], "maxDepth": [4, 6, 8, 10],
                       "subsamplingRate": [0.7, 0.9, 1.0],
                       "featureShare": [0.7, 0.9, 1.0]},
    "gbt_wide": {"maxIter": [300, 600, 1000], "stepSize": [0.02, 0.05, 0.1], "maxLeaves": [31, 63, 127],
                 "minInstancesPerNode": [10, 20, 40], "subsamplingRate": [0.7, 0.9, 1.0],
                 "featureShare": [0.7, 0.9, 1.0]},
    "gbt_deep": {"maxIter": [400, 800, 1200], "stepSize": [0.02, 0.05, 0.1], "maxDepth": [4, 6, 8, 10],
                 "minInstancesPerNode": [1, 5, 20], "subsamplingRate": [0.8, 1.0],
                 "featureShare": [0.8, 1.0]},
    "mlp_regressor": {"hidden": [[64], [128, 64], [256, 128, 64]], "lr": [3e-4, 1e-3, 3e-3],
                      "batch_size": [128, 256]},
}


def _ridge(params: dict[str, Any], vectors: DataFrame) -> LinearRegression:
    stat = vectors.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("__z").alias("sd")).collect()[0]
    n, sd = stat["n"], stat["sd"] or 0.0
    reg = float(params.get("alpha", 1.0)) * sd / n if n else 0.0
    return LinearRegression(solver="normal", standardization=False, regParam=reg, elasticNetParam=0.0, fitIntercept=True,
                            featuresCol="features", labelCol="__z", predictionCol="__log_pred")


def fit_model(train: DataFrame, model: str, params: dict[str, Any] | None = None, label: str = "label",
              seed: int = vocab.SEED, stats: FeatureStats | None = None) -> PipelineModel | BoostedModel | ForestModel | MLPModel:
    """Fit preprocessing and one preset on ``train``; returns raw fields -> ``prediction``."""
    settings = {**DEFAULTS[model], **(params or {})}
    if model == "mlp_regressor":
        return fit_mlp(train, settings, label=label, seed=seed, stats=stats)
    if model.startswith("gbt_"):
        return fit_boosted(train, settings, label=label, seed=seed, stats=stats)
    if model == "random_forest":
        return fit_forest(train, settings, label=label, seed=seed, stats=stats)
    stats = stats or fit_feature_stats(train)
    prep = PipelineModel(stages=preprocessing_stages(stats))
    vectors = prep.transform(train).select("features", F.log1p(F.col(label)).alias("__z"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = _ridge(settings, vectors).fit(vectors)
    finally:
        vectors.unpersist()
    post = SQLTransformer(statement="SELECT *, expm1(__log_pred) AS prediction FROM __THIS__")
    pipeline = PipelineModel(stages=prep.stages + [fitted, post])
    pipeline.feature_stats = stats
    return pipeline


def linear_weights(model: PipelineModel) -> tuple[float, list[float]] | None:
    """(intercept, weights) when the pipeline's regressor is linear, else None."""
    from pyspark.ml.regression import LinearRegressionModel
    for stage in getattr(model, "stages", []):
        if isinstance(stage, LinearRegressionModel):
            return float(stage.intercept), [float(w) for w in stage.coefficients.toArray()]
    return None


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the raw-scale ``prediction``."""
    stats = getattr(model, "feature_stats", None)
    if stats:  # a model that scores in Python would be sent every other column too
        rows = rows.select(*dict.fromkeys([*keep, *stats.numeric, *stats.categorical]))
    return model.transform(rows).select(*keep, "prediction")


def draw_settings(model: str, n: int, seed: int = vocab.SEED) -> list[dict[str, Any]]:
    """Up to ``n`` distinct settings from the model's grid (all of it if smaller), seeded."""
    import itertools
    import random
    grid = GRIDS[model]
    keys = sorted(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    if len(combos) <= n:
        return combos
    return random.Random(seed).sample(combos, n)
