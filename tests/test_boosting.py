"""Boosted trees: splits against a search over all thresholds, weights as copies, leaf and row limits, odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from resale_analytics.operators import boosting, features
from .test_models import _rows


def _best_tree(x, error, rate, depth, least):
    """Predictions of a tree that tries every threshold of every feature."""
    best = (1e-9, None)
    if depth:
        for column in x.T:
            for edge in np.unique(column)[:-1]:
                left = column <= edge
                if min(left.sum(), (~left).sum()) >= least:
                    gain = (len(error) * error.var() - left.sum() * error[left].var() - (~left).sum() * error[~left].var())
                    best = max(best, (gain + 1e-9, left), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(error), rate * error.mean())
    out = np.empty(len(error))
    for side in (best[1], ~best[1]):
        out[side] = _best_tree(x[side], error[side], rate, depth - 1, least)
    return out


def _sample(n, seed=5):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 6, n), rng.integers(0, 2, n), np.ones(n)]).astype(float)
    return x, np.sin(x[:, 0]) + 0.3 * x[:, 1] * x[:, 2] + rng.normal(0, 0.1, n)


def test_trees_equal_a_search_over_all_thresholds():
    x, z = _sample(120)
    settings = {"maxIter": 6, "stepSize": 0.3, "maxDepth": 3, "minInstancesPerNode": 7}
    want = np.full(len(z), z.mean())
    for _ in range(settings["maxIter"]):
        want += _best_tree(x, z - want, 0.3, 3, 7)
    nodes = boosting.grow_trees(x, z, np.ones(len(z)), settings, [1])
    assert boosting._walker(nodes)(x) == pytest.approx(want, abs=1e-9)


def test_a_weight_counts_as_copies():
    x, z = _sample(80)
    times = np.arange(80) % 4 + 1
    settings = {"maxIter": 10, "stepSize": 0.2, "maxLeaves": 6, "minInstancesPerNode": 9}
    weighted = boosting.grow_trees(x, z, times.astype(float), settings, [1])
    copied = boosting.grow_trees(x.repeat(times, axis=0), z.repeat(times), np.ones(times.sum()), settings, [1])
    assert boosting._walker(weighted)(x) == pytest.approx(boosting._walker(copied)(x), abs=1e-9)


def test_leaf_budget_and_feature_share():
    x, z = _sample(400)
    nodes = boosting.grow_trees(x, z, np.ones(400), {"maxIter": 30, "stepSize": 0.1, "maxLeaves": 7, "featureShare": 0.25}, [3])
    trees = nodes.groupby("tree_id")
    assert trees["left"].agg(lambda left: (left < 0).sum()).max() == 7
    assert trees["feature"].agg(lambda f: f[f >= 0].nunique()).max() == 1  # a quarter of four features


def test_members_share_the_rows_and_the_bound_samples_them(spark, monkeypatch):
    rows = _rows(spark, 600)
    monkeypatch.setattr(boosting, "ROWS_FOR_ANOTHER", 200)
    settings = {"maxIter": 15, "stepSize": 0.2, "maxDepth": 3}

    def error(model):
        found = model.transform(rows.where("row_id % 5 = 0"))
        return found.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]

    train = rows.where("row_id % 5 > 0")
    spread = rows.agg(F.stddev_pop("label")).first()[0]
    model = boosting.fit_boosted(train, settings)
    assert (model.nodes["node_id"] == 0).sum() == 3 * 16  # 480 rows: three members, each with its mean first
    assert error(model) < 0.7 * spread
    monkeypatch.setattr(boosting, "ROWS_PER_MEMBER", 40)
    assert error(boosting.fit_boosted(train, settings)) < spread


def test_tables_without_rows_or_with_one(spark):
    rows = _rows(spark, 3)
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit_boosted(rows.limit(0), {"maxIter": 2, "stepSize": 0.1})
    one = rows.where("row_id = 1")
    model = boosting.fit_boosted(one, {"maxIter": 2, "stepSize": 0.1})
    assert model.transform(one).first()["prediction"] == pytest.approx(one.first()["label"])
    assert model.transform(rows.limit(0)).count() == 0


def test_the_trees_stay_in_storage(spark):
    rows = _rows(spark, 200)
    model = boosting.fit_boosted(rows, {"maxIter": 5, "stepSize": 0.2, "maxDepth": 3})
    assert spark.read.parquet(model.path).count() == 6
    model.transform(rows).count()
    assert not any(isinstance(value, (pd.DataFrame, np.ndarray)) for value in vars(model).values())
    size, feature, number, members = model.short_trees.value
    assert size.sum() == len(feature) == len(number) == len(model.nodes) and members == 1


def test_plans_hold_no_fitted_constants(spark):
    rows = _rows(spark, 200).withColumn("storage_gb", F.when(F.col("row_id") % 7 > 0, F.col("storage_gb")))
    model = boosting.fit_boosted(rows.where("row_id > 20"), {"maxIter": 5, "stepSize": 0.2, "maxDepth": 3})
    stats = model.feature_stats
    raw = rows.select("*", *features.raw_fields(stats))
    want = features.preprocessing_model(stats).transform(rows).select(vector_to_array("features").alias("x")).toPandas()["x"]
    assert (features.vectors(stats, raw.toArrow()) == np.stack(want)).all()

    plan = model.transform(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert not any(str(mean) in plan for mean in stats.means if mean % 1)


def test_released_trees_are_read_again(spark):
    rows = _rows(spark, 200)
    model = boosting.fit_boosted(rows, {"maxIter": 5, "stepSize": 0.2, "maxDepth": 3})
    before = model.transform(rows).agg(F.sum("prediction")).first()[0]
    model.release()
    assert "short_trees" not in vars(model)
    assert model.transform(rows).agg(F.sum("prediction")).first()[0] == pytest.approx(before)
