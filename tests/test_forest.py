"""Forests: pieces against a search over all splits, branches cut over tasks, bootstrap samples, saved models."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from resale_analytics.operators import boosting, estimators, features, forest, portable_trees
from .test_models import _rows


def _coded(n, seed=3):
    rng = np.random.default_rng(seed)
    codes = np.column_stack([rng.integers(0, 40, n), rng.integers(0, 5, n), rng.integers(0, 4, n)]).astype(np.uint8)
    stats = features.FeatureStats(["a", "b"], [0.0] * 2, [0.0] * 2, [1.0] * 2, ["c"], {"c": ["x", "y", "z"]})
    coding = forest.Coding(stats, [(np.arange(39) + 0.5).tolist(), (np.arange(4) + 0.5).tolist()])
    return coding, codes, np.sin(codes[:, 0] / 6) + codes[:, 1] * (codes[:, 2] == 1) + rng.normal(0, 0.1, n)


def _best_tree(x, z, depth, least):
    """Predictions of a tree that tries every threshold of every slot."""
    best = (1e-9, None)
    for column in x.T if depth else []:
        for edge in np.unique(column)[:-1]:
            left = column <= edge
            if min(left.sum(), (~left).sum()) >= least:
                gain = len(z) * z.var() - left.sum() * z[left].var() - (~left).sum() * z[~left].var()
                best = max(best, (gain, left), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(z), z.mean())
    out = np.empty(len(z))
    for side in (best[1], ~best[1]):
        out[side] = _best_tree(x[side], z[side], depth - 1, least)
    return out


@pytest.mark.parametrize("depth, least", [(4, 5), (30, 1)])
def test_a_piece_equals_a_search_over_all_splits(depth, least):
    coding, codes, z = _coded(150)
    value, left, slot, threshold = forest.grow_piece(coding, codes, z, np.ones(150), depth, least, 1.0, [1])
    x = coding.decode(codes)
    found = boosting._leaf_sums(np.array([len(slot)]), slot, np.where(slot >= 0, threshold, value), x)
    assert found == pytest.approx(_best_tree(np.minimum(x, 99), z, depth, least), abs=1e-9)


def test_draws_are_poisson_and_differ_by_tree():
    place = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 40_000)
    times = np.where(np.arange(40_000) % 2, 1, 7)
    drawn = [forest.draws(place, times, 1.0, 42, tree) for tree in (0, 1)]
    for n in (1, 7):
        assert drawn[0][times == n].mean() == pytest.approx(n, rel=0.03)
        assert drawn[0][times == n].var() == pytest.approx(n, rel=0.05)
    assert abs(np.corrcoef(*[d[times == 1] for d in drawn])[0, 1]) < 0.03


def test_branches_grown_apart_equal_whole_trees(spark):
    rows = _rows(spark, 300)
    settings = {"numTrees": 6, "maxDepth": 30}
    whole = forest.fit_forest(rows, settings)
    cut = forest.fit_forest(rows, settings, rows_per_piece=25)
    assert all(len(t.feature) == 1 for t in whole.tops) and all(len(t.feature) > 10 for t in cut.tops)
    a, b = (estimators.predict(m, rows, ["row_id"]).orderBy("row_id").toPandas() for m in (whole, cut))
    assert len(a) == 300 and a["prediction"].to_numpy() == pytest.approx(b["prediction"].to_numpy(), rel=1e-9)

    path = tempfile.mkdtemp(prefix="forest-test-")
    cut.save(path)
    again = estimators.predict(forest.ForestModel.load(path), rows, ["row_id"]).orderBy("row_id").toPandas()
    assert again.equals(b)
    scores = portable_trees.score_trees(rows, cut.feature_stats, *cut.tables(spark)).orderBy("row_id").toPandas()
    assert scores["score"].to_numpy() == pytest.approx(b["prediction"].to_numpy(), rel=1e-9)


def test_the_driver_holds_no_nodes_below_the_tops(spark):
    rows = _rows(spark, 300)
    model = estimators.fit_model(rows, "random_forest", {"numTrees": 4})
    assert sum(len(top.feature) for top in model.tops) == 4
    assert spark.read.parquet(model.path).agg(F.sum(F.size("left"))).first()[0] > 400


def test_repeated_rows_unknown_values_and_tiny_tables(spark):
    rows = _rows(spark, 40)
    rows = rows.union(rows)
    model = forest.fit_forest(rows, {"numTrees": 5, "featureSubsetStrategy": "0.5"}, rows_per_piece=8)
    odd = rows.withColumn("model", F.lit("never seen")).withColumn("storage_gb", F.lit(None).cast("int"))
    assert estimators.predict(model, rows.union(odd), ["row_id"]).where(F.col("prediction") > 0).count() == 160
    one = rows.limit(1).localCheckpoint()
    tiny = forest.fit_forest(one, {"numTrees": 30})
    assert estimators.predict(tiny, one, ["label"]).first().prediction == pytest.approx(one.first().label)
