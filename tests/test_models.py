"""Model presets: ridge against its closed form, fit laws, and the saved bundle round trip."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from resale_analytics.operators import estimators as est
from resale_analytics.operators import features as feat


def _rows(spark, n=240, seed=3):
    rng = np.random.default_rng(seed)
    conds = ["Pre-Owned", "Open Box", "Brand New"]
    models = ["11", "12 Pro", "13", "XR"]
    out = []
    for i in range(n):
        storage = float(rng.choice([64, 128, 256]))
        pct = float(np.round(rng.uniform(95, 100), 1)) if i % 9 else None
        cnt = int(rng.integers(0, 5000))
        cond, model = conds[i % 3], models[i % 4]
        price = 100 + storage * 0.8 + 50 * conds.index(cond) + 30 * models.index(model) + rng.normal(0, 20)
        out.append((i, cond, ["Canada", "United States"][i % 2], model, ["Locked", "Unlocked"][i % 2],
                    storage, pct, cnt, None, i % 5, i % 2, 90.0 if i % 3 else None, float(max(price, 21))))
    cols = ("row_id bigint, condition string, location string, model string, carrier_status string, "
            "storage_gb double, seller_feedback_pct double, seller_feedback_count bigint, product_stars double, "
            "product_ratings_count bigint, sealed int, battery_health_pct double, label double")
    return spark.createDataFrame(out, cols)


def _design(stats: feat.FeatureStats, rows):
    x = []
    for r in rows:
        v = []
        for c, m, mu, s in zip(stats.numeric, stats.medians, stats.means, stats.stds):
            val = r[c] if r[c] is not None else m
            v.append((val - mu) / s)
        for c in stats.categorical:
            v += [1.0 if r[c] == cat else 0.0 for cat in stats.categories[c]]
        x.append(v)
    return np.array(x)


def test_ridge_matches_closed_form(spark):
    train = _rows(spark)
    model = est.fit_model(train, "ridge", {"alpha": 1.0})
    stats = model.feature_stats
    rows = train.collect()
    x = _design(stats, rows)
    z = np.log1p(np.array([r.label for r in rows]))
    xc, zc = x - x.mean(axis=0), z - z.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ zc)
    b = z.mean() - x.mean(axis=0) @ w
    expected = np.expm1(b + x @ w)
    got = np.array([r.prediction for r in est.predict(model, train, ["row_id"]).orderBy("row_id").collect()])
    assert np.allclose(got, expected, rtol=1e-6)


def test_feature_stats_rules(spark):
    train = _rows(spark)
    stats = feat.fit_feature_stats(train)
    pct = [r.seller_feedback_pct for r in train.collect() if r.seller_feedback_pct is not None]
    assert stats.medians[1] == pytest.approx(float(np.median(pct)))
    assert stats.medians[3] == 0.0 and stats.stds[3] == 1.0  # all-null stars: median 0, deviation 1
    assert stats.categories["condition"] == sorted({"Pre-Owned", "Open Box", "Brand New"})


@pytest.mark.parametrize("name, settings", [("gbt_histogram", {"maxIter": 8, "maxDepth": 3}),
                                            ("random_forest", {"numTrees": 4, "maxDepth": 4})])
def test_portable_trees_match_the_model(spark, name, settings):
    from resale_analytics.operators import portable_trees as pt
    from resale_analytics.plans import training
    rows = _rows(spark, 200)
    model = est.fit_model(rows, name, settings)
    nodes, weights = training.tree_tables(model, tempfile.mkdtemp(prefix="trees-") + "/m")
    portable = pt.score_trees(rows, model.feature_stats, nodes, weights)
    own = est.predict(model, rows, ["row_id"])
    joined = portable.join(own, "row_id").collect()
    assert len(joined) == 200
    for r in joined:
        assert r.score == pytest.approx(max(r.prediction, 0.0), rel=1e-9)


@pytest.mark.parametrize("model, settings", [
    ("random_forest", {"numTrees": 5, "maxDepth": 6}),
    ("gbt_subsampled", {"maxIter": 4, "maxDepth": 3}),
    ("mlp_regressor", {"epochs": 3, "hidden": [8]}),
])
def test_fits_do_not_depend_on_partitioning(spark, model, settings):
    rows = _rows(spark, 150)
    found = []
    for parts in (1, 3):
        fitted = est.fit_model(rows.repartition(parts), model, settings)
        found.append([r.prediction for r in est.predict(fitted, rows, ["row_id"]).orderBy("row_id").collect()])
    assert found[0] == pytest.approx(found[1], rel=1e-6)


def test_vectors_become_a_matrix_without_python_lists():
    import pyarrow as pa
    from resale_analytics.operators import mlp
    column = pa.array([[0.0, 1.0], [2.0, 3.0], [4.0, 5.0]])
    assert mlp._matrix(column[1:]).tolist() == [[2.0, 3.0], [4.0, 5.0]]


def test_scoring_sends_only_the_columns_it_needs(spark):
    rows = _rows(spark, 60)
    model = est.fit_model(rows, "gbt_histogram", {"maxIter": 2})
    seen = est.predict(model, rows.withColumn("page_text", F.lit("long")), ["row_id"])
    assert "page_text" not in seen._jdf.queryExecution().optimizedPlan().toString()
    assert seen.columns == ["row_id", "prediction"] and seen.count() == 60
