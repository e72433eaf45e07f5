"""The model comparison, its record of finished fits, the winner, tuning and reports."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from resale_analytics import vocab
from resale_analytics.operators import estimators as est
from resale_analytics.plans import training
from .test_models import _rows

SMALL = {"maxIter": 2, "maxDepth": 2}
#: Settings that fit in a second or two.
SETTINGS = {"ridge": {"alpha": 1.0}, "gbt_histogram": SMALL, "random_forest": {"numTrees": 2, "maxDepth": 3},
            "gbt_subsampled": SMALL, "gbt_wide": SMALL, "gbt_deep": SMALL,
            "mlp_regressor": {**est.DEFAULTS["mlp_regressor"], "hidden": [4], "epochs": 1}}


@pytest.fixture(scope="module")
def split(spark):
    rows = _rows(spark, 200).withColumn("label", F.when(F.col("row_id") % 40 == 1, F.col("label") * 5).otherwise(F.col("label")))
    rows = rows.cache()
    return rows.where("row_id % 5 != 0"), rows.where("row_id % 5 = 0")


def test_winner_and_pivot_of_a_given_sweep(spark):
    rows = [("price_cad", "none", "ridge", 1, 5.0), ("price_cad", "none", "gbt_wide", 2, 3.0),
            ("price_cad", "smotenc", "ridge", 3, 3.0), ("price_cad", "smotenc", "gbt_wide", 4, 9.0),
            ("shipping_cad", "none", "ridge", 1, 7.0)]
    sweep = spark.createDataFrame(rows, "target string, sampling string, model string, seq int, rmse double")
    assert {tuple(r) for r in training.winners(sweep).collect()} == {
        ("price_cad", "none", "gbt_wide", 2, 3.0), ("shipping_cad", "none", "ridge", 1, 7.0)}
    assert [tuple(r) for r in training.rmse_table(sweep, "price_cad").collect()] == [
        ("gbt_wide", 1, 3.0, None, 9.0, None), ("ridge", 2, 5.0, None, 3.0, None)]


def test_tuning_doesnt_depend_on_partitioning(spark, split):
    train = split[0]
    found = [training.tune(spark, train.repartition(n), "ridge", "random_over", 4)[:2] for n in (1, 3)]
    assert [r["cv_rmse"] for r in found[0][0]] == pytest.approx([r["cv_rmse"] for r in found[1][0]])
    results, chosen = found[0]
    best = min(results, key=lambda r: r["cv_rmse"])
    assert [r["setting_no"] for r in results] == [1, 2, 3, 4] and json.loads(best["params"]) == chosen
    assert [r["chosen"] for r in results] == [r is best for r in results]


def test_out_of_fold_predictions(split):
    train = split[0]
    found = {r["row_id"]: r for r in training.oof_frame(train, "ridge", None).collect()}
    assert len(found) == 160 and {r["fold"] for r in found.values()} == {0, 1, 2}
    own = train.join(training.spl.kfold_assign(train), "row_id")
    model = est.fit_model(own.where("fold != 1"), "ridge")
    for r in est.predict(model, own.where("fold = 1"), ["row_id"]).collect():
        assert found[r["row_id"]]["oof"] == pytest.approx(r["prediction"])


def test_leaf_limits():
    for model, leaves in (("gbt_histogram", 31), ("gbt_wide", 63)):
        assert est.DEFAULTS[model]["maxLeaves"] == leaves
    assert vocab.SEED == 42


def test_folds_are_written_once(spark):
    train = _rows(spark, 90)
    rows = training.with_folds(train, train)
    assert rows.inputFiles() and "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["count"] for r in rows.groupBy("fold").count().collect()) == [30, 30, 30]


def test_settings_of_a_fold_share_their_constants(spark, monkeypatch):
    fitted, fit = [], training.feat.fit_feature_stats
    monkeypatch.setattr(training.feat, "fit_feature_stats", lambda rows: fitted.append(1) or fit(rows))
    monkeypatch.setattr(training.est, "fit_feature_stats", lambda rows: fitted.append(1) or fit(rows))
    training.tune(spark, _rows(spark, 90), "ridge", "none", 2)
    assert len(fitted) == 4  # one for each fold, one for the chosen model
