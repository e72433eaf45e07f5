"""Distributed ranking, exact splits and folds, bins, quotas and oversamplers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from resale_analytics.operators import splitting as spl
from resale_analytics.operators.ranking import ordered_index


def _rows(spark, n, label=lambda i: float((i * 37) % 101) ** 2 / 10.0):
    data = [(i, "Pre-Owned", "Canada", "11", "Locked", 64.0, 99.0, i % 7, None, 0, i % 2, None, label(i))
            for i in range(n)]
    cols = ("row_id bigint, condition string, location string, model string, carrier_status string, "
            "storage_gb double, seller_feedback_pct double, seller_feedback_count bigint, product_stars double, "
            "product_ratings_count bigint, sealed int, battery_health_pct double, label double")
    return spark.createDataFrame(data, cols)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordered_index_is_dense(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    got = ordered_index(df, ["k"], "r", num_partitions=parts).collect()
    assert sorted((r.k, r.r) for r in got) == [(k, k + 1) for k in range(1000)]


def test_test_size_is_exact():
    assert spl.test_size(26027) == 5206
    assert spl.test_size(15) == 3
    assert spl.test_size(5) == 1
    assert spl.fold_sizes(10) == [4, 3, 3]


def test_holdout_split_is_exact_and_stable(spark):
    rows = _rows(spark, 503)
    a = {r.row_id: r.split for r in spl.holdout_split(rows.repartition(1)).collect()}
    b = {r.row_id: r.split for r in spl.holdout_split(rows.repartition(7)).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == spl.test_size(503)


def test_kfold_contiguous(spark):
    rows = _rows(spark, 10)
    folds = {r.row_id: r.fold for r in spl.kfold_assign(rows).collect()}
    assert [folds[i] for i in range(10)] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


TRAINING_CASES = ["holdout_split", "kfold_assign", "fit_feature_stats", "band_calibration", "target_bins",
                  "balance_quota", "random_oversample", "gaussian_jitter"]


@pytest.mark.parametrize("name", TRAINING_CASES)
def test_training_jobs_match_reference_sql(spark, tables_small, name):
    from resale_analytics.plans import training, training_sql
    from .frames import assert_same_rows, run_sql
    reference = {"holdout_split": training_sql.HOLDOUT_SPLIT_PRICE_SQL,
                 "kfold_assign": training_sql.KFOLD_ASSIGN_PRICE_SQL,
                 "fit_feature_stats": training_sql.FIT_FEATURE_STATS_PRICE_SQL,
                 "band_calibration": training_sql.BAND_CALIBRATION_SQL,
                 "target_bins": training_sql.TARGET_BINS_PRICE_SQL,
                 "balance_quota": training_sql.BALANCE_QUOTA_PRICE_SQL,
                 "random_oversample": training_sql.RANDOM_OVERSAMPLE_PRICE_SQL,
                 "gaussian_jitter": training_sql.GAUSSIAN_JITTER_PRICE_SQL}[name]
    df = getattr(training, name)(spark, tables_small)
    keyless = name in ("random_oversample", "gaussian_jitter")  # copies repeat their source id
    assert_same_rows(df, run_sql(tables_small, reference), None if keyless else [df.columns[0]])
