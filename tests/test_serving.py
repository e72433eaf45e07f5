"""Spec scoring, request validation and the parity gate."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from resale_analytics.operators import specs as sp
from resale_analytics.plans import serving as jobs
from resale_analytics.plans import serving_sql as sql
from resale_analytics.sources import tables

from .frames import assert_same_rows, run_sql

CASES = [
    ("vectorize_from_spec", jobs.vectorize_from_spec, sql.VECTORIZE_FROM_SPEC_SQL, ["row_id"]),
    ("score_listings_with_specs", jobs.score_listings_with_specs, sql.SCORE_LISTINGS_WITH_SPECS_SQL,
     ["row_id", "spec_id"]),
    ("regression_metrics", jobs.regression_metrics, sql.REGRESSION_METRICS_SQL, ["spec_id"]),
    ("mae_by_family", jobs.mae_by_family, sql.MAE_BY_FAMILY_SQL, ["family"]),
    ("band_backtest_by_family", jobs.band_backtest_by_family, sql.BAND_BACKTEST_BY_FAMILY_SQL, ["spec_id", "family"]),
    ("sample_exact", jobs.sample_exact, sql.SAMPLE_EXACT_SQL, ["row_id"]),
    ("record_parity_cases", jobs.record_parity_cases, sql.RECORD_PARITY_CASES_SQL, ["row_id", "target"]),
    ("parity_gate", jobs.parity_gate, sql.PARITY_GATE_SQL, ["spec_id"]),
    ("validate_requests", jobs.validate_requests, sql.VALIDATE_REQUESTS_SQL, ["request_id"]),
    ("score_request_batch", jobs.score_request_batch, sql.SCORE_REQUEST_BATCH_SQL, ["request_id"]),
    ("pred_vs_actual_grid", jobs.pred_vs_actual_grid, sql.PRED_VS_ACTUAL_GRID_SQL, ["x_cell", "y_cell"]),
]


@pytest.mark.parametrize("name,job,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_small, name, job, reference, key):
    assert_same_rows(job(spark, tables_small), run_sql(tables_small, reference), key)


def _spec(intercept=1.0, weights=None, band=(None, None)):
    return sp.Spec(1, "2026-07-07", "price_cad", ("a", "b"), (1.0, 2.0), (0.5, 1.0), (2.0, 0.0),
                   (("c", ("x", "y")),), intercept, tuple(weights or (0.5, -1.0, 0.25, 0.75)), *band)


def test_spec_vector_and_score_by_hand(spark):
    df = spark.createDataFrame([(3.0, None, "y"), (None, 4.0, "z")], "a double, b double, c string")
    spec = _spec()
    rows = df.select(sp.feature_vector(spec).alias("v"), sp.log_score(spec).alias("z")).collect()
    assert rows[0].v == [1.25, 1.0, 0.0, 1.0]  # b imputed to 2, deviation 0 counts as 1
    assert rows[0].z == pytest.approx(1.0 + 0.5 * 1.25 - 1.0 + 0.75)
    assert rows[1].v == [0.25, 3.0, 0.0, 0.0]  # an unlisted category is all zeros


def test_band_examples(spark):
    df = spark.createDataFrame([(279.88,), (2.34,)], "p double")
    price = df.select(*sp.band(F.col("p"), -0.193, 0.1954)).collect()[0]
    ship = df.select(*sp.band(F.col("p"), -0.7878, 0.8434)).collect()[1]
    assert tuple(price) == (230.58, 340.49)
    assert tuple(ship) == (0.52, 6.76)


def _validate(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    return {r.request_id: r for r in jobs.validate_frame(df).collect()}


# For each field: values at the edge of what is accepted, and just beyond it. Invented requests.
REQUEST = {"condition": "Open Box", "model": "15 Plus", "storage_gb": 512, "carrier_status": "Locked"}
ACCEPTED = {"storage_gb": ["64", 2048], "seller_feedback_pct": [0, 100, None], "product_stars": [0, 5, "4.5"],
            "battery_health_pct": [50, 100], "seller_feedback_count": [0, "31"], "product_ratings_count": [None, 9]}
REFUSED = {"condition": ["open box", None, ""], "model": ["15 plus", 15], "storage_gb": [100, "big", None],
           "carrier_status": ["unlocked", None], "seller_feedback_pct": [-0.5, 100.5], "product_stars": [5.1, "good"],
           "battery_health_pct": [49, 101], "seller_feedback_count": [-1, 0.5], "product_ratings_count": [-3, 2.25]}


def test_request_fields_at_their_limits(spark):
    cases = [(f, v, []) for f, values in ACCEPTED.items() for v in values]
    cases += [(f, v, [f]) for f, values in REFUSED.items() for v in values]
    got = _validate(spark, [json.dumps(REQUEST | {field: value}) for field, value, _ in cases])
    assert [(f, v, got[i].errors) for i, (f, v, _) in enumerate(cases)] == cases


def test_request_defaults_and_broken_bodies(spark):
    got = _validate(spark, [json.dumps(REQUEST), json.dumps(REQUEST | {"sealed": True, "colour": "x" * 500}), "{}",
                            json.dumps("text"), json.dumps(REQUEST)[:-9], "model=15+Plus",
                            json.dumps(REQUEST) + " and more", json.dumps(REQUEST) + "," + json.dumps(REQUEST),
                            json.dumps(REQUEST) + "]", "", None, f" {json.dumps(REQUEST)}\n"])
    assert (got[0].location, got[0].sealed, got[0].product_ratings_count, got[0].product_stars) == ("Canada", 0.0, 0.0, None)
    assert got[1].valid and got[1].sealed == 1.0
    assert got[2].errors == ["carrier_status", "condition", "model", "storage_gb"] and got[2].model is None
    assert all(got[i].errors == ["body"] for i in range(3, 11))
    assert got[11].valid


def test_corrupted_spec_fails_the_gate(spark, tables_small):
    specs = sp.load_specs(tables.model_specs(spark, tables_small))
    cases = tables.parity_cases(spark, tables_small)
    passed = {r.spec_id: r.passed for r in jobs.parity_results(cases, specs).collect()}
    broken = [sp.Spec(**{**s.__dict__, "intercept": s.intercept + 0.1}) for s in specs]
    failed = {r.spec_id: r.passed for r in jobs.parity_results(cases, broken).collect()}
    assert any(passed.values())
    assert not any(failed.values())


def test_spec_without_cases_fails(spark, tables_small):
    specs = sp.load_specs(tables.model_specs(spark, tables_small))
    cases = tables.parity_cases(spark, tables_small).where(F.col("spec_id") != specs[0].spec_id)
    row = [r for r in jobs.parity_results(cases, specs).collect() if r.spec_id == specs[0].spec_id][0]
    assert (row.cases, row.failing, row.max_drift, row.passed) == (0, 0, None, False)


def test_grid_counts_cover_all_rows(spark, tables_small):
    grid = jobs.pred_vs_actual_grid(spark, tables_small).collect()
    scored = jobs.score_listings_with_specs(spark, tables_small)
    latest = sp.latest_by_target(sp.load_specs(tables.model_specs(spark, tables_small)))["price_cad"]
    n = scored.where((F.col("spec_id") == latest.spec_id) & F.col("actual").isNotNull()).count()
    assert sum(r["count"] for r in grid) == n
    assert all(0 <= r.x_cell < 20 and 0 <= r.y_cell < 20 for r in grid)
