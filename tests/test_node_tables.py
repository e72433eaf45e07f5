"""Tree ensembles as node tables: published from a fit, and scored with broken nodes among them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from resale_analytics.operators import estimators as est
from resale_analytics.operators import node_tables
from resale_analytics.plans import training
from .test_models import _rows

NODES = "spec_id long, " + node_tables.NODES


def test_published_trees_reproduce_the_model(spark, tmp_path):
    rows = _rows(spark, 200)
    model = est.fit_model(rows, "gbt_histogram", {"maxIter": 6, "minInstancesPerNode": 5})
    nodes = training.publish_trees(model, rows, str(tmp_path / "trees"))
    known = {(n["tree_no"], n["node_no"]): n for n in nodes.collect()}
    for (tree, k), n in known.items():
        assert k == 1 or (tree, k // 2) in known
        assert ((tree, 2 * k) in known) == ((tree, 2 * k + 1) in known) == (n["slot"] is not None) == (n["value"] is None)
    vector = F.array(*map(F.expr, training.feat.slot_expressions(model.feature_stats)))
    scored = node_tables.score_ensembles(rows, {0: vector}, nodes.withColumn("spec_id", F.lit(0)), {0: []})
    want = {r["row_id"]: max(r["prediction"], 0) for r in est.predict(model, rows, ["row_id"]).collect()}
    assert {r["row_id"]: r["score"] for r in scored.collect()} == pytest.approx(want, rel=1e-9)


def test_broken_nodes_only_harm_the_rows_that_meet_them(spark):
    tree = [(1, 0, None), (2, None, 0.5), (3, 1, None), (6, None, 1.0)]  # node 7 is missing
    nodes = [(5, 0, k, slot, None if slot is None else 10.0, value) for k, slot, value in tree]
    nodes += [(5, 1, 1, 1, 0.0, 99.0), (5, 1, 2, None, None, 0.25), (5, 1, 3, None, None, 1.0), (5, 1, 3, None, None, 1.0)]
    nodes += [(6, 4, 1, 2, 0.0, None), (6, 4, 2, None, None, 1.0), (7, 0, 1, None, None, -3.0), (9, 0, 1, None, None, 1.0)]
    rows = spark.createDataFrame([(1, 10.0, 0.0), (2, 10.0, 1.0), (3, 11.0, -5.0), (4, 11.0, 11.0)], "row_id long, a double, b double")
    vector = F.array("a", "b")
    scored = node_tables.score_ensembles(rows, dict.fromkeys((5, 6, 7, 8), vector), spark.createDataFrame(nodes, NODES),
                                         dict.fromkeys((5, 6, 7, 8), [F.col("a").alias("actual")]))
    got = {(r["spec_id"], r["row_id"]): r["score"] for r in scored.collect()}
    near = lambda score: pytest.approx(score, rel=1e-14)  # the last digit of expm1 depends on the processor
    assert got == {(5, 1): near(math.expm1(0.75)), (5, 2): None, (5, 3): near(math.expm1(1.25)), (5, 4): None,
                   **{(6, i): None for i in range(1, 5)}, **{(7, i): 0.0 for i in range(1, 5)}}
