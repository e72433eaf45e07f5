"""Portable scoring of tree ensembles exported as node tables.

A fitted MLlib tree ensemble is saved with Spark ML persistence, whose
``data`` folder is a Parquet node table (tree id, node id, split feature and
threshold, children, leaf prediction) and whose ``treesMetadata`` folder holds
the tree weights. ``export_trees`` reads those tables back as plain
DataFrames; ``score_trees`` scores rows from them alone: the feature vector is
built from the published preprocessing constants, and the ensemble, whose size
depends only on the model, is broadcast to ``mapInArrow`` tasks that walk all
trees with numpy, one level at a time over a whole Arrow batch.

The result is on the log scale (the ensemble's raw output) and as
``score = max(expm1(log_score), 0)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .features import FeatureStats, slot_expressions

MAX_NODES = 5_000_000


def export_trees(spark: SparkSession, model_path: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, weights) tables of a saved MLlib tree-ensemble regressor."""
    data = spark.read.parquet(f"{model_path}/data")
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree_id"), F.col("nodeData.id").cast("int").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").cast("int").alias("left"), F.col("nodeData.rightChild").cast("int").alias("right"),
        F.col("nodeData.split.featureIndex").cast("int").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))
    # treesMetadata rows are (tree id, tree metadata JSON, tree weight) tuples.
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    first, _, last = meta.columns[:3]
    weights = meta.select(F.col(first).cast("int").alias("tree_id"), F.col(last).cast("double").alias("weight"))
    return nodes, weights


def _ensemble(nodes: DataFrame, weights: DataFrame) -> dict[str, np.ndarray]:
    if nodes.limit(MAX_NODES + 1).count() > MAX_NODES:
        raise ValueError("ensemble too large to broadcast")
    rows = nodes.orderBy("tree_id", "node_id").collect()
    w = {r.tree_id: r.weight for r in weights.collect()}
    n_trees = max(r.tree_id for r in rows) + 1
    width = max(r.node_id for r in rows) + 1
    shape = (n_trees, width)
    feat = np.full(shape, -1, dtype=np.int64)
    thr = np.zeros(shape)
    left = np.full(shape, -1, dtype=np.int64)
    right = np.full(shape, -1, dtype=np.int64)
    pred = np.zeros(shape)
    for r in rows:
        t, i = r.tree_id, r.node_id
        pred[t, i] = r.prediction
        if r.left is not None and r.left >= 0:
            feat[t, i], thr[t, i], left[t, i], right[t, i] = r.feature, r.threshold, r.left, r.right
    root = np.array([min(x.node_id for x in rows if x.tree_id == t) for t in range(n_trees)])
    return {"feat": feat, "thr": thr, "left": left, "right": right, "pred": pred, "root": root,
            "weight": np.array([w.get(t, 1.0) for t in range(n_trees)])}


def _score_fn(ens: dict[str, np.ndarray], key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.array(b.column("x").to_pylist(), dtype=float)
            n, trees = len(x), len(ens["root"])
            node = np.tile(ens["root"], (n, 1))
            t_idx = np.tile(np.arange(trees), (n, 1))
            r_idx = np.repeat(np.arange(n)[:, None], trees, axis=1)
            while True:
                f = ens["feat"][t_idx, node]
                inner = f >= 0
                if not inner.any():
                    break
                go_left = x[r_idx, np.where(inner, f, 0)] <= ens["thr"][t_idx, node]
                nxt = np.where(go_left, ens["left"][t_idx, node], ens["right"][t_idx, node])
                node = np.where(inner, nxt, node)
            log_score = (ens["pred"][t_idx, node] * ens["weight"][None, :]).sum(axis=1)
            score = np.maximum(np.expm1(log_score), 0.0)
            yield pa.RecordBatch.from_pydict({key: b.column(key), "log_score": pa.array(log_score),
                                              "score": pa.array(score)})
    return run


def score_trees(rows: DataFrame, stats: FeatureStats, nodes: DataFrame, weights: DataFrame,
                key: str = "row_id") -> DataFrame:
    """(key, log_score, score) of every row from published constants and an exported ensemble."""
    ship_package(rows.sparkSession)
    ens = _ensemble(nodes, weights)
    vec = rows.select(key, F.array(*[F.expr(e) for e in slot_expressions(stats)]).alias("x"))
    return vec.mapInArrow(_score_fn(ens, key), f"{key} bigint, log_score double, score double")
