"""Tree ensembles as node tables: publish a fitted one, and score rows from any.

A node table has one row for each node: tree_no, node_no (the root is 1, the
children of k are 2k and 2k + 1), slot and threshold of a split (a value up to
the threshold goes left), value of a leaf. The score is the sum of the leaves
that a row reaches. A node that is missing, stored twice, or neither split nor
leaf, or that asks for a slot outside the vector, leaves the rows that meet it
without a score; other rows are scored as usual.

An ensemble's size depends on its training alone, so it goes to every task,
after a check of its size. A task walks all trees at once, one level at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .portable_trees import MAX_NODES

NODES = "tree_no int, node_no bigint, slot int, threshold double, value double"


@dataclass(frozen=True)
class Ensemble:
    """Nodes by place. Place 0 stands for all broken ones, and a leaf is its own child."""

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: list, width: int) -> Ensemble:
        """From rows of a node table, for vectors of ``width`` slots."""
        times = Counter((n["tree_no"], n["node_no"]) for n in nodes)
        place, whole = {}, []
        for n in sorted(nodes, key=lambda n: (n["tree_no"], n["node_no"])):
            split = n["slot"] is not None and n["threshold"] is not None and 0 <= n["slot"] < width
            leaf = n["slot"] is None and n["threshold"] is None and n["value"] is not None
            if times[n["tree_no"], n["node_no"]] == 1 and (split or leaf):
                whole.append((n, split))
                place[n["tree_no"], n["node_no"]] = len(whole)
        slot, threshold, value = [0], [np.inf], [np.nan]
        left, right = [0], [0]
        for at, (n, split) in enumerate(whole, 1):
            child = lambda k: place.get((n["tree_no"], k), 0) if split else at
            left.append(child(2 * n["node_no"]))
            right.append(child(2 * n["node_no"] + 1))
            slot.append(n["slot"] if split else 0)
            threshold.append(n["threshold"] if split else np.inf)
            value.append(0.0 if split else n["value"])
        roots = [place.get((tree, 1), 0) for tree in sorted({n["tree_no"] for n in nodes})]
        return cls(*map(np.array, (roots, slot, threshold, left, right, value)))

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of the leaves that each vector reaches; NaN where a walk meets a broken node."""
        row, at = np.arange(len(vectors))[:, None], np.tile(self.roots, (len(vectors), 1))
        while True:
            below = np.where(vectors[row, self.slot[at]] <= self.threshold[at], self.left[at], self.right[at])
            if (below == at).all():
                return self.value[at].sum(axis=1)
            at = below


def score_ensembles(rows: DataFrame, vectors: dict[int, Column], nodes: DataFrame, keep: dict[int, list[Column]],
                    key: str = "row_id", ensemble: str = "spec_id") -> DataFrame:
    """Every row under every ensemble in ``nodes``: key, ``ensemble``, the ``keep`` columns and ``score``.

    ``vectors`` has the feature vector (an array) for the number of each
    ensemble; others are left out. score = max(expm1(sum of leaves), 0).
    """
    nodes = nodes.where(F.col(ensemble).isin([*vectors]))
    if nodes.limit(MAX_NODES + 1).count() > MAX_NODES:
        raise ValueError("tree ensembles too large for a task")
    own: dict[int, list] = {}
    for node in nodes.collect():
        own.setdefault(node[ensemble], []).append(node)
    if not own:
        one = next(iter(keep.values()))
        return rows.select(key, F.lit(0).cast("bigint").alias(ensemble), *one, F.lit(None).cast("double").alias("score")).limit(0)
    ship_package(rows.sparkSession)
    made: dict[tuple[int, int], Ensemble] = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, column = batch.column(ensemble).to_numpy(), batch.column("__vector")
            total = np.full(len(batch), np.nan)
            for number in np.unique(which):
                at = np.flatnonzero(which == number)
                vectors = column.take(pa.array(at))
                width = len(vectors[0])
                if (number, width) not in made:
                    made[number, width] = Ensemble.of(own[number], width)
                total[at] = made[number, width].sums(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            scores = np.maximum(np.expm1(total), 0.0)
            out = batch.drop_columns(["__vector"])
            yield out.append_column("score", pa.array(scores, mask=np.isnan(total)))

    each = F.array(*[F.struct(F.lit(number).cast("bigint").alias(ensemble), *keep[number], vectors[number].alias("__vector"))
                     for number in own])
    wide = rows.select(key, F.explode(each).alias("__x")).select(key, "__x.*")
    return wide.mapInArrow(score, wide.drop("__vector").withColumn("score", F.lit(None).cast("double")).schema)


def node_table(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """The node table of an ensemble that ``portable_trees.export_trees`` has read.

    Leaf values include the weight of their tree.
    """
    if nodes.limit(MAX_NODES + 1).count() > MAX_NODES:
        raise ValueError("tree ensemble too large to number")
    weight = {r["tree_id"]: r["weight"] for r in weights.collect()}
    stored = {(n["tree_id"], n["node_id"]): n for n in nodes.collect()}
    rows = []
    for tree, first in sorted({tree: node for tree, node in sorted(stored, reverse=True)}.items()):
        waiting = [(first, 1)]
        while waiting:
            node, number = waiting.pop()
            n = stored[tree, node]
            if n["left"] is not None and n["left"] >= 0:
                rows.append((tree, number, n["feature"], n["threshold"], None))
                waiting += [(n["left"], 2 * number), (n["right"], 2 * number + 1)]
            else:
                rows.append((tree, number, None, None, n["prediction"] * weight[tree]))
    return nodes.sparkSession.createDataFrame(rows, NODES)
