"""Boosted regression trees on the log1p target, grown side by side on shares of the rows.

Boosting is a long chain of short steps, and a Spark job for each step costs
far more than its work. So the rows are dealt by content to a few members.
Each member grows its own ensemble in one task, and the model is their mean.
Equal rows go in once, with their number as weight, so copies made by
oversampling, or a listing repeated in a third of the table, fill no task.

``MEMBERS`` and ``ROWS_PER_MEMBER`` bound the model and each task. Beyond their
product of different rows, the fit takes a seeded sample of that size.

A tree is grown level by level on binned features. Each split is the one that
lowers the squared error most. Where ``maxLeaves`` leaves no room for all
splits of a level, the best ones are made. One-hot features are mostly zero, so
sums are taken over the other values only; the commonest bin gets the rest.

Settings: maxIter (trees), stepSize, maxDepth, maxLeaves, minInstancesPerNode,
maxBins, and subsamplingRate and featureShare, which are drawn for each tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict
from functools import cached_property, partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.randomness import uniform
from .features import FeatureStats, fit_feature_stats, raw_fields, vectors

#: Most members of a model, different rows that call for another one, and most rows of each.
MEMBERS, ROWS_FOR_ANOTHER, ROWS_PER_MEMBER = 8, 5_000, 50_000
#: Folder of saved trees, beneath the model's own.
SAVED = "boosted_trees"
#: Vectors that go through a tree at once.
BLOCK = 4_096

NODES = "tree_id int, node_id int, prediction double, left int, right int, feature int, threshold double"
#: Stored trees: the nodes in order of their numbers. Values are those of one member; the model is the members' mean.
TREES = ("member int, tree_id int, prediction array<double>, left array<int>, feature array<int>, "
         "threshold array<double>")


class _Bins:
    """Feature values by bin; bins of all features are numbered through."""

    def __init__(self, x: np.ndarray, most: int):
        edges = [self._edges(column, most) for column in x.T]
        self.bins = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
        sizes = np.array([len(e) + 1 for e in edges])
        self.upper = np.concatenate([np.append(e, np.inf) for e in edges])
        self.first = np.cumsum(sizes) - sizes
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        common = np.array([np.bincount(column).argmax() for column in self.bins.T])
        self.common = self.first + common
        self.row, slot = np.nonzero(self.bins != common)
        self.cell = self.first[slot] + self.bins[self.row, slot]

    @staticmethod
    def _edges(column: np.ndarray, most: int) -> np.ndarray:
        found = np.unique(column)
        if len(found) > most:
            return np.unique(np.quantile(column, np.arange(1, most) / most))
        return (found[:-1] + found[1:]) / 2

    def left_sums(self, values: np.ndarray, node: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """By node and bin: the sum of ``values`` over rows of the node up to that bin of its feature."""
        inside = node[self.row] >= 0
        row, width = self.row[inside], len(self.feature)
        sums = np.bincount(node[row] * width + self.cell[inside], values[row], len(totals) * width).reshape(-1, width)
        sums[:, self.common] = totals[:, None] - np.add.reduceat(sums, self.first, axis=1)
        return np.cumsum(sums, axis=1) - self.feature * totals[:, None]


def _best_splits(bins: _Bins, node: np.ndarray, weight: np.ndarray, error: np.ndarray, n: np.ndarray, s: np.ndarray,
                 usable: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The best bin to split each node after, and by how much that lowers the squared error."""
    left_n, left_s = bins.left_sums(weight, node, n), bins.left_sums(weight * error, node, s)
    right_n, right_s = n[:, None] - left_n, s[:, None] - left_s
    allowed = (left_n >= least) & (right_n >= least) & usable[bins.feature]
    gain = left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1)
    gain = np.where(allowed, gain - (s ** 2 / np.maximum(n, 1))[:, None], -np.inf)
    best = gain.argmax(axis=1)
    return best, gain[np.arange(len(n)), best]


def _grow_tree(bins: _Bins, weight: np.ndarray, error: np.ndarray, usable: np.ndarray,
               settings: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    """One tree for ``error``: its nodes (value, left child, feature, threshold), and the value that every row gets."""
    rate, least = settings.get("stepSize", 0.1), max(1, settings.get("minInstancesPerNode", 1))
    depth, room = settings.get("maxDepth", 12), settings.get("maxLeaves", np.inf) - 1
    node, given, levels, numbered = np.zeros(len(error), int), np.zeros(len(error)), [], 0
    while True:
        rows, count = np.flatnonzero(node >= 0), node.max() + 1
        n = np.bincount(node[rows], weight[rows], count)
        s = np.bincount(node[rows], (weight * error)[rows], count)
        split, best = np.zeros(count, bool), np.zeros(count, int)
        if len(levels) < depth and room > 0:
            best, gain = _best_splits(bins, node, weight, error, n, s, usable, least)
            order = np.argsort(-gain, kind="stable")
            order = order[gain[order] > 1e-9][:int(min(room, count))]
            split[order] = True
            room -= len(order)
        value = rate * s / np.maximum(n, 1)
        feature = bins.feature[best]
        cut = best - bins.first[feature]
        below = np.where(split, 2 * (np.cumsum(split) - 1), -1)
        levels.append(np.where(split, [value, numbered + count + below, feature, bins.upper[best]],
                               [value, np.full(count, -1), np.full(count, -1), np.zeros(count)]))
        numbered += count
        at = node[rows]
        given[rows] = value[at]
        node[rows] = np.where(split[at], below[at] + (bins.bins[rows, feature[at]] > cut[at]), -1)
        if not split.any():
            return np.hstack(levels), given


def grow_trees(x: np.ndarray, z: np.ndarray, weight: np.ndarray, settings: dict[str, Any], seed: list[int]) -> pd.DataFrame:
    """Nodes of all trees of one member; the first tree is the mean of ``z``."""
    rng, bins = np.random.default_rng(seed), _Bins(x, settings.get("maxBins", 255))
    mean = np.average(z, weights=weight)
    trees = [np.array([[mean], [-1], [-1], [0]])]
    error, slots = z - mean, x.shape[1]
    rows_share, slots_share = settings.get("subsamplingRate", 1.0), settings.get("featureShare", 1.0)
    for _ in range(settings["maxIter"]):
        drawn = rng.binomial(weight.astype(int), rows_share).astype(float) if rows_share < 1 else weight
        usable = np.zeros(slots, bool)
        usable[rng.permutation(slots)[:max(1, round(slots_share * slots))]] = True
        tree, given = _grow_tree(bins, drawn, error, usable, settings)
        error = error - given
        trees.append(tree)
    sizes = [t.shape[1] for t in trees]
    value, left, feature, threshold = np.hstack(trees)
    return pd.DataFrame({
        "tree_id": np.repeat(np.arange(len(trees)), sizes), "node_id": np.concatenate([np.arange(n) for n in sizes]),
        "prediction": value, "left": left.astype(int), "right": np.where(left >= 0, left + 1, -1).astype(int),
        "feature": feature.astype(int), "threshold": threshold})


def _member_fn(stats: FeatureStats, settings: dict[str, Any], seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches)
            rows = rows.take(np.argsort(rows["place"].to_numpy(), kind="stable"))
            member = rows["member"][0].as_py()
            nodes = grow_trees(vectors(stats, rows), rows["z"].to_numpy(), rows["weight"].to_numpy().astype(float), settings,
                               [seed, member])
            starts = np.append(np.flatnonzero(nodes["node_id"] == 0), len(nodes))
            trees = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(nodes[name].to_numpy(), kind))
                     for name, kind in (("prediction", pa.float64()), ("left", pa.int32()), ("feature", pa.int32()),
                                        ("threshold", pa.float64()))]
            number = np.arange(len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(number), member), pa.int32()),
                 pa.array(member * (settings["maxIter"] + 1) + number, pa.int32()), *trees],
                ["member", "tree_id", "prediction", "left", "feature", "threshold"])
    return run


class BoostedModel:
    """Fitted trees with their preprocessing; ``transform`` adds the raw-scale ``prediction``.

    ``path`` is a Parquet table with the columns of ``TREES``, one row a tree.
    The trees stay there. Tasks that score rows get a short form of them (12
    bytes a node), which is broadcast once.
    """

    def __init__(self, spark: SparkSession, stats: FeatureStats, path: str):
        self.spark, self.feature_stats, self.path = spark, stats, path

    @property
    def nodes(self) -> pd.DataFrame:
        """The columns of ``NODES``, in order of tree and node. Nodes of a tree are numbered from 0, its root."""
        nodes = self.tables(self.spark)[0].toPandas()
        return nodes.sort_values(["tree_id", "node_id"], ignore_index=True)

    @cached_property
    def short_trees(self) -> Broadcast:
        """``_short`` form of the trees, with the number of members."""
        number = F.transform("feature", lambda f, i: F.when(f >= 0, F.get("threshold", i)).otherwise(F.get("prediction", i)))
        trees = self.spark.read.schema(TREES).parquet(self.path).select("tree_id", "member", "feature", number.alias("number"))
        trees = trees.toArrow().sort_by("tree_id")
        size, feature, number = (pc.list_value_length(trees["feature"]), pc.list_flatten(trees["feature"]),
                                 pc.list_flatten(trees["number"]))
        return self.spark.sparkContext.broadcast((size.to_numpy(), feature.to_numpy(), number.to_numpy(),
                                                  len(trees["member"].unique())))

    def release(self) -> None:
        """Free the broadcast trees; the next ``transform`` reads them from storage again."""
        if "short_trees" in vars(self):
            self.short_trees.destroy()
            del self.short_trees

    def transform(self, rows: DataFrame) -> DataFrame:
        sess.ship_package(rows.sparkSession)
        stats, trees = self.feature_stats, self.short_trees

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size, feature, number, members = trees.value
            for batch in batches:
                found = _leaf_sums(size, feature, number, vectors(stats, batch)) / members
                yield batch.drop_columns(["__numbers", "__texts"]).append_column("prediction", pa.array(np.expm1(found)))

        return rows.select(*rows.columns, *raw_fields(stats)).mapInArrow(run, rows.withColumn("prediction", F.lit(0.0)).schema)

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The trees as the (nodes, weights) tables that ``portable_trees`` scores from."""
        trees = spark.read.schema(TREES).parquet(self.path)
        members = trees.select("member").distinct().count()
        node = F.posexplode(F.arrays_zip("prediction", "left", "feature", "threshold")).alias("node_id", "node")
        left = F.col("node.left")
        nodes = trees.select("tree_id", node).select(
            "tree_id", "node_id", (F.col("node.prediction") / members).alias("prediction"), left.alias("left"),
            F.when(left >= 0, left + 1).otherwise(-1).alias("right"), "node.feature", "node.threshold")
        return nodes, trees.select("tree_id", F.lit(1.0).alias("weight"))

    def save(self, path: str) -> None:
        self.spark.read.schema(TREES).parquet(self.path).write.mode("errorifexists").parquet(f"{path}/{SAVED}/trees")
        self.spark.createDataFrame([(json.dumps(asdict(self.feature_stats)),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{path}/{SAVED}/constants")

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        spark = SparkSession.getActiveSession()
        stats = FeatureStats(**json.loads(spark.read.text(f"{path}/{SAVED}/constants").first()["value"]))
        return cls(spark, stats, f"{path}/{SAVED}/trees")


def _short(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of each tree, their features (-1: a leaf), and their thresholds, or values of leaves.

    Children aren't listed: trees are numbered level by level, so those of the
    k-th split are the nodes 2k + 1 and 2k + 2 (k from 0).
    """
    size = np.diff([*np.flatnonzero(nodes["node_id"] == 0), len(nodes)])
    return size, nodes["feature"].to_numpy(), np.where(nodes["feature"] >= 0, nodes["threshold"], nodes["prediction"])


def _walker(nodes: pd.DataFrame):
    """A function that sums the leaves which each vector reaches."""
    return partial(_leaf_sums, *_short(nodes))


def _leaf_sums(size: np.ndarray, feature: np.ndarray, number: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The sum of the leaves that each vector reaches in trees of the ``_short`` form.

    All vectors of a block go through one tree after the other: a tree and the
    block's columns are small enough for the processor's cache.
    """
    sums, ends = np.zeros(len(x)), np.cumsum(size)
    blocks = [(x[i:i + BLOCK].T.ravel(), np.arange(len(x[i:i + BLOCK])), sums[i:i + BLOCK]) for i in range(0, len(x), BLOCK)]
    for begin, end in zip(ends - size, ends):
        f, n = feature[begin:end].astype(np.intp), number[begin:end]
        inner = f >= 0
        left = np.where(inner, 2 * np.cumsum(inner) - 1, np.arange(len(f)))
        f, threshold = np.where(inner, f, 0), np.where(inner, n, np.inf)  # a leaf is its own child
        for columns, row, total in blocks:
            start, at = f * len(row), np.zeros(len(row), np.intp)
            below = left.take(at) + (columns.take(start.take(at) + row) > threshold.take(at))
            while (below != at).any():
                at = below
                below = left.take(at) + (columns.take(start.take(at) + row) > threshold.take(at))
            total += n.take(at)
    return sums


def fit_boosted(train: DataFrame, settings: dict[str, Any], label: str = "label", seed: int = 42,
                stats: FeatureStats | None = None) -> BoostedModel:
    """Fit the members; the same rows and seed give the same model however ``train`` is partitioned."""
    spark = train.sparkSession
    sess.ship_package(spark)
    stats = stats or fit_feature_stats(train)
    fields = [*stats.numeric, *stats.categorical]
    # Rounded, as last digits of made-up rows can vary with the order of summation.
    place = F.xxhash64(*[F.round(F.col(c).cast("double"), 6) for c in [*stats.numeric, label]], *stats.categorical)
    rows = (train.groupBy(*fields, label).agg(F.count(F.lit(1)).alias("weight")).withColumn("place", place)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        different = rows.count()
        if not different:
            raise ValueError("no rows to fit")
        members = min(MEMBERS, -(-different // ROWS_FOR_ANOTHER))
        share = MEMBERS * ROWS_PER_MEMBER / different
        used = rows if share >= 1 else rows.where(uniform(seed, "boosted rows", F.col("place")) < share)
        member = F.pmod(F.xxhash64("place"), F.lit(members)).cast("int")
        dealt = used.select(member.alias("member"), "place", *raw_fields(stats), F.log1p(F.col(label)).alias("z"), "weight")
        path = sess.work_path(spark, "boosted_trees")
        dealt.repartitionById(members, "member").mapInArrow(_member_fn(stats, settings, seed), TREES).write.parquet(path)
    finally:
        rows.unpersist()
    return BoostedModel(spark, stats, path)
