"""Random forests on the log1p target that are grown, stored and scored in pieces.

Every tree has its own bootstrap sample of all rows: a row's number of draws is
Poisson distributed and follows from the row's content, the tree and the seed.
Full-depth trees have about as many nodes as rows, so neither a task nor the
driver ever holds a forest, or all rows.

1. Rows are written as packed chunks of feature codes (the bin of a number, the
   place of a category).
2. While a node has more than ``ROWS_PER_PIECE`` different rows, its best split
   comes from sums over all chunks. These few nodes are the tree's top.
3. The rows below each leaf of a top go to one task, which grows that piece to
   its end.

Scoring sends each different row to its piece of every tree, and takes the mean.

Settings: numTrees, maxDepth, minInstancesPerNode, subsamplingRate, maxBins, and
featureSubsetStrategy ("all", or the share of features drawn for each node).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session as sess
from .boosting import _leaf_sums
from .features import FeatureStats, fit_feature_stats, raw_fields, vectors

#: Most different rows of a node whose branch one task grows, and rows of a packed chunk.
ROWS_PER_PIECE, ROWS_PER_CHUNK = 500_000, 10_000
#: Chunks whose rows meet a piece in one group when they are scored.
CHUNKS_PER_GROUP = 50
#: Digits of a split's gain that count: of equally good splits the first is made, whatever the order of summation.
DIGITS = 8
#: Folder of a saved forest, beneath the model's own.
SAVED = "forest"

PIECES = ("piece int, tree_id int, leaf int, prediction array<double>, left array<int>, feature array<int>, "
          "threshold array<double>")


@dataclass(frozen=True)
class Coding:
    """Rows as small whole numbers, one for each feature. Numbers come first, then categories."""

    stats: FeatureStats
    edges: list[list[float]]

    @property
    def numeric(self) -> int:
        return len(self.edges)

    @property
    def sizes(self) -> np.ndarray:
        """Codes of each feature; the last one of a category stands for unknown values."""
        return np.array([len(e) + 1 for e in self.edges] + [len(self.stats.categories[c]) + 1 for c in self.stats.categorical])

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(int(self.sizes.max()))

    def encode(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        x, place = vectors(self.stats, rows), self.numeric
        codes = [np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)]
        for size in self.sizes[self.numeric:] - 1:
            block = np.column_stack([x[:, place:place + size], np.full(len(x), 0.5)])
            codes.append(block.argmax(axis=1))
            place += size
        return np.column_stack(codes).astype(self.kind)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Vectors that take the same way through every tree as the coded rows."""
        x, place = np.zeros((len(codes), self.stats.width)), self.numeric
        for i, e in enumerate(self.edges):
            x[:, i] = np.append(e, np.inf)[codes[:, i]]
        for i, size in enumerate(self.sizes[self.numeric:] - 1, self.numeric):
            known = np.flatnonzero(codes[:, i] < size)
            x[known, place + codes[known, i]] = 1.0
            place += size
        return x

    def unpack(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, self.kind).reshape(-1, len(self.sizes))

    def slots(self, feature: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector slot and threshold of splits after code ``cut``, or between category ``cut`` and all others."""
        sizes = self.sizes
        upper = np.concatenate([np.append(e, np.inf) for e in self.edges] + [np.full(s, 0.5) for s in sizes[self.numeric:]])
        begin = np.append(np.arange(self.numeric), self.numeric + np.cumsum(sizes[self.numeric:] - 1) - sizes[self.numeric:] + 1)
        return begin[feature] + np.where(feature < self.numeric, 0, cut), upper[(np.cumsum(sizes) - sizes)[feature] + cut]


def fit_coding(rows: DataFrame, stats: FeatureStats, most: int) -> Coding:
    """All values of a number have their own code if there are at most ``most``; otherwise codes hold equal shares."""
    edges = []
    for c, median, mean, std in zip(stats.numeric, stats.medians, stats.means, stats.stds):
        value = ((F.coalesce(F.col(c).cast("double"), F.lit(median)) - mean) / std).alias("v")
        found = np.sort([r.v for r in rows.select(value).distinct().limit(most + 1).collect()])
        if len(found) > most:
            shares = [i / most for i in range(1, most)]
            edges.append(np.unique(rows.agg(F.percentile(value, shares)).first()[0]).tolist())
        else:
            edges.append(((found[:-1] + found[1:]) / 2).tolist())
    return Coding(stats, edges)


def draws(place: np.ndarray, times: np.ndarray, rate: float, seed: int, tree: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample: Poisson with mean ``rate``, for each of its ``times`` copies."""
    x = place.view(np.uint64) ^ np.random.default_rng([seed, tree]).integers(0, 2 ** 64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    u, drawn = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53, np.zeros(len(x))
    for n in np.unique(times):
        mean, own = rate * n, times == n
        k = np.arange(1, int(mean + 12 * mean ** 0.5 + 20))
        chance = np.exp(np.append(0.0, k * np.log(mean) - np.cumsum(np.log(k))) - mean)
        drawn[own] = np.searchsorted(np.cumsum(chance), u[own])
    return drawn


def _usable(rng: np.random.Generator, nodes: int, slots: int, share: float) -> np.ndarray | None:
    """The slots drawn for each node, None for all."""
    if share >= 1:
        return None
    return rng.random((nodes, slots)).argsort(axis=1).argsort(axis=1) < max(1, round(share * slots))


def grow_piece(coding: Coding, codes: np.ndarray, z: np.ndarray, weight: np.ndarray, depth: int, least: float,
               share: float, seed: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A whole tree over rows that fit in a task: value, left child (-1: a leaf), slot and threshold of its nodes.

    Rows stay sorted by node and code for each feature, so a level takes time
    in proportion to its rows, however many nodes they are in.
    """
    codes, mean, rng = np.ascontiguousarray(codes.T), np.average(z, weights=weight), np.random.default_rng(seed)
    wz, sizes, levels, numbered = weight * (z - mean), np.array([len(z)]), [], 0
    order = [np.argsort(c, kind="stable").astype(np.int32) for c in codes]
    while True:
        count, starts = len(sizes), np.cumsum(sizes) - sizes
        node = np.repeat(np.arange(count), sizes)
        n, s = np.add.reduceat(weight[order[0]], starts), np.add.reduceat(wz[order[0]], starts)
        best, feature, cut = np.zeros(count), np.full(count, -1), np.zeros(count, int)
        usable = _usable(rng, count, coding.stats.width, share)
        for f in range(len(codes) if len(levels) < depth else 0):
            code = codes[f][order[f]]
            new = np.append(True, code[1:] != code[:-1])
            new[starts] = True
            run = np.flatnonzero(new)  # where a node's rows with the next code begin
            at, begin, code = node[run], np.searchsorted(run, starts), code[run].astype(int)
            left_n, left_s = np.add.reduceat(weight[order[f]], run), np.add.reduceat(wz[order[f]], run)
            if f < coding.numeric:
                for sums in (left_n, left_s):
                    before = np.append(0.0, np.cumsum(sums))
                    sums[:] = before[1:] - before[begin][at]
            right_n = n[at] - left_n
            allowed = (left_n >= least) & (right_n >= least)
            if f >= coding.numeric:
                allowed &= code < coding.sizes[f] - 1
            if usable is not None:
                allowed &= usable[at, coding.slots(np.full(len(code), f), np.where(allowed, code, 0))[0]]
            gain = left_s ** 2 / np.maximum(left_n, 1) + (s[at] - left_s) ** 2 / np.maximum(right_n, 1) - (s ** 2 / n)[at]
            gain = np.where(allowed, gain.round(DIGITS), 0)
            most = np.maximum.reduceat(gain, begin)
            hit = np.flatnonzero(gain == most[at])[::-1]
            first = np.zeros(count, int)
            first[at[hit]] = hit
            better = most > best
            best[better], feature[better], cut[better] = most[better], f, code[first[better]]
        split = feature >= 0
        below = np.where(split, 2 * (np.cumsum(split) - 1), -1)
        slot, threshold = coding.slots(np.where(split, feature, 0), cut)
        levels.append(np.where(split, [s / n + mean, numbered + count + below, slot, threshold],
                               [s / n + mean, np.full(count, -1), np.full(count, -1), np.zeros(count)]))
        numbered += count
        if not split.any():
            value, left, slot, threshold = np.hstack(levels)
            return value, left.astype(np.int32), slot.astype(np.int32), threshold
        row, inner = order[0], split[node]
        row, node = row[inner], node[inner]
        code = codes[feature[node], row]
        right = np.where(feature[node] < coding.numeric, code > cut[node], code == cut[node])
        side = np.full(len(z), -1, np.int8)
        side[row] = right
        sizes = np.bincount(below[node] + right)
        odd = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        for f, row in enumerate(order):
            to = side[row]
            order[f] = np.empty(len(odd), np.int32)
            order[f][~odd], order[f][odd] = row[to == 0], row[to == 1]


class Top:
    """The first nodes of a tree, numbered level by level; each leaf is the root of a piece."""

    def __init__(self, large: bool):
        self.feature, self.number, self.depth = [-1], [0.0], [0]
        self.open, self.whole = [0] if large else [], []  # nodes to split next, and large ones that nothing splits

    def find(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches."""
        return _leaf_sums(np.array([len(self.feature)]), np.array(self.feature), np.array(self.number), x).astype(int)

    def split(self, found: dict[int, tuple], most: int, depth: int) -> None:
        """Split the open nodes as ``found`` says: by node its slot, threshold, and different rows on both sides."""
        waiting, self.open = self.open, []
        for node in waiting:
            slot, threshold, *rows = found[node]
            if slot < 0:
                self.whole.append(node)
                continue
            self.feature[node], self.number[node] = slot, threshold
            for size in rows:
                child = len(self.feature)
                self.feature.append(-1)
                self.number.append(float(child))
                self.depth.append(self.depth[node] + 1)
                if size > most:
                    (self.open if self.depth[child] < depth else self.whole).append(child)


def _packed_fn(coding: Coding):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches)
            rows = rows.take(np.argsort(rows["place"].to_numpy(), kind="stable"))
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([rows["chunk"][0].as_py()], pa.int32()), "codes": [coding.encode(rows).tobytes()],
                **{c: [rows[c].to_numpy().tobytes()] for c in ("z", "times", "place")}})
    return run


def _samples(coding: Coding, tops: list[Top], rate: float, seed: int, batches: Iterator[pa.RecordBatch], open_only: bool):
    """For each chunk and tree: chunk, tree, and the drawn rows' codes, z, weight and leaf of the top."""
    for batch in batches:
        for chunk in batch.to_pylist():
            codes = coding.unpack(chunk["codes"])
            z, times, place = (np.frombuffer(chunk[c], kind) for c, kind in (("z", float), ("times", int), ("place", int)))
            x = coding.decode(codes)
            for tree, top in enumerate(tops):
                if top.open or not open_only:
                    weight = draws(place, times, rate, seed, tree)
                    leaf = top.find(x) if len(top.feature) > 1 else np.zeros(len(x), int)
                    used = weight > 0
                    yield chunk["chunk"], tree, codes[used], z[used], weight[used], leaf[used]


def _sums_fn(coding: Coding, tops: list[Top], rate: float, seed: int):
    """Rows, weight and weighted z of each code in the open nodes, one record a chunk and node."""
    begin, width = np.cumsum(coding.sizes) - coding.sizes, int(coding.sizes.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tree, codes, z, weight, leaf in _samples(coding, tops, rate, seed, batches, True):
            records = []
            for node in tops[tree].open:
                own = leaf == node
                cell = (codes[own] + begin).ravel()
                sums = [np.bincount(cell, np.repeat(v[own], len(begin)), width) for v in (np.ones(len(z)), weight, weight * z)]
                records.append({"tree": tree, "node": node, "chunk": chunk, "sums": np.array(sums).tobytes()})
            yield pa.RecordBatch.from_pylist(records, pa.schema(
                [("tree", pa.int32()), ("node", pa.int32()), ("chunk", pa.int32()), ("sums", pa.binary())]))
    return run


def _split_fn(coding: Coding, least: float, share: float, seed: int):
    def run(rows: pa.Table) -> pa.Table:
        rows, tree, node = rows.sort_by("chunk"), rows["tree"][0].as_py(), rows["node"][0].as_py()
        total = np.zeros((3, int(coding.sizes.sum())))
        for sums in rows["sums"]:
            total += np.frombuffer(sums.as_py()).reshape(total.shape)
        usable, best = _usable(np.random.default_rng([seed, tree, node]), 1, coding.stats.width, share), (0.0, -1, 0.0, 0, 0)
        for f, part in enumerate(np.split(total, np.cumsum(coding.sizes)[:-1], axis=1)):
            r, n, s = part.sum(axis=1)
            left = np.cumsum(part, axis=1) if f < coding.numeric else part
            left = left[:, :-1]  # nothing is above the last code, and unknown categories have no slot
            if left.size:
                slot, threshold = coding.slots(np.full(left.shape[1], f), np.arange(left.shape[1]))
                allowed = (left[1] >= least) & (n - left[1] >= least) & (True if usable is None else usable[0, slot])
                gain = left[2] ** 2 / np.maximum(left[1], 1) + (s - left[2]) ** 2 / np.maximum(n - left[1], 1) - s ** 2 / n
                gain = np.where(allowed, gain.round(DIGITS), 0)
                i = gain.argmax()
                if gain[i] > best[0]:
                    sides = (left[0, i], r - left[0, i])
                    best = (gain[i], slot[i], threshold[i], *(sides if f < coding.numeric else sides[::-1]))
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         "split": pa.array([[float(v) for v in best[1:]]])})
    return run


def _dealt_fn(coding: Coding, tops: list[Top], pieces: dict[tuple[int, int], int], rate: float, seed: int):
    """The drawn rows of each chunk, by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tree, codes, z, weight, leaf in _samples(coding, tops, rate, seed, batches, False):
            for node in np.unique(leaf).tolist():
                own = leaf == node
                c, v, w = codes[own], z[own], weight[own]
                if node in tops[tree].whole:  # one leaf, whatever its rows are
                    c, v, w = np.zeros_like(c[:1]), np.array([np.average(v, weights=w)]), np.array([w.sum()])
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([pieces[tree, node]], pa.int32()), "tree_id": pa.array([tree], pa.int32()),
                    "leaf": pa.array([node], pa.int32()), "chunk": pa.array([chunk], pa.int32()), "codes": [c.tobytes()],
                    "z": [v.tobytes()], "weight": [w.astype(np.int32).tobytes()]})
    return run


def _piece_fn(coding: Coding, tops: list[Top], depth: int, least: float, share: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["chunk"])
        if rows:
            piece, tree, leaf = (rows[0][c] for c in ("piece", "tree_id", "leaf"))
            codes = coding.unpack(b"".join(r["codes"] for r in rows))
            z = np.frombuffer(b"".join(r["z"] for r in rows))
            weight = np.frombuffer(b"".join(r["weight"] for r in rows), np.int32).astype(float)
            nodes = grow_piece(coding, codes, z, weight, depth - tops[tree].depth[leaf], least, share, [seed, tree, leaf])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([v], pa.int32()) for v in (piece, tree, leaf)),
                 *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in nodes)],
                ["piece", "tree_id", "leaf", "prediction", "left", "feature", "threshold"])
    return run


class ForestModel:
    """A fitted forest with its preprocessing; ``transform`` adds the raw-scale ``prediction``.

    ``path`` is a Parquet table with the columns of ``PIECES``.
    """

    def __init__(self, spark: SparkSession, coding: Coding, tops: list[Top], path: str):
        self.spark, self.coding, self.tops, self.path = spark, coding, tops, path
        self.feature_stats = coding.stats

    def transform(self, rows: DataFrame) -> DataFrame:
        spark, coding, tops = rows.sparkSession, self.coding, self.tops
        sess.ship_package(spark)
        pieces = _numbered(tops)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = pa.array([c.tobytes() for c in coding.encode(batch)], pa.binary())
                yield batch.drop_columns(["__numbers", "__texts"]).append_column("__codes", codes)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), ROWS_PER_CHUNK):
                    yield pa.RecordBatch.from_pydict({"codes": [b"".join(batch["__codes"][i:i + ROWS_PER_CHUNK].to_pylist())]})

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in batch.to_pylist():
                    codes = coding.unpack(chunk["codes"])
                    x = coding.decode(codes)
                    for tree, top in enumerate(tops):
                        leaf = top.find(x)
                        for node in np.unique(leaf).tolist():
                            row = np.flatnonzero(leaf == node)
                            yield pa.RecordBatch.from_pydict({
                                "piece": pa.array([pieces[tree, node]], pa.int32()), "chunk": [chunk["chunk"]],
                                "rows": [row.astype(np.int32).tobytes()], "codes": [codes[row].tobytes()]})

        def score(sent: pa.Table, piece: pa.Table) -> pa.Table:
            found = []
            if not len(piece):  # the tree's sample of a very small table is empty
                sent = sent.slice(0, 0)
            if len(sent):
                feature = piece["feature"].combine_chunks().flatten().to_numpy()
                number = np.where(feature >= 0, piece["threshold"].combine_chunks().flatten().to_numpy(),
                                  piece["prediction"].combine_chunks().flatten().to_numpy())
                for codes in sent["codes"]:
                    x = coding.decode(coding.unpack(codes.as_py()))
                    found.append(_leaf_sums(np.array([len(feature)]), feature, number, x).tobytes())
            return pa.table({"chunk": sent["chunk"], "piece": sent["piece"], "rows": sent["rows"],
                             "found": pa.array(found, pa.binary())})

        def add(leaves: pa.Table, chunk: pa.Table) -> pa.Table:
            packed = chunk["codes"][0].as_py()
            codes = coding.unpack(packed)
            total, trees = np.zeros(len(codes)), np.zeros(len(codes))
            for r in leaves.sort_by("piece").select(["rows", "found"]).to_pylist():
                row = np.frombuffer(r["rows"], np.int32)
                total[row] += np.frombuffer(r["found"])
                trees[row] += 1
            return pa.table({"__codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                             "prediction": np.expm1(total / trees)})

        plain = rows.select(*rows.columns, *raw_fields(coding.stats))
        coded = plain.mapInArrow(encode, rows.withColumn("__codes", F.lit("").cast("binary")).schema)
        path = sess.work_path(spark, "forest_rows")
        (coded.select("__codes").distinct().mapInArrow(pack, "codes binary")
         .withColumn("chunk", F.monotonically_increasing_id()).write.parquet(path))
        chunks = spark.read.parquet(path)
        groups = max(1, -(-chunks.count() // CHUNKS_PER_GROUP))
        sent = chunks.mapInArrow(route, "piece int, chunk bigint, rows binary, codes binary")
        sent = sent.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(groups)).cast("int"))
        stored = spark.read.schema(PIECES).parquet(self.path).select(
            "piece", "feature", "threshold", "prediction", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
        leaves = sent.groupBy("piece", "part").cogroup(stored.groupBy("piece", "part")).applyInArrow(
            score, "chunk bigint, piece int, rows binary, found binary")
        found = leaves.groupBy("chunk").cogroup(chunks.groupBy("chunk")).applyInArrow(add, "__codes binary, prediction double")
        return coded.join(found, "__codes").drop("__codes")

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The forest as the (nodes, weights) tables that ``portable_trees`` scores from."""
        tops = spark.createDataFrame(
            [(tree, i, 0.0, 2 * sum(f >= 0 for f in top.feature[:i]) + 1, feature, top.number[i])
             for tree, top in enumerate(self.tops) for i, feature in enumerate(top.feature) if feature >= 0],
            "tree_id int, node_id int, prediction double, left int, feature int, threshold double")
        stored = spark.read.schema(PIECES).parquet(self.path)
        size = spark.createDataFrame([(tree, len(top.feature)) for tree, top in enumerate(self.tops)], "tree_id int, top int")
        earlier = Window.partitionBy("tree_id").orderBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
        begin = stored.select("piece", "tree_id", "leaf", F.size("left").alias("n")).join(size, "tree_id").select(
            "piece", (F.col("top") - 1 + F.coalesce(F.sum(F.col("n") - 1).over(earlier), F.lit(0))).cast("int").alias("begin"))
        node = F.posexplode(F.arrays_zip("prediction", "left", "feature", "threshold")).alias("i", "node")
        below = stored.join(begin, "piece").select("tree_id", "leaf", "begin", node).select(
            "tree_id", F.when(F.col("i") == 0, F.col("leaf")).otherwise(F.col("begin") + F.col("i")).alias("node_id"),
            "node.prediction", F.when(F.col("node.left") >= 0, F.col("begin") + F.col("node.left")).otherwise(-1).alias("left"),
            "node.feature", "node.threshold")
        nodes = tops.unionByName(below).withColumn("right", F.when(F.col("left") >= 0, F.col("left") + 1).otherwise(-1))
        trees = stored.select("tree_id").distinct()
        return nodes, trees.withColumn("weight", F.lit(1.0 / trees.count()))

    def save(self, path: str) -> None:
        self.spark.read.schema(PIECES).parquet(self.path).write.mode("errorifexists").parquet(f"{path}/{SAVED}/pieces")
        constants = {"stats": asdict(self.feature_stats), "edges": self.coding.edges, "tops": [vars(t) for t in self.tops]}
        self.spark.createDataFrame([(json.dumps(constants),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{path}/{SAVED}/constants")

    @classmethod
    def load(cls, path: str) -> ForestModel:
        spark = SparkSession.getActiveSession()
        constants = json.loads(spark.read.text(f"{path}/{SAVED}/constants").first()["value"])
        tops = [Top(False) for _ in constants["tops"]]
        for top, stored in zip(tops, constants["tops"]):
            vars(top).update(stored)
        return cls(spark, Coding(FeatureStats(**constants["stats"]), constants["edges"]), tops, f"{path}/{SAVED}/pieces")


def _numbered(tops: list[Top]) -> dict[tuple[int, int], int]:
    """Numbers of all pieces by tree and leaf."""
    leaves = [(tree, node) for tree, top in enumerate(tops) for node, feature in enumerate(top.feature) if feature < 0]
    return {leaf: i for i, leaf in enumerate(leaves)}


def fit_forest(train: DataFrame, settings: dict[str, Any], label: str = "label", seed: int = 42,
               stats: FeatureStats | None = None, rows_per_piece: int = ROWS_PER_PIECE) -> ForestModel:
    """Fit the forest; the same rows and seed give the same trees however ``train`` is partitioned."""
    spark = train.sparkSession
    sess.ship_package(spark)
    stats = stats or fit_feature_stats(train)
    coding = fit_coding(train, stats, settings.get("maxBins", 255))
    depth, least = settings.get("maxDepth", 30), max(1, settings.get("minInstancesPerNode", 1))
    rate, share = settings.get("subsamplingRate", 1.0), settings.get("featureSubsetStrategy", "all")
    share = 1.0 if share == "all" else float(share)

    # Rounded, as last digits of made-up rows can vary with the order of summation.
    place = F.xxhash64(*[F.round(F.col(c).cast("double"), 6) for c in [*stats.numeric, label]], *stats.categorical)
    rows = train.groupBy(*stats.numeric, *stats.categorical, label).agg(F.count(F.lit(1)).alias("times"))
    n_chunks = -(-train.count() // ROWS_PER_CHUNK)
    if not n_chunks:
        raise ValueError("no rows to fit")
    path = sess.work_path(spark, "forest_chunks")
    (rows.withColumn("place", place).select(
        F.pmod("place", F.lit(n_chunks)).cast("int").alias("chunk"), "place", "times", F.log1p(F.col(label)).alias("z"),
        *raw_fields(stats)).repartitionById(n_chunks, "chunk")
     .mapInArrow(_packed_fn(coding), "chunk int, codes binary, z binary, times binary, place binary").write.parquet(path))
    chunks = spark.read.parquet(path).repartitionById(n_chunks, "chunk")

    different = spark.read.parquet(path).agg(F.sum(F.length("place") / 8)).first()[0]
    tops = [Top(different > rows_per_piece and depth > 0) for _ in range(settings["numTrees"])]
    while any(top.open for top in tops):
        sums = chunks.mapInArrow(_sums_fn(coding, tops, rate, seed), "tree int, node int, chunk int, sums binary")
        found: dict[int, dict[int, tuple]] = {}
        for r in sums.groupBy("tree", "node").applyInArrow(
                _split_fn(coding, least, share, seed), "tree int, node int, split array<double>").collect():
            found.setdefault(r["tree"], {})[r["node"]] = (int(r["split"][0]), *r["split"][1:])
        for tree, top in enumerate(tops):
            top.split(found.get(tree, {}), rows_per_piece, depth)

    pieces, path = _numbered(tops), sess.work_path(spark, "forest")
    dealt = chunks.mapInArrow(_dealt_fn(coding, tops, pieces, rate, seed),
                              "piece int, tree_id int, leaf int, chunk int, codes binary, z binary, weight binary")
    (dealt.repartitionById(len(pieces), "piece").mapInArrow(_piece_fn(coding, tops, depth, least, share, seed), PIECES)
     .write.parquet(path))
    return ForestModel(spark, coding, tops, path)
