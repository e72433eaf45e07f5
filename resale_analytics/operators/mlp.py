"""Feed-forward network regression trained with Spark, for the log1p target.

MLlib has no network regressor, so training is data-parallel parameter
averaging: the current weights (and AdamW moments) are broadcast; each
partition runs one epoch of mini-batch AdamW over its own rows in numpy inside
``mapInArrow`` and returns only its updated parameters and row count; the
driver averages them weighted by rows. The validation loss of each epoch is a
distributed sum of squared errors over the held-out rows. Only parameters
(independent of the data size) ever reach the driver.

Network: ReLU hidden layers (default 128, 64), squared loss on the
standardised log label, AdamW (rate 1e-3, decoupled decay 1e-4), batches of
256, at most 300 epochs. About 10% of the rows (chosen by a keyed uniform
number) are held out; training stops after 25 epochs without a 1e-5 gain and
the best weights are kept. Rows are hash-partitioned on a fixed key, so the
same seed and rows give the same model.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.randomness import uniform
from .features import FeatureStats, fit_feature_stats, preprocessing_stages

BETA1, BETA2, EPS, DECAY = 0.9, 0.999, 1e-8, 1e-4
#: Folder of a saved network, beneath the model's own.
SAVED = "network"


def _init(sizes: list[int], seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(a)
        params += [rng.uniform(-bound, bound, (a, b)), np.zeros(b)]
    return params


def _forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    acts = [x]
    h = x
    layers = len(params) // 2
    for i in range(layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h[:, 0], acts


def _grads(params, acts, err):
    layers = len(params) // 2
    grads = [None] * len(params)
    delta = (2.0 / len(err)) * err[:, None]
    for i in range(layers - 1, -1, -1):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return grads


def _pack(arrays: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _unpack(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _epoch_fn(state: bytes, lr: float, batch: int, seed: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs, ys, pid = [], [], 0
        for b in batches:
            if b.num_rows == 0:
                continue
            xs.append(_matrix(b.column("x")))
            ys.append(b.column("y").to_numpy(zero_copy_only=False))
            pid = int(b.column("pid")[0].as_py())
        if not xs:
            return
        x, y = np.vstack(xs), np.concatenate(ys)
        arrays = _unpack(state)
        n_p = (len(arrays) - 1) // 3
        params, m, v = arrays[:n_p], arrays[n_p:2 * n_p], arrays[2 * n_p:3 * n_p]
        t = float(arrays[-1][0])
        order = np.random.default_rng([seed, epoch, pid]).permutation(len(y))
        for i in range(0, len(order), batch):
            idx = order[i:i + batch]
            out, acts = _forward(params, x[idx])
            g = _grads(params, acts, out - y[idx])
            t += 1
            for j in range(n_p):
                params[j] = params[j] * (1 - lr * DECAY)
                m[j] = BETA1 * m[j] + (1 - BETA1) * g[j]
                v[j] = BETA2 * v[j] + (1 - BETA2) * g[j] ** 2
                mh = m[j] / (1 - BETA1 ** t)
                vh = v[j] / (1 - BETA2 ** t)
                params[j] = params[j] - lr * mh / (np.sqrt(vh) + EPS)
        blob = _pack(params + m + v + [np.array([t])])
        yield pa.RecordBatch.from_pylist([{"n": len(y), "state": blob}],
                                         schema=pa.schema([("n", pa.int64()), ("state", pa.binary())]))
    return run


def _loss_fn(params_blob: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = _unpack(params_blob)
        sse, n = 0.0, 0
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column("x"))
            y = b.column("y").to_numpy(zero_copy_only=False)
            out, _ = _forward(params, x)
            sse += float(((out - y) ** 2).sum())
            n += len(y)
        yield pa.RecordBatch.from_pylist([{"sse": sse, "n": n}],
                                         schema=pa.schema([("sse", pa.float64()), ("n", pa.int64())]))
    return run


def _predict_fn(params_blob: bytes, mean: float, std: float, keep: list[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = _unpack(params_blob)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column("x"))
            out, _ = _forward(params, x)
            pred = np.expm1(out * std + mean)
            cols = {c: b.column(c) for c in keep}
            cols["prediction"] = pa.array(pred, type=pa.float64())
            yield pa.RecordBatch.from_pydict(cols, schema=schema)
    return run


class MLPModel:
    """Fitted network with its preprocessing; ``transform`` adds the raw-scale ``prediction``."""

    def __init__(self, stats: FeatureStats, params: list[np.ndarray], mean: float, std: float):
        self.feature_stats = stats
        self.params = params
        self.mean = mean
        self.std = std
        self.prep = PipelineModel(stages=preprocessing_stages(stats))

    def transform(self, rows: DataFrame) -> DataFrame:
        keep = [c for c in rows.columns]
        vec = self.prep.transform(rows).select(*keep, vector_to_array("features").alias("x"))
        out_schema = vec.select(*keep).schema.add("prediction", "double")
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
        fn = _predict_fn(_pack(self.params), self.mean, self.std, keep, arrow_schema)
        return vec.mapInArrow(fn, out_schema)

    def save(self, path: str) -> None:
        """Write the weights and the preprocessing constants as one row."""
        row = (json.dumps(asdict(self.feature_stats)), bytearray(_pack(self.params)), float(self.mean), float(self.std))
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([row], "stats string, params binary, mean double, std double").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{path}/{SAVED}")

    @classmethod
    def load(cls, path: str) -> MLPModel:
        row = SparkSession.getActiveSession().read.parquet(f"{path}/{SAVED}").first()
        return cls(FeatureStats(**json.loads(row["stats"])), _unpack(bytes(row["params"])), row["mean"], row["std"])


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def _average(results: list) -> list[np.ndarray]:
    """The partitions' states, each weighted by its rows."""
    weights = np.array([r["n"] for r in results], float)
    states = [_unpack(r["state"]) for r in results]
    return [np.tensordot(weights / weights.sum(), np.stack(same), axes=1) for same in zip(*states)]


def _trained(rows: DataFrame, params: list[np.ndarray], settings: dict, seed: int) -> Iterator[list[np.ndarray]]:
    """The network's parameters after each epoch over ``rows``."""
    moments = [np.zeros_like(p) for p in params * 2]
    state = [*params, *moments, np.zeros(1)]
    for epoch in range(settings.get("epochs", 300)):
        run = _epoch_fn(_pack(state), settings.get("lr", 1e-3), settings.get("batch_size", 256), seed, epoch)
        state = _average(rows.mapInArrow(run, "n bigint, state binary").collect())
        yield state[:len(params)]


def _held_out_loss(rows: DataFrame, params: list[np.ndarray]) -> float:
    total = rows.mapInArrow(_loss_fn(_pack(params)), "sse double, n bigint").agg(F.sum("sse"), F.sum("n")).first()
    return total[0] / total[1]


#: Partitions that train side by side. Fixed, as the model depends on it.
WORKERS = 8


def fit_mlp(train: DataFrame, settings: dict, label: str = "label", seed: int = 42,
            stats: FeatureStats | None = None, workers: int = WORKERS) -> MLPModel:
    """Fit the network; the same rows, seed and ``workers`` give the same model however ``train`` is partitioned."""
    spark = train.sparkSession
    sess.ship_package(spark)
    stats = stats or fit_feature_stats(train)
    prep = PipelineModel(stages=preprocessing_stages(stats))
    path = sess.work_path(spark, "mlp_rows")
    vectors = prep.transform(train).select(vector_to_array("features").alias("x"), F.log1p(F.col(label)).alias("z"))
    vectors.write.mode("errorifexists").parquet(path)
    # A row's place depends on its raw content alone; equal rows are interchangeable.
    rows = spark.read.parquet(path).withColumn("place", F.xxhash64(F.transform("x", lambda v: F.round(v, 6)),
                                                                   F.round("z", 6)))
    mean, std = rows.agg(F.avg("z"), F.stddev_pop("z") + 1e-9).first()
    rows = rows.withColumn("y", (F.col("z") - mean) / std)
    held_out = uniform(seed, "held out", F.col("place")) < 0.1
    fit_rows = (rows.where(~held_out).repartition(workers, "place").sortWithinPartitions("place")
                .select(F.spark_partition_id().alias("pid"), "x", "y").persist(StorageLevel.MEMORY_AND_DISK))
    check_rows = rows.where(held_out).select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    best = _init([len(stats.slot_names()), *settings.get("hidden", [128, 64]), 1], seed)
    try:
        if not fit_rows.isEmpty():
            few = check_rows.isEmpty()  # too few rows to hold any out: the last epoch counts
            least, waited = np.inf, 0
            for params in _trained(fit_rows, best, settings, seed):
                loss = -np.inf if few else _held_out_loss(check_rows, params)
                waited = 0 if few or loss < least - 1e-5 else waited + 1
                if waited == 0:
                    least, best = loss, params
                if waited == settings.get("patience", 25):
                    break
    finally:
        fit_rows.unpersist()
        check_rows.unpersist()
    return MLPModel(stats, best, mean, std)
