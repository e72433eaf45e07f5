"""Fitted preprocessing: median imputation, population scaling, one-hot blocks.

``fit_feature_stats`` computes the constants with two aggregates (exact
medians, then means and population deviations of the imputed values) plus a
distinct-value list per categorical column. The constants are small (one
number per numeric, one list per categorical), so they are collected and
compiled into a Spark ML ``PipelineModel``: a ``SQLTransformer`` that writes
each vector slot as a literal expression, and a ``VectorAssembler``. The
pipeline is saved and loaded with Spark ML persistence, and its slots are the
same as the portable spec vector, so a model's preprocessing can be published
as a spec.

``raw_fields`` and ``vectors`` build the same vector within a Python task. A
plan then holds a dozen columns and no fitted constants, so Spark compiles the
same code for every fit, not new code with an expression for each category.

MLlib's ``Imputer`` (lower median) and ``StandardScaler`` (sample deviation)
compute different constants, which is why they are not used here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab


@dataclass
class FeatureStats:
    numeric: list[str]
    medians: list[float]
    means: list[float]
    stds: list[float]
    categorical: list[str]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(self.categories[c]) for c in self.categorical)

    def slot_names(self) -> list[str]:
        names = [f"num:{c}" for c in self.numeric]
        for c in self.categorical:
            names += [f"cat:{c}={v}" for v in self.categories[c]]
        return names


def fit_feature_stats(rows: DataFrame, numeric: list[str] = vocab.NUMERIC,
                      categorical: list[str] = vocab.CATEGORICAL) -> FeatureStats:
    """Medians, means and population deviations of the numerics, sorted category lists."""
    med_row = rows.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in numeric]).collect()[0]
    medians = [float(med_row[c]) if med_row[c] is not None else 0.0 for c in numeric]
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(numeric, medians)]
    aggs = []
    for c, x in zip(numeric, imputed):
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    aggs += [F.sort_array(F.collect_set(F.col(c))).alias(f"{c}__cats") for c in categorical]
    row = rows.agg(*aggs).collect()[0]
    means = [float(row[f"{c}__mean"]) if row[f"{c}__mean"] is not None else 0.0 for c in numeric]
    stds = []
    for c in numeric:
        s = row[f"{c}__std"]
        stds.append(1.0 if s is None or s == 0 or s != s else float(s))
    cats = {c: list(row[f"{c}__cats"] or []) for c in categorical}
    return FeatureStats(list(numeric), medians, means, stds, list(categorical), cats)


def stats_frame(spark, stats: FeatureStats) -> DataFrame:
    """One row per feature: numerics first, then categoricals, with their constants."""
    rows = []
    pos = 1
    for c, m, mu, s in zip(stats.numeric, stats.medians, stats.means, stats.stds):
        rows.append((c, pos, "numeric", m, mu, s, None))
        pos += 1
    for c in stats.categorical:
        rows.append((c, pos, "categorical", None, None, None, stats.categories[c]))
        pos += 1
    return spark.createDataFrame(rows, "feature string, position int, kind string, median double, "
                                       "mean double, std double, categories array<string>")


def _sql_literal(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def slot_expressions(stats: FeatureStats) -> list[str]:
    """Spark SQL expression of every vector slot, in vector order."""
    exprs = []
    for c, m, mu, s in zip(stats.numeric, stats.medians, stats.means, stats.stds):
        exprs.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {m!r}D) - {mu!r}D) / {s!r}D")
    for c in stats.categorical:
        for v in stats.categories[c]:
            exprs.append(f"CASE WHEN `{c}` = {_sql_literal(v)} THEN 1.0D ELSE 0.0D END")
    return exprs


def raw_fields(stats: FeatureStats) -> list[Column]:
    """The columns ``__numbers`` and ``__texts``, which hold what ``vectors`` needs of a row."""
    return [F.array(*[F.col(c).cast("double") for c in stats.numeric]).cast("array<double>").alias("__numbers"),
            F.array(*[F.col(c).cast("string") for c in stats.categorical]).cast("array<string>").alias("__texts")]


def vectors(stats: FeatureStats, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The feature vectors of rows with ``raw_fields``, equal to those of ``slot_expressions``."""
    numbers, texts = pc.list_flatten(rows["__numbers"]), pc.list_flatten(rows["__texts"])
    out, place = np.zeros((len(rows), stats.width)), len(stats.numeric)
    known = pc.is_valid(numbers).to_numpy(zero_copy_only=False).reshape(len(rows), place)
    given = pc.fill_null(numbers, 0.0).to_numpy(zero_copy_only=False).reshape(len(rows), place)
    out[:, :place] = (np.where(known, given, stats.medians) - stats.means) / stats.stds
    for i, c in enumerate(stats.categorical):
        column = texts.take(pa.array(np.arange(i, len(texts), len(stats.categorical))))
        slot = pc.fill_null(pc.index_in(column, pa.array(stats.categories[c], column.type)), -1).to_numpy(zero_copy_only=False)
        found = np.flatnonzero(slot >= 0)
        out[found, place + slot[found]] = 1.0
        place += len(stats.categories[c])
    return out


def preprocessing_stages(stats: FeatureStats, features_col: str = "features") -> list:
    """SQLTransformer + VectorAssembler that turn raw fields into the feature vector."""
    exprs = slot_expressions(stats)
    names = [f"__slot{i}" for i in range(len(exprs))]
    select = ", ".join(f"{e} AS {n}" for e, n in zip(exprs, names))
    prep = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
    assemble = VectorAssembler(inputCols=names, outputCol=features_col, handleInvalid="keep")
    return [prep, assemble]


def preprocessing_model(stats: FeatureStats, features_col: str = "features") -> PipelineModel:
    return PipelineModel(stages=preprocessing_stages(stats, features_col))
