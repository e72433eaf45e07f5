"""Error metrics, per-family errors, band offsets and coverage, chart grids.

All are aggregates over a frame of (label, prediction) pairs, so they score
any model, including a published spec or a stand-in predictor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..functions.text import model_family
from .ranking import exact_quantiles


def metric_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """n, rmse, mae, r2 (null when the label has no spread) as aggregate columns."""
    err = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(F.col(label)) * n
    return [
        n.alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(sst != 0, F.lit(1.0) - sse / sst).alias("r2"),
    ]


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """RMSE, MAE and R^2 on the raw scale, optionally per group."""
    rows = df.where(F.col(label).isNotNull())
    if by:
        return rows.groupBy(*by).agg(*metric_aggs(label, prediction))
    return rows.agg(*metric_aggs(label, prediction))


def family_order(families: list[str] = vocab.FAMILIES) -> Column:
    return F.array(*[F.lit(f) for f in families])


def mae_by_family(df: DataFrame, model_col: str = "model", label: str = "label",
                  prediction: str = "prediction", families: list[str] = vocab.FAMILIES) -> DataFrame:
    """Mean absolute error (2 decimals) and count per family, in catalogue order."""
    fam = model_family(F.col(model_col))
    out = (df.where(F.col(label).isNotNull())
           .groupBy(fam.alias("family"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.round(F.avg(F.abs(F.col(prediction) - F.col(label))), 2).alias("mae"))
           .withColumn("ordinal", F.array_position(family_order(families), F.col("family")).cast("int"))
           .where(F.col("ordinal") > 0))
    return out.select("family", "ordinal", "n", "mae").orderBy("ordinal")


def log_residual(label: Column, prediction: Column) -> Column:
    """log1p(label) - log1p(max(prediction, 0))."""
    return F.log1p(label) - F.log1p(F.when(prediction < 0, F.lit(0.0)).otherwise(prediction))


def band_offsets(df: DataFrame, label: str = "label", prediction: str = "oof",
                 quantiles: tuple[float, float] = vocab.BAND_QUANTILES, by: list[str] | None = None,
                 approx_accuracy: int | None = None) -> DataFrame:
    """Low and high quantiles of the log residual (exact, linear interpolation).

    With ``approx_accuracy`` the quantiles come from Spark's approximate
    percentile sketch instead, which saves a sort.
    """
    by = by or []
    residuals = df.select(*by, log_residual(F.col(label), F.col(prediction)).alias("__r"))
    if approx_accuracy:
        found = residuals.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                           F.percentile_approx("__r", list(quantiles), approx_accuracy).alias("quantiles"))
    else:
        found = exact_quantiles(residuals, "__r", quantiles, by)
    return found.select(*by, "rows", F.col("quantiles")[0].alias("p10"), F.col("quantiles")[1].alias("p90"))


def apply_band(prediction: Column, p10: Column, p90: Column) -> tuple[Column, Column]:
    """expm1(log1p(max(pred, 0)) + offset) for each end; the low end is not floored."""
    lp = F.log1p(F.when(prediction < 0, F.lit(0.0)).otherwise(prediction))
    return F.expm1(lp + p10), F.expm1(lp + p90)


def covered(label: Column, low: Column, high: Column) -> Column:
    return ((label >= low) & (label <= high)).cast("int")


def grid_counts(df: DataFrame, actual: str = "actual", prediction: str = "pred", cells: int = 20) -> DataFrame:
    """Counts of (prediction, actual) on a cells x cells grid over the chart axes.

    Log axes from 0.9 min to 1.1 max when every value is positive, else linear
    from 0 to 1.05 max. The axis range is one small aggregate.
    """
    rows = df.where(F.col(actual).isNotNull()).select(
        F.col(actual).cast("double").alias("a"), F.col(prediction).cast("double").alias("p"))
    ext = rows.agg(F.least(F.min("a"), F.min("p")).alias("lo"),
                   F.greatest(F.max("a"), F.max("p")).alias("hi")).collect()[0]
    spark = df.sparkSession
    if ext["lo"] is None:
        return spark.createDataFrame([], "x_cell int, y_cell int, count bigint, log_axes boolean")
    log_axes = ext["lo"] > 0
    if log_axes:
        start, end = math.log(0.9 * ext["lo"]), math.log(1.1 * ext["hi"])

        def pos(c: Column) -> Column:
            return F.log(c)
    else:
        start, end = 0.0, 1.05 * ext["hi"]

        def pos(c: Column) -> Column:
            return c
    span = (end - start) or 1.0

    def cell(c: Column) -> Column:
        raw = F.floor(F.lit(float(cells)) * (pos(c) - F.lit(start)) / F.lit(span))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(cells - 1)).cast("int")

    return (rows.groupBy(cell(F.col("p")).alias("x_cell"), cell(F.col("a")).alias("y_cell"))
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("log_axes", F.lit(log_axes))
            .orderBy("x_cell", "y_cell"))
