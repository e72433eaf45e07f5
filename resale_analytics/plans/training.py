"""Training jobs: splits, resampling, model fits, sweeps, tuning and bands.

Per target the rows with a known label are split 80/20 (exact test size,
seeded); samplers touch only the training split; every model sees only
training rows, so no test row reaches a fit or the tuning. The split of each
(session, folder, target) is computed once and kept as a written table under
the shared work folder.
"""

from __future__ import annotations

import json
import time
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from .. import vocab
from ..functions.text import model_family
from ..operators import estimators as est
from ..operators import evaluation as ev
from ..operators import features as feat
from ..operators import fit_runs
from ..operators import resampling as rs
from ..operators import splitting as spl
from ..operators.ranking import exact_quantiles
from .cleaning import clean_snapshots, listings_version, rows_with_label

SAMPLERS = ["none", "random_over", "smotenc", "gaussian_jitter"]
QUICK_SAMPLERS = ["none", "random_over"]

_SPLITS: dict[tuple[str, str, str], str] = {}


def target_rows(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    return rows_with_label(clean_snapshots(spark, folder), target)


def split_rows(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Target rows with their ``split`` column, written again when listings were added."""
    key = (spark.sparkContext.applicationId, folder, listings_version(spark, folder), target)
    if key not in _SPLITS:
        rows = target_rows(spark, folder, target)
        split = spl.holdout_split(rows)
        path = sess.work_path(spark, f"split_{target}")
        rows.join(split, "row_id").write.mode("errorifexists").parquet(path)
        _SPLITS[key] = path
    return spark.read.parquet(_SPLITS[key])


def train_test(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, DataFrame]:
    rows = split_rows(spark, folder, target)
    return (rows.where(F.col("split") == "train").drop("split"),
            rows.where(F.col("split") == "test").drop("split"))


def holdout_split(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """(row_id, split) with exactly ceil(0.2 n) test rows, seed 42."""
    return split_rows(spark, folder, target).select("row_id", "split")


def kfold_assign(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Three contiguous near-equal folds over the training rows in row_id order."""
    train, _ = train_test(spark, folder, target)
    return spl.kfold_assign(train)


def target_bins(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Equal-width target bins with tiny bins merged into their nearest neighbour."""
    return rs.assign_bins(target_rows(spark, folder, target)).select("row_id", "raw_bin", "bin")


def balance_quota(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Rows and wanted size of each bin under capped partial balancing (factor 3)."""
    binned = rs.assign_bins(target_rows(spark, folder, target))
    return rs.quota_frame(spark, rs.bin_quotas(binned))


RESAMPLED_COLUMNS = ["source_row_id", "bin", "is_synthetic"] + vocab.FEATURES + ["label"]


def resample(rows: DataFrame, sampler: str, seed: int = vocab.SEED) -> DataFrame:
    """Training rows after one named sampler; ``none`` is the identity."""
    if sampler == "none":
        return rows.select(F.col("row_id").alias("source_row_id"), F.lit(None).cast("int").alias("bin"),
                           F.lit(False).alias("is_synthetic"), *vocab.FEATURES, "label")
    binned = rs.assign_bins(rows)
    quotas = rs.bin_quotas(binned)
    if sampler == "random_over":
        return rs.random_oversample(binned, quotas, vocab.FEATURES, seed=seed).select(*RESAMPLED_COLUMNS)
    if sampler == "gaussian_jitter":
        over = rs.random_oversample(binned, quotas, vocab.FEATURES, seed=seed, with_draw_id=True)
        return rs.gaussian_jitter(over, rows, vocab.NUMERIC, seed=seed).select(*RESAMPLED_COLUMNS)
    if sampler == "smotenc":
        from ..operators.neighbors import smote_regression
        out = smote_regression(binned, quotas, vocab.NUMERIC, vocab.CATEGORICAL, seed=seed)
        return out.withColumnRenamed("seed_row_id", "source_row_id").select(*RESAMPLED_COLUMNS)
    raise ValueError(f"unknown sampler {sampler!r}")


def random_oversample(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """All target rows plus same-bin copies until every bin meets its quota exactly."""
    return resample(target_rows(spark, folder, target), "random_over")


def gaussian_jitter(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Random oversampling with Gaussian noise on the copies' numerics and label."""
    out = resample(target_rows(spark, folder, target), "gaussian_jitter")
    return out.select("source_row_id", "bin", "is_synthetic", *vocab.CATEGORICAL,
                      *[F.col(c).cast("double").alias(c) for c in vocab.NUMERIC], "label")


def smote_regression(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Synthetic rows for rare bins interpolated between a row and a near same-bin neighbour."""
    from ..operators.neighbors import smote_regression as smote
    rows = target_rows(spark, folder, target)
    binned = rs.assign_bins(rows)
    return smote(binned, rs.bin_quotas(binned), vocab.NUMERIC, vocab.CATEGORICAL)


def fit_feature_stats(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Preprocessing constants fitted on all rows with a known target."""
    return feat.stats_frame(spark, feat.fit_feature_stats(target_rows(spark, folder, target)))


def fit_and_predict(spark: SparkSession, folder: str, model: str, target: str = vocab.TARGET_PRICE,
                    params: dict[str, Any] | None = None) -> DataFrame:
    """Fit ``model`` on the training split and predict the test split (unclipped)."""
    train, test = train_test(spark, folder, target)
    fitted = est.fit_model(train, model, params)
    return est.predict(fitted, test, ["row_id", "label"])


def fit_ridge(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Ridge regression (alpha 1) on the log1p target: test-row predictions."""
    return fit_and_predict(spark, folder, "ridge", target)


def fit_random_forest(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Random forest of 300 trees on the log1p target: test-row predictions."""
    return fit_and_predict(spark, folder, "random_forest", target)


def fit_gbt_histogram(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Boosted trees, 100 rounds at rate 0.1: test-row predictions."""
    return fit_and_predict(spark, folder, "gbt_histogram", target)


def fit_gbt_subsampled(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Boosted trees with 90% row and feature subsampling, 600 rounds: test-row predictions."""
    return fit_and_predict(spark, folder, "gbt_subsampled", target)


def fit_gbt_wide(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Boosted trees with up to 63 leaves, 600 rounds: test-row predictions."""
    return fit_and_predict(spark, folder, "gbt_wide", target)


def fit_gbt_deep(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Boosted depth-8 trees, 800 rounds: test-row predictions."""
    return fit_and_predict(spark, folder, "gbt_deep", target)


def fit_mlp_regressor(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Feed-forward network with early stopping: test-row predictions."""
    return fit_and_predict(spark, folder, "mlp_regressor", target)


def test_metrics(model, test: DataFrame) -> dict[str, float]:
    row = ev.regression_metrics(est.predict(model, test, ["label"]), "label", "prediction").collect()[0]
    return {k: row[k] for k in ("rmse", "mae", "r2")}


def trial_metrics(train: DataFrame, test: DataFrame, model: str, params: dict[str, Any] | None = None,
                  stats: feat.FeatureStats | None = None) -> dict[str, float]:
    """Test metrics of a model that isn't kept: what it broadcast is freed, or many trials would fill the driver."""
    fitted = est.fit_model(train, model, params, stats=stats)
    try:
        return test_metrics(fitted, test)
    finally:
        if hasattr(fitted, "release"):
            fitted.release()


_SWEEPS: dict[tuple, list[dict]] = {}
_TUNINGS: dict[tuple, tuple] = {}


def sweep_target(spark: SparkSession, folder: str, target: str, quick: bool = False,
                 samplers: list[str] | None = None, models: list[str] | None = None,
                 record: str | None = None) -> list[dict]:
    """Fit every sampler x model on the training split; metrics on the test split.

    One sweep per session, folder, target and grid is run; later callers (the
    winner, the pivot, tuning, training) reuse its table. ``record`` is a
    shared folder that keeps finished fits for a later session: a sweep that
    was stopped goes on where it ended, unless the listings or settings changed.
    """
    key = (spark.sparkContext.applicationId, folder, listings_version(spark, folder), target, quick, tuple(samplers or ()), tuple(models or ()))
    if key not in _SWEEPS:
        samplers = samplers or (QUICK_SAMPLERS if quick else SAMPLERS)
        models = models or (est.QUICK_MODELS if quick else est.MODEL_ORDER)
        train, test = train_test(spark, folder, target)
        _SWEEPS[key] = compare_models(train, test, samplers, models, record or sess.work_path(spark, "finished_fits"),
                                      f"{listings_version(spark, folder)} {target}")
        for r in _SWEEPS[key]:
            r["target"] = target
    return [dict(r) for r in _SWEEPS[key]]


def compare_models(train: DataFrame, test: DataFrame, samplers: list[str], models: list[str], record: str,
                   data: str) -> list[dict]:
    """Test metrics, time and training rows of every sampler x model, samplers outermost.

    ``data`` names the rows, so that figures in ``record`` are used for the same ones only.
    """
    spark, found = train.sparkSession, []
    names = {(s, m): f"{data} {s} {m} {json.dumps(est.DEFAULTS[m], sort_keys=True)}" for s in samplers for m in models}
    done = fit_runs.finished_fits(spark, record)
    for sampler in samplers:
        if any(names[sampler, m] not in done for m in models):
            path = sess.work_path(spark, f"resampled_{sampler}")
            resample(train, sampler).withColumnRenamed("source_row_id", "row_id").write.parquet(path)
            rows = spark.read.parquet(path)
            n_rows = rows.count()

        def fit(model: str) -> dict[str, Any]:
            began = time.perf_counter()
            metrics = trial_metrics(rows, test, model)
            return {**metrics, "fit_seconds": round(time.perf_counter() - began, 2), "train_rows": n_rows}

        fits = {names[sampler, m]: partial(fit, m) for m in models}
        for model, figures in zip(models, fit_runs.run_fits(spark, fits, record).values()):
            found.append({"sampling": sampler, "model": model, "seq": len(found) + 1, **figures})
    return found


SWEEP_SCHEMA = ("target string, sampling string, model string, seq int, rmse double, mae double, r2 double, "
                "fit_seconds double, train_rows bigint")


def model_sweep(spark: SparkSession, folder: str, quick: bool = False, record: str | None = None) -> DataFrame:
    """Every sampler x model per target with test RMSE, MAE, R^2, fit time and training rows.

    The full sweep has 56 fits and takes hours; give it a ``record`` folder, so that it can be stopped.
    """
    rows = []
    for target in vocab.TARGETS:
        rows += sweep_target(spark, folder, target, quick, record=record)
    df = spark.createDataFrame([tuple(r[k] for k in ("target", "sampling", "model", "seq", "rmse", "mae", "r2",
                                                     "fit_seconds", "train_rows")) for r in rows], SWEEP_SCHEMA)
    path = sess.work_path(spark, "model_sweep")
    df.write.mode("errorifexists").partitionBy("target").option("header", True).csv(path)
    return df


def model_sweep_quick(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep in quick mode: ridge and gbt_histogram under none and random_over."""
    return model_sweep(spark, folder, quick=True)


def winners(sweep: DataFrame) -> DataFrame:
    """Per target the entry with the lowest rmse; the earlier seq wins a tie."""
    best = F.min_by(F.struct("sampling", "model", "seq", "rmse"), F.struct("rmse", "seq"))
    return sweep.groupBy("target").agg(best.alias("w")).select("target", "w.sampling", "w.model", "w.seq", "w.rmse")


def rmse_table(sweep: DataFrame, target: str) -> DataFrame:
    """Model x sampler RMSE, models ordered by their best value, largest first."""
    piv = sweep.where(F.col("target") == target).groupBy("model").pivot("sampling", SAMPLERS).agg(F.first("rmse"))
    best = F.least(*[F.col(s) for s in SAMPLERS])
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(best.desc_nulls_last(), F.col("model")))
    return piv.select("model", rank.cast("int").alias("rank"), *SAMPLERS).orderBy("rank")


def select_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, the quick-sweep entry with the lowest test RMSE."""
    return winners(model_sweep(spark, folder, quick=True))


def rmse_pivot(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Model by sampler RMSE table of the quick sweep for one target."""
    return rmse_table(model_sweep(spark, folder, quick=True), target)


def tune(spark: SparkSession, train: DataFrame, model: str, sampler: str, n_settings: int,
         seed: int = vocab.SEED, cache_key: tuple | None = None) -> tuple[list[dict], dict[str, Any], DataFrame, Any]:
    """Random search scored by mean 3-fold RMSE over the resampled training rows.

    Returns every setting's result, the chosen setting, the resampled rows,
    and the model refitted on all of them with that setting.
    """
    if cache_key is not None:
        key = (spark.sparkContext.applicationId, listings_version(spark, cache_key[0]), *cache_key, model, sampler, n_settings, seed)
        if key not in _TUNINGS:
            _TUNINGS[key] = _run_tuning(spark, train, model, sampler, n_settings, seed)
        results, params, path, refit = _TUNINGS[key]
    else:
        results, params, path, refit = _run_tuning(spark, train, model, sampler, n_settings, seed)
    return [dict(r) for r in results], dict(params), spark.read.parquet(path), refit


def with_folds(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with the ``fold`` of their training row, written once for all fits that read them."""
    path = sess.work_path(rows.sparkSession, "folds")
    rows.join(spl.kfold_assign(train), "row_id").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _run_tuning(spark: SparkSession, train: DataFrame, model: str, sampler: str, n_settings: int,
                seed: int) -> tuple[list[dict], dict[str, Any], str, Any]:
    path = sess.work_path(spark, f"tune_{model}_{sampler}")
    resample(train, sampler).withColumnRenamed("source_row_id", "row_id").write.parquet(path)
    # Copies and synthetic rows are in the fold of their source row, so no fold is tested on what it was fitted on.
    rows = with_folds(spark.read.parquet(path), train)
    settings = est.draw_settings(model, n_settings, seed)
    stats = [feat.fit_feature_stats(rows.where(F.col("fold") != fold)) for fold in range(3)]  # the same for all settings

    def score(params: dict[str, Any], fold: int) -> dict[str, Any]:
        return trial_metrics(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold), model, params, stats[fold])

    fits = {f"{i} {fold}": partial(score, params, fold) for i, params in enumerate(settings, start=1) for fold in range(3)}
    scores = fit_runs.run_fits(spark, fits, sess.work_path(spark, "finished_fits"))
    results = [{"setting_no": i, "params": json.dumps(params, sort_keys=True),
                "cv_rmse": sum(scores[f"{i} {fold}"]["rmse"] for fold in range(3)) / 3}
               for i, params in enumerate(settings, start=1)]
    best = min(results, key=lambda r: (r["cv_rmse"], r["setting_no"]))
    for r in results:
        r["chosen"] = r is best
    chosen = settings[best["setting_no"] - 1]
    return results, chosen, path, est.fit_model(rows, model, chosen)


def tune_winner(spark: SparkSession, folder: str, quick: bool = True) -> DataFrame:
    """Random search over the winner's grid per target (5 settings in quick mode, else 30).

    The model refitted with the chosen setting is saved, one for each target.
    """
    path = sess.work_path(spark, "tuned_winners")
    out = []
    for w in select_winner(spark, folder).collect():
        train, _ = train_test(spark, folder, w["target"])
        results, _, _, refit = tune(spark, train, w["model"], w["sampling"], 5 if quick else 30,
                                    cache_key=(folder, w["target"]))
        refit.save(f"{path}/{w['target']}")
        out += [(w["target"], r["setting_no"], r["params"], r["cv_rmse"], r["chosen"]) for r in results]
    return spark.createDataFrame(out, "target string, setting_no int, params string, cv_rmse double, chosen boolean")


def oof_frame(train: DataFrame, model: str, params: dict[str, Any] | None) -> DataFrame:
    """Out-of-fold predictions over the unresampled training rows, three contiguous folds."""
    rows = with_folds(train, train)
    parts = []
    for f in range(3):
        fitted = est.fit_model(rows.where(F.col("fold") != f), model, params)
        parts.append(est.predict(fitted, rows.where(F.col("fold") == f), ["row_id", "fold", "label"])
                     .withColumnRenamed("prediction", "oof"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oof_predictions(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE,
                    model: str | None = None, params: dict[str, Any] | None = None) -> DataFrame:
    """Every unresampled training row predicted by the final model's settings fitted on the other two folds.

    Without an explicit ``model`` the settings are those chosen by the (quick)
    training run of this session: winner model and kept parameters.
    """
    train, _ = train_test(spark, folder, target)
    if model is None:
        summary = [s for s in trained_bundle(spark, folder)[1] if s["target"] == target][0]
        model, params = summary["model"], summary.get("params") or None
    return oof_frame(train, model, params)


def stand_in_oof(rows: DataFrame) -> DataFrame:
    """Out-of-fold stand-in predictions: the median label of the same model in the other folds.

    Each row is counted once for each of the two folds it does not belong to,
    so per (fold, model) medians come from one partial-aggregated groupBy over
    twice the rows; a model without rows there falls back to the other folds'
    overall median.
    """
    folds = spl.kfold_assign(rows)
    labelled = rows.join(folds, "row_id")
    others = labelled.select("model", "label", F.explode(
        F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda f: f != F.col("fold"))).alias("for_fold"))
    by_model = others.groupBy("for_fold", F.col("model").alias("of")).agg(F.median("label").alias("m_model"))
    overall = others.groupBy("for_fold").agg(F.median("label").alias("m_all"))
    return (labelled.join(F.broadcast(by_model), (F.col("fold") == F.col("for_fold")) & (F.col("model") == F.col("of")), "left")
            .drop("for_fold")
            .join(F.broadcast(overall), F.col("fold") == F.col("for_fold"), "left")
            .select("row_id", "fold", "model", "label", F.coalesce("m_model", "m_all").alias("oof")))


def band_calibration(spark: SparkSession, folder: str, approx_accuracy: int | None = None) -> DataFrame:
    """80% band offsets from stand-in out-of-fold predictions, with their coverage, per target."""
    parts = []
    for target in vocab.TARGETS:
        oof = stand_in_oof(target_rows(spark, folder, target)).persist()
        offs = ev.band_offsets(oof, "label", "oof", approx_accuracy=approx_accuracy).collect()[0]
        # low <= label <= high is the same as p10 <= residual <= p90 (expm1 and
        # log1p are increasing); comparing residuals is exact at the band edges.
        r = ev.log_residual(F.col("label"), F.col("oof"))
        inside = ((r >= F.lit(offs["p10"])) & (r <= F.lit(offs["p90"]))).cast("int")
        cov = oof.agg(F.avg(inside).alias("c")).collect()[0]["c"]
        parts.append((target, offs["rows"], offs["p10"], offs["p90"], cov))
        oof.unpersist()
    return spark.createDataFrame(parts, "target string, rows bigint, p10 double, p90 double, coverage double")


def band_calibration_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Band offsets and coverage per phone family, beside the coverage of the target's one global band.

    A global coverage far below 0.8 means that the one band is too narrow for the family.
    """
    residuals = None
    for target in vocab.TARGETS:
        own = stand_in_oof(target_rows(spark, folder, target)).select(
            F.lit(target).alias("target"), model_family(F.col("model")).alias("family"),
            ev.log_residual(F.col("label"), F.col("oof")).alias("r"))
        residuals = own if residuals is None else residuals.unionByName(own)
    path = sess.work_path(spark, "band_residuals")
    residuals.write.mode("errorifexists").parquet(path)
    return family_bands(spark.read.parquet(path))


def family_bands(residuals: DataFrame, slack: float = 1e-9) -> DataFrame:
    """Bands of residuals (target, family, r) per family. Differences up to ``slack`` count as equal."""
    overall = exact_quantiles(residuals, "r", vocab.BAND_QUANTILES, ["target"]).select("target", F.col("quantiles").alias("all"))
    own = exact_quantiles(residuals, "r", vocab.BAND_QUANTILES, ["target", "family"]).withColumnRenamed("quantiles", "own")
    inside = lambda q: F.avg(F.col("r").between(q[0] - slack, q[1] + slack).cast("int"))
    return (residuals.join(own.join(overall, "target"), ["target", "family"])
            .groupBy("target", "family").agg(
                F.first("rows").alias("rows"), F.first("own")[0].alias("p10"), F.first("own")[1].alias("p90"),
                inside(F.col("own")).alias("coverage"), inside(F.col("all")).alias("global_coverage")))


def approx_band_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Band offsets from approximate residual percentiles (rank error within 0.1%)."""
    return band_calibration(spark, folder, approx_accuracy=100_000)


def train_one(spark: SparkSession, folder: str, target: str, quick: bool = True) -> tuple[dict, Any, list[dict]]:
    """Split, sweep, pick, tune, compare with the default, calibrate the band, per-family errors."""
    train, test = train_test(spark, folder, target)
    sweep = sweep_target(spark, folder, target, quick)
    best = min(sweep, key=lambda r: (r["rmse"], r["seq"]))
    results, params, resampled, tuned = tune(spark, train, best["model"], best["sampling"], 5 if quick else 30,
                                             cache_key=(folder, target))
    default = est.fit_model(resampled, best["model"])
    tuned_m, default_m = test_metrics(tuned, test), test_metrics(default, test)
    keep_tuned = tuned_m["rmse"] <= default_m["rmse"]
    final, final_params, metrics = (tuned, params, tuned_m) if keep_tuned else (default, {}, default_m)
    oof = oof_frame(train, best["model"], final_params)
    offs = ev.band_offsets(oof, "label", "oof").collect()[0]
    pred = est.predict(final, test, ["label", "model"])
    low, high = ev.apply_band(F.col("prediction"), F.lit(offs["p10"]), F.lit(offs["p90"]))
    coverage = pred.agg(F.avg(ev.covered(F.col("label"), low, high)).alias("c")).collect()[0]["c"]
    n_train, n_test = train.count(), test.count()
    summary = {
        "target": target, "model": best["model"], "sampling": best["sampling"], "tuned": keep_tuned,
        "rmse": round(metrics["rmse"], 4), "mae": round(metrics["mae"], 4),
        "r2": round(metrics["r2"], 4) if metrics["r2"] is not None else None,
        "band_p10": round(offs["p10"], 4), "band_p90": round(offs["p90"], 4),
        "coverage": round(coverage, 3), "train_rows": n_train, "test_rows": n_test,
        "default_rmse": default_m["rmse"], "tuned_rmse": tuned_m["rmse"], "params": final_params,
        "tuning": results,
    }
    return summary, final, sweep


TRAIN_SCHEMA = ("target string, model string, sampling string, tuned boolean, rmse double, mae double, "
                "r2 double, band_p10 double, band_p90 double, coverage double, train_rows bigint, test_rows bigint")


def train_bundle(spark: SparkSession, folder: str, quick: bool = True, out_path: str | None = None) -> tuple[str, list[dict], dict]:
    """Train both targets; save one model per target, metadata, sweep and per-family tables.

    Returns the folder, a summary of each target, and the fitted models.
    """
    from ..sources import bundle
    path = out_path or sess.work_path(spark, "train_targets")
    summaries, models, sweeps = [], {}, []
    for target in vocab.TARGETS:
        summary, model, sweep = train_one(spark, folder, target, quick)
        summaries.append(summary)
        models[target] = model
        sweeps += sweep
        _, test = train_test(spark, folder, target)
        fam = ev.mae_by_family(est.predict(model, test, ["label", "model"]), "model", "label", "prediction")
        fam.write.mode("errorifexists").parquet(f"{path}/reports/mae_by_family/target={target}")
    meta = bundle.metadata(folder, summaries, spark)
    for target, model in models.items():
        st = model.feature_stats
        meta["targets"][target]["prep"] = {"numeric": st.numeric, "impute_median": st.medians,
                                           "scale_mean": st.means, "scale_std": st.stds,
                                           "categorical": st.categorical, "categories": st.categories}
        linear = est.linear_weights(model)
        if linear is not None:
            meta["targets"][target]["linear"] = {"intercept": linear[0], "weights": linear[1]}
    bundle.save_bundle(models, meta, f"{path}/bundle")
    spark.createDataFrame([tuple(r[k] for k in ("target", "sampling", "model", "seq", "rmse", "mae", "r2",
                                                "fit_seconds", "train_rows")) for r in sweeps], SWEEP_SCHEMA) \
        .write.mode("errorifexists").partitionBy("target").option("header", True).csv(f"{path}/reports/sweep")
    return path, summaries, models


_BUNDLES: dict[tuple, tuple[str, list[dict], dict]] = {}


def trained_bundle(spark: SparkSession, folder: str, quick: bool = True) -> tuple[str, list[dict], dict]:
    """The bundle of one training run per session, folder and mode."""
    key = (spark.sparkContext.applicationId, folder, listings_version(spark, folder), quick)
    if key not in _BUNDLES:
        _BUNDLES[key] = train_bundle(spark, folder, quick)
    return _BUNDLES[key]


def train_targets(spark: SparkSession, folder: str, quick: bool = True) -> DataFrame:
    """Train price and shipping models end to end and report one summary row per target."""
    _, summaries, _ = trained_bundle(spark, folder, quick)
    cols = [c.split()[0] for c in TRAIN_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(s[c] for c in cols) for s in summaries], TRAIN_SCHEMA)


def tuned_vs_default(spark: SparkSession, folder: str, quick: bool = True) -> DataFrame:
    """Per target, the default and tuned winner's test RMSE and which one is kept."""
    rows = []
    for summary in trained_bundle(spark, folder, quick)[1]:
        rows.append((summary["target"], summary["default_rmse"], summary["tuned_rmse"],
                     "tuned" if summary["tuned"] else "default"))
    return spark.createDataFrame(rows, "target string, default_rmse double, tuned_rmse double, kept string")


def family_of(col: str = "model"):
    return model_family(F.col(col))


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the trained bundle and compare its predictions with the models kept in memory."""
    path, _, models = trained_bundle(spark, folder)
    return compare_saved(clean_snapshots(spark, folder), models, f"{path}/bundle")


def compare_saved(table: DataFrame, models: dict[str, Any], path: str) -> DataFrame:
    """Per saved target, the largest difference over ``table`` between the saved and the given model."""
    from ..sources import bundle
    spark = table.sparkSession
    loaded, _ = bundle.load_bundle(spark, path)
    out = []
    for target, model in loaded.items():
        a = est.predict(model, table, ["row_id"]).withColumnRenamed("prediction", "a")
        b = est.predict(models[target], table, ["row_id"]).withColumnRenamed("prediction", "b")
        diff = a.join(b, "row_id").agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).collect()[0]["d"]
        out.append((target, True, float(diff or 0.0)))
    return spark.createDataFrame(out, "target string, loaded boolean, max_abs_diff double")


def export_serving_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trained bundle for a second scorer, one row per target.

    Each row has the accepted vocabularies, preprocessing constants, band
    offsets and 25 recorded cases to replay. A linear model is given by its
    weights, and a tree ensemble by the Parquet tables under ``trees_path``.
    """
    from ..sources import bundle
    path, _, models = trained_bundle(spark, folder)
    _, meta = bundle.load_bundle(spark, f"{path}/bundle")
    return serving_specs(clean_snapshots(spark, folder), models, meta, sess.work_path(spark, "exported_models"))


def serving_specs(table: DataFrame, models: dict[str, Any], meta: dict, path: str) -> DataFrame:
    """Specs of ``models``, with cases drawn from ``table``; tree tables are written under ``path``."""
    from .serving import sample_rows
    spark = table.sparkSession
    sample = sample_rows(table, vocab.N_PARITY, 0)
    cases, trees = None, {}
    for target, model in models.items():
        expected = F.round(F.greatest("prediction", F.lit(0.0)), 4).alias("expected")
        own = est.predict(model, sample, ["row_id", *vocab.FEATURES]).groupBy(F.lit(target).alias("target")).agg(
            F.sort_array(F.collect_list(F.struct("row_id", *vocab.FEATURES, expected))).alias("parity_cases"))
        cases = own if cases is None else cases.unionByName(own)
        tables = tree_tables(model, f"{path}/{target}/ensemble")
        if tables:
            trees[target] = f"{path}/{target}/trees"
            tables[0].join(tables[1], "tree_id").write.mode("errorifexists").parquet(trees[target])
    vocabularies = {"condition": vocab.CONDITIONS, "model": vocab.MODELS, "carrier_status": vocab.CARRIER_STATUSES,
                    "storage_gb": [str(s) for s in vocab.STORAGES]}
    rows = []
    for i, (target, t) in enumerate(sorted(meta.get("targets", {}).items()), start=1):
        prep = t["prep"]
        cats = [(c, prep["categories"][c]) for c in prep["categorical"]]
        lin = t.get("linear") or {}
        rows.append((i, meta.get("trained_on"), target, prep["numeric"], prep["impute_median"], prep["scale_mean"],
                     prep["scale_std"], cats, lin.get("intercept"), lin.get("weights"),
                     t["band_log_offsets"]["p10"], t["band_log_offsets"]["p90"], t["model"], vocabularies,
                     trees.get(target)))
    specs = spark.createDataFrame(rows, "spec_id bigint, trained_on string, target string, numeric array<string>, "
                                       "impute_median array<double>, scale_mean array<double>, "
                                       "scale_std array<double>, categories array<struct<feature:string, "
                                       "values:array<string>>>, intercept double, weights array<double>, "
                                       "band_p10 double, band_p90 double, model string, "
                                       "vocabularies map<string, array<string>>, trees_path string")
    return specs.join(cases, "target", "left").orderBy("spec_id")


def tree_tables(model: Any, path: str) -> tuple[DataFrame, DataFrame] | None:
    """Nodes and tree weights of a fitted ensemble, None for other models. An MLlib forest is saved under ``path`` first."""
    from ..operators import boosting, forest
    from ..operators import portable_trees as pt
    spark = SparkSession.getActiveSession()
    if isinstance(model, (boosting.BoostedModel, forest.ForestModel)):
        return model.tables(spark)
    for stage in getattr(model, "stages", []):
        if hasattr(stage, "treeWeights"):  # a forest, which predicts the mean of its trees
            stage.save(path)
            nodes, weights = pt.export_trees(spark, path)
            return nodes, weights.withColumn("weight", F.col("weight") / sum(stage.treeWeights))
    return None


def score_portable_trees(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE,
                         model: str = "gbt_histogram") -> DataFrame:
    """Test rows scored from an exported tree ensemble and published constants alone.

    The boosted model is fitted on the training split and given as node and
    weight tables, and the test rows are scored from those tables;
    ``model_score`` is the fitted model's own score, for comparison.
    """
    from ..operators import portable_trees as pt
    train, test = train_test(spark, folder, target)
    fitted = est.fit_model(train, model)
    nodes, weights = tree_tables(fitted, sess.work_path(spark, "exported_trees"))
    portable = pt.score_trees(test, fitted.feature_stats, nodes, weights)
    own = est.predict(fitted, test, ["row_id", "label"]).select(
        "row_id", F.col("label").alias("actual"),
        F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction")).alias("model_score"))
    return portable.join(own, "row_id").select("row_id", "log_score", "score", "model_score", "actual")


def export_tree_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted trees of each target as a node table, which a second scorer reads without the training objects.

    The node table, preprocessing constants and recorded cases of a target
    are written side by side. The cases are replayed from the node table first.
    """
    path, found = sess.work_path(spark, "tree_ensembles"), None
    for target in vocab.TARGETS:
        train, test = train_test(spark, folder, target)
        nodes = publish_trees(est.fit_model(train, "gbt_histogram"), test, f"{path}/{target}")
        own = nodes.select(F.lit(target).alias("target"), "*")
        found = own if found is None else found.union(own)
    return found


def publish_trees(model: Any, rows: DataFrame, path: str) -> DataFrame:
    """Write a boosted model under ``path`` as nodes, constants and cases drawn from ``rows``; returns the nodes.

    Raises an error when the node table doesn't reproduce the model on the cases.
    """
    from ..operators import node_tables
    from .serving import sample_rows
    spark, stats = rows.sparkSession, model.feature_stats
    node_tables.node_table(*tree_tables(model, f"{path}/ensemble")).write.parquet(f"{path}/nodes")
    feat.stats_frame(spark, stats).write.parquet(f"{path}/constants")
    cases = est.predict(model, sample_rows(rows, vocab.N_PARITY, 0), ["row_id", *vocab.FEATURES])
    cases.withColumn("expected", F.greatest("prediction", F.lit(0.0))).drop("prediction").write.parquet(f"{path}/cases")

    nodes, cases = spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/cases")
    vector = F.array(*map(F.expr, feat.slot_expressions(stats)))
    replayed = node_tables.score_ensembles(cases, {0: vector}, nodes.withColumn("spec_id", F.lit(0)), {0: [F.col("expected")]})
    close = F.abs(F.col("score") - F.col("expected")) <= 1e-6 * F.greatest(F.lit(1.0), "expected")
    if replayed.where(~F.coalesce(close, F.lit(False))).count():
        raise ValueError(f"the node table in {path} doesn't reproduce its model")
    return nodes
