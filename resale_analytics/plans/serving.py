"""Scoring jobs: published specs applied to listings, requests and parity cases.

Specs are read once per job (a small, size-checked table) and compiled into
literal expressions; every job below is then a projection or a small
aggregate over the listing or request table, with no join against the specs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from .. import vocab
from ..functions import requests as rq
from ..functions.randomness import uniform
from ..functions.text import model_family
from ..operators import evaluation as ev
from ..operators import node_tables
from ..operators import specs as sp
from ..sources import tables
from .cleaning import clean_snapshots


def _specs(spark: SparkSession, folder: str) -> list[sp.Spec]:
    return sp.load_specs(tables.model_specs(spark, folder))


def _pick(specs: list[sp.Spec], spec_id: int | None, target: str = vocab.TARGET_PRICE) -> sp.Spec:
    if spec_id is not None:
        for s in specs:
            if s.spec_id == spec_id:
                return s
        raise KeyError(f"no spec {spec_id}")
    return sp.latest_by_target(specs)[target]


def vectorize_from_spec(spark: SparkSession, folder: str, spec_id: int | None = None) -> DataFrame:
    """Feature vector of every cleaned listing under one spec (default: latest price spec)."""
    spec = _pick(_specs(spark, folder), spec_id)
    return clean_snapshots(spark, folder).select("row_id", sp.feature_vector(spec).alias("features"))


def scored_listings(table: DataFrame, specs: list[sp.Spec]) -> DataFrame:
    """One row per (listing, spec): the spec's score and the listing's actual target."""
    per_spec = [F.struct(F.lit(s.spec_id).cast("bigint").alias("spec_id"), F.lit(s.target).alias("target"),
                         sp.score(s).alias("score"), F.col(s.target).cast("double").alias("actual"))
                for s in specs]
    return (table.select("row_id", "model", F.explode(F.array(*per_spec)).alias("s"))
            .select("row_id", "model", "s.spec_id", "s.target", "s.score", "s.actual"))


def score_listings_with_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned listing scored under every published spec, beside its actual target."""
    specs = _specs(spark, folder)
    return scored_listings(clean_snapshots(spark, folder), specs).drop("model")


def score_published_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned listing scored under every tree ensemble published as a node table, beside the actual value."""
    specs = _specs(spark, folder)
    found = {s.spec_id: [F.lit(s.target).alias("target"), F.col(s.target).cast("double").alias("actual")] for s in specs}
    scored = node_tables.score_ensembles(clean_snapshots(spark, folder), {s.spec_id: sp.feature_vector(s) for s in specs},
                                         tables.read_table(spark, folder, "tree_nodes"), found)
    return scored.select("row_id", "spec_id", "target", "score", "actual")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec: rows with a known actual, RMSE, MAE and R^2 of its scores."""
    specs = _specs(spark, folder)
    scored = scored_listings(clean_snapshots(spark, folder), specs)
    m = ev.regression_metrics(scored, "actual", "score", by=["spec_id"])
    return (sp.specs_frame(spark, specs).select("spec_id", "target")
            .join(m, "spec_id", "left")
            .select("spec_id", "target", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    "rmse", "mae", "r2")
            .orderBy("spec_id"))


def mae_by_family(spark: SparkSession, folder: str, spec_id: int | None = None) -> DataFrame:
    """Per-family mean absolute error of one spec's scores (default: latest price spec)."""
    spec = _pick(_specs(spark, folder), spec_id)
    scored = scored_listings(clean_snapshots(spark, folder), [spec])
    return ev.mae_by_family(scored, "model", "actual", "score")


def band_backtest_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """How often each banded spec's rounded point and band contain the actual, per family."""
    specs = [s for s in _specs(spark, folder) if s.has_band]
    if not specs:
        return spark.createDataFrame([], "spec_id bigint, family string, n bigint, covered bigint, "
                                         "coverage double, mae double")
    scored = scored_listings(clean_snapshots(spark, folder), specs).where(F.col("actual").isNotNull())
    point = F.round(F.col("score"), 2)
    lows, highs = None, None
    for s in specs:
        lo, hi = sp.band(point, s.band_p10, s.band_p90)
        lows = F.when(F.col("spec_id") == s.spec_id, lo) if lows is None else lows.when(F.col("spec_id") == s.spec_id, lo)
        highs = F.when(F.col("spec_id") == s.spec_id, hi) if highs is None else highs.when(F.col("spec_id") == s.spec_id, hi)
    banded = scored.select("spec_id", model_family(F.col("model")).alias("family"), "actual",
                           point.alias("point"), lows.alias("low"), highs.alias("high"))
    inside = ev.covered(F.col("actual"), F.col("low"), F.col("high"))
    return (banded.groupBy("spec_id", "family")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(inside).cast("bigint").alias("covered"),
                 F.avg(F.abs(F.col("point") - F.col("actual"))).alias("mae"))
            .select("spec_id", "family", "n", "covered", (F.col("covered") / F.col("n")).alias("coverage"), "mae")
            .orderBy("spec_id", "family"))


def pred_vs_actual_grid(spark: SparkSession, folder: str, spec_id: int | None = None) -> DataFrame:
    """Counts of (score, actual) on a 20 x 20 grid over the chart axes for one spec."""
    spec = _pick(_specs(spark, folder), spec_id)
    scored = scored_listings(clean_snapshots(spark, folder), [spec])
    return ev.grid_counts(scored.withColumn("pred", sp.floor_zero(F.col("score"))), "actual", "pred")


def sample_exact(spark: SparkSession, folder: str, n: int = vocab.N_PARITY, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) distinct cleaned listings, each equally likely, fixed by the seed."""
    return sample_rows(clean_snapshots(spark, folder), n, seed)


def sample_rows(table: DataFrame, n: int, seed: int) -> DataFrame:
    """Top-n rows by a keyed uniform number: a distributed top-k, not a driver collect."""
    return (table.withColumn("__u", uniform(seed, "sample", F.col("row_id")))
            .orderBy("__u", "row_id").limit(n).drop("__u"))


def record_parity_cases(spark: SparkSession, folder: str, n: int = vocab.N_PARITY, seed: int = 0) -> DataFrame:
    """25 sampled listings with each target's latest-spec score to 4 decimals."""
    latest = sp.latest_by_target(_specs(spark, folder))
    sample = sample_rows(clean_snapshots(spark, folder), n, seed)
    per_target = [F.struct(F.lit(t).alias("target"), F.lit(s.spec_id).cast("bigint").alias("spec_id"),
                           F.round(sp.score(s), 4).alias("expected"))
                  for t, s in sorted(latest.items())]
    return (sample.select("row_id", *vocab.FEATURES, F.explode(F.array(*per_target)).alias("c"))
            .select("row_id", "c.target", "c.spec_id", *vocab.FEATURES, "c.expected")
            .orderBy("row_id", "target"))


def parity_results(cases: DataFrame, specs: list[sp.Spec], tolerance: float = vocab.PARITY_TOLERANCE) -> DataFrame:
    """Per spec: cases, failing cases, largest relative drift and pass/fail."""
    spark = cases.sparkSession
    flat = cases.select("spec_id", "expected", "input.*")
    got = sp.score_by_spec_id(specs, F.col("spec_id"))
    drift = F.abs(F.col("got") - F.col("expected")) / F.greatest(F.col("expected"), F.lit(1.0))
    scored = flat.withColumn("got", got).withColumn("drift", drift)
    fails = F.col("got").isNull() | F.isnan(F.col("got")) | (F.col("drift") > tolerance)
    per_spec = scored.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("cases"), F.sum(fails.cast("int")).cast("bigint").alias("failing"),
        F.max(F.when(~F.isnan(F.col("drift")), F.col("drift"))).alias("max_drift"))
    out = (sp.specs_frame(spark, specs).select("spec_id", "target").join(per_spec, "spec_id", "left")
           .select("spec_id", "target", F.coalesce("cases", F.lit(0).cast("bigint")).alias("cases"),
                   F.coalesce("failing", F.lit(0).cast("bigint")).alias("failing"), "max_drift"))
    return out.withColumn("passed", (F.col("failing") == 0) & (F.col("cases") > 0)).orderBy("spec_id")


def parity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each spec's recorded cases through the portable scorer; pass or fail at 0.5% drift."""
    return parity_results(tables.parity_cases(spark, folder), _specs(spark, folder))


class ParityGateFailed(RuntimeError):
    """Raised when a spec chosen for scoring fails its parity replay."""


def gated_latest_specs(spark: SparkSession, folder: str) -> dict[str, sp.Spec]:
    """Latest spec per target, after checking that each of them passes the parity gate."""
    specs = _specs(spark, folder)
    latest = sp.latest_by_target(specs)
    result = {r["spec_id"]: r["passed"] for r in
              parity_results(tables.parity_cases(spark, folder), list(latest.values())).collect()}
    failed = [s.spec_id for s in latest.values() if not result.get(s.spec_id)]
    if failed:
        raise ParityGateFailed(f"specs {failed} fail the parity gate; scoring stopped")
    return latest


def validate_frame(requests: DataFrame) -> DataFrame:
    """Validated requests: the body is parsed once, then every rule reads the parsed value."""
    parsed = requests.select("request_id", rq.parse_body(F.col("body")).alias("__v"))
    cols = rq.validated(F.col("__v"))
    checked = parsed.select("request_id", cols["valid"].alias("valid"), cols["errors"].alias("errors"),
                            *[cols[n].alias(n) for n in rq.FEATURE_ORDER])
    return checked


def validate_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every request checked against the vocabularies and ranges, with defaults and reasons.

    Rejected requests are also written, with their reasons, apart from the
    accepted ones.
    """
    checked = validate_frame(tables.score_requests(spark, folder))
    path = out_path or sess.work_path(spark, "validate_requests")
    checked.write.mode("errorifexists").parquet(f"{path}/checked")
    written = spark.read.parquet(f"{path}/checked")
    written.where(~F.col("valid")).select("request_id", "errors").write.mode("errorifexists") \
        .parquet(f"{path}/rejected")
    written.where(F.col("valid")).drop("errors").write.mode("errorifexists").parquet(f"{path}/accepted")
    return written


def score_checked(checked: DataFrame, latest: dict[str, sp.Spec],
                  keep: tuple[str, ...] = ("request_id", "valid")) -> DataFrame:
    """Rounded points and 80% bands per target for validated requests; null for rejected ones."""
    cols = [F.col(c) for c in keep]
    for name, target in (("price", vocab.TARGET_PRICE), ("shipping", vocab.TARGET_SHIPPING)):
        spec = latest.get(target)
        if spec is None:
            point = low = high = F.lit(None).cast("double")
        else:
            point = F.when(F.col("valid"), F.round(sp.score(spec), 2))
            if spec.has_band:
                low, high = sp.band(point, spec.band_p10, spec.band_p90)
            else:
                low = high = F.lit(None).cast("double")
        cols += [point.alias(f"predicted_{name}_cad"), low.alias(f"{name}_low_cad"),
                 high.alias(f"{name}_high_cad")]
    price = latest.get(vocab.TARGET_PRICE)
    cols.append(F.lit(price.trained_on if price else None).cast("string").alias("trained_on"))
    return checked.select(*cols)


def score_request_batch(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Validate and score every stored request with the latest specs; rejected ones written apart.

    The validated requests are written once; predictions and rejections are
    both derived from that written table.
    """
    latest = sp.latest_by_target(_specs(spark, folder))
    path = out_path or sess.work_path(spark, "score_request_batch")
    validate_frame(tables.score_requests(spark, folder)).write.mode("errorifexists").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(~F.col("valid")).select("request_id", "errors").write.mode("errorifexists") \
        .parquet(f"{path}/rejected")
    score_checked(checked, latest).write.mode("errorifexists").parquet(f"{path}/predictions")
    return spark.read.parquet(f"{path}/predictions")
