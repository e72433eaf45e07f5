"""Portable linear scoring from published specs.

A spec holds the preprocessing constants (imputation medians, scaling means
and deviations, one-hot category lists) and a linear model on the log1p
scale. Specs are a small, size-checked table; they are read once and turned
into literal Column expressions, so scoring any number of listings under any
spec is a single projection: no join, no shuffle, no Python per row.

Feature vector: for each numeric i, ``(v - mean_i) / s_i`` with ``v`` the value
or the median when null and ``s_i`` the deviation (1 when it is 0); then for
each category block, one slot per listed value, 1 on an exact match.
Score: ``max(expm1(intercept + w . x), 0)``; a NaN stays NaN.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SPECS = 10_000


@dataclass(frozen=True)
class Spec:
    spec_id: int
    trained_on: str | None
    target: str
    numeric: tuple[str, ...]
    impute_median: tuple[float, ...]
    scale_mean: tuple[float, ...]
    scale_std: tuple[float, ...]
    categories: tuple[tuple[str, tuple[str, ...]], ...]
    intercept: float
    weights: tuple[float, ...]
    band_p10: float | None = None
    band_p90: float | None = None

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for _, v in self.categories)

    @property
    def has_band(self) -> bool:
        return self.band_p10 is not None and self.band_p90 is not None


def load_specs(model_specs: DataFrame, max_specs: int = MAX_SPECS) -> list[Spec]:
    """Read the spec table to the driver after checking that it is small."""
    n = model_specs.limit(max_specs + 1).count()
    if n > max_specs:
        raise ValueError(f"more than {max_specs} model specs; score them in groups")
    out = []
    for r in model_specs.orderBy("spec_id").collect():
        cats = tuple((c["feature"], tuple(c["values"] or ())) for c in (r["categories"] or ()))
        spec = Spec(int(r["spec_id"]), r["trained_on"], r["target"], tuple(r["numeric"]),
                    tuple(float(x) for x in r["impute_median"]), tuple(float(x) for x in r["scale_mean"]),
                    tuple(float(x) for x in r["scale_std"]), cats, float(r["intercept"]),
                    tuple(float(x) for x in r["weights"]),
                    r["band_p10"] if "band_p10" in r else None, r["band_p90"] if "band_p90" in r else None)
        if len(spec.weights) != spec.width:
            raise ValueError(f"spec {spec.spec_id}: {len(spec.weights)} weights for {spec.width} slots")
        out.append(spec)
    return out


def latest_by_target(specs: list[Spec]) -> dict[str, Spec]:
    """Per target, the spec with the latest ``trained_on`` (ties: highest spec_id)."""
    best: dict[str, Spec] = {}
    for s in specs:
        cur = best.get(s.target)
        if cur is None or ((s.trained_on or ""), s.spec_id) > ((cur.trained_on or ""), cur.spec_id):
            best[s.target] = s
    return best


def scaled_numerics(spec: Spec) -> list[Column]:
    out = []
    for name, med, mean, std in zip(spec.numeric, spec.impute_median, spec.scale_mean, spec.scale_std):
        v = F.coalesce(F.col(name).cast("double"), F.lit(med))
        out.append((v - F.lit(mean)) / F.lit(std if std != 0 else 1.0))
    return out


def one_hot_slots(spec: Spec) -> list[Column]:
    out = []
    for feature, values in spec.categories:
        for value in values:
            out.append(F.when(F.col(feature) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0)))
    return out


def feature_vector(spec: Spec) -> Column:
    """array<double> feature vector of the current row under ``spec``."""
    return F.array(*(scaled_numerics(spec) + one_hot_slots(spec)))


def log_score(spec: Spec) -> Column:
    """intercept + w . x, with each one-hot block folded into one lookup."""
    total = F.lit(spec.intercept)
    k = len(spec.numeric)
    for w, x in zip(spec.weights[:k], scaled_numerics(spec)):
        total = total + F.lit(w) * x
    j = k
    for feature, values in spec.categories:
        per_value: dict[str, float] = {}
        for value in values:
            per_value[value] = per_value.get(value, 0.0) + spec.weights[j]
            j += 1
        if per_value:
            lookup = F.create_map(*[x for v, w in per_value.items() for x in (F.lit(v), F.lit(w))])
            total = total + F.coalesce(lookup[F.col(feature)], F.lit(0.0))
    return total


def floor_zero(c: Column) -> Column:
    """Negative values become 0; null and NaN pass through."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def score(spec: Spec) -> Column:
    """Raw-scale score of the current row under ``spec``."""
    return floor_zero(F.expm1(log_score(spec)))


def score_by_spec_id(specs: list[Spec], spec_id: Column) -> Column:
    """Score under the spec whose id is in ``spec_id`` (null for an unknown id)."""
    expr = None
    for s in specs:
        expr = (F.when(spec_id == s.spec_id, score(s)) if expr is None
                else expr.when(spec_id == s.spec_id, score(s)))
    return expr if expr is not None else F.lit(None).cast("double")


def band(point: Column, p10: float, p90: float) -> tuple[Column, Column]:
    """Rounded 80% band around a rounded point: low floored at 0."""
    lp = F.log1p(point)
    low = F.round(floor_zero(F.expm1(lp + F.lit(p10))), 2)
    high = F.round(F.expm1(lp + F.lit(p90)), 2)
    return low, high


def specs_frame(spark, specs: list[Spec]) -> DataFrame:
    """The spec ids, targets and band offsets as a small DataFrame."""
    return spark.createDataFrame(
        [(s.spec_id, s.target, s.trained_on, s.band_p10, s.band_p90) for s in specs],
        "spec_id bigint, target string, trained_on string, band_p10 double, band_p90 double")
