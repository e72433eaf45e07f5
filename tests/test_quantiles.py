"""Exact quantiles over ranges of values, against numpy and Spark's own percentile."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from resale_analytics.operators.ranking import exact_quantiles

WANTED = (0.0, 0.1, 0.5, 0.9, 1.0)


def test_groups_with_ties_nulls_and_single_rows(spark):
    rng = np.random.default_rng(8)
    rows = [("many", float(v)) for v in rng.normal(size=3000)]
    rows += [("ties", float(v)) for v in rng.choice([0.0, 0.0, 0.0, 1.5, -2.0], 900)]
    rows += [(None, float(v)) for v in rng.integers(0, 40, 77)] + [("one", 4.25), ("none", None), ("many", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r["g"]: r for r in exact_quantiles(df, "v", WANTED, ["g"]).collect()}
    assert set(found) == {"many", "ties", None, "one", "none"}
    assert found["none"]["rows"] == 1 and found["none"]["quantiles"] is None
    assert found["many"]["rows"] == 3001
    for g in ("many", "ties", None, "one"):
        want = np.quantile([v for group, v in rows if group == g and v is not None], WANTED)
        assert found[g]["quantiles"] == pytest.approx(list(want), abs=1e-12)


def test_whole_tables(spark):
    df = spark.range(20_000).select(F.sin(F.col("id") % 7001).alias("v"))
    own = exact_quantiles(df, "v", WANTED).first()
    assert own["rows"] == 20_000
    assert own["quantiles"] == pytest.approx(df.agg(F.percentile("v", F.array(*map(F.lit, WANTED)))).first()[0], abs=1e-12)
    nothing = exact_quantiles(df.limit(0), "v", WANTED).first()
    assert nothing["rows"] == 0 and nothing["quantiles"] is None
