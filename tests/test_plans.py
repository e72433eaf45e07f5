"""Physical plans: parsing and spec scoring stay in the JVM, filters reach the scan."""

from __future__ import annotations

from resale_analytics.operators import cleaning
from resale_analytics.plans import cleaning as clean_jobs
from resale_analytics.plans import serving
from resale_analytics.sources import snapshots, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_funnel_runs_without_python(spark, tables_small):
    stacked = snapshots.stack_snapshots(tables.listing_rows(spark, tables_small),
                                        tables.snapshot_files(spark, tables_small), "sold", with_seq=False)
    plan = _plan(cleaning.clean(stacked))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_spec_scoring_is_a_projection(spark, tables_small):
    plan = _plan(serving.score_listings_with_specs(spark, tables_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Exchange" not in plan  # no shuffle: specs are literals, not a joined table


def test_snapshot_filter_reaches_the_scan(spark, tables_small):
    files = tables.snapshot_files(spark, tables_small)
    stacked = snapshots.bind_by_header(tables.listing_rows(spark, tables_small),
                                       files.where(files.mode == "sold").select("file_name", "mode", "snapshot", "header"))
    plan = _plan(stacked)
    assert "PushedFilters: [IsNotNull(mode), EqualTo(mode,sold)" in plan or "EqualTo(mode,sold)" in plan


def test_parsers_read_only_their_columns(spark, tables_small):
    plan = _plan(clean_jobs.parse_price_fields(spark, tables_small))
    assert "ReadSchema: struct<row_id:bigint,price:string,shipping:string>" in plan


def test_no_window_over_row_level_data(spark, tables_small):
    from resale_analytics.operators import splitting
    dedup = _plan(clean_jobs.dedup_first_sighting(spark, tables_small))
    assert "ObjectHashAggregate" in dedup or "HashAggregate" in dedup
    rows = clean_jobs.target_rows(spark, tables_small)
    split = splitting.holdout_split(rows)
    split.count()
    text = split._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in text.splitlines() if "Window " in line]
    assert windows  # the rank's offsets are a running sum ...
    assert all("__n" in line for line in windows)  # ... over one count per range partition
