"""The price guide, the appraisal of open offers, the daily refresh and bands per family, against their own rules."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from resale_analytics.plans import cleaning, market, pages, refresh, serving, training
from resale_analytics.sources import tables

from .conftest import data_root


def test_price_guide_lists_every_phone_once(spark, tables_small):
    rows = market.price_guide(spark, tables_small).collect()
    assert len(rows) == len({(r.model, r.storage_gb, r.condition, r.carrier_status) for r in rows}) == 4200
    assert sum(r.sales for r in rows) == cleaning.clean_snapshots(spark, tables_small).count()
    assert all((r.median_price_cad is None) == (r.sales == 0) for r in rows)
    # The same phone asked for as a request gets the same price.
    body = '{"model": "13", "storage_gb": 128, "condition": "Open Box", "carrier_status": "Unlocked"}'
    request = spark.createDataFrame([(1, body)], "request_id bigint, body string")
    latest = serving.gated_latest_specs(spark, tables_small)
    want = serving.score_checked(serving.validate_frame(request), latest).first()
    got = [r for r in rows if (r.model, r.storage_gb, r.condition, r.carrier_status) == ("13", 128, "Open Box", "Unlocked")]
    assert (got[0].predicted_price_cad, got[0].price_high_cad) == (want.predicted_price_cad, want.price_high_cad)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_appraised_offers_are_the_latest_and_unsold(spark, name):
    folder = os.path.join(data_root(), name)
    # For the test, every second snapshot file counts as one of active offers.
    files = tables.snapshot_files(spark, folder).withColumn("mode", F.when(F.col("file_id") % 2 == 0, "active").otherwise("sold"))
    mode = {r.file_name: r.mode for r in files.collect()}
    seen, sold = {}, set()
    for r in tables.listing_rows(spark, folder).where("listing_id is not null").select(
            "listing_id", "file_name", "line_no", "row_id").collect():
        if mode.get(r.file_name) == "sold":
            sold.add(r.listing_id)
        elif r.file_name in mode:
            seen[r.listing_id] = max(seen.get(r.listing_id, ("",)), (r.file_name, r.line_no, r.row_id))
    latest = serving.gated_latest_specs(spark, folder)
    rows = market.appraise(market.latest_offers(tables.listing_rows(spark, folder), files), latest).collect()
    assert rows and len({r.listing_id for r in rows}) == len(rows)
    assert all(r.listing_id not in sold and seen[r.listing_id][2] == r.row_id for r in rows)
    for r in rows:
        place = "below" if r.asking_price_cad < r.price_low_cad else "above" if r.asking_price_cad > r.price_high_cad else "within"
        assert r.verdict == place


def test_refresh_adds_page_listings_and_keeps_the_first_sighting(spark, tables_small):
    got = refresh.refresh_modelling_table(spark, tables_small)
    rows = {r.listing_id: r for r in got.collect()}
    assert len(rows) == got.count() and {r.source for r in rows.values()} == {"stored", "page"}
    assert all((r.row_id is None) == (r.source == "page") for r in rows.values())
    found = pages.new_page_listings(spark, tables_small).where("mode = 'sold'")
    ids = {r.listing_id for r in found.select("listing_id").collect()}
    before = {r.listing_id: r for r in cleaning.clean_snapshots(spark, tables_small).collect()}
    assert {i: r.row_id for i, r in rows.items() if i not in ids} == {
        i: r.row_id for i, r in before.items() if i not in ids}


def test_refresh_without_pages_is_the_plain_table(spark, tables_small):
    from resale_analytics.operators import cleaning as rules
    from resale_analytics.operators.dedup import first_by_key
    none = pages.new_page_listings(spark, tables_small).where(F.lit(False))
    history = refresh.combined_history(tables.listing_rows(spark, tables_small),
                                       tables.snapshot_files(spark, tables_small), none)
    got = rules.modelling_table(rules.annotate(first_by_key(history, "listing_id", ["place"])))
    want = cleaning.clean_snapshots(spark, tables_small)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_family_bands_by_hand(spark):
    rng = np.random.default_rng(5)
    rows = [("price_cad", f, float(x)) for f, n, s in (("12", 40, 1.0), ("13", 60, 3.0), ("Air", 1, 1.0))
            for x in rng.normal(0, s, n)]
    got = {r.family: r for r in training.family_bands(
        spark.createDataFrame(rows, "target string, family string, r double")).collect()}
    low, high = np.quantile([r[2] for r in rows], [0.1, 0.9])
    for family, r in got.items():
        own = np.array([x[2] for x in rows if x[1] == family])
        assert [r.p10, r.p90] == pytest.approx(list(np.quantile(own, [0.1, 0.9])))
        assert r.rows == len(own) and r.coverage == pytest.approx(np.mean((own >= r.p10 - 1e-9) & (own <= r.p90 + 1e-9)))
        assert r.global_coverage == pytest.approx(np.mean((own >= low) & (own <= high)))


def test_family_bands_cover_the_rows_of_the_global_band(spark, tables_small):
    families, overall = {}, {r.target: r for r in training.band_calibration(spark, tables_small).collect()}
    for r in training.band_calibration_by_family(spark, tables_small).collect():
        families.setdefault(r.target, []).append(r)
    for target, rows in families.items():
        assert sum(r.rows for r in rows) == overall[target].rows
        share = sum(r.rows * r.global_coverage for r in rows) / overall[target].rows
        assert share == pytest.approx(overall[target].coverage, abs=1e-3)
