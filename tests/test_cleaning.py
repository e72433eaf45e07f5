"""The cleaning funnel on hand-made rows, and every cleaning job against its reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from resale_analytics import schema, vocab
from resale_analytics.operators import cleaning
from resale_analytics.plans import cleaning as jobs
from resale_analytics.plans import cleaning_sql as sql

from .frames import assert_same_rows, run_sql

# One listing that passes every step, and for each step what makes a copy of it fail just there. Invented rows.
SOUND = dict.fromkeys(vocab.RAW_FIELDS, None) | {
    "title": "iPhone 13 Pro 256 GB graphite, unlocked, 91% BH", "condition": "Open Box", "price": "C $748.50",
    "shipping": "+C $14.25 shipping", "seller_feedback_pct": "97.1", "seller_feedback_count": "312.9",
    "sold_date": "19 May 2026", "location": "Japan"}
FAILING = {
    "unique listing_id": {"listing_id": "sound"},
    "mentions iphone": {"title": "Pixel 8 Pro 256 GB"},
    "not accessory": {"title": "Charger for iPhone 13 Pro 256 GB"},
    "not damaged": {"title": "iPhone 13 Pro 256 GB, back is broken"},
    "not multi-device lot": {"title": "iPhone 13 Pro 256 GB 3 pcs"},
    "known single model": {"title": "iPhone 3G 256 GB"},
    "known condition": {"condition": "open box"},
    "sold within 12 months": {"sold_date": "7 Jul 2025"},
    "has storage in title": {"title": "iPhone 13 Pro graphite"},
    "has single price": {"price": "C $700.00 to C $800.00"},
    "price within bounds": {"price": "C $4,000.01"},
    "has seller feedback": {"seller_feedback_pct": None},
}


def _listings(spark, *changes):
    rows = [(i, "raw/sold_2026-06-01_shard000.csv", i + 1, *({**SOUND, **c}[f] for f in vocab.RAW_FIELDS))
            for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, "row_id bigint, file_name string, line_no int, "
                                 + ", ".join(f"{f} string" for f in vocab.RAW_FIELDS))


def test_each_step_drops_its_own_row(spark):
    stacked = _listings(spark, {"listing_id": "sound"}, *[{"listing_id": step} | c for step, c in FAILING.items()])
    annotated = cleaning.annotate(cleaning.first_sightings(stacked))
    funnel = {r.step: r.dropped for r in cleaning.funnel_report(stacked, annotated).collect()}
    assert funnel == {"raw": 0} | dict.fromkeys(FAILING, 1)
    assert list(funnel) == vocab.FUNNEL_STEPS
    (row,) = cleaning.modelling_table(annotated).collect()
    assert list(row.asDict()) == schema.MODEL_TABLE_COLUMNS
    assert (row.model, row.storage_gb, row.carrier_status, row.battery_health_pct) == ("13 Pro", 256.0, "Unlocked", 91.0)
    assert (row.price_cad, row.shipping_cad, row.seller_feedback_count) == (748.5, 14.25, 312)
    assert (row.location, row.sold_date) == ("Japan", dt.date(2026, 5, 19))


def test_a_failing_first_sighting_hides_later_ones(spark):
    assert cleaning.clean(_listings(spark, {"listing_id": "a", "price": "Best offer"}, {"listing_id": "a"})).count() == 0


CASES = [
    ("parse_title_model", jobs.parse_title_model, sql.PARSED_TITLE_MODEL_SQL, ["row_id"]),
    ("parse_title_specs", jobs.parse_title_specs, sql.PARSED_TITLE_SPECS_SQL, ["row_id"]),
    ("parse_price_fields", jobs.parse_price_fields, sql.PARSED_PRICE_FIELDS_SQL, ["row_id"]),
    ("parse_seller_fields", jobs.parse_seller_fields, sql.PARSED_SELLER_FIELDS_SQL, ["row_id"]),
    ("stack_snapshots", jobs.stack_snapshots, sql.STACKED_SOLD_SQL, ["row_id"]),
    ("dedup_first_sighting", jobs.dedup_first_sighting, sql.FIRST_SIGHTINGS_SQL, ["row_id"]),
    ("clean_snapshots", jobs.clean_snapshots, sql.CLEAN_SNAPSHOTS_SQL, ["row_id"]),
    ("funnel_report", jobs.funnel_report, sql.FUNNEL_REPORT_SQL, ["step_no"]),
    ("family_price_summary", jobs.family_price_summary, sql.FAMILY_PRICE_SUMMARY_SQL, ["family"]),
    ("profile_table", jobs.profile_table, sql.PROFILE_TABLE_SQL, ["column_name"]),
    ("condition_price_summary", jobs.condition_price_summary, sql.CONDITION_PRICE_SUMMARY_SQL, ["condition"]),
    ("listings_roundtrip", jobs.listings_roundtrip, sql.CLEAN_SNAPSHOTS_SQL, ["row_id"]),
    ("target_rows", jobs.target_rows, sql.TARGET_ROWS_PRICE_SQL, ["row_id"]),
]


@pytest.mark.parametrize("name,job,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_small, name, job, reference, key):
    assert_same_rows(job(spark, tables_small), run_sql(tables_small, reference), key)


def test_funnel_ends_at_table_size(spark, tables_small):
    funnel = jobs.funnel_report(spark, tables_small).collect()
    assert funnel[-1].remaining == jobs.clean_snapshots(spark, tables_small).count()


def test_missing_files_fail(spark, tables_small):
    from resale_analytics.sources.snapshots import NoSnapshotFiles
    with pytest.raises(NoSnapshotFiles):
        jobs.stack_snapshots(spark, tables_small, mode="nonexistent")


def test_approx_quantiles_within_rank_error(spark, tables_small):
    table = jobs.clean_snapshots(spark, tables_small)
    exact = {}
    for r in table.select(F.substring_index("model", " ", 1).alias("f"), "price_cad").collect():
        exact.setdefault(r.f, []).append(r.price_cad)
    for r in jobs.approx_family_price_quantiles(spark, tables_small).collect():
        prices = sorted(exact[r.family])
        n = len(prices)
        assert r.listings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs TEST_DATA_DIR")
def test_odd_tables_clean_like_reference(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(jobs.clean_snapshots(spark, odd), run_sql(odd, sql.CLEAN_SNAPSHOTS_SQL), ["row_id"])


def test_annotated_rows_leave_the_raw_texts_behind(spark):
    annotated = cleaning.annotate(cleaning.first_sightings(_listings(spark, {"listing_id": "a"})))
    assert not {"title", "price", "shipping"} & set(annotated.columns)
    assert "listing_id" in annotated.columns
