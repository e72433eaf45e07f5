"""Streams equal their batch jobs for any batching, and after a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from resale_analytics.plans import cleaning as clean_jobs
from resale_analytics.plans import serving as serve_jobs
from resale_analytics.sources import tables
from resale_analytics.streaming import jobs


def _split_into_files(df, folder, order, parts):
    """Write ``df`` as ``parts + 1`` Parquet files in arrival order, directly inside ``folder``."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("__part", (F.percent_rank().over(Window.orderBy(*order)) * parts).cast("int"))
    for p in range(parts + 1):
        tmp = tempfile.mkdtemp(prefix="stage-")
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
        for name in os.listdir(tmp + "/d"):
            if name.endswith(".parquet"):
                os.rename(os.path.join(tmp, "d", name), os.path.join(folder, f"arrival{p:03d}.parquet"))


def test_ingest_equals_batch_with_restart(spark, tables_small):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(scratch, "staged")
    rows = tables.listing_rows(spark, tables_small)
    _split_into_files(rows, staged, ["ingested_at", "row_id"], 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = tables.snapshot_files(spark, tables_small)
    parts = sorted(os.listdir(staged))
    # first run sees two arrival folders, the restart sees the rest
    for p in parts[:2]:
        os.rename(os.path.join(staged, p), os.path.join(source, p))
    jobs.ingest_listings(spark, source, files, out, ckpt, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(os.path.join(staged, p), os.path.join(source, p))
    got = jobs.ingest_listings(spark, source, files, out, ckpt, max_files_per_trigger=1)
    want = clean_jobs.dedup_first_sighting(spark, tables_small)
    assert sorted((r.listing_id or "", r.row_id) for r in got.collect()) == \
        sorted((r.listing_id or "", r.row_id) for r in want.collect())
    cleaned = jobs.clean_ingested(spark, out)
    assert sorted(cleaned.collect()) == sorted(clean_jobs.clean_snapshots(spark, tables_small).collect())


def test_scoring_stream_equals_batch(spark, tables_small):
    scratch = tempfile.mkdtemp(prefix="stream-score-")
    source = os.path.join(scratch, "source")
    _split_into_files(tables.score_requests(spark, tables_small), source, ["received_at", "request_id"], 3)
    got = jobs.score_requests_stream(spark, source, tables_small, os.path.join(scratch, "out"),
                                     os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    want = serve_jobs.score_request_batch(spark, tables_small)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_page_stream_equals_batch_across_batches(spark, tables_small):
    from resale_analytics.plans import pages as page_jobs
    scratch = tempfile.mkdtemp(prefix="stream-pages-")
    staged = os.path.join(scratch, "staged")
    _split_into_files(tables.result_pages(spark, tables_small), staged, ["fetched_at", "page_key"], 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = sorted(os.listdir(staged))
    os.rename(os.path.join(staged, files[0]), os.path.join(source, files[0]))
    jobs.page_listings_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    for name in files[1:]:
        os.rename(os.path.join(staged, name), os.path.join(source, name))
    got = jobs.page_listings_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    want = page_jobs.new_page_listings(spark, tables_small)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_recent_ingest_keeps_first_arrivals_and_forgets(spark):
    scratch = tempfile.mkdtemp(prefix="stream-recent-")
    source, days = os.path.join(scratch, "source"), {"a": [0, 3, 11, 12, 30], "b": [5, 14], None: [1, 2, 40]}
    arrived = [(i, d) for i, ds in days.items() for d in ds]
    rows = spark.createDataFrame([(n, "f", n, i, d) for n, (i, d) in enumerate(arrived)],
                                 "row_id bigint, file_name string, line_no int, listing_id string, d int")
    rows = rows.select("*", F.timestamp_seconds(F.col("d") * 86400 + 43200).alias("ingested_at"))
    _split_into_files(rows, source, ["ingested_at"], 3)
    files = spark.createDataFrame([("f",)], "file_name string")
    want = {("a", 0), ("a", 11), ("a", 30), ("b", 5), (None, 1), (None, 40)}
    for name, files_a_batch in (("single", 1), ("all", None)):
        got = jobs.ingest_recent(spark, source, files, f"{scratch}/{name}", f"{scratch}/{name}-progress", 10, files_a_batch)
        assert sorted((r.listing_id or "", r.d) for r in got.collect()) == sorted((i or "", d) for i, d in want)


def test_recent_ingest_goes_on_after_a_stop(spark):
    scratch = tempfile.mkdtemp(prefix="stream-state-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = spark.createDataFrame([("f",)], "file_name string")

    def arrive(name, found):
        rows = spark.createDataFrame(found, "row_id bigint, listing_id string, d int")
        rows = rows.select("row_id", F.lit("f").alias("file_name"), F.lit(None).cast("string").alias("title"), "listing_id",
                           F.lit(None).cast("int").alias("line_no"),
                           F.timestamp_micros(F.col("d") * F.lit(86_400_000_000) + 123_456).alias("ingested_at"))
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.rename(f"{scratch}/{name}/{part}", f"{source}/{name}.parquet")
        return rows

    first = arrive("a", [(1, "x", 0), (2, "x", 0), (3, None, 1), (4, "y", 2)])
    out, progress = f"{scratch}/out", f"{scratch}/progress"
    got = jobs.ingest_recent(spark, source, files, out, progress, 10)
    assert sorted(got.collect(), key=lambda r: r.row_id) == first.select(got.columns).where("row_id != 2").orderBy("row_id").collect()
    arrive("b", [(5, "x", 9), (6, "y", 12), (7, None, 3), (8, "z", 3), (9, "x", 10)])
    got = jobs.ingest_recent(spark, source, files, out, progress, 10)
    assert sorted(r.row_id for r in got.collect()) == [1, 3, 4, 6, 8, 9]


def test_recent_ingest_remembers_no_more_than_it_needs(spark):
    scratch = tempfile.mkdtemp(prefix="stream-memory-")
    source, out = f"{scratch}/source", f"{scratch}/out"
    rows = spark.createDataFrame([(1, "f", 1, "a", 0), (2, "f", 2, "b", 100), (3, "f", 3, "c", 101)],
                                 "row_id bigint, file_name string, line_no int, listing_id string, d int")
    rows = rows.select("*", F.timestamp_seconds(F.col("d") * 86400).alias("ingested_at"))
    for day in (0, 100, 101):  # in order of arrival
        rows.where(F.col("d") == day).coalesce(1).write.mode("append").parquet(source)
        jobs.ingest_recent(spark, source, spark.createDataFrame([("f",)], "file_name string"), out, f"{scratch}/progress", 10)
    assert sorted(r.row_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]
    assert {r.listing_id for r in spark.read.parquet(f"{out}_remembered/batch_id=2").collect()} == {"b", "c"}


def test_rows_wait_for_their_file_entry(spark, tables_small):
    scratch = tempfile.mkdtemp(prefix="stream-wait-")
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    _split_into_files(tables.listing_rows(spark, tables_small), staged, ["ingested_at", "row_id"], 1)
    os.makedirs(source)
    files = tables.snapshot_files(spark, tables_small)
    out, progress = os.path.join(scratch, "out"), os.path.join(scratch, "progress")
    early, late = sorted(os.listdir(staged))
    os.rename(os.path.join(staged, early), os.path.join(source, early))
    jobs.ingest_listings(spark, source, files.where("file_id % 2 = 0"), out, progress)
    os.rename(os.path.join(staged, late), os.path.join(source, late))
    got = jobs.ingest_listings(spark, source, files, out, progress)
    want = clean_jobs.dedup_first_sighting(spark, tables_small)
    assert sorted(r.row_id for r in got.collect()) == sorted(r.row_id for r in want.collect())
