"""Jobs see rows that were stored after an earlier call in the same session."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from resale_analytics.plans import cleaning, pages, training


def test_new_rows_count_at_once(spark, tables_small, tmp_path):
    folder = str(tmp_path)
    parts = {}
    for name in ("listing_rows", "snapshot_files", "result_pages"):
        table = pq.read_table(os.path.join(tables_small, f"{name}.parquet"))
        half = len(table) if name == "snapshot_files" else len(table) // 2
        os.mkdir(tmp_path / f"{name}.parquet")
        pq.write_table(table.slice(0, half), tmp_path / f"{name}.parquet" / "a.parquet")
        parts[name] = table.slice(half)
    count = lambda: (cleaning.clean_snapshots(spark, folder).count(), pages.extract_cards(spark, folder).count(),
                     training.holdout_split(spark, folder).count())
    before = count()
    for name in ("listing_rows", "result_pages"):
        pq.write_table(parts[name], tmp_path / f"{name}.parquet" / "b.parquet")
    after = count()
    assert all(a > b for a, b in zip(after, before))
    assert after[0] == cleaning.clean_snapshots(spark, tables_small).count()
