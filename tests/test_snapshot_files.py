"""Snapshot CSV files read back into one raw table."""

from __future__ import annotations

import csv

import pytest

from resale_analytics.sources import snapshots


def _write(path, header, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *records])


def test_records_keep_their_text_and_place(spark, tmp_path):
    odd = ['6.1" screen, "new"', " outer ", "two\nlines\n\nand a blank one", "Ünï 📱", "NaN", "n/a", "a\r\nb", "\\", "'"]
    root = tmp_path / "store"
    _write(root / "raw" / "b.csv", ["title", "listing_id", "sold_date", "unknown"], [[t, str(i), "", "x"] for i, t in enumerate(odd)])
    _write(root / "raw" / "a.csv", ["listing_id", "title"], [["7", "first"], ["8", ""]])
    _write(root / "raw" / "none.csv", ["listing_id", "title"], [])
    _write(root / "raw" / "c.csv", ["listing_id", "title"], [[str(i), f"t{i}\n"] for i in range(500)])
    found = snapshots.load_snapshot_csvs(spark, str(root))
    assert found.columns == ["seq", "file_name", "line_no", *snapshots.LISTING_FIELDS]
    rows = sorted(found.collect())
    want = [("raw/a.csv", 1, "7", "first"), ("raw/a.csv", 2, "8", None)]
    want += [("raw/b.csv", i + 1, str(i), t) for i, t in enumerate(odd)]
    want += [("raw/c.csv", i + 1, str(i), f"t{i}\n") for i in range(500)]
    assert [(r["file_name"], r["line_no"], r["listing_id"], r["title"]) for r in rows] == want
    assert [r["seq"] for r in rows] == list(range(1, len(want) + 1))
    assert {r["sold_date"] for r in rows} == {r["price"] for r in rows} == {None}


def test_no_files(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(snapshots.NoSnapshotFiles):
            snapshots.load_snapshot_csvs(spark, str(folder))
