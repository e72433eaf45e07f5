"""Jobs over stored search-result pages: cards, new listings per run, page yield, CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.text import trim_ws
from ..operators import cards as cd
from ..sources import pages as pg
from ..sources import snapshots, tables

_STRUCT: dict[tuple[str, str, str], str] = {}

SNAPSHOT_FIELDS = ["page", "listing_id", "title", "condition", "price", "shipping", "seller_name",
                   "seller_feedback_pct", "seller_feedback_count", "product_stars", "product_ratings_count",
                   "location", "sold_date"]


def card_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Structural card rows of every stored page, parsed again when pages were added."""
    key = (spark.sparkContext.applicationId, folder, tables.version(spark, folder, "result_pages"))
    if key not in _STRUCT:
        path = sess.work_path(spark, "card_structure")
        pg.card_structure(tables.result_pages(spark, folder)).write.mode("errorifexists").parquet(path)
        _STRUCT[key] = path
    return spark.read.parquet(_STRUCT[key])


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing card on every stored page with its raw text fields; promo tiles dropped."""
    return cd.card_fields(card_structure(spark, folder))


def new_page_listings(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.result_pages(spark, folder)
    return cd.new_per_run(extract_cards(spark, folder), pages)


def extract_page_listings(spark: SparkSession, folder: str) -> DataFrame:
    """New listings per run (first page of each id), also written as CSV snapshots by mode and date."""
    rows = new_page_listings(spark, folder)
    path = sess.work_path(spark, "extract_page_listings")
    snapshots.write_snapshot_csv(rows, path, SNAPSHOT_FIELDS)
    return rows


def unseen_page_listings(spark: SparkSession, folder: str) -> DataFrame:
    """New page listings whose trimmed id appears nowhere in the stored listing rows."""
    rows = new_page_listings(spark, folder)
    seen = (tables.listing_rows(spark, folder).select(trim_ws(F.col("listing_id")).alias("__id"))
            .where(F.col("__id").isNotNull()).distinct())
    return (rows.withColumn("__id", trim_ws(F.col("listing_id")))
            .join(seen, "__id", "left_anti").drop("__id"))


def page_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored page: cards shown, new listings, running distinct total, first dry page per query."""
    pages = tables.result_pages(spark, folder)
    return cd.page_yield(card_structure(spark, folder), new_page_listings(spark, folder), pages)


def write_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the new page listings as header-bearing CSV per mode and date, and read them back."""
    rows = new_page_listings(spark, folder)
    path = sess.work_path(spark, "write_snapshot_csv")
    snapshots.write_snapshot_csv(rows, path, SNAPSHOT_FIELDS)
    back = snapshots.read_written_snapshots(spark, path, SNAPSHOT_FIELDS)
    text = [c for c in SNAPSHOT_FIELDS if c != "page"]
    return back.select("mode", "snapshot", F.col("page").try_cast("int").alias("page"),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text])
