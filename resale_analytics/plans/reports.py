"""Market and collection reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..sources import tables
from .cleaning import clean_snapshots

#: Share of all sold rows above which a seller is said to dominate.
DOMINANT_SHARE = 0.05


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share, listings and median price of each seller in the sold snapshots.

    Repeat sightings count as rows, but a listing counts once. Rows without a
    seller's name form one group, which never counts as dominant.
    """
    sold = tables.snapshot_files(spark, folder).where(F.col("mode") == "sold").select("file_name").distinct()
    name = F.col("seller_name")
    rows = tables.listing_rows(spark, folder).join(sold, "file_name", "left_semi").select(
        "row_id", F.when((trim_ws(name) != "") & (name != "NaN"), name).alias("seller_name"))
    listings = clean_snapshots(spark, folder).select("row_id", "price_cad", F.lit(1).alias("listing"))
    total = F.lit(rows.count())
    return (rows.join(listings, "row_id", "left").groupBy("seller_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("listing").alias("listings"),
                 F.median("price_cad").alias("median_price_cad"))
            .withColumn("share", F.col("rows") / total)
            .select("seller_name", "rows", "share", "listings", "median_price_cad",
                    (F.col("seller_name").isNotNull() & (F.col("share") > DOMINANT_SHARE)).alias("dominant")))


def monthly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and median price per model, storage size and month, and the change from the month before.

    ``change`` is null where the calendar month before has no sales.
    """
    phone = ["model", "storage_gb"]
    months = (clean_snapshots(spark, folder).where(F.col("sold_date").isNotNull())
              .groupBy(*phone, F.trunc("sold_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("sales"), F.median("price_cad").alias("median_price_cad")))
    before = lambda c: F.lag(c).over(Window.partitionBy(*phone).orderBy("month"))
    follows = F.add_months(before("month"), 1) == F.col("month")
    return months.withColumn("change", F.when(follows, F.col("median_price_cad") / before("median_price_cad") - 1))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late each snapshot file's rows arrived, and how many first sightings that displaced.

    A file displaces a first sighting when it comes first by name among the
    files that hold a listing, but the listing had already arrived in another.
    """
    files = tables.snapshot_files(spark, folder).select("file_id", "file_name", "mode", "written_at")
    per_id = tables.listing_rows(spark, folder).groupBy("file_name", "listing_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    per_file = per_id.groupBy("file_name").agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"))
    displaced = (per_id.join(files.select("file_name", "mode").distinct(), "file_name")
                 .groupBy("mode", "listing_id")
                 .agg(F.min(F.struct("file_name", "first")).alias("by_name"), F.min("first").alias("arrived"))
                 .where(F.col("arrived") < F.col("by_name.first"))
                 .groupBy("mode", "by_name.file_name").agg(F.count(F.lit(1)).alias("displaced")))
    days = lambda c: (F.unix_micros(c) - F.unix_micros("written_at")) / F.lit(86_400e6)
    return (files.join(per_file, "file_name", "left").join(displaced, ["mode", "file_name"], "left")
            .select("file_id", "file_name", "mode", F.coalesce("rows", F.lit(0)).alias("rows"),
                    days(F.col("first")).alias("first_delay_days"), days(F.col("last")).alias("last_delay_days"),
                    F.coalesce("displaced", F.lit(0)).alias("displaced")))
