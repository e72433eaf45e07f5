"""Daily refresh: new result pages join the snapshot history, and the modelling table is built anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..operators import cleaning
from ..operators.dedup import first_by_key
from ..schema import MODEL_TABLE_COLUMNS
from ..sources import snapshots, tables
from .pages import SNAPSHOT_FIELDS, new_page_listings

#: Where a sighting stands in the history. Fields that a source lacks are null, which comes first.
ORDER = {"snapshot": "date", "source_no": "int", "file_name": "string", "line_no": "int", "row_id": "bigint",
         "run_id": "bigint", "query_seq": "int", "page_no": "int", "position": "int"}


def _sightings(rows: DataFrame, source: str, source_no: int) -> DataFrame:
    rows = rows.withColumn("source_no", F.lit(source_no))
    place = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in ORDER.items()]
    row_id = F.col("row_id") if "row_id" in rows.columns else F.lit(None)
    return rows.select(F.struct(*place).alias("place"), F.lit(source).alias("source"),
                       row_id.cast("bigint").alias("row_id"),
                       *[F.col(c).cast("string").alias(c) for c in snapshots.LISTING_FIELDS])


def combined_history(stored: DataFrame, files: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored sold rows and new page listings as one history: place, source, row_id and the raw fields.

    Within a date, stored rows come before those of pages.
    """
    bound = snapshots.bind_by_header(stored, snapshots.choose_files(files, "sold"))
    found = listings.withColumn("page_no", F.col("page"))
    return _sightings(bound, "stored", 0).unionByName(_sightings(found, "page", 1))


def refresh_modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored sold rows together with the listings on newly collected sold pages.

    The first sighting of each listing counts, whichever source has it. The
    new page listings are written as dated snapshots, and the table and its
    funnel report beside them.
    """
    base = sess.work_path(spark, "refresh_modelling_table")
    new = new_page_listings(spark, folder).where(F.col("mode") == "sold")
    snapshots.write_snapshot_csv(new, f"{base}/snapshots", SNAPSHOT_FIELDS)
    history = combined_history(tables.listing_rows(spark, folder), tables.snapshot_files(spark, folder), new)
    first = first_by_key(history, "listing_id", ["place"], count_as="sightings")
    cleaning.annotate(first).write.mode("errorifexists").parquet(f"{base}/annotated")
    annotated = spark.read.parquet(f"{base}/annotated")
    cleaning.funnel_report(history, annotated).coalesce(1).write.mode("errorifexists").parquet(f"{base}/funnel")
    others = [c for c in MODEL_TABLE_COLUMNS if c not in ("listing_id", "row_id")]
    cleaning.modelling_table(annotated, ("source",)).select("listing_id", "source", "row_id", *others) \
        .write.mode("errorifexists").parquet(f"{base}/listings")
    return spark.read.parquet(f"{base}/listings")
