"""What phones should cost: a price guide, and an appraisal of the offers still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab
from ..operators import cleaning
from ..operators import specs as sp
from ..sources import snapshots, tables
from .cleaning import clean_snapshots
from .serving import score_checked

PHONE = ("model", "storage_gb", "condition", "carrier_status")


def price_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted price, 80% band and recorded sales of every phone configuration in the catalogue.

    A configuration is scored like a request that names nothing else. Those
    without a sale are listed, too.
    """
    latest = sp.latest_by_target(sp.load_specs(tables.model_specs(spark, folder)))
    guide = spark.range(1).select(F.lit(vocab.DEFAULT_LOCATION).alias("location"), F.lit(True).alias("valid"))
    for name, values in zip(PHONE, (vocab.MODELS, [float(s) for s in vocab.STORAGES], vocab.CONDITIONS,
                                    vocab.CARRIER_STATUSES)):
        guide = guide.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    given = {"product_ratings_count": 0.0, "sealed": 0.0}
    guide = guide.withColumns({c: F.lit(given.get(c)).cast("double") for c in vocab.NUMERIC if c != "storage_gb"})
    sales = clean_snapshots(spark, folder).groupBy(*PHONE).agg(
        F.count(F.lit(1)).alias("sales"), F.median("price_cad").alias("median_price_cad"))
    return (score_checked(guide, latest, PHONE).join(sales, list(PHONE), "left")
            .select(*PHONE, "predicted_price_cad", "price_low_cad", "price_high_cad", "predicted_shipping_cad",
                    "trained_on", F.coalesce("sales", F.lit(0)).alias("sales"), "median_price_cad"))


def latest_offers(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The last sighting of every listing in active snapshots that no sold snapshot has.

    Sightings are ordered by file name, line and row id. Rows without an id are left out.
    """
    bound = snapshots.bind_by_header(rows, files.select("file_name", "mode", "header")).where(
        F.col("listing_id").isNotNull())
    active = bound.where(F.col("mode") == "active").drop("mode")
    last = F.max_by(F.struct(*active.columns), F.struct("file_name", "line_no", "row_id"))
    sold = bound.where(F.col("mode") == "sold").select("listing_id").distinct()
    return active.groupBy("listing_id").agg(last.alias("last")).join(sold, "listing_id", "left_anti").select("last.*")


def appraise_active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The asking price of every phone still on offer, against its predicted price and 80% band."""
    latest = sp.latest_by_target(sp.load_specs(tables.model_specs(spark, folder)))
    return appraise(latest_offers(tables.listing_rows(spark, folder), tables.snapshot_files(spark, folder)), latest)


def appraise(offers: DataFrame, latest: dict[str, sp.Spec]) -> DataFrame:
    """Compare raw offers with what the latest specs predict for them.

    An offer counts with its latest sighting, which must pass the cleaning
    rules. ``verdict`` is below, within or above the band, or null without one.
    """
    offers = cleaning.modelling_table(cleaning.annotate(offers))
    scored = score_checked(offers.withColumn("valid", F.lit(True)), latest, ("listing_id", "row_id", "price_cad"))
    price = F.col("price_cad")
    verdict = (F.when(F.col("price_low_cad").isNull() | F.col("price_high_cad").isNull(), None)
               .when(price < F.col("price_low_cad"), "below").when(price > F.col("price_high_cad"), "above")
               .otherwise("within"))
    return scored.select("listing_id", "row_id", price.alias("asking_price_cad"), "predicted_price_cad",
                         "price_low_cad", "price_high_cad", verdict.alias("verdict"))
