"""Cleaning jobs over a folder of stored tables.

Every function takes the session and the folder that holds the tables
(``listing_rows``, ``snapshot_files``, ...) and returns a DataFrame.

``clean_snapshots`` materialises the modelling table once per session and
state of the stored rows (with its funnel report and column profile) under the shared work
folder; later jobs read that table back with its declared schema, which also
cuts the lineage of everything trained on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from .. import vocab
from ..functions import text as tx
from ..operators import cleaning, profile
from ..operators.dedup import first_by_key
from ..sources import snapshots, tables

_CLEAN_CACHE: dict[tuple[str, str, str], dict[str, str]] = {}


def stack_snapshots(spark: SparkSession, folder: str, mode: str | None = "sold",
                    file_names: list[str] | None = None) -> DataFrame:
    """Raw rows of the chosen snapshot files (default: all sold files) with arrival rank ``seq``."""
    rows = tables.listing_rows(spark, folder)
    files = tables.snapshot_files(spark, folder)
    return snapshots.stack_snapshots(rows, files, mode, file_names).drop("line_no")


def dedup_first_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """The first sighting of every listing id across the sold snapshots; oldest file wins."""
    return first_by_key(stack_snapshots(spark, folder), "listing_id", ["seq"])


def _sold_stack(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder)
    files = tables.snapshot_files(spark, folder)
    return snapshots.stack_snapshots(rows, files, "sold", with_seq=False)


def listings_version(spark: SparkSession, folder: str) -> str:
    """Changes whenever the stored listings do, so that saved results of older rows aren't used again."""
    return tables.version(spark, folder, "listing_rows", "snapshot_files")


def _materialise(spark: SparkSession, folder: str) -> dict[str, str]:
    key = (spark.sparkContext.applicationId, folder, listings_version(spark, folder))
    if key in _CLEAN_CACHE:
        return _CLEAN_CACHE[key]
    stacked = _sold_stack(spark, folder)
    annotated = cleaning.annotate(cleaning.first_sightings(stacked))
    base = sess.work_path(spark, "clean_snapshots")
    paths = {"table": f"{base}/listings", "funnel": f"{base}/funnel", "profile": f"{base}/profile"}
    # The annotated first sightings are written once; the table, the funnel and
    # the profile are all derived from that one written frame.
    annotated_path = f"{base}/annotated"
    annotated.write.mode("errorifexists").parquet(annotated_path)
    annotated = spark.read.parquet(annotated_path)
    table = cleaning.modelling_table(annotated)
    snapshots.write_model_table(table, paths["table"])
    cleaning.funnel_report(stacked, annotated).coalesce(1).write.mode("errorifexists").parquet(paths["funnel"])
    written = snapshots.read_model_table(spark, paths["table"])
    profile.profile_table(written).coalesce(1).write.mode("errorifexists").parquet(paths["profile"])
    _CLEAN_CACHE[key] = paths
    return paths


def clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All sold snapshot rows cleaned into the typed modelling table (one row per survivor)."""
    return snapshots.read_model_table(spark, _materialise(spark, folder)["table"])


def funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows remaining and dropped after each of the 12 cleaning steps."""
    return spark.read.parquet(_materialise(spark, folder)["funnel"]).orderBy("step_no")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the modelling table."""
    return spark.read.parquet(_materialise(spark, folder)["profile"]).orderBy("ordinal")


def parse_title_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model and family read from every listing title."""
    rows = tables.listing_rows(spark, folder)
    model = tx.parse_model(F.col("title"))
    return rows.select("row_id", model.alias("model")).withColumn("family", tx.model_family(F.col("model")))


def parse_title_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Storage, carrier lock, battery health and sealed flag read from every title."""
    rows = tables.listing_rows(spark, folder)
    t = F.col("title")
    return rows.select("row_id", tx.parse_storage(t).alias("storage_gb"),
                       tx.parse_carrier(t).alias("carrier_status"),
                       tx.parse_battery(t).alias("battery_health_pct"),
                       tx.sealed_flag(t).alias("sealed"))


def parse_price_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Price and shipping amounts of every listing row."""
    rows = tables.listing_rows(spark, folder)
    return rows.select("row_id", tx.parse_price(F.col("price")).alias("price_cad"),
                       tx.parse_shipping(F.col("shipping")).alias("shipping_cad"))


def parse_seller_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Condition, location, seller and product numbers and sale date of every listing row."""
    rows = tables.listing_rows(spark, folder)
    return rows.select(
        "row_id",
        tx.normalize_condition(F.col("condition")).alias("condition"),
        tx.default_location(F.col("location")).alias("location"),
        tx.decimal_or_null(F.col("seller_feedback_pct")).alias("seller_feedback_pct"),
        tx.count_or_zero(F.col("seller_feedback_count")).alias("seller_feedback_count"),
        tx.decimal_or_null(F.col("product_stars")).alias("product_stars"),
        tx.count_or_zero(F.col("product_ratings_count")).alias("product_ratings_count"),
        tx.parse_sold_date(F.col("sold_date")).alias("sold_date"),
    )


def family_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count and median sold price per phone family, in catalogue order."""
    return family_summary(clean_snapshots(spark, folder))


def family_summary(table: DataFrame, families: list[str] = vocab.FAMILIES) -> DataFrame:
    """Count and exact median price per family of a modelling table, in catalogue order."""
    order = F.array(*[F.lit(f) for f in families])
    fam = tx.model_family(F.col("model"))
    return (table.groupBy(fam.alias("family"))
            .agg(F.count(F.lit(1)).alias("listings"), F.median("price_cad").alias("median_price"))
            .withColumn("ordinal", F.array_position(order, F.col("family")).cast("int"))
            .where(F.col("ordinal") > 0)
            .select("family", "ordinal", "listings", "median_price")
            .orderBy("ordinal"))


def condition_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count and exact median sold price per condition, in catalogue order."""
    order = F.array(*[F.lit(c) for c in vocab.CONDITIONS])
    return (clean_snapshots(spark, folder).groupBy("condition")
            .agg(F.count(F.lit(1)).alias("listings"), F.median("price_cad").alias("median_price"))
            .withColumn("ordinal", F.array_position(order, F.col("condition")).cast("int"))
            .select("condition", "ordinal", "listings", "median_price")
            .orderBy("ordinal"))


def approx_family_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per family (rank error within 1%)."""
    table = clean_snapshots(spark, folder)
    order = F.array(*[F.lit(f) for f in vocab.FAMILIES])
    q = F.percentile_approx("price_cad", [0.1, 0.5, 0.9], accuracy)
    return (table.groupBy(tx.model_family(F.col("model")).alias("family"))
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .withColumn("ordinal", F.array_position(order, F.col("family")))
            .orderBy("ordinal")
            .select("family", "listings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def listings_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the modelling table and read it back with the declared schema."""
    table = clean_snapshots(spark, folder)
    path = sess.work_path(spark, "listings_roundtrip")
    snapshots.write_model_table(table, path)
    return snapshots.read_model_table(spark, path)


def target_rows(spark: SparkSession, folder: str, target: str = vocab.TARGET_PRICE) -> DataFrame:
    """Modelling rows with a known ``target`` as 11 features and ``label``."""
    return rows_with_label(clean_snapshots(spark, folder), target)


def rows_with_label(table: DataFrame, target: str) -> DataFrame:
    return (table.where(F.col(target).isNotNull())
            .select("row_id", *vocab.FEATURES, F.col(target).alias("label")))
