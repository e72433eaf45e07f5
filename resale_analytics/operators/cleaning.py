"""The audited cleaning funnel: raw listing rows -> typed modelling table.

The funnel is one annotated pass. Every first-sighting row gets its parsed
fields and ``failed_step``, the number of the first funnel step it fails
(null for a survivor). The modelling table is the survivors; the funnel
report is a small aggregate of ``failed_step`` over the same frame, so
filtering and auditing never disagree.

Step numbers: 0 raw, 1 unique listing_id, 2 mentions iphone, 3 not accessory,
4 not damaged, 5 not multi-device lot, 6 known single model, 7 known
condition, 8 sold within 12 months, 9 has storage in title, 10 has single
price, 11 price within bounds, 12 has seller feedback.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema, vocab
from ..functions import text as tx
from .dedup import first_by_key


@dataclass(frozen=True)
class CleaningRules:
    """Vocabularies and thresholds of the funnel; defaults are the phone profile."""

    keyword: str = "iphone"
    accessory_words: tuple[str, ...] = tuple(vocab.ACCESSORY_WORDS)
    damage_pattern: str = vocab.DAMAGE_PATTERN
    lot_words: tuple[str, ...] = tuple(vocab.LOT_WORDS)
    lot_units: tuple[str, ...] = tuple(vocab.LOT_UNITS)
    models: tuple[str, ...] = tuple(vocab.MODELS)
    conditions: tuple[str, ...] = tuple(vocab.CONDITIONS)
    storages: tuple[int, ...] = tuple(vocab.STORAGES)
    as_of: _dt.date = vocab.AS_OF
    max_age_days: int = vocab.SOLD_MAX_AGE_DAYS
    price_bounds: tuple[float, float] = vocab.PRICE_BOUNDS
    shipping_cap: float = vocab.SHIPPING_CAP
    steps: tuple[str, ...] = field(default_factory=lambda: tuple(vocab.FUNNEL_STEPS))


DEFAULT_RULES = CleaningRules()


def parsed_fields(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add the typed fields parsed from the raw text columns (no rows removed)."""
    title = F.col("title")
    return rows.select(
        "*",
        tx.normalize_condition(F.col("condition")).alias("_condition"),
        tx.default_location(F.col("location")).alias("_location"),
        tx.parse_model(title).alias("_model"),
        tx.parse_carrier(title).alias("_carrier_status"),
        tx.parse_storage(title, list(rules.storages)).alias("_storage_gb"),
        tx.decimal_or_null(F.col("seller_feedback_pct")).alias("_seller_feedback_pct"),
        tx.count_or_zero(F.col("seller_feedback_count")).alias("_seller_feedback_count"),
        tx.decimal_or_null(F.col("product_stars")).alias("_product_stars"),
        tx.count_or_zero(F.col("product_ratings_count")).alias("_product_ratings_count"),
        tx.sealed_flag(title).alias("_sealed"),
        tx.parse_battery(title).alias("_battery_health_pct"),
        tx.parse_price(F.col("price")).alias("_price_cad"),
        tx.parse_shipping(F.col("shipping"), rules.shipping_cap).alias("_shipping_cad"),
        tx.parse_sold_date(F.col("sold_date")).alias("_sold_date"),
    )


def failed_step(rules: CleaningRules = DEFAULT_RULES):
    """Column: number of the first funnel step (2..12) that a parsed row fails, else null."""
    title = F.col("title")
    lo, hi = rules.price_bounds
    checks = [
        (2, F.coalesce(F.lower(title).contains(rules.keyword), F.lit(False))),
        (3, ~title.rlike(tx.accessory_pattern(list(rules.accessory_words)))),
        (4, ~title.rlike(tx.damage_pattern(rules.damage_pattern))),
        (5, ~title.rlike(tx.lot_pattern(list(rules.lot_words), list(rules.lot_units)))),
        (6, F.col("_model").isin(list(rules.models))),
        (7, F.col("_condition").isin(list(rules.conditions))),
        (8, tx.sold_recently(F.col("_sold_date"), rules.as_of, rules.max_age_days)),
        (9, F.col("_storage_gb").isNotNull()),
        (10, F.col("_price_cad").isNotNull()),
        (11, F.col("_price_cad").between(lo, hi)),
        (12, F.col("_seller_feedback_pct").isNotNull()),
    ]
    expr = None
    for step, passes in checks:
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, F.lit(step)) if expr is None else expr.when(fails, F.lit(step))
    return expr.otherwise(F.lit(None).cast("int"))


def annotate(first_sightings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parsed fields plus ``failed_step`` for every first-sighting row, without the raw texts but the id."""
    texts = [c for c in vocab.RAW_FIELDS if c != "listing_id"]
    return parsed_fields(first_sightings, rules).withColumn("failed_step", failed_step(rules)).drop(*texts)


def first_sightings(stacked: DataFrame) -> DataFrame:
    """Step 1: the first row per listing_id in (file_name, line_no) order; null ids form one id.

    ``sightings`` counts the rows that shared the id, so the funnel's raw count
    needs no second pass over the stacked rows.
    """
    return first_by_key(stacked, "listing_id", ["file_name", "line_no", "row_id"], count_as="sightings")


def modelling_table(annotated: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Survivors of the funnel as the 16 declared columns of the modelling table, after the columns in ``also``."""
    out = annotated.where(F.col("failed_step").isNull())
    cols = []
    for f in schema.MODEL_TABLE_SCHEMA.fields:
        src = f.name if f.name in ("row_id", "listing_id") else "_" + f.name
        cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return out.select(*also, *cols)


def clean(stacked: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Stacked raw rows -> modelling table (dedup, 12-step funnel, parsed fields)."""
    return modelling_table(annotate(first_sightings(stacked), rules))


def funnel_report(stacked: DataFrame, annotated: DataFrame,
                  rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows remaining and dropped after each step; a row is charged to the first step it fails.

    Built from partial-aggregated counts (raw rows, repeat sightings and rows
    failing each step) over a 13-row step table; no row-level data reaches a
    single task. When the first sightings carry their ``sightings`` count the
    stacked rows are not read again.
    """
    spark = annotated.sparkSession
    if "sightings" in annotated.columns:
        raw = annotated.select(F.lit(0).alias("step_no"), F.col("sightings").alias("w"))
        repeats = annotated.select(F.lit(1).alias("step_no"), (F.col("sightings") - 1).alias("w"))
        tagged = raw.unionByName(repeats)
    else:
        tagged = (stacked.select(F.lit(0).alias("step_no"), F.lit(1).alias("w"))
                  .unionByName(stacked.select(F.lit(1).alias("step_no"), F.lit(1).alias("w")))
                  .unionByName(annotated.select(F.lit(1).alias("step_no"), F.lit(-1).alias("w"))))
    tagged = tagged.unionByName(annotated.where(F.col("failed_step").isNotNull())
                                .select(F.col("failed_step").alias("step_no"), F.lit(1).alias("w")))
    counts = tagged.groupBy("step_no").agg(F.sum("w").cast("bigint").alias("n"))
    steps = spark.createDataFrame(list(enumerate(rules.steps)), "step_no int, step string")
    joined = steps.join(F.broadcast(counts), "step_no", "left").fillna(0, ["n"])
    ordered = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)
    raw = F.max(F.when(F.col("step_no") == 0, F.col("n"))).over(everything)
    dropped = F.when(F.col("step_no") == 0, F.lit(0)).otherwise(F.col("n")).cast("bigint")
    return (joined.withColumn("dropped", dropped)
            .withColumn("remaining", (raw - F.sum("dropped").over(ordered)).cast("bigint"))
            .select(F.col("step_no").cast("int"), "step", "remaining", "dropped")
            .orderBy("step_no"))
