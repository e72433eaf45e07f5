"""Declared schemas of the raw listing rows and the typed modelling table."""

from __future__ import annotations

from pyspark.sql import types as T

from . import vocab

RAW_LISTING_FIELDS = [f for f in vocab.RAW_FIELDS]

RAW_LISTING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_LISTING_FIELDS])

MODEL_TABLE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("listing_id", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("carrier_status", T.StringType()),
    T.StructField("storage_gb", T.DoubleType()),
    T.StructField("seller_feedback_pct", T.DoubleType()),
    T.StructField("seller_feedback_count", T.LongType()),
    T.StructField("product_stars", T.DoubleType()),
    T.StructField("product_ratings_count", T.LongType()),
    T.StructField("sealed", T.IntegerType()),
    T.StructField("battery_health_pct", T.DoubleType()),
    T.StructField("price_cad", T.DoubleType()),
    T.StructField("shipping_cad", T.DoubleType()),
    T.StructField("sold_date", T.DateType()),
])

MODEL_TABLE_COLUMNS = [f.name for f in MODEL_TABLE_SCHEMA.fields]

# Stacked raw rows: arrival order key, source, then the raw text fields.
STACKED_COLUMNS = ["seq", "row_id", "file_name"] + [
    "listing_id", "title", "condition", "price", "shipping", "seller_name",
    "seller_feedback_pct", "seller_feedback_count", "product_stars",
    "product_ratings_count", "location", "sold_date", "page",
]
