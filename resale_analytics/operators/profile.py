"""Per-column profile of a table: fill counts, distinct values and modes, ranges.

Text columns are unpivoted to (column, value) pairs and counted with a
partial-aggregated ``groupBy``, so the work is bounded by the number of
distinct values, not rows; numeric and date columns take one global
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = ("column_name string, ordinal int, non_null bigint, distinct bigint, top string, "
                  "mean double, min_value double, max_value double, min_date date, max_date date")


def profile_table(df: DataFrame, exclude: tuple[str, ...] = ("row_id", "listing_id")) -> DataFrame:
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name not in exclude]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    dates = [f.name for f in fields if isinstance(f.dataType, (T.DateType, T.TimestampType))]
    numeric = [f.name for f in fields if f.name not in text and f.name not in dates]
    catalog = spark.createDataFrame([(f.name, i + 1) for i, f in enumerate(fields)],
                                    "column_name string, ordinal int")

    parts = []
    if text:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text
        ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
        per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("non_null"),
            F.count(F.lit(1)).cast("bigint").alias("distinct"),
            F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        ).select("column_name", "non_null", "distinct", "top",
                 *[F.lit(None).cast(t).alias(c) for c, t in
                   (("mean", "double"), ("min_value", "double"), ("max_value", "double"),
                    ("min_date", "date"), ("max_date", "date"))]))
    if numeric or dates:
        aggs = []
        for c in numeric:
            aggs += [F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                     F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                     F.max(F.col(c).cast("double")).alias(f"{c}__max")]
        for c in dates:
            aggs += [F.count(c).alias(f"{c}__n"), F.min(F.col(c).cast("date")).alias(f"{c}__min"),
                     F.max(F.col(c).cast("date")).alias(f"{c}__max")]
        one = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("non_null"),
                         F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__min").alias("min_value"),
                         F.col(f"{c}__max").alias("max_value"),
                         F.lit(None).cast("date").alias("min_date"),
                         F.lit(None).cast("date").alias("max_date")) for c in numeric]
        rows += [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("non_null"),
                          F.lit(None).cast("double").alias("mean"),
                          F.lit(None).cast("double").alias("min_value"),
                          F.lit(None).cast("double").alias("max_value"),
                          F.col(f"{c}__min").alias("min_date"),
                          F.col(f"{c}__max").alias("max_date")) for c in dates]
        parts.append(one.select(F.explode(F.array(*rows)).alias("r")).select(
            "r.column_name", "r.non_null", F.lit(None).cast("bigint").alias("distinct"),
            F.lit(None).cast("string").alias("top"), "r.mean", "r.min_value", "r.max_value",
            "r.min_date", "r.max_date"))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    out = catalog.join(stats, "column_name", "left")
    text_zero = F.col("column_name").isin(text)
    return out.select(
        "column_name", "ordinal",
        F.coalesce("non_null", F.lit(0).cast("bigint")).alias("non_null"),
        F.when(text_zero, F.coalesce("distinct", F.lit(0).cast("bigint"))).alias("distinct"),
        "top", "mean", "min_value", "max_value", "min_date", "max_date",
    ).orderBy("ordinal")
