"""Distributed dense ranking, exact quantiles and size-checked broadcasts.

``ordered_index`` numbers rows 1..n in a total order without moving all rows
into one task: rows are range-partitioned on the order key (Spark samples the
key to balance the ranges), sorted within each range, numbered by position,
and shifted by the row counts of the earlier ranges. Only the per-range counts
(one row per partition) are broadcast. The order key must be unique, so
callers end it with a key column; equal keys would otherwise all land in one
range.

The range-partitioned rows are persisted before they are counted: Spark seeds
its range sampling by RDD id, so two separate range exchanges of the same rows
could draw different bounds, and the counts would not match the partitions
they describe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path

_POS_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition id above bit 33


def ordered_index(df: DataFrame, order: list[Column | str], name: str = "seq",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()
                          - F.col("__pid").cast("bigint") * F.lit(_POS_SHIFT)))
    # Written, so that a place once given stays, and no cached table is left behind.
    path = work_path(spark, "ordered_rows")
    ranged.write.mode("errorifexists").parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__off") + F.col("__pos") + 1)
            .drop("__pid", "__pos", "__off"))


def exact_quantiles(df: DataFrame, value: str, quantiles: list[float] | tuple[float, ...],
                    by: list[str] | None = None) -> DataFrame:
    """Quantiles of ``value`` with linear interpolation, whatever the size of a group.

    Returns ``by``, ``rows`` and ``quantiles`` (an array, null without values).
    Equal values are counted first. The counts are cut into ranges of values,
    and only the ranges that hold a wanted rank are sorted, so no task holds
    more than one range. Nulls in ``value`` count as rows only.
    """
    spark, by = df.sparkSession, by or []
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__rows"))
    ranged = counts.repartitionByRange(*by, value).select(
        *by, F.col(value).alias("__v"), "__rows", F.when(F.col(value).isNotNull(), F.col("__rows")).otherwise(0).alias("__n"),
        F.spark_partition_id().alias("__part"))
    path = work_path(spark, "value_ranges")
    ranged.write.mode("errorifexists").parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    group = Window.partitionBy(*(by or [F.lit(0)]))
    earlier = (Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy(*by, "__part").agg(F.sum("__n").alias("__size"), F.sum("__rows").alias("__rows"))
             .select(*[F.col(c).alias(f"__by_{c}") for c in by], F.col("__part").alias("__at"), "__size",
                     F.sum("__rows").over(group).alias("rows"), F.sum("__size").over(group).alias("__total"),
                     F.coalesce(F.sum("__size").over(group.orderBy("__part").rowsBetween(*earlier)), F.lit(0)).alias("__before")))
    place = [F.lit(q) * (F.col("__total") - 1) for q in quantiles]

    def holds(rank: Column, start: Column, size: str) -> Column:
        return (start <= rank) & (rank < start + F.col(size))

    wanted = F.col("__total") == 0
    for p in place:
        wanted |= holds(F.floor(p), F.col("__before"), "__size") | holds(F.ceil(p), F.col("__before"), "__size")
    same = F.col("__part") == F.col("__at")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    within = F.sum("__n").over(Window.partitionBy(*by, "__part").orderBy("__v").rowsBetween(*earlier))
    near = (ranged.drop("__rows").join(sizes.where(wanted), same)
            .withColumn("__start", F.col("__before") + F.coalesce(within, F.lit(0))))
    ends = []
    for i, p in enumerate(place):
        ends += [F.max(F.when(holds(rank, F.col("__start"), "__n"), F.col("__v"))).alias(f"__{name}{i}")
                 for name, rank in (("low", F.floor(p)), ("high", F.ceil(p)))]
    found = near.groupBy(*by).agg(F.max("rows").alias("rows"), F.max("__total").alias("__total"), *ends)
    between = []
    for i, p in enumerate(place):
        low, high, share = F.col(f"__low{i}"), F.col(f"__high{i}"), p - F.floor(p)
        between.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return found.select(*by, F.coalesce("rows", F.lit(0)).alias("rows"),
                        F.when(F.col("__total") > 0, F.array(*between)).alias("quantiles"))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows`` rows.

    Above the limit the frame is returned unchanged and the join planner falls
    back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
