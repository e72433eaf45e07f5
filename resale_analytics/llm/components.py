"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns node and component.

    ``links`` has the long columns a and b; nodes without a link are absent.
    Each round ties all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller, until nothing changes. A round groups
    and joins; a node with very many links sends one row from each task.
    """
    spark = links.sparkSession
    edges = written(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("to"))
        large = (both.join(least, F.col("a") == F.col("of")).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "to").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("to"))
        tied = large.join(least, F.col("a") == F.col("of"))
        small = tied.select("a", F.col("to").alias("b")).union(tied.where("b != to").select(F.col("b").alias("a"), "to"))
        edges = written(spark, small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops).distinct()
