"""Keep-first deduplication by key.

``first_by_key`` keeps, per key, the row that is smallest in the given order.
It is a hash aggregate of ``min_by(row, order)``, so each map task keeps only
its own first row per key before the shuffle. A hot key (for example the one
group that all null ids form) therefore sends one partial row per task, not
all its rows, to a single reducer. ``dropDuplicates`` would keep an arbitrary
row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, key: str | list[str], order: list[str | Column],
                 count_as: str | None = None) -> DataFrame:
    """One row per distinct key (nulls form one key): the row first in ``order``.

    With ``count_as`` the number of rows that shared the key is kept too.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    aggs = [F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    return picked.select(*[F.col("__first")[c].alias(c) for c in cols], *([count_as] if count_as else []))
