"""Seeded train/test splits and contiguous folds with exact sizes.

Both rank rows with the distributed ``ordered_index`` (no single-task window):
the holdout by a keyed uniform number, so the same seed and rows give the
same split at any partitioning; the folds by ``row_id``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.randomness import uniform
from .ranking import ordered_index


def test_size(n: int, share: float = 0.2) -> int:
    """ceil(share * n) in exact arithmetic (0.2 * 15 is 3, not 4)."""
    frac = Fraction(str(share)) * n
    return -(-frac.numerator // frac.denominator)


def holdout_split(rows: DataFrame, seed: int = 42, share: float = 0.2, key: str = "row_id") -> DataFrame:
    """(row_id, split): exactly ceil(share * n) rows 'test', the rest 'train'."""
    n = rows.count()
    k = test_size(n, share)
    ranked = ordered_index(rows.select(key).withColumn("__u", uniform(seed, "split", F.col(key))),
                           ["__u", key], "__r")
    return ranked.select(key, F.when(F.col("__r") <= k, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def fold_sizes(m: int, folds: int = 3) -> list[int]:
    return [m // folds + (1 if i < m % folds else 0) for i in range(folds)]


def kfold_assign(rows: DataFrame, folds: int = 3, key: str = "row_id") -> DataFrame:
    """(row_id, fold): contiguous near-equal folds in ``key`` order; the first m mod k folds get one more."""
    m = rows.count()
    sizes = fold_sizes(m, folds)
    ranked = ordered_index(rows.select(key), [key], "__r")
    fold = None
    bound = 0
    for i, size in enumerate(sizes[:-1]):
        bound += size
        fold = F.when(F.col("__r") <= bound, F.lit(i)) if fold is None else fold.when(F.col("__r") <= bound, F.lit(i))
    last = F.lit(folds - 1)
    fold = last if fold is None else fold.otherwise(last)
    return ranked.select(key, fold.cast("int").alias("fold"))
