"""Filter interaction audit: what each filter of a chain removes, whatever the order of the filters.

A document fails some set of filters. Only the number of documents for each
such set matters, so a table of any size shrinks to a few rows for each part of
the corpus. From them follows what every coalition of filters removes
together, and from that the effect of each filter at each step of each order.

The fair share of a filter is its Shapley value, found by the potential of
Hart and Mas-Colell: the potential of a coalition is what it removes plus the
potentials of the coalitions with one filter less, divided by its size. A
filter's share is the potential of all filters minus that without it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.shared import WORD_GAP, text_or_empty, written

COUNTS = ("n", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A under 200 words, B fewer than half of its words distinct, C more than 2 percent
    capital letters, D any symbol of ``#$%&*|``."""
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], key: str = "doc_id",
                   text: str = "text", part: str = "source") -> DataFrame:
    """Documents, good and toxic ones for each part and set of failed filters: part, mask, n, good, toxic.

    Bit i of ``mask`` stands for filter i; the bit after the last one marks
    copies of a text that a row with a smaller key has.
    """
    copy = 1 << len(filters)
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("of")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    failed = [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters.values())]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       reduce(Column.__add__, failed, F.lit(0)).alias("mask"),
                       F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"))
    rows = rows.join(marks, F.col("key") == F.col("of"), "left").select(
        F.col("key").isNull().alias("unkeyed"), "key", "part", "mask", "digest",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:]])
    rows = written(docs.sparkSession, rows, "failed_filters")

    # Every row counts as a copy; then the first row of each text is moved. So no text is ever gathered.
    first = rows.groupBy("digest").agg(
        F.min(F.struct("unkeyed", "key", "part", "mask", *COUNTS[1:])).alias("x")).select("x.*")
    moved = lambda df, mask, sign: df.select("part", mask.alias("mask"), F.lit(sign).cast("long").alias("n"),
                                             *[(sign * F.col(c)).alias(c) for c in COUNTS[1:]])
    as_copy = F.col("mask") + copy
    every = moved(rows, as_copy, 1).union(moved(first, as_copy, -1)).union(moved(first, F.col("mask"), 1))
    return every.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _added(values, start: int = 0) -> Column:
    return F.aggregate(values, F.lit(start).cast("long"), lambda a, x: a + x)


def order_effects(counts: DataFrame, names: list[str]) -> DataFrame:
    """One row for each part, order of the filters ``names`` and step; see ``audit_filters``."""
    size, every = len(names), (1 << len(names)) - 1
    bits = [1 << i for i in range(size)]
    # At most one row for each set of filters is gathered.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("sets"))

    def lost(count: str) -> Column:
        """What each coalition removes, from the empty one to all filters."""
        return F.transform(F.sequence(F.lit(0), F.lit(every)), lambda s: _added(F.transform(
            "sets", lambda x: F.when(x["mask"].bitwiseAND(s) != 0, x[count]).otherwise(0))))

    parts = parts.select("part", _added(F.col("sets")["n"]).alias("all"), *[lost(c).alias(c) for c in COUNTS])

    # Potentials are kept in whole parts: none has a denominator other than the sizes of coalitions.
    unit = math.lcm(*range(1, size + 1))
    without = lambda p, s: reduce(Column.__add__, [
        F.when(s.bitwiseAND(F.lit(b)) != 0, F.get(p, s.bitwiseXOR(F.lit(b)))).otherwise(0) for b in bits])
    potential = F.aggregate(
        F.sequence(F.lit(1), F.lit(every)), F.array(F.lit(0).cast("long")), lambda p, s: F.concat(p, F.array(
            F.call_function("div", unit * F.get("n", s) + without(p, s), F.bit_count(s).cast("long")))))
    parts = parts.withColumn("potential", potential)

    orders = F.array(*[F.struct(F.lit("".join(names[i] for i in o)).alias("filter_order"),
                                F.lit([bits[i] for i in o]).alias("bits")) for o in permutations(range(size))])
    steps = (parts.withColumn("order", F.explode(orders))
             .select("part", "all", *COUNTS, "potential", "order.*", F.posexplode("order.bits").alias("at", "bit"))
             .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("at")), F.lit(0), lambda a, b: a + b))
             .withColumn("after", F.col("before") + F.col("bit")))
    gone = lambda c: F.get(c, F.col("after")) - F.get(c, F.col("before"))
    rest = F.lit(every) - F.col("bit")
    return steps.select(
        "part", "filter_order", (F.col("at") + 1).cast("int").alias("step"),
        (F.col("all") - F.get("n", F.col("after"))).alias("kept"), gone("n").alias("removed"),
        (F.get("n", F.col("bit")) - gone("n")).alias("redundant"),
        (F.get("n", F.lit(every)) - F.get("n", rest)).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"),
        (math.factorial(size) // unit * (F.get("potential", F.lit(every)) - F.get("potential", rest))).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E",
                  key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each filter does to each part of ``docs`` at each step of every order of the filters.

    ``filters`` maps short names to conditions under which a row fails, by
    default ``text_filters``; a null condition is a pass. The last filter,
    ``copies``, fails rows whose text a row with a smaller key has anywhere in
    the table. ``labels`` has the key and the columns quality and toxic.

    Columns: part, filter_order, step (from 1), and the documents kept after
    the step, removed by it, redundant (they fail its filter but went before),
    unique_fails (they fail no other filter), good_lost and toxic_lost (removed
    documents with that label), shapley (removed by this filter, summed over
    all orders).

    A null text counts as empty and a null part as the empty string. A null key
    is larger than any other and has no labels; of rows that repeat key and
    text, one counts as the first. A document labelled twice is good or toxic if any label
    says so. An empty table gives no rows. Other columns are ignored.
    """
    docs = docs.withColumn(text, text_or_empty(text))
    filters = text_filters(F.col(text)) if filters is None else filters
    return order_effects(failure_counts(docs, labels, filters, key, text, part), [*filters, copies])
