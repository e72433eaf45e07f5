"""Mix sources to target weights with a Pfair schedule.

Each source is cut into blocks of about equal text size. Slot t of the mixed
order takes one block. For a source with weight w, its k-th block (from 0) is
released at slot floor(k / w) and due by slot ceil((k + 1) / w). Of the
released blocks, the one due first runs, which keeps every source within one
block of its share at every point. A source has a whole number of turns in a
cycle, after which the pattern repeats, so one cycle plans any number of blocks.
What rounding to whole turns adds to a source, its blocks are smaller by, so its
share of the text stays that of its weight over any number of cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.llm.shared import free_name, written

#: Slots in a cycle, if all weights are whole parts of it.
CYCLE = 1000
#: Characters in a block at most, besides those that its last document has over.
BLOCK_CHARS = 200_000
#: Rows of a source that one task numbers.
LANE_ROWS = 5_000


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """Target weights that lift small sources: each size to a power below 1.

    ``sizes`` has source and size; the result source and weight.
    """
    return sizes.select("source", F.pow(F.greatest(F.col("size"), F.lit(1)), F.lit(power)).alias("weight"))


def cycle(weights: DataFrame, slots: int = CYCLE) -> DataFrame:
    """The schedule of one cycle: source, turn (its k-th block in the cycle), turns, size and slot.

    A source's share of ``slots`` is rounded up to whole turns, so the cycle
    can be longer by one slot for each source. ``size`` is the part of a full
    block that each of its blocks has, so that all turns together hold its
    share exactly. With more than ``slots`` / 20 sources, slots are added.
    """
    given = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    every = Window.partitionBy(F.lit(0))  # one row a source
    share = F.col("weight") / F.sum("weight").over(every) * F.greatest(F.lit(slots), F.count("*").over(every) * 20)
    shares = given.withColumn("share", share)
    turns = F.greatest(F.ceil(F.col("share") - 1e-6), F.lit(1)).cast("int")
    shares = shares.withColumn("turns", turns).withColumns(
        {"size": F.col("share") / F.col("turns"), "slots": F.sum("turns").over(every)})
    row = shares.groupBy("slots").agg(F.sort_array(F.collect_list(F.struct("source", "turns", "size"))).alias("all"))

    start = F.struct(F.transform("all", lambda x: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("picks"))
    picks = F.aggregate(F.sequence(F.lit(0), F.col("slots").cast("int") - 1), start, _next_pick)["picks"]
    return (row.select("all", F.posexplode_outer(picks).alias("slot", "at"))
            .select(F.get("all", "at").alias("x"), "slot").select("x.source", "x.turns", "x.size", "slot")
            .withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1))


def _next_pick(state: Column, slot: Column) -> Column:
    """Run the released block that is due first; done counts each source's blocks so far."""
    slots = F.col("slots")
    waiting = F.zip_with(state["done"], F.col("all"), lambda k, x: F.struct(
        F.ceil((k + 1) * slots / x["turns"]).alias("due"), (F.floor(k * slots / x["turns"]) <= slot).alias("released")))
    waiting = F.transform(waiting, lambda x, i: F.when(x["released"], F.struct(x["due"].alias("due"), i.alias("i"))))
    pick = F.array_min(waiting)["i"]
    return F.get(F.transform(F.array(pick), lambda p: F.struct(
        F.transform(state["done"], lambda k, i: k + (i == p).cast("int")).alias("done"),
        F.concat(state["picks"], F.array(p)).alias("picks"))), F.lit(0))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS,
                slots: int = CYCLE, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Give every document its place in the mixed order: columns key, draw, source, block, slot, position.

    ``weights`` has source and weight; by default ``tempered_weights`` of the
    sources' sizes. ``slot`` orders the blocks and ``position`` the documents
    of a block; both are longs from 0. Every document has exactly one place.
    When a source runs out, its later slots stay empty and the others keep
    their proportions. ``draw``, a hash of key and text, fixes the order
    within a source. Sources without a weight get a very small one. A null source is a source of its
    own and null texts have length 0. Repeated rows get places next to each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias(key), F.col(source).cast("string").alias("source"),
                       F.coalesce(F.length(F.col(text)), F.lit(0)).cast("long").alias("chars"),
                       F.xxhash64(F.col(key), F.col(text)).alias("draw"))
    rows = written(spark, rows, "mix_rows")
    sizes = rows.groupBy("source").agg(F.sum("chars").alias("size"), F.count("*").alias("rows"))
    sizes = written(spark, sizes, "mix_sizes")
    plan = cycle(tempered_weights(sizes) if weights is None else _with_rest(weights, sizes), slots)
    plan = written(spark, plan, "mix_cycle")

    # Lanes of about LANE_ROWS rows let many tasks number one large source.
    lanes = F.ceil(F.col("rows") / LANE_ROWS)
    share = F.pmod(F.shiftrightunsigned(F.col("draw"), 1), lanes)
    laned = rows.join(sizes, rows["source"].eqNullSafe(sizes["source"])).select(
        rows[key], rows["source"], "chars", "draw", share.alias("lane"))
    by_lane = laned.groupBy("source", "lane").agg(F.sum("chars").alias("chars"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_lane.select(F.col("source").alias("of"), F.col("lane").alias("at"),
                             F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "lane").orderBy("draw", key)
    begun = (laned.withColumn("begun", F.sum("chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"))
             .withColumn("nth", F.row_number().over(within)))
    placed = begun.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("at")))
    placed = placed.select(key, "draw", "source", (F.col("offset") + F.col("begun")).alias("begin"), "lane", "nth")

    turns = plan.groupBy("source").agg(F.max("turns").alias("turns"), F.max("size").alias("size"), F.sort_array(F.collect_list(
        F.struct("turn", "slot"))).alias("pattern")).withColumnRenamed("source", "of")
    length = plan.agg(F.count("*").alias("length")).first()["length"]
    timed = placed.join(turns, placed["source"].eqNullSafe(turns["of"])).withColumn(  # one row a source
        "block", F.floor(F.col("begin") / (F.col("size") * block_chars)))
    slot = F.floor(F.col("block") / F.col("turns")) * length + F.element_at(
        F.col("pattern")["slot"], (F.col("block") % F.col("turns")).cast("int") + 1)
    return timed.select(key, "draw", F.col("source").alias(source), "block", slot.cast("long").alias("slot"),
                        (F.col("lane") * (1 << 40) + F.col("nth") - 1).cast("long").alias("position"))


def _with_rest(weights: DataFrame, sizes: DataFrame) -> DataFrame:
    """Given weights, and for sources without one the smallest there is."""
    given = weights.select(F.col("source").alias("of"), "weight").where("weight > 0")
    return sizes.join(given, sizes["source"].eqNullSafe(given["of"]), "left").select(
        "source", F.coalesce("weight", F.lit(1e-9)).alias("weight"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                   source: str = "source", place: str | None = None) -> DataFrame:
    """The rows of ``docs`` in the mixed order: sorted partitions, and partitions in sequence.

    Written as files, they can be read one after the other as a mixed stream.
    With ``place``, rows stay where they are, and a column of that name sorts them in this order.
    """
    docs = docs if place is None else docs.drop(place)
    places = mix_sources(docs, weights, key=key, text=text, source=source)
    slot, position, name, draw = (free_name(n, docs.columns) for n in ("slot", "position", "key", "draw"))
    places = places.groupBy(F.col(key).alias(name), F.col("draw").alias(draw)).agg(
        F.min("slot").alias(slot), F.min("position").alias(position))
    same = (F.xxhash64(docs[key], docs[text]) == places[draw]) & docs[key].eqNullSafe(places[name])
    placed = docs.join(places, same)
    if place is not None:
        return placed.select(*docs.columns, F.struct(F.col(slot).alias("slot"), F.col(position).alias("position")).alias(place))
    return placed.repartitionByRange(slot, position).sortWithinPartitions(slot, position).select(*docs.columns)
