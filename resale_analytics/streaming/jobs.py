"""Structured Streaming jobs: listing ingest, request scoring, page extraction.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into one output folder
per micro-batch id. A batch that is replayed after a failure overwrites its
own folder, so outputs are exactly-once whatever the batching, and a stopped
job resumes from its checkpoint.

The jobs that remember every id forever keep them in the output tables
themselves: a batch reads only the folders of earlier batch ids, so a replay
sees the same state as the first attempt. ``ingest_recent`` forgets ids, and a
batch reads only those that the one before it still remembered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import session as sess
from ..operators import cards as cd
from ..operators.dedup import first_by_key
from ..operators.ranking import broadcast_if_small
from ..plans import serving as srv
from ..sources import pages as pg
from ..sources import tables

LISTING_ORDER = ["file_name", "line_no", "row_id"]


def stream_source(path: str) -> str:
    """A glob that matches exactly ``path``: the file stream source needs a glob or a folder."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _earlier(spark: SparkSession, root: str, batch_id: int, schema: str, last_only: bool = False) -> DataFrame:
    """Rows written by batches before ``batch_id``, or by the one just before it (empty before the first batch)."""
    try:
        df = spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a failed read must not pass for an empty history
        return spark.createDataFrame([], schema)
    if "batch_id" not in df.columns:
        return df  # no batch has written a row yet
    return df.where(F.col("batch_id") == batch_id - 1 if last_only else F.col("batch_id") < batch_id).drop("batch_id")


def _ddl(schema: StructType, without: tuple[str, ...] = ()) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name not in without)


def _run(query_writer, trigger_once: bool = True):
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer
    query = writer.start()
    query.awaitTermination()
    return query


def ingest_listings(spark: SparkSession, source: str, snapshot_files: DataFrame, out_root: str,
                    checkpoint: str, mode: str = "sold", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest listing rows from ``source`` (Parquet files as they arrive) into first sightings.

    Each batch keeps, per listing id, its earliest row by (file_name,
    line_no) and appends it when it is earlier than every row already stored
    for that id, including ids whose stored row was rejected by the funnel.
    The final first-sighting table is the earliest stored row per id.

    Rows of a file that ``snapshot_files`` doesn't list yet wait beside the
    output, and each later batch looks their file up again.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(source))
    files = snapshot_files.where(F.col("mode") == mode).select("file_name", "header")
    listed = snapshot_files.select("file_name").distinct()
    waiting = f"{out_root.rstrip('/')}_waiting"
    cols = [c for c in schema.fieldNames() if c != "ingested_at"]
    row_schema = _ddl(schema, ("ingested_at",))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.unionByName(_earlier(spark, waiting, batch_id, _ddl(schema), last_only=True))
        batch.join(broadcast_if_small(listed), "file_name", "left_anti").write.mode("overwrite") \
            .parquet(_batch_path(waiting, batch_id))
        bound = batch.join(broadcast_if_small(files), "file_name")
        for c in cols:
            if c in ("row_id", "file_name", "line_no"):
                continue
            bound = bound.withColumn(c, F.when(F.array_contains(F.col("header"), c), F.col(c)))
        best = first_by_key(bound.select(*cols), "listing_id", LISTING_ORDER)
        stored = _earlier(spark, out_root, batch_id, row_schema)
        stored_best = stored.groupBy("listing_id").agg(F.min(F.struct(*LISTING_ORDER)).alias("__prev"))
        cand = best.join(stored_best, best.listing_id.eqNullSafe(stored_best.listing_id), "left") \
            .drop(stored_best.listing_id)
        keep = cand.where(F.col("__prev").isNull() | (F.struct(*LISTING_ORDER) < F.col("__prev"))).drop("__prev")
        keep.write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return first_sightings(spark, out_root)


def first_sightings(spark: SparkSession, out_root: str) -> DataFrame:
    """The earliest stored row per listing id of an ingest output folder."""
    return first_by_key(spark.read.parquet(out_root).drop("batch_id"), "listing_id", LISTING_ORDER)


def clean_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The modelling table of an ingest output: the funnel over its first sightings."""
    from ..operators import cleaning
    return cleaning.modelling_table(cleaning.annotate(first_sightings(spark, out_root)))


def stream_ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of every listing id of the sold files, ingested as a stream."""
    base = sess.work_path(spark, "stream_ingest_listings")
    out = ingest_listings(spark, f"{folder.rstrip('/')}/listing_rows.parquet", tables.snapshot_files(spark, folder),
                          f"{base}/first_sightings", f"{base}/checkpoint")
    return out.select("row_id", "file_name", "line_no", "listing_id", "title", "condition", "price", "shipping",
                      "seller_name", "seller_feedback_pct", "seller_feedback_count", "product_stars",
                      "product_ratings_count", "location", "sold_date", "page")


#: Which of a day's rows counts as the first to arrive.
ARRIVAL_ORDER = ["ingested_at", "file_name", "line_no", "row_id"]


def _kept_days(last: Column, found: Column, days: int) -> Column:
    """struct(last, kept): the days in ``found`` (in order) that are at least ``days`` after the one kept before."""
    def step(acc: Column, day: Column) -> Column:
        new = F.struct(day.alias("last"), F.array_append(acc["kept"], day).alias("kept"))
        return F.when(acc["last"].isNull() | (day - acc["last"] >= days), new).otherwise(acc)

    return F.aggregate(found, F.struct(last.alias("last"), F.array().cast("array<int>").alias("kept")), step)


def ingest_recent(spark: SparkSession, source: str, files: DataFrame, out_root: str, checkpoint: str,
                  days: int = 120, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest listing rows, keeping the first to arrive of each id and forgetting the id ``days`` days later.

    A row is a repeat when a kept row of its id arrived less than ``days`` days
    before. Days are those of ``ingested_at``. Rows that are more than ``days``
    days older than the newest of earlier batches are too late and left out,
    and so are rows without ``ingested_at``.

    Beside the output, each batch writes the ids it remembers with the day of
    their last kept row. The next batch reads those alone, so neither the
    memory of ids nor the work of a batch grows with the history.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = (reader.parquet(stream_source(source)).where(F.col("ingested_at").isNotNull())
              .join(broadcast_if_small(files.select("file_name").distinct()), "file_name", "left_semi")
              .select(*schema.fieldNames()))
    remembered, newest_rows = f"{out_root.rstrip('/')}_remembered", f"{out_root.rstrip('/')}_newest"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = _earlier(spark, newest_rows, batch_id, "newest timestamp").agg(F.max("newest")).first()[0]
        batch.agg(F.max("ingested_at").cast("timestamp").alias("newest")).write.mode("overwrite") \
            .parquet(_batch_path(newest_rows, batch_id))
        if newest is not None:
            batch = batch.where(F.col("ingested_at") >= F.lit(newest) - F.make_dt_interval(F.lit(days)))
        day = F.unix_date(F.to_date("ingested_at"))
        first = first_by_key(batch.withColumn("__day", day), ["listing_id", "__day"], ARRIVAL_ORDER)
        found = first.groupBy("listing_id").agg(F.sort_array(F.collect_list("__day")).alias("__days"),
                                                F.collect_list(F.struct("__day", F.struct(*schema.fieldNames()).alias("row"))).alias("__rows"))
        known = _earlier(spark, remembered, batch_id, "listing_id string, last int", last_only=True) \
            .select(F.col("listing_id").alias("__id"), F.col("last").alias("__last"))
        both = found.join(known, found.listing_id.eqNullSafe(known["__id"]), "full")
        chosen = _kept_days(F.col("__last"), F.coalesce("__days", F.array().cast("array<int>")), days)
        rows = F.filter("__rows", lambda r: F.array_contains(F.col("__chosen.kept"), r["__day"]))
        both.withColumn("__chosen", chosen).select(
            F.coalesce("listing_id", "__id").alias("listing_id"), F.col("__chosen.last").alias("last"),
            F.transform(rows, lambda r: r["row"]).alias("rows")).write.mode("overwrite").parquet(f"{checkpoint}_chosen/{batch_id}")
        done = spark.read.parquet(f"{checkpoint}_chosen/{batch_id}")
        # A row may be ``days`` days late; two more cover the parts of days and the time zone.
        oldest = F.unix_date(F.to_date(F.lit(newest))) - 2 * days - 2 if newest is not None else F.lit(None)
        done.where(F.coalesce(F.col("last") >= oldest, F.lit(True))).select("listing_id", "last") \
            .write.mode("overwrite").parquet(_batch_path(remembered, batch_id))
        done.select(F.inline("rows")).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return spark.read.schema(schema).parquet(out_root).select(*schema.fieldNames())


def stream_ingest_watermarked(spark: SparkSession, folder: str, days: int = 120) -> DataFrame:
    """The first arrival of every listing in the sold files, with ids forgotten after ``days`` days."""
    base = sess.work_path(spark, "stream_ingest_watermarked")
    return ingest_recent(spark, f"{folder.rstrip('/')}/listing_rows.parquet",
                         tables.snapshot_files(spark, folder).where(F.col("mode") == "sold"),
                         f"{base}/rows", f"{base}/checkpoint", days)


def score_requests_stream(spark: SparkSession, source: str, folder: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Score requests as they arrive with the latest specs, after they pass the parity gate.

    Returns the scored rows, or None when a chosen spec fails the gate (no
    request is scored then). Rejected requests go to a side folder with their
    reasons.
    """
    try:
        latest = srv.gated_latest_specs(spark, folder)
    except srv.ParityGateFailed:
        return None
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = srv.validate_frame(batch).persist()
        srv.score_checked(checked, latest).write.mode("overwrite").parquet(_batch_path(f"{out_root}/scored", batch_id))
        checked.where(~F.col("valid")).select("request_id", "errors").write.mode("overwrite") \
            .parquet(_batch_path(f"{out_root}/rejected", batch_id))
        checked.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return spark.read.parquet(f"{out_root}/scored").drop("batch_id")


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored requests scored as a stream; no rows when the parity gate fails."""
    base = sess.work_path(spark, "stream_score_requests")
    out = score_requests_stream(spark, f"{folder.rstrip('/')}/score_requests.parquet", folder,
                                f"{base}/out", f"{base}/checkpoint")
    cols = ("request_id bigint, valid boolean, predicted_price_cad double, price_low_cad double, "
            "price_high_cad double, predicted_shipping_cad double, shipping_low_cad double, "
            "shipping_high_cad double, trained_on string")
    if out is None:
        return spark.createDataFrame([], cols)
    return out.select("request_id", "valid", "predicted_price_cad", "price_low_cad", "price_high_cad",
                      "predicted_shipping_cad", "shipping_low_cad", "shipping_high_cad", "trained_on")


NEW_SCHEMA = ("run_id bigint, snapshot date, mode string, query_seq int, page int, position int, listing_id string, "
              "title string, condition string, price string, shipping string, seller_name string, "
              "seller_feedback_pct string, seller_feedback_count bigint, product_stars string, "
              "product_ratings_count string, location string, sold_date string")


def page_listings_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New listings from result pages as they are stored, remembering ids already seen per run."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select("page_key", *cd.PAGE_COLUMNS).persist()  # without their HTML, which would fill the memory
        fields = cd.card_fields(pg.card_structure(batch, pages.count()))
        fresh = cd.new_per_run(fields, pages)
        seen = _earlier(spark, out_root, batch_id, NEW_SCHEMA).select("run_id", "listing_id").distinct()
        out = fresh.join(seen, ["run_id", "listing_id"], "left_anti")
        out.select(*[c.split()[0] for c in NEW_SCHEMA.split(", ")]).write.mode("overwrite") \
            .parquet(_batch_path(out_root, batch_id))
        pages.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out_root).drop("batch_id")


def stream_page_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored result pages processed as a stream into new listings per run."""
    base = sess.work_path(spark, "stream_page_listings")
    return page_listings_stream(spark, f"{folder.rstrip('/')}/result_pages.parquet", f"{base}/new",
                                f"{base}/checkpoint")
