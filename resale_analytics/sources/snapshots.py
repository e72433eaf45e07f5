"""Snapshot history: stacking stored listing rows, and CSV snapshot files.

A snapshot is one stored file of search results. Files written before a
column existed lack it (old files have no ``sold_date``), so rows are bound to
fields by the file's header, by name, never by position.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema, vocab
from ..operators.ranking import broadcast_if_small, ordered_index
from ..session import work_path

LISTING_FIELDS = [f for f in vocab.RAW_FIELDS]


class NoSnapshotFiles(ValueError):
    """Raised when no snapshot file matches the requested mode or names."""


def choose_files(snapshot_files: DataFrame, mode: str | None = "sold",
                 file_names: Sequence[str] | None = None) -> DataFrame:
    """Snapshot files by explicit name list, else by mode; fails when none match."""
    if file_names is not None:
        chosen = snapshot_files.where(F.col("file_name").isin(list(file_names)))
    elif mode is not None:
        chosen = snapshot_files.where(F.col("mode") == mode)
    else:
        chosen = snapshot_files
    chosen = chosen.select("file_name", "mode", "snapshot", "header")
    if chosen.limit(1).count() == 0:
        raise NoSnapshotFiles(f"no snapshot file matches mode={mode!r} names={file_names!r}")
    return chosen


def bind_by_header(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Join rows to their file and null every field that the file's header lacks."""
    joined = rows.join(broadcast_if_small(files), "file_name")

    def field(name: str) -> Column:
        return F.when(F.array_contains(F.col("header"), name), F.col(name)).cast("string").alias(name)

    keep = [c for c in rows.columns if c not in LISTING_FIELDS]
    extra = [c for c in ("mode", "snapshot") if c in files.columns]
    return joined.select(*keep, *[field(f) for f in LISTING_FIELDS], *extra)


def stack_snapshots(listing_rows: DataFrame, snapshot_files: DataFrame, mode: str | None = "sold",
                    file_names: Sequence[str] | None = None, with_seq: bool = True) -> DataFrame:
    """One row per listing row of the chosen files, fields bound by header name.

    ``seq`` is the arrival rank by (file_name, line_no), from 1; row_id breaks
    ties. Blank text stays blank.
    """
    files = choose_files(snapshot_files, mode, file_names)
    bound = bind_by_header(listing_rows, files)
    if with_seq:
        bound = ordered_index(bound, ["file_name", "line_no", "row_id"], "seq")
    cols = (["seq"] if with_seq else []) + ["row_id", "file_name", "line_no"] + LISTING_FIELDS
    return bound.select(*cols)


def _header_fields(line: str) -> list[str]:
    return next(csv.reader([line.removeprefix("\ufeff")]), [])


def load_snapshot_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the snapshot CSV files below ``folder`` as text, bound to fields by each file's own header.

    Columns: seq (the place over all files in name order, from 1), file_name
    (below ``folder``), line_no (the record's place in its file) and the raw
    fields; those that a file lacks, and empty values, are null. Columns of
    other names are ignored. A record may hold line breaks; a line break is a
    line feed.

    Files with equal headers are read together. A file goes to one task whole,
    so the numbers that its records get there follow each other. The
    records are kept as Parquet, and only their numbers are read again to place
    the files one after the other.
    """
    root = folder.rstrip("/")
    name = F.substring_index(F.col("_metadata.file_path"), f"/{root.rpartition('/')[2]}/", -1)
    found = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    try:
        lines = spark.read.options(**found).text(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoSnapshotFiles(f"no folder {folder}") from error
    first = lines.where(F.col("_metadata.file_block_start") == 0).select(
        name.alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    headers: dict[str, list[str]] = {}
    for file in first.groupBy("file").agg(F.min_by("value", "at").alias("header")).collect():
        headers.setdefault(file["header"], []).append(f"{root}/{file['file']}")
    if not headers:
        raise NoSnapshotFiles(f"no snapshot CSV file in {folder}")

    records = None
    for header, paths in headers.items():
        fields = [f.strip() for f in _header_fields(header)]
        read = (spark.read.schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(fields))]))
                .options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', encoding="UTF-8").csv(paths))
        value = lambda f: F.nullif(F.col(f"c{fields.index(f)}"), F.lit("")) if f in fields else F.lit(None).cast("string")
        own = read.select(name.alias("file_name"), F.monotonically_increasing_id().alias("at"),
                          *[value(f).alias(f) for f in LISTING_FIELDS])
        records = own if records is None else records.union(own)
    path = work_path(spark, "snapshot_records")
    records.write.parquet(path)
    records = spark.read.schema(records.schema).parquet(path)

    files = records.groupBy("file_name").agg(F.min("at").alias("first"), F.count("*").alias("records"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    line = F.col("at") - F.col("first") + 1
    return records.join(files, "file_name").select((F.col("before") + line).alias("seq"), "file_name",
                                                   line.cast("int").alias("line_no"), *LISTING_FIELDS)


def write_snapshot_csv(rows: DataFrame, path: str, fields: Sequence[str] = LISTING_FIELDS,
                       partition_cols: Sequence[str] = ("mode", "snapshot")) -> None:
    """Write raw rows as UTF-8 CSV with a header, one folder per mode and date.

    Text with commas, quotes, line breaks and non-ASCII characters is quoted
    so that reading back with the same options gives the same values.
    """
    cols = list(partition_cols) + [f for f in fields if f not in partition_cols]
    (rows.select(*[F.col(c) if c in partition_cols else F.col(c).cast("string") for c in cols])
     .write.mode("errorifexists")
     .partitionBy(*partition_cols)
     .option("header", True).option("escape", '"').option("quoteAll", True)
     .option("encoding", "UTF-8").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_written_snapshots(spark: SparkSession, path: str, fields: Sequence[str] = LISTING_FIELDS,
                           partition_schema: T.StructType | None = None) -> DataFrame:
    """Read back what ``write_snapshot_csv`` wrote, every value as text."""
    part = partition_schema or T.StructType([T.StructField("mode", T.StringType()),
                                            T.StructField("snapshot", T.DateType())])
    file_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields] + list(part.fields))
    return (spark.read.schema(file_schema)
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("encoding", "UTF-8")
            .csv(path))


def write_model_table(df: DataFrame, path: str) -> None:
    df.select(*schema.MODEL_TABLE_COLUMNS).write.mode("errorifexists").parquet(path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the modelling table back with its declared schema, not inferred types."""
    return spark.read.schema(schema.MODEL_TABLE_SCHEMA).parquet(path)
