"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_rows")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_pages")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def model_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_specs")


def parity_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parity_cases")


def version(spark: SparkSession, folder: str, *names: str) -> str:
    """A value that changes when a file of one of these tables is added, removed or rewritten.

    Only the files' names, sizes and times are read.
    """
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(mark)).first()
    return f"{count}:{total}"
