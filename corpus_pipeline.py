"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. Its result is written to
the shared work folder and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resale_analytics.llm import exact_dedup, ngram_join, packing, quality_rules, source_mixing
from resale_analytics.llm.jobs import SEQUENCE, tokenizer_definition
from resale_analytics.llm.shared import written
from resale_analytics.sources.tables import read_table

#: Column with the place of a document in the mixed order.
PLACE = "mixed_place"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their place in an order that mixes their sources to the target weights."""
    return source_mixing.in_mixed_order(docs, place=PLACE)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences, which follow the mixed order."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), SEQUENCE, order=PLACE)


STAGES = [
    ("quality rules", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
