"""Jobs over a folder of tables: each applies one operator with production settings to a whole table.

Every job takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm import (chat_format, exact_dedup, filter_audit, html_extract, lexical_search, ngram_join,
                                  packing, quality_rules, shared_passages, source_mixing, token_counts, url_filter,
                                  web_archive)
from resale_analytics.session import work_path
from resale_analytics.sources.tables import read_table

#: Which hosts and paths to take pages from: verdict, host, start of the path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Tokens in a training sequence.
SEQUENCE = 2048


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules let in, with the rule that decided."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, URL_RULES)).drop("url")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                                  SEQUENCE)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = read_table(spark, folder, "documents")
    count = token_counts.token_count(F.col("text"), tokenizer_definition("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > SEQUENCE))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).drop("text")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs).drop("text", "lang")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, rendered for training."""
    return chat_format.format_chats(read_table(spark, folder, "conversations"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract_text(read_table(spark, folder, "pages"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents")).drop("draw")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC captures, read them back and describe each capture."""
    path = work_path(spark, "web_archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), path)
    captures = web_archive.transactions(web_archive.read_archives(spark, path, payloads=False))
    number = lambda c: F.regexp_extract(c, r":(-?\d+)>$", 1).try_cast("long")
    revisit = F.col("response.type") == "revisit"
    return captures.select(
        number("capture_id").alias("page_id"),
        F.when(revisit, F.col("response.http_length")).otherwise(F.col("response.length")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.payload_digest", ":", -1))
        .otherwise(F.col("response.block_digest")).alias("payload_digest"),
        F.col("response.type").alias("record_type"), number("response.refers_to").alias("refers_to"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at each step of every order of theirs."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has, and a digest of the rest."""
    left = shared_passages.without_shared_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
