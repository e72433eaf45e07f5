"""Exact deduplication of whole texts through an exchange of compressed fingerprints.

Every task sorts the fingerprints of its texts and sends them, Golomb-coded, to
their owners; an owner holds one range of fingerprints. It answers each sender
with a bitmap of those that occur again. Only the texts behind them, the
suspects, are then shuffled and compared in full. A task sends a fingerprint
once however often it has the text, and copies are counted before the shuffle,
so a text that fills a third of the table is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm import golomb
from resale_analytics.llm.shared import free_name, text_or_empty, written

#: Bits of a fingerprint. Chance matches only make a text a suspect.
BITS = 48
#: Fingerprints that a task collects before it sends them.
BLOCK = 250_000
#: Rows of the table for each owner.
OWNED = 2_000_000

SENT = "owner int, sender string, packed binary, repeated binary"


def fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - BITS)


def repeated_fingerprints(texts: DataFrame, text: str, owners: int) -> DataFrame:
    """Column ``fingerprint``: each one that two or more rows of ``texts`` share, once."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        def block(held: list[np.ndarray]) -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            owner, sender = values % owners, uuid.uuid4().hex
            rows = []
            for o in np.unique(owner):
                own = owner == o
                rows.append((o, sender, golomb.encode(values[own] // owners), np.packbits(counts[own] > 1).tobytes()))
            return pd.DataFrame(rows, columns=["owner", "sender", "packed", "repeated"])

        held, size = [], 0
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy())
            size += len(batch)
            if size >= BLOCK:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    def answer(received: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb.decode(p) for p in received["packed"]]
        repeats = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(v)).astype(bool)
                   for r, v in zip(received["repeated"], lists)]
        values, senders = np.unique(np.concatenate(lists), return_counts=True)
        known = np.union1d(values[senders > 1], np.concatenate([v[r] for v, r in zip(lists, repeats)]))
        bitmaps = [np.packbits(np.isin(v, known, assume_unique=True)).tobytes() for v in lists]
        return received.assign(repeated=bitmaps)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values = golomb.decode(row.packed)
                marked = np.unpackbits(np.frombuffer(row.repeated, np.uint8), count=len(values)).astype(bool)
                yield pd.DataFrame({"fingerprint": values[marked] * owners + row.owner})

    return (texts.select(fingerprint(F.col(text)).alias("fingerprint")).mapInPandas(send, SENT)
            .groupBy("owner").applyInPandas(answer, SENT)
            .mapInPandas(suspects, "fingerprint long").distinct())


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", owners: int | None = None) -> DataFrame:
    """Texts that more than one row has: text_sha256, keep_id (largest key) and group_size."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    owners = owners or docs.count() // OWNED + 1
    known = written(spark, repeated_fingerprints(texts, "text", owners), "repeated_fingerprints")
    suspects = texts.join(known, fingerprint(F.col("text")) == known["fingerprint"], "left_semi")
    groups = (suspects.groupBy("text").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return written(spark, groups, "copy_groups")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", owners: int | None = None) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row of ``docs``.

    Texts are equal when all their characters are; a null text counts as
    empty. Of equal texts the row with the largest key stays. A null key is
    smaller than any other; in a group without keys, keep_id is null and every
    row stays, since nothing tells them apart. So do rows that repeat the
    largest key as well as the text. Input columns with the names of new ones
    are replaced.
    """
    groups = copy_groups(docs, key, text, owners)
    added = ("keep_id", "group_size", "kept", "text_sha256")
    kept = [c for c in docs.columns if c in (key, text) or c.lower() not in added]
    mark = free_name("digest", kept)
    marked = docs.select(*kept, F.sha2(text_or_empty(text), 256).alias(mark))
    joined = marked.join(groups, F.col(mark) == groups["text_sha256"], "left")
    size, keep = F.coalesce(groups["group_size"], F.lit(1)), groups["keep_id"]
    return joined.select(
        *[marked[c] for c in kept], F.when(size > 1, keep).otherwise(marked[key]).alias("keep_id"),
        size.cast("long").alias("group_size"),
        ((size == 1) | marked[key].eqNullSafe(keep)).alias("kept"), F.col(mark).alias("text_sha256"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    return mark_copies(docs, key, text).where("kept").select(*docs.columns)
