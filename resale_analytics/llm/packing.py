"""Best-fit packing: documents as token ids in as few fixed-length sequences as possible.

Tokenising sends on only lengths and checksums. The number of pieces of each
length is at most a few thousand figures whatever the input, so one search
(``bin_completion``) plans the whole corpus; the plan says which ranks of each
length go to which place, and every piece looks its place up.

When documents have an order, sequences keep it: neighbouring documents fill
most sequences among themselves, and only what they can't fill is left to the
plan. A sequence then stands where its longest piece does.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resale_analytics.llm.bin_completion import best_fit, pack_lengths
from resale_analytics.llm.shared import text_or_empty
from resale_analytics.session import ensure_checkpoint_dir

#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The token that closes each document.
END = 0
#: Characters that go to the encoder at a time; longer texts are cut before a space.
SEGMENT = 1 << 20
CUT = re.compile(r"(?<=[0-9A-Za-z.,]) (?=[0-9A-Za-z])")

#: Sequences that neighbouring documents fill among themselves at a time, and tokens that
#: may stay free in one on average.
WINDOW, FREE = 256, 8
#: Parts over which the plan spreads what is left.
PARTS = 32

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long, turn long, "
          "sequence_id long, offset long")

_encoders: dict[int, object] = {}


def byte_level_encoder(definition: str):
    """An encoder with the vocabulary and special tokens of a byte-level BPE definition (JSON text).

    It gives the ids of the definition's own library about six times as fast.
    """
    import tiktoken

    parts = json.loads(definition)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder, text: str) -> np.ndarray:
    """Ids of a whole text; long texts are encoded in parts that end before a single space between words."""
    parts, start = [], 0
    while len(text) - start > SEGMENT and (cut := CUT.search(text, start + SEGMENT)):
        parts.append(encoder.encode_to_numpy(text[start:cut.start()], allowed_special="all"))
        start = cut.start()
    parts.append(encoder.encode_to_numpy(text[start:] if start else text, allowed_special="all"))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def fill_among(lengths: list[int], capacity: int) -> list[tuple[int, int] | None]:
    """Sequence (from 0) and offset of each piece, or None for those that fill no sequence with the others."""
    found, waiting, sequence, free = [None] * len(lengths), defaultdict(deque), 0, 0
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    for contents, times in sorted(best_fit(Counter(lengths), capacity), key=lambda g: -sum(g[0])):  # fullest first
        for _ in range(times):
            free += capacity - sum(contents)
            if free > FREE * (sequence + 1):
                return found
            offset = 0
            for length in contents:
                found[waiting[length].popleft()] = (sequence, offset)
                offset += length
            sequence += 1
    return found


def pieces_of(docs: DataFrame, definition: str, capacity: int, key: str = "doc_id", text: str = "text",
              ordered: bool = False) -> DataFrame:
    """One row for each piece of each document: its place in the document, length and checksum.

    ``nth`` counts the pieces of a task from 0. When the rows are ``ordered``,
    pieces that fill a sequence with their neighbours have its number, below 0,
    and their offset. ``turn`` counts the others of equal length within a task.
    """
    name = hash(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = byte_level_encoder(definition)
        encoder, task = _encoders[name], TaskContext.get().partitionId()
        turns, nth, filled, rows, held = np.zeros(capacity + 1, np.int64), 0, 0, [], 0

        def settled() -> pa.RecordBatch:
            nonlocal filled
            places = fill_among([r[3] for r in rows], capacity) if ordered else [None] * len(rows)
            for i, (row, place) in enumerate(zip(rows, places)):
                if place is None:
                    rows[i] = (*row, int(turns[row[3]]), None, None)
                    turns[row[3]] += 1
                else:
                    rows[i] = (*row, None, -1 - (task << 32) - filled - place[0], place[1])
            filled += 1 + max((p[0] for p in places if p), default=-1)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(_TYPES), _TYPES)], names=_NAMES)

        for batch in batches:
            for doc, words in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(encoder, words.as_py()), END).astype("<u4")
                first = len(ids) % capacity or capacity  # the first piece takes what whole sequences leave
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc.as_py(), piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, nth))
                    nth += 1
                held += len(ids)
                if ordered and held >= WINDOW * capacity:
                    yield settled()
                    rows, held = [], 0
            if not ordered:
                yield settled()
                rows = []
        if rows:
            yield settled()

    return docs.select(F.col(key).cast("long"), text_or_empty(text)).mapInArrow(encode, PIECES)


_NAMES = [c.split()[0] for c in PIECES.split(", ")]
_TYPES = [pa.int32() if c.endswith(" int") else pa.int64() for c in PIECES.split(", ")]


def places(spark: SparkSession, counts: dict[int, int], capacity: int, parts: int = 1) -> DataFrame:
    """The plan as rows: pieces of ``length`` with ranks from ``first`` up to ``last`` fill ``each`` places a
    sequence, from ``sequence`` on, starting at ``offset``. Equal sequences are spread over ``parts``, so that
    pieces of like rank among those of their length meet."""
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    groups = pack_lengths(counts, capacity)
    for part in range(parts):
        for i, (contents, total) in enumerate(groups):
            shift = i * 19 % parts  # rare contents fall into different parts
            times = (total * (part + 1) + shift) // parts - (total * part + shift) // parts
            offset = 0
            for length in dict.fromkeys(contents) if times else ():
                each = contents.count(length)
                rows.append((length, taken[length], taken[length] + each * times, each, sequence, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
    return spark.createDataFrame(
        rows, "length long, first long, last long, each long, sequence long, offset long").coalesce(1)


def in_order(packed: DataFrame) -> DataFrame:
    """Number the sequences from 0 by the place (task and nth) of the longest piece of each."""
    longest = F.min(F.struct((-F.col("length")).alias("by"), "task", "nth")).alias("x")
    heads = packed.groupBy(F.col("sequence_id").alias("old")).agg(longest).select("old", "x.task", "x.nth")
    sizes = heads.groupBy(F.col("task").alias("at")).agg(F.count("*").alias("n"))  # one row a task
    before = Window.partitionBy(F.lit(0)).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("task").orderBy("nth")) - 1
    numbers = (heads.withColumn("within", within).join(F.broadcast(starts), F.col("task") == F.col("at"))
               .select("old", (F.col("begin") + F.col("within")).cast("long").alias("new")))
    return packed.join(numbers, F.col("sequence_id") == F.col("old")).withColumn("sequence_id", F.col("new"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text", order: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and a closing 0. Only documents longer than a
    sequence are cut. Returns per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset. Null texts count as empty; null or
    repeated ids and repeated rows are packed row by row; an empty table gives
    an empty result. Other columns are ignored.

    With ``order``, a column that sorts the documents, reading the sequences
    by number follows it. That can take up to about 0.4 percent more sequences.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    if order is not None:
        docs = docs.select(key, text, order).repartitionByRange(order).sortWithinPartitions(order)
    # Turns depend on how rows lie in tasks, so they are fixed before use.
    every = pieces_of(docs, definition, capacity, key, text, order is not None).checkpoint()
    pieces = every.where("sequence_id IS NULL").drop("sequence_id", "offset")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most a few rows for each length up to the capacity, in each part.
    plan = places(spark, counts, capacity, 1 if order is None else PARTS)
    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("turn"))
    at = F.col("rank") - F.col("first")
    packed = (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(
                  F.col("first"), F.col("last") - 1))
              .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                      (F.col("sequence") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
                      (F.col("offset") + at % F.col("each") * ranked["length"]).cast("long").alias("offset"),
                      "task", "nth"))
    if order is not None:
        packed = in_order(packed.unionByName(every.where("sequence_id IS NOT NULL").drop("turn")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
