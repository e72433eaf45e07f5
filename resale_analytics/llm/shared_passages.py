"""Remove passages that a document shares with an earlier one, byte for byte.

Texts are spread over blocks; those that begin alike, as copies do, meet in one
while it has room. A hash rule picks anchors, short strings that
every passage of full length holds at the same place wherever it occurs. Blocks
first exchange only the anchors' hashes. Around each anchor that several
documents have, they then send a segment: all passages that hold the anchor.
Segments with the same anchor meet in one task, and equal passages stand in the
same columns there.

That task sorts the segments' suffixes column by column, from the last one: each
round puts one more symbol in front of every segment, sorts the transformed
column of symbols stably, and carries the common prefixes of neighbours along.
Symbols are read from a file in sequence. Where a common prefix reaches
the passage length, the passages are equal, and the smallest key among their
documents is the one that keeps the text.

A block sends equal segments once. Anchors that very many documents have are not
left to one task: each of their passages then travels by itself, to a task that
its own bytes choose.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.llm.shared import text_or_empty, written

#: Bytes of a passage and of an anchor.
PASSAGE, ANCHOR = 50, 16
#: Places of the anchor in a passage, and bytes of a segment: all passages around one anchor.
STARTS, WIDTH = PASSAGE - ANCHOR + 1, 2 * PASSAGE - ANCHOR
#: Bytes of text in a block, and of those hashed at a time.
BLOCK_BYTES, SLICE = 4_000_000, 1 << 16
#: Bytes that bring texts with the same beginning together, and those that a row counts besides its text.
BEGINNING, ROW_BYTES = 32, 64
#: Documents with one anchor from which on its passages travel one by one.
MANY_DOCS = 5_000
#: Stands for the start of a passage where a segment travels whole.
WHOLE = 63
#: The key of rows without one, larger than all others.
NO_KEY = 2**63 - 1

MIX, LONG_MIX = np.uint32(0x9E3779B1), np.uint64(0x9E3779B97F4A7C15)


def running(values: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = least_or_most(values[:-done], values[done:])
        done *= 2
    return least_or_most(values[:len(values) - width + done], values[width - done:])


def anchors(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors in ascending order: their places, hashes, and the first and last start of their passages.

    An anchor is the string with the smallest hash in a passage that lies
    within one text; it may be that of several neighbouring passages. A start
    is counted from the earliest passage that could hold the anchor.
    ``owner`` has the number of the text for each byte of ``data``.
    """
    places, starts = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
    for begin in range(0, len(data) - PASSAGE + 1, SLICE):
        part, own = (x[begin:begin + SLICE + PASSAGE - 1] for x in (data, owner))
        h, size = (part.astype(np.uint32) + np.uint32(1)) * MIX, 1
        while size < ANCHOR:
            h = h[:-size] * MIX + h[size:]
            h ^= h >> np.uint32(15)
            size *= 2
        h = h * MIX | np.uint32(1)
        least = running(h, STARTS, np.minimum)
        least[own[:len(least)] != own[PASSAGE - 1:]] = 0
        least = np.pad(least, STARTS - 1)
        found = np.flatnonzero(running(least, STARTS, np.maximum) == h)
        holds = np.lib.stride_tricks.sliding_window_view(least, STARTS)[found] == h[found, None]
        places.append(found + begin)
        starts.append(np.stack([holds.argmax(axis=1), STARTS - 1 - holds[:, ::-1].argmax(axis=1)], axis=1))
    places, starts = np.concatenate(places), np.concatenate(starts)
    order = np.argsort(places, kind="stable")  # neighbouring slices may share an anchor
    places, first = np.unique(places[order], return_index=True)
    if not len(places):
        return places, places, starts
    starts = np.stack([np.minimum.reduceat(starts[order, 0], first), np.maximum.reduceat(starts[order, 1], first)], axis=1)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, ANCHOR)[places]).view(np.uint64)
    long = words[:, 0] * LONG_MIX
    long = ((long ^ long >> np.uint64(32)) + words[:, 1]) * LONG_MIX
    return places, ((long ^ long >> np.uint64(29)) * LONG_MIX >> np.uint64(16)).view(np.int64), starts


def unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table of bytes in ascending order, and the place of each row among them."""
    width, packed = rows.shape[1], rows.tobytes()
    cells = [packed[i:i + width] for i in range(0, len(packed), width)]
    known = {cell: i for i, cell in enumerate(sorted(set(cells)))}
    return (np.frombuffer(b"".join(known), np.uint8).reshape(-1, width),
            np.fromiter(map(known.__getitem__, cells), np.int64, len(cells)))


class Block:
    """The texts of one block side by side, in an order of their own, with their anchors."""

    def __init__(self, texts: pd.DataFrame):
        texts = texts.sort_values(["key", "text"])
        size = texts["text"].map(len).to_numpy(np.int64)
        self.keys = texts["key"].to_numpy(np.int64)
        self.ends = np.cumsum(size)
        self.begins = self.ends - size
        self.data = np.frombuffer(b"".join(texts["text"]), np.uint8)
        self.owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
        self.places, self.hashes, self.starts = anchors(self.data, self.owner)

    def segments(self, wanted: np.ndarray, many: np.ndarray) -> None:
        """Build the segments around the anchors with hashes ``wanted``; those in ``many`` travel passage by passage.

        A segment is the first and last start of its passages, a mark, and
        the bytes, blank outside these passages. ``sent`` has each one once.
        """
        some = np.isin(self.hashes, wanted)
        self.at = self.places[some]
        first, last = self.starts[some].T
        padded = np.pad(self.data, (STARTS - 1, PASSAGE))
        around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[self.at]
        self.rows, self.row = unique_rows(self._cut(around, first, last, np.isin(self.hashes[some], many)))

        single = self.rows[:, 2] == 1
        self.whole = np.flatnonzero(~single)
        start = np.arange(STARTS)
        self.single = np.nonzero(single[:, None] & (start >= self.rows[:, :1]) & (start <= self.rows[:, 1:2]))
        alone = self._cut(self.rows[self.single[0], 3:], self.single[1], self.single[1], np.ones(len(self.single[1])))
        self.sent, to = unique_rows(np.vstack([self.rows[self.whole], alone]))
        self.whole_to, self.single_to = to[:len(self.whole)], to[len(self.whole):]

    @staticmethod
    def _cut(around: np.ndarray, first: np.ndarray, last: np.ndarray, mark: np.ndarray) -> np.ndarray:
        column = np.arange(WIDTH, dtype=np.uint8)
        first, last, mark = (x.astype(np.uint8)[:, None] for x in (first, last, mark))
        return np.hstack([first, last, mark, around * ((column >= first) & (column < last + np.uint8(PASSAGE)))])

    def names(self) -> np.ndarray:
        """A place and start (or none) that stand for each segment sent."""
        place, names = np.empty(len(self.rows), np.int64), np.empty(len(self.sent), np.int64)
        place[self.row] = self.at
        names[self.whole_to] = place[self.whole] * 64 + WHOLE
        names[self.single_to] = place[self.single[0]] * 64 + self.single[1]
        return names

    def spread(self) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest key of the texts that hold each segment sent."""
        low, high = np.full(len(self.rows), NO_KEY), np.full(len(self.rows), -NO_KEY)
        keys = self.keys[self.owner[self.at]]
        np.minimum.at(low, self.row, keys)
        np.maximum.at(high, self.row, keys)
        least, most = np.full(len(self.sent), NO_KEY), np.full(len(self.sent), -NO_KEY)
        for rows, to in ((self.whole, self.whole_to), (self.single[0], self.single_to)):
            np.minimum.at(least, to, low[rows])
            np.maximum.at(most, to, high[rows])
        return least, most

    def covered(self, names: np.ndarray, keepers: np.ndarray) -> np.ndarray:
        """Which bytes lie in a passage that a text with a smaller key has; ``keepers`` answers the segments."""
        place, start = np.divmod(names, 64)
        hashes = self.hashes[np.searchsorted(self.places, place)]
        self.segments(hashes, hashes[start != WHOLE])
        row = self.row[np.searchsorted(self.at, place)]
        answer = np.full((len(self.sent), STARTS), NO_KEY)
        whole = start == WHOLE
        answer[self.whole_to[np.searchsorted(self.whole, row[whole])]] = keepers[whole]
        single = np.searchsorted(self.single[0] * STARTS + self.single[1], row[~whole] * STARTS + start[~whole])
        answer[self.single_to[single]] = keepers[~whole]

        keeper = np.full((len(self.rows), STARTS), NO_KEY)
        keeper[self.whole] = answer[self.whole_to]
        keeper[self.single] = answer[self.single_to, self.single[1]]
        segment, start = np.nonzero(keeper[self.row] < self.keys[self.owner[self.at]][:, None])
        change = np.zeros(len(self.data) + 1, np.int32)
        starts = np.unique(self.at[segment] - STARTS + 1 + start)
        change[starts] += 1
        change[starts + PASSAGE] -= 1
        return np.cumsum(change[:-1]) > 0


def smallest_keys(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each segment and start of a passage, the smallest key among the segments with the same passage."""
    n, found = len(rows), np.full((len(rows), STARTS), NO_KEY)
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    with tempfile.TemporaryFile() as symbols:
        symbols.write(np.ascontiguousarray(rows[:, :2:-1].T))
        symbols.seek(0)
        for column in reversed(range(WIDTH)):
            transformed = np.frombuffer(symbols.read(n), np.uint8)[order]
            step = np.argsort(transformed, kind="stable")
            # Neighbours with the same new symbol share it and what all between their old places share.
            same = np.flatnonzero(transformed[step[1:]] == transformed[step[:-1]]) + 1
            between = np.stack([step[same - 1] + 1, step[same] + 1], axis=1).ravel()
            shared = np.minimum.reduceat(common, between)[::2] if len(same) else common[:0]
            common = np.zeros(n + 1, np.uint8)
            common[same] = shared + 1
            order = order[step]
            if column < STARTS:
                inside = (rows[order, 0] <= column) & (column <= rows[order, 1])
                first = np.flatnonzero(common[:n] < PASSAGE)
                least = np.minimum.reduceat(np.where(inside, keys[order], NO_KEY), first)
                found[order, column] = np.where(inside, np.repeat(least, np.diff(first, append=n)), NO_KEY)
    return found


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Columns key, text (binary) and block, a number; and about how many blocks there are."""
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), text_or_empty(text).cast("binary").alias("text"))
    size = F.sum(F.octet_length("text") + F.lit(ROW_BYTES).cast("long"))
    blocks = (texts.agg(size).first()[0] or 0) // block_bytes + 1
    texts = texts.withColumn("place", F.pmod(F.xxhash64(F.substring("text", 1, BEGINNING)), F.lit(blocks)))
    # Where too many texts begin alike, their keys spread them over more blocks.
    crowded = texts.groupBy(F.col("place").alias("at")).agg(F.ceil(size / block_bytes).alias("parts")).where("parts > 2")
    crowded = written(docs.sparkSession, crowded, "crowded_blocks")
    part = F.pmod(F.xxhash64("key", "text"), F.coalesce("parts", F.lit(1)))
    return texts.join(crowded, F.col("place") == F.col("at"), "left").select(
        "key", "text", (F.col("place") + part * blocks).alias("block")), blocks


def without_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            block_bytes: int = BLOCK_BYTES, many_docs: int = MANY_DOCS) -> DataFrame:
    """What is left of each text without the passages that a text with a smaller key has.

    A byte goes if any 50 bytes that hold it occur in a row with a smaller key,
    whatever is removed there. Texts are UTF-8 bytes, so a cut may fall within a
    character. Columns: the key, n_bytes, ``removed`` (an array of start and
    length of each removed run) and ``kept`` (binary).

    A null text counts as empty. A null key is larger than any other; rows with
    equal keys leave each other alone. Other columns are ignored, and an empty
    table gives no rows.
    """
    texts, blocks = in_blocks(docs, key, text, block_bytes)

    def list_anchors(own: pd.DataFrame) -> pd.DataFrame:
        block = Block(own)
        pairs = pd.DataFrame({"anchor": block.hashes, "text": block.owner[block.places]}).drop_duplicates()
        counts = pairs["anchor"].value_counts(sort=False)
        return pd.DataFrame({"block": own["block"].iloc[0], "anchor": counts.index, "docs": counts.to_numpy()})

    def ask(own: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if own.empty or shared.empty:
            return pd.DataFrame(columns=["block", "name", "segment", "least", "most"])
        block = Block(own)
        block.segments(shared["anchor"].to_numpy(), shared["anchor"][shared["many"]].to_numpy())
        least, most = block.spread()
        return pd.DataFrame({"block": own["block"].iloc[0], "name": block.names(),
                             "segment": [r.tobytes() for r in block.sent], "least": least, "most": most})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(asked["segment"]), np.uint8).reshape(len(asked), -1)
        keepers = smallest_keys(rows, asked["least"].to_numpy())
        told = (keepers < asked["most"].to_numpy()[:, None]).any(axis=1)
        return asked.loc[told, ["block", "name"]].assign(keepers=[k.tobytes() for k in keepers[told]])

    def remove(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame(columns=["key", "n_bytes", "removed", "kept"])
        block, rows = Block(own), []
        keepers = np.frombuffer(b"".join(told["keepers"]), np.int64).reshape(-1, STARTS)
        gone = block.covered(told["name"].to_numpy(np.int64), keepers)
        for row, begin, end in zip(block.keys, block.begins, block.ends):
            own_gone = gone[begin:end]
            edges = np.flatnonzero(np.diff(own_gone, prepend=False, append=False)).reshape(-1, 2)
            rows.append((row, end - begin, [{"start": a, "length": b - a} for a, b in edges.tolist()],
                         block.data[begin:end][~own_gone].tobytes()))
        return pd.DataFrame(rows, columns=["key", "n_bytes", "removed", "kept"])

    held = texts.groupBy("block").applyInPandas(list_anchors, "block long, anchor long, docs long")
    total = F.sum("docs").over(Window.partitionBy("anchor"))  # a row for each block
    shared = held.withColumn("total", total).where("total > 1").select(
        "block", "anchor", (F.col("total") > many_docs).alias("many"))
    asked = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        ask, "block long, name long, segment binary, least long, most long")
    meeting = F.when(F.substring("segment", 3, 1) == F.lit(b"\x01"), F.col("segment")).otherwise(
        F.substring("segment", STARTS + 3, ANCHOR))
    answers = asked.groupBy(F.pmod(F.xxhash64(meeting), F.lit(blocks)).alias("owner")).applyInPandas(
        answer, "block long, name long, keepers binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        remove, "key long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary").select(
        F.nullif("key", F.lit(NO_KEY)).alias(key), "n_bytes", "removed", "kept")
