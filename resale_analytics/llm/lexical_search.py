"""Ranked lexical search: the best documents of a whole corpus for each item of a query set.

The corpus is read once: each document keeps its length and how often it has
the terms of the query set. Corpus figures then give each term its weight.

Blocks of documents are scored against one item after the other. Bitmaps say
which of an item's terms each document has, and documents with the same mask
form a group. A mask bounds the score of its group, so groups are looked at from
the highest bound down, until no bound reaches the last of the best scores so
far. A task sends on only its best documents for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.llm.shared import text_or_empty, written

#: Bytes that end a term: ASCII other than letters and digits. A-Z are lower-cased, all else stays.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of the query set that one pass over the corpus looks for.
PASS_TERMS = 200_000
#: Cells (terms by documents) of a block.
CELLS = 8_000_000
#: Documents that are scored before the best scores are looked at again.
STRIDE = 256
#: Tasks whose best documents are merged in a first step.
LANES = 64


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of all other characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def term_table(docs: DataFrame, terms: list[bytes], key: str, text: str) -> DataFrame:
    """For each document with a term: doc_id, n (its terms), and the given terms it has (``at``) with their ``tf``."""
    place = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, at, tf = [], [], [], []
            for doc, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms_of(words.as_py()):
                    own = {place[t]: n for t, n in Counter(found).items() if t in place}
                    keys.append(doc)
                    sizes.append(len(found))
                    at.append([*own])
                    tf.append([*own.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(at, pa.list_(pa.int32())),
                 pa.array(tf, pa.list_(pa.int64()))], names=["doc_id", "n", "at", "tf"])

    return docs.select(F.col(key).cast("long"), text_or_empty(text)).mapInArrow(
        count, "doc_id long, n long, at array<int>, tf array<bigint>")


def masks_of(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a boolean table (terms by documents), and the number of each document's column."""
    group = np.zeros(present.shape[1], np.int64)
    for at in range(0, len(present), 32):  # 32 terms at a time extend the groups found so far
        bits = np.packbits(present[at:at + 32], axis=0).astype(np.int64)
        word = np.zeros_like(group)
        for row in bits:
            word = word << 8 | row
        word = np.unique(word, return_inverse=True)[1]
        group = np.unique(group * (word.max(initial=0) + 1) + word, return_inverse=True)[1]
    first = np.unique(group, return_index=True)[1]
    return present[:, first], group


def best_of_block(doc_ids: np.ndarray, worth: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray],
                  top: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block into an item's ``best`` scores and documents so far.

    ``worth`` has a row for each of the item's terms and a column for each document.
    """
    masks, group = masks_of(worth > 0)
    bound = ((weights * worth.max(axis=1, initial=0)) @ masks)[group]
    order = np.argsort(-bound, kind="stable")
    order = order[:np.searchsorted(-bound[order], 0)]  # no bound, no score
    scores, found = best
    for at in range(0, len(order), STRIDE):
        if len(scores) == top and bound[order[at]] < scores[-1]:
            break
        some = order[at:at + STRIDE]
        scores, found = np.append(scores, weights @ worth[:, some]), np.append(found, doc_ids[some])
        keep = np.lexsort((found, -scores))[:top]
        keep = keep[scores[keep] > 0]
        scores, found = scores[keep], found[keep]
    return scores, found


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``top`` documents for each item, by descending score: item_id, rank (from 1), doc_id and score.

    A term in df of the N documents with terms weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document with
    n of the L terms of the corpus has m = 50 + 50 n N div L, and each distinct term of the item that it has tf
    times adds w * (10^9 tf div (1000 tf + 20 m)). Equal scores follow the
    document's key; documents with score 0 are left out.

    Null texts have no terms. Items with the same id, null included, are one
    item with the terms of all. Rows that repeat a document's key are ranked
    one by one; those without a key are left out. Other columns are ignored.

    The query set goes to every task, so it is split over several passes when
    it has more than ``pass_terms`` distinct terms for each item, all counted.
    """
    spark = docs.sparkSession
    docs, asked = docs.where(F.col(key).isNotNull()), items.select(F.col(item).alias("item_id"), item_text)
    total = asked.agg(F.sum(F.length(item_text))).first()[0] or 0
    passes = total // (2 * pass_terms) + 1  # a term has a character and a gap at least
    ranked = None
    for number in range(passes):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        wanted: dict[int | None, set[bytes]] = {}
        for row in own.collect():
            wanted.setdefault(row[0], set()).update(terms_of(row[1]))
        found = _ranked(docs, wanted, top, key, text)
        ranked = found if ranked is None else ranked.union(found)
    return ranked if passes == 1 else written(spark, ranked, "ranked_documents")


def _ranked(docs: DataFrame, wanted: dict[int | None, set[bytes]], top: int, key: str, text: str) -> DataFrame:
    terms = sorted(set().union(*wanted.values()))
    table = written(docs.sparkSession, term_table(docs, terms, key, text), "item_terms")
    size, length = table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(terms), np.int64)
    for at, df in table.select(F.explode("at").alias("at")).groupBy("at").agg(F.count("*")).collect():
        weight[at] = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
    place = {t: i for i, t in enumerate(terms)}
    sets = [(i, np.array(sorted(place[t] for t in own), np.int64)) for i, own in wanted.items() if own]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(sets)
        step = max(64, CELLS // max(1, len(terms)))
        for batch in batches:
            for start in range(0, len(batch), step):
                block = batch.slice(start, step)
                doc_ids = block.column(0).to_numpy()
                m = np.array([50 + 50 * n * size // length for n in block.column(1).to_pylist()], np.int64)
                doc = np.repeat(np.arange(len(block)), block.column(2).value_lengths().to_numpy())
                tf = block.column(3).flatten().to_numpy()
                worth = np.zeros((len(terms), len(block)), np.int64)
                worth[block.column(2).flatten().to_numpy(), doc] = 10**9 * tf // (1000 * tf + 20 * m[doc])
                best = [best_of_block(doc_ids, worth[at], weight[at], b, top) for (_, at), b in zip(sets, best)]
        sizes = [len(scores) for scores, _ in best]
        columns = [np.concatenate([b[k] for b in best]) if best else np.empty(0, np.int64) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for (i, _), n in zip(sets, sizes) for _ in range(n)], pa.int64()), *map(pa.array, columns),
             pa.array([TaskContext.get().partitionId() % LANES] * sum(sizes), pa.int32())],
            names=["item_id", "doc_id", "score", "lane"])

    found = table.mapInArrow(search, "item_id long, doc_id long, score long, lane int")
    for groups in (["item_id", "lane"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
