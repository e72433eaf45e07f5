"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by 80 percent or more.

1. Most documents share little text with any other. Tasks send the shingle
   hashes of whole blocks of documents, packed, to their owners, and learn how
   many shingles of each document occur elsewhere. A document can only have a
   link when at least the threshold's share of its shingles do.
2. Documents with equal sets are one class from here on, and step 1 is
   repeated on one document of each class.
3. Two sets that link have a token in common among the rarest of each, so the
   rest fall into separate clusters by those tokens.
4. In each cluster, a prefix tree finds the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.components import connected_components
from resale_analytics.llm.prefix_tree import link_groups
from resale_analytics.llm.shared import text_or_empty, written
from resale_analytics.llm.shingles import shingle_sets

#: Similarity from which two documents link, in percent.
PERCENT = 80
#: Bytes of text for each owner of shingles.
OWNED = 32 << 20
#: Shingles and documents that a task collects before it sends them.
HELD, HELD_DOCS = 2_000_000, 60_000
#: Sets of a cluster that one task holds in its tree.
TREE_SETS = 4000

SENT = "owner int, sender string, roster boolean, docs binary, body binary, marks binary"


def sent_blocks(docs: DataFrame, owners: int) -> DataFrame:
    """The shingles of ``docs`` (doc_id, text) in blocks for their owners, and a roster of each block's documents.

    A task that runs again sends the same blocks under the same names: its
    rows are sorted, and a block is named by its partition and number.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, marks, held, count = [], [], [], [], 0
        task, block = TaskContext.get().partitionId(), 0

        def flush() -> pa.RecordBatch:
            values = np.concatenate(held)
            doc = np.repeat(np.arange(len(ids), dtype="<u2"), sizes)
            owner = (values >> np.uint64(32)) % np.uint64(owners)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(owners + 1, dtype=np.uint64))
            sender, low = f"{task}-{block}", values.astype("<u4")
            roster = ((task + block) % owners, sender, True, np.array(ids, "<i8").tobytes(),
                      np.array(sizes, "<i8").tobytes(), b"".join(marks))
            rows = [roster] + [(o, sender, False, doc[order[a:b]].tobytes(), low[order[a:b]].tobytes(), None)
                               for o, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _SENT_TYPES)], names=_SENT_NAMES)

        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                ids.append(doc)
                sizes.append(len(own))
                marks.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                held.append(own)
                count += len(own)
                if count >= HELD or len(ids) >= HELD_DOCS:
                    yield flush()
                    ids, sizes, marks, held, count = [], [], [], [], 0
                    block += 1
        if ids:
            yield flush()

    return (docs.select("doc_id", "text").sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(send, SENT))


def shared_shingles(docs: DataFrame, owners: int) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n (size of its set), shared (shingles that
    another row has, too) and mark (a 16-byte digest of the set)."""

    def answer(received: pd.DataFrame) -> pd.DataFrame:
        roster, rest = received[received["roster"]], received[~received["roster"]]
        if len(rest):
            values = [np.frombuffer(b, "<u4") for b in rest["body"]]
            everything = np.sort(np.concatenate(values))
            again = everything[1:][everything[1:] == everything[:-1]]
            again = again[np.concatenate([[True], again[1:] != again[:-1]])] if len(again) else again
            docs, counts = [], []
            for own, of in zip(values, rest["docs"]):
                at = np.searchsorted(again, own)
                hit = again[np.minimum(at, len(again) - 1)] == own if len(again) else np.zeros(len(own), bool)
                which, n = np.unique(np.frombuffer(of, "<u2")[hit], return_counts=True)
                docs.append(which.astype("<u2").tobytes())
                counts.append(n.astype("<i4").tobytes())
            rest = rest.assign(docs=docs, body=counts)
        return pd.concat([roster, rest])

    def add_up(received: pd.DataFrame) -> pd.DataFrame:
        roster = received[received["roster"]].iloc[0]
        ids, sizes = np.frombuffer(roster["docs"], "<i8"), np.frombuffer(roster["body"], "<i8")
        shared = np.zeros(len(ids), np.int64)
        for docs, counts in received.loc[~received["roster"], ["docs", "body"]].itertuples(index=False):
            shared[np.frombuffer(docs, "<u2")] += np.frombuffer(counts, "<i4")
        marks = [roster["marks"][i:i + 16] for i in range(0, 16 * len(ids), 16)]
        return pd.DataFrame({"doc_id": ids, "n": sizes, "shared": shared, "mark": marks})

    return (sent_blocks(docs, owners).groupBy("owner").applyInPandas(answer, SENT)
            .groupBy("sender").applyInPandas(add_up, "doc_id long, n long, shared long, mark binary"))


_SENT_NAMES = [c.split()[0] for c in SENT.split(", ")]
_SENT_TYPES = [pa.int32(), pa.string(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]


def may_link(percent: int) -> Column:
    return (F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n"))


def shingle_table(docs: DataFrame) -> DataFrame:
    """Rows doc_id, n and tokens (the set, as longs)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "n", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n long, tokens array<long>")


def clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Rows doc_id and cluster. Sets that link are in one cluster; sets that can't link with any are absent.

    With tokens in the order of how many sets have them, two sets that link
    share one of the first n - ceil(n * percent / 100) + 1 of each.
    """
    each = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    common = each.groupBy(F.col("token").alias("of")).agg(F.count("*").alias("df")).where("df > 1")
    known = (each.join(common, F.col("token") == F.col("of")).groupBy("doc_id", "n")
             .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("known")))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    alone = F.col("n") - F.size("known")  # tokens that no other set has come first
    heads = known.select("doc_id", F.explode(F.slice("known", 1, F.greatest(first - alone, F.lit(0)).cast("int")))
                         .alias("x")).select("doc_id", "x.token")
    heads = written(sets.sparkSession, heads, "rare_tokens")
    stars = heads.groupBy(F.col("token").alias("of")).agg(F.min("doc_id").alias("b"))
    links = heads.join(stars, F.col("token") == F.col("of")).select(F.col("doc_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def tree_links(sets: DataFrame, percent: int, tree_sets: int = TREE_SETS) -> DataFrame:
    """Links between the sets of each cluster, as rows doc_id and other, other being the smaller.

    ``sets`` has cluster, doc_id and tokens. Of the links that a task finds, it
    returns enough to connect what they connect. A cluster with more than
    ``tree_sets`` sets is cut into blocks, and each pair of blocks is a task.
    """
    sizes = sets.groupBy(F.col("cluster").alias("of")).agg(F.ceil(F.count("*") / tree_sets).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, F.col("block")).alias("low"), F.greatest(i, F.col("block")).alias("high")))
    dealt = (sets.join(sizes, F.col("cluster") == F.col("of")).withColumn("block", block)
             .select("cluster", "doc_id", "tokens", "block", F.explode(others).alias("pair"))
             .select("cluster", "pair.low", "pair.high", "block", "doc_id", "tokens"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        stored, probes = group[group["block"] == low], group[group["block"] == high]
        ids, others = stored["doc_id"].to_numpy(), probes["doc_id"].to_numpy()
        top = {i: i for i in group["doc_id"]}

        def find(i: int) -> int:
            while top[i] != i:
                top[i] = i = top[top[i]]
            return i

        for other, hits in zip(others, link_groups(list(stored["tokens"]), list(probes["tokens"]), percent)):
            for i in ids[hits]:
                a, b = find(i), find(other)
                if a != b:
                    top[max(a, b)] = min(a, b)
        found = [(i, find(i)) for i in top]
        return pd.DataFrame([x for x in found if x[0] != x[1]], columns=["doc_id", "other"])

    return dealt.groupBy("cluster", "low", "high").applyInPandas(join, "doc_id long, other long")


def similar_groups(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text",
                   tree_sets: int = TREE_SETS) -> DataFrame:
    """For every document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents link when 100 * intersection >= percent * union of their
    sets. A null text is empty, and empty texts link with nothing. Rows with a
    null key are left out; rows that repeat a key belong to one document each,
    and share the smallest component of the rows with that key.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    size = lambda df: int(df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    measured = written(spark, shared_shingles(texts, size(texts) // OWNED + 1), "shared_shingles")

    classes = written(spark, measured.where(may_link(percent)).groupBy("mark").agg(F.min("doc_id").alias("first")), "equal_sets")
    firsts = texts.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    firsts = written(spark, firsts.dropDuplicates(["doc_id"]), "class_texts")
    close = shared_shingles(firsts, size(firsts) // OWNED + 1).where(may_link(percent)).select("doc_id")
    sets = written(spark, shingle_table(firsts.join(close, "doc_id", "left_semi")), "close_sets")

    member = clusters(sets, percent)
    links = written(spark, tree_links(sets.join(member, "doc_id"), percent, tree_sets), "set_links")
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))

    tops = (classes.join(groups, F.col("first") == F.col("node"), "left")
            .select(F.col("mark").alias("of"), F.coalesce("component", "first").alias("top")))
    return (measured.join(tops, (F.col("mark") == F.col("of")) & (F.col("n") > 0), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("top", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with their columns unchanged."""
    groups = similar_groups(docs, percent, key, text)
    dropped = written(docs.sparkSession, groups.where("component_id != doc_id").select(F.col("doc_id").alias("_copy")), "near_copies")
    return docs.join(dropped, docs[key] == F.col("_copy"), "left_anti")
