"""Filter audit, ranked search and shared passages against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from resale_analytics.llm import filter_audit, lexical_search, shared_passages

DOCS = "doc_id long, text string, source string, quality int, label string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the test: shared passages, copies, symbols, capitals, and odd ones."""
    draw = random.Random(11)
    words = ["sea", "boat", "Été", "tree", "ROAD", "hill", "x7", "of", "the", "#tag", "naïve"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passages = [prose(14) for _ in range(4)]
    texts = [None, "", " ", "a", "\0" * 120, "\0" * 60 + prose(20), "ab" * 90, "x" + "ab" * 60, "日本語" * 40, prose(4000)]
    for i in range(90):
        texts.append(" ".join([prose(draw.randint(0, 40)), draw.choice(passages), prose(draw.randint(0, 300))]))
    texts += [texts[20]] * 5 + [texts[9]] + [texts[30][:-40] + "changed" + texts[30][-40:]]
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(i, texts[k], (None, "", "a", "b")[i % 4], 1, "x") for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_filter_audit(spark, rows, docs):
    marks = {i: (i % 3 == 0, i % 5 == 0) for i, *_ in rows if i % 2 == 0}
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in marks.items()] + [(None, 1, 1), (4, None, 0)],
                                   "doc_id long, quality int, toxic int")
    seen, failed = set(), {}
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed[i] = {name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if fails}
        seen.add(text)
    want, shares = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shares[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {name} for i in own), sum(marks.get(i, (0, 0))[0] for i in gone),
                    sum(marks.get(i, (0, 0))[1] for i in gone))
    got = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_filter_audit_takes_other_filters(spark):
    made = spark.createDataFrame([(None, "a", None), (None, "a", None), (1, "a", "p"), (1, "a", "p"), (2, None, "p")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(made, labels, {"L": F.length("text") < 1}, "C").where("filter_order = 'LC'")
    assert {tuple(r[:5]) for r in got.collect()} == {
        ("", "LC", 1, 2, 0), ("", "LC", 2, 0, 2), ("p", "LC", 1, 2, 1), ("p", "LC", 2, 1, 1)}


@pytest.mark.parametrize("pass_terms, cells", [(200_000, 8_000_000), (20, 1)])
def test_ranked_search(spark, rows, docs, monkeypatch, pass_terms, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "STRIDE", 4)
    asked = [(1, "The sea, the boat"), (2, None), (3, "ÉTÉ été naïve"), (4, "absent"), (5, rows[3][1]), (6, "ROAD w1-w2 #"),
             (7, " ".join(f"w{i}" for i in range(60)))]
    items = spark.createDataFrame([(i, t, "x") for i, t in asked], "item_id long, text string, doc_id string")
    terms = lambda t: TERM.findall((t or "").translate(LOWER))
    held = {i: Counter(terms(t)) for i, t, *_ in rows if terms(t)}
    size, length = len(held), sum(c.total() for c in held.values())
    want = []
    for item, text in asked:
        scores = Counter()
        for term in set(terms(text)):
            df = sum(term in c for c in held.values())
            for doc, c in held.items():
                m = 50 + 50 * c.total() * size // length
                if c[term]:
                    scores[doc] += math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1))) * (
                        10**9 * c[term] // (1000 * c[term] + 20 * m))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:20]
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    got = lexical_search.rank_documents(docs, items, 20, pass_terms=pass_terms)
    assert sorted(map(tuple, got.collect())) == want
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes, many_docs", [(1 << 30, 5000), (20_000, 5000), (20_000, 2)])
def test_shared_passages(rows, docs, block_bytes, many_docs):
    first = {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for i, data in texts.items():
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    want = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        runs = [(m.start(), m.end() - m.start()) for m in re.finditer(b"\1+", gone)]
        want[i] = (len(data), runs, bytes(b for b, g in zip(data, gone) if not g))
    left = shared_passages.without_shared_passages(docs, block_bytes=block_bytes, many_docs=many_docs)
    assert {r["doc_id"]: (r["n_bytes"], [tuple(x) for x in r["removed"]], bytes(r["kept"])) for r in left.collect()} == want


def test_shared_passages_of_rows_without_own_keys(spark, docs):
    text = "The same sentence of more than fifty bytes stands here."
    made = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    left = shared_passages.without_shared_passages(made).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in left) == [(0, 0), (0, 0), (5, 55), (5, 55), (7, 0)]
    assert shared_passages.without_shared_passages(docs.limit(0)).count() == 0
