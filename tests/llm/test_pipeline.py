"""The corpus pipeline from documents to packed sequences, on small tables written by the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(draw: random.Random) -> str:
    """Text made up for the test, with the common words that ordinary English has."""
    common = "the of and to a in is that it for was on with as be by this are at from".split()
    rare = [f"{a}{b}" for a in ("har", "mon", "sel", "tor", "wil") for b in ("bour", "ten", "low", "ding", "mer", "son")]
    words = [draw.choices(common, [1 / (i + 1) for i in range(20)])[0] if draw.random() < 0.35 else draw.choice(rare)
             for _ in range(120)]
    return " ".join(words) + "."


def test_pipeline(spark, tmp_path):
    draw = random.Random(2)
    texts = [_prose(draw) for _ in range(30)]
    near = texts[0].replace(" ", "  ", 3)  # other white space, the same words
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate([*texts, texts[3], near, "too short", None])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p["doc_id"] for p in packed}
    assert len(kept) == 30 and len(kept & {3, 30}) == 1 and len(kept & {0, 31}) == 1 and not kept & {32, 33}
    assert max(p["offset"] + p["length"] for p in packed) <= 2048


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
