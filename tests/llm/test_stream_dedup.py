"""Streamed duplicates against grouping whole texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from titlecat.llm.stream_dedup import decisions, take_in
from titlecat.session import fresh_dir

FIRST = [(5, "same text", 1), (3, "same text", 2), (None, "same text", 3), (7, None, 4), (8, "", 5),
         (9, "alone", 6), (2, "same text ", 7)]
LATER = [(11, "same text", 1), (1, "late", 2), (4, "late", 3), (4, "late", 4), (12, "x" * 300_000, 5)]


def expected(rows, digest):
    texts = {}
    for doc, text, _ in rows:
        texts.setdefault(text or "", []).append(doc)
    top = {text: max((d for d in docs if d is not None), default=None) for text, docs in texts.items()}
    return sorted(((doc, digest(text or ""), top[text or ""], len(texts[text or ""]))
                   for doc, text, _ in rows), key=repr)


def run(spark, digest, plain):
    folder, store = fresh_dir(spark, "docs"), fresh_dir(spark, "known")
    rows = []
    for part in (FIRST, LATER):
        rows += part
        spark.createDataFrame(part, "doc_id long, text string, digest long").repartition(
            3, "digest").write.mode("append").parquet(folder)
        take_in(spark, folder, store, digest=digest, files_at_once=2)
        got = decisions(spark, folder, store, digest=digest).collect()
        assert sorted((tuple(r)[:4] for r in got), key=repr) == expected(rows, plain)
        kept = [r.keep_id for r in got if r.kept]
        assert len(kept) == len({r[1] or "" for r in rows})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_state_lasts_over_arrivals(spark):
    run(spark, lambda text: F.sha2(text, 256), lambda text: hashlib.sha256(text.encode()).hexdigest())


def test_texts_with_equal_digests_stay_apart(spark):
    run(spark, lambda text: F.substring(text, 1, 1), lambda text: text[:1])


def test_empty_table(spark):
    folder, store = fresh_dir(spark, "docs"), fresh_dir(spark, "known")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(folder)
    take_in(spark, folder, store)
    assert decisions(spark, folder, store).count() == 0
