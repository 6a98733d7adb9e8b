"""The corpus pipeline on small invented tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Texts, the insult and the credential are made up for the test.
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))
    passage = words(999, 30)
    rows = [(i, words(i, 60) + (" blockhead" * 4 if i % 4 == 1 else "")) for i in range(1, 200)]
    rows += [(300, words(2, 60)), (301, words(500, 20) + " " + passage),
             (302, words(600, 30) + " token=abcdefgh12345678"), (303, None), (304, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 1)) for i in range(1, 150)],
                          "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {i for i in range(1, 200) if i % 4 != 1} | {302, 303}
    assert out[302].text.endswith("[secret]") and out[302].n_chars == len(out[302].text)
    assert len(out[2].token_ids) > 60 and out[303].token_ids == []
