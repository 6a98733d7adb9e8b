"""Embedding links against comparing all pairs, and preference pairs by example."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from titlecat.llm import embedding_dedup
from titlecat.llm.embedding_dedup import _compare_groups, _group_links, link_embeddings
from titlecat.llm.preference_format import format_preferences


def test_links_equal_comparing_all(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0.1, 0.2, 0.3)]
    vectors += [centres[0] + rng.normal(size=16) * 0.05 for _ in range(150)]
    vectors += [vectors[7]] * 5 + [rng.normal(size=16) for _ in range(300)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1),
           (9004, [None] * 16, 1), (9005, rows[0][1], None), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(df.repartition(4)).collect()}

    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    least = np.arange(len(rows))
    for _ in range(len(rows)):
        lower = np.minimum(least, np.where(linked, least[None, :], len(rows)).min(1))
        if (lower == least).all():
            break
        least = lower
    assert {i: got[i] for i in range(len(rows))} == {
        i: (int(linked[i].sum()), int(least[i])) for i in range(len(rows))}
    assert all(got[i] == (0, i) for i in range(9001, 9006)) and got[None] == (0, None)
    assert link_embeddings(df.where(F.lit(False))).count() == 0


def test_vectors_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0), (2, [2.0, 0.0, 0.0], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], 0),
            (5, [0.0, 1.0, 0.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in link_embeddings(df).collect()} == {
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5)}


def test_dense_groups_are_joined(spark):
    rng = np.random.default_rng(8)
    first, second = np.eye(32)[0], 0.95 * np.eye(32)[0] + np.sqrt(1 - 0.95 ** 2) * np.eye(32)[1]
    spread = lambda centre: [centre + rng.normal(size=32) * 0.006 for _ in range(40)]
    vectors = np.array(spread(first) + spread(second), np.float32)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit @ unit.T).min() > 0.931 and (unit[:40] @ unit[40:].T).max() < 0.97
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<float>, label int")
    assert {(r.n_links, r.component_id) for r in link_embeddings(df).collect()} == {(79, 0)}


def test_links_of_a_group_are_counted_per_vector(spark):
    vectors = spark.createDataFrame([(i, 2, [1.0, i / 10000]) for i in range(300)],
                                    "id long, copies long, vector array<float>")
    rows = _group_links(vectors.select("id", F.lit(0).alias("component")), vectors, 0.93).collect()
    assert sorted((r.id, r.others) for r in rows) == [(i, 598) for i in range(300)]
    assert len({r.root for r in rows}) == 1


def test_pairs_beside_a_large_group_are_found(spark):
    rng = np.random.default_rng(9)
    large = np.eye(24)[0] + rng.normal(size=(500, 24)) * 0.01
    pairs = np.repeat(rng.normal(size=(400, 24)), 2, axis=0) + rng.normal(size=(800, 24)) * 0.2
    vectors = np.concatenate([large, pairs]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<float>, label int")
    # One draw and no further rounds leave pairs out, so that all vectors have to be compared.
    got = link_embeddings(df, draws=1, lists=2, most_rounds=1).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.tolist()))


def test_far_vectors_give_no_edges(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(900, 64))
    vectors[600:] = vectors[300:600] + rng.normal(size=(300, 64)) * 0.1
    members = spark.createDataFrame([(0, i, i, v.tolist()) for i, v in enumerate(vectors)],
                                    "cell long, id long, side long, vector array<float>")
    edges = _compare_groups(members, ["cell"], 12, 0.73).collect()
    assert sorted((e.a, e.b) for e in edges) == sorted(
        pair for i in range(300, 600) for pair in ((i, i + 300), (i + 300, i)))
    assert all(e.beyond and e.cosine > 0.95 for e in edges)


def test_links_across_many_small_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 32)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(250, 24)), 4, axis=0) + rng.normal(size=(1000, 24)) * 0.15
    vectors[:200] = np.eye(24)[0] + rng.normal(size=(200, 24)) * 0.03
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors.astype(np.float32))],
                               "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in link_embeddings(df).collect()}
    assert got == dict(enumerate(((unit @ unit.T >= 0.93).sum(1) - 1).tolist()))


def test_preference_pairs(spark):
    # Invented chat turns.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Yes"), ("assistant", "No no")
    rows = [(1, [ask, good, ask, good], [ask, good, ask, bad]), (2, [ask, good], [ask, good]),
            (3, None, [ask]), (4, [(None, None), good], [(None, None), bad])]
    schema = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    out = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, schema)).collect()}
    first = out[1]
    assert first.n_common == 3 and first.prompt.count("<|end|>") == 3
    assert first.chosen == "<|assistant|>\nYes<|end|>\n"
    assert [first.rejected[s.begin:s.end] for s in first.rejected_mask] == ["No no<|end|>"]
    assert (out[2].n_common, out[2].chosen, out[2].chosen_mask) == (2, "", [])
    assert (out[3].n_common, out[3].chosen, out[3].rejected) == (0, "", "<|user|>\nHi?<|end|>\n")
    assert out[4].n_common == 1
