"""Removal of repeated byte strings and word sequences against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from titlecat.llm.automaton_dedup import remove_repeated_words
from titlecat.llm.suffix_dedup import remove_repeated_bytes


def brute(tokens: dict[int, list], length: int) -> dict[int, list]:
    """The tokens left per document when every window is counted in one table."""
    seen = Counter(tuple(t[i:i + length]) for t in tokens.values()
                   for i in range(len(t) - length + 1))
    left = {}
    for key, t in tokens.items():
        gone = {j for i in range(len(t) - length + 1) if seen[tuple(t[i:i + length])] > 1
                for j in range(i, i + length)}
        left[key] = [x for j, x in enumerate(t) if j not in gone]
    return left


def made_up_corpus(seed: int) -> dict[int, str]:
    """Invented texts with shared passages, copies, near copies, repeats and odd rows."""
    rng = random.Random(seed)
    words = ["ab", "c", "é", "dd", "e\t", "ß1", "gh"]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage = draw(30)
    texts = [draw(rng.randint(0, 60)) for _ in range(20)]
    texts += [draw(rng.randint(0, 9)) + passage + draw(rng.randint(0, 9)) for _ in range(15)]
    texts += [passage[:k] + ["x"] + passage[k:] for k in range(0, 30, 4)]
    texts += [texts[3], texts[3], ["z"] * 80, ["z"] * 41, [], ["only"]]
    return {i: " ".join(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_bytes_match_plain_counting(spark, crowded):
    corpus = made_up_corpus(1)
    docs = spark.createDataFrame(list(corpus.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, length=24, crowded=crowded).collect()}
    want = brute({k: list(t.encode()) for k, t in corpus.items()}, 24)
    assert {k: list(r.kept) for k, r in got.items()} == want
    for r in got.values():
        assert r.n_bytes - len(r.kept) == sum(s.end - s.begin for s in r.spans)


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_words_match_plain_counting(spark, crowded):
    corpus = made_up_corpus(2)
    docs = spark.createDataFrame(list(corpus.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.kept for r in
           remove_repeated_words(docs, length=8, crowded=crowded).collect()}
    want = brute({k: t.encode().split() for k, t in corpus.items()}, 8)
    assert got == {k: b" ".join(t).decode() for k, t in want.items()}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_odd_rows(spark, remove):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(None, text, 1), (None, text, 1), (1, None, 2), (2, "", 3), (3, "short", 4)],
        "doc_id long, text string, key int")
    rows = remove(docs).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, 0, 0, 5]
    assert remove(docs.limit(0)).count() == 0
