"""Ranked texts against scoring every text for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from titlecat.llm import ranked_search
from titlecat.llm.ranked_search import rank_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    sizes = [c.total() for _, c in counts if c]
    n, total = len(sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in set(queries):
        scored = []
        for doc, c in counts:
            if doc is None or not c:
                continue
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(query, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("bits,block", [(14, 256), (4, 2)])
def test_equals_scoring_all(spark, monkeypatch, bits, block):
    monkeypatch.setattr(ranked_search, "SHARD_BITS", bits)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", block)
    monkeypatch.setattr(ranked_search, "COMMON", (0.02, 0.1, 0.4))
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n)).replace(" w", rng.choice([" W", "\nw", " w"]))
    docs = [(i, text(rng.randint(1, 40))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [(300, None), (301, " -- "), (None, "w1 w2 w50")]
    queries = [(i, text(rng.randint(1, 12))) for i in range(6)] + [(6, None), (7, "nowhere"), (8, docs[3][1])]
    queries += [queries[0], (None, "w59 w58 w57")]
    df = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = rank_texts(df.repartition(3), asked, k=5).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, queries, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_texts(docs.limit(0), asked).count() == 0
    assert rank_texts(docs, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_texts(docs, asked).collect()] == [(1, 1, 1)]
