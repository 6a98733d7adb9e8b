"""Toxicity scores: pairs of harmless words, the plain formula, and rows that say nothing.

The words stand for anything; all texts are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np

from titlecat.llm.toxicity import (FactorizationMachine, fit_machine, fit_toxicity, held_out,
                                   score_texts, text_terms, word_terms)
from titlecat.llm.memo import Memo


def test_texts_toxic_only_by_a_pairing(spark):
    rng = random.Random(9)
    words = [f"{a}{b}ord" for a in "bcdfghklmn" for b in "aeiou"]
    rows = []
    for doc in range(4000):
        left, right = rng.randrange(2), rng.randrange(2)
        text = rng.sample(words, 10) + [("alpha", "beta")[left], ("gamma", "delta")[right]]
        rng.shuffle(text)
        rows.append((doc, " ".join(text), int(left == right)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    machine = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = score_texts(docs, machine).where(held_out()).collect()
    right = sum((r.score >= 0.5) == r.toxic for r in scored)
    assert len(scored) > 600 and right / len(scored) > 0.95


def test_score_is_the_sum_over_single_terms_and_pairs():
    rows = [text_terms(t, Memo(word_terms)) for t in ("one two two two", "three one", "two", "")]
    terms = sorted({t for r in rows for t in r if t >= 0})[:5]
    fitted = fit_machine(rows, np.array([1.0, 0, 1, 0]), terms, epochs=3)
    assert isinstance(fitted, FactorizationMachine)
    for row in rows:
        buckets = [~t for t in row if t < 0]
        parts = [(b, len(buckets) ** -0.5) for b in buckets]
        parts += [((1 << 14) + terms.index(t), 1.0) for t in row if t in terms]
        value = fitted.bias + sum(fitted.weights[p] * x for p, x in parts)
        value += sum(float(fitted.vectors[p] @ fitted.vectors[q]) * x * y
                     for i, (p, x) in enumerate(parts) for q, y in parts[:i])
        assert abs(fitted.score(row) - 1 / (1 + math.exp(-value))) < 1e-9


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "x " * 50_000, "c"), (2, "bad", "d")],
                                 "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_texts(docs, fit_toxicity(docs, none))
    assert sorted(scored.columns) == sorted(docs.columns)
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 4
    assert score_texts(docs.limit(0), fit_toxicity(docs, none)).count() == 0
