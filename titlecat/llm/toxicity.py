"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's words and their beginnings, each also in a form for three mentions or more.
Besides a weight per term, the machine learns a short vector per term; the product of two terms'
vectors weighs their meeting in one text, so that two terms can count together for more, or
less, than apart. Terms that tell toxic from clean texts on their own count in full. All words, also
those that tell nothing alone, enter by a fixed number of hash buckets; a text's buckets share one
unit of length, so that the many harmless words of a long text do not drown the others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlecat.session import landed
from titlecat.llm.mapping import map_column
from titlecat.llm.memo import Memo, only_one
from titlecat.sources.tables import read_table

WORD = regex.compile(r"\p{L}+")
BEGINNINGS = range(4, 9)
OFTEN = 3
OFTEN_BIT = 1 << 30
BUCKETS = 1 << 14
# Words whose terms a process keeps while texts are read to learn from: each has up to seven.
WORDS_KEPT = 50_000


def word_terms(word: str) -> tuple[int, ...]:
    """The word's bucket as a number below zero, and 30-bit hashes of it and of its beginnings."""
    parts = [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]
    hashes = [crc32(part.encode()) for part in parts]
    return ~(hashes[0] % BUCKETS), *(h & (OFTEN_BIT - 1) for h in hashes)


def _all_terms(words: int) -> Memo:
    return Memo(word_terms, words)


def text_terms(text: str | None, terms_of: dict[str, tuple[int, ...]]) -> list[int]:
    """The distinct terms of a text; those mentioned often come a second time, marked."""
    counts: dict[int, int] = defaultdict(int)
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for term in terms_of[word]:
            counts[term] += n
    return [*counts, *(term | OFTEN_BIT for term, n in counts.items() if n >= OFTEN and term >= 0)]


def _columns(terms: Iterable[int], known: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's terms: the buckets' first, then those of the known terms."""
    buckets = [~t for t in terms if t < 0]
    found = [BUCKETS + known[t] for t in terms if t in known]
    values = np.ones(len(buckets) + len(found))
    values[:len(buckets)] /= max(len(buckets), 1) ** 0.5
    return np.array(buckets + found, np.int64), values


@dataclass(frozen=True)
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the product of their vectors)."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: Iterable[int]) -> float:
        places, values = _columns(terms, self.terms)
        vectors = self.vectors[places] * values[:, None]
        pairs = (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum() / 2
        value = self.bias + (self.weights[places] * values).sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def fit_machine(rows: list[Iterable[int]], labels: np.ndarray, terms: list[int], factors: int = 4,
                epochs: int = 20, at_once: int = 512, rate: float = 0.05,
                decay: float = 1e-5) -> FactorizationMachine:
    """Minimise the log loss with Adam, some rows at a time; the same rows give the same machine."""
    known = {term: i for i, term in enumerate(terms)}
    columns = [_columns(row, known) for row in rows]
    size = BUCKETS + len(terms)

    def sums(places, values, length):
        return np.stack([np.bincount(places, v, length) for v in values.T], 1)

    rng = np.random.default_rng(11)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    state = [np.array([np.log(share / (1 - share))]), np.zeros(size),
             rng.normal(0, 0.05, (size, factors))]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), at_once):
            part, step = order[at: at + at_once], step + 1
            row_of = np.repeat(np.arange(len(part)), [len(columns[i][0]) for i in part])
            term_of, given = (np.concatenate([columns[i][k] for i in part]) for k in (0, 1))
            bias, weights, vectors = state
            scaled = vectors[term_of] * given[:, None]
            met = sums(row_of, scaled, len(part))
            value = (bias + np.bincount(row_of, weights[term_of] * given, len(part))
                     + ((met ** 2).sum(1) - np.bincount(row_of, (scaled ** 2).sum(1), len(part))) / 2)
            error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[part]) / len(part)
            slope = error[row_of] * given
            slopes = [np.array([error.sum()]), np.bincount(term_of, slope, size) + decay * weights,
                      sums(term_of, slope[:, None] * (met[row_of] - scaled), size) + decay * vectors]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                state[i] = state[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(known, float(state[0][0]), state[1], state[2])


def held_out(id_col: str = "doc_id"):
    """A fixed fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
                 max_terms: int = 2_000) -> FactorizationMachine:
    """Learn from the labelled documents outside the held-out fifth.

    At most `max_rows` of them are used, taken by a hash of their ids. The `max_terms` terms whose
    share of texts differs most surely between toxic and clean ones count in full, all words by
    their buckets. Without any labelled rows every text scores about one half.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = landed(map_column(texts.join(F.broadcast(chosen), "doc_id"), "text", "terms",
                             T.ArrayType(T.IntegerType()), pa.list_(pa.int32()),
                             lambda text: text_terms(text, only_one(_all_terms, WORDS_KEPT)))
                  .select("toxic", "terms"), "labelled-terms")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean = total - toxic
    share = F.col("n") / F.lit(max(total, 1))
    gap = F.col("n_toxic") / max(toxic, 1) - (F.col("n") - F.col("n_toxic")) / max(clean, 1)
    sure = gap / F.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(clean, 1)) + 1e-12)
    best = (rows.select("toxic", F.explode("terms").alias("term")).where("term >= 0").groupBy("term")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic"))
            .where("n >= 3").withColumn("sure", F.abs(sure)).where("sure > 4")
            .orderBy(F.desc("sure"), "term").limit(max_terms))
    terms = [r.term for r in best.select("term").collect()]
    known = F.array(*map(F.lit, terms)).cast("array<int>")
    used = F.concat(F.filter("terms", lambda t: t < 0), F.array_intersect("terms", known))
    data = rows.select("toxic", used.alias("terms")).toArrow()
    lists = data["terms"].combine_chunks()
    ends = lists.offsets.to_numpy()[1:-1] if len(lists) else []
    return fit_machine(np.split(lists.flatten().to_numpy(), ends) if len(lists) else [],
                       data["toxic"].to_numpy().astype(float), terms)


def _known_terms(terms: frozenset[int]) -> Memo:
    """Each word's bucket, and its terms that a machine knows, plain or marked."""
    return Memo(lambda word: tuple(t for t in word_terms(word)
                                   if t < 0 or t in terms or t | OFTEN_BIT in terms))


def score_texts(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1 for every whole text; null and empty texts get the bias.

    Other columns stay as they are; one named `score_col` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((machine, frozenset(machine.terms)))

    def convert(text):
        fitted, terms = shared.value
        return fitted.score(text_terms(text, only_one(_known_terms, terms)))

    return map_column(docs, text_col, score_col, T.DoubleType(), pa.float64(), convert)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a machine fitted to the labelled ones."""
    docs = read_table(spark, root, "documents")
    machine = fit_toxicity(docs, read_table(spark, root, "labels"))
    return score_texts(docs.select("doc_id", "text"), machine).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
