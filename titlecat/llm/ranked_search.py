"""Ranking texts for queries by the terms they share, one group of term owners after the other.

Every query term has one owner. Owners of rare terms come first, those of common terms last. A
bundle holds one query and the scores so far of the texts of one shard; it meets the occurrences of
each group of owners in turn, which add their terms' whole-number contributions. A text leaves its
bundle once even the most that later owners could add would not bring it among the shard's best.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlecat.operators.ordering import ordered_position
from titlecat.session import landed
from titlecat.sources.tables import read_table

# Bytes between terms become spaces and A-Z small letters; other bytes stay.
FOLDED = bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))
# Terms are sifted by a checksum of this many values before they leave Python.
SIEVE = 1 << 20
# Terms in more than this share of the texts go to a later group of owners.
COMMON = (1 / 512, 1 / 64, 1 / 8)
# Texts per shard, as a power of two, and queries per block: they bound what meets in a task.
SHARD_BITS = 14
QUERIES_PER_BLOCK = 256
IDS = 0  # stands in place of a term's number where the ids of a shard's texts are given


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lowered."""
    return (text or "").encode().translate(FOLDED).split(b" ")


def count_terms(texts: DataFrame, sieve: np.ndarray | None = None) -> DataFrame:
    """(row, id, n, term, tf) for each distinct term of `texts` (row, id, text) that the sieve passes.

    `n` is the number of terms of the text. One more row, without a term, stands for each text that
    has any.
    """
    names = ["row", "id", "n", "term", "tf"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, sizes, found, times = [], [], [], [], []
            for row, id_, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts = Counter(terms(text))
                del counts[b""]
                n = counts.total()
                if n:
                    passed = [t for t in counts if sieve is None or sieve[zlib.crc32(t) % SIEVE]]
                    rows += [row] * (len(passed) + 1)
                    ids += [id_] * (len(passed) + 1)
                    sizes += [n] * (len(passed) + 1)
                    found += [None, *passed]
                    times += [0, *(counts[t] for t in passed)]
            arrays = [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                      pa.array(found, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())]
            yield pa.record_batch(arrays, names=names)

    return texts.mapInArrow(run, "row long, id long, n long, term string, tf long")


def _div(a: Column | int, b: Column | int) -> Column:
    return F.call_function("div", F.lit(a), F.lit(b))


def _adder(stage: int, k: int) -> Callable:
    """Adds the occurrences of one group of owners to the bundles of a shard."""

    def add(bundles: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("number", kind="stable")
        numbers, starts = np.unique(found["number"].to_numpy(), return_index=True)
        texts = np.split(found["text"].to_numpy(), starts[1:])
        points = np.split(found["points"].to_numpy(), starts[1:])
        lists = dict(zip(numbers.tolist(), zip(texts, points)))
        ids = np.zeros(1 << SHARD_BITS, np.int64)
        if IDS in lists:
            ids[lists[IDS][0]] = lists[IDS][1]
        kept = []
        for query in bundles.itertuples():
            scores = np.zeros(1 << SHARD_BITS, np.int64)
            scores[np.asarray(query.texts, np.int64)] = query.scores
            for number, times in zip(query.numbers, query.times):
                if number in lists:
                    at, more = lists[number]
                    scores[at] += times * more
            left = np.flatnonzero(scores)
            if len(left) > k:
                least = np.partition(scores[left], -k)[-k]
                left = left[scores[left] + query.later[stage] >= least]
            if IDS in lists:
                left = left[np.lexsort((ids[left], -scores[left]))[:k]]
            kept.append((left, scores[left]))
        return bundles.assign(texts=[t for t, _ in kept], scores=[s for _, s in kept])

    return add


def _sieve(words: DataFrame) -> np.ndarray:
    """Which checksums the words have: SIEVE flags, however many words there are."""
    passed = np.zeros(SIEVE, bool)
    passed[[r[0] for r in words.select(F.crc32("term") % SIEVE).distinct().collect()]] = True
    return passed


def rank_texts(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               query_col: str = "item_id", query_text_col: str = "text", k: int = 20) -> DataFrame:
    """(query id, rank, text id, score) of the `k` best texts of each query, scores above 0 only.

    Ids are whole numbers; equal scores go by ascending id. Rare terms weigh more, and an occurrence
    counts less in long texts and with each repeat. Null texts have no terms. Texts without an id
    count in the statistics but are not listed; repeated ids are ranked row by row. Equal rows of
    `queries` count once; other rows with one query id are ranked each on its own.
    """
    asked = queries.select(F.col(query_col).cast("bigint").alias("id"),
                           F.col(query_text_col).alias("text")).distinct()
    asked = ordered_position(asked, [F.col("id"), F.col("text")], "row").select("row", "id", "text")
    words = landed(count_terms(asked).where("term IS NOT NULL"), "query-terms")
    found = landed(count_terms(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).cast("string").alias("text")), _sieve(words)), "occurrences")
    n_texts, n_terms = found.where("term IS NULL").agg(F.count(F.lit(1)), F.sum("n")).first()

    norm = F.lit(75) + _div(F.col("n") * (25 * n_texts), n_terms or 1)
    share = _div(F.col("tf") * 1_000_000_000, F.col("tf") * 1000 + norm * 12)
    numbered = ordered_position(words.select("term").distinct(), [F.col("term")], "number")
    rarity = (2.0 * n_texts + 2) / (2 * F.col("df") + 1)
    owner = sum((F.col("df") > n_texts * part).cast("int") for part in COMMON)
    owned = landed(found.where("term IS NOT NULL").groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.max(share).alias("most")).join(numbered, "term").select(
        "term", "number", "most", F.floor(F.log(rarity) * 1000).alias("weight"),
        owner.alias("owner")), "owned-terms")

    block = _div(F.col("row") - 1, QUERIES_PER_BLOCK).alias("block")
    most = F.col("tf") * F.col("weight") * F.col("most")
    asks = words.join(owned, "term").select("*", block)
    bundles = asks.groupBy("block", "row", "id").agg(
        F.collect_list(F.struct("number", "tf")).alias("t"),
        F.array(*[F.sum(F.when(F.col("owner") > s, most).otherwise(0)) for s in range(len(COMMON) + 1)])
        .alias("later"))
    shard = F.shiftright("row", SHARD_BITS).alias("shard")
    place = F.col("row").bitwiseAND(F.lit((1 << SHARD_BITS) - 1)).alias("text")
    listed = found.where("id IS NOT NULL")
    blocks = landed(asks.select("block").distinct(), "blocks").agg(F.collect_set("block"))
    each_block = F.explode(blocks.scalar()).alias("block")
    shards = listed.where("term IS NULL").select(shard).distinct().select("shard", each_block)
    none = F.array().cast("array<bigint>")
    bundles = shards.join(bundles, "block").select(
        "block", "shard", F.col("row").alias("query"), F.col("id").alias("query_id"),
        F.col("t.number").alias("numbers"), F.col("t.tf").alias("times"), "later",
        none.alias("texts"), none.alias("scores"))
    wanted = owned.join(asks.groupBy("number").agg(F.collect_set("block").alias("blocks")), "number")
    occurrences = landed(listed.join(wanted, "term").select(
        "owner", F.explode("blocks").alias("block"), shard, "number", place,
        (share * F.col("weight")).alias("points")), "contributions")
    names = listed.where("term IS NULL").select(
        each_block, shard, F.lit(IDS).cast("bigint").alias("number"), place,
        F.col("id").alias("points"))
    for stage in range(len(COMMON) + 1):
        lists = occurrences.where(F.col("owner") == stage).drop("owner")
        if stage == len(COMMON):
            lists = lists.unionByName(names)
        bundles = bundles.groupBy("block", "shard").cogroup(lists.groupBy("block", "shard")).applyInPandas(
            _adder(stage, k), bundles.schema)

    best = bundles.select("query", "query_id", "shard", F.explode(
        F.arrays_zip("texts", "scores")).alias("s")).select(
        "query", "query_id", (F.shiftleft("shard", SHARD_BITS) + F.col("s.texts")).alias("row"),
        F.col("s.scores").alias("score"))
    ids = listed.where("term IS NULL").select("row", F.col("id").alias(id_col))
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_col)
    return best.join(ids, "row").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select(F.col("query_id").alias(query_col), "rank", id_col, "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
