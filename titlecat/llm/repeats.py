"""Windows of tokens that stand in more than one place of a corpus.

The search goes from coarse to fine, so most of the corpus takes part only as one small row per
anchor run (`anchors`):

1. runs whose anchor stands nowhere else cannot hold a repeated window and go;
2. where all runs of an anchor have the same text, every window under them is repeated;
3. where texts differ, one run per distinct text is gathered by anchor into a shard, and a
   `resolve` function finds the repeated windows among them;
4. anchors with more than `crowded` distinct texts would make a shard too large. Their windows
   are counted one by one in an aggregate instead, which Spark combines before the shuffle.

Counts are sums over all rows: nothing is capped or sampled. Hashes have 64 bits or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from titlecat.llm.anchors import anchor_runs, run_digests
from titlecat.session import landed

# Tokens gathered before a group of shards is resolved.
SHARD_TOKENS = 1 << 20
ROW = ["doc", "text_hash"]
# The type of removed [begin, end) ranges, in Spark and in Arrow.
SPANS = ("array<struct<begin:long,end:long>>",
         pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))


@dataclass(frozen=True)
class Windows:
    """What a token is (`data` gives a text's tokens at `width` bytes each, `codes` one number
    per token from those bytes), how many make a window, and how windows of a shard compare."""

    data: Callable[[str], bytes]
    codes: Callable[[bytes], np.ndarray]
    width: int
    length: int
    gram: int
    resolve: Callable[[list[list[tuple[bytes, int]]]], Iterator[list[np.ndarray]]]


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc` and `text_hash` tell rows apart even where ids are null or repeated."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.xxhash64(text)).alias("doc"),
        F.hash(text).alias("text_hash"), F.col(id_col).alias("id"), text.alias("text"))


def _table(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _list_runs(windows: Windows):
    schema = pa.schema([("doc", pa.int64()), ("text_hash", pa.int32()), ("first", pa.int32()),
                        ("count", pa.int32()), ("key", pa.int64()), ("digest", pa.int64())])

    def run(batches):
        for batch in batches:
            parts = []
            for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = windows.data(text)
                first, count, key = anchor_runs(windows.codes(data), windows.length, windows.gram)
                if len(first):
                    digest = run_digests(data, windows.width, first, count, windows.length)
                    parts.append((np.full(len(first), doc), np.full(len(first), text_hash),
                                  first, count, _signed(key), _signed(digest)))
            if parts:
                yield _table(schema, [np.concatenate(c) for c in zip(*parts)])

    return run


def _cut_passages(windows: Windows):
    """The text under each chosen run; under crowded anchors, one hash per window instead."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("doc", pa.int64()),
                        ("text_hash", pa.int32()), ("first", pa.int32()), ("passage", pa.binary())])
    width, length = windows.width, windows.length

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text_hash, text, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                data = windows.data(text)
                for r in chosen:
                    first, count = r["first"], r["count"]
                    if not r["crowded"]:
                        rows.append((r["key"], r["n"], doc, text_hash, first,
                                     data[first * width: (first + count + length - 1) * width]))
                        continue
                    for at in range(first, first + count):
                        value = xxh3_64_intdigest(data[at * width: (at + length) * width])
                        rows.append((value - (1 << 63), r["n"], doc, text_hash, at, None))
            if rows:
                yield _table(schema, list(zip(*rows)))

    return run


def _resolve_shards(windows: Windows):
    """Repeated windows of each single run, found among all runs with its anchor."""
    schema = pa.schema([("doc", pa.int64()), ("text_hash", pa.int32()), ("first", pa.int32()),
                        ("count", pa.int32())])

    def results(groups):
        out = []
        found = windows.resolve([[(r[5], r[1]) for r in g] for g in groups])
        for group, masks in zip(groups, found):
            for (_, n, doc, text_hash, first, _), mask in zip(group, masks):
                if n == 1 and mask.any():
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask, [0]))))
                    out += [(doc, text_hash, first + a, b - a)
                            for a, b in edges.reshape(-1, 2).tolist()]
        return [_table(schema, list(zip(*out)))] if out else []

    def run(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        groups, size = [], 0
        for _, group in groupby(rows, key=lambda r: r[0]):
            groups.append(list(group))
            size += sum(len(r[5]) for r in groups[-1]) // windows.width
            if size >= SHARD_TOKENS:
                yield from results(groups)
                groups, size = [], 0
        if groups:
            yield from results(groups)

    return run


def repeated_windows(rows: DataFrame, windows: Windows, crowded: int = 20_000) -> DataFrame:
    """Per row of `identified` documents with any: `found`, an array of (first, count) stretches
    of window starts whose token sequence also starts somewhere else."""
    runs = landed(rows.select(*ROW, "text").mapInArrow(
        _list_runs(windows),
        "doc long, text_hash int, first int, count int, key long, digest long"), "anchor-runs")

    # What is counted per key is written before it is joined, so that a key with very many runs
    # can be split among tasks.
    keys = landed(runs.groupBy("key")
                  .agg(F.count(F.lit(1)).alias("total"), F.min("digest").alias("low"),
                       F.max("digest").alias("high"))
                  .where("total > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")),
                  "shared-keys")
    shared = landed(runs.join(keys, "key"), "shared-runs")
    alike = shared.where("not mixed").select(*ROW, "first", "count")

    mixed = shared.where("mixed")
    texts = landed(mixed.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*ROW, "first", "count")).alias("at")),
        "distinct-runs")
    copied = (mixed.join(texts.where("n > 1").select("key", "digest"), ["key", "digest"])
              .select(*ROW, "first", "count"))
    full = landed(texts.groupBy("key").agg((F.count(F.lit(1)) > crowded).alias("crowded"))
                  .where("crowded"), "crowded-keys")
    chosen = (texts.join(full, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
              .select("at.*", "key", "n", "crowded").groupBy(*ROW)
              .agg(F.collect_list(F.struct("key", "n", "first", "count", "crowded"))
                   .alias("chosen")))
    passages = landed(
        rows.join(chosen.hint("shuffle_hash"), ROW).select(*ROW, "text", "chosen")
        .mapInArrow(_cut_passages(windows), "key long, n long, doc long, text_hash int, "
                                            "first int, passage binary"), "passages")

    resolved = (passages.where("passage is not null").repartition("key")
                .sortWithinPartitions("key")
                .mapInArrow(_resolve_shards(windows),
                            "doc long, text_hash int, first int, count int"))
    single = passages.where("passage is null")
    often = landed(single.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1")
                   .select("key"), "repeated-keys")
    counted = single.join(often, "key").select(*ROW, "first",
                                                             F.lit(1).alias("count"))
    return (alike.unionByName(copied).unionByName(resolved).unionByName(counted)
            .groupBy(*ROW).agg(F.collect_list(F.struct("first", "count")).alias("found")))


def without_repeats(rows: DataFrame, windows: Windows, keep: Callable,
                    fields: dict[str, tuple[str, pa.DataType]], crowded: int) -> DataFrame:
    """`id` and the `fields` that `keep(text, first, count)` gives for every document.

    `fields` holds each one's type in Spark and in Arrow.
    """
    found = repeated_windows(rows, windows, crowded)

    def run(batches):
        for batch in batches:
            out = []
            for text, stretches in zip(*(c.to_pylist() for c in batch.columns[1:])):
                pairs = np.array([(s["first"], s["count"]) for s in stretches or []],
                                 np.int64).reshape(-1, 2)
                out.append(keep(text, pairs[:, 0], pairs[:, 1]))
            columns = zip(*out) if out else [[] for _ in fields]
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, fields.values()))],
                names=["id", *fields])

    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in
                       {"id": (rows.schema["id"].dataType.simpleString(), None), **fields}.items())
    return (rows.join(found.hint("shuffle_hash"), ROW, "left").select("id", "text", "found")
            .mapInArrow(run, schema))
