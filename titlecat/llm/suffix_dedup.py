"""Removal of long byte strings that stand in more than one place of a corpus.

Suffixes are put in order by most-significant-digit passes that stop at the threshold: after
the last pass, the members of a group agree in their first `length` bytes, so equal groups are
exactly the repeated strings. Only suffixes near a shared anchor take part (`repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.llm.anchors import covered, gram_hashes
from titlecat.llm.repeats import SPANS, Windows, identified, without_repeats
from titlecat.sources.tables import read_table

# One random number per byte value, the same in every process.
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


def byte_codes(data: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(data, np.uint8)]


def radix_groups(shards: list[list[tuple[bytes, int]]], length: int, digit: int):
    """For each passage of each shard, which of its windows also start elsewhere in the shard.

    A passage comes with the number of places where it stands. Each pass splits the groups of
    the pass before by the next `digit` bytes and drops suffixes that are alone.
    """
    passages = [p for shard in shards for p in shard]
    sizes = np.array([len(data) for data, _ in passages])
    begins = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    shard_of = np.repeat(np.arange(len(shards)), [len(shard) for shard in shards])
    digits = gram_hashes(byte_codes(b"".join(data for data, _ in passages)), digit)
    offset = np.repeat(np.cumsum(windows) - windows, windows)
    at = np.arange(windows.sum()) - offset + np.repeat(begins, windows)
    group = np.repeat(shard_of, windows)
    weight = np.repeat(np.array([n for _, n in passages]), windows)
    repeated = np.zeros(len(at), bool)
    alive = np.arange(len(at))
    for depth in range(0, length, digit):
        step = min(depth, length - digit)
        value = digits[at[alive] + step]
        order = np.lexsort((value, group))
        alive, group, value = alive[order], group[order], value[order]
        new = np.ones(len(alive), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(new) - 1
        together = np.bincount(group, weight[alive])[group] > 1 if len(alive) else new
        alive, group = alive[together], group[together]
    repeated[alive] = True
    masks = np.split(repeated, np.cumsum(windows)[:-1])
    position = 0
    for shard in shards:
        yield masks[position: position + len(shard)]
        position += len(shard)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200, crowded: int = 20_000) -> DataFrame:
    """Cut every byte under a `length`-byte string that also starts anywhere else.

    Returns one row per input row: the id, `n_bytes`, `spans` (the maximal removed [begin, end)
    byte ranges) and `kept`, the remaining bytes. Strings are judged on the input, may overlap
    and never cross rows. Null texts count as empty; texts under `length` bytes stay whole;
    repeated rows, ids or not, repeat each other. `length` is 8 at least.
    """
    gram, digit = max(4, length * 4 // 25), max(1, length // 4)

    def keep(text, first, count):
        data = text.encode()
        spans = covered(first, count, length)
        edges = [0, *(x for span in spans for x in span), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return len(data), [{"begin": a, "end": b} for a, b in spans], kept

    windows = Windows(data=str.encode, codes=byte_codes, width=1, length=length, gram=gram,
                      resolve=lambda shards: radix_groups(shards, length, digit))
    out = without_repeats(
        identified(docs, id_col, text_col), windows, keep,
        {"n_bytes": ("long", pa.int64()), "spans": SPANS, "kept": ("binary", pa.binary())},
        crowded)
    return out.withColumnRenamed("id", id_col)


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from each document."""
    cut = remove_repeated_bytes(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
