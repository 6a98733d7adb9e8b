"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most d bits differ in at most one bit in one of
d // 2 + 1 segments. Each distinct fingerprint is therefore filed under its segments, and looked
up under every value within one bit of each segment; hits are checked over all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from titlecat.operators.components import connected_components
from titlecat.session import landed
from titlecat.sources.tables import read_table

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in over half of the hashes of all runs of `shingle` words, as a signed number.

    A-Z are lowered and words stand between ASCII white space. Shorter texts are one run; a
    text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    spans = list(zip(begins[: len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        part = spans[at: at + HASHES_AT_ONCE]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in part),
                             ">u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, text_hash, fingerprint) of every row; the first two tell rows apart."""
    text = F.col(text_col).cast("string")

    def run(batches):
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), values],
                                  names=["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return landed(rows.mapInArrow(run, "id long, text_hash long, fingerprint long"), "fingerprints")


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, other): pairs of different fingerprints that differ in `distance` bits or fewer."""
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]

    def under(flips: bool):
        keys = []
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
                F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
            flipped = range(high - low) if flips and distance else ()
            near = [value, *(value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63)))
                             for bit in flipped)]
            keys += [F.struct(F.lit(i).alias("segment"), v.alias("value")) for v in near]
        return F.inline(F.array(*keys))

    # Each fingerprint gives dozens of rows, which size estimates leave out. Without the hints,
    # Spark broadcasts them all and the driver runs out of memory.
    filed = distinct.select("fingerprint", under(flips=False)).hint("merge")
    sought = distinct.select(F.col("fingerprint").alias("other"), under(flips=True)).hint("merge")
    return (filed.join(sought, ["segment", "value"])
            .where(F.col("fingerprint") < F.col("other"))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)
            .select("fingerprint", "other"))


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, group) for fingerprints linked to others by `distance` bits or fewer."""
    distinct = landed(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    return connected_components(near_fingerprints(distinct, distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group"))


def near_duplicate_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = 3, distance: int = 3) -> DataFrame:
    """(id, text_hash, fingerprint, group): rows that links connect share a `group`.

    Null and empty texts have fingerprint 0 and link like any other; repeated rows share a group.
    """
    prints = fingerprints(docs, id_col, text_col, shingle)
    return (prints.join(fingerprint_groups(prints, distance), "fingerprint", "left")
            .withColumn("group", F.coalesce("group", "fingerprint")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `docs`, all columns, with one row left per group: that of the least id.

    Null ids come last; of rows with equal id and text, one stays.
    """
    members = near_duplicate_members(docs, id_col, text_col, shingle, distance)
    first = (members.groupBy("group", "id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
             .groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id",
                                                  "text_hash", "copies")).alias("first"))
             .select(F.struct("first.id", "first.text_hash").alias("_key"), "first.copies"))
    first = landed(first, "first-of-group")
    columns = [F.col(f"doc.{c}") for c in docs.columns]
    keyed = docs.select(F.struct("*").alias("doc"), F.struct(
        F.col(id_col).cast("bigint").alias("id"),
        F.xxhash64(F.col(text_col).cast("string")).alias("text_hash")).alias("_key"))
    single = keyed.join(first.where("copies = 1").hint("shuffle_hash"), "_key", "left_semi")
    tied = (keyed.join(first.where("copies > 1").hint("shuffle_hash"), "_key", "left_semi")
            .dropDuplicates(["_key"]))
    return single.select(*columns).unionByName(tied.select(*columns))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; groups go by their least id."""
    members = landed(near_duplicate_members(read_table(spark, root, "documents")), "members")
    least = landed(members.groupBy("group").agg(F.min("id").alias("component_id")), "least-ids")
    return members.join(least, "group").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        .alias("fingerprint"), "component_id")
