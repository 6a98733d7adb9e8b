"""SimHash groups against comparing all fingerprints, and components against a plain search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from titlecat.operators.components import connected_components
from titlecat.llm.simhash_dedup import (drop_near_duplicates, fingerprint, fingerprint_groups,
                                        near_duplicate_members, near_fingerprints)


def groups(nodes, linked):
    """Least node of each node's component."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, n) for n in range(300, 400)]
    links += [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(40)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(4)).collect()}
    want = groups({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert got == want


def test_fingerprint_by_definition():
    text = "The  cat\tSAT on É the mat the cat sat"
    words = ["the", "cat", "sat", "on", "É", "the", "mat", "the", "cat", "sat"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(8)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint(text) % (1 << 64) == want
    assert fingerprint("Two words") % (1 << 64) == xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_groups_equal_comparing_all(spark):
    rng = random.Random(2)
    prints = [0, -1]
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(5):
            prints.append((value if value < 1 << 63 else value - (1 << 64)))
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(4)
    for distance in (3, 2, 0):
        got = {r.fingerprint: r.group for r in fingerprint_groups(df, distance).collect()}
        linked = [(a, b) for a in set(prints) for b in set(prints)
                  if a < b and bin((a ^ b) % (1 << 64)).count("1") <= distance]
        want = groups(set(prints), linked)
        assert {p: got.get(p, p) for p in set(prints)} == want


def test_fingerprint_segments_are_not_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "p"))
    pairs = near_fingerprints(spark.read.parquet(str(tmp_path / "p")), 3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_per_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text, "a"), (3, text + " more", "b"), (None, text, "c"), (9, None, "d"), (8, "", "e"), (None, "left alone with no id", "g"),
            (20, "something else entirely here", "f"), (20, "something else entirely here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    near = bin((fingerprint(text) ^ fingerprint(text + " more")) % (1 << 64)).count("1") <= 3
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = [3, 8, 20] if near else [3, 5, 8, 20]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *want]
    assert near_duplicate_members(docs.where(F.lit(False))).count() == 0
    assert drop_near_duplicates(docs.where(F.lit(False))).count() == 0
