"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from vectors that fall on the same side of a few random planes, and is
refined by comparing neighbours of neighbours. It holds no edges of over twice the threshold's angle,
which lead to no link, so vectors far from all others cost little. Every edge found at or above the
threshold links its vectors. A list full of links may hide more: the list of a linked vector is enlarged to its
whole linked group, compared in blocks, and has further places for vectors beyond that group, until
the least of those falls below the threshold. An audit compares some vectors of large groups, of
small groups and without links with all rows; while it finds too many links that the graph lacks,
further planes are drawn. If that does not mend it, all vectors of a label are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlecat.operators.components import connected_components
from titlecat.session import landed
from titlecat.sources.tables import read_table

LEAF = 2048
BLOCK = 2048
# Rows compared with a whole cell at a time, which bounds the memory of a task.
TILE = 512
# Vectors audited of each kind: in large groups, in small groups, without links.
AUDITED = 700
# The descent goes on while more than this share of the neighbours changes.
CHANGED = 0.01
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64()),
                   ("beyond", pa.bool_())])
LINKED = pa.schema([("id", pa.int64()), ("others", pa.int64()), ("root", pa.int64())])
FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("lost", pa.int64())])


def _unit(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length one, in double precision."""
    parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = parts.reshape(len(vectors), len(parts) // max(1, len(vectors)))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _per_group(members: DataFrame, keys: list[str], work: Callable, schema: pa.Schema) -> DataFrame:
    """`work(columns)` of each group of `members`: whole numbers, the keys first, and a vector last."""
    def joined(parts):
        return pa.record_batch([np.concatenate(c) for c in zip(*parts)], schema=schema)

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [*(c.to_numpy() for c in batch.columns[:-1]), _unit(batch.columns[-1])]
            if held:
                columns = [np.concatenate(c) for c in zip(held, columns)]
            new = np.any([c[1:] != c[:-1] for c in columns[:len(keys)]], axis=0)
            edges = [0, *(np.nonzero(new)[0] + 1).tolist()]
            held = [c[edges[-1]:] for c in columns]
            if len(edges) > 1:
                yield joined([work([c[a:b] for c in columns]) for a, b in zip(edges, edges[1:])])
        if held:
            yield joined([work(held)])

    # The work lies in comparing, not in the bytes by which Spark would join small partitions.
    tasks = 4 * members.sparkSession.sparkContext.defaultParallelism
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}
    return members.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(
        run, ", ".join(f"{field.name} {kinds[field.type]}" for field in schema))


def _nearest(cosines: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Of the places `allowed` in each row, the `count` with the highest cosine."""
    crowded = allowed.sum(1) > count
    if crowded.any():
        near = np.argpartition(np.where(allowed[crowded], -cosines[crowded], 2), count - 1, axis=1)
        chosen = np.zeros(near.shape, bool)
        np.put_along_axis(chosen, near[:, :count], True, axis=1)
        allowed[crowded] = chosen
    return allowed


def _compare_groups(members: DataFrame, keys: list[str], count: int, least: float) -> DataFrame:
    """(a, b, cosine, beyond): each vector's `count` nearest in its group of `keys`.

    As many of other sides come besides, marked as `beyond`. Cosines under `least` are left out.
    """
    def pairs(columns):
        *_, ids, sides, unit = columns
        found = []
        for start in range(0, len(ids), TILE):
            cosines = unit[start:start + TILE] @ unit.T
            near = cosines >= least
            near[np.arange(len(near)), start + np.arange(len(near))] = False
            left, right = np.nonzero(near)
            if not len(left):
                continue
            some = np.unique(left)
            near, cosines, left = near[some], cosines[some], start + some
            other = np.not_equal.outer(sides[left], sides)
            chosen = _nearest(cosines, near & ~other, count) | _nearest(cosines, near & other, count)
            at, right = np.nonzero(chosen)
            found.append((ids[left[at]], ids[right], cosines[at, right], other[at, right]))
        none = ids[:0], ids[:0], np.zeros(0), np.zeros(0, bool)
        return [np.concatenate(c) for c in zip(none, *found)]

    return _per_group(members.select(*keys, "id", "side", "vector"), keys, pairs, PAIRS)


def _seeded(vectors: DataFrame, width: int, most: int, seeds: range, lists: int,
            least: float) -> DataFrame:
    """Nearest vectors among those on the same sides of random planes, for several draws.

    `most` is the number of vectors of the largest label. If that fits one cell, one draw is enough.
    """
    planes = max(0, int(np.ceil(np.log2(max(1, most / LEAF)))))
    drawn = np.random.default_rng([seeds.start, width]).normal(
        size=(len(seeds) if planes else 1, planes, width))

    def sides(batches):
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column(3))
                cells = np.stack([((unit @ draw.T > 0) * (1 << np.arange(planes))).sum(1)
                                  for draw in drawn], axis=1).astype(np.int64)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(cells) + 1, dtype=np.int32) * len(drawn), cells.ravel())
                yield pa.record_batch([*batch.columns, lists],
                                      names=["id", "label", "side", "vector", "cells"])

    keys = ["draw", "label", "cell"]
    placed = landed(vectors.select("id", "label", "side", "vector").mapInArrow(
        sides, "id long, label long, side long, vector array<float>, cells array<long>"), "cells")
    dealt = placed.select("id", "label", "side", "vector", F.posexplode("cells").alias("draw", "cell"))
    sizes = dealt.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / (4 * LEAF)).alias("parts"))
    split = dealt.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64("id", "draw"), "parts"))
    return _compare_groups(split, [*keys, "part"], lists, least)


def _with_sides(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """The same edges, marked anew by whether they lead `beyond` a vector's own side."""
    side = lambda end: vectors.select(F.col("id").alias(end), F.col("side").alias(f"{end}_side"))
    return edges.select("a", "b", "cosine").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "cosine", (F.col("a_side") != F.col("b_side")).alias("beyond"))


def _keep_nearest(edges: DataFrame, lists: int) -> DataFrame:
    """Edges to the `lists` nearest of a vector's own side, and to as many `beyond` it."""
    order = Window.partitionBy("a", "beyond").orderBy(F.desc("cosine"), "b")
    return (edges.groupBy("a", "b", "beyond").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= lists))


def _compared(graph: DataFrame, vectors: DataFrame, lists: int, least: float) -> DataFrame:
    """One step of the descent: vectors that share a neighbour are compared with each other."""
    near = (graph.select(F.col("b").alias("centre"), F.col("a").alias("id"))
            .unionByName(graph.select(F.col("a").alias("centre"), F.col("b").alias("id")))
            .unionByName(graph.select(F.col("a").alias("centre"), F.col("a").alias("id"))).distinct())
    sizes = near.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / (4 * lists)).alias("parts"))
    split = near.join(sizes, "centre").withColumn("part", F.pmod(F.xxhash64("id", "centre"), "parts"))
    members = split.join(vectors.select("id", "side", "vector"), "id")
    return _compare_groups(members, ["centre", "part"], max(1, lists // 2), least)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is linked with over any path."""
    roots = np.arange(len(linked))
    unseen = linked.any(1)
    for start in range(len(linked)):
        front = np.array([start]) if unseen[start] else np.array([], int)
        while len(front):
            roots[front], unseen[front] = start, False
            front = np.nonzero(linked[front].any(0) & unseen)[0]
    return roots


def _group_links(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, others, root): all pairs within each group are compared, a block against a block.

    `others` counts the linked rows that the other block adds, and `root` is linked with `id`.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        "component", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    placed = (groups.join(sizes, "component").join(vectors.select("id", "copies", "vector"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = placed.withColumn("other", others).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "block", "copies", "vector")

    def count(columns):
        _, low, high, ids, blocks, copies, unit = columns
        first = blocks == low
        second = first if low[0] == high[0] else ~first
        linked = unit[first] @ unit[second].T >= threshold
        if low[0] == high[0]:
            np.fill_diagonal(linked, False)
        # Only rows with links go on, as one symmetric matrix.
        rows, others = np.nonzero(first)[0][linked.any(1)], np.nonzero(second)[0][linked.any(0)]
        linked = linked[linked.any(1)][:, linked.any(0)]
        if low[0] != high[0]:
            rows, linked = np.concatenate([rows, others]), np.block([
                [np.zeros((len(rows), len(rows)), bool), linked],
                [linked.T, np.zeros((len(others), len(others)), bool)]])
        added = [(copies[rows] * linked[at:at + TILE]).sum(1) for at in range(0, len(rows), TILE)]
        return ids[rows], np.concatenate([copies[:0], *added]), ids[rows[_roots(linked)]]

    return _per_group(members, ["component", "low", "high"], count, LINKED)


def _recall(vectors: DataFrame, groups: DataFrame, lists: int, threshold: float) -> float:
    """The least share of links within the found groups, in large groups and outside of them.

    Each audited vector counts alike, however many links it has, and stands for all of its kind.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    kind = F.when(F.col("size") > lists, 2).when(F.col("size") > 1, 1).otherwise(0)
    placed = landed(vectors.join(groups.join(sizes, "component"), "id", "left").select(
        "id", "label", F.coalesce("component", "id").alias("component"), kind.alias("kind"), "vector"),
        "grouped")
    every = {r.kind: r["count"] for r in placed.groupBy("kind").count().collect()}
    asked = [r for k in every for r in placed.where(F.col("kind") == k).orderBy(
        F.xxhash64("id")).limit(AUDITED).collect()]
    if not asked:
        return 1.0
    unit = _unit(pa.array([r.vector for r in asked]))
    ids, labels, components = (np.array([r[i] for r in asked]) for i in range(3))

    def run(batches):
        links, lost = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                *plain, rows = batch.slice(start, BLOCK).columns
                other, label, component = (c.to_numpy() for c in plain)
                left, right = np.nonzero(unit @ _unit(rows).T >= threshold)
                linked = (labels[left] == label[right]) & (ids[left] != other[right])
                left, right = left[linked], right[linked]
                links += np.bincount(left, minlength=len(ids))
                lost += np.bincount(left[components[left] != component[right]], minlength=len(ids))
        yield pa.record_batch([ids[links > 0], links[links > 0], lost[links > 0]], schema=FOUND)

    seen = placed.select("id", "label", "component", "vector").mapInArrow(
        run, "id long, links long, lost long")
    kinds = {r.id: r.kind for r in asked}
    weight = {k: every[k] / min(every[k], AUDITED) for k in every}
    held, total = {True: 0.0, False: 0.0}, {True: 0.0, False: 0.0}
    for r in seen.groupBy("id").agg(F.sum("links").alias("links"), F.sum("lost").alias("lost")).collect():
        k = kinds[r.id]
        total[k == 2] += weight[k]
        held[k == 2] += weight[k] * (1 - r.lost / r.links)
    return min(held[large] / total[large] if total[large] else 1.0 for large in held)


def link_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.93, lists: int = 12,
                    draws: int = 8, recall: float = 0.99, most_rounds: int = 4) -> DataFrame:
    """(id, n_links, component_id) of every row; only rows with equal labels can link.

    Vectors that are null, zero or hold null or non-finite parts, vectors of another length than
    most, and rows without label or id, link with nothing. Equal vectors are compared once and count as linked to each other.
    """
    part = F.col(vector_col).cast("array<float>")
    whole = F.coalesce(F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0), F.lit(False))
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long")
                        .alias("label"), F.when(whole, part).alias("vector"))
    usable = given.where("id is not null and label is not null and vector is not null")
    vectors = landed(usable.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(F.sum("copies").alias("n"))
    width = (lengths.orderBy(F.desc("n"), F.desc("width")).first() or [0])[0]
    vectors = vectors.where(F.size("vector") == width)
    most = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # Vectors linked with the same one lie within twice the angle; those farther off lead to no link.
    least = 2 * threshold ** 2 - 1 if threshold > 0 else -1.0

    graph = groups = None
    for number in range(most_rounds):
        seeds = range(number * draws, (number + 1) * draws)
        sided = landed(vectors.withColumn("side", F.col("id")) if groups is None else
                       vectors.join(groups, "id", "left").select(
                           *vectors.columns, F.coalesce("component", "id").alias("side")), "sided")
        found = landed(_seeded(sided, width, most, seeds, lists, least), "compared")
        edges = found if graph is None else found.unionByName(_with_sides(graph, sided))
        graph = landed(_keep_nearest(edges, lists), "neighbours")
        links, changed = found.where(F.col("cosine") >= threshold).select("a", "b"), True
        while changed:
            more = landed(_compared(graph, sided, lists, least), "compared")
            links = links.unionByName(more.where(F.col("cosine") >= threshold).select("a", "b"))
            before, graph = graph, landed(_keep_nearest(
                graph.drop("place").unionByName(more), lists), "neighbours")
            changed = (graph.join(before, ["a", "b"], "left_anti").count() > CHANGED * graph.count())
        groups = landed(connected_components(links.unionByName(
            sided.select(F.col("id").alias("a"), F.col("side").alias("b"))))
            .select(F.col("node").alias("id"), "component"), "linked-groups")
        full = graph.where(F.col("beyond") & (F.col("cosine") >= threshold) & (F.col("place") == lists))
        if not full.isEmpty():
            continue
        if _recall(vectors, groups, lists, threshold) >= recall:
            break
    else:
        groups = vectors.select("id", F.col("label").alias("component"))

    links = landed(_group_links(groups, vectors, threshold), "links")
    direct = links.groupBy(F.col("id").alias("a")).agg(F.sum("others").alias("others"))
    groups = connected_components(links.select("id", "root")).select(
        F.col("node").alias("id"), "component")
    linked = (vectors.join(direct, vectors["id"] == direct["a"], "left")
              .join(groups, "id", "left").select(
                  "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1)
                  .alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    named = F.col("id").isNotNull()
    return (given.join(linked, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.when(named & F.col("n_links").isNotNull(), F.col(
                "n_links")).otherwise(0).cast("long").alias("n_links"), F.when(
                    named, F.coalesce("component_id", "id")).alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings; the least id of each group is kept."""
    linked = link_embeddings(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
