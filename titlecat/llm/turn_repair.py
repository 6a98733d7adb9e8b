"""Repairing the turns of conversations at the least cost.

A conversation is sound if its roles read as an optional system turn followed by pairs of user and
assistant turns. Turns may be kept, given another role or deleted, and empty ones inserted. The
choices form a lattice of (turns read, last role written); Dijkstra's search runs over it from both
ends until the two heaps have passed every crossing of least cost.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlecat.operators.ordering import ordered_position
from titlecat.session import landed

# What each edit costs, and what is added for a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

ROLES = {"u": "user", "a": "assistant"}
# The initials that may follow each last initial; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")

BLANK, DUPLICATE, CUT, SOUND = "b", "d", "t", "."
# Turns searched at a time: a longer conversation is folded block by block.
BLOCK = 256
# Rows per group when strings are joined, and per frame when plans are written out.
ROWS_AT_ONCE = 4096


def _row_edits(initial: str, fault: str, role: str) -> Iterator[tuple[int, str]]:
    """(cost, letter) of the edits that write `role` from a turn."""
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED if fault == CUT else 0
    if initial == role:
        yield KEEP + extra, "K"
    if role in ROLES:
        yield REROLE + extra, "R"


def _onward(turns: list[tuple[str, str]], at: int, last: str) -> Iterator[tuple]:
    """(node, cost, letter) of every edit that leaves a node of the lattice."""
    for role in FOLLOWS[last]:
        if role in ROLES:
            yield (at, role), INSERT, "I"
        if at < len(turns):
            for cost, letter in _row_edits(*turns[at], role):
                yield (at + 1, role), cost, letter
    if at < len(turns):
        yield (at + 1, last), DELETE, "D"


def _back(turns: list[tuple[str, str]], at: int, last: str) -> Iterator[tuple]:
    """(node, cost, letter) of every edit that leads to a node of the lattice."""
    for before, roles in FOLLOWS.items():
        if last and last in roles:
            if last in ROLES:
                yield (at, before), INSERT, "I"
            if at:
                for cost, letter in _row_edits(*turns[at - 1], last):
                    yield (at - 1, before), cost, letter
    if at:
        yield (at - 1, last), DELETE, "D"


def search_block(turns: list[tuple[str, str]], start: str, goal: str) -> tuple[int, str] | None:
    """Least (cost, audit) that leads from last role `start` over all turns to last role `goal`.

    Nodes leave each heap by cost and then by turns passed. Edits that cost nothing always pass a
    turn, so a node has its least audit when it leaves. None if no edits lead there.
    """
    labels = [{(0, start): (0, "")}, {(len(turns), goal): (0, "")}]
    heaps = [[(0, 0, node) for node in side] for side in labels]
    done = [set(), set()]
    least = 0 if (0, start) in labels[1] else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        _, _, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        cost, audit = labels[side][node]
        for other, more, letter in (_back if side else _onward)(turns, *node):
            label = cost + more, letter + audit if side else audit + letter
            if other not in done[side] and label < labels[side].get(other, (float("inf"),)):
                labels[side][other] = label
                passed = len(turns) - other[0] if side else other[0]
                heapq.heappush(heaps[side], (label[0], passed, other))
                if other in labels[1 - side]:
                    least = min(least, label[0] + labels[1 - side][other][0])
    ahead, behind = labels
    return min(((ahead[n][0] + behind[n][0], ahead[n][1] + behind[n][1])
                for n in ahead.keys() & behind.keys()), default=None)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost of a sound conversation and its audit, the edits' initials in order.

    `turns` are (role initial, fault). Of equal costs, the audit that sorts first wins. Edits up to
    a turn and a last role never start with one another at equal cost, so that blocks can be
    searched one by one, each from every last role that the one before can end with.
    """
    reached = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        ends: dict[str, tuple[int, str]] = {}
        for goal in COMPLETE if at + BLOCK >= len(turns) else FOLLOWS:
            for start, (cost, audit) in reached.items():
                found = search_block(turns[at: at + BLOCK], start, goal)
                if found:
                    way = cost + found[0], audit + found[1]
                    ends[goal] = min(ends.get(goal, way), way)
        reached = ends
    return min(reached.values())


def repaired_roles(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[int | None, str | None]]:
    """(place of the turn, new role) of each turn left; inserted ones have no place."""
    last, at = "", 0
    for letter in audit:
        if letter == "K":
            last = turns[at][0]
            yield at, None
        elif letter in "RI":
            last = next(role for role in FOLLOWS[last] if role in ROLES)
            yield (None if letter == "I" else at), ROLES[last]
        at += letter != "I"


def _with(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A left join on a key that may be null."""
    other = right.withColumnRenamed(key, "_key")
    return left.join(other, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def _joined(place: str, text: Column) -> Column:
    """The texts of a group in the order of `place`, as one string."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(place), text.alias("text"))))
    return F.array_join(F.transform(pairs, lambda p: p["text"]), "")


def read_faults(turns: DataFrame, conv_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The turns with their place in the whole table, and one row per conversation.

    The second holds the place of its first turn, its gaps, and `codes`: role initial and fault of
    each turn in order. A conversation's turns are spread over tasks; only the two letters per turn
    meet, which is the size of the audit itself.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv", "turn", "role", "text")]
    placed = landed(ordered_position(rows, order, "pos"), "turns")
    first = landed(placed.groupBy("conv", "role", F.sha2("text", 256).alias("digest")).agg(
        F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first")), "first-turns")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    codes = placed.select(
        "conv", "pos", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("as"),
        F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT).alias("end"),
    ).join(first, "pos", "left")
    fault = F.when((F.col("end") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("end"))
    blocks = codes.groupBy("conv", F.floor(F.col("pos") / ROWS_AT_ONCE).alias("block")).agg(
        F.min("pos").alias("start"), _joined("pos", F.concat("as", fault)).alias("codes"))
    numbers = codes.where("turn IS NOT NULL").groupBy("conv", "turn").agg(F.lit(1).alias("n"))
    gaps = numbers.groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    talks = blocks.groupBy("conv").agg(
        F.min("start").alias("start"), _joined("block", F.col("codes")).alias("codes"))
    return placed, _with(talks, gaps, "conv").withColumn(
        "gaps", F.coalesce("gaps", F.lit(0)).cast("bigint"))


def _turns(codes: str) -> list[tuple[str, str]]:
    return list(zip(codes[::2], codes[1::2]))


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for codes in frame["codes"]:
            roles, faults = codes[::2], codes[1::2]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            found.append([*(faults.count(f) for f in (BLANK, DUPLICATE, CUT)), illegal,
                          *cheapest_edits(_turns(codes))])
        columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pd.concat([frame, pd.DataFrame(found, columns=columns, index=frame.index)], axis=1)


def _plans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per turn left: its number, its place in the table if it has one, its new role."""
    columns = ["conv", "step", "pos", "new_role"]
    for frame in frames:
        rows = []
        for conv, start, codes, audit in frame.itertuples(index=False):
            for step, (at, role) in enumerate(repaired_roles(_turns(codes), audit)):
                rows.append((conv, step, None if at is None else start + at, role))
                if len(rows) == ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns).astype({"pos": "Int64"})
                    rows = []
        yield pd.DataFrame(rows, columns=columns).astype({"pos": "Int64"})


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What was found in each conversation, and the repaired turns.

    `turns` has `turn`, `role` and `text`. The report holds gaps (missing turn numbers), the counts
    of blank, duplicate and truncated turns (the first that applies counts), illegal (neighbours
    whose roles don't follow each other), cost and audit. The second result is (conversation, step,
    role, text). Null roles and texts count as empty, null turn numbers come first, and turns with
    equal numbers stand by role and text. Conversations without rows have no report.
    """
    placed, talks = read_faults(turns, conv_col)
    conv = talks.schema["conv"].dataType.simpleString()
    report = landed(talks.mapInPandas(
        _search, f"conv {conv}, start long, codes string, gaps long, blank long, duplicate long, "
        "truncated long, illegal long, cost long, audit string"), "turn-report")
    plans = report.select("conv", "start", "codes", "audit").mapInPandas(
        _plans, f"conv {conv}, step long, pos long, new_role string")
    repaired = plans.join(placed.select("pos", "role", "text"), "pos", "left").select(
        F.col("conv").alias(conv_col), "step", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report.drop("start", "codes").withColumnRenamed("conv", conv_col), repaired


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(conversation, sha256 of its `role:text` lines). Texts pass by one row at a time, since a
    digest has to read them in order."""
    conv = repaired.schema[conv_col].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for frame in frames:
            done = []
            for key, step, role, text in frame.itertuples(index=False):
                if step == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if step else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=[conv_col, "sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=[conv_col, "sha256"])

    in_order = repaired.select(conv_col, "step", "role", "text").repartition(conv_col)
    return in_order.sortWithinPartitions(conv_col, "step").mapInPandas(
        run, f"`{conv_col}` {conv}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each `conv_id` of `conversations`: the report, and the repaired text's digest.

    Conversations that have no turn get zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    told = _with(report, conversation_digests(repaired), "conv_id")
    ids = conversations.select("conv_id").distinct()
    zero, empty = F.lit(0).cast("bigint"), F.lit(hashlib.sha256().hexdigest())
    return _with(ids, told, "conv_id").select(
        "conv_id", *[F.coalesce(c, zero).alias(c)
                     for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", empty).alias("repaired_sha256"))
