"""Repaired conversations against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from titlecat.llm import turn_repair
from titlecat.llm.turn_repair import cheapest_edits, repair_conversations, repair_report

SPACE = " \t\n\v\f\r"


def every_edit(turns):
    """All (cost, audit) that give sound roles and cost no more than deleting every turn."""
    found = []

    def go(at, cost, audit, roles):
        if cost > 3 * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(at, cost + 2, audit + "I", roles + role)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, cost + 3, audit + "D", roles)
            if fault not in "bd":
                more = int(fault == "t")
                go(at + 1, cost + more, audit + "K", roles + initial)
                for role in "ua":
                    go(at + 1, cost + 2 + more, audit + "R", roles + role)

    go(0, 0, "", "")
    return found


@pytest.mark.parametrize("block", [256, 2])
def test_cheapest_edits_equal_trying_all(block, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("ssuuaa-"), rng.choice("....tbd")) for _ in range(rng.randint(1, 4))]
        assert cheapest_edits(turns) == min(every_edit(turns))


def expected(turns):
    """The report of one conversation in plain Python."""
    turns = sorted(((n is not None, n or 0, r or "", t or "") for n, r, t in turns))
    numbers = {t[1] for t in turns if t[0]}
    coded, seen = [], set()
    for _, _, role, text in turns:
        bare = text.rstrip(SPACE)
        fault = ("b" if not bare else "d" if (role, text) in seen
                 else "." if bare[-1] in ".!?" else "t")
        seen.add((role, text))
        coded.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
    cost, audit = min(every_edit(coded))
    lines, at, last = [], 0, ""
    for letter in audit:
        following = {"u": "assistant"}.get(last, "user")
        if letter in "KR":
            lines.append((turns[at][2] if letter == "K" else following) + ":" + turns[at][3])
        if letter == "I":
            lines.append(following + ":")
        last = last if letter == "D" else lines[-1][0]
        at += letter != "I"
    pairs = [a[0] + b[0] for a, b in zip(coded, coded[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == fault for _, f in coded) for fault in "bdt"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "ROWS_AT_ONCE", 3)
    rng = random.Random(5)
    talks = {conv: [(rng.choice([None, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "tool", None]),
                     rng.choice(["Yes.", "No", " \n", None, "Why? \t", "é!", "a\nb."]))
                    for _ in range(rng.randint(1, 4))] for conv in range(40)}
    talks[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos string")
    ids = spark.createDataFrame([(conv,) for conv in [*talks, 99]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns.repartition(5), ids).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv: expected(turns) for conv, turns in talks.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(turns)
    assert [(r.cost, r.audit) for r in report.collect()] == [(0, "K" * 5000)]
    assert [r.text for r in repaired.orderBy("step").collect()] == [r[3] for r in rows]
    report, repaired = repair_conversations(turns.where("conv_id < 0"))
    assert report.count() == repaired.count() == 0
