"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from cellwise.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, cost int"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows: list[tuple[str, str]]) -> tuple:
    """(faults, cost, audit, repaired turns), by trying edits in order of their cost and letters."""
    faults = []
    for i, (role, text) in enumerate(rows):
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in rows[:i] else
                      "" if bare[-1] in ".!?" else "truncated")
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, made = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, made
        if (at, last) in seen:
            continue
        seen.add((at, last))
        options = [("I", 5, 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            options.append(("D", 2, 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                options += [("K", more, 1, rows[at]), *(("R", 1 + more, 1, (role, rows[at][1])) for role in ("user", "assistant"))]
        for letter, more, step, turn in options:
            if turn is None or (last, turn[0][:1]) in FOLLOWS:
                heapq.heappush(waiting, (cost + more, audit + letter, at + step, turn[0][0] if turn else last,
                                         (*made, turn) if turn else made))


@pytest.fixture(scope="module")
def rows():
    """Short and long conversations with nulls, repeated rows and ties; an extra column named cost."""
    draw, found = random.Random(6), []
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "So. ", "x", *(f"Reply {i}." for i in range(60))]
    for conv in range(60):
        for turn in range(draw.choice([1, 3, 8, 60])):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = draw.choice(["system", "tool", None, ""]) if draw.random() < 0.1 else role
            found += [(conv, None if draw.random() < 0.05 else turn * draw.choice([1, 1, 2]), role, draw.choice(texts), 1)
                      ] * draw.choice([1, 1, 1, 1, 3])
    return found


@pytest.mark.parametrize("chunk_turns", [2, 65_536])
def test_repairs_equal_an_exhaustive_search(spark, rows, chunk_turns):
    """With two turns in a chunk, most chunks start from a guess."""
    found = {r["conv_id"]: r for r in conversations.repair_report(spark.createDataFrame(rows, TURNS), chunk_turns).collect()}
    assert len(found) == 60
    for conv, got in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], r[3] or ""))
        faults, cost, audit, made = cheapest([(" " if r[2] is None else r[2], r[3] or "") for r in own])
        initials = [(r[2] or " ")[:1] for r in own]
        numbers = {r[1] for r in own} - {None}
        assert got.asDict() == {
            "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()}


def test_repaired_turns_are_in_order(spark):
    table = spark.createDataFrame([(1, 0, "assistant", "Hello.", 1), (1, 1, "user", "Who?", 1), (2, 5, "user", "", 1)], TURNS)
    found = conversations.repaired_turns(*conversations.plan_repairs(table)).orderBy("turn").collect()
    assert [tuple(r) for r in found] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Who?")]


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], TURNS)).count() == 0
