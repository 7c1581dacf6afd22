"""Conversation repair against a search through all edits (all turns are made up for the tests)."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

from reptier.llm.conversation_repair import TURNS_IN_BLOCK, plan_repairs, repair, text_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TEXTS = ["Yes.", "No!", "And then", " \n", "", "Why? \t", "Fine.", "So"]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Price and letters of the best edits, found by trying every edit at every turn."""
    faults = []
    for i, (role, text) in enumerate(turns):
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not visible or (role, text) in turns[:i] else "cut" if visible[-1] not in ".!?" else "")

    @lru_cache(None)
    def best(i: int, roles: str, inserted: int) -> tuple[int, str]:
        # ``roles`` is what has been built, shortened to what decides the next role.
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        ways = [(0, "")] if i == len(turns) and roles in ("", "a") else []
        given = follows[-1]
        if inserted < 3:
            cost, rest = best(i, given, inserted + 1)
            ways.append((cost + 2, "I" + rest))
        if i < len(turns):
            role, extra = turns[i][0][:1], faults[i] == "cut"
            cost, rest = best(i + 1, roles, 0)
            ways.append((cost + 3, "D" + rest))
            if faults[i] != "gone":
                cost, rest = best(i + 1, given, 0)
                ways.append((cost + 2 + extra, "R" + rest))
                if role and role in follows:
                    cost, rest = best(i + 1, role, 0)
                    ways.append((cost + extra, "K" + rest))
        return min(ways, default=(10 ** 9, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest(spark):
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(TEXTS))
                         for _ in range(rng.randint(1, 9))] for c in range(300)}
    conversations[300] = [("user", "Go on." + str(i)) for i in range(40)]
    rows = [(c, n, role, text, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns).cache()
    repaired = repair(turns, plans)
    digests = dict(text_digests(repaired).collect())
    lines: dict[int, list] = {}
    for c, n, role, text in sorted(map(tuple, repaired.collect())):
        assert n == len(lines.setdefault(c, []))
        lines[c].append(f"{role}:{text}")
    found = {row.conv_id: row for row in plans.collect()}
    assert set(found) == set(conversations)
    for c, turns in conversations.items():
        assert (found[c].cost, found[c].audit) == cheapest_edits(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines.get(c, [])))
        if c in lines:
            assert digests[c] == sha256("\n".join(lines[c]).encode()).hexdigest()
    assert set(digests) == set(lines)


def test_counts_and_odd_rows(spark):
    turns = spark.createDataFrame([
        (1, None, None, "No role.", ""), (1, 2, "user", "Hi.", ""), (1, 2, "user", "Hi.", ""), (1, 5, "assistant", None, ""),
        (None, 1, "user", "Hi", ""), (2, None, "user", "Hi.", ""), (2, None, "assistant", "Hi.", "")], SCHEMA)
    named = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    rows = {row.conv_id: tuple(row)[1:] for row in plan_repairs(turns, named).collect()}
    # Turns without a number come first, those of one number by role.
    assert rows == {1: (2, 1, 1, 0, 2, 10, "RRDD"), 2: (0, 0, 0, 0, 0, 4, "IKKI"), 3: (0, 0, 0, 0, 0, 0, ""),
                    None: (0, 0, 0, 1, 0, 3, "D")}
    empty = turns.limit(0)
    assert plan_repairs(empty).count() == 0 and repair(empty, plan_repairs(empty)).count() == 0


def test_long_conversation_keeps_its_order(spark):
    n = 2 * TURNS_IN_BLOCK + 10
    turns = spark.range(n).selectExpr("7 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                      "concat('Turn ', id, '.') AS text")
    plan = plan_repairs(turns).first()
    assert (plan.gaps, plan.illegal, plan.cost, plan.audit) == (0, 0, 0, "K" * n)
    texts = [row.text for row in repair(turns, plan_repairs(turns)).orderBy("turn").collect()]
    assert texts == [f"Turn {i}." for i in range(n)]
