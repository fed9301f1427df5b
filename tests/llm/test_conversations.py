"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re
from functools import cache

import pytest

from circula.llm import conversations
from circula.llm.conversations import conversation_digests, fault_report, plan_repairs, repaired_turns


def plain_repair(turns):
    """Report, repaired lines and edits of one conversation, given as (turn, role, text) rows."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, faults = set(), []
    for _, role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, kept, inserts):
        """Cheapest (cost, edits, lines) from turn i on, after turns that end with the initial `kept`."""
        following = "a" if kept == "u" else "u"
        name = {"u": "user", "a": "assistant"}[following]
        found = []
        if i == len(turns) and kept in ("", "a"):
            found.append((0, "", ()))
        if inserts < 3:
            cost, edits, lines = best(i, following, inserts + 1)
            found.append((cost + 2, "I" + edits, (f"{name}:", *lines)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, edits, lines = best(i + 1, kept, 0)
            found.append((cost + 3, "D" + edits, lines))
            if faults[i] not in ("b", "d"):
                extra = faults[i] == "t"
                cost, edits, lines = best(i + 1, following, 0)
                found.append((cost + 2 + extra, "R" + edits, (f"{name}:{text}", *lines)))
                if role[:1] == following or (role[:1] == "s" and not kept):
                    cost, edits, lines = best(i + 1, role[0], 0)
                    found.append((cost + extra, "K" + edits, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, edits, lines = best(0, "", 0)
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    roles = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits), "\n".join(lines)


@pytest.fixture(scope="module")
def rows():
    # Made-up conversations with missing, repeated, blank and cut turns and odd roles.
    rnd = random.Random(8)
    made = []
    for conv in range(250):
        for turn in range(rnd.randint(1, 12)):
            role = "user" if turn % 2 == 0 else "assistant"
            role = rnd.choice([role] * 8 + ["system", "user", "assistant", " ", "", None, "tool", "sys", "User"])
            text = rnd.choice([f"Line {rnd.randint(0, 6)}.", "Cut off", "So?\n ", "é!", " \t", "", None, "Yes.", f"A {turn}. "])
            number = rnd.choice([turn * 3] * 12 + [None, 2, -5, 10**6])
            made += [(conv, number, role, text)] * rnd.choice([1] * 9 + [2, 3])
    return made


def check(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as segment", "'x' as edits").repartition(3)
    plan = plan_repairs(turns)
    left = repaired_turns(turns, plan)
    report = {r[0]: tuple(r)[1:] for r in fault_report(plan).collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(left).collect()}
    held = {}
    for conv, *turn in rows:
        held.setdefault(conv, []).append(tuple(turn))
    assert set(report) == set(held)
    for conv, own in held.items():
        want, text = plain_repair(own)
        assert report[conv] == want, own
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    return left, held


@pytest.mark.parametrize("bits", [16, 2, 0])
def test_repairs_equal_plain_search(spark, rows, bits, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    check(spark, rows)


def test_long_and_unnamed_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", 6)
    # Made up: one conversation of many turns, and rows that name none.
    long = [(1, i, "user" if i % 7 else "assistant", f"Turn {i % 60}.") for i in range(220)]
    left, _ = check(spark, long + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello." * 30_000), (3, 1, "user", "")])
    roles = [r.role for r in left.where("conv_id = 1").orderBy("segment", "place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plan = plan_repairs(turns)
    assert fault_report(plan).collect() == [] == repaired_turns(turns, plan).collect()
