"""Repair of conversations against a search through all edits; every turn here is made up for the test."""

import random

import pytest

from clickflow.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, edit string"


def searched(turns, state="", insertions=3):
    """``(cost, edits, roles)`` of the cheapest edits by trying all of them; turns are ``(initial, cut, gone)``."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
    found = []
    if insertions:
        for role in following.replace("s", ""):
            cost, edits, roles = searched(turns, role, insertions - 1)
            found.append((cost + 2, "I" + edits, role + roles))
    if turns:
        (initial, cut, gone), rest = turns[0], turns[1:]
        cost, edits, roles = searched(rest, state)
        found.append((cost + 3, "D" + edits, roles))
        for role in "" if gone else following:
            if role == initial or role != "s":
                cost, edits, roles = searched(rest, role)
                found.append((cost + cut + (0 if role == initial else 2), ("K" if role == initial else "R") + edits, role + roles))
    elif state in ("", "a"):
        found.append((0, "", ""))
    return min(found, default=(10**6, "", ""))


def letters(turns):
    rows = {(0, 0): turn_repair.SOUND, (1, 0): turn_repair.CUT}
    return "".join(rows.get((cut, gone), turn_repair.GONE)["suao".index(initial)] for initial, cut, gone in turns)


@pytest.mark.parametrize("block", [2, 64])
def test_cheapest_edits(block, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    draw = random.Random(block)
    for n in [0, 1, 2, 3, 3, 4, 4, 4, 4] * 8:
        turns = []
        for _ in range(n):
            gone = draw.random() < 0.2
            turns.append((draw.choice("suuaao"), 0 if gone else int(draw.random() < 0.3), gone))
        assert turn_repair.cheapest(letters(turns)) == searched(turns), turns


def test_long_conversations_take_time_in_proportion():
    draw = random.Random(5)
    turns = "".join(draw.choice("uaUA23o") for _ in range(3000))
    cost, edits, roles = turn_repair.cheapest(turns)
    assert len(edits) - edits.count("I") == 3000
    assert roles.replace("ua", "") == ""


def rows():
    good = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "x", None) for k in range(1, 1301)]
    odd = [
        (2, None, "system", "Be kind.", None, None),
        (2, 1, "user", "Hi", None, None),
        (2, 1, "user", "Hi", None, None),
        (2, 5, None, "Who says this?", None, None),
        (2, 6, "assistant", None, None, None),
        (None, 1, "", "No role!", None, None),
        (3, None, None, None, None, None),
    ]
    return good, odd


def test_repaired_conversations(spark):
    good, odd = rows()
    turns = spark.createDataFrame([*good, *odd], SCHEMA).repartition(5)
    audits = turn_repair.audited(turns)
    found = {r.conv_id: r for r in audits.collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    # the numbers start at 1 with the assistant, so a user turn goes before the first and the last one goes or is answered
    assert [found[1][n] for n in names] == [0, 0, 0, 0, 0, 4]
    assert found[1].audit == "I" + "K" * 1300 + "I"
    # a cut-off turn, its copy, a turn of nobody, and a blank one
    assert [found[2][n] for n in names] == [3, 1, 1, 1, 3, 9]
    assert found[2].audit == "KKDRD"
    assert [found[None][n] for n in names] == [0, 0, 0, 0, 0, 3]
    assert [found[3][n] for n in names] == [0, 1, 0, 0, 0, 3]
    chunks = sorted(turn_repair.repaired(turns, audits).collect(), key=lambda r: (r.conv_id or 0, r.chunk))
    left = {i: [(t.role, t.text) for r in chunks if r.conv_id == i for t in r.turns] for i in found}
    assert left[1] == [("user", ""), *[(r[2], r[3]) for r in good], ("assistant", "")]
    assert left[2] == [("system", "Be kind."), ("user", "Hi"), ("assistant", "Who says this?")]
    assert left[None] == left[3] == []


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = turn_repair.audited(turns)
    assert audits.collect() == [] and turn_repair.repaired(turns, audits).collect() == []
