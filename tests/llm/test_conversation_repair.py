"""Repair of conversations. All turns are made up for the tests."""

import hashlib
import random

import pytest

from lumicat.llm.conversation_repair import SEGMENT, cheapest_edits, repair, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, at string, place string, segment string"
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def turns(spark, rows):
    """Rows with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def every_edit(items):
    """Cheapest edits by trying all, with insertions wherever they may help."""
    states = {0: (0, "")}

    def inserted(states):
        for _ in range(4):
            for state, (cost, edits) in list(states.items()):
                to = AFTER["a" if state == 2 else "u"][state]
                states[to] = min(states.get(to, (10**9, "")), (cost + 5, edits + "I"))
        return states

    for initial, fault, _ in items:
        after = {}
        for state, (cost, edits) in inserted(states).items():
            ways = [(state, cost + 2, "D")]
            if fault != "d":
                more = 5 * (fault == "t")
                ways.append((AFTER["a" if state == 2 else "u"][state], cost + 1 + more, "R"))
                if state in AFTER.get(initial, ()):
                    ways.append((AFTER[initial][state], cost + more, "K"))
            for to, price, letter in ways:
                after[to] = min(after.get(to, (10**9, "")), (price, edits + letter))
        states = after
    return min(found for state, found in inserted(states).items() if state in (0, 3))


def test_search_finds_the_cheapest_edits():
    draw = random.Random(5)
    for _ in range(400):
        items = tuple((draw.choice("suuaax"), draw.choice(["", "", "t", "d"]), 1) for _ in range(draw.randint(0, 12)))
        assert min(cheapest_edits(items).values()) == every_edit(items)


def test_faults_costs_and_turns(spark):
    found, left = repair(turns(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),  # in order
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "user", "Two."),  # repeated, then a wrong role; two turns lost
        (3, 0, "user", " \t"), (3, None, None, None),  # nothing remains
        (4, 5, "assistant", "It ends in the"),  # unfinished
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]))
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 2, 3, "KDR"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    said = [(r.conv_id, r.role, r.text) for r in left.orderBy("conv_id", "at").collect()]
    assert said[2:] == [(1, "system", "Be kind."), (1, "user", "Hello?"), (1, "assistant", "Hi!"), (2, "user", "One."), (2, "assistant", "Two.")]
    digests = {r[0]: r[1] for r in transcript_digests(left).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest()
    assert set(digests) == {1, 2, None}


@pytest.mark.parametrize("length", [SEGMENT - 1, 5 * SEGMENT + 3])
def test_long_conversations_are_joined_from_segments(spark, length):
    draw = random.Random(length)
    rows = [(7, k, draw.choice(["user", "assistant", "assistant", "system", "tool"]), f"Turn {k}" + draw.choice(["!", "."])) for k in range(length)]
    rows += [rows[3]] * 4  # equal turns
    found, left = repair(turns(spark, rows))
    row = found.first()
    items = [(r[2][0] if r[2][0] in "sua" else "x", "", 1) for r in rows[:length]]
    items[4:4] = [(items[3][0], "d", 1)] * 4
    assert (row.cost, row.audit) == every_edit(items)
    assert row.duplicate == 4
    roles = "".join(r.role[0] for r in left.orderBy("at").collect())
    assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_empty_table_and_very_long_text(spark):
    found, left = repair(turns(spark, []))
    assert found.count() == left.count() == transcript_digests(left).count() == 0
    long = "word " * 400_000 + "end."
    found, left = repair(turns(spark, [(1, 1, "user", long), (1, 2, "assistant", "Yes.")]))
    assert found.first().audit == "KK"
    assert left.where("at = 0").first().text == long
