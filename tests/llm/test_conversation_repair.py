"""Conversation repair against trying every list of edits.  All turns are made up for the test."""

import itertools
import random
import re

import pytest

from tabflow.llm import repair


def every_repair(turns):
    """The least (cost, audit) over all edits with up to two insertions in each gap."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]

    def go(i, cost, audit, roles):
        nonlocal best
        for new in inserts:
            c, a, r = cost + 2 * len(new), audit + "I" * len(new), roles + new
            if best and c > best[0]:
                continue
            if i == len(turns):
                if re.fullmatch("(s?(ua)+)?", r):
                    best = min(best or (c, a), (c, a))
                continue
            role, fault = turns[i]
            go(i + 1, c + 3, a + "D", r)
            if fault not in ("blank", "duplicate"):
                more = c + (fault == "truncated")
                go(i + 1, more, a + "K", r + (role or "?"))
                for q in "ua":
                    go(i + 1, more + 2, a + "R", r + q)

    go(0, 0, "", "")
    return best


def test_cheapest_repair_matches_trying_every_edit():
    kinds = [(r, f) for r in ("s", "u", "a", " ", "") for f in ("", "truncated")] + [("u", "blank")]
    cases = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    rng = random.Random(3)
    cases += [tuple(rng.choice(kinds) for _ in range(rng.choice((3, 4)))) for _ in range(150)]
    for turns in cases:
        assert repair.cheapest_repair(turns) == every_repair(turns), turns


def test_every_cut_of_a_span_gives_the_same_cell():
    rng = random.Random(4)
    turns = [(rng.choice("suaax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(24)]
    cells = {(i, i + 1): repair.turn_cell(*t) for i, t in enumerate(turns)}
    for length in range(2, len(turns) + 1):
        for i in range(len(turns) - length + 1):
            found = [repair.combined(cells[i, k], cells[k, i + length]) for k in range(i + 1, i + length)]
            assert all(f == found[0] for f in found)
            cells[i, i + length] = found[0]
    whole = repair.combined(cells[0, len(turns)], repair.inserted())
    assert repair.cheapest_repair(tuple(turns)) == min(whole["", ""], whole["", "a"])


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "cut off"),
        (3, 5, "assistant", "Same."), (3, 5, "assistant", "Same."), (3, None, None, None),
        (None, 1, "user", "Lost."),
        *[(4, i, "ua"[i % 2] + "x", f"Turn {i}.") for i in range(1500)],
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    clash = turns.selectExpr("*", "'x' as rows", "1 as r", "2 as gaps", "3 as repaired")
    expected = spark.createDataFrame([(9,), (1,)], "conv_id long")
    return {r["conv_id"]: r for r in repair.repair_conversations(clash, expected).collect()}


def test_sound_and_damaged_conversations(report):
    assert set(report) == {1, 2, 3, 4, 9, None}
    assert (report[1].cost, report[1].audit) == (0, "KKK")
    assert (report[2].cost, report[2].audit, report[2].gaps, report[2].truncated, report[2].illegal) == (3, "KIKK", 2, 1, 1)
    assert [tuple(t) for t in report[2].repaired] == [
        ("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "cut off")]
    assert (report[3].blank, report[3].duplicate, report[3].audit) == (1, 1, "DIKD")
    assert report[None].audit == "KI"
    assert (report[4].cost, report[4].audit) == (0, "K" * 1500)


def test_conversations_without_turns(spark, report):
    assert tuple(report[9]) == (9, 0, 0, 0, 0, 0, 0, "", [])
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(none).count() == 0
