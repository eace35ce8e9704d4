"""Repair of damaged conversations by weighted parsing.

A sound conversation has an optional system turn and then user and assistant turns in pairs.
The repair is the cheapest list of edits that makes one:

========  ====  ==================================================================
Keep      0     the turn stays as it is
Rerole    2     the turn is given to the user or the assistant
Delete    3     the only choice for blank and repeated turns
Insert    2     an empty user or assistant turn, anywhere
========  ====  ==================================================================

A truncated turn that is not deleted costs 1 more.  The initials of the edits, in order, are
the audit; among equally cheap repairs the one whose audit comes first in ASCII order wins.

The repair grammar is in Chomsky normal form.  Its nonterminal (p, q) stands for a span of
turns after which the last role is q if it was p before, so its rules are (p, r) -> (p, q) (q, r).
A cell holds the least (cost, audit) of each nonterminal over one span.  Insertions need no turn,
so their closure is worked out once and put before every turn and at the end.  Cells are
combined bottom-up by span length.  Each rule holds wherever a span is cut, so one cut gives
the same cell as trying them all, and a conversation costs time in proportion to its turns.
Least audits combine to least audits because no audit of a cell is the beginning of an equally
cheap one: it would have to lack an insertion, which costs.
"""

from __future__ import annotations

from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Initials of the last role before each role; "" is the start.
AFTER = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ROLES = {"u": "user", "a": "assistant"}

#: The least cost and audit of each (last role before, last role after).
Cell = dict[tuple[str, str], tuple[int, str]]


def _least(options: list[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for key, found in options:
        cell[key] = min(cell.get(key, found), found)
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans taken together."""
    return _least(
        [
            ((p, r), (cost + more, audit + rest))
            for (p, q), (cost, audit) in left.items()
            for (start, r), (more, rest) in right.items()
            if q == start
        ]
    )


@cache
def inserted() -> Cell:
    """The cell of an empty span: any number of inserted turns."""
    nothing = [((p, p), (0, "")) for p in ("", "s", "u", "a")]
    one = _least(nothing + [((p, q), (INSERT, "I")) for q in ROLES for p in AFTER[q]])
    cell = one
    while (more := combined(cell, one)) != cell:
        cell = more
    return cell


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn with this role initial, behind any insertions.

    ``fault`` is "blank", "duplicate", "truncated" or "".
    """
    edits = [((p, p), (DELETE, "D")) for p in ("", "s", "u", "a")]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        edits += [((p, role), (extra, "K")) for p in AFTER.get(role, ())]
        edits += [((p, q), (REROLE + extra, "R")) for q in ROLES for p in AFTER[q]]
    return combined(inserted(), _least(edits))


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given as (role initial, fault)."""
    if not turns:
        return 0, ""
    cells = [*(turn_cell(*t) for t in turns), inserted()]
    while len(cells) > 1:
        odd = cells[len(cells) // 2 * 2 :]
        cells = [combined(a, b) for a, b in zip(cells[::2], cells[1::2])] + odd
    return min(cells[0][ends] for ends in (("", ""), ("", "a")) if ends in cells[0])


def turn_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn, or an empty string."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        shown = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not shown else "duplicate" if turn in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def repaired_turns(roles: list[str], audit: str) -> tuple[list[str], list[int]]:
    """Roles of the repaired turns and where each one's text comes from (0 if inserted, else from 1)."""
    out, places, at, last = [], [], 0, ""
    for edit in audit:
        at += edit != "I"
        if edit != "D":
            role = roles[at - 1] if edit == "K" else ROLES["a" if last == "u" else "u"]
            out.append(role)
            places.append(0 if edit == "I" else at)
            last = role[0]
    return out, places


RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "roles array<string>, places array<int>"
)


def _repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    rows = []
    for own, said in zip(roles, texts):
        own, said = list(own), list(said)
        faults = turn_faults(own, said)
        initials = [r[:1] for r in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_repair(tuple(zip(initials, faults)))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        rows.append((*counts, illegal, cost, audit, *repaired_turns(own, audit)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, its cheapest repair and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Conversations of
    ``expected`` (conv_id) that have no turns are reported too, with zeros and no turns.
    Returned are conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbouring roles in a wrong order), cost, audit and repaired, an array of (role, text).

    Turns are taken by number, those without one first, and by role and text where numbers are
    equal.  A null role or text counts as one space, so its turn cannot be kept as it is.  Only
    a role's initial decides whether its place is right.  A null conv_id is a conversation of
    its own.  All turns of a conversation meet in one task, as their order needs.
    """
    row = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    given = turns.select("conv_id", row.alias("row"))
    if expected is not None:
        given = given.union(expected.select("conv_id", F.lit(None).cast(given.schema["row"].dataType)))
    whole = given.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    repair = F.pandas_udf(_repair, RESULT)
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    # An inserted turn has place 0, before the first text.
    texts = F.concat(F.array(F.lit("")), F.col("rows.text"))
    repaired = F.transform("r.roles", lambda role, i: F.struct(role.alias("role"), texts[F.col("r.places")[i]].alias("text")))
    return whole.withColumn("r", repair("rows.role", "rows.text")).select(
        "conv_id",
        gaps.cast("long").alias("gaps"),
        *[f"r.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
        repaired.alias("repaired"),
    )
