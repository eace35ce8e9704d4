r"""Chat formatting: conversations to one training text with loss flags.

A template declares how each role's turns are marked, which roles carry loss, and which
role may follow which.  Texts are escaped so that no control string of the template can
come from a text: a backslash stands after the first character of such a string, and
before every backslash of the text.  :func:`read_turns` reverses all of it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text carries loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turn markers by role, and the roles that may follow each role.

    ``follows`` is the transition table of the turn order; "start" is the state before
    the first turn.  A conversation may end in the roles of ``ends``.  Roles without
    markers are written between ``other_before`` + hexadecimal role + ``other_between``
    and ``other_after``, so that they can be read back as well.
    """

    turns: Mapping[str, Turn]
    follows: Mapping[str, tuple[str, ...]]
    ends: tuple[str, ...]
    other_before: str = "[TURN "
    other_between: str = "] "
    other_after: str = " [/TURN]"
    controls: tuple[str, ...] = field(default=())

    def control_strings(self) -> list[str]:
        marks = [m.strip() for turn in self.turns.values() for m in (turn.before, turn.after)]
        return list(dict.fromkeys([*marks, self.other_before.strip(), self.other_after.strip(), *self.controls]))


INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>> ", " <</SYS>>"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s> ", "</s>", loss=True),
    },
    follows={
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    ends=("assistant",),
)


def escape(text: Column, template: Template) -> Column:
    """The text with every control string of the template broken up."""
    anywhere = "|".join(re.escape(c) for c in template.control_strings())
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?s)(?={anywhere})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(turn: Column, template: Template) -> Column:
    def three(before: Column, after: Column, loss: bool) -> Column:
        parts = [(before, False), (escape(turn["text"], template), loss), (after, False)]
        return F.array(*[F.struct(text.alias("text"), F.lit(flag).alias("loss")) for text, flag in parts])

    other = F.concat(F.lit(template.other_before), F.hex(F.encode(turn["role"], "UTF-8")), F.lit(template.other_between))
    out = three(other, F.lit(template.other_after), False)
    for role, marks in template.turns.items():
        out = F.when(turn["role"] == role, three(F.lit(marks.before), F.lit(marks.after), marks.loss)).otherwise(out)
    return out


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """(conv_id, segments, valid, bad_turn) for each conversation.

    ``turns`` has conv_id, turn, role and text.  Rows are put in order of turn (null
    last), then role and text; repeated rows stay.  A null text or role counts as empty.
    ``segments`` are the pieces of the formatted text with their loss flags.  The role
    order runs through the template's transition table: ``bad_turn`` is the position of
    the first turn out of order, or the number of turns if the conversation ends in the
    wrong role, and ``valid`` tells that there is none.  Such conversations are
    formatted like others.
    """
    row = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    follows = F.create_map(*[F.lit(x) for k, v in template.follows.items() for x in (k, ",".join(v))])

    def step(state: Column, turn: Column) -> Column:
        allowed = F.array_contains(F.split(F.coalesce(follows[state["role"]], F.lit("")), ","), turn["role"])
        goes_on = state["open"] & allowed
        return F.struct(
            turn["role"].alias("role"), goes_on.alias("open"), (state["passed"] + goes_on.cast("int")).alias("passed")
        )

    start = F.struct(F.lit("start").alias("role"), F.lit(True).alias("open"), F.lit(0).alias("passed"))
    ended = F.aggregate("turns", start, step)
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", lambda turn: _segments(turn, template))).alias("segments"),
            ended.alias("ended"),
        )
        .withColumn("valid", F.col("ended.open") & F.col("ended.role").isin(*template.ends))
        .select("conv_id", "segments", "valid", F.when(~F.col("valid"), F.col("ended.passed")).alias("bad_turn"))
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) that a formatted text holds."""
    other = re.escape(template.other_before) + "[0-9A-F]*" + re.escape(template.other_between)
    befores = "|".join([*[re.escape(t.before) for t in template.turns.values()], other])
    afters = "|".join([re.escape(t.after) for t in template.turns.values()] + [re.escape(template.other_after)])
    pattern = F.lit(f"(?s)({befores})(.*?)(?:{afters})")
    roles = F.create_map(*[F.lit(x) for role, t in template.turns.items() for x in (t.before, role)])
    heads, texts = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))

    def turn(pair: Column) -> Column:
        code = F.regexp_extract(pair["head"], re.escape(template.other_before) + "([0-9A-F]*)", 1)
        role = F.coalesce(roles[pair["head"]], F.decode(F.unhex(code), "UTF-8"))
        return F.struct(role.alias("role"), unescape(pair["text"]).alias("text"))

    return F.transform(F.arrays_zip(heads.alias("head"), texts.alias("text")), turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row a conversation: counts and digests of what its formatted text gives back."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid", "bad_turn", formatted_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss")
    )
    back = formatted.withColumn("turns", read_turns(F.col("text"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
        "valid",
        "bad_turn",
    )
