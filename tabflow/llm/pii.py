r"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Four base kinds are always reported once their check passes: ``email``, ``ip`` (parts up
to 255), ``card`` (12 to 19 digits, Luhn) and ``phone`` (9 to 15 digits after a plus).
The other kinds need a check that chance rarely passes (``iban``, mod 97) or a fitting
word nearby to reach the least score.

The patterns give the matches of these plain forms, but are written so that a search
takes time in proportion to the text: they begin only where a run of fitting characters
begins, never give back what they took, and hold the digit count where a check needs it.

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    card   [0-9]([\x20-]?[0-9])+
    phone  \+[0-9][\x20().0-9-]+[0-9]
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words are looked for.
CONTEXT = 40
#: No pattern matches fewer characters.
SHORTEST = 4
#: So many matches are gathered at a time, so that a text with very many is not copied for each.
BLOCK = 256
#: Length of an account code (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account code with its four leading check characters leaves 1 modulo 97."""
    turned = F.concat(F.substring(code, 5, 100), F.substring(code, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        value = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(value < 65, rest * 10 + value - 48).otherwise(rest * 100 + value - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _iban_pattern() -> str:
    """Account codes of each country's length, in groups of four that spaces may part."""

    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    codes = "|".join(of_length(*item) for item in IBAN_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{codes})\b"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, its check, and how sure a match is."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""  # a text without this string has no match


BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        0.9,
        r"mail|contact|write",
        "@",
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda span: F.forall(F.split(span, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$")),
        0.6,
        r"\bip\b|address|server|host|login",
        ".",
    ),
    Kind(
        "card",
        r"[0-9](?<![0-9][0-9]|[0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        lambda span: luhn(_digits(span)),
        0.7,
        r"card|visa|master|amex|credit|debit|tarjeta|carte|karte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: F.length(_digits(span)).between(9, 15),
        0.7,
        r"phone|\btel|call|mobile|fax|m[oó]vil|t[eé]l|handy",
        "+",
    ),
)
ADDED = (
    Kind(
        "iban",
        _iban_pattern(),
        lambda span: mod97(F.replace(span, F.lit(" "), F.lit(""))),
        0.8,
        r"iban|account|konto|cuenta|compte",
    ),
    Kind(
        "id_number",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.4,
        r"\bssn\b|social security|tax id|identity|national id",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        lambda span: F.lit(True),
        0.3,
        r"phone|\btel|call|mobile|fax|m[oó]vil|t[eé]l|handy",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?:[0-9a-f]{32,}+|(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}+)(?![A-Za-z0-9_-])",
        lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"),
        0.3,
        r"token|secret|passw|api.?key|access.?key|credential",
    ),
)
#: Added to the score of a span with a fitting word nearby.
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5

SPAN = "array<struct<start: long, kind_no: int, end: long, score: double>>"


def _spans(text: Column, kind_no: int, kind: Kind, base: bool) -> Column:
    """Confirmed matches of one kind, with code point positions, end exclusive.

    The pieces between the matches give the positions.  Context words count anywhere
    within reach of a match, also beyond or inside other matches.
    """
    pattern = F.lit(kind.pattern)
    pieces = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    matches = F.arrays_zip(found.alias("span"), F.slice(pieces, F.lit(1), F.size(pieces) - 1).alias("before"), F.slice(pieces, F.lit(2), F.size(pieces) - 1).alias("after"))

    def with_context(every: Column) -> Column:
        """Each match with the text after it, which may run over some of the next matches."""

        def following(match: Column, i: Column) -> Column:
            near = F.slice(every, i + 2, F.lit(CONTEXT // SHORTEST))
            more = F.transform(near, lambda x: F.concat(x["span"], F.substring(x["after"], 1, CONTEXT)))
            after = F.concat(F.substring(match["after"], 1, CONTEXT), F.array_join(more, ""))
            return F.struct(match["span"].alias("span"), match["before"].alias("before"), F.substring(after, 1, CONTEXT).alias("after"))

        return F.transform(every, following)

    def add(state: Column, match: Column) -> Column:
        span, after = match["span"], match["after"]
        before = F.concat(state["tail"], match["before"])
        start = state["position"] + F.char_length(match["before"])
        end = start + F.char_length(span)
        near = F.lower(F.concat_ws(" ", F.substring(before, -CONTEXT, CONTEXT), F.substring(after, 1, CONTEXT)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
        one = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        passes = kind.check(span) if base else kind.check(span) & (score >= LEAST_SCORE)
        more = F.when(passes, F.concat(state["spans"], F.array(one))).otherwise(state["spans"])
        tail = F.substring(F.concat(before, span), -CONTEXT, CONTEXT)
        return F.struct(end.alias("position"), tail.alias("tail"), more.alias("spans"))

    none = F.array().cast(SPAN)

    def spans_of(every: Column) -> Column:
        """The confirmed ones of all matches, gathered block by block."""

        def add_block(state: Column, start: Column) -> Column:
            begin = F.struct(state["position"].alias("position"), state["tail"].alias("tail"), none.alias("spans"))

            def finish(block: Column) -> Column:
                blocks = F.concat(state["blocks"], F.array(block["spans"]))
                return F.struct(block["position"].alias("position"), block["tail"].alias("tail"), blocks.alias("blocks"))

            return F.aggregate(F.slice(every, start, F.lit(BLOCK)), begin, add, finish)

        begin = F.struct(F.lit(0).cast("long").alias("position"), F.lit("").alias("tail"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(starts, begin, add_block, lambda state: F.flatten(state["blocks"]))

    # As the one element of an array, the matches are worked out once and used many times.
    spans = F.transform(F.transform(F.array(matches), with_context), spans_of)[0]
    may_match = F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern) if kind.needs else text.rlike(kind.pattern)
    return F.when(may_match, spans).otherwise(none)


def _overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which are in order and apart from each other.

    Only the last one that starts before the span's end can reach into it; halving steps find it.
    """

    def step(before: Column, size: Column) -> Column:
        return F.when(F.get(others, before + size - 1)["start"] < span["end"], before + size).otherwise(before)

    steps = F.array(*[F.lit(2**i) for i in range(30, -1, -1)])
    last = F.aggregate(steps, F.lit(0), step, lambda before: F.get(others, before - 1)["end"])
    return (F.size(others) > 0) & F.coalesce(last > span["start"], F.lit(False))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row: arrays of (kind, start, end, score).

    ``base`` has the spans of the four base kinds; ``spans`` has these and the added
    ones that overlap none of them, by start, then kind.  Positions are code points of
    the whole text.  A null or empty text has no spans; other columns are left out.
    """
    kinds = [*BASE, *ADDED]
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", *[_spans(text, i, kind, i < len(BASE)).alias(f"k{i}") for i, kind in enumerate(kinds)]
    )
    base = [f"k{i}" for i in range(len(BASE))]
    added = F.concat(*[f"k{i}" for i in range(len(BASE), len(kinds))])
    apart = F.filter(added, lambda x: ~reduce(or_, [_overlaps(x, F.col(k)) for k in base]))
    found = found.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), apart.alias("apart"))
    names = F.array(*[F.lit(kind.name) for kind in kinds])

    def named(spans: Column) -> Column:
        return F.transform(
            spans, lambda x: F.struct(F.get(names, x["kind_no"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score"))
        )

    return found.select("doc_id", named(F.col("base")).alias("base"), named(F.array_sort(F.concat("base", "apart"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row a document: counts of the base kinds, a digest of their spans, and all spans."""
    counts = [
        F.size(F.filter("base", lambda x: x["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}") for kind in BASE
    ]
    return find_personal_data(docs).select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda x: x["score"])).alias("highest_score"),
    )
