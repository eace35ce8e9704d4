"""Quality rules whose cutoffs keep false rejections below a limit.

Fixed rules reject very short and very repetitive texts.  Further rules compare simple
ratios with cutoffs that are learnt for each stratum from documents labelled good: a
cutoff counts as safe if, were its true rate of rejecting good documents at the limit,
so few rejections would have been seen with a probability below the allowed error (an
exact binomial test).  Cutoffs are tried from the loosest on and the first unsafe one
ends the search, so only the numbers of strata and rules divide the allowed error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import stored

SYMBOLS = "#*$%&|<>"
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows).

    Words stand between ASCII white space.  A line that has a word and equals an earlier
    line is repeated; a null text has no words.
    """
    text = text or ""
    words = [w for w in _SPACE.split(text) if w]
    chars = sum(map(len, words))
    symbols = sum(map(text.count, SYMBOLS))
    lines = Counter(line for line in text.split("\n") if _SPACE.sub("", line))
    repeated_lines = sum(lines.values()) - len(lines)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeated_words = 0
    if len(words) > 3:
        _, pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)
        _, which, n = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = n[which] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : len(words) - 2 + shift] |= again
        repeated_words = int(covered.sum())
    return len(words), chars, symbols, repeated_lines, repeated_words


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum) and the five counts of every row of ``docs``."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS, dtype=np.int64)
            yield pd.concat([batch[["doc_id", "stratum"]].reset_index(drop=True), counts], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    own = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    return own.mapInPandas(work, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Rule:
    """A ratio that rejects a document above a cutoff; cutoffs from loose to strict."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)),
    Rule("repeated_lines", "n_dup_lines / greatest(n_words, 1)", (0.5, 0.3, 0.2, 0.1, 0.05, 0.03, 0.02, 0.01, 0.005)),
    Rule("word_length", "word_chars / greatest(n_words, 1)", (40, 30, 25, 20, 17, 15, 14, 13, 12, 11, 10, 9, 8)),
)


def chance_of_so_few(rejected: int, good: int, rate: float) -> float:
    """P(at most ``rejected`` of ``good`` documents are rejected) at a true ``rate``."""
    total = 0.0
    for k in range(rejected, -1, -1):
        ways = lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1)
        term = exp(ways + k * log(rate) + (good - k) * log1p(-rate))
        total += term
        if k < good * rate and term < 1e-18:
            break
    return min(total, 1.0)


def strictest_safe(cutoffs: Sequence[float], rejected: Sequence[int], good: int, rate: float, error: float) -> float | None:
    """The last cutoff before the first one whose rejection rate may exceed ``rate``."""
    safe = None
    for cutoff, n in zip(cutoffs, rejected):
        if n > good * rate or chance_of_so_few(n, good, rate) > error:
            break
        safe = cutoff
    return safe


def safe_cutoffs(counted: DataFrame, labels: DataFrame, most_rejected: float, error: float) -> dict[str | None, dict[str, float]]:
    """For each stratum, the strictest safe cutoff of each rule that has one.

    Together the rules reject at most ``most_rejected`` of a stratum's good documents,
    in all strata at once with probability 1 - ``error``.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    tests = [F.count_if(F.expr(rule.value) > c).alias(f"{rule.name}_{i}") for rule in RULES for i, c in enumerate(rule.cutoffs)]
    rows = counted.where(~failed()).join(good, "doc_id").groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *tests).collect()
    share, each = error / max(len(rows), 1) / len(RULES), most_rejected / len(RULES)
    found = {}
    for row in rows:
        cuts = {r.name: strictest_safe(r.cutoffs, [row[f"{r.name}_{i}"] for i in range(len(r.cutoffs))], row["good"], each, share) for r in RULES}
        found[row["stratum"]] = {name: cut for name, cut in cuts.items() if cut is not None}
    return found


def failed() -> Column:
    """The fixed rules: under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """(doc_id, counts, base_failed, kept, rejected_by) of every row of ``docs``.

    ``rejected_by`` names the learnt rules that reject a document.  A stratum with too
    few good labels to prove a cutoff safe gets no learnt rule; a null stratum is one of
    its own.  Repeated rows are judged alike; an empty table gives an empty result.
    """
    counted = stored(measured(docs, stratum), "text-counts")
    rejecting = []
    cutoffs = safe_cutoffs(counted, labels, most_rejected, error)
    for rule in RULES:
        above = F.lit(False)
        for name, cuts in cutoffs.items():
            if rule.name in cuts:
                above = above | (F.col("stratum").eqNullSafe(F.lit(name)) & (F.expr(rule.value) > cuts[rule.name]))
        rejecting.append(F.when(above, F.lit(rule.name)))
    return (
        counted.withColumn("base_failed", failed())
        .withColumn("rejected_by", F.array_compact(F.array(*rejecting)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
        .select("doc_id", *COUNTS, "base_failed", "kept", F.array_join("rejected_by", ",").alias("rejected_by"))
    )
