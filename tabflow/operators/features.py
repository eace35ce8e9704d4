"""Feature operators: codes, scaling, one-hot indicators, products and weights.

Fitting (vocabularies, means, deviations, class counts) is one aggregation whose
small result comes back to the driver; applying is one projection with the fitted
values as literals, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null
from tabflow.functions.vocabulary import LEVELS, TEXT_FEATURES


def fit_vocabulary(df: DataFrame, columns: Sequence[str], levels: Mapping[str, Sequence[str]] = LEVELS) -> dict[str, list[str]]:
    """The declared ``levels`` of each column that occur in ``df``, sorted by code point.

    Validation admits no other values, so one aggregation of a flag for each level finds
    them, whatever the number of rows.
    """
    flags = [F.max(F.col(c) == v).alias(f"{c}_{i}") for c in columns for i, v in enumerate(levels[c])]
    seen = df.agg(*flags).first()
    return {c: sorted(v for i, v in enumerate(levels[c]) if seen[f"{c}_{i}"]) for c in columns}


def label_encode(df: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Replace each text column by the 0-based position of its value in the vocabulary."""
    return df.withColumns({
        c: (F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(c)) - 1)
        .cast("int")
        .alias(c)
        if levels else F.lit(None).cast("int")
        for c, levels in vocabulary.items()
    }).withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in vocabulary})


@dataclass
class ScalerStats:
    """Mean and population deviation per column; a deviation of 0 is stored as 1."""

    mean: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> ScalerStats:
    """Means and population standard deviations of the present values, in one pass."""
    aggs = []
    for c in columns:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = ScalerStats()
    for c in columns:
        dev = row[f"s_{c}"]
        stats.mean[c] = row[f"m_{c}"]
        stats.scale[c] = 1.0 if dev is None or dev == 0.0 else float(dev)
    return stats


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """(x - mean) / deviation for each fitted column; null stays null."""
    return df.withColumns({
        c: (F.col(c).cast("double") - F.lit(stats.mean[c])) / F.lit(stats.scale[c])
        for c in stats.mean
    })


def indicator(c: str, level: str) -> Column:
    """1.0 when the column equals ``level`` exactly, else 0.0 (null included)."""
    return F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0))


def indicator_columns(
    vocabulary: dict[str, list[str]] | None = None, drop_first: bool = False,
) -> list[tuple[str, Column]]:
    """``({feature}_{level}, indicator)`` for every level, features in vocabulary order."""
    vocab = vocabulary or {c: LEVELS[c] for c in TEXT_FEATURES}
    out = []
    for c, levels in vocab.items():
        for level in (levels[1:] if drop_first else levels):
            out.append((f"{c}_{level}", indicator(c, level)))
    return out


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]] | None = None, drop_first: bool = False,
            keep_source: bool = False) -> DataFrame:
    """Add one named 0/1 column per level; an unseen level or null gives all zeros."""
    cols = indicator_columns(vocabulary, drop_first)
    names = [n for n, _ in cols]
    if len(set(names)) != len(names):
        raise ValueError("one-hot column names collide; levels differ only in case or spacing")
    out = df.withColumns(dict(cols))
    if not keep_source:
        out = out.drop(*(vocabulary or {c: None for c in TEXT_FEATURES}).keys())
    return out


def feature_array(numerics: Sequence[str], vocabulary: dict[str, list[str]] | None = None,
                  drop_first: bool = False, null_as_nan: bool = False) -> Column:
    """An ``array<double>`` of the numerics followed by the indicators, in a fixed order."""
    nums = []
    for c in numerics:
        x = F.col(c).cast("double")
        nums.append(F.coalesce(x, F.lit(float("nan"))) if null_as_nan else x)
    return F.array(*nums, *[col for _, col in indicator_columns(vocabulary, drop_first)])


def products(columns: Sequence[str]) -> list[tuple[str, Column]]:
    """``a_b`` = a * b for every pair a <= b in the given order (degree-2 terms)."""
    out = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            out.append((f"{a}_{b}", F.col(a).cast("double") * F.col(b).cast("double")))
    return out


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (at most a handful of rows reach the driver)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weights(df: DataFrame, label: str = "churn", out: str = "weight") -> DataFrame:
    """weight = n / (classes * rows of the row's class): each class carries n / classes."""
    counts = {k: v for k, v in class_counts(df, label).items() if k is not None}
    n = sum(counts.values())
    expr = None
    for k, cnt in counts.items():
        w = F.lit(n / (len(counts) * cnt))
        expr = F.when(F.col(label) == k, w) if expr is None else expr.when(F.col(label) == k, w)
    return df.withColumn(out, (expr if expr is not None else F.lit(None)).cast("double"))


def positive_weight(df: DataFrame, label: str = "churn", out: str = "weight") -> DataFrame:
    """Positives weigh negatives / positives; negatives weigh 1."""
    counts = class_counts(df, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    ratio = F.lit(neg / pos) if pos else F.lit(None)
    return df.withColumn(out, F.when(F.col(label) == 1, ratio).otherwise(F.lit(1.0)).cast("double"))
