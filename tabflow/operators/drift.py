"""Drift of incoming data: how far each field's distribution has moved from a baseline.

Both sides are reduced to counts per distinct value before anything is compared, so the
work after the first aggregation depends on the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.ranks import running_sums


def _value_counts(df: DataFrame, by: Sequence[str], fields: Sequence[str], kind: str, out: str) -> DataFrame:
    """Rows per (by, feature, value), nulls and NaN left out."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in fields])
    values = df.select(*by, F.inline(pairs))
    if kind == "double":
        values = values.where(~F.isnan("value"))
    return values.where(F.col("value").isNotNull()).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias(out))


def _both_sides(baseline: DataFrame, incoming: DataFrame, grid: DataFrame, period: str,
                fields: Sequence[str], kind: str) -> DataFrame:
    """Counts of both sides per (period, feature, value), with each side's total."""
    keys = [period, "feature"]
    old = _value_counts(baseline, [], fields, kind, "n_old")
    new = _value_counts(incoming, [period], fields, kind, "n_new")
    every_period = old.join(grid.select(*keys), "feature").withColumn("n_new", F.lit(0).cast("long"))
    sides = every_period.unionByName(new.withColumn("n_old", F.lit(0).cast("long")))
    counts = sides.groupBy(*keys, "value").agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    totals = counts.groupBy(*keys).agg(F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new"))
    return counts.join(totals.where("all_old > 0 and all_new > 0"), keys)


def field_drift(baseline: DataFrame, incoming: DataFrame, period: str, numbers: Sequence[str],
                levels: Sequence[str]) -> DataFrame:
    """One row per (period, feature): the period's rows and the feature's drift from 0 to 1.

    ``numbers`` are compared by the greatest distance between the two cumulative
    distributions, ``levels`` by half the summed difference of the values' shares.  Missing
    values are left out; drift is null where a side has none left.
    """
    names = F.array(*[F.lit(f) for f in (*numbers, *levels)])
    grid = incoming.groupBy(period).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("feature", F.explode(names))
    keys = [period, "feature"]

    counts = _both_sides(baseline, incoming, grid, period, numbers, "double")
    below = running_sums(counts, order=["value"], values=["n_old", "n_new"], group=keys)
    gap = F.abs((F.col("n_old_before") + F.col("n_old")) / F.col("all_old")
                - (F.col("n_new_before") + F.col("n_new")) / F.col("all_new"))
    moved = below.groupBy(*keys).agg(F.max(gap).alias("drift"))

    counts = _both_sides(baseline, incoming, grid, period, levels, "string")
    gap = F.abs(F.col("n_old") / F.col("all_old") - F.col("n_new") / F.col("all_new"))
    changed = counts.groupBy(*keys).agg((F.sum(gap) / 2).alias("drift"))
    return grid.join(moved.unionByName(changed), keys, "left").select(*keys, "n_rows", "drift")
