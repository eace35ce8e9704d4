"""Splitting and sampling keyed by (seed, row key).

Every random choice is a hash of the seed and the row's key, so the same seed and
input give the same result however the data is partitioned or ordered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import seeded_hash, standard_normal, unit_hash
from tabflow.operators.ranks import row_numbers

_BUCKET_BITS = 16


def flag_smallest(df: DataFrame, key: str, seed: int, k: int, out: str) -> DataFrame:
    """Add boolean ``out``: true for the ``k`` rows with the smallest (hash(seed, key), key).

    The hash is cut into 65,536 ordered buckets.  One aggregation counts the rows per
    bucket; the driver finds the bucket where the count crosses ``k`` (a table of at
    most 65,536 rows).  Rows of earlier buckets are in, of later ones out, and only
    the rows of the crossing bucket are ranked, with a window over that bucket alone.
    No full shuffle is needed.
    """
    h = "__h"
    bucket = "__b"
    keyed = df.withColumn(h, seeded_hash(seed, key)).withColumn(
        bucket, F.shiftright(F.col(h), 64 - _BUCKET_BITS)
    )
    counts = sorted(
        (r[0], r[1]) for r in keyed.groupBy(bucket).agg(F.count(F.lit(1))).collect()
    )
    cutoff, before = None, 0
    for b, n in counts:
        if before + n >= k:
            cutoff = b
            break
        before += n
    if k <= 0 or cutoff is None:
        flag = F.lit(k > 0)
        return keyed.withColumn(out, flag).drop(h, bucket)
    rest = keyed.filter(F.col(bucket) != cutoff).withColumn(out, F.col(bucket) < cutoff)
    w = Window.partitionBy(bucket).orderBy(h, key)
    edge = keyed.filter(F.col(bucket) == cutoff).withColumn(
        out, (F.row_number().over(w) + F.lit(before)) <= k
    )
    return rest.unionByName(edge).drop(h, bucket)


def train_test_split(df: DataFrame, key: str = "customerID", test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = test for exactly ceil(test_size * n) rows, train for the rest."""
    n = df.count()
    k = math.ceil(round(test_size * n, 9))
    flagged = flag_smallest(df, key, seed, k, "__test")
    return flagged.withColumn(out, F.when(F.col("__test"), "test").otherwise("train")).drop("__test")


def stratified_folds(df: DataFrame, key: str = "customerID", label: str = "churn", k: int = 5,
                     seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..k-1: within each class, rows in hash order are dealt round-robin.

    Fold sizes within a class therefore differ by at most one.
    """
    ranked = row_numbers(
        df.withColumn("__h", seeded_hash(seed, key)), order=["__h", key], group=[label], out="__r"
    )
    return ranked.withColumn(out, (F.col("__r") % k).cast("int")).drop("__h", "__r")


def bootstrap_sample(df: DataFrame, n: int = 100, key: str = "customerID", seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement: ``sample_id`` and the drawn row.

    In hash order, draw i picks row floor(u_i * N) with u_i a keyed uniform.  The rows of
    65,536 ordered hash buckets are counted, which tells the bucket of every draw; only
    rows of buckets that were drawn are put in order, each bucket by itself.
    """
    keyed = df.withColumn("__h", seeded_hash(seed, key)).withColumn("__b", F.shiftright("__h", 64 - _BUCKET_BITS))
    counts = sorted((r[0], r[1]) for r in keyed.groupBy("__b").agg(F.count(F.lit(1))).collect())
    if not counts:
        raise ValueError("cannot sample from an empty table")
    buckets, sizes = (np.array(c, np.int64) for c in zip(*counts))
    ends = np.cumsum(sizes)
    total = int(ends[-1])

    @F.pandas_udf("bucket long, place long")
    def locate(row: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(ends, row, side="right")
        return pd.DataFrame({"bucket": buckets[at], "place": row - (ends - sizes)[at]})

    picked = F.least(F.floor(unit_hash(seed, F.lit("draw"), F.col("id")) * F.lit(total)).cast("long"), F.lit(total - 1))
    draws = df.sparkSession.range(n).select(F.col("id").alias("sample_id"), locate(picked).alias("__at")).select(
        "sample_id", F.col("__at.bucket").alias("__b"), F.col("__at.place").alias("__place")
    )
    drawn = keyed.join(draws.select("__b").distinct(), "__b", "left_semi")
    place = F.row_number().over(Window.partitionBy("__b").orderBy("__h", key)) - 1
    return draws.join(drawn.withColumn("__place", place.cast("long")), ["__b", "__place"]).drop("__b", "__place", "__h")


def jitter(df: DataFrame, scales: dict[str, float | None], key: str = "sample_id", seed: int = 42,
           factor: float = 0.1) -> DataFrame:
    """Add normal noise with deviation ``factor * scale`` to each named column, per cell.

    The noise of a cell is keyed by (seed, row key, column name).  Null stays null.
    """
    return df.withColumns({
        c: F.col(c).cast("double") + F.lit(factor * (s or 0.0)) * standard_normal(seed, F.col(key), F.lit(c))
        for c, s in scales.items()
    })
