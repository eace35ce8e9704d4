"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import fresh_dir

#: A key filter has this many bits for each key, and this many in all at most (16 MB).
BITS_PER_KEY = 32
MOST_BITS = 2**27


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then reuse the rows without recomputing them, also after an executor
    is lost, and Spark plans them from the stored size with no inherited partitioning,
    so a skewed join above can be split.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: all ``keys`` are equal, null matching null."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def key_filter(keys: DataFrame) -> Callable[..., Column]:
    """A test for rows whose key may be among ``keys``; it never misses one that is.

    Put before a join it spares most rows without a match the shuffle.  A few of them pass,
    and more do where the keys outgrow the filter's largest size, so the join still decides.
    The test takes the key columns in the order and with the types that ``keys`` has.
    """
    bits = 64
    while bits < min(keys.count() * BITS_PER_KEY, MOST_BITS):
        bits *= 2
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(bits))
    words = (
        keys.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits"))
        .toArrow()
    )
    held = np.zeros(bits // 64, np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def may_match(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy(np.int64) & (bits - 1)
        return pd.Series((held[at >> 6] >> (at & 63)) & 1 == 1)

    return lambda *columns: may_match(F.xxhash64(*columns))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``docs`` without the keys in ``dropped``, and one row only of each key in ``repeated``.

    Both are stored tables of distinct keys.  Rows that a filter of all these keys rules out
    stay where they are; only the others are joined, so most documents are never shuffled.
    """
    may_match = key_filter(dropped.select(*keys).union(repeated.select(*keys)))(*keys)
    doubtful = docs.where(may_match)
    left = doubtful.join(dropped, same(doubtful, dropped, keys), "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, same(left, repeated, keys), "left_anti")
        left = once.union(left.join(repeated, same(left, repeated, keys), "left_semi").dropDuplicates(list(keys)))
    return docs.where(~may_match).union(left)
