"""Distributed ranks and running sums.

A plain ``Window.orderBy`` without ``partitionBy`` moves the whole table into one
task, and a window partitioned by a few keys moves each key into one task.  The
helpers here keep the work spread out:

* :func:`row_numbers` range-partitions the rows by (group, order), numbers rows
  inside each partition, and adds per-partition offsets computed from a table that
  has at most one row per (partition, group).  A hot group is split across as many
  partitions as its size needs.
* :func:`running_sums` does the same for sums of value columns, over a table that
  callers have usually pre-aggregated to one row per (group, order value).

Both helpers read the range-partitioned rows twice (once for per-partition totals,
once for the rows themselves).  Range bounds come from sampling, so a second
evaluation could draw other bounds; the partitioned rows are therefore written
once with a reliable ``checkpoint()`` below the session's checkpoint folder, which
also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import storage_root

_PID = "__pid"
_LOCAL = "__local"
_MASK = (1 << 33) - 1


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _with_offsets(ranged: DataFrame, offsets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each row with the offsets of its partition and group, null groups included."""
    keys = [_PID, *group]
    named = offsets.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    match = reduce(and_, [ranged[k].eqNullSafe(named[f"__key_{k}"]) for k in keys])
    return ranged.join(named, match).drop(*[f"__key_{k}" for k in keys])


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    out: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order``.

    Equivalent to ``row_number() over (partition by group order by order) - 1``.
    Rows that tie on every order column get consecutive numbers in any order.
    """
    n = _partitions(df, num_partitions)
    keys = [F.col(g) for g in group] + _order_exprs(order)
    storage_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright("__id", 33))
        .withColumn(_LOCAL, F.col("__id").bitwiseAND(F.lit(_MASK)))
        .drop("__id")
        .checkpoint(eager=True)
    )
    # One row per (partition, group): where the group starts in the partition and
    # how many of its rows the partition holds.
    pieces = ranged.groupBy(_PID, *group).agg(
        F.min(_LOCAL).alias("__start"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        _PID, *group, "__start", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        _with_offsets(ranged, offsets, group)
        .withColumn(out, F.col("__offset") + F.col(_LOCAL) - F.col("__start"))
        .drop(_PID, _LOCAL, "__start", "__offset")
    )


def running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    group: Sequence[str] = (),
    suffix: str = "_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``{v}{suffix}``: the sum of ``v`` over the rows before each row in its group.

    Rows are expected to be distinct in (group, order); the sums are exclusive of
    the row itself.
    """
    n = _partitions(df, num_partitions)
    keys = [F.col(g) for g in group] + _order_exprs(order)
    storage_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy(_PID, *group).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before_pid = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *group,
        *[F.coalesce(F.sum(f"__t_{v}").over(before_pid), F.lit(0)).alias(f"__o_{v}") for v in values],
    )
    inside = Window.partitionBy(_PID, *group).orderBy(*_order_exprs(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"__l_{v}") for v in values]
    )
    joined = _with_offsets(local, offsets, group)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__o_{v}") + F.col(f"__l_{v}")).alias(f"{v}{suffix}") for v in values],
    )
