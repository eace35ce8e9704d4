"""Helpers for idempotent micro-batch sinks.

Every micro-batch writes its output into a folder named by its ``batch_id`` with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  The checkpoint of the query records which batches are
committed, so a restart resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.sources.tables import path_exists


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt."""
    path = f"{folder}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` below ``folder`` (empty when none)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def written_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the micro-batches that :func:`write_batch` completed below ``folder``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def read_merged(spark: SparkSession, changes: str, merged: str, up_to: int | None = None) -> DataFrame:
    """The last merged table below ``merged`` and the ``changes`` of the batches after it.

    With ``up_to``, what batch ``up_to`` merges: its own changes and all from before it, so a
    replayed batch reads what its first attempt read.
    """
    tables = [n for n in written_batches(spark, merged) if up_to is None or n < up_to]
    last = tables[-1] if tables else -1
    newer = [n for n in written_batches(spark, changes) if n > last and (up_to is None or n <= up_to)]
    folders = [f"{merged}/batch_id={n}" for n in tables[-1:]] + [f"{changes}/batch_id={n}" for n in newer]
    return spark.read.parquet(*folders)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session names a store.

    Spark's default store holds all state in memory, where keys that are never forgotten,
    such as answered request ids, would pile up.  A query restarted from a checkpoint goes
    on with the store it began with.
    """
    before = spark.conf.get(_STATE_STORE)
    if before.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, f"{_STATE_PACKAGE}.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop.

    The same query with a processing-time trigger runs continuously; available-now
    is what a scheduled job uses, and what tests use to compare stream and batch.
    With ``timeout_s``, a query that takes longer is stopped and TimeoutError raised, so
    that no caller reads a partial result.
    """
    with state_on_disk(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was not done after {timeout_s} s")
    if query.exception():
        raise query.exception()
    return query
