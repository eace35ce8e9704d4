"""Streams equal their batch jobs, and a restart adds nothing."""

import tempfile

from compare import normalise


def _same(a, b):
    assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


def test_each_key_is_kept_once_over_restarts_in_a_store_on_disk(spark, tmp_path):
    from tabflow.streaming.sinks import read_batches, run_until_done, write_batch

    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for start in (0, 500, 900):
        spark.range(start, start + 1000).write.mode("append").parquet(str(tmp_path / "ids"))
        ids = spark.readStream.schema("id long").parquet(str(tmp_path / "ids")).dropDuplicates(["id"])
        run_until_done(ids, lambda batch, n: write_batch(batch, str(tmp_path / "out"), n) and None, str(tmp_path / "log"))
    out = read_batches(spark, str(tmp_path / "out"), "id long")
    assert out.count() == out.distinct().count() == 1900
    assert list((tmp_path / "log" / "state").rglob("*.zip")) or list((tmp_path / "log" / "state").rglob("*.sst"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store


def _split_tables(spark, source, target, names, parts=4):
    """Copy tables as several files each, split by a row hash, so rows arrive out of time order."""
    import os

    from pyspark.sql import functions as F

    from tabflow.sources.tables import read_table

    os.makedirs(target, exist_ok=True)
    for name in names:
        df = read_table(spark, source, name)
        (df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts).repartition(parts, "__part")
         .drop("__part").write.parquet(f"{target}/{name}.parquet"))
