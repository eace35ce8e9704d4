"""Results stay whole: null groups, repeated names, slow streams, stored columns, skewed joins."""

import time

import pytest
from pyspark.sql import functions as F

from tabflow.operators import lifecycle
from tabflow.operators.ranks import row_numbers, running_sums
from tabflow.plans import customers, registry
from tabflow.streaming.sinks import run_until_done

REGISTRY = ("name string, version int, run_id string, source string, current_stage string, status string, "
            "creation_timestamp long, last_updated_timestamp long")


def test_rows_of_a_null_group_are_ranked(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 2, 6), ("a", 1, 7), ("a", 2, 8)], "g string, o int, v int")
    got = {(r.g, r.o): r.row_number for r in row_numbers(df, ["o"], group=["g"]).collect()}
    assert got == {(None, 1): 0, (None, 2): 1, ("a", 1): 0, ("a", 2): 1}
    sums = {(r.g, r.o): r.v_before for r in running_sums(df, ["o"], ["v"], group=["g"]).collect()}
    assert sums == {(None, 1): 0, (None, 2): 5, ("a", 1): 0, ("a", 2): 7}


def versions(spark):
    rows = [("m", v, f"r{v}", "s", stage, "READY", 1, 1) for v, stage in ((1, "Production"), (2, "None"), (3, "None"))]
    return spark.createDataFrame(rows, REGISTRY)


def test_one_champion_for_each_name(spark):
    passed = spark.createDataFrame([("m", 2, True), ("m", 3, True)], "name string, version int, passed boolean")
    rows = lifecycle.promote(versions(spark), passed, 5).collect()
    assert sorted((r.version, r.current_stage) for r in rows) == [(1, "Archived"), (2, "Archived"), (3, "Production")]
    targets = spark.createDataFrame([("m", 2), ("m", 3), ("m", 9)], "name string, version int")
    rows = lifecycle.rollback(versions(spark), targets, 5).collect()
    assert sorted((r.version, r.current_stage) for r in rows) == [(1, "Archived"), (2, "None"), (3, "Production")]


def test_a_stream_that_outlasts_its_wait_raises(spark, tmp_path):
    source = tmp_path / "in"
    spark.range(3).write.parquet(str(source))
    stream = spark.readStream.schema("id long").parquet(str(source))
    with pytest.raises(TimeoutError):
        run_until_done(stream, lambda df, i: time.sleep(20), str(tmp_path / "c"), timeout_s=1)


@pytest.mark.parametrize("job", [customers.map_label_job, customers.flag_label_job])
def test_label_jobs_can_be_stored(spark, sf0001, tmp_path, job):
    job(spark, sf0001).write.parquet(str(tmp_path / "labels"))
    assert spark.read.parquet(str(tmp_path / "labels")).columns == ["customerID", "extracted_at", "Churn", "churn_flag"]


def test_each_run_writes_a_new_snapshot(spark, sf0001):
    first, second = registry.transition_stage(spark, sf0001), registry.transition_stage(spark, sf0001)
    assert first.inputFiles() and set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_a_hot_customer_is_split_in_the_label_join(spark):
    from tabflow.operators.evaluation import labelled_predictions

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 200_000
        customer = F.when(F.col("id") < n * 8 // 10, F.lit("hot")).otherwise(F.col("id").cast("string"))
        predictions = spark.range(n).select(F.col("id").alias("prediction_id"), customer.alias("customer_id"), F.rand(1).alias("probability"))
        outcomes = predictions.select("customer_id").distinct().select(
            "customer_id", F.lit("Yes").alias("churned"), F.lit("2026-01-01").cast("timestamp").alias("observed_at"))
        joined = labelled_predictions(predictions, outcomes)
        assert len(joined.collect()) == n
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_fit_layout_depends_on_the_rows_alone(spark):
    from tabflow.operators.training import sized_for_fitting

    rows = spark.range(900).select(F.col("id").cast("string").alias("customerID"))
    layouts = [
        [[r.customerID for r in part] for part in sized_for_fitting(df, 900, 300).rdd.glom().collect()]
        for df in (rows.repartition(2), rows.repartition(7))
    ]
    assert layouts[0] == layouts[1] and len(layouts[0]) == 3
