"""Next-table jobs: experiments, runs and registry versions."""

import os

from pyspark.sql import functions as F

from tabflow.operators import lifecycle, tracking
from tabflow.plans import registry, tracking as tracking_jobs
from tabflow.sources.tables import read_table


def test_ensure_experiments_adds_missing_names_once(spark, sf001):
    exps = read_table(spark, sf001, "experiments")
    existing = {r.name for r in exps.collect()}
    names = ["churn_logistic_regression", "churn_drift_watch", "churn_drift_watch", "Churn_Prediction",
             "churn_experiments_old"]
    out = tracking.ensure_experiments(exps, names, now_ms=123).collect()
    added = [r for r in out if r.name not in existing]
    assert sorted(r.name for r in added) == ["Churn_Prediction", "churn_drift_watch"]
    top = max(r.experiment_id for r in exps.collect())
    assert all(r.experiment_id > top and r.lifecycle_stage == "active" for r in added)
    assert all(r.creation_time == r.last_update_time == 123 for r in added)
    again = tracking.ensure_experiments(spark.createDataFrame(out, exps.schema), names, now_ms=456)
    assert again.count() == len(out)


def test_close_stale_runs_touches_only_running_runs(spark, sf001):
    runs = read_table(spark, sf001, "runs")
    out = tracking_jobs.close_stale_runs(spark, sf001, end_time=42)
    before = {r.run_uuid: r for r in runs.collect()}
    for r in out.collect():
        b = before[r.run_uuid]
        if b.status == "RUNNING":
            assert (r.status, r.end_time) == ("FINISHED", 42)
        else:
            assert (r.status, r.end_time) == (b.status, b.end_time)
    again = tracking.close_stale_runs(read_table(spark, sf001, "experiments"), out, 42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_register_versions_continue_numbering(spark):
    versions = spark.createDataFrame(
        [("m", 1, "a", "runs:/a/model", "None", "READY", 1, 1), ("m", 3, "b", "runs:/b/model", "None", "READY", 1, 1)],
        "name string, version int, run_id string, source string, current_stage string, status string, "
        "creation_timestamp bigint, last_updated_timestamp bigint")
    reqs = spark.createDataFrame([("m", "z", 5), ("m", "y", 5), ("n", "x", 1)],
                                 "name string, run_uuid string, start_time bigint")
    out = {(r.name, r.version): r for r in lifecycle.register_versions(versions, reqs, 7).collect()}
    assert out[("m", 4)].run_id == "y" and out[("m", 5)].run_id == "z" and out[("n", 1)].run_id == "x"
    assert out[("n", 1)].source == "runs:/x/model" and out[("n", 1)].current_stage == "None"


def test_promotion_keeps_untouched_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = read_table(spark, tables, "model_versions")
    after = registry.promote_best_models(spark, tables, now_ms=99)
    assert before.join(after, ["name", "version"], "left_anti").count() == 0
    assert after.filter(F.col("source").startswith("runs:/") & (F.col("creation_timestamp") == 99)).count() == 3
