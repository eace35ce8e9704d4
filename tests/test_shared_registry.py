"""One registry for training, promotion, rollback and scoring; changes by several writers."""

import shutil

import pytest
from pyspark.sql import functions as F

from tabflow.operators import lifecycle
from tabflow.plans import models, registry, tracking
from tabflow.plans.runs import recorded
from tabflow.sources.tables import change_table, current_table

FAMILY = "logistic_regression"


@pytest.fixture(scope="module")
def tables(sf0001, tmp_path_factory):
    """A copy of the tables, so that no other test's changes show."""
    return str(shutil.copytree(sf0001, tmp_path_factory.mktemp("registry") / "tables", copy_function=shutil.copyfile))


def champion(spark, tables):
    rows = lifecycle.resolve_version(current_table(spark, tables, "model_versions"), "Production").where(F.col("name") == FAMILY)
    return rows.first()


def test_scoring_uses_the_older_model_after_a_rollback(spark, tables, monkeypatch):
    models.churn_training_run(spark, tables, [FAMILY])
    first = champion(spark, tables)
    models.churn_training_run(spark, tables, [FAMILY])
    assert champion(spark, tables).version == first.version + 1
    registry.rollback(spark, tables, [(FAMILY, first.version)], newest=True)
    assert champion(spark, tables) == first
    loaded, load = [], models.load_registered
    monkeypatch.setattr(models, "load_registered", lambda spark, source: loaded.append(source) or load(spark, source))
    assert models.holdout_monitoring_job(spark, tables, FAMILY).count() > 0
    assert loaded == [first.source]


def test_a_change_by_another_writer_is_kept(spark, tables):
    before = current_table(spark, tables, "model_versions").count()
    calls = []

    def register(name):
        row = [(name, f"run-{name}", 1)]
        requests = spark.createDataFrame(row, "name string, run_uuid string, start_time bigint")
        return lambda versions: lifecycle.register_versions(versions, requests, 5)

    def slow(versions):
        calls.append(1)
        if len(calls) == 1:  # another writer commits while this one is at work
            change_table(spark, tables, "model_versions", register("other"))
        return register("own")(versions)

    change_table(spark, tables, "model_versions", slow)
    after = current_table(spark, tables, "model_versions")
    assert len(calls) == 2 and after.count() == before + 2
    assert {r["name"] for r in after.where("creation_timestamp = 5").collect()} == {"own", "other"}


def test_closed_runs_and_new_experiments_show_in_the_recorded_tables(spark, tables):
    running = recorded(spark, tables, "runs").where("status = 'RUNNING'").count()
    left = tracking.close_stale_runs(spark, tables, end_time=42, newest=True).where("status = 'RUNNING'").count()
    assert left < running and recorded(spark, tables, "runs").where("end_time = 42 and status = 'FINISHED'").count() == running - left
    tracking.ensure_experiments(spark, tables, ["a new one"], newest=True)
    assert recorded(spark, tables, "experiments").where("name = 'a new one'").count() == 1
