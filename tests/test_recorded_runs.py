"""Recorded runs: each training run is its own, and reports and the registry can read it."""
from pyspark.sql import functions as F

from tabflow.operators import training
from tabflow.plans import models
from tabflow.plans.runs import recorded
from tabflow.sources.tables import current_table, table_state

FAMILY = "logistic_regression"


def _runs(spark, tables):
    own = recorded(spark, tables, "tags").where(F.col("value") == table_state(spark, tables, "subscribers")).select("run_uuid")
    return recorded(spark, tables, "runs").join(own, "run_uuid").where(F.col("run_name") == FAMILY).orderBy("start_time").collect()


def test_search_points_are_nested_runs(spark, sf0001):
    out = models.grid_search_tuning(spark, sf0001, grids={FAMILY: {"C": [0.5, 2.0]}}, k=2).collect()
    runs = recorded(spark, sf0001, "runs").where(F.col("run_name") == f"{FAMILY}_grid_search")
    search = runs.orderBy(F.desc("start_time")).first()
    children = recorded(spark, sf0001, "tags").where((F.col("key") == "mlflow.parentRunId") & (F.col("value") == search.run_uuid))
    points = children.select("run_uuid").join(recorded(spark, sf0001, "metrics"), "run_uuid").where("key = 'mean_cv_auc'").collect()
    assert sorted(r.value for r in points) == sorted(r.mean_cv_auc for r in out)
    assert current_table(spark, sf0001, "model_versions").where(F.col("run_id") == search.run_uuid).count() == 1


def test_retraining_promotes_only_what_passes(spark, sf0001):
    def stages():
        rows = current_table(spark, sf0001, "model_versions").where(F.col("name") == FAMILY).collect()
        return {r.version: r.current_stage for r in rows}

    first, second = sorted(models.retrain_and_promote(spark, sf0001, families=[FAMILY]).collect(), key=lambda r: r.training)
    assert first.version < second.version and first.n_train < second.n_train
    assert all(r.roc_auc_reloaded == r.roc_auc and r.passed == (r.roc_auc > 0.75) for r in (first, second))
    assert (first.current_stage, second.current_stage) == ("Archived", "Production")
    assert [v for v, stage in stages().items() if stage == "Production"] == [second.version]
    failed = models.retrain_and_promote(spark, sf0001, threshold=1.0, families=[FAMILY]).collect()
    assert {(r.passed, r.current_stage) for r in failed} == {(False, "Archived")}
    assert [v for v, stage in stages().items() if stage == "Production"] == [second.version]
