"""Plan checks: the table jobs stay in the JVM and push filters into the scans."""

import pytest

from tabflow.plans import customers, tracking


def test_correlation_uses_one_vectorised_step(spark, sf0001):
    plan = customers.correlation_matrix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "MapInPandas" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = tracking.experiment_run_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(name,churn_production_monitoring)" in plan
    plan = tracking.validate_runs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(key,roc_auc)" in plan
