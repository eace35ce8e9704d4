"""Jobs over the experiment-tracking tables."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import tracking as trk
from tabflow.plans.runs import close_runs, recorded
from tabflow.sources.tables import change_table, publish, read_table

DEFAULT_EXPERIMENTS = [
    "churn_logistic_regression", "churn_random_forest", "churn_xgboost", "churn_model_comparison",
    "churn_drift_watch",
]


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def list_experiments(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Experiments with id, name, location and stage; optionally only an exact name."""
    (exps,) = _t(spark, tables_dir, "experiments")
    return trk.list_experiments(exps, name)


def experiment_run_metrics(spark: SparkSession, tables_dir: str,
                           name: str = "churn_production_monitoring") -> DataFrame:
    """Every metric point of every run of the named experiment."""
    return trk.experiment_run_metrics(*_t(spark, tables_dir, "experiments", "runs", "metrics"), name)


def metric_history(spark: SparkSession, tables_dir: str, run_uuid: str | None = None) -> DataFrame:
    """One run's metric points in time order (default: the run with the most points)."""
    (metrics,) = _t(spark, tables_dir, "metrics")
    run = run_uuid or trk.busiest_run(metrics)
    return trk.metric_history(metrics, run or "")


def run_params(spark: SparkSession, tables_dir: str, run_uuids: Sequence[str] | None = None,
               experiment: str = "churn_grid_search") -> DataFrame:
    """Parameters of the given runs (default: every run of the grid-search experiment)."""
    exps, runs, params = _t(spark, tables_dir, "experiments", "runs", "params")
    chosen = (
        trk.runs_of_experiment(exps, runs, experiment) if run_uuids is None
        else spark.createDataFrame([(r,) for r in run_uuids], "run_uuid string")
    )
    return trk.run_params(params, chosen)


def performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum accuracy, precision, recall, F1 and AUC per run with metrics."""
    return trk.performance_report(*_t(spark, tables_dir, "experiments", "runs", "metrics"))


def run_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of every existing run."""
    return trk.run_tags(*_t(spark, tables_dir, "runs", "tags"))


def artifact_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artifact location of each run with its experiment name."""
    return trk.artifact_locations(*_t(spark, tables_dir, "experiments", "runs"))


def compare_params(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Parameters across runs by experiment, optionally one experiment."""
    return trk.compare_params(*_t(spark, tables_dir, "experiments", "runs", "params"), name)


def search_runs(spark: SparkSession, tables_dir: str, name: str = "churn_xgboost",
                status: str | None = "FINISHED", key: str = "roc_auc") -> DataFrame:
    """An experiment's active runs with a status, best first by a metric."""
    return trk.search_runs(*_t(spark, tables_dir, "experiments", "runs", "metrics"), name, status, key)


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's current value of every metric key."""
    return trk.latest_metrics(read_table(spark, tables_dir, "metrics"))


def best_run(spark: SparkSession, tables_dir: str, key: str = "roc_auc") -> DataFrame:
    """Each experiment's best active run by a metric."""
    return trk.best_run(*_t(spark, tables_dir, "runs", "metrics"), key)


def validate_runs(spark: SparkSession, tables_dir: str, threshold: float = 0.75) -> DataFrame:
    """Which runs pass the quality gate."""
    return trk.validate_runs(*_t(spark, tables_dir, "runs", "metrics"), threshold)


def search_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: trial counts and the best trial by cross-validated AUC."""
    return trk.search_run_summary(*_t(spark, tables_dir, "runs", "tags", "metrics"))


def logged_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models each run logged, from its logged-model history tag."""
    return trk.logged_models(read_table(spark, tables_dir, "tags"))


def close_stale_runs(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None,
                     end_time: int | None = None, newest: bool = False) -> DataFrame:
    """The next runs table with the chosen experiments' RUNNING runs finished.

    It starts from the stored tables; with ``newest``, from the tables with all recorded
    changes, and the closed runs are recorded too.
    """
    end = end_time if end_time is not None else int(time.time() * 1000)
    if newest:
        exps, runs = (recorded(spark, tables_dir, name) for name in ("experiments", "runs"))
        close_runs(spark, tables_dir, trk.close_stale_runs(exps, runs, end, names))
        return recorded(spark, tables_dir, "runs")
    exps, runs = _t(spark, tables_dir, "experiments", "runs")
    return publish(trk.close_stale_runs(exps, runs, end, names), tables_dir, "runs")


def ensure_experiments(spark: SparkSession, tables_dir: str, names: Sequence[str] = DEFAULT_EXPERIMENTS,
                       now_ms: int | None = None, newest: bool = False) -> DataFrame:
    """The next experiments table with the absent requested names added.

    It starts from the stored table; with ``newest``, from the current one, which it changes.
    """
    now = now_ms if now_ms is not None else int(time.time() * 1000)
    if newest:
        return change_table(spark, tables_dir, "experiments", lambda table: trk.ensure_experiments(table, names, now))
    (exps,) = _t(spark, tables_dir, "experiments")
    return publish(trk.ensure_experiments(exps, names, now), tables_dir, "experiments")


