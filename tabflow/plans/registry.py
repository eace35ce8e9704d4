"""Jobs over the model registry: resolve, catalogue, register, transition, promote, roll back.

Jobs that change the registry start from the stored table and write the next one beside it.
With ``newest`` they start from the current registry, the one that training adds to and
scoring reads, and commit their change to it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import lifecycle as lc
from tabflow.operators import tracking as trk
from tabflow.plans.runs import recorded
from tabflow.session import storage_root
from tabflow.sources.tables import change_table, publish, read_table

FAMILY_EXPERIMENTS = ["churn_logistic_regression", "churn_random_forest", "churn_xgboost"]
DEFAULT_PAIRS = [(n, n) for n in FAMILY_EXPERIMENTS]


def _now(now_ms: int | None) -> int:
    return now_ms if now_ms is not None else int(time.time() * 1000)


def _change(spark: SparkSession, tables_dir: str, newest: bool, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    if newest:
        return change_table(spark, tables_dir, "model_versions", change)
    return publish(change(read_table(spark, tables_dir, "model_versions")), tables_dir, "model_versions")


def _best_runs(spark: SparkSession, tables_dir: str, pairs: Sequence[tuple[str, str]], newest: bool) -> DataFrame:
    tables = [(recorded if newest else read_table)(spark, tables_dir, n) for n in ("experiments", "runs", "metrics")]
    return best_runs_for_pairs(*tables, lc.pairs_frame(spark, pairs))


def resolve_version(spark: SparkSession, tables_dir: str, stage: str | None = "Production") -> DataFrame:
    """Each name's highest version, optionally within a stage."""
    return lc.resolve_version(read_table(spark, tables_dir, "model_versions"), stage)


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names available for serving with version, run, status and version counts."""
    return lc.model_catalog(read_table(spark, tables_dir, "model_versions"))


def best_runs_for_pairs(experiments: DataFrame, runs: DataFrame, metrics: DataFrame,
                        pairs: DataFrame, key: str = "roc_auc") -> DataFrame:
    """Per (experiment_name, model_name): the experiment's best active run, if any.

    Columns: experiment_name, model_name, request, n_experiments, run_uuid, start_time, roc_auc.
    """
    exps = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    best = trk.best_run(runs, metrics, key).join(runs.select("run_uuid", "start_time"), "run_uuid")
    found = pairs.join(exps, "experiment_name", "left")
    with_run = found.join(best, "experiment_id", "left")
    ranked = with_run.groupBy("experiment_name", "model_name", "request").agg(
        F.count("experiment_id").alias("n_experiments"),
        # An experiment name held by several experiments: the best of their best runs.
        F.min(F.struct(
            F.col("run_uuid").isNull().alias("m"), F.col("metric_value").isNull().alias("n"),
            (-F.col("metric_value")).alias("v"), (-F.col("start_time")).alias("t"),
            F.col("run_uuid"), F.col("start_time"), F.col("metric_value"),
        )).alias("__b"),
    )
    return ranked.select(
        "experiment_name", "model_name", "request", "n_experiments",
        F.col("__b.run_uuid").alias("run_uuid"), F.col("__b.start_time").alias("start_time"),
        F.col("__b.metric_value").alias("roc_auc"),
    )


def register_versions(spark: SparkSession, tables_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS,
                      now_ms: int | None = None, newest: bool = False) -> DataFrame:
    """The next registry with each pair's best run registered under the model name."""
    requests = _best_runs(spark, tables_dir, pairs, newest).filter(F.col("run_uuid").isNotNull()).select(
        F.col("model_name").alias("name"), "run_uuid", "start_time"
    )
    return _change(spark, tables_dir, newest, lambda versions: lc.register_versions(versions, requests, _now(now_ms)))


def validated_candidates(spark: SparkSession, best: DataFrame, versions: DataFrame, gate: float,
                         now_ms: int) -> tuple[DataFrame, DataFrame]:
    """(registry with new versions, per-pair outcome rows) for the best runs of some pairs."""
    best = best.checkpoint(eager=True)
    requests = best.filter(F.col("run_uuid").isNotNull()).select(
        F.col("model_name").alias("name"), "run_uuid", "start_time"
    )
    registered = lc.register_versions(versions, requests, now_ms).checkpoint(eager=True)
    new = registered.join(versions.select("name", "version"), ["name", "version"], "left_anti").select(
        "name", "version", F.col("run_id").alias("run_uuid")
    )
    outcome = best.join(
        new.withColumnRenamed("name", "model_name"), ["model_name", "run_uuid"], "left"
    ).select(
        "model_name", "experiment_name", "request", "n_experiments", "run_uuid", "roc_auc", "version",
        F.when(F.col("n_experiments") == 0, F.lit("ERROR: NO EXPERIMENT"))
        .when(F.col("run_uuid").isNull(), F.lit("ERROR: NO RUNS"))
        .when(F.coalesce(F.col("roc_auc") > gate, F.lit(False)), F.lit("SUCCESS"))
        .otherwise(F.lit("FAILED VALIDATION")).alias("outcome"),
    )
    return registered, outcome


def promote_best_models(spark: SparkSession, tables_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS,
                        gate: float = 0.75, now_ms: int | None = None, newest: bool = False) -> DataFrame:
    """The next registry after gated promotion of each pair's best run."""
    now, best = _now(now_ms), _best_runs(spark, tables_dir, pairs, newest)
    storage_root(spark)

    def change(versions: DataFrame) -> DataFrame:
        registered, outcome = validated_candidates(spark, best, versions, gate, now)
        candidates = outcome.filter(F.col("version").isNotNull()).select(
            F.col("model_name").alias("name"), "version", (F.col("outcome") == "SUCCESS").alias("passed")
        )
        return lc.promote(registered, candidates, now)

    return _change(spark, tables_dir, newest, change)


def promotion_report(spark: SparkSession, tables_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS,
                     gate: float = 0.75, now_ms: int | None = None) -> DataFrame:
    """Per requested pair: SUCCESS, FAILED VALIDATION or an error, with the new version."""
    storage_root(spark)
    best, versions = _best_runs(spark, tables_dir, pairs, False), read_table(spark, tables_dir, "model_versions")
    _, outcome = validated_candidates(spark, best, versions, gate, _now(now_ms))
    err = F.col("outcome").startswith("ERROR")
    return outcome.select(
        "model_name", "experiment_name", "outcome",
        F.when(~err, F.col("version")).cast("int").alias("version"),
        F.when(~err, F.col("run_uuid")).alias("run_uuid"),
        F.when(~err, F.col("roc_auc")).alias("roc_auc"),
    )


def transition_stage(spark: SparkSession, tables_dir: str, newest: bool = False) -> DataFrame:
    """The next registry after applying the stored stage requests in order."""
    requests = read_table(spark, tables_dir, "stage_requests")
    return _change(spark, tables_dir, newest, lambda versions: lc.transition_stage(versions, requests))


def rollback(spark: SparkSession, tables_dir: str, targets: Sequence[tuple[str, int]] | None = None,
             now_ms: int | None = None, newest: bool = False) -> DataFrame:
    """The next registry with the targets in Production and the current champions archived."""

    def change(versions: DataFrame) -> DataFrame:
        chosen = (
            lc.default_rollback_targets(versions) if targets is None
            else spark.createDataFrame(list(targets), "name string, version int")
        )
        return lc.rollback(versions, chosen, _now(now_ms))

    return _change(spark, tables_dir, newest, change)
