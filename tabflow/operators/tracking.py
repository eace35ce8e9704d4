"""Reports over experiment-tracking tables: experiments, runs, metrics, params, tags.

Reductions use one aggregation with a map-side step (a single run may hold a large
share of all metric points); joins to the small experiments table are left to
adaptive execution, which broadcasts a side once its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import nan_to_null
from tabflow.operators.ranks import row_numbers


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Per (run_uuid, key): the point greatest by (step, timestamp, value), and the point count.

    Spark orders NaN above every number, so a NaN value wins a tie on step and time.
    """
    best = F.max(F.struct("step", "timestamp", "value")).alias("__p")
    return metrics.groupBy("run_uuid", "key").agg(best, F.count(F.lit(1)).alias("n_points")).select(
        "run_uuid", "key", "__p.value", "__p.step", "__p.timestamp", "n_points"
    )


def latest_metric(metrics: DataFrame, key: str, out: str = "metric_value") -> DataFrame:
    """(run_uuid, value) of one key's latest point, NaN read as null."""
    lm = latest_metrics(metrics.filter(F.col("key") == key))
    return lm.select("run_uuid", nan_to_null("value").alias(out))


def experiments_named(experiments: DataFrame, name: str | None) -> DataFrame:
    return experiments if name is None else experiments.filter(F.col("name") == name)


def list_experiments(experiments: DataFrame, name: str | None = None) -> DataFrame:
    return experiments_named(experiments, name).select("experiment_id", "name", "artifact_location", "lifecycle_stage")


def experiment_run_metrics(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, name: str) -> DataFrame:
    """Every metric point of every run of the experiment(s) with this exact name."""
    ids = experiments_named(experiments, name).select("experiment_id")
    chosen = runs.join(ids, "experiment_id", "left_semi").select("run_uuid", "status", "start_time", "end_time")
    return chosen.join(metrics, "run_uuid", "inner").select(
        "run_uuid", "status", "start_time", "end_time",
        F.col("key").alias("metric_key"), F.col("value").alias("metric_value"),
    )


def busiest_run(metrics: DataFrame) -> str | None:
    """The run with the most metric rows; ties to the smallest run_uuid."""
    row = (
        metrics.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("run_uuid")).limit(1).collect()
    )
    return row[0]["run_uuid"] if row else None


def metric_history(metrics: DataFrame, run_uuid: str) -> DataFrame:
    """One run's points numbered from 0 by (timestamp, key, step, value), NaN last."""
    pts = metrics.filter(F.col("run_uuid") == run_uuid).select("key", "value", "step", "timestamp")
    numbered = row_numbers(pts, order=["timestamp", "key", "step", "value"], out="position")
    return numbered.select(F.col("position").cast("long"), "key", "value", "step", "timestamp")


def run_params(params: DataFrame, runs: DataFrame) -> DataFrame:
    """Parameters of the given runs (a DataFrame with a run_uuid column)."""
    return params.join(runs.select("run_uuid").distinct(), "run_uuid", "left_semi").select("run_uuid", "key", "value")


def runs_of_experiment(experiments: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    return runs.join(experiments_named(experiments, name).select("experiment_id"), "experiment_id", "left_semi")


REPORT_KEYS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def performance_report(experiments: DataFrame, runs: DataFrame, metrics: DataFrame,
                       keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Per run with metrics: the maximum of each key over all points (NaN above numbers)."""
    pivot = metrics.groupBy("run_uuid").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys]
    )
    joined = (
        pivot.join(runs.select("run_uuid", "experiment_id"), "run_uuid")
        .join(experiments.select("experiment_id", F.col("name").alias("experiment_name")), "experiment_id")
    )
    numbered = row_numbers(joined, order=["experiment_name", "run_uuid"], out="position")
    return numbered.select(F.col("position").cast("long"), "experiment_name", "run_uuid", *keys)


def run_tags(runs: DataFrame, tags: DataFrame) -> DataFrame:
    return tags.join(runs.select("run_uuid"), "run_uuid", "left_semi").select("run_uuid", "key", "value")


def artifact_locations(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    return runs.join(
        experiments.select("experiment_id", F.col("name").alias("experiment_name")), "experiment_id"
    ).select("experiment_name", "run_uuid", "artifact_uri")


def compare_params(experiments: DataFrame, runs: DataFrame, params: DataFrame, name: str | None = None) -> DataFrame:
    """Parameters of runs whose experiment exists, numbered by (experiment, run, key)."""
    exps = experiments_named(experiments, name).select("experiment_id", F.col("name").alias("experiment_name"))
    joined = params.join(runs.select("run_uuid", "experiment_id"), "run_uuid").join(exps, "experiment_id")
    numbered = row_numbers(joined, order=["experiment_name", "run_uuid", "key"], out="position")
    return numbered.select(
        F.col("position").cast("long"), "experiment_name", "run_uuid", F.col("key").alias("parameter"), "value"
    )


def _missing_last_desc(value: str) -> list[Column]:
    missing = F.col(value).isNull() | F.isnan(value)
    return [missing.cast("int"), F.when(~missing, F.col(value)).desc()]


def search_runs(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, name: str,
                status: str | None = "FINISHED", key: str = "roc_auc") -> DataFrame:
    """Active runs of an experiment with a status, best first by the latest value of a key."""
    chosen = runs_of_experiment(experiments, runs, name).filter(F.col("lifecycle_stage") == "active")
    if status is not None:
        chosen = chosen.filter(F.col("status") == status)
    values = latest_metrics(metrics.filter(F.col("key") == key)).select(
        "run_uuid", F.col("value").alias("metric_value")
    )
    joined = chosen.join(values, "run_uuid", "left")
    order = [*_missing_last_desc("metric_value"), F.col("start_time").desc(), F.col("run_uuid")]
    numbered = row_numbers(joined, order=order, out="rank")
    return numbered.select(
        (F.col("rank") + 1).cast("int").alias("rank"), "run_uuid", "run_name", "status", "start_time", "metric_value"
    )


def best_run(runs: DataFrame, metrics: DataFrame, key: str = "roc_auc", group: str = "experiment_id") -> DataFrame:
    """Per group: the active run with the highest latest value; missing and NaN last,
    ties to the latest start_time, then the smallest run_uuid."""
    active = runs.filter(F.col("lifecycle_stage") == "active").select("run_uuid", group, "start_time")
    values = latest_metric(metrics, key)
    joined = active.join(values, "run_uuid", "left")
    missing = F.col("metric_value").isNull()
    rank_key = F.struct(
        missing.cast("int").alias("m"),
        F.when(~missing, -F.col("metric_value")).alias("v"),
        (-F.col("start_time")).alias("t"),
        F.col("run_uuid").alias("r"),
        F.col("metric_value").alias("value"),
    )
    return joined.groupBy(group).agg(F.min(rank_key).alias("__b")).select(
        group, F.col("__b.r").alias("run_uuid"), F.col("__b.value").alias("metric_value")
    )


def validate_runs(runs: DataFrame, metrics: DataFrame, threshold: float = 0.75, key: str = "roc_auc") -> DataFrame:
    """Per run: its latest roc_auc (NaN as null) and whether it is strictly above the gate."""
    values = latest_metric(metrics, key, "roc_auc")
    return runs.select("run_uuid").join(values, "run_uuid", "left").select(
        "run_uuid", "roc_auc", F.coalesce(F.col("roc_auc") > threshold, F.lit(False)).alias("passed")
    )


def search_run_summary(runs: DataFrame, tags: DataFrame, metrics: DataFrame, key: str = "mean_cv_auc") -> DataFrame:
    """Per parent run with trials: trial count, finished count and the best trial by a key."""
    trials = tags.filter(F.col("key") == "mlflow.parentRunId").select(
        F.col("run_uuid"), F.col("value").alias("parent_run_uuid")
    )
    info = runs.select("run_uuid", "status", "start_time")
    values = latest_metric(metrics, key)
    joined = trials.join(info, "run_uuid", "left").join(values, "run_uuid", "left")
    missing = F.col("metric_value").isNull()
    rank_key = F.struct(
        missing.cast("int").alias("m"),
        F.when(~missing, -F.col("metric_value")).alias("v"),
        F.col("start_time").alias("t"),
        F.col("run_uuid").alias("r"),
        F.col("metric_value").alias("value"),
    )
    # A trial missing from runs has no start time; it sorts after trials that have one.
    rank_key = rank_key.withField("t", F.coalesce(F.col("start_time"), F.lit(2**62).cast("long")))
    return joined.groupBy("parent_run_uuid").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        F.min(rank_key).alias("__b"),
    ).select(
        "parent_run_uuid", "n_trials", "n_finished",
        F.col("__b.r").alias("best_trial"), F.col("__b.value").alias("best_mean_cv_auc"),
    )


LOGGED_MODEL = T.ArrayType(T.StructType([
    T.StructField("artifact_path", T.StringType()),
    T.StructField("model_uuid", T.StringType()),
    T.StructField("utc_time_created", T.StringType()),
    T.StructField("flavors", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
]))


def logged_models(tags: DataFrame) -> DataFrame:
    """One row per logged-model record of each run's history tag; non-array values skipped."""
    hist = tags.filter(F.col("key") == "mlflow.log-model.history")
    is_array = F.try_parse_json("value")
    parsed = hist.filter(F.schema_of_variant(is_array).startswith("ARRAY")).select(
        "run_uuid", F.from_json("value", LOGGED_MODEL).alias("models")
    )
    exploded = parsed.select("run_uuid", F.posexplode("models").alias("position", "m"))
    return exploded.select(
        "run_uuid",
        F.col("position").cast("int"),
        F.col("m.artifact_path").alias("artifact_path"),
        F.col("m.model_uuid").alias("model_uuid"),
        F.to_utc_timestamp(F.try_to_timestamp(F.col("m.utc_time_created")), "UTC").alias("created_at"),
        F.col("m.flavors")["python_function"]["loader_module"].alias("loader_module"),
        F.array_sort(F.map_keys("m.flavors")).alias("flavors"),
    )


def close_stale_runs(experiments: DataFrame, runs: DataFrame, end_time: int,
                     names: Sequence[str] | None = None) -> DataFrame:
    """The next runs table: RUNNING runs of the chosen experiments become FINISHED at end_time."""
    ids = experiments if names is None else experiments.filter(F.col("name").isin(list(names)))
    chosen = ids.select("experiment_id", F.lit(True).alias("__chosen")).distinct()
    marked = runs.join(chosen, "experiment_id", "left")
    stale = F.coalesce(F.col("__chosen"), F.lit(False)) & (F.col("status") == "RUNNING")
    return marked.select(
        "run_uuid", "experiment_id", "run_name", "user_id",
        F.when(stale, F.lit("FINISHED")).otherwise(F.col("status")).alias("status"),
        "start_time",
        F.when(stale, F.lit(end_time).cast("long")).otherwise(F.col("end_time")).alias("end_time"),
        "artifact_uri", "lifecycle_stage",
    )


def ensure_experiments(experiments: DataFrame, names: Sequence[str], now_ms: int,
                       artifact_root: str = "mlflow-artifacts:") -> DataFrame:
    """The next experiments table: every existing row plus one new row per absent name.

    New ids continue above the largest existing id, in name order.
    """
    spark = experiments.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    missing = wanted.join(experiments.select("name"), "name", "left_anti")
    top_id = experiments.agg(F.coalesce(F.max("experiment_id"), F.lit(-1)).alias("top")).first()["top"]
    new = row_numbers(missing, order=["name"], out="__i").select(
        (F.lit(top_id) + 1 + F.col("__i")).cast("long").alias("experiment_id"),
        "name",
    ).select(
        "experiment_id", "name",
        F.concat(F.lit(artifact_root.rstrip("/") + "/"), F.col("experiment_id").cast("string")).alias("artifact_location"),
        F.lit("active").alias("lifecycle_stage"),
        F.lit(now_ms).cast("long").alias("creation_time"),
        F.lit(now_ms).cast("long").alias("last_update_time"),
    )
    return experiments.select(new.columns).unionByName(new)
