"""Model jobs: train, evaluate, record, store, register, tune and score.

Every fitted model belongs to a run with an id of its own and is stored below the
session's storage root as ``models/<run_uuid>``; registry sources
``runs:/<run_uuid>/model`` resolve there, so training again never changes a model that is
registered already.  Jobs that need "the models of the training run" use the newest run
over the same rows and train only if there is none.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.vocabulary import NUMERIC_FEATURES
from tabflow.operators import evaluation as ev
from tabflow.operators import clean, features, lifecycle, sampling, training
from tabflow.plans import customers
from tabflow.plans.monitoring import log_metric_points
from tabflow.plans.runs import Run, log_runs, now_ms, recorded
from tabflow.session import job_dir, storage_root
from tabflow.sources.tables import change_table, current_table, latest_snapshot, publish, table_state, write_snapshot

#: The experiment that holds the baseline training runs.
TRAINING_EXPERIMENT = "churn_model_comparison"
MODEL_TYPES = {"logistic_regression": "LogisticRegression", "random_forest": "RandomForest", "xgboost": "XGBoost"}


def model_root(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/tabflow/models"


def split_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled current subscribers with the seeded train/test split column."""
    lab = customers.labelled_subscribers(spark, tables_dir)
    return sampling.train_test_split(lab, "customerID", 0.2, 42).checkpoint(eager=True)


def train_logistic(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on all labelled subscribers."""
    lab = customers.labelled_subscribers(spark, tables_dir)
    preset = training.Preset("logistic_regression", {"C": c, "max_iter": 1000, "tol": 1e-12}, "balanced")
    model = training.fit_model(lab, preset)
    clf = model.stages[-1]
    names = training.model_feature_names(model)
    rows = list(zip(names, [float(v) for v in clf.coefficients.toArray()])) + [("intercept", float(clf.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _train_and_score(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    split = split_frame(spark, tables_dir)
    model = training.fit_model(split.filter(F.col("split") == "train"), training.BASELINE_PRESETS[family])
    return training.positive_probability(model, split.filter(F.col("split") == "test"), ["customerID", "churn"])


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out churn probabilities of the class-balanced random forest."""
    return _train_and_score(spark, tables_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out churn probabilities of the gradient-boosted trees."""
    return _train_and_score(spark, tables_dir, "xgboost")


def cross_validate(spark: SparkSession, tables_dir: str, c: float = 1.0, k: int = 5) -> DataFrame:
    """Five-fold cross-validated AUC of a class-balanced logistic regression on the training rows."""
    train = split_frame(spark, tables_dir).filter(F.col("split") == "train").drop("split")
    folds = sampling.stratified_folds(train.select("customerID", "churn"), k=k)
    preset = training.Preset("logistic_regression", {"C": c, "max_iter": 1000}, "balanced")
    rows = training.cross_validate(train, folds, preset, k)
    return spark.createDataFrame(rows, "fold int, n_held_out bigint, roc_auc double")


@dataclass
class Training:
    """Models fitted on one held-out split: a run for each, and the test rows."""

    runs: list[Run]
    n_train: int
    n_test: int
    test: DataFrame


def _train(spark: SparkSession, tables_dir: str, labelled: DataFrame, families: Sequence[str], data: str) -> Training:
    """Fit the baseline classifiers on labelled rows and record each as a run of its own.

    Preprocessing is fitted on the training rows and shared by all families, which are
    fitted concurrently.  Each model is stored, and its result tables lie under the run's
    ``artifact_uri``.  ``data`` names the rows in the run's tags.
    """
    split = sampling.train_test_split(labelled, "customerID", 0.2, 42).checkpoint(eager=True)
    frame = training.training_frame(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    n_train, n_test = frame.rows.count(), test.count()
    correlations = customers.correlations(split).checkpoint(eager=True)

    def one(family: str) -> Run:
        preset, run = training.BASELINE_PRESETS[family], Run(TRAINING_EXPERIMENT, family)
        model = training.fit_classifier(frame, preset)
        model.write().save(f"{model_root(spark)}/{run.run_uuid}")
        scored = training.positive_probability(model, test, ["customerID", "churn"]).withColumnRenamed("churn", "label")
        scored = scored.withColumn("model", F.lit(family)).checkpoint(eager=True)
        metrics = ev.evaluate(scored, ["model"], small_groups=False).first()
        run.metrics = {key: metrics[key] for key in ("accuracy", "precision", "recall", "f1", "roc_auc")}
        weighting = {"class_weight": preset.weighting} if preset.weighting else {}
        run.params = {"model_type": MODEL_TYPES[family], **preset.params, **weighting}
        run.tags = {
            "model_type": MODEL_TYPES[family], "model_stage": "baseline", "model_family": family,
            "training_data": data, "n_train": str(n_train), "n_test": str(n_test),
        }
        run.artifact_uri = f"{job_dir(spark, 'artifacts', tables_dir)}/{run.run_uuid}"
        importance = training.feature_importance(model, training.model_feature_names(model))
        tables = {
            "feature_importance": spark.createDataFrame(importance, "feature string, importance double"),
            "confusion_matrix": ev.confusion_matrix(scored, ["model"]),
            "roc_curve": ev.roc_curve(scored, ["model"]),
            "correlation_matrix": correlations,
        }
        for name, table in tables.items():
            table.write.parquet(f"{run.artifact_uri}/{name}")
        run.end_time = now_ms()
        return run

    try:
        with ThreadPoolExecutor(max_workers=3) as pool:
            runs = list(pool.map(one, families))
    finally:
        frame.release()
    log_runs(spark, tables_dir, runs)
    return Training(runs, n_train, n_test, test)


def _train_current(spark: SparkSession, tables_dir: str, families: Sequence[str]) -> Training:
    """Train on the current subscribers and put each model into Production."""
    state = table_state(spark, tables_dir, "subscribers")
    trained = _train(spark, tables_dir, customers.labelled_subscribers(spark, tables_dir), families, state)
    _register(spark, tables_dir, trained.runs)
    return trained


def churn_training_run(spark: SparkSession, tables_dir: str, families: Sequence[str] = training.FAMILIES) -> DataFrame:
    """Train, evaluate, record, store and register the three baseline classifiers on one held-out split."""
    trained = _train_current(spark, tables_dir, families)
    rows = [(run.name, trained.n_train, trained.n_test, *run.metrics.values()) for run in trained.runs]
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, "
              "f1 double, roc_auc double",
    )


#: What the report of recorded runs shows of each run.
REPORTED = {
    "param": ["model_type", "max_iter", "class_weight", "n_estimators", "max_depth", "min_samples_split", "learning_rate"],
    "tag": ["model_type", "model_stage"],
    "metric": ["accuracy", "precision", "recall", "f1", "roc_auc"],
    "artifact": ["confusion_matrix", "feature_importance", "correlation_matrix", "roc_curve"],
}


def record_training_runs(spark: SparkSession, tables_dir: str, families: Sequence[str] = training.FAMILIES) -> DataFrame:
    """Train the baseline classifiers and read back what the tracking tables hold of the new runs.

    One row per (model, kind, key): params and tags as text, metrics and the row counts of
    the stored result tables as numbers.
    """
    ids = [run.run_uuid for run in _train_current(spark, tables_dir, families).runs]
    runs = recorded(spark, tables_dir, "runs").where(F.col("run_uuid").isin(ids))
    named = runs.select("run_uuid", F.col("run_name").alias("model"))

    def rows(kind: str, table: DataFrame, text: Column, number: Column) -> DataFrame:
        shown = table.where(F.col("key").isin(REPORTED[kind])).join(F.broadcast(named), "run_uuid")
        return shown.select("model", F.lit(kind).alias("kind"), "key", text.alias("text"), number.alias("number"))

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    out = rows("param", recorded(spark, tables_dir, "params"), F.col("value"), no_number)
    out = out.unionByName(rows("tag", recorded(spark, tables_dir, "tags"), F.col("value"), no_number))
    out = out.unionByName(rows("metric", recorded(spark, tables_dir, "metrics"), no_text, F.col("value")))
    for run in runs.collect():
        for name in REPORTED["artifact"]:
            size = spark.read.parquet(f"{run.artifact_uri}/{name}").agg(F.count(F.lit(1)).cast("double").alias("value"))
            stored = size.select(F.lit(run.run_uuid).alias("run_uuid"), F.lit(name).alias("key"), "value")
            out = out.unionByName(rows("artifact", stored, no_text, F.col("value")))
    return out


def retrain_and_promote(spark: SparkSession, tables_dir: str, cutoff: str = "2026-07-01 00:00:00 UTC",
                        threshold: float = 0.75, families: Sequence[str] = training.FAMILIES) -> DataFrame:
    """Train on the extracts before ``cutoff``, then on all, and promote each model that passes the gate.

    A model passes when its test ROC AUC is above ``threshold``: it replaces its name's
    Production version.  One row per (model, training), read after both: the version's
    stage, and its ROC AUC measured again with the stored model.
    """
    raw = customers.raw_subscribers(spark, tables_dir)
    state = table_state(spark, tables_dir, "subscribers")
    storage_root(spark)
    trainings = []
    for number, rows in enumerate((raw.where(F.col("extracted_at") < F.lit(cutoff).cast("timestamp")), raw), 1):
        labelled = clean.current_customers(rows).checkpoint(eager=True).where(F.col("churn").isNotNull())
        trained = _train(spark, tables_dir, labelled, families, f"{state} retraining {number}")
        passed = {run.run_uuid for run in trained.runs if (run.metrics["roc_auc"] or 0) > threshold}
        _register(spark, tables_dir, trained.runs, passed)
        trainings.append((number, trained, passed))
    ids = [run.run_uuid for _, trained, _ in trainings for run in trained.runs]
    versions = {v.run_id: v for v in current_table(spark, tables_dir, "model_versions").where(F.col("run_id").isin(ids)).collect()}
    out = []
    for number, trained, passed in trainings:
        for run in trained.runs:
            version = versions[run.run_uuid]
            scored = training.positive_probability(load_registered(spark, version.source), trained.test, ["churn"])
            again = ev.roc_auc(scored.withColumn("model", F.lit(run.name)), ["model"], label="churn").first()
            out.append((run.name, number, version.version, trained.n_train, trained.n_test, run.metrics["roc_auc"],
                        run.run_uuid in passed, version.current_stage, again.roc_auc))
    return spark.createDataFrame(
        out, "model string, training int, version int, n_train bigint, n_test bigint, roc_auc double, passed boolean, "
             "current_stage string, roc_auc_reloaded double",
    )


def _register(spark: SparkSession, tables_dir: str, runs: Sequence[Run], passed: Collection[str] | None = None) -> None:
    """Register each run's model as a new version of ``run.name``.

    Versions of the runs in ``passed`` (default: all) go to Production in place of earlier
    ones; the others are archived.
    """
    now = now_ms()
    rows = [(run.name, run.run_uuid, run.start_time, passed is None or run.run_uuid in passed) for run in runs]
    requests = spark.createDataFrame(rows, "name string, run_uuid string, start_time bigint, passed boolean")

    def change(versions: DataFrame) -> DataFrame:
        registered = lifecycle.register_versions(versions, requests, now).checkpoint(eager=True)
        new = registered.join(requests.select(F.col("run_uuid").alias("run_id"), "passed"), "run_id")
        return lifecycle.promote(registered, new.select("name", "version", "passed"), now)

    change_table(spark, tables_dir, "model_versions", change)


def newest_training_runs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Run id by model family of the newest training run over the table as it is now."""
    tags = recorded(spark, tables_dir, "tags")
    state = table_state(spark, tables_dir, "subscribers")
    same_data = tags.where((F.col("key") == "training_data") & (F.col("value") == state)).select("run_uuid")
    family = tags.where("key = 'model_family'").select("run_uuid", F.col("value").alias("family"))
    runs = recorded(spark, tables_dir, "runs").join(same_data, "run_uuid").join(family, "run_uuid")
    newest = runs.groupBy("family").agg(F.max_by("run_uuid", F.struct("start_time", "run_uuid")).alias("run_uuid"))
    return {r["family"]: r["run_uuid"] for r in newest.collect()}


def trained_models(spark: SparkSession, tables_dir: str, families: Sequence[str] = training.FAMILIES) -> dict[str, PipelineModel]:
    """The baseline pipelines trained on the table as it is now (trained if absent)."""
    runs = newest_training_runs(spark, tables_dir)
    missing = [f for f in families if f not in runs]
    if missing:
        _train_current(spark, tables_dir, missing)
        runs = newest_training_runs(spark, tables_dir)
    return {f: PipelineModel.load(f"{model_root(spark)}/{runs[f]}") for f in families}


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each trained model ranked by importance (ties by name)."""
    rows = []
    for family, model in trained_models(spark, tables_dir).items():
        ranked = sorted(training.feature_importance(model, training.model_feature_names(model)),
                        key=lambda t: (-t[1], t[0]))
        rows += [(family, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def top_features(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most important features of each trained model."""
    return feature_importance(spark, tables_dir).filter(F.col("rank") <= k).select(
        "model", "rank", "feature", "importance"
    )


def load_registered(spark: SparkSession, source: str) -> PipelineModel:
    """Load a registered model by its source; ``runs:/<run>/model`` resolves to the model store."""
    if source.startswith("runs:/") and source.endswith("/model"):
        rid = source[len("runs:/"):-len("/model")]
        return PipelineModel.load(f"{model_root(spark)}/{rid}")
    return PipelineModel.load(source)


def batch_score_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current subscriber with each Production model; decide churn or stay.

    The scored table is written as a new snapshot.  Each Production version is loaded once.  A model that fails to load gives its
    rows with a null probability and the error; if none loads the job fails.
    """
    trained_models(spark, tables_dir)
    champions = lifecycle.resolve_version(current_table(spark, tables_dir, "model_versions"), "Production").collect()
    cur = customers.current_subscribers(spark, tables_dir)
    parts, loaded = [], 0
    for ch in champions:
        try:
            model = load_registered(spark, ch["source"])
            scored = training.positive_probability(model, cur, ["customerID"]).withColumn("error", F.lit(None).cast("string"))
            loaded += 1
        except Exception as exc:
            message = f"{type(exc).__name__}: {str(exc).splitlines()[0][:200]}"
            scored = cur.select("customerID", F.lit(None).cast("double").alias("probability"), F.lit(message).alias("error"))
        parts.append(scored.select(
            "customerID", F.lit(ch["name"]).alias("model_name"), F.lit(ch["version"]).cast("int").alias("model_version"),
            "probability", "error",
        ))
    if not loaded:
        raise RuntimeError("no Production model could be loaded")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    d = ev.decide("probability")
    scored = out.select(
        "customerID", "model_name", "model_version", "probability",
        d["prediction"].alias("prediction"), d["label"].alias("label"), d["percent"].alias("percent"), "error",
    )
    return publish(scored, tables_dir, "scored_subscribers")


def holdout_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "holdout", tables_dir)


def export_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the one-hot encoded test split and read it back in a separate read."""
    split = split_frame(spark, tables_dir)
    test = split.filter(F.col("split") == "test")
    encoded = test.select(
        "customerID", "churn", features.feature_array(NUMERIC_FEATURES, null_as_nan=True).alias("features")
    )
    path = write_snapshot(encoded, holdout_dir(spark, tables_dir))
    return spark.read.parquet(path)


def holdout_monitoring_job(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression",
                           size: int = 100) -> DataFrame:
    """Score the saved holdout with a name's Production model in batches of 100 customers.

    Appends one metric-log line per batch and logs the batch metrics with a
    monitoring_ prefix to the monitoring run.
    """
    from tabflow.operators import monitoring as mon
    from tabflow.sources.metric_log import write_lines

    snap = latest_snapshot(spark, holdout_dir(spark, tables_dir))
    holdout = spark.read.parquet(snap) if snap else export_holdout(spark, tables_dir)
    trained_models(spark, tables_dir, [f for f in training.FAMILIES if f == model_name])
    champion = lifecycle.resolve_version(current_table(spark, tables_dir, "model_versions"), "Production").filter(
        F.col("name") == model_name).collect()
    if not champion:
        raise RuntimeError(f"no Production version of {model_name}")
    model = load_registered(spark, champion[0]["source"])
    rows = holdout.select("customerID", F.col("churn").alias("label")).join(
        customers.current_subscribers(spark, tables_dir).drop("churn"), "customerID")
    scored = training.positive_probability(model, rows, ["customerID", "label"]).withColumn(
        "model_name", F.lit(model_name)).withColumn("model_version", F.lit(champion[0]["version"]))
    batches = ev.batch_metrics(scored, ["model_name", "model_version"], ["customerID"], "customerID", size)
    now = F.current_timestamp()
    stamped = batches.withColumn("last_at", now)
    stamped = stamped.checkpoint(eager=True)  # one time for the log and the points
    write_lines(mon.metric_log_lines(stamped), job_dir(spark, "metric_log", tables_dir))
    log_metric_points(spark, tables_dir, stamped)
    return batches.select("batch_id", "n", "roc_auc", "precision", "recall", "f1")


def _training_rows(spark: SparkSession, tables_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Training rows of the held-out split, and their folds."""
    train = split_frame(spark, tables_dir).filter(F.col("split") == "train").drop("split")
    return train, sampling.stratified_folds(train.select("customerID", "churn"), k=k).checkpoint(eager=True)


def grid_search_tuning(spark: SparkSession, tables_dir: str, grids: dict | None = None, k: int = 5,
                       parallelism: int = 4) -> DataFrame:
    """Cross-validate every grid point of each family, mark each family's best and refit it.

    One row per (model, params): params as JSON with sorted keys, the mean
    cross-validated AUC, and is_best for exactly one row per model (ties to the
    first point in grid order).  Each point is recorded as a run below its family's
    search run.  The best is refitted on all training rows, stored under the search run
    and registered as a new model version.
    """
    train, folds = _training_rows(spark, tables_dir, k)
    rows, runs, registered = [], [], []
    with training.Folds(train, folds, k, parallelism) as encoded:
        for family, grid in (grids or training.GRIDS).items():
            weighting = training.BASELINE_PRESETS[family].weighting
            search = Run("churn_grid_search", f"{family}_grid_search")
            results = training.tune(encoded, family, training.grid_points(grid), weighting)
            best = max(range(len(results)), key=lambda i: (results[i][1], -i))
            for i, (params, auc) in enumerate(results):
                rows.append((family, training.params_json(params), float(auc), i == best))
                runs.append(Run(search.experiment, f"{family}_{i}", params, {"mean_cv_auc": auc}, parent=search.run_uuid))
            search.params, search.metrics = results[best][0], {"mean_cv_auc": results[best][1]}
            model = training.fit_model(train, training.Preset(family, search.params, weighting))
            model.write().save(f"{model_root(spark)}/{search.run_uuid}")
            search.end_time = now_ms()
            runs.append(search)
            registered.append(replace(search, name=family))
    log_runs(spark, tables_dir, runs)
    _register(spark, tables_dir, registered)
    return spark.createDataFrame(rows, "model string, params string, mean_cv_auc double, is_best boolean")


def tpe_search_tuning(spark: SparkSession, tables_dir: str, max_evals: int = 50, k: int = 5,
                      spaces: dict | None = None, seed: int = 42, batch: int = 1, parallelism: int = 4) -> DataFrame:
    """Guided search of each family's space; one row per trial with its parameters and loss.

    With a ``batch`` above one, weak trials end after a few of the ``k`` folds; ``folds`` tells
    how many each one got, and only trials that got all of them can be the best.  Each trial is
    recorded as a run below its family's search run.
    """
    train, folds = _training_rows(spark, tables_dir, k)
    rows, runs = [], []
    with training.Folds(train, folds, k, parallelism) as encoded:
        for family, space in (spaces or training.SPACES).items():
            weighting = training.BASELINE_PRESETS[family].weighting
            search = Run(f"hyperopt_{family}", f"{family}_search")
            trials = training.guided_search(encoded, family, space, weighting, max_evals, seed=seed, batch=batch)
            best = min(range(len(trials)), key=lambda i: (-trials[i].folds, trials[i].loss, i))
            for i, trial in enumerate(trials):
                rows.append((family, i, training.params_json(trial.params), -trial.loss, trial.loss, trial.folds, i == best))
                metrics = {"mean_cv_auc": -trial.loss, "loss": trial.loss, "folds": trial.folds}
                runs.append(Run(search.experiment, f"trial_{i}", trial.params, metrics, parent=search.run_uuid))
            search.params, search.metrics = trials[best].params, {"mean_cv_auc": -trials[best].loss}
            search.end_time = now_ms()
            runs.append(search)
    log_runs(spark, tables_dir, runs)
    return spark.createDataFrame(
        rows, "model string, trial int, params string, mean_cv_auc double, loss double, folds int, is_best boolean")


#: Grids and spaces of smaller models, for searches over all three families that take minutes.
SMALL_GRIDS = {
    "logistic_regression": {"C": [0.1, 1, 10]},
    "random_forest": {"n_estimators": [20, 40], "max_depth": [5, 10], "min_samples_leaf": [1, 2]},
    "xgboost": {"n_estimators": [10, 20], "max_depth": [3, 6], "learning_rate": [0.1, 0.3]},
}
SMALL_SPACES = {
    "logistic_regression": training.SPACES["logistic_regression"],
    "random_forest": {**training.SPACES["random_forest"], "n_estimators": ("choice", [10, 20, 40]), "max_depth": ("choice", [5, 7, 10])},
    "xgboost": {**training.SPACES["xgboost"], "n_estimators": ("choice", [5, 10, 20]), "max_depth": ("choice", [3, 4, 5])},
}


def staged_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid search over 19 points of smaller models: each family's scores and its best point."""
    return grid_search_tuning(spark, tables_dir, SMALL_GRIDS, parallelism=8)


def racing_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The guided search over smaller models: 16 trials for each family, racing eight at a time."""
    return tpe_search_tuning(spark, tables_dir, max_evals=16, spaces=SMALL_SPACES, batch=8, parallelism=8)
