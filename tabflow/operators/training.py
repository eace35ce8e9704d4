"""Training, tuning and scoring with MLlib.

A trained model is a ``PipelineModel`` of three stages: a ``SQLTransformer`` that
holds the fitted preprocessing (imputation mean, scaling statistics and one-hot
indicators) as literals, a ``VectorAssembler`` and the classifier.  Saved and
loaded as one unit, it scores raw current-subscriber rows with the preprocessing
it was trained with.

Fits are distributed MLlib jobs; only statistics, vocabularies and model
parameters reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.vocabulary import LEVELS, NUMERIC_FEATURES, SCALED_NUMERICS, TEXT_FEATURES
from tabflow.operators import clean, features, trees
from tabflow.operators.evaluation import roc_auc

FAMILIES = ["logistic_regression", "random_forest", "xgboost"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v)) + "D"


@dataclass
class Preprocessing:
    """Fitted preprocessing: fill values, scaling statistics and the one-hot layout."""

    fill: dict[str, float | None] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    drop_first: bool = True

    def feature_names(self) -> list[str]:
        return NUMERIC_FEATURES + [n for n, _ in features.indicator_columns(drop_first=self.drop_first)]

    def statement(self) -> str:
        """SQL over ``__THIS__`` that adds one double column per feature, named f0, f1, ..."""
        exprs = []
        for c in NUMERIC_FEATURES:
            x = f"CAST({_q(c)} AS DOUBLE)"
            if c in self.fill:
                x = f"coalesce({x}, {_lit(self.fill[c])})"
            if c in self.mean:
                x = f"(({x} - {_lit(self.mean[c])}) / {_lit(self.scale[c])})"
            exprs.append(x)
        for c in TEXT_FEATURES:
            levels = LEVELS[c][1:] if self.drop_first else LEVELS[c]
            for level in levels:
                exprs.append(f"coalesce(CAST({_q(c)} = {_lit(level)} AS DOUBLE), 0.0D)")
        cols = ", ".join(f"{e} AS f{i}" for i, e in enumerate(exprs))
        return f"SELECT *, {cols} FROM __THIS__"

    def stages(self) -> list:
        n = len(self.feature_names())
        return [
            SQLTransformer(statement=self.statement()),
            VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol="features", handleInvalid="keep"),
        ]


def fit_preprocessing(train: DataFrame, drop_first: bool = True) -> Preprocessing:
    """Fill TotalCharges with its training mean and scale the three numerics on the training rows."""
    means = clean.column_means(train, ["TotalCharges"])
    filled = clean.impute_with_values(train, means)
    stats = features.fit_scaler(filled, SCALED_NUMERICS)
    return Preprocessing(fill=means, mean=stats.mean, scale=stats.scale, drop_first=drop_first)


@dataclass
class Preset:
    """One family's parameters in the library's own terms."""

    family: str
    params: dict = field(default_factory=dict)
    weighting: str | None = None

    def estimator(self, weight_sum: float | None = None) -> LogisticRegression | GBTClassifier:
        """The MLlib learner of the linear family, and of the boosted one over weighted rows."""
        p = self.params
        kwargs = {"featuresCol": "features", "labelCol": "label"}
        if self.weighting:
            kwargs["weightCol"] = "weight"
        if self.family == "logistic_regression":
            c = float(p.get("C", 1.0))
            return LogisticRegression(
                maxIter=int(p.get("max_iter", 1000)), regParam=1.0 / (c * (weight_sum or 1.0)),
                elasticNetParam=0.0, standardization=False, tol=float(p.get("tol", 1e-10)), **kwargs,
            )
        if self.family == "xgboost":
            sample = float(p.get("colsample_bytree", 1.0))
            return GBTClassifier(
                maxIter=int(p.get("n_estimators", 100)), maxDepth=int(p.get("max_depth", 6)),
                stepSize=float(p.get("learning_rate", 0.1)), subsamplingRate=float(p.get("subsample", 1.0)),
                featureSubsetStrategy="all" if sample >= 1.0 else str(sample),
                minInstancesPerNode=int(p.get("min_child_weight", 1)), seed=int(p.get("seed", 42)), **kwargs,
            )
        raise ValueError(f"unknown model family: {self.family}")

    def fit_boosted(self, data: trees.Binned) -> GBTClassificationModel:
        """Fit the boosted trees on rows of equal weight."""
        p = self.params
        return trees.fit_boosted(
            data, int(p.get("n_estimators", 100)), int(p.get("max_depth", 6)), int(p.get("min_child_weight", 1)),
            float(p.get("learning_rate", 0.1)), float(p.get("subsample", 1.0)), float(p.get("colsample_bytree", 1.0)),
            int(p.get("seed", 42)))

    def fit_forest(self, data: trees.Binned, weights: Sequence[float]) -> RandomForestClassificationModel:
        """Fit the random forest; ``weights`` are those of the two classes."""
        p = self.params
        depth, leaf, split = p.get("max_depth"), int(p.get("min_samples_leaf", 1)), int(p.get("min_samples_split", 2))
        return trees.fit_forest(data, int(p.get("n_estimators", 100)), 30 if depth is None else int(depth),
                                max(leaf, -(-split // 2)), weights, int(p.get("seed", 42)))


# Baseline presets of the three families (all seeded with 42).
BASELINE_PRESETS = {
    "logistic_regression": Preset("logistic_regression", {"C": 1.0, "max_iter": 1000}, "balanced"),
    "random_forest": Preset(
        "random_forest", {"n_estimators": 200, "max_depth": 10, "min_samples_split": 5}, "balanced"
    ),
    "xgboost": Preset("xgboost", {"n_estimators": 200, "max_depth": 6, "learning_rate": 0.1}, None),
}


def with_weights(df: DataFrame, weighting: str | None) -> DataFrame:
    if weighting == "balanced":
        return features.balanced_weights(df, "churn", "weight")
    if weighting == "positive":
        return features.positive_weight(df, "churn", "weight")
    return df.withColumn("weight", F.lit(1.0))


def sized_for_fitting(df: DataFrame, rows: int, rows_per_partition: int = 50_000, key: str = "customerID",
                      most: int = 12) -> DataFrame:
    """Lay rows out by a hash of ``key``, sorted.

    A partition has about ``rows_per_partition`` rows, and more where that would take over
    ``most`` partitions, up to a million rows each.

    Iterative learners run one Spark job per pass (per round and tree level for
    boosting), and every job schedules one task per partition, so a small training
    set left in hundreds of shuffle partitions spends its time scheduling.  Sampling
    within learners follows partitions and their order; both depend on the rows alone
    here, so the same rows give the same model on any cluster.
    """
    parts = min(-(-rows // rows_per_partition), max(most, -(-rows // 1_000_000)))
    return df.repartition(max(1, parts), key).sortWithinPartitions(key)


@dataclass
class TrainingFrame:
    """Encoded training rows (customerID, churn, label, features), kept in memory, and their encoding.

    Every model fitted on the same rows shares one frame; ``release`` frees it.
    """

    stages: list
    rows: DataFrame
    _binned: trees.Binned | None = None
    _weighted: dict[str | None, tuple[DataFrame, dict[int, float], float | None]] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    def weighted(self, weighting: str | None) -> tuple[DataFrame, dict[int, float], float | None]:
        """The rows with their weights, the weight of each class and the sum of all, found at the first call."""
        with self._lock:
            if weighting not in self._weighted:
                data = with_weights(self.rows, weighting)
                found = data.groupBy("label").agg(F.max("weight").alias("weight"), F.sum("weight").alias("total")).collect()
                totals = [r.total for r in found if r.total is not None]
                self._weighted[weighting] = data, {int(r.label): r.weight for r in found}, sum(totals) if totals else None
            return self._weighted[weighting]

    def binned(self) -> trees.Binned:
        """The rows as tree learners take them, made at the first call."""
        with self._lock:
            if self._binned is None:
                self._binned = trees.binned(self.rows, len(self.stages[1].getInputCols()))
                self._binned.blocks.count()  # fits that start together would each cut the rows otherwise
            return self._binned

    def release(self) -> None:
        self.rows.unpersist()
        if self._binned is not None:
            self._binned.blocks.unpersist()


def training_frame(train: DataFrame) -> TrainingFrame:
    """Fit the preprocessing on labelled rows and encode them once."""
    table, assembler = fit_preprocessing(train).stages()
    data = sized_for_fitting(train, train.count())
    encoded = assembler.transform(table.transform(data))
    rows = encoded.select("customerID", "churn", F.col("churn").cast("double").alias("label"), "features")
    return TrainingFrame([table, assembler], rows.cache())


def fit_classifier(frame: TrainingFrame, preset: Preset) -> PipelineModel:
    """Fit one classifier on encoded rows; return it with the preprocessing before it."""
    if preset.family == "xgboost" and not preset.weighting:
        classifier = preset.fit_boosted(frame.binned())
    else:
        data, weights, weight_sum = frame.weighted(preset.weighting)
        if preset.family == "random_forest":
            classifier = preset.fit_forest(frame.binned(), [weights.get(label) or 1.0 for label in (0, 1)])
        else:
            classifier = preset.estimator(weight_sum).fit(data)
    return PipelineModel([*frame.stages, classifier])


def fit_model(train: DataFrame, preset: Preset) -> PipelineModel:
    """Fit preprocessing and the classifier on labelled rows; return the whole pipeline."""
    frame = training_frame(train)
    try:
        return fit_classifier(frame, preset)
    finally:
        frame.release()


def positive_probability(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score rows: their ``keep`` columns and the probability of class 1."""
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def feature_importance(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Tree importances, or absolute coefficients for a linear model."""
    clf = model.stages[-1]
    if hasattr(clf, "featureImportances"):
        values = clf.featureImportances.toArray().tolist()
    elif hasattr(clf, "coefficients"):
        values = [abs(v) for v in clf.coefficients.toArray().tolist()]
    else:
        return []
    return list(zip(names, [float(v) for v in values]))


def model_feature_names(model: PipelineModel) -> list[str]:
    """Feature names of a pipeline built by :func:`fit_model` (from its assembler width)."""
    width = len(model.stages[1].getInputCols())
    drop_first = width == len(NUMERIC_FEATURES) + len(features.indicator_columns(drop_first=True))
    return Preprocessing(drop_first=drop_first).feature_names()


class Folds:
    """Cross-validation folds, each encoded once for all the parameter sets tried on them.

    Preprocessing is fitted per fold on its training rows.  Use as a context manager: the
    encoded folds are kept in memory until it ends.
    """

    def __init__(self, train: DataFrame, folds: DataFrame, k: int = 5, parallelism: int = 4) -> None:
        self.parallelism = parallelism
        # Every fit and score reads these rows, so they lie in as few partitions as fits take.
        dealt = train.join(folds.select("customerID", "fold"), "customerID")
        self.rows = train.count()
        self.data = sized_for_fitting(dealt, self.rows).cache()
        self.frames = [training_frame(self.data.filter(F.col("fold") != fold)) for fold in range(k)]
        self.held = [self.data.filter(F.col("fold") == fold) for fold in range(k)]

    def __enter__(self) -> Folds:
        return self

    def __exit__(self, *_: object) -> None:
        for frame in self.frames:
            frame.release()
        self.data.unpersist()

    def scores(self, fold: int, preset: Preset, trees: Sequence[int | None] = (None,)) -> list[float | None]:
        """Exact held-out ROC AUC of one fit on a fold, for each number of its first trees."""
        model = fit_classifier(self.frames[fold], preset)
        parts = [
            positive_probability(with_first_trees(model, n), self.held[fold], ["customerID", "churn"]).withColumn("part", F.lit(i))
            for i, n in enumerate(trees)
        ]
        scored = reduce(DataFrame.union, parts).withColumnRenamed("churn", "label")
        most = -(-self.rows * len(trees) // len(self.frames))  # scores
        found = {r["part"]: r["roc_auc"] for r in roc_auc(scored, ["part"], num_partitions=max(1, -(-most // 50_000))).collect()}
        return [found.get(i) for i in range(len(trees))]

    def run(self, work: Callable, tasks: Sequence[tuple]) -> list:
        """``work`` for each task, several at a time; each fit is itself a distributed job."""
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            return list(pool.map(lambda task: work(*task), tasks))

    def evaluate(self, preset: Preset) -> list[tuple[int, int, float | None]]:
        """Per fold: (fold, held-out rows, exact held-out ROC AUC)."""
        numbers = range(len(self.frames))
        aucs = self.run(self.scores, [(fold, preset) for fold in numbers])
        return [(fold, self.held[fold].count(), aucs[fold][0]) for fold in numbers]


def mean_score(aucs: Sequence[float | None]) -> float:
    """Mean AUC over the folds that have both classes; NaN if none has."""
    known = [auc for auc in aucs if auc is not None]
    return sum(known) / len(known) if known else float("nan")


def with_first_trees(model: PipelineModel, count: int | None) -> PipelineModel:
    """The pipeline with only the first ``count`` trees of its boosted model or forest.

    Boosting adds trees one after another, so its first trees are the model that fewer rounds
    would give.  A forest's trees do not depend on each other, so any of them are a forest too.
    """
    last = model.stages[-1]
    if count is None or not hasattr(last, "trees") or count >= len(last.trees):
        return model
    chosen = [tree._java_obj for tree in last.trees[:count]]
    kind = chosen[0].getClass().getName()
    trees = JavaWrapper._new_java_array(chosen, _java_class(kind))
    if isinstance(last, GBTClassificationModel):
        more = [JavaWrapper._new_java_array(last.treeWeights[:count], _java_class("double"))]
    else:
        more = [last.numFeatures, last.numClasses]
    java = JavaWrapper._new_java_obj(last._java_obj.getClass().getName(), last.uid, trees, *more)
    return PipelineModel([*model.stages[:-1], type(last)(java)])


def _java_class(name: str):
    found = SparkSession.active().sparkContext._gateway.jvm
    for part in name.split("."):
        found = getattr(found, part)
    return found


def cross_validate(train: DataFrame, folds: DataFrame, preset: Preset, k: int = 5,
                   parallelism: int = 4) -> list[tuple[int, int, float | None]]:
    """Per fold: (fold, held-out rows, exact held-out ROC AUC), refitting everything per fold."""
    with Folds(train, folds, k, parallelism) as encoded:
        return encoded.evaluate(preset)


def grid_points(grid: dict[str, Sequence]) -> list[dict]:
    """All combinations of a parameter grid, in a fixed order."""
    points = [{}]
    for key in sorted(grid):
        points = [{**p, key: v} for p in points for v in grid[key]]
    return points


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def tune(folds: Folds, family: str, points: Sequence[dict], weighting: str | None) -> list[tuple[dict, float]]:
    """Mean cross-validated AUC of each parameter point.

    Points that differ only in their number of trees share one fit per fold: the largest
    model is fitted, and the others are its first trees.
    """
    shared: dict[str, list[int]] = {}
    for i, point in enumerate(points):
        shared.setdefault(params_json({k: v for k, v in point.items() if k != "n_estimators"}), []).append(i)
    tasks, places = [], []
    for members in shared.values():
        largest = max((points[i] for i in members), key=lambda p: p.get("n_estimators", 0))
        for fold in range(len(folds.frames)):
            tasks.append((fold, Preset(family, largest, weighting), [points[i].get("n_estimators") for i in members]))
            places.append(members)
    aucs: list[list[float | None]] = [[] for _ in points]
    for members, found in zip(places, folds.run(folds.scores, tasks)):
        for i, auc in zip(members, found):
            aucs[i].append(auc)
    return [(point, mean_score(found)) for point, found in zip(points, aucs)]


# Parameter grids of the three families (the solver axis of the linear model has no
# MLlib counterpart and is dropped; None means unlimited depth).
GRIDS = {
    "logistic_regression": {"C": [0.1, 1, 10]},
    "random_forest": {
        "n_estimators": [100, 200], "max_depth": [10, 20, None], "min_samples_split": [2, 5],
        "min_samples_leaf": [1, 2],
    },
    "xgboost": {
        "n_estimators": [100, 200], "max_depth": [3, 6, 9], "learning_rate": [0.01, 0.1],
        "subsample": [0.8, 1.0], "colsample_bytree": [0.8, 1.0],
    },
}

# Search spaces of the guided search: ("choice", values), ("loguniform", low, high),
# ("uniform", low, high) or ("quniform", low, high, step).
SPACES = {
    "logistic_regression": {"C": ("loguniform", 0.001, 10.0), "max_iter": ("choice", [500, 1000, 1500, 2000])},
    "random_forest": {
        "n_estimators": ("choice", [100, 200, 300, 400, 500]), "max_depth": ("choice", [5, 7, 10, 15, 20]),
        "min_samples_split": ("quniform", 2, 20, 1), "min_samples_leaf": ("choice", [1, 2, 4, 8]),
    },
    "xgboost": {
        "n_estimators": ("choice", [100, 200, 300, 400, 500]), "max_depth": ("choice", [3, 4, 5, 6, 7, 8]),
        "learning_rate": ("loguniform", 0.01, 0.3), "subsample": ("uniform", 0.6, 1.0),
        "colsample_bytree": ("uniform", 0.6, 1.0), "min_child_weight": ("quniform", 1, 7, 1),
    },
}


def _draw(spec, rng):
    import math

    kind = spec[0]
    if kind == "choice":
        return spec[1][rng.randrange(len(spec[1]))]
    if kind == "uniform":
        return rng.uniform(spec[1], spec[2])
    if kind == "loguniform":
        return math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
    if kind == "quniform":
        low, high, step = spec[1], spec[2], spec[3]
        return int(round(rng.uniform(low, high) / step) * step)
    raise ValueError(kind)


def _density(value, spec, observed: list, bandwidth: float = 0.25) -> float:
    """Parzen density of ``value`` under the observed values of one dimension."""
    import math

    if spec[0] == "choice":
        counts = sum(1 for v in observed if v == value)
        return (counts + 1.0) / (len(observed) + len(spec[1]))
    to_axis = (lambda v: math.log(v)) if spec[0] == "loguniform" else (lambda v: float(v))
    low, high = to_axis(spec[1]), to_axis(spec[2])
    width = max(high - low, 1e-12) * bandwidth
    x = to_axis(value)
    points = [to_axis(v) for v in observed] + [(low + high) / 2.0]
    return sum(math.exp(-0.5 * ((x - p) / width) ** 2) for p in points) / (len(points) * width)


def guided_candidates(space: dict, trials: list[tuple[dict, tuple[int, float]]], rng, n_candidates: int = 24,
                      gamma: float = 0.25) -> dict:
    """Next point of a tree-structured Parzen search: the candidate with the best
    good/bad density ratio, candidates drawn around the good trials."""
    ranked = sorted(trials, key=lambda t: t[1])
    n_good = max(1, int(gamma * len(ranked)))
    good = [p for p, _ in ranked[:n_good]]
    bad = [p for p, _ in ranked[n_good:]] or good
    best, best_score = None, None
    for _ in range(n_candidates):
        base = good[rng.randrange(len(good))]
        cand = {k: (base[k] if rng.random() < 0.5 else _draw(spec, rng)) for k, spec in space.items()}
        score = 1.0
        for k, spec in space.items():
            score *= _density(cand[k], spec, [g[k] for g in good]) / _density(cand[k], spec, [b[k] for b in bad])
        if best_score is None or score > best_score:
            best, best_score = cand, score
    return best


@dataclass
class Trial:
    """One tried point: its loss (negative mean AUC) and the number of folds it was tried on."""

    params: dict
    loss: float
    folds: int


def guided_search(folds: Folds, family: str, space: dict, weighting: str | None, max_evals: int = 50,
                  n_startup: int = 10, seed: int = 42, batch: int = 1) -> list[Trial]:
    """Up to ``max_evals`` trials; the first ``n_startup`` are random, later ones are
    proposed from the losses of earlier trials.

    Trials are proposed ``batch`` at a time and race each other by successive halving: all are
    tried on one fold, the better half of them on a second one, the better half of those on two
    more, and so on until the folds are used up.  A batch of one is tried on every fold.
    """
    import random

    rng = random.Random(seed)
    trials: list[Trial] = []
    while len(trials) < max_evals:
        size = min(batch, max_evals - len(trials))
        if len(trials) < n_startup:
            points = [{key: _draw(spec, rng) for key, spec in space.items()} for _ in range(size)]
        else:
            # Folds differ in difficulty, so trials that got further come before those that did not.
            tried = [(t.params, (-t.folds, t.loss)) for t in trials]
            points = [guided_candidates(space, tried, rng) for _ in range(size)]
        trials += _race(folds, [Preset(family, point, weighting) for point in points])
    return trials


def _race(folds: Folds, presets: Sequence[Preset]) -> list[Trial]:
    aucs: list[list[float | None]] = [[] for _ in presets]

    def loss(i: int) -> float:
        mean = mean_score(aucs[i])
        return float("inf") if mean != mean else -mean

    running, done, total = list(range(len(presets))), 0, len(folds.frames)
    while done < total:
        upto = min(total, max(1, 2 * done)) if len(running) > 1 else total
        tasks = [(fold, presets[i]) for i in running for fold in range(done, upto)]
        found = folds.run(folds.scores, tasks)
        for (_, preset), auc in zip(tasks, found):
            aucs[next(i for i in running if presets[i] is preset)] += auc
        running, done = sorted(running, key=lambda i: (loss(i), i))[: -(-len(running) // 2)], upto
    return [Trial(preset.params, loss(i), len(aucs[i])) for i, preset in enumerate(presets)]
