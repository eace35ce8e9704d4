"""Model invariants: exact logistic optimum, held-out quality, save and load."""


import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabflow.operators import training
from tabflow.plans import customers, models


def newton_logistic(x, y, w, c):
    """Minimise sum w * logloss + |b|^2 / (2c), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.full(d + 1, 1.0 / c)
    pen[-1] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen * beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_logistic_coefficients_equal_newton_solution(spark, sf0001):
    out = {r.feature: r.coefficient for r in models.train_logistic(spark, sf0001).collect()}
    lab = customers.labelled_subscribers(spark, sf0001)
    prep = training.fit_preprocessing(lab)
    stages = prep.stages()
    df = stages[1].transform(stages[0].transform(training.with_weights(lab, "balanced")))
    rows = df.select(vector_to_array("features").alias("x"), "churn", "weight").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.churn for r in rows], dtype=float)
    w = np.array([r.weight for r in rows])
    beta = newton_logistic(x, y, w, 1.0)
    names = prep.feature_names() + ["intercept"]
    assert len(out) == 31
    for name, b in zip(names, beta):
        assert out[name] == pytest.approx(b, rel=1e-4, abs=1e-6), name


@pytest.mark.parametrize("family", ["logistic_regression", "random_forest"])
def test_held_out_quality_and_round_trip(spark, sf001, family, tmp_path):
    split = models.split_frame(spark, sf001)
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    preset = training.BASELINE_PRESETS[family]
    if family == "random_forest":
        preset = training.Preset(family, {**preset.params, "n_estimators": 30}, preset.weighting)
    model = training.fit_model(train, preset)
    scored = training.positive_probability(model, test, ["customerID", "churn"])
    from tabflow.operators.evaluation import roc_auc

    auc = roc_auc(scored.withColumnRenamed("churn", "label").withColumn("g", F.lit(1)), ["g"]).first().roc_auc
    assert auc >= 0.75
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    path = str(tmp_path / family)
    model.write().overwrite().save(path)
    again = training.positive_probability(PipelineModel.load(path), test, ["customerID", "churn"])
    a = {r.customerID: r.probability for r in scored.collect()}
    b = {r.customerID: r.probability for r in again.collect()}
    assert a == b


def test_split_has_exact_test_size(spark, sf001):
    import math

    split = models.split_frame(spark, sf001)
    n = split.count()
    assert split.filter("split = 'test'").count() == math.ceil(0.2 * n)


def test_tasks_of_a_fit_do_not_grow_with_the_rows(spark):
    df = spark.range(100).selectExpr("cast(id as string) as customerID")
    assert training.sized_for_fitting(df, 2_000_000).rdd.getNumPartitions() <= 12
