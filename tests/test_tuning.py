"""Grid and guided search on small presets: shapes, best rows and reproducibility."""

import json

import pytest

from tabflow.operators import training
from tabflow.operators.evaluation import roc_auc
from tabflow.plans import models


def test_grid_search_marks_one_best_per_family(spark, sf0001):
    grids = {"logistic_regression": {"C": [0.1, 1.0, 10.0]}}
    out = models.grid_search_tuning(spark, sf0001, grids=grids, k=3).collect()
    assert len(out) == 3
    assert sum(r.is_best for r in out) == 1
    best = max(out, key=lambda r: r.mean_cv_auc)
    assert best.is_best and 0.0 <= best.mean_cv_auc <= 1.0
    assert {json.loads(r.params)["C"] for r in out} == {0.1, 1.0, 10.0}


def test_guided_search_is_reproducible(spark, sf0001):
    spaces = {"logistic_regression": training.SPACES["logistic_regression"]}
    a = models.tpe_search_tuning(spark, sf0001, max_evals=4, k=2, spaces=spaces).collect()
    b = models.tpe_search_tuning(spark, sf0001, max_evals=4, k=2, spaces=spaces).collect()
    assert [r.params for r in a] == [r.params for r in b]
    assert len(a) == 4 and sum(r.is_best for r in a) == 1


def test_grid_points_cover_the_grid():
    assert len(training.grid_points(training.GRIDS["random_forest"])) == 24
    assert len(training.grid_points(training.GRIDS["xgboost"])) == 48
    assert len(training.grid_points(training.GRIDS["logistic_regression"])) == 3


@pytest.mark.parametrize("family, params", [("random_forest", {"max_depth": 4}), ("xgboost", {"max_depth": 3})])
def test_first_trees_equal_a_smaller_fit(spark, sf0001, family, params):
    frame = training.training_frame(models.split_frame(spark, sf0001))
    large, small = (training.fit_classifier(frame, training.Preset(family, {**params, "n_estimators": n})) for n in (6, 3))
    first = training.with_first_trees(large, 3)
    assert len(first.stages[-1].trees) == 3

    def scores(model):
        return sorted(tuple(r) for r in training.positive_probability(model, models.split_frame(spark, sf0001), ["customerID"]).collect())

    if family == "xgboost":
        assert [s[1] for s in scores(first)] == pytest.approx([s[1] for s in scores(small)])
    assert scores(first) != scores(large)
    frame.release()


def test_small_folds_lie_in_one_partition(spark, sf0001):
    train, folds = models._training_rows(spark, sf0001, 3)
    with training.Folds(train, folds.repartition(7), 3) as encoded:
        assert [held.rdd.getNumPartitions() for held in encoded.held] == [1, 1, 1]
        assert sum(held.count() for held in encoded.held) == train.count()


def test_roc_auc_is_the_same_in_any_number_of_partitions(spark):
    scores = [(i % 2, int(i % 7 < 3), (i * 37 % 101) / 101) for i in range(400)]
    scored = spark.createDataFrame(scores, "part int, label int, probability double")
    one, many = (sorted(roc_auc(scored, ["part"], num_partitions=n).collect()) for n in (1, 5))
    assert one == many and len(one) == 2
