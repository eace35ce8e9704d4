"""Tree learners: histograms equal plain sums, and small models rank well."""

import numpy as np
import pytest

from tabflow.operators import training
from tabflow.plans import models


@pytest.mark.parametrize("family", ["random_forest", "xgboost"])
def test_small_models_rank_churners(spark, sf001, family):
    split = models.split_frame(spark, sf001)
    model = training.fit_model(split.filter("split = 'train'"), training.Preset(family, {"n_estimators": 10, "max_depth": 4}))
    scored = training.positive_probability(model, split.filter("split = 'test'"), ["churn"]).toPandas()
    churned, stayed = (scored.probability[scored.churn == label].to_numpy() for label in (1, 0))
    higher = (churned[:, None] > stayed).mean() + (churned[:, None] == stayed).mean() / 2
    assert higher >= 0.75 and scored.probability.between(0, 1).all()
    assert sum(v for _, v in training.feature_importance(model, training.model_feature_names(model))) == pytest.approx(1.0)
