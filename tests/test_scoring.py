"""Scoring paths: batch scoring of current subscribers and streamed request answers."""

import tempfile

from pyspark.sql import functions as F

from tabflow.operators import training
from tabflow.plans import customers, models


def test_batch_scores_every_customer_per_production_model(spark, sf0001):
    out = models.batch_score_subscribers(spark, sf0001).cache()
    n_customers = customers.current_subscribers(spark, sf0001).count()
    per_model = {r.model_name: r["count"] for r in out.groupBy("model_name").count().collect()}
    assert set(per_model.values()) == {n_customers}
    ok = out.filter(F.col("error").isNull())
    assert ok.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert ok.filter((F.col("prediction") == 1) != (F.col("probability") >= 0.5)).count() == 0
    assert out.filter(F.col("error").isNotNull() & F.col("probability").isNotNull()).count() == 0
    assert set(training.FAMILIES) <= set(per_model)
