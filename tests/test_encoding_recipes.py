"""The one-hot recipes and the exported holdout, recomputed from the labelled customers with pandas."""

import numpy as np
import pytest

from tabflow.functions.vocabulary import LEVELS, NUMERIC_FEATURES, SCALED_NUMERICS, TEXT_FEATURES
from tabflow.plans import customers, models


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return customers.labelled_subscribers(spark, sf001).toPandas().set_index("customerID").sort_index()


def indicators(rows, first):
    """0/1 columns of every level from number ``first`` on."""
    return np.column_stack([(rows[c] == level).astype(float) for c in TEXT_FEATURES for level in LEVELS[c][first:]])


def scaled(values, train):
    deviation = values[train].std(axis=0)
    return (values - values[train].mean(axis=0)) / np.where(deviation == 0, 1, deviation)


def result(frame):
    got = frame.toPandas().set_index("customerID").sort_index()
    return got, np.array(got["features"].tolist(), dtype=float)


def test_drop_first_recipe(spark, sf001, labelled):
    got, values = result(customers.recipe_drop_first(spark, sf001))
    assert list(got.index) == list(labelled.index) and (got["churn"] == labelled["churn"]).all()
    train = (got["split"] == "train").to_numpy()
    assert (~train).sum() == -(-len(got) // 5)
    rows = labelled.fillna({"TotalCharges": labelled["TotalCharges"].mean()})
    numbers = rows[NUMERIC_FEATURES].to_numpy(dtype=float)
    at = [NUMERIC_FEATURES.index(c) for c in SCALED_NUMERICS]
    numbers[:, at] = scaled(numbers[:, at], train)
    np.testing.assert_allclose(values, np.column_stack([numbers, indicators(rows, 1)]), atol=1e-9)
    np.testing.assert_allclose(values[train][:, at].std(axis=0), 1)


def test_full_one_hot_recipe(spark, sf001, labelled):
    got, values = result(customers.recipe_full_onehot(spark, sf001))
    rows = labelled[labelled["TotalCharges"].notna()]
    assert list(got.index) == list(rows.index) and len(rows) < len(labelled)
    train = (got["split"] == "train").to_numpy()
    wide = np.column_stack([rows[NUMERIC_FEATURES].to_numpy(dtype=float), indicators(rows, 0)])
    np.testing.assert_allclose(values, scaled(wide, train), atol=1e-8)
    np.testing.assert_allclose(values[train].mean(axis=0), 0, atol=1e-9)


def test_exported_holdout_holds_the_test_rows_unscaled(spark, sf001, labelled):
    got, values = result(models.export_holdout(spark, sf001))
    split = {r.customerID for r in customers.train_test_split(spark, sf001).where("split = 'test'").collect()}
    assert set(got.index) == split
    rows = labelled.loc[got.index]
    wide = np.column_stack([rows[NUMERIC_FEATURES].to_numpy(dtype=float), indicators(rows, 0)])
    np.testing.assert_allclose(values, wide)
    assert (got["churn"] == rows["churn"]).all()
