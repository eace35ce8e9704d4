"""Boundary cases of the column-level and aggregate operators, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabflow.functions.columns import flag_label, map_label, parse_decimal
from tabflow.operators import evaluation as ev
from tabflow.operators import features, sampling


def test_parse_decimal_accepts_only_plain_numbers(spark):
    df = spark.createDataFrame([(" ",), (" 1.5 ",), ("1e3",), ("1d",), ("1_0",), ("NaN",), ("1,234.5",), (None,),
                                (".5",), ("-2",)], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [None, 1.5, 1000.0, None, None, None, None, None, 0.5, -2.0]


def test_label_maps(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), (None,)], "c string")
    rows = df.select(map_label("c").alias("m"), flag_label("c").alias("f")).collect()
    assert [r.m for r in rows] == [1, 0, None, None]
    assert [r.f for r in rows] == [1, 0, 0, 0]


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(float(i), 3.0) for i in range(1, 7)], "x double, k double")
    stats = features.fit_scaler(df, ["x", "k"])
    assert math.isclose(stats.scale["x"], 1.707825127659933, rel_tol=1e-12)
    assert stats.scale["k"] == 1.0
    out = features.apply_scaler(df, stats).collect()
    assert all(r.k == 0.0 for r in out)


def test_one_hot_unseen_level_is_all_zero(spark):
    df = spark.createDataFrame([("Fibre",), (None,), ("DSL",)], "InternetService string")
    vocab = {"InternetService": ["DSL", "Fiber optic", "No"]}
    rows = df.select(features.feature_array([], vocab).alias("f")).collect()
    assert [r.f for r in rows] == [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [1.0, 0.0, 0.0]]


def test_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "churn int")
    bal = sorted(r.weight for r in features.balanced_weights(df).collect())
    assert bal == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2.0])
    pos = sorted(r.weight for r in features.positive_weight(df).collect())
    assert pos == pytest.approx([1.0, 1.0, 1.0, 3.0])


def test_split_size_and_independence_of_partitioning(spark):
    df = spark.createDataFrame([(f"c{i:02d}",) for i in range(11)], "customerID string")
    a = sampling.train_test_split(df, test_size=0.2, seed=42)
    b = sampling.train_test_split(df.repartition(5).orderBy(F.rand(7)), test_size=0.2, seed=42)
    ta = sorted(r.customerID for r in a.filter("split = 'test'").collect())
    tb = sorted(r.customerID for r in b.filter("split = 'test'").collect())
    assert len(ta) == 3 and ta == tb


def test_folds_are_balanced_per_class(spark):
    df = spark.createDataFrame([(f"c{i}", i % 3 == 0 and 1 or 0) for i in range(103)], "customerID string, churn int")
    folds = sampling.stratified_folds(df).groupBy("churn", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r.churn == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_bootstrap_exact_size_and_repeatable(spark):
    df = spark.createDataFrame([(f"c{i}",) for i in range(37)], "customerID string")
    a = sampling.bootstrap_sample(df, n=250, seed=42)
    b = sampling.bootstrap_sample(df.repartition(3), n=250, seed=42)
    ra = sorted((r.sample_id, r.customerID) for r in a.collect())
    assert len(ra) == 250 and [s for s, _ in ra] == list(range(250))
    assert ra == sorted((r.sample_id, r.customerID) for r in b.collect())


def test_bootstrap_draws_equal_places_in_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 5)  # about 30 rows in each bucket
    df = spark.range(1000).select(F.concat(F.lit("c"), "id").alias("customerID"))
    ordered = [r[0] for r in df.orderBy(sampling.seeded_hash(7, "customerID"), "customerID").collect()]
    place = F.floor(sampling.unit_hash(7, F.lit("draw"), F.col("id")) * 1000).cast("long")
    want = {r[0]: ordered[r[1]] for r in spark.range(300).select("id", place).collect()}
    got = sampling.bootstrap_sample(df, n=300, seed=7).collect()
    assert len(got) == 300 and {r.sample_id: r.customerID for r in got} == want
    with pytest.raises(ValueError):
        sampling.bootstrap_sample(df.limit(0))


def test_jitter_noise_scale(spark):
    df = spark.range(4000).select(F.col("id").alias("sample_id"), F.lit(0.0).alias("x"))
    out = sampling.jitter(df, {"x": 10.0}).agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).first()
    assert abs(out.m) < 0.01 * 10.0 * 10
    assert abs(out.s - 1.0) < 0.1


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "g string, label int, probability double")


def test_auc_ties_and_single_class(spark):
    ties = _labelled(spark, [("a", 1, 0.5), ("a", 0, 0.5), ("a", 1, 0.5), ("b", 1, 0.3), ("b", 1, 0.9)])
    got = {r.g: r.roc_auc for r in ev.roc_auc(ties, ["g"]).collect()}
    assert got == {"a": 0.5, "b": None}


def test_auc_matches_pair_count(spark):
    import random

    rnd = random.Random(3)
    rows = [("m", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    pos = [p for _, l, p in rows if l == 1]
    neg = [p for _, l, p in rows if l == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    df = _labelled(spark, rows)
    assert ev.roc_auc(df, ["g"]).first().roc_auc == pytest.approx(brute, abs=1e-12)
    assert ev.approx_roc_auc(df, ["g"]).first().roc_auc_approx == pytest.approx(brute, abs=0.01)


def test_rates_are_zero_without_predicted_positives(spark):
    df = _labelled(spark, [("m", 1, 0.1), ("m", 0, 0.2)])
    r = ev.evaluate(df, ["g"]).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_decide_threshold(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (None,), (float("nan"),)], "p double")
    d = ev.decide("p")
    rows = df.select(d["prediction"], d["label"], d["percent"]).collect()
    assert tuple(rows[0]) == (1, "Likely to Churn", 50.0)
    assert rows[1][0] == 0 and rows[2][0] is None and rows[3][0] is None


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0)], "a double, b double, k double")
    cells = {(r.col_a, r.col_b): r.corr for r in ev.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert len(cells) == 9 and cells[("a", "a")] == 1.0 and cells[("a", "k")] is None
    assert cells[("a", "b")] == pytest.approx(cells[("b", "a")]) and 0.99 < cells[("a", "b")] <= 1.0


def test_batches_keep_the_short_last_one(spark):
    df = spark.range(250).select(F.lit("m").alias("g"), F.col("id").alias("t"))
    sizes = sorted(r["count"] for r in ev.batch_numbers(df, ["g"], ["t"]).groupBy("batch_id").count().collect())
    assert sizes == [50, 100, 100]


def _series(spark, values):
    base = dt.datetime(2026, 1, 1)
    rows = [("log", i, "s", base + dt.timedelta(minutes=i), v, v, v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "log_path string, line_no bigint, series string, logged_at timestamp_ntz, roc_auc double, "
              "precision double, recall double, f1 double")


def test_correlation_of_a_small_spread_around_a_large_mean(spark):
    rows = [(1e7 + i / 100, 5.0 * i, 0.1, None if i % 3 else 1e7 - i / 100) for i in range(101)]
    df = spark.createDataFrame(rows, "a double, b double, same double, some double")
    cells = {(r.col_a, r.col_b): r.corr for r in ev.correlation_matrix(df, ["a", "b", "same", "some"]).collect()}
    assert cells["a", "a"] == 1.0 and abs(cells["a", "b"] - 1.0) < 1e-6 and abs(cells["some", "a"] + 1.0) < 1e-6
    assert cells["same", "same"] is None and cells["a", "same"] is None
