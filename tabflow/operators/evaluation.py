"""Evaluation of binary classifiers: counts, exact ROC AUC, ROC curve, correlation.

Every metric takes grouping columns, so one implementation serves models,
versions, folds and batches.  Predictions are first reduced to one row per
(group, score) with positive and negative counts; the ROC work then runs on that
table, whose size is bounded by the number of distinct scores, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import safe_ratio
from tabflow.operators.ranks import row_numbers, running_sums
from tabflow.session import storage_root

_DEC = "decimal(38,0)"


def outcome_labels(outcomes: DataFrame, key: str = "customer_id") -> DataFrame:
    """One label per customer: the latest observation that reads yes or no.

    Labels are trimmed and case-folded; other answers and nulls are ignored.  At
    equal latest times a yes wins.
    """
    answer = F.lower(F.trim("churned"))
    label = F.when(answer == "yes", 1).when(answer == "no", 0)
    return (
        outcomes.select(key, "observed_at", label.alias("label"))
        .filter(F.col("label").isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("observed_at", "label")).alias("__l"))
        .select(key, F.col("__l.label").cast("int").alias("label"))
    )


def labelled_predictions(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predictions with a usable probability, one per prediction_id, joined to labels.

    The join is many predictions to one label per customer.  A customer scored very
    often makes a skewed key.  The labels are checkpointed first: adaptive execution
    splits a skewed side only if neither side brings its partitioning from below.
    """
    preds = (
        predictions.dropDuplicates(["prediction_id"])
        .filter(F.col("probability").isNotNull() & ~F.isnan("probability"))
    )
    storage_root(outcomes.sparkSession)
    return preds.join(outcome_labels(outcomes).checkpoint(), on="customer_id", how="inner")


def decide(probability: Column | str, threshold: float = 0.5) -> dict[str, Column]:
    """Class 1 at probability >= threshold; display label and percent. Null or NaN gives nulls."""
    p = F.col(probability) if isinstance(probability, str) else probability
    usable = p.isNotNull() & ~F.isnan(p)
    pred = F.when(usable, (p >= threshold).cast("int"))
    return {
        "prediction": pred,
        "label": F.when(pred == 1, "Likely to Churn").when(pred == 0, "Likely to Stay"),
        "percent": F.when(usable, p * 100.0),
    }


def classification_counts(df: DataFrame, group: Sequence[str], label: str = "label",
                          score: str = "probability", threshold: float = 0.5) -> DataFrame:
    """n, n_pos, tp, fp, fn, tn per group, class 1 at score >= threshold."""
    pos = F.col(label) == 1
    hit = F.col(score) >= threshold
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("n_pos"),
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    )


def rates(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> dict[str, Column]:
    """Accuracy, precision, recall and F1 from counts; 0 where undefined."""
    t, f, n_, tn_ = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    return {
        "accuracy": safe_ratio(t + tn_, t + f + n_ + tn_),
        "precision": safe_ratio(t, t + f),
        "recall": safe_ratio(t, t + n_),
        "f1": safe_ratio(F.lit(2) * t, F.lit(2) * t + f + n_),
    }


def score_counts(df: DataFrame, group: Sequence[str], label: str = "label",
                 score: str = "probability") -> DataFrame:
    """One row per (group, score): positives and negatives at that score."""
    return df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability",
            small_groups: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; null when a class is absent.

    AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N).  The sum is
    kept as an exact decimal so the value does not depend on partitioning.  With
    ``small_groups`` (for example 100-row batches) the running count uses a plain
    window per group; otherwise it is the distributed running sum, in ``num_partitions``
    (default: the session's number of shuffle partitions).
    """
    counts = score_counts(df, group, label, score)
    if small_groups:
        w = Window.partitionBy(*group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
        below = counts.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    else:
        below = running_sums(counts, order=[score], values=["neg"], group=group, num_partitions=num_partitions)
    pairs = F.col("pos").cast(_DEC) * (F.lit(2) * F.col("neg_before") + F.col("neg")).cast(_DEC)
    agg = below.groupBy(*group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(pairs).alias("__num")
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("__num").cast("double")
        / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*group, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("roc_auc"))


def evaluate(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability",
             threshold: float = 0.5, small_groups: bool = False) -> DataFrame:
    """n, n_pos, accuracy, precision, recall, f1 and roc_auc per group."""
    counts = classification_counts(df, group, label, score, threshold)
    auc = roc_auc(df, group, label, score, small_groups).select(*group, "roc_auc")
    return counts.join(auc, on=list(group), how="left").select(
        *group, "n", "n_pos", *[v.alias(k) for k, v in rates().items()], "roc_auc"
    )


def confusion_matrix(df: DataFrame, group: Sequence[str], label: str = "label",
                     score: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Four rows per group, (actual, predicted) in {0, 1}^2, empty cells counted as 0."""
    counts = classification_counts(df, group, label, score, threshold)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return counts.select(*group, F.inline(cells)).select(
        *group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long")
    )


def roc_curve(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """ROC points per group over all distinct scores, descending, from (0, 0) to (1, 1).

    Interior points whose fpr and tpr steps from the previous point equal those to
    the next point are dropped; the ends stay.  Neighbouring points are found by an
    equi-join on (group, point), not by a window over the whole group.
    """
    counts = score_counts(df, group, label, score)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).filter(
        (F.col("P") > 0) & (F.col("N") > 0)
    )
    desc = running_sums(counts, order=[F.col(score).desc()], values=["pos", "neg"], group=group)
    numbered = row_numbers(desc, order=[F.col(score).desc()], group=group, out="__i")
    pts = numbered.join(totals, on=list(group), how="inner").select(
        *group,
        (F.col("__i") + 1).alias("point"),
        F.col(score).alias("threshold"),
        ((F.col("neg_before") + F.col("neg")) / F.col("N")).alias("fpr"),
        ((F.col("pos_before") + F.col("pos")) / F.col("P")).alias("tpr"),
        (F.col("neg_before") + F.col("neg")).alias("__cn"),
        (F.col("pos_before") + F.col("pos")).alias("__cp"),
    )
    origin = totals.select(
        *group, F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), F.lit(0).cast("long").alias("__cn"),
        F.lit(0).cast("long").alias("__cp"),
    )
    full = pts.unionByName(origin)
    prev = full.select(*group, (F.col("point") + 1).alias("point"), F.col("__cn").alias("__pn"),
                       F.col("__cp").alias("__pp"))
    nxt = full.select(*group, (F.col("point") - 1).alias("point"), F.col("__cn").alias("__nn"),
                      F.col("__cp").alias("__np"))
    keys = [*group, "point"]
    linked = full.join(prev, on=keys, how="left").join(nxt, on=keys, how="left")
    # Steps are compared on the exact counts, so the test is free of rounding.
    collinear = (
        F.col("__pn").isNotNull() & F.col("__nn").isNotNull()
        & ((F.col("__cn") - F.col("__pn")) == (F.col("__nn") - F.col("__cn")))
        & ((F.col("__cp") - F.col("__pp")) == (F.col("__np") - F.col("__cp")))
    )
    kept = linked.filter(~collinear).select(*group, "point", "threshold", "fpr", "tpr")
    renum = row_numbers(kept, order=["point"], group=group, out="__k")
    return renum.select(*group, F.col("__k").cast("int").alias("point"), "threshold", "fpr", "tpr")


def approx_roc_auc(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability",
                   bins: int = 10_000) -> DataFrame:
    """ROC AUC from a fixed-size summary: scores in [0, 1] cut into ``bins`` equal bins.

    Each group is reduced to at most ``bins`` rows of (bin, pos, neg) by one
    aggregation with a map-side step; rows in one bin count as ties.  The error is
    at most half the share of (positive, negative) pairs that share a bin.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    summary = df.groupBy(*group, b.alias("__bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.partitionBy(*group).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    below = summary.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    pairs = F.col("pos").cast(_DEC) * (F.lit(2) * F.col("neg_before") + F.col("neg")).cast(_DEC)
    agg = below.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(pairs).alias("__num"),
    ).filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    return agg.select(
        *group, "n_pos", "n_neg",
        (F.col("__num").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg"))).alias("roc_auc_approx"),
    )


def batch_numbers(df: DataFrame, group: Sequence[str], order: Sequence[str], size: int = 100,
                  out: str = "batch_id") -> DataFrame:
    """Cut each group, in ``order``, into consecutive batches of ``size`` rows from 0."""
    numbered = row_numbers(df, order=list(order), group=group, out="__rn")
    return numbered.withColumn(out, F.floor(F.col("__rn") / size).cast("long")).drop("__rn")


def batch_metrics(df: DataFrame, group: Sequence[str], order: Sequence[str], time_col: str,
                  size: int = 100, label: str = "label", score: str = "probability",
                  threshold: float = 0.5) -> DataFrame:
    """Metrics per consecutive batch of ``size`` rows: n, time span, AUC, precision, recall, F1."""
    batched = batch_numbers(df, group, order, size)
    keys = [*group, "batch_id"]
    counts = classification_counts(batched, keys, label, score, threshold)
    span = batched.groupBy(*keys).agg(F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"))
    auc = roc_auc(batched, keys, label, score, small_groups=True).select(*keys, "roc_auc")
    r = rates()
    return (
        counts.join(span, on=keys).join(auc, on=keys, how="left")
        .select(*keys, "n", "first_at", "last_at", "roc_auc", r["precision"].alias("precision"),
                r["recall"].alias("recall"), r["f1"].alias("f1"))
    )


_MOMENTS = "a string, b string, n double, sa double, sb double, saa double, sbb double, sab double"


def _partial_moments(columns: list[str], centre: list[float]):
    """Per Arrow batch: pairwise-complete counts and sums of values less ``centre``, for every pair a <= b."""
    import numpy as np
    import pandas as pd

    k = len(columns)
    upper = [(i, j) for i in range(k) for j in range(i, k)]

    def run(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan) - centre
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n = m.T @ m
            s = x0.T @ m
            ss = (x0 * x0).T @ m
            sxy = x0.T @ x0
            yield pd.DataFrame({
                "a": [columns[i] for i, _ in upper], "b": [columns[j] for _, j in upper],
                "n": [n[i, j] for i, j in upper], "sa": [s[i, j] for i, j in upper],
                "sb": [s[j, i] for i, j in upper], "saa": [ss[i, j] for i, j in upper],
                "sbb": [ss[j, i] for i, j in upper], "sab": [sxy[i, j] for i, j in upper],
            })

    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    A first pass finds the column means, which are taken off before anything is multiplied, so
    a column whose spread is small next to its mean keeps its digits.
    Each task reduces its rows to pairwise-complete counts and sums (matrix
    products over a presence mask, in NumPy inside ``mapInPandas``), so the shuffle
    carries one small row per column pair and task; one aggregation adds them up.
    Null when fewer than two rows or a column is constant there; the diagonal is
    exactly 1 otherwise.
    """
    cols = list(columns)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    present = [F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in cols]
    centre = [m if m is not None and isfinite(m) else 0.0 for m in data.agg(*present).first()] if cols else []
    sums = data.mapInPandas(_partial_moments(cols, centre), _MOMENTS).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]
    )
    n = F.col("n")
    vx = n * F.col("saa") - F.col("sa") * F.col("sa")
    vy = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))
    )
    # A variance computed from sums can come out a few ulps above 0 for a constant
    # column; a relative floor treats such a column as constant.
    tiny = F.lit(1e-12)
    constant_a = vx <= tiny * n * F.col("saa")
    constant_b = vy <= tiny * n * F.col("sbb")
    corr = sums.select(
        "a", "b", F.when((n >= 2) & ~constant_a & ~constant_b & (vx > 0) & (vy > 0), value).alias("corr")
    )
    pairs = [(a, cols[j]) for i, a in enumerate(cols) for j in range(i, len(cols))]
    names = df.sparkSession.createDataFrame(pairs, "a string, b string")
    full = names.join(corr, ["a", "b"], "left")
    return full.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "corr").unionByName(
        full.filter(F.col("a") != F.col("b")).select(F.col("b").alias("col_a"), F.col("a").alias("col_b"), "corr")
    )
