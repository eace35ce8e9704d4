"""Jobs over customer extracts: ingest, profile, clean, encode, split and sample.

Each job is a function of (spark, tables_dir) that reads the stored tables and
returns a DataFrame; jobs that keep state write it below the session's storage
root (see :mod:`tabflow.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import flag_label, map_label, nan_to_null, parse_decimal
from tabflow.functions.vocabulary import (
    INTERACTION_KEEP, NUMERIC_FEATURES, SCALED_NUMERICS, TEXT_FEATURES,
)
from tabflow.operators import clean, features, sampling
from tabflow.operators.evaluation import correlation_matrix as _correlation
from tabflow.session import job_dir, storage_root, tune_optimizer
from tabflow.sources.schemas import SUBSCRIBERS
from tabflow.sources.tables import latest_snapshot, read_customer_csv, read_table, write_snapshot


def raw_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_optimizer(spark)
    return read_table(spark, tables_dir, "subscribers")


def current_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest valid snapshot, cleaned.

    The result is materialised with a reliable checkpoint: it is the table every
    later step reads, it survives a lost executor, and it keeps the wide
    validation expressions out of the plans built on top of it.
    """
    storage_root(spark)
    return clean.current_customers(raw_subscribers(spark, tables_dir)).checkpoint(eager=True)


def labelled_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_subscribers(spark, tables_dir).filter(F.col("churn").isNotNull())


def upsert_current(spark: SparkSession, store: str, valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Merge new extracts into the stored current table and quarantine; return the new table.

    Both stores move by snapshots.  The merge is a union with the previous snapshot
    reduced to the newest row per customer, and the quarantine is a set union, so
    repeating a run (for example after a failure) writes the same content again.
    """
    current_dir, quarantine_dir = f"{store}/current", f"{store}/quarantine"
    prev_current = latest_snapshot(spark, current_dir)
    prev_quarantine = latest_snapshot(spark, quarantine_dir)
    merged = valid
    if prev_current:
        merged = spark.read.parquet(prev_current).select(valid.columns).unionByName(valid)
    bad = invalid
    if prev_quarantine:
        bad = spark.read.parquet(prev_quarantine).select(invalid.columns).unionByName(invalid)
    write_snapshot(bad.distinct(), quarantine_dir)
    path = write_snapshot(clean.latest_per_customer(merged), current_dir)
    return spark.read.parquet(path)


def ingest_subscribers(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validate raw extracts, quarantine bad rows and upsert the latest valid snapshot per customer."""
    raw = raw_subscribers(spark, tables_dir)
    checked = clean.validate_customers(raw)
    valid = clean.normalise_customers(checked.filter(F.size("reasons") == 0).drop("reasons"))
    invalid = checked.filter(F.size("reasons") > 0)
    return upsert_current(spark, store or job_dir(spark, "subscribers", tables_dir), valid, invalid)


def import_customer_csv(spark: SparkSession, files: str, store: str | None = None) -> DataFrame:
    """Load customer extracts delivered as CSV ``files`` into a typed table and return it.

    Malformed records go to ``<store>/quarantine`` with their file name and raw text.
    """
    store = store or job_dir(spark, "customer_files", files)
    storage_root(spark)
    records = read_customer_csv(spark, files).checkpoint(eager=True)
    broken = F.col("malformed").isNotNull()
    write_snapshot(records.where(broken).select("file", F.col("malformed").alias("record")), f"{store}/quarantine")
    path = write_snapshot(records.where(~broken).select(SUBSCRIBERS.fieldNames()), f"{store}/customers")
    return spark.read.schema(SUBSCRIBERS).parquet(path)


def profile_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts, distinct customers and the five smallest customer ids."""
    return clean.profile(raw_subscribers(spark, tables_dir), "customerID")


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table's columns by kind: text, numeric or other."""
    return clean.select_by_type(raw_subscribers(spark, tables_dir))


def coerce_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalCharges text parsed to a double per row; unparsable text becomes null."""
    return raw_subscribers(spark, tables_dir).select(
        "customerID", "extracted_at", "TotalCharges", parse_decimal("TotalCharges").alias("total_charges")
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no missing value once TotalCharges is parsed."""
    df = raw_subscribers(spark, tables_dir)
    return clean.drop_incomplete(clean.coerce_numeric(df, "TotalCharges")).select(df.columns)


def impute_total_from_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unparsable TotalCharges filled with MonthlyCharges * tenure."""
    df = clean.coerce_numeric(raw_subscribers(spark, tables_dir), "TotalCharges", "total_charges")
    out = clean.impute_with_product(df, "total_charges", "MonthlyCharges", "tenure", flag="imputed")
    return out.select("customerID", "extracted_at", "total_charges", "imputed")


def impute_mean_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unparsable TotalCharges filled with the mean of the parsed values."""
    df = clean.coerce_numeric(raw_subscribers(spark, tables_dir), "TotalCharges", "total_charges")
    means = clean.column_means(df, ["total_charges"])
    out = clean.impute_with_values(df, means, flag="imputed")
    return out.select("customerID", "extracted_at", "total_charges", "imputed")


def map_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn text to 1 (Yes) and 0 (No), anything else null."""
    return raw_subscribers(spark, tables_dir).select(
        "customerID", "extracted_at", "Churn", map_label("Churn").alias("churn_flag")
    )


def flag_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn text to 1 for Yes and 0 for anything else."""
    return raw_subscribers(spark, tables_dir).select(
        "customerID", "extracted_at", "Churn", flag_label("Churn").alias("churn_flag")
    )


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text feature coded 0..k-1 in sorted order of the values present."""
    cur = current_subscribers(spark, tables_dir).cache()
    vocab = features.fit_vocabulary(cur, TEXT_FEATURES)
    return features.label_encode(cur, vocab).select("customerID", *TEXT_FEATURES)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tenure, MonthlyCharges and TotalCharges scaled to mean 0 and population deviation 1."""
    cur = current_subscribers(spark, tables_dir).cache()
    stats = features.fit_scaler(cur, SCALED_NUMERICS)
    return features.apply_scaler(cur, stats).select("customerID", *SCALED_NUMERICS)


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected inputs plus the six degree-2 products of the three numerics."""
    cur = current_subscribers(spark, tables_dir)
    return cur.select("customerID", *INTERACTION_KEEP, *[c.alias(n) for n, c in features.products(SCALED_NUMERICS)])


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights that give both classes equal total weight."""
    lab = labelled_subscribers(spark, tables_dir).cache()
    return features.balanced_weights(lab).select("customerID", "churn", "weight")


def positive_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives weighted by negatives / positives, negatives by 1."""
    lab = labelled_subscribers(spark, tables_dir).cache()
    return features.positive_weight(lab).select("customerID", "churn", "weight")


def ordinal_frame(cur: DataFrame) -> DataFrame:
    """TotalCharges imputed by product and text features coded, before scaling."""
    imputed = clean.impute_with_product(cur, "TotalCharges", "MonthlyCharges", "tenure")
    vocab = features.fit_vocabulary(imputed, TEXT_FEATURES)
    return features.label_encode(imputed, vocab)


def recipe_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal recipe: impute by product, code text features, scale the three numerics."""
    coded = ordinal_frame(current_subscribers(spark, tables_dir)).cache()
    stats = features.fit_scaler(coded, SCALED_NUMERICS)
    return features.apply_scaler(coded, stats).select(
        "customerID", "SeniorCitizen", *TEXT_FEATURES, *SCALED_NUMERICS, "churn"
    )


def split_labelled(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return sampling.train_test_split(labelled_subscribers(spark, tables_dir).cache(), "customerID", test_size, seed)


def drop_first_frame(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Drop-first recipe on labelled rows: mean-impute, split, scale on train, 30 features."""
    means = clean.column_means(labelled, ["TotalCharges"])
    imputed = clean.impute_with_values(labelled, means)
    split = sampling.train_test_split(imputed, "customerID", test_size, seed).cache()
    stats = features.fit_scaler(split.filter(F.col("split") == "train"), SCALED_NUMERICS)
    scaled = features.apply_scaler(split, stats)
    return scaled.select(
        "customerID", "split", "churn",
        features.feature_array(NUMERIC_FEATURES, drop_first=True).alias("features"),
    )


def recipe_drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-first recipe over the labelled current subscribers."""
    return drop_first_frame(labelled_subscribers(spark, tables_dir).cache())


def full_onehot_frame(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Full one-hot recipe: complete rows, split, 45 columns each scaled on the train rows."""
    complete = labelled.filter(F.col("TotalCharges").isNotNull())
    split = sampling.train_test_split(complete, "customerID", test_size, seed)
    wide = split.select(
        "customerID", "split", "churn", *NUMERIC_FEATURES,
        *[c.alias(n) for n, c in features.indicator_columns()],
    ).cache()
    names = [c for c in wide.columns if c not in ("customerID", "split", "churn")]
    stats = features.fit_scaler(wide.filter(F.col("split") == "train"), names)
    scaled = features.apply_scaler(wide, stats)
    return scaled.select("customerID", "split", "churn", F.array(*[F.col(c) for c in names]).alias("features"))


def recipe_full_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full one-hot recipe over the labelled current subscribers."""
    return full_onehot_frame(labelled_subscribers(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded split of labelled customers: exactly ceil(0.2 n) test rows."""
    return split_labelled(spark, tables_dir).select("customerID", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five folds per class, sizes within a class differing by at most one."""
    lab = labelled_subscribers(spark, tables_dir)
    return sampling.stratified_folds(lab.select("customerID", "churn")).select("customerID", "churn", "fold")


def bootstrap_sample(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly n current subscribers drawn with replacement."""
    cur = current_subscribers(spark, tables_dir).select("customerID")
    return sampling.bootstrap_sample(cur, n=n, seed=seed).select(
        F.col("sample_id").cast("long"), "customerID"
    )


def jitter_numeric(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A bootstrap sample whose three numerics carry noise of 0.1 sample deviations."""
    cur = current_subscribers(spark, tables_dir).cache()
    row = cur.agg(*[F.stddev_samp(nan_to_null(F.col(c).cast("double"))).alias(c) for c in SCALED_NUMERICS]).first()
    scales = {c: row[c] for c in SCALED_NUMERICS}
    sample = sampling.bootstrap_sample(cur, n=n, seed=seed)
    return sampling.jitter(sample, scales, seed=seed).select(
        F.col("sample_id").cast("long"), "customerID", *[F.col(c).cast("double") for c in SCALED_NUMERICS]
    )


def correlations(current: DataFrame) -> DataFrame:
    """Pearson correlation of the 20 columns of current subscribers in ordinal form, label included."""
    return _correlation(ordinal_frame(current), ["SeniorCitizen", *TEXT_FEATURES, *SCALED_NUMERICS, "churn"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the 20 ordinal-coded columns, label included."""
    return correlations(current_subscribers(spark, tables_dir))
