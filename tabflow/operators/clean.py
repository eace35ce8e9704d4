"""Cleaning operators for customer extracts.

Every operator is a column-wise projection or one aggregation; none needs a
Python UDF.  Validation collects every reason a row fails into an array, so that
bad rows can be quarantined together with what was wrong with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import flag_label, map_label, nan_to_null, parse_decimal
from tabflow.functions.vocabulary import CUSTOMER_COLUMNS, LEVELS, TEXT_FEATURES


def select_by_type(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: name, 0-based position and kind (text, numeric, other)."""
    rows = []
    for pos, field in enumerate(df.schema.fields):
        if isinstance(field.dataType, T.StringType):
            kind = "text"
        elif isinstance(field.dataType, T.NumericType):
            kind = "numeric"
        else:
            kind = "other"
        rows.append((field.name, pos, kind))
    schema = "column_name string, position int, kind string"
    return df.sparkSession.createDataFrame(rows, schema)


def coerce_numeric(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse a text column as a double; unparsable text becomes null."""
    return df.withColumn(out or column, parse_decimal(column))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where none of ``columns`` (default all) is null or NaN."""
    cols = list(columns or df.columns)
    cond = F.lit(True)
    for name in cols:
        field = df.schema[name]
        present = F.col(name).isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(F.col(name))
        cond = cond & present
    return df.filter(cond)


def impute_with_product(df: DataFrame, column: str, a: str, b: str, flag: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with ``a * b``; the product is null if a factor is null or NaN."""
    product = nan_to_null(F.col(a).cast("double") * F.col(b).cast("double"))
    out = df
    if flag:
        out = out.withColumn(flag, F.col(column).isNull() & product.isNotNull())
    return out.withColumn(column, F.coalesce(F.col(column), product))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Means of the present values of each column, computed in one aggregation."""
    row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_with_values(df: DataFrame, values: dict[str, float | None], flag: str | None = None) -> DataFrame:
    """Fill nulls of each column with a fitted constant (for example its training mean)."""
    out = df
    if flag and len(values) == 1:
        (name,) = values
        out = out.withColumn(flag, F.col(name).isNull() & F.lit(values[name]).isNotNull())
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items()}
    )


def with_label(df: DataFrame, column: str = "Churn", out: str = "churn", strict: bool = True) -> DataFrame:
    """Label text to 0/1: strict maps anything but Yes/No to null, else anything but Yes to 0."""
    return df.withColumn(out, map_label(column) if strict else flag_label(column))


def customer_problems(df: DataFrame) -> Column:
    """Every reason a customer extract row is invalid, as a sorted array of text.

    Text features are compared after trimming and must match a known level exactly;
    the label may be Yes, No or missing.
    """
    checks: list[tuple[str, Column]] = [
        ("blank:customerID", F.coalesce(F.trim("customerID"), F.lit("")) == ""),
        ("range:SeniorCitizen", ~F.coalesce(F.col("SeniorCitizen").isin(0, 1), F.lit(False))),
        ("missing:tenure", F.col("tenure").isNull()),
        ("range:tenure", F.col("tenure") < 0),
        ("missing:MonthlyCharges", F.col("MonthlyCharges").isNull() | F.isnan("MonthlyCharges")),
        ("range:MonthlyCharges", F.col("MonthlyCharges") < 0),
    ]
    for feature in TEXT_FEATURES:
        value = F.trim(feature)
        checks.append((f"missing:{feature}", value.isNull()))
        checks.append((f"level:{feature}", ~value.isin(*LEVELS[feature])))
    churn = F.trim("Churn")
    checks.append(("level:Churn", churn.isNotNull() & ~churn.isin("Yes", "No")))
    return F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]))
    )


def validate_customers(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (empty for a valid row) to raw customer extracts."""
    return df.withColumn("reasons", customer_problems(df))


def normalise_customers(df: DataFrame) -> DataFrame:
    """Typed, trimmed columns of valid extracts: TotalCharges as double, churn as 0/1."""
    text = ["customerID", *TEXT_FEATURES]
    return df.select(
        *[F.trim(c).alias(c) if c in text else F.col(c) for c in CUSTOMER_COLUMNS if c not in ("TotalCharges", "Churn")],
        parse_decimal("TotalCharges").alias("TotalCharges"),
        map_label(F.trim("Churn")).alias("churn"),
    ).select(CURRENT_COLUMNS)


CURRENT_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in ("Churn", "extracted_at")] + ["churn", "extracted_at"]


def latest_per_customer(df: DataFrame) -> DataFrame:
    """One row per customerID: the newest extract, ties to greater tenure, then charges.

    A single aggregation with a partial (map-side) step, so a customer repeated a
    huge number of times is reduced inside each input task before any shuffle.
    Any remaining tie is broken by the other columns, so the choice is deterministic.
    """
    order = F.struct("extracted_at", "tenure", "MonthlyCharges")
    rest = [c for c in df.columns if c != "customerID"]
    best = F.max(F.struct(order.alias("__o"), F.struct(*rest).alias("__r"))).alias("__best")
    return df.groupBy("customerID").agg(best).select("customerID", "__best.__r.*").select(df.columns)


def current_customers(raw: DataFrame) -> DataFrame:
    """The current subscribers: each customer's latest valid snapshot, cleaned."""
    valid = validate_customers(raw).filter(F.size("reasons") == 0).drop("reasons")
    return latest_per_customer(normalise_customers(valid))


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid extract rows, as received, with every reason."""
    return validate_customers(raw).filter(F.size("reasons") > 0)


def profile(df: DataFrame, key: str, first: int = 5) -> DataFrame:
    """Row count, column count, distinct keys and the ``first`` smallest keys, in one row.

    The counts are one aggregation.  The smallest keys are a top-k (each task keeps
    its ``first`` smallest, then the few survivors are merged), so only ``first``
    values ever reach the driver.
    """
    smallest = [r[0] for r in df.select(key).distinct().orderBy(key).limit(first).collect()]
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(key).alias("n_customers"),
    ).withColumn(
        "first_ids", F.array(*[F.lit(v) for v in smallest]).cast("array<string>")
    )
