"""Tracking tables from a relational tracking database over JDBC.

Large tables are read in parallel: the key column's range is split into
``num_partitions`` strides, one query per stride.  Filters written on the returned
DataFrame are pushed into those queries.  Parameterised reports run through
``spark.sql`` with bound arguments, never by formatting values into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Partition columns of the tracking tables that have a numeric key.
NUMERIC_KEYS = {"experiments": "experiment_id", "runs": "start_time", "metrics": "timestamp"}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 8,
                    fetch_size: int = 10_000) -> DataFrame:
    """One table over JDBC; split into ``num_partitions`` range reads when a numeric key is known."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetch_size))
    for key, value in props.items():
        reader = reader.option(key, value)
    column = partition_column or NUMERIC_KEYS.get(table)
    if column and num_partitions > 1:
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
            .options(**props).load().first()
        )
        if bounds and bounds["lo"] is not None:
            reader = (
                reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"])).option("numPartitions", str(num_partitions))
            )
    return reader.load()


def read_tracking_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                         num_partitions: int = 8) -> dict[str, DataFrame]:
    """The five tracking tables, registered as temporary views under their names."""
    out = {}
    for name in ("experiments", "runs", "metrics", "params", "tags"):
        df = read_jdbc_table(spark, url, name, properties, num_partitions=num_partitions)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def run_report(spark: SparkSession, sql: str, **args) -> DataFrame:
    """A report over the registered tracking views with named parameters bound, e.g.
    ``run_report(spark, "SELECT * FROM runs WHERE run_uuid = :run", run=run_id)``."""
    return spark.sql(sql, args=args)
