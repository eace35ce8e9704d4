"""Recording runs: new rows of the tracking tables, in the tables' own schemas.

The stored tables stay as they are.  Rows that jobs add lie below the storage root, and
:func:`recorded` gives a table with everything added to it, so every tracking report can
read recorded runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import tracking as trk
from tabflow.session import job_dir
from tabflow.sources.schemas import TABLES
from tabflow.sources.tables import change_table, current_table, path_exists, read_table, table_path


def now_ms() -> int:
    return int(time.time() * 1000)


def new_run_id() -> str:
    """An id that no other run has."""
    return uuid.uuid4().hex


@dataclass
class Run:
    """One finished run; times are epoch milliseconds."""

    experiment: str
    name: str
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    parent: str | None = None
    artifact_uri: str | None = None
    run_uuid: str = field(default_factory=new_run_id)
    start_time: int = field(default_factory=now_ms)
    end_time: int = field(default_factory=now_ms)


def records_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{job_dir(spark, 'tracking-records', tables_dir)}/{name}"


def recorded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` with what jobs added and changed; empty if neither exists."""
    if name == "experiments":
        return current_table(spark, tables_dir, name)
    added = records_dir(spark, tables_dir, name)
    out = spark.createDataFrame([], TABLES[name])
    if path_exists(spark, table_path(tables_dir, name)):
        out = read_table(spark, tables_dir, name)
    if path_exists(spark, added):
        out = out.unionByName(spark.read.schema(TABLES[name]).parquet(added))
    if name == "metrics":
        out = out.unionByName(current_table(spark, tables_dir, "monitoring_points"))
    closed = records_dir(spark, tables_dir, "closed-runs")
    if name == "runs" and path_exists(spark, closed):
        ends = spark.read.schema(CLOSED).parquet(closed).groupBy("run_uuid").agg(F.min("end_time").alias("closed_at"))
        late = F.col("closed_at").isNotNull() & (F.col("status") == "RUNNING")
        out = out.join(ends, "run_uuid", "left").withColumns({
            "end_time": F.when(late, F.col("closed_at")).otherwise(F.col("end_time")),
            "status": F.when(late, "FINISHED").otherwise(F.col("status")),
        }).select(*TABLES[name].fieldNames())
    return out


#: Runs that were left open and closed later.
CLOSED = "run_uuid string, end_time bigint"


def close_runs(spark: SparkSession, tables_dir: str, finished: DataFrame) -> None:
    """Record the end of runs that :func:`recorded` shows as RUNNING but ``finished`` does not."""
    running = recorded(spark, tables_dir, "runs").where("status = 'RUNNING'").select("run_uuid")
    ends = finished.where("status = 'FINISHED'").join(running, "run_uuid", "left_semi").select("run_uuid", "end_time")
    ends.write.mode("append").parquet(records_dir(spark, tables_dir, "closed-runs"))


def add_records(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame, keys: Sequence[str] = ()) -> None:
    """Append ``rows`` to table ``name``, without those whose ``keys`` it holds already."""
    if keys:
        rows = rows.join(recorded(spark, tables_dir, name).select(*keys), list(keys), "left_anti")
    rows.select(TABLES[name].fieldNames()).write.mode("append").parquet(records_dir(spark, tables_dir, name))


def replace_points(spark: SparkSession, tables_dir: str, points: DataFrame) -> None:
    """Record metric ``points`` that may change later: each takes the place of its run, key and step.

    A point without a value only removes the earlier one.  Points that the metrics table holds
    for good, for the same time, are not added.
    """
    entry = ["run_uuid", "key", "step"]
    stored = recorded(spark, tables_dir, "metrics").join(
        current_table(spark, tables_dir, "monitoring_points"), [*entry, "timestamp"], "left_anti")
    new = points.filter(F.col("value").isNotNull()).join(stored, [*entry, "timestamp"], "left_anti").select(TABLES["metrics"].fieldNames())
    change_table(spark, tables_dir, "monitoring_points", lambda held: held.join(points, entry, "left_anti").unionByName(new))


def log_runs(spark: SparkSession, tables_dir: str, runs: Sequence[Run]) -> None:
    """Record runs with their params, metrics and tags; absent experiments are created."""
    names = list(dict.fromkeys(run.experiment for run in runs))
    known = change_table(spark, tables_dir, "experiments", lambda table: trk.ensure_experiments(table, names, now_ms()))
    ids = {r["name"]: r["id"] for r in known.where(known["name"].isin(names)).groupBy("name").agg({"experiment_id": "min"})
           .toDF("name", "id").collect()}
    rows: dict[str, list[tuple]] = {"runs": [], "params": [], "metrics": [], "tags": []}
    for run in runs:
        tags = {"mlflow.runName": run.name, **({"mlflow.parentRunId": run.parent} if run.parent else {}), **run.tags}
        rows["runs"].append((run.run_uuid, ids[run.experiment], run.name, None, "FINISHED", run.start_time, run.end_time,
                             run.artifact_uri, "active"))
        rows["params"] += [(run.run_uuid, key, str(value)) for key, value in run.params.items()]
        rows["metrics"] += [(run.run_uuid, key, float(value), 0, run.end_time) for key, value in run.metrics.items() if value is not None]
        rows["tags"] += [(run.run_uuid, key, value) for key, value in tags.items()]
    for name, values in rows.items():
        add_records(spark, tables_dir, name, spark.createDataFrame(values, TABLES[name]))
