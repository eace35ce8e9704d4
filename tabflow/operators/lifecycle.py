"""Model-registry changes as table transformations.

Each operator takes the whole ``model_versions`` table and returns the next one,
for any number of model names at once; callers write the result as a new
snapshot.  Registry tables are small (one row per model version), but nothing
here collects them: every step is a join or an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.ranks import row_numbers

STAGES = ["None", "Staging", "Production", "Archived"]
REGISTRY_COLUMNS = [
    "name", "version", "run_id", "source", "current_stage", "status", "creation_timestamp",
    "last_updated_timestamp",
]


def resolve_version(versions: DataFrame, stage: str | None = "Production") -> DataFrame:
    """Per name, its highest version (within ``stage`` when given): version, run, source, status."""
    chosen = versions if stage is None else versions.filter(F.col("current_stage") == stage)
    best = F.max(F.struct("version", "run_id", "source", "status")).alias("__v")
    return chosen.groupBy("name").agg(best).select("name", "__v.version", "__v.run_id", "__v.source", "__v.status")


def model_catalog(versions: DataFrame) -> DataFrame:
    """Names with a Production version: serving version, run, status, version counts."""
    counts = versions.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("current_stage") == "Production").alias("n_production"),
    )
    return resolve_version(versions, "Production").join(counts, "name").select(
        "name", "version", "run_id", "status", "n_versions", "n_production"
    )


def canonical_stage(c: str = "to_stage"):
    """A requested stage, trimmed and case-folded, in canonical spelling; null if unknown."""
    folded = F.lower(F.trim(c))
    expr = None
    for stage in STAGES:
        cond = folded == stage.lower()
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def register_versions(versions: DataFrame, requests: DataFrame, now_ms: int) -> DataFrame:
    """Add one READY version per request (name, run_uuid, start_time).

    Per name, new versions follow the highest existing one (from 1 for a new name),
    in request order by start_time, then run_uuid.
    """
    top = versions.groupBy("name").agg(F.max("version").alias("__top"))
    numbered = row_numbers(requests, order=["start_time", "run_uuid"], group=["name"], out="__i")
    new = numbered.join(top, "name", "left").select(
        "name",
        (F.coalesce(F.col("__top"), F.lit(0)) + 1 + F.col("__i")).cast("int").alias("version"),
        F.col("run_uuid").alias("run_id"),
        F.concat(F.lit("runs:/"), F.col("run_uuid"), F.lit("/model")).alias("source"),
        F.lit("None").alias("current_stage"),
        F.lit("READY").alias("status"),
        F.lit(now_ms).cast("long").alias("creation_timestamp"),
        F.lit(now_ms).cast("long").alias("last_updated_timestamp"),
    )
    return versions.select(REGISTRY_COLUMNS).unionByName(new)


def transition_stage(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply stage requests in (requested_at, request_id) order; return the next registry.

    Set-based form of the sequential rule.  A version ends in the stage of its last
    direct request (or its stored stage).  After that request only an
    archive-existing request for another version of the same name can change it, and
    only if it targets the stage the version is in; the first such request after
    the last direct one archives it, and nothing can change it afterwards.  So the
    answer per version is an as-of lookup of the next archiving request on
    (name, stage), not a replay of the whole history.
    """
    reqs = (
        requests.dropDuplicates(["request_id"])
        .select(
            "name", "version", canonical_stage("to_stage").alias("stage"),
            F.coalesce(F.col("archive_existing"), F.lit(False)).alias("archive"),
            F.unix_millis("requested_at").alias("at_ms"),
            F.struct(F.col("requested_at"), F.col("request_id")).alias("t"),
        )
        .filter(F.col("stage").isNotNull())
        .join(versions.select("name", "version").distinct(), ["name", "version"], "left_semi")
    )
    last_direct = reqs.groupBy("name", "version").agg(F.max(F.struct("t", "stage", "at_ms")).alias("__d"))
    state = versions.join(last_direct, ["name", "version"], "left").select(
        *REGISTRY_COLUMNS,
        F.coalesce(F.col("__d.stage"), F.col("current_stage")).alias("__stage"),
        F.coalesce(F.col("__d.at_ms"), F.col("last_updated_timestamp")).alias("__at"),
        F.col("__d.t").alias("__t"),
        F.col("__d").isNotNull().alias("__direct"),
    )
    archivers = reqs.filter(F.col("archive") & F.col("stage").isin("Staging", "Production")).select(
        "name", F.col("stage").alias("__stage"), F.col("t").alias("__t"), F.col("at_ms").alias("__at"),
        F.lit(True).alias("__event"),
    )
    # Interleave versions and archiving requests per (name, stage) in time order; a
    # version with no direct request sorts first.  Requests per model name are few.
    mine = state.select(
        "name", "version", "__stage", "__t", F.lit(False).alias("__event"), "__at",
    )
    events = archivers.select("name", F.lit(None).cast("int").alias("version"), "__stage", "__t", "__event", "__at")
    # At an equal time the request sorts before the version row: it is the version's
    # own last request, which never archives the version it promotes.
    # The first request after a row is the last one before it in reverse order, which a
    # running frame finds in one pass.
    w = Window.partitionBy("name", "__stage").orderBy(F.col("__t").desc_nulls_last(), F.col("__event").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nxt = mine.unionByName(events).withColumn(
        "__archived_at", F.last(F.when(F.col("__event"), F.col("__at")), ignorenulls=True).over(w)
    ).filter(~F.col("__event")).select("name", "version", "__archived_at")
    joined = state.join(nxt, ["name", "version"], "left")
    archived = F.col("__archived_at").isNotNull() & F.col("__stage").isin("Staging", "Production")
    return joined.select(
        "name", "version", "run_id", "source",
        F.when(archived, F.lit("Archived")).otherwise(F.col("__stage")).alias("current_stage"),
        "status", "creation_timestamp",
        F.when(archived, F.col("__archived_at")).otherwise(F.col("__at")).cast("long").alias("last_updated_timestamp"),
    )


def set_stages(versions: DataFrame, changes: DataFrame, now_ms: int) -> DataFrame:
    """Apply (name, version, new_stage) changes; changed rows get ``now_ms`` as update time."""
    joined = versions.join(changes, ["name", "version"], "left")
    changed = F.col("new_stage").isNotNull() & (F.col("new_stage") != F.col("current_stage"))
    return joined.select(
        "name", "version", "run_id", "source",
        F.coalesce(F.col("new_stage"), F.col("current_stage")).alias("current_stage"),
        "status", "creation_timestamp",
        F.when(changed, F.lit(now_ms).cast("long")).otherwise(F.col("last_updated_timestamp")).alias(
            "last_updated_timestamp"
        ),
    )


def default_rollback_targets(versions: DataFrame) -> DataFrame:
    """Per name with a Production version: the highest READY, non-Production version below
    its highest Production version."""
    top = versions.filter(F.col("current_stage") == "Production").groupBy("name").agg(
        F.max("version").alias("__top")
    )
    candidates = versions.join(top, "name").filter(
        (F.col("version") < F.col("__top")) & (F.col("status") == "READY") & (F.col("current_stage") != "Production")
    )
    return candidates.groupBy("name").agg(F.max("version").alias("version"))


def _make_champions(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """Changes that put one (name, version) per name in Production and archive the others there."""
    others = versions.filter(F.col("current_stage") == "Production").join(
        champions.select("name", F.col("version").alias("__new")), "name"
    ).filter(F.col("version") != F.col("__new"))
    return champions.select("name", "version", F.lit("Production").alias("new_stage")).unionByName(
        others.select("name", "version", F.lit("Archived").alias("new_stage"))
    )


def rollback(versions: DataFrame, targets: DataFrame, now_ms: int) -> DataFrame:
    """Targets (name, version) go to Production; other Production versions of the name are archived.

    Of several targets of one name, the highest existing version counts.
    """
    real = targets.join(versions.select("name", "version"), ["name", "version"], "left_semi")
    chosen = real.groupBy("name").agg(F.max("version").alias("version"))
    return set_stages(versions, _make_champions(versions, chosen), now_ms)


def promote(versions: DataFrame, candidates: DataFrame, now_ms: int) -> DataFrame:
    """Gated promotion of newly registered versions.

    ``candidates`` holds (name, version, passed) for versions just registered.  A
    passing version goes to Production and every other Production version of its
    name is archived; a failing one alone is archived.  Of several passing versions of
    one name, the highest goes to Production and the others are archived.
    """
    champions = candidates.filter("passed").groupBy("name").agg(F.max("version").alias("version"))
    changes = _make_champions(versions, champions)
    archived = candidates.select("name", "version").distinct().join(changes, ["name", "version"], "left_anti")
    return set_stages(versions, changes.unionByName(archived.withColumn("new_stage", F.lit("Archived"))), now_ms)


def pairs_frame(spark, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(experiment_name, model_name) request pairs as a DataFrame, in request order."""
    return spark.createDataFrame(
        [(e, m, i) for i, (e, m) in enumerate(pairs)], "experiment_name string, model_name string, request int"
    )
