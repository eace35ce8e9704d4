"""Session helpers: building a session and locating shared storage.

Jobs that persist state (current tables, snapshots, stream checkpoints, saved
models) write below one storage root.  On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; it is read from the session and never
replaced.  Only a local-mode session without that setting gets a fresh folder of
its own, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(app_name: str = "tabflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Constraint propagation is exponential in wide projections of CASE
        # expressions such as the validation checks; the plans here do not need it.
        "spark.sql.constraintPropagation.enabled": "false",
        # Checkpoint files of intermediate results are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def tune_optimizer(spark: SparkSession) -> None:
    """Session settings the wide validation plans need.

    Constraint propagation doubles its constraint set for every aliased column that
    also appears inside a predicate, so a 20-column validation followed by trimmed
    aliases takes minutes to plan.  The jobs rely on no inferred constraint, so it is
    switched off for the session.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets its own temporary folder, which
    is also registered as its checkpoint directory.  A cluster session without it
    is an error, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            key = sc.applicationId
            if key not in _LOCAL_ROOT:
                _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="tabflow-")
            root = _LOCAL_ROOT[key]
            sc.setCheckpointDir(root)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job below the storage root, keyed by the given parts."""
    key = hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{storage_root(spark)}/tabflow/{job}/{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{storage_root(spark)}/tabflow/{job}/run-{os.getpid()}-{next(_COUNTER)}-{os.urandom(4).hex()}"


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()
