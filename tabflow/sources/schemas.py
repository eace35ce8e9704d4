"""Declared schemas of the stored tables.  Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

from tabflow.functions.vocabulary import CUSTOMER_COLUMNS

_S, _I, _L, _D, _B, _TS = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType(),
)

_CUSTOMER_TYPES = {"SeniorCitizen": _I, "tenure": _I, "MonthlyCharges": _D, "extracted_at": _TS}

SUBSCRIBERS = T.StructType([T.StructField(c, _CUSTOMER_TYPES.get(c, _S)) for c in CUSTOMER_COLUMNS])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCORE_REQUESTS = _struct(
    ("request_id", _L), ("sent_at", _TS), ("received_at", _TS), ("customer_id", _S),
    ("model_name", _S), ("payload", _S),
)
PREDICTION_LOG = _struct(
    ("prediction_id", _L), ("customer_id", _S), ("model_name", _S), ("model_version", _I),
    ("probability", _D), ("predicted_at", _TS),
)
OUTCOMES = _struct(("customer_id", _S), ("churned", _S), ("observed_at", _TS), ("source", _S))
EXPERIMENTS = _struct(
    ("experiment_id", _L), ("name", _S), ("artifact_location", _S), ("lifecycle_stage", _S),
    ("creation_time", _L), ("last_update_time", _L),
)
RUNS = _struct(
    ("run_uuid", _S), ("experiment_id", _L), ("run_name", _S), ("user_id", _S), ("status", _S),
    ("start_time", _L), ("end_time", _L), ("artifact_uri", _S), ("lifecycle_stage", _S),
)
METRICS = _struct(("run_uuid", _S), ("key", _S), ("value", _D), ("step", _L), ("timestamp", _L))
PARAMS = _struct(("run_uuid", _S), ("key", _S), ("value", _S))
TAGS = _struct(("run_uuid", _S), ("key", _S), ("value", _S))
MODEL_VERSIONS = _struct(
    ("name", _S), ("version", _I), ("run_id", _S), ("source", _S), ("current_stage", _S),
    ("status", _S), ("creation_timestamp", _L), ("last_updated_timestamp", _L),
)
STAGE_REQUESTS = _struct(
    ("request_id", _L), ("name", _S), ("version", _I), ("to_stage", _S), ("archive_existing", _B),
    ("requested_by", _S), ("requested_at", _TS),
)
MONITOR_LOG = _struct(("log_path", _S), ("line_no", _L), ("line", _S))

TABLES: dict[str, T.StructType] = {
    "subscribers": SUBSCRIBERS,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "outcomes": OUTCOMES,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "metrics": METRICS,
    "monitoring_points": METRICS,
    "params": PARAMS,
    "tags": TAGS,
    "model_versions": MODEL_VERSIONS,
    "stage_requests": STAGE_REQUESTS,
    "monitor_log": MONITOR_LOG,
}

# Metric log lines as parsed from JSON text; numbers stay text until cleaned.
METRIC_LINE = _struct(
    ("roc_auc", _D), ("precision", _D), ("recall", _D), ("f1", _D), ("timestamp", _S),
    ("model_name", _S), ("batch_id", _L),
)
