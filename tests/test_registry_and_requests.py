"""Registry transitions against a sequential replay, promotion, rollback and request checks."""

import json
import os

import pytest

from tabflow.operators import lifecycle
from tabflow.plans import registry
from tabflow.sources.tables import read_table

STAGES = {"none": "None", "staging": "Staging", "production": "Production", "archived": "Archived"}


def replay(versions, requests):
    """Apply requests one by one, as a registry service would."""
    state = {(v.name, v.version): [v.current_stage, v.last_updated_timestamp] for v in versions}
    seen = set()
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        stage = STAGES.get((r.to_stage or "").strip().lower())
        if stage is None or (r.name, r.version) not in state:
            continue
        ms = int(r.requested_at.timestamp() * 1000)
        if r.archive_existing and stage in ("Staging", "Production"):
            for (n, v), cell in state.items():
                if n == r.name and v != r.version and cell[0] == stage:
                    cell[0], cell[1] = "Archived", ms
        state[(r.name, r.version)] = [stage, ms]
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_transition_matches_replay(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    versions = read_table(spark, tables, "model_versions").collect()
    requests = read_table(spark, tables, "stage_requests").collect()
    want = replay(versions, requests)
    got = {(r.name, r.version): [r.current_stage, r.last_updated_timestamp]
           for r in registry.transition_stage(spark, tables).collect()}
    assert got == want


def _versions(spark, rows):
    return spark.createDataFrame(
        [(n, v, f"r{v}", f"runs:/r{v}/model", s, "READY", 1, 1) for n, v, s in rows],
        "name string, version int, run_id string, source string, current_stage string, status string, "
        "creation_timestamp bigint, last_updated_timestamp bigint")


def test_archive_existing_applies_to_the_stage_at_request_time(spark):
    import datetime as dt

    versions = _versions(spark, [("m", 1, "Production"), ("m", 2, "None"), ("m", 3, "None")])
    t = dt.datetime(2026, 1, 1)
    reqs = spark.createDataFrame([
        (1, "m", 2, "production", True, "u", t),
        (2, "m", 1, "Staging", False, "u", t + dt.timedelta(seconds=1)),
        (3, "m", 3, " Production ", True, "u", t + dt.timedelta(seconds=2)),
        (4, "m", 9, "Production", True, "u", t + dt.timedelta(seconds=3)),
        (5, "m", 1, "Prod", True, "u", t + dt.timedelta(seconds=4)),
    ], "request_id bigint, name string, version int, to_stage string, archive_existing boolean, "
       "requested_by string, requested_at timestamp")
    got = {r.version: r.current_stage for r in lifecycle.transition_stage(versions, reqs).collect()}
    assert got == {1: "Staging", 2: "Archived", 3: "Production"}


def test_promote_pass_and_fail(spark):
    versions = _versions(spark, [("m", 1, "Production"), ("m", 2, "Production"), ("m", 3, "None")])
    passed = spark.createDataFrame([("m", 3, True)], "name string, version int, passed boolean")
    got = {r.version: r.current_stage for r in lifecycle.promote(versions, passed, 5).collect()}
    assert got == {1: "Archived", 2: "Archived", 3: "Production"}
    failed = spark.createDataFrame([("m", 3, False)], "name string, version int, passed boolean")
    got = {r.version: r.current_stage for r in lifecycle.promote(versions, failed, 5).collect()}
    assert got == {1: "Production", 2: "Production", 3: "Archived"}


def test_rollback_default_target(spark):
    versions = _versions(spark, [("m", 1, "Archived"), ("m", 2, "None"), ("m", 3, "Production"), ("k", 1, "Production")])
    targets = lifecycle.default_rollback_targets(versions)
    got = {(r.name, r.version): r.current_stage for r in lifecycle.rollback(versions, targets, 9).collect()}
    assert got == {("m", 1): "Archived", ("m", 2): "Production", ("m", 3): "Archived", ("k", 1): "Production"}


def _requests(spark, payloads):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, t, t, None, None, p) for i, p in enumerate(payloads)],
        "request_id bigint, sent_at timestamp, received_at timestamp, customer_id string, model_name string, "
        "payload string")


GOOD = {
    "gender": "Male", "SeniorCitizen": 0, "Partner": "Yes", "Dependents": "No", "tenure": 5,
    "PhoneService": "Yes", "MultipleLines": "No", "InternetService": "DSL", "OnlineSecurity": "No",
    "OnlineBackup": "Yes", "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No",
    "StreamingMovies": "No", "Contract": "One year", "PaperlessBilling": "No",
    "PaymentMethod": "Mailed check", "MonthlyCharges": 20.5, "TotalCharges": 102.5,
}
