"""Tests for processing stored scoring requests. All payloads, including malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pytest

from holdfast.jobs import serving
from holdfast.operators import requests
from holdfast.operators.metrics import REPORT_METRICS
from holdfast.sources.versioned import VersionedTable
from tests.support import collect_by_key, make_table_df

NEW, LOYAL = [1] * 19, [60.5] * 19


def make_requests_df(spark, rows, day=1):
    """Build requests with sequential IDs from (method, route, payload) tuples, duplicated to simulate redelivery."""
    records = [
        {
            "request_id": request_id,
            "received_at": datetime(2025, 3, day, 23, 59),
            "http_method": method,
            "route": route,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for request_id, (method, route, payload) in enumerate(rows)
    ]
    return make_table_df(spark, "serving_requests", records * 2)


def test_gateway_dispatches_on_first_matching_rule(spark):
    cases = [
        ("GET", "{broken", ("error", 500)),
        ("GET", None, ("health", 200)),
        ("GET", {"features": []}, ("health", 200)),
        ("POST", None, ("error", 500)),
        ("POST", "[1]", ("error", 500)),
        (None, {"action": "health", "features": NEW}, ("health", 200)),
        (None, {"action": "Health"}, ("unknown", 400)),
        ("POST", {"features": NEW, "instances": "junk"}, ("single", 200)),
        ("POST", {"features": None, "instances": [NEW]}, ("single", 500)),
        ("POST", {"features": NEW[1:]}, ("single", 500)),
        ("POST", {"features": ["1", *NEW[1:]]}, ("single", 500)),
        ("POST", f'{{"features": 1, "features": {NEW}}}', ("single", 200)),
        ("POST", f'{{"features": {NEW}}}'.replace("[1", "[1e999"), ("single", 500)),
        ("get", {"instances": [NEW, LOYAL]}, ("batch", 200)),
        ("POST", {"instances": []}, ("batch", 500)),
        ("POST", {"instances": NEW}, ("batch", 500)),
        ("POST", {"instances": [NEW, None]}, ("batch", 500)),
    ]
    dispatched_df = requests.dispatch_requests(
        make_requests_df(
            spark, [(method, None, payload) for method, payload, _ in cases]
        )
    )
    actual = collect_by_key(dispatched_df, "request_id", "request_kind", "status_code")
    assert actual == {request_id: case[-1] for request_id, case in enumerate(cases)}


def test_typed_api_distinguishes_malformed_requests_from_invalid_vectors(
    spark, tmp_path
):
    cases = [
        ("GET", "/health", "{broken", (200, None, None)),
        ("GET", None, None, (404, None, None)),
        ("POST", "/Predict", {"features": NEW}, (404, None, None)),
        (None, "/predict", {"features": NEW}, (405, None, None)),
        ("POST", "/features", None, (405, None, None)),
        ("POST", "/predict", {"instances": [NEW]}, (422, None, None)),
        ("POST", "/predict", {"features": [1, None]}, (422, None, None)),
        ("POST", "/predict", {"features": []}, (400, 1, 1)),
        ("POST", "/predict/batch", {"instances": []}, (400, 0, 0)),
        ("POST", "/predict/batch", {"instances": [NEW, [1]]}, (400, 2, 1)),
        ("POST", "/predict/batch", {"instances": [NEW, LOYAL], "note": 1}, (200, 2, 0)),
    ]
    validated_df = serving.validate_requests(
        make_requests_df(spark, [case[:-1] for case in cases]), str(tmp_path)
    )

    actual = collect_by_key(
        validated_df, "request_id", "status_code", "vector_count", "bad_vectors"
    )
    assert actual == {request_id: case[-1] for request_id, case in enumerate(cases)}
    assert collect_by_key(
        VersionedTable(spark, f"{tmp_path}/accepted").read(), "request_id", "vectors"
    ) == {10: [NEW, LOYAL]}
    assert VersionedTable(spark, f"{tmp_path}/refused").read().count() == 9


def test_each_request_gets_one_response_with_predictions_in_input_order(
    spark, tmp_path, bundle
):
    payloads = [
        {"action": "health"},
        {"features": NEW},
        {"instances": [NEW, LOYAL] * 6},
        "{broken",
    ]
    serving.answer_requests(
        make_requests_df(spark, [("POST", None, payload) for payload in payloads]),
        bundle,
        str(tmp_path),
    )

    lines = [
        line
        for path in tmp_path.glob("responses/*/*.json")
        for line in path.read_text().splitlines()
    ]
    health, single, batch, error = sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    )
    churn_pred = {"churn": 1, "churn_probability": 0.8808, "label": "Will Churn"}
    stay_pred = {"churn": 0, "churn_probability": 0.1192, "label": "Will Stay"}
    assert health["body"] == {
        "status": "ok",
        "model_loaded": True,
        "feature_names": bundle.feature_names,
    }
    assert single["body"] == churn_pred
    assert batch["body"] == {"predictions": [churn_pred, stay_pred] * 6}
    assert (error["status_code"], list(error["body"])) == (500, ["error"])


def test_daily_log_overwrite_preserves_other_date_partitions(spark, tmp_path):
    for day, vector in ((1, NEW), (2, NEW), (2, LOYAL)):
        log_df = serving.build_daily_log(
            make_requests_df(spark, [("POST", None, {"features": vector})], day),
            str(tmp_path),
        )
    assert collect_by_key(log_df, "log_date", "features") == {
        date(2025, 3, 1): NEW,
        date(2025, 3, 2): LOYAL,
    }


def test_each_typed_api_request_gets_one_response(spark, tmp_path, bundle):
    metrics = dict.fromkeys(REPORT_METRICS, 0.5)
    churn_pred = {"churn": 1, "churn_probability": 0.8808}
    stay_pred = {"churn": 0, "churn_probability": 0.1192}
    cases = [
        (
            "GET",
            "/health",
            None,
            {"status": "ok", "model_loaded": True, "metrics": metrics},
        ),
        ("GET", "/features", None, {"feature_names": bundle.feature_names}),
        (
            "POST",
            "/predict",
            {"features": NEW, "action": "health"},
            churn_pred | {"label": "Will Churn"},
        ),
        (
            "POST",
            "/predict/batch",
            {"instances": [LOYAL, NEW, LOYAL]},
            {"predictions": [stay_pred, churn_pred, stay_pred]},
        ),
        (
            "POST",
            "/health",
            "{broken",
            {"error": "the route does not take this method"},
        ),
    ]
    requests_df = make_requests_df(spark, [case[:3] for case in cases])

    with pytest.raises(LookupError, match="metrics"):
        serving.answer_typed_requests(requests_df, bundle, {}, str(tmp_path))
    serving.answer_typed_requests(requests_df, bundle, metrics, str(tmp_path))

    lines = [
        line
        for path in tmp_path.glob("responses/*/*.json")
        for line in path.read_text().splitlines()
    ]
    responses = sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    )
    assert [response["body"] for response in responses] == [case[3] for case in cases]
