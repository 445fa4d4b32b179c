"""Landed-document classification and flattening (documents made up for the tests)."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from stratus.operators import landing
from tests.rows import landed, sites

SITES = [("norvale", 11.38, 64.48), ("quillport", 14.97, 63.59), ("tarnwick", 21.08, 58.88)]


def doc(**changes) -> dict:
    d = {
        "latitude": 17.375,
        "longitude": 78.5,
        "hourly": {
            "time": ["2026-06-25T00:00", "2026-06-25T01:00", "2026-06-25T02:00"],
            "temperature_2m": [24.0, 23.5, 22.0],
            "relative_humidity_2m": [80, 85, 90],
        },
        "_metadata": {"city": "norvale", "execution_date": "2026-06-25"},
    }
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


def hourly_with(**changes) -> dict:
    h = doc()["hourly"]
    for k, v in changes.items():
        if v is ...:
            h.pop(k)
        else:
            h[k] = v
    return h


CASES = {
    "plain": (json.dumps(doc(), indent=2), "ok", 3),
    "compact": (json.dumps(doc()), "ok", 3),
    "short_temp": (json.dumps(doc(hourly=hourly_with(temperature_2m=[24.0, 23.5]))), "ragged", 3),
    "long_temp": (json.dumps(doc(hourly=hourly_with(temperature_2m=[1.0, 2.0, 3.0, 4.0, 5.0]))), "ragged", 3),
    "no_humidity": (json.dumps(doc(hourly=hourly_with(relative_humidity_2m=...))), "ragged", 3),
    "no_hourly": (json.dumps(doc(hourly=...)), "no_data", 0),
    "empty_time": (json.dumps(doc(hourly=hourly_with(time=[]))), "no_data", 0),
    "null_hourly": (json.dumps(doc(hourly=None)), "null_container", 0),
    "null_time": (json.dumps(doc(hourly=hourly_with(time=None))), "null_container", 0),
    "null_metric": (json.dumps(doc(hourly=hourly_with(temperature_2m=None))), "null_container", 0),
    "hourly_is_list": (json.dumps(doc(hourly=[1, 2])), "null_container", 0),
    "no_latitude": (json.dumps(doc(latitude=...)), "ok", 3),
    "null_latitude": (json.dumps(doc(latitude=None)), "ok", 3),
    "error_object": (json.dumps({"error": True, "reason": "bad variable"}), "no_data", 0),
    "truncated": (json.dumps(doc())[:40], "invalid_json", 0),
    "trailing_text": (json.dumps(doc()) + " x", "invalid_json", 0),
    "two_objects": (json.dumps(doc()) + json.dumps(doc()), "invalid_json", 0),
    "closing_early": (json.dumps(doc()) + "]{}", "invalid_json", 0),
    "empty": ("", "empty", 0),
    "blank": ("  \n\t ", "empty", 0),
    "array": ("[1, 2]", "not_object", 0),
    "scalar": ("42", "not_object", 0),
}


@pytest.fixture(scope="module")
def inspected(spark):
    rows = [(f"f_{name}", "norvale", "2026-06-25", body) for name, (body, _, _) in CASES.items()]
    rows.append(("f_other_city", "pune", "2026-06-25", json.dumps(doc(latitude=...))))
    out = landing.inspect_documents(landed(spark, rows))
    return out, {r.source_file: r for r in out.collect()}


@pytest.mark.parametrize("name", list(CASES))
def test_status(inspected, name):
    _, by_file = inspected
    assert by_file[f"f_{name}"].status == CASES[name][1]


def test_flatten_rows_and_coordinates(spark, inspected):
    df, _ = inspected
    flat = landing.flatten(df, sites(spark, SITES))
    counts = {r.source_file: r["count"] for r in flat.groupBy("source_file").count().collect()}
    for name, (_, _, hours) in CASES.items():
        assert counts.get(f"f_{name}", 0) == hours, name
    rows = {(r.source_file, r.position): r for r in flat.collect()}
    short = rows[("f_short_temp", 2)]
    assert short.temperature_2m is None and short.relative_humidity_2m == 90.0
    assert rows[("f_no_humidity", 0)].relative_humidity_2m is None
    assert (rows[("f_no_latitude", 0)].latitude, rows[("f_no_latitude", 0)].longitude) == (11.38, 78.5)
    assert rows[("f_null_latitude", 0)].latitude is None
    assert rows[("f_other_city", 0)].latitude is None
    assert rows[("f_plain", 1)].relative_humidity_2m == 85.0


def _python_status(body: str) -> str:
    """Brute-force classification with Python's json module, for comparison."""
    if body.strip(" \t\n\r\f\v") == "":
        return "empty"
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(v, dict):
        return "not_object"
    h = v.get("hourly", ...)
    if h is not ... and not isinstance(h, dict):
        return "null_container"
    if h is ...:
        return "no_data"
    t = h.get("time", ...)
    if t is not ... and not isinstance(t, list):
        return "null_container"
    if t is ... or len(t) == 0:
        return "no_data"
    metrics = [h.get(k, ...) for k in ("temperature_2m", "relative_humidity_2m")]
    if any(m is not ... and not isinstance(m, list) for m in metrics):
        return "null_container"
    if any(m is ... or len(m) != len(t) for m in metrics):
        return "ragged"
    return "ok"


def test_classification_matches_python_json_on_odd_tables(spark, odd):
    path = os.path.join(odd, "landed_forecasts.parquet")
    expected = {r["source_file"]: _python_status(r["body"]) for r in pq.read_table(path, columns=["source_file", "body"]).to_pylist()}
    df = landing.classify(spark.read.parquet(path))
    got = {r.source_file: r.status for r in df.collect()}
    assert got == expected
