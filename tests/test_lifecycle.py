import json
import math

import pytest

from plumbline import schemas
from plumbline.lifecycle.registry import (
    Registry,
    pivot_alias_versions,
    audit_served_versions,
    with_resolved_uri,
)
from plumbline.sources.frames import create_dataframe
from tests.builders import time_at, make_log_row, make_models_df, registry
from tests.comparing import collect_sorted_tuples

METRICS_AT_THRESHOLDS = {
    "test_r2": 0.98,
    "test_mape": 6.0,
    "test_rmse": 100000.0,
    "smoke_predict_seconds": 0.1,
}


def run(run_id: str, *metric_dicts: dict, **fields) -> dict:
    metrics = [
        {"metric": name, "metric_value": value}
        for metric_dict in metric_dicts
        for name, value in metric_dict.items()
    ]
    return {"run_id": run_id, "status": "finished", "metrics": metrics, **fields}


def make_training_runs_df(spark, *records):
    return create_dataframe(spark, records, schemas.TRAINING_RUNS)


def test_model_uris_resolve_by_exact_match(spark):
    entries = [("m", "register", "1", None, "old"), ("m", "register", "1", None, "r1")]
    entries += [("m", "alias", "1", "a@b", None), ("m", "alias", "9", "lost", None)]
    entries += [("m@a", "alias", "5", "b", None), ("x/y", "register", "1", None, "r2")]
    cases = {
        "models:/m@a@b": ("alias", "m", "a@b", "1", "r1", True),
        "models:/m@lost": ("alias", "m", "lost", "9", None, False),
        "models:/M@": ("alias", "M", "", None, None, False),
        "models:/m/1": ("version", "m", None, "1", "r1", True),
        "models:/m/01": ("version", "m", None, "01", None, False),
        **dict.fromkeys(
            ["models:/x/y/1", "models:/m", "runs:/m/1", None],
            ("other", *[None] * 4, False),
        ),
    }
    resolved_df = with_resolved_uri(
        create_dataframe(spark, zip(cases), "model_uri string"),
        registry(spark, *entries),
    )
    assert sorted(collect_sorted_tuples(resolved_df), key=str) == sorted(
        ((uri, *expected) for uri, expected in cases.items()), key=str
    )


def test_audit_resolves_alias_as_of_log_time(spark):
    registry_df = registry(
        spark,
        ("m", "alias", "2", "champion", None),
        ("m", "alias", "1", "champion", None),
    )
    rows = [
        make_log_row(1, logged_at=time_at(seconds=-1)),
        make_log_row(2),
        make_log_row(2),
        make_log_row(3, model_alias=""),
    ]
    audit_df = audit_served_versions(
        create_dataframe(spark, rows, schemas.PREDICTION_LOG), registry_df
    )
    assert collect_sorted_tuples(
        audit_df, "expected_version", "mismatch", "log_rows"
    ) == [
        (None, True, 1),
        ("1", False, 1),
    ]


def test_register_increments_versions_numerically_and_appends_entries(spark, tmp_path):
    future_time = time_at(days=40_000)
    entries = [
        (7, future_time, "a", "register", "9", None, "r"),
        (8, future_time, "a", "register", "10", None, "r"),
    ]
    entries.append((9, future_time, "a", "alias", "9", "candidate", None))
    model_registry = Registry(spark, str(tmp_path / "registry"))
    model_registry.start_from(create_dataframe(spark, entries, schemas.REGISTRY_LOG))
    assert collect_sorted_tuples(
        model_registry.register(make_models_df(spark, "a", "b"), "new")
    ) == [("a", "11"), ("b", "1")]
    assert collect_sorted_tuples(
        pivot_alias_versions(model_registry.read(), version="candidate")
    ) == [("a", "11"), ("b", "1")]
    assert collect_sorted_tuples(model_registry.read(), "entry_id") == [
        (entry_id,) for entry_id in range(7, 14)
    ]
