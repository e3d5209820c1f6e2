import pytest

from plumbline.cli import USAGE_ERROR, main
from plumbline.sources.tables import load, read_table


@pytest.fixture
def run(spark, small_data, tmp_path):
    """Return a CLI runner that maps ``data:name`` to a test table and ``out:name`` to a temp path."""

    def resolve_arg(arg: str) -> str:
        prefix, _, name = arg.partition(":")
        return {
            "data": f"{small_data}/{name}.parquet",
            "out": f"{tmp_path}/{name}",
        }.get(prefix, arg)

    def run_command(*parts: str, status: int = 0) -> None:
        assert main([resolve_arg(arg) for arg in " ".join(parts).split()]) == status

    return run_command


def test_end_to_end_from_listings_to_online_features(spark, run, tmp_path):
    store_args = "--store out:store"
    cities_args = "--cities data:city_prices"
    relaxed_limits = (
        "--limits test_r2=0 test_mape=100 test_rmse=1e9 smoke_predict_seconds=60"
    )
    run("split --listings data:listings --output out:splits")
    run("promote --output out:promotion", store_args, status=1)
    run("train --splits out:splits --estimators linear", store_args)
    run("promote --output out:promotion", store_args, status=2)
    run("promote --output out:promotion", store_args, relaxed_limits)

    run(
        "score --requests data:score_requests --log out:log --quarantine out:bad",
        store_args,
        cities_args,
    )
    run("publish --log out:log --topic out:topic", cities_args)
    run(
        "refresh-features --topic out:topic --events out:events --online out:online --state out:s"
    )
    run("compact --events out:events --online out:online")
    run(
        "features --entities data:feature_lookups --source out:online --output out:found"
    )
    run("rescore --events out:events --output out:rescored", store_args)
    run("monitor --log out:log --output out:live")

    def read_output(name: str):
        return read_table(spark, f"{tmp_path}/{name}")

    scored_count = read_output("log").filter("status = 'success'").count()
    unchanged_df = read_output("rescored/predictions").filter(
        "abs(served_prediction - new_prediction) < 1e-6"
    )
    assert read_output("events").count() == unchanged_df.count() == scored_count > 0
    assert (
        read_output("live/serving_metrics/table")
        .groupBy()
        .sum("predictions")
        .first()[0]
        == 5 * scored_count
    )


def test_detected_drift_triggers_retraining(spark, run, tmp_path):
    common_args = "--reports out:reports --store out:store"
    retrain_cmd = f"retrain --splits out:splits --history out:history --estimators ridge {common_args}"
    run(retrain_cmd, status=1)
    run("split --listings data:listings --output out:splits")
    drift_cmd = "check-drift --reference out:splits/reference --reports out:reports --max-z-shift 0"
    run(drift_cmd, "--current data:current_predictions")
    run(retrain_cmd)
    run("publish-status --output out:status", common_args)
    assert read_table(spark, f"{tmp_path}/status").first().drift_gauge == 1

    (model_path,) = tmp_path.glob("store/runs/*/model")
    input_args = "--requests data:score_requests --cities data:city_prices"
    run(
        f"score-stream --model {model_path} --log out:log --topic out:topic --state out:s",
        input_args,
    )
    assert not read_table(spark, f"{tmp_path}/topic").isEmpty()


def test_posted_events_are_ingested_as_features(spark, run, tmp_path, capsys):
    run("accept --posts data:topic_messages --topic out:topic --quarantine out:refused")
    run("ingest --topic out:topic --events out:events --state out:s --max-messages 50")
    run("materialize --events out:events --online out:online --end 2026-07-03")
    stdout = capsys.readouterr().out
    assert "valid_messages=50" in stdout and "until 2026-07-03 00:00:00+00:00" in stdout

    lookup_args = (
        "--entities data:feature_lookups --time-column lookup_time --fields city"
    )
    run("features --source out:events --output out:found", lookup_args)
    assert read_table(spark, f"{tmp_path}/found").columns[-2:] == [
        "feature_timestamp",
        "city",
    ]


def test_lifecycle_skips_training_without_drift(run, tmp_path):
    identical_inputs = "--reference data:listings --current data:listings"
    run(
        "lifecycle --splits out:none --store out:store --output out:loop",
        identical_inputs,
    )
    assert (tmp_path / "loop" / "history").exists() and not (
        tmp_path / "store"
    ).exists()


def test_monitor_populates_all_output_tables(spark, run, tmp_path):
    run(
        "monitor --output out:live --topic data:topic_messages --samples data:metric_samples",
        "--log data:prediction_log --reference data:listings",
    )
    for name in ("ingest_health", "serving_metrics", "request_drift", "counter_totals"):
        assert not read_table(spark, f"{tmp_path}/live/{name}/table").isEmpty()


def test_score_external_reports_error_per_record_without_exported_models(
    spark, run, tmp_path
):
    (tmp_path / "exported").mkdir()
    run(
        "score-external --requests data:score_requests --cities data:city_prices",
        "--registry data:registry_log --artifacts out:exported --output out:scored",
    )
    scored_rows = read_table(spark, f"{tmp_path}/scored").collect()
    assert scored_rows and all(
        row.prediction is None and row.error_message for row in scored_rows
    )


def test_usage_error_exit_code_differs_from_blocked_promotion(run):
    with pytest.raises(SystemExit) as exc_info:
        run("promote")
    assert exc_info.value.code == USAGE_ERROR
