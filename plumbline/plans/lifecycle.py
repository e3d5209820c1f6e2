"""Model lifecycle queries: drift reports, retraining, training runs, registry and promotion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.fields import MAIN_MODEL
from plumbline.jobs import retraining
from plumbline.jobs.drift_checks import publish_status
from plumbline.jobs.model_loop import run_model_loop
from plumbline.jobs.promoting import promote
from plumbline.jobs.training import Selection, select_model
from plumbline.lifecycle import promotion, registry, reports, runs, trials
from plumbline.lifecycle.model_store import ModelStore
from plumbline.listings.splitting import split
from plumbline.session import materialize, new_scratch_path
from plumbline.sources.csv_files import read_csv, write_csv
from plumbline.sources.json_files import append_json_lines, read_json_lines
from plumbline.sources.tables import load


def _store_with_registry_copy(spark: SparkSession, data_dir: str) -> ModelStore:
    store = ModelStore(spark, new_scratch_path(spark, "model-store"))
    store.registry.start_from(load(spark, data_dir, "registry_log"))
    return store


def _make_trainer(listings: DataFrame, store: ModelStore) -> Callable[[], Selection]:
    return lambda: select_model(split(listings), store)


def load_drift_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four metrics from each drift report, handling all supported JSON layouts."""
    metrics = reports.report_metrics(load(spark, data_dir, "drift_reports"))
    return metrics.select(
        "report_id", "model_name", "layout", *reports.SCORES, *reports.FLAGS
    )


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision and its reasons for each drift report."""
    decisions = reports.with_decision(
        reports.report_metrics(load(spark, data_dir, "drift_reports"))
    )
    return decisions.select(
        "report_id", "model_name", "checked_at", "retrain_decision", "reasons"
    )


def retrain_history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all retraining decisions to a new history log and return the last five per model."""
    history_path = new_scratch_path(spark, "history")
    append_json_lines(
        retraining.decision_lines(load(spark, data_dir, "drift_reports")), history_path
    )
    is_error = (col("status") == retraining.ERROR).alias("is_error")
    recent_entries = retraining.history_tail(
        retraining.read_history(spark, history_path)
    )
    report_cols = ["model_name", "recency_no", "report_id", "checked_at"]
    return recent_entries.select(*report_cols, is_error, "retrain_decision", "reasons")


def publish_drift_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's champion and latest drift gauges to a status table and return it."""
    inputs = (
        load(spark, data_dir, name)
        for name in ("model_configs", "drift_reports", "registry_log")
    )
    return publish_status(*inputs, new_scratch_path(spark, "drift-status"))


def retrain_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train candidates for models flagged by their latest drift report; return history entries."""
    store = _store_with_registry_copy(spark, data_dir)
    history_entries = retraining.retrain_where_needed(
        load(spark, data_dir, "model_configs"),
        load(spark, data_dir, "drift_reports"),
        store.registry,
        new_scratch_path(spark, "history"),
        _make_trainer(load(spark, data_dir, "listings"), store),
    )
    training_cols = ["candidate_version", "estimator", "test_rmse"]
    return history_entries.select(
        "model_name",
        "report_id",
        "retrain_decision",
        "reasons",
        "status",
        *training_cols
    )


def run_model_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main model's lifecycle, from drift check to promotion, on a copy of the registry."""
    store = _store_with_registry_copy(spark, data_dir)
    listings = load(spark, data_dir, "listings")
    events = load(spark, data_dir, "current_predictions")
    output_path = new_scratch_path(spark, "model-loop")
    return run_model_loop(
        MAIN_MODEL, listings, events, store, output_path, _make_trainer(listings, store)
    )


def quality_gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four promotion quality gates for each model selection run."""
    return promotion.gate_checks(load(spark, data_dir, "training_runs"))


def promote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the candidates that pass all gates in a copy of the registry; return each outcome."""
    model_configs = load(spark, data_dir, "model_configs")
    training_runs = load(spark, data_dir, "training_runs")
    store = _store_with_registry_copy(spark, data_dir)
    decisions = promote(
        model_configs,
        store.registry,
        training_runs,
        new_scratch_path(spark, "promotion"),
    )
    return decisions.drop("checks")


def candidate_versus_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of each model's candidate and champion."""
    registry_log = load(spark, data_dir, "registry_log")
    training_runs = load(spark, data_dir, "training_runs")
    return promotion.head_to_head(registry_log, training_runs)


def smoke_test_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered version's load status, required inputs and sample prediction."""
    table_names = ("registry_log", "model_artifacts", "city_prices")
    return trials.smoke_test_versions(
        *(load(spark, data_dir, name) for name in table_names)
    )


def backtest_before_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's candidate against its champion on historical sales."""
    table_names = (
        "feature_lookups",
        "current_predictions",
        "registry_log",
        "model_artifacts",
    )
    lookups, events, registry_log, artifacts = (
        load(spark, data_dir, name) for name in table_names
    )
    return trials.backtest(
        trials.get_historical_sales(lookups, events), registry_log, artifacts
    )


def resolve_model_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's model URI to a registered model name, version and run."""
    uris = (
        load(spark, data_dir, "score_requests")
        .select("request_id", "model_uri")
        .distinct()
    )
    registry_log = load(spark, data_dir, "registry_log")
    return registry.with_resolved_uri(materialize(uris), registry_log).drop("model_uri")


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model version with the version its alias pointed to at serving time."""
    prediction_log = load(spark, data_dir, "prediction_log")
    registry_log = load(spark, data_dir, "registry_log")
    return registry.audit_served_versions(prediction_log, registry_log)


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each selection run's candidates by validation RMSE, write to CSV and read back."""
    ranking = runs.ranking(load(spark, data_dir, "training_runs"))
    path = new_scratch_path(spark, "ranking")
    write_csv(ranking, path)
    return read_csv(spark, path, ranking.schema.toDDL())


def best_cv_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's best hyperparameters by recorded cross-validation score."""
    return runs.best_parameters(load(spark, data_dir, "training_runs"))


def selection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary of each model selection run and read the summaries back."""
    summaries = runs.summaries(load(spark, data_dir, "training_runs"))
    path = new_scratch_path(spark, "summaries")
    append_json_lines(summaries, path)
    return read_json_lines(spark, path, summaries.schema)
