"""Queries for scoring requests and prediction log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from plumbline import schemas
from plumbline.events.building import parse_published_predictions
from plumbline.fields import LOG_KEY, MAIN_MODEL, TAG_FIELDS
from plumbline.jobs import batch_scoring
from plumbline.lifecycle.model_store import ModelStore
from plumbline.lifecycle.registry import CANDIDATE, CHAMPION, get_registered_runs
from plumbline.listings.cleaning import get_training_rows
from plumbline.models.linear import LinearLearner, gather_statistics
from plumbline.models.preprocessing import learn_preprocessor
from plumbline.models.saved import load_model, save_model
from plumbline.scoring import logged, registered, requests
from plumbline.scoring.answers import ServedModel
from plumbline.session import materialize, new_scratch_path
from plumbline.sources.logs import prediction_log
from plumbline.sources.tables import (
    load,
    repartition_small_input,
    stream_table,
    table_path,
)
from plumbline.sources.topics import FolderTopic
from plumbline.streaming.live import score_and_publish

SCORING_ALPHA = 1.0
NEW_VERSION_ALPHAS = {CHAMPION: 100.0, CANDIDATE: 1.0}


def _train_and_reload_ridge_model(spark: SparkSession, data_dir: str) -> ServedModel:
    """Train a ridge model on all valid listings, save it and return the reloaded model."""
    training_rows = get_training_rows(load(spark, data_dir, "listings"))
    model_path = new_scratch_path(spark, "model")
    save_model(spark, LinearLearner().fit(training_rows, SCORING_ALPHA), model_path)
    return ServedModel(
        load_model(spark, model_path), MAIN_MODEL, f"models:/{MAIN_MODEL}/1", "1"
    )


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        repartition_small_input(load(spark, data_dir, "score_requests"))
    )


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests and return the validation status of each distinct request."""
    is_rejected = col("status") == "rejected"
    validated = _load_validated_requests(spark, data_dir).drop(
        "typed_records", "record_texts"
    )
    results = materialize(validated.withColumn("body", when(is_rejected, col("body"))))
    quarantine = batch_scoring.open_request_quarantine(
        spark, new_scratch_path(spark, "quarantine")
    )
    quarantine.append(results.filter(is_rejected))
    return results.select("request_id", "status", "records", "bad_records").distinct()


def normalize_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields and normalize values in the records of successful requests."""
    city_prices = load(spark, data_dir, "city_prices")
    records = requests.normalize_records(
        _load_validated_requests(spark, data_dir), city_prices
    )
    return records.select(*LOG_KEY, *requests.RECORD_FIELDS).distinct()


def coerce_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record with the entry form's lenient rules and report unparseable numbers."""
    return requests.parse_form_records(
        repartition_small_input(load(spark, data_dir, "score_requests"))
    ).distinct()


def encode_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and scale normalized records with a preprocessor fitted on the listings."""
    preprocessor = learn_preprocessor(
        get_training_rows(load(spark, data_dir, "listings"))
    )
    records = preprocessor.with_inputs(normalize_score_records(spark, data_dir))
    return records.select(*LOG_KEY, preprocessor.encoded().alias("inputs"))


def score_and_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with a saved ridge model and return the resulting CSV prediction log."""
    log_path = new_scratch_path(spark, "prediction-log")
    batch_scoring.score_requests(
        load(spark, data_dir, "score_requests"),
        load(spark, data_dir, "city_prices"),
        _train_and_reload_ridge_model(spark, data_dir),
        log_path,
        new_scratch_path(spark, "quarantine"),
    )
    response_cols = ["status", "prediction", "score", "input_features", "error_message"]
    return (
        prediction_log(spark, log_path)
        .read()
        .select(*LOG_KEY, "logged_at", "endpoint", *response_cols)
    )


def score_with_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the exported model its URI resolves to, or report why it failed."""
    table_names = ("score_requests", "city_prices", "registry_log", "model_artifacts")
    return registered.score_by_uri(
        *(load(spark, data_dir, name) for name in table_names)
    )


def train_register_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new champion and candidate per model, score requests by URI and return the log."""
    store = ModelStore(spark, new_scratch_path(spark, "model-store"))
    store.registry.start_from(registry_log := load(spark, data_dir, "registry_log"))
    statistics = gather_statistics(get_training_rows(load(spark, data_dir, "listings")))
    models = get_registered_runs(registry_log).select("model_name").distinct()
    for alias, alpha in NEW_VERSION_ALPHAS.items():
        save_model(spark, statistics.solve(alpha), store.model_path(f"ridge-{alpha}"))
        store.registry.register(models, f"ridge-{alpha}", alias)

    log_path = new_scratch_path(spark, "prediction-log")
    batch_scoring.score_requests_by_uri(
        load(spark, data_dir, "score_requests"),
        load(spark, data_dir, "city_prices"),
        store,
        load(spark, data_dir, "model_artifacts"),
        log_path,
        new_scratch_path(spark, "quarantine"),
    )
    return prediction_log(spark, log_path).read()


def stream_score_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log the streamed requests, and return the events published for their records."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    score_and_publish(
        stream_table(
            spark, table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS
        ),
        load(spark, data_dir, "city_prices"),
        _train_and_reload_ridge_model(spark, data_dir),
        new_scratch_path(spark, "prediction-log"),
        topic,
        new_scratch_path(spark, "scoring"),
    )
    return parse_published_predictions(topic.read()).select(
        *LOG_KEY,
        "ml_prediction_value",
        "baseline_estimate_value",
        "msg_key",
        "msg_value",
    )


def rescore_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored events with a new ridge model; return the served and new predictions."""
    events = load(spark, data_dir, "current_predictions")
    model = _train_and_reload_ridge_model(spark, data_dir).model
    return batch_scoring.rescore_events(
        events, model, new_scratch_path(spark, "rescored")
    )


def baseline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged prediction's deviation from the baseline (base price times area)."""
    prediction_log = load(spark, data_dir, "prediction_log")
    city_prices = load(spark, data_dir, "city_prices")
    return (
        logged.compute_baseline_gaps(
            repartition_small_input(prediction_log), city_prices
        )
        .select(*LOG_KEY, *TAG_FIELDS)
        .distinct()
    )


def scoring_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful requests with duplicate, missing or invalid log rows."""
    return logged.find_contract_violations(
        repartition_small_input(load(spark, data_dir, "prediction_log"))
    )


def extract_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode failed requests into individual records for rescoring."""
    return logged.explode_failed_requests(load(spark, data_dir, "prediction_log"))


def archive_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deduplicated prediction log to its CSV archive and read the archive back."""
    archive = prediction_log(spark, new_scratch_path(spark, "archive"))
    archive.append(load(spark, data_dir, "prediction_log"))
    return archive.read()
