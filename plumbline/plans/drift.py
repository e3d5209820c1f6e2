"""Drift queries, using the listings as reference data and the stored events as current data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull

from plumbline import schemas
from plumbline.drift import distances, mean_shift
from plumbline.drift.distances import DISTANCE_LIMIT, reaches
from plumbline.drift.mean_shift import DEFAULT_RULE, TOLERANCE
from plumbline.fields import FEATURES
from plumbline.functions.properties import canonical_categories
from plumbline.jobs.drift_checks import run_drift_check
from plumbline.lifecycle.reports import DEFAULT_THRESHOLDS
from plumbline.listings.splitting import split
from plumbline.session import new_scratch_path
from plumbline.sources.tables import load, stream_table, table_path
from plumbline.streaming.monitors import track_request_drift

LOW_CARDINALITY_FEATURES = (
    "property_type",
    "neighborhood",
    "city",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
)
CURRENT_PREDICTIONS_START = datetime(2026, 1, 1, tzinfo=UTC)

_COUNT_COLUMNS = ("reference_count", "current_count")


def _load_reference_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "listings"), load(
        spark, data_dir, "current_predictions"
    )


def _load_drift_input(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    return distances.two_sides(*_load_reference_and_current(spark, data_dir), columns)


def check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both drift reports and return one row with the retraining decision and its reasons."""
    return run_drift_check(
        *_load_reference_and_current(spark, data_dir),
        new_scratch_path(spark, "drift-report"),
    )


def drift_z_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean shift, in reference standard deviations."""
    reference, current = (
        mean_shift.moments(df, FEATURES)
        for df in _load_reference_and_current(spark, data_dir)
    )
    return mean_shift.per_feature(mean_shift.against(reference, current))


def drift_between_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean shifts from the train to the test split, as a baseline for sampling noise."""
    splits = split(load(spark, data_dir, "listings"))
    train, test = (
        mean_shift.moments(df, FEATURES) for df in (splits.train, splits.test)
    )
    return mean_shift.per_feature(mean_shift.against(train, test))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact Wasserstein distance, raw and normalized by reference stddev."""
    return distances.numeric_distances(
        _load_drift_input(spark, data_dir), FEATURES
    ).select(
        "feature",
        "distance",
        "normed_distance",
        reaches("normed_distance").alias("drifted"),
    )


def drift_wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's normalized Wasserstein distance, shuffling only a bounded grid."""
    return distances.approximate_wasserstein(
        _load_drift_input(spark, data_dir), FEATURES
    ).select(
        "feature",
        *_COUNT_COLUMNS,
        "normed_distance",
        reaches("normed_distance").alias("drifted"),
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jensen-Shannon distance of each categorical or low-cardinality feature."""
    input_df = _load_drift_input(spark, data_dir, LOW_CARDINALITY_FEATURES).withColumns(
        canonical_categories()
    )
    return distances.categorical_distances(input_df, LOW_CARDINALITY_FEATURES).select(
        "feature", "categories", "distance", reaches("distance").alias("drifted")
    )


def drift_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature drift using the appropriate distance metric, plus dataset-level drift."""
    report_df = distances.column_report(
        distances.numeric_distances(_load_drift_input(spark, data_dir), FEATURES)
    )
    return report_df.select(
        inline_outer("columns"), "drifted_columns", "drifted_share", "dataset_drift"
    )


def drift_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean shift and normalized distance per city."""
    input_df = _load_drift_input(spark, data_dir, ["city", *FEATURES]).dropna(
        subset="city"
    )
    distances_df = distances.numeric_distances(input_df, FEATURES, ["city"])
    return distances_df.filter(isnotnull("distance")).select(
        "city",
        "feature",
        *_COUNT_COLUMNS,
        "z_shift",
        "normed_distance",
        reaches("z_shift", DEFAULT_RULE.max_z_shift - TOLERANCE).alias("mean_drifted"),
        reaches("normed_distance", DISTANCE_LIMIT - TOLERANCE).alias(
            "distribution_drifted"
        ),
    )


def drift_by_model_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the retraining rule for all configured models, each with its own settings."""
    configs_df = load(spark, data_dir, "model_configs")
    return mean_shift.by_model_config(
        configs_df, *_load_reference_and_current(spark, data_dir)
    )


def drift_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data drift score for each month of events."""
    return mean_shift.monthly_trend(
        *_load_reference_and_current(spark, data_dir), FEATURES, "event_timestamp"
    )


def drift_rebaseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each model's retraining history, resetting its reference after every retraining."""
    events_df = load(spark, data_dir, "current_predictions")
    return mean_shift.rebaseline_history(
        events_df, FEATURES, "model_name", "event_timestamp"
    )


def prediction_drift_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model's predictions from 2026 onward against its earlier ones."""
    events_df = load(spark, data_dir, "current_predictions").dropna(subset="model_name")
    input_df = events_df.withColumn(
        "is_current", col("event_timestamp") >= CURRENT_PREDICTIONS_START
    )
    distances_df = distances.numeric_distances(
        input_df, ["ml_prediction_value"], ["model_name"]
    )
    threshold = DEFAULT_THRESHOLDS.prediction_drift_threshold
    models_df = (
        events_df.select("model_name")
        .distinct()
        .join(distances_df, "model_name", "left")
    )
    return models_df.fillna(0, _COUNT_COLUMNS).select(
        "model_name",
        *_COUNT_COLUMNS,
        col("normed_distance").alias("prediction_drift_score"),
        reaches("normed_distance", threshold).alias("retrain_suggested"),
    )


def stream_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and track hourly input feature drift against the listings."""
    log_stream = stream_table(
        spark, table_path(data_dir, "prediction_log"), schemas.PREDICTION_LOG
    )
    listings_df = load(spark, data_dir, "listings")
    return track_request_drift(
        log_stream, listings_df, new_scratch_path(spark, "request-drift")
    )
