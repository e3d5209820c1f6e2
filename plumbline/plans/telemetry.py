"""Serving dashboard queries over the prediction log and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.session import new_scratch_path
from plumbline.sources.tables import load, stream_table, table_path
from plumbline.streaming import monitors
from plumbline.telemetry import counters, gauges, serving


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by model, endpoint and status, with a grand total."""
    return serving.count_by_status(load(spark, data_dir, "prediction_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative request latency histogram per model and endpoint."""
    return serving.compute_latency_histogram(load(spark, data_dir, "prediction_log"))


def batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch size histogram of successful requests per model and endpoint."""
    return serving.compute_batch_size_histogram(load(spark, data_dir, "prediction_log"))


def last_prediction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per model and endpoint."""
    return serving.get_latest_predictions(load(spark, data_dir, "prediction_log"))


def predictions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput over a five-minute window that slides every minute."""
    return serving.compute_throughput(load(spark, data_dir, "prediction_log"))


def latency_p95_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and histogram-based p95 latency over the trailing five minutes."""
    return serving.compute_rolling_latency(load(spark, data_dir, "prediction_log"))


def trailing_latency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rolling mean latency per model and endpoint, for every minute."""
    return serving.compute_rolling_mean_latency(load(spark, data_dir, "prediction_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per endpoint using a sketch instead of fixed buckets."""
    return serving.compute_daily_latency(load(spark, data_dir, "prediction_log"))


def http_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by handler, method and status over the trailing five minutes."""
    return counters.compute_request_rates(load(spark, data_dir, "metric_samples"))


def drift_refresh_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful drift refreshes per instance in the trailing hour; 0 means they stopped."""
    return counters.count_drift_refreshes(load(spark, data_dir, "metric_samples"))


def handler_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency per handler over the trailing five minutes."""
    return counters.compute_handler_p95_latency(load(spark, data_dir, "metric_samples"))


def max_drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drift score across instances, per model and minute."""
    return gauges.compute_max_drift_scores(load(spark, data_dir, "metric_samples"))


def max_data_drift_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum data drift score per instance over the trailing hour."""
    return gauges.compute_rolling_max_drift(load(spark, data_dir, "metric_samples"))


def drift_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals with and without detected drift for each instance."""
    return gauges.compute_drift_intervals(load(spark, data_dir, "metric_samples"))


def stream_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track throughput, errors and latency over sliding windows of the prediction log stream."""
    log_stream = stream_table(
        spark, table_path(data_dir, "prediction_log"), schemas.PREDICTION_LOG
    )
    return monitors.track_serving_metrics(
        log_stream, new_scratch_path(spark, "serving-metrics")
    )


def stream_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative request totals per instance across restarts from streamed samples."""
    samples = stream_table(
        spark, table_path(data_dir, "metric_samples"), schemas.METRIC_SAMPLES
    )
    return monitors.track_counter_totals(
        samples, new_scratch_path(spark, "counter-totals")
    )
