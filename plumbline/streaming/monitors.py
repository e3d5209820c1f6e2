"""Streaming monitors for model serving: request drift, throughput, latency and counter totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.drift import mean_shift
from plumbline.fields import FEATURES, LOG_KEY
from plumbline.functions.times import HOUR, floor_time
from plumbline.scoring.logged import extract_logged_features
from plumbline.session import materialize
from plumbline.sources.snapshots import SnapshotTable
from plumbline.streaming.hourly import HourlyAggregator
from plumbline.telemetry import counters, serving


def track_request_drift(
    log_df: DataFrame, reference_df: DataFrame, output_dir: str
) -> DataFrame:
    """Track the hourly mean shift of each scored feature relative to the reference data."""
    baseline = materialize(mean_shift.moments(reference_df, FEATURES))

    def compute_hourly_drift(df: DataFrame) -> DataFrame:
        hourly_moments = mean_shift.moments(
            df, FEATURES, [floor_time("logged_at", HOUR).alias("hour_start")]
        )
        shifts = mean_shift.per_feature(
            mean_shift.against(baseline, hourly_moments), ["hour_start"]
        )
        return shifts.filter(col("current_count") > 0).select(
            "hour_start",
            "feature",
            "current_count",
            "current_mean",
            "z_shift",
            "drifted",
        )

    features_df = extract_logged_features(log_df).select(
        *LOG_KEY, "logged_at", *FEATURES
    )
    return HourlyAggregator(
        LOG_KEY, "logged_at", compute_hourly_drift, "hour_start"
    ).track(features_df, output_dir)


def track_serving_metrics(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Track predictions, errors, requests and mean latency over sliding five-minute windows."""
    predictions = serving.fill_missing_labels(log_df).select(
        *LOG_KEY, "logged_at", *serving.LABELS, "status", "latency_ms"
    )
    aggregator = HourlyAggregator(
        LOG_KEY, "logged_at", serving.sliding_windows, "window_start", serving.WINDOW
    )
    return aggregator.track(predictions, output_dir)


def track_counter_totals(samples: DataFrame, output_dir: str) -> DataFrame:
    """Update each server's lifetime request totals in ``<output_dir>/table`` and return that table.

    Totals are computed from hourly segments, so a late sample changes only one segment of its
    series.
    """
    request_samples = counters.filter_finite_samples(samples, counters.REQUESTS_METRIC)
    keys = [*counters.SERIES_KEY, "scraped_at"]
    aggregator = HourlyAggregator(
        keys, "scraped_at", counters.hourly_segments, "hour_start"
    )
    segments = aggregator.track(request_samples, f"{output_dir}/segments")
    table = SnapshotTable(samples.sparkSession, f"{output_dir}/table")
    table.replace(counters.compute_lifetime_totals(segments))
    return table.read()
