"""Rates and totals from scraped counters, which reset to zero when a server restarts."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from plumbline.functions.numbers import is_finite, parse_decimal
from plumbline.functions.times import HOUR, floor_time
from plumbline.operators.scans import exclusive_scan, scan
from plumbline.operators.windows import rolling_aggregate, trailing_sums
from plumbline.telemetry.histograms import bucket_quantile
from plumbline.telemetry.serving import MODEL_LABELS, WINDOW

REQUESTS_METRIC = "http_requests_total"
DURATION_METRIC = "http_request_duration_seconds_bucket"
REFRESH_HANDLER = "/drift/refresh"

HTTP_LABELS = ("handler", "http_method", "status")
SERIES_KEY = ("metric", "instance", *HTTP_LABELS, "le", *MODEL_LABELS)


def filter_finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    return samples.filter(col("metric").isin(*metrics) & is_finite("sample_value"))


def _counter_increase(previous: Column, current: Column) -> Column:
    """Return a counter's increase, using its full value after a reset and 0 on its first sample."""
    return when(current < previous, current).otherwise(
        coalesce(current - previous, lit(0.0))
    )


def _with_previous_value(samples: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate samples and add the ``previous`` value per key, with unbounded lookback."""
    scanned_df = scan(
        samples.distinct(),
        keys,
        ["scraped_at"],
        sample_from=samples,
        previous=exclusive_scan(F.max, struct("scraped_at", "sample_value")),
    )
    return scanned_df.withColumn("previous", col("previous.sample_value"))


def with_counter_increases(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add ``step``, the increase since the series' previous sample."""
    increase = _counter_increase(col("previous"), col("sample_value"))
    return _with_previous_value(samples, *SERIES_KEY).withColumn("step", increase)


def compute_request_rates(
    samples: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Compute trailing-window request rates at each minute, per handler, method and status."""
    increases = with_counter_increases(filter_finite_samples(samples, REQUESTS_METRIC))
    windows = trailing_sums(
        increases,
        "scraped_at",
        HTTP_LABELS,
        window_duration,
        {"increase": F.sum("step")},
    )
    return windows.withColumn(
        "per_second", col("increase") / window_duration.total_seconds()
    )


def count_drift_refreshes(samples: DataFrame) -> DataFrame:
    """Count each server's successful drift refreshes over the trailing hour at each scrape."""
    is_successful_refresh = (col("handler") == REFRESH_HANDLER) & (
        col("status") == "2xx"
    )
    increases = with_counter_increases(
        filter_finite_samples(samples, REQUESTS_METRIC).filter(is_successful_refresh)
    )
    refreshes = rolling_aggregate(
        increases, "scraped_at", ["instance"], HOUR, F.sum, "step"
    )
    return refreshes.withColumnRenamed("step", "refreshes_last_hour")


def compute_handler_p95_latency(
    samples: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Estimate p95 latency per minute and handler from histogram buckets over a trailing window.

    Missed scrapes can make cumulative bucket counts non-monotonic, so a running maximum is
    applied first.
    """
    upper_bound = when(col("le") == "+Inf", math.inf).otherwise(parse_decimal("le"))
    increases = with_counter_increases(
        filter_finite_samples(samples, DURATION_METRIC).filter(upper_bound.isNotNull())
    )
    buckets = trailing_sums(
        increases.withColumn("bound", upper_bound),
        "scraped_at",
        ["handler", "bound"],
        window_duration,
        {"count": F.sum("step")},
    )
    bounds = col("histogram.bound")
    counts = col("histogram.count")
    monotonic_counts = transform(
        counts, lambda _, index: array_max(F.slice(counts, 1, index + 1))
    )
    p95_seconds = bucket_quantile(bounds, col("ascending"), 0.95)
    has_inf_bucket = array_max(bounds) == math.inf
    return (
        buckets.groupBy("window_end", "handler")
        .agg(sort_array(collect_list(struct("bound", "count"))).alias("histogram"))
        .withColumn("ascending", monotonic_counts)
        .select(
            "window_end",
            "handler",
            when(has_inf_bucket, array_max(counts)).alias("requests"),
            when(has_inf_bucket, 1000 * p95_seconds).alias("p95_ms"),
        )
    )


def hourly_segments(samples: DataFrame) -> DataFrame:
    """Aggregate each series by hour: sample count, resets, increase, and first and last values."""
    previous = col("previous")
    current = col("sample_value")
    hourly_samples = samples.withColumn("hour_start", floor_time("scraped_at", HOUR))
    return (
        _with_previous_value(hourly_samples, *SERIES_KEY, "hour_start")
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            count("*").alias("samples"),
            count_if(current < previous).alias("restarts"),
            F.sum(_counter_increase(previous, current)).alias("increase"),
            min_by(current, "scraped_at").alias("first_value"),
            max_by(current, "scraped_at").alias("last_value"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )


def compute_lifetime_totals(segments: DataFrame) -> DataFrame:
    """Sum the increases within and between ``hourly_segments``, per server and HTTP labels."""
    previous_segment = exclusive_scan(F.max, struct("hour_start", "last_value"))
    previous = col("preceding.last_value")
    current = col("first_value")
    return (
        scan(segments, SERIES_KEY, ["hour_start"], preceding=previous_segment)
        .groupBy("instance", *HTTP_LABELS)
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("restarts") + count_if(current < previous)).alias("restarts"),
            F.sum(col("increase") + _counter_increase(previous, current)).alias(
                "total_increase"
            ),
            F.max("last_scraped_at").alias("last_scraped_at"),
        )
    )
