"""Aggregations of scraped drift gauges over time and across servers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    max_by,
    unix_micros,
    when,
)

from plumbline.functions.times import HOUR, minute_sequence, next_minute
from plumbline.operators.scans import exclusive_scan, scan
from plumbline.operators.windows import rolling_aggregate
from plumbline.telemetry.counters import SERIES_KEY, filter_finite_samples
from plumbline.telemetry.serving import MODEL_LABELS, WINDOW

DATA_DRIFT_METRIC = "model_data_drift_score"
PREDICTION_DRIFT_METRIC = "model_prediction_drift_score"
DRIFT_FLAG_METRIC = "model_drift_detected"


def compute_max_drift_scores(
    samples: DataFrame, staleness: timedelta = WINDOW
) -> DataFrame:
    """Compute the maximum drift score per minute and model, using each series' latest value."""
    return (
        filter_finite_samples(samples, DATA_DRIFT_METRIC, PREDICTION_DRIFT_METRIC)
        .withColumn(
            "evaluated_at",
            explode(minute_sequence(next_minute("scraped_at"), staleness)),
        )
        .groupBy("evaluated_at", *SERIES_KEY)
        .agg(max_by("sample_value", "scraped_at").alias("newest"))
        .groupBy("evaluated_at", "model_name")
        .agg(count("*").alias("series_count"), F.max("newest").alias("max_score"))
    )


def compute_rolling_max_drift(samples: DataFrame) -> DataFrame:
    """Compute each server's maximum data drift score over the trailing hour at each scrape."""
    scores = filter_finite_samples(samples, DATA_DRIFT_METRIC)
    keys = ["instance", *MODEL_LABELS]
    max_scores = rolling_aggregate(
        scores, "scraped_at", keys, HOUR, F.max, "sample_value"
    )
    return max_scores.withColumnRenamed("sample_value", "max_last_hour")


def compute_drift_intervals(samples: DataFrame) -> DataFrame:
    """Group consecutive scrapes with the same drift flag into intervals, per server and model.

    Scrapes in one interval share the timestamp of the next flag change, so a single reverse scan
    provides both the grouping key and the interval's end time.
    """
    keys = ["instance", "model_name"]
    drift_detected = col("drift_detected")
    scraped_at = col("scraped_at")
    flags = filter_finite_samples(samples, DRIFT_FLAG_METRIC).withColumn(
        "backwards", -unix_micros(scraped_at)
    )
    scrapes = flags.groupBy(*keys, scraped_at, "backwards").agg(
        bool_or(col("sample_value") != 0).alias("drift_detected")
    )
    scanned_df = scan(
        scrapes,
        keys,
        ["backwards"],
        sample_from=flags,
        next_calm=exclusive_scan(F.min, when(~drift_detected, scraped_at)),
        next_drift=exclusive_scan(F.min, when(drift_detected, scraped_at)),
    )
    ended_at = when(drift_detected, col("next_calm")).otherwise(col("next_drift"))
    intervals = scanned_df.groupBy(
        *keys, drift_detected, ended_at.alias("ended_at")
    ).agg(
        F.min(scraped_at).alias("started_at"),
        F.max(scraped_at).alias("last_seen_at"),
        count("*").alias("scrapes"),
    )
    return intervals.select(
        *keys, "started_at", "last_seen_at", "ended_at", drift_detected, "scrapes"
    )
