"""Counter, latency and throughput metrics from the prediction log, which survives restarts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_divide,
    when,
)

from plumbline.fields import LOG_KEY
from plumbline.functions.texts import or_default
from plumbline.functions.times import (
    MINUTE,
    floor_time,
    minute_sequence,
    shift_time,
    utc_date,
)
from plumbline.operators.latest import latest_per_key
from plumbline.operators.summaries import approximate_quantiles
from plumbline.operators.windows import trailing_sums
from plumbline.telemetry.histograms import LATENCY_BOUNDS_MS, bucket_quantile

MODEL_LABELS = ("model_name", "model_version", "model_alias")
LABELS = (*MODEL_LABELS, "endpoint")
WINDOW = timedelta(minutes=5)
BATCH_SIZE_BOUNDS = (1, 2, 5, 7, 10)
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def fill_missing_labels(log_df: DataFrame) -> DataFrame:
    """Replace null and empty model labels with ``unknown``."""
    return log_df.withColumns(
        {name: or_default(name, "unknown") for name in MODEL_LABELS}
    )


def _deduplicate_log(log_df: DataFrame, *columns: str) -> DataFrame:
    return log_df.select(*LOG_KEY, *columns).distinct()


def _get_timed_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the first row of each timed request, since all its rows repeat the same latency."""
    timed_df = log_df.filter(isnotnull("latency_ms")).select(
        *LOG_KEY, "latency_ms", *columns
    )
    return latest_per_key(timed_df, ["request_id"], [-col("record_no")])


def _cumulative_bucket_counts(column: str, bounds: Sequence[float]) -> list[Column]:
    return [count_if(col(column) <= bound) for bound in bounds]


def _latency_bounds() -> Column:
    return lit([float(bound) for bound in LATENCY_BOUNDS_MS])


def count_by_status(log_df: DataFrame) -> DataFrame:
    """Count log rows by label set and status. Successes count per record, errors per request."""
    keys = [*LABELS, "status"]
    counts_df = (
        _deduplicate_log(fill_missing_labels(log_df), *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("prediction_total"))
    )
    return counts_df.withColumn(
        "grand_total", counts_df.agg(F.sum("prediction_total")).scalar()
    )


def compute_latency_histogram(log_df: DataFrame) -> DataFrame:
    """Return one row per label set and cumulative latency bucket, with count, sum and mean."""
    stats_df = (
        _get_timed_requests(fill_missing_labels(log_df), *LABELS)
        .groupBy(*LABELS)
        .agg(
            array(*_cumulative_bucket_counts("latency_ms", LATENCY_BOUNDS_MS)).alias(
                "counts"
            ),
            F.count("*").alias("requests"),
            F.sum("latency_ms").alias("latency_sum_ms"),
            avg("latency_ms").alias("latency_avg_ms"),
        )
    )
    buckets = explode(map_from_arrays(_latency_bounds(), "counts")).alias(
        "le_ms", "bucket_count"
    )
    return stats_df.select(
        *LABELS, buckets, "requests", "latency_sum_ms", "latency_avg_ms"
    )


def compute_batch_size_histogram(log_df: DataFrame) -> DataFrame:
    """Compute a cumulative histogram of records per successful request for each label set."""
    buckets = zip(
        BATCH_SIZE_BOUNDS, _cumulative_bucket_counts("size", BATCH_SIZE_BOUNDS)
    )
    return (
        _deduplicate_log(
            fill_missing_labels(log_df.filter(col("status") == "success")), *LABELS
        )
        .groupBy("request_id")
        .agg(
            min_by(struct(*LABELS), "record_no").alias("labels"),
            F.count("*").alias("size"),
        )
        .select("labels.*", "size")
        .groupBy(*LABELS)
        .agg(
            F.count("*").alias("requests"),
            F.sum("size").alias("records"),
            F.max("size").alias("max_size"),
            *(count.alias(f"le_{bound}") for bound, count in buckets),
        )
    )


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each label set, with its timestamp and request ID."""
    predictions_df = log_df.filter(
        (col("status") == "success") & isnotnull("prediction")
    )
    order_by = ["logged_at", *LOG_KEY]
    df = fill_missing_labels(predictions_df).select(
        *LABELS, col("prediction").alias("last_prediction"), *order_by
    )
    return latest_per_key(df, LABELS, order_by).drop("record_no")


def compute_throughput(log_df: DataFrame, span: timedelta = WINDOW) -> DataFrame:
    """Compute the row count, error count and rows per minute in each minute's trailing window."""
    aggs = {"predictions": F.count("*"), "errors": count_if(col("status") == "error")}
    windowed_df = trailing_sums(
        _deduplicate_log(log_df, "logged_at", "status"), "logged_at", [], span, aggs
    )
    return windowed_df.withColumn("per_minute", col("predictions") / (span / MINUTE))


def compute_rolling_latency(log_df: DataFrame, span: timedelta = WINDOW) -> DataFrame:
    """Compute mean and histogram-estimated p95 latency in each minute's trailing window."""
    counts = _cumulative_bucket_counts("latency_ms", LATENCY_BOUNDS_MS)
    buckets = {f"bucket_{index}": count for index, count in enumerate(counts)}
    aggs = {"requests": F.count("*"), "total_ms": F.sum("latency_ms"), **buckets}
    return trailing_sums(
        _get_timed_requests(log_df, "logged_at"), "logged_at", [], span, aggs
    ).select(
        "window_end",
        "requests",
        (col("total_ms") / col("requests")).alias("avg_ms"),
        bucket_quantile(_latency_bounds(), array(*buckets), 0.95).alias("p95_ms"),
    )


def compute_rolling_mean_latency(
    log_df: DataFrame, span: timedelta = WINDOW
) -> DataFrame:
    """Compute request count and mean latency per label set in each minute's trailing window."""
    requests_df = _get_timed_requests(fill_missing_labels(log_df), "logged_at", *LABELS)
    aggs = {"requests": F.count("*"), "total_ms": F.sum("latency_ms")}
    mean_latency = (col("total_ms") / col("requests")).alias("avg_latency_ms")
    windowed_df = trailing_sums(requests_df, "logged_at", LABELS, span, aggs)
    return windowed_df.select("window_end", *LABELS, "requests", mean_latency)


def compute_daily_latency(log_df: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per UTC day and endpoint. Count and max are exact."""
    return (
        _get_timed_requests(log_df, "logged_at", "endpoint")
        .groupBy(utc_date("logged_at").alias("log_date"), "endpoint")
        .agg(
            F.count("*").alias("requests"),
            *approximate_quantiles("latency_ms", PERCENTILES),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def sliding_windows(rows: DataFrame, span: timedelta = WINDOW) -> DataFrame:
    """Aggregate deduplicated, labelled log rows per label set over windows sliding by a minute."""
    status = col("status")
    is_first_record = col("record_no") == 0
    latency = when(is_first_record, col("latency_ms"))
    per_minute_df = rows.groupBy(
        floor_time("logged_at", MINUTE).alias("minute"), *LABELS
    ).agg(
        count_if(status == "success").alias("predictions"),
        count_if(status == "error").alias("errors"),
        count_if(is_first_record).alias("requests"),
        F.count(latency).alias("timed"),
        F.sum(latency).alias("total_ms"),
    )
    window_starts = minute_sequence(shift_time("minute", MINUTE - span), span)
    return (
        per_minute_df.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", *LABELS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("predictions", "errors", "requests")
            ),
            try_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_latency_ms"),
        )
    )
