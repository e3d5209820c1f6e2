"""DuckDB reference SQL for the serving metric queries."""

from plumbline.plans.shared_sql import expand_template

_MODEL_LABELS = ["model_name", "model_version", "model_alias"]
_LABELS = expand_template("@", [*_MODEL_LABELS, "endpoint"])
_SERIES_KEYS = expand_template(
    "@",
    ["metric", "instance", "handler", "http_method", "status", "le", *_MODEL_LABELS],
)
_LATENCY_BUCKET_BOUNDS = "[5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000, 'inf'::DOUBLE]"

_DEDUPLICATED_LOG = f"""(
    SELECT DISTINCT * REPLACE ({expand_template("coalesce(nullif(@, ''), 'unknown') AS @", _MODEL_LABELS)})
    FROM prediction_log
)"""
_REQUESTS = f"""(
    FROM {_DEDUPLICATED_LOG} QUALIFY record_no = min(record_no) OVER (PARTITION BY request_id)
)"""
_SAMPLES = "(SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))"
_COUNTER_DELTAS = f"""(
    SELECT *, lag(sample_value) OVER (PARTITION BY {_SERIES_KEYS} ORDER BY scraped_at) AS previous,
        CASE WHEN previous IS NULL THEN 0 WHEN sample_value < previous THEN sample_value
             ELSE sample_value - previous END AS step
    FROM {_SAMPLES}
)"""
_LAST_HOUR = (
    "ORDER BY epoch_us(scraped_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW"
)


def _explode_sliding_windows(source: str, time_col: str) -> str:
    """Build SQL that emits each row once per trailing five-minute window containing it."""
    return f"""(
        FROM (
            SELECT *, date_trunc('minute', {time_col}) + to_minutes(unnest(range(6))) AS window_end
            FROM {source}
        ) WHERE {time_col} <= window_end AND {time_col} > window_end - INTERVAL 5 MINUTES
    )"""


def _histogram_p95(buckets: str, keys: str) -> str:
    """Build SQL that interpolates ``p95`` from histogram buckets.

    Each bucket has an upper ``bound``, a cumulative count ``reached`` and the total count ``n``.
    """
    return f"""(
        SELECT *, low + if(isinf(bound), 0, (bound - low) * (0.95 * n - below) / (reached - below))
            AS p95
        FROM (
            SELECT *, lag(bound, 1, 0) OVER up AS low, lag(reached, 1, 0) OVER up AS below
            FROM {buckets} WINDOW up AS (PARTITION BY {keys} ORDER BY bound)
        )
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY reached < 0.95 * n, bound) = 1
    )"""


PREDICTION_COUNTERS = f"""
SELECT {_LABELS}, status, count(*) AS prediction_total,
    (sum(count(*)) OVER ())::BIGINT AS grand_total
FROM {_DEDUPLICATED_LOG} GROUP BY {_LABELS}, status
"""

LATENCY_HISTOGRAM = f"""
SELECT {_LABELS}, le_ms, count(*) FILTER (latency_ms <= le_ms) AS bucket_count,
    count(*) AS requests, sum(latency_ms) AS latency_sum_ms, avg(latency_ms) AS latency_avg_ms
FROM (SELECT *, unnest({_LATENCY_BUCKET_BOUNDS}) AS le_ms FROM {_REQUESTS}) GROUP BY ALL
"""

BATCH_SIZE_HISTOGRAM = f"""
SELECT {_LABELS}, count(*) AS requests, sum(size)::BIGINT AS records, max(size) AS max_size,
    {expand_template("count(*) FILTER (size <= @) AS le_@", [1, 2, 5, 7, 10])}
FROM (
    SELECT *, count(*) OVER request AS size FROM {_DEDUPLICATED_LOG} WHERE status = 'success'
    WINDOW request AS (PARTITION BY request_id) QUALIFY record_no = min(record_no) OVER request
)
GROUP BY ALL
"""

LAST_PREDICTION_VALUE = f"""
SELECT {_LABELS}, prediction AS last_prediction, logged_at, request_id
FROM {_DEDUPLICATED_LOG} WHERE status = 'success' AND prediction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {_LABELS} ORDER BY logged_at DESC, request_id DESC, record_no DESC
) = 1
"""

PREDICTIONS_PER_MINUTE = f"""
SELECT window_end, count(*) AS predictions, count(*) FILTER (status = 'error') AS errors,
    count(*) / 5 AS per_minute
FROM {_explode_sliding_windows(_DEDUPLICATED_LOG, "logged_at")} GROUP BY window_end
"""

LATENCY_P95_BUCKETED = f"""
WITH buckets AS (
    SELECT window_end, bound, count(*) FILTER (latency_ms <= bound) AS reached, count(*) AS n,
        avg(latency_ms) AS avg_ms
    FROM (SELECT *, unnest({_LATENCY_BUCKET_BOUNDS}) AS bound FROM {_explode_sliding_windows(_REQUESTS, "logged_at")})
    GROUP BY ALL
)
SELECT window_end, n AS requests, avg_ms, p95 AS p95_ms
FROM {_histogram_p95("buckets", "window_end")}
"""

TRAILING_LATENCY_BY_MODEL = f"""
SELECT window_end, {_LABELS}, count(*) AS requests, avg(latency_ms) AS avg_latency_ms
FROM {_explode_sliding_windows(_REQUESTS, "logged_at")} GROUP BY ALL
"""

HTTP_REQUEST_RATES = f"""
SELECT window_end, handler, http_method, status, sum(step) AS increase,
    sum(step) / 300 AS per_second
FROM {_explode_sliding_windows(_COUNTER_DELTAS, "scraped_at")} WHERE metric = 'http_requests_total' GROUP BY ALL
"""

DRIFT_REFRESH_INCREASE = f"""
SELECT DISTINCT instance, scraped_at,
    sum(step) OVER (PARTITION BY instance {_LAST_HOUR}) AS refreshes_last_hour
FROM {_COUNTER_DELTAS} WHERE metric = 'http_requests_total' AND handler = '/drift/refresh' AND status = '2xx'
"""

HANDLER_LATENCY_P95 = f"""
WITH counts AS (
    SELECT window_end, handler, try_cast(le AS DOUBLE) AS bound, sum(step) AS counted
    FROM {_explode_sliding_windows(_COUNTER_DELTAS, "scraped_at")}
    WHERE metric = 'http_request_duration_seconds_bucket' AND (le = '+Inf' OR isfinite(bound))
    GROUP BY ALL
), buckets AS (
    SELECT *, max(counted) OVER (histogram ORDER BY bound) AS reached,
        if(isinf(max(bound) OVER histogram), max(counted) OVER histogram, NULL) AS n,
        count(*) OVER histogram AS bounds
    FROM counts WINDOW histogram AS (PARTITION BY window_end, handler)
)
SELECT window_end, handler, n AS requests, if(n > 0 AND bounds > 1, 1000 * p95, NULL) AS p95_ms
FROM {_histogram_p95("buckets", "window_end, handler")}
"""

MAX_DRIFT_SCORE = f"""
SELECT window_end AS evaluated_at, model_name, count(*) AS series_count,
    max(sample_value) AS max_score
FROM (
    FROM {_explode_sliding_windows(_SAMPLES, "scraped_at")}
    WHERE metric IN ('model_data_drift_score', 'model_prediction_drift_score')
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY window_end, {_SERIES_KEYS})
)
GROUP BY ALL
"""

MAX_DATA_DRIFT_LAST_HOUR = f"""
SELECT DISTINCT instance, {expand_template("@", _MODEL_LABELS)}, scraped_at,
    max(sample_value) OVER (PARTITION BY instance, {expand_template("@", _MODEL_LABELS)} {_LAST_HOUR})
        AS max_last_hour
FROM {_SAMPLES} WHERE metric = 'model_data_drift_score'
"""

DRIFT_STATUS_TIMELINE = f"""
WITH flags AS (
    SELECT instance, model_name, scraped_at, bool_or(sample_value <> 0) AS drift_detected
    FROM {_SAMPLES} WHERE metric = 'model_drift_detected' GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY instance, model_name ORDER BY scraped_at)
        - row_number() OVER (PARTITION BY instance, model_name, drift_detected ORDER BY scraped_at)
        AS island
    FROM flags
)
SELECT instance, model_name, min(scraped_at) AS started_at, max(scraped_at) AS last_seen_at,
    lead(min(scraped_at)) OVER (PARTITION BY instance, model_name ORDER BY min(scraped_at))
        AS ended_at,
    drift_detected, count(*) AS scrapes
FROM islands GROUP BY instance, model_name, drift_detected, island
"""

STREAM_SERVING_METRICS = f"""
SELECT window_start, {_LABELS}, count(*) FILTER (status = 'success') AS predictions,
    count(*) FILTER (status = 'error') AS errors, count(*) FILTER (record_no = 0) AS requests,
    avg(latency_ms) FILTER (record_no = 0) AS avg_latency_ms
FROM (
    SELECT *, date_trunc('minute', logged_at) - to_minutes(unnest(range(5))) AS window_start
    FROM {_DEDUPLICATED_LOG}
)
GROUP BY ALL
"""

STREAM_COUNTER_TOTALS = f"""
SELECT instance, handler, http_method, status, count(*) AS samples,
    count(*) FILTER (sample_value < previous) AS restarts, sum(step) AS total_increase,
    max(scraped_at) AS last_scraped_at
FROM {_COUNTER_DELTAS} WHERE metric = 'http_requests_total' GROUP BY ALL
"""
