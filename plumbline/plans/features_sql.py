"""DuckDB reference SQL for the feature store queries."""

from plumbline.features.view import PREDICTION_FEATURES, SERVING_FIELDS
from plumbline.plans.events_sql import INGEST_PREDICTION_EVENTS
from plumbline.plans.shared_sql import regression_metrics, expand_template

_SERVING_COLUMNS = expand_template("@", SERVING_FIELDS)
_FEATURE_COLUMNS = expand_template("@", PREDICTION_FEATURES.fields)
_FEATURE_TTL = "INTERVAL 8760 HOURS"
_ORDER_BY_LATEST = (
    "ORDER BY event_timestamp DESC, created_timestamp DESC, event_id DESC NULLS LAST"
)
_LATEST_PER_PROFILE = f"QUALIFY row_number() OVER (PARTITION BY property_profile_id {_ORDER_BY_LATEST}) = 1"


def _online_store(source: str) -> str:
    return f"""
    SELECT property_profile_id, event_id, event_timestamp, created_timestamp, {_FEATURE_COLUMNS}
    FROM (SELECT *, max(created_timestamp) OVER () AS run_end FROM {source})
    WHERE event_timestamp BETWEEN run_end - {_FEATURE_TTL} AND run_end {_LATEST_PER_PROFILE}
    """


_AS_OF_MATCHES = f"""
SELECT l.*, c.* EXCLUDE property_profile_id
FROM feature_lookups l LEFT JOIN current_predictions c
    ON l.property_profile_id = c.property_profile_id
    AND event_timestamp BETWEEN lookup_time - {_FEATURE_TTL} AND lookup_time
QUALIFY row_number() OVER (PARTITION BY lookup_id {_ORDER_BY_LATEST}) = 1
"""

POINT_IN_TIME_FEATURES = f"""
SELECT lookup_id, property_profile_id, lookup_time, event_timestamp AS feature_timestamp, {_SERVING_COLUMNS}
FROM ({_AS_OF_MATCHES})
"""

SERVED_MODEL_ACCURACY = f"""
SELECT model_name, model_version, count(*) AS pairs, {regression_metrics("sale_price", "ml_prediction_value")}
FROM ({_AS_OF_MATCHES}) WHERE isfinite(sale_price) AND isfinite(ml_prediction_value)
GROUP BY model_name, model_version
"""

FEATURE_LOOKUP_COVERAGE = """
WITH aged AS (
    SELECT lookup_id, property_profile_id, lookup_time, count(event_timestamp) AS events,
        min(epoch_us(lookup_time) - epoch_us(event_timestamp))
            FILTER (event_timestamp <= lookup_time) / 1e6 AS age
    FROM feature_lookups LEFT JOIN current_predictions USING (property_profile_id) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN property_profile_id IS NULL OR lookup_time IS NULL THEN 'incomplete'
        WHEN events = 0 THEN 'unknown' WHEN age IS NULL THEN 'too_early'
        WHEN age > 365 * 86400 THEN 'expired' ELSE 'found' END AS outcome
    FROM aged
)
SELECT date_trunc('month', lookup_time)::DATE AS month_start, outcome, count(*) AS lookups,
    avg(age) FILTER (outcome = 'found') AS mean_age_seconds,
    max(age) FILTER (outcome = 'found') AS max_age_seconds
FROM judged GROUP BY ALL
"""

MATERIALIZE_LATEST_FEATURES = _online_store("current_predictions")

REFRESH_FEATURE_STORE = f"""
SELECT * EXCLUDE event_id FROM ({_online_store(f"({INGEST_PREDICTION_EVENTS})")})
"""

MATERIALIZE_INCREMENTAL = f"""
WITH runs AS (
    SELECT run_end, lag(run_end) OVER (ORDER BY run_end) AS previous_end
    FROM (SELECT make_timestamptz(2026, range, 1, 0, 0, 0, 'UTC') AS run_end FROM range(1, 8))
)
SELECT property_profile_id, event_id, event_timestamp, ml_prediction_value, model_version, run_end
FROM current_predictions JOIN runs ON created_timestamp <= run_end AND event_timestamp <= run_end
    AND coalesce(event_timestamp > previous_end, event_timestamp >= run_end - {_FEATURE_TTL})
{_LATEST_PER_PROFILE}
"""

ONLINE_FEATURE_LOOKUP = f"""
SELECT lookup_id, property_profile_id, event_timestamp IS NOT NULL AS found, {_SERVING_COLUMNS}
FROM feature_lookups LEFT JOIN ({MATERIALIZE_LATEST_FEATURES}) USING (property_profile_id)
"""

ONLINE_OFFLINE_SKEW = f"""
WITH offline AS (
    FROM (SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS moment FROM current_predictions)
    WHERE event_timestamp BETWEEN moment - {_FEATURE_TTL} AND moment {_LATEST_PER_PROFILE}
)
SELECT property_profile_id,
    CASE WHEN a.event_timestamp IS NULL THEN 'missing' WHEN b.event_timestamp IS NULL THEN 'expired'
         WHEN a.event_id IS DISTINCT FROM b.event_id THEN 'stale' END AS skew,
    a.event_id AS online_event_id, a.event_timestamp AS online_timestamp,
    b.event_id AS offline_event_id, b.event_timestamp AS offline_timestamp
FROM ({MATERIALIZE_INCREMENTAL}) a FULL JOIN offline b USING (property_profile_id)
WHERE skew IS NOT NULL
"""

OFFLINE_RETRIEVAL_CHECK = f"""
SELECT property_profile_id, event_timestamp,
    row_number() OVER (ORDER BY event_timestamp DESC, property_profile_id)::INT AS recency_no,
    {_SERVING_COLUMNS}
FROM (
    FROM current_predictions
    QUALIFY row_number() OVER (
        PARTITION BY property_profile_id, event_timestamp {_ORDER_BY_LATEST}
    ) = 1
)
QUALIFY recency_no <= 10
"""

ONLINE_RETRIEVAL_CHECK = f"""
SELECT property_profile_id, e.event_timestamp, s.event_timestamp IS NOT NULL AS found, {_SERVING_COLUMNS}
FROM (
    SELECT property_profile_id, event_timestamp FROM current_predictions
    ORDER BY event_timestamp DESC, property_profile_id LIMIT 1
) e LEFT JOIN ({MATERIALIZE_LATEST_FEATURES}) s USING (property_profile_id)
"""

STREAM_ONLINE_FEATURES = f"""
SELECT property_profile_id, event_id, event_timestamp, {_SERVING_COLUMNS} FROM current_predictions {_LATEST_PER_PROFILE}
"""
