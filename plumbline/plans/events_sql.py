"""DuckDB reference SQL for the event queries."""

from plumbline.fields import (
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    PROFILE_FIELDS,
    PROFILE_STRING_FIELDS,
    TAG_FIELDS,
)
from plumbline.plans.shared_sql import (
    expand_template,
    json_decimal,
    json_type,
    try_parse_json,
)

_NUMERIC_FEATURE = json_decimal("doc", "features.@")
_TAG_VALUE = json_decimal("doc", "prediction_tags.@")
_IS_INVALID_TAG = f"({json_type('doc', 'prediction_tags.@')} NOT IN ('ABSENT', 'NULL') AND {_TAG_VALUE} IS NULL)"
_MISSING_FEATURE = f"if({json_type('doc', 'features.@')} = 'ABSENT', '@', NULL)"
_ISO_TIME = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"

_VALIDATED_MESSAGES = f"""
WITH documents AS (SELECT *, {try_parse_json("try(decode(msg_value))")} AS doc FROM topic_messages),
opened AS (
    SELECT *, coalesce(doc ->> '$.event_timestamp', '') AS sent,
        CASE WHEN sent = '' THEN broker_time
             WHEN regexp_full_match(sent, '{_ISO_TIME}') THEN try_cast(sent AS TIMESTAMPTZ)
        END AS happened,
        list_filter([{expand_template(_MISSING_FEATURE, PROFILE_FIELDS)}], lambda name: name IS NOT NULL) AS absent
    FROM documents
)
SELECT *, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(len(json_keys(doc, '$.features')), 0) = 0 THEN 'no_features'
    WHEN len(absent) > 0 THEN 'missing_features'
    WHEN {expand_template(f"{_NUMERIC_FEATURE} IS NULL", NUMERIC_FIELDS, " OR ")} THEN 'not_numeric'
    WHEN {expand_template(_IS_INVALID_TAG, TAG_FIELDS, " OR ")} THEN 'not_numeric'
    WHEN happened IS NULL THEN 'bad_timestamp' END AS reason
FROM opened
"""

VALIDATE_EVENTS = f"""
SELECT msg_partition, msg_offset, reason IS NULL AS valid, reason,
    if(reason = 'missing_features', absent, []) AS missing_fields
FROM ({_VALIDATED_MESSAGES})
"""

FLATTEN_EVENTS = f"""
SELECT msg_partition, msg_offset, doc ->> '$.event_id' AS event_id,
    if(json_exists(doc, '$.event_type'), doc ->> '$.event_type', 'price_prediction') AS event_type,
    if(json_exists(doc, '$.event_version'), doc ->> '$.event_version', '1.0') AS event_version,
    happened AS event_timestamp, broker_time AS created_timestamp,
    {expand_template("doc ->> '$.@' AS @", ["source_system", "endpoint", "target_topic"])},
    {expand_template("doc ->> '$.model.@' AS @", MODEL_FIELDS)}, {expand_template(f"{_TAG_VALUE} AS @", TAG_FIELDS)},
    {expand_template("doc ->> '$.features.@' AS @", PROFILE_STRING_FIELDS)}, {expand_template(f"{_NUMERIC_FEATURE} AS @", NUMERIC_FIELDS)},
    doc ->> '$.features.property_type_label' AS property_type_label
FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NULL
"""

_EVENTS_WITH_PROFILE_KEY = f"""
SELECT *, concat_ws('|', {expand_template("coalesce(@::VARCHAR, 'None')", PROFILE_FIELDS)}) AS profile_text,
    left(sha256(profile_text), 32) AS property_profile_id
FROM ({FLATTEN_EVENTS})
"""

PROPERTY_PROFILE_KEYS = f"""
SELECT msg_partition, msg_offset, profile_text, property_profile_id FROM ({_EVENTS_WITH_PROFILE_KEY})
"""

_IS_LATEST_ARRIVAL = """row_number() OVER (
    PARTITION BY event_id
    ORDER BY msg_offset IS NULL, created_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1"""

INGEST_PREDICTION_EVENTS = f"""
SELECT * EXCLUDE (msg_partition, msg_offset, profile_text)
FROM (FROM current_predictions UNION ALL BY NAME ({_EVENTS_WITH_PROFILE_KEY})) QUALIFY {_IS_LATEST_ARRIVAL}
"""

UPSERT_CURRENT_PREDICTIONS = f"""
WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
    FROM ({FLATTEN_EVENTS}) QUALIFY {_IS_LATEST_ARRIVAL}
)
SELECT coalesce(m.event_id, s.event_id) AS event_id,
    CASE WHEN copies IS NULL THEN 'kept' WHEN s.event_timestamp IS NULL THEN 'inserted'
         ELSE 'replaced' END AS outcome,
    coalesce(copies, 0) AS messages,
    coalesce(m.event_timestamp, s.event_timestamp) AS event_timestamp,
    if(copies IS NULL, s.ml_prediction_value, m.ml_prediction_value) AS ml_prediction_value,
    s.event_timestamp AS previous_event_timestamp, s.ml_prediction_value AS previous_prediction
FROM sent m FULL JOIN current_predictions s ON m.event_id IS NOT DISTINCT FROM s.event_id
"""

CONSUME_IN_BOUNDED_RUNS = f"""
SELECT run_no, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
    count(*) - count(reason) AS valid_messages, count(reason) AS skipped_messages
FROM (
    SELECT *, 1 + count(*) FILTER (reason IS NULL) OVER (
        ORDER BY broker_time, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) // 100 AS run_no
    FROM ({_VALIDATED_MESSAGES})
)
GROUP BY ALL
"""

EVENT_LATENESS = f"""
WITH timed AS (
    SELECT *, epoch_us(least(event_timestamp, created_timestamp)) AS instant FROM ({FLATTEN_EVENTS})
), lagging AS (
    SELECT *, (max(instant) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - instant) / 1e6
        AS seconds
    FROM timed
)
SELECT msg_partition, created_timestamp::DATE AS arrival_date, count(*) AS events,
    count(*) FILTER (seconds > 0) AS out_of_order,
    count(*) FILTER (seconds > 600) AS beyond_ten_minutes, max(seconds) AS max_lag_seconds
FROM lagging GROUP BY ALL
"""

STREAM_INGEST_HEALTH = f"""
SELECT date_trunc('hour', broker_time) AS hour_start, coalesce(reason, 'valid') AS outcome,
    count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes,
    max(broker_time) AS last_seen
FROM ({_VALIDATED_MESSAGES}) GROUP BY ALL
"""
