"""DuckDB reference SQL for the scoring request and prediction log queries."""

from plumbline.fields import (
    AUDIT_FIELDS,
    CATEGORICAL_FIELDS,
    FEATURES,
    NUMERIC_FIELDS,
    PROFILE_STRING_FIELDS,
)
from plumbline.plans.models_sql import FIT_PREPROCESSOR
from plumbline.plans.shared_sql import (
    NEIGHBORHOOD,
    PROPERTY_TYPE,
    explode_json_array,
    expand_template,
    json_decimal,
    json_type,
    json_number,
    try_parse_json,
)

_FIELD_TYPE = json_type("element", "@")
_FIELD_TEXT = "(element ->> '$.@')"
_FIELD_DECIMAL = json_decimal("element", "@")
_NOT_FINITE = f"coalesce({_FIELD_TEXT} IN ('NaN', 'Infinity', '-Infinity'), false)"
_IS_NUMBER = f"({_FIELD_DECIMAL} IS NOT NULL OR {_NOT_FINITE})"

_BATCHES = f"""(
    SELECT request_id, {try_parse_json("body")} -> '$.dataframe_records' AS batch
    FROM (SELECT DISTINCT * FROM score_requests)
)"""
_ELEMENTS = explode_json_array(_BATCHES, "batch")

VALIDATE_SCORE_REQUESTS = f"""
WITH faults AS (
    SELECT request_id, bool_or({expand_template(_NOT_FINITE, NUMERIC_FIELDS, " OR ")}) AS not_finite,
        count(*) FILTER (NOT (
            {expand_template(_IS_NUMBER, FEATURES, " AND ")}
            AND {expand_template(f"({_FIELD_TYPE} IN ('ABSENT', 'NULL') OR {_IS_NUMBER})", ["base_price_m2"])}
            AND {expand_template(f"{_FIELD_TYPE} IN ('ABSENT', 'VARCHAR')", CATEGORICAL_FIELDS, " AND ")}
            AND {expand_template(f"{_FIELD_TYPE} IN ('ABSENT', 'NULL', 'VARCHAR')", AUDIT_FIELDS, " AND ")}
        )) AS broken
    FROM ({_ELEMENTS}) GROUP BY request_id
), counted AS (
    SELECT *, if(json_type(batch) = 'ARRAY', json_array_length(batch), NULL)::INT AS records,
        if(records IS NULL, NULL, coalesce(broken, 0))::INT AS bad_records
    FROM {_BATCHES} LEFT JOIN faults USING (request_id)
)
SELECT request_id,
    CASE WHEN records IS NULL OR bad_records > 0 THEN 'rejected'
         WHEN records = 0 OR not_finite THEN 'error' ELSE 'success' END AS status,
    records, bad_records
FROM counted
"""

NORMALIZE_SCORE_RECORDS = f"""
WITH sent AS (
    SELECT request_id, place AS record_no, {expand_template(f"{_FIELD_DECIMAL} AS @", NUMERIC_FIELDS)},
        {expand_template(f"{_FIELD_TEXT} AS @", [*CATEGORICAL_FIELDS, *AUDIT_FIELDS])}
    FROM ({_ELEMENTS}) JOIN ({VALIDATE_SCORE_REQUESTS}) USING (request_id) WHERE status = 'success'
)
SELECT request_id, record_no, {PROPERTY_TYPE} AS property_type, {NEIGHBORHOOD} AS neighborhood,
    coalesce(s.base_price_m2, c.base_price_m2, 9769) AS base_price_m2,
    coalesce(s.city, 'São Paulo') AS city, coalesce(s.state, 'unknown') AS state,
    coalesce(s.region, 'unknown') AS region,
    coalesce(s.price_source, 'runtime_default') AS price_source, {expand_template("@", FEATURES)}
FROM sent s LEFT JOIN city_prices c ON c.city = coalesce(nullif(s.city, ''), 'São Paulo')
"""

COERCE_FORM_RECORDS = f"""
SELECT request_id, place AS record_no,
    coalesce(nullif(element ->> '$.property_type', ''), 'apartment') AS property_type,
    coalesce(nullif(element ->> '$.city', ''), 'São Paulo') AS city,
    coalesce(nullif(element ->> '$.neighborhood', ''), 'Região Residencial') AS neighborhood,
    {expand_template(f"if(coalesce(trim({_FIELD_TEXT}, ' '), '') = '', 0, {_FIELD_DECIMAL}) AS @", NUMERIC_FIELDS)},
    list_filter([{expand_template("if(@ IS NULL, '@', NULL)", NUMERIC_FIELDS)}], lambda name: name IS NOT NULL)
        AS invalid_fields,
    len(invalid_fields) = 0 AS valid
FROM ({_ELEMENTS}) WHERE json_type(element) = 'OBJECT'
"""

ENCODE_MODEL_INPUT = f"""
WITH learned AS (SELECT list(p ORDER BY input_no) AS inputs FROM ({FIT_PREPROCESSOR}) p)
SELECT request_id, record_no, list_transform(learned_inputs, lambda i: CASE i.feature
    {expand_template("WHEN '@' THEN (@ = i.category)::DOUBLE", CATEGORICAL_FIELDS, " ")}
    {expand_template("WHEN '@' THEN (@ - i.center) / i.spread", NUMERIC_FIELDS, " ")} END) AS inputs
FROM (SELECT *, (FROM learned) AS learned_inputs FROM ({NORMALIZE_SCORE_RECORDS}))
"""

_PARSED_LOG = f"""(
    SELECT *, {try_parse_json("input_features")} AS doc FROM (SELECT DISTINCT * FROM prediction_log)
)"""

BASELINE_GAPS = f"""
SELECT request_id, record_no,
    coalesce({json_decimal("doc", "base_price_m2")}, base_price_m2, 9769)
        * {json_decimal("doc", "area_m2")} AS baseline_estimate_value,
    prediction AS ml_prediction_value,
    prediction - baseline_estimate_value AS prediction_difference_value,
    CASE WHEN baseline_estimate_value > 0
         THEN prediction_difference_value / baseline_estimate_value * 100
    END AS prediction_difference_percent
FROM {_PARSED_LOG} LEFT JOIN city_prices ON city = coalesce(nullif(doc ->> '$.city', ''), 'São Paulo')
WHERE status = 'success' AND isfinite(prediction) AND baseline_estimate_value IS NOT NULL
"""

SCORING_CONTRACT_CHECK = f"""
SELECT request_id, count(DISTINCT record_no) AS records, count(*) - records AS repeated_rows,
    max(record_no) + 1 - records AS missing_records,
    count(DISTINCT record_no) FILTER (isfinite(prediction) IS NOT TRUE) AS bad_predictions,
    count(DISTINCT record_no) FILTER (
        {expand_template(json_number("doc", "@") + " IS NULL", FEATURES, " OR ")}
    ) AS bad_inputs
FROM (SELECT *, {try_parse_json("input_features")} AS doc FROM prediction_log WHERE status = 'success')
GROUP BY request_id HAVING repeated_rows + missing_records + bad_predictions + bad_inputs > 0
"""

EXTRACT_FAILED_RECORDS = f"""
SELECT request_id, record_no, place AS batch_position, error_message,
    {expand_template(f"if({_FIELD_TYPE} = 'VARCHAR', {_FIELD_TEXT}, NULL) AS @", PROFILE_STRING_FIELDS)},
    {expand_template(json_number("element", "@") + " AS @", NUMERIC_FIELDS)}
FROM ({explode_json_array(_PARSED_LOG, "doc")}) WHERE status = 'error' AND json_type(element) = 'OBJECT'
"""

ARCHIVE_PREDICTION_LOG = "SELECT DISTINCT * FROM prediction_log"
