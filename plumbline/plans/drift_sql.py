"""DuckDB reference SQL for the drift queries."""

from collections.abc import Sequence

from plumbline.fields import FEATURES, NUMERIC_FIELDS, PROFILE_STRING_FIELDS
from plumbline.plans.shared_sql import (
    NEIGHBORHOOD,
    PROPERTY_TYPE,
    expand_template,
    json_number,
    try_parse_json,
)

_FEATURE_NAMES = "[" + expand_template("'@'", FEATURES) + "]"
_ALL_FEATURES = f"(SELECT unnest({_FEATURE_NAMES}) AS feature)"
_ORDER_BY_FEATURE = f"ORDER BY list_position({_FEATURE_NAMES}, feature)"
_DISCRETE_FEATURES = ["bedrooms", "bathrooms", "parking_spaces"]
_MONTH = "date_trunc('month', event_timestamp)::DATE"


def _unpivot_features(
    table: str, group_by: str = "0", features: Sequence[str] = FEATURES
) -> str:
    """Build SQL returning one row per finite value, with its group (``part``) and ``feature``."""
    template = f"SELECT {group_by} AS part, '@' AS feature, @::DOUBLE AS x FROM {table} WHERE isfinite(x)"
    return f"({expand_template(template, features, ' UNION ALL ')})"


def _moments(
    table: str, group_by: str = "0", features: Sequence[str] = FEATURES
) -> str:
    return f"""(
        SELECT part, feature, count(*) AS n, avg(x) AS mean,
            if(count(*) > 1 AND min(x) = max(x), 0, stddev_samp(x)) AS std, stddev_pop(x) AS spread
        FROM {_unpivot_features(table, group_by, features)} GROUP BY part, feature
    )"""


def _value_proportions(reference: str, current: str) -> str:
    """Build SQL for each value's proportion in the reference (``p``) and current (``q``) data."""
    return f"""(
        SELECT part, feature, x,
            sum(a) / nullif(sum(sum(a)) OVER whole, 0) AS p,
            sum(b) / nullif(sum(sum(b)) OVER whole, 0) AS q
        FROM (SELECT *, 1 AS a, 0 AS b FROM {reference} UNION ALL SELECT *, 0, 1 FROM {current})
        GROUP BY part, feature, x WINDOW whole AS (PARTITION BY part, feature)
    )"""


_JENSEN_SHANNON = """sqrt(abs(sum(
    if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))
)) / 2)"""


def _distances(
    reference: str,
    current: str,
    group_by: str = "0",
    features: Sequence[str] = FEATURES,
) -> str:
    return f"""(
        WITH steps AS (
            SELECT *, abs(sum(p - q) OVER up) * (lead(x, 1, x) OVER up - x) AS area
            FROM {_value_proportions(_unpivot_features(reference, group_by, features), _unpivot_features(current, group_by, features))}
            WINDOW up AS (PARTITION BY part, feature ORDER BY x)
        ), totals AS (
            SELECT part, feature, count(*) AS categories, sum(area) AS distance,
                {_JENSEN_SHANNON} AS jensen_shannon
            FROM steps GROUP BY part, feature
        )
        SELECT totals.*, coalesce(r.n, 0) AS reference_count, coalesce(c.n, 0) AS current_count,
            distance / greatest(r.spread, 0.001) AS normed_distance,
            abs(c.mean - r.mean) / nullif(r.std, 0) AS z_shift
        FROM totals LEFT JOIN {_moments(reference, group_by, features)} r USING (part, feature)
            LEFT JOIN {_moments(current, group_by, features)} c USING (part, feature)
    )"""


_Z_SHIFT = "abs(c.mean - r.mean) / nullif(r.std, 0)"
_DISTANCES = f"""{_ALL_FEATURES}
    LEFT JOIN {_distances("listings", "current_predictions")} USING (feature)"""

DRIFT_Z_SHIFT = f"""
SELECT feature, coalesce(r.n, 0) AS reference_count, coalesce(c.n, 0) AS current_count,
    r.mean AS reference_mean, c.mean AS current_mean, r.std AS reference_std,
    {_Z_SHIFT} AS z_shift, coalesce(z_shift >= 0.5, false) AS drifted
FROM {_ALL_FEATURES} LEFT JOIN {_moments("listings")} r USING (feature)
    LEFT JOIN {_moments("current_predictions")} c USING (feature)
"""

DRIFT_WASSERSTEIN = f"""
SELECT feature, distance, normed_distance, coalesce(normed_distance >= 0.1, false) AS drifted
FROM {_DISTANCES}
"""

DRIFT_COLUMN_REPORT = f"""
SELECT *, (sum(drifted::INT) OVER ())::INT AS drifted_columns, drifted_columns / 9 AS drifted_share,
    drifted_share >= 0.5 AS dataset_drift
FROM (
    SELECT feature, if(categories > 5, 'wasserstein', 'jensen_shannon') AS drift_method,
        if(categories > 5, normed_distance, jensen_shannon) AS drift_score,
        coalesce(drift_score >= 0.1, false) AS drifted
    FROM {_DISTANCES}
)
"""

CHECK_DRIFT = f"""
WITH moved AS (
    SELECT feature, {expand_template("round(@, 4) AS @", ["reference_mean", "current_mean", "z_shift"])}
    FROM ({DRIFT_Z_SHIFT}) WHERE drifted
), report AS ({DRIFT_COLUMN_REPORT})
SELECT round(count(*) / 9, 4) AS data_drift_score, 0::DOUBLE AS prediction_drift_score,
    count(*) / 9 >= 0.3 AS drift_detected, count(*)::INT AS drifted_features_count,
    data_drift_score AS drifted_features_ratio, 9 AS total_features_count,
    coalesce(max(z_shift), 0) AS max_feature_drift_score,
    coalesce(avg(z_shift), 0) AS mean_feature_drift_score,
    (SELECT count(*) FROM current_predictions) AS current_dataset_rows,
    (SELECT count(*) FROM listings) AS reference_dataset_rows, drift_detected AS retrain_required,
    coalesce(list(moved {_ORDER_BY_FEATURE}), []) AS drifted_features,
    (SELECT max(drifted_columns) FROM report) AS distance_drift_count,
    (SELECT max(drifted_share) FROM report) AS distance_drift_share,
    (SELECT max(dataset_drift) FROM report) AS dataset_drift
FROM moved
"""


def _unpivot_categories(table: str) -> str:
    return f"""(
        SELECT 0 AS part, feature, x FROM (UNPIVOT (
            SELECT {PROPERTY_TYPE} AS property_type, {NEIGHBORHOOD} AS neighborhood, city,
                {expand_template("if(isfinite(@::DOUBLE), @::DOUBLE::VARCHAR, NULL) AS @", _DISCRETE_FEATURES)}
            FROM {table}
        ) ON COLUMNS(*) INTO NAME feature VALUE x)
    )"""


DRIFT_JENSEN_SHANNON = f"""
SELECT feature, count(x) AS categories, {_JENSEN_SHANNON} AS distance,
    coalesce(distance >= 0.1, false) AS drifted
FROM (SELECT unnest([{expand_template("'@'", [*PROFILE_STRING_FIELDS, *_DISCRETE_FEATURES])}]) AS feature)
LEFT JOIN {_value_proportions(_unpivot_categories("listings"), _unpivot_categories("current_predictions"))} USING (feature)
GROUP BY feature
"""

DRIFT_BY_CITY = f"""
SELECT part AS city, feature, reference_count, current_count, z_shift, normed_distance,
    coalesce(z_shift >= 0.5 - 1e-9, false) AS mean_drifted,
    normed_distance >= 0.1 - 1e-9 AS distribution_drifted
FROM {_distances("listings", "current_predictions", "city")}
WHERE reference_count > 0 AND current_count > 0
"""

PREDICTION_DRIFT_BY_MODEL = f"""
WITH earlier AS (FROM current_predictions WHERE event_timestamp < '2026-01-01 00:00:00+00'),
later AS (FROM current_predictions WHERE event_timestamp >= '2026-01-01 00:00:00+00')
SELECT model_name, coalesce(reference_count, 0) AS reference_count,
    coalesce(current_count, 0) AS current_count, normed_distance AS prediction_drift_score,
    coalesce(normed_distance >= 0.3, false) AS retrain_suggested
FROM (SELECT DISTINCT model_name FROM current_predictions WHERE model_name IS NOT NULL)
LEFT JOIN {_distances("earlier", "later", "model_name", ["ml_prediction_value"])}
    ON part = model_name
"""

DRIFT_MONTHLY_TREND = f"""
WITH moved AS (
    SELECT c.part AS month_start, feature, {_Z_SHIFT} AS z
    FROM {_moments("current_predictions", _MONTH)} c JOIN {_moments("listings")} r USING (feature)
    WHERE z >= 0.5
)
SELECT month_start, current_rows,
    coalesce(list(feature {_ORDER_BY_FEATURE}) FILTER (feature IS NOT NULL), []) AS drifted_features,
    round(count(z) / 9, 4) AS data_drift_score, coalesce(max(z), 0) AS max_z_shift,
    count(z) / 9 >= 0.3 AS retrain_required
FROM (SELECT {_MONTH} AS month_start, count(*) AS current_rows FROM current_predictions GROUP BY 1)
LEFT JOIN moved USING (month_start) GROUP BY month_start, current_rows
"""

DRIFT_BY_MODEL_CONFIG = f"""
WITH own_listings AS (
    SELECT model_name, listings.*
    FROM model_configs JOIN listings ON reference_region IS NULL OR region = reference_region
), watched AS (
    SELECT DISTINCT model_name, feature, list_position(features, feature) AS place,
        if(isfinite(retrain_rule.max_z_shift), retrain_rule.max_z_shift, 0.5) AS z_limit
    FROM (SELECT *, unnest(features) AS feature FROM model_configs) WHERE feature IS NOT NULL
), judged AS (
    SELECT model_name, count(*) AS total,
        list(w.feature ORDER BY place) FILTER ({_Z_SHIFT} >= z_limit) AS moved
    FROM watched w
    LEFT JOIN {_moments("own_listings", "model_name", NUMERIC_FIELDS)} r
        ON r.part = model_name AND r.feature = w.feature
    LEFT JOIN {_moments("current_predictions", "model_name", NUMERIC_FIELDS)} c
        ON c.part = model_name AND c.feature = w.feature
    GROUP BY model_name
)
SELECT model_name,
    (SELECT count(*) FROM own_listings o WHERE o.model_name = m.model_name) AS reference_rows,
    (SELECT count(*) FROM current_predictions c WHERE c.model_name = m.model_name) AS current_rows,
    coalesce(total, 0)::INT AS total_features, coalesce(moved, []) AS drifted_features,
    len(drifted_features) / total AS drift_ratio,
    coalesce(drift_ratio >= if(
        isfinite(retrain_rule.max_drift_ratio), retrain_rule.max_drift_ratio, 0.3
    ), false) AS retrain_required
FROM model_configs m LEFT JOIN judged USING (model_name)
"""

DRIFT_REBASELINE_HISTORY = f"""
WITH RECURSIVE months AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY month_start) AS step FROM (
        SELECT model_name, {_MONTH} AS month_start, count(*) AS current_rows
        FROM current_predictions WHERE model_name IS NOT NULL GROUP BY ALL
    )
), stats AS {_moments("current_predictions", f"struct_pack(model_name, month_start := {_MONTH})")},
pairs AS (
    SELECT r.part.model_name AS model_name, r.part.month_start AS reference_month,
        c.part.month_start AS month_start, count(*)::INT AS moved
    FROM stats r JOIN stats c ON r.part.model_name = c.part.model_name AND r.feature = c.feature
    WHERE {_Z_SHIFT} >= 0.5 - 1e-9 GROUP BY ALL
), walk AS (
    SELECT *, NULL::DATE AS reference_month, 0 AS drifted_count, month_start AS next_reference
    FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, w.next_reference, coalesce(moved, 0),
        if(moved >= 3, m.month_start, w.next_reference)
    FROM walk w JOIN months m ON m.model_name = w.model_name AND m.step = w.step + 1
    LEFT JOIN pairs p ON p.model_name = m.model_name AND p.month_start = m.month_start
        AND p.reference_month = w.next_reference
)
SELECT * EXCLUDE (step, next_reference), drifted_count >= 3 AS retrained FROM walk
"""

STREAM_REQUEST_DRIFT = f"""
WITH inputs AS (
    SELECT logged_at, {expand_template(json_number(try_parse_json("input_features"), "@") + " AS @", FEATURES)}
    FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'success'
)
SELECT c.part AS hour_start, feature, c.n AS current_count, c.mean AS current_mean,
    {_Z_SHIFT} AS z_shift, coalesce(z_shift >= 0.5, false) AS drifted
FROM {_moments("inputs", "date_trunc('hour', logged_at)")} c
LEFT JOIN {_moments("listings")} r USING (feature)
"""
