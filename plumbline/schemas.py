"""Explicit table schemas for inputs that are not self-describing: CSV, JSON and streams."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from plumbline.fields import (
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    PROFILE_STRING_FIELDS,
    TAG_FIELDS,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any missing columns. Does not trigger a Spark job."""
    existing_columns = set(df.columns)
    if missing := [name for name in names if name not in existing_columns]:
        raise MissingColumnsError(
            f"missing columns in {input_name}: {', '.join(missing)}"
        )


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


LISTINGS = """
    listing_id bigint, property_type string, state string, region string, city string,
    neighborhood string, price_source string, base_price_m2 double, area_m2 int, bedrooms int,
    bathrooms int, floor int, parking_spaces int, neighborhood_score double, condo_fee double,
    age_years int, distance_to_center_km double, price double
"""

CITY_PRICES = "city string, state string, region string, base_price_m2 double, price_source string"

SCORE_REQUESTS = """
    request_id bigint, received_at timestamp, endpoint string, model_uri string, body string
"""

PREDICTION_LOG = """
    request_id bigint, record_no int, logged_at timestamp, endpoint string, status string,
    model_uri string, model_name string, model_version string, model_alias string,
    prediction double, score double, latency_ms double, input_features string, error_message string
"""

TOPIC_MESSAGES = (
    "msg_offset bigint, msg_partition bigint, broker_time timestamp, msg_value binary"
)

CURRENT_PREDICTIONS = f"""
    event_id string, event_type string, event_version string,
    event_timestamp timestamp, created_timestamp timestamp,
    source_system string, endpoint string, target_topic string,
    {columns_ddl(MODEL_FIELDS, "string")}, {columns_ddl(TAG_FIELDS, "double")},
    {columns_ddl(PROFILE_STRING_FIELDS, "string")}, {columns_ddl(NUMERIC_FIELDS, "double")},
    property_type_label string, property_profile_id string
"""

TRAINING_RUNS = """
    run_id string, parent_run_id string, model_name string, started_at timestamp,
    candidate_no int, estimator string, family string, status string, error_message string,
    metrics array<struct<metric string, metric_value double>>,
    cv_scores array<struct<params string, fold int, rmse double>>
"""

REGISTRY_LOG = """
    entry_id bigint, logged_at timestamp, model_name string, entry_type string,
    model_version string, model_alias string, run_id string
"""

DRIFT_REPORTS = """
    report_id bigint, model_name string, checked_at timestamp,
    latest_json string, result_json string
"""

METRIC_SAMPLES = """
    metric string, instance string, handler string, http_method string, status string, le string,
    model_name string, model_version string, model_alias string,
    scraped_at timestamp, sample_value double
"""
