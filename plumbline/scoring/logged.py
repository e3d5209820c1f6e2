"""Record-level prediction log analysis: baseline gaps, contract violations and failed batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from plumbline.fields import (
    FEATURES,
    LOG_KEY,
    NUMERIC_FIELDS,
    PROFILE_FIELDS,
    PROFILE_STRING_FIELDS,
)
from plumbline.functions import json_values
from plumbline.functions.columns import all_of, with_columns_evaluated_once
from plumbline.functions.numbers import finite_or_null, is_finite
from plumbline.functions.properties import baseline_estimate
from plumbline.functions.texts import or_default
from plumbline.scoring.requests import (
    parse_form_number,
    parse_form_strings,
    with_base_price,
)


def _parse_successful_rows(log_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse ``input_features`` of successful rows into one typed column per field.

    If a row does not match the expected types, those columns are null and ``record`` holds the
    JSON values instead.
    """
    schema = ", ".join(
        f"{name} {'string' if name in PROFILE_STRING_FIELDS else 'double'}"
        for name in names
    )
    successful_df = log_df.filter(col("status") == "success")
    typed_df = json_values.with_json_struct(
        successful_df, "typed", "input_features", schema
    )
    fallback_json = when(isnull("typed"), col("input_features"))
    flat_df = with_columns_evaluated_once(
        typed_df, unusual=fallback_json, **{name: col("typed")[name] for name in names}
    )
    parsed_df = json_values.with_parsed_json(
        flat_df, "record", "unusual", json_values.json_object_schema(names)
    )
    return parsed_df.drop("typed", "unusual")


def _json_number(name: str) -> Column:
    return coalesce(name, json_values.number(col("record")[name]))


def extract_logged_features(
    log_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return successful rows with one column per feature, null where it is not a JSON number."""
    feature_columns = {name: _json_number(name) for name in features}
    return (
        _parse_successful_rows(log_df, features)
        .withColumns(feature_columns)
        .drop("record")
    )


def with_gap_tags(scored_df: DataFrame) -> DataFrame:
    """Add the four tag columns that compare ``prediction`` with the market baseline."""
    baseline = baseline_estimate()
    difference = col("prediction") - baseline
    return scored_df.withColumns(
        {
            "baseline_estimate_value": baseline,
            "ml_prediction_value": col("prediction"),
            "prediction_difference_value": difference,
            "prediction_difference_percent": when(
                baseline > 0, difference / baseline * 100
            ),
        }
    )


def compute_baseline_gaps(log_df: DataFrame, city_prices_df: DataFrame) -> DataFrame:
    """Return log rows with a valid prediction and area, adding profile fields and gap tags.

    Fields are parsed with the entry form's rules. Rows are not deduplicated.
    """
    record = col("record")
    string_columns = parse_form_strings(record, col("input_features"))

    def parse_number(name: str) -> Column:
        return coalesce(name, json_values.decimal(record[name]))

    profile_columns = {
        **{name: or_default(name, column) for name, column in string_columns.items()},
        "base_price_m2": parse_number("base_price_m2"),
        **{name: coalesce(name, parse_form_number(record[name])) for name in FEATURES},
    }
    records_df = (
        _parse_successful_rows(log_df.filter(is_finite("prediction")), PROFILE_FIELDS)
        .filter(parse_number("area_m2").isNotNull())
        .withColumns(profile_columns)
        .drop("record")
    )
    return with_gap_tags(with_base_price(records_df, city_prices_df))


def find_contract_violations(log_df: DataFrame) -> DataFrame:
    """Find successful requests with duplicate or missing rows, or invalid predictions or inputs."""
    records_df = (
        extract_logged_features(log_df)
        .groupBy(*LOG_KEY)
        .agg(
            F.count("*").alias("copies"),
            bool_or(finite_or_null("prediction").isNull()).alias("bad_prediction"),
            bool_or(~all_of(map(isnotnull, FEATURES))).alias("bad_input"),
        )
    )
    expected_count = greatest(F.max("record_no").cast("bigint") + 1, lit(0))
    violation_counts = {
        "repeated_rows": F.sum("copies") - F.count("*"),
        "missing_records": expected_count - count_if(col("record_no") >= 0),
        "bad_predictions": count_if("bad_prediction"),
        "bad_inputs": count_if("bad_input"),
    }
    requests_df = records_df.groupBy("request_id").agg(
        F.count("*").alias("records"),
        *(count.alias(name) for name, count in violation_counts.items()),
    )
    return requests_df.filter(greatest(*violation_counts) > 0)


def explode_failed_requests(log_df: DataFrame) -> DataFrame:
    """Explode failed request batches into one row per record, without normalizing values."""
    failed_df = log_df.filter(col("status") == "error").dropDuplicates(list(LOG_KEY))
    schema = f"array<{json_values.json_object_schema(PROFILE_FIELDS)}>"
    record = col("record")
    return (
        json_values.with_parsed_json(failed_df, "batch", "input_features", schema)
        .select("*", posexplode("batch").alias("batch_position", "record"))
        .filter(record.isNotNull())
        .select(
            *LOG_KEY,
            "batch_position",
            "error_message",
            *(
                json_values.text(record[name]).alias(name)
                for name in PROFILE_STRING_FIELDS
            ),
            *(json_values.number(record[name]).alias(name) for name in NUMERIC_FIELDS),
        )
    )
