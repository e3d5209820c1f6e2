"""Validate consumed messages and flatten them into event rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    size,
    try_variant_get,
    when,
)

from plumbline import schemas
from plumbline.events.layout import (
    default_if_absent,
    parse_messages_with_fast_path,
    raw_field,
    parse_error_reason,
)
from plumbline.fields import MESSAGE_KEY, NUMERIC_FIELDS, PROFILE_FIELDS, TAG_FIELDS
from plumbline.functions import json_values
from plumbline.functions.columns import all_of, names_where, with_columns_evaluated_once
from plumbline.functions.properties import profile_id, profile_text
from plumbline.functions.times import parse_iso
from plumbline.sources.frames import to_struct_type

QUARANTINE_SCHEMA = (
    f"{schemas.TOPIC_MESSAGES}, reason string, missing_fields array<string>"
)


def get_flat_columns() -> list[str]:
    """Return the column names of a stored event, excluding the profile key."""
    names = to_struct_type(schemas.CURRENT_PREDICTIONS).names
    return [name for name in names if name != "property_profile_id"]


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages into flat columns. Invalid rows keep their payload and get a ``reason``.

    Invalid messages never fail the job. Ingest time uses the broker timestamp rather than the wall
    clock, so replays are deterministic. Supports batch and streaming input without a shuffle.
    """
    raw_timestamp = col("event_timestamp")
    flattened = parse_messages_with_fast_path(messages).withColumns(
        {
            "event_type": default_if_absent("event_type"),
            "event_version": default_if_absent("event_version"),
            "event_timestamp": when(
                raw_timestamp != "", parse_iso(raw_timestamp)
            ).otherwise(col("broker_time")),
            "created_timestamp": col("broker_time"),
        }
    )
    absent_keys = names_where(
        {name: raw_field(name).isNull() for name in PROFILE_FIELDS}
    )
    missing_fields = when(col("reason") == "missing_features", absent_keys).otherwise(
        array()
    )
    return (
        with_columns_evaluated_once(flattened, reason=_rejection_reason())
        .withColumn("msg_value", when(isnotnull("reason"), col("msg_value")))
        .select(
            *messages.columns,
            "reason",
            missing_fields.alias("missing_fields"),
            *get_flat_columns(),
        )
    )


def _rejection_reason() -> Column:
    has_all_features = all_of(raw_field(name).isNotNull() for name in PROFILE_FIELDS)
    has_any_feature = (
        size(try_variant_get("document", "$.features", "map<string, variant>")) > 0
    )
    has_valid_numbers = all_of(map(isnotnull, NUMERIC_FIELDS)) & all_of(
        isnotnull(tag) | json_values.is_missing(raw_field(tag)) for tag in TAG_FIELDS
    )
    content_error = (
        parse_error_reason()
        .when(
            ~has_all_features,
            when(has_any_feature, "missing_features").otherwise("no_features"),
        )
        .when(~has_valid_numbers, "not_numeric")
    )
    timestamp_error = when(isnull("event_timestamp"), "bad_timestamp")
    return coalesce(when(~col("is_regular"), content_error), timestamp_error)


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the flattened rows of valid messages with their topic partitions and offsets."""
    return decoded.filter(isnull("reason")).select(*MESSAGE_KEY, *get_flat_columns())


def get_validation_results(decoded: DataFrame) -> DataFrame:
    """Return each message's position and rejection reason, without the event fields."""
    return decoded.select(*to_struct_type(QUARANTINE_SCHEMA).names)


def get_invalid_messages(decoded: DataFrame) -> DataFrame:
    return get_validation_results(decoded).filter(isnotnull("reason"))


def with_profile_key(events: DataFrame) -> DataFrame:
    """Add ``profile_text`` and its hash ``property_profile_id``, the feature store's entity key."""
    with_profile_text = events.withColumn("profile_text", profile_text())
    return with_profile_text.withColumn(
        "property_profile_id", profile_id("profile_text")
    )
