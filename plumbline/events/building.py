"""Build keyed producer messages from scored records and client-posted events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
)

from plumbline.events.layout import (
    DEFAULTS,
    ENVELOPE_FIELDS,
    NUMBER_FIELDS,
    SECTIONS,
    event_json,
    default_if_absent,
    parse_messages,
    raw_field,
    parse_error_reason,
)
from plumbline.fields import (
    LOG_KEY,
    MESSAGE_KEY,
    MODEL_FIELDS,
    ORIGIN_TIME,
    PROFILE_STRING_FIELDS,
    TAG_FIELDS,
)
from plumbline.functions.columns import all_of, with_columns_evaluated_once
from plumbline.functions.json_values import is_missing, is_json_string
from plumbline.functions.properties import property_type_label
from plumbline.functions.texts import or_default
from plumbline.functions.times import iso_text
from plumbline.schemas import columns_ddl

_FIXED_FIELDS = ("event_type", "event_version", "source_system", "target_topic")
_OPTIONAL_STRING_FIELDS = (*ENVELOPE_FIELDS, "model_name", "model_uri")
_NULLABLE_STRING_FIELDS = ("model_version", "model_alias", "property_type_label")


def message_key() -> Column:
    """Return the event ID, or else city and property type so similar events share a partition."""
    parts = [coalesce(name, lit("unknown")) for name in ("city", "property_type")]
    return or_default("event_id", concat_ws(":", *parts))


def _build_messages(
    events: DataFrame, producer: str, source_key: Sequence[str], time_column: str
) -> DataFrame:
    source_id, source_part = (col(name).cast("bigint") for name in source_key)
    return events.select(
        lit(producer).alias("producer"),
        source_id.alias("source_id"),
        source_part.alias("source_part"),
        col(time_column).alias(ORIGIN_TIME),
        message_key().alias("msg_key"),
        event_json().alias("msg_value"),
    )


def build_prediction_messages(scored: DataFrame) -> DataFrame:
    """Build one message per scored record from its log columns, profile fields and four tags.

    The event ID is derived from the record's log key, so a resent event keeps its message key.
    """
    events = scored.withColumns(
        {
            "event_id": format_string("request-%d-%d", *LOG_KEY),
            "event_timestamp": iso_text("logged_at"),
            "property_type_label": property_type_label(),
            "prediction_difference_percent": coalesce(
                "prediction_difference_percent", lit(0.0)
            ),
            **{name: lit(DEFAULTS[name]) for name in _FIXED_FIELDS},
        }
    )
    return _build_messages(events, "predictions", LOG_KEY, "logged_at")


def parse_published_predictions(messages: DataFrame) -> DataFrame:
    """Extract source record keys and tags from the output of ``build_prediction_messages``."""
    event = from_json(
        "msg_value", f"prediction_tags struct<{columns_ddl(TAG_FIELDS, 'double')}>"
    )
    return messages.withColumn("tags", event["prediction_tags"]).select(
        col("source_id").alias("request_id"),
        col("source_part").cast("int").alias("record_no"),
        "msg_key",
        "msg_value",
        "tags.*",
    )


def validate_posted_events(posts: DataFrame) -> DataFrame:
    """Parse and validate posted events. Invalid rows keep their payload and get a ``reason``."""
    has_valid_strings = all_of(
        [
            *(is_json_string(raw_field(name)) for name in PROFILE_STRING_FIELDS),
            *(
                is_json_string(raw_field(name)) | raw_field(name).isNull()
                for name in _OPTIONAL_STRING_FIELDS
            ),
            *(
                is_json_string(raw_field(name)) | is_missing(raw_field(name))
                for name in _NULLABLE_STRING_FIELDS
            ),
        ]
    )
    reason = (
        parse_error_reason()
        .when(
            ~all_of(isnotnull(f"event.{section}") for section in SECTIONS),
            "missing_section",
        )
        .when(~all_of(map(isnotnull, NUMBER_FIELDS)), "not_numeric")
        .when(~has_valid_strings, "not_text")
    )
    column_updates = {
        "event_id": default_if_absent("event_id", format_string("%d-%d", *MESSAGE_KEY)),
        "event_timestamp": default_if_absent(
            "event_timestamp", iso_text("broker_time")
        ),
        **{name: default_if_absent(name) for name in DEFAULTS},
        "msg_value": when(isnotnull("reason"), col("msg_value")),
    }
    validated = with_columns_evaluated_once(parse_messages(posts), reason=reason)
    return validated.withColumns(column_updates).drop("document", "event")


def build_accepted_messages(validated: DataFrame) -> DataFrame:
    """Build keyed messages, with defaults filled in, from posted events that passed validation."""
    return _build_messages(
        validated.filter(isnull("reason")), "posts", MESSAGE_KEY, "broker_time"
    )


def with_event_metadata(messages: DataFrame) -> DataFrame:
    """Add the envelope and model fields of well-formed messages as columns."""
    schema = f"{columns_ddl(ENVELOPE_FIELDS, 'string')}, model struct<{columns_ddl(MODEL_FIELDS, 'string')}>"
    return messages.withColumn("event", from_json("msg_value", schema)).select(
        *messages.columns,
        *(f"event.{name}" for name in ENVELOPE_FIELDS),
        "event.model.*",
    )
