"""Prediction event schema and message payload parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from plumbline.fields import (
    MAIN_MODEL,
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    PROFILE_FIELDS,
    TAG_FIELDS,
)
from plumbline.functions import json_values
from plumbline.functions.columns import (
    all_of,
    alias_columns,
    with_columns_evaluated_once,
)
from plumbline.functions.numbers import parse_decimal

ENVELOPE_FIELDS = (
    "event_id",
    "event_type",
    "event_version",
    "event_timestamp",
    "source_system",
    "target_topic",
    "endpoint",
)
SECTIONS = {
    "model": MODEL_FIELDS,
    "prediction_tags": TAG_FIELDS,
    "features": (
        "property_type",
        "property_type_label",
        "city",
        "neighborhood",
        *NUMERIC_FIELDS,
    ),
}
NUMBER_FIELDS = (*TAG_FIELDS, *NUMERIC_FIELDS)

# Default values for keys that an event omits.
DEFAULTS = {
    "event_type": "price_prediction",
    "event_version": "1.0",
    "source_system": "web-frontend",
    "target_topic": "price-predictions",
    "endpoint": "/predict",
    "model_name": MAIN_MODEL,
    "model_uri": f"models:/{MAIN_MODEL}@candidate",
    "model_alias": "candidate",
}

_FIELD_PATHS = {name: name for name in ENVELOPE_FIELDS} | {
    name: f"{section}.{name}" for section, names in SECTIONS.items() for name in names
}
_PRESENCE_CHECKED_FIELDS = (*PROFILE_FIELDS, "event_type", "event_version")


def _build_event_schema(text_type: str, number_type: str) -> str:
    def to_ddl(names: Sequence[str]) -> str:
        return ", ".join(
            f"{n} {number_type if n in NUMBER_FIELDS else text_type}" for n in names
        )

    sections = (
        f"{section} struct<{to_ddl(names)}>" for section, names in SECTIONS.items()
    )
    return ", ".join([to_ddl(ENVELOPE_FIELDS), *sections])


def _message_text() -> Column:
    return try_validate_utf8(col("msg_value").cast("string"))


def _with_parsed_event(messages: DataFrame, text: Column) -> DataFrame:
    """Parse JSON into ``event`` (key presence and types) and ``written`` (original value text)."""
    parsed = json_values.with_parsed_json(messages, "document", text)
    event = col("document").try_cast(
        f"struct<{_build_event_schema('variant', 'variant')}>"
    )
    with_event = with_columns_evaluated_once(parsed, event=event)
    raw_strings = from_json(
        when(isnotnull("event"), text), _build_event_schema("string", "string")
    )
    return with_columns_evaluated_once(with_event, written=raw_strings)


def _extract_event_field(name: str) -> Column:
    text = coalesce(
        f"written.{_FIELD_PATHS[name]}", json_values.any_text(raw_field(name))
    )
    return parse_decimal(text) if name in NUMBER_FIELDS else text


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed JSON ``document``, its ``event`` struct and one column per event field."""
    parsed = _with_parsed_event(messages, _message_text())
    return parsed.withColumns(
        {name: _extract_event_field(name) for name in _FIELD_PATHS}
    ).drop("written")


def parse_messages_with_fast_path(messages: DataFrame) -> DataFrame:
    """Parse like ``parse_messages``, leaving ``document`` and ``event`` null where ``is_regular``.

    Nearly all messages are regular: numeric fields are JSON numbers and all presence-checked
    fields are non-null. These need no further type or presence checks, so they take the fast path.
    """
    schema = _build_event_schema("string", "double")
    typed = json_values.with_json_struct(messages, "typed", _message_text(), schema)
    flattened = with_columns_evaluated_once(
        typed, **{name: col(f"typed.{path}") for name, path in _FIELD_PATHS.items()}
    )
    flagged = flattened.drop("typed").withColumn(
        "is_regular", all_of(map(isnotnull, _PRESENCE_CHECKED_FIELDS))
    )
    parsed = _with_parsed_event(flagged, when(~col("is_regular"), _message_text()))
    values = {name: coalesce(name, _extract_event_field(name)) for name in _FIELD_PATHS}
    return parsed.withColumns(values).drop("written")


def raw_field(name: str) -> Column:
    """Return the raw JSON value of an ``event`` field, or null if the key is absent."""
    return col(f"event.{_FIELD_PATHS[name]}")


def parse_error_reason() -> Column:
    """Start a ``when`` chain with the reason a message could not be parsed into an ``event``."""
    reason = when(isnull("document"), "malformed").otherwise("not_object")
    return when(isnull("event"), reason)


def default_if_absent(name: str, default: Column | None = None) -> Column:
    """Return the field, or the default if its key is absent. Explicit nulls are preserved."""
    default = lit(DEFAULTS[name]) if default is None else default
    return coalesce(name, when(raw_field(name).isNull(), default))


def event_json() -> Column:
    """Serialize the flat event columns as compact, nested JSON."""
    sections = {section: struct(*names) for section, names in SECTIONS.items()}
    return json_values.compact(struct(*ENVELOPE_FIELDS, *alias_columns(sections)))
