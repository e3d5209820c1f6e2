"""Strict JSON parsing into VARIANT values, which preserve distinctions that ``from_json`` loses.

A missing key is SQL null while a JSON null is a value, and ``85`` differs from ``"85"``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from plumbline.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from plumbline.functions.numbers import parse_decimal
from plumbline.functions.times import ISO_OPTIONS
from plumbline.schemas import columns_ddl

JSON_OPTIONS = {**ISO_OPTIONS, "ignoreNullFields": "false"}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, name: str, json_col: ColumnOrName, data_type: str = "variant"
) -> DataFrame:
    """Parse JSON once into a new column; null unless it is exactly one value of ``data_type``.

    Spark's parser ignores trailing content, so the input is wrapped in an array with its own hash
    as a sentinel. The sentinel is the second element only if there is no trailing content.
    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session, so that a duplicate key takes
    its last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = with_columns_evaluated_once(df, _text=as_column(json_col))
    sentinel = xxhash64("_text")
    wrapped = concat(lit("["), "_text", lit(","), sentinel.cast("string"), lit("]"))
    df = with_columns_evaluated_once(df, _parsed=try_parse_json(wrapped))
    is_valid = try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    value = when(is_valid, try_variant_get("_parsed", "$[0]", data_type))
    return with_columns_evaluated_once(df, **{name: value}).drop("_text", "_parsed")


def with_json_struct(
    df: DataFrame, name: str, json_col: ColumnOrName, fields: str
) -> DataFrame:
    """Parse a JSON object into a struct column; null unless it is strict JSON matching ``fields``.

    Twice as fast as parsing to VARIANT, but cannot distinguish a missing key from a null.
    """
    df = with_columns_evaluated_once(df, _text=as_column(json_col))
    sentinel = xxhash64("_text")
    wrapped = concat(
        lit('{"pair":['),
        "_text",
        lit(',{"_seal":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    schema = f"pair array<struct<{fields}, _seal bigint>>, corrupt string"
    df = with_columns_evaluated_once(
        df, _parsed=from_json(wrapped, schema, _STRICT_OPTIONS)
    )
    is_valid = isnull("_parsed.corrupt") & (get("_parsed.pair", 1)["_seal"] == sentinel)
    return df.withColumn(name, when(is_valid, get("_parsed.pair", 0))).drop(
        "_text", "_parsed"
    )


def json_object_schema(keys: Iterable[str]) -> str:
    """Return a struct DDL with one VARIANT field per key; non-object JSON values cast to null."""
    return f"struct<{columns_ddl(keys, 'variant')}>"


def is_missing(value: Column) -> Column:
    """Return true if the key is absent or its value is JSON null."""
    return value.isNull() | is_variant_null(value)


def is_json_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")


def text(value: Column) -> Column:
    """Extract a JSON string; return null for any other type."""
    return when(is_json_string(value), any_text(value))


def any_text(value: Column) -> Column:
    """Cast to string, preserving strings and nulls and serializing other values as JSON."""
    return value.try_cast("string")


def as_source_text(value: Column, source: Column) -> Column:
    """Like ``any_text``, but using ``source``, the same value read by ``from_json`` as a string.

    VARIANT does not preserve number formatting: ``1.0`` becomes ``1`` and ``-0.0`` becomes ``0``.
    ``source`` is evaluated only for values that are neither strings nor missing.
    """
    return coalesce(
        when(~is_json_string(value) & ~is_missing(value), source), any_text(value)
    )


def number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def decimal(value: Column) -> Column:
    """Cast a JSON number or decimal string to double; return null otherwise."""
    value_type = schema_of_variant(value)
    from_string = when(value_type == "STRING", parse_decimal(any_text(value)))
    return from_string.when(value_type != "BOOLEAN", value.try_cast("double"))


def flag(value: Column) -> Column:
    """Cast a JSON boolean or the exact string "true" or "false" to boolean; null otherwise."""
    string_value = any_text(value)
    return when(string_value.isin("true", "false"), string_value == "true")


def compact(value: ColumnOrName) -> Column:
    """Serialize to compact JSON, preserving nulls and non-ASCII characters."""
    return to_json(value, JSON_OPTIONS)
