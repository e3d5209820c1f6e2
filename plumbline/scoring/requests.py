"""Validate scoring requests against the request schema and explode them into normalized records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from plumbline.fields import (
    AUDIT_FIELDS,
    CATEGORICAL_FIELDS,
    FEATURES,
    NUMERIC_FIELDS,
    PROFILE_STRING_FIELDS,
)
from plumbline.functions import json_values
from plumbline.functions.columns import (
    alias_columns,
    names_where,
    with_columns_evaluated_once,
)
from plumbline.functions.json_values import any_text, is_missing, is_json_string
from plumbline.functions.numbers import is_finite
from plumbline.functions.properties import (
    DEFAULT_BASE_PRICE,
    STRING_DEFAULTS,
    canonical_categories,
)
from plumbline.functions.texts import or_default
from plumbline.operators.joins import lookup_dimension
from plumbline.schemas import columns_ddl

RECORD_FIELDS = (*CATEGORICAL_FIELDS, "base_price_m2", *AUDIT_FIELDS, *FEATURES)

_STRING_FIELDS = (*CATEGORICAL_FIELDS, *AUDIT_FIELDS)
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
_RECORD_TYPE = json_values.json_object_schema(RECORD_FIELDS)


def _with_batch(requests_df: DataFrame) -> DataFrame:
    """Add ``batch``: the body's ``dataframe_records`` as variants, or null if not an array."""
    schema = "struct<dataframe_records array<variant>>"
    parsed_df = json_values.with_parsed_json(requests_df, "batch", "body", schema)
    return parsed_df.withColumn("batch", col("batch.dataframe_records"))


def _parse_request_number(value: Column) -> Column:
    text = any_text(value)
    non_finite_value = when(text.isin(*_NON_FINITE_LITERALS), text.try_cast("double"))
    return coalesce(json_values.decimal(value), non_finite_value)


def _parse_record(record: Column) -> Column:
    """Parse a record into string and numeric arrays in field order, plus validation flags."""
    categorical_values, audit_values, numeric_values = (
        array(*(record[name] for name in names))
        for names in (
            CATEGORICAL_FIELDS,
            AUDIT_FIELDS,
            NUMERIC_FIELDS,
        )
    )
    strings_valid = forall(
        categorical_values, lambda value: value.isNull() | is_json_string(value)
    ) & forall(audit_values, lambda value: is_missing(value) | is_json_string(value))
    return struct(
        transform(concat(categorical_values, audit_values), any_text).alias("texts"),
        transform(numeric_values, _parse_request_number).alias("numbers"),
        strings_valid.alias("texts_allowed"),
        is_missing(record["base_price_m2"]).cast("int").alias("numbers_left_out"),
    )


def _violates_schema(record: Column) -> Column:
    valid_numeric_count = (
        array_size(array_compact(record["numbers"])) + record["numbers_left_out"]
    )
    return ~record["texts_allowed"] | (valid_numeric_count < len(NUMERIC_FIELDS))


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add each request's ``status``, ``records`` and ``bad_records`` counts, and parsed records.

    The status is ``rejected`` if the body or any record violates the schema, ``error`` if the
    batch is empty or contains a non-finite number, and ``success`` otherwise. Rows are validated
    independently, without a shuffle, and are not deduplicated.
    """
    records = transform(col("batch").try_cast(f"array<{_RECORD_TYPE}>"), _parse_record)
    parsed_df = with_columns_evaluated_once(
        _with_batch(requests_df), typed_records=records
    ).withColumns(
        {
            "records": array_size("typed_records"),
            "bad_records": array_size(F.filter("typed_records", _violates_schema)),
            "record_texts": transform("batch", lambda record: to_json(record)),
        }
    )
    all_finite = forall(flatten("typed_records.numbers"), is_finite)
    status = (
        when(~col("bad_records").eqNullSafe(0), "rejected")
        .when((col("records") == 0) | ~all_finite, "error")
        .otherwise("success")
    )
    return with_columns_evaluated_once(parsed_df, status=status).drop("batch")


def validation_error_message() -> Column:
    """Return the error message for a request that failed validation."""
    return (
        when(isnull("records"), "the body holds no batch of records")
        .when(col("bad_records") > 0, "a record breaks the request schema")
        .when(col("records") == 0, "the batch holds no record")
        .otherwise("the batch holds a number that is not finite")
    )


def normalize_records(validated_df: DataFrame, city_prices_df: DataFrame) -> DataFrame:
    """Explode valid requests into one row per record, fill defaults and normalize categories.

    Each row keeps its request's columns, and ``input_features`` holds the original record as JSON.
    """
    strings = col("record.texts")
    numbers = col("record.numbers")
    records_df = (
        validated_df.filter(col("status") == "success")
        .select("*", posexplode("typed_records").alias("record_no", "record"))
        .select(
            *validated_df.drop("body", "typed_records", "record_texts").columns,
            "record_no",
            get("record_texts", col("record_no")).alias("input_features"),
            *(strings[index].alias(name) for index, name in enumerate(_STRING_FIELDS)),
            *(numbers[index].alias(name) for index, name in enumerate(NUMERIC_FIELDS)),
        )
    )
    return with_base_price(normalize_string_fields(records_df), city_prices_df)


def normalize_string_fields(df: DataFrame) -> DataFrame:
    """Fill null or missing string columns with defaults and normalize category spellings."""
    input_columns = {
        name: col(name) if name in df.columns else lit(None) for name in _STRING_FIELDS
    }
    filled_columns = {
        name: coalesce(column, lit(STRING_DEFAULTS[name]))
        for name, column in input_columns.items()
    }
    return df.withColumns(filled_columns).withColumns(canonical_categories())


def with_base_price(records_df: DataFrame, city_prices_df: DataFrame) -> DataFrame:
    """Fill null base prices with an exact-match city lookup, falling back to the default."""
    lookup_df = city_prices_df.select(
        col("city").alias("_city"), col("base_price_m2").alias("_price")
    )
    keyed_df = records_df.withColumn(
        "_city", or_default("city", STRING_DEFAULTS["city"])
    )
    price = coalesce("base_price_m2", "_price", lit(DEFAULT_BASE_PRICE))
    joined_df = lookup_dimension(keyed_df, lookup_df, ["_city"]).withColumn(
        "base_price_m2", price
    )
    return joined_df.select(*records_df.columns)


def parse_form_strings(record: Column, raw_json: Column) -> dict[str, Column]:
    """Parse profile string fields with the entry form's rules, replacing blanks with defaults."""
    raw_fields = from_json(raw_json, columns_ddl(PROFILE_STRING_FIELDS, "string"))
    strings = {
        name: json_values.as_source_text(record[name], raw_fields[name])
        for name in PROFILE_STRING_FIELDS
    }
    return {
        name: or_default(column, STRING_DEFAULTS[name])
        for name, column in strings.items()
    }


def parse_form_number(value: Column) -> Column:
    """Parse a JSON value as a number with the entry form's rules: 0 if blank, null if invalid."""
    is_blank = coalesce(trim(any_text(value)) == "", lit(True))
    return coalesce(json_values.decimal(value), when(is_blank, 0.0))


def parse_form_records(requests_df: DataFrame) -> DataFrame:
    """Explode parseable batches and validate each record with the entry form's lenient rules."""
    record = col("record")
    batch = col("batch").try_cast(f"array<{_RECORD_TYPE}>")
    raw_records = from_json("body", "dataframe_records array<string>")[
        "dataframe_records"
    ]
    return (
        _with_batch(requests_df)
        .select("request_id", "body", posexplode(batch).alias("record_no", "record"))
        .filter(record.isNotNull())
        .select(
            "request_id",
            "record_no",
            *alias_columns(parse_form_strings(record, get(raw_records, "record_no"))),
            *(parse_form_number(record[name]).alias(name) for name in NUMERIC_FIELDS),
        )
        .withColumn(
            "invalid_fields",
            names_where({name: isnull(name) for name in NUMERIC_FIELDS}),
        )
        .withColumn("valid", size("invalid_fields") == 0)
    )
