import hashlib
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, isnull, to_json

from plumbline import schemas
from plumbline.functions import json_values, numbers, properties, times
from plumbline.sources.frames import create_dataframe
from tests.builders import PROFILE
from tests.comparing import collect_dicts


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_dataframe(spark, zip(values), f"value {data_type}")
    return [
        row["result"]
        for row in collect_dicts(df.select(function(col("value")).alias("result")))
    ]


def assert_maps(spark, function, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def read_json(spark, json_strings, extractor) -> list:
    parsed_df = json_values.with_parsed_json(
        create_dataframe(spark, zip(json_strings), "text string"), "value", "text"
    )
    return [row[0] for row in parsed_df.select(extractor(col("value"))).collect()]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # Synthetic, deliberately malformed JSON documents.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1}]',
        "1,2",
        "[1],[2]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += ['{"a":1,}', '{"a":01}', '{"a":"cut', '"a\tb"', "", " ", None]
    valid = [' {"a": 1}\n', "null", "5", '"text"', "[]"]
    assert all(read_json(spark, malformed, isnull))
    assert all(read_json(spark, valid, isnotnull))


def test_duplicate_json_key_uses_last_value(spark):
    assert read_json(spark, ['{"a":1,"a":2}'], to_json) == ['{"a":2}']


def test_json_values_are_extracted_by_type(spark):
    json_strings = [
        "85",
        "5e-05",
        '" 85.5 "',
        '"85,5"',
        '"NaN"',
        "true",
        '"true"',
        "null",
        "[1]",
    ]
    nulls = [None] * 9
    assert read_json(spark, json_strings, json_values.number) == [
        85.0,
        5e-05,
        *nulls[2:],
    ]
    assert read_json(spark, json_strings, json_values.decimal) == [
        85.0,
        5e-05,
        85.5,
        *nulls[3:],
    ]
    assert read_json(spark, json_strings, json_values.flag) == [
        *nulls[:5],
        True,
        True,
        None,
        None,
    ]
    assert read_json(spark, ["85", '"85"', "null"], json_values.text) == [
        None,
        "85",
        None,
    ]
    assert read_json(spark, ["85", "[1, 2]", "null"], json_values.any_text) == [
        "85",
        "[1,2]",
        None,
    ]


def test_parse_decimal_is_stricter_than_cast(spark):
    cases = {
        " -3.5 ": -3.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "1d": None,
        "0x1p3": None,
        "inf": None,
        "": None,
    }
    assert_maps(spark, numbers.parse_decimal, cases)


def test_double_formatting_matches_python_repr(spark):
    rng = np.random.default_rng(1)
    values = [
        0.0,
        -0.0,
        1e7,
        1e-4,
        9.9e-5,
        1e16,
        9999999999999998.0,
        2e23,
        1e23,
        5e-324,
        math.inf,
    ]
    values += (rng.normal(size=5000) * 10.0 ** rng.integers(-12, 16, 5000)).tolist()
    values += [
        float(f"{mantissa}e{exponent}")
        for mantissa in (1, 25, 9999)
        for exponent in range(-30, 30)
    ]
    assert apply_column_function(
        spark, numbers.shortest_text, values, "double"
    ) == list(map(repr, values))


def test_canonicalizes_property_types_and_neighborhoods(spark):
    property_types = {
        " CASA ": "house",
        "\tHouse ": "house",
        "apto": "apartment",
        None: "apartment",
    }
    assert_maps(
        spark,
        properties.canonical_property_type,
        property_types | {"casa nova": "apartment"},
    )
    neighborhoods = {
        "Area Nobre\t": "Área Nobre",
        " Vila  Sul ": "Vila  Sul",
        "area nobre": "area nobre",
    }
    assert_maps(
        spark,
        properties.canonical_neighborhood,
        neighborhoods | {None: "Região Residencial", " ": ""},
    )


def test_profile_key_is_hash_of_concatenated_fields(spark):
    df = create_dataframe(
        spark,
        [PROFILE | {"city": None, "base_price_m2": 1e7}],
        schemas.CURRENT_PREDICTIONS,
    )
    text = "apartment|None|Centro|10000000.0|85.0|3.0|2.0|8.0|1.0|8.2|650.0|7.0|5.4"
    result_df = df.select(
        properties.profile_text(), properties.profile_id(properties.profile_text())
    )
    assert tuple(result_df.first()) == (
        text,
        hashlib.sha256(text.encode()).hexdigest()[:32],
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_time_functions_use_utc_regardless_of_session_timezone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2026-05-01T10:00:00-03:00": datetime(2026, 5, 1, 13, tzinfo=UTC),
        "2026-05-01T10:00:00.1234567": datetime(
            2026, 5, 1, 10, 0, 0, 123456, tzinfo=UTC
        ),
        "2026-05-01": datetime(2026, 5, 1, tzinfo=UTC),
    }
    invalid_inputs = [
        "2026-02-30",
        "2026-05-01T24:00:00",
        "2026-05-01 10:00:00",
        "2026",
        "2026-05-01\n",
    ]
    assert_maps(spark, times.parse_iso, valid_cases | dict.fromkeys(invalid_inputs))

    month_end = datetime(2026, 4, 30, 23, 59, 59, 999999, tzinfo=UTC)
    midnight = datetime(2026, 5, 1, tzinfo=UTC)
    assert_maps(
        spark,
        times.utc_month,
        {month_end: date(2026, 4, 1), midnight: midnight.date()},
        "timestamp",
    )
    assert_maps(
        spark, times.next_minute, {month_end: midnight, midnight: midnight}, "timestamp"
    )
    assert_maps(
        spark, times.iso_text, {month_end: "2026-04-30T23:59:59.999999Z"}, "timestamp"
    )
