import json

import numpy as np
import pytest

from plumbline import schemas
from plumbline.fields import LOG_KEY
from plumbline.plans import scoring as plans
from plumbline.plans.listings_sql import CLEAN_TRAINING_LISTINGS
from plumbline.plans.scoring_sql import NORMALIZE_SCORE_RECORDS, VALIDATE_SCORE_REQUESTS
from plumbline.plans.shared_sql import NEIGHBORHOOD, PROPERTY_TYPE
from plumbline.scoring import logged
from plumbline.scoring.requests import (
    validate_requests,
    parse_form_records,
    normalize_records,
)
from plumbline.sources.frames import create_dataframe
from tests.brute_force import ridge_predictions
from tests.builders import (
    ABSENT,
    NUMERIC_FEATURES,
    PROFILE,
    with_overrides,
    make_city_prices_df,
    make_log_row,
    requests,
)
from tests.comparing import (
    collect_dicts,
    run_sql,
    to_sorted_pandas,
    collect_sorted_tuples,
)


def test_request_is_rejected_if_any_record_is_invalid(spark):
    invalid_overrides = [
        {"floor": ABSENT},
        {"floor": None},
        {"floor": "8,5"},
        {"floor": True},
        {"city": 5},
    ]
    invalid_overrides += [{"property_type": None}, {"base_price_m2": ""}]
    cases = [
        (
            [
                NUMERIC_FEATURES,
                with_overrides(
                    PROFILE, floor=" 8 ", city=None, base_price_m2=None, x=[]
                ),
            ],
            ("success", 2, 0),
        ),
        ([], ("error", 0, 0)),
        (
            [PROFILE, with_overrides(PROFILE, base_price_m2="-Infinity")],
            ("error", 2, 0),
        ),
        ([with_overrides(PROFILE, floor="NaN"), None, 7], ("rejected", 3, 2)),
        (
            [
                PROFILE,
                *(
                    with_overrides(PROFILE, **override)
                    for override in invalid_overrides
                ),
            ],
            ("rejected", 8, 7),
        ),
        *(
            (body, ("rejected", None, None))
            for body in (None, '{"data', "[]", '{"dataframe_records":{}}')
        ),
    ]
    validated_df = validate_requests(requests(spark, *(body for body, _ in cases)))
    actual = collect_sorted_tuples(
        validated_df, "request_id", "status", "records", "bad_records"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_base_price_falls_back_from_record_to_city_to_default(spark):
    overrides = [
        {"base_price_m2": 0},
        {"city": "Lagoa Alta"},
        {"city": "lagoa alta"},
        {"city": ""},
        {},
    ]
    validated_df = validate_requests(
        requests(spark, [NUMERIC_FEATURES | override for override in overrides])
    )
    normalized_df = normalize_records(validated_df, make_city_prices_df(spark))
    assert collect_sorted_tuples(
        normalized_df, "record_no", "city", "base_price_m2"
    ) == [
        (0, "São Paulo", 0),
        (1, "Lagoa Alta", 8600),
        (2, "lagoa alta", 9769),
        (3, "", 12000),
        (4, "São Paulo", 12000),
    ]
    defaults = collect_sorted_tuples(
        normalized_df, "property_type", "neighborhood", "state", "price_source"
    )
    assert set(defaults) == {
        ("apartment", "Região Residencial", "unknown", "runtime_default")
    }


def test_form_parsing_converts_blanks_to_zero_and_reports_invalid_fields(spark):
    record = with_overrides(
        NUMERIC_FEATURES,
        floor=" ",
        bedrooms=None,
        condo_fee="NaN",
        area_m2="85,5",
        city=7,
        neighborhood="",
    )
    (row,) = collect_dicts(parse_form_records(requests(spark, [None, record], "[]")))
    assert (row["record_no"], row["floor"], row["bedrooms"], row["base_price_m2"]) == (
        1,
        0,
        0,
        0,
    )
    assert (row["city"], row["neighborhood"]) == ("7", "Região Residencial")
    assert (row["invalid_fields"], row["valid"]) == (["area_m2", "condo_fee"], False)


def test_form_parsing_preserves_json_text_of_non_string_values(spark):
    records = [7, *({"city": value} for value in (1.0, -0.0, True, [2.0], "1"))]
    actual = collect_sorted_tuples(
        parse_form_records(requests(spark, records)), "record_no", "city"
    )
    assert actual == list(enumerate(["1.0", "-0.0", "true", "[2.0]", "1"], start=1))


def test_baseline_is_computed_from_numbers_and_decimal_strings(spark):
    overrides = [
        {},
        {"base_price_m2": "1"},
        {"base_price_m2": 0, "floor": []},
        {"area_m2": " 85 "},
    ]
    overrides += [{"base_price_m2": "1,5"}, {"area_m2": "NaN"}, {"area_m2": ""}]
    payloads = [
        *(json.dumps(PROFILE | override) for override in overrides),
        json.dumps(PROFILE) + "x",
    ]
    rows = [
        make_log_row(request_id, input_features=payload)
        for request_id, payload in enumerate(payloads)
    ]
    gaps_df = logged.compute_baseline_gaps(
        create_dataframe(spark, rows, schemas.PREDICTION_LOG),
        make_city_prices_df(spark),
    )
    assert collect_sorted_tuples(
        gaps_df, "request_id", "baseline_estimate_value", "floor"
    ) == [
        (0, 85 * 8000, 8),
        (1, 85, 8),
        (2, 0, None),
        (3, 85 * 8000, 8),
        (4, 85 * 8600, 8),
    ]


def test_finds_contract_violations_and_failed_requests_in_log(spark):
    batch_json = json.dumps(
        [{"city": 5, "floor": "8", "area_m2": 85}, 3, {"city": "X"}]
    )
    rows = [
        make_log_row(1),
        make_log_row(2),
        make_log_row(2),
        make_log_row(2, 3, prediction=None, input_features="{"),
    ]
    rows += [make_log_row(3, status="error", input_features=batch_json)] * 2
    log_df = create_dataframe(spark, rows, schemas.PREDICTION_LOG)
    assert collect_sorted_tuples(logged.find_contract_violations(log_df)) == [
        (2, 2, 1, 2, 1, 1)
    ]
    failed_records = collect_sorted_tuples(
        logged.explode_failed_requests(log_df),
        "batch_position",
        "city",
        "floor",
        "area_m2",
    )
    assert failed_records == [(0, None, None, 85), (2, "X", None, None)]


@pytest.fixture(scope="module")
def clean(medium_data):
    return run_sql(CLEAN_TRAINING_LISTINGS, medium_data).to_pandas()


@pytest.fixture(scope="module")
def records(medium_data):
    return run_sql(
        f"{NORMALIZE_SCORE_RECORDS} ORDER BY request_id, record_no", medium_data
    ).to_pandas()


def test_logged_predictions_match_numpy(spark, medium_data, clean, records):
    log_pdf = to_sorted_pandas(
        plans.score_and_log_requests(spark, medium_data), *LOG_KEY
    )
    expected = ridge_predictions(records, clean, 1.0)
    assert log_pdf.prediction[log_pdf.status == "success"].to_numpy() == pytest.approx(
        expected
    )
    statuses_pdf = run_sql(VALIDATE_SCORE_REQUESTS, medium_data).to_pandas()
    failed_ids = sorted(statuses_pdf.request_id[statuses_pdf.status == "error"])
    assert log_pdf.request_id[log_pdf.status == "error"].tolist() == failed_ids


def test_streamed_event_predictions_match_numpy(spark, medium_data, clean, records):
    events_pdf = to_sorted_pandas(
        plans.stream_score_and_publish(spark, medium_data), *LOG_KEY
    )
    assert events_pdf.ml_prediction_value.to_numpy() == pytest.approx(
        ridge_predictions(records, clean, 1.0)
    )
    assert (
        events_pdf.baseline_estimate_value.tolist()
        == (records.base_price_m2 * records.area_m2).tolist()
    )
    published_neighborhoods = [
        json.loads(value)["features"]["neighborhood"] for value in events_pdf.msg_value
    ]
    assert (
        published_neighborhoods == records.neighborhood.tolist()
        and events_pdf.msg_key.is_unique
    )


def test_rescored_events_match_numpy(spark, medium_data, clean):
    canonical_columns = (
        f"{PROPERTY_TYPE} AS property_type, {NEIGHBORHOOD} AS neighborhood"
    )
    sql = f"SELECT * REPLACE ({canonical_columns}) FROM current_predictions ORDER BY event_id NULLS FIRST"
    events_pdf = run_sql(sql, medium_data).to_pandas()
    expected = ridge_predictions(
        events_pdf.replace([np.inf, -np.inf], np.nan), clean, 1.0
    )
    rescored_pdf = to_sorted_pandas(
        plans.rescore_current_predictions(spark, medium_data), "event_id"
    )
    assert rescored_pdf.new_prediction.to_numpy() == pytest.approx(
        expected, nan_ok=True
    )
    assert rescored_pdf.served_prediction.equals(events_pdf.ml_prediction_value)
