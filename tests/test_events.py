import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from plumbline import schemas
from plumbline.events import arrival, building, decoding
from plumbline.events.store import EventStore
from plumbline.fields import LOG_KEY
from plumbline.jobs import publishing
from plumbline.plans import events as plans
from plumbline.plans.scoring_sql import BASELINE_GAPS
from plumbline.sources.frames import create_dataframe
from plumbline.sources.tables import load
from plumbline.sources.topics import FolderTopic
from tests.brute_force import normalize_posted_event
from tests.builders import (
    ABSENT,
    PROFILE,
    PREDICTION_TAGS,
    time_at,
    with_overrides,
    make_city_prices_df,
    make_event,
    make_log_row,
    make_messages_df,
    make_stored_event,
)
from tests.comparing import assert_matches_sql, collect_dicts, collect_sorted_tuples


def make_event_with_features(**overrides) -> dict:
    return make_event(features=with_overrides(PROFILE, **overrides))


def make_decoded_events_df(spark, *payloads, first_offset=0):
    decoded_df = decoding.decode(
        make_messages_df(spark, *payloads, first_offset=first_offset)
    )
    return decoding.with_profile_key(decoding.get_valid_events(decoded_df))


def make_prediction_event(event_id, prediction: float, **overrides) -> dict:
    return make_event(
        event_id=event_id,
        prediction_tags={"ml_prediction_value": prediction},
        **overrides,
    )


def test_decode_reports_first_matching_rejection_reason(spark):
    # Synthetic, deliberately corrupted messages, keyed by expected rejection reason.
    cases = {
        "malformed": [
            None,
            b"",
            b'{"event_id":"x"',
            b'{"a":"\xe9"}',
            json.dumps(make_event()).encode() + b"!",
        ],
        "not_object": [b"[1]", b"5", b"null"],
        "no_features": [
            make_event(features=value)
            for value in (ABSENT, None, {}, [PROFILE], "text")
        ],
        "missing_features": [
            make_event_with_features(floor=ABSENT, area_m2="x"),
            make_event(features={"Floor": 1}),
        ],
        "not_numeric": [
            *(
                make_event_with_features(floor=value)
                for value in (None, "", "3,5", "NaN", True, [1])
            ),
            make_event(
                prediction_tags={"ml_prediction_value": "n/a"}, event_timestamp="soon"
            ),
        ],
        "bad_timestamp": [
            make_event(event_timestamp=value) for value in ("soon", "2026-02-30", 17)
        ],
        None: [
            make_event_with_features(city=None, floor=" 8 "),
            make_event(model=3, prediction_tags=None, extra=1),
        ],
    }
    decoded_df = decoding.decode(
        make_messages_df(
            spark, *(payload for payloads in cases.values() for payload in payloads)
        )
    )
    actual = collect_sorted_tuples(decoded_df, "msg_offset", "reason", "missing_fields")
    assert [row[1] for row in actual] == [
        reason for reason, payloads in cases.items() for _ in payloads
    ]
    assert [row[2] for row in actual if row[2]] == [["floor"], list(PROFILE)]


def test_defaults_apply_only_to_missing_keys(spark):
    events_df = make_decoded_events_df(
        spark,
        make_event(
            event_type=ABSENT, event_version=ABSENT, event_timestamp="", model=None
        ),
        make_event(
            event_type=None,
            event_version=2,
            event_timestamp="2026-05-01T10:00:00-03:00",
        ),
    )
    assert collect_sorted_tuples(
        events_df,
        "msg_offset",
        "event_type",
        "event_version",
        "event_timestamp",
        "model_name",
    ) == [
        (0, "price_prediction", "1.0", time_at(), None),
        (1, None, "2", time_at(hours=13), "m"),
    ]


def test_profile_key_normalizes_numbers_but_not_strings(spark):
    equivalent_events = [
        make_event_with_features(area_m2=value) for value in (85, 85.0, " 85 ")
    ]
    keys = collect_sorted_tuples(
        make_decoded_events_df(
            spark, *equivalent_events, make_event_with_features(city="lagoa alta")
        ),
        "msg_offset",
        "property_profile_id",
    )
    assert keys[0][1] == keys[1][1] == keys[2][1] != keys[3][1]


def test_numeric_string_does_not_affect_other_fields(spark):
    edge_cases = {
        "floor": -0.0,
        "neighborhood": 2.0,
        "city": [1.50, {"a": None}],
        "condo_fee": 1e-7,
    }
    events = [
        make_event_with_features(area_m2=area, **edge_cases) | {"event_version": 1.0}
        for area in (85, "85")
    ]
    numeric_row, string_row = collect_dicts(
        make_decoded_events_df(spark, *events).drop("msg_offset", "created_timestamp")
    )
    assert repr(numeric_row) == repr(string_row)
    assert (numeric_row["event_version"], numeric_row["neighborhood"]) == ("1.0", "2.0")


def test_computed_profile_keys_join_to_stored_keys(spark, small_data):
    stored_df = load(spark, small_data, "current_predictions").select(
        "property_profile_id"
    )
    assert (
        not plans.property_profile_keys(spark, small_data)
        .join(stored_df, stored_df.columns)
        .isEmpty()
    )


@pytest.fixture
def store(spark, tmp_path):
    stored_events = [
        make_stored_event(
            "a", "p", datetime(2026, 1, 5, tzinfo=UTC), ml_prediction_value=1.0
        ),
        make_stored_event(
            "b", "p", datetime(2026, 2, 5, tzinfo=UTC), ml_prediction_value=2.0
        ),
        make_stored_event(None, "p", time_at(days=400), ml_prediction_value=3.0),
    ]
    initial_df = create_dataframe(
        spark, stored_events, schemas.CURRENT_PREDICTIONS
    ).drop("endpoint")
    return EventStore(spark, str(tmp_path), initial_df)


def test_upsert_keeps_latest_message_and_matches_ids_null_safely(spark, store):
    predictions = [
        ("b", 4.0),
        ("c", 5.0),
        ("b", 6.0),
        (None, 7.0),
        (ABSENT, 8.0),
        ("", 9.0),
    ]
    outcomes_df = store.upsert(
        make_decoded_events_df(
            spark, *(make_prediction_event(*args) for args in predictions)
        )
    )
    assert collect_sorted_tuples(
        outcomes_df,
        "event_id",
        "outcome",
        "messages",
        "ml_prediction_value",
        "previous_prediction",
    ) == [
        (None, "replaced", 2, 8.0, 3.0),
        ("", "inserted", 1, 9.0, None),
        ("a", "kept", 0, 1.0, 1.0),
        ("b", "replaced", 2, 6.0, 2.0),
        ("c", "inserted", 1, 5.0, None),
    ]
    columns = ["event_id", "ml_prediction_value"]
    assert collect_sorted_tuples(store.read(), *columns) == collect_sorted_tuples(
        outcomes_df, *columns
    )
    assert (
        store.read().schema
        == create_dataframe(spark, [], schemas.CURRENT_PREDICTIONS).schema
    )


def test_upsert_skips_replayed_stale_and_empty_batches(spark, store, tmp_path):
    latest_df = make_decoded_events_df(
        spark, make_prediction_event("b", 6.0), first_offset=10
    )
    store.upsert(latest_df)
    for batch_df in (
        latest_df,
        make_decoded_events_df(spark, make_prediction_event("b", 4.0)),
        make_decoded_events_df(spark),
    ):
        store.upsert(batch_df)
    assert ("b", 6.0) in collect_sorted_tuples(
        store.read(), "event_id", "ml_prediction_value"
    )
    assert len(list(tmp_path.glob("v*"))) == 1


def test_upsert_rewrites_only_files_with_replaced_rows(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    stored_events = [
        make_stored_event(f"e{i}", "p", time_at(minutes=i)) for i in range(100)
    ]
    initial_df = create_dataframe(spark, stored_events, schemas.CURRENT_PREDICTIONS)
    store = EventStore(spark, str(tmp_path), initial_df)
    store.create_if_missing()
    for batch_index, updated_id in enumerate(["e15", "e16", "e55"]):
        events = [
            make_prediction_event(event_id, 6.0, event_timestamp="2026-05-02")
            for event_id in (updated_id, "new")
        ]
        store.upsert(
            make_decoded_events_df(spark, *events, first_offset=2 * batch_index)
        )
        assert pq.read_table(max(tmp_path.glob("v*")) / "data").num_rows <= 13
    assert store.read().count() == 101
    assert collect_sorted_tuples(store.changed_since(1), "event_id") == [
        ("e16",),
        ("e55",),
        ("new",),
    ]

    rows_before = collect_sorted_tuples(store.read())
    store.compact()
    assert (collect_sorted_tuples(store.read()), store.upserts()) == (rows_before, 3)


def test_small_upsert_does_not_shuffle_unaffected_rows(
    spark, tmp_path, settings, shuffled_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_df = spark.range(50_000).selectExpr(
        "string(id) AS event_id", "now() AS event_timestamp"
    )
    store = EventStore(spark, str(tmp_path), initial_df)
    assert shuffled_rows(store.create_if_missing) >= 50_000
    assert (
        shuffled_rows(
            lambda: store.upsert(
                make_decoded_events_df(spark, make_prediction_event("new", 6.0))
            )
        )
        < 100
    )


def test_files_are_sorted_by_event_time(spark, small_data, tmp_path):
    EventStore(
        spark, str(tmp_path), load(spark, small_data, "current_predictions")
    ).create_if_missing()
    timestamp_columns = [
        pq.ParquetFile(path).read()["event_timestamp"]
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    timestamps = [
        timestamp for column in timestamp_columns for timestamp in column.to_pylist()
    ]
    assert timestamps and timestamps == sorted(timestamps)


def test_bounded_run_ends_at_last_valid_message(spark):
    decoded_df = decoding.decode(
        make_messages_df(
            spark,
            b"?",
            make_event(),
            make_event(),
            b"?",
            make_event(),
            make_event(),
            b"?",
        )
    )
    assert collect_sorted_tuples(arrival.plan_bounded_runs(decoded_df, 2)) == [
        (1, 0, 0, 3, 2, 1),
        (2, 0, 3, 6, 2, 1),
        (3, 0, 6, 7, 0, 1),
    ]


def test_future_timestamp_does_not_mark_other_events_late(spark):
    timestamps = [
        time_at(days=9),
        time_at(seconds=1),
        time_at(seconds=-599),
        time_at(seconds=-599, microseconds=-1),
    ]
    events_df = make_decoded_events_df(
        spark,
        *(
            make_event(event_timestamp=timestamp.isoformat())
            for timestamp in timestamps
        ),
    )
    assert collect_sorted_tuples(arrival.compute_lateness(events_df)) == [
        (0, time_at().date(), 4, 2, 1, 600.000001)
    ]


def test_posted_events_are_normalized_or_quarantined(spark, tmp_path):
    minimal_event = {
        "model": {},
        "prediction_tags": PREDICTION_TAGS,
        "features": PROFILE | {"floor": " 8 ", "other": 1},
    }
    invalid_events = [
        make_event(event_id=None),
        make_event(model=None),
        make_event(prediction_tags={}),
        make_event_with_features(city=5),
        b"{",
    ]
    posts_df = make_messages_df(
        spark,
        minimal_event,
        make_event(event_id="", event_timestamp="não sei"),
        *invalid_events,
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "refused")
    publishing.publish_posted_events(posts_df, topic, quarantine_path)

    defaulted_row, empty_id_row = collect_sorted_tuples(
        topic.read(), "msg_offset", "msg_key", "msg_value"
    )
    assert json.loads(defaulted_row[2]) == {
        "event_id": "0-0",
        "event_type": "price_prediction",
        "event_version": "1.0",
        "event_timestamp": "2026-05-01T00:00:00.000000Z",
        "source_system": "web-frontend",
        "target_topic": "price-predictions",
        "endpoint": "/predict",
        "model": {
            "model_name": "home-value-main",
            "model_uri": "models:/home-value-main@candidate",
            "model_version": None,
            "model_alias": "candidate",
        },
        "prediction_tags": PREDICTION_TAGS,
        "features": PROFILE | {"property_type_label": None},
    }
    assert (
        empty_id_row[1] == "Lagoa Alta:apartment"
        and '"event_timestamp":"não sei"' in empty_id_row[2]
    )
    reasons = collect_sorted_tuples(
        publishing.open_event_quarantine(spark, quarantine_path).read(),
        "msg_offset",
        "reason",
    )
    assert [reason for _, reason in reasons] == [
        "not_text",
        "missing_section",
        "not_numeric",
        "not_text",
        "malformed",
    ]


def test_accepted_posts_match_python_reference(spark, medium_data):
    posts = collect_dicts(load(spark, medium_data, "topic_messages"))
    expected = {
        (post["msg_partition"], post["msg_offset"]): normalize_posted_event(post)
        for post in posts
    }
    for row in plans.accept_posted_events(spark, medium_data).collect():
        expected_event = expected.pop((row.msg_partition, row.msg_offset))
        assert json.loads(row.msg_value) == expected_event
        assert row.event_id == expected_event["event_id"]
        assert row.model_alias == expected_event["model"]["model_alias"]
    assert not any(expected.values())


def test_published_events_have_defaults_and_stable_keys_and_can_be_ingested(
    spark, tmp_path
):
    record = with_overrides(
        PROFILE,
        property_type="house",
        city="",
        floor=None,
        base_price_m2=0,
        bedrooms=ABSENT,
    )
    rows = [
        make_log_row(
            1, input_features=json.dumps(record), logged_at=time_at(microseconds=5)
        ),
        make_log_row(1, 1),
    ]
    log_df = create_dataframe(spark, rows * 2, schemas.PREDICTION_LOG)
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        publishing.publish_predictions(log_df, make_city_prices_df(spark), topic)

    first, second = collect_sorted_tuples(
        building.parse_published_predictions(topic.read()),
        *LOG_KEY,
        "msg_key",
        "msg_value",
    )
    event = json.loads(first[3])
    defaults = {
        "city": "São Paulo",
        "floor": 0,
        "bedrooms": 0,
        "property_type_label": "Casa",
    }
    assert event["features"] == record | defaults
    assert event["prediction_tags"]["prediction_difference_percent"] == 0
    assert event["event_id"] == first[2] != second[2]
    ingested_df = decoding.get_valid_events(decoding.decode(topic.read()))
    assert collect_sorted_tuples(ingested_df, "event_timestamp") == [
        (time_at(),),
        (time_at(microseconds=5),),
    ]


def test_published_tags_match_baseline_gaps_sql(spark, medium_data):
    published_df = plans.publish_prediction_events(spark, medium_data).drop(
        "msg_key", "msg_value"
    )
    percent_col = "prediction_difference_percent"
    sql = f"SELECT * REPLACE (coalesce({percent_col}, 0) AS {percent_col}) FROM ({BASELINE_GAPS})"
    assert_matches_sql(published_df, sql, medium_data)
