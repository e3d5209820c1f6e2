from itertools import count

import pyarrow.parquet as pq
import pytest

from plumbline import schemas
from plumbline.events.store import EventStore
from plumbline.features import historical
from plumbline.features import online as online_module
from plumbline.features.online import OnlineStore, find_online_offline_skew
from plumbline.features.view import PREDICTION_FEATURES as VIEW
from plumbline.jobs import feature_store
from plumbline.sources.frames import create_dataframe
from plumbline.sources.topics import FolderTopic
from tests.builders import (
    PROFILE,
    append_parquet_file,
    time_at,
    make_event,
    make_message,
    make_stored_event,
)
from tests.comparing import collect_sorted_tuples

ENTITY_SCHEMA = "id int, property_profile_id string, asked timestamp"


def make_feature_source_df(spark, *events):
    return create_dataframe(spark, events, schemas.CURRENT_PREDICTIONS)


@pytest.fixture
def online(spark, tmp_path):
    return OnlineStore(spark, str(tmp_path / "online"), VIEW)


def test_point_in_time_join_excludes_future_and_expired_features(spark):
    source_df = make_feature_source_df(
        spark,
        make_stored_event("z", "p", time_at(days=1), city="first"),
        make_stored_event("z2", "p", time_at(days=3), city="stored earlier"),
        make_stored_event(
            None,
            "p",
            time_at(days=3),
            created_timestamp=time_at(days=900),
            city="without id",
        ),
        make_stored_event(
            "a", "p", time_at(days=3), created_timestamp=time_at(days=900), city=None
        ),
    )
    timestamps = [
        time_at(days=1, microseconds=-1),
        time_at(days=1),
        time_at(days=368),
        time_at(days=368, microseconds=1),
        None,
    ]
    lookups = [
        *(("p", timestamp) for timestamp in timestamps),
        ("other", time_at(days=2)),
        (None, time_at(days=2)),
    ]
    entities_df = create_dataframe(
        spark, [(i, *lookup) for i, lookup in enumerate(lookups)], ENTITY_SCHEMA
    )

    result_df = historical.get_historical_features(
        VIEW, source_df, entities_df, "asked", ["city"]
    )
    matched_rows = [
        row
        for row in collect_sorted_tuples(result_df, "id", "feature_timestamp", "city")
        if row[1]
    ]
    assert result_df.count() == 7 and matched_rows == [
        (1, time_at(days=1), "first"),
        (2, time_at(days=3), None),
    ]

    coverage_df = historical.compute_lookup_coverage(
        VIEW, source_df, entities_df, "asked"
    )
    totals = dict(collect_sorted_tuples(coverage_df.groupBy("outcome").sum("lookups")))
    assert totals == {
        "found": 2,
        "too_early": 1,
        "expired": 1,
        "unknown": 1,
        "incomplete": 2,
    }


def test_latest_entities_are_deduplicated_before_limit(spark):
    duplicates = [
        make_stored_event(f"copy{i}", "hot", time_at(days=9)) for i in range(50)
    ]
    source_df = make_feature_source_df(
        spark,
        *duplicates,
        make_stored_event("b", "b", time_at()),
        make_stored_event("a", "a", time_at()),
    )
    latest_df = historical.get_latest_entities(VIEW, source_df, 2)
    assert collect_sorted_tuples(latest_df) == [
        ("a", time_at(), 2),
        ("hot", time_at(days=9), 1),
    ]


def test_feature_view_rejects_undeclared_and_missing_fields(spark, online):
    source_df = make_feature_source_df(spark)
    with pytest.raises(ValueError, match="does not declare: event_type"):
        VIEW.bind(source_df, ["city", "event_type"])
    with pytest.raises(schemas.MissingColumnsError, match="floor, endpoint"):
        online.materialize(source_df.drop("floor", "endpoint"))


def test_materialization_is_incremental_and_skew_reports_missed_events(
    spark, online, tmp_path
):
    end_times = [time_at(days=0), time_at(days=30)]
    source_df = make_feature_source_df(
        spark,
        make_stored_event("too old", "a", time_at(days=-365, microseconds=-1)),
        make_stored_event("oldest", "b", time_at(days=-365)),
        make_stored_event("on time", "c", time_at(days=-9)),
        make_stored_event(
            "stored late", "c", time_at(days=-1), created_timestamp=time_at(days=1)
        ),
        make_stored_event(
            "only late", "d", time_at(days=0), created_timestamp=time_at(microseconds=1)
        ),
        make_stored_event("replaced", "e", time_at(days=0)),
        make_stored_event("at the end", "e", time_at(days=30)),
        make_stored_event(
            "future", "e", time_at(days=31), created_timestamp=time_at(days=2)
        ),
    )
    for end_time in (*end_times, *end_times):
        online.materialize(source_df, end_time)
    expected = [
        ("b", "oldest", end_times[0]),
        ("c", "on time", end_times[0]),
        ("e", "at the end", end_times[1]),
    ]
    assert (
        collect_sorted_tuples(online.read(), VIEW.key, "event_id", "run_end")
        == expected
    )
    assert online.materialized_until() == end_times[1]

    backfilled_store = OnlineStore(spark, str(tmp_path / "caught-up"), VIEW)
    backfilled_store.materialize(source_df, *end_times)
    assert collect_sorted_tuples(backfilled_store.read()) == collect_sorted_tuples(
        online.read()
    )
    offline_df = historical.get_features_as_of(VIEW, source_df, end_times[1])
    skew_df = find_online_offline_skew(VIEW, online.read(), offline_df)
    assert collect_sorted_tuples(skew_df, VIEW.key, "skew") == [
        ("b", "expired"),
        ("c", "stale"),
        ("d", "missing"),
    ]

    online.materialize(source_df, end_times[1], rebuild=True)
    assert find_online_offline_skew(VIEW, online.read(), offline_df).isEmpty()


def test_empty_source_leaves_store_empty_and_fails_online_check(spark, online):
    online.materialize(make_feature_source_df(spark))
    assert online.materialized_until() is None
    entities_df = create_dataframe(
        spark, [(1, "p", None), (2, None, None)], ENTITY_SCHEMA
    )
    assert (
        collect_sorted_tuples(online.lookup(entities_df, ["city"]), "found", "city")
        == [(False, None)] * 2
    )
    with pytest.raises(ValueError, match="is empty"):
        feature_store.check_online(online, make_feature_source_df(spark))


def test_refresh_applies_updates_and_is_noop_without_new_messages(
    spark, online, tmp_path
):
    def refresh():
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        event_store = EventStore(spark, str(tmp_path / "events"))
        return feature_store.refresh(
            topic, event_store, online, str(tmp_path / "state")
        )

    updated_event = make_event(features=PROFILE | {"floor": 9})
    append_parquet_file(
        tmp_path / "topic",
        [make_message(0, make_event()), make_message(1, updated_event)],
        schemas.TOPIC_MESSAGES,
    )
    report = refresh()
    assert (report.ingest.valid_messages, len(report.offline), report.online.found) == (
        2,
        1,
        True,
    )
    assert refresh().ingest.valid_messages == 0
    assert collect_sorted_tuples(online.read(), "floor") == [(9,)]
    assert len(list((tmp_path / "online").glob("v*"))) == 1


def test_incremental_refresh_rewrites_only_changed_profiles(spark, online, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    event_store = EventStore(spark, str(tmp_path / "events"))
    offsets = count()

    def publish_and_refresh(*event_specs):
        events = [
            make_event(
                event_id=event_id,
                features=PROFILE | {"floor": floor},
                event_timestamp=timestamp,
            )
            for event_id, floor, timestamp in event_specs
        ]
        rows = [make_message(next(offsets), event) for event in events]
        append_parquet_file(tmp_path / "topic", rows, schemas.TOPIC_MESSAGES)
        return feature_store.refresh(
            topic, event_store, online, str(tmp_path / "state")
        )

    unchanged_specs = [
        (f"other{floor}", floor, "2026-04-01") for floor in range(10, 40)
    ]
    same_profile_specs = [("older", 2, "2026-04-01"), ("newer", 2, "2026-04-02")]
    publish_and_refresh(
        ("alone", 1, "2026-04-01"),
        *same_profile_specs,
        ("early", 5, "2026-05-01T00:00:35"),
        *unchanged_specs,
    )
    report = publish_and_refresh(("alone", 3, "2026-04-01"), ("newer", 4, "2026-03-01"))

    stored_rows = collect_sorted_tuples(online.read(), "floor", "event_id")
    assert sorted(stored_rows)[:-30] == [
        (2, "older"),
        (3, "alone"),
        (4, "newer"),
        (5, "early"),
    ]
    assert report.online.found
    assert pq.read_table(tmp_path / "online" / "v00000002" / "data").num_rows == 9
    online.compact()
    assert collect_sorted_tuples(online.read(), "floor", "event_id") == stored_rows


def test_online_store_compacts_to_stay_within_max_parts(
    spark, online, tmp_path, monkeypatch
):
    monkeypatch.setattr(online_module, "MAX_PARTS", 2)
    source_df = make_feature_source_df(
        spark,
        *(make_stored_event(f"e{day}", "p", time_at(days=day)) for day in range(4)),
    )
    for day in range(4):
        online.materialize(source_df, time_at(days=day))
        assert collect_sorted_tuples(online.read(), "event_id") == [(f"e{day}",)]
    assert len({path.split("/data/")[0] for path in online.read().inputFiles()}) == 2
