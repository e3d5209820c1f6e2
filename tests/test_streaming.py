"""Test that streaming matches batch results when rows are shuffled across micro-batches and runs.

The first run is stopped after writing its output but before committing its checkpoint, so the
next run has to replay that micro-batch.
"""

from collections.abc import Callable

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from plumbline import schemas
from plumbline.events.store import EventStore
from plumbline.features.online import OnlineStore
from plumbline.features.view import PREDICTION_FEATURES, SERVING_FIELDS
from plumbline.jobs import publishing
from plumbline.plans import drift_sql, events_sql, features_sql, telemetry_sql
from plumbline.sources.frames import create_dataframe
from plumbline.sources.logs import prediction_log
from plumbline.sources.tables import load, stream_table, table_path
from plumbline.sources.topics import FolderTopic
from plumbline.streaming import ingest, live, monitors
from tests.builders import (
    append_parquet_file,
    time_at,
    make_city_prices_df,
    make_event,
    make_log_row,
    make_message,
    make_messages_df,
    make_request,
)
from tests.comparing import assert_matches_sql, collect_sorted_tuples

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def interrupted(small_data, tmp_path, monkeypatch):
    """Return a runner that streams a table through a job, injects a failure and restarts the job.

    The job receives the input directory. The runner returns the result of the restarted job.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_restart(table_name: str, job: Callable[[str], DataFrame]) -> DataFrame:
        table = pq.read_table(table_path(small_data, table_name))
        input_dir = tmp_path / table_name
        first_indices, *remaining_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        append_parquet_file(input_dir, table.take(first_indices))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(str(input_dir))
        for indices in remaining_indices:
            append_parquet_file(input_dir, table.take(indices))
        return job(str(input_dir))

    return run_with_restart


def test_ingest(spark, small_data, tmp_path, interrupted):
    store = EventStore(
        spark, str(tmp_path / "events"), load(spark, small_data, "current_predictions")
    )

    def run_job(input_dir):
        ingest.ingest_events(
            FolderTopic(spark, input_dir, ONE_FILE_PER_TRIGGER),
            store,
            str(tmp_path / "state"),
        )
        return store.read()

    assert_matches_sql(
        interrupted("topic_messages", run_job),
        events_sql.INGEST_PREDICTION_EVENTS,
        small_data,
    )
    quarantine_sql = f"""
        SELECT m.*, reason, missing_fields FROM topic_messages m
        JOIN ({events_sql.VALIDATE_EVENTS}) USING (msg_partition, msg_offset) WHERE NOT valid"""
    assert_matches_sql(
        ingest.open_quarantine_log(spark, f"{tmp_path}/state/quarantine").read(),
        quarantine_sql,
        small_data,
    )


def test_ingest_resumes_after_failed_or_bounded_run(spark, tmp_path):
    payloads = [
        make_event(event_id="a"),
        b"?",
        make_event(event_id="b"),
        b"?",
        make_event(event_id="c"),
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    append_parquet_file(tmp_path / "topic", messages, schemas.TOPIC_MESSAGES)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = EventStore(spark, str(tmp_path / "events"))
    state_dir = str(tmp_path / "state")

    with pytest.raises(ValueError, match="2 of 5 messages are invalid"):
        ingest.ingest_events(topic, store, state_dir, strict=True)
    reports = [
        ingest.ingest_events(topic, store, state_dir, max_valid=2) for _ in range(3)
    ]
    assert reports == [(2, 1, 2), (1, 1, 3), (0, 0, 3)]
    assert (
        ingest.open_quarantine_log(spark, f"{state_dir}/quarantine").read().count() == 2
    )
    assert len(list(tmp_path.glob("state/staged/v*/data"))) == 1


def test_bounded_run_ingests_late_messages_below_last_consumed_offset(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = EventStore(spark, str(tmp_path / "events"))
    state_dir = str(tmp_path / "state")
    for offsets in ([5, 6, 7, 8], [1]):
        messages = [
            make_message(offset, make_event(event_id=f"e{offset}"))
            for offset in offsets
        ]
        append_parquet_file(tmp_path / "topic", messages, schemas.TOPIC_MESSAGES)
        assert (
            ingest.ingest_events(topic, store, state_dir, max_valid=2).valid_messages
            == 2
        )
    assert collect_sorted_tuples(store.read(), "event_id") == [
        ("e1",),
        ("e5",),
        ("e6",),
        ("e7",),
    ]


def test_ingest_health(spark, small_data, tmp_path, interrupted):
    def run_job(input_dir):
        messages_df = stream_table(
            spark, input_dir, schemas.TOPIC_MESSAGES, **ONE_FILE_PER_TRIGGER
        )
        return ingest.track_ingest_health(messages_df, str(tmp_path / "health"))

    assert_matches_sql(
        interrupted("topic_messages", run_job),
        events_sql.STREAM_INGEST_HEALTH,
        small_data,
    )


def test_online_features(spark, small_data, tmp_path, interrupted):
    store = OnlineStore(spark, str(tmp_path / "online"), PREDICTION_FEATURES)

    def run_job(input_dir):
        events_df = stream_table(
            spark, input_dir, schemas.CURRENT_PREDICTIONS, **ONE_FILE_PER_TRIGGER
        )
        live.update_online_features(events_df, store, str(tmp_path / "state"))
        return store.read().select(
            "property_profile_id", "event_id", "event_timestamp", *SERVING_FIELDS
        )

    assert_matches_sql(
        interrupted("current_predictions", run_job),
        features_sql.STREAM_ONLINE_FEATURES,
        small_data,
    )


def test_request_drift(spark, small_data, tmp_path, interrupted):
    def run_job(input_dir):
        log_df = stream_table(
            spark, input_dir, schemas.PREDICTION_LOG, **ONE_FILE_PER_TRIGGER
        )
        return monitors.track_request_drift(
            log_df, load(spark, small_data, "listings"), str(tmp_path / "drift")
        )

    assert_matches_sql(
        interrupted("prediction_log", run_job),
        drift_sql.STREAM_REQUEST_DRIFT,
        small_data,
    )


def test_serving_metrics(spark, small_data, tmp_path, interrupted):
    def run_job(input_dir):
        log_df = stream_table(
            spark, input_dir, schemas.PREDICTION_LOG, **ONE_FILE_PER_TRIGGER
        )
        return monitors.track_serving_metrics(log_df, str(tmp_path / "metrics"))

    assert_matches_sql(
        interrupted("prediction_log", run_job),
        telemetry_sql.STREAM_SERVING_METRICS,
        small_data,
    )


def test_counter_totals(spark, small_data, tmp_path, interrupted):
    def run_job(input_dir):
        samples_df = stream_table(
            spark, input_dir, schemas.METRIC_SAMPLES, **ONE_FILE_PER_TRIGGER
        )
        return monitors.track_counter_totals(samples_df, str(tmp_path / "totals"))

    assert_matches_sql(
        interrupted("metric_samples", run_job),
        telemetry_sql.STREAM_COUNTER_TOTALS,
        small_data,
    )


def test_windows_spanning_midnight_handle_late_and_duplicate_rows(spark, tmp_path):
    input_dir = tmp_path / "prediction_log.parquet"
    before_midnight = make_log_row(1, logged_at=time_at(seconds=-30))
    after_midnight = make_log_row(2, logged_at=time_at(seconds=30))
    for rows in (
        [before_midnight],
        [after_midnight, before_midnight],
        [make_log_row(3, logged_at=time_at(seconds=-90))],
        [after_midnight],
    ):
        append_parquet_file(input_dir, rows, schemas.PREDICTION_LOG)
        log_df = stream_table(spark, str(input_dir), schemas.PREDICTION_LOG)
        metrics_df = monitors.track_serving_metrics(log_df, str(tmp_path / "metrics"))
        assert_matches_sql(
            metrics_df, telemetry_sql.STREAM_SERVING_METRICS, str(tmp_path)
        )


def test_consumer_starting_at_latest_offset_skips_only_backlog(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = EventStore(spark, str(tmp_path / "events"))
    reports = []
    for offset in (0, 10):
        messages = [
            make_message(offset, make_event(event_id=f"e{offset}")),
            make_message(offset + 1, b"?"),
        ]
        append_parquet_file(tmp_path / "topic", messages, schemas.TOPIC_MESSAGES)
        reports.append(
            ingest.ingest_events(topic, store, str(tmp_path / "state"), "latest")
        )
    assert reports == [ingest.IngestReport(0, 0, 0), ingest.IngestReport(1, 1, 1)]
    assert collect_sorted_tuples(store.read(), "event_id") == [("e10",)]


def test_producers_get_unique_offsets_and_late_published_rows_are_consumed(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = EventStore(spark, str(tmp_path / "events"))
    state_dir = str(tmp_path / "state")
    posted_df = make_messages_df(
        spark, make_event(event_id="posted"), make_event(event_id="next")
    )
    publishing.publish_posted_events(posted_df, topic, str(tmp_path / "refused"))
    ingest.ingest_events(topic, store, state_dir, "latest")

    rows = [make_log_row(0), make_log_row(1, logged_at=time_at(days=-9))]
    for _ in range(2):
        log_df = create_dataframe(spark, rows, schemas.PREDICTION_LOG)
        publishing.publish_predictions(log_df, make_city_prices_df(spark), topic)
    ingest.ingest_events(topic, store, state_dir, "latest")
    assert collect_sorted_tuples(store.read(), "event_id") == [
        ("request-0-0",),
        ("request-1-0",),
    ]
    sorted_messages = collect_sorted_tuples(
        topic.read(), "broker_time", "msg_partition", "msg_offset", "msg_key"
    )
    assert [row[-1] for row in sorted_messages] == [
        "posted",
        "next",
        "request-1-0",
        "request-0-0",
    ]
    assert len({row[1:3] for row in sorted_messages}) == 4
