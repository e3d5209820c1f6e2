"""Ingests the event topic into the current predictions table and monitors ingestion health."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from plumbline.events import decoding
from plumbline.events.arrival import arrived_by, get_first_run_end
from plumbline.events.store import EventStore
from plumbline.fields import MESSAGE_KEY
from plumbline.functions.times import HOUR, floor_time, utc_date
from plumbline.sources.logs import AppendLog
from plumbline.sources.snapshots import SnapshotTable
from plumbline.sources.topics import Topic
from plumbline.streaming.backlog import PendingMessageBuffer
from plumbline.streaming.runner import run_available_batches


class IngestReport(NamedTuple):
    valid_messages: int
    skipped_messages: int
    total_rows: int


def open_quarantine_log(spark: SparkSession, root: str) -> AppendLog:
    return AppendLog(
        spark, root, decoding.QUARANTINE_SCHEMA, MESSAGE_KEY, "broker_time"
    )


def ingest_events(
    topic: Topic,
    store: EventStore,
    state_dir: str,
    start_position: str = "earliest",
    max_valid: int | None = None,
    strict: bool = False,
) -> IngestReport:
    """Upsert the topic's valid events and write invalid messages to ``<state_dir>/quarantine``.

    Micro-batches are decoded into a staging table and merged together once the stream has caught
    up, so the merge cost is paid once per run. Any messages left staged are merged by the next
    run. There is no watermark, so an arbitrarily late event can update a stored one.

    If ``max_valid`` is set, the run stops after that many valid messages, in arrival order. If
    ``strict`` is set, the run fails before the merge when any message was quarantined.
    """
    decoded_df = decoding.decode(topic.stream(start_position, state_dir))
    backlog = PendingMessageBuffer(
        topic.spark, f"{state_dir}/staged", decoded_df.schema
    )
    run_available_batches(decoded_df, backlog.add, state_dir)

    pending_df = backlog.waiting()
    end_position = (
        None if max_valid is None else get_first_run_end(pending_df, max_valid)
    )
    batch_df = (
        pending_df
        if end_position is None
        else pending_df.filter(arrived_by(end_position))
    )
    message_count, invalid_count = batch_df.agg(count("*"), count("reason")).first()
    if invalid_count:
        open_quarantine_log(topic.spark, f"{state_dir}/quarantine").append(
            decoding.get_invalid_messages(batch_df)
        )
        if strict:
            raise ValueError(
                f"{invalid_count} of {message_count} messages are invalid; see {state_dir}/quarantine"
            )
    if message_count:
        store.upsert(decoding.with_profile_key(decoding.get_valid_events(batch_df)))
        backlog.consume(end_position)
    store.create_if_missing()
    return IngestReport(
        message_count - invalid_count, invalid_count, store.read().count()
    )


def track_ingest_health(messages: DataFrame, output_dir: str) -> DataFrame:
    """Update hourly message counts by outcome in ``<output_dir>/table`` and return that table.

    The streaming state is only a few counters per hour, so it is never evicted and late data is
    never dropped.
    """
    table = SnapshotTable(
        messages.sparkSession, f"{output_dir}/table", utc_date("hour_start")
    )
    counts = (
        decoding.decode(
            messages.withColumn("bytes", coalesce(length("msg_value"), lit(0)))
        )
        .groupBy(
            floor_time("broker_time", HOUR).alias("hour_start"),
            coalesce("reason", lit("valid")).alias("outcome"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum("bytes").alias("total_bytes"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    keys = ["hour_start", "outcome"]
    run_available_batches(
        counts,
        lambda updates_df, _: table.upsert(updates_df, keys),
        output_dir,
        "update",
    )
    return table.read_or_empty(counts.schema)
