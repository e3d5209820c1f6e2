"""Queries for publishing, validating, flattening and ingesting prediction events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from plumbline.events import arrival, building, decoding
from plumbline.events.store import EventStore
from plumbline.fields import MESSAGE_KEY
from plumbline.jobs import publishing
from plumbline.session import materialize, new_scratch_path
from plumbline.sources.tables import load, repartition_small_input, table_path
from plumbline.sources.topics import FolderTopic
from plumbline.streaming import ingest


def _open_event_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _copy_event_store(spark: SparkSession, data_dir: str) -> EventStore:
    stored_df = load(spark, data_dir, "current_predictions")
    return EventStore(spark, new_scratch_path(spark, "events"), initial=stored_df)


def _load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode(
        repartition_small_input(load(spark, data_dir, "topic_messages"))
    )


def publish_prediction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event for every usable logged prediction and return the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    log_df = load(spark, data_dir, "prediction_log")
    city_prices_df = load(spark, data_dir, "city_prices")
    publishing.publish_predictions(log_df, city_prices_df, topic)
    return building.parse_published_predictions(topic.read())


def accept_posted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each message as a posted event and return those that were enriched and published."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    posted_df = load(spark, data_dir, "topic_messages")
    publishing.publish_posted_events(
        posted_df, topic, new_scratch_path(spark, "quarantine")
    )
    metadata_cols = [
        "event_id",
        "event_type",
        "event_version",
        "endpoint",
        "model_version",
        "model_alias",
    ]
    source_cols = col("source_id").alias("msg_partition"), col("source_part").alias(
        "msg_offset"
    )
    return building.with_event_metadata(topic.read()).select(
        *source_cols, "msg_key", *metadata_cols, "msg_value"
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status and failure reason, quarantining invalid messages."""
    results_df = materialize(
        decoding.get_validation_results(_load_decoded_messages(spark, data_dir))
    )
    quarantine = ingest.open_quarantine_log(
        spark, new_scratch_path(spark, "quarantine")
    )
    quarantine.append(decoding.get_invalid_messages(results_df))
    return results_df.select(
        *MESSAGE_KEY, isnull("reason").alias("valid"), "reason", "missing_fields"
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid messages into typed rows with UTC timestamps."""
    return decoding.get_valid_events(_load_decoded_messages(spark, data_dir))


def property_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's entity key and the string hashed to produce it."""
    keyed_df = decoding.with_profile_key(flatten_events(spark, data_dir))
    return keyed_df.select(*MESSAGE_KEY, "profile_text", "property_profile_id")


def upsert_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid messages into a copy of the event store and return the outcome per event ID."""
    events_df = decoding.with_profile_key(flatten_events(spark, data_dir))
    return _copy_event_store(spark, data_dir).upsert(events_df)


def ingest_prediction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the event store and return the resulting table."""
    store = _copy_event_store(spark, data_dir)
    ingest.ingest_events(
        _open_event_topic(spark, data_dir), store, new_scratch_path(spark, "ingest")
    )
    return store.read()


def consume_in_bounded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that split the backlog into consumer runs of 100 valid messages."""
    return arrival.plan_bounded_runs(_load_decoded_messages(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order event lag and count the events a ten-minute watermark would drop."""
    return arrival.compute_lateness(flatten_events(spark, data_dir))


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and maintain hourly counts of valid and skipped messages by reason."""
    output_path = new_scratch_path(spark, "ingest-health")
    return ingest.track_ingest_health(
        _open_event_topic(spark, data_dir).stream("earliest", output_path), output_path
    )
