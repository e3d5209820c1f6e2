"""Publishes prediction events from the prediction log and from client posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from plumbline import schemas
from plumbline.events.building import (
    build_accepted_messages,
    validate_posted_events,
    build_prediction_messages,
)
from plumbline.fields import MESSAGE_KEY
from plumbline.scoring.logged import compute_baseline_gaps
from plumbline.session import cached
from plumbline.sources.logs import AppendLog
from plumbline.sources.tables import repartition_small_input
from plumbline.sources.topics import Topic


def publish_predictions(log: DataFrame, city_prices: DataFrame, topic: Topic) -> None:
    """Publish an event for each valid logged prediction, including its baseline and gap."""
    topic.publish(
        build_prediction_messages(
            compute_baseline_gaps(repartition_small_input(log), city_prices)
        )
    )


def open_event_quarantine(spark: SparkSession, root: str) -> AppendLog:
    schema = f"{schemas.TOPIC_MESSAGES}, reason string"
    return AppendLog(spark, root, schema, MESSAGE_KEY, "broker_time")


def publish_posted_events(posts: DataFrame, topic: Topic, quarantine_path: str) -> None:
    """Publish posted events that pass schema validation and quarantine the rest with a reason."""
    with cached(validate_posted_events(repartition_small_input(posts))) as validated:
        topic.publish(build_accepted_messages(validated))
        open_event_quarantine(posts.sparkSession, quarantine_path).append(
            validated.filter(isnotnull("reason"))
        )
