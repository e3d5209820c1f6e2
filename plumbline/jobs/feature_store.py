"""Refreshes the feature store from the event topic and smoke-tests offline and online retrieval."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from plumbline.events.store import EventStore
from plumbline.features.historical import get_historical_features, get_latest_entities
from plumbline.features.online import OnlineStore
from plumbline.features.view import SERVING_FIELDS, FeatureView
from plumbline.sources.topics import Topic
from plumbline.streaming.ingest import IngestReport, ingest_events

NUM_ENTITIES_TO_CHECK = 10


class RefreshReport(NamedTuple):
    ingest: IngestReport
    offline: list[Row]
    online: Row


def check_offline(
    view: FeatureView, source: DataFrame, count: int = NUM_ENTITIES_TO_CHECK
) -> DataFrame:
    """Retrieve historical features for the latest entity rows, each as of its own event time."""
    entities = get_latest_entities(view, source, count)
    entity_history = source.join(entities.select(view.key), view.key, "left_semi")
    return get_historical_features(
        view, entity_history, entities, view.event_time, SERVING_FIELDS
    )


def check_online(online: OnlineStore, source: DataFrame) -> DataFrame:
    """Look up online features for the entity with the latest event."""
    entity = get_latest_entities(online.view, source, 1).drop("recency_no")
    if entity.isEmpty():
        raise ValueError(
            f"the source of {online.view.name} is empty: there is nothing to look up"
        )
    return online.lookup(entity, SERVING_FIELDS)


def refresh(
    topic: Topic,
    events: EventStore,
    online: OnlineStore,
    state_path: str,
    rebuild: bool = False,
) -> RefreshReport:
    """Ingest the topic, sync the online store, and check offline and online retrieval.

    The job stops at the first failed stage. Incremental runs write only entities with inserted or
    updated events; ``rebuild`` does a full refresh, which also drops all expired entities.
    """
    ingest_report = ingest_events(topic, events, state_path)
    source, upserts = events.read(), events.upserts()
    if rebuild or online.materialized_until() is None:
        online.materialize(source, rebuild=rebuild, upserts=upserts)
    elif upserts > (applied_upserts := online.notes().get("upserts", 0)):
        online.follow(source, events.changed_since(applied_upserts), upserts=upserts)
    offline = check_offline(online.view, source).collect()
    if missing_keys := [
        row[online.view.key] for row in offline if row.feature_timestamp is None
    ]:
        raise RuntimeError(f"historical retrieval found no features for {missing_keys}")
    return RefreshReport(ingest_report, offline, check_online(online, source).first())
