"""Point-in-time correct feature retrieval that never leaks future values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, unix_micros, when

from plumbline.features.view import FeatureView
from plumbline.functions.times import to_micros, utc_month
from plumbline.operators.joins import as_of_join
from plumbline.operators.latest import latest_per_key
from plumbline.operators.scans import scan, inclusive_scan, total
from plumbline.sources.frames import create_dataframe

_ROWS_PER_PAIR = 10


def get_historical_features(
    view: FeatureView,
    source: DataFrame,
    entities: DataFrame,
    time_col: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """As-of join each entity row to its features, adding ``feature_timestamp`` and the fields.

    All fields come from the same source row, and all are null if no row is within the view's TTL.
    """
    fields = view.declared(fields)
    history = view.bind(source, fields)
    return as_of_join(
        entities, history, [view.key], time_col, view.recency, view.lifetime
    ).select(
        *entities.columns,
        col("match")[view.event_time].alias("feature_timestamp"),
        *(f"match.{name}" for name in fields),
    )


def get_features_as_of(
    view: FeatureView, source: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest unexpired feature row at ``as_of`` for each entity that has one."""
    within_ttl = col(view.event_time).between(as_of - view.lifetime, as_of)
    return latest_per_key(
        view.bind(source).filter(within_ttl), [view.key], view.recency
    )


def get_latest_entities(view: FeatureView, source: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` latest distinct (key, event time) pairs, ranked in ``recency_no``.

    The latest rows almost always contain enough pairs; deduplicating the full table is a fallback.
    """
    pairs = source.select(view.key, view.event_time)

    def take_latest(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(desc(view.event_time), view.key).limit(limit)

    latest = take_latest(
        take_latest(pairs, _ROWS_PER_PAIR * count).distinct(), count
    ).toArrow()
    if len(latest) < count:
        latest = take_latest(pairs.distinct(), count).toArrow()
    ranked = [
        pair | {"recency_no": n} for n, pair in enumerate(latest.to_pylist(), start=1)
    ]
    schema = pairs.withColumn("recency_no", lit(0)).schema
    return create_dataframe(source.sparkSession, ranked, schema)


def compute_lookup_coverage(
    view: FeatureView, source: DataFrame, entities: DataFrame, time_col: str
) -> DataFrame:
    """Aggregate lookup counts and feature age by month and outcome (found, or the miss reason)."""
    lookup_count = col("asks")
    age = unix_micros(time_col) - unix_micros("last_event")
    events = source.select(
        view.key, col(view.event_time).alias(time_col), lit(0).alias("asks")
    )
    lookups_and_events = (
        entities.select(view.key, time_col, lit(1).alias("asks"))
        .union(events)
        .withColumn("event", when(lookup_count == 0, col(time_col)))
    )
    timeline = scan(
        lookups_and_events.groupBy(view.key, time_col).agg(
            F.sum(lookup_count).alias("asks"), F.max("event").alias("event")
        ),
        [view.key],
        [time_col],
        sample_from=lookups_and_events,
        last_event=inclusive_scan(F.max, "event"),
        events=total(isnotnull("event").cast("int")),
    )
    outcome = (
        when(isnull(view.key) | isnull(time_col), "incomplete")
        .when(col("events") == 0, "unknown")
        .when(isnull("last_event"), "too_early")
        .when(age > to_micros(view.lifetime), "expired")
        .otherwise("found")
    )
    age_seconds = when(outcome == "found", age / 1e6)
    return (
        timeline.filter(lookup_count > 0)
        .groupBy(utc_month(time_col).alias("month_start"), outcome.alias("outcome"))
        .agg(
            F.sum(lookup_count).alias("lookups"),
            (F.sum(age_seconds * lookup_count) / F.sum(lookup_count)).alias(
                "mean_age_seconds"
            ),
            F.max(age_seconds).alias("max_age_seconds"),
        )
    )
