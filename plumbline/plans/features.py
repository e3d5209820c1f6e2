"""Feature store queries: historical retrieval, online materialization and validation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.events.store import EventStore
from plumbline.features import historical
from plumbline.features.online import OnlineStore, find_online_offline_skew
from plumbline.features.view import PREDICTION_FEATURES as VIEW
from plumbline.features.view import SERVING_FIELDS
from plumbline.functions.numbers import is_finite
from plumbline.jobs import feature_store
from plumbline.operators.accuracy import accuracy
from plumbline.session import new_scratch_path
from plumbline.sources.tables import load, stream_table, table_path
from plumbline.sources.topics import FolderTopic
from plumbline.streaming.live import update_online_features

MONTHLY_RUN_ENDS = tuple(datetime(2026, month, 1, tzinfo=UTC) for month in range(1, 8))


def _load_feature_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "current_predictions")


def _create_online_store(spark: SparkSession) -> OnlineStore:
    return OnlineStore(spark, new_scratch_path(spark, "online-store"), VIEW)


def _materialize_online_store(source: DataFrame, *end_times: datetime) -> OnlineStore:
    store = _create_online_store(source.sparkSession)
    store.materialize(source, *end_times)
    return store


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the latest features as of its lookup time, within the TTL."""
    lookups = load(spark, data_dir, "feature_lookups").select(
        "lookup_id", VIEW.key, "lookup_time"
    )
    source = _load_feature_source(spark, data_dir)
    return historical.get_historical_features(
        VIEW, source, lookups, "lookup_time", SERVING_FIELDS
    )


def feature_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lookup hits, feature age and miss reasons by month."""
    lookups = load(spark, data_dir, "feature_lookups")
    return historical.compute_lookup_coverage(
        VIEW, _load_feature_source(spark, data_dir), lookups, "lookup_time"
    )


def served_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model version, using the latest prediction as of each sale."""
    lookups = load(spark, data_dir, "feature_lookups")
    sales = lookups.filter(is_finite("sale_price"))
    version_cols = ["model_name", "model_version"]
    prediction_col = "ml_prediction_value"
    source = _load_feature_source(spark, data_dir)
    joined = historical.get_historical_features(
        VIEW, source, sales, "lookup_time", [*version_cols, prediction_col]
    )
    return accuracy(
        joined.filter(is_finite(prediction_col)),
        "sale_price",
        prediction_col,
        version_cols,
    )


def materialize_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a new online store up to the source's latest write and return its rows."""
    return (
        _materialize_online_store(_load_feature_source(spark, data_dir))
        .read()
        .drop("run_end")
    )


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the online store in seven incremental monthly runs and return its rows."""
    source = _load_feature_source(spark, data_dir)
    store = _create_online_store(spark)
    for end_time in MONTHLY_RUN_ENDS:
        store.materialize(source, end_time)
    return store.read().select(
        VIEW.key,
        "event_id",
        "event_timestamp",
        "ml_prediction_value",
        "model_version",
        "run_end",
    )


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to its profile's features in the materialized online store."""
    lookups = load(spark, data_dir, "feature_lookups").select("lookup_id", VIEW.key)
    return _materialize_online_store(_load_feature_source(spark, data_dir)).lookup(
        lookups, SERVING_FIELDS
    )


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose online and offline features differ after monthly materialization."""
    source = _load_feature_source(spark, data_dir)
    online_features = _materialize_online_store(source, *MONTHLY_RUN_ENDS).read()
    return find_online_offline_skew(
        VIEW,
        online_features,
        historical.get_features_as_of(VIEW, source, MONTHLY_RUN_ENDS[-1]),
    )


def offline_retrieval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve historical features for the ten most recent entity rows."""
    return feature_store.check_offline(
        VIEW, _load_feature_source(spark, data_dir)
    ).drop("feature_timestamp")


def online_retrieval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve online features for the profile with the latest event."""
    source = _load_feature_source(spark, data_dir)
    return feature_store.check_online(_materialize_online_store(source), source)


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored events into an online store and return each profile's latest features."""
    path = table_path(data_dir, "current_predictions")
    store = _create_online_store(spark)
    events = stream_table(spark, path, schemas.CURRENT_PREDICTIONS)
    update_online_features(events, store, new_scratch_path(spark, "online-stream"))
    return store.read().select(VIEW.key, "event_id", "event_timestamp", *SERVING_FIELDS)


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, materialize and validate an online store, and return its rows."""
    topic = FolderTopic(spark, table_path(data_dir, "topic_messages"))
    event_store = EventStore(
        spark,
        new_scratch_path(spark, "events"),
        initial=_load_feature_source(spark, data_dir),
    )
    online_store = _create_online_store(spark)
    feature_store.refresh(
        topic, event_store, online_store, new_scratch_path(spark, "ingest")
    )
    return online_store.read().drop("event_id", "run_end")
