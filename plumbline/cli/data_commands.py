"""Data pipeline commands: scoring, events, features, streaming monitors and named queries."""

import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.events.store import EventStore
from plumbline.features.historical import get_historical_features
from plumbline.features.online import OnlineStore
from plumbline.features.view import PREDICTION_FEATURES, SERVING_FIELDS
from plumbline.fields import MAIN_MODEL
from plumbline.jobs import batch_scoring, feature_store, publishing
from plumbline.lifecycle.model_store import ModelStore
from plumbline.lifecycle.registry import CHAMPION, URI_PREFIX
from plumbline.models.external import read_artifacts
from plumbline.models.saved import load_model
from plumbline.plans.catalog import all_queries
from plumbline.scoring.answers import ServedModel
from plumbline.scoring.registered import score_by_uri
from plumbline.sources import files
from plumbline.sources.frames import create_dataframe
from plumbline.sources.snapshots import SnapshotTable
from plumbline.sources.tables import read_table, stream_table
from plumbline.sources.topics import Topic, open_topic
from plumbline.streaming import live, monitors
from plumbline.streaming.ingest import ingest_events, track_ingest_health

CHAMPION_URI = f"{URI_PREFIX}{MAIN_MODEL}@{CHAMPION}"


def _open_topic(spark: SparkSession, address: str, options: Sequence[str]) -> Topic:
    return open_topic(spark, address, dict(option.split("=", 1) for option in options))


def _load_served_model(
    spark: SparkSession, model: str, store: str | None
) -> ServedModel:
    if not model.startswith(URI_PREFIX):
        return ServedModel(load_model(spark, model), MAIN_MODEL, model)
    if store is None:
        raise ValueError(f"{model} can only be resolved with --store")
    return ModelStore(spark, store).load(model)


def _load_artifacts(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return create_dataframe(spark, [], "run_id string, model_bytes binary")
    is_table = files.first_data_file(spark, path).endswith(".parquet")
    return read_table(spark, path) if is_table else read_artifacts(spark, path)


def score(
    spark: SparkSession,
    *,
    requests: str,
    cities: str,
    log: str,
    quarantine: str,
    model: str = CHAMPION_URI,
    store: str | None = None,
) -> None:
    """Score a table of requests and append the results to the CSV prediction log.

    MODEL is a saved model directory, or a URI resolved through the registry in STORE.
    """
    requests_df = read_table(spark, requests, schemas.SCORE_REQUESTS)
    city_prices = read_table(spark, cities, schemas.CITY_PRICES)
    served_model = _load_served_model(spark, model, store)
    batch_scoring.score_requests(
        requests_df, city_prices, served_model, log, quarantine
    )


def score_stream(
    spark: SparkSession,
    *,
    requests: str,
    cities: str,
    log: str,
    topic: str,
    state: str,
    model: str = CHAMPION_URI,
    store: str | None = None,
    topic_options: Sequence[str] = (),
) -> None:
    """Score, log and publish the requests that arrived since the last run with this STATE."""
    live.score_and_publish(
        stream_table(spark, requests, schemas.SCORE_REQUESTS),
        read_table(spark, cities, schemas.CITY_PRICES),
        _load_served_model(spark, model, store),
        log,
        _open_topic(spark, topic, topic_options),
        state,
    )


def serve(
    spark: SparkSession,
    *,
    requests: str,
    cities: str,
    store: str,
    log: str,
    quarantine: str,
    artifacts: str | None = None,
) -> None:
    """Score each request with the model version given by its URI and append to the prediction log.

    Versions with no trained model in STORE are looked up in ARTIFACTS, as in score-external.
    """
    requests_df = read_table(spark, requests, schemas.SCORE_REQUESTS)
    city_prices = read_table(spark, cities, schemas.CITY_PRICES)
    model_sources = ModelStore(spark, store), _load_artifacts(spark, artifacts)
    batch_scoring.score_requests_by_uri(
        requests_df, city_prices, *model_sources, log, quarantine
    )


def score_external(
    spark: SparkSession,
    *,
    requests: str,
    cities: str,
    registry: str,
    artifacts: str,
    output: str,
) -> None:
    """Score each request with the exported ONNX model given by its URI.

    ARTIFACTS is a table of run_id and model_bytes, or a directory of RUN_ID/model.onnx files.
    """
    scored = score_by_uri(
        read_table(spark, requests, schemas.SCORE_REQUESTS),
        read_table(spark, cities, schemas.CITY_PRICES),
        read_table(spark, registry, schemas.REGISTRY_LOG),
        _load_artifacts(spark, artifacts),
    )
    SnapshotTable(spark, output).replace(scored)


def rescore(
    spark: SparkSession,
    *,
    events: str,
    output: str,
    model: str = CHAMPION_URI,
    store: str | None = None,
) -> None:
    """Rescore stored events with a saved model and write both the served and new predictions."""
    model = _load_served_model(spark, model, store).model
    batch_scoring.rescore_events(read_table(spark, events), model, output)


def publish(
    spark: SparkSession,
    *,
    log: str,
    cities: str,
    topic: str,
    topic_options: Sequence[str] = (),
) -> None:
    """Publish an event for every prediction in the log.

    TOPIC is kafka://servers/name or a directory. TOPIC_OPTIONS are key=value connector options.
    """
    log_df = read_table(spark, log, schemas.PREDICTION_LOG)
    city_prices = read_table(spark, cities, schemas.CITY_PRICES)
    publishing.publish_predictions(
        log_df, city_prices, _open_topic(spark, topic, topic_options)
    )


def accept(
    spark: SparkSession,
    *,
    posts: str,
    topic: str,
    quarantine: str,
    topic_options: Sequence[str] = (),
) -> None:
    """Validate posted events against the event schema, fill in defaults and publish them."""
    publishing.publish_posted_events(
        read_table(spark, posts), _open_topic(spark, topic, topic_options), quarantine
    )


def ingest(
    spark: SparkSession,
    *,
    topic: str,
    events: str,
    state: str,
    start: str = "earliest",
    initial: str | None = None,
    max_messages: int | None = None,
    strict: bool = False,
    topic_options: Sequence[str] = (),
) -> None:
    """Consume the topic into the EVENTS table and stop when caught up.

    STATE holds the checkpoint and quarantine. START (earliest or latest) applies only to the first
    run. A new table is seeded with the rows of INITIAL. MAX_MESSAGES stops the run after that many
    valid messages, and --strict fails the run on any invalid message.
    """
    store = EventStore(spark, events, read_table(spark, initial) if initial else None)
    source = _open_topic(spark, topic, topic_options)
    print(ingest_events(source, store, state, start, max_messages, strict))


def materialize(
    spark: SparkSession,
    *,
    events: str,
    online: str,
    end: str | None = None,
    rebuild: bool = False,
) -> None:
    """Materialize online features up to END (ISO 8601), defaulting to the latest stored event."""
    end_times = [datetime.fromisoformat(end)] if end else []
    aware_end_times = (ts if ts.tzinfo else ts.replace(tzinfo=UTC) for ts in end_times)
    store = OnlineStore(spark, online, PREDICTION_FEATURES)
    store.materialize(read_table(spark, events), *aware_end_times, rebuild=rebuild)
    print(f"materialized until {store.materialized_until()}")


def refresh_features(
    spark: SparkSession,
    *,
    topic: str,
    events: str,
    online: str,
    state: str,
    rebuild: bool = False,
    topic_options: Sequence[str] = (),
) -> None:
    """Run ingest and materialize, then check historical and online retrieval."""
    stores = EventStore(spark, events), OnlineStore(spark, online, PREDICTION_FEATURES)
    report = feature_store.refresh(
        _open_topic(spark, topic, topic_options), *stores, state, rebuild
    )
    print(
        report.ingest,
        f"offline: {len(report.offline)} rows",
        f"online: {report.online}",
        sep="\n",
    )


def compact(
    spark: SparkSession, *, events: str | None = None, online: str | None = None
) -> None:
    """Compact the small files left by repeated runs in the event table or the online store."""
    if events:
        EventStore(spark, events).compact()
    if online:
        OnlineStore(spark, online, PREDICTION_FEATURES).compact()


def features(
    spark: SparkSession,
    *,
    entities: str,
    source: str,
    output: str,
    time_column: str | None = None,
    fields: Sequence[str] = SERVING_FIELDS,
) -> None:
    """Add features to a table of entity rows.

    With TIME_COLUMN, run a point-in-time join against the event table at SOURCE.
    Otherwise, look up the latest values in the online store at SOURCE.
    """
    entity_df = read_table(spark, entities)
    view = PREDICTION_FEATURES
    if time_column:
        result = get_historical_features(
            view, read_table(spark, source), entity_df, time_column, fields
        )
    else:
        result = OnlineStore(spark, source, view).lookup(entity_df, fields)
    SnapshotTable(spark, output).replace(result)


def monitor(
    spark: SparkSession,
    *,
    output: str,
    topic: str | None = None,
    log: str | None = None,
    reference: str | None = None,
    samples: str | None = None,
    topic_options: Sequence[str] = (),
) -> None:
    """Update the streaming monitors, writing each to OUTPUT/NAME/table.

    TOPIC feeds ingest_health, LOG feeds serving_metrics and, with a REFERENCE, request_drift.
    SAMPLES feeds counter_totals.
    """
    if not (topic or log or samples):
        raise ValueError(
            "there is nothing to monitor: give --topic, --log or --samples"
        )
    if topic:
        health_dir = f"{output}/ingest_health"
        track_ingest_health(
            _open_topic(spark, topic, topic_options).stream("earliest", health_dir),
            health_dir,
        )
    if log:
        log_stream = stream_table(spark, log, schemas.PREDICTION_LOG)
        monitors.track_serving_metrics(log_stream, f"{output}/serving_metrics")
        if reference:
            baseline = read_table(spark, reference)
            monitors.track_request_drift(
                log_stream, baseline, f"{output}/request_drift"
            )
    if samples:
        sample_stream = stream_table(spark, samples, schemas.METRIC_SAMPLES)
        monitors.track_counter_totals(sample_stream, f"{output}/counter_totals")


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on the tables in directory DATA; show the result or write it to OUTPUT."""
    queries = all_queries()
    if name not in queries:
        listing = "".join(
            f"\n  {query_name}: {inspect.getdoc(query_fn)}"
            for query_name, query_fn in queries.items()
        )
        raise ValueError(f"there is no query {name!r}; there are:{listing}")
    result = queries[name](spark, data)
    if output:
        SnapshotTable(spark, output).replace(result)
    else:
        result.show(truncate=False)


COMMANDS = (
    score,
    score_stream,
    serve,
    score_external,
    rescore,
    publish,
    accept,
    ingest,
    materialize,
    refresh_features,
    compact,
    features,
    monitor,
    query,
)
