"""Scores captured requests into the prediction log and rescores stored events for comparison."""

import time
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumbline import schemas
from plumbline.events.building import build_prediction_messages
from plumbline.fields import MODEL_INPUTS
from plumbline.functions.properties import canonical_categories
from plumbline.lifecycle.model_store import ModelStore
from plumbline.models.price_model import PREDICTION, PriceModel
from plumbline.scoring.answers import (
    ServedModel,
    failed_requests,
    log_rows,
    scored_records,
)
from plumbline.scoring.logged import with_gap_tags
from plumbline.scoring.registered import route_requests, score_routed_requests
from plumbline.scoring.requests import validate_requests
from plumbline.session import cached, run_concurrently, materialize
from plumbline.sources.logs import AppendLog, prediction_log
from plumbline.sources.tables import repartition_small_input
from plumbline.sources.topics import Topic
from plumbline.sources.versions import new_version


def open_request_quarantine(spark: SparkSession, root: str) -> AppendLog:
    schema = f"{schemas.SCORE_REQUESTS}, records int, bad_records int"
    return AppendLog(spark, root, schema, ["request_id"], "received_at")


def score_requests(
    requests: DataFrame,
    city_prices: DataFrame,
    model: ServedModel,
    log_path: str,
    quarantine_path: str,
    topic: Topic | None = None,
) -> None:
    """Score requests into the CSV log, quarantine rejected ones, and optionally publish events.

    Writes are idempotent: each sink skips existing rows, so a rerun adds only what is missing.
    """
    spark = requests.sparkSession
    start_time = time.perf_counter()
    with cached(validate_requests(repartition_small_input(requests))) as validated:
        scored = scored_records(validated, city_prices, model)
        log_entries = log_rows(
            scored, model.label(failed_requests(validated)), start_time
        )
        rejected = validated.filter(col("status") == "rejected")
        writes = [
            partial(prediction_log(spark, log_path).append, log_entries),
            partial(open_request_quarantine(spark, quarantine_path).append, rejected),
        ]
        if topic is not None:
            writes.append(
                partial(topic.publish, build_prediction_messages(with_gap_tags(scored)))
            )
        run_concurrently(spark, call, writes)


def score_requests_by_uri(
    requests: DataFrame,
    city_prices: DataFrame,
    store: ModelStore,
    artifacts: DataFrame,
    log_path: str,
    quarantine_path: str,
) -> None:
    """Like ``score_requests``, but score each request with the model version its URI resolves to.

    Models are loaded from the store, falling back to those exported to ``artifacts``. A request
    whose version cannot be served is logged as an error.
    """
    spark = requests.sparkSession
    start_time = time.perf_counter()
    routed = route_requests(requests, store.registry.read())
    results = materialize(
        score_routed_requests(
            routed, city_prices, artifacts, store.saved_models(routed)
        )
    )
    is_scored = col("status") == "success"
    errors = (
        results.filter(~is_scored).groupBy("request_id").agg(F.min("error_message"))
    )
    unscored = routed.join(errors.toDF("request_id", "error_message"), "request_id")
    failed = failed_requests(routed).unionByName(unscored)
    prediction_log(spark, log_path).append(
        log_rows(results.filter(is_scored), failed, start_time)
    )
    open_request_quarantine(spark, quarantine_path).append(
        routed.filter(col("status") == "rejected")
    )


def rescore_events(events: DataFrame, model: PriceModel, output_path: str) -> DataFrame:
    """Rescore stored events, then write and return a comparison of served and new predictions.

    The new output version is committed only if its row count matches the number of events.
    """
    spark = events.sparkSession
    required = ["event_id", "ml_prediction_value", *MODEL_INPUTS]
    schemas.require_columns(events, required, "the events to score")
    comparison = model.transform(
        events.select(*required).withColumns(canonical_categories())
    ).select(
        "event_id",
        col("ml_prediction_value").alias("served_prediction"),
        col(PREDICTION).alias("new_prediction"),
    )
    with new_version(spark, output_path) as version:
        comparison.write.parquet(f"{version.path}/predictions")
        written = spark.read.schema(comparison.schema).parquet(
            f"{version.path}/predictions"
        )
        if (actual := written.count()) != (expected := events.count()):
            raise RuntimeError(f"scoring gave {actual} rows for {expected} events")
    return written
