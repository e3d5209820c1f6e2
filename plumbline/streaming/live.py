"""Streaming jobs that score requests and update online features."""

from pyspark.sql import DataFrame

from plumbline.features.online import OnlineStore
from plumbline.jobs.batch_scoring import score_requests
from plumbline.scoring.answers import ServedModel
from plumbline.sources.topics import Topic
from plumbline.streaming.runner import run_available_batches


def score_and_publish(
    requests: DataFrame,
    city_prices: DataFrame,
    served_model: ServedModel,
    log_dir: str,
    topic: Topic,
    state_dir: str,
) -> None:
    """Score, log and publish a request stream, writing rejects to ``<state_dir>/quarantine``."""

    def score_batch(batch_df: DataFrame, _: int) -> None:
        score_requests(
            batch_df,
            city_prices,
            served_model,
            log_dir,
            f"{state_dir}/quarantine",
            topic,
        )

    run_available_batches(requests, score_batch, state_dir)


def update_online_features(
    events: DataFrame, online_store: OnlineStore, state_dir: str
) -> None:
    """Update the online store with the latest row for each entity.

    The store is the only state, so there is no cutoff for late data. Each micro-batch appends
    only its own latest rows, and the store is compacted once at the end of the run.
    """
    run_available_batches(
        events, lambda batch_df, _: online_store.add(batch_df), state_dir
    )
    online_store.compact()
