"""Plan bounded consumer runs and measure event lateness from message arrival order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    lit,
    unix_micros,
    when,
)

from plumbline.fields import ARRIVAL_ORDER, MESSAGE_KEY
from plumbline.functions.columns import typed_literal
from plumbline.functions.times import to_micros, utc_date
from plumbline.operators.scans import exclusive_scan, scan, inclusive_scan
from plumbline.session import materialize

MESSAGES_PER_RUN = 100
LATENESS_LIMIT = timedelta(minutes=10)


def with_run_number(
    decoded: DataFrame, valid_per_run: int = MESSAGES_PER_RUN
) -> DataFrame:
    """Return each message's position, validity flag and run number.

    A run ends as soon as it contains ``valid_per_run`` valid messages.
    """
    messages = materialize(
        decoded.select(*ARRIVAL_ORDER, isnull("reason").alias("valid"))
    )
    running_counts = scan(
        messages,
        [],
        ARRIVAL_ORDER,
        earlier=exclusive_scan(F.sum, col("valid").cast("int")),
    )
    run_no = floor(coalesce("earlier", lit(0)) / valid_per_run) + 1
    return running_counts.withColumn("run_no", run_no).drop("earlier")


def _arrival_position() -> Column:
    return array(unix_micros("broker_time"), *MESSAGE_KEY)


def get_first_run_end(decoded: DataFrame, valid_per_run: int) -> list[int] | None:
    """Return the first run's final [time, partition, offset], or None if no run follows it."""
    runs = with_run_number(decoded, valid_per_run)
    end_position, last_run_no = runs.select(
        F.max(when(runs.run_no == 1, _arrival_position())), F.max("run_no")
    ).first()
    return end_position if last_run_no != 1 else None


def arrived_by(end_position: Sequence[int]) -> Column:
    return _arrival_position() <= typed_literal(list(end_position), "array<bigint>")


def plan_bounded_runs(
    decoded: DataFrame, valid_per_run: int = MESSAGES_PER_RUN
) -> DataFrame:
    """Return the start offset, resume offset and message counts per run and topic partition."""
    is_valid = col("valid")
    return (
        with_run_number(decoded, valid_per_run)
        .groupBy("run_no", "msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            count_if(is_valid).alias("valid_messages"),
            count_if(~is_valid).alias("skipped_messages"),
        )
    )


def compute_lateness(events: DataFrame) -> DataFrame:
    """Summarize lag behind the running maximum event time, per topic partition and arrival date.

    Event time is capped at arrival time so that one producer's clock running ahead does not make
    other events appear late.
    """
    event_times = events.select(
        "msg_partition",
        "msg_offset",
        utc_date("created_timestamp").alias("arrival_date"),
        unix_micros(least("event_timestamp", "created_timestamp")).alias("time"),
    )
    with_running_max = scan(
        materialize(event_times),
        ["msg_partition"],
        ["msg_offset"],
        newest=inclusive_scan(F.max, "time"),
    )
    lag = col("newest") - col("time")
    return with_running_max.groupBy("msg_partition", "arrival_date").agg(
        count("*").alias("events"),
        count_if(lag > 0).alias("out_of_order"),
        count_if(lag > to_micros(LATENESS_LIMIT)).alias("beyond_ten_minutes"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )
