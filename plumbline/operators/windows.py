"""Aggregates over trailing time windows, with an exclusive start and an inclusive end."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    when,
)

from plumbline.functions.columns import alias_columns
from plumbline.functions.times import (
    floor_time,
    minute_sequence,
    next_minute,
    shift_time,
)

_COMBINERS = {
    F.sum: lambda a, b: a + coalesce(b, lit(0)),
    F.max: greatest,
    F.min: least,
}


def trailing_sums(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    duration: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute additive aggregates per key for each non-empty window ending on a whole minute.

    Rows are pre-aggregated per minute, so only partial sums are exploded into overlapping windows.
    """
    return (
        df.groupBy(next_minute(time_col).alias("window_end"), *keys)
        .agg(*alias_columns(sums))
        .withColumn("window_end", explode(minute_sequence("window_end", duration)))
        .groupBy("window_end", *keys)
        .agg(*(F.sum(name).alias(name) for name in sums))
    )


def rolling_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    duration: timedelta,
    agg_func: Callable,
    value_col: str,
) -> DataFrame:
    """Compute a rolling ``F.sum``, ``F.max`` or ``F.min`` per key and distinct timestamp.

    Time is split into blocks of length ``duration``, so each window is a prefix of its own block
    plus a suffix of the previous one. Each timestamp is duplicated one ``duration`` later, making
    the prefix a forward running aggregate and the suffix a backward one. Each window partition
    sorts at most two blocks of one key's distinct timestamps, and the cost is linear where a
    sliding frame would be quadratic.
    """
    is_shifted = col("_echo")
    expanded_df = (
        df.groupBy(*keys, time_col)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn("_echo", explode(lit([False, True])))
        .withColumn(
            time_col,
            when(is_shifted, shift_time(time_col, duration)).otherwise(col(time_col)),
        )
        .withColumn("_block", floor_time(time_col, duration))
    )
    window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_agg = agg_func(when(~is_shifted, col(value_col))).over(
        window.orderBy(time_col)
    )
    suffix_agg = agg_func(when(is_shifted, col(value_col))).over(
        window.orderBy(desc(time_col), is_shifted)
    )
    combined_df = expanded_df.withColumn(
        value_col, _COMBINERS[agg_func](prefix_agg, suffix_agg)
    )
    return combined_df.filter(~is_shifted).select(*keys, time_col, value_col)
