"""Skew-aware left joins that preserve every left-side row: key lookups and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.columns import all_of, typed_literal
from plumbline.functions.times import shift_time
from plumbline.operators.hot_keys import find_slice_boundaries, is_hot, key_hash
from plumbline.operators.scans import scan, inclusive_scan

MAX_BROADCAST_ROWS = 100_000


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to a lookup table with one row per key, salting hot keys across several tasks.

    Only lookup rows for hot keys are replicated, once per salt value.
    """
    boundaries = find_slice_boundaries(df, keys, [])
    if not boundaries:
        return df.join(lookup_df, list(keys), "left")
    hot_keys = typed_literal(list(boundaries), "array<bigint>")
    salt_counts = typed_literal(
        [len(bounds) + 1 for bounds in boundaries.values()], "array<bigint>"
    )
    hot_salt_count = map_from_arrays(hot_keys, salt_counts)[key_hash(keys)]
    num_salts = when(is_hot(keys, boundaries), hot_salt_count).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def lookup_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Like ``lookup``, but broadcast the dimension table if it has at most ``max_rows`` rows."""
    if dim_df.limit(max_rows + 1).count() <= max_rows:
        return df.join(broadcast(dim_df), list(keys), "left")
    return lookup(df, dim_df, keys)


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    join_condition = all_of(col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)
    return df.join(keys_df, join_condition, how)


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return rows whose key is in ``other_df``, broadcasting it if its row count is small."""
    is_small = other_df.limit(max_rows + 1).count() <= max_rows
    return _filter_by_keys(
        df, broadcast(other_df) if is_small else other_df, keys, "left_semi"
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add a ``match`` struct with the key's latest history row at or before each row's timestamp.

    ``order_by`` lists the history's timestamp column, then any tie-breakers. ``match`` is null if
    no row qualifies, if that row is older than ``tolerance``, or if a key or timestamp is null.
    Both sides are unioned and scanned, so the cost is linear however many rows share a key.
    """
    history_time_col = order_by[0]
    value_cols = [name for name in history_df.columns if name not in (*keys, *order_by)]
    right_df = history_df.dropna(subset=[*keys, history_time_col]).select(
        *keys,
        col(history_time_col).alias(time_col),
        lit(False).alias("_asks"),
        F.hash(*order_by).alias("_spread"),
        struct(*order_by, *value_cols).alias("match"),
    )
    left_df = df.withColumns({"_asks": lit(True), "_spread": F.hash(*df.columns)})
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = scan(
        timeline_df,
        keys,
        [time_col, "_asks", "_spread"],
        match=inclusive_scan(F.max, "match"),
    )

    match = col("match")
    if tolerance is not None:
        match = when(match[history_time_col] >= shift_time(time_col, -tolerance), match)
    return filled_df.filter("_asks").select(*df.columns, match.alias("match"))
