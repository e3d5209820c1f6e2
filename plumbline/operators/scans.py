"""Skew-aware running aggregates (prefix scans) per key.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. This module range-partitions
hot keys into slices instead. Each slice is pre-aggregated to one row, and those partial aggregates
are accumulated into one offset row per slice that summarizes the preceding slices. A regular
window per (key, slice) then gives the exact result, and the data itself is shuffled only once.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import ArrayType

from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.functions.json_values import JSON_OPTIONS
from plumbline.operators.hot_keys import (
    find_slice_boundaries,
    is_hot,
    key_hash,
    sort_key,
)
from plumbline.session import shuffle_partitions

_PLACE = "_place"
_SLICE = "_slice"
_CARRIED = "_carried"
_TASK = "_task"


class WindowAggregate(NamedTuple):
    """An aggregate over the frame from a key's first row to ``end``, relative to the current row.

    The function must be able to merge its own partial results: ``F.sum``, ``F.max`` or ``F.min``.
    """

    aggregate: Callable[[ColumnOrName], Column]
    column: Column
    end: int


def exclusive_scan(agg_func: Callable, column: ColumnOrName) -> WindowAggregate:
    """Aggregate over the key's preceding rows; the result is null for the first row."""
    return WindowAggregate(agg_func, as_column(column), -1)


def inclusive_scan(agg_func: Callable, column: ColumnOrName) -> WindowAggregate:
    """Aggregate over the key's preceding rows and the current row."""
    return WindowAggregate(agg_func, as_column(column), Window.currentRow)


def total(column: ColumnOrName) -> WindowAggregate:
    """Sum over all rows of the key."""
    return WindowAggregate(F.sum, as_column(column), Window.unboundedFollowing)


def row_number() -> WindowAggregate:
    """Number the rows within each key, starting at 1."""
    return inclusive_scan(F.sum, lit(1))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    **folds: WindowAggregate,
) -> DataFrame:
    """Add a column for each aggregate in ``folds``, computed per key in ascending ``order_by``.

    Null keys form groups; with no keys, the whole table is one group. Rows that tie on ``order_by``
    stay in one slice, so the ordering should be mostly unique. Hot keys are detected eagerly, from
    ``rows`` or a cheaper ``sample_from`` with the same key and sort columns. Their rows are read
    twice, so expensive or non-deterministic input should be materialized first.
    """
    boundaries = find_slice_boundaries(
        rows if sample_from is None else sample_from, keys, order_by
    )
    rows = rows.withColumns({name: spec.column for name, spec in folds.items()})
    if not boundaries:
        return _apply_window_aggregates(
            rows, Window.partitionBy(*keys).orderBy(*order_by), folds
        )

    is_hot_key = is_hot(keys, boundaries)
    sliced_df = _with_slice_id(rows, is_hot_key, sort_key(keys, order_by), boundaries)
    offsets_df = _compute_slice_offsets(sliced_df.filter(is_hot_key), keys, folds)
    # Take a hot key's totals from the offset rows only, so they are bit-identical across slices.
    total_cols = [
        name for name, spec in folds.items() if spec.end == Window.unboundedFollowing
    ]
    sliced_df = sliced_df.withColumns(
        {name: when(isnull(_SLICE), col(name)) for name in total_cols}
    )
    # Assign a key's slices to consecutive partitions; with so few, hash collisions would add skew.
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = pmod(key_hash(keys), lit(2**30)).cast("int") + coalesce(
        _SLICE, lit(0)
    )
    combined_df = sliced_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumn(_TASK, partition_id)
    slice_window = Window.partitionBy(_TASK, *keys, _SLICE).orderBy(
        desc_nulls_last(_CARRIED), *order_by
    )
    result_df = _apply_window_aggregates(
        combined_df.repartitionById(num_partitions, _TASK), slice_window, folds
    )
    return result_df.filter(isnull(_CARRIED)).drop(_SLICE, _CARRIED, _TASK)


def _apply_window_aggregates(
    rows: DataFrame, window, folds: dict[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: spec.aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, spec.end)
            )
            for name, spec in folds.items()
        }
    )


def _with_slice_id(
    rows: DataFrame,
    is_hot_key: Column,
    sort_expr: Column,
    boundaries: dict[int, list[str]],
) -> DataFrame:
    """Add each hot-key row's slice ID (the count of lower boundaries) by unrolled binary search."""
    json_bounds = [bound for key_bounds in boundaries.values() for bound in key_bounds]
    rows = rows.withColumns(
        {_SLICE: when(is_hot_key, 0), _PLACE: when(is_hot_key, sort_expr)}
    )
    schema = ArrayType(rows.schema[_PLACE].dataType)
    # A scalar subquery sends the boundaries once per task; a literal would be sent for every step.
    parsed = from_json(lit(f"[{','.join(json_bounds)}]"), schema, JSON_OPTIONS).alias(
        "cuts"
    )
    bounds = rows.sparkSession.sql("VALUES (0)").select(parsed).scalar()
    for power in reversed(range(len(json_bounds).bit_length())):
        candidate_id = col(_SLICE) + 2**power
        exceeds_bound = get(bounds, candidate_id - 1) < col(_PLACE)
        rows = rows.withColumn(
            _SLICE, when(exceeds_bound, candidate_id).otherwise(col(_SLICE))
        )
    return rows.drop(_PLACE)


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], folds: dict[str, WindowAggregate]
) -> DataFrame:
    """Return one offset row per slice, aggregating the key's preceding slices (all, for totals).

    The window runs only over the pre-aggregated rows.
    """
    window = Window.partitionBy(*keys).orderBy(_SLICE)

    def compute_offset(name: str, spec: WindowAggregate) -> Column:
        end = spec.end if spec.end == Window.unboundedFollowing else -1
        return spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    return (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in folds.items()))
        .withColumns({name: compute_offset(name, spec) for name, spec in folds.items()})
        .withColumn(_CARRIED, lit(True))
    )
