"""Detects hot keys that are too large for one task and computes boundaries for splitting them.

Sampling affects only how work is partitioned. Results never depend on it.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from plumbline.functions.json_values import compact
from plumbline.session import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def key_hash(keys: Sequence[str]) -> Column:
    return expr(_hash_sql(keys))


def sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a struct that sorts rows by key hash, then by the ``order_by`` columns."""
    return struct(key_hash(keys).alias("_key"), *order_by)


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> dict[int, list[str]]:
    """Map each hot key's hash to JSON sort keys that split it evenly, all in ascending order.

    A slice holds about a quarter of the rows of an average shuffle partition, and a key is hot if
    it fills a slice. The sample size is bounded by ``MAX_SLICES``, regardless of the input size.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    target_sample_size = (
        min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    sample = (
        df.select(*keys, *order_by)
        .sample(min(target_sample_size / max(df.count(), 1), 1.0), seed=0)
        .select(sort_key(keys, order_by).alias("position"))
        .orderBy("position")
        .limit(2 * target_sample_size)
        .select("position._key", compact("position"))
        .collect()
    )
    boundaries = {
        key: [position for _, position in rows][SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        for key, rows in groupby(sample, key=lambda row: row[0])
    }
    return {key: positions for key, positions in boundaries.items() if positions}


def is_hot(keys: Sequence[str], boundaries: dict[int, list[str]]) -> Column:
    """Return a predicate that matches rows with a hot key.

    Built as SQL because ``isin`` would send thousands of values to the JVM one at a time.
    """
    return expr(f"{_hash_sql(keys)} IN ({', '.join(f'{key}L' for key in boundaries)})")
