"""Exact order statistics of an integer column, using radix selection instead of a sort.

Each pass buckets the values by their leading bits and keeps only buckets containing a target rank.
Only bucket statistics are shuffled. 64-bit values need at most four passes, usually one or two.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from plumbline.functions.columns import ColumnOrName, any_of, as_column

BITS_PER_PASS = 16


class _Search(NamedTuple):
    """Search state: the target's ``rank`` among the values from ``low`` to ``high``, inclusive."""

    rank: int
    low: int
    high: int

    def narrowed(
        self, counts: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> "_Search":
        cumulative_counts = np.cumsum(counts * (lows >= self.low))
        bucket = np.searchsorted(cumulative_counts, self.rank)
        rank = self.rank - (cumulative_counts[bucket] - counts[bucket]).item()
        low = lows[bucket].item()
        high = highs[bucket].item()
        return _Search(
            rank, high if rank == counts[bucket] else low, low if rank == 1 else high
        )


def _compute_bucket_stats(
    values_df: DataFrame, searches: Sequence[_Search]
) -> list[np.ndarray]:
    """Return the count, min and max of each bucket in the search ranges, in ascending order."""
    differing_bits = max(((s.low ^ s.high) % 2**64).bit_length() for s in searches)
    buckets_df = (
        values_df.filter(any_of(col("value").between(s.low, s.high) for s in searches))
        .groupBy(
            shiftright("value", max(differing_bits - BITS_PER_PASS, 0)).alias("bucket")
        )
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    return [
        column.to_numpy()
        for column in buckets_df.toArrow().sort_by("bucket").columns[1:]
    ]


def values_at_ranks(
    df: DataFrame, column: ColumnOrName, get_ranks: Callable[[int], Sequence[int]]
) -> list[int | None]:
    """Return the value at each 1-based rank in ``get_ranks(non_null_count)``, or None if absent."""
    values_df = df.select(as_column(column).cast("bigint").alias("value"))
    full_range = _Search(0, -(2**63), 2**63 - 1)
    bucket_stats = _compute_bucket_stats(values_df, [full_range])
    count = bucket_stats[0].sum().item()
    ranks, found = get_ranks(count), {}
    searches = {
        rank: full_range._replace(rank=rank) for rank in ranks if 1 <= rank <= count
    }
    while searches:
        searches = {
            rank: search.narrowed(*bucket_stats) for rank, search in searches.items()
        }
        found |= {
            rank: search.low
            for rank, search in searches.items()
            if search.low == search.high
        }
        if searches := {
            rank: search for rank, search in searches.items() if rank not in found
        }:
            bucket_stats = _compute_bucket_stats(values_df, list(searches.values()))
    return [found.get(rank) for rank in ranks]
