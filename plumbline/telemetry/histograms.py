"""Prometheus-style quantile estimation from cumulative histogram buckets."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    size,
    try_divide,
    try_element_at,
    when,
)

LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
    math.inf,
)


def bucket_quantile(bounds: Column, counts: Column, quantile: float) -> Column:
    """Estimate a quantile by linear interpolation within the first bucket that reaches its rank.

    Both arrays must be in ascending order, and the last bound must be infinite. Returns the
    largest finite bound if the quantile falls in the +Inf bucket, and null if there are no
    observations or no finite bounds.
    """
    rank = quantile * try_element_at(counts, lit(-1))
    bucket_index = size(F.filter(counts, lambda count: count < rank))
    lower, count_below = (
        coalesce(get(values, bucket_index - 1), lit(0.0)) for values in (bounds, counts)
    )
    upper = get(bounds, bucket_index)
    count_in_bucket = get(counts, bucket_index) - count_below
    estimate = when(upper == math.inf, lower).otherwise(
        lower + try_divide((upper - lower) * (rank - count_below), count_in_bucket)
    )
    return when((rank > 0) & (size(bounds) > 1), estimate)
