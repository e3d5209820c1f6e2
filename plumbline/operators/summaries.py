"""Frequency tables, quantiles and column profiles."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from plumbline.functions.columns import alias_columns
from plumbline.functions.numbers import is_finite
from plumbline.operators.scans import row_number, scan, inclusive_scan, total
from plumbline.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_ACCURACY = 10_000


def value_counts(
    df: DataFrame, columns: Sequence[str], sorted_by_value: Collection[str] = ()
) -> DataFrame:
    """Count each non-null value per column, ranked by descending count and then by value."""
    counts_df = materialize(
        df.unpivot([], list(columns), "column_name", "column_value")
        .dropna()
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"))
    )
    by_value = col("column_name").isin(list(sorted_by_value))
    counts_df = counts_df.withColumn(
        "rarity", when(by_value, 0).otherwise(-col("row_count"))
    )
    ranked_df = scan(
        counts_df, ["column_name"], ["rarity", "column_value"], order_no=row_number()
    )
    return ranked_df.select(
        "column_name", "column_value", "row_count", col("order_no").cast("int")
    )


def describe(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quantiles of the finite values.

    Quantiles are interpolated from cumulative counts over the distinct values, because the built-in
    ``percentile`` would hold all values of a group in one task's memory.
    """
    value, frequency = col(column), col("repeats")
    counts_df = (
        df.filter(is_finite(column))
        .groupBy(*group_by, column)
        .agg(F.count("*").alias("repeats"))
    )
    cumulative_df = scan(
        materialize(counts_df),
        group_by,
        [column],
        reached=inclusive_scan(F.sum, frequency),
        size=total(frequency),
        mass=total(value * frequency),
    )
    count = F.max("size")
    mean = col("mass") / col("size")

    def compute_quantile(q: float) -> Column:
        position = q * (col("size") - 1)
        low = F.min(when(col("reached") > floor(position), value))
        high = F.min(when(col("reached") > ceil(position), value))
        return low + (high - low) * F.max(position - floor(position))

    sum_squares = when(
        F.count("*") > 1, F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    return cumulative_df.groupBy(*group_by).agg(
        count.alias(f"{column}_count"),
        F.max(mean).alias(f"{column}_mean"),
        sqrt(try_divide(sum_squares, count - 1)).alias(f"{column}_std"),
        F.min(value).alias(f"{column}_min"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
        F.max(value).alias(f"{column}_max"),
    )


def approximate_quantiles(
    column: str, quantiles: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Return quantile aggregates that share one mergeable sketch, with at most 0.01% rank error."""
    estimates = percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def profile_columns(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Return one row per column with its position, type, role and missing counts, in one pass."""

    def build_profile(position: int, name: str, data_type: str) -> Column:
        zero = lit(0).cast("bigint")
        is_float = data_type in ("float", "double")
        is_string = data_type == "string"
        stats = {
            "column_name": lit(name),
            "column_no": lit(position),
            "data_type": lit(data_type),
            "column_role": lit(roles.get(name)).cast("string"),
            "row_count": F.count("*"),
            "null_count": count_if(isnull(name)),
            "non_finite_count": count_if(~is_finite(name)) if is_float else zero,
            "empty_count": count_if(col(name) == "") if is_string else zero,
        }
        return struct(*alias_columns(stats))

    profiles = [
        build_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
