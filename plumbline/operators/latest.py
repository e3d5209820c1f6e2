"""Select the latest rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from plumbline.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` (nulls lowest) per key, including null keys."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``, ranked from 1 in ``rank_col``.

    Spark turns the limit into a partial top-k before the shuffle, so a hot key contributes at most
    ``n`` rows per task. This optimization only applies up to a threshold, which is enforced here.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        raise ValueError(
            f"at most {threshold} rows per key can be kept before the shuffle"
        )
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)
