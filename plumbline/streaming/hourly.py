"""Exact streaming aggregations that tolerate duplicates and arbitrarily late data.

A watermark would drop late rows, and deduplicating without one would grow the state store without
bound. Instead, the columns an aggregation needs are appended to a deduplicated log, and the hours
affected by each micro-batch are recomputed from it. The cost per batch depends only on those
hours, and replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from plumbline.functions.times import (
    hours_to_dates,
    epoch_hour,
    shift_time,
    utc_date,
    within_hours,
)
from plumbline.session import cached
from plumbline.sources.frames import create_dataframe
from plumbline.sources.logs import AppendLog
from plumbline.sources.snapshots import SnapshotTable
from plumbline.streaming.runner import run_available_batches


@dataclass(frozen=True)
class HourlyAggregator:
    """Incrementally aggregates a stream by recomputing the affected hours.

    ``summarize`` aggregates deduplicated rows into results timestamped by ``result_time``. A row
    contributes to results in its own hour and to those up to ``reach`` (less than an hour) before
    its ``row_time``.
    """

    row_keys: Sequence[str]
    row_time: str
    summarize: Callable[[DataFrame], DataFrame]
    result_time: str
    reach: timedelta = timedelta()

    def track(self, stream_df: DataFrame, output_dir: str) -> DataFrame:
        """Aggregate all available data into ``<output_dir>/table`` and return that table."""
        spark = stream_df.sparkSession
        schema = stream_df.schema.toNullable().toDDL()
        input_log = AppendLog(
            spark, f"{output_dir}/rows", schema, self.row_keys, self.row_time
        )
        table = SnapshotTable(spark, f"{output_dir}/table", utc_date(self.result_time))
        run_available_batches(
            stream_df,
            lambda batch_df, _: self._absorb(batch_df, input_log, table),
            output_dir,
        )
        return (
            table.read()
            if table.exists()
            else self.summarize(create_dataframe(spark, [], schema))
        )

    def _absorb(
        self, batch_df: DataFrame, input_log: AppendLog, table: SnapshotTable
    ) -> None:
        event_hour = epoch_hour(self.row_time)
        lookback_hour = epoch_hour(shift_time(self.row_time, -self.reach))
        with cached(batch_df):
            hours_df = (
                batch_df.select(explode(array(event_hour, lookback_hour)))
                .dropna()
                .distinct()
            )
            affected_hours = {hour for (hour,) in hours_df.collect()}
            if not affected_hours:
                return
            input_log.append(batch_df)
        input_hours = affected_hours | {
            hour + 1 for hour in affected_hours if self.reach
        }
        input_df = input_log.read(hours_to_dates(input_hours)).filter(
            within_hours(self.row_time, input_hours)
        )
        is_affected = epoch_hour(self.result_time).isin(affected_hours)
        days = hours_to_dates(affected_hours)
        results = self.summarize(input_df).filter(is_affected)
        if table.exists():
            results = results.unionByName(table.read(days).filter(~is_affected))
        table.replace(results, days)
