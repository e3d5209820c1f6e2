"""Append-only, date-partitioned logs with idempotent appends."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.fields import LOG_KEY
from plumbline.functions.times import hours_to_dates, epoch_hour, utc_date, within_hours
from plumbline.operators.joins import anti_join
from plumbline.session import materialize
from plumbline.sources import csv_files, files
from plumbline.sources.frames import conform_to_schema, create_dataframe
from plumbline.sources.snapshots import SnapshotTable

_PARTITION_COLUMN = "day"


@dataclass(frozen=True)
class AppendLog:
    """A Parquet or CSV log partitioned by the UTC date of ``time``.

    Duplicate rows must share the same keys and timestamp, because an append deduplicates only
    against the hours it affects. This handles retries, replays and late duplicates without any
    external state. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    time: str
    as_csv: bool = False

    def days(self) -> list[str]:
        return files.list_partition_values(self.spark, self.root, _PARTITION_COLUMN)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (all by default). A missing log returns an empty DataFrame."""
        partition_paths = [
            f"{self.root}/{_PARTITION_COLUMN}={day}"
            for day in self.days()
            if days is None or day in days
        ]
        if not partition_paths:
            return create_dataframe(self.spark, [], self.schema)
        if self.as_csv:
            return csv_files.read_csv(self.spark, partition_paths, self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def append(self, df: DataFrame) -> None:
        """Deduplicate by key and append the rows that are not already in the log."""
        df = conform_to_schema(df, self.schema).dropDuplicates(list(self.keys))
        self.write(self.unseen(materialize(df)) if self.days() else df)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose keys are not in the log. Materialize ``df`` first: it is read twice."""
        if not self.days():
            return df
        hours_df = df.select(epoch_hour(self.time).alias("hour")).dropna().distinct()
        return anti_join(
            df, self.keys_in([row.hour for row in hours_df.collect()]), self.keys
        )

    def write(self, df: DataFrame) -> None:
        """Append rows without deduplicating. The caller must ensure they are new and distinct."""
        dated_df = conform_to_schema(df, self.schema).withColumn(
            _PARTITION_COLUMN, utc_date(self.time)
        )
        writer = dated_df.write.mode("append").partitionBy(_PARTITION_COLUMN)
        if self.as_csv:
            writer.options(**csv_files.WRITE_OPTIONS).csv(self.root)
        else:
            writer.parquet(self.root)

    def keys_in(self, hours: Sequence[int]) -> DataFrame:
        """Return the keys for the given hours, always reading Parquet to allow data skipping."""
        days = hours_to_dates(hours).intersection(self.days())
        indexes = [self._index(day) for day in days if self.as_csv]
        existing_df = reduce(DataFrame.union, indexes) if indexes else self.read(days)
        return existing_df.filter(within_hours(self.time, hours)).select(*self.keys)

    def _index(self, day: str) -> DataFrame:
        """Update and return the index of keys and timestamps for one day.

        Each CSV file is indexed once, on first use. Only fully written files are indexed, so an
        interrupted run cannot leave the index inconsistent with the log.
        """
        index = SnapshotTable(self.spark, f"{self.root}/_keys/{day}")
        partition_dir = f"{_PARTITION_COLUMN}={day}"
        columns = list(dict.fromkeys([*self.keys, self.time]))
        file_names = files.list_data_files(self.spark, f"{self.root}/{partition_dir}")
        if new_files := sorted(
            set(file_names).difference(index.notes().get("files", []))
        ):
            paths = [f"{self.root}/{partition_dir}/{name}" for name in new_files]
            df = csv_files.read_csv(self.spark, paths, self.schema)
            index.add(df.select(*columns), new_files[0], files=file_names)
        return index.read_or_empty(self.schema).select(*columns)


def prediction_log(spark: SparkSession, root: str) -> AppendLog:
    """Open the prediction log in its CSV audit format."""
    return AppendLog(
        spark, root, schemas.PREDICTION_LOG, LOG_KEY, "logged_at", as_csv=True
    )
