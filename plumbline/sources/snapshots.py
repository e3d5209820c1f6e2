"""Versioned Parquet tables with copy-on-write updates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from plumbline.operators.joins import anti_join
from plumbline.session import materialize
from plumbline.sources import files
from plumbline.sources.frames import create_dataframe
from plumbline.sources.versions import current_version, new_version, list_version_names

_PARTITION_COLUMN = "period"


def collect_periods(rows: DataFrame, period: Column) -> list[str]:
    """Return the sorted distinct days or months. These are few enough to collect to the driver."""
    periods_df = (
        rows.select(period.cast("string").alias(_PARTITION_COLUMN)).dropna().distinct()
    )
    return sorted(row[_PARTITION_COLUMN] for row in periods_df.collect())


def _period_from_path(path: str) -> str:
    return path.partition(f"/{_PARTITION_COLUMN}=")[2].partition("/")[0]


@dataclass(frozen=True, eq=False)
class SnapshotTable:
    """A versioned table whose readers always see a consistent snapshot.

    If ``period`` (a non-null date expression) is set, the table is partitioned by it. An update
    then rewrites only the affected partitions, and the manifest keeps referencing the rest. If
    ``order`` is set, the files in each directory are range-partitioned and sorted by its columns.
    """

    spark: SparkSession
    root: str
    period: Column | None = None
    order: Sequence[str] = ()

    def exists(self) -> bool:
        return current_version(self.spark, self.root) is not None

    def notes(self) -> dict:
        """Return the custom metadata committed with the current version."""
        version = current_version(self.spark, self.root)
        return version.manifest["notes"] if version else {}

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        paths = self.parts().values()
        return self.read_files(
            [p for p in paths if periods is None or _period_from_path(p) in periods]
        )

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories, with paths relative to the table root."""
        version = current_version(self.spark, self.root)
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        schema = StructType.fromJson(version.manifest["schema"])
        if not paths:
            return create_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )

    def read_with_file_names(self, column: str) -> DataFrame:
        """Read a partitioned table, adding each row's relative file path for ``read_files``."""
        relative_path = (
            substring_index("_metadata.file_path", "/", -4) if self.parts() else lit("")
        )
        return self.read().withColumn(column, relative_path)

    def read_or_empty(self, schema: str | StructType) -> DataFrame:
        return (
            self.read() if self.exists() else create_dataframe(self.spark, [], schema)
        )

    def parts(self) -> dict[str, str]:
        """Return the current version's directory and file paths, keyed by part name."""
        version = current_version(self.spark, self.root)
        return version.manifest["folders"] if version else {}

    def replace(
        self, rows: DataFrame, periods: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the given partitions, or the whole table if ``periods`` is None."""
        existing_parts = {} if periods is None else self.parts()
        retained_parts = {
            name: path
            for name, path in existing_parts.items()
            if _period_from_path(path) not in periods
        }
        self._commit(rows, "all", retained_parts, notes)

    def replace_files(
        self, replaced_paths: Collection[str], rows: DataFrame, **notes
    ) -> None:
        """Replace the given files of a partitioned table with ``rows``, keeping all other files."""
        affected_dirs = {
            path.rpartition("/")[0] for path in replaced_paths
        }.intersection(self.parts().values())
        paths = [
            path for path in self.parts().values() if path not in affected_dirs
        ] + [
            f"{partition_dir}/{name}"
            for partition_dir in affected_dirs
            for name in files.list_data_files(
                self.spark, f"{self.root}/{partition_dir}"
            )
        ]
        self._commit(
            rows,
            "all",
            {path: path for path in paths if path not in replaced_paths},
            notes,
        )

    def add(self, rows: DataFrame, part: str, **notes) -> None:
        """Add rows and metadata to an unpartitioned table, overwriting ``part`` if it exists."""
        self._commit(rows, part, self.parts(), self.notes() | notes)

    def keep_parts(self, part_names: Collection[str], **notes) -> None:
        """Retain only the named parts and replace the notes in a metadata-only commit."""
        manifest = current_version(self.spark, self.root).manifest
        retained_parts = {name: manifest["folders"][name] for name in part_names}
        with new_version(self.spark, self.root) as version:
            version.manifest.update(manifest, notes=notes, folders=retained_parts)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing any with matching keys. The keys must determine the partition."""
        if not self.exists():
            self.replace(rows)
            return
        rows = materialize(rows)
        if periods := collect_periods(rows, self.period):
            self.replace(
                anti_join(self.read(periods), rows, keys).unionByName(rows), periods
            )

    def unused_versions(self) -> list[str]:
        """List older, unreferenced version directories that a retention policy can expire."""
        version = current_version(self.spark, self.root)
        if version is None:
            return []
        referenced_versions = {
            path.split("/")[0] for path in version.manifest["folders"].values()
        }
        older_versions = [
            name
            for name in list_version_names(self.spark, self.root)
            if name < version.name
        ]
        return [
            f"{self.root}/{name}"
            for name in older_versions
            if name not in referenced_versions
        ]

    def _commit(
        self, rows: DataFrame, part: str, retained_parts: dict[str, str], notes: dict
    ) -> None:
        with new_version(self.spark, self.root) as version:
            data_dir = f"{version.name}/data"
            self._write(rows, f"{self.root}/{data_dir}")
            new_parts = (
                {part: data_dir}
                if self.period is None
                else self._period_folders(data_dir)
            )
            schema = rows.schema.toNullable().jsonValue()
            version.manifest.update(
                notes=notes, folders=retained_parts | new_parts, schema=schema
            )

    def _write(self, rows: DataFrame, path: str) -> None:
        partition_columns = (
            {} if self.period is None else {_PARTITION_COLUMN: self.period}
        )
        rows = rows.withColumns(partition_columns)
        if self.order:
            rows = rows.repartitionByRange(*self.order).sortWithinPartitions(
                *partition_columns, *self.order
            )
        rows.write.partitionBy(*partition_columns).parquet(path)

    def _period_folders(self, data_dir: str) -> dict[str, str]:
        periods = files.list_partition_values(
            self.spark, f"{self.root}/{data_dir}", _PARTITION_COLUMN
        )
        return {
            path: path
            for path in (
                f"{data_dir}/{_PARTITION_COLUMN}={period}" for period in periods
            )
        }
