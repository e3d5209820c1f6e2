"""Batch and streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources import csv_files, files
from plumbline.sources.frames import to_struct_type, create_dataframe
from plumbline.sources.snapshots import SnapshotTable
from plumbline.sources.versions import resolve_versioned_path

# Raise maxFileAge: by default the file source skips files a week older than the newest one seen.
_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Micro-batches are cached or staged during processing, so split a large backlog across several.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(32 * 2**30)}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named Parquet table from ``data_dir``."""
    return spark.read.parquet(resolve_versioned_path(spark, table_path(data_dir, name)))


def _is_csv(spark: SparkSession, path: str) -> bool:
    return ".csv" in files.first_data_file(spark, path)


def read_table(
    spark: SparkSession, path: str, csv_schema: str | None = None
) -> DataFrame:
    """Read a snapshot table (dropping internal columns), or a Parquet or CSV file or directory.

    The CSV header must match ``csv_schema``. Without a schema, all columns are read as strings.
    """
    path = resolve_versioned_path(spark, path)
    if (snapshot := SnapshotTable(spark, path)).exists():
        df = snapshot.read()
        return df.drop(*(name for name in df.columns if name.startswith("_")))
    if not _is_csv(spark, path):
        return spark.read.parquet(path)
    header = csv_files.read_csv_header(spark, path)
    schema = csv_schema or ", ".join(f"`{name}` string" for name in header)
    if header != (expected_columns := to_struct_type(schema).names):
        missing = (
            ", ".join(name for name in expected_columns if name not in header) or "none"
        )
        raise ValueError(
            f"{path} needs the header {','.join(expected_columns)}; missing columns: {missing}"
        )
    return csv_files.read_csv(spark, path, schema)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet or CSV. Options such as ``maxFilesPerTrigger`` limit the micro-batch size."""
    path = resolve_versioned_path(spark, path).rstrip("/")
    limit_options = {} if "maxFilesPerTrigger" in options else _BATCH_LIMIT_OPTIONS
    reader = spark.readStream.schema(schema).options(
        **{**_STREAM_OPTIONS, **limit_options, **options}
    )
    # The file source requires a directory or a glob, so build a glob that matches only this path.
    parent_dir, separator, name = path.rpartition("/")
    glob_pattern = f"{parent_dir}{separator}{{{name}}}"
    if _is_csv(spark, path):
        return reader.options(**csv_files.READ_OPTIONS).csv(glob_pattern)
    return reader.parquet(glob_pattern)


def repartition_small_input(
    df: DataFrame, files_of: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    For a stream or join, pass a batch read of its files as ``files_of`` to estimate the input
    size. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    source_df = df if files_of is None else files_of
    if source_df.isStreaming or source_df.rdd.getNumPartitions() > parallelism:
        return df
    return (
        df.repartition(parallelism) if len(source_df.inputFiles()) < parallelism else df
    )
