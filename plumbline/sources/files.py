"""Small-file I/O and directory listings using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, excluding marker and checksum files."""
    return [name for name in children(spark, path) if not name.startswith(("_", "."))]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List partition values from the ``column=value`` subdirectories of a path."""
    name_parts = (name.partition("=") for name in children(spark, path))
    return [value for prefix, _, value in name_parts if prefix == column]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file, raising ``FileExistsError`` instead of overwriting."""
    parent_dir, _, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{parent_dir}/_{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def first_data_file(spark: SparkSession, path: str) -> str:
    """Search the path recursively and return the first data file's name, or an empty string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isFile() or (name := first_data_file(spark, f"{path}/{name}")):
            return name
    return ""
