"""Read and write CSV in a standard dialect that round-trips without data loss."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.times import ISO_OPTIONS

_DIALECT = {
    **ISO_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fields may contain line breaks, which makes files unsplittable, so cap the records per file.
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n", "maxRecordsPerFile": "500000"}

# Nulls are written as empty fields and empty strings as "". The reader needs a non-empty nullValue
# to distinguish them, so use a sentinel with Unicode noncharacters, which do not occur in the data.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "nullValue": "\ufdd0null\ufdd1",
    # Accept other tools' spellings; the NaN and Infinity written here are always recognized.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
}


def read_csv_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read CSV with an explicit schema; a header or type mismatch fails the job."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    df.write.options(**WRITE_OPTIONS).csv(path)
