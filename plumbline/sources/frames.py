"""Build DataFrames from small driver-side data, such as coefficients or a result row."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from mappings or from sequences in column order.

    Records are passed to Spark as an Arrow table, so no Python worker is needed.
    """
    struct_type = to_struct_type(schema)
    records = [
        r if isinstance(r, Mapping) else dict(zip(struct_type.names, r))
        for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing columns with nulls."""
    struct_type = to_struct_type(schema)
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in struct_type
        if f.name not in existing_columns
    }
    return df.withColumns(missing_columns).to(struct_type)
