"""Scores records with externally trained models exported to ONNX.

A model's inputs must be named after record fields, each a column of shape ``[rows, 1]``.
Its first output is the prediction. Executors need the ``onnxruntime`` package.
"""

import time
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    element_at,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.operators.joins import lookup
from plumbline.session import materialize
from plumbline.sources.frames import conform_to_schema

ARTIFACT_NAME = "model.onnx"
ROWS_PER_TASK = 200_000
INFERENCE_RESULT_SCHEMA = """
    prediction double, status string, error_message string,
    input_columns array<string>, predict_seconds double
"""

_ELEMENT_TYPES = {
    "tensor(double)": np.float64,
    "tensor(float)": np.float32,
    "tensor(int64)": np.int64,
    "tensor(string)": object,
}
# Errors that ONNX Runtime raises for an invalid or unsupported model. Any other error is a
# task failure and propagates so that Spark can retry.
_MODEL_ERRORS = (
    "Fail",
    "InvalidArgument",
    "InvalidGraph",
    "InvalidProtobuf",
    "NotImplemented",
)


class _InferenceResult(NamedTuple):
    status: str
    error_message: str | None = None
    input_columns: list[str] | None = None
    predict_seconds: float | None = None
    predictions: np.ndarray | None = None


_NO_ARTIFACT = _InferenceResult("no_artifact", "the run has no exported model")


def read_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Return ``run_id`` and ``model_bytes`` for every ``<root>/<run_id>/model.onnx``."""
    reader = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter=ARTIFACT_NAME
    )
    run_id = element_at(split("path", "/"), -2)
    files_df = reader.load(root, format="binaryFile")
    return files_df.select(run_id.alias("run_id"), col("content").alias("model_bytes"))


def _run_inference(model_bytes: bytes, records: pa.Table) -> _InferenceResult:
    import onnxruntime
    from onnxruntime.capi import onnxruntime_pybind11_state as errors

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    try:
        session = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )
    except tuple(getattr(errors, name) for name in _MODEL_ERRORS) as error:
        return _InferenceResult("unreadable_model", str(error))

    input_dtypes = {
        column.name: _ELEMENT_TYPES.get(column.type) for column in session.get_inputs()
    }
    is_string = {field.name: pa.types.is_string(field.type) for field in records.schema}
    missing = [
        n
        for n, dtype in input_dtypes.items()
        if not dtype or is_string.get(n) != (dtype is object)
    ]
    if missing:
        message = f"the model needs columns that the records lack: {', '.join(missing)}"
        return _InferenceResult("missing_input", message, list(input_dtypes))

    feed = {
        name: records[name].to_numpy().astype(dtype)[:, None]
        for name, dtype in input_dtypes.items()
    }
    start_time = time.perf_counter()
    try:
        predictions = np.ravel(session.run(None, feed)[0])
    except errors.InvalidArgument as error:
        return _InferenceResult("missing_input", str(error), list(input_dtypes))
    seconds = time.perf_counter() - start_time
    if len(predictions) != len(records):
        message = f"the model gave {len(predictions)} values for {len(records)} records"
        return _InferenceResult("bad_prediction", message, list(input_dtypes), seconds)
    return _InferenceResult(
        "success", None, list(input_dtypes), seconds, predictions.astype(float)
    )


def score_by_run(
    records: DataFrame,
    artifacts: DataFrame,
    feature_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Score each record, replacing ``feature_cols`` with the ``INFERENCE_RESULT_SCHEMA`` columns.

    Records are matched to ``model_bytes`` on ``run_id``, and models may read any of
    ``feature_cols``. Models are not broadcast: a run's records are salted into groups of about
    ``rows_per_task``, and its model is replicated only to those groups. A missing or invalid model
    fails only its own records. ``predict_seconds`` is measured per group.
    """
    passthrough_schema = records.drop(*feature_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(passthrough_schema)
    output_schema = f"{passthrough_schema.toDDL()}, {INFERENCE_RESULT_SCHEMA}"

    def score_group(group: pa.Table, artifact: pa.Table) -> pa.Table:
        result = _NO_ARTIFACT
        if len(artifact) and len(group):
            result = _run_inference(
                artifact["model_bytes"][0].as_py(), group.select(list(feature_cols))
            )
        predictions = (
            [None] * len(group) if result.predictions is None else result.predictions
        )
        output = group.select(arrow_schema.names).cast(arrow_schema)
        output = output.append_column("prediction", pa.array(predictions, pa.float64()))
        dtypes = pa.string(), pa.string(), pa.list_(pa.string()), pa.float64()
        for name, value, dtype in zip(_InferenceResult._fields, result, dtypes):
            output = output.append_column(
                name, pa.repeat(pa.scalar(value, dtype), len(group))
            )
        return output

    records = materialize(
        records.withColumn("_draw", F.hash(monotonically_increasing_id()))
    )
    group_counts_df = records.groupBy("run_id").agg(
        ceil(count("*") / rows_per_task).alias("_groups")
    )
    with_counts_df = lookup(
        records.dropna(subset="run_id"), group_counts_df, ["run_id"]
    )
    salted_df = with_counts_df.withColumn("_group", pmod("_draw", "_groups"))
    salt_values = explode(sequence(lit(0), col("_groups") - 1)).alias("_group")
    models_df = artifacts.select("run_id", "model_bytes").dropna()
    replicated_df = models_df.join(group_counts_df, "run_id").select(
        *models_df.columns, salt_values
    )
    cogrouped = salted_df.groupBy("run_id", "_group").cogroup(
        replicated_df.groupBy("run_id", "_group")
    )
    null_run_df = records.where(isnull("run_id")).withColumns(
        {
            "status": lit(_NO_ARTIFACT.status),
            "error_message": lit(_NO_ARTIFACT.error_message),
        }
    )
    return cogrouped.applyInArrow(score_group, output_schema).union(
        conform_to_schema(null_run_df, output_schema)
    )
