"""Score each request with the registered model version specified by its URI."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from plumbline.fields import LOG_KEY
from plumbline.lifecycle.registry import with_resolved_uri
from plumbline.models.external import score_by_run
from plumbline.models.price_model import PriceModel
from plumbline.scoring.requests import (
    RECORD_FIELDS,
    validate_requests,
    validation_error_message,
    normalize_records,
)
from plumbline.session import materialize
from plumbline.sources.tables import repartition_small_input


def route_requests(requests_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Resolve each ``model_uri``, validate the requests and checkpoint the result."""
    resolved_df = with_resolved_uri(requests_df, registry_df)
    return materialize(
        validate_requests(repartition_small_input(resolved_df, files_of=requests_df))
    )


def score_routed_requests(
    routed_df: DataFrame,
    city_prices_df: DataFrame,
    artifacts_df: DataFrame,
    saved_models: Mapping[str, PriceModel] | None = None,
) -> DataFrame:
    """Score the records of valid requests with the model for their run.

    Uses the run's model in ``saved_models``, falling back to its ONNX ``model_bytes`` in
    ``artifacts_df``. Records that neither can score get an ``error_message`` and a ``status``
    describing the model failure.
    """
    records_df = normalize_records(routed_df, city_prices_df).drop("status")
    saved_models = saved_models or {}
    has_saved_model = col("run_id").isin(list(saved_models)).eqNullSafe(True)
    scored_df = score_by_run(
        records_df.filter(~has_saved_model), artifacts_df, RECORD_FIELDS
    )
    for run_id, model in saved_models.items():
        run_df = model.transform(records_df.filter(col("run_id") == run_id)).drop(
            *RECORD_FIELDS
        )
        run_df = run_df.withColumn("status", lit("success"))
        scored_df = scored_df.unionByName(run_df, allowMissingColumns=True)
    unresolved_values = {
        "status": "unresolved",
        "error_message": "the URI names no registered version",
    }
    return scored_df.withColumns(
        {
            n: when(col("resolved"), col(n)).otherwise(text)
            for n, text in unresolved_values.items()
        }
    )


def score_by_uri(
    requests_df: DataFrame,
    city_prices_df: DataFrame,
    registry_df: DataFrame,
    artifacts_df: DataFrame,
) -> DataFrame:
    """Score each distinct request with the exported model that its URI resolves to.

    Valid requests produce one row per record. Invalid requests produce a single row with a null
    ``record_no`` and a ``status`` of ``rejected`` or ``error``.
    """
    routed_df = route_requests(requests_df, registry_df)
    invalid_df = routed_df.filter(col("status") != "success").withColumn(
        "error_message", validation_error_message()
    )
    scored_df = score_routed_requests(routed_df, city_prices_df, artifacts_df)
    result_df = scored_df.unionByName(invalid_df, allowMissingColumns=True)
    model_columns = ["model_uri", "model_name", "model_version", "run_id"]
    return result_df.select(
        *LOG_KEY, *model_columns, "status", "prediction", "error_message"
    ).distinct()
