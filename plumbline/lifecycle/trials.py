"""Validates registered model versions before serving, with a smoke test and a sales backtest."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnan,
    lit,
    sort_array,
    struct,
    when,
)

from plumbline.features.historical import get_historical_features
from plumbline.features.view import PREDICTION_FEATURES
from plumbline.fields import NUMERIC_FIELDS, PROFILE_FIELDS
from plumbline.functions.columns import all_of, alias_columns
from plumbline.functions.numbers import finite_or_null, is_finite
from plumbline.lifecycle.promotion import ROLES, comparison_verdict, contenders
from plumbline.lifecycle.registry import get_current_aliases, get_registered_runs
from plumbline.models.external import score_by_run
from plumbline.operators.accuracy import accuracy
from plumbline.operators.joins import lookup
from plumbline.scoring.requests import (
    RECORD_FIELDS,
    validate_requests,
    normalize_string_fields,
    normalize_records,
)
from plumbline.session import materialize

# Record sent in the smoke test request. All optional fields use their defaults.
EXAMPLE_RECORD = {
    "area_m2": 85,
    "bedrooms": 3,
    "bathrooms": 2,
    "floor": 8,
    "parking_spaces": 1,
    "neighborhood_score": 8.2,
    "condo_fee": 650,
    "age_years": 7,
    "distance_to_center_km": 5.4,
}

_VERSION_KEY = ["model_name", "model_version"]


def smoke_test_versions(
    registry: DataFrame, artifacts: DataFrame, city_prices: DataFrame
) -> DataFrame:
    """Return each registered version's aliases, inputs and prediction for ``EXAMPLE_RECORD``."""
    versions = get_registered_runs(registry)
    body = lit(json.dumps({"dataframe_records": [EXAMPLE_RECORD]}))
    requests = validate_requests(
        versions.select("run_id").distinct().withColumn("body", body)
    )
    records = normalize_records(requests, city_prices).select("run_id", *RECORD_FIELDS)
    scored = score_by_run(records, artifacts, RECORD_FIELDS).withColumnRenamed(
        "run_id", "tried"
    )
    aliases = (
        get_current_aliases(registry)
        .groupBy(*_VERSION_KEY)
        .agg(sort_array(collect_list("model_alias")).alias("aliases"))
    )
    is_invalid = (col("status") == "success") & ~is_finite("prediction")
    return (
        versions.join(scored, col("run_id").eqNullSafe(col("tried")))
        .join(aliases, _VERSION_KEY, "left")
        .select(
            *_VERSION_KEY,
            "run_id",
            coalesce("aliases", array()).alias("aliases"),
            "input_columns",
            when(is_invalid, "bad_prediction").otherwise(col("status")).alias("status"),
            col("prediction").alias("smoke_prediction"),
            col("predict_seconds").alias("smoke_predict_seconds"),
        )
    )


def get_historical_sales(lookups: DataFrame, events: DataFrame) -> DataFrame:
    """Return model_name, sale_price and record fields for sales with valid as-of features."""
    sales = lookups.filter(is_finite("sale_price"))
    fields = ["model_name", *PROFILE_FIELDS]
    matched = get_historical_features(
        PREDICTION_FEATURES, events, sales, "lookup_time", fields
    )
    valid_sales = normalize_string_fields(
        matched.filter(all_of(map(is_finite, NUMERIC_FIELDS)))
    )
    return valid_sales.select("model_name", "sale_price", *RECORD_FIELDS)


def backtest(sales: DataFrame, registry: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Compare the error metrics of each model's candidate and champion on that model's sales.

    A version's metrics are null unless it returns a finite prediction for every sale.
    """
    sales = materialize(sales)
    models = materialize(contenders(registry))
    versions = models.select(
        "model_name", *(col(f"{role}_version").alias(role) for role in ROLES)
    )
    runs = (
        versions.unpivot("model_name", list(ROLES), "role", "model_version")
        .join(get_registered_runs(registry), _VERSION_KEY)
        .groupBy("model_name")
        .agg(collect_list(struct("role", "run_id")).alias("runs"))
    )
    records = lookup(sales, runs, ["model_name"]).select(*sales.columns, inline("runs"))
    scored = score_by_run(records, artifacts, RECORD_FIELDS)
    prediction = coalesce(finite_or_null("prediction"), lit(math.nan))
    metrics = {
        f"{role}_{name}": F.max(when(col("role") == role, col(name)))
        for name in ("rmse", "r2", "mape")
        for role in ROLES
    }
    model_metrics = (
        accuracy(scored, "sale_price", prediction, ["model_name", "role"])
        .filter(~isnan("mae"))
        .groupBy("model_name")
        .agg(*alias_columns(metrics))
    )
    return (
        models.join(sales.groupBy("model_name").count(), "model_name", "left")
        .join(model_metrics, "model_name", "left")
        .select(
            *models.columns,
            coalesce("count", lit(0)).alias("sales"),
            *metrics,
            comparison_verdict().alias("verdict"),
        )
    )
