"""Test data builders. All properties, events and requests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline import schemas
from plumbline.sources.frames import to_struct_type, create_dataframe

START = datetime(2026, 5, 1, tzinfo=UTC)
ABSENT = object()

NUMERIC_FEATURES = {
    "area_m2": 85.0,
    "bedrooms": 3.0,
    "bathrooms": 2.0,
    "floor": 8.0,
    "parking_spaces": 1.0,
    "neighborhood_score": 8.2,
    "condo_fee": 650.0,
    "age_years": 7.0,
    "distance_to_center_km": 5.4,
}
PROFILE = {
    "property_type": "apartment",
    "city": "Lagoa Alta",
    "neighborhood": "Centro",
    "base_price_m2": 8000.0,
    **NUMERIC_FEATURES,
}
PREDICTION_TAGS = {
    "baseline_estimate_value": 680000.0,
    "ml_prediction_value": 700000.0,
    "prediction_difference_value": 20000.0,
    "prediction_difference_percent": 2.9,
}
CITIES = [
    ("Lagoa Alta", "AA", "Norte", 8600.0, "index"),
    ("São Paulo", "BB", "Sul", 12000.0, "index"),
]


def time_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def with_overrides(base: dict, **overrides) -> dict:
    """Return a copy of ``base`` with overrides applied, dropping keys set to ``ABSENT``."""
    return {
        key: value for key, value in (base | overrides).items() if value is not ABSENT
    }


def make_event(**overrides) -> dict:
    defaults = {
        "event_id": "e1",
        "event_type": "price_prediction",
        "event_version": "1.1",
        "event_timestamp": "2026-04-30T10:00:00Z",
        "source_system": "app",
        "target_topic": "prices",
        "endpoint": "/predict",
        "model": {"model_name": "m", "model_uri": "models:/m/1", "model_version": "1"},
        "prediction_tags": PREDICTION_TAGS,
        "features": PROFILE,
    }
    return with_overrides(defaults, **overrides)


def make_message(offset: int, value, partition: int = 0) -> dict:
    """Build a topic message with a broker time ``offset`` seconds after ``START``."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    position = {"msg_offset": offset, "msg_partition": partition}
    return position | {"broker_time": time_at(seconds=offset), "msg_value": payload}


def make_messages_df(spark: SparkSession, *values, first_offset: int = 0) -> DataFrame:
    records = [
        make_message(offset, value) for offset, value in enumerate(values, first_offset)
    ]
    return create_dataframe(spark, records, schemas.TOPIC_MESSAGES)


def make_request(request_no: int, body, **overrides) -> dict:
    """Build a scoring request. A list of records is serialized as a well-formed JSON body."""
    payload = (
        json.dumps({"dataframe_records": body}) if isinstance(body, list) else body
    )
    fields = {
        "request_id": request_no,
        "received_at": time_at(seconds=request_no),
        "endpoint": "/predict",
    }
    return fields | {"body": payload, **overrides}


def requests(spark: SparkSession, *bodies) -> DataFrame:
    return create_dataframe(
        spark,
        [make_request(*args) for args in enumerate(bodies)],
        schemas.SCORE_REQUESTS,
    )


def make_city_prices_df(spark: SparkSession) -> DataFrame:
    return create_dataframe(spark, CITIES, schemas.CITY_PRICES)


def make_log_row(request_id: int, record_no: int = 0, **overrides) -> dict:
    return {
        "request_id": request_id,
        "record_no": record_no,
        "logged_at": START,
        "endpoint": "/predict",
        "status": "success",
        "model_name": "m",
        "model_version": "1",
        "model_alias": "champion",
        "prediction": 700000.0,
        "latency_ms": 20.0,
        "input_features": json.dumps(PROFILE),
        **overrides,
    }


def make_stored_event(
    event_id: str | None, profile_id: str, event_time: datetime, **overrides
) -> dict:
    timestamps = {"event_timestamp": event_time, "created_timestamp": event_time}
    return {
        "event_id": event_id,
        "property_profile_id": profile_id,
        **timestamps,
        **PROFILE,
        **overrides,
    }


def sample(
    seconds: float, value: float, metric: str = "http_requests_total", **labels
) -> dict:
    reading = {"scraped_at": time_at(seconds=seconds), "sample_value": float(value)}
    return {"metric": metric, "instance": "a", **reading, **labels}


def make_models_df(spark: SparkSession, *names: str) -> DataFrame:
    return create_dataframe(spark, zip(names), "model_name string")


def registry(spark: SparkSession, *entries: tuple) -> DataFrame:
    """Build a registry log from (model, type, version, alias, run) tuples.

    Entries share one timestamp and are numbered sequentially.
    """
    records = [
        (entry_id, START, *entry) for entry_id, entry in enumerate(entries, start=1)
    ]
    return create_dataframe(spark, records, schemas.REGISTRY_LOG)


def make_drift_reports_df(spark: SparkSession, *reports: tuple) -> DataFrame:
    """Build drift reports from (model, latest metrics, full result) tuples.

    Reports share one timestamp and are numbered sequentially.
    """
    records = [
        (
            report_id,
            model,
            START,
            *(json.dumps(d) if isinstance(d, dict) else d for d in documents),
        )
        for report_id, (model, *documents) in enumerate(reports, start=1)
    ]
    return create_dataframe(spark, records, schemas.DRIFT_REPORTS)


def make_priced_listings(
    count: int, seed: int = 0, noise: float = 5000.0
) -> list[dict]:
    """Generate listings priced by area, type and neighborhood, with feature interactions."""
    rng = np.random.default_rng(seed)
    factors = {"": 1.0, "Centro": 1.3, "Colina": 0.8, "Área Nobre": 1.6}

    def make_listing(listing_id: int) -> dict:
        neighborhood = rng.choice(list(factors))
        property_type = rng.choice(["house", "apartment"])
        area = int(rng.integers(30, 200))
        base_price = float(rng.uniform(7000, 9000))
        price = area * base_price * factors[neighborhood] + 90000 * (
            property_type == "house"
        )
        int_fields = ("bedrooms", "bathrooms", "floor", "parking_spaces", "age_years")
        float_fields = ("neighborhood_score", "condo_fee", "distance_to_center_km")
        return {
            "listing_id": listing_id,
            "property_type": str(property_type),
            "neighborhood": str(neighborhood),
            "base_price_m2": base_price,
            "area_m2": area,
            **{name: int(rng.integers(0, 6)) for name in int_fields},
            **{name: float(rng.uniform(1, 10)) for name in float_fields},
            "price": price + rng.normal(0, noise),
        }

    return [make_listing(listing_id) for listing_id in range(count)]


def listings(spark: SparkSession, records: list[dict]) -> DataFrame:
    return create_dataframe(spark, records, schemas.LISTINGS)


def append_parquet_file(
    directory: Path, records: list[dict] | pa.Table, schema: str | None = None
) -> None:
    """Write the records to the next numbered Parquet part file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    if schema is not None:
        records = pa.Table.from_pylist(records, to_arrow_schema(to_struct_type(schema)))
    pq.write_table(
        records, directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )
