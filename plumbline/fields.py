"""Field names for property and prediction records."""

FEATURES = (
    "area_m2",
    "bedrooms",
    "bathrooms",
    "floor",
    "parking_spaces",
    "neighborhood_score",
    "condo_fee",
    "age_years",
    "distance_to_center_km",
)
NUMERIC_FIELDS = ("base_price_m2", *FEATURES)
CATEGORICAL_FIELDS = ("property_type", "neighborhood")
MODEL_INPUTS = (*CATEGORICAL_FIELDS, *NUMERIC_FIELDS)
AUDIT_FIELDS = ("city", "state", "region", "price_source")
TARGET = "price"

PROFILE_STRING_FIELDS = ("property_type", "city", "neighborhood")
PROFILE_FIELDS = (*PROFILE_STRING_FIELDS, *NUMERIC_FIELDS)

MODEL_FIELDS = ("model_name", "model_uri", "model_version", "model_alias")
TAG_FIELDS = (
    "baseline_estimate_value",
    "ml_prediction_value",
    "prediction_difference_value",
    "prediction_difference_percent",
)

LOG_KEY = ("request_id", "record_no")
MESSAGE_KEY = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *MESSAGE_KEY)
# Message lineage: the producer, the source row the message was built from, and the source time.
ORIGIN = ("producer", "source_id", "source_part")
ORIGIN_TIME = "source_time"

MAIN_MODEL = "home-value-main"
