"""Cleans raw listings into training rows and applies the entry form's business rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    size,
    struct,
    when,
)

from plumbline.fields import MODEL_INPUTS, NUMERIC_FIELDS, TARGET
from plumbline.functions.columns import all_of, alias_columns, names_where
from plumbline.functions.numbers import finite_or_null, is_finite
from plumbline.functions.properties import (
    canonical_categories,
    canonical_property_type,
    property_type_label,
)
from plumbline.operators.joins import lookup_dimension
from plumbline.schemas import require_columns

TRAINING_COLUMNS = ("listing_id", *MODEL_INPUTS, TARGET)
MAX_HOUSE_FEE = 350.0
MIN_HOUSE_PARKING = 1

_NUMBERS = (*NUMERIC_FIELDS, TARGET)


def get_training_rows(
    listings: DataFrame, source_name: str = "the listings"
) -> DataFrame:
    """Return id, canonical model inputs and price for listings with all numeric fields finite."""
    require_columns(listings, TRAINING_COLUMNS, source_name)
    return listings.filter(all_of(map(is_finite, _NUMBERS))).select(
        col("listing_id").cast("bigint"),
        *alias_columns(canonical_categories()),
        *(col(name).cast("double") for name in _NUMBERS),
    )


def get_invalid_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that ``get_training_rows`` rejects, with their ``offending_columns``."""
    require_columns(listings, TRAINING_COLUMNS, "the listings")
    invalid_cols = names_where(
        {name: finite_or_null(name).isNull() for name in _NUMBERS}
    )
    return listings.withColumn("offending_columns", invalid_cols).filter(
        size(invalid_cols) > 0
    )


def with_current_base_prices(listings: DataFrame, city_prices: DataFrame) -> DataFrame:
    """Refresh base prices from ``city_prices``, keeping the existing price for unmatched cities."""
    prices = city_prices.select("city", struct("base_price_m2").alias("_market"))
    previous_price = col("base_price_m2")
    is_known_city = isnotnull("_market")
    current_price = when(is_known_city, col("_market.base_price_m2")).otherwise(
        previous_price
    )
    updates = {
        "city_known": is_known_city,
        "previous_base_price_m2": previous_price,
        "base_price_m2": current_price,
        "changed": ~current_price.eqNullSafe(previous_price),
    }
    return (
        lookup_dimension(listings, prices, ["city"])
        .withColumns(updates)
        .drop("_market")
    )


def with_house_rule(listings: DataFrame) -> DataFrame:
    """Normalize and label property types; enforce floor 0, a fee cap and parking for houses."""
    fee = coalesce("condo_fee", lit(0.0))
    overrides = {
        "floor": lit(0),
        "condo_fee": when(isnan(fee), fee).otherwise(least(fee, lit(MAX_HOUSE_FEE))),
        "parking_spaces": greatest("parking_spaces", lit(MIN_HOUSE_PARKING)),
    }
    is_house = col("property_type") == "house"
    updates = {
        name: when(is_house, expr).otherwise(col(name))
        for name, expr in overrides.items()
    }
    normalized = listings.withColumn("property_type", canonical_property_type())
    return normalized.withColumns(
        {"property_type_label": property_type_label(), **updates}
    )
