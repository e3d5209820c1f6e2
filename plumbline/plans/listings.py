"""Listing queries: dataset splits, cleaning, entry form rules and data profiling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from plumbline.fields import AUDIT_FIELDS, CATEGORICAL_FIELDS, NUMERIC_FIELDS, TARGET
from plumbline.functions.columns import all_of
from plumbline.functions.numbers import is_finite
from plumbline.functions.properties import baseline_estimate, canonical_property_type
from plumbline.jobs.splits import read_splits, write_splits
from plumbline.listings import cleaning
from plumbline.operators import summaries
from plumbline.operators.accuracy import accuracy
from plumbline.session import new_scratch_path
from plumbline.sources.tables import load

COLUMN_ROLES = {
    "listing_id": "id",
    TARGET: "target",
    **dict.fromkeys(CATEGORICAL_FIELDS, "categorical"),
    **dict.fromkeys(NUMERIC_FIELDS, "numeric"),
    **dict.fromkeys(AUDIT_FIELDS, "audit"),
}


def _load_normalized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listings").withColumn(
        "property_type", canonical_property_type()
    )


def split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 70/15/15 splits to CSV, read them back and return each listing's split."""
    splits_path = new_scratch_path(spark, "splits")
    write_splits(load(spark, data_dir, "listings"), splits_path)
    splits = read_splits(spark, splits_path)._asdict().items()
    labelled_splits = (
        df.select("listing_id", lit(name).alias("split"), TARGET) for name, df in splits
    )
    return reduce(DataFrame.union, labelled_splits)


def clean_training_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listings with invalid numeric values and return the rest as training rows."""
    listings = load(spark, data_dir, "listings")
    cleaning.get_invalid_listings(listings).write.parquet(
        new_scratch_path(spark, "quarantine")
    )
    return cleaning.get_training_rows(listings)


def unusable_listings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings excluded from training, with the names of their invalid columns."""
    invalid_listings = cleaning.get_invalid_listings(load(spark, data_dir, "listings"))
    return invalid_listings.select("listing_id", "offending_columns")


def refresh_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update listing base prices per square metre from the city table; return old and new."""
    listings = load(spark, data_dir, "listings")
    city_prices = load(spark, data_dir, "city_prices")
    return cleaning.with_current_base_prices(listings, city_prices).select(
        "listing_id", "city_known", "previous_base_price_m2", "base_price_m2", "changed"
    )


def apply_house_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label property types and apply the entry form's floor, fee and parking rules to houses."""
    return cleaning.with_house_rule(load(spark, data_dir, "listings")).select(
        "listing_id",
        "property_type",
        "property_type_label",
        "floor",
        "condo_fee",
        "parking_spaces",
    )


def listing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the raw property type, region, state and price source columns."""
    columns = ["property_type", "region", "state", "price_source"]
    return summaries.value_counts(load(spark, data_dir, "listings"), columns, ["state"])


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price summary statistics and quartiles per property type."""
    return summaries.describe(
        _load_normalized_listings(spark, data_dir), TARGET, ["property_type"]
    )


def describe_prices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price quartiles per region and property type in one pass, without a sort."""
    priced_listings = _load_normalized_listings(spark, data_dir).filter(
        is_finite(TARGET)
    )
    return priced_listings.groupBy("region", "property_type").agg(
        count("*").alias("price_count"),
        F.min(TARGET).alias("price_min"),
        *summaries.approximate_quantiles(TARGET),
        F.max(TARGET).alias("price_max"),
    )


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing column: data type, training role and missing value counts."""
    return summaries.profile_columns(load(spark, data_dir, "listings"), COLUMN_ROLES)


def baseline_accuracy_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city error metrics for the baseline models should beat: base price times area."""
    is_valid = all_of(map(is_finite, (TARGET, "base_price_m2", "area_m2")))
    listings = load(spark, data_dir, "listings").filter(is_valid)
    return accuracy(listings, TARGET, baseline_estimate(), ["city"], "listing_count")
