"""Writes the training splits and the reference and current datasets for the initial drift check."""

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.fields import TARGET
from plumbline.listings.splitting import SEED, Splits, split, with_listing_ids
from plumbline.session import run_concurrently
from plumbline.sources.csv_files import write_csv
from plumbline.sources.frames import to_struct_type, conform_to_schema
from plumbline.sources.tables import read_table
from plumbline.sources.versions import new_version


def read_listings(
    spark: SparkSession, path: str, assign_ids: bool = False
) -> DataFrame:
    """Read Parquet or CSV listings; set ``assign_ids`` if the input has no ``listing_id``."""
    if not assign_ids:
        return read_table(spark, path, schemas.LISTINGS)
    return with_listing_ids(
        read_table(spark, path, to_struct_type(schemas.LISTINGS)[1:].toDDL())
    )


def write_splits(listings: DataFrame, output_path: str, seed: int = SEED) -> None:
    """Write ``train``, ``validation`` and ``test`` as CSV with all columns.

    ``reference`` and ``current`` are the train and test splits without the target column. A rerun
    replaces all five datasets atomically.
    """
    spark = listings.sparkSession
    schemas.require_columns(
        listings, to_struct_type(schemas.LISTINGS).names, "the listings"
    )
    splits = split(conform_to_schema(listings, schemas.LISTINGS), seed)
    drift_datasets = {
        "reference": splits.train.drop(TARGET),
        "current": splits.test.drop(TARGET),
    }
    datasets = splits._asdict() | drift_datasets
    with new_version(spark, output_path) as version:
        run_concurrently(
            spark,
            lambda name: write_csv(datasets[name], f"{version.path}/{name}"),
            datasets,
        )


def read_splits(spark: SparkSession, root: str) -> Splits:
    """Read the train, validation and test splits from CSV or Parquet under ``root``."""

    def read_split(name: str) -> DataFrame:
        return read_table(spark, f"{root}/{name}", schemas.LISTINGS)

    return Splits(*run_concurrently(spark, read_split, Splits._fields))
