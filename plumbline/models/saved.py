"""Saves and loads models together with their preprocessor and input schema."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from plumbline.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from plumbline.models.ensembles.boosting import BoostedModel
from plumbline.models.ensembles.forest import ForestModel
from plumbline.models.linear import LinearModel
from plumbline.models.preprocessing import Preprocessor
from plumbline.models.price_model import PriceModel
from plumbline.sources.versions import Version, current_version, new_version

INPUT_SCHEMA = dict.fromkeys(CATEGORICAL_FIELDS, "string") | dict.fromkeys(
    NUMERIC_FIELDS, "double"
)

_MODEL_CLASSES = {cls.__name__: cls for cls in (LinearModel, ForestModel, BoostedModel)}


def _build_manifest(preprocessor: Preprocessor) -> dict:
    return {"input_schema": INPUT_SCHEMA, "preprocessor": asdict(preprocessor)}


def _require_current_version(spark: SparkSession, path: str) -> Version:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model has been saved to {path}")
    if version.manifest.get("input_schema") != INPUT_SCHEMA:
        raise ValueError(
            f"{path} does not hold a model of the inputs {', '.join(INPUT_SCHEMA)}"
        )
    return version


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, path: str
) -> None:
    with new_version(spark, path) as version:
        version.manifest.update(_build_manifest(preprocessor))


def load_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    """Load a preprocessor that was saved on its own or with a model."""
    return Preprocessor(
        **_require_current_version(spark, path).manifest["preprocessor"]
    )


def save_model(spark: SparkSession, model: PriceModel, path: str) -> None:
    with new_version(spark, path) as version:
        state = model.write(version.path)
        version.manifest.update(
            _build_manifest(model.preprocessor), kind=type(model).__name__, state=state
        )


def load_model(spark: SparkSession, path: str) -> PriceModel:
    version = _require_current_version(spark, path)
    manifest = version.manifest
    preprocessor = Preprocessor(**manifest["preprocessor"])
    return _MODEL_CLASSES[manifest["kind"]].read(
        spark, version.path, preprocessor, manifest["state"]
    )
