"""Base class for fitted price models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from plumbline.models.preprocessing import Preprocessor

PREDICTION = "prediction"


@dataclass(frozen=True)
class PriceModel(ABC):
    """A regressor together with the preprocessor that it was trained with."""

    preprocessor: Preprocessor

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null where any numeric feature is not finite.

        Categories must already be canonical. Raises an error naming any missing input columns.
        """
        return self.predict(self.preprocessor.with_inputs(df)).select(
            *df.columns, PREDICTION
        )

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that already has the compact feature vector."""

    @abstractmethod
    def predict_one(self, record: Mapping) -> float:
        """Return the prediction for a single record, using the model's fastest available method."""

    @abstractmethod
    def write(self, path: str) -> dict:
        """Write any model tables under ``path`` and return the remaining model state."""

    @classmethod
    @abstractmethod
    def read(
        cls, spark: SparkSession, path: str, preprocessor: Preprocessor, state: dict
    ) -> Self:
        """Load a model from the tables and state produced by ``write``."""
