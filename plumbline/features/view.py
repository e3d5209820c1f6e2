"""Feature view definitions: a source's feature columns, entity key and TTL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.fields import MODEL_FIELDS, NUMERIC_FIELDS, PROFILE_FIELDS, TAG_FIELDS
from plumbline.schemas import require_columns


@dataclass(frozen=True)
class FeatureView:
    name: str
    key: str
    event_time: str
    created_time: str
    row_id: str
    lifetime: timedelta
    fields: Mapping[str, str]

    @property
    def recency(self) -> tuple[str, str, str]:
        """The sort columns that determine an entity's latest row."""
        return self.event_time, self.created_time, self.row_id

    def declared(self, requested: Sequence[str] | None) -> list[str]:
        """Return the requested fields (default: all), raising ``ValueError`` on undeclared ones."""
        names = list(self.fields if requested is None else requested)
        if unknown := [name for name in names if name not in self.fields]:
            raise ValueError(
                f"feature view {self.name} does not declare: {', '.join(unknown)}"
            )
        return names

    def bind(
        self, source: DataFrame, requested: Sequence[str] | None = None
    ) -> DataFrame:
        """Select the keys, timestamps and typed fields; raise if any declared column is missing."""
        names = self.declared(requested)
        require_columns(
            source,
            (self.key, *self.recency, *self.fields),
            f"the source of {self.name}",
        )
        typed_cols = (col(name).cast(self.fields[name]) for name in names)
        return source.select(
            self.key, self.row_id, self.event_time, self.created_time, *typed_cols
        )


PREDICTION_FEATURES = FeatureView(
    name="prediction_features",
    key="property_profile_id",
    event_time="event_timestamp",
    created_time="created_timestamp",
    row_id="event_id",
    lifetime=timedelta(days=365),
    fields={
        **dict.fromkeys(
            ("property_type", "property_type_label", "city", "neighborhood"), "string"
        ),
        **dict.fromkeys((*NUMERIC_FIELDS, *TAG_FIELDS), "double"),
        **dict.fromkeys((*MODEL_FIELDS, "source_system", "endpoint"), "string"),
    },
)

# Default fields for feature lookups.
SERVING_FIELDS = (
    *PROFILE_FIELDS,
    "ml_prediction_value",
    "model_version",
    "model_alias",
)
