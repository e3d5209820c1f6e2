"""Feature preprocessing: one-hot encoding of categories and standardization of numeric features."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    stddev_pop,
    transform,
    when,
)

from plumbline.fields import CATEGORICAL_FIELDS, MODEL_INPUTS, NUMERIC_FIELDS, TARGET
from plumbline.functions.columns import all_of, typed_literal
from plumbline.functions.numbers import is_finite
from plumbline.schemas import require_columns
from plumbline.sources.frames import create_dataframe

INPUTS = "_inputs"
NUMERIC_COLUMNS = (*NUMERIC_FIELDS, TARGET)
ENCODED_INPUT_SCHEMA = (
    "input_no int, feature string, category string, center double, spread double"
)
NO_ROWS_MESSAGE = "there are no usable rows to learn from"

# Up to this many categories, searching an array literal is cheaper than a join.
MAX_LISTED_CATEGORIES = 128


def arrow_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted encoder and scaler. ``categories`` are in code point order, with the first dropped."""

    categories: dict[str, list[str]]
    centers: list[float]
    spreads: list[float]

    @classmethod
    def of(
        cls,
        category_values: Iterable[Iterable[str]],
        means: list[float],
        scales: list[float],
    ) -> Self:
        categories = {
            name: sorted(set(values))[1:]
            for name, values in zip(CATEGORICAL_FIELDS, category_values)
        }
        return cls(categories, means, scales)

    @cached_property
    def codes(self) -> dict[str, dict[str, int]]:
        """One-based category codes for each feature. Dropped and unseen categories have code 0."""
        return {
            name: {
                category: code
                for code, category in enumerate(self.categories[name], start=1)
            }
            for name in CATEGORICAL_FIELDS
        }

    def describe(self) -> list[tuple]:
        """Return one ``ENCODED_INPUT_SCHEMA`` record per encoded feature: one-hot, then numeric."""
        indicators = [
            (name, c, None, None)
            for name in CATEGORICAL_FIELDS
            for c in self.categories[name]
        ]
        numeric_features = [
            (name, None, *stats)
            for name, *stats in zip(NUMERIC_FIELDS, self.centers, self.spreads)
        ]
        return [
            (index, *fields)
            for index, fields in enumerate(indicators + numeric_features)
        ]

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the compact feature vector that models use: category codes, then raw numeric values.

        The vector is null if any numeric value is not finite. Its length is independent of cardinality.
        """
        require_columns(df, MODEL_INPUTS, "the model's input")
        indexed_df = df
        for name, codes in self.codes.items():
            if len(codes) <= MAX_LISTED_CATEGORIES:
                category_array = typed_literal(list(codes), "array<string>")
                indexed_df = indexed_df.withColumn(
                    f"_{name}", array_position(category_array, col(name))
                )
            else:
                lookup_df = create_dataframe(
                    df.sparkSession, codes.items(), f"{name} string, _{name} int"
                )
                indexed_df = indexed_df.join(broadcast(lookup_df), name, "left")
        values = array(
            *(coalesce(f"_{name}", lit(0)) for name in CATEGORICAL_FIELDS),
            *NUMERIC_FIELDS,
        )
        inputs = when(
            all_of(map(is_finite, NUMERIC_FIELDS)), values.cast("array<double>")
        )
        return indexed_df.select(*df.columns, inputs.alias(INPUTS))

    def inputs_of(self, record: Mapping) -> np.ndarray:
        """Return one record's compact feature vector as a single-column matrix."""
        codes = [self.codes[name].get(record[name], 0) for name in CATEGORICAL_FIELDS]
        return np.array(
            [*codes, *(record[name] for name in NUMERIC_FIELDS)], dtype=float
        )[:, None]

    def scaled_numbers(self) -> list[Column]:
        stats = enumerate(
            zip(self.centers, self.spreads), start=len(CATEGORICAL_FIELDS)
        )
        return [(col(INPUTS)[index] - mean) / scale for index, (mean, scale) in stats]

    def indicators(self, input_col: str = INPUTS) -> Column:
        """One-hot encode the category codes at the start of an array column."""

        def one_hot_encode(index: int, name: str) -> Column:
            code = col(input_col)[index]
            zeros = array_repeat(lit(0), len(self.codes[name]))
            return transform(zeros, lambda _, i: (code == i + 1).cast("double"))

        return concat(
            *(one_hot_encode(*field) for field in enumerate(CATEGORICAL_FIELDS))
        )

    def encoded(self) -> Column:
        """Return the fully encoded feature vector, with one element per record of ``describe``."""
        return concat(self.indicators(), array(*self.scaled_numbers()))


def learn_preprocessor(df: DataFrame) -> Preprocessor:
    """Fit a preprocessor in one aggregation, whose result is no larger than the fitted state."""
    require_columns(df, (*CATEGORICAL_FIELDS, *NUMERIC_COLUMNS), "the training rows")
    scales = [
        when(F.min(n) < F.max(n), stddev_pop(n)).otherwise(1.0) for n in NUMERIC_FIELDS
    ]
    count, means, scales, *category_values = df.agg(
        F.count("*"),
        array(*map(avg, NUMERIC_FIELDS)),
        array(*scales),
        *map(collect_set, CATEGORICAL_FIELDS),
    ).first()
    if not count:
        raise ValueError(NO_ROWS_MESSAGE)
    return Preprocessor.of(category_values, means, scales)
