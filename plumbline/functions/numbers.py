"""Finiteness checks, parsing and formatting for numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    get,
    isnan,
    lit,
    printf,
    sequence,
    transform,
    when,
)

from plumbline.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_FORMAT = "0.0" + "#" * 23


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(as_column(number).cast("double")) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = as_column(number).cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse strings like ``85`` or `` -3.5 `` as doubles; null for ``NaN``, ``85,5`` or ``1d``."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double with no exponent and at least one decimal place: ``3.0``, ``0.0005``."""
    return call_function("format_number", number, lit(_PLAIN_FORMAT))


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string, matching Python's ``repr``."""
    magnitude = F.abs(number)
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(format_string("%%.%de", precision), number),
    )
    return (
        when(
            (magnitude == 0) | (magnitude >= 1e-3) & (magnitude < 1e7),
            number.cast("string"),
        )
        .when((magnitude >= 1e-4) & (magnitude < 1e16), format_plain_decimal(number))
        .when(isnan(number), "nan")
        .when(magnitude == math.inf, when(number > 0, "inf").otherwise("-inf"))
        .otherwise(
            get(F.filter(candidates, lambda text: text.try_cast("double") == number), 0)
        )
    )
