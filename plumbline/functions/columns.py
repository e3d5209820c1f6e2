"""Small helpers for composing columns."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_json,
    inline,
    lit,
    struct,
    when,
)

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from one JSON string; ``F.lit`` makes a call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in order.

    Avoids ``array_compact``, which falls back from codegen to interpreted evaluation.
    """
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown duplicates a projected expression for every reference in a filter. It cannot
    push through a generator, so the values are produced by ``inline`` over a one-element array.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))
