"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from itertools import batched, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from plumbline.functions.columns import ColumnOrName, any_of

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# CSV and JSON options that preserve microsecond precision in timestamps.
ISO_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_MAX_RANGES = 16
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp, treating every day as 24 hours."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(step))))


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def utc_month(time: ColumnOrName) -> Column:
    return trunc(utc_date(time), "month")


def epoch_hour(time: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(time) / HOUR.total_seconds())


def hours_to_dates(hours: Collection[int]) -> set[str]:
    return {(EPOCH + hour * HOUR).date().isoformat() for hour in hours}


def within_hours(time: str, hours: Collection[int]) -> Column:
    """Build a predicate matching timestamps in any of the given epoch hours.

    Data skipping needs range predicates, so the hours are covered by a few ranges, split at the
    largest gaps.
    """
    if not (hours := sorted(hours)):
        return lit(False)
    gaps = sorted((a - b, a, b) for a, b in pairwise(hours) if b - a > 1)[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(
        [hours[0], hours[-1], *(bound for _, *gap in gaps for bound in gap)]
    )
    range_filter = any_of(
        (col(time) >= EPOCH + first * HOUR) & (col(time) < EPOCH + (last + 1) * HOUR)
        for first, last in batched(bounds, 2)
    )
    return range_filter & epoch_hour(time).isin(hours)


def next_minute(time: ColumnOrName) -> Column:
    """Round up to the first whole minute at or after the timestamp."""
    return floor_time(shift_time(time, MINUTE - timedelta(microseconds=1)), MINUTE)


def minute_sequence(start: ColumnOrName, duration: timedelta) -> Column:
    """Return an array of timestamps one minute apart, covering ``duration`` from ``start``."""
    return sequence(start, shift_time(start, duration - MINUTE), lit(MINUTE))


def iso_text(time: ColumnOrName) -> Column:
    return to_csv(struct(time), ISO_OPTIONS)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC; return null if it is invalid."""
    suffix = (
        when(text.rlike(rf"{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)\z"), "")
        .when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), "Z")
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return concat(text, suffix).try_cast("timestamp")
