"""Timestamp and date expressions. All use epoch time, so results are independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from rampwatch.functions.literals import date_literal

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?"
_LENGTH_WITHOUT_ZONE = len("2024-03-01T06:05:00")
_SECONDS_PER_DAY = 86_400
_EPOCH_WEEKDAY = 3


def parse_timestamp(column: str, data_type: DataType) -> str:
    """Convert ``column`` to a timestamp, assuming UTC if it has no time zone.

    Strings must be valid ISO timestamps with second precision; anything else becomes null.
    """
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, TimestampNTZType):
        return f"CAST(concat(CAST({column} AS STRING), 'Z') AS TIMESTAMP)"
    with_zone = f"IF(length({column}) = {_LENGTH_WITHOUT_ZONE}, concat({column}, 'Z'), {column})"
    return rf"IF({column} RLIKE r'\A{_TIMESTAMP_PATTERN}\z', try_cast({with_zone} AS TIMESTAMP), NULL)"


def minutes_between(start: str, end: str) -> str:
    """Return the signed, fractional minutes from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / 6e7D)"


def minute_of_day(timestamp: str) -> str:
    """Return the whole minutes since midnight UTC."""
    return f"CAST(pmod(unix_seconds({timestamp}), {_SECONDS_PER_DAY}) DIV 60 AS INT)"


def day_of_week(timestamp: str) -> str:
    """Return the UTC weekday, from Monday (0) to Sunday (6)."""
    second_of_week = f"pmod(unix_seconds({timestamp}) + {_EPOCH_WEEKDAY * _SECONDS_PER_DAY}, {7 * _SECONDS_PER_DAY})"
    return f"CAST({second_of_week} DIV {_SECONDS_PER_DAY} AS INT)"


def date_filter(column: str, dates: Collection[date | None]) -> str:
    """Build a predicate for ``column`` in ``dates`` that allows file pruning. None matches null dates."""
    literals = ", ".join(date_literal(value) for value in dates if value is not None)
    predicate = f"{column} IN ({literals})" if literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in dates else predicate
