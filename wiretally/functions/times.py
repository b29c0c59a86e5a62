"""Timestamp and duration helpers with microsecond precision, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MAX_EPOCH_SECONDS = 10**10

_EPOCH = date(1970, 1, 1)
_SECONDS_PATTERN = r"\A[0-9]{1,10}(\.[0-9]{1,6})?\z"
_TEN_DIGIT_SECONDS_PATTERN = r"\A[0-9]{10}(\.[0-9]{1,6})?\z"


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division, avoiding the precision loss of `/`, which casts to double."""
    return call_function("div", dividend, lit(divisor))


def is_valid_timestamp(cell: str) -> Column:
    """Check for the sensor's seconds format: 1 to 10 digits and up to 6 decimal places."""
    return expr(f"{cell} RLIKE r'{_SECONDS_PATTERN}'")


def _parse_timestamp(cell: str) -> Column:
    return expr(f"timestamp_seconds(try_cast({cell} AS DECIMAL(16, 6)))")


def as_time(cell: str) -> Column:
    """Parse epoch seconds as a timestamp, returning null for invalid values."""
    return when(is_valid_timestamp(cell), _parse_timestamp(cell))


def as_micros(cell: str) -> Column:
    """Parse a duration in seconds as microseconds, returning null for invalid values."""
    return unix_micros(as_time(cell))


def with_valid_timestamp(df: DataFrame) -> DataFrame:
    """Filter to log rows with a valid `ts` and cast that column to a timestamp."""
    return df.filter(is_valid_timestamp("ts")).withColumn("ts", _parse_timestamp("ts"))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def connection_end(start: Column | str = "ts") -> Column:
    """Return a connection's end time (when the sensor logged it), or its start time if unknown."""
    return add_micros(start, coalesce(as_micros("duration"), lit(0)))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return integer_divide(unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def round_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Round `timestamp` half up to the nearest multiple of `period_seconds`, in epoch seconds."""
    period_micros = period_seconds * MICROS_PER_SECOND
    return (
        integer_divide(unix_micros(timestamp) + period_micros // 2, period_micros)
        * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def midnight(day: str) -> int:
    """Return UTC midnight of an ISO date such as 2025-03-01, in epoch seconds."""
    return (date.fromisoformat(day) - _EPOCH).days * DAY


def first_and_last_seen(timestamp: Column | str = "ts") -> tuple[Column, Column]:
    return F.min(timestamp).alias("first_seen"), F.max(timestamp).alias("last_seen")


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval [`start`, `end`) in whole epoch seconds."""

    start: int
    end: int

    @classmethod
    def from_millis(cls, from_ms: int, to_ms: int) -> TimeRange:
        """Build a range from a dashboard request's bounds, truncated to whole seconds."""
        return cls(from_ms // 1000, to_ms // 1000)

    @classmethod
    def before(cls, day: str) -> TimeRange:
        return cls(0, midnight(day))

    @classmethod
    def since(cls, day: str) -> TimeRange:
        return cls(midnight(day), MAX_EPOCH_SECONDS)

    @property
    def seconds(self) -> int:
        return self.end - self.start

    @property
    def days(self) -> tuple[int, int]:
        """The first and last UTC days that overlap the range, as days since the Unix epoch.

        For an empty range, the last day precedes the first.
        """
        first_day = self.start // DAY
        return first_day, (self.end - 1) // DAY if self.seconds > 0 else first_day - 1

    def split_at_midnights(self) -> tuple[TimeRange, TimeRange, TimeRange]:
        """Split into a leading partial day, full UTC days and the remainder. Any may be empty."""
        days_start = min(-(-self.start // DAY) * DAY, self.end)
        days_end = max(self.end // DAY * DAY, days_start)
        return (
            TimeRange(self.start, days_start),
            TimeRange(days_start, days_end),
            TimeRange(days_end, self.end),
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to log rows whose `ts` is valid and within the range.

        Ten-digit timestamps sort the same lexicographically and numerically, so ten-digit bounds
        are compared as strings. This lets predicate pushdown skip Parquet row groups.
        """
        if not 10**9 <= self.start < min(self.end, MAX_EPOCH_SECONDS):
            whole_seconds = "try_cast(substring_index(ts, '.', 1) AS BIGINT)"
            df = df.filter(f"{whole_seconds} BETWEEN {self.start} AND {self.end - 1}")
            return df.filter(is_valid_timestamp("ts"))
        if self.end < MAX_EPOCH_SECONDS:
            df = df.filter(f"ts < '{self.end}'")
        return df.filter(
            f"ts >= '{self.start}' AND ts RLIKE r'{_TEN_DIGIT_SECONDS_PATTERN}'"
        )
