"""Arithmetic on UTC timestamps stored as `TIMESTAMP_NTZ`.

Spark's built-in conversions use the session time zone, which shifts timestamps around daylight saving transitions.
Working in epoch microseconds gives the same exact result in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000

_EPOCH_SQL = f"TIMESTAMP_NTZ '{EPOCH}'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `TIMESTAMP_NTZ` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(timestamp)}'")


def _micros_sql(column: str) -> str:
    return f"(({column} - {_EPOCH_SQL}) div {_MICROSECOND_SQL})"


def to_micros(column: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.expr(_micros_sql(column))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(_EPOCH_SQL) + F.expr(_MICROSECOND_SQL) * micros


def floor_to(number: Column, multiple: int) -> Column:
    """Round an integer down to a multiple. Negative values round toward negative infinity."""
    return number - F.pmod(number, F.lit(multiple))


def period_number_sql(column: str, period: timedelta) -> str:
    """Build SQL for the index of the period that contains a timestamp, counted from the epoch."""
    micros = _micros_sql(column)
    return f"(({micros} - pmod({micros}, {duration_to_micros(period)})) div {duration_to_micros(period)})"


def period_number(column: str, period: timedelta) -> Column:
    """Return the index of the period that contains a timestamp, counted from the epoch."""
    return F.expr(period_number_sql(column, period))


def period_start(column: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return from_micros(floor_to(to_micros(column), duration_to_micros(period)))


def parse_epoch(seconds: Column) -> Column:
    """Parse an epoch seconds string to the nearest microsecond, returning null unless it is a finite number."""
    return F.expr(_EPOCH_SQL) + seconds.try_cast("decimal(18, 6)").cast(
        "interval second"
    )


def parse_clock_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds, returning null for any other input."""
    return F.when(
        text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?$"),
        text.try_cast("timestamp_ntz"),
    )
