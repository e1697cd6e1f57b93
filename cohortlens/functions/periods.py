"""Calendar periods in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    quarter,
    timestamp_micros,
    unix_micros,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_to_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_to_micros(timestamp, MICROS_PER_HOUR))


def utc_quarter_number(timestamp: Column | str) -> Column:
    """Return the UTC calendar quarter as the number of quarters since the start of year 0."""
    utc_date = date_from_unix_date(
        (_floor_to_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )
    return year(utc_date) * 4 + quarter(utc_date) - 1
