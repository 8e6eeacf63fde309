"""Column expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` are avoided because they convert
through the session time zone, which shifts values around daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    get,
    hour,
    lit,
    month,
    pmod,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Six-hour day parts, starting at midnight.
DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")

_EPOCH = "1970-01-01"


def timestamp_ntz_literal(moment: str | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return lit(str(moment)).cast("timestamp_ntz")


def calendar_parts(moment: Column) -> dict[str, Column]:
    """Extract a timestamp's ``date``, ``month`` and ``year`` as a mapping for ``withColumns``."""
    date = moment.cast("date")
    return {"date": date, "month": month(date), "year": year(date)}


def day_part(moment: Column) -> Column:
    """Return the day part of a timestamp. Nulls map to 'Night'."""
    part_index = coalesce(floor(hour(moment) / 6), lit(0)).cast("int")
    return get(lit(list(DAY_PARTS)), part_index)


def month_index(date: Column) -> Column:
    """Map consecutive calendar months to consecutive integers."""
    return year(date) * 12 + month(date)


def to_micros(moment: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    seconds = (moment - timestamp_ntz_literal(_EPOCH)).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return timestamp_ntz_literal(_EPOCH) + micros * expr("INTERVAL '0.000001' SECOND")


def floor_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of ``interval_micros``."""
    return micros - pmod(micros, lit(interval_micros))


def hour_start(moment: Column) -> Column:
    return from_micros(floor_to_interval(to_micros(moment), MICROS_PER_HOUR))
