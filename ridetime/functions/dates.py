"""Date and conditional Column functions for trip records.

All inputs are wall-clock ``timestamp_ntz`` columns, so no time zone enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Dropoff minus pickup in seconds, fractions kept (microsecond precision).

    A daylight-saving jump counts as travel time, since the clocks carry no zone.
    """
    return F.timestamp_diff("MICROSECOND", F.col(pickup) if isinstance(pickup, str) else pickup,
                            F.col(dropoff) if isinstance(dropoff, str) else dropoff) / F.lit(1e6)


def minute_of_day(ts: Column | str) -> Column:
    """60 * hour + minute, 0..1439."""
    return F.hour(ts) * 60 + F.minute(ts)


def pickup_weekday(ts: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def pickup_month(ts: Column | str) -> Column:
    """Calendar month 1..12, taken from the timestamp rather than the file name."""
    return F.month(ts)


def cap_passengers(c: Column | str, cap: int = 7) -> Column:
    """Counts below ``cap`` are kept; anything else, null and NaN included, becomes ``cap``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c) & (c < cap), c).otherwise(F.lit(float(cap)))
