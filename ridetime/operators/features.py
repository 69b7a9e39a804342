"""Raw trips to clean, zone-enriched feature rows.

The transform keeps the order of the cleaning rules: compute duration and
calendar fields, filter on duration and distance, join both zone roles, drop
incomplete rows, and only then narrow the types (a stored distance can round
up to 50.0 in float, and an int cast of NaN would fail).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridetime.functions.dates import (cap_passengers, minute_of_day, pickup_month, pickup_weekday,
                                      trip_duration)

RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

MIN_SECONDS, MAX_SECONDS = 1.0, 6000.0
MAX_DISTANCE = 50.0

NUMERIC_FEATURES = ("trip_distance", "time", "pickup_lon", "pickup_lat", "pickup_area",
                    "dropoff_lon", "dropoff_lat", "dropoff_area")
INT_FEATURES = ("passenger_count", "vendor_id", "weekday", "month")
KEY_COLUMNS = ("source_file", "trip_id", "pickup_zone_row", "dropoff_zone_row")

# Stored feature columns in their fixed order and types.
FEATURE_TYPES = {
    "time": T.FloatType(), "trip_distance": T.FloatType(),
    "pickup_lon": T.FloatType(), "pickup_lat": T.FloatType(), "pickup_area": T.FloatType(),
    "dropoff_lon": T.FloatType(), "dropoff_lat": T.FloatType(), "dropoff_area": T.FloatType(),
    "passenger_count": T.IntegerType(), "vendor_id": T.IntegerType(),
    "weekday": T.IntegerType(), "month": T.IntegerType(), "target": T.FloatType(),
}
FEATURE_COLUMNS = tuple(KEY_COLUMNS) + tuple(FEATURE_TYPES)


def rename_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed(RENAMES)


def duration_ok(seconds) -> F.Column:
    """1 <= seconds <= 6000, both ends included."""
    return seconds.between(MIN_SECONDS, MAX_SECONDS)


def distance_ok(distance) -> F.Column:
    """0 < distance < 50, both ends excluded; NaN fails."""
    return distance.isNotNull() & ~F.isnan(distance) & (distance > 0) & (distance < MAX_DISTANCE)


def add_trip_fields(trips: DataFrame) -> DataFrame:
    """Duration as ``target``, minute of day, weekday, month and capped passengers."""
    return trips.withColumns({
        "target": trip_duration("pickup_datetime", "dropoff_datetime"),
        "time": minute_of_day("pickup_datetime"),
        "weekday": pickup_weekday("pickup_datetime"),
        "month": pickup_month("pickup_datetime"),
        "passenger_count": cap_passengers("passenger_count"),
    })


def filter_trips(df: DataFrame) -> DataFrame:
    return df.where(duration_ok(F.col("target")) & distance_ok(F.col("trip_distance")))


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The zone dimension renamed for one role, ``pickup`` or ``dropoff``."""
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("zone_row").alias(f"{role}_zone_row"),
        F.col("lon").alias(f"{role}_lon"), F.col("lat").alias(f"{role}_lat"),
        F.col("area").alias(f"{role}_area"))


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add lon, lat, area and zone_row of both trip ends.

    Every zone record with a matching id joins, so an id stored twice doubles
    the trip. The join is inner: a trip in an unknown zone would be dropped as
    incomplete anyway, and an inner join lets the planner filter early.
    ``zones`` should already be broadcast-hinted after a size check.
    """
    out = trips
    for role in ("pickup", "dropoff"):
        out = out.join(zone_role(zones, role), f"{role}_location_id", "inner")
    return out


def cast_features(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select keys, features and target in the fixed order and narrow their types."""
    return df.select(
        F.col("source_file"), F.col("trip_id").cast("bigint"),
        F.col("pickup_zone_row").cast("int"), F.col("dropoff_zone_row").cast("int"),
        *[F.col(c).cast(t).alias(c) for c, t in FEATURE_TYPES.items()],
        *extra)


def trip_features(trips: DataFrame, zones: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The whole transform from raw trips to feature rows; trips are not shuffled.

    ``trips`` has the raw column names; ``zones`` is the zone summary
    (zone_row, location_id, lon, lat, area). Columns named in ``extra`` are
    carried through unchanged after the features.
    """
    df = add_trip_fields(rename_columns(trips))
    df = filter_trips(df)
    df = join_zones(df, zones)
    df = df.dropna(subset=[c for c in FEATURE_TYPES])
    return cast_features(df, extra)
