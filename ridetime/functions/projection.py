"""Ellipsoidal Lambert conformal conic with two standard parallels (Snyder 1987, ch. 15).

The projection parameters come from a per-row CRS string such as
``lcc;a=6378137.0;rf=298.257222101;lat1=40.9;lat2=41.9;lat0=40.5;lon0=-81.25;x0=300000.0;y0=0.0;unit=m``,
so every formula is a Column expression and runs inside whole-stage codegen.
Some systems also go by a name, such as ``EPSG:2263``. Geographic systems hold
degrees already. No datum shift is applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Systems whose x and y are longitude and latitude in degrees.
GEOGRAPHIC = ("LONGLAT", "OGC:CRS84", "EPSG:4326", "EPSG:4269")
# Names of Lambert systems with their parameters: New York Long Island in US feet and in metres.
NAMED = {
    "EPSG:2263": "lcc;a=6378137.0;rf=298.257222101;lat1=41.03333333333333;lat2=40.66666666666666;lat0=40.16666666666666;lon0=-74.0;x0=300000.0;y0=0.0;unit=us-ft",
    "EPSG:32118": "lcc;a=6378137.0;rf=298.257222101;lat1=41.03333333333333;lat2=40.66666666666666;lat0=40.16666666666666;lon0=-74.0;x0=300000.0;y0=0.0;unit=m",
}
METRES = {"m": 1.0, "us-ft": 1200 / 3937, "ft": 0.3048}
CRS_KEYS = ("a", "rf", "lat1", "lat2", "lat0", "lon0", "x0", "y0")
_LAT_ITERATIONS = 5


def crs_params(crs: Column | str) -> dict[str, Column]:
    """Numeric parameters of an ``lcc;k=v;...`` CRS string, angles in degrees."""
    crs = F.col(crs) if isinstance(crs, str) else crs
    m = F.str_to_map(crs, F.lit(";"), F.lit("="))
    return {k: F.try_element_at(m, F.lit(k)).cast("double") for k in CRS_KEYS}


def is_geographic(crs: Column | str) -> Column:
    """Whether the coordinates of ``crs`` are degrees of longitude and latitude."""
    return F.upper(F.trim(crs)).isin(*GEOGRAPHIC)


def checked_crs(crs: Column | str) -> Column:
    """``crs`` with a known name replaced by its parameters; the query fails on a system that is neither known nor complete.

    Without this check, the formulas would give null coordinates.
    """
    crs = F.trim(crs)
    for name, parameters in NAMED.items():
        crs = F.when(F.upper(crs) == name, parameters).otherwise(crs)
    found = F.str_to_map(crs, F.lit(";"), F.lit("="))
    complete = crs.startswith("lcc;") & metres_per_unit(crs).isNotNull()
    for key in CRS_KEYS:
        complete = complete & F.try_element_at(found, F.lit(key)).try_cast("double").isNotNull()
    return F.when(is_geographic(crs) | complete, crs).otherwise(
        F.raise_error(F.concat(F.lit("unknown coordinate system: "), F.coalesce(crs, F.lit("none")))).cast("string"))


def metres_per_unit(crs: Column | str) -> Column:
    """Length of the system's unit, metres if it names none; null for an unknown one."""
    crs = F.col(crs) if isinstance(crs, str) else crs
    unit = F.coalesce(F.try_element_at(F.str_to_map(crs, F.lit(";"), F.lit("=")), F.lit("unit")), F.lit("m"))
    return F.coalesce(*[F.when(unit == name, F.lit(length)) for name, length in METRES.items()])


def _t(phi: Column, e: Column) -> Column:
    es = e * F.sin(phi)
    return F.tan(F.lit(math.pi / 4) - phi / 2.0) / F.pow(2.0 / (1.0 + es) - 1.0, e / 2.0)


def _m(phi: Column, e2: Column) -> Column:
    s = F.sin(phi)
    return F.cos(phi) / F.sqrt(1.0 - e2 * s * s)


_CONST_COLS = ("_lcc_a", "_lcc_e", "_lcc_n", "_lcc_F", "_lcc_rho0", "_lcc_lon0", "_lcc_x0", "_lcc_y0", "_lcc_unit")


def with_lcc_constants(df: DataFrame, crs: str) -> DataFrame:
    """Add the projection constants of each row's CRS as helper columns ``_lcc_*``.

    The constants are materialised as columns so that the per-vertex formulas
    refer to them instead of repeating their expressions.
    """
    p = crs_params(crs)
    df = df.withColumns({f"_lcc_{k}": v for k, v in p.items()} | {"_lcc_unit": metres_per_unit(crs)})
    a, rf = F.col("_lcc_a"), F.col("_lcc_rf")
    f = 1.0 / rf
    df = df.withColumn("_lcc_e2", 2.0 * f - f * f)
    e2 = F.col("_lcc_e2")
    e = F.sqrt(e2)
    df = df.withColumn("_lcc_e", e)
    e = F.col("_lcc_e")
    phi1, phi2, phi0 = F.radians("_lcc_lat1"), F.radians("_lcc_lat2"), F.radians("_lcc_lat0")
    df = df.withColumns({"_lcc_m1": _m(phi1, e2), "_lcc_m2": _m(phi2, e2),
                         "_lcc_t1": _t(phi1, e), "_lcc_t2": _t(phi2, e), "_lcc_t0": _t(phi0, e)})
    df = df.withColumn("_lcc_n", (F.log("_lcc_m1") - F.log("_lcc_m2")) / (F.log("_lcc_t1") - F.log("_lcc_t2")))
    df = df.withColumn("_lcc_F", F.col("_lcc_m1") / (F.col("_lcc_n") * F.pow("_lcc_t1", "_lcc_n")))
    df = df.withColumn("_lcc_rho0", a * F.col("_lcc_F") * F.pow("_lcc_t0", "_lcc_n"))
    helpers = [c for c in df.columns if c.startswith("_lcc_") and c not in _CONST_COLS]
    return df.drop(*helpers)


def drop_lcc_constants(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_lcc_")])


def with_lcc_inverse(df: DataFrame, x: str, y: str, crs: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``lon``, ``lat`` in degrees for ``x``, ``y`` in the unit of the row's Lambert ``crs``."""
    return drop_lcc_constants(lcc_inverse_from_constants(with_lcc_constants(df, crs), x, y, lon, lat))


def lcc_inverse_from_constants(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """As :func:`with_lcc_inverse` for rows that already carry the ``_lcc_*`` constants.

    Computing the constants on a coarser table (one row per shape) before it
    is exploded into vertices keeps the per-vertex work to the inverse itself.
    """
    n, e, a = F.col("_lcc_n"), F.col("_lcc_e"), F.col("_lcc_a")
    sgn = F.signum(n)
    dx = F.col(x) * F.col("_lcc_unit") - F.col("_lcc_x0")
    dy = F.col("_lcc_rho0") - (F.col(y) * F.col("_lcc_unit") - F.col("_lcc_y0"))
    df = df.withColumns({"_lcc_dx": dx, "_lcc_dy": dy})
    dx, dy = F.col("_lcc_dx"), F.col("_lcc_dy")
    rho = sgn * F.sqrt(dx * dx + dy * dy)
    df = df.withColumns({
        "_lcc_tt": F.pow(rho / (a * F.col("_lcc_F")), 1.0 / n),
        lon: F.degrees(F.atan2(sgn * dx, sgn * dy) / n) + F.col("_lcc_lon0"),
    })
    t = F.col("_lcc_tt")
    phi = F.lit(math.pi / 2) - 2.0 * F.atan(t)
    for i in range(_LAT_ITERATIONS):
        df = df.withColumn("_lcc_phi", phi)
        es = e * F.sin(F.col("_lcc_phi"))
        phi = F.lit(math.pi / 2) - 2.0 * F.atan(t * F.pow(2.0 / (1.0 + es) - 1.0, e / 2.0))
    return df.withColumn(lat, F.degrees(phi)).drop("_lcc_dx", "_lcc_dy", "_lcc_tt", "_lcc_phi")


def with_lcc_forward(df: DataFrame, lon: str, lat: str, crs: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``x``, ``y`` in the unit of the row's ``crs`` for degrees ``lon``, ``lat``; the inverse of :func:`with_lcc_inverse`."""
    df = with_lcc_constants(df, crs)
    rho = F.col("_lcc_a") * F.col("_lcc_F") * F.pow(_t(F.radians(lat), F.col("_lcc_e")), F.col("_lcc_n"))
    df = df.withColumn("_lcc_rho", rho)
    theta = F.col("_lcc_n") * F.radians(F.col(lon) - F.col("_lcc_lon0"))
    df = df.withColumns({x: (F.col("_lcc_rho") * F.sin(theta) + F.col("_lcc_x0")) / F.col("_lcc_unit"),
                         y: (F.col("_lcc_rho0") - F.col("_lcc_rho") * F.cos(theta) + F.col("_lcc_y0")) / F.col("_lcc_unit")})
    return drop_lcc_constants(df)
