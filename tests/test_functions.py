"""Column formulas on small rows built here, including edge and odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridetime.functions.dates import cap_passengers, minute_of_day, pickup_month, pickup_weekday, trip_duration
from ridetime.functions.distributions import (LOGNORMAL, NORMAL, crps, dist_cdf, dist_mean, dist_sample, dist_std,
                                              lognormal_density, neg_log_likelihood, normal_cdf, pinball_loss,
                                              quantile_name)
from ridetime.functions.projection import with_lcc_forward, with_lcc_inverse
from ridetime.operators.features import distance_ok, duration_ok


def test_duration_keeps_fractions_and_ignores_time_zones(spark):
    # a daylight-saving night: wall-clock difference counts as travel time
    df = spark.createDataFrame([(dt.datetime(2016, 3, 13, 1, 50), dt.datetime(2016, 3, 13, 3, 10, 0, 500000))],
                               "p timestamp_ntz, d timestamp_ntz")
    assert df.select(trip_duration("p", "d")).first()[0] == pytest.approx(4800.5)


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 4, 9, 31, 59),)], "p timestamp_ntz")
    r = df.select(minute_of_day("p"), pickup_weekday("p"), pickup_month("p")).first()
    assert tuple(r) == (571, 0, 1)


def test_passenger_cap_sends_missing_and_large_to_seven(spark):
    vals = [-1.0, 0.0, 6.0, 7.0, 9.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    got = [r[0] for r in df.select(cap_passengers("c")).collect()]
    assert got == [-1.0, 0.0, 6.0, 7.0, 7.0, 7.0, 7.0]


def test_duration_and_distance_bounds(spark):
    d = spark.createDataFrame([(v,) for v in [0.0, 0.5, 1.0, 6000.0, 6000.5]], "s double")
    assert [r[0] for r in d.where(duration_ok(F.col("s"))).collect()] == [1.0, 6000.0]
    x = spark.createDataFrame([(v,) for v in [0.0, 0.01, 49.9999999, 50.0, float("nan"), None]], "d double")
    kept = [r[0] for r in x.where(distance_ok(F.col("d"))).collect()]
    assert kept == [0.01, 49.9999999]
    # the float cast happens after filtering, so a kept distance can round up to 50
    assert x.where(distance_ok(F.col("d"))).select(F.col("d").cast("float")).collect()[-1][0] == 50.0


def test_lambert_inverse_matches_published_example(spark):
    f = 1 - math.sqrt(1 - 0.00676866)
    crs = f"lcc;a=6378206.4;rf={1 / f!r};lat1=33;lat2=45;lat0=23;lon0=-96;x0=0;y0=0;unit=m"
    df = spark.createDataFrame([(1894410.9, 1564649.5, crs)], "x double, y double, crs string")
    r = with_lcc_inverse(df, "x", "y", "crs").first()
    assert r.lon == pytest.approx(-75.0, abs=1e-6)
    assert r.lat == pytest.approx(35.0, abs=1e-6)


def test_lambert_round_trip_on_zone_table(spark, small_dir):
    from ridetime.operators.geometry import zone_vertices
    shapes = spark.read.parquet(f"{small_dir}/zone_shapes.parquet")
    v = zone_vertices(shapes).join(shapes.select("zone_row", "crs"), "zone_row")
    back = with_lcc_forward(v, "lon", "lat", "crs", "fx", "fy")
    worst = back.agg(F.max(F.greatest(F.abs(F.col("fx") - F.col("x")), F.abs(F.col("fy") - F.col("y"))))).first()[0]
    assert worst < 1e-3


ZONE_SCHEMA = "zone_row int, location_id bigint, district string, zone_name string, crs string, shape array<array<array<struct<x:double,y:double>>>>"


def test_each_zone_is_read_in_its_own_coordinate_system(spark):
    from ridetime.functions.projection import NAMED
    from ridetime.operators.geometry import zone_vertices
    place = spark.createDataFrame([(-73.97, 40.78)], "lon double, lat double")
    shapes = [(1, "EPSG:4326", -73.97, 40.78)]
    for row, name in enumerate(NAMED, 2):
        at = with_lcc_forward(place.withColumn("crs", F.lit(NAMED[name])), "lon", "lat", "crs").first()
        shapes += [(row, name.lower(), at.x, at.y), (row + 10, NAMED[name], at.x, at.y)]
    assert 980_000 < shapes[1][2] < 1_000_000  # US feet

    def zones(rows):
        return spark.createDataFrame([(k, k, None, None, crs, [[[(x, y)]]]) for k, crs, x, y in rows], ZONE_SCHEMA)

    found = zone_vertices(zones(shapes)).collect()
    assert len(found) == 5
    assert all((r.lon, r.lat) == pytest.approx((-73.97, 40.78), abs=1e-9) for r in found)
    for crs in (None, "EPSG:9999", "lcc;a=6378137.0", "utm;zone=18", shapes[2][1].replace("us-ft", "miles")):
        with pytest.raises(Exception, match="unknown coordinate system"):
            zone_vertices(zones([(1, crs, 1.0, 2.0)])).collect()


def test_lognormal_worked_values(spark):
    df = spark.createDataFrame([(6.5, 0.5, 600.0)], "loc double, scale double, y double")
    r = df.select(dist_mean(LOGNORMAL, "loc", "scale"), dist_std(LOGNORMAL, "loc", "scale"),
                  dist_cdf(LOGNORMAL, "y", "loc", "scale"), lognormal_density("y", "loc", "scale"),
                  neg_log_likelihood(LOGNORMAL, "y", "loc", "scale")).first()
    assert r[0] == pytest.approx(753.704213, abs=1e-6)
    assert r[1] == pytest.approx(401.679387, abs=1e-6)
    assert r[2] == pytest.approx(0.418341, abs=1e-6)
    assert r[3] == pytest.approx(0.00130185, abs=1e-8)
    assert r[4] == pytest.approx(6.643968, abs=1e-6)


def test_normal_cdf_accuracy_and_edges(spark):
    zs = [-50.0, -8.0, -1.5, 0.0, 0.3, 2.0, 9.0, 50.0]
    df = spark.createDataFrame([(z,) for z in zs] + [(None,)], "z double")
    got = [r[0] for r in df.select(normal_cdf("z")).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), abs=1e-15)
    assert got[-1] is None
    # LogNormal CDF at a non-positive observation is 0
    e = spark.createDataFrame([(0.0, 6.0, 0.5), (-3.0, 6.0, 0.5)], "y double, loc double, scale double")
    assert [r[0] for r in e.select(dist_cdf(LOGNORMAL, "y", "loc", "scale")).collect()] == [0.0, 0.0]
    n = spark.createDataFrame([(0.0, 0.0, 1.0)], "y double, loc double, scale double")
    assert n.select(dist_cdf(NORMAL, "y", "loc", "scale")).first()[0] == 0.5


def test_pinball_worked_value(spark):
    df = spark.createDataFrame([(11.0, [8.0, 10.0, 14.0])], "y double, q array<double>")
    assert df.select(pinball_loss("y", "q", (0.1, 0.5, 0.9))).first()[0] == pytest.approx(1.1 / 3)


def test_quantile_names_round():
    assert [quantile_name(t) for t in (0.05, 0.15, 0.3, 0.5, 0.29)] == ["q_005", "q_015", "q_030", "q_050", "q_029"]


def test_seeded_draws_ignore_partitioning(spark):
    df = spark.range(2000).select(F.col("id"), F.lit(6.0).alias("loc"), F.lit(0.5).alias("scale"))
    a = df.repartition(1).select("id", dist_sample(LOGNORMAL, "loc", "scale", 3, "id").alias("d"))
    b = df.repartition(7).select("id", dist_sample(LOGNORMAL, "loc", "scale", 3, "id").alias("d"))
    c = df.select("id", dist_sample(LOGNORMAL, "loc", "scale", 4, "id").alias("d"))
    ra = dict(a.collect())
    assert ra == dict(b.collect())
    assert ra != dict(c.collect())
    # the share below the median is near one half
    below = sum(1 for v in ra.values() if v < math.exp(6.0)) / len(ra)
    assert abs(below - 0.5) < 0.05


def _crps_by_integration(family: str, y: float, mu: float, sigma: float) -> float:
    """The integral of (F(x) - [x >= y])^2 dx on a fine grid (over u = ln x for LogNormal)."""
    import numpy as np
    phi = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2.0)))
    if family == NORMAL:
        x = np.linspace(min(mu - 14 * sigma, y - 1.0), max(mu + 14 * sigma, y + 1.0), 400_001)
        f = (phi((x - mu) / sigma) - (x >= y)) ** 2
        return float(np.trapezoid(f, x))
    ly = math.log(y)
    u = np.linspace(min(mu - 14 * sigma, ly - 0.1), max(mu + 14 * sigma, ly + 0.1), 400_001)
    f = (phi((u - mu) / sigma) - (u >= ly)) ** 2 * np.exp(u)
    return float(np.trapezoid(f, u))


def test_crps_closed_forms_equal_the_integral(spark):
    cases = [(NORMAL, 600.0, 650.0, 120.0), (NORMAL, 50.0, 900.0, 200.0), (NORMAL, 1200.0, 1000.0, 5.0),
             (LOGNORMAL, 600.0, math.log(650.0), 0.4), (LOGNORMAL, 30.0, math.log(900.0), 0.7),
             (LOGNORMAL, 2500.0, math.log(400.0), 0.15)]
    df = spark.createDataFrame(cases, "family string, y double, mu double, sigma double")
    got = [r[0] for r in df.select(crps(F.col("family"), "y", "mu", "sigma")).collect()]
    for (fam, y, mu, sigma), g in zip(cases, got):
        assert g == pytest.approx(_crps_by_integration(fam, y, mu, sigma), rel=1e-5)
        assert g > 0
    # a point-like Normal forecast scores its absolute error
    one = spark.createDataFrame([(NORMAL, 700.0, 650.0, 1e-6)], "family string, y double, mu double, sigma double")
    assert one.select(crps(F.col("family"), "y", "mu", "sigma")).first()[0] == pytest.approx(50.0, rel=1e-6)
