"""Zone jobs: vertex table in degrees, planar summary, and record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridetime.operators import geometry
from ridetime.session import fresh_dir, read_table
from ridetime.sources.geojson import read_geojson_zones, write_geojson_zones


def zone_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone vertex with projected metres and longitude, latitude."""
    return geometry.zone_vertices(read_table(spark, data_dir, "zone_shapes"))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar centroid and area in degrees per zone record, the dimension trips join on."""
    return geometry.zone_summary(read_table(spark, data_dir, "zone_shapes"))


def zone_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts, holes, vertices, ring closure and id repeats per zone record."""
    return geometry.zone_shape_audit(read_table(spark, data_dir, "zone_shapes"))


def zone_summary_by_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone summary of a GeoJSON export, to check what other tools will read.

    The zones are written as GeoJSON lines in degrees and read back.
    """
    zones, path = read_table(spark, data_dir, "zone_shapes"), fresh_dir(spark, "zones-geojson")
    write_geojson_zones(zones, geometry.zone_vertices(zones), path)
    return geometry.zone_summary(read_geojson_zones(spark, path))


# Reference SQL (DuckDB) over the raw zone table, used by the tests to check the audit.

ZONE_SHAPE_AUDIT_SQL = """
SELECT zone_row, location_id, trim(zone_name) AS name, len(shape) AS parts,
       list_sum(list_transform(shape, lambda p: greatest(len(p) - 1, 0))) AS holes,
       list_sum(list_transform(flatten(shape), lambda r: len(r))) AS vertices,
       coalesce(list_bool_and(list_transform(flatten(shape), lambda r: len(r) >= 4 AND r[1] = r[-1])), false)
         AS closed,
       count(*) OVER (PARTITION BY location_id) AS id_rows
FROM zone_shapes
"""


def _lcc_sql_t(phi: str) -> str:
    return f"(tan(pi() / 4 - ({phi}) / 2) / pow(2 / (1 + e * sin({phi})) - 1, e / 2))"


def _lcc_sql_m(phi: str) -> str:
    return f"(cos({phi}) / sqrt(1 - e2 * sin({phi}) * sin({phi})))"


def _crs_param(key: str) -> str:
    return f"CAST(regexp_extract(crs, '(^|;){key}=([^;]+)', 2) AS DOUBLE) AS {key}"


_ZONE_VERTEX_CTES = f"""
WITH parts AS (
  SELECT zone_row, location_id, crs, unnest(shape) AS rings, generate_subscripts(shape, 1) - 1 AS part
  FROM zone_shapes),
rings AS (
  SELECT zone_row, location_id, crs, part, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring
  FROM parts),
verts AS (
  SELECT zone_row, location_id, crs, part, ring, unnest(pts) AS pt, generate_subscripts(pts, 1) - 1 AS seq
  FROM rings),
c0 AS (SELECT DISTINCT crs, {", ".join(_crs_param(k) for k in ("a", "rf", "lat1", "lat2", "lat0", "lon0", "x0", "y0"))}
       FROM zone_shapes),
c1 AS (SELECT *, 2 * (1 / rf) - (1 / rf) * (1 / rf) AS e2 FROM c0),
c2 AS (SELECT *, sqrt(e2) AS e FROM c1),
c3 AS (SELECT *, {_lcc_sql_m("radians(lat1)")} AS m1, {_lcc_sql_m("radians(lat2)")} AS m2,
              {_lcc_sql_t("radians(lat1)")} AS t1, {_lcc_sql_t("radians(lat2)")} AS t2,
              {_lcc_sql_t("radians(lat0)")} AS t0 FROM c2),
c4 AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM c3),
c5 AS (SELECT *, m1 / (n * pow(t1, n)) AS ff FROM c4),
c6 AS (SELECT *, a * ff * pow(t0, n) AS rho0 FROM c5),
v0 AS (SELECT verts.zone_row, verts.location_id, verts.part, verts.ring, verts.seq, verts.pt.x AS x, verts.pt.y AS y,
              c6.*, verts.pt.x - c6.x0 AS dx, c6.rho0 - (verts.pt.y - c6.y0) AS dy
       FROM verts JOIN c6 USING (crs)),
v1 AS (SELECT *, pow(sign(n) * sqrt(dx * dx + dy * dy) / (a * ff), 1 / n) AS tt,
              degrees(atan2(sign(n) * dx, sign(n) * dy) / n) + lon0 AS lon FROM v0),
p0 AS (SELECT *, pi() / 2 - 2 * atan(tt) AS phi FROM v1),
p1 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(tt * pow(2 / (1 + e * sin(phi)) - 1, e / 2)) AS phi) FROM p0),
p2 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(tt * pow(2 / (1 + e * sin(phi)) - 1, e / 2)) AS phi) FROM p1),
p3 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(tt * pow(2 / (1 + e * sin(phi)) - 1, e / 2)) AS phi) FROM p2),
p4 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(tt * pow(2 / (1 + e * sin(phi)) - 1, e / 2)) AS phi) FROM p3),
p5 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(tt * pow(2 / (1 + e * sin(phi)) - 1, e / 2)) AS phi) FROM p4),
zv AS (SELECT zone_row, location_id, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
              CAST(seq AS INTEGER) AS seq, x, y, lon, degrees(phi) AS lat FROM p5)
"""

# Reference SQL (DuckDB) for the vertex table in degrees and the planar zone summary.
ZONE_VERTICES_SQL = _ZONE_VERTEX_CTES + "SELECT zone_row, location_id, part, ring, seq, x, y, lon, lat FROM zv"

ZONE_SUMMARY_SQL = _ZONE_VERTEX_CTES + """,
s0 AS (SELECT *, first_value(lon) OVER w AS fx, first_value(lat) OVER w AS fy
       FROM zv WINDOW w AS (PARTITION BY zone_row, part, ring ORDER BY seq)),
s1 AS (SELECT *, lon - fx AS sx, lat - fy AS sy FROM s0),
s2 AS (SELECT *, lead(sx) OVER w AS nx, lead(sy) OVER w AS ny
       FROM s1 WINDOW w AS (PARTITION BY zone_row, part, ring ORDER BY seq)),
s3 AS (SELECT *, sx * ny - nx * sy AS c FROM s2 WHERE nx IS NOT NULL),
r AS (SELECT zone_row, location_id, part, ring, sum(c) / 2 AS a, sum((sx + nx) * c) / 6 AS mx,
             sum((sy + ny) * c) / 6 AS my, first(fx) AS fx, first(fy) AS fy
      FROM s3 GROUP BY zone_row, location_id, part, ring),
w AS (SELECT zone_row, location_id, CASE WHEN ring = 0 THEN 1e0 ELSE -1e0 END AS sg, a, mx, my, fx, fy FROM r)
SELECT zone_row, location_id, sum(sg * sign(a) * (mx + fx * a)) / sum(sg * abs(a)) AS lon,
       sum(sg * sign(a) * (my + fy * a)) / sum(sg * abs(a)) AS lat, sum(sg * abs(a)) AS area
FROM w GROUP BY zone_row, location_id
"""
