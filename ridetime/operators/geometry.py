"""Zone polygons: vertex table, planar area and centroid, and record checks.

A zone shape is ``array<array<array<struct<x, y>>>>``: parts, then rings (ring 0
is the outline, later rings are holes), then closed vertex lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.text import trimmed
from ridetime.functions.projection import checked_crs, is_geographic, lcc_inverse_from_constants, with_lcc_constants


def zone_vertices(shapes: DataFrame) -> DataFrame:
    """One row per vertex with 0-based ``part``, ``ring``, ``seq``, stored coordinates and degrees.

    Columns: zone_row, location_id, part, ring, seq, x, y, lon, lat. Each record
    is read in its own ``crs``: degrees pass through, Lambert coordinates are
    projected back, and any other system fails the query.

    The projection constants are derived once per shape record, and the
    records are spread over all cores before they are exploded, since a
    zone table is one small file but holds tens of thousands of vertices.
    """
    spark = shapes.sparkSession
    parts = spark.sparkContext.defaultParallelism
    s = with_lcc_constants(shapes.select("zone_row", "location_id", checked_crs("crs").alias("crs"), "shape")
                           .repartition(parts, "zone_row"), "crs").withColumn("_degrees", is_geographic("crs"))
    const = [c for c in s.columns if c.startswith("_lcc_")] + ["_degrees"]
    v = (s
         .select("zone_row", "location_id", *const, F.posexplode("shape").alias("part", "rings"))
         .select("zone_row", "location_id", *const, "part", F.posexplode("rings").alias("ring", "pts"))
         .select("zone_row", "location_id", *const, "part", "ring", F.posexplode("pts").alias("seq", "pt"))
         .select("zone_row", "location_id", *const, "part", "ring", "seq",
                 F.col("pt.x").alias("x"), F.col("pt.y").alias("y")))
    v = lcc_inverse_from_constants(v, "x", "y", "lon", "lat")
    degrees = [F.when(F.col("_degrees"), F.col(own)).otherwise(F.col(name)).alias(name) for own, name in (("x", "lon"), ("y", "lat"))]
    return v.select("zone_row", "location_id", "part", "ring", "seq", "x", "y", *degrees)


def zone_summary_from_vertices(vertices: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Planar area and area-weighted centroid per zone record.

    Per ring, with coordinates shifted to the ring's first vertex for precision,
    the shoelace sums give the signed area A = sum(c)/2 and first moments
    sum((x0 + x1) c)/6, where c = x0 y1 - x1 y0 over consecutive vertices. Each
    ring is made positive by the sign of its area, so winding does not matter;
    the outline adds and holes subtract, and parts add up.
    Columns: zone_row, location_id, lon, lat, area.
    """
    ring = Window.partitionBy("zone_row", "part", "ring").orderBy("seq")
    v = vertices.select("zone_row", "location_id", "part", "ring", "seq",
                        F.col(x).alias("px"), F.col(y).alias("py"))
    v = v.withColumns({"fx": F.first("px").over(ring), "fy": F.first("py").over(ring)})
    v = v.withColumns({"sx": F.col("px") - F.col("fx"), "sy": F.col("py") - F.col("fy")})
    v = v.withColumns({"nx": F.lead("sx").over(ring), "ny": F.lead("sy").over(ring)})
    edges = v.where(F.col("nx").isNotNull()).withColumn("c", F.col("sx") * F.col("ny") - F.col("nx") * F.col("sy"))
    rings = (edges.groupBy("zone_row", "location_id", "part", "ring")
             .agg((F.sum("c") / 2.0).alias("a"),
                  (F.sum((F.col("sx") + F.col("nx")) * F.col("c")) / 6.0).alias("mx"),
                  (F.sum((F.col("sy") + F.col("ny")) * F.col("c")) / 6.0).alias("my"),
                  F.first("fx").alias("fx"), F.first("fy").alias("fy")))
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    orient = F.signum("a")
    rings = rings.select(
        "zone_row", "location_id",
        (sign * F.abs("a")).alias("wa"),
        # moment of the unshifted ring = shifted moment + shift * area
        (sign * orient * (F.col("mx") + F.col("fx") * F.col("a"))).alias("wx"),
        (sign * orient * (F.col("my") + F.col("fy") * F.col("a"))).alias("wy"))
    z = rings.groupBy("zone_row", "location_id").agg(
        F.sum("wa").alias("area"), F.sum("wx").alias("wx"), F.sum("wy").alias("wy"))
    return z.select("zone_row", "location_id",
                    F.try_divide(F.col("wx"), F.col("area")).alias("lon"),
                    F.try_divide(F.col("wy"), F.col("area")).alias("lat"),
                    "area")


def zone_summary(shapes: DataFrame) -> DataFrame:
    """Per zone record: planar centroid and area in degrees after inverse projection."""
    return zone_summary_from_vertices(zone_vertices(shapes))


def zone_shape_audit(shapes: DataFrame) -> DataFrame:
    """Per zone record: parts, holes, vertices, ring closure and records sharing the id.

    ``closed`` is true when every ring has at least 4 vertices and its first and
    last vertices are equal. ``name`` is the trimmed zone name; case and accents
    are kept.
    """
    rings = F.flatten(F.col("shape"))
    per_id = Window.partitionBy("location_id")
    return shapes.select(
        "zone_row", "location_id",
        trimmed(F.col("zone_name")).alias("name"),
        F.size("shape").alias("parts"),
        F.aggregate("shape", F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0))).alias("holes"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).alias("vertices"),
        F.coalesce(F.forall(rings, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1))),
                   F.lit(False)).alias("closed"),
        F.count(F.lit(1)).over(per_id).cast("int").alias("id_rows"),
    )
