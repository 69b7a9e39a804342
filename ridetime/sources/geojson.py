"""Zone polygons as GeoJSON, one feature a line.

The lines are plain text files, so Spark splits and reads them in parallel. By the
format's definition, coordinates are longitude and latitude in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHAPE = "array<array<array<struct<x:double,y:double>>>>"
PROPERTIES = "struct<zone_row:int,location_id:bigint,district:string,zone_name:string>"


def _polygon(rings: Column) -> Column:
    return F.transform(rings, lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))))


def read_geojson_zones(spark: SparkSession, path: str, crs: str = "OGC:CRS84") -> DataFrame:
    """Zone records of the GeoJSON files under ``path``, with the columns of the zone table.

    A line holds a feature, with or without a comma after it, or a whole
    collection; other lines of a collection are passed over. Features with one
    polygon or several become shapes with one part or several, and those without
    geometry have a null shape. Any other geometry and broken lines fail the
    query. ``crs`` is for files that break with the definition and hold projected
    coordinates.
    """
    line = spark.read.text(path).select(F.rtrim(F.btrim("value"), F.lit(",")).alias("line")).where(F.col("line").startswith("{") & (F.length("line") > 1))
    members = F.from_json(F.get_json_object("line", "$.features"), "array<string>")
    feature = line.select(F.explode(F.coalesce(members, F.array("line"))).alias("feature"))
    kind, at = (F.get_json_object("feature", f"$.geometry.{k}") for k in ("type", "coordinates"))
    shape = (F.when(kind == "Polygon", F.array(_polygon(F.from_json(at, "array<array<array<double>>>"))))
             .when(kind == "MultiPolygon", F.transform(F.from_json(at, "array<array<array<array<double>>>>"), _polygon))
             .when(kind.isNotNull() | F.try_parse_json("feature").isNull(), F.raise_error(F.concat(F.lit("no zone polygon: "), F.left("feature", F.lit(200)))).cast(SHAPE)))
    zone = F.from_json(F.get_json_object("feature", "$.properties"), PROPERTIES)
    return feature.select(zone.alias("zone"), shape.alias("shape")).select("zone.*", F.lit(crs).alias("crs"), "shape")


def _in_order(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """The values of each group as an array, sorted by ``order``."""
    found = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, value))).alias("found"))
    return found.select(*keys, F.transform("found", lambda f: f[value]).alias(value))


def write_geojson_zones(zones: DataFrame, vertices: DataFrame, path: str) -> None:
    """Write ``zones`` as GeoJSON lines, with the degrees of ``vertices``, a result of ``operators.geometry.zone_vertices``."""
    at = vertices.select("zone_row", "part", "ring", "seq", F.array("lon", "lat").alias("coordinates"))
    for keys, order in ((["zone_row", "part", "ring"], "seq"), (["zone_row", "part"], "ring"), (["zone_row"], "part")):
        at = _in_order(at, keys, order, "coordinates")
    geometry = F.when(F.col("coordinates").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), "coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct("zone_row", "location_id", "district", "zone_name").alias("properties"), geometry.alias("geometry"))
    zones.join(at, "zone_row", "left").select(F.to_json(feature)).write.mode("errorifexists").text(path)
