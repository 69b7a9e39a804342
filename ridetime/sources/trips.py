"""Landing of monthly trip files into one trip table, and reissued months.

The landed table has one schema (:data:`RAW_TRIP_SCHEMA`) and is partitioned by
``source_file``, so a month can be replaced without touching the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridetime.session import data_files, files_version, table_path

RAW_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
               "DOLocationID", "trip_distance", "passenger_count")

MAX_RECORDS_PER_FILE = 5_000_000

RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("passenger_count", T.DoubleType()),
])


def to_trip_schema(df: DataFrame, *extra: Column) -> DataFrame:
    """Cast one file's columns to :data:`RAW_TRIP_SCHEMA`, in its order, followed by ``extra``.

    Integers widen to bigint, floats widen to double exactly (a float32 value
    keeps its binary value), and counts stored as integers become double.
    Nulls and NaN pass through.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields], *extra)


def _read_by_types(spark: SparkSession, path: str, files: list[str] | None) -> list[DataFrame]:
    """One frame per run of files that share their column types; ``files`` None means the whole table.

    Spark compares the footers of all files in one job. Only where types
    differ is the list halved and tried again, so the number of jobs grows
    with the changes of type in name order, not with the files.
    """
    reader = spark.read.option("mergeSchema", "true").option("pathGlobFilter", "*.parquet")
    try:
        if files is None:
            return [reader.parquet(path)]
        return [reader.option("basePath", path).parquet(*files)]  # keeps the folder's partition columns
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e) or files is not None and len(files) < 2:
            raise
    files = files or data_files(spark, path)
    half = len(files) // 2
    return _read_by_types(spark, path, files[:half]) + _read_by_types(spark, path, files[half:])


# Column types of trip tables read before in this process, by the version of their files.
_TYPES_FOUND: dict[str, list[tuple[T.StructType, list[str] | None]]] = {}


def _read_trip_table(spark: SparkSession, path: str) -> list[DataFrame]:
    """The frames of ``_read_by_types`` for a whole table; footers are compared once per version of its files."""
    version = files_version(spark, path)
    if version not in _TYPES_FOUND:
        frames = _read_by_types(spark, path, None)
        _TYPES_FOUND[version] = [(f.schema, None if len(frames) == 1 else f.inputFiles()) for f in frames]
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    return [reader.schema(types).parquet(path) if files is None else reader.schema(types).option("basePath", path).parquet(*files)
            for types, files in _TYPES_FOUND[version]]


def scan_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.parquet`` file of a trip table in one schema, with record identity.

    Each file is read with its own column types, since one month may store a
    column as bigint and another as double. ``record_file`` and ``record_pos``
    (file name and row index inside it) identify each delivered row, copies
    included, without a key column.
    """
    frames = [to_trip_schema(f, F.col("_metadata.file_name").alias("record_file"),
                             F.col("_metadata.row_index").alias("record_pos"))
              for f in _read_trip_table(spark, path)]
    return reduce(DataFrame.unionByName, frames)


def read_trip_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """The rows of trip files or folders, each file read with its own column types, in one schema."""
    frames = [to_trip_schema(f) for p in paths for f in _read_trip_table(spark, p)]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], RAW_TRIP_SCHEMA)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table of a data folder in :data:`RAW_TRIP_SCHEMA`."""
    return read_trip_files(spark, [table_path(data_dir, "taxi_trips")])


def write_trip_table(df: DataFrame, table_path: str) -> None:
    """Write trips partitioned by ``source_file``; months present in ``df`` replace their partitions.

    Dynamic partition overwrite leaves the other months untouched, so a rerun
    over the same files gives the same table and never appends a month twice.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # no repartition by month: a month can be far larger than one task should write, so every
        # task writes its own files into the month folders it holds, each file of bounded size
        (df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
           .partitionBy("source_file").parquet(table_path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a landed trip table back in :data:`RAW_TRIP_SCHEMA` column order."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(table_path).select(RAW_TRIP_SCHEMA.fieldNames())


def land_trip_files(spark: SparkSession, paths: Iterable[str], table_path: str) -> DataFrame:
    """Land trip files into the trip table at ``table_path`` and return the table."""
    write_trip_table(read_trip_files(spark, paths), table_path)
    return read_trip_table(spark, table_path)


def reingest_reissued(spark: SparkSession, reissued: DataFrame, table_path: str) -> DataFrame:
    """Overwrite only the reissued months' partitions of a landed table; idempotent."""
    write_trip_table(to_trip_schema(reissued), table_path)
    return read_trip_table(spark, table_path)


def current_trip_rows(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``; exact copies of a record collapse to one row.

    Copies are identical, so the aggregate keeps any of them. The aggregation
    is partial (map-side), so a trip landed many times costs no single task.
    """
    others = [c for c in RAW_TRIP_SCHEMA.fieldNames() if c != "trip_id"]
    picked = trips.groupBy("trip_id").agg(F.min(F.struct(*others)).alias("r"))
    return picked.select("trip_id", *[F.col(f"r.{c}").alias(c) for c in others])
