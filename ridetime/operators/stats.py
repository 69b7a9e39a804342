"""Feature statistics: moments of numeric features and vocabularies of categorical ones.

All statistics of a table come from one scan with partial (map-side) and final
aggregation; vocabularies are distinct sets, bounded by the features'
cardinality, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
    T.StructField("int_vocabulary", T.ArrayType(T.IntegerType())),
    T.StructField("str_vocabulary", T.ArrayType(T.StringType())),
])


def feature_stats(df: DataFrame, numeric: Sequence[str], int_cats: Sequence[str] = (),
                  str_cats: Sequence[str] = ()) -> DataFrame:
    """One row per feature: mean and population variance, or a sorted vocabulary.

    Integer vocabularies are in ascending numeric order and string
    vocabularies in code-point order. Values are taken as stored (a float
    column is averaged as its float values widened to double).
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.var_pop(F.col(c).cast("double")).alias(f"v_{c}")]
    for c in int_cats:
        aggs.append(F.sort_array(F.collect_set(F.col(c).cast("int"))).alias(f"i_{c}"))
    for c in str_cats:
        aggs.append(F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(f"s_{c}"))
    row = df.agg(*aggs)
    null_d, null_i, null_s = (F.lit(None).cast("double"), F.lit(None).cast("array<int>"),
                              F.lit(None).cast("array<string>"))
    structs = ([F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"v_{c}").alias("variance"),
                         null_i.alias("int_vocabulary"), null_s.alias("str_vocabulary")) for c in numeric]
               + [F.struct(F.lit(c).alias("feature"), null_d.alias("mean"), null_d.alias("variance"),
                           F.col(f"i_{c}").alias("int_vocabulary"), null_s.alias("str_vocabulary")) for c in int_cats]
               + [F.struct(F.lit(c).alias("feature"), null_d.alias("mean"), null_d.alias("variance"),
                           null_i.alias("int_vocabulary"), F.col(f"s_{c}").alias("str_vocabulary")) for c in str_cats])
    return row.select(F.inline(F.array(*structs)))


def write_stats(stats: DataFrame, path: str) -> None:
    """Store statistics as JSON lines (one small file)."""
    stats.coalesce(1).write.mode("errorifexists").json(path)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).json(path)


def stats_dict(stats: DataFrame) -> dict[str, dict]:
    """Statistics as a driver-side dict; one small row per feature."""
    out = {}
    for r in stats.collect():
        out[r.feature] = {"mean": r.mean, "variance": r.variance,
                          "int_vocabulary": list(r.int_vocabulary) if r.int_vocabulary is not None else None,
                          "str_vocabulary": list(r.str_vocabulary) if r.str_vocabulary is not None else None}
    return out


def frequency_vocabulary(df: DataFrame, features: Sequence[str], max_tokens: int | None = None,
                         value_type: str = "int") -> DataFrame:
    """Vocabulary by descending frequency per feature, ties to the larger value first.

    Position 1 is the most frequent value; with ``max_tokens`` only positions
    1..max_tokens-1 are kept, one slot being reserved for unknown values.
    Counts come from a partial aggregation of (feature, value) pairs; only the
    distinct values are ranked.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
                                          for c in features])).alias("p")).select("p.*")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.desc("value"))
    out = counts.withColumn("position", F.row_number().over(w).cast("int"))
    if max_tokens is not None:
        out = out.where(F.col("position") <= max_tokens - 1)
    return out.select("feature", "position", "value", "count")
