"""Records dealt to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, and the best draw wins. A shard
that joins can only win records for itself, and one that leaves gives up only
its own, so a change of the shard count moves as few records as it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.common import stored

CHUNK_BITS = 16
SHARD_FILE_ROWS = 1_000_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shard k gets a share of ``weights[k]`` of the keys, none for weight 0.

    The draws are exponential waiting times with the weights as rates, of which
    the shortest wins. Only the key's text and the weights decide; all records
    without a key go to one shard.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            draws.append(F.struct((-F.ln((bits + 0.5) / 2.0**53) / weight).alias("wait"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def deal_to_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id") -> DataFrame:
    """Columns ``doc`` (struct of all columns of ``docs``), ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps. Every row gets one,
    repeated rows and rows without an id too. Rows are numbered in chunks of at
    most 65,536, so no task ever holds a whole shard.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    # the number's low 33 bits count the rows of a partition, so a chunk never spans two
    rows = stored(docs.select(doc, shard_of(F.col(f"`{id_col}`"), weights).alias("shard"), F.monotonically_increasing_id().alias("place")), "dealt-rows")
    rows = rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "chunk").agg(F.count("*").alias("size"))
    before = sizes.select("shard", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("place")) - 1
    numbered = rows.withColumn("within", within).join(before, ["shard", "chunk"])
    return numbered.select("doc", "shard", (F.col("before") + F.col("within")).alias("slot"))


def write_shards(dealt: DataFrame, path: str, file_rows: int = SHARD_FILE_ROWS) -> None:
    """Write each shard as a folder ``shard=k`` of Parquet files that hold up to ``file_rows`` consecutive slots."""
    files = dealt.withColumn("file", F.floor(F.col("slot") / file_rows)).repartition("shard", "file").sortWithinPartitions("shard", "slot")
    files.select("doc.*", "slot", "shard").write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path)
