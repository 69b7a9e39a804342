"""Exact deduplication with a two-pass Bloom filter.

The first pass sets the bits of every text hash in a filter that remembers
which bits were set twice. A hash that occurs twice has all its bits set twice,
so the second pass sends only such rows through a shuffle; all other rows are
unique for certain and pass straight through. A false positive costs a shuffled
row, never a wrong result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.bloom import MAX_BITS, build_filters, contains
from ridetime.llm.common import stored, to_record_batch, utf8
from ridetime.session import ship_package

def _hash(digests: pa.Array) -> np.ndarray:
    """The first 8 bytes of each 32-byte digest."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::4]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 of each text with A-Z lower-cased: ``id``, ``row`` (unique), ``digest`` and its first 8 bytes, ``hash``."""

    def digest(batches):
        for batch in batches:
            data, at = utf8(batch.column(2))
            digests = pa.array([hashlib.sha256(data[a:b].tobytes().lower()).digest() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield to_record_batch({"id": batch.column(0), "row": batch.column(1), "digest": digests, "hash": _hash(digests).view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(digest, f"id {docs.schema[id_col].dataType.simpleString()}, row bigint, digest binary, hash bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bits_per_row: int = 8, max_filter_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays; among repeated rows with that id,
    exactly one. A null id loses against any other. Columns: ``id_col``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    A filter never exceeds ``max_filter_bits`` (64 MB by default), which bounds
    what is broadcast: larger inputs are tested in several rounds, each over its
    own slice of the hash space and reading only the stored hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    wanted = max(64, digests.count() * bits_per_row)
    rounds = math.ceil(wanted / max_filter_bits)
    bits = math.ceil(wanted / rounds)
    flagged = None
    for k in range(rounds):
        part = digests if rounds == 1 else digests.filter(F.pmod("hash", F.lit(rounds)) == k)
        seen = spark.sparkContext.broadcast(build_filters(part.select("hash"), bits)[1])

        def test(batches, seen=seen):
            for batch in batches:
                maybe = contains(seen.value, bits, batch.column("hash").to_numpy().view(np.uint64))
                yield to_record_batch(dict(zip(batch.schema.names, batch.columns)) | {"maybe": maybe})

        tested = part.mapInArrow(test, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in digests.schema) + ", maybe boolean")
        flagged = tested if flagged is None else flagged.unionByName(tested)
    flagged = stored(flagged, "tested-digests")
    maybe = flagged.filter("maybe")
    # Stored, so that the join below has plain shuffles on both sides: adaptive
    # execution can then split the partition of a text with very many copies.
    groups = stored(maybe.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "text-groups")
    grouped = maybe.join(groups, "digest").select("id", F.col("keep.id").alias("keep_id"), "group_size",
                                                  (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    unique = flagged.filter("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(unique).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                              F.lower(F.hex("digest")).alias("text_sha256"))
