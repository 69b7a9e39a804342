"""Helpers that the corpus operators share: stored tables, byte views of text columns, hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.session import fresh_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The six ASCII white-space characters, as a set for trimming and as a pattern.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column as UTF-8 bytes and row offsets; null counts as empty."""
    values = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = values.buffers()
    offsets = np.frombuffer(ends, np.int64)[values.offset: values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes each; one row may be longer."""
    start = 0
    while start < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = max(start + 1, stop)
        yield start, stop
        start = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing (the finalizer of MurmurHash3), so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def to_record_batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def whole_groups(batches) -> Iterator[pa.Table]:
    """Arrow tables that hold each group whole; groups are told by the first column, a bigint by which the rows are sorted."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if last or (held and held[-1].column(0)[0].as_py() != ids[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
