"""Bloom filters over 64-bit hashes, built in tasks and merged block by block."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from ridetime.llm.common import mix64, to_record_batch

HASHES = 3
# Bounds what is merged and broadcast to 64 MB. A fuller filter only lets more rows through.
MAX_BITS = 2**29
BLOCK_BYTES = 1 << 17


def filter_bits(items: int, per_item: int = 8, most: int = MAX_BITS) -> int:
    """Size of a filter for ``items`` hashes."""
    return min(most, max(64, items * per_item))


def _positions(hashes: np.ndarray, bits: int):
    """``HASHES`` arrays of bit positions, one position per hash each."""
    for _ in range(HASHES):
        hashes = mix64(hashes + np.uint64(0x9E3779B97F4A7C15))
        yield (hashes % np.uint64(bits)).astype(np.int64)


def _mask(positions: np.ndarray) -> np.ndarray:
    return np.left_shift(1, positions & 7).astype(np.uint8)


def _is_set(bloom: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bloom[positions >> 3] & _mask(positions) != 0


def contains(bloom: bytes, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; one that was added always is."""
    found, packed = np.ones(len(hashes), bool), np.frombuffer(bloom, np.uint8)
    for positions in _positions(hashes, bits):
        found &= _is_set(packed, positions)
    return found


def _column(batches):
    for batch in batches:
        yield batch.column(0).to_numpy().view(np.uint64)


def _merged(batches):
    """Union of the parts of each block, which come one after another: a bit set in two parts was set twice."""
    block, once, twice = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            new_once, new_twice = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
            if row["block"] == block:
                twice, once = twice | new_twice | (once & new_once), once | new_once
                continue
            if block is not None:
                yield to_record_batch({"block": [block], "once": [once.tobytes()], "twice": [twice.tobytes()]})
            block, once, twice = row["block"], new_once, new_twice
    if block is not None:
        yield to_record_batch({"block": [block], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def build_filters(rows: DataFrame, bits: int, hashes=_column) -> tuple[bytes, bytes]:
    """Filters of the bits set at least once, and at least twice.

    ``hashes`` turns Arrow batches of ``rows`` into arrays of 64-bit hashes; by
    default these are the first column, a bigint. A hash that occurs twice has
    all its bits set twice, so the second filter contains every repeated hash.
    Both are empty for an empty table.
    """
    size = math.ceil(bits / 8)

    def partial(batches):
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for found in hashes(batches):
            for positions in _positions(found, bits):
                hit, times = np.unique(positions, return_counts=True)
                again = hit[_is_set(once, hit) | (times > 1)]
                np.bitwise_or.at(twice, again >> 3, _mask(again))
                np.bitwise_or.at(once, hit >> 3, _mask(hit))
        for block in range(0, size, BLOCK_BYTES):
            part = slice(block, block + BLOCK_BYTES)
            if once[part].any():
                yield to_record_batch({"block": [block], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    schema = "block bigint, once binary, twice binary"
    blocks = rows.mapInArrow(partial, schema).repartition("block").sortWithinPartitions("block").mapInArrow(_merged, schema)
    once, twice = bytearray(size), bytearray(size)
    for row in blocks.collect():
        once[row.block: row.block + len(row.once)] = row.once
        twice[row.block: row.block + len(row.twice)] = row.twice
    return bytes(once), bytes(twice)
