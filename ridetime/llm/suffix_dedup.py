"""Removal of long byte strings that occur more than once, through levels of sorted suffix arrays.

Sorting every suffix of a corpus is out of reach, so the arrays are sparse: of
each string of ``length`` bytes, only the suffix at its *anchor* is indexed, the
position whose next ``width`` bytes have the smallest fingerprint. Equal strings
have equal anchors. An entry stands for all neighbouring strings with the same
anchor; it holds the fingerprint of what they share (``core``) and of all they
cover (``hull``), and arrays are sorted by these, which puts suffixes with equal
beginnings side by side.

* Entries with equal cores and hulls match over their whole hull.
* A core that occurs once matches nothing.
* Entries with equal cores but other hulls match in part. They are cut finer by
  a greater ``width``, until each entry is a single string.

New batches become arrays of their own. They are scanned against the stored arrays
for long matches, and arrays of equal rank merge, so a corpus of any age is covered
by a few sorted arrays.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ridetime.llm.bloom import build_filters, contains, filter_bits
from ridetime.llm.common import mix64, row_slices, stored, to_record_batch, utf8
from ridetime.llm.rolling import Fingerprints, sliding_min
from ridetime.session import ship_package

# Small slices keep the arrays of 64-bit numbers, many times the text's size, in the processor's cache.
SLICE_BYTES = 1 << 18
OUTPUT_BYTES = 4 << 20
POSITION_BITS = np.uint64(0xFFFFFF)


def _spans(at: np.ndarray, length: int):
    """Byte ranges of whole rows, or of overlapping parts of a long row, with the rows' offsets inside."""
    for first, last in row_slices(at, SLICE_BYTES):
        start, stop = int(at[first]), int(at[last])
        if last > first + 1 or stop - start <= 8 * SLICE_BYTES:
            yield first, start, stop, at[first: last + 1] - start
        else:
            for part in range(start, stop - length + 1, SLICE_BYTES):
                end = min(stop, part + SLICE_BYTES + length - 1)
                yield first, part, end, np.array([0, end - part])


def _anchored(prints: Fingerprints, starts: np.ndarray, breaks: np.ndarray, length: int, width: int):
    """Entries of the strings at ``starts``: anchor, first and last start, core and hull.

    ``breaks`` marks starts that do not follow on from the one before.
    """
    grams = prints.grams(width)
    # the position in the low bits makes the leftmost of equal grams the smallest
    order = (grams & ~POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_min(order, length - width + 1)[starts] & POSITION_BITS).astype(np.int64)
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | breaks)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    anchor, low, high = anchors[first], starts[first], starts[last]
    # the hull counts as equal only at the same place around the anchor
    hull = mix64(prints.ranges(low, high + length) ^ (anchor - low).astype(np.uint64))
    return anchor, low, high, grams[anchor], hull


def _item(row: np.ndarray, anchor: np.ndarray, width: int) -> np.ndarray:
    return mix64(row.view(np.uint64) ^ mix64(anchor.astype(np.uint64) * np.uint64(1024) + np.uint64(width)))


def _entries(batches, length: int, width: int, chosen: list, repeated=None):
    """Entries of one ``width``: ``core``, ``hull``, ``item`` (a hash of row and anchor), ``row``, ``start``, ``stop``.

    ``batches`` have a bigint row and a text.
    ``chosen`` has, for each smaller width, the filter of the items to cut finer;
    ``repeated`` is a filter of the cores that may occur twice.
    """
    for batch in batches:
        data, at = utf8(batch.column(1))
        row_ids = batch.column(0).to_numpy()
        for first_row, begin, end, offsets in _spans(at, length):
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            if not counts.sum():
                continue
            prints = Fingerprints(data[begin:end])
            row = np.repeat(np.arange(len(counts)), counts)
            starts = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
            for finer, bloom, bits in [*chosen, (width, None, 0)]:
                if not len(starts):
                    break
                breaks = (np.diff(starts, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0)
                anchor, low, high, core, hull = _anchored(prints, starts, breaks, length, finer)
                owner = row[np.searchsorted(starts, low)]
                # positions within the row, also where a long row comes in parts
                shift = begin - at[first_row + owner]
                item = _item(row_ids[first_row + owner], anchor + shift, finer)
                if bloom is not None:
                    keep = np.repeat(contains(bloom.value, bits, item), high - low + 1)
                    starts, row = starts[keep], row[keep]
            else:
                keep = slice(None) if repeated is None else contains(repeated[0].value, repeated[1], core)
                yield to_record_batch({"core": core[keep].view(np.int64), "hull": hull[keep].view(np.int64), "item": item[keep].view(np.int64),
                                       "row": row_ids[first_row + owner][keep], "start": (low + shift)[keep], "stop": (high + shift + length)[keep]})


def entries(rows: DataFrame, *settings) -> DataFrame:
    """The entries of ``rows`` as a table; see ``_entries`` for the settings."""
    return rows.mapInArrow(lambda batches: _entries(batches, *settings), "core bigint, hull bigint, item bigint, row bigint, start bigint, stop bigint")


class SuffixArrays:
    """Sorted arrays of (core, hull, times, first), of which those with equal rank merge.

    ``first`` stands for all entries with one core and hull: the smallest struct of their columns ``order``.
    """

    def __init__(self, order: list[str]):
        self.order = order
        self.arrays: list[tuple[int, DataFrame]] = []
        self.found: list[DataFrame] = []

    @staticmethod
    def _merged(arrays: DataFrame) -> DataFrame:
        return arrays.groupBy("core", "hull").agg(F.sum("times").alias("times"), F.min("first").alias("first"))

    def all(self) -> DataFrame:
        """The entries of every array."""
        return reduce(DataFrame.unionByName, [array for _, array in self.arrays])

    def add(self, batch: DataFrame) -> None:
        """Find the long matches between new documents and all that came before, and add their entries."""
        rank, array = 0, self._merged(batch.select("core", "hull", F.lit(1).cast("long").alias("times"), F.struct(*self.order).alias("first")))
        while self.arrays and self.arrays[-1][0] == rank:
            array = self._merged(array.unionByName(self.arrays.pop()[1]))
            rank += 1
        array = stored(array.sortWithinPartitions("core", "hull"), f"suffix-array-{rank}")
        # a merge has compared the batch with the arrays that went into it, the others are scanned
        seen = self._merged(self.all().unionByName(array)) if self.arrays else array
        self.found.append(seen.filter("times > 1"))
        self.arrays.append((rank, array))

    def matches(self) -> DataFrame:
        """Core and hull of everything that occurs more than once, with its ``first`` entry."""
        return self._merged(reduce(DataFrame.unionByName, self.found)).drop("times")


def repeated_ranges(rows: DataFrame, length: int, batches: int = 3, keep_one: bool = False) -> DataFrame:
    """``row`` and ``ranges``, an array of (start, stop), for all bytes covered by a repeated string.

    ``rows`` has a bigint ``row`` and a ``text``. With ``keep_one``, the occurrence in
    the smallest row is left out.
    """
    spark = rows.sparkSession
    chosen, found, repeated = [], None, None
    for width in (length // 2, length - length // 25, length):
        if width == length // 2:
            # about one anchor in (length - width) / 2 bytes
            size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            bits = filter_bits(2 * size // (length - width))
            twice = build_filters(rows, bits, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in _entries(batches, length, length // 2, [])))[1]
            repeated = (spark.sparkContext.broadcast(twice), bits)
        now = stored(entries(rows, length, width, chosen, repeated), "suffixes")
        arrays = SuffixArrays(["row", "start", "item"] if keep_one else ["item"])
        for k in range(batches):
            arrays.add(now.filter(F.pmod("row", F.lit(batches)) == k))
        whole = now.join(stored(arrays.matches(), "long-matches"), ["core", "hull"])
        if keep_one:
            whole = whole.filter("row != first.row or start != first.start")
        whole = whole.select("row", "start", "stop")
        found = whole if found is None else found.unionByName(whole)
        if width == length:
            break
        mixed = stored(arrays.all().groupBy("core").agg(F.min("hull").alias("a"), F.max("hull").alias("b")).filter("a != b").select("core"), "mixed-cores")
        # of entries that are alike in both, one is cut for all
        partly = arrays.all().join(mixed, "core", "left_semi").groupBy("core", "hull").agg(F.min("first").alias("first"))
        partly = stored(partly.select("first.item"), "suffixes-to-cut")
        bits = filter_bits(partly.count(), 16)
        chosen = [*chosen, (width, spark.sparkContext.broadcast(build_filters(partly, bits)[0]), bits)]
        repeated = None
    return found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))


def remove_repeats(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, length: int = 400,
                   whole_characters: bool = False, keep_one: bool = False) -> DataFrame:
    """Documents without the bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Columns: ``doc`` (struct of ``keep``, by default all columns), ``kept`` (the
    remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the number
    of removed runs. A match may lie in the same document and overlap itself,
    never cross documents, and is judged on the input. Every occurrence goes,
    those of repeated rows too; with ``keep_one`` all but one, which stays in an
    arbitrary but fixed row (repeated rows count as one). A null text has no bytes. With
    ``whole_characters``, what is left of a character cut in two is dropped from
    ``kept`` as well, so that it is a valid text.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    rows = docs.select(F.xxhash64(doc, text).alias("row"), text.alias("text"), doc.alias("doc"))
    # The ranges are far smaller than the texts, which stream past them unsorted.
    # Only texts that may have any are shuffled.
    ranges = stored(repeated_ranges(rows.select("row", "text"), length, keep_one=keep_one), "repeated-ranges")
    bits = filter_bits(ranges.count())
    bloom = docs.sparkSession.sparkContext.broadcast(build_filters(ranges.select("row"), bits)[0])
    touched = F.arrow_udf(lambda row: pa.array(contains(bloom.value, bits, row.to_numpy().view(np.uint64))), "boolean")("row")
    joined = rows.filter(touched).join(ranges.hint("shuffle_hash"), "row", "left").select("doc", "text", "ranges").unionByName(
        rows.filter(~touched).select("doc", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges")))

    def cut(batches):
        for batch in batches:
            data, at = utf8(batch.column(1))
            for first, last in row_slices(at, OUTPUT_BYTES):
                kept, removed, spans = [], [], []
                for k in range(first, last):
                    a, b, ranges = int(at[k]), int(at[k + 1]), batch.column(2)[k]
                    parts, low, high = [data[a:b].tobytes()], np.zeros(0, int), np.zeros(0, int)
                    if ranges.is_valid:
                        start, stop = (ranges.values.field(f).to_numpy() for f in (0, 1))
                        reach = np.maximum.accumulate(stop)
                        new = np.append(True, start[1:] > reach[:-1])  # runs that touch are one
                        low, high = start[new], reach[np.append(new[1:], True)]
                        edges = [0, *np.stack([low, high], axis=1).ravel().tolist(), b - a]
                        parts = [parts[0][x:y] for x, y in zip(edges[::2], edges[1::2])]
                        if whole_characters:
                            parts = [p.decode(errors="ignore").encode() for p in parts]
                    kept.append(b"".join(parts))
                    removed.append(int((high - low).sum()))
                    spans.append(len(low))
                yield to_record_batch({"doc": batch.column(0)[first:last], "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(at[first: last + 1]),
                                       "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    counts = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(cut, StructType([joined.schema["doc"], StructField("kept", BinaryType()), *counts]))
