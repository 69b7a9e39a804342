"""Packing of tokenised documents into fixed-length sequences by cutting-stock column generation.

Every document is cut into full sequences and one rest. The histogram of rest
lengths is a cutting-stock problem: a linear program chooses how often to use
each pattern (a set of lengths that fill one sequence), a knapsack over the
program's prices proposes new patterns, and the rounded result is dealt out to
the documents by their rank within each length. The few rests that no full
pattern takes are cut at powers of two, which always fit together.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetime.llm.bpe import byte_characters
from ridetime.llm.common import stored, to_record_batch, utf8
from ridetime.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level vocabulary file, by a merge table where it applies and by the file's own library elsewhere."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
                 if all(c in byte_of for c in token)}
        self.added = [t["content"] for t in spec["added_tokens"]]
        for token in self.added:
            ranks.pop(token.encode(), None)
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)

    def encode(self, text: str) -> np.ndarray:
        # the library also finds the vocabulary's special strings, and takes white space of any length
        if len(text) > 1_000_000 or any(token in text for token in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


_loaded: dict[int, ByteTokenizer] = {}


def cut_points(rest: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a rest cut at powers of two, longest first."""
    pieces, start = [], 0
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            pieces.append((start, 1 << bit))
            start += 1 << bit
    return pieces


def token_pieces(docs: DataFrame, vocabulary: str, length: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its tokens with a closing id 0, and checksums of every piece it may be cut into.

    ``rank`` numbers the documents with equal ``rest`` within the task ``part``, and
    ``full_before`` counts the task's full pieces up to the document.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    key = hash(vocabulary)

    def each(batches):
        if key not in _loaded:
            _loaded[key] = ByteTokenizer(definition.value)
        part, seen, filled = TaskContext.get().partitionId(), Counter(), 0
        for batch in batches:
            data, at = utf8(batch.column(1))
            tokens, rests, ranks, full, before, whole, cut = [], [], [], [], [], [], []
            for a, b in zip(at[:-1], at[1:]):
                ids = np.append(_loaded[key].encode(data[a:b].tobytes().decode()), np.uint32(0)).astype("<u4")
                rest = len(ids) % length
                tail = ids[len(ids) - rest:]
                tokens.append(len(ids))
                rests.append(rest)
                ranks.append(seen[rest])
                seen[rest] += 1
                before.append(filled)
                filled += len(ids) // length
                full.append([zlib.crc32(ids[k: k + length]) for k in range(0, len(ids) - rest, length)])
                whole.append(zlib.crc32(tail))
                cut.append([zlib.crc32(tail[s: s + n]) for s, n in cut_points(rest)])
            yield to_record_batch({
                "id": batch.column(0), "tokens": pa.array(tokens, pa.int64()), "rest": pa.array(rests, pa.int32()),
                "part": pa.array([part] * len(tokens), pa.int32()), "rank": pa.array(ranks, pa.int64()),
                "full": pa.array(full, pa.list_(pa.int64())), "full_before": pa.array(before, pa.int64()),
                "whole": pa.array(whole, pa.int64()), "cut": pa.array(cut, pa.list_(pa.int64()))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, f"id {docs.schema[id_col].dataType.simpleString()}, tokens bigint, rest int, part int, rank bigint, "
                           "full array<bigint>, full_before bigint, whole bigint, cut array<bigint>")


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable set of lengths within ``capacity``, as a count per length."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = int(np.searchsorted(lengths, room, "right"))
        totals = value[room - lengths[:fits]] + prices[:fits]
        best = int(np.argmax(totals))
        if totals[best] > value[room - 1]:
            value[room], choice[room] = totals[best], best
        else:
            value[room] = value[room - 1]
    counts, room = np.zeros(len(lengths), int), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return value[capacity], counts


def solve_patterns(histogram: dict[int, int], capacity: int, gap: float = 0.01, columns_at_most: int = 500) -> list[tuple[np.ndarray, float]]:
    """Patterns (a count per sorted length) and how often the linear program uses each.

    Revised simplex with columns generated by ``best_pattern``, started from
    pairs of lengths that fill a sequence. A pattern worth ``v`` at the current
    prices proves that no solution beats ``1 / v`` of the current number of
    sequences, so the search ends once ``v`` is within ``gap`` of 1. After
    ``columns_at_most`` columns it ends too: the solution is then feasible, if
    not the best, and ``fill_exactly`` takes up what it leaves.
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[int(n)] for n in lengths], float)
    columns = np.diag(capacity // lengths).astype(int)
    place = {int(n): k for k, n in enumerate(lengths)}
    for low, n in enumerate(lengths[lengths < capacity / 2]):
        if (high := place.get(capacity - int(n))) is not None:  # the pair replaces the rarer length's own column
            rare = low if demand[low] < demand[high] else high
            columns[[low, high], rare] = 1
    inverse = np.linalg.inv(columns)
    used = inverse @ demand
    for _ in range(columns_at_most):
        value, pattern = best_pattern(inverse.sum(axis=0), lengths, capacity)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        step = steps[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = pattern
    return [(columns[:, k], used[k]) for k in range(len(lengths))]


def fill_exactly(left: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray | None:
    """A set of the ``left`` rests that adds up to ``capacity``, in few and long rests, or None."""
    order = range(len(lengths) - 1, -1, -1)
    full = (1 << (capacity + 1)) - 1
    reach = [1]  # after each length, bit s is set if the rests so far can add up to s
    for k in order:
        sums, step = reach[-1], 1
        count = min(int(left[k]), capacity // int(lengths[k]))
        while count > 0:  # doubling steps cover every number of copies
            take = min(step, count)
            sums |= sums << (take * int(lengths[k])) & full
            count -= take
            step *= 2
        reach.append(sums)
    if not reach[-1] >> capacity & 1:
        return None
    counts, room = np.zeros(len(lengths), int), capacity
    for k, before in zip(reversed(order), reversed(reach[:-1])):
        while not before >> room & 1:
            counts[k] += 1
            room -= int(lengths[k])
    return counts


def plan_sequences(histogram: dict[int, int], capacity: int) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Full patterns with the number of sequences for each, and how many rests of each length they use."""
    if not histogram:
        return [], {}
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[int(n)] for n in lengths])
    plan = []

    def use(pattern, times):
        nonlocal left
        plan.append(({int(n): int(c) for n, c in zip(lengths, pattern) if c}, times))
        left = left - pattern * times

    for pattern, times in solve_patterns(histogram, capacity):
        if lengths @ pattern == capacity and (times := min(int(times + 1e-6), int(np.min((left // np.maximum(pattern, 1))[pattern > 0])))):
            use(pattern, times)
    while (pattern := fill_exactly(left, lengths, capacity)) is not None:
        use(pattern, int(np.min((left // np.maximum(pattern, 1))[pattern > 0])))
    return plan, {int(n): histogram[int(n)] - int(k) for n, k in zip(lengths, left)}


class Layout:
    """Where each piece goes, as a function of its document's rank among the documents with the same rest."""

    def __init__(self, histogram: dict[int, int], length: int):
        plan, self.used = plan_sequences(histogram, length)
        self.length = length
        # per rest: first rank, sequence, offset and copies per sequence of each pattern that takes it
        self.slots: dict[int, list[tuple[int, int, int, int]]] = {rest: [] for rest in histogram}
        taken, sequence = Counter(), 0
        for pattern, times in plan:
            offset = 0
            for rest, copies in pattern.items():
                self.slots[rest].append((taken[rest], sequence, offset, copies))
                taken[rest] += copies * times
                offset += copies * rest
            sequence += times
        # Rests without a pattern are cut, and their pieces laid end to end, the
        # longest first: each then starts at a multiple of its own length and
        # never crosses the end of a sequence.
        self.cut_from = sequence
        self.cuts: dict[int, dict[int, int]] = {rest: {} for rest in histogram}
        cut = [(size, rest, start) for rest, n in histogram.items() if n > self.used[rest] for start, size in cut_points(rest)]
        self.cut_tokens = 0
        for size, rest, start in sorted(cut, reverse=True):
            self.cuts[rest][start] = self.cut_tokens
            self.cut_tokens += size * (histogram[rest] - self.used[rest])

    def pieces(self, row: dict):
        """Start, length, checksum, document's tokens, sequence and offset of each piece of a document."""
        length, tokens, rest = self.length, row["tokens"], row["rest"]
        for k, crc in enumerate(row["full"]):
            # odd numbers for the sequences that one document fills, even ones for the rest
            yield k * length, length, crc, tokens, 2 * ((row["part"] << 40) + row["full_before"] + k) + 1, 0
        if not rest:
            return
        start, rank = tokens - rest, row["first"] + row["rank"]
        if rank < self.used[rest]:
            first, sequence, offset, copies = self.slots[rest][bisect_right(self.slots[rest], rank, key=lambda slot: slot[0]) - 1]
            sequence += (rank - first) // copies
            yield start, rest, row["whole"], tokens, 2 * sequence, offset + (rank - first) % copies * rest
            return
        for (cut, size), crc in zip(cut_points(rest), row["cut"]):
            at = self.cuts[rest][cut] + (rank - self.used[rest]) * size
            sequence, offset = self.cut_from + at // length, at % length
            if at >= self.cut_tokens // length * length:  # the last, short sequence ends up as powers of two
                part, first = max((k, first) for k, (first, _) in enumerate(cut_points(self.cut_tokens % length)) if first <= offset)
                sequence, offset = sequence + part, offset - first
            yield start + cut, size, crc, tokens, 2 * sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents laid out in sequences of ``length`` tokens (a power of two) without padding.

    Columns: ``id_col``, ``start`` (of the piece in its document), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``. A document's ids
    end with id 0; a null text is empty and has only that id. Each id lies in
    exactly one piece. All sequences are full, but for at most one of each
    smaller power of two. Repeated rows are packed like any other, and an empty
    table gives no pieces.

    Only the histogram of rest lengths, at most ``length - 1`` numbers, reaches
    the driver. Every place follows from a document's rank within its length.
    """
    pieces = stored(token_pieces(docs, vocabulary, length, id_col, text_col), "token-pieces")
    by_task = stored(pieces.filter("rest > 0").groupBy("rest", "part").agg(F.count("*").alias("n")), "rests-by-task")
    histogram = {r.rest: r.n for r in by_task.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    layout = Layout(histogram, length)

    def place(batches):
        for batch in batches:
            rows = [(row["id"], *piece) for row in batch.to_pylist() for piece in layout.pieces(row)]
            columns = list(zip(*rows)) or [[]] * 7
            yield to_record_batch({"id": pa.array(columns[0], batch.schema.field("id").type)} | {
                str(k): pa.array(column, pa.int64()) for k, column in enumerate(columns[1:])})

    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("rest", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    id_type = docs.schema[id_col].dataType.simpleString()
    placed = pieces.join(firsts, ["rest", "part"], "left").mapInArrow(
        place, f"id {id_type}, start bigint, length bigint, crc bigint, tokens bigint, sequence bigint, offset bigint")
    return placed.select(F.col("id").alias(id_col), "start", "length", F.col("crc").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
                         F.col("sequence").alias("sequence_id"), "offset")
