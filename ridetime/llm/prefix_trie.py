"""A trie over the turns of conversations, to see what a shared prefix would save.

Conversations are sorted by their turns, so that those with a common beginning
are neighbours, and cut into pieces of bounded size. Each piece is a shard with a
node table of its own: a minimal perfect hash gives every distinct prefix a slot
in flat arrays, counts are scattered into them, and sums pass from slot to parent
slot, deepest first. Only prefixes of a piece's first and last conversation can
go on in another piece. These few nodes are merged and accumulated once more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import WHITE_SPACE_PATTERN, mix64, stored, to_record_batch
from ridetime.session import broadcast_if_small, ship_package

PIECE_TURNS = 1 << 19
STEP = 0x9E3779B97F4A7C15
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends binary, first_end bigint, words bigint, a bigint, b bigint, up_a bigint, up_b bigint")


def perfect_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot per key, equal for equal keys only, and their number: slots run from 0 without gaps.

    Keys that share a place with another key move on to the next, smaller level.
    """
    slots, left, used, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0, 0
    while len(left):
        now, size = keys[left], 2 * len(left) + level
        place = (mix64(now + np.uint64(level * STEP % 2**64)) % np.uint64(size)).astype(np.int64)
        owner, single = np.zeros(size, np.uint64), np.zeros(size, bool)
        owner[place], single[place] = now, True
        single[place[owner[place] != now]] = False
        number, won = used + np.cumsum(single) - 1, single[place]
        slots[left[won]] = number[place[won]]
        used, left, level = used + int(single.sum()), left[~won], level + 1
    return slots, used


def verified_slots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """Slots of 128-bit digests, hashed anew until no slot holds two of them."""
    seed = 0
    while True:
        slots, count = perfect_slots(mix64(a ^ mix64(b + np.uint64(seed))))
        held = np.zeros((2, count), np.uint64)
        held[:, slots] = a, b
        if (held[0][slots] == a).all() and (held[1][slots] == b).all():
            return slots, count
        seed += 1


def _accumulate(depth: np.ndarray, parent: np.ndarray, settled: np.ndarray, *sums: np.ndarray) -> None:
    """Add the sums of each settled slot to its parent's, deepest slots first; ``parent`` is -1 for the root."""
    order = np.flatnonzero(settled & (parent >= 0))
    order = order[np.argsort(-depth[order], kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        for values in sums:
            np.add.at(values, parent[level], values[level])


def _digests(a: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Digest of every prefix; a conversation's entries start with that of the empty prefix."""
    out = np.zeros(len(a), np.uint64)
    rows = np.flatnonzero(sizes > 1)
    depth = 1
    while len(rows):
        place = at[rows] + depth
        out[place] = mix64(out[place - 1] * np.uint64(STEP) + a[place] + np.uint64(1))
        depth += 1
        rows = rows[sizes[rows] > depth]
    return out


def _piece(table: pa.Table) -> pa.RecordBatch:
    """Nodes of one piece of the sorted conversations; those that may go on elsewhere carry their digests and stay open."""
    table = table.combine_chunks()
    conv, lists = table.column("conv_id").to_numpy(), table.column("turns").chunk(0)
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64) + 1
    at = np.cumsum(sizes) - sizes
    turn = np.ones(sizes.sum(), bool)
    turn[at] = False
    raw = {name: np.zeros(len(turn), np.uint64) for name in ("a", "b", "words")}
    for name, values in raw.items():
        values[turn] = lists.flatten().field(name).to_numpy().view(np.uint64)
    a, b = (_digests(raw[name], at, sizes) for name in ("a", "b"))
    slots, count = verified_slots(a, b)

    depth, words, parent, open_ = np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, -1), np.zeros(count, bool)
    depth[slots] = np.arange(len(turn)) - np.repeat(at, sizes)
    words[slots] = raw["words"].view(np.int64)
    parent[slots[turn]] = slots[np.flatnonzero(turn) - 1]
    open_[slots[: sizes[0]]] = open_[slots[at[-1]:]] = True
    members, least = np.bincount(slots, minlength=count), np.full(count, 2**63 - 1)
    np.minimum.at(least, slots, np.repeat(conv, sizes))
    closed = ~open_
    children = np.bincount(parent[closed & (parent >= 0)], minlength=count)
    leaves = (closed & (children == 0)).astype(np.int64)
    saved = np.where(closed, (members - 1) * words, 0)
    _accumulate(depth, parent, closed, leaves, saved)

    # conversations that end at one node follow each other, in the order of their ids
    last = slots[at + sizes - 1]
    start = np.flatnonzero(np.diff(last, prepend=-1))
    names = conv.astype(str).tolist()
    ends, first_end = [b""] * count, np.zeros(count, np.int64)
    for low, high in zip(start.tolist(), [*start[1:].tolist(), len(last)]):
        ends[last[low]] = ",".join(names[low:high]).encode()
        first_end[last[low]] = conv[low]
    ends = [x if o else hashlib.sha256(x).digest() for x, o in zip(ends, open_.tolist())]
    digest_a, digest_b = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    digest_a[slots], digest_b[slots] = a, b
    up_open = (parent >= 0) & open_[parent]

    def only(values, where):
        return pa.array(values.view(np.int64), mask=~where)

    return to_record_batch({"conv_id": least, "depth": depth, "parent_conv_id": only(least[parent], ~up_open & (parent >= 0)), "n_convs": members,
                            "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends": pa.array(ends, pa.binary()), "first_end": first_end,
                            "words": words, "a": only(digest_a, open_), "b": only(digest_b, open_),
                            "up_a": only(digest_a[parent], up_open), "up_b": only(digest_b[parent], up_open)})


def _pieces(batches):
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + len(batch.column("turns").flatten())
        if turns >= PIECE_TURNS:
            yield _piece(pa.Table.from_batches(held))
            held, turns = [], 0
    if held:
        yield _piece(pa.Table.from_batches(held))


def _top(batches):
    """The merged open nodes, which all meet here, with the sums of their subtrees."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    col = {name: table.column(name).to_numpy().copy() for name in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "a", "b")}
    n, below = table.num_rows, col["depth"] > 0
    ups = [table.column(name).fill_null(0).to_numpy() for name in ("up_a", "up_b")]
    slots, count = verified_slots(*(np.concatenate([own, up[below]]).view(np.uint64) for own, up in zip((col["a"], col["b"]), ups)))
    row = np.zeros(count, np.int64)
    row[slots[:n]] = np.arange(n)
    parent = np.full(n, -1)
    parent[below] = row[slots[n:]]
    col["n_children"] += np.bincount(parent[below], minlength=n)
    col["n_leaves"] += col["n_children"] == 0
    col["saved_tokens"] += (col["n_convs"] - 1) * col["words"]
    _accumulate(col["depth"], parent, np.ones(n, bool), col["n_leaves"], col["saved_tokens"])
    yield to_record_batch({**col, "parent_conv_id": pa.array(col["conv_id"][parent], mask=~below)})


def _joined_ends(batches):
    """SHA-256 of each node's ids; their parts come one after another, in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for a, b, ends in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ends"))):
            if (a, b) == now:
                digest.update(b"," + ends)
                continue
            if now:
                done.append((*now, digest.digest()))
            now, digest = (a, b), hashlib.sha256(ends)
        yield to_record_batch({name: pa.array([x[k] for x in done], kind) for k, (name, kind) in enumerate((("a", pa.int64()), ("b", pa.int64()), ("ends", pa.binary())))})
    if now:
        yield to_record_batch({"a": [now[0]], "b": [now[1]], "ends": pa.array([digest.digest()], pa.binary())})


def prefix_trie(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (the root, depth 0) on.

    Columns: ``conv_id`` (the smallest conversation that starts with it),
    ``depth``, ``parent_conv_id`` (of the sequence without its last turn),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need
    not be processed again when every shared turn at or below the node is
    processed once) and ``ends_sha256``, a digest of the comma-joined ids of the
    conversations that end here.

    Turns are equal if role and text are; null counts as empty. Repeated rows are
    turns of their own, and rows with one turn number come in a fixed order. Ids
    are whole numbers; rows without one belong to no conversation.
    ``conversations`` has an id column with conversations that count even if they
    have no turn. Without any conversation the result is empty. A conversation's
    turns travel as 24 bytes each, never as text.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WHITE_SPACE_PATTERN.replace("[", "[^"))).cast("long").alias("words"))
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = paths.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words"))).alias("turns"))
    # the first turn's hash leads the order of the turns, and a number sorts faster than a list
    order = [F.get("turns", F.lit(0))["a"], F.col("turns"), F.col("conv_id")]
    nodes = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pieces, NODE), "trie-pieces")

    open_ = nodes.filter("a is not null")
    firsts = [F.first(c).alias(c) for c in ("depth", "words", "up_a", "up_b")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = open_.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), *firsts, *sums)
    numbers = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "a", "b", "parent_conv_id")
    top = merged.repartition(1).mapInArrow(_top, ", ".join(f"{c} bigint" for c in numbers))
    parts = open_.filter("length(ends) > 0").select("a", "b", "first_end", "ends").repartition("a", "b").sortWithinPartitions("a", "b", "first_end")
    top = stored(top.join(parts.mapInArrow(_joined_ends, "a bigint, b bigint, ends binary"), ["a", "b"], "left"), "trie-top")

    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    digest = F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256")
    above = broadcast_if_small(top.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above")))
    below = nodes.filter("a is null").join(above, ["up_a", "up_b"], "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return below.select(*out, digest).unionByName(top.select(*out, digest))
