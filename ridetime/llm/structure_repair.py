"""Cheapest repair of conversations whose turns don't alternate as they should.

A conversation should have the roles ``(system? (user assistant)+)?``. Which rows to
keep, recast or delete, and where to insert a turn, is a shortest path over a
lattice: one node per row and per state of the role pattern, one arc per edit.

Paths are found by the auction algorithm. Every node has a price, at first too
low. A path grows from its start along the cheapest arc, priced ends included.
Where the end's own price proves too low it is raised, and the path retreats by one
node. Once it arrives, the prices say exactly which arcs lie on a cheapest path.
Long conversations are worked off in blocks, last one first, whose first prices
stay as they are for the blocks before.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import WHITE_SPACE, to_record_batch, whole_groups
from ridetime.session import ship_package

KEEP, RECAST, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3  # for each truncated row that stays
BLOCK = 32  # rows
# States of the pattern: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
MADE_UP = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "x"
PLANS_KEPT = 1 << 16
BATCH_CHARS = 1 << 22


def next_made_up(state: int) -> int:
    """The state after a turn with a new role: the one of user and assistant whose turn it is."""
    return ASSISTANT if state == USER else USER


def _arcs(rows: str, node: int) -> list[tuple[str, int, int]]:
    """Edits at a node as (letter, cost, next node), letters ascending."""
    row, state = divmod(node, STATES)
    made_up = next_made_up(state)
    insert = ("I", INSERT, row * STATES + made_up)
    if row == len(rows):
        return [insert]
    after, symbol = node + STATES, rows[row]
    if symbol == MUST_GO:
        return [("D", DELETE, after), insert]
    extra = TRUNCATED if symbol.isupper() else 0
    arcs = [("D", DELETE, after), insert]
    fits = FOLLOWS[state].get(symbol.lower())
    if fits is not None:
        arcs.append(("K", KEEP + extra, after - state + fits))
    return [*arcs, ("R", RECAST + extra, after - state + made_up)]


def _bid(price: list[int], arcs: dict, origin: int, border: int) -> None:
    """Raise prices until a cheapest path leads from ``origin`` to a node from ``border`` on, where prices are final."""
    path = [origin]
    while path[-1] < border:
        node = path[-1]
        best, to = min((cost + price[end], end) for _, cost, end in arcs[node])
        if price[node] == best:
            path.append(to)
        else:
            price[node] = best
            if len(path) > 1:
                path.pop()


def _trace(price: list[int], arcs: dict, node: int, border: int) -> tuple[str, int]:
    """Letters and end of the first path, in the order of letters, over arcs that the prices pay for exactly."""
    path, letters, dead = [node], [], set()
    while path[-1] < border:
        node = path[-1]
        tight = next(((letter, end) for letter, cost, end in arcs[node] if price[node] == cost + price[end] and end not in dead), None)
        if tight:
            letters.append(tight[0])
            path.append(tight[1])
        else:
            dead.add(path.pop())
            letters.pop()
    return "".join(letters), path[-1]


@lru_cache(PLANS_KEPT)
def repair_plan(rows: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones those whose letters sort first.

    ``rows`` has a symbol per row: the role's initial ``s``, ``u`` or ``a``, ``o`` for any
    other role, in upper case for a truncated text; ``x`` for a row that must go. The
    letters are K(eep), R(ecast to user or assistant), D(elete) and I(nsert).
    """
    end = len(rows) * STATES
    # What a conversation may end with costs nothing more; other ends insert what is missing.
    price = [0] * end + [0, 2 * INSERT, INSERT, 0]
    arcs = {}
    blocks = [(low, min(low + BLOCK, len(rows))) for low in range(0, len(rows), BLOCK)]
    for low, high in reversed(blocks):
        border = high * STATES
        first = min(price[border: border + STATES])
        for node in range(low * STATES, border):
            price[node], arcs[node] = first, _arcs(rows, node)
        for state in range(STATES):
            _bid(price, arcs, low * STATES + state, border)
    letters, node = [], START
    for _, high in blocks:
        part, node = _trace(price, arcs, node, high * STATES)
        letters.append(part)
    return price[START], "".join(letters) + "I" * (price[node] // INSERT)


def _plans(batches):
    """One row per conversation; rows come sorted by conversation and turn."""
    for table in whole_groups(batches):
        table = table.combine_chunks()
        ids, initial = table.column("id").to_numpy(), table.column("initial").to_pylist()
        blank, cut = (table.column(name).to_numpy() for name in ("blank", "truncated"))
        text = np.stack([table.column(name).to_numpy() for name in ("a", "b")], axis=1).tolist()
        turn = table.column("turn")
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)).tolist()
        out = []
        for low, high in zip(starts, [*starts[1:], len(ids)]):
            symbols, seen, counts = [], set(), [0, 0, 0]
            for k in range(low, high):
                key = tuple(text[k])
                symbol = initial[k] if initial[k] in ("s", "u", "a") else "o"
                if blank[k] or key in seen:
                    counts[0 if blank[k] else 1] += 1
                    symbol = MUST_GO
                elif cut[k]:
                    counts[2] += 1
                    symbol = symbol.upper()
                symbols.append(symbol)
                seen.add(key)
            illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(initial[low:high], initial[low + 1: high]))
            turns = pc.unique(turn.slice(low, high - low).drop_null()).to_numpy()
            gaps = int(turns.max() - turns.min()) + 1 - len(turns) if len(turns) else 0
            out.append((int(ids[low]), gaps, *counts, illegal, *repair_plan("".join(symbols))))
        yield to_record_batch({name: list(values) for name, values in zip(("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), zip(*out))})


def _rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with what tells their order: turn number, then role and a digest of the text."""
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.filter("id is not null").withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "role", "text")})


ORDER = ["turn", "role", "a", "b"]


def repair_plans(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation, one row per conversation that has a turn.

    Columns: ``id``; ``gaps``, turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated``, rows by their first fault (no text;
    role and text as in an earlier row; no ``.``, ``!`` or ``?`` at the end);
    ``illegal``, neighbouring roles that may not follow each other; ``cost``; and
    ``audit``, one letter per edit (see ``repair_plan``). Blank and duplicate rows
    must go.

    Turns are taken by number, those without one first; repeated numbers come in
    a fixed order. A null role or text counts as one space. Ids are whole numbers;
    rows without one belong to no conversation.
    """
    ship_package(turns.sparkSession)
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    narrow = _rows(turns, id_col, turn_col, role_col, text_col).select(
        "id", "turn", F.substring("role", 1, 1).alias("initial"), "role", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"), "a", "b")
    schema = "id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return narrow.repartition("id").sortWithinPartitions("id", *ORDER).drop("role").mapInArrow(_plans, schema)


def _as_rows(batches):
    """Rows as tuples, and one more that ends the last conversation."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
    yield None, "", None, None


def _edited(rows):
    """Apply each conversation's letters, which come before its turns, to one turn after the other."""
    letters, state, now, position = iter(""), START, None, 0
    for conv, audit, role, text in rows:
        for letter in letters:  # once the turns are through, only insertions are left
            if letter == "D":
                break
            if letter == "K":
                state = FOLLOWS[state][role[0]]
            else:
                state = next_made_up(state)
            yield now, position, role if letter == "K" else MADE_UP[state], "" if letter == "I" else text
            position += 1
            if letter != "I":
                break
        if audit is not None:
            letters, state, now, position = iter(audit), START, conv, 0


def _in_batches(rows, names: dict):
    """Tuples that end with a text as Arrow batches of bounded size."""
    held, size = [], 0
    for row in chain(rows, [None]):
        if row:
            held.append(row)
            size += 64 + len(row[-1])
        if held and (row is None or size > BATCH_CHARS):
            yield to_record_batch({name: pa.array(values, kind) for (name, kind), values in zip(names.items(), zip(*held))})
            held, size = [], 0


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns after the edits of ``plans``, a result of ``repair_plans`` over the same turns.

    Columns: ``id``, ``position`` from 0, ``role``, ``text``. Inserted turns have an
    empty text. The rows of a conversation follow each other in one partition,
    in order. Texts stream through the tasks, however long a conversation is.
    """
    ship_package(turns.sparkSession)
    rows = plans.select("id", "audit").unionByName(_rows(turns, id_col, turn_col, role_col, text_col), allowMissingColumns=True)
    rows = rows.repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), *ORDER).select("id", "audit", "role", "text")
    names = {"id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string()}
    return rows.mapInArrow(lambda batches: _in_batches(_edited(_as_rows(batches)), names), "id bigint, position bigint, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``id`` and ``sha256`` of the newline-joined ``role:text`` of each conversation in a result of ``repaired_turns``."""

    def digests(batches):
        now, digest = None, None
        for conv, position, role, text in _as_rows(batches):
            if position == 0 or conv is None:
                if now is not None:
                    yield now, digest.hexdigest()
                now, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())

    names = {"id": pa.int64(), "sha256": pa.string()}
    return repaired.mapInArrow(lambda batches: _in_batches(digests(batches), names), "id bigint, sha256 string")
