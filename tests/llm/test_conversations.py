"""Sharding, the prefix trie and the repair of conversations against brute force, on odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridetime.llm import prefix_trie as trie_module
from ridetime.llm.prefix_trie import perfect_slots, prefix_trie, verified_slots
from ridetime.llm.sharding import deal_to_shards, shard_of, write_shards
from ridetime.llm.structure_repair import repair_plan, repair_plans, repaired_turns, text_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id bigint, a string, audit string"  # the last three clash with inner names


def _turns(seed: int, conversations: int) -> list[tuple]:
    """Invented chat turns with few different texts, so that prefixes are shared; some numbers, roles and texts are null."""
    pick = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(pick.choice([1, 2, 3, 4, 6, 40])):
            text = pick.choice(["Yes.", "No?", "so so", "", " \n", None, "Why not try it!"]) if turn % 3 else "Hello there."
            rows.append((conv, None if pick.random() < 0.02 else turn, pick.choice(["user", "assistant", "assistant", "system", "tool", None]), text, 5, "x", "KD"))
    return rows


@pytest.fixture(scope="module")
def turns(spark):
    rows = _turns(3, 120)
    return spark.createDataFrame([*rows, rows[0], (None, 1, "user", "nobody's", 5, "x", "")], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_and_slots(spark, empty):
    rows = [(k if k % 9 else None, None, 1, "x") for k in range(3000)] + [(7, "copy", 1, "x")] * 500
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot int, shard string").repartition(7)
    dealt = deal_to_shards(docs, [1] * 5).collect()
    held = defaultdict(list)
    for r in dealt:
        held[r.shard].append(r.slot)
    assert Counter(r.doc.doc_id for r in dealt) == Counter(i for i, *_ in rows)
    assert set(held) == set(range(5)) and all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    assert len({r.shard for r in dealt if r.doc.doc_id is None}) == len({r.shard for r in dealt if r.doc.doc_id == 7}) == 1
    assert deal_to_shards(empty, [1, 1], "conv_id").count() == 0


def test_few_records_move_and_weights_count(spark):
    keys = spark.range(40000)
    shards = keys.select(*[shard_of(keys.id, w).alias(n) for n, w in {"four": [1] * 4, "five": [1] * 5, "uneven": [1, 3, 0, 4]}.items()]).toPandas()
    moved = shards[shards.four != shards.five]
    assert (moved.five == 4).all() and abs(len(moved) / 40000 - 1 / 5) < 0.01
    assert np.allclose(shards.uneven.value_counts(normalize=True).reindex(range(4), fill_value=0), [1 / 8, 3 / 8, 0, 4 / 8], atol=0.01)


def test_shard_files_hold_consecutive_slots(spark, tmp_path):
    docs = spark.range(1000).withColumnRenamed("id", "doc_id")
    write_shards(deal_to_shards(docs, [1, 2]), str(tmp_path / "shards"), file_rows=100)
    for shard in (0, 1):
        files = [spark.read.parquet(str(f)).toPandas() for f in (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")]
        assert all(f.slot.tolist() == list(range(f.slot[0], f.slot[0] + len(f))) and len(f) <= 100 for f in files)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1000


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node from its definition."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, below = Counter(p[:-1] for p in members if p), defaultdict(list)
    for p in members:
        for depth in range(len(p) + 1):
            below[p[:depth]].append(p)
    out = set()
    for p, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode().split()) for q in below[p] if q)
        out.add((convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), children[p], sum(not children[q] for q in below[p]), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("piece", [10, 1 << 19])
def test_prefix_trie(spark, turns, empty, piece, monkeypatch):
    """Pieces of any size, also smaller than one conversation, give the same nodes."""
    rows, held = [r for r in turns.collect() if r.conv_id is not None], defaultdict(list)
    common = [(200 + k, n, "user", text, 5, "x", "") for k in range(300) for n, text in enumerate(["Hello there.", "one two"])]
    for r in [*rows, *common]:
        held[r[0]].append((r[1], r[2] or "", r[3] or ""))
    # turns with one number come in a fixed but arbitrary order, so number them anew
    again = [(conv, n, *turn[1:], 5, "x", "") for conv, found in held.items() for n, turn in enumerate(sorted(found, key=lambda t: (t[0] is not None, t)))]
    by_hand = {conv: [] for conv in (900, 901)}
    for conv, _, role, text, *_ in again:
        by_hand.setdefault(conv, []).append((role, text))
    monkeypatch.setattr(trie_module, "PIECE_TURNS", piece)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if piece == 10 else 10000)
    try:
        more = spark.createDataFrame([(900,), (901,), (5,)], "conv_id bigint")
        got = prefix_trie(spark.createDataFrame(again, SCHEMA).repartition(3), conversations=more).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == trie_by_hand(by_hand)
    assert prefix_trie(empty).count() == 0


def test_trie_takes_null_and_repeated_turns(turns):
    root = prefix_trie(turns).filter("depth = 0").collect()
    assert len(root) == 1 and root[0].n_convs == 120 and root[0].parent_conv_id is None


def test_slots_are_perfect_and_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    slots, count = perfect_slots(np.concatenate([keys, keys[:100]]))
    assert count == len(set(keys.tolist())) and sorted(set(slots.tolist())) == list(range(count)) and (slots[5000:] == slots[:100]).all()
    # digests that differ in their second half only
    slots, count = verified_slots(np.zeros(500, np.uint64), np.arange(500, dtype=np.uint64))
    assert count == 500 == len(set(slots.tolist()))


def plan_by_hand(rows: str) -> tuple[int, str]:
    """The least (cost, letters) over all edits, from the last row back."""
    role = {0: "su", 1: "u", 2: "a", 3: "u"}
    after = {"s": 1, "u": 2, "a": 3}
    best = {0: (0, ""), 1: (6, "II"), 2: (3, "I"), 3: (0, "")}
    for symbol in reversed(rows):
        now = {}
        for state in range(4):
            made_up = 3 if state == 2 else 2
            options = [(4 + best[state][0], "D" + best[state][1])]
            if symbol != "x":
                extra = 3 * symbol.isupper()
                options.append((3 + extra + best[made_up][0], "R" + best[made_up][1]))
                if symbol.lower() in role[state]:
                    cost, letters = best[after[symbol.lower()]]
                    options.append((extra + cost, "K" + letters))
            now[state] = min(options)
        for _ in range(3):  # insertions stay at the row
            now = {state: min(now[state], (3 + now[3 if state == 2 else 2][0], "I" + now[3 if state == 2 else 2][1])) for state in range(4)}
        best = now
    return best[0]


def test_cheapest_edits():
    pick = random.Random(5)
    assert repair_plan("") == (0, "") and repair_plan("sua") == (0, "KKK") and repair_plan("x") == (4, "D")
    for k in range(3000):
        rows = "".join(pick.choices("suaoSUAOx", [1, 9, 9, 1, 1, 2, 2, 1, 2], k=pick.choice([1, 2, 5, 8, 32, 33, 150])))
        assert repair_plan(rows) == plan_by_hand(rows), rows


def test_repaired_conversations(turns, empty):
    plans = repair_plans(turns)
    found, repaired = {r.id: r for r in plans.collect()}, defaultdict(list)
    for r in repaired_turns(turns, plans).collect():
        repaired[r.id].append(r)
    assert set(found) == set(range(120))
    rows = defaultdict(list)
    for r in turns.filter("conv_id is not null").collect():
        rows[r.conv_id].append(r)
    for conv, plan in found.items():
        left = repaired[conv]
        roles = [r.role for r in left]
        assert [r.position for r in left] == list(range(len(left)))
        assert len(left) % 2 == (roles[:1] == ["system"]) and roles[-2 * (len(left) // 2):] == ["user", "assistant"] * (len(left) // 2)
        assert Counter(plan.audit)["K"] + Counter(plan.audit)["R"] + Counter(plan.audit)["D"] == len(rows[conv])
        blank = sum(not (r.text or "").split() for r in rows[conv])
        kept = {(r.role or " ", r.text) for r in rows[conv] if (r.text or "").split()}
        assert plan.blank == blank and plan.duplicate == len(rows[conv]) - blank - len(kept)
        assert plan.truncated == sum(t.rstrip()[-1] not in ".!?" for _, t in kept)
        numbers = {r.turn for r in rows[conv]} - {None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    digests = {r.id: r.sha256 for r in text_digests(repaired_turns(turns, plans)).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest() for conv, left in repaired.items() if left}
    none = repair_plans(empty)
    assert none.count() == repaired_turns(empty, none).count() == text_digests(repaired_turns(empty, none)).count() == 0
