"""Near-duplicate passages against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from ridetime.llm.substring_dedup import compact_windows, repeated_passages, similar_passages


def _words(pick: random.Random, count: int) -> list[str]:
    return [f"w{pick.randrange(10**6)}" for _ in range(count)]


def test_compact_windows_hold_every_run_once():
    """Each run of five places or more lies in exactly one window, that of its first smallest place."""
    pick = np.random.default_rng(1)
    for _ in range(100):
        order = pick.integers(1, 9, 60).astype(np.uint64)
        order[[0, 20, 21, 59]] = 0
        expected = [(i, j, i + int(order[i: j + 1].argmin())) for i in range(60) for j in range(i + 4, 60) if order[i: j + 1].all()]
        got = [(i, j, centre) for centre, first, last in zip(*(v.tolist() for v in compact_windows(order, 5)))
               for i in range(first, centre + 1) for j in range(max(centre, i + 4), last + 1)]
        assert sorted(got) == expected


def test_similar_passages_reach_as_far_as_brute_force():
    """Places replaced at random: the passages found cover exactly the runs that are similar enough."""
    pick = np.random.default_rng(2)
    for _ in range(60):
        a = pick.integers(0, 2**63, 90).astype(np.uint64)
        b = np.where(pick.random(90) < pick.choice([0.05, 0.15, 0.4]), pick.integers(0, 2**63, 90).astype(np.uint64), a)
        same, expected = a == b, set()
        for i in range(65):
            for j in range(i + 25, 90):
                shared, size = np.flatnonzero(same[i: j + 1]) + i, j - i + 1
                if len(shared) >= 0.8 * (2 * size - len(shared)):
                    expected |= set(range(shared[0], shared[-1] + 1))
        got = similar_passages(a, b, 0.8, 26)
        assert {k for first, last, *_ in got for k in range(first, last + 1)} == expected
        assert all((first, last) == (other_first, other_last) for first, last, other_first, other_last in got)


@pytest.fixture(scope="module")
def variants():
    """200 documents with one template of 68 words, three of them changed in each."""
    pick = random.Random(3)
    template, found = _words(pick, 68), []
    for _ in range(200):
        copy = list(template)
        for at in pick.sample(range(68), 3):
            copy[at] = _words(pick, 1)[0]
        found.append(copy)
    return found


def test_variants_of_a_template_are_linked(spark, variants):
    """Every document with a similar passage is found, and similar ones share a passage."""
    pick = random.Random(4)
    rows = [(k, " ".join(_words(pick, k % 50) + copy + _words(pick, 40))) for k, copy in enumerate(variants)]
    rows += [(1000 + k, " ".join(_words(pick, 150))) for k in range(50)]
    passages = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect():
        passages[r.doc_id].add(r.passage_id)
    shingles = np.array([[hash(tuple(copy[k: k + 5])) for k in range(64)] for copy in variants])
    same = np.cumsum(np.pad(shingles[:, None] == shingles[None], ((0, 0), (0, 0), (1, 0))), axis=2)
    similar = np.zeros((200, 200), bool)
    for size in range(26, 65):
        shared = same[:, :, size:] - same[:, :, :-size]
        similar |= (shared >= 0.8 * (2 * size - shared)).any(axis=2)
    pairs = [(a, b) for a, b in np.argwhere(similar).tolist() if a < b]
    assert len(pairs) > 1000
    assert set(passages) == {k for pair in pairs for k in pair}
    assert sum(bool(passages[a] & passages[b]) for a, b in pairs) >= 0.99 * len(pairs)
