"""Statistics jobs against brute-force computations over the stored rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ridetime.operators.features import INT_FEATURES, NUMERIC_FEATURES
from ridetime.plans import features
from ridetime.plans.prepare import prepared_features


def _moments(xs):
    m = sum(xs) / len(xs)
    return m, sum((x - m) ** 2 for x in xs) / len(xs)


def test_feature_stats_and_frequency_vocabulary(spark, small_dir):
    train = [r.asDict() for r in prepared_features(spark, small_dir).where("split = 'train'").collect()]
    stats = {r.feature: r for r in features.generate_feature_stats(spark, small_dir).collect()}
    assert set(stats) == set(NUMERIC_FEATURES) | set(INT_FEATURES)
    for c in NUMERIC_FEATURES:
        m, v = _moments([float(r[c]) for r in train])
        assert stats[c].mean == pytest.approx(m, rel=1e-9) and stats[c].variance == pytest.approx(v, rel=1e-6)
        assert stats[c].int_vocabulary is None and stats[c].str_vocabulary is None
    for c in INT_FEATURES:
        assert stats[c].int_vocabulary == sorted({r[c] for r in train}) and stats[c].mean is None
    vocab = defaultdict(list)
    for r in features.frequency_vocabulary(spark, small_dir).collect():
        vocab[r.feature].append((r.position, r.value, r["count"]))
    for c in INT_FEATURES:
        counts = Counter(r[c] for r in train)
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], -kv[0]))
        assert [(v, n) for _, v, n in sorted(vocab[c])] == expected


def test_monthly_drift(spark, small_dir):
    rows = [r.asDict() for r in prepared_features(spark, small_dir).collect()]
    got = {(r.source_file, r.feature): r for r in features.monthly_feature_drift(spark, small_dir).collect()}
    for c in list(NUMERIC_FEATURES) + ["target"]:
        tm, tv = _moments([float(r[c]) for r in rows if r["split"] == "train"])
        for f in {r["source_file"] for r in rows}:
            xs = [float(r[c]) for r in rows if r["source_file"] == f]
            m, v = _moments(xs)
            g = got[(f, c)]
            assert g.rows == len(xs) and g.mean == pytest.approx(m, rel=1e-9, abs=1e-12)
            assert g.shift == pytest.approx((m - tm) / max(math.sqrt(tv), 1e-7), rel=1e-6, abs=1e-9)
