"""Feature encoders as Column expressions with fitted literals.

* standardize: (x - mean) / max(sqrt(variance), 1e-7); a constant column gives 0
* index_lookup: value -> 1..V in vocabulary order, anything else (null included) -> 0
* one_hot: indicator array of width V + 1, slot 0 for unknown values

Population variance is used for scaling and vocabularies keep numeric order
with unknown at slot 0, which is why the MLlib scaler and indexer stages
(sample deviation, frequency order, unknown last) are not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STD = 1e-7


def standardize(c: Column | str, mean: float, variance: float) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if variance is None or variance <= 0:
        return F.when(c.isNotNull(), F.lit(0.0))
    std = max(variance ** 0.5, MIN_STD)
    return (c.cast("double") - F.lit(float(mean))) / F.lit(std)


def index_lookup(c: Column | str, vocabulary: Sequence) -> Column:
    """1-based position of the value in ``vocabulary``; 0 when absent or null."""
    c = F.col(c) if isinstance(c, str) else c
    if not vocabulary:
        return F.lit(0)
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    return F.coalesce(F.array_position(vocab, c), F.lit(0)).cast("int")


def vocabulary(feature_stats: dict) -> list:
    """The integer or string vocabulary among a categorical feature's statistics."""
    return feature_stats["int_vocabulary"] or feature_stats["str_vocabulary"] or []


def category_index(name: str, feature_stats: dict) -> Column:
    """Index of a categorical feature in its vocabulary, integers compared as int and strings as stored."""
    strings = feature_stats["str_vocabulary"] is not None
    return index_lookup(F.col(name).cast("string" if strings else "int"), vocabulary(feature_stats))


def one_hot(index: Column, size: int) -> Column:
    """Indicator vector of width ``size`` (vocabulary size + 1) with a 1 at ``index``."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: (i == index).cast("double"))


def encoded_vector(numeric: Sequence[str], one_hot_features: Sequence[str], stats: dict[str, dict]) -> Column:
    """Standardized numeric features followed by one-hot blocks, as ``array<double>``."""
    parts = [F.array(*[standardize(c, stats[c]["mean"], stats[c]["variance"]) for c in numeric])]
    for c in one_hot_features:
        parts.append(one_hot(category_index(c, stats[c]), len(vocabulary(stats[c])) + 1))
    return F.concat(*parts)
