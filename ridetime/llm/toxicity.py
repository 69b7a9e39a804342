"""Severity of toxic language by cumulative-link ordinal regression.

One weight per hashed word or word stem, shared by all grades, gives a text's position on a
line; ordered thresholds cut the line into grades. The result is the expected
grade. An L1 penalty keeps the weights of all but telling words at zero.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ridetime.llm.features import labelled_features, score_texts
from ridetime.session import ship_package

BUCKETS = 1 << 18
STEM_BYTES = (5, 6, 7, 8)
GRADES = 4  # none, mild, strong, severe
# Telling words in a toxic text from which it counts as strong and as severe.
STRONG, SEVERE = 4, 8


def word_and_stem_features(words):
    """Pairs of (row, bucket) arrays: each word, and its first bytes where they may be a stem with endings."""
    yield words.row, (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    for length in STEM_BYTES:
        longer = words.stop - words.start > length
        start = words.start[longer]
        yield words.row[longer], (words.prints.ranges(start, start + length) % np.uint64(BUCKETS)).astype(np.int64)


def grade_sample(sample, telling: float = 10.0, least: int = 5) -> np.ndarray:
    """A grade for each labelled document: 0 if not toxic, else 1 to 3 by how many telling words it has.

    A word is telling if toxic documents hold it at least ``telling`` times as
    often as others do, and ``least`` of them do.
    """
    toxic = np.array([label for label, _, _ in sample], bool)
    held = [np.bincount(np.concatenate([ids for label, ids, _ in sample if bool(label) == side] or [np.zeros(0, int)]), minlength=BUCKETS)
            for side in (False, True)]
    tells = (held[1] >= least) & (held[1] / max(1, toxic.sum()) >= telling * (held[0] + 1) / max(1, (~toxic).sum()))
    found = np.array([counts[tells[ids]].sum() for _, ids, counts in sample])
    return np.where(toxic, 1 + (found >= STRONG) + (found >= SEVERE), 0)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(sample, grades: np.ndarray, steps: int = 300, rate: float = 0.3, penalty: float = 3e-4):
    """Word weights and the ``GRADES - 1`` thresholds, by gradient descent with adaptive steps.

    A word counts by the logarithm of one plus its number. With no documents
    all weights are zero and every text is most likely of grade 0.
    """
    weights, cuts = np.zeros(BUCKETS), np.arange(2.0, 2.0 + GRADES - 1)
    if not len(sample):
        return weights, cuts
    document = np.repeat(np.arange(len(sample)), [len(ids) for _, ids, _ in sample])
    ids = np.concatenate([ids for _, ids, _ in sample])
    common = np.bincount(ids, minlength=BUCKETS)[ids] >= 3  # a word of one or two documents says nothing about others
    document, values = document[common], np.log1p(np.concatenate([counts for _, _, counts in sample]))[common]
    used, ids = np.unique(ids[common], return_inverse=True)
    slopes, seen, seen_cuts = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(len(cuts), 1e-8)
    for _ in range(steps):
        place = np.bincount(document, values * slopes[ids], len(sample))
        ends = np.concatenate([[-np.inf], cuts, [np.inf]])
        high, low = _sigmoid(ends[grades + 1] - place), _sigmoid(ends[grades] - place)
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        gradient = np.bincount(ids, values * (up - down)[document], len(used)) / len(sample)
        seen += gradient**2
        pace = rate / np.sqrt(seen)
        slopes -= pace * gradient
        slopes = np.sign(slopes) * np.maximum(np.abs(slopes) - pace * penalty, 0)
        gradient = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(len(cuts))]) / len(sample)
        seen_cuts += gradient**2
        cuts = np.maximum.accumulate(cuts - rate / np.sqrt(seen_cuts) * gradient + 1e-6 * np.arange(len(cuts)))
    weights[used] = slopes
    return weights, cuts


def grade_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 6000,
                   threshold: float = 0.3) -> DataFrame:
    """``id_col``, ``toxic``, ``severity`` (expected grade, 0 to 3) and ``grade`` (the likeliest) for every document.

    ``labels`` has ``id_col`` and ``label`` (1 for toxic); at most
    ``sample_rows`` of them are learned from. ``toxic`` means that a grade above
    0 has a chance of at least ``threshold``. Null and empty texts hold no word and are not toxic.
    """
    ship_package(docs.sparkSession)
    sample = labelled_features(docs, labels, word_and_stem_features, sample_rows, id_col, text_col)
    weights, cuts = fit_ordinal(sample, grade_sample(sample))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(words, rows):
        row, feature = (np.concatenate(x) for x in zip(*word_and_stem_features(words)))
        tells = model.value[feature] != 0
        pairs, counts = np.unique(row[tells] * BUCKETS + feature[tells], return_counts=True)
        place = np.bincount(pairs // BUCKETS, np.log1p(counts) * model.value[pairs % BUCKETS], rows)
        above = _sigmoid(place[:, None] - cuts)
        chances = -np.diff(above, axis=1, prepend=1, append=0)
        return above[:, 0] >= threshold, above.sum(axis=1), chances.argmax(axis=1).astype(np.int32)

    return score_texts(docs, id_col, text_col, score, "toxic boolean, severity double, grade int")
