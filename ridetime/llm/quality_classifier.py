"""Text quality from supervised subword embeddings.

Words, word pairs and character n-grams are hashed to learned vectors. A
document is the average of its vectors, and a softmax layer turns that into the
probability of good quality. Vectors and layer are fitted together by
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ridetime.llm.features import labelled_features, score_texts, subword_features
from ridetime.session import ship_package

BUCKETS = 1 << 17


def fit_embeddings(sample, buckets: int, dimensions: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1):
    """Vectors (buckets, dimensions), and weights (dimensions, 2) and biases of the softmax layer.

    ``sample`` lists (label, feature ids, counts); without any, every text
    scores one half.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (buckets, dimensions)).astype(np.float32)
    weights, biases = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(sample)
    order = np.concatenate([random.permutation(len(sample)) for _ in range(epochs)]) if len(sample) else []
    for step, k in enumerate(order):
        label, ids, counts = sample[k]
        if not len(ids):
            continue
        speed = np.float32(rate * (1 - step / steps))
        share = (counts / counts.sum()).astype(np.float32)
        average = share @ vectors[ids]
        scores = np.exp(average @ weights + biases)
        error = scores / scores.sum()
        error[label] -= 1
        back = weights @ error
        weights -= speed * np.outer(average, error)
        biases -= speed * np.float32(0.1) * error
        # the average dilutes each vector's gradient; frequent features still move the most
        vectors[ids] -= speed * np.sqrt(share)[:, None] * back
    return vectors, weights, biases


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample_rows: int = 3000, threshold: float = 0.3) -> DataFrame:
    """``id_col``, ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on) for every document.

    ``labels`` has ``id_col`` and ``label`` (0 or 1); at most ``sample_rows`` of
    them are learned from. Only the text enters a score. Null and empty texts
    have no features and get the score of the bias alone.
    """
    ship_package(docs.sparkSession)
    sample = labelled_features(docs, labels, lambda words: subword_features(words, BUCKETS), sample_rows, id_col, text_col)
    vectors, weights, biases = fit_embeddings(sample, BUCKETS)
    # averaging and the layer before the softmax are linear: one number per feature says it all
    value = docs.sparkSession.sparkContext.broadcast((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float64))
    bias = float(biases[1] - biases[0])

    def score(words, rows):
        total, count = np.zeros(rows), np.zeros(rows)
        for row, feature in subword_features(words, BUCKETS):
            total += np.bincount(row, value.value[feature], rows)
            count += np.bincount(row, minlength=rows)
        scores = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))
        return scores, (scores >= threshold).astype(np.int32)

    return score_texts(docs, id_col, text_col, score, "score double, predicted int")
