"""Hashed word and character features of whole texts, and bounded samples of labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import mix64, row_slices, to_record_batch, utf8
from ridetime.llm.rolling import Fingerprints

SLICE_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
REPEAT = np.uint64(0xA5A5A5A5)


@dataclass
class Words:
    """The lower-cased words of several texts: their bytes, and per word its row, start, stop and hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    prints: Fingerprints

    @staticmethod
    def of(data: np.ndarray, at: np.ndarray) -> Words:
        """``at`` holds the texts' offsets in ``data``."""
        joined = b"\n" + b"\n".join(data[a:b].tobytes() for a, b in zip(at[:-1], at[1:])).lower() + b"\n"
        data = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data])) + 1
        start, stop = edges[::2], edges[1::2]
        row = np.searchsorted(at[1:] - at[0] + np.arange(1, len(at)), start, "right")
        prints = Fingerprints(data)
        return Words(data, row, start, stop, prints.ranges(start, stop), prints)


def subword_features(words: Words, buckets: int):
    """Pairs of (row, bucket) arrays: words, word pairs, and character 3- to 5-grams with the blanks around a word.

    A word that repeats the one before gives the same pair whatever the word,
    so that stuttering texts look alike.
    """
    size = np.uint64(buckets)
    yield words.row, (words.hash % size).astype(np.int64)
    same_row = words.row[1:] == words.row[:-1]
    pair = np.where(words.hash[1:] == words.hash[:-1], REPEAT, words.hash[:-1] * np.uint64(3) + words.hash[1:])
    yield words.row[1:][same_row], (mix64(pair)[same_row] % size).astype(np.int64)
    letters = words.stop - words.start
    at = np.arange(int(letters.sum())) + np.repeat(words.start - np.cumsum(letters) + letters, letters)
    row, left = np.repeat(words.row, letters), np.repeat(words.stop, letters) - at  # bytes up to the word's end
    code = words.data.astype(np.uint64)
    for n in (3, 4, 5):
        # from the blank before each letter on, as far as the blank after the word
        fits = left + 2 >= n
        begin, gram = at[fits] - 1, np.zeros(int(fits.sum()), np.uint64)
        for k in range(n):
            gram |= code[begin + k] << np.uint64(8 * k)
        yield row[fits], (mix64(gram + np.uint64(n)) % size).astype(np.int64)


def labelled_features(docs: DataFrame, labels: DataFrame, features, rows: int, id_col: str = "doc_id", text_col: str = "text"):
    """At most ``rows`` labelled documents as (label, feature ids, counts), to fit a model on the driver.

    ``labels`` has ``id_col`` and ``label``. Which rows are taken depends on a
    hash of the id only. The texts are read whole, and turned into features in
    tasks by ``features(words)``.
    """
    sample = labels.filter(F.col("label").isNotNull()).dropDuplicates([id_col]).orderBy(F.xxhash64(id_col)).limit(rows)
    chosen = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select("label", "text")

    def each(batches):
        for batch in batches:
            data, at = utf8(batch.column(1))
            for k in range(len(at) - 1):
                found = np.concatenate([f for _, f in features(Words.of(data, at[k: k + 2]))])
                ids, counts = np.unique(found, return_counts=True)
                yield to_record_batch({"label": batch.column(0)[k: k + 1].cast(pa.int32()), "ids": pa.array([ids.astype(np.int32).tobytes()], pa.binary()),
                                       "counts": pa.array([counts.astype(np.int32).tobytes()], pa.binary())})

    found = chosen.mapInArrow(each, "label int, ids binary, counts binary").collect()
    return sorted(((r.label, np.frombuffer(r.ids, np.int32), np.frombuffer(r.counts, np.int32)) for r in found),
                  key=lambda x: (x[0], x[1].tobytes(), x[2].tobytes()))


def score_texts(docs: DataFrame, id_col: str, text_col: str, score, schema: str) -> DataFrame:
    """``id_col`` and the columns of ``schema``, which ``score(words, rows)`` gives as arrays for ``rows`` texts at a time."""

    def each(batches):
        for batch in batches:
            data, at = utf8(batch.column(1))
            for first, last in row_slices(at, SLICE_BYTES):
                columns = score(Words.of(data, at[first: last + 1]), last - first)
                yield to_record_batch({"id": batch.column(0)[first:last]} | {str(k): c for k, c in enumerate(columns)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(each, f"id {docs.schema[id_col].dataType.simpleString()}, {schema}")
    return scored.withColumnRenamed("id", id_col)
