"""Byte-pair encoding and decoding with a word vocabulary.

A text is normalised and cut into words as the vocabulary file says. Each word
starts as a doubly linked list of symbols; a priority queue yields the adjacent
pair with the lowest merge rank, entries whose symbols have changed since are
skipped, and merging goes on until no pair has a rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetime.llm.common import row_slices, to_record_batch, utf8
from ridetime.session import ship_package

BATCH_BYTES = 4 << 20
# Words whose ids a Python worker remembers; beyond it starts afresh, which costs time only.
REMEMBERED_WORDS = 400_000
GROWING_SCRIPTS = regex.compile(r"[^\x00-\u052F\u2010-\u2027\u20AC]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, all others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe(dict):
    """Encoder and decoder of one vocabulary file; as a dict, it maps words seen so far to their ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocab[a], self.vocab[b]] = rank
            self.merged.append(self.vocab[a + b])
        characters = byte_characters()
        self.symbols = [self.vocab[c] for c in characters]
        self.last_symbols = [self.vocab[c + (model["end_of_word_suffix"] or "")] for c in characters]
        self.byte_of = {c: b for b, c in enumerate(characters)}
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.plain_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.library = Tokenizer.from_str(definition)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent symbols in order of rank, leftmost first among equals."""
        end, ranks = len(ids), self.ranks
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # an entry is a rank and a position in one integer
        queue = [rank << 32 | k for k in range(end - 1) if (rank := ranks.get((ids[k], ids[k + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, k = entry >> 32, entry & 0xFFFFFFFF
            right = after[k]
            if right >= end or ranks.get((ids[k], ids[right])) != rank:
                continue  # stale: one of the two symbols has been merged since
            ids[k], ids[right] = self.merged[rank], -1
            after[k] = right = after[right]
            if right < end:
                before[right] = k
                if (rank := ranks.get((ids[k], ids[right]))) is not None:
                    heapq.heappush(queue, rank << 32 | k)
            left = before[k]
            if left >= 0 and (rank := ranks.get((ids[left], ids[k]))) is not None:
                heapq.heappush(queue, rank << 32 | left)
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = [self.symbols[b] for b in data]
        ids[-1] = self.last_symbols[data[-1]]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = np.array(self.merge(ids), "<u4").tobytes()
        return found

    def words(self, text: str) -> list[str]:
        """The normalised words of ``text``.

        Scripts that still gain letters are left to the tokenizer library, whose
        edition of Unicode decides what a letter is.
        """
        if GROWING_SCRIPTS.search(text):
            cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in cut]
        # lower() treats a capital sigma at a word's end differently from one elsewhere; the vocabulary doesn't
        return self.plain_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.added_pattern and "<" in text and (parts := self.added_pattern.split(text))[1:]:
            return b"".join(self.added[p] if k % 2 else self.encode(p) for k, p in enumerate(parts))
        return b"".join(map(self.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of ``ids``, joined by blanks."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[int, WordBpe] = {}


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of each text and the text they decode to: ``id_col``, ``n_tokens``, ``ids`` and ``decoded``.

    ``vocabulary`` is the path of a vocabulary file that the driver can open;
    ``ids`` are little-endian unsigned 32-bit integers. Null and empty texts
    have no ids and decode to an empty text.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    key = hash(vocabulary)

    def each(batches):
        if key not in _loaded:
            _loaded[key] = WordBpe(definition.value)
        bpe = _loaded[key]
        for batch in batches:
            data, at = utf8(batch.column(1))
            for start, stop in row_slices(at, BATCH_BYTES):
                ids = [bpe.encode(data[a:b].tobytes().decode()) for a, b in zip(at[start:stop], at[start + 1: stop + 1])]
                yield to_record_batch({"id": batch.column(0)[start:stop], "n": pa.array([len(i) // 4 for i in ids], pa.int64()),
                                       "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(bpe.decode, ids), pa.string())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, f"id {docs.schema[id_col].dataType.simpleString()}, n bigint, ids binary, decoded string").select(
        F.col("id").alias(id_col), F.col("n").alias("n_tokens"), "ids", "decoded")
