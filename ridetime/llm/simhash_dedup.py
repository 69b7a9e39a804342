"""Near-duplicate detection by SimHash fingerprints with deletion-variant signatures.

To link fingerprints of at most ``d`` differing bits, cut them into
``d // 2 + 1`` segments: one segment then differs in at most one bit. Every
segment is indexed once per bit with that bit left out, so such a pair shares a
signature whichever bit differs. Fingerprints that share one are compared in
full. Where very many do, the bits outside the segment are cut and indexed in the
same way once more, so comparisons don't grow with the square of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import stored, to_record_batch, utf8
from ridetime.llm.graph import components
from ridetime.session import broadcast_if_small, ship_package

BITS = 64
SEED = 42
CROWDED = 4096  # fingerprints with one signature


def simhash(text: bytes, words: int) -> int:
    """Fingerprint over the shingles of ``words`` words, repeats included; zero without a word.

    A bit is set when it is set in over half of the shingles' XXH64 hashes.
    """
    tokens = text.lower().split()  # on bytes, both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    width = min(words, len(tokens))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(tokens) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65536):
        block = hashes[k: k + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Columns ``id`` and ``fp``, the fingerprint as a signed long."""

    def each(batches):
        for batch in batches:
            data, at = utf8(batch.column(1))
            found = np.array([simhash(data[a:b].tobytes(), words) for a, b in zip(at[:-1], at[1:])], np.uint64)
            yield to_record_batch({"id": batch.column(0), "fp": found.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, f"id {docs.schema[id_col].dataType.simpleString()}, fp bigint")


def _without_bit(bits: int, left_out: int) -> Column:
    """A mask of the lowest ``bits`` bits but one, as a signed long."""
    mask = (1 << bits) - 1 & ~(1 << left_out)
    return F.lit(mask - (mask >> 63 << 64))


def _variants(value: Column, bits: int, max_distance: int) -> list[Column]:
    """One key per bit of the lowest ``bits`` of ``value``: the other bits of its segment, then its number in six bits."""
    count = max_distance // 2 + 1
    cuts = [round(k * bits / count) for k in range(count + 1)]
    keys = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        segments = [F.shiftrightunsigned(value, low).bitwiseAND(_without_bit(high - low, k)) for k in range(high - low)]
        keys += [F.xxhash64(segment, F.lit(low + k)) if high - low > 56 else F.shiftleft(segment, 6).bitwiseOR(F.lit(low + k))
                 for k, segment in enumerate(segments)]
    return keys


def _signatures(fps: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint under every key that it may share with one at most ``max_distance`` bits away."""
    keyed = fps.select(F.explode(F.array(*_variants(F.col("fp"), BITS, max_distance))).alias("key"), "fp")
    count = max_distance // 2 + 1
    if count == 1:  # the whole fingerprint is one segment, so only close ones share a key
        return keyed
    crowded = stored(keyed.groupBy("key").count().filter(F.col("count") > CROWDED).select("key"), "crowded-keys")
    crowded = broadcast_if_small(crowded)
    finer = F.lit(None)
    for k in range(count):
        # turned so that the segment comes last, the other bits are the lowest ones
        low, high = round(k * BITS / count), round((k + 1) * BITS / count)
        turned = F.shiftrightunsigned("fp", high % BITS).bitwiseOR(F.shiftleft("fp", (BITS - high) % BITS))
        rest = F.array(*[F.xxhash64("key", other) for other in _variants(turned, BITS - high + low, max_distance)])
        finer = F.when(F.col("key").bitwiseAND(F.lit(63)).between(low, high - 1), rest).otherwise(finer)
    again = keyed.join(crowded, "key", "left_semi").select(F.explode(finer).alias("key"), "fp")
    return keyed.join(crowded, "key", "left_anti").unionByName(again)


def _forest(fps: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect a bucket as all its pairs within ``max_distance`` would, one less than its members at most."""
    links, rest = [], fps
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = np.bitwise_count(rest ^ node) <= max_distance
            links += [(node, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _linked(batches, max_distance: int):
    """Compare fingerprints that share a key; rows come sorted by key."""
    held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(keys, fps):
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(starts, append=len(keys))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_distance]
        found = [(a, b) for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for a, b in _forest(fps[s: s + n], max_distance)]
        found = np.array(found, np.uint64).reshape(-1, 2)
        pairs = np.unique(np.concatenate([np.stack([fps[two], fps[two + 1]], axis=1), found]), axis=0)
        return to_record_batch({"a": pairs[:, 0].copy().view(np.int64), "b": pairs[:, 1].copy().view(np.int64)})

    for batch in batches:
        keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
        fps = np.concatenate([held, batch.column("fp").to_numpy().view(np.uint64)])
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
        held_keys, held = keys[last:], fps[last:]
        if last:
            yield links(keys[:last], fps[:last])
    if len(held):
        yield links(held_keys, held)


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, the document's own included. Null and empty
    texts have fingerprint zero and are linked like any other. Copies share a
    fingerprint, so only distinct fingerprints are indexed and compared.
    """
    ship_package(docs.sparkSession)
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    keyed = _signatures(distinct.select("fp"), max_distance).repartition("key").sortWithinPartitions("key")
    roots = components(keyed.mapInArrow(lambda batches: _linked(batches, max_distance), "a bigint, b bigint"))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Stored, so that the join with all documents has plain shuffles, which adaptive execution splits for a hot fingerprint.
    classes = stored(rooted.join(least, "root").select("fp", "component_id"), "fingerprint-classes")
    return prints.join(classes, "fp").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
