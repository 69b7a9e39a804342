"""Near-duplicate passages, found by compact windows and measured over their whole length.

A *compact window* stands for all runs of shingles that have one smallest hash:
those inside ``[first, last]`` that hold the place ``centre``. Windows are the
nodes of the Cartesian tree over the hashes of a text. Similar passages share a
run of ``RUN`` shingles, in which every hash function has the same smallest value.
So the windows of two functions are joined where they have such a run in common.
A run that holds both centres reaches at least half its spare length to the left
or to the right of them; the words up to there are the two signatures.

Texts with a common signature are compared in turns. In each turn some texts of a
group lead, and all others are compared with them. Whatever a similar passage
explains needs no further turn; what is left over leads later, so that every
passage with a near duplicate is found without comparing all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.bloom import build_filters, contains, filter_bits
from ridetime.llm.common import ascii_lower, mix64, row_slices, stored, to_record_batch, utf8
from ridetime.llm.features import SLICE_BYTES, Words
from ridetime.llm.graph import components
from ridetime.llm.rolling import Fingerprints, sliding_min
from ridetime.session import ship_package

SHINGLE = 5
# Shingles, so 22 words, that passages with a similarity of 0.8 have in common in a row: each word changed, left out or put in
# costs nine shingles or more, for which 36 must be shared, and n such words leave n + 1 runs.
RUN = 18
SEEDS = (np.uint64(0x51ED270B), np.uint64(0xB492B66F))  # of the two hash functions
SHIFT = 24  # words put in or left out between two places of one passage
SLOTS = 4  # by how much the leaders of a group grow from turn to turn
ROUNDING = 1e-6


def _word_codes(batches):
    """Each text as the 32-bit hashes of its words."""
    for batch in batches:
        data, at = utf8(batch.column(1))
        for first, last in row_slices(at, SLICE_BYTES):
            words = Words.of(data, at[first: last + 1])
            codes, ends = (words.hash >> np.uint64(32)).astype(np.uint32), np.searchsorted(words.row, np.arange(last - first + 1))
            yield to_record_batch({"text": batch.column(0)[first:last], "n_words": np.diff(ends),
                                   "codes": pa.array([codes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})


def _shingles(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``SHINGLE`` words from each place on."""
    count, found = max(0, len(codes) - SHINGLE + 1), np.uint64(0)
    for k in range(SHINGLE):
        found = mix64(codes[k: k + count].astype(np.uint64) + found * np.uint64(3))
    return found


def compact_windows(order: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last place of each window of ``width`` places or more; zeros in ``order`` separate texts and stand at both ends.

    Of equal values the first counts as the smallest.
    """
    # a place has a wide enough window if it is the smallest of some ``width`` places: the greatest minimum of those that hold it
    least = sliding_min(np.concatenate([order, np.full(width - 1, 2**64 - 1, np.uint64)]), width)
    greatest = ~sliding_min(~np.concatenate([np.zeros(width - 1, np.uint64), least]), width)
    nodes = np.flatnonzero((greatest == order) | (order == 0))
    value, here = order[nodes], np.arange(len(nodes))
    inner = value > 0
    # the nearest smaller places are nodes as well; pointers skip along those already found
    before, after = here - inner, here + inner
    while (skip := np.flatnonzero(value[before] > value)).size:
        before[skip] = before[before[skip]]
    while (skip := np.flatnonzero((value[after] >= value) & inner)).size:
        after[skip] = after[after[skip]]
    return nodes[inner], nodes[before[inner]] + 1, nodes[after[inner]] - 1


def _signatures(batches, repeated=None):
    """Arrow batch, row in it, place in the text and signature of pairs of windows that have ``RUN`` shingles in common; each signature once per text."""
    for batch in batches:
        _, ends, data = batch.column(1).cast(pa.large_binary()).buffers()
        at = np.frombuffer(ends, np.int64)[batch.column(1).offset:][: batch.num_rows + 1]
        for first, last in row_slices(at, SLICE_BYTES):
            size = (at[first + 1: last + 1] - at[first:last]) // 4
            codes = np.frombuffer(data, np.uint32, int(size.sum()), int(at[first]))
            # shingles that reach into the next text are the borders
            start = np.cumsum(size) - size
            row = np.repeat(np.arange(last - first), size)
            place = np.arange(len(codes)) - start[row]
            whole = place <= size[row] - SHINGLE
            shingles = np.concatenate([_shingles(codes), np.zeros(min(SHINGLE - 1, len(codes)), np.uint64)])
            orders = [np.concatenate([[np.uint64(0)], np.where(whole, mix64(shingles ^ seed) | np.uint64(1), np.uint64(0)), [np.uint64(0)]]) for seed in SEEDS]
            (a, a_first, a_last), (b, b_first, b_last) = (compact_windows(order, RUN) for order in orders)
            low = np.searchsorted(b, np.maximum(a_first, a - RUN + 1))
            count = np.maximum(np.searchsorted(b, np.minimum(a_last, a + RUN - 1), "right") - low, 0)
            x = np.repeat(np.arange(len(a)), count)
            y = np.arange(len(x)) + np.repeat(low - np.cumsum(count) + count, count)
            low, high = np.maximum(a_first[x], b_first[y]), np.minimum(a_last[x], b_last[y])
            left, right = np.minimum(a[x], b[y]), np.maximum(a[x], b[y])
            common = (high - low + 1 >= RUN) & (low <= left) & (right <= high)
            low, high, left, right = (v[common] for v in (low, high, left, right))
            spare = (RUN - (right - left)) // 2
            begin, end, centre = np.concatenate([left - spare, left]), np.concatenate([right, right + spare]), np.concatenate([left, left])
            inside = (begin >= np.tile(low, 2)) & (end <= np.tile(high, 2))
            begin, end, centre = begin[inside] - 1, end[inside] - 1, centre[inside] - 1  # without the first border
            prints = Fingerprints(codes.view(np.uint8))
            signature = mix64(prints.ranges(4 * begin, 4 * (end + SHINGLE)) + (end - begin).astype(np.uint64))
            keep = np.unique(mix64(signature + row[centre].astype(np.uint64)), return_index=True)[1]
            if repeated is not None:
                keep = keep[contains(repeated[0].value, repeated[1], signature[keep])]
            keep.sort()
            yield batch, first + row[centre[keep]], place[centre[keep]], signature[keep]


def similar_passages(a: np.ndarray, b: np.ndarray, least: float, length: int) -> list[tuple[int, int, int, int]]:
    """First and last shingle in ``a`` and in ``b`` of passages of ``length`` shingles or more with a similarity of ``least``.

    Shared shingles s and lengths m, n have that similarity if (1 + least) s - least (m + n) is not negative. This is
    a difference of running sums, so each start finds its farthest end by a search. Overlapping passages are one.
    What is not shared at either end is left out.
    """
    if min(len(a), len(b)) < length:
        return []
    low_half = np.uint64(2**32 - 1)
    known = np.sort((b & ~low_half) | np.arange(len(b), dtype=np.uint64))
    here = np.arange(len(a))

    def places(earliest):
        found = known[np.minimum(np.searchsorted(known, (a & ~low_half) | earliest.astype(np.uint64)), len(known) - 1)]
        return np.where((found ^ a) >> np.uint64(32) == 0, (found & low_half).astype(np.int64), -1)

    first = places(np.zeros(len(a), np.int64))
    offsets = np.sort((here - first)[first >= 0])
    passages = []
    for near in np.split(offsets, np.flatnonzero(np.diff(offsets) > SHIFT) + 1):
        if len(near) < RUN // 2:
            continue
        place = places(np.maximum(here - near[-1] - SHIFT, 0))
        i = np.flatnonzero((place >= 0) & (place <= here - near[0] + SHIFT))
        if not len(i):
            continue
        j, shared = np.maximum.accumulate(place[i]), np.arange(len(i))
        start = (1 + least) * shared - least * (i + j)
        stop = start + 1 - least
        best = np.maximum.accumulate(stop[::-1])[::-1]
        end = np.searchsorted(-best, -start + ROUNDING, "right") - 1
        end[(end < shared) | (i[end] - i + 1 < length) | (j[end] - j + 1 < length)] = -1
        # shorter ones count if they still are similar with other shingles around them
        for count in range(int(2 * least * length / (1 + least)), min(length, len(i) + 1)):
            x, y = shared[: len(i) - count + 1], shared[count - 1:]
            sizes = np.maximum(i[y] - i[x] + 1, length) + np.maximum(j[y] - j[x] + 1, length)
            end[x] = np.maximum(end[x], np.where((1 + least) * count - least * sizes >= -ROUNDING, y, -1))
        fits = np.flatnonzero(end >= 0)
        if not len(fits):
            continue
        reach = np.maximum.accumulate(end[fits])
        new = np.concatenate([[0], np.flatnonzero(fits[1:] > reach[:-1]) + 1])
        begin, end = fits[new], reach[np.append(new[1:], len(fits)) - 1]
        passages += zip(i[begin].tolist(), i[end].tolist(), j[begin].tolist(), j[end].tolist())
    return passages


def _compared(batches, least: float, length: int):
    for batch in batches:
        text, other = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        found, shingles = [], {}
        for k, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            if other[k] not in shingles:  # rows of one leader follow each other
                shingles = {other[k]: _shingles(np.frombuffer(b.as_buffer(), np.uint32))}
            found += [(text[k], other[k], *p) for p in similar_passages(_shingles(np.frombuffer(a.as_buffer(), np.uint32)), shingles[other[k]], least, length)]
        columns = np.array(found, np.int64).reshape(-1, 6).T
        columns[[3, 5]] += SHINGLE - 1
        yield to_record_batch(dict(zip(["text", "other", "low", "high", "other_low", "other_high"], columns)))


def _needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts with an id in ``ids``, and few others, so that a join shuffles no more than it uses."""
    bits = filter_bits(ids.count())
    wanted = texts.sparkSession.sparkContext.broadcast(build_filters(ids, bits)[0])

    def among(batches):
        for batch in batches:
            yield batch.filter(pa.array(contains(wanted.value, bits, batch.column(0).to_numpy().view(np.uint64))))

    return texts.mapInArrow(among, "text bigint, codes binary")


def _matches(texts: DataFrame, signatures: DataFrame, similarity: float, length: int) -> DataFrame:
    """Similar passages of different texts, as word ranges in both."""
    waiting, compared, matches, slots = signatures, None, None, 1
    while True:
        slot = F.pmod(F.xxhash64("text", F.lit(slots)), F.lit(slots))
        leaders = stored(waiting.groupBy("signature", slot.alias("slot")).agg(F.min("text").alias("other")).drop("slot"), "leading-texts")
        pairs = signatures.join(leaders, "signature").filter("text != other").select("text", "other").distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["text", "other"], "left_anti")
        pairs = stored(pairs, "texts-to-compare")
        leading = _needed(texts, pairs.select("other")).select(F.col("text").alias("other"), F.col("codes").alias("other_codes"))
        sides = pairs.join(_needed(texts, pairs.select("text")), "text").join(leading, "other")
        found = stored(sides.select("text", "other", "codes", "other_codes").mapInArrow(
            lambda b: _compared(b, similarity, length), "text bigint, other bigint, low bigint, high bigint, other_low bigint, other_high bigint"), "similar-passages")
        compared = pairs if compared is None else compared.unionByName(pairs)
        matches = found if matches is None else matches.unionByName(found)
        explained = _places(found).withColumnRenamed("text", "in_text")
        waiting = waiting.join(leaders.withColumnRenamed("other", "text"), ["signature", "text"], "left_anti")
        waiting = stored(waiting.join(explained, (F.col("text") == F.col("in_text")) & F.col("place").between(F.col("low"), F.col("high")), "left_anti"), "unexplained")
        if waiting.isEmpty():
            return matches
        slots *= SLOTS


def _places(matches: DataFrame) -> DataFrame:
    return matches.select("text", "low", "high").union(matches.select("other", "other_low", "other_high")).distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 30, similarity: float = 0.8) -> DataFrame:
    """Passages that near-duplicate a passage of another document, one row per document and passage.

    Columns: ``id_col``, ``first_word`` and ``last_word`` (positions in the
    text), ``passage_id`` (equal for linked passages), ``first_id`` (the smallest
    id that holds it) and ``passages`` (how many there are). Passages of ``words``
    or more are linked at a Jaccard similarity of ``similarity``, 0.8 or more, over
    shingles of five words. Those that overlap or touch in a text are one. They
    begin and end with shared words, as others at the ends are left out. Upper case does not matter. Short, empty and
    null texts have no passage, repeated rows count once, and repeats inside one
    document don't count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    length = words - SHINGLE + 1
    rows = docs.filter(F.octet_length(text_col) >= 2 * words - 1).select(F.xxhash64(ascii_lower(F.col(text_col))).alias("text"), F.col(text_col).alias("whole"), F.col(id_col).alias("id"))
    members = stored(rows.select("text", "id").distinct(), "documents-by-text")
    classes = stored(members.groupBy("text").agg(F.count("*").alias("members"), F.min("id").alias("first_id")), "equal-texts")
    texts = rows.select("text", "whole").mapInArrow(_word_codes, "text bigint, n_words bigint, codes binary").filter(F.col("n_words") >= words)
    texts = stored(texts.dropDuplicates(["text"]), "texts-as-words")
    coded = texts.select("text", "codes")
    bits = filter_bits((texts.agg(F.sum("n_words")).first()[0] or 0) // 3, 4)
    repeated = (spark.sparkContext.broadcast(build_filters(coded, bits, lambda b: (s for *_, s in _signatures(b)))[1]), bits)

    def found(batches):
        for batch, owner, place, signature in _signatures(batches, repeated):
            yield to_record_batch({"text": batch.column(0).to_numpy()[owner], "place": place, "signature": signature.view(np.int64)})

    signatures = stored(coded.mapInArrow(found, "text bigint, place bigint, signature bigint"), "signatures")
    matches = _matches(coded, signatures, similarity, length)

    copied = texts.join(classes.filter("members > 1"), "text").select("text", F.lit(0).cast("long").alias("low"), (F.col("n_words") - 1).alias("high"))
    in_text = Window.partitionBy("text").orderBy("low", "high")
    reach = F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    places = _places(matches).union(copied).distinct().withColumn("new", F.when(F.col("low") <= reach + 1, 0).otherwise(1))
    places = stored(places.withColumn("span", F.xxhash64("text", F.sum("new").over(in_text))).drop("new"), "covered-words")
    spans = places.groupBy("span", "text").agg(F.min("low").alias("first_word"), F.max("high").alias("last_word"))
    other = places.select(F.col("text").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"), F.col("span").alias("b"))
    links = matches.join(places.withColumnRenamed("span", "a"), ["text", "low", "high"]).join(other, ["other", "other_low", "other_high"]).select("a", "b")
    spans = spans.join(components(links), F.col("span") == F.col("node"), "left").withColumn("passage_id", F.coalesce("root", "span"))
    spans = stored(spans.join(classes, "text").select("text", "first_word", "last_word", "passage_id", "members", "first_id"), "shared-passages")
    shared = spans.groupBy("passage_id").agg(F.min("first_id").alias("first_id"), F.sum("members").alias("passages"))
    return (spans.drop("first_id", "members").join(shared, "passage_id").join(members, "text")
            .select(F.col("id").alias(id_col), "first_word", "last_word", "passage_id", "first_id", "passages"))
