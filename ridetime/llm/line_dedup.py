"""Removal of lines that many documents share, through levelled sorted runs of line hashes.

Documents arrive in batches. Each batch counts its lines, drops those that the
runs already know as common (a merge anti-join in hash order) and adds the rest as
a sorted run of its own. Once a level holds ``fanout`` runs, they are merged into
one run of the next level, so a corpus of any age is covered by a few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import WHITE_SPACE, ascii_lower, let, stored

KEY = ("a", "b")


def _keyed(lines: Column) -> Column:
    """A 128-bit hash per line key with the line's place, sorted; lines whose key has no character are left out."""
    def one(line, place):
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"), place.alias("place")))
    return F.sort_array(F.array_compact(F.transform(lines, one)))


def _first_of_each(keys: Column) -> Column:
    """Of sorted keys, the first of each run of equal hashes."""
    def starts(now, k, keys):
        before = F.get(keys, k - 1)
        return before.isNull() | (now["a"] != before["a"]) | (now["b"] != before["b"])
    return let(keys, lambda keys: F.filter(keys, lambda now, k: starts(now, k, keys)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _without(lines: Column, places: Column) -> Column:
    """The lines whose place is not among the sorted ``places``, in time linear in the lines."""
    # a byte per line up to the last place, 0 where it is listed
    gaps = F.transform(places, lambda p, k: F.repeat(F.lit("1"), (p - F.coalesce(F.get(places, k - 1), F.lit(-1)) - 1).cast("int")))
    mask = F.concat(F.array_join(gaps, "0"), F.lit("0")).cast("binary")
    return let(mask, lambda mask: F.filter(lines, lambda line, k: F.substring(mask, k + 1, F.lit(1)) != F.lit("0").cast("binary")))


class LineRuns:
    """Runs of (hash, documents), sorted by hash, in levels of growing size."""

    def __init__(self, min_docs: int, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _sum(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))

    def add(self, keys: DataFrame) -> None:
        """Add one batch: ``keys`` has a row per document and distinct line hash."""
        counts = keys.groupBy(*KEY).agg(F.count("*").alias("docs"))  # before the join, so that a common line is a row per task
        for run in self._all():
            counts = counts.join(run.filter(F.col("docs") >= self.min_docs).hint("merge"), list(KEY), "left_anti")
        self._push(0, counts)

    def _push(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._sum(self.levels[level]), []
            self._push(level + 1, merged)

    def common(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        return self._sum(self._all()).filter(F.col("docs") >= self.min_docs).select(*KEY)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Columns ``doc`` (struct of all columns of ``docs``), ``text``, ``n_lines``, ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. Lines whose key occurs in at least ``min_docs`` documents are
    dropped from every document; lines without a key always stay. A null text
    counts as one empty line, and repeated rows count as separate documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    owner = F.xxhash64(F.col(id_col).cast("string"), text)  # repeated rows have the same lines to drop
    hashed = stored(docs.select(owner.alias("owner"), _keyed(_lines(ascii_lower(text))).alias("keys")).filter(F.size("keys") > 0), "line-hashes")
    runs = LineRuns(min_docs)
    for k in range(batches):
        batch = hashed.filter(F.pmod(F.col("owner"), F.lit(batches)) == k)
        runs.add(batch.select(F.explode(_first_of_each(F.col("keys"))).alias("key")).select("key.a", "key.b"))
    common = stored(runs.common(), "common-lines")
    keys = hashed.select("owner", F.explode("keys").alias("key")).select("owner", "key.*")
    dropped = keys.join(common, list(KEY)).groupBy("owner").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    # The lists are far smaller than the texts, which stream past them unsorted.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"), owner.alias("owner"))
    rows = rows.join(dropped.hint("shuffle_hash"), "owner", "left")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(_lines(F.col("text")), F.col("dropped")), "\n"))
    return rows.select("doc", kept.alias("text"), F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
                       F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
