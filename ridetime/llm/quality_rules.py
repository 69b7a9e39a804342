"""Quality rules combined by weak supervision.

Each rule votes for a text (1), against it (-1) or abstains (0).
Expectation-maximisation estimates from agreements alone how accurate every
rule is; a text is kept when its posterior probability of good quality reaches
a threshold. All texts are read through DataFrame functions; the estimation
sees only the counts of distinct vote patterns, a few hundred at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import WHITE_SPACE, WHITE_SPACE_PATTERN, let, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL = r"[#*$%&|<>]"


def _repeat_words(words: Column) -> Column:
    """Words lying in a 3-word window that the text holds twice or more, by sorting the windows' hashes."""

    def covered(starts):
        # consecutive starts overlap: each adds the words up to the next start, three at most
        gaps = F.transform(starts, lambda s, i: F.when(i + 1 < F.size(starts), F.least(F.lit(3), F.get(starts, i + 1) - s)).otherwise(3))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(hashes):
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.transform(
            F.filter(r, lambda x, k: (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"])), lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(F.sort_array(starts), covered)).otherwise(F.lit(0).cast("long"))

    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, repeated)


def quality_features(text: Column) -> Column:
    """A struct of counts over one text; null and empty texts have zero of everything but lines."""

    def of_words(words):
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeat_words(words).alias("n_repeat_words"),
                        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
                        F.when(F.regexp_count(text, F.lit(SYMBOL)) > 0, F.size(F.filter(words, lambda w: w.rlike(SYMBOL))))
                        .otherwise(0).cast("long").alias("n_symbol_words"))

    def of_lines(lines):
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.size(lines).cast("long").alias("n_lines"),
                        F.size(F.filter(lines, lambda x: F.rtrim(x).rlike(r"[.!?:;\"'”»)。]$"))).cast("long").alias("n_closed_lines"))

    words = F.filter(F.split(text, WHITE_SPACE_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    w, x = let(words, of_words), let(lines, of_lines)
    return let(F.struct(w.alias("w"), x.alias("l"), F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("s")), lambda v: F.struct(
        v["w"]["n_words"].alias("n_words"), v["w"]["word_chars"].alias("word_chars"), v["s"].alias("n_symbols"),
        v["l"]["n_dup_lines"].alias("n_dup_lines"), v["w"]["n_repeat_words"].alias("n_repeat_words"),
        v["w"]["n_distinct_words"].alias("n_distinct_words"), v["w"]["n_symbol_words"].alias("n_symbol_words"), v["l"]["n_lines"].alias("n_lines"),
        v["l"]["n_closed_lines"].alias("n_closed_lines")))


def base_failed(f: Column) -> Column:
    """Too short to judge, or mostly repetition."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEAT_PERCENT * f["n_words"])


@dataclass(frozen=True)
class Rule:
    """Votes -1 from ``bad``, 1 up to ``good`` (if given), and abstains otherwise.

    ``value`` is a ratio over the features. Rules that look for a rare fault have
    no ``good``: the absence of that fault says little about a text.
    """

    name: str
    value: Callable[[Column], Column]
    bad: float
    good: float | None = None

    def vote(self, f: Column) -> Column:
        value = self.value(f)
        vote = F.when(value >= self.bad, -1)
        return (vote if self.good is None else vote.when(value <= self.good, 1)).otherwise(0)


def _per(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda f: f[part] / F.greatest(f[whole], F.lit(1))


RULES = (
    Rule("symbols_per_word", _per("n_symbols", "n_words"), bad=0.2, good=0.05),
    Rule("symbols_per_character", _per("n_symbols", "word_chars"), bad=0.04, good=0.01),
    Rule("words_with_symbols", _per("n_symbol_words", "n_words"), bad=0.2, good=0.05),
    Rule("open_lines", lambda f: 1 - f["n_closed_lines"] / F.greatest(f["n_lines"], F.lit(1)), bad=0.8, good=0.3),
    Rule("repeated_words", _per("n_repeat_words", "n_words"), bad=0.35),
    Rule("duplicate_lines", _per("n_dup_lines", "n_lines"), bad=0.5),
    Rule("long_words", _per("word_chars", "n_words"), bad=14),
    # distinct words grow about as the square root of all words
    Rule("few_distinct_words", lambda f: F.sqrt(f["n_words"].cast("double")) / F.greatest(f["n_distinct_words"], F.lit(1)), bad=0.8),
)


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and each rule's chance of each vote given a good or a bad text."""

    prior: float
    good: tuple[dict[int, float], ...]
    bad: tuple[dict[int, float], ...]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        return math.log(self.prior / (1 - self.prior)) + sum(
            math.log(g[v] / b[v]) for g, b, v in zip(self.good, self.bad, votes) if v)

    def posterior(self, votes: list[Column]) -> Column:
        """Probability of good quality as a Column over the vote columns."""
        terms = [F.when(v == 1, math.log(g[1] / b[1])).when(v == -1, math.log(g[-1] / b[-1])).otherwise(0.0)
                 for g, b, v in zip(self.good, self.bad, votes)]
        odds = reduce(lambda a, b: a + b, terms, F.lit(math.log(self.prior / (1 - self.prior))))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: dict[tuple[int, ...], int], steps: int = 50, start: float = 0.8) -> VoteModel:
    """Expectation-maximisation over counted vote patterns; an abstention is no evidence either way.

    Rules start as right in ``start`` of their votes, which fixes what "good"
    means. Counts are smoothed, and a vote never counts against its own meaning
    (a vote for a text is at least as likely for a good one), so a rule at odds
    with all others falls silent instead of turning round. With no documents
    the starting accuracies hold.
    """
    width = len(next(iter(patterns), RULES))
    model = VoteModel(0.5, ({1: start, -1: 1 - start},) * width, ({1: 1 - start, -1: start},) * width)
    if not patterns:
        return model
    rows = sum(patterns.values())
    for _ in range(steps):
        weight = {v: 1 / (1 + math.exp(-model.log_odds(v))) for v in patterns}
        total = sum(n * weight[v] for v, n in patterns.items())
        good, bad = [], []
        for k in range(width):
            g, b = ({x: (1 + sum(n * (weight[v] if side else 1 - weight[v]) for v, n in patterns.items() if v[k] == x))
                     / (2 + (total if side else rows - total)) for x in (-1, 1)} for side in (True, False))
            for x in (-1, 1):
                if x * (g[x] - b[x]) < 0:
                    g[x] = b[x] = (g[x] + b[x]) / 2
            good.append(g)
            bad.append(b)
        model = VoteModel((total + 1) / (rows + 2), tuple(good), tuple(bad))
    return model


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """Features and verdict per document: columns ``doc`` (struct of ``keep``, by default all), ``f`` and ``v``.

    ``f`` holds the counts, ``v`` has ``base_failed``, ``p_good`` and ``kept``.
    Null and empty texts have no words and fail. Texts are read once: the
    counts are stored, then the votes of all documents are counted and judged.
    """
    keep = docs.columns if keep is None else keep
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    counted = stored(docs.select(doc, quality_features(F.coalesce(F.col(text_col), F.lit(""))).alias("f")), "quality-features")
    votes = [rule.vote(F.col("f")).alias(rule.name) for rule in RULES]
    patterns = counted.filter(~base_failed(F.col("f"))).groupBy(*votes).count().collect()
    model = fit_votes({tuple(r[:-1]): r["count"] for r in patterns})
    failed = base_failed(F.col("f"))
    p_good = model.posterior([rule.vote(F.col("f")) for rule in RULES])
    return counted.select("doc", "f", F.struct(failed.alias("base_failed"), p_good.alias("p_good"),
                                               (~failed & (p_good >= threshold)).alias("kept")).alias("v"))
