"""The corpus operators against brute force, on small odd tables: nulls, empty and long texts, ties, repeated rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetime.llm import simhash_dedup
from ridetime.llm.bpe import encode_and_decode
from ridetime.llm.exact_dedup import exact_duplicates
from ridetime.llm.line_dedup import drop_common_lines
from ridetime.llm.packing import pack_documents
from ridetime.llm.quality_classifier import classify_quality
from ridetime.llm.quality_rules import fit_votes, judge_quality
from ridetime.llm.simhash_dedup import simhash, simhash_components
from ridetime.llm.substring_dedup import repeated_passages
from ridetime.llm.suffix_dedup import SuffixArrays, remove_repeats
from ridetime.llm.toxicity import grade_toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, row bigint, kept string, id string"  # the last three clash with inner names


def _prose(seed: int, words: int) -> str:
    """Random text, made up for the test."""
    pick = random.Random(seed)
    syllables = ["ta", "ri", "mo", "ne", "sul", "É", "ka", "vor"]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))


PASSAGE = _prose(1, 120)
TEXTS = [None, "", " \n\t", "One line", "ONE LINE", "é É", "a a a a a a a a", PASSAGE, PASSAGE.upper(), _prose(2, 80) + "\n" + PASSAGE + "\n" + _prose(3, 60),
         _prose(4, 300), _prose(4, 299) + " other", "ab" * 900, _prose(5, 9000), *(f"shared Line \n{_prose(k, 60)}." for k in range(20, 32))]


@pytest.fixture(scope="module")
def rows():
    found = [(k, t, 7, "x", None) for k, t in enumerate(TEXTS)]
    return found + [found[9]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(i)
    got = exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, max(v), len(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for i in v)
    assert sum(r.kept for r in got) == len(groups)
    assert {tuple(r) for r in exact_duplicates(docs, max_filter_bits=64).collect()} == {tuple(r) for r in got}
    assert exact_duplicates(empty).count() == 0


def test_common_lines(docs, rows, empty):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    held = Counter(k for _, text, *_ in rows for k in {key(x) for x in (text or "").split("\n")})
    expected = Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or held[key(x)] < 10]
        expected[i, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    out = drop_common_lines(docs)
    assert Counter(tuple(r) for r in out.select("doc.doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert sum(n for *_, n in expected) == 12 and drop_common_lines(empty).count() == 0


def test_many_lines_take_linear_time(spark):
    """One document with 200,000 lines, half of them common; a quadratic step would take minutes."""
    lines = [f"line {k % 150_000}" if k % 2 else f"Common {k % 5000}" for k in range(200_000)]
    common = [(k, "\n".join(f" common {n}" for n in range(0, 5000, 2))) for k in range(1, 11)]
    start = time.monotonic()
    out = drop_common_lines(spark.createDataFrame([(0, "\n".join(lines)), *common], "doc_id bigint, text string"))
    got = {r.doc.doc_id: r for r in out.collect()}
    assert time.monotonic() - start < 60
    assert got[0].text == "\n".join(lines[1::2]) and got[0].n_dropped == 100_000 and got[1].text == "" and got[1].n_dropped == 2500


def test_simhash_components(docs, rows, empty):
    prints = {i: simhash((text or "").encode(), 4) for i, text, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {tuple(r) for r in simhash_components(docs).collect()} == {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert simhash_components(empty).count() == 0


@pytest.mark.parametrize("distance,crowded", [(4, 3), (4, 4096), (3, 3), (1, 3)])
def test_crowded_signatures_link_the_same_fingerprints(spark, monkeypatch, distance, crowded):
    """Random fingerprints with chains of close ones; those that share a segment are many for a small bound."""
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    pick = random.Random(distance)
    prints = [pick.getrandbits(20) | pick.getrandbits(2) << 62 for _ in range(150)]
    for _ in range(150):
        prints.append(pick.choice(prints) ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(1, distance + 1))}))
    monkeypatch.setattr(simhash_dedup, "fingerprints", lambda *_: spark.createDataFrame(
        [(k, p - (p >> 63 << 64)) for k, p in enumerate(prints)], "id bigint, fp bigint"))
    root = list(range(len(prints)))
    for _ in range(40):
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
    got = simhash_components(spark.createDataFrame([], SCHEMA), max_distance=distance).collect()
    assert {(r.doc_id, r.component_id) for r in got} == set(enumerate(root))


def test_repeated_bytes(docs, rows, empty):
    length, texts = 400, [(i, (text or "").encode()) for i, text, *_ in rows]
    held = Counter(t[k: k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for i, t in texts:
        covered = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if held[t[k: k + length]] > 1:
                covered[k: k + length] = b"\1" * length
        expected[i, bytes(b for b, c in zip(t, covered) if not c), len(t), sum(covered), len([x for x in covered.split(b"\0") if x])] += 1
    got = remove_repeats(docs).select("doc.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == expected
    assert remove_repeats(empty).count() == 0


def test_arrays_form_levels_and_find_every_match(spark):
    pick = random.Random(2)
    entries = [(pick.randrange(40), pick.randrange(3), k, k % 7) for k in range(90)]
    table = spark.createDataFrame(entries, "core bigint, hull bigint, item bigint, batch int")
    arrays, ranks = SuffixArrays(["item"]), []
    for batch in range(7):
        arrays.add(table.filter(F.col("batch") == batch))
        ranks.append([rank for rank, _ in arrays.arrays])
    assert ranks == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]
    times = Counter(e[:2] for e in entries)
    assert {(r.core, r.hull, r.first.item) for r in arrays.matches().collect()} == {
        (*key, min(e[2] for e in entries if e[:2] == key)) for key, n in times.items() if n > 1}
    assert arrays.all().agg(F.sum("times")).first()[0] == 90


def test_passages_shared_by_documents(docs, empty):
    found = defaultdict(set)
    for r in repeated_passages(docs).collect():
        found[r.doc_id].add(r.passage_id)
    assert set(found) == {7, 8, 9, 10, 11}
    assert found[7] & found[8] & found[9] and found[10] & found[11] and repeated_passages(empty).count() == 0


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[k: k + 5]) for k in range(len(words) - 4)}


def test_passages_with_changed_words(spark):
    """Of passages with words changed, left out or put in, exactly those similar enough are found, over their whole length."""
    pick, texts, expected = random.Random(7), [], []
    for k in range(150):  # all texts are made up for the test
        size = pick.randint(30, 68)
        passage = _prose(1000 + k, size).split()
        copy = list(passage)
        for _ in range(k % 3):
            at = pick.randrange(5, len(copy) - 5)
            copy[at: at + pick.randint(0, 1)] = [f"other{at}"] * pick.randint(0, 1)
        a, b = _shingles(passage), _shingles(copy)
        similar = len(a & b) >= 0.8 * len(a | b)
        for n, words in enumerate((passage, copy)):
            before = pick.randint(0, 90)
            texts.append((2 * k + n, " ".join([*_prose(5000 + 2 * k + n, before).split(), f"left{n}", *words, f"right{n}", *_prose(9000 + 2 * k + n, 70).split()])))
            expected.append((similar, before + 1, before + len(words)))
    got = defaultdict(list)
    for r in repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)).collect():
        got[r.doc_id].append((r.first_word, r.last_word))
        assert r.first_id == r.doc_id // 2 * 2 and r.passages == 2
    assert sum(similar for similar, *_ in expected) > 150
    for k, (similar, first, last) in enumerate(expected):
        assert not similar or got[k] == [(first, last)]
        assert all(first <= a and b <= last for a, b in got[k])


def test_whole_shared_runs_are_one_passage(spark):
    texts = [(k, f"{_prose(300 + k, 39)} left{k} {_prose(299, 200)} right{k} {_prose(310 + k, 40)}") for k in range(2)]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.last_word) for r in got) == [(0, 40, 239), (1, 40, 239)]


def test_template_passage_of_many_documents(spark):
    """Every document has another word near the template's end, so that no two surroundings are equal."""
    template = _prose(400, 60).split()
    texts = [(k, " ".join([*_prose(20000 + k, 29).split(), f"left{k}", *template[:52], f"name{k}", *template[53:]])) for k in range(400)]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.first_word, r.last_word) for r in got) == [(k, 30, 89) for k in range(400)]
    assert {(r.first_id, r.passages) for r in got} == {(0, 400)} and len({r.passage_id for r in got}) == 1


def test_packing(docs, rows, empty):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    copies = Counter(i for i, *_ in rows)
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert sum(r.length for r in pieces[i]) == len(ids) * copies[i]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length]) and r.doc_tokens == len(ids) for r in pieces[i])
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        total = sum(r.length for r in held)
        assert total <= 1024 and total & (total - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_bpe_round_trip(docs, rows, empty):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_and_decode(docs, path).collect()}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(empty, path).count() == 0


def test_quality_rules(docs, rows, empty):
    got = {r.doc_id: r for r in judge_quality(docs).select("doc.doc_id", "f.*", "v.*").collect()}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k: k + 3])].append(k)
        repeated = {k + d for v in places.values() if len(v) > 1 for k in v for d in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert got[10].kept and not got[0].kept and judge_quality(empty).count() == 0


def test_votes_find_the_unreliable_rule():
    patterns = {(1, 1, 1): 400, (1, 1, -1): 400, (-1, -1, 1): 90, (-1, -1, -1): 90}
    model = fit_votes(patterns)
    assert model.log_odds((1, 1, -1)) > 2 and model.log_odds((-1, -1, 1)) < -2


def test_classifiers_learn_and_take_odd_texts(spark, docs, empty):
    junk = [(100 + k, " ".join(w + "%%" for w in _prose(k, 60).split())) for k in range(60)]
    good = [(200 + k, _prose(k + 500, 60)) for k in range(60)]
    rude = [(300 + k, _prose(k + 900, 30) + " nastyword " * (1 + k % 9) + _prose(k + 990, 30)) for k in range(60)]
    texts = spark.createDataFrame(junk + good + rude, "doc_id bigint, text string")

    def labels(of, one):
        return spark.createDataFrame([(i, int(i // 100 == one)) for i, _ in of if i % 3], "doc_id bigint, label int")

    quality = {r.doc_id: r.score for r in classify_quality(texts, labels(junk + good, 2)).collect()}
    assert sum((quality[i] > 0.5) == (i >= 200) for i, _ in junk + good if i % 3 == 0) >= 38
    toxic = {r.doc_id: r for r in grade_toxicity(texts, labels(good + rude, 3)).collect()}
    assert sum(toxic[i].toxic == (i >= 300) for i, _ in good + rude if i % 3 == 0) >= 38
    assert toxic[308].severity > toxic[309].severity
    none = labels(junk, 1).limit(0)
    assert classify_quality(docs, none).count() == grade_toxicity(docs, none).count() == docs.count()
    assert classify_quality(empty, none).count() == grade_toxicity(empty, none).count() == 0
