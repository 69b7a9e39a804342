"""The corpus pipeline's stages on odd rows (nulls, repeated rows and ids, clashing column names) and end to end."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_operators import _prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, doc string, id string, kept string"
FOOTER = "All rights are kept by nobody."
GOOD = {k: f"{_prose(k, 90)}.\n{_prose(k + 50, 60)}." for k in range(1, 13)}
PASSAGE = _prose(99, 100)


def _row(doc_id, text):
    return doc_id, text, None, "web", len(text or ""), 7, None, "x", "y"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [_row(k, f"{text}\n{FOOTER}") for k, text in GOOD.items()]
    rows += [_row(20, GOOD[3] + "\n" + FOOTER), _row(21, f"{_prose(70, 80)}.\n{PASSAGE}."), _row(22, f"{_prose(71, 80)}.\n{PASSAGE}."),
             _row(30, None), _row(31, ""), _row(32, "too short"), _row(33, "again and again " * 60), _row(None, _prose(72, 90) + "."),
             _row(1, _prose(73, 90) + ".")]  # an id that occurs with another text
    return spark.createDataFrame(rows + [rows[4]], SCHEMA).repartition(3)


def test_every_stage_takes_odd_and_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        out, none = stage(spark, docs, ""), stage(spark, docs.limit(0), "")
        assert none.count() == 0 and out.count() > 0, name
        if name != "packing":
            assert out.schema.simpleString() == none.schema.simpleString() == docs.schema.simpleString(), name


def test_quality_rules_reject_short_and_repetitive_texts(spark, docs):
    kept = {r.doc_id for r in corpus_pipeline.keep_good_documents(spark, docs, "").collect()}
    assert kept == {*GOOD, 20, 21, 22, None}


def test_shared_lines_go(spark, docs):
    out = corpus_pipeline.drop_shared_lines(spark, docs, "").collect()
    assert len(out) == docs.count() and not any(FOOTER in r.text for r in out)
    assert all(r.n_chars == len(r.text) for r in out)
    assert {GOOD[k] for k in GOOD} <= {r.text for r in out}


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    out = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    # null, empty and equal texts each form a group; repeated rows leave one, a repeated id keeps both its texts
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in out) == sorted(
        [(False, k) for k in (*GOOD, 1, 21, 22, 30, 32, 33)] + [(True, 0)])
    assert len({r.text for r in out}) == len(out)


def test_an_unnamed_row_gives_way(spark):
    rows = spark.createDataFrame([_row(None, GOOD[1]), _row(5, GOOD[1]), _row(None, GOOD[2]), _row(None, GOOD[2])], SCHEMA)
    out = corpus_pipeline.keep_one_of_near_copies(spark, rows, "").collect()
    assert {(r.doc_id, r.text) for r in out} == {(5, GOOD[1]), (None, GOOD[2])} and len(out) == 2


def test_one_occurrence_of_each_passage_stays(spark):
    """Passages of 51 to 80 words, each in three documents at other places, and one that a document holds alone."""
    passages = {k: " ".join(f"{w}{k}" for w in _prose(600 + k, k).split()) for k in range(51, 81)}
    rows = [_row(100 * k + n, f"{_prose(7000 + 3 * k + n, 20 * n + 5)} a{n} {passage} {n}b {_prose(8000 + 3 * k + n, 30)}")
            for k, passage in passages.items() for n in range(3)]
    rows += [_row(1, passages[60]), _row(2, passages[60]), _row(3, _prose(9, 500)), _row(4, ""), _row(5, None)]
    out = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()}
    for k, passage in passages.items():
        assert sum(passage in text for text in out.values()) == 1
        # what is left elsewhere is less than two words at either end
        words = passage.split()
        assert sum(" ".join(words[10:14]) in text for text in out.values()) == 1
        assert all(f"a{n}" in out[100 * k + n] and f"{n}b" in out[100 * k + n] for n in range(3))
    assert out[3] == rows[-3][1] and not {4, 5} & set(out) and len({1, 2} & set(out)) <= 1


def test_pipeline_packs_what_the_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held = defaultdict(int)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        held[piece.doc_id] += piece.length
    assert set(held) == {*GOOD, 21, 22, None}
    for k in set(GOOD) - {1}:
        assert held[k] == len(tokenizer.encode(GOOD[k], add_special_tokens=False).ids) + 1
    # of the passage that two documents share, one occurrence stays
    whole = {k: len(tokenizer.encode(f"{_prose(k + 49, 80)}.\n{PASSAGE}.", add_special_tokens=False).ids) + 1 for k in (21, 22)}
    assert sum(held[k] == whole[k] for k in whole) == 1 == sum(held[k] < whole[k] - 100 for k in whole)
