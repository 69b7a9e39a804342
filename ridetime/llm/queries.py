"""The corpus operators applied to the tables of a folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.bpe import encode_and_decode
from ridetime.llm.exact_dedup import exact_duplicates
from ridetime.llm.line_dedup import drop_common_lines
from ridetime.llm.packing import pack_documents
from ridetime.llm.quality_classifier import classify_quality
from ridetime.llm.quality_rules import judge_quality
from ridetime.llm.sharding import deal_to_shards, shard_of
from ridetime.llm.simhash_dedup import simhash_components
from ridetime.llm.substring_dedup import repeated_passages
from ridetime.llm.suffix_dedup import remove_repeats
from ridetime.llm.toxicity import grade_toxicity
from ridetime.session import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the group's size."""
    return exact_duplicates(_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document and how many go because ten or more documents share them."""
    out = drop_common_lines(_documents(spark, data_dir))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per document and the verdict of the weighted rules."""
    out = judge_quality(_documents(spark, data_dir), keep=["doc_id"])
    return out.select("doc.doc_id", "f.n_words", "f.word_chars", "f.n_symbols", "f.n_dup_lines", "f.n_repeat_words",
                      "v.base_failed", "v.kept", "v.p_good")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint per document and the smallest document id it is linked to."""
    return simhash_components(_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the text they decode to."""
    out = encode_and_decode(_documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents laid out in sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per document, and how many go because a string of 400 bytes occurs elsewhere too."""
    out = remove_repeats(_documents(spark, data_dir), keep=["doc_id"])
    return out.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality per document, learned from labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = classify_quality(_documents(spark, data_dir), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language per document, learned from labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return grade_toxicity(_documents(spark, data_dir), labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that other documents hold too, word for word or nearly so."""
    return repeated_passages(_documents(spark, data_dir))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among eight, and its shard among nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal_to_shards(sized, [1] * 8)
    return dealt.select("doc.*", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc.doc_id"), [1] * 9).alias("grown_shard"))
