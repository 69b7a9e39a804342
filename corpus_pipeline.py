"""From raw documents to packed training sequences, in stages that hand tables on as Parquet.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the
last return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.common import WHITE_SPACE, stored
from ridetime.llm.line_dedup import drop_common_lines
from ridetime.llm.packing import pack_documents
from ridetime.llm.quality_rules import judge_quality
from ridetime.llm.queries import vocabulary
from ridetime.llm.simhash_dedup import simhash_components
from ridetime.llm.suffix_dedup import remove_repeats
from ridetime.session import read_table


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` inside ``doc``, with another text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted quality rules accept."""
    return judge_quality(docs).filter("v.kept").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_common_lines(docs).select(*_with_text(docs, F.col("text")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are told apart by id and text, as an id may occur with several texts.
    Of rows alike in both, one stays; a row without an id gives way to any other.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    members = simhash_components(rows.select("row", "doc.text"), "row").groupBy("row")
    members = members.agg(F.min("component_id").alias("stays"), F.count("*").alias("copies"))
    copied = stored(members.filter("row != stays or copies > 1"), "near-copies")
    single = rows.join(copied.select("row"), "row", "left_anti")
    repeated = rows.join(copied.filter("row = stays").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select("doc.*")


PASSAGE_BYTES = 240  # about 50 words of prose


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of ``PASSAGE_BYTES`` or more that another place holds too.

    One occurrence of each passage stays. What is left of a character cut in two
    goes, and so do documents without any text, be it from the start or because
    they held nothing else.
    """
    left = remove_repeats(docs, length=PASSAGE_BYTES, whole_characters=True, keep_one=True).select(*_with_text(docs, F.col("kept").cast("string")))
    return left.filter(F.btrim("text", F.lit(WHITE_SPACE)) != "")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
