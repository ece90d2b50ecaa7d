"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as a stored table, and returns a table of documents;
the last returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.decontaminate import find_items
from runlens.llm.language import label, learn
from runlens.llm.lines import duplicate_lines, without_lines
from runlens.llm.packing import pack
from runlens.llm.simhash import near_duplicates
from runlens.llm.tables import read, row_id, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents whole, in one column, beside their row numbers."""
    return docs.select(row_id(docs).alias("row"), F.struct(*docs.columns).alias("doc"))


def _texts(docs: DataFrame) -> DataFrame:
    """Texts under their row numbers, so that repeated and missing doc_ids don't matter."""
    return docs.select(row_id(docs).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language; a missing ``lang`` becomes the predicted one.

    Null texts and texts without a letter go.
    """
    known = label(_texts(docs), learn(docs.select("doc_id", "text", "lang"))).where(
        "lang_pred is null or lang_pred <> 'und'").select(F.col("doc_id").alias("row"), "lang_pred")
    lang = F.coalesce("doc.lang", "lang_pred")
    return _numbered(docs).join(known, "row").select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; documents left empty go."""
    kept = without_lines(docs, duplicate_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints of three-word shingles at most three bits apart."""
    kept = near_duplicates(_texts(docs), shingle_words=3, max_bits=3).where("doc_id = component_id")
    return _numbered(docs).join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    found = find_items(_texts(docs), read(spark, sf_dir, "benchmark")).where(F.size("matches") > 0)
    return _numbered(docs).join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents in sequences of 2,048 tokens."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
