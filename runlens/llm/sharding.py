"""Shards of bounded size by extendible hashing.

A document's shard is a prefix of the hash of its doc_id, so it can be looked up and stays the same
however the table is partitioned. The directory starts with one shard for all rows; only shards over
the byte limit are split on the next bit, until every one fits. The last bits come from the row and
not the key: they split a doc_id whose rows alone exceed the limit. Sums per prefix decide all this,
so the rows themselves move once, when they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, read, stored

MAX_BYTES = 64 * 1024 * 1024
SHARD_FOLDER = "hash_prefix"
BITS = 12  # of the hash that one pass over the rows looks at
KEY_BITS = 36  # that come from the doc_id


def _prefix(value: str, bits: int, depth: Column) -> Column:
    """The first ``depth`` bits of a value of ``bits`` bits, as text."""
    return F.substring(F.lpad(F.bin(value), bits, "0"), F.lit(1), depth)


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign (row, shard, shard_bytes) to rows with the columns row, hash and n_bytes.

    A shard is the text of its hash bits. One row above the limit gets a shard of its own, and so do
    rows that share all 64 bits.
    """
    done, depth, waiting = None, 0, rows
    while True:
        bits = min(depth + BITS, 64)
        cell = F.shiftrightunsigned("hash", 64 - bits)
        cells = waiting.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(bits)))).withColumn(
            "shard", _prefix("cell", bits, F.col("depth")))
        fits = levels.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("n")).where(
            (F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | (F.length("shard") == 64))
        # Of the prefixes that fit, a cell belongs to the shortest.
        placed = checkpointed(levels.join(fits, "shard").groupBy("cell").agg(
            F.min(F.struct("depth", "shard", "shard_bytes")).alias("at")).select("cell", "at.shard", "at.shard_bytes"))
        found = waiting.withColumn("cell", cell).join(placed, "cell", "left")
        here = found.where("shard is not null").select("row", "shard", "shard_bytes")
        done = here if done is None else done.union(here)
        if cells.join(placed, "cell", "left_anti").isEmpty():
            return done
        waiting = checkpointed(found.where("shard is null").select("row", "hash", "n_bytes"))
        depth = bits


def _hashed(docs: DataFrame, kept: Column) -> DataFrame:
    """Rows with a number, their size and a hash: of the doc_id first, then of the number."""
    key, row = F.xxhash64("doc_id"), F.xxhash64("row", F.lit(1))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), kept.alias("kept"), key.alias("key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).select(
        "row", "kept", "n_bytes", F.shiftleft(F.shiftrightunsigned("key", 64 - KEY_BITS), 64 - KEY_BITS).bitwiseOR(
            F.shiftrightunsigned(row, KEY_BITS)).alias("hash"))


def shard(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Return doc_id, n_bytes, shard and shard_bytes of each row.

    The bytes are those of the text in UTF-8; null texts have none. Rows that share a doc_id, null
    included, share a shard unless they exceed the limit together. An empty table has no shards.
    """
    rows = checkpointed(_hashed(docs, F.col("doc_id")))
    return rows.join(directory(rows.drop("kept"), max_bytes), "row").select(
        F.col("kept").alias("doc_id"), "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write the rows with all their columns to ``path``, one Parquet folder and file per shard."""
    rows = stored(_hashed(docs, F.struct(*docs.columns)), "sharding")
    shards = directory(rows.select("row", "hash", "n_bytes"), max_bytes).select("row", "shard")
    rows.join(shards, "row").select("kept.*", F.concat(F.lit("b"), "shard").alias(SHARD_FOLDER)).repartition(
        SHARD_FOLDER).write.partitionBy(SHARD_FOLDER).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of all documents with at most 64 MB of text each."""
    return shard(read(spark, folder, "documents"))
