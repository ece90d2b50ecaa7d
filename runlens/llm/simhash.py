"""Near-duplicate documents by SimHash, with an inverted index over byte positions.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their 8
bytes. The index lists fingerprints by the bytes at chosen sets of positions, such that any
8 - d positions hold one of the sets whole; a pair that meets in a list is kept if it shares
enough positional bytes, and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, map_texts, read
from runlens.operators.components import connected_components

SEED = 42
BLOCK = 4096  # fingerprints of one list that a task compares with each other


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over word shingles: a bit is set if more than half the shingle hashes set it."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    n, digest = len(words) - k + 1, xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), (ends[k - 1:] - 1).tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        part = hashes[at:at + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which lies whole within any 8 - max_bits positions."""
    if max_bits <= 3:  # the 14 quadruples with a zero xor: any five positions hold one
        return [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
    return list(combinations(range(8), 8 - max_bits))


def forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints with a chain of near ones between them."""
    rest, frontier = prints, []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
            continue
        at = frontier.pop()
        differ = rest ^ at
        near = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - max_bits  # shared positional bytes
        near[near] = np.bitwise_count(differ[near]) <= max_bits
        found = rest[near]
        yield from zip([at] * len(found), found)
        frontier.extend(found)
        rest = rest[~near]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``), enough to connect all near ones.

    A list longer than ``BLOCK`` is dealt into blocks, and every two blocks meet in a group of
    their own, so no task holds a whole long list and no near pair is missed.
    """
    def key(i: int, positions: tuple[int, ...]):
        mask = sum(0xFF << (8 * p) for p in positions)
        masked = F.col("fp").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))
        return F.xxhash64(F.lit(i), masked)

    sets = position_sets(max_bits)
    lists = prints.select("fp", F.explode(F.array(*[key(i, s) for i, s in enumerate(sets)])).alias("key"))
    long = lists.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("fp", F.lit(1)), "blocks").cast("int")
    met = lists.join(long.where("n > 1").drop("n"), "key").withColumn("block", block).select(
        "key", "fp", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (
            F.least("block", j) * F.col("blocks") + F.greatest("block", j)))).alias("pair"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((table[1:, :2] != table[:-1, :2]).any(1)) + 1
            found = [e for g in np.split(table[:, 2], cuts) if len(g) > 1 for e in forest(g.view("<u8"), max_bits)]
            ends = np.array(found, "<u8").reshape(-1, 2).view("<i8")
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        held = np.empty((0, 3), np.int64)
        for batch in batches:
            table = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1).astype(np.int64)])
            if not len(table):
                continue
            last = np.flatnonzero((table[:, :2] != table[-1, :2]).any(1))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            if cut:
                yield links(table[:cut])
            held = table[cut:]
        yield links(held)

    return met.select("key", "pair", "fp").repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(
        link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Return doc_id, fingerprint and component_id of each row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the component is
    the smallest doc_id reachable over such links, null if no member has one. Null and empty
    texts have the fingerprint zero and link like any other. Repeated rows keep a row each.
    """
    def rows(texts):
        for doc_id, raw in texts:
            fp = fingerprint(raw or b"", shingle_words)
            yield doc_id, fp - (fp >> 63 << 64)

    prints = checkpointed(map_texts(docs, rows, "doc_id long, fp long"))
    classes = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))  # exact copies meet here
    linked = connected_components(near_links(classes.select("fp"), max_bits)).toDF("fp", "root")
    classes = classes.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    roots = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    found = classes.join(roots, "root").select("fp", "component_id")
    return prints.join(found, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
