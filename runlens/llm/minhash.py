"""Document fingerprints by MinHash, and groups of documents that share most of their phrases.

A text is the set of its word shingles. Many universal hash functions are applied to all of them,
and the smallest value of each makes up the fingerprint, so two fingerprints agree in about as many
places as their sets have in common. Documents whose fingerprints agree in a whole band meet in
Spark, and the exact Jaccard similarity of their shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, map_texts, row_id, stored
from runlens.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6  # finds 998 of 1,000 pairs of similarity 0.8, more of closer ones
HASHES = BANDS * ROWS
WIDTH = 2  # bytes of each value that are kept
AGREED = 0.6  # of the values; pairs of similarity 0.8 agree in fewer once in ten million times
HEADS = 4  # texts of a band that all others are compared with
AT_ONCE = 1024  # shingles

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2 ** 63, HASHES, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose bits look random


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the word shingles of a text in UTF-8, repeats included; A-Z count as a-z.

    Fewer words make one shingle, no words none.
    """
    found = text.lower().split()
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    n = min(words, len(each))
    joined = np.zeros(len(each) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        joined = joined * MIX + each[i:i + len(joined)]
    return joined ^ joined >> np.uint64(32)


def fingerprint(hashes: np.ndarray) -> bytes:
    """The smallest value of each hash function over all shingles; all ones if there are none."""
    least = np.full(HASHES, 2 ** 32 - 1, np.uint64)
    x = hashes & np.uint64(2 ** 32 - 1)
    for at in range(0, len(x), AT_ONCE):
        values = x[at:at + AT_ONCE, None] * FACTORS + SHIFTS >> np.uint64(32)
        least = np.minimum(least, values.min(0))
    return least.astype("<u2").tobytes()


def fingerprints(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return ``columns``, digest and fingerprint of each row.

    Texts with the same words in the same order have the same digest. Null counts as empty.
    """
    types = dict(docs.dtypes)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for *carried, raw in texts:
            raw = raw or b""
            yield *carried, xxhash.xxh3_128_digest(b" ".join(raw.lower().split())), fingerprint(shingles(raw))

    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    return map_texts(docs, rows, f"{schema}, digest binary, fingerprint binary", (*columns, text))


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two fingerprints agree, an estimate of the sets' Jaccard similarity."""
    def same(i: Column) -> Column:
        return F.substring(a, i * WIDTH + 1, F.lit(WIDTH)) == F.substring(b, i * WIDTH + 1, F.lit(WIDTH))

    return F.size(F.filter(F.sequence(F.lit(0), F.lit(HASHES - 1)), same)) / F.lit(float(HASHES))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return row, doc_id, digest, fingerprint and component_id of each row of ``docs``.

    Documents link when their sets of five-word shingles have this Jaccard similarity; the component
    is the smallest doc_id reachable over such links, null if no member has one. ``row`` is the row's
    ``tables.row_id``. Null and empty texts are alike. Repeated rows keep a row each.
    """
    prints = stored(fingerprints(docs.select(row_id(docs).alias("row"), "doc_id", "text"), ("row", "doc_id")), "prints")
    texts = prints.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"))
    distinct = checkpointed(prints.join(texts, "digest").where("row = node").select("node", "digest", "first", "fingerprint"))
    linked = connected_components(_links(docs, distinct.select("node", "fingerprint"), similarity)).toDF("node", "root")
    rooted = distinct.drop("fingerprint").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(found.select("digest", "component_id"), "digest")


def _links(docs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Verified links (a, b) that connect all similar texts which share a band.

    In each band all texts are first compared with one of them, then with others in turn. Only
    texts that this leaves in different groups are then compared with each other, so a text
    with thousands of variants costs thousands of comparisons, not millions.
    """
    size = ROWS * WIDTH
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("fingerprint", i * size + 1, F.lit(size))))
    bands = distinct.select("node", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    apart = checkpointed(bands.join(shared.select("band"), "band").withColumn("group", F.col("node")))
    wanted = stored(apart.select(F.col("node").alias("row")).distinct(), "wanted")  # its size is known to the planner
    texts = stored(docs.select(row_id(docs).alias("row"), "text").join(wanted, "row"), "compared")
    prints = checkpointed(distinct.join(wanted.toDF("node"), "node"))

    def alike(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, one, two in pairs:
            one, two = np.unique(shingles(one or b"")), np.unique(shingles(two or b""))
            both = len(np.intersect1d(one, two, assume_unique=True))
            if both >= similarity * (len(one) + len(two) - both) - 1e-9:
                yield a, b

    def verified(pairs: DataFrame) -> DataFrame:
        near = stored(pairs.distinct().join(prints.toDF("a", "print_a"), "a").join(prints.toDF("b", "print_b"), "b").where(
            likeness(F.col("print_a"), F.col("print_b")) >= AGREED).select("a", "b"), "near")
        # Only the texts of these pairs travel: usually few, which the planner knows from the stored table.
        met = near.select("a", "b", F.explode(F.array("a", "b")).alias("row")).join(texts, "row").groupBy("a", "b").agg(
            F.min_by("text", "row").alias("one"), F.max_by("text", "row").alias("two"))
        return checkpointed(map_texts(met, alike, "a long, b long", ("a", "b", "one", "two")))

    links = None
    for turn in range(HEADS):
        heads = apart.groupBy("band").agg(F.min_by(F.struct("node", "group"), F.xxhash64("node", F.lit(turn))).alias("head"))
        found = verified(apart.join(heads, "band").where(F.col("group") != F.col("head.group")).select(
            F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")))
        links = links.union(found) if links else found
        groups = connected_components(links).toDF("node", "joined")
        apart = apart.join(groups, "node", "left").withColumn("group", F.coalesce("joined", "node")).drop("joined")
        split = apart.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        apart = checkpointed(apart.join(split.select("band"), "band"))
        if apart.isEmpty():
            return links
    apart = apart.select("band", "node", "group")
    rest = apart.toDF("band", "node_a", "group_a").join(apart.toDF("band", "node_b", "group_b"), "band").where(
        "node_a < node_b and group_a <> group_b")
    return links.union(verified(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))))
