"""Benchmark decontamination with a positional inverted index over the training documents.

The index is cut by documents, as search engines do: a segment holds, for some thousand
documents, the sorted positions of each term. Every segment answers all test phrases alone, so
neither postings nor texts are shuffled. A phrase is looked up from its rarest term outwards: the
positions of each further term, shifted by its place in the phrase, must meet those left so far.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import read, stored

SEGMENT_WORDS = 2_000_000
TEST_WORDS = 1_000_000  # words of test items that are looked up, and sent to the tasks, at once
GAP = 64  # free positions between documents, so that no phrase runs from one into the next

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))

INDEX = ("segment bigint, doc_id array<bigint>, n_words array<bigint>, terms array<binary>, lengths array<int>, postings binary")
MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_TABLE).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positions of all words in every document's whole text; serves any set of test items.

    One row per segment: its documents with their word counts, and for each term the positions
    of its occurrences, counted through the segment.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        ids, counts, found, at = [], [], [], 0
        name = TaskContext.get().partitionId() << 33

        def segment() -> pa.RecordBatch:
            term, place = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            order = np.argsort(term, kind="stable")
            return pa.RecordBatch.from_pylist([{
                "segment": name, "doc_id": ids, "n_words": counts, "terms": list(numbers),
                "lengths": np.bincount(term, minlength=len(numbers)).tolist(),
                "postings": place[order].astype("<u4").tobytes()}], _INDEX_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                terms = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                found.append(np.stack([terms, np.arange(at, at + len(words))]))
                ids.append(doc_id.as_py())
                counts.append(len(words))
                at += len(words) + GAP
                if at >= SEGMENT_WORDS:
                    yield segment()
                    numbers, ids, counts, found, at, name = {}, [], [], [], 0, name + 1
        if ids:
            yield segment()

    return stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(segments, INDEX), "postings")


_INDEX_ARROW = pa.schema([
    ("segment", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("terms", pa.list_(pa.binary())),
    ("lengths", pa.list_(pa.int32())), ("postings", pa.binary())])


def _occurrences(phrase: list[bytes], lists: dict[bytes, np.ndarray], slop: int) -> np.ndarray:
    """Positions at which the phrase starts; each further word may stand ``slop`` words off its place."""
    if any(w not in lists for w in phrase):
        return np.empty(0, np.int64)
    order = sorted(range(len(phrase)), key=lambda i: len(lists[phrase[i]]))
    starts = lists[phrase[order[0]]] - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        places = lists[phrase[i]]
        nearest = np.searchsorted(places, starts + (i - slop))
        starts, nearest = starts[nearest < len(places)], nearest[nearest < len(places)]
        starts = starts[places[nearest] - starts - i <= slop]
    return starts


def search(index: DataFrame, items: list[tuple[int, list[bytes]]], window: int = 10, slop: int = 0) -> DataFrame:
    """Find every window of ``window`` consecutive item words, or shorter items whole.

    With ``slop`` 0 these are exact phrases. Otherwise they are proximity matches: each word lies
    within ``slop`` words of its place, counted from the phrase's rarest word, in the same
    document. Returns segment, number in it, doc_id, n_words and matches (item_id, start, end) of
    every document, where overlapping occurrences for one item are one match.
    """
    if 2 * slop + window > GAP:
        raise ValueError(f"a phrase with its slop must not be longer than {GAP} words")
    shared = index.sparkSession.sparkContext.broadcast(pickle.dumps(items))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = pickle.loads(shared.value)
        asked = {w for _, words in tests for w in words}
        for batch in batches:
            for segment in batch.to_pylist():
                postings, upto = np.frombuffer(segment["postings"], "<u4"), np.cumsum(segment["lengths"], dtype=np.int64)
                lists = {term: postings[end - n:end].astype(np.int64) for term, n, end in zip(
                    segment["terms"], segment["lengths"], upto) if term in asked}
                counts = np.array(segment["n_words"])
                begins = np.concatenate(([0], np.cumsum(counts + GAP)[:-1]))
                per_doc: list[list] = [[] for _ in counts]
                for item_id, words in tests:
                    n = min(window, len(words))
                    starts = [_occurrences(words[i:i + n], lists, slop) for i in range(len(words) - n + 1)]
                    starts = np.unique(np.concatenate(starts)) if starts else np.empty(0, np.int64)
                    if not len(starts):
                        continue
                    new = np.flatnonzero(np.diff(starts, prepend=-GAP) > n)
                    ends = starts[np.append(new[1:] - 1, len(starts) - 1)] + n
                    # A loose match may begin a few words before its document.
                    docs = np.searchsorted(begins - GAP // 2, starts[new], side="right") - 1
                    for d, s, e in zip(docs.tolist(), starts[new].tolist(), ends.tolist()):
                        low, high = int(begins[d]), int(begins[d] + counts[d])
                        per_doc[d].append((item_id, max(s, low) - low, min(e, high) - low))
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment["segment"]] * len(counts), pa.int64()), pa.array(range(len(counts)), pa.int64()),
                    pa.array(segment["doc_id"], pa.int64()), pa.array(segment["n_words"], pa.int64()),
                    pa.array([[dict(zip(("item_id", "start", "end"), m)) for m in ms] for ms in per_doc], _MATCHES_ARROW)],
                    ["segment", "number", "doc_id", "n_words", "matches"])

    return index.mapInArrow(
        matches, f"segment bigint, number bigint, doc_id bigint, n_words bigint, matches {MATCHES}")


_MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items with their words, in blocks of about TEST_WORDS words."""
    block, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        if words := words_of(text):
            block.append((item_id, words))
            size += len(words)
        if size >= TEST_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """All matches of test items in the documents' whole texts: doc_id, n_words, matches.

    Null texts have no words, and rows that share a doc_id keep a row each. Items without words
    match nothing. Test items are looked up in blocks of about TEST_WORDS words; the matches of a
    block are stored before the next one is read.
    """
    return search_all(build_index(docs), items, window, slop)


def search_all(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """``find_items`` in an index that ``build_index`` has stored."""
    blocks = _blocks(items)
    block, more = next(blocks), next(blocks, None)
    if more is None:
        return search(index, block, window, slop).select("doc_id", "n_words", "matches")
    found = reduce(DataFrame.union, (
        stored(search(index, b, window, slop), "matches") for b in chain([block, more], blocks)))
    return found.groupBy("segment", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches")).select("doc_id", "n_words", "matches")


def words_hit(matches: str):
    """Number of words inside any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.lit(0).cast("long")

    def add(seen, m):
        new = F.greatest(m["end"] - F.greatest(m["start"], seen["end"]), zero)
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], m["end"]).alias("end"))

    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), add, lambda seen: seen["n"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and which items."""
    found = find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", words_hit("matches").alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
