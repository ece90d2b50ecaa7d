"""Best-fit packing of documents into training sequences, as a tree of residual rounds.

Each partition packs its own pieces best fit, largest first. Sequences that are full, or that
no other partition could add to, are final at once. The others travel up a tree as single
items: a node packs the open sequences of a few partitions into each other and passes on only
those that may still take something or be taken in.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.bpe import Chunks, is_plain
from runlens.llm.tables import checkpointed, map_texts, read, stored

CAPACITY = 2048
END = b"\0\0\0\0"  # token id 0 ends a document
FAN_IN = 16  # open sequences of so many nodes meet in the next one

SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Put the items, largest first, each into the fullest bin that still holds it.

    Returns each item's bin and offset, and each bin's fill. Ties go to the earlier item.
    """
    where, offset, fill = [0] * len(sizes), [0] * len(sizes), []
    by_gap = defaultdict(list)
    gaps = 0  # bit g is set when some bin has a gap of g
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = gaps >> sizes[i]
        if sizes[i] and fitting:
            gap = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            b, gap = len(fill), capacity
            fill.append(0)
        where[i], offset[i] = b, fill[b]
        fill[b] += sizes[i]
        gap -= sizes[i]
        if gap > 0:
            by_gap[gap].append(b)
            gaps |= 1 << gap
    return where, offset, fill


def emptiest(fill: list[int]) -> list[int]:
    """Rank of each bin, the emptiest first."""
    rank = [0] * len(fill)
    for r, b in enumerate(sorted(range(len(fill)), key=fill.__getitem__)):
        rank[b] = r
    return rank


def _encoder(tokenizer_dir: str):
    """A function from a text to its ids as little-endian bytes, equal to the tokenizer's."""
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    merges = tiktoken.Encoding("bytes", pat_str=SPACED, mergeable_ranks=ranks, special_tokens={})
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    chunks = Chunks(lambda chunk: array("I", merges.encode_ordinary(chunk)).tobytes())

    def encode(text: str) -> bytes:
        if not is_plain(text):
            return array("I", library.encode(text, add_special_tokens=False).ids).tobytes()
        if "  " in text:  # runs of spaces form tokens of their own
            return array("I", merges.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        return chunks[first] + b"".join([chunks[" " + chunk] for chunk in rest])

    return encode


def pieces_of(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: only longer ones are cut, a short piece first."""
    head = n_tokens % capacity
    return [(0, head)] * (head > 0) + [(s, capacity) for s in range(head, n_tokens, capacity)]


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document, followed by the end token, into sequences of ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    the place in the sequence. Null texts count as empty: their piece is the end token alone.
    Repeated rows are packed each for itself. An empty table gives an empty result.
    """
    def rows(texts):
        encode, node = _encoder(tokenizer_dir), TaskContext.get().partitionId()
        out, sizes = [], []
        for doc_id, raw in texts:
            ids = encode((raw or b"").decode()) + END
            for k, (start, n) in enumerate(pieces_of(len(ids) // 4, capacity)):
                out.append((doc_id, k, start, n, zlib.crc32(ids[4 * start:4 * (start + n)])))
                sizes.append(n)
        where, offset, fill = best_fit(sizes, capacity)
        rank = emptiest(fill)
        for row, b, at in zip(out, where, offset):
            yield *row, (node << 33) + b, at, node, fill[b], rank[b]

    packed = stored(map_texts(docs, rows, (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, "
        "node int, fill int, rank int")), "packing")
    moves = _merge_up(packed, capacity)
    return packed.join(moves, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def _merge_up(packed: DataFrame, capacity: int) -> DataFrame:
    """Where open sequences went: sequence_id, into, shift, for those that moved.

    After best fit a node has one sequence at most that is half full or less, so with n nodes
    no more than n sequences can still be taken in. If a node passes on its n emptiest, each of
    them finds a place whenever there is one.
    """
    n = (packed.agg(F.max("node")).first()[0] or 0) + 1
    waiting = packed.where((F.col("offset") == 0) & (F.col("fill") < capacity) & (F.col("rank") < n)).select(
        "sequence_id", "node", "fill")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "sequence_id"], ascending=[False, True], ignore_index=True)
        where, offset, fill = best_fit(group["fill"].tolist(), capacity)
        rank, host = emptiest(fill), {}
        for s, b in zip(group["sequence_id"], where):
            host.setdefault(b, s)
        return pd.DataFrame({
            "sequence_id": group["sequence_id"], "node": group["node"] // FAN_IN, "into": [host[b] for b in where],
            "shift": offset, "fill": [fill[b] for b in where], "rank": [rank[b] for b in where]})

    moves = None
    while n > 1:
        level = checkpointed(waiting.groupBy((F.col("node") / FAN_IN).cast("int")).applyInPandas(
            merge, "sequence_id long, node int, into long, shift long, fill int, rank int"))
        moved = level.where(F.col("into") != F.col("sequence_id")).select("sequence_id", "into", "shift")
        if moves is None:
            moves = moved
        else:
            later = moved.toDF("into", "next", "more")
            moves = checkpointed(moves.join(later, "into", "left").select(
                "sequence_id", F.coalesce("next", "into").alias("into"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")).union(moved))
        waiting = level.where((F.col("into") == F.col("sequence_id")) & (F.col("fill") < capacity)
                              & (F.col("rank") < n)).select("sequence_id", "node", "fill")
        n = -(-n // FAN_IN)
    if moves is None:
        return packed.sparkSession.createDataFrame([], "sequence_id long, into long, shift long")
    return moves


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
