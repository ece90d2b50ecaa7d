"""Hard negatives: rows of another label that score a little below an anchor's own positives.

Anchors meet all rows in blocks. Each score leaves its block under the key (anchor, descending
score, id); the shuffle gathers an anchor's keys in one partition and sorts them there. A single
pass then opens a window of scores at each positive and fills it with the negatives that follow,
so no anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, map_texts

BLOCK_ROWS, BLOCK_ANCHORS, AT_ONCE = 4096, 1024, 64  # AT_ONCE anchors are scored together
EXACT = 2 ** 53  # whole numbers below it are exact as doubles
LONGEST = 2 ** 63 - 1


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits they stay at the ends of the range."""
    largest = max(np.abs(anchors).max(initial=0), np.abs(rows).max(initial=0))
    if largest ** 2 * rows.shape[1] < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors) @ whole(rows).T, -LONGEST, LONGEST).astype(np.int64)


def _worth_sending(scores, same, ids, positives: int, negatives: int, least: int) -> np.ndarray:
    """Places of an anchor's rows in a block that can still be among its results.

    Only the block's best positives can be the anchor's best. Negatives must reach ``least`` percent
    of the anchor's last positive, which is no lower than the block's; of equal ones the first count.
    """
    order = np.lexsort((ids, -scores))
    own = order[same[order]][:positives]
    floor = int(scores[own[-1]]) if len(own) == positives else 0
    others = order[~same[order]]
    others = others[scores[others] >= -(-max(floor, 0) * least // 100)]
    value = scores[others]
    others = others[np.concatenate([np.ones(min(negatives, len(value)), bool), value[negatives:] != value[:-negatives]])]
    return np.concatenate([own, others])


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` holds vec_id, embedding and label; ``anchors`` is a condition on it. Components count
    as floor(scale x), a score is the inner product with the anchor, and higher scores come first,
    then smaller ids. An anchor's ``positives`` are its first other rows of the same label; each gets
    its first ``negatives`` of other labels whose score lies within ``window``, in percent of the
    positive's, both ends included.

    Rows with a null id, label or vector, or a null or non-finite component take no part. Of rows
    with the same id the smallest (label, vector) counts. Vectors of different lengths never meet.
    """
    least, most = window
    v = F.col("embedding").cast("array<double>")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall(
        v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False)))  # NaN is above infinity
    rows = checkpointed(usable.select(
        "vec_id", F.struct(F.col("label").cast("string").alias("label"), "embedding").alias("row"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")).groupBy("vec_id").agg(
        F.min("row").alias("row"), F.max("anchor").alias("anchor")))
    asked = rows.where("anchor")
    parts, sets = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_ANCHORS) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("dims"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    def score(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(wanted):
            ids, labels, x = _arrays(block, scale)
            asked_ids, asked_labels, y = _arrays(wanted, scale)
            for at in range(0, len(asked_ids), AT_ONCE):
                for anchor, label, scores in zip(asked_ids[at:], asked_labels[at:], _scores(y[at:at + AT_ONCE], x)):
                    other = np.flatnonzero(ids != anchor)
                    s, same = scores[other], labels[other] == label
                    sent = _worth_sending(s, same, ids[other], positives, negatives, least)
                    found.append(np.stack([np.full(len(sent), anchor), -s[sent], ~same[sent], ids[other][sent]]))
        keys = np.concatenate(found, 1) if found else np.empty((4, 0), np.int64)
        return pa.table([*map(pa.array, keys)], ["anchor", "descending", "negative", "id"])

    group = ["part", "set", "dims"]
    keys = dealt(rows, "part", parts, "set", sets).groupBy(*group).cogroup(
        dealt(asked, "set", sets, "part", parts).groupBy(*group)).applyInArrow(
        score, "anchor long, descending long, negative long, id long")
    # A positive comes before negatives of its own score, which count for a positive of score zero.
    key = ["anchor", "descending", "negative", "id"]

    def mine(ordered: Iterator[tuple]) -> Iterator[tuple]:
        anchor, seen, opened = None, 0, []
        for at, descending, negative, row in ordered:
            if at != anchor:
                anchor, seen, opened = at, 0, []
            if not negative:
                if seen < positives:
                    seen += 1
                    opened.append([row, -descending, 0])
            elif opened:
                for place in opened:
                    positive, best, taken = place
                    if least * best <= -100 * descending <= most * best:
                        place[2] += 1
                        yield anchor, positive, taken + 1, row, best, -descending
                opened = [p for p in opened if p[2] < negatives and -100 * descending >= least * p[1]]

    return map_texts(keys.repartition("anchor").sortWithinPartitions(*key), mine, (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"), key)


def _arrays(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-numbered components of a block's vectors, which have the same length."""
    table = table.combine_chunks()
    flat = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return (table["vec_id"].to_numpy(), table["label"].to_numpy(),
            np.floor(flat * scale).reshape(len(table), len(flat) // len(table)))
