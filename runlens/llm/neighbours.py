"""Approximate nearest neighbours along shifted space-filling curves.

Several Hilbert curves run through different random projections of the vectors, each shifted by
its own offset. Along every curve the rows are cut into ranges of equal size; a query meets its
own range and the two beside it, and what all curves find is merged and ranked by the exact
distance. A pair that one curve tears apart is close on another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, read

AXES, BITS = 6, 9  # a key holds 54 bits
GROUP_ROWS, GROUP_QUERIES = 8192, 1024  # that a task compares at once


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of integers below 2**bits) on the Hilbert curve through the cube.

    Walks from the coarsest bit to the finest: the path inside each half is the whole path,
    mirrored or with two axes exchanged.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    gray = np.bitwise_xor.accumulate(x, axis=0)
    key, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in gray:
            key = key << 1 | (axis >> level & 1) ^ parity
        parity ^= gray[-1] >> level & 1
    return key


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v) whose vector takes part, in double precision; repeated rows once."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & (F.size("v") > 0)
        & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
        & F.exists("v", lambda x: x != 0))
    return v.distinct()


def nearest(vectors: DataFrame, queries, k: int = 10, curves: int = 8, ranges: int = 16, seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows found for each row that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than the most common
    one. Of equal vectors only the k + 1 smallest ids are indexed: the others cannot rank.
    """
    spark, window = vectors.sparkSession, Window.partitionBy
    v = _usable(vectors)
    common = v.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, n = common["d"], common["count"]
    v = v.where(F.size("v") == dims)
    first = v.withColumn("copy", F.row_number().over(window("v").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    asked = v.where(queries)
    alike = asked.groupBy("v").agg(F.min("vec_id").alias("query"))  # equal queries are searched once

    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(dims, min(AXES, dims))))[0] for _ in range(curves)]
    shifts = rng.random((curves, min(AXES, dims)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, dims)
            found = []
            for turn, shift in zip(turns, shifts):
                # Squeezed into the unit cube axis by axis, so that no far vector sets the scale.
                place = np.arctan(x @ turn * np.sqrt(dims) / scale) / np.pi + 0.5
                found.append(hilbert_keys(((place + shift) / 2 * (1 << BITS)).astype(np.int64), BITS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, found)], [*batch.schema.names, *(f"c{i}" for i in range(curves))])

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    scale = v.agg(F.percentile_approx(norm, 0.5)).first()[0]
    columns = [f"c{i}" for i in range(curves)]
    schema = "vec_id long, v array<double>, " + ", ".join(f"{c} long" for c in columns)
    rows = checkpointed(first.select("vec_id", "v").mapInArrow(keys, schema))
    indexed = rows.count()
    # A range holds enough rows for all neighbours, so that small tables are searched whole.
    ranges = max(1, min(ranges, indexed // (2 * (k + 1))))
    cuts = rows.approxQuantile(columns, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = [sorted(set(c)) for c in cuts] or [[] for _ in columns]  # equal bounds would leave ranges empty

    def placed(df: DataFrame) -> DataFrame:
        place = [F.struct(F.lit(i).alias("curve"), sum(
            ((F.col(c) > b).cast("int") for b in bounds[i]), F.lit(0)).alias("range")) for i, c in enumerate(columns)]
        return df.select("vec_id", "v", F.explode(F.array(*place)).alias("at")).select("vec_id", "v", "at.*")

    # A range longer than a group is dealt into parts, and so are the queries that meet it.
    parts = -(-n // (ranges * GROUP_ROWS))
    sets = -(-alike.count() * 3 // (ranges * GROUP_QUERIES)) or 1

    def every(m: int):
        return F.explode(F.sequence(F.lit(0), F.lit(m - 1)))

    dealt = placed(rows).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "set", every(sets))
    searched = placed(alike.select(F.col("query").alias("vec_id"), "v").mapInArrow(keys, schema)).withColumn(
        "set", F.pmod(F.xxhash64("vec_id"), F.lit(sets)).cast("int")).withColumn("part", every(parts)).withColumn(
        "range", F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1)))

    def rank(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if data.empty or wanted.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        ids, x, out = data["vec_id"].to_numpy(), np.stack(data["v"]), []
        for query, at in zip(wanted["vec_id"], wanted["v"]):
            far = np.sqrt(((x - at) ** 2).sum(1))
            near = np.flatnonzero(far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)])
            near = near[np.lexsort((ids[near], far[near]))][:k + 1]
            out.append(pd.DataFrame({"query": query, "vec_id": ids[near], "score": far[near]}))
        return pd.concat(out)

    group = ["curve", "range", "part", "set"]
    found = dealt.groupBy(*group).cogroup(searched.groupBy(*group)).applyInPandas(
        rank, "query long, vec_id long, score double").distinct()
    order = [F.col("score"), F.col("vec_id")]
    found = found.withColumn("r", F.row_number().over(window("query").orderBy(*order))).where(F.col("r") <= k + 1)
    each = asked.join(alike, "v").select(F.col("vec_id").alias("query_id"), "query").join(found.drop("r"), "query")
    return each.where("query_id <> vec_id").withColumn(
        "rank", F.row_number().over(window("query_id").orderBy(*order))).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
