"""Connected components of very large graphs, without a hot task and in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` holds a pair of comparable values per row, in its first two columns; null ends
    and self-links are ignored. Returns (node, component), without nodes that have no link.

    Alternates two star steps: each node's larger neighbours, then its smaller ones, are
    linked to the smallest node known in the neighbourhood. Paths shrink by half or more, so the
    rounds grow with the logarithm of the longest path. Every step is a minimum per node and a
    join with these minima; each round is written as a reliable checkpoint.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select("v", "v").distinct()).toDF("node", "component")
        before = now
