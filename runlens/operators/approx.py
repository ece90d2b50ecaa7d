"""Approximate aggregates with stated error bounds, for cheap dashboards at scale.

All three are mergeable sketches computed with partial aggregation, so a hot key costs
one sketch per input partition and the state per group is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of registers): relative standard error about 1.04 / 2**7 = 0.8%,
# and coupon mode below a few thousand distinct values is exact in practice.
HLL_LG_K = 14

# Rank accuracy for percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Frequent-items sketch capacity: count error at most about 3.5 * N / capacity.
TOP_K_CAPACITY = 10_000


def approx_distinct_clients_by_month(fact: DataFrame) -> DataFrame:
    """Approximate distinct named clients per year, month and tool (HLL sketches)."""
    name = F.col("nombre_cliente_canonico")
    named = fact.where(name.isNotNull() & (name != ""))
    return named.groupBy("anio", "mes", "herramienta").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, HLL_LG_K)).cast("bigint").alias("clientes_aprox")
    )


def approx_duration_quantiles_by_process(staged: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of positive durations per process (exact n)."""
    d = F.col("duracion_segundos")
    g = staged.where(d > 0).groupBy("proceso_original").agg(
        F.count(d).alias("n"),
        F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select("proceso_original", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_clients(fact: DataFrame, share: float = 0.01, k: int = 200) -> DataFrame:
    """Named clients whose run count exceeds ``share`` of all runs, from one frequent-items pass.

    Reported when the estimate reaches three quarters of the threshold: with a count
    error below a tenth of the threshold, every client above it is reported and none
    below half of it.
    """
    top = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(nombre_cliente_canonico, {k}, {TOP_K_CAPACITY}) "
               "filter (where nombre_cliente_canonico <> '')").alias("_top"),
    )
    items = top.select("_rows", F.explode("_top").alias("_i")).select(
        "_rows",
        F.col("_i.item").alias("nombre_cliente_canonico"), F.col("_i.count").cast("bigint").alias("ejecuciones_aprox")
    )
    return items.where(F.col("ejecuciones_aprox") >= F.lit(0.75 * share) * F.col("_rows")).drop("_rows")
