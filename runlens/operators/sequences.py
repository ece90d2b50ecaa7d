"""Ordered scans over runs: streaks, sessions, late loads, concurrency, exact quantiles.

A plain window partitioned by process or user would put a whole hot key (a process
holding a third of all runs) into one task. Every ordered scan here is instead split
in two levels:

1. rows are grouped by (key, bucket), where the bucket is a day, an id range or a
   value range, and a window runs inside each bucket;
2. per-bucket summaries (one row per key and bucket, a bounded table) are combined
   with a small window over buckets and joined back as an offset.

The result equals the single ordered scan, but no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.status import ERROR, OK
from runlens.functions.timeparts import signed_seconds

# Default width of id buckets: at most this many runs per bucket.
ID_BUCKET_WIDTH = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                value: Column | str, out: str, inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` per key in (bucket, order) order, in two levels."""
    v = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_v", v)
    frame_end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = df.withColumn("_local", F.coalesce(F.sum("_v").over(w_local), F.lit(0)))
    totals = df.groupBy(*keys, bucket).agg(F.sum("_v").alias("_bt"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, F.coalesce(F.sum("_bt").over(w_b), F.lit(0)).alias("_off"))
    joined = _null_safe_join(local, offsets, [*keys, bucket])
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_v", "_local", "_off")


def running_max_before(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                       value: str, out: str) -> DataFrame:
    """Maximum of ``value`` over the rows strictly before each row, per key, in two levels."""
    w_local = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn("_local", F.max(value).over(w_local))
    maxes = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bm"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxes.select(*keys, bucket, F.max("_bm").over(w_b).alias("_off"))
    joined = _null_safe_join(local, offsets, [*keys, bucket])
    return joined.withColumn(out, F.greatest("_local", "_off")).drop("_local", "_off")


def previous_value(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                   value: str, out: str) -> DataFrame:
    """``value`` of the previous row per key in (bucket, order) order, across buckets."""
    w_local = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_local", F.lag(value).over(w_local)).withColumn(
        "_first", F.row_number().over(w_local) == 1)
    last = df.groupBy(*keys, bucket).agg(
        F.max_by(F.col(value), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])).alias("_bl"))
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    offsets = last.select(*keys, bucket, F.lag("_bl").over(w_b).alias("_prev_bucket_last"))
    joined = _null_safe_join(local, offsets, [*keys, bucket])
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_prev_bucket_last")).otherwise(F.col("_local"))
    ).drop("_local", "_first", "_prev_bucket_last")


# ------------------------------------------------------------------ exact quantiles


def value_bucket(v: Column) -> Column:
    """Monotone log-scale bucket of a number: 64 buckets per doubling of |v|."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(64.0)).cast("bigint")
    return F.when(v >= 0, mag).otherwise(-mag - F.lit(1))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    copies: str | None = None) -> DataFrame:
    """Exact quantiles per key, interpolating linearly at position q*(n-1) from 0.

    Values are first reduced to (value, multiplicity); cumulative counts are computed
    with a two-level scan over log-scale value buckets; each quantile's two order
    statistics are then found with an equi-join on the key (at most two target ranks
    per quantile). Column ``copies``, if named, says how many values a row stands for. Returns keys, n and one column ``q<index>`` per quantile.
    """
    if not keys:
        whole = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs, copies)
        return whole.drop("_all")
    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("_c"))
    vals = vals.withColumn("_b", value_bucket(F.col(value)))
    vals = running_sum(vals, keys, "_b", [value], "_c", "_cum")
    sizes = vals.groupBy(*keys).agg(F.sum("_c").alias("n"))
    targets = sizes.select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("qi"),
                (F.lit(q) * (F.col("n") - 1)).alias("pos"),
            ) for i, q in enumerate(qs)
        ])).alias("_t"),
    ).select(*keys, "n", "_t.qi", "_t.pos")
    targets = targets.withColumn("_lo", F.floor("pos").cast("bigint")).withColumn(
        "_hi", F.ceil("pos").cast("bigint"))
    ranks = targets.select(*keys, "qi", F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    hit = _null_safe_join(vals, ranks, list(keys)).where(
        (F.col("_r") >= F.col("_cum") - F.col("_c")) & (F.col("_r") < F.col("_cum"))
    ).select(*keys, "qi", "_r", F.col(value).alias("_val"))
    lo = hit.select(*keys, "qi", F.col("_r").alias("_lo"), F.col("_val").alias("_vlo"))
    hi = hit.select(*keys, "qi", F.col("_r").alias("_hi"), F.col("_val").alias("_vhi"))
    t = _null_safe_join(targets, lo, [*keys, "qi", "_lo"])
    t = _null_safe_join(t, hi, [*keys, "qi", "_hi"])
    t = t.withColumn("_q", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("pos") - F.col("_lo")))
    return t.groupBy(*keys, "n").pivot("qi", list(range(len(qs)))).agg(F.first("_q")).select(
        *keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(qs))]
    )


# ------------------------------------------------------------------ reports


def failure_streaks(fact: DataFrame) -> DataFrame:
    """Per process, the longest run of consecutive error runs in start order."""
    rows = fact.dropDuplicates(["id"]).where(
        F.col("iniciado").isNotNull() & F.col("proceso_original").isNotNull()
    ).select(
        "id", "proceso_original", "iniciado",
        (F.col("estado_normalizado") == "Erroneo").alias("_err"),
        F.to_date("iniciado").alias("_day"),
    ).withColumn("_err", F.coalesce(F.col("_err"), F.lit(False)))
    # Error rows sharing the count of non-error rows before them form one streak.
    islands = running_sum(rows, ["proceso_original"], "_day", ["iniciado", "id"],
                          F.when(F.col("_err"), 0).otherwise(1), "_island")
    streaks = islands.where(F.col("_err")).groupBy("proceso_original", "_island").agg(
        F.count(F.lit(1)).alias("racha"), F.min("iniciado").alias("desde"), F.max("iniciado").alias("hasta"),
    )
    best = streaks.groupBy("proceso_original").agg(
        F.max_by(F.struct("racha", "desde", "hasta"), F.struct(F.col("racha"), -F.col("_island"))).alias("_b")
    )
    return best.select("proceso_original", F.col("_b.racha").cast("bigint").alias("racha"),
                       F.col("_b.desde").alias("desde"), F.col("_b.hasta").alias("hasta"))


def run_sessions(staged: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per lower-cased user, sessions of runs whose starts are less than ``gap`` apart."""
    rows = staged.dropDuplicates(["id"]).where(
        F.col("iniciado").isNotNull() & F.col("username").isNotNull()
    ).select(
        "id", F.lower("username").alias("username"), "iniciado", "finalizado",
        F.to_date("iniciado").alias("_day"),
    )
    rows = previous_value(rows, ["username"], "_day", ["iniciado", "id"], "iniciado", "_prev")
    new = F.col("_prev").isNull() | (signed_seconds("_prev", "iniciado") >= gap_seconds)
    rows = running_sum(rows, ["username"], "_day", ["iniciado", "id"], F.when(new, 1).otherwise(0), "_session")
    return rows.groupBy("username", "_session").agg(
        F.min("iniciado").alias("inicio"),
        F.greatest(F.max("iniciado"), F.max("finalizado")).alias("fin"),
        F.count(F.lit(1)).alias("ejecuciones"),
    ).drop("_session")


def late_loaded_runs(runs: DataFrame, id_bucket_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Runs whose start is earlier than some run with a smaller id, and by how much."""
    rows = runs.where(F.col("iniciado").isNotNull()).select(
        "id", "iniciado", F.floor(F.col("id") / F.lit(id_bucket_width)).alias("_bucket")
    )
    rows = running_max_before(rows, [], "_bucket", ["id"], "iniciado", "_prev_max")
    late = rows.where(F.col("_prev_max") > F.col("iniciado"))
    return late.select("id", "iniciado", signed_seconds("iniciado", "_prev_max").alias("retraso"))


def concurrent_runs_peak(staged: DataFrame) -> DataFrame:
    """Per start date, the most runs in progress at one instant and the earliest such instant.

    A run is in progress on [start, finish); a run with equal ends only at its start.
    Events are aggregated per instant, midnights of start dates are added as
    candidate instants, and the running count is a two-level prefix sum by day.
    """
    runs = staged.dropDuplicates(["id"]).where(
        F.col("iniciado").isNotNull() & F.col("finalizado").isNotNull()
        & (F.col("finalizado") >= F.col("iniciado"))
    ).select("iniciado", "finalizado")
    zero = F.col("finalizado") == F.col("iniciado")
    starts = runs.select(F.col("iniciado").alias("t"), F.lit(1).alias("plus"), F.lit(0).alias("minus"),
                         F.when(zero, 1).otherwise(0).alias("z"))
    ends = runs.where(~zero).select(F.col("finalizado").alias("t"), F.lit(0).alias("plus"),
                                    F.lit(1).alias("minus"), F.lit(0).alias("z"))
    dates = runs.select(F.to_date("iniciado").alias("d")).distinct()
    midnights = dates.select(F.col("d").cast("timestamp_ntz").alias("t"), F.lit(0).alias("plus"),
                             F.lit(0).alias("minus"), F.lit(0).alias("z"))
    events = starts.unionByName(ends).unionByName(midnights).groupBy("t").agg(
        F.sum("plus").alias("plus"), F.sum("minus").alias("minus"), F.sum("z").alias("z")
    ).withColumn("_day", F.to_date("t"))
    events = running_sum(events, [], "_day", ["t"], F.col("plus") - F.col("minus") - F.col("z"), "_c")
    values = events.select("t", "_day", "plus", (F.col("_c") + F.col("z")).alias("v"))
    candidates = values.join(dates, values["_day"] == dates["d"], "left_semi").where(
        (F.col("plus") > 0) | (F.col("t") == F.col("_day").cast("timestamp_ntz"))
    )
    return candidates.groupBy(F.col("_day").alias("fecha")).agg(
        F.max("v").cast("bigint").alias("pico"),
        F.min_by(F.col("t"), F.struct(-F.col("v"), F.col("t"))).alias("momento"),
    )


def run_duration_outliers(staged: DataFrame, k: float = 3.0, min_runs: int = 4) -> DataFrame:
    """Runs whose duration exceeds q3 + k*(q3 - q1) of their process (exact quartiles)."""
    rows = staged.dropDuplicates(["id"]).where(F.col("duracion_segundos") > 0).select(
        "id", "proceso_original", "duracion_segundos")
    q = exact_quantiles(rows, ["proceso_original"], "duracion_segundos", [0.25, 0.75])
    limits = q.where(F.col("n") >= min_runs).select(
        "proceso_original", (F.col("q1") + F.lit(k) * (F.col("q1") - F.col("q0"))).alias("limite"))
    j = _null_safe_join(rows, limits, ["proceso_original"])
    return j.where(F.col("duracion_segundos") > F.col("limite")).select(
        "id", "proceso_original", "duracion_segundos", "limite")


def month_over_month_by_tool(fact: DataFrame) -> DataFrame:
    """Runs per tool and month with the previous calendar month's runs and the change."""
    g = fact.where(F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col("herramienta").isNotNull()) \
        .groupBy("herramienta", "anio", "mes").agg(F.count(F.lit(1)).alias("total"))
    prev = g.select(
        F.col("herramienta").alias("_h"),
        F.when(F.col("mes") == 12, F.col("anio") + 1).otherwise(F.col("anio")).alias("_a"),
        F.when(F.col("mes") == 12, F.lit(1)).otherwise(F.col("mes") + 1).cast("bigint").alias("_m"),
        F.col("total").alias("_prev"),
    )
    j = g.join(prev, (g["herramienta"] == prev["_h"]) & (g["anio"] == prev["_a"]) & (g["mes"] == prev["_m"]), "left")
    anterior = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return j.select(
        "herramienta", "anio", "mes", "total", anterior.alias("anterior"),
        F.when(anterior != 0, (F.col("total") - anterior) / anterior * F.lit(100.0)).alias("cambio_pct"),
    )


def rolling_success_rate_weekly(fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Per tool and ISO week, totals and success rate over that week and the ones before.

    Each week's counts are spread to the ``weeks`` weeks whose window contains it and
    summed there, an equi-join-free expansion by a bounded factor.
    """
    from runlens.functions.timeparts import week_monday

    g = fact.where(F.col("iniciado").isNotNull() & F.col("herramienta").isNotNull()).groupBy(
        "herramienta", week_monday("iniciado").alias("semana_inicio")
    ).agg(F.count(F.lit(1)).alias("total"),
          F.count_if(F.col("estado_normalizado") == "Correcto").alias("exitosas"))
    spread = g.select(
        "herramienta", "total", "exitosas",
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_k"), "semana_inicio",
    ).select(
        "herramienta", F.date_add("semana_inicio", F.col("_k") * 7).alias("_w"), "total", "exitosas"
    ).groupBy("herramienta", "_w").agg(F.sum("total").alias("total_4s"), F.sum("exitosas").alias("exitosas_4s"))
    j = g.join(spread, (g["herramienta"] == spread["herramienta"]) & (g["semana_inicio"] == spread["_w"]), "left") \
        .drop(spread["herramienta"])
    return j.select(
        "herramienta", "semana_inicio", "total", "exitosas",
        F.col("total_4s").cast("bigint").alias("total_4s"), F.col("exitosas_4s").cast("bigint").alias("exitosas_4s"),
        (F.col("exitosas_4s") / F.col("total_4s") * F.lit(100.0)).alias("tasa_4s"),
    )


# ------------------------------------------------------------------ recovery of failed runs


def error_recovery(fact: DataFrame) -> DataFrame:
    """For every failed run, the next ok run of the same process and client; null while there is none.

    Runs without a start, process or client take no part; the empty client is one of its own.
    Copies of a run count once. A day's runs are scanned in one window, later days through their
    first ok run.
    """
    keys = ["proceso_original", "nombre_cliente_canonico"]
    runs = fact.select("id", *keys, "iniciado", "estado_normalizado").where(
        F.col("estado_normalizado").isin(OK, ERROR)).dropna(subset=["iniciado", *keys]).dropDuplicates(["id"])
    ok = F.col("estado_normalizado") == OK
    runs = runs.withColumn("_day", F.to_date("iniciado")).withColumn("_ok", F.when(ok, F.struct("iniciado", "id")))
    # Backwards in time, and failures first, so that an ok run of the same moment doesn't count as later.
    later = Window.partitionBy(*keys, "_day").orderBy(F.desc("iniciado"), ok).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy(*keys, "_day").agg(F.min("_ok").alias("_first")).select(
        *keys, "_day", F.min("_first").over(later_days).alias("_next_day"))
    found = runs.withColumn("_same_day", F.min("_ok").over(later)).where(~ok).join(days, [*keys, "_day"])
    success = F.coalesce("_same_day", "_next_day")
    return found.select("id", *keys, "iniciado", success["id"].alias("id_exito"), success["iniciado"].alias("exito"))
