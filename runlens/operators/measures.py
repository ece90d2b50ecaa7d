"""Measures evaluated under any filters and grouping over the star schema.

``slice_runs`` brings dimension attributes to the fact through left joins keyed on the
fact's own foreign keys (tax ID for clients, lower-cased user for staff), so runs
without a dimension row stay in the result with null attributes; filters on a
dimension attribute then drop them, as a filter flowing from dimension to fact would.

``run_measures`` evaluates total, ok and error runs, success rate and distinct clients
per group. ``compliance`` evaluates expected runs, ok runs of expected (tool, client)
pairs and their ratio per group of the expected table, carrying the expected table's
filters to the runs by pair only (not by month).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import distinct_clients, error_runs, ok_runs, pct_or_zero, total_runs
from runlens.functions.status import OK

CLIENT_ATTRIBUTES = ("ID_Cliente", "nombre_cliente", "cuit_es_dummy")
STAFF_ATTRIBUTES = ("e_mail", "Linea", "Sublinea")
STATUS = "estado_normalizado"


def _predicate(column: str, wanted) -> Column:
    """Filter on one column: a value, a list of values (None matches null), or any
    boolean Column expression (negations, not-null, non-empty)."""
    c = F.col(column)
    if isinstance(wanted, Column):
        return wanted
    if isinstance(wanted, (list, tuple, set, frozenset)):
        values = list(wanted)
        nulls = None in values
        values = [v for v in values if v is not None]
        pred = c.isin(values) if values else F.lit(False)
        return (pred | c.isNull()) if nulls else pred
    if wanted is None:
        return c.isNull()
    return c == wanted


def _where(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    for column, wanted in (filters or {}).items():
        df = df.where(F.coalesce(_predicate(column, wanted), F.lit(False)))
    return df


def slice_runs(fact: DataFrame, columns: Sequence[str], dim_clients: DataFrame | None = None,
               dim_staff: DataFrame | None = None) -> DataFrame:
    """The fact with the client and staff attributes named in ``columns`` attached."""
    df = fact
    want_clients = [c for c in columns if c in CLIENT_ATTRIBUTES and c not in fact.columns]
    if want_clients and dim_clients is not None:
        dim = dim_clients.select(F.col("cuit").alias("_dk"), *want_clients).where(F.col("_dk") != "")
        key = F.when(F.col("cuit_cliente") != "", F.col("cuit_cliente"))
        df = df.join(dim, key == dim["_dk"], "left").drop("_dk")
    want_staff = [c for c in columns if c in STAFF_ATTRIBUTES and c not in fact.columns]
    if want_staff and dim_staff is not None:
        staff = F.broadcast(dim_staff.select(F.col("username").alias("_sk"), *want_staff))
        df = df.join(staff, F.lower(df["username"]) == staff["_sk"], "left").drop("_sk")
    return df


def run_measures(fact: DataFrame, by: Sequence[str], filters: Mapping[str, object] | None = None,
                 dim_clients: DataFrame | None = None, dim_staff: DataFrame | None = None,
                 override_status_filter: bool = False) -> DataFrame:
    """Total, ok and error runs, success rate and distinct clients per group.

    Filters intersect by default. With ``override_status_filter`` a filter on the
    normalized status restricts the run total only, while ok runs count every ok run
    of the other filters (the formula engine's CALCULATE semantics), so the success
    rate can pass 100.
    """
    filters = dict(filters or {})
    df = slice_runs(fact, [*by, *filters], dim_clients, dim_staff)
    status_filter = filters.pop(STATUS, None) if override_status_filter and STATUS in filters else None
    df = _where(df, filters)
    if status_filter is None:
        total, ok, err = total_runs(), ok_runs(), error_runs()
    else:
        in_status = F.coalesce(_predicate(STATUS, status_filter), F.lit(False))
        total, ok, err = F.count_if(in_status), ok_runs(), F.count_if(in_status & (F.col(STATUS) == "Erroneo"))
    g = df.groupBy(*by).agg(total.alias("total"), ok.alias("exitosas"), err.alias("erroneas"),
                            distinct_clients().alias("clientes"))
    return g.withColumn("tasa_exito", pct_or_zero(F.col("exitosas"), F.col("total")))


def compliance(fact: DataFrame, expected: DataFrame, by: Sequence[str],
               filters: Mapping[str, object] | None = None) -> DataFrame:
    """Expected runs, ok runs of expected pairs and compliance per group of the grid.

    ``by`` and ``filters`` name columns of the expected table. Ok runs are matched to the
    filtered expected table by (tool, client name) only, so a month filter narrows the
    expected runs but not the matched runs. Each group's matched runs are the ok runs of
    the distinct pairs in that group.
    """
    exp = _where(expected, filters)
    expected_runs = exp.groupBy(*by).agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    pairs = exp.select(*by, F.col("herramienta").alias("_h"), F.col("nombre_cliente").alias("_n")).distinct()
    ok_per_pair = fact.where(F.col(STATUS) == OK).groupBy(
        F.col("herramienta").alias("_rh"), F.col("nombre_cliente_canonico").alias("_rn")
    ).agg(F.count(F.lit(1)).alias("_ok"))
    matched = pairs.join(ok_per_pair, (pairs["_h"] == ok_per_pair["_rh"]) & (pairs["_n"] == ok_per_pair["_rn"]))
    matched = matched.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(F.sum("_ok").alias("_m"))
    cond = F.lit(True)
    for c in by:
        cond = cond & expected_runs[c].eqNullSafe(matched[f"_by_{c}"])
    j = expected_runs.join(matched, cond, "left")
    m = F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    return j.select(*by, "esperadas", m.alias("exitosas_rve"),
                    pct_or_zero(m, F.col("esperadas")).alias("cumplimiento"))
