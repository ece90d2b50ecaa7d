"""Datasets behind the dashboard pages: overview, trend, tool, client, user, quality.

Each page is one aggregate over the run fact, joined only to the dimensions it names.
Dimension attributes come in through left joins so that runs without a dimension row
stay in the result (a null group), as a star-schema filter context would keep them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import (
    distinct_clients,
    error_runs,
    ok_runs,
    pct,
    pct_or_zero,
    total_runs,
)
from runlens.functions.status import ERROR, MAIL_NOT_SENT, OK, WITH_REMARKS
from runlens.functions.timeparts import month_label


def executive_summary(fact: DataFrame) -> DataFrame:
    """Total runs, ok runs and distinct clients overall, per month and per tool.

    Months and tools come from one pass with grouping sets; ``grouping_id`` tells them apart,
    so a null month or tool in the data stays a group of its own inside its section. The total
    is an aggregate without groups, which has its row on an empty log too.
    """
    measures = [total_runs().alias("total"), ok_runs().alias("exitosas"), distinct_clients().alias("clientes")]
    columns = ["seccion", "anio", "mes", "herramienta", "total", "exitosas", "clientes"]
    g = fact.groupingSets([["anio", "mes"], ["herramienta"]], "anio", "mes", "herramienta").agg(
        *measures, F.grouping_id().alias("_gid"))
    # grouping_id bits (anio, mes, herramienta): 1 = month, 6 = tool.
    sections = g.withColumn("seccion", F.when(F.col("_gid") == 1, "mes").otherwise("herramienta")).select(*columns)
    total = fact.agg(*measures).withColumn("seccion", F.lit("total"))
    return total.unionByName(sections, allowMissingColumns=True).select(*columns)


SLICERS = {
    "linea_servicio": "gerente_responsable",
    "cliente": "nombre_cliente_canonico",
    "herramienta": "herramienta",
    "usuario": "lower(username)",
}


def executive_summary_by_slicer(fact: DataFrame, since: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
    """The overview page once for every value of every slicer: its total, months and tools.

    ``since`` and ``until``, both included, limit the runs by the date of their start; runs without a
    start then don't count. Null is a value of its own. One pass: runs are first counted by
    everything the page shows, and only these counts are repeated for each slicer.
    """
    day = F.to_date("iniciado")
    for limit, within in ((since, lambda d: day >= d), (until, lambda d: day <= d)):
        if limit is not None:
            fact = fact.where(within(F.lit(limit)))
    shown = fact.groupBy(
        *[F.expr(c).alias(f"_{name}") for name, c in SLICERS.items()], "anio", "mes").agg(
        total_runs().alias("_total"), ok_runs().alias("_ok"))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("segmentador"), F.col(f"_{name}").alias("valor")) for name in SLICERS]))
    sliced = shown.select(each.alias("s"), "*").select(
        "s.*", "anio", "mes", F.col("_herramienta").alias("herramienta"), "_total", "_ok",
        F.coalesce("_cliente", F.lit("")).alias("_cliente"))
    slicer = ["segmentador", "valor"]
    g = sliced.groupingSets([slicer, [*slicer, "anio", "mes"], [*slicer, "herramienta"]], *slicer, "anio", "mes", "herramienta").agg(
        F.sum("_total").alias("total"), F.sum("_ok").alias("exitosas"), F.count_distinct("_cliente").alias("clientes"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits (segmentador, valor, anio, mes, herramienta): 7 = total, 1 = month, 6 = tool.
    section = F.when(F.col("_gid") == 7, "total").when(F.col("_gid") == 1, "mes").otherwise("herramienta")
    return g.select(*slicer, section.alias("seccion"), "anio", "mes", "herramienta", "total", "exitosas", "clientes")


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Runs per month split by normalized status, with success rate and month label."""
    s = F.col("estado_normalizado")
    return (
        fact.groupBy("anio", "mes")
        .agg(
            total_runs().alias("total"),
            F.count_if(s == OK).alias("correctas"),
            F.count_if(s == ERROR).alias("erroneas"),
            F.count_if(s == WITH_REMARKS).alias("con_observaciones"),
            F.count_if(s == MAIL_NOT_SENT).alias("correo_no_enviado"),
        )
        .select(
            "anio", "mes", month_label("mes").alias("nombre_mes"), "total", "correctas", "erroneas",
            "con_observaciones", "correo_no_enviado",
            (F.col("total") - F.col("correctas") - F.col("erroneas") - F.col("con_observaciones")
             - F.col("correo_no_enviado")).alias("otros"),
            pct(F.col("correctas"), F.col("total")).alias("tasa_exito"),
        )
    )


def tool_scorecard(fact: DataFrame) -> DataFrame:
    """Volume, ok and error runs, success rate and share of all runs per tool and scope."""
    g = fact.groupBy("herramienta", "en_relevamiento").agg(
        total_runs().alias("total"), ok_runs().alias("exitosas"), error_runs().alias("erroneas")
    )
    all_rows = g.select(F.sum("total")).scalar()
    return g.select(
        "herramienta", "en_relevamiento", "total", "exitosas", "erroneas",
        pct(F.col("exitosas"), F.col("total")).alias("tasa_exito"),
        pct(F.col("total"), all_rows).alias("share"),
    )


def client_scorecard(fact: DataFrame, k: int = 15) -> DataFrame:
    """The k named clients with most runs: volume, share of all runs, success rate, manager."""
    name = F.col("nombre_cliente_canonico")
    # One aggregation over every row; the share's denominator is summed from it.
    g_all = fact.groupBy("nombre_cliente_canonico").agg(
        total_runs().alias("total"),
        ok_runs().alias("exitosas"),
        F.min("gerente_responsable").alias("_gmin"),
        F.max("gerente_responsable").alias("_gmax"),
    )
    all_rows = g_all.select(F.sum("total")).scalar()
    g = g_all.where(name.isNotNull() & (name != ""))
    return (
        g.orderBy(F.desc("total"), F.asc("nombre_cliente_canonico"))
        .limit(k)
        .select(
            "nombre_cliente_canonico",
            F.when(F.col("_gmin") == F.col("_gmax"), F.col("_gmin")).alias("gerente_responsable"),
            "total",
            pct(F.col("total"), all_rows).alias("share"),
            "exitosas",
            pct(F.col("exitosas"), F.col("total")).alias("tasa_exito"),
        )
    )


def user_scorecard(fact: DataFrame, dim_staff: DataFrame) -> DataFrame:
    """Runs and success rate per lower-cased operator, with line and sub-line from staff.

    Aggregated to one row per user first, then joined to the (fixed-size) staff table.
    """
    g = fact.groupBy(F.lower("username").alias("username")).agg(
        total_runs().alias("total"), ok_runs().alias("exitosas")
    )
    staff = F.broadcast(dim_staff.select(F.col("username").alias("_su"), "Linea", "Sublinea"))
    j = g.join(staff, g["username"] == staff["_su"], "left")
    return j.select(
        "username", "Linea", "Sublinea", "total", "exitosas",
        pct(F.col("exitosas"), F.col("total")).alias("tasa_exito"),
    )


def runs_by_manager_tool(fact: DataFrame) -> DataFrame:
    """Runs and ok runs per responsible manager and tool, unknown clients in the null group."""
    return fact.groupBy("gerente_responsable", "herramienta").agg(
        total_runs().alias("total"), ok_runs().alias("exitosas")
    )


def run_measures_by_month_tool(fact: DataFrame) -> DataFrame:
    """Total, ok and error runs, success rate and distinct clients per year, month and tool."""
    return fact.groupBy("anio", "mes", "herramienta").agg(
        total_runs().alias("total"),
        ok_runs().alias("exitosas"),
        error_runs().alias("erroneas"),
        distinct_clients().alias("clientes"),
    ).select(
        "anio", "mes", "herramienta", "total", "exitosas", "erroneas",
        pct_or_zero(F.col("exitosas"), F.col("total")).alias("tasa_exito"), "clientes",
    )


def data_quality_board(kind_coverage: DataFrame, without_client: DataFrame,
                       dim_clients: DataFrame) -> DataFrame:
    """Client-kind shares, processes without client and placeholder tax IDs in one table."""
    a = kind_coverage.select(
        F.lit("tipo_cliente").alias("seccion"), F.col("tipo_cliente").alias("etiqueta"),
        F.col("ejecuciones").alias("valor"), F.col("porcentaje"),
    )
    b = without_client.select(
        F.lit("sin_cliente").alias("seccion"), F.col("proceso_original").alias("etiqueta"),
        F.col("ejecuciones").alias("valor"), F.lit(None).cast("double").alias("porcentaje"),
    )
    c = dim_clients.where(F.col("cuit_es_dummy")).select(
        F.lit("cuit_dummy").alias("seccion"), F.col("cuit").alias("etiqueta"),
        F.col("ID_Cliente").alias("valor"), F.lit(None).cast("double").alias("porcentaje"),
    )
    return a.unionByName(b).unionByName(c)


def client_kind_by_month(staged: DataFrame) -> DataFrame:
    """Runs per month and client kind, resolved runs and share of the month's runs."""
    g = staged.groupBy("anio", "mes", "tipo_cliente").agg(
        total_runs().alias("ejecuciones"),
        F.count_if(F.col("cuit_cliente") != "").alias("resueltas"),
    )
    from pyspark.sql import Window

    # The window runs over the aggregated rows (months x three kinds), not over runs.
    month_total = F.sum("ejecuciones").over(Window.partitionBy("anio", "mes"))
    return g.select(
        "anio", "mes", "tipo_cliente", "ejecuciones", "resueltas",
        pct(F.col("ejecuciones"), month_total).alias("pct_mes"),
    )


def user_activity_by_week(fact: DataFrame) -> DataFrame:
    """Runs, ok runs and distinct processes per lower-cased operator and ISO week."""
    from runlens.functions.timeparts import iso_week, iso_week_year

    started = fact.where(F.col("iniciado").isNotNull())
    return started.groupBy(
        F.lower("username").alias("username"),
        iso_week_year("iniciado").alias("anio_iso"),
        iso_week("iniciado").alias("semana"),
    ).agg(
        total_runs().alias("total"),
        ok_runs().alias("exitosas"),
        F.count_distinct("proceso_original").alias("procesos"),
    )


def run_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Runs and error share by ISO weekday and hour of start."""
    from runlens.functions.timeparts import iso_weekday

    started = fact.where(F.col("iniciado").isNotNull())
    g = started.groupBy(
        iso_weekday("iniciado").alias("dia"), F.hour("iniciado").cast("int").alias("hora")
    ).agg(total_runs().alias("total"), error_runs().alias("erroneas"))
    return g.withColumn("pct_error", pct(F.col("erroneas"), F.col("total")))


def items_by_tool_month(fact: DataFrame) -> DataFrame:
    """Items processed per tool and month from hand-typed counts, and runs without a count."""
    from runlens.functions.text import strip_text

    v = strip_text("items_count")
    valid = F.coalesce(v.rlike(r"^[0-9]+(\.0+)?$"), F.lit(False))
    number = F.when(valid, F.regexp_extract(v, r"^([0-9]+)", 1).cast("decimal(38,0)"))
    return fact.groupBy("herramienta", "anio", "mes").agg(
        F.coalesce(F.sum(number), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(valid).alias("con_items"),
        F.count_if(~valid).alias("sin_items"),
    )
