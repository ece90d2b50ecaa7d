"""Actual-versus-expected measures: compliance, gaps, unexpected runs, demand.

The fact is always aggregated to the grain of the comparison before it meets the
expected grid, so the join sees one row per key on each side and a client holding a
third of all runs costs no more than any other key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir

from runlens.functions.measures import pct_or_zero, total_runs
from runlens.functions.status import OK


def _ok(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("estado_normalizado") == OK)


def _manager_per_pair(requirements: DataFrame) -> DataFrame:
    """Manager of each required (client name, tool) pair when the rows agree on one."""
    req = requirements.where(F.col("usa_herramienta"))
    return req.groupBy("nombre_cliente", "herramienta").agg(
        F.when(
            (F.count_distinct("gerente_responsable") == 1)
            & (F.count_if(F.col("gerente_responsable").isNull()) == 0),
            F.min("gerente_responsable"),
        ).alias("gerente_responsable")
    )


def actual_vs_expected(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected and ok runs per client, tool, year and month, with compliance percent."""
    keys = ["nombre_cliente", "herramienta", "anio", "mes"]
    exp = expected.groupBy(*keys).agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    act = (
        _ok(fact)
        .groupBy(
            F.col("nombre_cliente_canonico").alias("_n"), F.col("herramienta").alias("_h"),
            F.col("anio").alias("_a"), F.col("mes").alias("_m"),
        )
        .agg(total_runs().alias("_ok"))
    )
    cond = (
        (exp["nombre_cliente"] == act["_n"]) & (exp["herramienta"] == act["_h"])
        & (exp["anio"] == act["_a"]) & (exp["mes"] == act["_m"])
    )
    j = exp.join(act, cond, "left")
    return j.select(
        *keys, "esperadas",
        F.coalesce(F.col("_ok"), F.lit(0)).cast("bigint").alias("exitosas"),
        (F.coalesce(F.col("_ok"), F.lit(0)) / F.col("esperadas") * F.lit(100.0)).alias("cumplimiento"),
    )


def compliance_by_tool(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Per tool: expected runs, ok runs of expected pairs (any month) and compliance."""
    exp = expected.groupBy("herramienta").agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    pairs = expected.select(F.col("herramienta").alias("_h"), F.col("nombre_cliente").alias("_n")).distinct()
    ok = _ok(fact).groupBy("herramienta", "nombre_cliente_canonico").agg(total_runs().alias("_c"))
    matched = ok.join(pairs, (ok["herramienta"] == pairs["_h"]) & (ok["nombre_cliente_canonico"] == pairs["_n"]), "left_semi")
    act = matched.groupBy(F.col("herramienta").alias("_t")).agg(F.sum("_c").alias("_ok"))
    j = exp.join(act, exp["herramienta"].eqNullSafe(act["_t"]), "left")
    ok_n = F.coalesce(F.col("_ok"), F.lit(0)).cast("bigint")
    return j.select(
        "herramienta", "esperadas", ok_n.alias("exitosas_rve"),
        pct_or_zero(ok_n, F.col("esperadas")).alias("cumplimiento"),
    )


def executed_vs_expected_tools(fact: DataFrame, expected: DataFrame, requirements: DataFrame) -> DataFrame:
    """Per manager: distinct expected tools against distinct tools run ok, in scope, by
    the manager's expected clients (matched on client only)."""
    req = requirements.where(F.col("usa_herramienta")).select(
        "gerente_responsable", "cuit", "nombre_cliente", "herramienta"
    ).distinct()
    managers = req.select("gerente_responsable").distinct()
    exp_keys = expected.select("cuit", "nombre_cliente", "herramienta").distinct()
    cond = (
        req["cuit"].eqNullSafe(exp_keys["cuit"])
        & req["nombre_cliente"].eqNullSafe(exp_keys["nombre_cliente"])
        & req["herramienta"].eqNullSafe(exp_keys["herramienta"])
    )
    mine = req.join(exp_keys, cond, "left_semi")
    expected_tools = mine.groupBy("gerente_responsable").agg(
        F.count_distinct("herramienta").alias("herramientas_esperadas")
    )
    clients = mine.select(F.col("gerente_responsable").alias("_g"), F.col("nombre_cliente").alias("_n")).distinct()
    ran = (
        _ok(fact).where(F.col("en_relevamiento"))
        .select(F.col("nombre_cliente_canonico").alias("_c"), F.col("herramienta").alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
    )
    executed = (
        clients.join(ran, clients["_n"] == ran["_c"], "inner")
        .groupBy("_g").agg(F.count_distinct("_t").alias("herramientas_ejecutadas"))
    )
    out = managers.join(expected_tools, managers["gerente_responsable"].eqNullSafe(expected_tools["gerente_responsable"]), "left") \
        .select(managers["gerente_responsable"], "herramientas_esperadas")
    out = out.join(executed, out["gerente_responsable"].eqNullSafe(executed["_g"]), "left")
    return out.select(
        "gerente_responsable",
        F.coalesce(F.col("herramientas_esperadas"), F.lit(0)).cast("bigint").alias("herramientas_esperadas"),
        F.coalesce(F.col("herramientas_ejecutadas"), F.lit(0)).cast("bigint").alias("herramientas_ejecutadas"),
    )


def missing_expected_runs(fact: DataFrame, expected: DataFrame, requirements: DataFrame) -> DataFrame:
    """Required client, tool and month combinations with no ok run at all."""
    keys = ["nombre_cliente", "herramienta", "anio", "mes"]
    exp = expected.groupBy(*keys).agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    ok = _ok(fact).select(
        F.col("nombre_cliente_canonico").alias("_n"), F.col("herramienta").alias("_h"),
        F.col("anio").alias("_a"), F.col("mes").alias("_m"),
    ).distinct()
    cond = (
        (exp["nombre_cliente"] == ok["_n"]) & (exp["herramienta"] == ok["_h"])
        & (exp["anio"] == ok["_a"]) & (exp["mes"] == ok["_m"])
    )
    gaps = exp.join(ok, cond, "left_anti")
    mgr = _manager_per_pair(requirements).select(
        F.col("nombre_cliente").alias("_mn"), F.col("herramienta").alias("_mh"), "gerente_responsable"
    )
    j = gaps.join(mgr, (gaps["nombre_cliente"] == mgr["_mn"]) & (gaps["herramienta"] == mgr["_mh"]), "left")
    return j.select(*keys, "esperadas", "gerente_responsable")


def unexpected_runs(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Ok, in-scope runs of named client-tool pairs that the survey does not require."""
    name = F.col("nombre_cliente_canonico")
    runs = _ok(fact).where(F.col("en_relevamiento") & name.isNotNull() & (name != ""))
    agg = runs.groupBy("nombre_cliente_canonico", "herramienta").agg(
        total_runs().alias("ejecuciones"),
        F.count_distinct(F.when(F.col("anio").isNotNull() & F.col("mes").isNotNull(),
                                F.struct("anio", "mes"))).alias("meses"),
    )
    pairs = expected.select(F.col("nombre_cliente").alias("_n"), F.col("herramienta").alias("_h")).distinct()
    return agg.join(
        pairs, (agg["nombre_cliente_canonico"] == pairs["_n"]) & (agg["herramienta"] == pairs["_h"]), "left_anti"
    )


def compliance_by_manager_month(avse: DataFrame, requirements: DataFrame) -> DataFrame:
    """Period-aligned compliance rolled up per responsible manager and month."""
    mgr = _manager_per_pair(requirements).select(
        F.col("nombre_cliente").alias("_mn"), F.col("herramienta").alias("_mh"), "gerente_responsable"
    )
    j = avse.join(mgr, (avse["nombre_cliente"] == mgr["_mn"]) & (avse["herramienta"] == mgr["_mh"]), "left")
    g = j.groupBy("gerente_responsable", "anio", "mes").agg(
        F.sum("esperadas").cast("bigint").alias("esperadas"), F.sum("exitosas").cast("bigint").alias("exitosas")
    )
    return g.withColumn("cumplimiento", pct_or_zero(F.col("exitosas"), F.col("esperadas")))


def compliance_by_service_line(fact: DataFrame, expected: DataFrame, staff: DataFrame) -> DataFrame:
    """Period-aligned compliance of each staff service line and month.

    Staff filters reach the runs but not the expected table, so every line is measured against all
    expected runs of the month. Runs of operators without a roster row count for the null line, which
    is always present. The roster does not grow and is broadcast.
    """
    lines = staff.select("Linea").union(staff.sparkSession.createDataFrame([(None,)], "Linea string")).distinct()
    months = expected.groupBy("anio", "mes").agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    by_user = _ok(fact).groupBy(
        F.lower("username").alias("_user"), F.col("nombre_cliente_canonico").alias("nombre_cliente"), "herramienta",
        "anio", "mes").agg(total_runs().alias("_ok"))
    matched = by_user.join(expected, ["nombre_cliente", "herramienta", "anio", "mes"], "left_semi")
    roster = F.broadcast(staff.select(F.col("username").alias("_user"), "Linea"))
    done = matched.join(roster, "_user", "left").groupBy(
        F.col("Linea").alias("_line"), F.col("anio").alias("_a"), F.col("mes").alias("_m")).agg(F.sum("_ok").alias("_ok"))
    grid = months.crossJoin(F.broadcast(lines))  # a few lines times the months
    j = grid.join(done, grid["Linea"].eqNullSafe(done["_line"]) & (grid["anio"] == done["_a"]) & (grid["mes"] == done["_m"]), "left")
    ok = F.coalesce("_ok", F.lit(0)).cast("bigint")
    return j.select("Linea", "anio", "mes", "esperadas", ok.alias("exitosas"),
                    (ok / F.col("esperadas") * F.lit(100.0)).alias("cumplimiento"))


def lost_to_spelling(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Ok runs that no expected client-tool pair equals, though one does but for case, accents or spacing."""
    from runlens.operators.resolve import folded

    runs = _ok(fact).where("nombre_cliente_canonico <> '' and herramienta <> ''").groupBy(
        F.col("nombre_cliente_canonico").alias("nombre_corrida"), F.col("herramienta").alias("herramienta_corrida")).agg(
        total_runs().alias("exitosas"))
    pairs = expected.select("nombre_cliente", "herramienta").distinct()
    missed = runs.join(pairs, (runs["nombre_corrida"] == pairs["nombre_cliente"])
                       & (runs["herramienta_corrida"] == pairs["herramienta"]), "left_anti")
    keyed = missed.withColumns({"_n": folded(F.col("nombre_corrida")), "_h": folded(F.col("herramienta_corrida"))})
    return keyed.join(pairs.withColumns({"_n": folded(F.col("nombre_cliente")), "_h": folded(F.col("herramienta"))}), ["_n", "_h"]).select(
        "nombre_corrida", "herramienta_corrida", "nombre_cliente", "herramienta", "exitosas")


def name_matching_impact(runs: DataFrame, names: DataFrame, expected: DataFrame) -> DataFrame:
    """Ok runs per expected combination under two resolutions of the client names, side by side.

    ``runs`` holds cliente, herramienta, anio and mes of the ok runs; ``names`` the client name of each
    distinct cliente under both resolutions (antes, despues). Runs are read and counted once; only
    the counts are then dealt out to the names.
    """
    keys = ["nombre_cliente", "herramienta", "anio", "mes"]
    counts = runs.groupBy("cliente", "herramienta", "anio", "mes").agg(total_runs().alias("_ok"))
    named = counts.join(names.withColumnRenamed("cliente", "_c"), F.col("cliente").eqNullSafe(F.col("_c")))
    both = F.array(F.struct(F.col("antes").alias("nombre_cliente"), F.col("_ok").alias("_a"), F.lit(0).cast("bigint").alias("_d")),
                   F.struct(F.col("despues").alias("nombre_cliente"), F.lit(0).cast("bigint").alias("_a"), F.col("_ok").alias("_d")))
    done = named.select("herramienta", "anio", "mes", F.inline(both)).groupBy(*keys).agg(
        F.sum("_a").alias("_a"), F.sum("_d").alias("_d"))
    exp = expected.groupBy(*keys).agg(F.sum("ejecuciones_esperadas").cast("bigint").alias("esperadas"))
    same = reduce(Column.__and__, (exp[k] == done[k] for k in keys))
    return exp.join(done, same, "left").select(
        *(exp[k] for k in keys), "esperadas", F.coalesce("_a", F.lit(0)).cast("bigint").alias("exitosas_antes"),
        F.coalesce("_d", F.lit(0)).cast("bigint").alias("exitosas_despues"))


def days_since_last_success(fact: DataFrame, requirements: DataFrame) -> DataFrame:
    """Per required pair, the last ok run and whole days before the data's last start."""
    pairs = requirements.where(F.col("usa_herramienta")).select("nombre_cliente", "herramienta").distinct()
    last_ok = _ok(fact).groupBy(
        F.col("nombre_cliente_canonico").alias("_n"), F.col("herramienta").alias("_h")
    ).agg(F.max("iniciado").alias("ultima_exitosa"))
    ref = fact.select(F.max("iniciado")).scalar()
    j = pairs.join(last_ok, (pairs["nombre_cliente"] == last_ok["_n"]) & (pairs["herramienta"] == last_ok["_h"]), "left")
    return j.select(
        "nombre_cliente", "herramienta", "ultima_exitosa",
        F.datediff(F.to_date(ref), F.to_date("ultima_exitosa")).cast("bigint").alias("dias"),
    )


def demand_by_tool(requirements: DataFrame, expected: DataFrame) -> DataFrame:
    """Per required tool: required rows and expected runs over the whole period."""
    req = requirements.where(F.col("usa_herramienta")).groupBy("herramienta").agg(
        F.count(F.lit(1)).alias("requeridos")
    )
    exp = expected.groupBy(F.col("herramienta").alias("_h")).agg(
        F.sum("ejecuciones_esperadas").alias("_e")
    )
    j = req.join(exp, req["herramienta"].eqNullSafe(exp["_h"]), "left")
    return j.select(
        "herramienta", "requeridos", F.coalesce(F.col("_e"), F.lit(0)).cast("bigint").alias("esperadas")
    ).orderBy(F.desc("esperadas"), F.asc("herramienta"))


def tools_never_run(fact: DataFrame, requirements: DataFrame) -> DataFrame:
    """Required tools that no in-scope run ever used, with the number of requiring clients."""
    req = requirements.where(F.col("usa_herramienta"))
    ran = fact.where(F.col("en_relevamiento") & F.col("herramienta").isNotNull()).select(
        F.col("herramienta").alias("_h")
    ).distinct()
    never = req.join(ran, req["herramienta"] == ran["_h"], "left_anti")
    return never.where(F.col("herramienta").isNotNull()).groupBy("herramienta").agg(
        F.count_distinct("nombre_cliente").alias("clientes")
    )


def runs_of_expected_pairs(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Fact rows whose (tool, client name) pair occurs in the expected table (null-safe)."""
    from runlens.operators.relational import keep_matching

    return keep_matching(
        fact, expected, [("herramienta", "herramienta"), ("nombre_cliente_canonico", "nombre_cliente")]
    )


def compliance_cells(avse: DataFrame) -> DataFrame:
    """Period-aligned compliance of each client and tool over all months, one row per pair."""
    pairs = avse.groupBy("nombre_cliente", "herramienta").agg(
        F.sum("esperadas").cast("bigint").alias("esperadas"), F.sum("exitosas").cast("bigint").alias("exitosas"))
    return pairs.withColumn("cumplimiento", pct_or_zero(F.col("exitosas"), F.col("esperadas")))


def compliance_matrix(avse: DataFrame) -> DataFrame:
    """``compliance_cells`` laid out for display: a row per client, a column per expected tool.

    The last columns are the client's totals. The tool names are read first and passed to ``pivot``,
    which makes the matrix one aggregation; for further work, use the cells.
    """
    shared_dir(avse.sparkSession)
    cells = compliance_cells(avse).checkpoint()  # a row per client and tool, read twice
    tools = sorted(r[0] for r in cells.select("herramienta").where("herramienta is not null").distinct().collect())
    matrix = cells.groupBy("nombre_cliente").pivot("herramienta", tools).agg(F.first("cumplimiento"))
    totals = cells.groupBy(F.col("nombre_cliente").alias("_n")).agg(
        F.sum("esperadas").alias("esperadas_total"), F.sum("exitosas").alias("exitosas_total"))
    j = matrix.join(totals, matrix["nombre_cliente"].eqNullSafe(totals["_n"])).drop("_n")
    return j.withColumn("cumplimiento_total", pct_or_zero(F.col("exitosas_total"), F.col("esperadas_total")))
