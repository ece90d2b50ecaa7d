"""Measures under filters and grouping, on small rows built here."""

from __future__ import annotations

import datetime as dt

from runlens.operators import expectations
from runlens.operators.measures import compliance, run_measures
from runlens.plans.context import Model

FACT = ("id bigint, herramienta string, nombre_cliente_canonico string, estado_normalizado string, "
        "anio bigint, mes bigint, cuit_cliente string, username string, iniciado timestamp_ntz")
EXPECTED = "cuit string, nombre_cliente string, herramienta string, anio bigint, mes bigint, ejecuciones_esperadas bigint"


def small_case(spark):
    t = dt.datetime(2024, 1, 10)
    runs = [(i, "T", "A", "Correcto", 2024, 1, "", "u", t) for i in range(3)]
    runs += [(10 + i, "U", "B", "Correcto", 2024, 1, "", "u", t) for i in range(5)]
    fact = spark.createDataFrame(runs, FACT)
    expected = spark.createDataFrame(
        [("1", "A", "T", 2024, 1, 1), ("1", "A", "T", 2024, 3, 1)], EXPECTED)
    return fact, expected


def test_pair_matched_compliance_ignores_months(spark):
    fact, expected = small_case(spark)
    overall = compliance(fact, expected, []).first()
    assert (overall.esperadas, overall.exitosas_rve, overall.cumplimiento) == (2, 3, 150.0)
    march = compliance(fact, expected, [], {"mes": 3}).first()
    assert march.cumplimiento == 300.0


def test_period_aligned_compliance(spark):
    fact, expected = small_case(spark)
    rows = {(r.mes): r for r in expectations.actual_vs_expected(fact, expected).collect()}
    assert rows[1].exitosas == 3 and rows[3].exitosas == 0
    assert sum(r.exitosas for r in rows.values()) / sum(r.esperadas for r in rows.values()) * 100 == 150.0


def test_status_filter_override(spark):
    t = dt.datetime(2024, 1, 10)
    rows = [(1, "T", "A", "Correcto", 2024, 1, "", "u", t), (2, "T", "A", "Erroneo", 2024, 1, "", "u", t),
            (3, "T", "A", "Correcto", 2024, 1, "", "u", t)]
    fact = spark.createDataFrame(rows, FACT)
    plain = run_measures(fact, ["herramienta"], {"estado_normalizado": "Erroneo"}).first()
    assert (plain.total, plain.exitosas) == (1, 0)
    dax = run_measures(fact, ["herramienta"], {"estado_normalizado": "Erroneo"},
                       override_status_filter=True).first()
    assert (dax.total, dax.exitosas, dax.tasa_exito) == (1, 2, 200.0)


def test_grouped_compliance_by_tool_equals_report(spark, sf01):
    m = Model(spark, sf01)
    a = {r.herramienta: tuple(r)[1:] for r in compliance(m.fact, m.expected, ["herramienta"]).collect()}
    b = {r.herramienta: tuple(r)[1:] for r in expectations.compliance_by_tool(m.fact, m.expected).collect()}
    assert a == b


def test_slice_by_staff_line_keeps_unknown_users(spark, sf01):
    m = Model(spark, sf01)
    g = run_measures(m.fact, ["Linea"], dim_staff=m.dim_staff).collect()
    assert sum(r.total for r in g) == m.fact.count()
    assert any(r.Linea is None for r in g)


def test_expected_grid_months_and_missing_calendar(spark):
    from runlens.plans import model

    req = spark.createDataFrame(
        [(1, "1", "A", "T", True, None), (2, "2", "B", "T", True, None), (3, "3", "C", "T", False, None)],
        "ID_Cliente bigint, cuit string, nombre_cliente string, herramienta string, "
        "usa_herramienta boolean, gerente_responsable string")
    runs = spark.createDataFrame(
        [(1, "2024-01-05 10:00:00"), (2, "2024-03-05 10:00:00"), (3, None)], "id bigint, iniciado string")
    runs = runs.withColumn("finalizado", runs["iniciado"])
    dated = model.add_times(runs)
    assert model.build_fact_expected(req, dated).count() == 4
    zero = model.add_times(runs, missing=0)
    grid = model.build_fact_expected(req, zero)
    assert grid.count() == 6
    assert grid.where("anio = 0 AND mes = 0").count() == 2


def test_expected_grid_spans_any_number_of_months(spark):
    from runlens.plans import model

    pairs = spark.createDataFrame([("a",), ("b",)], "client string")
    months = [(year, month) for year in range(1700, 2000) for month in range(1, 13)]
    grid = model.expand_over_periods(pairs, months)
    assert grid.count() == 2 * 3600
    assert grid.agg({"anio": "min"}).first()[0] == 1700
    assert model.expand_over_periods(pairs, []).count() == 0


def test_empty_log_has_a_total(spark, sf001):
    from runlens.operators.dashboards import executive_summary
    from runlens.plans.context import Model

    rows = executive_summary(Model(spark, sf001).fact.where("false")).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, None, 0, 0, 0)]
