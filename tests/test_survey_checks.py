"""Survey, slicer and relationship reports on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.compare import diff
from runlens.functions.text import fold_accents
from runlens.operators import dashboards, expectations, quality, resolve

FACT = ("username string, nombre_cliente_canonico string, herramienta string, gerente_responsable string, "
        "estado_normalizado string, iniciado timestamp_ntz, anio bigint, mes bigint, cuit_cliente string")
EXPECTED = "nombre_cliente string, herramienta string, anio bigint, mes bigint, ejecuciones_esperadas bigint"


def run(user, client, tool, manager="Ana", status="Correcto", day=1, month=3, tax_id="20"):
    return (user, client, tool, manager, status, dt.datetime(2024, month, day, 23, 59), 2024, month, tax_id)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        run("Eva", "Muñoz", "Alta"), run("eva", "MUÑOZ ", "Alta"), run("eva", "munoz", "alta", status="Erroneo"),
        run("leo", "Muñoz", "Alta", None), run("leo", None, "Baja", None, day=2, tax_id=""),
        run(None, "", "Baja", None, day=3, month=4, tax_id=None), run("zoe", "Žižka", "Alta", tax_id="99"),
        ("zoe", "Žižka", "Alta", "Ana", "Correcto", None, None, None, "20"),
    ], FACT)


@pytest.fixture(scope="module")
def expected(spark):
    return spark.createDataFrame([("Muñoz", "Alta", 2024, 3, 1), ("Muñoz", "Alta", 2024, 3, 1), ("Zizka", "Alta", 2024, 4, 1)], EXPECTED)


def test_every_slicer_value_has_its_own_page(fact):
    pages = {(r.segmentador, r.valor, r.seccion, r.mes, r.herramienta): (r.total, r.exitosas, r.clientes)
             for r in dashboards.executive_summary_by_slicer(fact).collect()}
    assert pages["usuario", "eva", "total", None, None] == (3, 2, 3)
    assert pages["usuario", None, "total", None, None] == (1, 1, 1)
    assert pages["cliente", None, "herramienta", None, "Baja"] == (1, 1, 1)
    assert pages["cliente", "", "mes", 4, None] == (1, 1, 1)
    assert pages["linea_servicio", None, "total", None, None] == (3, 3, 2)  # no client and '' are one client
    assert pages["herramienta", "Alta", "mes", None, None] == (1, 1, 1)


def test_slicer_dates_are_both_included(fact):
    day = dt.date(2024, 3, 2)
    page = dashboards.executive_summary_by_slicer(fact, day, day).where("seccion = 'total' and segmentador = 'usuario'")
    assert [(r.valor, r.total) for r in page.collect()] == [("leo", 1)]


def test_tax_ids_are_proposed_at_word_boundaries(spark):
    clients = spark.createDataFrame([
        (1, 10, " Acme  Sur ", "07"), (2, 11, "acme", None), (3, 12, "Único", "-"), (4, 13, None, ""), (5, 14, "Acme Sur", "20-1"),
        (6, 15, " ", "")], "_pos bigint, ID_Cliente bigint, Cliente string, Cuit string")
    registry = spark.createDataFrame([
        ("ACME SUR S.A.", "30-111"), ("Acme SURESTE", "30-222"), ("acme sur", "30111"), ("Unico SA", "30333"),
        ("ACME NORTE", "05"), (None, "30444"), ("ACME  OESTE", None)], "razon_social string, RFC string")
    want = [(1, 10, "Acme  Sur", 1, "30111"), (2, 11, "acme", 2, None), (3, 12, "Único", 0, None), (4, 13, None, 0, None), (6, 15, "", 0, None)]
    assert diff(resolve.propose_tax_ids(clients, registry).collect(), want) == ""


def test_runs_lost_to_spelling(fact, expected):
    want = [("MUÑOZ ", "Alta", "Muñoz", "Alta", 1), ("Žižka", "Alta", "Zizka", "Alta", 2)]
    assert diff(expectations.lost_to_spelling(fact, expected).collect(), want) == ""


def test_accents_of_every_letter_are_folded(spark):
    text = "áñçšžőýčūÉÅệΆй Łø ß ó"
    assert spark.range(1).select(fold_accents(F.lit(text))).first()[0] == "ancszoycuEAeΑи Łø ß o"


def test_service_lines_share_the_months_expectation(spark, fact, expected):
    staff = spark.createDataFrame([("eva", "Norte"), ("ana", "Sur")], "username string, Linea string")
    got = expectations.compliance_by_service_line(fact, expected, staff).collect()
    want = [("Norte", 2024, 3, 2, 1, 50.0), ("Sur", 2024, 3, 2, 0, 0.0), (None, 2024, 3, 2, 1, 50.0),
            ("Norte", 2024, 4, 1, 0, 0.0), ("Sur", 2024, 4, 1, 0, 0.0), (None, 2024, 4, 1, 0, 0.0)]
    assert diff(got, want) == ""


def test_name_matching_can_give_and_take_runs(spark, expected):
    runs = spark.createDataFrame([("munoz sa", "Alta", 2024, 3)] * 3 + [("Muñoz", "Alta", 2024, 3), (None, "Alta", 2024, 3)],
                                 "cliente string, herramienta string, anio bigint, mes bigint")
    names = spark.createDataFrame([("munoz sa", "munoz sa", "Muñoz"), ("Muñoz", "Muñoz", "Otro"), (None, "", "")],
                                  "cliente string, antes string, despues string")
    want = [("Muñoz", "Alta", 2024, 3, 2, 1, 3), ("Zizka", "Alta", 2024, 4, 1, 0, 0)]
    assert diff(expectations.name_matching_impact(runs, names, expected).collect(), want) == ""


def test_relationships_count_links_orphans_and_blanks(spark, fact):
    clients = spark.createDataFrame([("20",), ("",), ("30",), ("30",)], "cuit string")
    staff = spark.createDataFrame([("eva",), (None,), (None,)], "username string")
    dims = {"dim_clientes": (F.col("cuit_cliente"), clients, "cuit"), "dim_personal": (F.lower("username"), staff, "username")}
    want = [("dim_clientes", 8, 2, 5, 1, 1, 1), ("dim_personal", 8, 1, 3, 4, 2, 0)]
    assert diff(quality.check_relationships(fact, dims).collect(), want) == ""
    assert diff(quality.check_relationships(fact.limit(0), dims).collect(),
                [("dim_clientes", 0, 0, 0, 0, 0, 1), ("dim_personal", 0, 0, 0, 0, 0, 0)]) == ""
