"""Mapping rules, tax ID migration, recovery of failed runs and closed months on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.compare import diff
from runlens.operators import quality, resolve, sequences
from runlens.operators.relational import spread_nulls
from runlens.plans import model, versions


def at(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour)


def test_failures_are_followed_by_the_next_later_success(spark):
    bad, good = "Erroneo", "Correcto"
    fact = spark.createDataFrame([
        (1, "p", "a", at(1, 5), bad), (1, "p", "a", at(1, 5), bad), (2, "p", "a", at(1, 5), good), (3, "p", "a", at(1, 6), bad),
        (5, "p", "a", at(9, 1), good), (4, "p", "a", at(9, 1), good), (6, "p", "a", at(9, 2), bad), (7, "p", "", at(1), bad),
        (8, "p", "", at(1, 1), "Con Observaciones"), (9, "p", "", at(1, 2), good), (10, "p", "A", at(1), bad),
        (11, "p", None, at(1), bad), (12, None, "a", at(1), bad), (13, "p", "a", None, good), (14, "p", "a", at(1, 1), bad)],
        "id long, proceso_original string, nombre_cliente_canonico string, iniciado timestamp_ntz, estado_normalizado string")
    got = {r.id: (r.id_exito, r.exito) for r in sequences.error_recovery(fact).collect()}
    assert got == {1: (4, at(9, 1)), 3: (4, at(9, 1)), 6: (None, None), 7: (9, at(1, 2)), 10: (None, None), 14: (2, at(1, 5))}
    assert sequences.error_recovery(fact.limit(0)).count() == 0


def test_months_are_compared_with_their_close(spark):
    rows = [
        (1, 1, at(5), 0, at(4)), (2, 1, at(2, month=2), 1, at(4)), (2, 1, at(2, month=2), 1, at(4)),  # failed after the close
        (3, 2, at(1, month=2), 0, at(6)),  # known only from the midnight of the close on
        (4, 3, at(7), 0, at(7)), (5, 3, at(7), None, at(7)),  # of one moment, the last change counts
        (6, 4, at(8), 0, at(8)), (7, 4, at(9, month=2), 0, at(8, month=2)),  # moved to another month
        (8, 5, at(8), 2, None), (9, 6, at(3), 0, at(3)), (10, 6, at(4), 1, at(3))]
    changes = spark.createDataFrame(rows, "cambio long, id long, cambiado timestamp_ntz, estado int, iniciado timestamp_ntz")
    want = [(2024, 1, 4, 2, 1, 4, 1, 2, 3), (2024, 2, 1, 1, 0, 1, 1, 0, 0)]
    assert diff(versions.restated_months(changes).collect(), want) == ""


def test_tax_ids_come_from_the_field_the_survey_or_the_registry(spark):
    clients = spark.createDataFrame([("Acme  Sur", "20-11111111-1"), ("ACME SUR", "20111111111"), ("Dos", "2011111112"),
                                     ("dos", "2011111113"), ("Tres", "0000000007"), (" ", "2011111119")], "Cliente string, Cuit string")
    registry = spark.createDataFrame([("acme sur", "2099999999"), ("TRES", "2033333333"), ("Más", "2044444444"), ("dos", "2055555555"),
                                      ("Par", "2066666666"), ("PAR", "2077777777")], "razon_social string, RFC string")
    names = ["acme sur", "Dos", "tres", "mas", "par", "20111111119", "0000000007", "nan", "", "20-1111111-12"]
    got = resolve.find_tax_ids(spark.createDataFrame([(n,) for n in names], "cliente string"), clients, registry)
    assert {r.cliente: (r.cuit, r.origen) for r in got.collect()} == {
        "acme sur": ("20111111111", "relevamiento"), "Dos": (None, "ambiguo"), "tres": ("2033333333", "registro"),
        "mas": (None, "ninguno"), "par": (None, "ambiguo"), "20111111119": ("20111111119", "cuit"),
        "0000000007": (None, "ninguno"), "nan": (None, "vacio"), "": (None, "vacio"), "20-1111111-12": ("20111111112", "cuit")}


def test_rules_are_checked_against_runs_and_survey(spark):
    aliases = spark.createDataFrame([("acme  s", "Acmé"), ("acme s", "Acmé"), ("x", "20111")], "variante string, canonico string")
    rules = spark.createDataFrame([("Alta", "ALTA"), ("Baja", None), ("Mes", "Día"), ("Año", "Cierre")], "proceso string, herramienta string")
    runs = spark.createDataFrame([("acme s", "Alta"), ("acme s", "Alta"), ("ACME S", "x"), (None, None)], "cliente string, proceso string")
    survey = spark.createDataFrame([("ACME", "20111", "Alta"), ("Otro", "", "Dia"), (None, None, "DIA"), ("Otro", "", "Cierre")],
                                   "nombre_cliente string, cuit string, herramienta string")
    want = [("cliente", "acme s", "Acmé", 2, False, "ACME"), ("cliente", "x", "20111", 0, True, None),
            ("proceso", "Alta", "ALTA", 2, False, "Alta"), ("proceso", "Baja", None, 0, False, None),
            ("proceso", "Mes", "Día", 0, False, None), ("proceso", "Año", "Cierre", 0, True, None)]
    assert diff(quality.validate_mapping_rules(aliases, rules, runs, survey).collect(), want) == ""


def test_runs_without_a_key_are_no_one_tasks_work(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        runs = spark.range(8000).select("id", F.lit("").alias("cuit_cliente"), F.lit("x").alias("cliente_nombre"))
        dim = spark.createDataFrame([("1", "Uno", "Ana")], "cuit string, nombre_cliente string, gerente_responsable string")
        enriched = model.enrich_with_clients(runs, dim)
        tasks = [r["count"] for r in enriched.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 8000 and max(tasks) < 2000
        assert enriched.where("nombre_cliente_canonico = 'x'").count() == 8000
        assert runs.select(spread_nulls("cuit_cliente", "id")).distinct().count() == 1  # only nulls are spread
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
