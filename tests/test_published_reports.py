"""The published reports, the compliance matrix and snapshots on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

from runlens.compare import diff
from runlens.operators import expectations
from runlens.plans import publish

FACT = ("proceso_original string, herramienta string, en_relevamiento boolean, estado_normalizado string, tipo_cliente string, "
        "cuit_cliente string, nombre_cliente_canonico string, id long")


def test_reports_are_made_from_one_reading_of_the_fact(spark, tmp_path):
    rows = [("p", "t", True, "Correcto", "CUIT", "20", "Ana", 1), ("p", "t", True, "Correcto", "CUIT", "20", "Ana", 2),
            ("p", "t", True, "Erroneo", "NOMBRE", "", "Leo", 3), ("q", "u", False, "Erroneo", "VACIO", "", "", 4),
            ("q", "u", False, None, "VACIO", "", "", 5), (None, None, True, "Erroneo", "NOMBRE", "", None, 6)]
    spark.createDataFrame(rows, FACT).write.parquet(str(tmp_path / "fact"))
    clients = spark.createDataFrame([("Ana",), ("Leo",), (None,)], "nombre_cliente string")
    surveyed = spark.createDataFrame([("t",), ("t",)], "herramienta string")
    made = dt.datetime(2024, 5, 1, 8, 30)
    reports = publish.quality_reports(spark.read.parquet(str(tmp_path / "fact")), clients, surveyed, made)
    want = {
        "resumen": [("Generado el", "2024-05-01 08:30:00"), ("Total ejecuciones", "6"), ("Con CUIT resuelto", "2"),
                    ("Con CUIT resuelto (%)", "33.3%"), ("Sin cliente (vacío)", "2"), ("Sin cliente (vacío) (%)", "33.3%"),
                    ("Estado Correcto", "2"), ("Estado Correcto (%)", "33.3%"), ("Estado Erróneo", "3"), ("Estado Erróneo (%)", "50.0%"),
                    ("Clientes únicos (Relevamiento)", "2"), ("Herramientas únicas", "1")],
        "cobertura": [("CUIT", 2, 33.3), ("NOMBRE", 2, 33.3), ("VACIO", 2, 33.3)],
        "sin_cliente": [("q", 2)], "sin_herramienta": [("q", "u", 2)],
        "top_clientes": [("Ana", 2, 2, 0, 100.0), ("Leo", 1, 0, 1, 0.0)],
        "top_procesos": [("p", "t", True, 3, 2, 1, 66.7), ("q", "u", False, 2, 0, 1, 0.0)],
        "errores": [("p", "Leo", 1), ("q", "", 1)]}
    for name, report in reports.items():
        assert diff(report.collect(), want[name]) == "", name
        assert "parquet" not in report._jdf.queryExecution().toString().lower(), name
    empty = publish.quality_reports(spark.createDataFrame([], FACT), clients, surveyed, made)
    assert empty["resumen"].where("metrica = 'Total ejecuciones'").first().valor == "0"


def test_the_matrix_takes_any_number_of_tools(spark):
    rows = [("Ana", f"tool {i}", 2024, m, 2, i % 3) for i in range(600) for m in (1, 2)] + [(None, "tool 0", 2024, 1, 1, 1)]
    avse = spark.createDataFrame(rows, "nombre_cliente string, herramienta string, anio long, mes long, esperadas long, exitosas long")
    found = {r.nombre_cliente: r for r in expectations.compliance_matrix(avse).collect()}
    ana, nobody = found["Ana"], found[None]
    assert (ana["tool 0"], ana["tool 1"], ana["tool 599"]) == (0.0, 50.0, 100.0)
    assert (ana.esperadas_total, ana.exitosas_total, ana.cumplimiento_total) == (2400, 1200, 50.0)
    assert (nobody["tool 0"], nobody["tool 1"], nobody.esperadas_total) == (100.0, None, 1)


def test_a_snapshot_leaves_out_missing_columns(spark, tmp_path):
    extract = spark.createDataFrame([(1, 0, " a "), (2, 3, None)], "id long, estado int, cliente string")
    got = publish.snapshot_extract(extract, str(tmp_path / "snapshot"))
    assert got.columns == ["id", "estado", "cliente"]
    assert diff(got.collect(), [(1, "Correcto", " a "), (2, "3", None)]) == ""
