"""Runs of a client that most of the log belongs to."""

from __future__ import annotations

from runlens.plans.context import Model

TABLES = {
    "bot_runs": ("id long, username string, proceso string, estado string, iniciado string, finalizado string, "
                 "cliente string, items_count string, observaciones string",
                 [(i, "ana", "p", "Correcto", "2024-01-02 10:00:00", None, "Acme" if i % 10 else f"Otra {i}", "1", None)
                  for i in range(2000)]),
    "client_aliases": ("variante string, canonico string", [("x", "y")]),
    "tax_registry": ("_pos long, no_cliente long, razon_social string, RFC string",
                     [(0, 1, "ACME", "30123456789"), (1, 2, "Otra 10", "30999999999")]),
}


def test_runs_are_not_sorted_by_client(spark, tmp_path):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    staged = Model(spark, str(tmp_path)).staged
    found = {r.cuit_cliente: r.n for r in staged.groupBy("cuit_cliente").count().withColumnRenamed("count", "n").collect()}
    assert found == {"30123456789": 1800, "30999999999": 1, "": 199}
    staged.collect()
    final = staged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in final.splitlines() if "ShuffledHashJoin" in line]
    assert len(joins) == 1 and "LeftOuter, BuildRight" in joins[0]
