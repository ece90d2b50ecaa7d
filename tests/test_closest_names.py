"""The nearest catalog name against a comparison of all pairs, on names made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from runlens.operators import resolve


def test_closest_names_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(resolve, "BLOCK", 40)  # several blocks of the catalog
    rng = random.Random(5)
    words = ["Norte", "norté", "Sur", "Agro", "Ñandú", "Minera", "aaaaaaa", "9", "🙂", "Río  Grande", "SA", "x" * 70]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(240)]
    typed = [*made[:120], "20-00000034-0", "33-00018011-4", "Agro sociedad anonima", "?", None]
    names = spark.createDataFrame([(n,) for n in typed], "cliente_nombre string")
    catalog = spark.createDataFrame([(n,) for n in [*made[120:], None]], "nombre_cliente string")
    got = {tuple(r) for r in resolve.closest_names(names, catalog).drop("similitud").collect()}
    distance = F.levenshtein(resolve.folded(F.col("cliente_nombre")), resolve.folded(F.col("nombre_cliente")))
    pairs = names.dropna().crossJoin(catalog.dropna()).groupBy("cliente_nombre").agg(
        F.min(F.struct(distance.alias("d"), "nombre_cliente")).alias("best"))
    assert got == {tuple(r) for r in pairs.select("cliente_nombre", "best.nombre_cliente", "best.d").collect()}


def test_names_that_no_catalog_name_resembles_are_searched_once(spark, monkeypatch):
    searched = []
    cogroup = resolve.GroupedData.cogroup

    def counted(forms, catalog):
        searched.append(forms._df.select("form").distinct().count())
        return cogroup(forms, catalog)

    monkeypatch.setattr(resolve.GroupedData, "cogroup", counted)
    names = spark.createDataFrame([(f"20-{i:08d}-0",) for i in range(500)], "cliente_nombre string")  # made-up tax IDs
    catalog = spark.createDataFrame([("Agro Norte",), ("Minera del Sur SA",)], "nombre_cliente string")
    got = resolve.closest_names(names, catalog).select("sugerencia", "distancia").distinct().collect()
    assert [tuple(r) for r in got] == [("Agro Norte", 13)]
    assert searched == [1, 1]


def test_empty_catalog_gives_no_row(spark):
    names = spark.createDataFrame([("Agro",)], "cliente_nombre string")
    assert resolve.closest_names(names, spark.createDataFrame([], "nombre_cliente string")).isEmpty()
