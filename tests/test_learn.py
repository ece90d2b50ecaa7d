"""Learned helpers: held-out quality, a brute-force trend fit, leave-one-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from runlens.operators.learn import area_under_roc, monthly_volume_forecast, suggest_tools
from runlens.plans import jobs
from runlens.plans.context import Model


def test_failure_model_ranks_held_out_runs(spark, sf01):
    scored = jobs.failure_risk_model(spark, sf01).cache()
    assert scored.where((F.col("probabilidad") < 0) | (F.col("probabilidad") > 1)).count() == 0
    assert scored.select("id").distinct().count() == scored.count()
    assert area_under_roc(scored) >= 0.60


def test_forecast_matches_least_squares(spark, sf01):
    fact = Model(spark, sf01).fact
    got = {r.herramienta: r for r in monthly_volume_forecast(fact).collect()}
    monthly = fact.where("anio IS NOT NULL AND mes IS NOT NULL AND herramienta IS NOT NULL").groupBy(
        "herramienta", "anio", "mes").count().collect()
    last = max(r.anio * 12 + r.mes - 1 for r in monthly)
    first = min(r.anio * 12 + r.mes - 1 for r in monthly)
    series = {}
    for r in monthly:
        series.setdefault(r.herramienta, {})[r.anio * 12 + r.mes - 1] = r["count"]
    for tool, by_t in series.items():
        ts = list(range(first, last + 1))
        y = np.array([by_t.get(t, 0) for t in ts], dtype=float)
        slope, intercept = np.polyfit(np.arange(len(ts), dtype=float), y, 1)
        want = max(intercept + slope * len(ts), 0.0)
        assert abs(got[tool].pronostico - want) < 1e-6
        assert (got[tool].anio, got[tool].mes) == ((last + 1) // 12, (last + 1) % 12 + 1)


def test_tool_suggestions_leave_one_out(spark, sf01):
    rules = Model(spark, sf01).inputs.process_rules.where("herramienta IS NOT NULL").collect()
    hits = 0
    for held in rules:
        others = spark.createDataFrame(
            [r for r in rules if r.proceso != held.proceso], "proceso string, herramienta string, fuera_de_alcance boolean")
        probe = spark.createDataFrame([(held.proceso,)], "proceso string")
        got = suggest_tools(probe, others).first()
        hits += got.herramienta_sugerida == held.herramienta
    assert hits / len(rules) >= 0.8


def test_training_and_scores_read_stored_examples(spark, sf01):
    assert not any("bot_runs" in f for f in jobs.failure_risk_model(spark, sf01).inputFiles())
