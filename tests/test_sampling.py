"""Review sample: size per tool, copied values, repeatable by seed."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans import jobs
from runlens.plans.context import Model


def test_sample_sizes_and_values(spark, sf01):
    fact = Model(spark, sf01).fact
    eligible = fact.where((F.col("estado_normalizado") == "Erroneo") & F.col("herramienta").isNotNull()) \
        .dropDuplicates(["id"])
    sizes = {r.herramienta: min(20, r["count"]) for r in eligible.groupBy("herramienta").count().collect()}
    sample = jobs.sample_runs_for_review(spark, sf01, 7)
    got = sample.collect()
    per_tool = {}
    for r in got:
        per_tool[r.herramienta] = per_tool.get(r.herramienta, 0) + 1
    assert per_tool == sizes
    assert len({r.id for r in got}) == len(got)
    source = {r.id: tuple(r) for r in eligible.select(*sample.columns).collect()}
    assert all(source[r.id] == tuple(r) for r in got)


def test_sample_repeatable_by_seed(spark, sf01):
    a = {r.id for r in jobs.sample_runs_for_review(spark, sf01, 7).collect()}
    b = {r.id for r in jobs.sample_runs_for_review(spark, sf01, 7).collect()}
    c = {r.id for r in jobs.sample_runs_for_review(spark, sf01, 8).collect()}
    assert a == b and a != c
