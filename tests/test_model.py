"""Invariants of the model tables on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans.context import Model


def test_fact_keeps_every_run(spark, sf01):
    m = Model(spark, sf01)
    assert m.fact.count() == m.inputs.bot_runs.count()
    assert len(m.fact.columns) == 19


def test_dimension_keys_unique(spark, sf01):
    m = Model(spark, sf01)
    assert m.dim_clients.groupBy("cuit").count().where("count > 1").count() == 0
    assert m.dim_tools.groupBy("herramienta").count().where("count > 1").count() == 0
    assert m.dim_staff.groupBy("username").count().where("count > 1").count() == 0


def test_expected_grid_size(spark, sf01):
    m = Model(spark, sf01)
    required = m.requirements.where("usa_herramienta").count()
    assert m.expected.count() == required * len(m.periods)


def test_ok_plus_error_within_total(spark, sf01):
    m = Model(spark, sf01)
    r = m.fact.agg(F.count_if(F.col("estado_normalizado") == "Correcto").alias("ok"),
                   F.count_if(F.col("estado_normalizado") == "Erroneo").alias("er"),
                   F.count(F.lit(1)).alias("n")).first()
    assert r.ok + r.er <= r.n


def test_repartition_changes_nothing(spark, sf01):
    m = Model(spark, sf01)
    a = m.fact.groupBy("herramienta").count().collect()
    shuffled = m.inputs.bot_runs.repartition(13)
    from runlens.plans import model

    clean = model.ingest_run_log(shuffled)
    staged = model.stage_runs(clean, m.inputs.client_aliases, m.inputs.tax_registry)
    fact = model.build_fact_runs(staged, m.inputs.process_rules, m.dim_clients)
    b = fact.groupBy("herramienta").count().collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_no_python_udf_or_cartesian_in_fact_plan(spark, sf01):
    plan = Model(spark, sf01).fact._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_unused_dimension_joins_and_columns(spark, sf01):
    from runlens.plans import jobs

    import contextlib
    import io

    df = jobs.monthly_trend(spark, sf01)
    assert "Join" not in _plan(df)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    assert "ReadSchema: struct<estado:string,iniciado:string>" in out.getvalue()


def test_ordered_scans_have_no_window_on_a_bare_hot_key(spark, sf01):
    from runlens.plans import jobs

    plan = _plan(jobs.failure_streaks(spark, sf01))
    assert "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
