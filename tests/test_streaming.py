"""Streaming jobs equal their batch counterparts, across arrivals in pieces and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runlens.compare import diff
from runlens.operators import dashboards
from runlens.plans import jobs
from runlens.plans.context import Model
from runlens.streaming import jobs as sj


@pytest.fixture(scope="module")
def pieces(spark, sf001):
    """The run log and the extract split into four files each, written to a new folder."""
    root = tempfile.mkdtemp(prefix="runlens-stream-")
    for table in ("bot_runs", "run_extract"):
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        parts = df.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
        for i, p in enumerate(parts):
            p.coalesce(1).write.parquet(f"{root}/{table}/{i}")
    return root


def _arrive(root, table, upto):
    """Folder glob of the first ``upto`` pieces, as files that have arrived so far."""
    return f"{root}/{table}/[0-{upto - 1}]/*.parquet"


def _run_twice(fn, spark, folder, root, table):
    out = tempfile.mkdtemp(prefix="runlens-out-")
    fn(spark, folder, out=out, source=_arrive(root, table, 2), max_files_per_trigger=1)
    # Restart with the same checkpoint after more files arrived.
    return fn(spark, folder, out=out, source=_arrive(root, table, 4), max_files_per_trigger=1)


def test_stream_fact_equals_batch(spark, sf001, pieces):
    got = _run_twice(sj.stream_fact_runs, spark, sf001, pieces, "bot_runs")
    want = Model(spark, sf001).fact
    assert diff(got.collect(), want.collect()) == ""


def test_stream_dedup_one_row_per_id(spark, sf001, pieces):
    got = _run_twice(sj.stream_dedup_runs, spark, sf001, pieces, "bot_runs")
    want = Model(spark, sf001).clean_runs.dropDuplicates(["id"])
    assert diff(got.collect(), want.collect()) == ""


def test_stream_monthly_counts_equal_trend(spark, sf001, pieces):
    got = _run_twice(sj.stream_monthly_status_counts, spark, sf001, pieces, "bot_runs")
    want = dashboards.monthly_trend(Model(spark, sf001).fact)
    assert diff(got.collect(), want.collect()) == ""


def test_stream_daily_client_runs(spark, sf001, pieces):
    got = _run_twice(sj.stream_daily_client_runs, spark, sf001, pieces, "bot_runs")
    fact = Model(spark, sf001).fact
    want = fact.where(F.col("iniciado").isNotNull()).groupBy(
        F.to_date("iniciado").alias("fecha"), "nombre_cliente_canonico"
    ).agg(F.count_distinct("id").alias("ejecuciones"))
    assert diff(got.collect(), want.collect()) == ""


def test_stream_error_alerts(spark, sf001, pieces):
    got = _run_twice(
        lambda s, f, **kw: sj.stream_error_alerts(s, f, min_runs=2, min_error_share=0.5, **kw),
        spark, sf001, pieces, "bot_runs")
    fact = Model(spark, sf001).fact.dropDuplicates(["id"])
    hours = fact.where(F.col("iniciado").isNotNull() & F.col("herramienta").isNotNull()).groupBy(
        "herramienta", F.date_trunc("hour", "iniciado").cast("timestamp_ntz").alias("hora_inicio")
    ).agg(F.count(F.lit(1)).alias("total"),
          F.count_if(F.col("estado_normalizado") == "Erroneo").alias("erroneas"))
    want = hours.where((F.col("total") >= 2) & (F.col("erroneas") >= 0.5 * F.col("total")))
    assert diff(got.collect(), want.collect()) == ""


def test_stream_extract_upsert_equals_merge(spark, sf001, pieces):
    got = _run_twice(sj.stream_extract_upsert, spark, sf001, pieces, "run_extract")
    want = jobs.merge_run_extract_rows(spark, sf001)
    assert diff(got.collect(), want.collect()) == ""


def test_merge_is_idempotent(spark, sf001):
    from runlens.plans import publish

    out = os.path.join(tempfile.mkdtemp(prefix="runlens-merge-"), "runs")
    first = publish.merge_run_extract(spark, sf001, out=out).collect()
    again = publish.merge_run_extract(spark, sf001, out=out).collect()
    assert diff(first, again) == ""
    assert diff(first, jobs.merge_run_extract_rows(spark, sf001).collect()) == ""
