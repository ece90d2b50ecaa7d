"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from runlens.compare import diff
from runlens.plans import jobs, oracle, publish, versions

INPUT_TABLES = [
    "bot_runs", "run_extract", "run_versions", "survey_clients", "survey_usage", "tax_registry",
    "staff_roster", "client_aliases", "process_rules", "tool_frequency",
]

# Jobs whose registered function stores its result; the SQL states the rows it returns.
JOB_FOR = {
    "ingest_run_log": "store_clean_log",
    "quarantine_bad_timestamps": "store_quarantine",
    "merge_run_extract": "merge_run_extract_rows",
    "refresh_model": "model_row_counts",
}


def job(name):
    from runlens.streaming import jobs as streams

    target = JOB_FOR.get(name, name)
    for module in (jobs, publish, versions, streams):
        if hasattr(module, target):
            return getattr(module, target)
    raise AttributeError(target)


def duck(folder):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck01(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", oracle.available())
def test_job_matches_reference_sql(spark, sf01, duck01, name):
    got = job(name)(spark, sf01).collect()
    want = duck01.execute(oracle.sql_for(name)).fetchall()
    assert diff(got, want) == ""


@pytest.mark.parametrize("name", oracle.available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    got = job(name)(spark, odd).collect()
    want = duck_odd.execute(oracle.sql_for(name)).fetchall()
    assert diff(got, want) == ""
