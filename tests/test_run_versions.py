"""The run table and the status history follow successive states of runs, however these arrive."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from runlens.compare import diff
from runlens.plans import publish, versions
from runlens.sources import store

CHANGES = ("cambio bigint, id bigint, cambiado timestamp_ntz, estado int, proceso string, cliente string, "
           "username string, iniciado timestamp_ntz, finalizado timestamp_ntz, items_count bigint, observaciones string")
LOG = ", ".join(f"{c} string" if c != "id" else "id bigint" for c in versions.model.EXTRACT_COLUMNS)


def at(minute):
    return dt.datetime(2024, 5, 1, 10, minute)


def state(change, run, minute, status, note=None):
    return (change, run, at(minute), status, "P", "C", "u", at(0), None, None, note)


STATES = [
    state(1, 7, 0, None, "running"), state(2, 7, 5, 1), state(3, 7, 5, 2), state(4, 7, 9, 0),
    state(5, 7, 7, 1, "late"), state(6, 8, 1, 0), state(7, 8, 2, 0), state(8, 8, 3, None), state(9, 8, 4, 0),
    state(10, 5_000_000, 3, 3), state(4, 7, 9, 0),
]


def log_row(run, status):
    return (run, "u", "P", status, "2024-05-01 09:00:00", None, "C", "1", "from the log")


@pytest.mark.parametrize("seed", range(3))
def test_any_order_and_batches_give_the_same_run_table(spark, seed):
    order = STATES + STATES[:4]
    random.Random(seed).shuffle(order)
    path = f"{tempfile.mkdtemp(prefix='runlens-versions-')}/runs"
    schema = versions.VERSIONED_RUNS_SCHEMA
    publish.take_in_log(spark.createDataFrame([log_row(7, "Correcto"), log_row(9, "Erroneo")], LOG), path, schema)
    for k in range(0, len(order), 5):
        versions.merge_changes(spark.createDataFrame(order[k:k + 5], CHANGES), path)
        publish.take_in_log(spark.createDataFrame([log_row(i, "x") for i in (7, 8, 9, 10)], LOG), path, schema)
    rows = store.read_partitions(spark, path, schema)
    got = {r.id: (r.estado, r.observaciones, r.cambio) for r in rows.collect()}
    assert rows.count() == 5
    assert got[7] == ("Correcto", None, 4) and got[8] == ("Correcto", None, 9)
    assert got[5_000_000] == ("3", None, 10)
    assert got[9] == ("Erroneo", "from the log", None) and got[10] == ("x", "from the log", None)


def test_status_history_joins_equal_neighbours(spark):
    got = versions.status_periods(spark.createDataFrame(STATES, CHANGES).repartition(4)).collect()
    want = [
        (7, at(0), at(5), None, 1), (7, at(5), at(9), "Erroneo", 2), (7, at(9), None, "Correcto", 1),
        (8, at(1), at(3), "Correcto", 2), (8, at(3), at(4), None, 1), (8, at(4), None, "Correcto", 1),
        (5_000_000, at(3), None, "3", 1),
    ]
    assert diff(got, want) == ""


def test_later_calls_take_in_new_log_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='runlens-log-')}/runs"
    publish.take_in_log(spark.createDataFrame([log_row(1, "a")], LOG), path)
    publish.take_in_log(spark.createDataFrame([log_row(1, "b"), log_row(2, "b"), log_row(2, "b")], LOG), path)
    assert sorted((r.id, r.estado) for r in publish.read_run_table(spark, path).collect()) == [(1, "a"), (2, "b")]
