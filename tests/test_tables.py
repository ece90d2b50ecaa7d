"""Declared schemas: missing columns fail, padded headers are accepted, types are cast."""

from __future__ import annotations

import pytest

from runlens.sources.tables import SCHEMAS, SchemaError, conform, strip_column_names


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, username string")
    with pytest.raises(SchemaError):
        conform(df, SCHEMAS["bot_runs"])


def test_padded_headers_and_casts(spark):
    cols = ", ".join(f"` {c} ` string" for c, _ in SCHEMAS["bot_runs"])
    df = spark.createDataFrame([tuple(["5"] + ["x"] * 8)], cols)
    out = conform(df, SCHEMAS["bot_runs"])
    assert out.columns == [c for c, _ in SCHEMAS["bot_runs"]]
    assert dict(out.dtypes)["id"] == "bigint"


def test_colliding_headers_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`a` int, `a ` int")
    with pytest.raises(SchemaError):
        strip_column_names(df)


def test_lenient_table_leaves_out_missing_columns(spark):
    df = spark.createDataFrame([(1, 0, "x")], "id bigint, estado int, equipo string")
    out = conform(df, SCHEMAS["run_extract"], lenient=True)
    assert out.columns == ["id", "estado"]


def test_cluster_settings_scale_with_input():
    from runlens.session import cluster_settings

    small = cluster_settings(10 * 1024 ** 3)
    big = cluster_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
