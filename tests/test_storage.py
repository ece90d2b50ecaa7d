"""Storage paths: CSV round trip, atomic publishing, incremental fact, workbook cells."""

from __future__ import annotations

import glob
import io
import os
import statistics
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from runlens.compare import diff
from runlens.operators import quality
from runlens.plans import model, publish
from runlens.plans.context import Model
from runlens.sources import store
from runlens.sources.workbook import read_sheet, sheet_rows


def test_export_model_csv_equals_dimension(spark, sf01):
    got = publish.export_model_csv(spark, sf01)
    assert diff(got.collect(), Model(spark, sf01).dim_clients.collect()) == ""


def test_failed_publish_leaves_previous_set(spark):
    base = tempfile.mkdtemp(prefix="runlens-pub-")
    good = spark.range(3).withColumn("x", F.lit("a"))
    first, _ = store.publish_set(spark, base, {"t": good})
    bad = spark.range(3).withColumn("x", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        store.publish_set(spark, base, {"t": good, "u": bad})
    assert store.latest_version(spark, base) == first
    assert store.read_published(spark, base, "t").count() == 3


def test_refresh_model_counts_match_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="runlens-model-")
    counts = dict(publish.refresh_model(spark, sf001, out=out).collect())
    m = Model(spark, sf001)
    assert counts == {
        "dim_clientes": m.dim_clients.count(),
        "dim_relevamiento": m.requirements.count(),
        "dim_herramientas": m.dim_tools.count(),
        "fact_ejecuciones": m.fact.count(),
        "fact_esperado": m.expected.count(),
    }
    fact = store.read_published(spark, f"{out}/published", "fact_ejecuciones", publish.FACT_SCHEMA)
    assert fact.count() == m.fact.count()


def test_incremental_fact_equals_full_rebuild(spark, sf001):
    stored = publish.fact_from_merged_runs(spark, sf001)
    m = Model(spark, sf001)
    i = m.inputs
    merged = model.merge_run_extract(m.clean_runs, i.run_extract)
    full = publish.fact_rows_for_runs(merged, i.client_aliases, i.tax_registry, i.process_rules, m.dim_clients)
    assert diff(stored.collect(), full.collect()) == ""


def _workbook_with_shared_strings() -> bytes:
    # A minimal workbook built here: shared strings, an inline string, a skipped cell.
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'http://schemas.openxmlformats.org/officeDocument/2006/relationships'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="Runs" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t> id </t></si><si><t>cliente</t></si>'
                   '<si><t>Ñandú SA</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c></row>'
                   '<row r="3"><c r="B3" t="inlineStr"><is><t>x</t></is></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells():
    rows = sheet_rows(_workbook_with_shared_strings(), "Runs")
    assert rows == [[" id ", "cliente"], ["7", "Ñandú SA"], [None, "x"]]


def test_read_sheet_types_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="runlens-xlsx-")
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(_workbook_with_shared_strings())
    got = read_sheet(spark, folder, "Runs", [("id", "bigint"), ("cliente", "string"), ("otro", "string")])
    rows = sorted((r._row, r.id, r.cliente, r.otro) for r in got.collect())
    assert rows == [(0, 7, "Ñandú SA", None), (1, None, "x", None)]


def test_upsert_replaces_null_keys_and_removes_failing_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="runlens-upsert-"), "t")
    schema = "k string, v bigint, p string"
    first = spark.createDataFrame([("a", 1, "x"), (None, 2, "x"), ("b", 3, "y")], schema)
    store.upsert_partitions(first, path, ["k"], ["p"], schema)
    second = spark.createDataFrame([(None, 20, "x"), ("a", -1, "x")], schema)
    store.upsert_partitions(second, path, ["k"], ["p"], schema, keep=F.col("v") > 0)
    store.upsert_partitions(second, path, ["k"], ["p"], schema, keep=F.col("v") > 0)
    got = sorted((r.k or "", r.v) for r in store.read_partitions(spark, path, schema).collect())
    assert got == [("", 20), ("b", 3)]


def test_interrupted_writes_change_nothing_and_can_be_repeated(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="runlens-crash-"), "t")
    schema = "k bigint, v string, p string"
    first = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)], schema)
    failing = F.when(F.col("k") == 2, F.raise_error(F.lit("stopped")).cast("string")).otherwise("new")

    with pytest.raises(Exception, match="stopped"):
        store.upsert_partitions(first.withColumn("v", failing), path, ["k"], ["p"], schema)
    assert not store.is_stored(spark, path)
    store.upsert_partitions(first, path, ["k"], ["p"], schema)
    before = {(r.k, r.v, r.p) for r in store.read_partitions(spark, path, schema).collect()}
    assert before == {(1, "a", "x"), (2, "b", "y"), (3, "c", None)}

    with pytest.raises(Exception, match="stopped"):
        store.upsert_partitions(first.withColumn("v", failing), path, ["k"], ["p"], schema)
    assert {(r.k, r.v, r.p) for r in store.read_partitions(spark, path, schema).collect()} == before
    store.upsert_partitions(first.where("k <> 2").withColumn("v", F.lit("new")), path, ["k"], ["p"], schema)
    got = {(r.k, r.v, r.p) for r in store.read_partitions(spark, path, schema).collect()}
    assert got == {(1, "new", "x"), (2, "b", "y"), (3, "new", None)}


def test_second_fact_update_keeps_untouched_months(spark, sf001):
    out = tempfile.mkdtemp(prefix="runlens-again-")
    first = publish.fact_from_merged_runs(spark, sf001, out=out)
    rows, files = first.collect(), set(first.inputFiles())
    again = publish.fact_from_merged_runs(spark, sf001, out=out)
    assert diff(again.collect(), rows) == ""
    assert set(again.inputFiles()) == files  # nothing changed, so nothing is rewritten


def test_refresh_from_extract_builds_the_fact_on_the_extract_alone(spark, sf001):
    got = publish.refresh_from_extract(spark, sf001)
    m = Model(spark, sf001)
    i = m.inputs
    want = publish.fact_rows_for_runs(model.conform_extract(i.run_extract), i.client_aliases, i.tax_registry,
                                      i.process_rules, m.dim_clients)
    assert diff(got.collect(), want.collect()) == ""


def test_durations_are_profiled_in_one_reading(spark, tmp_path):
    durations = [0.0, 1.5, 1.5, 2.0, 7.25, None, 4.0]
    spark.createDataFrame([(d,) for d in durations], "duracion_segundos double").write.parquet(str(tmp_path / "runs"))
    profile = quality.duration_profile(spark.read.parquet(str(tmp_path / "runs")))
    assert not profile.inputFiles()  # the runs were counted; nothing reads them again
    kept = [d for d in durations if d]
    assert tuple(profile.first()) == pytest.approx(
        (5, statistics.mean(kept), statistics.stdev(kept), 1.5, 1.5, 2.0, 4.0, 7.25))


def test_upsert_takes_one_of_several_rows_of_a_key(spark, tmp_path):
    schema = "k bigint, v string, p bigint"
    for v in ("old", "new"):
        rows = [(k, v, k // 10) for k in range(30 if v == "old" else 15)]
        store.upsert_partitions(spark.createDataFrame(rows * 2, schema), str(tmp_path), ["k"], ["p"], schema)
    got = sorted(tuple(r) for r in store.read_partitions(spark, str(tmp_path), schema).collect())
    assert got == [(k, "new" if k < 15 else "old", k // 10) for k in range(30)]


def test_upsert_condition_may_use_a_column_that_is_not_stored(spark, tmp_path):
    schema = "k bigint, p bigint"
    for flags in ([True, True], [False, None]):
        rows = spark.createDataFrame([(k, 0, flag) for k, flag in enumerate(flags)] + [(7, 0, True)], schema + ", flag boolean")
        store.upsert_partitions(rows, str(tmp_path), ["k"], ["p"], schema, keep=F.col("flag"))
    assert [tuple(r) for r in store.read_partitions(spark, str(tmp_path), schema).collect()] == [(7, 0)]
