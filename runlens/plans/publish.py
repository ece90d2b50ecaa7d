"""Jobs that store what they build: the run fact, the published model, reports,
CSV exports, the extract snapshot and the merged run table.

Each job writes under a folder it is given (or a fresh folder under the session's
shared work folder) and returns the rows read back from storage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from runlens.operators import quality
from runlens.operators.relational import in_memory, spread_nulls
from runlens.plans import model
from runlens.plans.context import ExtractModel, Model
from runlens.session import new_work_dir, shared_dir
from runlens.sources import store
from runlens.sources.csv_io import read_csv, write_csv
from runlens.sources.tables import SCHEMAS, GivenInputs, Inputs
from runlens.sources.workbook import read_sheet

FACT_SCHEMA = (
    "id bigint, username string, proceso_original string, herramienta string, "
    "en_relevamiento boolean, estado string, estado_normalizado string, "
    "iniciado timestamp_ntz, finalizado timestamp_ntz, duracion_segundos double, "
    "tipo_cliente string, cuit_cliente string, nombre_cliente_canonico string, "
    "gerente_responsable string, items_count string, observaciones string, "
    "anio bigint, mes bigint, semana bigint"
)

FACT_PARTITIONS = ["anio", "mes"]

RUNS_SCHEMA = (
    "id bigint, username string, proceso string, estado string, iniciado timestamp_ntz, "
    "finalizado timestamp_ntz, cliente string, items_count string, observaciones string"
)

STORED_RUNS_SCHEMA = RUNS_SCHEMA + ", id_rango bigint"

DIM_CLIENTS_SCHEMA = StructType([
    StructField("ID_Cliente", LongType()),
    StructField("cuit", StringType()),
    StructField("nombre_cliente", StringType()),
    StructField("gerente_responsable", StringType()),
    StructField("cuit_es_dummy", BooleanType()),
])

# Width of the id ranges that partition the stored run table: a partition holds at
# most this many runs, and recent ids (which the extract updates) share few partitions.
ID_RANGE_WIDTH = 1_000_000


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored run fact with its declared schema and column order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*model.FACT_COLUMNS)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the run fact partitioned by year and month and return it read back."""
    (fact.hint("rebalance", F.col("anio"), F.col("mes"))  # few files a month, large months in pieces
     .write.mode("errorifexists").partitionBy("anio", "mes").parquet(path))
    return read_fact(fact.sparkSession, path)


def write_fact_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the run fact from the raw inputs and store it, partitioned by year and month."""
    out = out or new_work_dir(spark, "fact_ejecuciones")
    return write_fact(Model(spark, folder).fact, out)


# ------------------------------------------------------------------ quality report set


REPORT_NAMES = [
    "resumen", "cobertura", "sin_cliente", "sin_herramienta", "top_clientes", "top_procesos", "errores",
]


def quality_reports(fact: DataFrame, dim_clients: DataFrame, requirements: DataFrame,
                    generated_at: _dt.datetime) -> dict[str, DataFrame]:
    """The seven quality reports, keyed by their published names.

    The fact is read once, here, and counted; every report is made from the counts.
    """
    shared_dir(fact.sparkSession)
    runs, n = quality.count_runs(fact).checkpoint(), quality.COPIES
    return {
        "resumen": quality.quality_summary(runs, dim_clients, requirements, generated_at, copies=n),
        "cobertura": quality.client_kind_coverage(runs, copies=n),
        "sin_cliente": quality.runs_without_client(runs, copies=n),
        "sin_herramienta": quality.out_of_scope_processes(runs, copies=n),
        "top_clientes": quality.top_clients(runs, 50, copies=n),
        "top_procesos": quality.process_scorecard(runs, copies=n),
        "errores": quality.errors_by_process_client(runs, copies=n),
    }


def publish_quality_reports(spark: SparkSession, folder: str, out: str | None = None,
                            generated_at: _dt.datetime | None = None) -> DataFrame:
    """Publish the seven quality reports as one committed set; (reporte, filas) per report."""
    out = out or new_work_dir(spark, "reportes")
    m = Model(spark, folder)
    reports = quality_reports(m.fact, m.dim_clients, m.requirements, generated_at or _now())
    _, manifest = store.publish_set(spark, f"{out}/published", reports)
    return manifest.select(F.col("tabla").alias("reporte"), "filas")


# ------------------------------------------------------------------ full refresh


def publish_model(m: Model, base: str, generated_at: _dt.datetime | None = None) -> DataFrame:
    """Build and publish the five model tables and the seven reports of ``m`` as one version.

    The fact is stored first, in the new version's folder, and every consumer (tool dimension,
    expected grid, reports) reads it there, so it is computed and written once. All twelve tables go into
    one version that is committed last; a failed refresh leaves the previous version
    as the readable one. Returns (tabla, filas) for all tables.
    """
    version = f"{base}/{store.new_version()}"
    fact = write_fact(m.fact, f"{version}/fact_ejecuciones")
    requirements, dim_clients = m.requirements, m.dim_clients
    tables = {
        "dim_clientes": dim_clients,
        "dim_relevamiento": requirements,
        "dim_herramientas": model.build_dim_tools(requirements, fact),
        "fact_esperado": model.build_fact_expected(requirements, fact, m.periods),
    }
    reports = quality_reports(fact, dim_clients, requirements, generated_at or _now())
    tables.update({f"reporte_{k}": v for k, v in reports.items()})
    _, manifest = store.publish_set(m.spark, base, tables, version=version, written=["fact_ejecuciones"])
    return manifest


def refresh_model(spark: SparkSession, folder: str, out: str | None = None,
                  generated_at: _dt.datetime | None = None) -> DataFrame:
    """Full refresh from the run log; (tabla, filas) for the five model tables (see ``publish_model``)."""
    out = out or new_work_dir(spark, "modelo")
    manifest = publish_model(Model(spark, folder), f"{out}/published", generated_at)
    return manifest.where(~F.col("tabla").startswith("reporte_"))


def refresh_from_extract(spark: SparkSession, folder: str, out: str | None = None,
                         generated_at: _dt.datetime | None = None) -> DataFrame:
    """Fetch, then refresh: the database's current runs replace the run log and the model is rebuilt.

    The extract first replaces the staged snapshot under ``out``; the model is built from that
    snapshot and published as one version. Returns the published run fact.
    """
    out = out or new_work_dir(spark, "modelo_extracto")
    return _refresh_from_runs(Inputs(spark, folder), Inputs(spark, folder).run_extract, out, generated_at)


def _refresh_from_runs(inputs: Inputs, extract: DataFrame, out: str, generated_at: _dt.datetime | None) -> DataFrame:
    spark = inputs.spark
    snapshot_extract(extract, f"{out}/snapshot")
    runs = store.read_published(spark, f"{out}/snapshot", "data", RUNS_SCHEMA)  # a missing column is null
    publish_model(ExtractModel(spark, inputs.folder, runs, inputs), f"{out}/published", generated_at)
    return store.read_published(spark, f"{out}/published", "fact_ejecuciones", FACT_SCHEMA).select(*model.FACT_COLUMNS)


def refresh_from_workbooks(spark: SparkSession, workbooks: str, folder: str, out: str | None = None,
                           generated_at: _dt.datetime | None = None) -> DataFrame:
    """Refresh the model from the workbooks that a team keeps, and return the published run fact.

    ``workbooks`` holds the folders ``monitoring`` (runs as exported from the database, sheet run_extract),
    ``survey`` (sheets survey_clients and survey_usage) and ``registry`` (sheet tax_registry); ``folder``
    holds the rule tables. Sheets may go on in further files, in the order of the files' names. Each
    workbook is parsed once, and its rows are stored under ``out`` before the model is built from them.
    """
    out = out or new_work_dir(spark, "modelo_planillas")

    def sheet(place: str, name: str) -> DataFrame:
        columns = [(c, t) for c, t in SCHEMAS[name] if c != "_pos"]
        rows = read_sheet(spark, f"{workbooks}/{place}", name, columns)
        return rows.select(F.struct("_file", "_row").alias("_pos"), *[c for c, _ in columns])  # sorts like a position

    places = {"survey_clients": "survey", "survey_usage": "survey", "tax_registry": "registry"}
    store.publish_set(spark, f"{out}/sheets", {name: sheet(place, name) for name, place in places.items()})
    given = {name: store.read_published(spark, f"{out}/sheets", name) for name in places}
    log = [tuple(c.split()) for c in RUNS_SCHEMA.split(", ")]
    runs = read_sheet(spark, f"{workbooks}/monitoring", "run_extract", log).drop("_file", "_row")
    return _refresh_from_runs(GivenInputs(spark, folder, given), runs, out, generated_at)


def model_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five model tables, computed without storing them."""
    m = Model(spark, folder)
    rows = [
        ("dim_clientes", m.dim_clients.count()),
        ("dim_relevamiento", m.requirements.count()),
        ("dim_herramientas", m.dim_tools.count()),
        ("fact_ejecuciones", m.fact.count()),
        ("fact_esperado", m.expected.count()),
    ]
    return spark.createDataFrame(rows, "tabla string, filas bigint")


# ------------------------------------------------------------------ CSV export


def export_model_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the client dimension as CSV with BOM and read it back with declared types."""
    out = out or new_work_dir(spark, "csv")
    write_csv(Model(spark, folder).dim_clients, f"{out}/dim_clientes")
    return read_csv(spark, f"{out}/dim_clientes", DIM_CLIENTS_SCHEMA)


STAR_COLUMNS = [
    "tabla", "ID_Cliente", "cuit", "nombre_cliente", "cuit_es_dummy", "usa_herramienta", *model.FACT_COLUMNS,
    "ejecuciones_esperadas",
]


def export_star_schema_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all five model tables as CSV and return their rows read back with declared types.

    The fact is computed once; what depends on it reads its file. Each row names its ``tabla``;
    columns that a table lacks are null.
    """
    out = out or new_work_dir(spark, "csv_modelo")
    m = Model(spark, folder)

    def exported(name: str, table: DataFrame) -> DataFrame:
        write_csv(table, f"{out}/{name}")
        return read_csv(spark, f"{out}/{name}", table.schema)

    fact = exported("fact_ejecuciones", m.fact)
    tables = {
        "fact_ejecuciones": fact,
        "dim_clientes": exported("dim_clientes", m.dim_clients),
        "dim_herramientas": exported("dim_herramientas", model.build_dim_tools(m.requirements, fact)),
        "dim_relevamiento": exported("dim_relevamiento", m.requirements),
        "fact_esperado": exported("fact_esperado", m.expected),
    }
    rows = [df.withColumn("tabla", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(*STAR_COLUMNS)


# ------------------------------------------------------------------ extract snapshot


def extract_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The extract in the run-log layout (computed, not stored)."""
    return model.conform_extract(Inputs(spark, folder).run_extract)


def snapshot_extract(extract: DataFrame, base: str) -> DataFrame:
    """Conform the extract and replace the staged snapshot as a whole.

    The new snapshot is written as a new version and becomes visible only once fully
    written; the previous one stays readable if the write fails. Columns that the extract
    lacks are left out.
    """
    rows = model.conform_extract(extract)
    store.overwrite_atomically(rows, base)
    return store.read_published(extract.sparkSession, base, "data", rows.schema)


def extract_snapshot_jdbc(spark: SparkSession, url: str, table: str, base: str,
                          num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Extract the monitoring table over JDBC in parallel id ranges and snapshot it."""
    from runlens.sources.jdbc import read_by_id_ranges
    from runlens.sources.tables import conform

    raw = read_by_id_ranges(spark, url, table, num_partitions, properties=properties)
    lowered = raw.toDF(*[c.lower() if c.lower() != "id_cliente" else c for c in raw.columns])
    return snapshot_extract(conform(lowered, SCHEMAS["run_extract"], lenient=True), base)


# ------------------------------------------------------------------ merged run table


def _with_id_range(df: DataFrame) -> DataFrame:
    return df.withColumn("id_rango", F.floor(F.col("id") / F.lit(ID_RANGE_WIDTH)).cast("bigint"))


def take_in_log(clean_runs: DataFrame, path: str, schema: str = STORED_RUNS_SCHEMA) -> None:
    """Add the runs of the cleaned log that the stored run table lacks, partitioned by id range.

    One row per id, times parsed. The first call stores the whole log. Columns of ``schema`` that
    the log lacks are null.
    """
    from runlens.functions.timeparts import parse_timestamp

    spark = clean_runs.sparkSession
    runs = clean_runs
    if store.is_stored(spark, path):
        runs = runs.join(store.read_partitions(spark, path, schema).select("id"), "id", "left_anti")
    runs = runs.withColumns(
        {"iniciado": parse_timestamp("iniciado"), "finalizado": parse_timestamp("finalizado")})
    empty = spark.createDataFrame([], schema)
    rows = empty.unionByName(_with_id_range(runs.select(*model.EXTRACT_COLUMNS)), allowMissingColumns=True)
    store.upsert_partitions(rows, path, ["id"], ["id_rango"], schema)


def upsert_extract(extract: DataFrame, path: str) -> None:
    """Merge extract rows into the stored run table by id, rewriting touched id ranges."""
    rows = model.conform_extract(extract)
    for c in model.EXTRACT_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None))
    rows = _with_id_range(rows.select(*model.EXTRACT_COLUMNS))
    store.upsert_partitions(rows, path, ["id"], ["id_rango"], STORED_RUNS_SCHEMA)


def read_run_table(spark: SparkSession, path: str) -> DataFrame:
    return store.read_partitions(spark, path, STORED_RUNS_SCHEMA).select(*model.EXTRACT_COLUMNS)


def merge_run_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the runs of the log that are not stored yet, upsert the database extract into them by
    id, and return the merged table (one row per id)."""
    m = Model(spark, folder)
    path = out or f"{new_work_dir(spark, 'runs')}/runs"
    take_in_log(m.clean_runs, path)
    upsert_extract(m.inputs.run_extract, path)
    return read_run_table(spark, path)


# ------------------------------------------------------------------ incremental fact


def fact_rows_for_runs(runs: DataFrame, aliases: DataFrame, registry: DataFrame, rules: DataFrame,
                       dim_clients: DataFrame) -> DataFrame:
    """Fact rows for merged run rows whose times are already timestamps."""
    staged = model.stage_runs(model.clean_extract(runs), aliases, registry, parse_times=False)
    return model.build_fact_runs(staged, rules, dim_clients)


def fact_from_merged_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the stored fact up to date with the extract, rewriting only changed months.

    The first call under ``out`` stores the run table from the log and its whole fact; later
    calls go on from what is stored. New runs of the log are added to the run table and the extract
    is upserted into it, then the months in which such a run has another fact row than the stored
    one are rebuilt. A call that stopped halfway is made good by the next. Returns the stored fact,
    which equals a full rebuild from the merged runs. After a change of the survey or of the rules,
    start anew under another ``out``: months without changed runs keep the names they were built with.
    """
    m = Model(spark, folder)
    i = m.inputs
    base = out or new_work_dir(spark, "fact_merged")
    runs_path, fact_path = f"{base}/runs", f"{base}/fact"

    def rows(runs: DataFrame) -> DataFrame:
        return fact_rows_for_runs(runs, i.client_aliases, i.tax_registry, i.process_rules, m.dim_clients)

    take_in_log(m.clean_runs, runs_path)
    if not store.is_stored(spark, fact_path):
        store.replace_partitions(rows(read_run_table(spark, runs_path)), None, fact_path, FACT_PARTITIONS, FACT_SCHEMA)
    upsert_extract(i.run_extract, runs_path)
    runs = read_run_table(spark, runs_path)
    added = runs.select("id").join(store.read_partitions(spark, fact_path, FACT_SCHEMA).select("id"), "id", "left_anti")
    refresh_changed_months(runs, added.union(i.run_extract.select("id")), fact_path, rows)
    return store.read_partitions(spark, fact_path, FACT_SCHEMA).select(*model.FACT_COLUMNS)


def refresh_changed_months(runs: DataFrame, upserted: DataFrame, fact_path: str,
                           rows: Callable[[DataFrame], DataFrame]) -> None:
    """Rebuild the fact's months in which upserted runs are new, changed, or no longer present.

    ``rows`` turns runs into fact rows. Fact rows of the upserted ids are compared with the
    stored ones, whatever happened since these were written.
    """
    from runlens.functions.timeparts import calendar_month, calendar_year

    spark = runs.sparkSession
    shared_dir(spark)
    ids = upserted.distinct()
    new = rows(runs.join(ids, "id", "left_semi")).select(*model.FACT_COLUMNS)
    old = store.read_partitions(spark, fact_path, FACT_SCHEMA).join(ids, "id", "left_semi").select(*model.FACT_COLUMNS)
    months = new.exceptAll(old).union(old.exceptAll(new)).select(*FACT_PARTITIONS).distinct().checkpoint()
    if months.isEmpty():
        return
    in_months = runs.join(months, calendar_year(runs["iniciado"]).eqNullSafe(months["anio"])
                          & calendar_month(runs["iniciado"]).eqNullSafe(months["mes"]), "left_semi")
    store.replace_partitions(rows(in_months), months, fact_path, FACT_PARTITIONS, FACT_SCHEMA)


# ------------------------------------------------------------------ cleaned log and quarantine


CLEAN_LOG_SCHEMA = (
    "id bigint, username string, proceso string, estado string, iniciado string, finalizado string, "
    "cliente string, items_count string, observaciones string"
)


def store_clean_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check the run log against its declared schema, clean every text cell and store it.

    The stored table replaces any earlier version under ``out`` as a whole; readers see
    the previous version until the new one is complete.
    """
    base = out or new_work_dir(spark, "clean_log")
    store.overwrite_atomically(Model(spark, folder).clean_runs, base)
    return store.read_published(spark, base, "data", CLEAN_LOG_SCHEMA)


def store_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the log rows with unparseable start or finish text in their own table.

    The staged runs keep these rows, with null times; this table is for correction at
    the source.
    """
    base = out or new_work_dir(spark, "quarantine")
    store.overwrite_atomically(quality.quarantine_bad_timestamps(Model(spark, folder).clean_runs), base)
    return store.read_published(spark, base, "data",
                                "id bigint, iniciado string, finalizado string, campo string")


MIGRATED_LOG_SCHEMA = CLEAN_LOG_SCHEMA + ", cliente_anterior string, origen string"


def migrate_clients_to_tax_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the run log with tax IDs in place of typed client names, and list what became of each run's client.

    Names are looked up in the survey, then in the tax registry (see ``resolve.find_tax_ids``), once per
    distinct name. A client without one certain tax ID stays as typed; an empty one becomes null. The
    stored log has one row per run: its nine columns, then the former client and the origin of the new one.
    """
    from runlens.operators.resolve import find_tax_ids

    base = out or new_work_dir(spark, "migrated_log")
    m = Model(spark, folder)
    runs = m.clean_runs.dropDuplicates(["id"])
    typed = m.clean_runs.select("cliente").where("cliente is not null").distinct().withColumn("_typed", F.col("cliente"))
    names = find_tax_ids(model.apply_aliases(typed, "cliente", m.inputs.client_aliases), m.inputs.survey_clients,
                         m.inputs.tax_registry).select("_typed", "cuit", "origen")
    found = runs.join(in_memory(names, runs), spread_nulls("cliente", "id") == names["_typed"], "left").withColumns(
        {"cliente_anterior": F.col("cliente"), "origen": F.coalesce("origen", F.lit("vacio"))})
    client = F.when(F.col("origen") != "vacio", F.coalesce("cuit", "cliente"))
    store.overwrite_atomically(found.withColumn("cliente", client).select(
        *m.clean_runs.columns, "cliente_anterior", "origen"), base)
    return store.read_published(spark, base, "data", MIGRATED_LOG_SCHEMA).select(
        "id", "cliente_anterior", F.col("cliente").alias("cliente_nuevo"), "origen")
