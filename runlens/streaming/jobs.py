"""Streaming jobs over the run log and the database extract.

Run-log files are read with Structured Streaming's file source; the rule tables, the
registry and the client dimension are static and joined stream-static (no state).
Every query keeps its progress in a checkpoint folder: restarting with the same folder
resumes after the last committed batch, with no loss and no duplicate. Stateful steps
(deduplication by id, aggregations with late data) keep their state in the RocksDB
state store, which spills to local disk and snapshots to the checkpoint folder.

Each job runs its query to completion on what has arrived (``availableNow``) and
returns the result table read back; production callers pass a processing-time trigger
instead to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans import model
from runlens.plans.context import Model
from runlens.plans.publish import (
    FACT_SCHEMA,
    RUNS_SCHEMA,
    take_in_log,
    read_fact,
    read_run_table,
    upsert_extract,
)
from runlens.session import new_work_dir
from runlens.sources import store
from runlens.sources.tables import SCHEMAS, conform

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def single_file_glob(path: str) -> str:
    """Glob that matches exactly one file: the file source lists folders or globs only."""
    return path[:-1] + "[" + path[-1] + "]"


def _schema_ddl(table: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[table])


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of an input table with its declared schema."""
    reader = spark.readStream.schema(_schema_ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(source), SCHEMAS[table])


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _source(folder: str, table: str, source: str | None) -> str:
    return source or single_file_glob(f"{folder.rstrip('/')}/{table}.parquet")


def stream_fact(spark: SparkSession, folder: str, stream: DataFrame) -> DataFrame:
    """Fact rows for a streamed run log, with the static tables of ``folder``."""
    m = Model(spark, folder)
    i = m.inputs
    clean = model.ingest_run_log(stream)
    staged = model.stage_runs(clean, i.client_aliases, i.tax_registry)
    return model.build_fact_runs(staged, i.process_rules, m.dim_clients)


def _run(query_builder, checkpoint: str, trigger: dict | None):
    """Start the query; with ``availableNow`` wait for it to finish, otherwise wait until
    what has arrived is processed and leave it running."""
    trigger = trigger or {"availableNow": True}
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        q.awaitTermination()
    else:
        q.processAllAvailable()
    return q


# ------------------------------------------------------------------ append-only


def stream_fact_runs(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Append fact rows for every arriving run-log row (exactly once, via the file sink log)."""
    out = out or new_work_dir(spark, "stream_fact")
    runs = read_stream(spark, _source(folder, "bot_runs", source), "bot_runs", max_files_per_trigger)
    fact = stream_fact(spark, folder, runs)
    _run(fact.writeStream.format("parquet").partitionBy("anio", "mes").option("path", f"{out}/fact"),
         f"{out}/_checkpoint", trigger)
    return read_fact(spark, f"{out}/fact")


def stream_dedup_runs(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Emit each run id once, however late its copies arrive (seen ids kept in state)."""
    _use_rocksdb(spark)
    out = out or new_work_dir(spark, "stream_dedup")
    runs = model.ingest_run_log(read_stream(spark, _source(folder, "bot_runs", source), "bot_runs",
                                            max_files_per_trigger))
    _run(runs.dropDuplicates(["id"]).writeStream.format("parquet").option("path", f"{out}/runs"),
         f"{out}/_checkpoint", trigger)
    schema = ", ".join(f"`{c}` {t}" for c, t in SCHEMAS["bot_runs"])
    return spark.read.schema(schema).parquet(f"{out}/runs")


# ------------------------------------------------------------------ aggregations


def stream_monthly_status_counts(spark: SparkSession, folder: str, out: str | None = None,
                                 source: str | None = None, max_files_per_trigger: int | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Monthly status counts kept current as the run log streams in.

    The aggregation state (one row per month) lives in the checkpoint; each batch
    rewrites the small result table as a whole, which makes a replayed batch harmless.
    """
    from runlens.functions.status import ERROR, MAIL_NOT_SENT, OK, WITH_REMARKS

    _use_rocksdb(spark)
    out = out or new_work_dir(spark, "stream_monthly")
    runs = read_stream(spark, _source(folder, "bot_runs", source), "bot_runs", max_files_per_trigger)
    s = F.col("estado_normalizado")
    counts = stream_fact(spark, folder, runs).groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == OK).alias("correctas"),
        F.count_if(s == ERROR).alias("erroneas"),
        F.count_if(s == WITH_REMARKS).alias("con_observaciones"),
        F.count_if(s == MAIL_NOT_SENT).alias("correo_no_enviado"),
    )
    target = f"{out}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_atomically(batch, target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint", trigger)
    return monthly_trend_from_counts(store.read_published(spark, target, "data"))


def monthly_trend_from_counts(counts: DataFrame) -> DataFrame:
    from runlens.functions.measures import pct
    from runlens.functions.timeparts import month_label

    return counts.select(
        "anio", "mes", month_label("mes").alias("nombre_mes"), "total", "correctas", "erroneas",
        "con_observaciones", "correo_no_enviado",
        (F.col("total") - F.col("correctas") - F.col("erroneas") - F.col("con_observaciones")
         - F.col("correo_no_enviado")).alias("otros"),
        pct(F.col("correctas"), F.col("total")).alias("tasa_exito"),
    )


def stream_daily_client_runs(spark: SparkSession, folder: str, out: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Distinct runs per day and canonical client, revised when late runs arrive.

    Ids are deduplicated in state, counts per (day, client) are kept in state, and
    each batch upserts the changed (day, client) rows into a result table partitioned
    by month, rewriting only the months that changed.
    """
    _use_rocksdb(spark)
    out = out or new_work_dir(spark, "stream_daily")
    runs = read_stream(spark, _source(folder, "bot_runs", source), "bot_runs", max_files_per_trigger)
    fact = stream_fact(spark, folder, runs.dropDuplicates(["id"]))
    daily = fact.where(F.col("iniciado").isNotNull()).groupBy(
        F.to_date("iniciado").alias("fecha"), "nombre_cliente_canonico"
    ).agg(F.count(F.lit(1)).alias("ejecuciones"))
    target = f"{out}/daily"
    schema = "fecha date, nombre_cliente_canonico string, ejecuciones bigint, mes_fecha string"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("mes_fecha", F.date_format("fecha", "yyyy-MM"))
        store.upsert_partitions(rows, target, ["fecha", "nombre_cliente_canonico"], ["mes_fecha"], schema)

    _run(daily.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint", trigger)
    if not store.is_stored(spark, target):
        return spark.createDataFrame([], schema).drop("mes_fecha")
    return store.read_partitions(spark, target, schema).drop("mes_fecha")


def _clock_hour(c: str):
    """The full hour of a naive timestamp, whatever the session's time zone and its clock changes."""
    return F.expr(f"{c} - make_dt_interval(0, 0, minute({c}), extract(second from {c}))")


def stream_error_alerts(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None,
                        min_runs: int = 10, min_error_share: float = 0.5) -> DataFrame:
    """Alerts for tool-hours where at least half of ten or more runs failed.

    Runs are deduplicated by id; counts per (tool, clock hour) are kept in state and
    never dropped, so late runs still revise their hour. Each batch upserts the changed
    hours into the alert table: an hour meeting the rule is present once, an hour that
    stops meeting it is removed.
    """
    _use_rocksdb(spark)
    out = out or new_work_dir(spark, "stream_alerts")
    runs = read_stream(spark, _source(folder, "bot_runs", source), "bot_runs", max_files_per_trigger)
    fact = stream_fact(spark, folder, runs.dropDuplicates(["id"]))
    hours = fact.where(F.col("iniciado").isNotNull() & F.col("herramienta").isNotNull()).groupBy(
        "herramienta", _clock_hour("iniciado").alias("hora_inicio")
    ).agg(F.count(F.lit(1)).alias("total"),
          F.count_if(F.col("estado_normalizado") == "Erroneo").alias("erroneas"))
    target = f"{out}/alerts"
    schema = "herramienta string, hora_inicio timestamp_ntz, total bigint, erroneas bigint, dia string"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("dia", F.date_format("hora_inicio", "yyyy-MM-dd")).withColumn(
            "alerta", (F.col("total") >= min_runs) & (F.col("erroneas") >= F.lit(min_error_share) * F.col("total")))
        store.upsert_partitions(rows, target, ["herramienta", "hora_inicio"], ["dia"], schema,
                                keep=F.col("alerta"))

    _run(hours.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint", trigger)
    if not store.is_stored(spark, target):
        return spark.createDataFrame([], schema).drop("dia")
    return store.read_partitions(spark, target, schema).drop("dia")


# ------------------------------------------------------------------ upserts


def stream_extract_upsert(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Apply streamed extract rows to the stored run table as upserts by id.

    The stored table starts from the cleaned log; each micro-batch is merged by id,
    rewriting only the id ranges it touches. Replaying a batch changes nothing.
    """
    out = out or new_work_dir(spark, "stream_upsert")
    path = f"{out}/runs"
    take_in_log(Model(spark, folder).clean_runs, path)
    extract = read_stream(spark, _source(folder, "run_extract", source), "run_extract", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_extract(batch, path)

    _run(extract.writeStream.foreachBatch(merge), f"{out}/_checkpoint", trigger)
    return read_run_table(spark, path)


__all__ = [
    "FACT_SCHEMA", "RUNS_SCHEMA", "stream_daily_client_runs", "stream_dedup_runs", "stream_error_alerts",
    "stream_extract_upsert", "stream_fact_runs", "stream_monthly_status_counts",
]
