"""Successive states of runs: the run table that follows them, and their status history.

The monitoring database keeps only a run's current state. Each extract brings the states since the
last one, in any order, late ones and repeats included. A state is known by when the run took it
(``cambiado``) and, at the same moment, by its change number (``cambio``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.status import ERROR, OK, decode_status_code, normalize_status
from runlens.functions.timeparts import calendar_month, calendar_year
from runlens.plans import model
from runlens.plans.context import Model
from runlens.plans.publish import ID_RANGE_WIDTH, STORED_RUNS_SCHEMA, take_in_log
from runlens.session import new_work_dir
from runlens.sources import store
from runlens.sources.tables import Inputs

VERSIONED_RUNS_SCHEMA = STORED_RUNS_SCHEMA + ", cambiado timestamp_ntz, cambio bigint"


def newest_states(changes: DataFrame) -> DataFrame:
    """The newest state of each run as a whole, its nulls included, in the run-log layout with its version."""
    newest = changes.groupBy("id").agg(F.max_by(
        F.struct(*[c for c in changes.columns if c != "id"]), F.struct("cambiado", "cambio")).alias("state"))
    return model.conform_extract(newest.select("id", "state.*"), keep=["cambiado", "cambio"])


def merge_changes(changes: DataFrame, path: str) -> None:
    """Bring the stored run table up to date: only states newer than the stored one of their run count.

    Rows from the log have no version and give way to any state. The table ends up the same in
    whatever order and batches the changes arrive, and however often.
    """
    spark = changes.sparkSession
    stored = store.read_partitions(spark, path, VERSIONED_RUNS_SCHEMA).select(
        F.col("id").alias("_id"), F.struct("cambiado", "cambio").alias("_stored"))
    states = newest_states(changes)
    newer = states.join(stored, states["id"] == stored["_id"], "left").where(
        F.col("_stored.cambio").isNull() | (F.struct("cambiado", "cambio") > F.col("_stored"))).drop("_id", "_stored")
    rows = newer.withColumn("id_rango", F.floor(F.col("id") / F.lit(ID_RANGE_WIDTH)).cast("bigint"))
    store.upsert_partitions(rows, path, ["id"], ["id_rango"], VERSIONED_RUNS_SCHEMA)


def merge_run_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The run log brought up to date with the states in ``run_versions``, stored under ``out``.

    Later calls go on from what is stored, with the log rows and states that are new by then.
    """
    path = out or f"{new_work_dir(spark, 'run_versions')}/runs"
    m = Model(spark, folder)
    take_in_log(m.clean_runs, path, VERSIONED_RUNS_SCHEMA)
    merge_changes(m.inputs.run_versions, path)
    return store.read_partitions(spark, path, VERSIONED_RUNS_SCHEMA).select(*model.EXTRACT_COLUMNS)


def status_periods(changes: DataFrame) -> DataFrame:
    """Since when and until when each run had which normalized status.

    Of states with the same moment the last change counts. Neighbouring states of equal status,
    null included, make one period; a run's last period is open. One shuffle by run serves every step.
    """
    states = changes.repartition("id").groupBy("id", "cambiado").agg(F.max_by("estado", "cambio").alias("estado"))
    in_order = Window.partitionBy("id").orderBy("cambiado")
    status = normalize_status(decode_status_code("estado"))
    before = F.lag(F.struct("estado_normalizado")).over(in_order)  # null only for the first state
    starts = ~before.eqNullSafe(F.struct("estado_normalizado"))
    numbered = states.select("id", "cambiado", status.alias("estado_normalizado")).withColumn(
        "starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    periods = numbered.groupBy("id", "period").agg(
        F.min("cambiado").alias("desde"), F.min("estado_normalizado").alias("estado_normalizado"),
        F.count(F.lit(1)).alias("estados"))
    return periods.select("id", "desde", F.lead("desde").over(Window.partitionBy("id").orderBy("desde")).alias("hasta"),
                          "estado_normalizado", "estados")


def run_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The status periods of every run in ``run_versions``."""
    return status_periods(Inputs(spark, folder).run_versions)


def restated_months(changes: DataFrame) -> DataFrame:
    """Each month's runs by status as they stood when the month closed, and as they stand now.

    A month closes at the midnight that begins the next one; the state of a run then is its last from
    before that moment. ``corregidas`` counts the runs that have since entered or left the month or
    changed their status. One shuffle by run finds every state that counts.
    """
    state = F.struct(calendar_year("iniciado").alias("anio"), calendar_month("iniciado").alias("mes"),
                     normalize_status(decode_status_code("estado")).alias("estado"),
                     F.add_months(F.trunc("iniciado", "month"), 1).cast("timestamp_ntz").alias("cierre"))
    states = changes.repartition("id").groupBy("id", "cambiado").agg(F.max_by(state, "cambio").alias("state"))
    until = F.lead("cambiado").over(Window.partitionBy("id").orderBy("cambiado"))
    placed = states.withColumn("until", until).select("id", "cambiado", "until", "state.*").where("mes is not null")
    closing = (F.col("cambiado") < F.col("cierre")) & (F.col("until").isNull() | (F.col("until") >= F.col("cierre")))
    # A run has at most one state at a month's close and one now; the struct tells no state from no status.
    runs = placed.withColumns({"closing": closing, "current": F.col("until").isNull()}).where("closing or current").groupBy(
        "id", "anio", "mes").agg(F.max(F.when(F.col("closing"), F.struct("estado"))).alias("antes"),
                                 F.max(F.when(F.col("current"), F.struct("estado"))).alias("ahora"))

    def counts(at: str, name: str) -> list:
        return [F.count(at).alias(f"total_{name}"), F.count_if(F.col(at)["estado"] == OK).alias(f"exitosas_{name}"),
                F.count_if(F.col(at)["estado"] == ERROR).alias(f"erroneas_{name}")]

    return runs.groupBy("anio", "mes").agg(*counts("antes", "cierre"), *counts("ahora", "actual"),
                                           F.count_if(~F.col("antes").eqNullSafe(F.col("ahora"))).alias("corregidas"))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How the figures of each month in ``run_versions`` changed after its close."""
    return restated_months(Inputs(spark, folder).run_versions)
