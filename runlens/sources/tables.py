"""Declared schemas of the raw inputs and a loader that enforces them.

Inputs are read as Parquet tables named ``<folder>/<table>.parquet``. Column names are
compared after stripping outer spaces, every declared column must exist (unless the
table is declared lenient), and columns are cast to their declared types, so a file
whose writer inferred other types still yields the same plan. Reading stays lazy:
Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas: table -> list of (column, Spark SQL type).
RUN_LOG_COLUMNS = [
    ("id", "bigint"),
    ("username", "string"),
    ("proceso", "string"),
    ("estado", "string"),
    ("iniciado", "string"),
    ("finalizado", "string"),
    ("cliente", "string"),
    ("items_count", "string"),
    ("observaciones", "string"),
]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "bot_runs": RUN_LOG_COLUMNS,
    "run_extract": [
        ("id", "bigint"),
        ("username", "string"),
        ("proceso", "string"),
        ("estado", "int"),
        ("iniciado", "timestamp_ntz"),
        ("finalizado", "timestamp_ntz"),
        ("cliente", "string"),
        ("items_count", "bigint"),
        ("observaciones", "string"),
    ],
    "run_versions": [
        ("cambio", "bigint"),
        ("id", "bigint"),
        ("cambiado", "timestamp_ntz"),
        ("username", "string"),
        ("proceso", "string"),
        ("estado", "int"),
        ("iniciado", "timestamp_ntz"),
        ("finalizado", "timestamp_ntz"),
        ("cliente", "string"),
        ("items_count", "bigint"),
        ("observaciones", "string"),
    ],
    "survey_clients": [
        ("_pos", "bigint"),
        ("ID_Cliente", "bigint"),
        ("Cliente", "string"),
        ("Cuit", "string"),
        ("Gerente_responsable", "string"),
    ],
    "survey_usage": [
        ("ID_Cliente", "bigint"),
        ("Cliente", "string"),
        ("Herramienta", "string"),
        ("Usa_Herramienta", "string"),
        ("Gerente_responsable", "string"),
    ],
    "tax_registry": [
        ("_pos", "bigint"),
        ("no_cliente", "bigint"),
        ("razon_social", "string"),
        ("RFC", "string"),
    ],
    "staff_roster": [
        ("_pos", "bigint"),
        ("e_mail", "string"),
        ("Linea", "string"),
        ("Sublinea", "string"),
    ],
    "client_aliases": [("variante", "string"), ("canonico", "string")],
    "process_rules": [
        ("proceso", "string"),
        ("herramienta", "string"),
        ("fuera_de_alcance", "boolean"),
    ],
    "tool_frequency": [("herramienta", "string"), ("frecuencia_mensual", "int")],
}

# Tables whose columns may be missing or extra: listed columns that exist are kept in
# list order, the rest are left out.
LENIENT = {"run_extract"}

# Rule tables that do not grow with the data; joins may broadcast them unconditionally.
FIXED_SIZE = {"client_aliases", "process_rules", "tool_frequency", "staff_roster"}

# Tables that grow with the data and feed the per-run pipeline.
GROWING = {"bot_runs", "run_extract"}


class SchemaError(ValueError):
    """A declared column is missing, or stripped column names collide."""


def strip_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to their names without outer spaces; reject collisions."""
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise SchemaError(f"column names collide after stripping: {df.columns}")
    return df.toDF(*names) if names != df.columns else df


def conform(df: DataFrame, columns: list[tuple[str, str]], lenient: bool = False) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    df = strip_column_names(df)
    present = set(df.columns)
    missing = [c for c, _ in columns if c not in present]
    if missing and not lenient:
        raise SchemaError(f"missing declared columns: {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns if c in present])


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores.

    A Parquet file with a single row group is read by one task, which would run the
    whole per-run pipeline on one core. When the scan has fewer partitions than the
    default parallelism, rows are redistributed round-robin; a large input already has
    many splits and is left as it is (no extra shuffle).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and conform it to its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in SCHEMAS:
        df = conform(df, SCHEMAS[name], lenient=name in LENIENT)
    if name in GROWING:
        df = ensure_parallelism(df)
    return df


class Inputs:
    """Lazy accessors for the raw input tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def bot_runs(self) -> DataFrame:
        return self.table("bot_runs")

    @cached_property
    def run_extract(self) -> DataFrame:
        return self.table("run_extract")

    @cached_property
    def run_versions(self) -> DataFrame:
        return self.table("run_versions")

    @cached_property
    def survey_clients(self) -> DataFrame:
        return self.table("survey_clients")

    @cached_property
    def survey_usage(self) -> DataFrame:
        return self.table("survey_usage")

    @cached_property
    def tax_registry(self) -> DataFrame:
        return self.table("tax_registry")

    @cached_property
    def staff_roster(self) -> DataFrame:
        return self.table("staff_roster")

    @cached_property
    def client_aliases(self) -> DataFrame:
        return self.table("client_aliases")

    @cached_property
    def process_rules(self) -> DataFrame:
        return self.table("process_rules")

    @cached_property
    def tool_frequency(self) -> DataFrame:
        return self.table("tool_frequency")


class GivenInputs(Inputs):
    """Input tables of which some are given, whatever they were read from; the folder holds the others."""

    def __init__(self, spark: SparkSession, folder: str, given: dict[str, DataFrame]):
        super().__init__(spark, folder)
        self.given = given

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else super().table(name)
