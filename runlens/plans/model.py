"""Builders of the monitoring model: staged runs, run fact, dimensions, expected grid.

Every builder takes DataFrames and returns a DataFrame; nothing here triggers a Spark
action except ``observed_periods``, which collects the bounded set of calendar months.

Join strategy: the rule tables (aliases, process rules, frequencies, staff) do not grow
with the data and are broadcast explicitly. Survey- and registry-derived lookups grow
with the data, so they are reduced to one row per key first and joined by shuffled hash:
a task holds its part of the lookup, and the runs pass by unsorted, however many a client has.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.status import decode_status_code, normalize_status
from runlens.functions.text import (
    classify_client,
    clean_tax_id,
    clean_text,
    email_username,
    is_placeholder_id,
    match_key,
    parse_yes_no,
    strip_text,
)
from runlens.functions.timeparts import (
    calendar_month,
    calendar_year,
    duration_seconds,
    iso_week,
    parse_timestamp,
)
from runlens.operators.relational import (
    distinct_values,
    in_memory,
    keep_first,
    sort_rows,
    spread_nulls,
    union_with_precedence,
)
from runlens.sources.tables import RUN_LOG_COLUMNS

TEXT_COLUMNS = [c for c, t in RUN_LOG_COLUMNS if t == "string"]

STAGED_COLUMNS = [
    "id", "username", "proceso_original", "estado", "iniciado", "finalizado",
    "duracion_segundos", "tipo_cliente", "cuit_cliente", "cliente_nombre",
    "items_count", "observaciones", "anio", "mes", "semana",
]

FACT_COLUMNS = [
    "id", "username", "proceso_original", "herramienta", "en_relevamiento", "estado",
    "estado_normalizado", "iniciado", "finalizado", "duracion_segundos", "tipo_cliente",
    "cuit_cliente", "nombre_cliente_canonico", "gerente_responsable", "items_count",
    "observaciones", "anio", "mes", "semana",
]

EXPECTED_COLUMNS = ["cuit", "nombre_cliente", "herramienta", "anio", "mes", "ejecuciones_esperadas"]


# ---------------------------------------------------------------- run log


def ingest_run_log(raw: DataFrame) -> DataFrame:
    """Clean every text cell of the conformed run log; id unchanged, no row dropped."""
    return raw.select(
        F.col("id"),
        *[clean_text(c).alias(c) for c in TEXT_COLUMNS],
    )


def alias_rules(aliases: DataFrame) -> DataFrame:
    """Alias table keyed by cleaned variant; repeated rows collapse to one."""
    return (
        aliases.select(clean_text("variante").alias("_variant"), F.col("canonico").alias("_canonical"))
        .where(F.col("_variant").isNotNull())
        .groupBy("_variant")
        .agg(F.min("_canonical").alias("_canonical"))
    )


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace ``column`` by its canonical value when a rule's variant equals it exactly.

    One hop only: a canonical value that is itself a variant is not rewritten again.
    The alias table does not grow, so it is broadcast.
    """
    rules = F.broadcast(alias_rules(aliases))
    joined = df.join(rules, df[column] == rules["_variant"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop(
        "_variant", "_canonical"
    )


def registry_lookup(registry: DataFrame) -> DataFrame:
    """One tax ID per legal-name key of the registry.

    Key: razon_social stripped and upper-cased. Rows without a usable tax ID are
    dropped first; then the row with the lowest ``_pos`` per key wins.
    """
    rows = registry.select(
        match_key("razon_social").alias("clave"),
        strip_text(F.translate(F.col("RFC"), "- ", "")).alias("cuit"),
        F.col("_pos"),
    ).where(F.col("clave").isNotNull() & F.col("cuit").isNotNull() & (F.col("cuit") != ""))
    return rows.groupBy("clave").agg(F.min_by("cuit", "_pos").alias("cuit"))


def resolve_clients(runs: DataFrame, aliases: DataFrame, registry: DataFrame,
                    per_distinct_name: bool = True) -> DataFrame:
    """Add tipo_cliente, cuit_cliente and cliente_nombre from the free-text client field.

    Aliases are applied first, then the value is looked up.
    """
    return look_up_clients(apply_aliases(runs, "cliente", aliases), registry, per_distinct_name)


def look_up_clients(runs: DataFrame, registry: DataFrame, per_distinct_name: bool = True) -> DataFrame:
    """Classify the client field and find the tax IDs of names in the registry.

    In batch, names are looked up at the grain of distinct names and the small name -> tax ID map
    is joined back to the runs. A streaming input joins the static lookup directly
    (a stream-static join keeps no state).
    """
    df = runs.withColumn("tipo_cliente", classify_client("cliente"))
    df = df.withColumn(
        "_name_key", F.when(F.col("tipo_cliente") == "NOMBRE", F.upper(F.col("cliente")))
    )
    lookup = registry_lookup(registry)
    if per_distinct_name:
        names = df.select("_name_key").where(F.col("_name_key").isNotNull()).distinct()
        resolved = names.join(lookup, names["_name_key"] == lookup["clave"], "inner").select(
            F.col("_name_key").alias("_rk"), F.col("cuit").alias("_registry_cuit")
        )
    else:
        resolved = lookup.select(F.col("clave").alias("_rk"), F.col("cuit").alias("_registry_cuit"))
    row = "id" if "id" in df.columns else "cliente"
    df = df.join(in_memory(resolved, df), spread_nulls("_name_key", row) == resolved["_rk"], "left")
    kind = F.col("tipo_cliente")
    return df.withColumns(
        {
            "cuit_cliente": F.when(kind == "CUIT", F.col("cliente"))
            .when(kind == "NOMBRE", F.coalesce(F.col("_registry_cuit"), F.lit("")))
            .otherwise(F.lit("")),
            "cliente_nombre": F.when(kind == "NOMBRE", F.col("cliente")).otherwise(F.lit("")),
        }
    ).drop("_name_key", "_rk", "_registry_cuit")


def add_times(df: DataFrame, parse: bool = True, missing: int | None = None) -> DataFrame:
    """Parse start and finish (unless already timestamps) and derive duration and calendar.

    Without a start, year, month and week are null; ``missing`` (such as 0) fills them
    instead, for consumers that need a number there. A filled value then forms its own
    period in the expected grid.
    """
    if parse:
        df = df.withColumns(
            {"iniciado": parse_timestamp("iniciado"), "finalizado": parse_timestamp("finalizado")}
        )

    def part(c):
        return c if missing is None else F.coalesce(c, F.lit(missing).cast("bigint"))

    return df.withColumns(
        {
            "duracion_segundos": duration_seconds("iniciado", "finalizado"),
            "anio": part(calendar_year("iniciado")),
            "mes": part(calendar_month("iniciado")),
            "semana": part(iso_week("iniciado")),
        }
    )


def stage_runs(clean_runs: DataFrame, aliases: DataFrame, registry: DataFrame,
               parse_times: bool = True, missing_calendar: int | None = None) -> DataFrame:
    """Staged runs: one row per cleaned log row with client resolution and parsed times."""
    df = resolve_clients(clean_runs, aliases, registry, per_distinct_name=not clean_runs.isStreaming)
    df = add_times(df, parse=parse_times, missing=missing_calendar).withColumnRenamed(
        "proceso", "proceso_original")
    return df.select(*STAGED_COLUMNS)


# ---------------------------------------------------------------- run fact


def process_rule_table(rules: DataFrame) -> DataFrame:
    """Process rules keyed by cleaned process name (rule keys may carry doubled spaces)."""
    return (
        rules.select(
            clean_text("proceso").alias("_rule_process"),
            F.col("herramienta").alias("_rule_tool"),
            F.col("fuera_de_alcance").alias("_rule_out"),
        )
        .where(F.col("_rule_process").isNotNull())
        .groupBy("_rule_process")
        .agg(F.min("_rule_tool").alias("_rule_tool"), F.max("_rule_out").alias("_rule_out"))
    )


def map_processes(df: DataFrame, rules: DataFrame, process: str = "proceso_original") -> DataFrame:
    """Add herramienta and en_relevamiento from the process rules (broadcast: fixed size).

    An unmapped process, or a rule without a tool, keeps the process name as its tool.
    Only a rule marked out of scope makes a run out of scope; unknown and null
    processes are in scope.
    """
    table = F.broadcast(process_rule_table(rules))
    joined = df.join(table, df[process] == table["_rule_process"], "left")
    return joined.withColumns(
        {
            "herramienta": F.coalesce(F.col("_rule_tool"), F.col(process)),
            "en_relevamiento": ~F.coalesce(F.col("_rule_out"), F.lit(False)),
        }
    ).drop("_rule_process", "_rule_tool", "_rule_out")


def enrich_with_clients(df: DataFrame, dim_clients: DataFrame) -> DataFrame:
    """Canonical client name and manager by tax ID; row count unchanged.

    The dimension is unique on cuit. A blank tax ID never matches; runs without a
    matching client keep their typed name and get a null manager.
    """
    dim = dim_clients.select(
        F.col("cuit").alias("_dim_cuit"),
        F.col("nombre_cliente").alias("_dim_name"),
        F.col("gerente_responsable").alias("_dim_manager"),
    ).where(F.col("_dim_cuit") != "")
    key = F.when(F.col("cuit_cliente") != "", F.col("cuit_cliente"))
    key = spread_nulls(key, "id" if "id" in df.columns else "cliente_nombre")
    joined = df.join(in_memory(dim, df), key == dim["_dim_cuit"], "left")
    matched = F.col("_dim_cuit").isNotNull()
    return joined.withColumns(
        {
            "nombre_cliente_canonico": F.when(matched, F.col("_dim_name")).otherwise(
                F.col("cliente_nombre")
            ),
            "gerente_responsable": F.col("_dim_manager"),
        }
    ).drop("_dim_cuit", "_dim_name", "_dim_manager")


def build_fact_runs(staged: DataFrame, rules: DataFrame, dim_clients: DataFrame) -> DataFrame:
    """The 19-column run fact; exactly one row per staged run."""
    df = map_processes(staged, rules)
    df = df.withColumn("estado_normalizado", normalize_status("estado"))
    df = enrich_with_clients(df, dim_clients)
    return df.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- dimensions


def build_dim_clients(clients: DataFrame, keep_pos: bool = False) -> DataFrame:
    """Client dimension: one row per clean tax ID.

    First the earliest sheet row per client ID is kept (null IDs form one group), then
    among those the earliest row per tax ID ('' counts as a value).
    """
    rows = clients.select(
        F.col("_pos"),
        F.col("ID_Cliente"),
        clean_tax_id("Cuit").alias("cuit"),
        strip_text("Cliente").alias("nombre_cliente"),
        strip_text("Gerente_responsable").alias("gerente_responsable"),
    )
    rows = keep_first(keep_first(rows, ["ID_Cliente"], "_pos"), ["cuit"], "_pos")
    cols = [
        "ID_Cliente", "cuit", "nombre_cliente", "gerente_responsable",
        is_placeholder_id("cuit").alias("cuit_es_dummy"),
    ]
    return rows.select(*(["_pos"] if keep_pos else []), *cols)


def build_dim_requirements(usage: DataFrame, clients: DataFrame) -> DataFrame:
    """Survey requirement rows with the client's clean tax ID and a must-use flag.

    The usage sheet's own tax ID column is ignored. Each usage row joins every client
    row with the same non-null ID (a repeated ID fans out); no match gives cuit ''.
    """
    parents = clients.select(F.col("ID_Cliente").alias("_cid"), F.col("Cuit").alias("_cuit"))
    u = usage.select("ID_Cliente", "Cliente", "Herramienta", "Usa_Herramienta", "Gerente_responsable")
    joined = u.join(parents, u["ID_Cliente"] == parents["_cid"], "left")
    return joined.select(
        F.col("ID_Cliente"),
        clean_tax_id("_cuit").alias("cuit"),
        strip_text("Cliente").alias("nombre_cliente"),
        clean_text("Herramienta").alias("herramienta"),
        parse_yes_no("Usa_Herramienta").alias("usa_herramienta"),
        strip_text("Gerente_responsable").alias("gerente_responsable"),
    )


def build_dim_tools(requirements: DataFrame, fact: DataFrame) -> DataFrame:
    """Every surveyed tool (in scope) plus tools seen only in out-of-scope runs.

    A union with precedence: on a name present in both, the survey's row wins. Sorted
    by flag descending, then name in code-point order.
    """
    surveyed = distinct_values(requirements.where(F.col("herramienta").isNotNull()), ["herramienta"],
                               "en_relevamiento", True)
    outside = distinct_values(fact.where(~F.col("en_relevamiento") & F.col("herramienta").isNotNull()),
                              ["herramienta"], "en_relevamiento", False)
    tools = union_with_precedence([surveyed, outside], ["herramienta"])
    return sort_rows(tools, ["en_relevamiento", "herramienta"], [False, True])


def build_dim_staff(staff: DataFrame) -> DataFrame:
    """Staff dimension: one row per username (the e-mail's local part, lower-cased)."""
    rows = staff.select(
        F.col("_pos"),
        email_username("e_mail").alias("username"),
        strip_text("e_mail").alias("e_mail"),
        F.col("Linea"),
        F.col("Sublinea"),
    ).where(F.col("e_mail").isNotNull() & (F.col("e_mail") != ""))
    return keep_first(rows, ["username"], "_pos").select("username", "e_mail", "Linea", "Sublinea")


# ---------------------------------------------------------------- expected grid


def observed_periods(fact: DataFrame) -> list[tuple[int, int]]:
    """Sorted distinct (anio, mes) with both present, whatever the run status.

    The distinct months are bounded by the calendar domain of timestamps (twelve per
    year), so collecting them is safe at any data size.
    ``fact`` may be any frame with anio and mes, such as ``run_months(clean_runs)``,
    which reads one column only.
    """
    months = fact.select("anio", "mes").distinct().collect()
    return sorted((int(r["anio"]), int(r["mes"])) for r in months
                  if r["anio"] is not None and r["mes"] is not None)


def run_months(clean_runs: DataFrame) -> DataFrame:
    """Year and month of each cleaned run's start: the fact's calendar without its joins.

    Every run keeps its row in the fact, and the fact's anio and mes come from the
    parsed start alone, so the fact's months equal these.
    """
    start = parse_timestamp("iniciado")
    return clean_runs.select(calendar_year(start).alias("anio"), calendar_month(start).alias("mes"))


def expand_over_periods(obligations: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Every obligation row times every period, as a narrow explode (no join, no shuffle)."""
    # One text literal keeps the plan small however many months hand-typed dates bring.
    grid = F.from_json(F.lit(json.dumps([{"anio": a, "mes": m} for a, m in periods])),
                       "array<struct<anio:bigint,mes:bigint>>")
    return obligations.withColumn("_p", F.explode(grid)).select(
        "*", F.col("_p.anio").alias("anio"), F.col("_p.mes").alias("mes")
    ).drop("_p")


def build_fact_expected(requirements: DataFrame, fact: DataFrame,
                        periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Required usage rows (repeats kept) times every observed month, expecting 1 run."""
    if periods is None:
        periods = observed_periods(fact)
    required = requirements.where(F.col("usa_herramienta")).select("cuit", "nombre_cliente", "herramienta")
    grid = expand_over_periods(required, periods)
    return grid.withColumn("ejecuciones_esperadas", F.lit(1).cast("bigint")).select(*EXPECTED_COLUMNS)


def apply_frequency(expected: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Replace the constant expectation by each tool's monthly frequency (default 1).

    The frequency table is a fixed rule table and is broadcast.
    """
    freq = F.broadcast(
        frequencies.select(F.col("herramienta").alias("_ft"), F.col("frecuencia_mensual").alias("_ff"))
        .groupBy("_ft").agg(F.max("_ff").alias("_ff"))
    )
    joined = expected.join(freq, expected["herramienta"] == freq["_ft"], "left")
    return joined.withColumn(
        "ejecuciones_esperadas", F.coalesce(F.col("_ff"), F.lit(1)).cast("bigint")
    ).select(*EXPECTED_COLUMNS)


# ---------------------------------------------------------------- database extract


EXTRACT_COLUMNS = [c for c, _ in RUN_LOG_COLUMNS]


def conform_extract(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Database rows in the run-log layout: status codes decoded, counts as text.

    Columns outside the layout (such as the runner machine) are dropped, except those to
    ``keep``; a layout column missing from the input is left out rather than failing. Values are
    passed through otherwise, text included.
    """
    exprs = []
    for c in EXTRACT_COLUMNS:
        if c not in extract.columns:
            continue
        if c == "estado":
            integral = dict(extract.dtypes)[c] in ("tinyint", "smallint", "int", "bigint")
            exprs.append((decode_status_code(c) if integral else F.col(c).cast("string")).alias(c))
        elif c == "items_count":
            exprs.append(F.col(c).cast("string").alias(c))
        else:
            exprs.append(F.col(c))
    return extract.select(*exprs, *keep)


def clean_extract(runs: DataFrame) -> DataFrame:
    """Runs in the run-log layout with every text cell cleaned and times as given."""
    return runs.select("id", *[
        F.col(c) if c in ("iniciado", "finalizado") else clean_text(c).alias(c) for c in TEXT_COLUMNS])


def merge_run_extract(clean_runs: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert the conformed extract into the cleaned run log by id.

    Log rows are deduplicated (copies are identical) and get parsed times; an extract
    row replaces the log row with its id, and new ids are added. Implemented as a full
    outer join on id, so each side is shuffled once and no id is duplicated.
    """
    log = clean_runs.dropDuplicates(["id"]).withColumns(
        {"iniciado": parse_timestamp("iniciado"), "finalizado": parse_timestamp("finalizado")}
    )
    ext = conform_extract(extract)
    ext_cols = set(ext.columns)
    e = ext.select([F.col(c).alias(f"_e_{c}") for c in ext.columns])
    joined = log.join(e, log["id"] == e["_e_id"], "full_outer")
    in_extract = F.col("_e_id").isNotNull()
    out = []
    for c in EXTRACT_COLUMNS:
        log_c = F.col(c) if c in log.columns else F.lit(None)
        if c == "id":
            out.append(F.coalesce(F.col("_e_id"), F.col("id")).alias("id"))
        elif c in ext_cols:
            out.append(F.when(in_extract, F.col(f"_e_{c}")).otherwise(log_c).alias(c))
        else:
            out.append(F.when(in_extract, F.lit(None)).otherwise(log_c).alias(c))
    return joined.select(*out)
