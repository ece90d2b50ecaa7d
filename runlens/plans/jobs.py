"""One job per published dataset.

Each job takes a Spark session and the folder holding the input tables and returns a
DataFrame. Jobs here only compose plans (a few read a bounded list of months or tools
first); the caller decides when to act. Jobs that store what they build (the fact, the
published model, snapshots, merged runs) are in ``runlens.plans.publish``, and the
streaming jobs in ``runlens.streaming.jobs``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.status import OK, normalize_status
from runlens.operators import dashboards, expectations, quality, relational
from runlens.plans import model
from runlens.plans.context import Model
from runlens.sources.tables import Inputs

DISTRIBUTION_COLUMNS = (
    "username", "proceso_original", "herramienta", "en_relevamiento", "estado", "estado_normalizado",
    "tipo_cliente", "gerente_responsable", "anio", "mes", "semana",
)


# ------------------------------------------------------------------ model tables


def ingest_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with its declared schema enforced and every text cell tidied."""
    return Model(spark, folder).clean_runs


def stage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged runs: client resolved to kind, tax ID and name; times parsed."""
    return Model(spark, folder).staged


def build_fact_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 19-column run fact (see ``runlens.plans.publish.write_fact`` for the stored form)."""
    return Model(spark, folder).fact


def build_dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client dimension, one row per clean tax ID."""
    return Model(spark, folder).dim_clients


def build_dim_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Survey requirement rows with clean tax ID and must-use flag."""
    return Model(spark, folder).requirements


def build_dim_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Tool dimension: surveyed tools in scope, tools of out-of-scope runs out of scope."""
    return Model(spark, folder).dim_tools


def build_fact_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Expected-runs grid: required rows times observed months."""
    return Model(spark, folder).expected


def build_dim_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Staff dimension keyed by username."""
    return Model(spark, folder).dim_staff


def fact_expected_with_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grid with each tool's monthly frequency instead of one run."""
    m = Model(spark, folder)
    return model.apply_frequency(m.expected, m.inputs.tool_frequency)


def registry_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One tax ID per legal-name key of the registry."""
    return model.registry_lookup(Inputs(spark, folder).tax_registry)


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Spanish month label and sort order for each month of the staged runs."""
    from runlens.functions.timeparts import month_label, month_order

    months = Model(spark, folder).staged.select("mes").distinct()
    return months.select("mes", month_label("mes").alias("nombre_mes"), month_order("mes").alias("orden"))


# ------------------------------------------------------------------ quality reports


def quality_summary(spark: SparkSession, folder: str,
                    generated_at: _dt.datetime | None = None) -> DataFrame:
    """Twelve-line data-quality summary (generation time defaults to now, in UTC)."""
    m = Model(spark, folder)
    when = generated_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return quality.quality_summary(m.fact, m.dim_clients, m.requirements, when)


def client_kind_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.client_kind_coverage(Model(spark, folder).fact)


def runs_without_client(spark: SparkSession, folder: str) -> DataFrame:
    return quality.runs_without_client(Model(spark, folder).fact)


def out_of_scope_processes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_scope_processes(Model(spark, folder).fact)


def process_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return quality.process_scorecard(Model(spark, folder).fact)


def errors_by_process_client(spark: SparkSession, folder: str) -> DataFrame:
    return quality.errors_by_process_client(Model(spark, folder).fact)


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return quality.top_clients(Model(spark, folder).fact, 50)


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_metrics(Model(spark, folder).fact)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_distribution(Model(spark, folder).fact)


def value_distribution(spark: SparkSession, folder: str, columnas: Sequence[str] = DISTRIBUTION_COLUMNS) -> DataFrame:
    """Frequency and share of every value of any columns of the run fact."""
    return relational.value_distributions(Model(spark, folder).fact, columnas)


def duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duration_profile(Model(spark, folder).staged)


def name_resolution_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_resolution_audit(Model(spark, folder).staged)


def duplicate_client_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_client_keys(Inputs(spark, folder).survey_clients)


def tax_id_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tax_id_format_audit(Inputs(spark, folder).survey_clients)


def quarantine_bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_bad_timestamps(Model(spark, folder).clean_runs)


def run_log_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_log_duplicates(Inputs(spark, folder).bot_runs)


def unmapped_processes(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return quality.unmapped_processes(m.clean_runs, m.inputs.process_rules)


def registry_conflicting_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.registry_conflicting_names(Inputs(spark, folder).tax_registry)


def negative_duration_runs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_duration_runs(Model(spark, folder).clean_runs)


# ------------------------------------------------------------------ dashboards


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.executive_summary(Model(spark, folder).fact)


def executive_summary_by_slicer(spark: SparkSession, folder: str, desde: _dt.date | None = None,
                                hasta: _dt.date | None = None) -> DataFrame:
    """The overview page under every single slicer choice, of runs that started from ``desde`` to ``hasta``."""
    return dashboards.executive_summary_by_slicer(Model(spark, folder).fact, desde, hasta)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.monthly_trend(Model(spark, folder).fact)


def tool_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.tool_scorecard(Model(spark, folder).fact)


def client_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.client_scorecard(Model(spark, folder).fact, 15)


def user_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return dashboards.user_scorecard(m.fact, m.dim_staff)


def runs_by_manager_tool(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.runs_by_manager_tool(Model(spark, folder).fact)


def run_measures_by_month_tool(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.run_measures_by_month_tool(Model(spark, folder).fact)


def data_quality_board(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return dashboards.data_quality_board(
        quality.client_kind_coverage(m.fact), quality.runs_without_client(m.fact), m.dim_clients
    )


def client_kind_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.client_kind_by_month(Model(spark, folder).staged)


def user_activity_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.user_activity_by_week(Model(spark, folder).fact)


def run_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.run_hour_heatmap(Model(spark, folder).fact)


def items_by_tool_month(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.items_by_tool_month(Model(spark, folder).fact)


# ------------------------------------------------------------------ actual vs expected


def actual_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.actual_vs_expected(m.fact, m.expected)


def compliance_by_tool(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.compliance_by_tool(m.fact, m.expected)


def executed_vs_expected_tools(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.executed_vs_expected_tools(m.fact, m.expected, m.requirements)


def missing_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.missing_expected_runs(m.fact, m.expected, m.requirements)


def unexpected_runs(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.unexpected_runs(m.fact, m.expected)


def compliance_by_manager_month(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.compliance_by_manager_month(
        expectations.actual_vs_expected(m.fact, m.expected), m.requirements
    )


def days_since_last_success(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.days_since_last_success(m.fact, m.requirements)


def demand_by_tool(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.demand_by_tool(m.requirements, m.expected)


def tools_never_run(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.tools_never_run(m.fact, m.requirements)


def runs_of_expected_pairs(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return expectations.runs_of_expected_pairs(m.fact, m.expected)


# ------------------------------------------------------------------ database extract


def merge_run_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The run table after upserting the extract (computed, not stored)."""
    m = Model(spark, folder)
    return model.merge_run_extract(m.clean_runs, m.inputs.run_extract)


def extract_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose normalized status, start or finish differ between extract and log."""
    from runlens.functions.status import normalize_status
    from runlens.functions.timeparts import parse_timestamp

    m = Model(spark, folder)
    log = m.clean_runs.dropDuplicates(["id"]).select(
        "id",
        normalize_status("estado").alias("estado_log"),
        parse_timestamp("iniciado").alias("iniciado_log"),
        parse_timestamp("finalizado").alias("finalizado_log"),
    )
    ext = model.conform_extract(m.inputs.run_extract).select(
        F.col("id").alias("_id"),
        normalize_status("estado").alias("estado_extract"),
        F.col("iniciado").alias("iniciado_extract"),
        F.col("finalizado").alias("finalizado_extract"),
    )
    j = log.join(ext, log["id"] == ext["_id"], "inner")
    changed = (
        ~F.col("estado_log").eqNullSafe(F.col("estado_extract"))
        | ~F.col("iniciado_log").eqNullSafe(F.col("iniciado_extract"))
        | ~F.col("finalizado_log").eqNullSafe(F.col("finalizado_extract"))
    )
    return j.where(changed).select(
        "id", "estado_log", "estado_extract", "iniciado_log", "iniciado_extract",
        "finalizado_log", "finalizado_extract",
    )



# ------------------------------------------------------------------ ordered scans


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import failure_streaks as scan

    return scan(Model(spark, folder).fact)


def run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import run_sessions as scan

    return scan(Model(spark, folder).staged)


def late_loaded_runs(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.functions.timeparts import parse_timestamp
    from runlens.operators.sequences import late_loaded_runs as scan

    runs = Model(spark, folder).clean_runs.dropDuplicates(["id"]).select(
        "id", parse_timestamp("iniciado").alias("iniciado"))
    return scan(runs)


def concurrent_runs_peak(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import concurrent_runs_peak as scan

    return scan(Model(spark, folder).staged)


def run_duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import run_duration_outliers as scan

    return scan(Model(spark, folder).staged)


def month_over_month_by_tool(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import month_over_month_by_tool as scan

    return scan(Model(spark, folder).fact)


def rolling_success_rate_weekly(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators.sequences import rolling_success_rate_weekly as scan

    return scan(Model(spark, folder).fact)


# ------------------------------------------------------------------ approximate aggregates


def approx_distinct_clients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators import approx

    return approx.approx_distinct_clients_by_month(Model(spark, folder).fact)


def approx_duration_quantiles_by_process(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators import approx

    return approx.approx_duration_quantiles_by_process(Model(spark, folder).staged)


def approx_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    from runlens.operators import approx

    return approx.approx_top_clients(Model(spark, folder).fact)


# ------------------------------------------------------------------ name resolution


def prefix_match_names(spark: SparkSession, folder: str, n_palabras: int = 1) -> DataFrame:
    """Typed client names mapped to the earliest catalog client sharing the first N words."""
    from runlens.operators.resolve import catalog_from_dim, prefix_match

    m = Model(spark, folder)
    names = m.staged.where(F.col("tipo_cliente") == "NOMBRE").select("cliente_nombre").distinct()
    catalog = catalog_from_dim(model.build_dim_clients(m.inputs.survey_clients, keep_pos=True))
    return prefix_match(names, "cliente_nombre", catalog, n_palabras).drop("matched")


def cascade_match_names(spark: SparkSession, folder: str) -> DataFrame:
    """Typed client names resolved by alias first, then by first-word prefix."""
    from runlens.functions.text import classify_client
    from runlens.operators.resolve import cascade_match, catalog_from_dim

    m = Model(spark, folder)
    names = m.clean_runs.where(classify_client("cliente") == "NOMBRE").select("cliente").distinct()
    catalog = catalog_from_dim(model.build_dim_clients(m.inputs.survey_clients, keep_pos=True))
    return cascade_match(names, m.inputs.client_aliases, catalog)


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Closest survey client name by edit distance for each unresolved typed name."""
    from runlens.operators.resolve import closest_names

    m = Model(spark, folder)
    unresolved = quality.name_resolution_audit(m.staged).where(~F.col("resuelto")).select("cliente_nombre")
    catalog = m.dim_clients.where(F.col("nombre_cliente").isNotNull()).select("nombre_cliente")
    return closest_names(unresolved, catalog)


def client_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Name variants and tax IDs of one company grouped by following shared links."""
    from runlens.operators.resolve import cluster_entities, entity_edges
    from runlens.session import shared_dir

    shared_dir(spark)
    m = Model(spark, folder)
    i = m.inputs
    edges = entity_edges(i.survey_clients, i.tax_registry, i.client_aliases, m.staged)
    return cluster_entities(edges)


# ------------------------------------------------------------------ learned helpers


def failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of every run from 2024-09-01, learned on the runs before."""
    from runlens.operators.learn import failure_risk

    return failure_risk(Model(spark, folder).fact)


def run_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's run volume per tool from the monthly trend."""
    from runlens.operators.learn import monthly_volume_forecast

    return monthly_volume_forecast(Model(spark, folder).fact)


def process_tool_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested tool for each process of the log that no rule maps."""
    from runlens.operators.learn import suggest_tools

    m = Model(spark, folder)
    unknown = quality.unmapped_processes(m.clean_runs, m.inputs.process_rules).select("proceso")
    return suggest_tools(unknown, m.inputs.process_rules)


def compliance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Client by tool compliance matrix, one column per expected tool."""
    m = Model(spark, folder)
    return expectations.compliance_matrix(expectations.actual_vs_expected(m.fact, m.expected))


def runs_by_service_line(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, ok and error runs, success rate and distinct clients per staff service line,
    sub-line and month; operators missing from the roster form the null line."""
    from runlens.operators.measures import run_measures

    m = Model(spark, folder)
    return run_measures(m.fact, ["Linea", "Sublinea", "anio", "mes"], dim_staff=m.dim_staff).select(
        "Linea", "Sublinea", "anio", "mes", "total", "exitosas", "erroneas", "tasa_exito", "clientes")


def error_remarks_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty most frequent remark words of error runs per tool."""
    return quality.error_remarks_terms(Model(spark, folder).fact)


def sample_runs_for_review(spark: SparkSession, folder: str, semilla: int = 42) -> DataFrame:
    """Random review sample of error runs: up to twenty per tool, repeatable by seed."""
    return quality.sample_error_runs(Model(spark, folder).fact, semilla)


# ------------------------------------------------------------------ survey and name checks


def placeholder_tax_id_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Real tax IDs, by company name, for surveyed clients that have none or a placeholder."""
    from runlens.operators.resolve import propose_tax_ids

    i = Inputs(spark, folder)
    return propose_tax_ids(i.survey_clients, i.tax_registry)


def compliance_lost_to_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Ok runs that compliance misses only because client or tool is spelled otherwise than in the survey."""
    m = Model(spark, folder)
    return expectations.lost_to_spelling(m.fact, m.expected)


def compliance_by_service_line(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's expected runs that the operators of each service line delivered."""
    m = Model(spark, folder)
    return expectations.compliance_by_service_line(m.fact, m.expected, m.dim_staff)


def name_matching_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Ok runs per expected combination before and after matching client names by their first word."""
    m = Model(spark, folder)
    clients = m.clean_runs.select("cliente").distinct()
    matched = cascade_match_names(spark, folder).select(F.col("cliente").alias("_listed"), "nombre_resuelto")
    aliased = model.apply_aliases(clients.withColumn("_typed", F.col("cliente")), "cliente", m.inputs.client_aliases)
    either = aliased.join(matched, aliased["_typed"] == matched["_listed"], "left").select(
        "_typed", F.inline(F.array(F.struct(F.lit(False).alias("_new"), "cliente"), F.struct(
            F.lit(True).alias("_new"), F.coalesce("nombre_resuelto", "cliente").alias("cliente")))))
    named = model.enrich_with_clients(model.look_up_clients(either, m.inputs.tax_registry), m.dim_clients)
    names = named.groupBy(F.col("_typed").alias("cliente")).agg(
        F.max(F.when(~F.col("_new"), F.col("nombre_cliente_canonico"))).alias("antes"),
        F.max(F.when(F.col("_new"), F.col("nombre_cliente_canonico"))).alias("despues"))
    ok = model.map_processes(model.add_times(m.clean_runs), m.inputs.process_rules, "proceso").where(
        normalize_status("estado") == OK)
    return expectations.name_matching_impact(ok, names, m.expected)


def check_model_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Linked, orphaned and keyless runs of the model's three relationships, and repeated dimension keys."""
    m = Model(spark, folder)
    return quality.check_relationships(m.fact, {
        "dim_clientes": (F.col("cuit_cliente"), m.dim_clients, "cuit"),
        "dim_herramientas": (F.col("herramienta"), m.dim_tools, "herramienta"),
        "dim_personal": (F.lower("username"), m.dim_staff, "username"),
    })


def validate_mapping_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Alias and process rules with the runs they touch and their targets checked against the survey."""
    m = Model(spark, folder)
    return quality.validate_mapping_rules(m.inputs.client_aliases, m.inputs.process_rules, m.clean_runs, m.requirements)


def error_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """When the same process next ran ok for the same client, for every failed run."""
    from runlens.operators import sequences

    return sequences.error_recovery(Model(spark, folder).fact)
