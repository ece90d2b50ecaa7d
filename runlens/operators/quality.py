"""Data-quality reports over the run fact, the staged runs and the survey.

Reports aggregate first (map-side partial aggregation makes hot keys harmless) and
compute shares against a scalar subquery of the total instead of a global window.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import (
    error_runs,
    ok_runs,
    pct,
    pct_rounded,
    pct_text,
    runs_where,
    total_runs,
)
from runlens.functions.text import clean_tax_id, clean_text, is_placeholder_id, strip_text
from runlens.functions.timeparts import is_bad_timestamp_text, parse_timestamp, signed_seconds
from runlens.session import shared_dir


# What the published reports group and filter runs by.
REPORT_COLUMNS = ["proceso_original", "herramienta", "en_relevamiento", "estado_normalizado", "tipo_cliente",
                  "cuit_cliente", "nombre_cliente_canonico"]
COPIES = "corridas"


def count_runs(fact: DataFrame) -> DataFrame:
    """The runs counted per combination of what the reports need, so that one pass serves them all.

    The reports below take these rows in place of the fact, with ``copies=COPIES``.
    """
    return fact.groupBy(*REPORT_COLUMNS).agg(total_runs().alias(COPIES))


def quality_summary(fact: DataFrame, dim_clients: DataFrame, requirements: DataFrame,
                    generated_at: _dt.datetime, copies: str | None = None) -> DataFrame:
    """Twelve (metrica, valor) lines: totals, resolved tax IDs, empty clients, ok and
    error runs with their shares, distinct survey clients and distinct surveyed tools."""
    counts = fact.agg(
        total_runs(copies).alias("total"),
        runs_where(F.col("cuit_cliente") != "", copies).alias("con_cuit"),
        runs_where(F.col("tipo_cliente") == "VACIO", copies).alias("vacio"),
        ok_runs(copies=copies).alias("ok"),
        error_runs(copies=copies).alias("err"),
    )
    clients = dim_clients.select(F.count_distinct("nombre_cliente").alias("clientes")).scalar()
    tools = requirements.select(F.count_distinct("herramienta").alias("tools")).scalar()
    total = F.col("total")

    def share(c: str):
        return F.when(total > 0, pct_text(F.col(c), total))

    stamp = generated_at.strftime("%Y-%m-%d %H:%M:%S")
    lines = [
        ("Generado el", F.lit(stamp)),
        ("Total ejecuciones", total.cast("string")),
        ("Con CUIT resuelto", F.col("con_cuit").cast("string")),
        ("Con CUIT resuelto (%)", share("con_cuit")),
        ("Sin cliente (vacío)", F.col("vacio").cast("string")),
        ("Sin cliente (vacío) (%)", share("vacio")),
        ("Estado Correcto", F.col("ok").cast("string")),
        ("Estado Correcto (%)", share("ok")),
        ("Estado Erróneo", F.col("err").cast("string")),
        ("Estado Erróneo (%)", share("err")),
        ("Clientes únicos (Relevamiento)", clients.cast("string")),
        ("Herramientas únicas", tools.cast("string")),
    ]
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("metrica"), v.alias("valor"))
                     for i, (k, v) in enumerate(lines)])
    return counts.select(F.inline(rows)).orderBy("i").select("metrica", "valor")


def client_kind_coverage(fact: DataFrame, copies: str | None = None) -> DataFrame:
    """Runs and rounded share of all runs per client kind."""
    # One aggregation over every row; the total is summed from it, not from a second pass.
    counts = fact.groupBy("tipo_cliente").agg(total_runs(copies).alias("ejecuciones"))
    total = counts.select(F.sum("ejecuciones")).scalar()
    return counts.where(F.col("tipo_cliente").isNotNull()).select(
        "tipo_cliente", "ejecuciones", pct_rounded(F.col("ejecuciones"), total).alias("porcentaje")
    )


def runs_without_client(fact: DataFrame, copies: str | None = None) -> DataFrame:
    """Runs with an empty client per process, most first."""
    return (
        fact.where((F.col("tipo_cliente") == "VACIO") & F.col("proceso_original").isNotNull())
        .groupBy("proceso_original")
        .agg(total_runs(copies).alias("ejecuciones"))
        .orderBy(F.desc("ejecuciones"), F.asc("proceso_original"))
    )


def out_of_scope_processes(fact: DataFrame, copies: str | None = None) -> DataFrame:
    """Out-of-scope runs per process and tool, most first."""
    return (
        fact.where(~F.col("en_relevamiento") & F.col("proceso_original").isNotNull()
                   & F.col("herramienta").isNotNull())
        .groupBy("proceso_original", "herramienta")
        .agg(total_runs(copies).alias("ejecuciones"))
        .orderBy(F.desc("ejecuciones"), F.asc("proceso_original"), F.asc("herramienta"))
    )


def process_scorecard(fact: DataFrame, copies: str | None = None) -> DataFrame:
    """Runs, ok and error runs and rounded success rate per process, tool and scope flag."""
    keys = ["proceso_original", "herramienta", "en_relevamiento"]
    cond = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    return (
        fact.where(cond)
        .groupBy(*keys)
        .agg(total_runs(copies).alias("ejecuciones"), ok_runs(copies=copies).alias("correctas"), error_runs(copies=copies).alias("erroneas"))
        .withColumn("tasa_exito", pct_rounded(F.col("correctas"), F.col("ejecuciones")))
        .orderBy(F.desc("ejecuciones"), *[F.asc(k) for k in keys])
    )


def errors_by_process_client(fact: DataFrame, copies: str | None = None) -> DataFrame:
    """Error runs per process and canonical client, most first; '' is its own client."""
    return (
        fact.where((F.col("estado_normalizado") == "Erroneo") & F.col("proceso_original").isNotNull()
                   & F.col("nombre_cliente_canonico").isNotNull())
        .groupBy("proceso_original", "nombre_cliente_canonico")
        .agg(total_runs(copies).alias("errores"))
        .orderBy(F.desc("errores"), F.asc("proceso_original"), F.asc("nombre_cliente_canonico"))
    )


def top_clients(fact: DataFrame, k: int = 50, copies: str | None = None) -> DataFrame:
    """The k named clients with most runs, with ok, error runs and rounded success rate."""
    named = fact.where(F.col("nombre_cliente_canonico").isNotNull() & (F.col("nombre_cliente_canonico") != ""))
    return (
        named.groupBy("nombre_cliente_canonico")
        .agg(total_runs(copies).alias("ejecuciones"), ok_runs(copies=copies).alias("correctas"), error_runs(copies=copies).alias("erroneas"))
        .withColumn("tasa_exito", pct_rounded(F.col("correctas"), F.col("ejecuciones")))
        .orderBy(F.desc("ejecuciones"), F.asc("nombre_cliente_canonico"))
        .limit(k)
    )


def load_metrics(fact: DataFrame) -> DataFrame:
    """One-row load summary of the run fact."""
    return fact.agg(
        total_runs().alias("filas"),
        F.count_distinct("herramienta").alias("herramientas"),
        F.count_if(F.col("cuit_cliente") != "").alias("con_cuit"),
        F.count_if(F.col("en_relevamiento")).alias("en_relevamiento"),
    ).withColumn("pct_en_relevamiento", pct(F.col("en_relevamiento"), F.col("filas")))


def status_distribution(fact: DataFrame) -> DataFrame:
    """Frequency and rounded share of each normalized status, null included."""
    from runlens.operators.relational import value_distribution

    return value_distribution(fact, "estado_normalizado", "n", "pct")


def duration_profile(staged: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of positive durations."""
    from runlens.operators.sequences import exact_quantiles

    d, c = F.col("duracion_segundos"), F.col("copies")
    # The runs are read once, for how often each duration occurs; every figure comes from these counts.
    shared_dir(staged.sparkSession)
    pos = staged.groupBy(d).agg(F.count(F.lit(1)).alias("copies")).checkpoint().where(d > 0)
    mean = pos.select(F.sum(d * c) / F.sum(c)).scalar()
    moments = pos.withColumn("_apart", (d - mean) * (d - mean) * c).agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("n"),
        (F.sum(d * c) / F.sum(c)).alias("media"),
        F.when(F.sum(c) > 1, F.sqrt(F.sum("_apart") / (F.sum(c) - 1))).alias("desvio"),
        F.min(d).alias("minimo"),
        F.max(d).alias("maximo"),
        F.lit(0).alias("_k"),
    )
    # Exact interpolated quartiles without gathering all values into one task.
    q = exact_quantiles(pos, [], "duracion_segundos", [0.25, 0.5, 0.75], copies="copies").withColumn("_k", F.lit(0))
    j = moments.join(q.drop("n"), "_k", "left")
    return j.select(
        "n", "media", "desvio", "minimo", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "maximo",
    )


def name_resolution_audit(staged: DataFrame) -> DataFrame:
    """Typed client names with run counts and whether they resolved to a tax ID."""
    return (
        staged.where(F.col("tipo_cliente") == "NOMBRE")
        .groupBy("cliente_nombre")
        .agg(total_runs().alias("ejecuciones"), F.bool_or(F.col("cuit_cliente") != "").alias("resuelto"))
        .orderBy(F.desc("ejecuciones"), F.asc("cliente_nombre"))
    )


def duplicate_client_keys(clients: DataFrame) -> DataFrame:
    """Client IDs and clean tax IDs held by more than one survey row."""
    ids = (
        clients.where(F.col("ID_Cliente").isNotNull())
        .groupBy("ID_Cliente").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("ID_Cliente").alias("clave"), F.col("ID_Cliente").cast("string").alias("valor"), "n")
    )
    cuits = (
        clients.select(clean_tax_id("Cuit").alias("cuit"))
        .groupBy("cuit").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("cuit").alias("clave"), F.col("cuit").alias("valor"), "n")
    )
    return ids.unionByName(cuits)


def tax_id_format_audit(clients: DataFrame) -> DataFrame:
    """Count the shapes of typed tax IDs: null, blank, placeholder, 11 digits, separators, other."""
    v = F.col("Cuit")
    cleaned = clean_tax_id(v)
    forma = (
        F.when(v.isNull(), "nulo")
        .when(strip_text(v) == "", "vacio")
        .when(is_placeholder_id(strip_text(v)), "placeholder")
        .when(strip_text(v).rlike(r"^[0-9]{11}$"), "once_digitos")
        .when(cleaned.rlike(r"^[0-9]{11}$"), "con_separadores")
        .otherwise("otro")
    )
    counts = clients.groupBy(forma.alias("forma")).agg(F.count(F.lit(1)).alias("n"))
    total = clients.select(F.count(F.lit(1))).scalar()
    return counts.select("forma", "n", pct(F.col("n"), total).alias("pct"))


def quarantine_bad_timestamps(clean_runs: DataFrame) -> DataFrame:
    """Log rows whose start or finish text is present but not a valid date-time."""
    bad_start = is_bad_timestamp_text("iniciado")
    bad_finish = is_bad_timestamp_text("finalizado")
    campo = (
        F.when(bad_start & bad_finish, "ambos").when(bad_start, "iniciado").otherwise("finalizado")
    )
    return clean_runs.where(bad_start | bad_finish).select(
        "id", "iniciado", "finalizado", campo.alias("campo")
    )


def run_log_duplicates(runs: DataFrame) -> DataFrame:
    """Run ids held by two or more log rows, with the number of copies."""
    return runs.groupBy("id").agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") > 1)


def unmapped_processes(clean_runs: DataFrame, rules: DataFrame) -> DataFrame:
    """Processes no rule knows, with run count and first and last parsed start."""
    from runlens.plans.model import process_rule_table

    known = F.broadcast(process_rule_table(rules).select("_rule_process"))
    runs = clean_runs.where(F.col("proceso").isNotNull())
    unknown = runs.join(known, runs["proceso"] == known["_rule_process"], "left_anti")
    start = parse_timestamp("iniciado")
    return unknown.groupBy("proceso").agg(
        total_runs().alias("ejecuciones"), F.min(start).alias("primera"), F.max(start).alias("ultima")
    )


def registry_conflicting_names(registry: DataFrame) -> DataFrame:
    """Legal-name keys tied to more than one distinct tax ID, with the one chosen."""
    from runlens.functions.text import match_key
    from runlens.plans.model import registry_lookup

    rows = registry.select(
        match_key("razon_social").alias("clave"),
        strip_text(F.translate(F.col("RFC"), "- ", "")).alias("cuit"),
    ).where(F.col("clave").isNotNull() & F.col("cuit").isNotNull() & (F.col("cuit") != ""))
    pairs = rows.distinct()
    conflicts = pairs.groupBy("clave").agg(
        F.count(F.lit(1)).alias("n_cuits"), F.sort_array(F.collect_list("cuit")).alias("cuits")
    ).where(F.col("n_cuits") > 1)
    chosen = registry_lookup(registry).withColumnRenamed("cuit", "cuit_elegido")
    return conflicts.join(chosen, "clave", "left").select("clave", "n_cuits", "cuit_elegido", "cuits")


def negative_duration_runs(clean_runs: DataFrame) -> DataFrame:
    """Per process, runs that finish before they start (once per id) and the worst gap."""
    runs = clean_runs.dropDuplicates(["id"]).select(
        "proceso", parse_timestamp("iniciado").alias("s"), parse_timestamp("finalizado").alias("f")
    )
    neg = runs.where(F.col("f") < F.col("s"))
    return neg.groupBy("proceso").agg(
        total_runs().alias("ejecuciones"), F.max(signed_seconds("f", "s")).alias("peor")
    )


def error_remarks_terms(fact: DataFrame, top: int = 20, min_letters: int = 3) -> DataFrame:
    """Most frequent words in the remarks of error runs, per tool.

    Words are maximal runs of Unicode letters of the lower-cased remark; shorter words
    are dropped. n counts occurrences, runs counts rows holding the word. The top words
    per tool are kept with a row-number limit, which Spark applies before the shuffle.
    """
    from pyspark.sql import Window

    rows = fact.where((F.col("estado_normalizado") == "Erroneo") & F.col("herramienta").isNotNull()
                      & F.col("observaciones").isNotNull())
    words = rows.select("herramienta", F.regexp_extract_all(F.lower("observaciones"), F.lit(r"\p{L}+"), 0)
                        .alias("_w"))
    words = words.select("herramienta", F.filter("_w", lambda w: F.length(w) >= min_letters).alias("_w"))
    counted = words.select("herramienta", F.explode(F.array_distinct("_w")).alias("palabra"),
                           F.col("_w").alias("_all"))
    per_row = counted.select(
        "herramienta", "palabra",
        F.size(F.filter("_all", lambda w: w == F.col("palabra"))).alias("_k"))
    g = per_row.groupBy("herramienta", "palabra").agg(
        F.sum("_k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("runs"))
    rank = F.row_number().over(Window.partitionBy("herramienta").orderBy(F.desc("n"), F.asc("palabra")))
    return g.withColumn("_r", rank).where(F.col("_r") <= top).drop("_r")


def sample_error_runs(fact: DataFrame, seed: int = 42, per_tool: int = 20) -> DataFrame:
    """Uniform random sample of error runs, up to ``per_tool`` per tool, repeatable by seed.

    Each eligible run (one per id) gets a pseudo-random key from a 64-bit hash of its
    id and the seed; the runs with the smallest keys per tool form a sample without
    replacement in which every run is equally likely. The per-tool limit is applied
    before the shuffle, so a tool holding most runs sends few rows.
    """
    from pyspark.sql import Window

    runs = fact.where((F.col("estado_normalizado") == "Erroneo") & F.col("herramienta").isNotNull()) \
        .dropDuplicates(["id"])
    keyed = runs.withColumn("_key", F.xxhash64(F.col("id"), F.lit(seed)))
    rank = F.row_number().over(Window.partitionBy("herramienta").orderBy("_key", "id"))
    return keyed.withColumn("_r", rank).where(F.col("_r") <= per_tool).select(
        "id", "herramienta", "proceso_original", "nombre_cliente_canonico", "observaciones")


def check_relationships(fact: DataFrame, dimensions: dict[str, tuple[Column, DataFrame, str]]) -> DataFrame:
    """How the fact's rows link to each dimension, and whether the dimension's keys are unique.

    ``dimensions`` maps a relationship to the fact's key, the dimension and its key column. Rows have no
    key (null or ''), a key that the dimension holds, or are orphans that a slicer would lose. Rows are
    counted by all keys together, in one pass, before they meet the dimensions.
    """
    spark = fact.sparkSession
    names = list(dimensions)
    counts = fact.groupBy(*[key.alias(name) for name, (key, _, _) in dimensions.items()]).agg(F.count(F.lit(1)).alias("_n"))
    runs = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("relacion"), F.col(name).alias("_key")) for name in names])).alias("_at")).groupBy(
        "_at.relacion", "_at._key").agg(F.sum("_n").alias("_n"))
    held = reduce(DataFrame.union, [dim.groupBy(F.lit(name).alias("_rel"), F.col(key).alias("_held")).agg(
        F.count(F.lit(1)).alias("_rows")) for name, (_, dim, key) in dimensions.items()])
    linked = runs.join(held, (runs["relacion"] == held["_rel"]) & (runs["_key"] == held["_held"]), "left")
    blank = F.coalesce(F.col("_key") == "", F.lit(True))
    orphan = ~blank & F.col("_held").isNull()
    sums = linked.groupBy("relacion").agg(
        F.sum("_n").alias("filas"), F.sum(F.when(blank, F.col("_n"))).alias("sin_clave"),
        F.sum(F.when(~blank & ~orphan, F.col("_n"))).alias("enlazadas"), F.sum(F.when(orphan, F.col("_n"))).alias("huerfanas"),
        F.count_if(orphan).alias("claves_huerfanas"))
    repeated = held.where(F.col("_held").isNotNull() & (F.col("_rows") > 1)).groupBy(F.col("_rel").alias("relacion")).agg(
        F.count(F.lit(1)).alias("claves_repetidas"))
    every = spark.createDataFrame([(n,) for n in names], "relacion string")
    return every.join(sums, "relacion", "left").join(repeated, "relacion", "left").select("relacion", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("filas", "sin_clave", "enlazadas", "huerfanas", "claves_huerfanas", "claves_repetidas")])


def validate_mapping_rules(aliases: DataFrame, rules: DataFrame, clean_runs: DataFrame,
                           requirements: DataFrame) -> DataFrame:
    """How many runs each alias and process rule touches, and whether its target is spelled as in the survey.

    A target that the survey lacks gets the surveyed spelling that differs only in case, accents or
    spacing, if there is exactly one. The rule tables do not grow and are broadcast; runs and survey rows
    that no rule concerns are dropped before anything is shuffled.
    """
    from runlens.operators.resolve import folded

    def rule(kind: str, key: str, target: str) -> Column:
        return F.struct(F.lit(kind).alias("regla"), clean_text(key).alias("clave"), F.col(target).alias("destino"))

    listed = aliases.select(F.inline(F.array(rule("cliente", "variante", "canonico")))).union(
        rules.select(F.inline(F.array(rule("proceso", "proceso", "herramienta"))))).distinct()
    small = F.broadcast(listed.withColumn("_like", folded(F.col("destino"))))

    def values(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(kind).alias("_kind"), F.col(c).alias("_value")) for kind, c in columns])))

    touched = values(clean_runs, ("cliente", "cliente"), ("proceso", "proceso"))
    runs = touched.join(small, (F.col("regla") == F.col("_kind")) & (F.col("clave") == F.col("_value")))
    surveyed = values(requirements, ("cliente", "nombre_cliente"), ("cliente", "cuit"), ("proceso", "herramienta")).where(
        "_value <> ''")
    alike = surveyed.join(small, (F.col("regla") == F.col("_kind")) & (F.col("_like") == folded(F.col("_value"))))
    key, none = ["regla", "clave", "destino"], F.lit(None).cast("string").alias("_value")
    every = listed.select(*key, F.lit(0).alias("_n"), none).union(runs.select(*key, F.lit(1), none)).union(
        alike.select(*key, F.lit(0), "_value"))
    exact = F.coalesce(F.bool_or(F.col("_value") == F.col("destino")), F.lit(False))
    one = F.when(F.min("_value") == F.max("_value"), F.min("_value"))
    return every.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("corridas"), exact.alias("destino_relevado"),
                                   F.when(~exact, one).alias("sugerencia"))
