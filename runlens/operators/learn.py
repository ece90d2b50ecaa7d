"""Learned helpers: failure risk, monthly volume forecast, tool suggestions for processes.

Training and scoring run on Spark (MLlib pipelines or plain aggregations), so they
scale with the run log; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.status import ERROR, OK
from runlens.functions.text import clean_text, fold_accents
from runlens.functions.timeparts import iso_weekday
from runlens.session import new_work_dir
from runlens.sources import store

RISK_FEATURES = ["herramienta", "proceso_original", "usuario", "tipo_cliente", "hora", "dia"]


def failure_examples(fact: DataFrame) -> DataFrame:
    """One row per run with a start and an ok or error status; label 1 for error."""
    s = F.col("estado_normalizado")
    rows = fact.dropDuplicates(["id"]).where(F.col("iniciado").isNotNull() & s.isin(OK, ERROR))
    def category(c):
        return F.when(c.isNull() | (c == ""), F.lit("(sin valor)")).otherwise(c)

    return rows.select(
        "id", "iniciado",
        category(F.col("herramienta")).alias("herramienta"),
        category(F.col("proceso_original")).alias("proceso_original"),
        category(F.lower("username")).alias("usuario"),
        category(F.col("tipo_cliente")).alias("tipo_cliente"),
        F.hour("iniciado").cast("string").alias("hora"),
        iso_weekday("iniciado").cast("string").alias("dia"),
        (s == ERROR).cast("int").alias("real"),
    )


def failure_risk(fact: DataFrame, split: _dt.datetime = _dt.datetime(2024, 9, 1), reg: float = 0.1) -> DataFrame:
    """Train a logistic regression on runs before ``split`` and score every later run.

    Inputs known at start only: tool, process, user, client kind, hour and weekday,
    one-hot encoded (unseen categories map to their own slot). Output: id, real,
    probabilidad of failure.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Every step of the training reads the examples; the runs are read and resolved once.
    base = new_work_dir(fact.sparkSession, "failure_examples")
    store.overwrite_atomically(failure_examples(fact), base)
    examples = store.read_published(fact.sparkSession, base, "data")
    before = F.col("iniciado") < F.lit(split)
    train, test = examples.where(before), examples.where(~before)
    indexed = [f"{c}_i" for c in RISK_FEATURES]
    encoded = [f"{c}_v" for c in RISK_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=RISK_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="real", regParam=reg, elasticNetParam=0.0,
                           maxIter=50),
    ])
    fitted = pipeline.fit(train)
    scored = fitted.transform(test)
    return scored.select("id", F.col("real").cast("int"),
                         vector_to_array("probability")[1].alias("probabilidad"))


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of probabilidad against real (rank statistic, ties halved)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="probabilidad", labelCol="real", metricName="areaUnderROC")
    return float(ev.evaluate(scored.withColumn("real", F.col("real").cast("double"))))


def monthly_volume_forecast(fact: DataFrame) -> DataFrame:
    """Next month's run volume per tool from a least-squares trend over all months.

    Per tool, runs per calendar month from the data's first month to its last (months without runs count as 0) are fitted with a straight line
    by closed-form sums; the forecast is the line at the next month, never below 0.
    """
    runs = fact.where(F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col("herramienta").isNotNull())
    monthly = runs.groupBy("herramienta", (F.col("anio") * 12 + F.col("mes") - 1).alias("t")).agg(
        F.count(F.lit(1)).alias("y"))
    last = monthly.select(F.max("t")).scalar()
    first = monthly.select(F.min("t")).scalar()
    tools = monthly.select("herramienta").distinct()
    grid = tools.select("herramienta", F.explode(F.sequence(first, last)).alias("t"))
    series = grid.join(monthly, ["herramienta", "t"], "left").select(
        "herramienta", (F.col("t") - first).cast("double").alias("x"),
        F.coalesce(F.col("y"), F.lit(0)).cast("double").alias("y"), "t")
    fit = series.groupBy("herramienta").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max_by("y", "t").alias("ultimo"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = last + F.lit(1)
    return fit.select(
        "herramienta",
        F.floor(nxt / 12).cast("bigint").alias("anio"),
        (nxt % 12 + 1).cast("bigint").alias("mes"),
        F.greatest(intercept + slope * (nxt - first), F.lit(0.0)).alias("pronostico"),
        slope.alias("tendencia"),
        F.col("ultimo").cast("bigint").alias("ultimo"),
    )


# Words that carry no meaning about the tool in process names (interface prefix, version).
PROCESS_STOP_WORDS = ("gui", "de", "del", "la", "el", "v", "v1", "v2", "v3")


def process_tokens(c) -> DataFrame:
    words = F.split(clean_text(fold_accents(F.lower(c))), r"[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 0) & ~w.isin(*PROCESS_STOP_WORDS)))


def suggest_tools(processes: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest a tool for each process from the most similar mapped process name.

    Similarity is the Jaccard overlap of name tokens (lower-cased, accents folded,
    interface and version words dropped), found with an equi-join on tokens. The best
    match wins, ties going to the tool first in code-point order. Output: proceso,
    herramienta_sugerida, proceso_similar, similitud (null when no token is shared).
    """
    mapped = rules.where(F.col("herramienta").isNotNull()).select(
        clean_text("proceso").alias("_q"), F.col("herramienta").alias("_t")).distinct()
    mt = mapped.select("_q", "_t", process_tokens(F.col("_q")).alias("_tq"))
    pt = processes.select("proceso", process_tokens(F.col("proceso")).alias("_tp"))
    pe = pt.select("proceso", "_tp", F.explode("_tp").alias("_w"))
    me = mt.select("_q", "_t", "_tq", F.explode("_tq").alias("_w"))
    shared = pe.join(me, "_w").groupBy("proceso", "_q", "_t").agg(
        F.count(F.lit(1)).alias("_i"), F.first("_tp").alias("_tp"), F.first("_tq").alias("_tq"))
    scored = shared.select("proceso", "_q", "_t",
                           (F.col("_i") / (F.size("_tp") + F.size("_tq") - F.col("_i"))).alias("similitud"))
    best = scored.groupBy("proceso").agg(
        F.min_by(F.struct("_t", "_q", "similitud"), F.struct(-F.col("similitud"), F.col("_t"), F.col("_q"))).alias("_b"))
    out = processes.select("proceso").join(best, "proceso", "left")
    return out.select("proceso", F.col("_b._t").alias("herramienta_sugerida"),
                      F.col("_b._q").alias("proceso_similar"), F.col("_b.similitud").alias("similitud"))
