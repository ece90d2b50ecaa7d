"""Credentials in text, with weak parts linked to their counterparts.

Some strings are suspicious alone: passwords assigned by name, access keys, long hexadecimal
strings. Others only matter together: a bare random string, a client name or a service address
is reported when a complementary part stands nearby in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, read

SCOPE = 300  # characters between the starts of parts that belong together

_SET = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind: role of the part, pattern, and least length of its last group (or of the match).
KINDS = {
    "assign": ("secret", rf"(?i:password|passwd|secret|token|api_?key){_SET}", 6),
    "access": ("identifier", r"(AKIA[A-Z0-9]+)", 20),
    "hex": ("secret", r"([0-9a-f]{24,})", 24),
    "client": ("identifier", rf"(?i:client_?id|account|user_?name){_SET}", 3),
    "key": ("secret", r"(?<![A-Za-z0-9+/=_.-])((?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", 40),
    "endpoint": ("endpoint", r"""(https?://[^\s"'<>]+)""", 8),
}
BASE = ("assign", "access", "hex")
_ORDER = list(KINDS)


def _found(kind: str) -> Column:
    """Matches of one kind, in order: the characters since the one before, the length, and if it counts."""
    _, pattern, least = KINDS[kind]
    text, regex = F.col("text"), F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(1)).alias("value"))
    found = F.transform(parts, lambda m, i: F.struct(
        F.lit(_ORDER.index(kind)).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"),
        F.length(m["match"]).alias("length"), (F.length(m["value"]) >= least).alias("counts")))
    found = F.filter(found, lambda m: m["length"].isNotNull())  # the last gap has no match behind it
    return F.when(text.rlike(pattern), found).otherwise(
        F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,counts:boolean>>"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Return doc_id and spans (kind, start, end) of every row's whole text, by start.

    Positions count code points; ends are exclusive. Matches of one kind do not overlap and are
    taken from the left. Kinds outside BASE are weak: they are kept only if a complementary part
    starts within ``scope`` characters. Secrets complement identifiers and endpoints. Null texts
    count as empty; rows that share a doc_id keep a row each.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = checkpointed(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*map(_found, KINDS)).alias("found")))
    before = Window.partitionBy("row", "kind").orderBy("i")
    role = F.element_at(F.array(*(F.lit(r) for r, _, _ in KINDS.values())), F.col("kind") + 1)
    parts = scanned.select("row", F.inline("found")).withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(before)).where("counts").select(
        "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", role.alias("role")).withColumn(
        "cell", F.floor(F.col("start") / scope))

    # Interval join: of each role, a cell's outermost starts tell whether any lies within reach.
    cells = parts.groupBy("row", "cell", "role").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    cells = cells.select("row", F.explode(F.array(*(F.col("cell") + d for d in (-1, 0, 1)))).alias("cell"),
                         F.col("role").alias("other"), "low", "high")
    weak = F.col("kind") >= len(BASE)
    linked = parts.where(weak).join(cells, ["row", "cell"]).where(
        ((F.col("role") == "secret") != (F.col("other") == "secret"))
        & (F.col("high") >= F.col("start") - scope) & (F.col("low") <= F.col("start") + scope))
    columns = ["row", "start", "kind", "end"]
    spans = parts.where(~weak).select(*columns).union(linked.select(*columns).distinct()).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    names = F.array(*map(F.lit, _ORDER))
    return scanned.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.transform(
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")),
        lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"),
                           s["end"].alias("end"))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    spans = F.col("spans")
    counts = [F.size(F.filter(spans, _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE))
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind
