"""Generic relational building blocks: keep-first dedup, precedence union, semi joins.

Dedup is written as an aggregation (``min_by`` over a struct of the row) rather than a
window: Spark then combines map-side before the shuffle, so a key holding a third of
all rows is reduced to one row per input partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import pct_rounded


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the whole first row per key, first meaning the lowest ``order`` value.

    Null keys form one group, as in SQL GROUP BY. ``order`` must be unique within a key
    so the choice is deterministic.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("_row"))
    # Keys come straight from the grouping, so the optimizer knows they are unique and
    # can drop a later outer join to this table when none of its columns are used.
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in cols])


def union_with_precedence(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Concatenate tables by column name; on a key clash the earlier table's row wins."""
    tagged = [t.withColumn("_prio", F.lit(i)) for i, t in enumerate(tables)]
    merged = tagged[0]
    for t in tagged[1:]:
        merged = merged.unionByName(t)
    cols = [c for c in merged.columns if c != "_prio"]
    row = F.struct(*[F.col(c) for c in cols if c not in keys])
    picked = merged.groupBy(*keys).agg(F.min_by(row, F.col("_prio")).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in cols])


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def keep_matching(fact: DataFrame, other: DataFrame, pairs: Sequence[tuple[str, str]],
                  null_safe: bool = True) -> DataFrame:
    """Keep fact rows whose key tuple occurs in ``other`` (a filter carried across tables).

    ``other`` is reduced to its distinct key tuples first, and the result is a left semi
    join, so each fact row appears at most once however many rows match.
    """
    right_cols = [rc for _, rc in pairs]
    keys = other.select(*[F.col(rc).alias(f"_k{i}") for i, rc in enumerate(right_cols)]).distinct()
    cond = None
    for i, (lc, _) in enumerate(pairs):
        c = fact[lc].eqNullSafe(keys[f"_k{i}"]) if null_safe else fact[lc] == keys[f"_k{i}"]
        cond = c if cond is None else cond & c
    return fact.join(keys, cond, "left_semi")


def value_distribution(df: DataFrame, column: str, n_name: str = "n", pct_name: str = "pct") -> DataFrame:
    """Frequency and rounded share of each value of a column, null as its own value."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(n_name))
    total = counts.select(F.sum(n_name)).scalar()
    return counts.select(column, n_name, pct_rounded(F.col(n_name), total).alias(pct_name))


def value_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency and rounded share of every value, as text, of several columns in one report.

    Returns (columna, valor, n, pct). Null is a value of its own; booleans read 'True' or 'False'.
    """
    types = dict(df.dtypes)

    def text(c: str):
        return F.initcap(F.col(c).cast("string")) if types[c] == "boolean" else F.col(c).cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("columna"), text(c).alias("valor")) for c in columns])
    counts = df.select(F.inline(cells)).groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))
    rows = df.select(F.count(F.lit(1))).scalar()
    return counts.select("columna", "valor", "n", pct_rounded(F.col("n"), rows).alias("pct"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` held by two or more rows, with the row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def distinct_values(df: DataFrame, columns: Sequence[str], tag: str | None = None, value=None) -> DataFrame:
    """Distinct rows of a projection, optionally tagged with a constant column."""
    out = df.select(*columns).distinct()
    return out.withColumn(tag, F.lit(value)) if tag else out


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    """Sort by several keys with a direction each; nulls last; text in code-point order."""
    ascending = ascending or [True] * len(keys)
    order = [F.asc_nulls_last(k) if a else F.desc_nulls_last(k) for k, a in zip(keys, ascending)]
    return df.orderBy(*order)


def in_memory(lookup: DataFrame, rows: DataFrame) -> DataFrame:
    """The right side of an outer join, to be looked up in memory piece by piece while ``rows`` pass by unsorted.

    Sorting would gather all rows of a frequent key in one task. Streams join as Spark sees fit.
    """
    return lookup if rows.isStreaming else lookup.hint("shuffle_hash")


def spread_nulls(key: Column | str, by: Column | str) -> Column:
    """A text key for the left side of an outer join, with nulls spread over the cluster by ``by``.

    Null keys match nothing, yet a shuffle would send all of their rows to one task. Here each gets one
    of many values that start with a zero character, which no name or ID does.
    """
    apart = F.concat(F.lit("\0"), F.pmod(F.xxhash64(by), F.lit(100_000)).cast("string"))
    return F.coalesce(F.col(key) if isinstance(key, str) else key, apart)
