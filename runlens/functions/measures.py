"""Named aggregate measures over the run fact and ratio helpers.

Each measure is an aggregate ``Column`` usable in any ``groupBy(...).agg(...)``, so
the same definition serves every dashboard grouping and filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.status import is_error, is_ok


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def runs_where(condition: Column, copies: str | None = None) -> Column:
    """Runs that meet a condition; ``copies`` names the column that says how many runs a row stands for."""
    if copies is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(copies))), F.lit(0).cast("bigint"))


def total_runs(copies: str | None = None) -> Column:
    return F.count(F.lit(1)) if copies is None else runs_where(F.lit(True), copies)


def ok_runs(status: str = "estado_normalizado", copies: str | None = None) -> Column:
    return runs_where(is_ok(status), copies)


def error_runs(status: str = "estado_normalizado", copies: str | None = None) -> Column:
    return runs_where(is_error(status), copies)


def distinct_clients(name: str = "nombre_cliente_canonico") -> Column:
    """Distinct display names, with null and '' counted together as one value."""
    return F.count_distinct(F.coalesce(F.col(name), F.lit("")))


def pct(n: Column | str, d: Column | str) -> Column:
    """n / d * 100, unrounded; null when d is 0 or null."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double")) * F.lit(100.0)


def pct_or_zero(n: Column | str, d: Column | str) -> Column:
    """n / d * 100, unrounded; 0 when d is 0."""
    return F.coalesce(pct(n, d), F.lit(0.0))


def round1_half_even(x: Column | str) -> Column:
    """Round to one decimal, halves to even on the scaled value (6.25 -> 6.2)."""
    return F.rint(_col(x) * F.lit(10.0)) / F.lit(10.0)


def pct_rounded(n: Column | str, d: Column | str) -> Column:
    """n / d * 100 rounded to one decimal, halves to even; null when d is 0."""
    return round1_half_even(pct(n, d))


def pct_text(n: Column | str, d: Column | str) -> Column:
    """Percentage as text with one decimal and a '%' sign, such as '6.2%'."""
    x = round1_half_even(pct(n, d))
    return F.when(x.isNotNull(), F.concat(F.format_string("%.1f", x), F.lit("%")))
