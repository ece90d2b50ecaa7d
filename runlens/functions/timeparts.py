"""Timestamp parsing, durations and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a run timestamp: date, space or 'T', time, up to six fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Spanish short month labels used on dashboard axes, January to December.
MONTH_LABELS = (
    "01-Ene", "02-Feb", "03-Mar", "04-Abr", "05-May", "06-Jun",
    "07-Jul", "08-Ago", "09-Sep", "10-Oct", "11-Nov", "12-Dic",
)
NO_DATE_LABEL = "Sin fecha"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Naive timestamp from text in the accepted layout; anything else gives null.

    Impossible dates such as 2024-02-30 also give null, because try_cast rejects them.
    """
    v = _col(c)
    return F.when(v.rlike(TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz"))


def is_bad_timestamp_text(c: Column | str) -> Column:
    """True when the text is present (not null, not '') but does not parse."""
    v = _col(c)
    return v.isNotNull() & (v != "") & parse_timestamp(v).isNull()


def duration_seconds(start: Column | str, finish: Column | str) -> Column:
    """Finish minus start in fractional seconds; negative becomes 0; null if an end is null."""
    d = F.timestamp_diff("MICROSECOND", _col(start), _col(finish)) / F.lit(1e6)
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def signed_seconds(start: Column | str, finish: Column | str) -> Column:
    """Finish minus start in fractional seconds, sign kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(finish)) / F.lit(1e6)


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("bigint")


def calendar_month(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("bigint")


def iso_week(ts: Column | str) -> Column:
    """ISO week number (2024-12-30 is week 1)."""
    return F.weekofyear(_col(ts)).cast("bigint")


def iso_week_year(ts: Column | str) -> Column:
    """ISO week-numbering year: the calendar year of the Thursday of the same week."""
    return F.year(F.date_add(F.to_date(_col(ts)), 4 - iso_weekday(ts))).cast("bigint")


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def week_monday(ts: Column | str) -> Column:
    """Date of the Monday that starts the ISO week."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_label(month: Column | str) -> Column:
    """'01-Ene' .. '12-Dic' for months 1-12; 'Sin fecha' for null or anything else."""
    m = _col(month)
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    valid = m.between(1, 12)
    return F.when(valid, F.get(labels, (m - 1).cast("int"))).otherwise(F.lit(NO_DATE_LABEL))


def month_order(month: Column | str) -> Column:
    """Sort key for month labels: the month number, or 0 for 'Sin fecha'."""
    m = _col(month)
    return F.when(m.between(1, 12), m.cast("bigint")).otherwise(F.lit(0).cast("bigint"))
