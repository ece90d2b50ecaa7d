"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.functions import text, timeparts
from runlens.functions.measures import pct_rounded, pct_text
from runlens.functions.status import decode_status_code, normalize_status


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def apply(spark, values, fn, typ="string"):
    return [r[0] for r in one_col(spark, values, typ).select(fn(F.col("v"))).collect()]


def test_clean_text_collapses_unicode_whitespace(spark):
    vals = [" a \t b ", "a b", None, "   ", "x\n\r y", "a　  b"]
    assert apply(spark, vals, text.clean_text) == ["a b", "a b", None, "", "x y", "a b"]


def test_clean_text_is_idempotent(spark):
    vals = [" a  b ", " c\td ", "", None]
    once = apply(spark, vals, text.clean_text)
    assert apply(spark, once, text.clean_text) == once


def test_strip_keeps_inner_spaces(spark):
    assert apply(spark, ["  a  b  ", " x"], text.strip_text) == ["a  b", "x"]


def test_classify_client(spark):
    vals = [None, " ", "", "No Definido", "NaN", "1234567890", "12345678901", "123456789",
            "123456789012", "30-00000001-0", "Acme"]
    got = apply(spark, vals, lambda c: text.classify_client(text.clean_text(c)))
    assert got == ["VACIO"] * 5 + ["CUIT", "CUIT", "NOMBRE", "NOMBRE", "NOMBRE", "NOMBRE"]


def test_placeholder_flag(spark):
    vals = ["00000000099", "0", "07", "00000000100", "", "12a", "9" * 30]
    assert apply(spark, vals, text.is_placeholder_id) == [True, True, True, False, False, False, False]


def test_yes_no(spark):
    assert apply(spark, [" si ", "NO", "SÍ", None, "x", "Si"], text.parse_yes_no) == [
        True, False, False, False, False, True]


def test_clean_tax_id(spark):
    vals = ["30-00000001-0", "30 00000001 0", "30.1", None, " 30-1 "]
    assert apply(spark, vals, text.clean_tax_id) == ["30000000010", "30000000010", "30.1", "", "301"]


def test_normalize_status(spark):
    vals = ["FINALIZADO", "ERRÓNEO", "0", "En Curso", None, "proceso terminado con errores",
            "Correo no enviado", "Cancelado"]
    assert apply(spark, vals, normalize_status) == [
        "Correcto", "Erroneo", "Erroneo", "En Curso", None, "Erroneo", "Correo no enviado", "Cancelado"]


def test_decode_then_normalize(spark):
    got = apply(spark, [0, 1, 2, 7, None], lambda c: normalize_status(decode_status_code(c)), "int")
    assert got == ["Correcto", "Erroneo", "Erroneo", "7", None]


def test_parse_timestamp(spark):
    vals = ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456", "2024-01-02 03:04:05.123",
            "2024-02-30 10:00:00", "#N/A", "-", "0000-00-00 00:00:00", "2024-01-02", None, ""]
    got = apply(spark, vals, timeparts.parse_timestamp)
    assert got[:3] == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
                       dt.datetime(2024, 1, 2, 3, 4, 5, 123000)]
    assert got[3:] == [None] * 7


def test_duration_clips_negative_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 1, 500000)),
         (dt.datetime(2024, 1, 1, 0, 0, 5), dt.datetime(2024, 1, 1, 0, 0, 0)),
         (None, dt.datetime(2024, 1, 1))],
        "s timestamp_ntz, f timestamp_ntz",
    )
    got = [r[0] for r in df.select(timeparts.duration_seconds("s", "f")).collect()]
    assert got == [1.5, 0.0, None]


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 8, 0),)], "t timestamp_ntz")
    r = df.select(timeparts.calendar_year("t"), timeparts.calendar_month("t"), timeparts.iso_week("t"),
                  timeparts.iso_week_year("t"), timeparts.iso_weekday("t")).first()
    assert tuple(r) == (2024, 12, 1, 2025, 1)


def test_month_label(spark):
    got = apply(spark, [1, 12, 0, None, 13], timeparts.month_label, "bigint")
    assert got == ["01-Ene", "12-Dic", "Sin fecha", "Sin fecha", "Sin fecha"]


def test_percent_rounding_half_even(spark):
    df = spark.createDataFrame([(1, 16), (1, 0), (5, 8)], "n long, d long")
    r = df.select(pct_rounded("n", "d"), pct_text("n", "d")).collect()
    assert r[0][0] == 6.2 and r[0][1] == "6.2%"
    assert r[1][0] is None
    assert r[2][0] == 62.5
