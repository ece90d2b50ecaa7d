"""Property tests: whitespace cleaning equals Python's split/join on any Unicode text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.functions.text import clean_text

SEPARATORS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"
TEXT = st.text(alphabet=st.one_of(st.sampled_from(SEPARATORS), st.characters(blacklist_categories=("Cs",))),
               max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_clean_text_matches_python_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", clean_text("v").alias("c")).collect()}
    assert got == {i: " ".join(v.split()) for i, v in enumerate(values)}
    again = {r.i: r.c for r in df.select("i", clean_text(clean_text("v")).alias("c")).collect()}
    assert again == got


def _python_parse(text):
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


STAMP = st.builds(
    lambda y, mo, d, h, mi, s, sep, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 60), st.integers(0, 60), st.sampled_from([" ", "T", "  ", "x"]),
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STAMP, min_size=1, max_size=40))
def test_parse_timestamp_matches_calendar_rules(spark, values):
    from runlens.functions.timeparts import parse_timestamp

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", parse_timestamp("v").alias("t")).collect()}
    assert got == {i: _python_parse(v) for i, v in enumerate(values)}
