"""Reading spreadsheet workbooks (.xlsx / .xlsm) into typed tables.

Spark has no spreadsheet source, so each workbook is read as a binary file and parsed
inside the task that reads it (``mapInPandas``): files are spread over the executors,
and the cells become rows with the file name and the sheet row position. Sheets are
Office Open XML: shared or inline strings, numbers, booleans; skipped cells are null. A date is
a day number that only the cell's number format marks as one; it is read as ISO text.
A single workbook cannot be split, so very large logs belong in Parquet or a database.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.timeparts import parse_timestamp

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


MAIN = f"{{{NS['m']}}}"
BATCH_ROWS = 10_000  # that a task hands on at once

# Numbers of the built-in formats for dates and times of day, those of East Asian locales included.
DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Parts of a format code that are no date fields: quoted and escaped text, padding, colours, locales.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def is_date_format(code: str) -> bool:
    """Whether a number format shows dates or times; elapsed times such as ``[h]:mm`` are numbers."""
    first = code.split(";")[0]
    return not re.search(r"\[[hms]+\]", first, re.I) and re.search("[ymdhs]", _FORMAT_TEXT.sub("", first), re.I) is not None


def date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles whose format is a date's."""
    root = ET.fromstring(styles)
    own = {int(f.get("numFmtId")): is_date_format(f.get("formatCode", "")) for f in root.iter(f"{MAIN}numFmt")}
    formats = [int(xf.get("numFmtId", "0")) for xf in root.findall("m:cellXfs/m:xf", NS)]
    return {i for i, f in enumerate(formats) if own.get(f, f in DATE_FORMATS)}


def date_text(serial: str, from_1904: bool = False) -> str:
    """A day number as ISO text, to the nearest microsecond; numbers outside the calendar stay as they are.

    Day 1 is 1 January 1900, and day 60 the 29 February which that year didn't have.
    """
    days = Decimal(serial)
    first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    try:
        return (first + dt.timedelta(microseconds=round(days * 86_400_000_000))).isoformat(" ")
    except OverflowError:
        return serial


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    text = "".join(t.text or "" for t in el.iter(f"{MAIN}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)  # characters that XML cannot hold


def _elements(stream: IO[bytes], tag: str, parent: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of a part one by one; each is dropped from its parent after use."""
    holder = None
    for event, el in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            if el.tag == parent:
                holder = el
        elif el.tag == tag:
            yield el
            if holder is not None:
                holder.clear()


def sheet_rows(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet (default: the first) as lists of cell text."""
    return list(iter_sheet_rows(content, sheet))


def iter_sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """The rows of ``sheet_rows`` one after another.

    The sheet is unpacked and parsed as it is read, so memory holds one row, whatever the
    sheet's length; only shared strings are kept whole, as text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, f"{MAIN}si", f"{MAIN}sst")]
        dates = date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        properties = wb.find("m:workbookPr", NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        sheets = wb.findall("m:sheets/m:sheet", NS)
        chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return
        target = targets[chosen.get(f"{{{NS['r']}}}id")].lstrip("/")
        with z.open(target if target.startswith("xl/") else f"xl/{target}") as part:
            for row in _elements(part, f"{MAIN}row", f"{MAIN}sheetData"):
                yield _cells(row, shared, dates, from_1904)


def _cells(row: ET.Element, shared: list[str], dates: set[int], from_1904: bool) -> list[str | None]:
    values: dict[int, str | None] = {}
    for i, c in enumerate(row.findall("m:c", NS)):
        idx = _col_index(c.get("r")) if c.get("r") else i
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "inlineStr":
            is_ = c.find("m:is", NS)
            values[idx] = _text(is_) if is_ is not None else None
        elif kind == "s" and v is not None:
            values[idx] = shared[int(v.text)]
        elif kind == "b" and v is not None:
            values[idx] = "True" if v.text == "1" else "False"
        elif v is not None and v.text and kind in (None, "n") and int(c.get("s", "0")) in dates:
            values[idx] = date_text(v.text, from_1904)
        else:
            values[idx] = v.text if v is not None else None
    width = max(values) + 1 if values else 0
    return [values.get(j) for j in range(width)]


def read_sheet(spark: SparkSession, folder: str, sheet: str, columns: list[tuple[str, str]],
               pattern: str = "*.xls[xm]") -> DataFrame:
    """Read sheet ``sheet`` of every workbook in ``folder`` into the declared columns.

    Row 1 is the header (names compared after stripping); data rows keep their order
    in ``_row`` (0 for the first data row) and their file in ``_file``. Declared
    columns missing from a sheet are null; values are cast to the declared types.
    """
    names = [c for c, _ in columns]
    out_schema = "_file string, _row bigint, " + ", ".join(f"`{c}` string" for c in names)

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = iter_sheet_rows(content, sheet)
                header = next(rows, None)
                if header is None:
                    continue
                pos = {(h or "").strip(): i for i, h in enumerate(header)}
                places = [pos.get(c) for c in names]
                numbered = ((path, k, *[r[j] if j is not None and j < len(r) else None for j in places])
                            for k, r in enumerate(rows))
                while piece := list(islice(numbered, BATCH_ROWS)):
                    yield pd.DataFrame(piece, columns=["_file", "_row", *names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    raw = files.select("path", "content").mapInPandas(parse, out_schema)
    return raw.select("_file", "_row", *[_typed(F.col(c), t).alias(c) for c, t in columns])


def _typed(c, spark_type: str):
    """Cell text to the declared type. Spreadsheet numbers are stored as decimals, so an
    integer column accepts '12' and '12.0' alike."""
    if spark_type in ("tinyint", "smallint", "int", "bigint"):
        return F.coalesce(c.try_cast(spark_type), c.try_cast("decimal(38,6)").cast(spark_type))
    if spark_type == "boolean":
        return F.when(F.upper(c).isin("TRUE", "1"), True).when(F.upper(c).isin("FALSE", "0"), False)
    if spark_type == "timestamp_ntz":
        return parse_timestamp(c)
    return c.cast(spark_type)


def read_workbook_tables(spark: SparkSession, folder: str,
                         tables: dict[str, list[tuple[str, str]]]) -> dict[str, DataFrame]:
    """Read several sheets (one per table, named like the table) from a folder of workbooks."""
    return {name: read_sheet(spark, folder, name, columns) for name, columns in tables.items()}
