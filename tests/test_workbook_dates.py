"""Date cells of a small workbook made up for the test, as spreadsheet programs store them."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest

from runlens.sources.workbook import date_text, is_date_format, iter_sheet_rows, read_sheet

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PARTS = {
    "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="runs" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                  '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
    "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="d/m/yy\\ h:mm"/><numFmt numFmtId="171" '
                     'formatCode="0.0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/>'
                     '<xf numFmtId="171"/><xf numFmtId="22"/></cellXfs></styleSheet>',
    "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row><c t="inlineStr"><is><t>start</t></is></c><c t="inlineStr"><is>'
                                '<t>length</t></is></c><c t="inlineStr"><is><t>note</t></is></c></row>'
                                '<row><c s="1"><v>45292.520833333336</v></c><c s="2"><v>45292.5</v></c>'
                                '<c t="inlineStr"><is><t>0045_x000D_</t></is></c></row>'
                                '<row><c r="A3" s="3"><v>45657.999999988424</v></c><c r="C3" s="1" t="inlineStr"><is><t>45292</t></is></c></row>'
                                '<row><c s="1" t="inlineStr"><is><t>yesterday</t></is></c></row></sheetData></worksheet>',
}


def test_cells_are_dates_by_their_format(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "made_up.xlsx", "w") as z:
        for name, text in PARTS.items():
            z.writestr(name, text)
    columns = [("start", "timestamp_ntz"), ("length", "double"), ("note", "string")]
    rows = read_sheet(spark, str(tmp_path), "runs", columns).orderBy("_row").drop("_file", "_row").collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2024, 1, 1, 12, 30), 45292.5, "0045\r"), (dt.datetime(2024, 12, 31, 23, 59, 59, 999000), None, "45292"),
        (None, None, None)]


@pytest.mark.parametrize(("code", "is_date"), [
    ("General", False), ("0.00E+00", False), ("#,##0 [$USD]", False), ("[Red]0", False), ('0" months"', False), ("[h]:mm:ss", False),
    ("yyyy-mm-dd", True), ("[$-409]mmm\\-yy;@", True), ("HH:MM", True), ("@", False)])
def test_formats(code, is_date):
    assert is_date_format(code) is is_date


def test_day_numbers():
    assert date_text("1") == "1900-01-01 00:00:00" and date_text("61") == "1900-03-01 00:00:00"
    assert date_text("0", from_1904=True) == "1904-01-01 00:00:00" and date_text("9e9") == "9e9"
    assert date_text(repr(45000 + 1.5 / 86400)) == "2023-03-15 00:00:01.500000"


def test_long_sheets_are_read_row_by_row():
    """Parsing a sheet takes far less memory than its unpacked text."""
    row = '<row><c t="inlineStr"><is><t>made up</t></is></c><c><v>1</v></c></row>'
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in PARTS.items():
            z.writestr(name, f"<worksheet {MAIN}><sheetData>{row * 50_000}</sheetData></worksheet>" if "sheet1" in name else text)
    tracemalloc.start()
    try:
        assert sum(r == ["made up", "1"] for r in iter_sheet_rows(packed.getvalue(), "runs")) == 50_000
        assert tracemalloc.get_traced_memory()[1] < len(row) * 50_000 / 2
    finally:
        tracemalloc.stop()
