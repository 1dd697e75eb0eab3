"""Workbook cells read with Spark from small xlsx files written by the test."""

from __future__ import annotations

import zipfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from vigilo.plans import risk_forms
from vigilo.sources import workbooks as W

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _letters(col: int) -> str:
    out = ""
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


# Cell styles written when a test asks for them: 0 General, 1 the built-in
# short date (id 14), 2 a custom date-and-time format, 3 a custom number format
# with quoted text that only looks like a date.
STYLES = (f'<styleSheet {NS}><numFmts count="2">'
          '<numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
          '<numFmt numFmtId="165" formatCode="&quot;days&quot; 0.00"/></numFmts>'
          '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
          '</cellXfs></styleSheet>')


def write_xlsx(path: Path, sheets: dict[str, dict[tuple[int, int], object]],
               styles: dict[tuple[str, int, int], int] | None = None, date1904: bool = False) -> None:
    """A minimal xlsx: text goes to the shared strings except values starting
    with ``@``, written as inline strings; numbers are written as numbers.
    ``styles`` gives ``(sheet, row, col)`` a cell style of :data:`STYLES`."""
    styles = styles or {}
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            ref = f"{_letters(c)}{r}"
            if isinstance(v, str) and v.startswith("@"):
                xml = f'<c r="{ref}" t="inlineStr"><is><t>{v[1:]}</t></is></c>'
            elif isinstance(v, str):
                shared.append(v)
                xml = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
            elif v is None:
                xml = f'<c r="{ref}"/>'
            else:
                style = styles.get((name, r, c))
                attr = f' s="{style}"' if style is not None else ""
                xml = f'<c r="{ref}"{attr}><v>{v}</v></c>'
            rows.setdefault(r, []).append(xml)
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>"
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{sheet_list}</sheets></workbook>")
        if styles:
            z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{strings}</sst>")
        for name, xml in parts.items():
            z.writestr(name, xml)


@pytest.fixture()
def book(scratch) -> str:
    # Made-up workbook: a listing sheet and a risk-form sheet.
    folder = Path(scratch) / "books"
    folder.mkdir()
    write_xlsx(folder / "one.xlsx", {
        "List": {(1, 1): "ID", (1, 2): "Name", (1, 3): "Amount", (2, 1): "A1", (2, 2): "@Alpha",
                 (2, 3): 10.5, (3, 1): "B2", (3, 3): 0, (4, 2): None},
        "GVKI": {(5, 5): "010", (5, 6): 1234.9, (6, 5): "020", (6, 6): 0, (7, 5): "030", (7, 6): "n/a",
                 (44, 6): 20251231},
    })
    (folder / "notes.txt").write_text("not a workbook")
    return str(folder)


def test_cells_of_every_sheet(spark, book):
    cells = W.read_workbook_cells(spark, book)
    got = {(r["sheet"], r["row"], r["col"]): r["value"] for r in cells.collect()}
    assert got[("List", 2, 2)] == "Alpha" and got[("List", 2, 3)] == "10.5"
    assert ("List", 4, 2) not in got
    assert got[("GVKI", 44, 6)] == "20251231"
    assert {r["sheet_index"] for r in cells.where("sheet = 'GVKI'").collect()} == {1}


def test_date_formats():
    assert W.is_date_format("dd/mm/yyyy") and W.is_date_format("[$-409]mmm-yy")
    assert W.is_date_format("h:mm:ss")
    assert not W.is_date_format("#,##0.00") and not W.is_date_format("General")
    assert not W.is_date_format('"days" 0.00') and not W.is_date_format("[Red]0.00;0.00")


def test_serial_numbers_as_dates():
    assert W.serial_text(45657) == "2024-12-31"
    assert W.serial_text(45657.5) == "2024-12-31 12:00:00"
    assert W.serial_text(1) == "1900-01-01" and W.serial_text(59) == "1900-02-28"
    assert W.serial_text(61) == "1900-03-01"
    assert W.serial_text(0.75) == "18:00:00"
    assert W.serial_text(1462, date1904=True) == "1908-01-02"
    # A value a hair under midnight rounds to the next day, not 23:59:59.99.
    assert W.serial_text(45657.9999999999) == "2025-01-01"


@pytest.mark.parametrize("date1904, day", [(False, "2025-12-31"), (True, "2030-01-01")])
def test_date_styled_cells(spark, scratch, date1904, day):
    # Made-up workbook: the same serial number under four cell styles.
    path = Path(scratch) / "dates.xlsx"
    write_xlsx(path, {"D": {(1, 1): 46022, (1, 2): 46022, (1, 3): 46022.25, (1, 4): 46022, (2, 2): "@text"}},
               styles={("D", 1, 2): 1, ("D", 1, 3): 2, ("D", 1, 4): 3, ("D", 2, 2): 1}, date1904=date1904)
    got = {(r["row"], r["col"]): r["value"] for r in W.read_workbook_cells(spark, str(path)).collect()}
    assert got == {(1, 1): "46022", (1, 2): day, (1, 3): f"{day} 06:00:00", (1, 4): "46022", (2, 2): "text"}


def test_sheet_table_and_columns(spark, book):
    cells = W.read_workbook_cells(spark, book)
    table = W.sheet_table(cells, "List")
    assert table.columns == ["file", "row", "ID", "Name", "Amount"]
    rows = {r["ID"]: (r["Name"], r["Amount"]) for r in table.collect()}
    assert rows == {"A1": ("Alpha", "10.5"), "B2": (None, "0")}
    picked = W.sheet_table(cells, 0, columns=["Amount", "ID"])
    assert picked.columns == ["file", "row", "Amount", "ID"]
    with pytest.raises(KeyError):
        W.sheet_table(cells, "List", columns=["Nope"])


def test_cell_range_with_anchor(spark, book):
    cells = W.read_workbook_cells(spark, book)
    block = W.cell_range(cells, "GVKI", (5, 43), [5, 6], anchor=(44, 6))
    rows = sorted((r["row"], r["c5"], r["c6"], r["anchor"]) for r in block.collect())
    assert rows[0] == (5, "010", "1234.9", "20251231") and len(rows) == 3
    with pytest.raises(Exception, match="anchor cell"):
        W.cell_range(cells, "GVKI", (5, 43), [5, 6], anchor=(45, 6)).collect()


def test_risk_form_line_items_from_a_workbook(spark, book):
    cells = W.read_workbook_cells(spark, book)
    items = risk_forms.risk_form_inputs_of(cells, "1001").collect()
    # The date cell F44 lies inside the GVKI band, so as a non-zero amount it
    # is a line item too.
    assert [(r["form"], r["id_number"], r["line_item"], r["amount"]) for r in items] == [
        ("GVKI", 1, "010", "1234"), ("GVKI", 2, "030", "n/a"), ("GVKI", 3, None, "20251231")]
    assert items[0]["date_bil"] == "31/12/2025"


def test_line_items_of_two_workbooks_stay_apart(spark, book):
    # A second made-up workbook for another month.
    write_xlsx(Path(book) / "two.xlsx", {"GVKI": {(5, 5): "010", (5, 6): 7, (44, 6): 20260131}})
    items = risk_forms.risk_form_inputs_of(W.read_workbook_cells(spark, book), "1001").collect()
    two = [(r["id_number"], r["amount"], r["date_bil"]) for r in items if r["file"].endswith("two.xlsx")]
    one = [r["id_number"] for r in items if r["file"].endswith("one.xlsx")]
    assert two == [(1, "7", "31/01/2026"), (2, "20260131", "31/01/2026")]
    assert sorted(one) == [1, 2, 3]


def test_literal_and_empty_tables(spark):
    lit = W.literal_table(spark, {"CURRENCY": ["EUR", "USD"], "RATE": [1.0, 1.1], "SOURCE": "ECB"})
    assert [tuple(r) for r in lit.orderBy("CURRENCY").collect()] == [("EUR", 1.0, "ECB"), ("USD", 1.1, "ECB")]
    empty = W.empty_table(spark, T.StructType([T.StructField("ID", T.StringType())]))
    assert empty.columns == ["ID"] and empty.count() == 0
