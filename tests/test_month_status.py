"""The status of a reporting month, and the line items of its workbooks."""

from __future__ import annotations

import io
import shutil
import zipfile
from pathlib import Path

from vigilo.operators import checks as C
from vigilo.plans import month_status, payments, risk_workbooks


def test_worst_verdict_decides_and_failures_are_isolated(spark, scratch):
    # Made-up results of four returns.
    def results(*rows):
        return lambda: spark.createDataFrame(rows, "check_id string, kind string, passed boolean, value int")

    def broken():
        raise ValueError("no such column\nmore")

    lines = month_status.run_suites(spark, {
        "z": results(("1", "check", True, 1), ("2", "figure", None, 5)), "broken": broken,
        "a": results(("3", "check", False, 1), ("1", "check", False, 1), ("2", "check", None, 1)),
        "u": results(("1", "check", None, 1)), "none": results(("1", "figure", None, 1)),
        "late": lambda: spark.range(1).selectExpr("raise_error('stopped while running') AS check_id", "'check' AS kind", "true AS passed")},
        scratch).collect()
    assert [(row["return"], row.status, row.failed_checks) for row in lines] == [
        ("z", "PASS", []), ("broken", "ERROR", []), ("a", "FAIL", ["1", "3"]), ("u", "UNKNOWN", []), ("none", "N/A", []), ("late", "ERROR", [])]
    assert lines[1].error == "ValueError: no such column" and lines[5].error


def test_month_status_agrees_with_the_suites(spark, odd, scratch):
    # A copy of the tables in which one is missing.
    folder = Path(scratch) / "tables"
    shutil.copytree(odd, folder, ignore=shutil.ignore_patterns("documents*", "instrument_activity*", "lineitem*"))
    lines = {row["return"]: row for row in month_status.reporting_month_status(spark, str(folder), out_dir=f"{scratch}/out").collect()}
    assert len(lines) == 9
    assert lines["instrument activity"].status == "ERROR" and "instrument_activity" in lines["instrument activity"].error
    assert [name for name, row in lines.items() if row.status == "ERROR"] == ["instrument activity"]
    fraud = C.summarize(payments.payment_fraud_suite(spark, odd)).first()
    assert (lines["payment table 5a"].status, lines["payment table 5a"].checks) == (fraud.status, fraud.checks)
    assert len(lines["payment table 5a"].failed_checks) == fraud.failed_checks


def workbook(**sheets):
    """A made-up xlsx file: the XML of each sheet's cells, one shared string, and links out of order."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        book.writestr("xl/workbook.xml", '<workbook xmlns:r="x"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>' for n, name in enumerate(sheets)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{n}" Target="{"/xl/" if n else ""}worksheets/s{n}.xml"/>' for n in reversed(range(len(sheets)))) + "</Relationships>")
        book.writestr("xl/sharedStrings.xml", "<sst><si><r><t>0</t></r><r><t xml:space='preserve'>7a </t></r></si></sst>")
        for n, rows in enumerate(sheets.values()):
            cells = "".join(f'<row r="{row}">{"".join(cells)}</row>' for row, cells in rows.items())
            book.writestr(f"xl/worksheets/s{n}.xml", f"<worksheet><sheetData>{cells}</sheetData></worksheet>")
    return content.getvalue()


def test_line_items_of_workbooks(spark):
    def number(cell, value):
        return f'<c r="{cell}"><v>{value}</v></c>'

    def text(cell, value):
        return f'<c r="{cell}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'

    dated = {44: [number("F44", 20251231)]}
    good = workbook(
        SAKI={4: [number("F4", 1)], 5: [number("E5", 10), number("F5", 0.4)], 6: [number("F6", 0)], 65: ['<c r="E65" t="s"><v>0</v></c>', text("F65", "k.A.")]},
        GVKIP={7: [text("E7", " 10.0 "), number("F7", 2.5)], 8: [text("E8", "7b"), number("F8", -3.5)], **dated},
        GVKI={5: [number("E5", 20), number("F5", "1.9E1")], 6: [text("F6", "")], 44: [text("F44", "31.12.2025")]})
    books = spark.createDataFrame([("good", 1, good), ("cut", 2, good[:300]), ("none", 3, None)], "file_name string, entity long, content binary")
    forms = risk_workbooks.form_lines(books).cache()
    assert {(row.file_name, row.form): row.reason for row in forms.collect()} == {
        ("good", "SAKI"): None, ("good", "GVKIP"): None, ("good", "GVKI"): "the form has no valid date",
        **{(name, form): "the workbook cannot be opened" for name in ("cut", "none") for form in ("SAKI", "GVKIP", "GVKI")}}
    found = sorted(tuple(row)[1:] for row in risk_workbooks.line_items_of(forms).collect())
    assert found == [("GVKIP", 1, 1, "010", "2", "31/12/2025"), ("GVKIP", 2, 1, "7b", "-4", "31/12/2025"),
                     ("GVKIP", 3, 1, None, "20251231", "31/12/2025"), ("SAKI", 1, 1, "10", "0", None), ("SAKI", 2, 1, "07a ", "k.A.", None)]
