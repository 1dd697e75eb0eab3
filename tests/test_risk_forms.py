"""Risk forms: line items from workbook cells, and the XML reconciliation."""

from __future__ import annotations

from decimal import Decimal

from vigilo.plans import risk_forms


def _cells(spark):
    # Made-up workbook cells for the test.
    rows = [("GVKI", 5, 5, "010"), ("GVKI", 5, 6, "1500.9"), ("GVKI", 6, 5, "020"), ("GVKI", 6, 6, "0"),
            ("GVKI", 7, 5, "030"), ("GVKI", 7, 6, "n/a"), ("GVKI", 44, 6, "20241231"), ("GVKI", 45, 6, "9"),
            ("GVKIP", 5, 5, "7.0"), ("GVKIP", 5, 6, "2.5"), ("GVKIP", 6, 5, "270"), ("GVKIP", 6, 6, "3.5"),
            ("GVKIP", 44, 6, "20241231"),
            ("SAKI", 5, 5, "100"), ("SAKI", 5, 6, "-12.7"), ("SAKI", 65, 5, "200"), ("SAKI", 65, 6, "4")]
    return spark.createDataFrame(rows, "sheet string, row int, col int, value string")


def test_line_items_per_form(spark):
    out = {(r["form"], r["id_number"]): r for r in risk_forms.risk_form_inputs_of(_cells(spark), "1001").collect()}
    # Row 44 lies inside the band, so its billing date is also a (non-zero) amount line.
    assert sorted(out) == [("GVKI", 1), ("GVKI", 2), ("GVKI", 3), ("GVKIP", 1), ("GVKIP", 2), ("GVKIP", 3),
                           ("SAKI", 1), ("SAKI", 2)]
    assert out[("GVKI", 3)]["amount"] == "20241231" and out[("GVKI", 3)]["line_item"] is None
    assert (out[("GVKI", 1)]["line_item"], out[("GVKI", 1)]["amount"]) == ("010", "1500")
    assert out[("GVKI", 2)]["amount"] == "n/a"
    assert out[("GVKI", 1)]["date_bil"] == "31/12/2024"
    assert (out[("GVKIP", 1)]["line_item"], out[("GVKIP", 1)]["amount"]) == ("007", "2")
    assert out[("GVKIP", 2)]["amount"] == "4"
    assert out[("SAKI", 1)]["amount"] == "-12" and out[("SAKI", 1)]["date_bil"] is None
    assert out[("SAKI", 2)]["entity"] == "1001"


def test_reconciliation_by_totals_and_lines(spark, scratch):
    # Made-up submission for the test.
    xml = ('<WIDAT><FORMULAR name="GVKI"><FELD pos="10">1500</FELD><FELD pos="30">5</FELD></FORMULAR>'
           '<FORMULAR name="SAKI"><FELD pos="100">-12</FELD><FELD pos="200">4</FELD></FORMULAR></WIDAT>')
    path = f"{scratch}/widat.xml"
    with open(path, "w", encoding="utf-8") as f:
        f.write(xml)
    fields = risk_forms.read_form_fields(spark, path)
    items = risk_forms.risk_form_inputs_of(_cells(spark), "1001")
    totals, lines = risk_forms.risk_form_reconciliation_of(fields, items)
    t = {r["form"]: r for r in totals.collect()}
    assert t["SAKI"]["match"] and t["SAKI"]["submitted"] == Decimal("-8.00")
    assert not t["GVKI"]["match"] and t["GVKIP"]["submitted"] == Decimal("0.00")
    diff = {(r["form"], r["pos"]) for r in lines.collect()}
    assert diff == {("GVKI", "030"), ("GVKIP", "007"), ("GVKIP", "270")}
    assert t["GVKI"]["input"] == Decimal("1500.00") + Decimal("20241231.00")


def test_last_form_and_position_count_and_absent_is_zero(spark, scratch):
    # Made-up submission for the test: SAKI is submitted twice, position 100 twice, 300 is 0 and has no source.
    xml = ('<WIDAT><FORMULAR name="SAKI"><FELD pos="100">7</FELD></FORMULAR><FORMULAR name="SAKI">'
           '<FELD pos="100">1</FELD><FELD pos="100">-12</FELD><FELD pos="200">4</FELD><FELD pos="300">0</FELD>'
           '</FORMULAR></WIDAT>')
    path = f"{scratch}/repeated.xml"
    with open(path, "w", encoding="utf-8") as f:
        f.write(xml)
    items = risk_forms.risk_form_inputs_of(_cells(spark), "1001").where("form = 'SAKI'")
    totals, lines = risk_forms.risk_form_reconciliation_of(risk_forms.read_form_fields(spark, path), items)
    assert lines.count() == 0
    assert totals.first()["submitted"] == Decimal("-7.00")
