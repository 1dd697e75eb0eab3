"""Snapshot extracts: selection by keys, sort before the column cut, date
layouts, placeholders and bundle manifests."""

from __future__ import annotations

import datetime as dt
import json

from vigilo.operators.extract import Sheet, cut, extract_bundles, placeholder
from vigilo.plans import extracts

R, S, LATE = dt.date(2025, 12, 31), dt.date(2026, 1, 10), dt.date(2026, 2, 9)


def _position(spark):
    # Made-up rows for the test: two versions of one period, one other period.
    rows = [("B", "x1", dt.date(2026, 3, 1), "E1", R, S, "SOLO"),
            ("A", "x2", None, "E1", R, S, "SOLO"),
            ("C", "x3", dt.date(2026, 4, 1), "E1", R, LATE, "SOLO"),
            ("D", "x4", dt.date(2026, 5, 1), "E1", R, S, "GROUP")]
    return spark.createDataFrame(rows, "ORG_UNIT string, NOTE string, MATURITY_DATE date, CUSTOM_5 string, "
                                       "report_dt date, snapshot_dt date, report_granularity string")


def test_cut_selects_sorts_and_reformats(spark):
    sheet = Sheet("PositionCalc_Input", "position", "RSG", ("ORG_UNIT",), "NOTE", "CUSTOM_5", ("MATURITY_DATE",))
    out = cut(_position(spark), sheet, R, S, "SOLO", "yyyyMMdd")
    assert out.columns == ["NOTE", "MATURITY_DATE", "CUSTOM_5"]
    assert [tuple(r) for r in out.collect()] == [("x2", None, "E1"), ("x1", "20260301", "E1")]


def test_bundle_keeps_order_and_placeholders(spark, scratch):
    bundles = {"one": (placeholder("Header"),
                       Sheet("Position", "position", "RS", ("ORG_UNIT",), "ORG_UNIT", "NOTE"))}
    manifest = extract_bundles({"position": _position(spark)}, bundles, f"{scratch}/out", R, S)
    rows = [(r["position"], r["name"], json.loads(r["columns"]), r["rows"])
            for r in manifest.orderBy("position").collect()]
    assert rows == [(1, "Header", [], 0), (2, "Position", ["ORG_UNIT", "NOTE"], 3)]


def test_liquidity_variants_differ_only_in_cash_flow_source():
    a = extracts.liquidity_bundle("stable_funding")["liquidity_stable_funding"]
    b = extracts.liquidity_bundle("coverage")["liquidity_coverage"]
    assert len(a) == len(b) == 16
    differ = [(x.name, x.source, y.source) for x, y in zip(a, b) if x != y]
    assert differ == [("CashflowCalc_Input", "cashflow_nsfr", "cashflow_lcr")]
    assert [len(s) for s in extracts.CREDIT.values()] == [8, 10]
    assert [len(s) for s in extracts.FINANCIAL_STATISTICS.values()] == [15, 17, 15]
