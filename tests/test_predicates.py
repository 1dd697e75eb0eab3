"""Row rules and column-level rules against plain-Python statements of them,
on small rows with nulls, blanks and unreadable values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vigilo.functions.dates import parse_date
from vigilo.operators import checks as C
from vigilo.operators import predicates as P

REF = dt.date(2025, 12, 31)


def _flags(df, violation):
    return [r["v"] for r in df.select(violation.alias("v")).collect()]


def test_row_rules_are_never_null(spark):
    # Made-up subledger-like rows: nulls, blanks, an impossible date.
    df = spark.createDataFrame(
        [("EUR", "31.12.2025", "Overnight", "01.01.2026", "encumbered", "", None, "DE", "0999"),
         ("usd", "01.01.2026", "Open-ended", "31.02.2026", "unencumbered", "x", " ", None, None),
         (None, None, None, None, None, None, None, None, "999")],
        "ccy string, start string, kind string, end string, flag string, type string, cp string, "
        "country string, entity string")
    assert _flags(df, P.outside_domain("ccy", ["EUR", "USD"])) == [False, True, True]
    assert _flags(df, P.not_equal_to("entity", "0999")) == [False, True, True]
    assert _flags(df, P.date_out_of_bound(parse_date("start"), "<=", REF, "pass")) == [False, True, False]
    assert _flags(df, P.date_out_of_bound(parse_date("end"), ">", REF, "fail")) == [False, True, True]
    outside, wrong_end = P.maturity_inconsistent("kind", parse_date("end"), REF, ["Open-ended", "Overnight"],
                                                 ["Open-ended", "Overnight"])
    assert _flags(df, outside) == [False, False, True]
    assert _flags(df, wrong_end) == [False, True, False]
    assert _flags(df, P.presence_mismatch("flag", "type", "encumbered", "unencumbered")) == [True, True, False]
    assert _flags(df, P.none_filled(["cp", "country"])) == [False, True, True]
    assert _flags(df, P.not_populated("type")) == [True, False, True]
    assert _flags(df, P.not_populated("type", blank_is_null=False)) == [False, False, True]
    assert _flags(df, P.populated_any(["type", "cp"])) == [False, True, False]
    assert _flags(df, P.wrong_length("entity", 4)) == [False, True, True]
    assert _flags(df, P.differs("ccy", "ccy")) == [False, False, True]


def test_numeric_domain_reads_codes_as_numbers(spark):
    df = spark.createDataFrame([("6",), ("06",), ("7",), ("x",)], "code string")
    assert _flags(df, P.outside_domain("code", [6, 10], numeric=True)) == [False, False, True, True]


def test_column_level_checks_in_one_suite(spark):
    df = spark.createDataFrame(
        [("ES0000000001", Decimal("10.00"), Decimal("4.00"), Decimal("6.00"), None),
         ("ES00000002", Decimal("5.00"), Decimal("5.00"), None, None),
         (None, None, None, None, None)],
        "isin string, total decimal(38,2), a decimal(38,2), b decimal(38,2), empty string")
    suite = [
        P.has_length("1", "isin length, nulls ignored", "isin", 12, ignore_nulls=True),
        P.has_length("2", "empty length, nulls ignored", "empty", 4, ignore_nulls=True),
        P.has_length("3", "isin length", "isin", 12),
        P.columns_foot("4", "total foots", "total", ["a", "b"]),
        P.columns_foot("5", "total against empty", "total", ["a", F.col("empty").cast("decimal(38,2)")]),
        P.as_check("6", "isin filled", P.not_populated("isin"), scope=F.col("total").isNotNull()),
    ]
    got = {r["check_id"]: r for r in C.run_suite(df, suite, "t").collect()}
    assert got["1"]["passed"] is False  # lengths 12 and 10
    assert got["2"]["passed"] is False  # every value null
    assert got["3"]["passed"] is False and got["3"]["violations"] == 2
    assert got["4"]["passed"] is True and got["4"]["value"] == Decimal("0.00")
    assert got["5"]["passed"] is False
    assert got["6"]["passed"] is True and got["6"]["rows_in_scope"] == 2


def test_references_cleans_both_sides(spark):
    rows = spark.createDataFrame([("4711.0",), ("0042",), (" ",), (None,), ("9",), ("9",)], "id string")
    ref = spark.createDataFrame([("4711",), ("42",)], "rid string")
    assert sorted(r["id"] for r in P.references(rows, "id", ref, "rid").collect()) == ["0042", "9"]
