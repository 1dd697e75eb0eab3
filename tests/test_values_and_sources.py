"""Column functions and small sources on values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vigilo.functions import dates, numbers, text
from vigilo.operators import relational as R
from vigilo.sources import files, tables


def one(spark, value, kind, column):
    return spark.createDataFrame([(value,)], f"c {kind}").select(column).first()[0]


@pytest.mark.parametrize(("value", "places", "grouping", "written"), [
    ("12345678901234567890123.45", 2, False, "12345678901234567890123.45"), ("1234.5", 2, True, "1,234.50"),
    ("1234.5", 2, False, "1234.50"), ("0.125", 2, False, "0.12"), ("-2.5", 0, False, "-2"), ("0.0000004", 6, False, "0.000000"), (None, 2, False, None)])
def test_amounts_are_written_with_every_digit(spark, value, places, grouping, written):
    amount = value and Decimal(value)
    assert one(spark, amount, "decimal(38,7)" if value and len(value) < 20 else "decimal(38,2)", numbers.format_amount("c", places, grouping)) == written


@pytest.mark.parametrize(("mode", "rounded"), [("truncate", "-2.12"), ("half_even", "-2.12"), ("half_up", "-2.13")])
def test_three_ways_to_round(spark, mode, rounded):
    assert one(spark, Decimal("-2.125"), "decimal(20,3)", numbers.round_amount("c", mode, 2)) == Decimal(rounded)


def test_keys_lists_and_days(spark):
    assert one(spark, "4711.0", "string", text.pair_key("c", F.lit(None))) == "4711_"
    assert one(spark, ["b", "a"], "array<string>", text.join_sorted("c")) == "a, b"
    assert one(spark, dt.date(2025, 12, 31), "date", dates.next_calendar_day("c")) == dt.date(2026, 1, 1)


def test_measures_are_attached_without_losing_rows(spark):
    base = spark.createDataFrame([("a",), ("b",)], "k string")
    found = R.attach_measures(base, [spark.createDataFrame([("a", 1)], "k string, x int"), spark.createDataFrame([("b", 2)], "k string, y int")], "k")
    assert sorted(map(tuple, found.collect())) == [("a", 1, None), ("b", None, 2)]


def test_sql_values_keep_their_type(spark):
    found = tables.sql_source(spark, "SELECT :code AS code, :day AS day, :limit AS amount", code="1234-56-78", day=dt.date(2026, 1, 31), limit=5)
    assert tuple(found.first()) == ("1234-56-78", dt.date(2026, 1, 31), 5)


def test_text_tables_and_key_lists(spark, scratch):
    path = Path(scratch) / "keys.csv"
    path.write_text("No;Isin \n01; x1 \n02;X1\n03;\n04;y2\n")
    table = files.read_text_table(spark, str(path), ";")
    assert [row.No for row in table.collect()] == ["01", "02", "03", "04"]
    assert sorted(row.key for row in files.read_key_list(spark, str(path), "isin").collect()) == ["X1", "Y2"]
    with pytest.raises(KeyError):
        files.read_key_list(spark, str(path), "other")
