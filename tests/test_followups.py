"""Jobs that follow parties, instruments and identities over months, on values worked out by hand.

All parties, amounts and instruments are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vigilo.operators import relational as R
from vigilo.operators.components import connected_components
from vigilo.plans import exposures, payments, securities

JAN, FEB, APR = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 4, 30)
EXPOSURES = "counterparty_id string, exposure_amt_eur decimal(38,2), exposure_amt_eur_ultmt_prnt decimal(38,2), report_dt date"


def money(value):
    return Decimal(value).quantize(Decimal("0.01"))


@pytest.mark.parametrize("turned", [False, True])
def test_clients_connected_over_several_steps_are_one_group(spark, turned):
    pairs = [("P1", "B"), ("P2", "B"), ("P2", "C"), ("C", "A9"), ("P1", "B"), ("S", "S")]
    groups = spark.createDataFrame([pair[::-1] for pair in pairs] if turned else pairs, "id_ultmt_prnt string, id_prty string")
    table = spark.createDataFrame([("P1", money(600_000), None, JAN), ("C", money(200_000), None, JAN), ("C", money(200_000), None, JAN),
                                   ("Z", money(5), None, JAN), ("S", money(7), None, FEB), ("A9", money(1), None, FEB)], EXPOSURES)
    found = exposures.connected_client_groups_of(table, groups).orderBy("report_dt", "group_id").collect()
    assert [tuple(row) for row in found] == [(JAN, "A9", 5, money(1_000_000), True), (JAN, "Z", 1, money(5), False),
                                             (FEB, "A9", 5, money(1), False), (FEB, "S", 1, money(7), False)]


def test_components_of_a_long_chain_and_a_wide_star(spark):
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(300)] + [("hub", f"leaf{n}") for n in range(500)]
    found = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert {(row.component, row.n) for row in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {("c0000", 301), ("hub", 501)}


def test_borrowers_are_compared_with_the_date_before(spark):
    over, under = money(2_000_000), money(1)
    table = spark.createDataFrame([("A", money(10), over, JAN), ("A", money(5), over, JAN), ("B", money(7), over, JAN), ("A", money(9), under, FEB),
                                   ("B", money(8), over, APR), ("A", money(20), over, APR), ("C", money(1), under, APR)], EXPOSURES)
    found = exposures.reportable_borrower_changes_of(table).orderBy("report_dt", "counterparty_id").collect()
    assert [tuple(row) for row in found] == [
        (FEB, "A", "left", None, money(15), money(-15)), (FEB, "B", "left", None, money(7), money(-7)),
        (APR, "A", "entered", money(20), None, money(20)), (APR, "B", "entered", money(8), None, money(8))]


def test_identity_breaks_that_cancel_over_countries_are_found(spark):
    def figure(code, geo, n, amount, snapshot=10, table="4a"):
        return ("0999", "202601", table, code, geo, None, "", "", None, JAN, JAN + dt.timedelta(snapshot), n, money(amount))

    schema = ("entidad string, periodo string, cuadro string, epigrafe bigint, geo string, pais_terminal string, desglose_regimen string, "
              "instrumento_pago string, mcc string, report_dt date, snapshot_dt date, num_operaciones bigint, importe decimal(38,2)")
    rows = [figure(31, "ES", 5, 100), figure(311, "ES", 5, "100.01"), figure(31, "NA", 5, 100), figure(311, "NA", 5, "99.99"),
            figure(313, "ES", 5, 100), figure(313, "NA", 5, 100), figure(311, "FR", 9, 9), figure(311, "FR", 0, 0, 40), figure(31, None, 1, 0, table="1")]
    found = payments.payment_identity_breaks_of(spark.createDataFrame(rows, schema)).orderBy("geo").collect()
    assert [tuple(row) for row in found] == [
        ("4a", "31 = 311+312", JAN, "ES", "A", money(100), money("100.01"), money("-0.01")),
        ("4a", "31 = 311+312", JAN, "NA", "A", money(100), money("99.99"), money("0.01"))]


def test_rejected_instruments_that_are_reported_again(spark):
    rejections = spark.createDataFrame([("00032E3 ", " X1​", JAN), ("00032E3", "X1", FEB), ("00032E3", "X2", JAN), ("other", "X3", JAN)],
                                       "cod_errore string, valore_attributo string, report_dt date")
    slots = ", ".join(f"slot{n} string" for n in range(1, 26))
    records = spark.createDataFrame(
        [(seq, "4141051", date, marker, None, None, isin, *[None] * 22) for seq, date, marker, isin in [
            (1, JAN, "x", "X1"), (2, FEB, "x", "X1 "), (3, APR, "x", "X1"), (3, APR, "x", "X1"), (4, APR, "x", "X1"), (5, APR, None, "X1"), (6, APR, "x", "x2")]],
        f"rec_seq bigint, record_type string, report_dt date, output_marker string, {slots}")
    found = securities.rejected_isin_followup_of(rejections, records).orderBy("isin").collect()
    assert [tuple(row) for row in found] == [("X1", JAN, FEB, 2, APR, 2, True), ("X2", JAN, JAN, 1, None, 0, False)]


@pytest.fixture()
def many_files(spark):
    """Keeps small sorted parts apart, as they would be with much data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sheets_with_one_key_are_sorted_by_many_tasks(spark, scratch, many_files):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 == 0, F.col("id")).alias("key"), F.lit("copy").alias("text"))
    R.ordered(rows, ["key"]).write.parquet(f"{scratch}/sheet")
    parts = [[row.key for row in spark.read.parquet(str(part)).collect()] for part in sorted(Path(scratch, "sheet").glob("part-*"))]
    written = [key for part in parts for key in part]
    assert written == [*range(0, 20_000, 50), *[None] * 19_600]
    assert max(map(len, parts)) < 5_000


def test_request_list_of_several_files_is_sorted(spark, scratch, many_files):
    isins = spark.range(30_000).select(F.concat(F.lit("X"), F.repeat(F.lit("9"), (F.col("id") / 10_000).cast("int")), "id").alias("isin"))
    found = [row.isin for row in securities.write_request_list(isins, f"{scratch}/list").collect()]
    assert len(list(Path(scratch, "list").glob("part-*"))) > 1
    assert found == sorted(found) and len(found) == 30_000
