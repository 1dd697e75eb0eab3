"""XML round trips: the large-exposure submission and statistical messages."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import functions as F

from vigilo.plans import credit, payment_review, submission
from vigilo.sources import messages


def test_submission_round_trip_keeps_totals_and_finds_length_faults(spark, scratch):
    # Made-up borrowers for the test: one with a ten-digit number, one without
    # trading positions, one with a long name and a half-way amount.
    positions = spark.createDataFrame(
        [("12345678", "1234", "Short name", 1500.5, 100, 100, None, None),
         ("1234567890", "1234", "A name much longer than twenty characters", 2500.5, None, None, 7, 7),
         ("42.0", None, None, None, None, None, None, None)],
        "POS040 string, POS050 string, POS051 string, POS100 double, POS111 long, POS112 long, "
        "POS113 long, POS114 long")
    comparison, faults = submission.large_exposure_submission_of(positions, "2025-12-31", "00000001",
                                                                  f"{scratch}/sub")
    rows = {r["item"]: r for r in comparison.collect()}
    assert rows["POS100"]["expected"] == Decimal("4000.00")
    assert all(r["match"] for r in rows.values())
    assert rows["POS110"]["found"] == rows["POS100"]["found"]
    assert rows["POS111"]["found"] == Decimal("100.00") and rows["POS113"]["found"] == Decimal("7.00")
    found = {(r["POS040"], r["field"]) for r in faults.collect()}
    assert found == {("1234567890", "POS040")}
    back = submission.read_submission(spark, f"{scratch}/sub/document").orderBy("POS040").collect()
    assert [r["POS040"] for r in back] == ["00000042", "12345678", "1234567890"]
    assert back[0]["POS050"] == "" and back[0]["POS051"] is None
    assert len(back[2]["POS051"]) == 20


def test_submission_is_one_document(spark, scratch):
    # A made-up bank, contact and borrowers.
    party = submission.Party(name="Bänk & Co", city="Köln", first_name="Kim", phone="0123", email="kim@bank.example")
    positions = spark.createDataFrame([(str(n), str(n % 7), f"Näme <{n}>", float(n), n) for n in range(500)],
                                      "POS040 string, POS050 string, POS051 string, POS100 double, POS111 long").repartition(6)
    comparison, _ = submission.large_exposure_submission_of(positions, "2025-12-31", "00000001", f"{scratch}/sub", party)
    assert comparison.where("match").count() == 8
    (written,) = [path for path in Path(scratch, "sub", "document").iterdir() if path.name[0] not in "._"]
    root = ElementTree.parse(written).getroot()
    own, parties = "{http://www.bundesbank.de/xmw/2019-03-31}", "{http://www.bundesbank.de/xmw/2010-12-31}"
    assert [child.tag for child in root] == [f"{parties}ABSENDER", f"{parties}ERSTELLER", f"{own}MELDUNG-MIO"]
    reporter, *records, last = root[2]
    assert reporter.tag == f"{parties}MELDER" and reporter.findtext(f"{parties}NAME") == "Bänk & Co"
    assert {record.tag for record in records} == {f"{own}BA"} and len(records) == 500
    keys = [(record.findtext(f"{own}POS050"), record.findtext(f"{own}POS040")) for record in records]
    assert keys == sorted(keys) and records[0].findtext(f"{own}POS051").strip() == "Näme <0>"
    assert last.tag == f"{own}BAS" and last.findtext(f"{own}POS074") == "kim@bank.example"
    assert last.find(f"{own}POS100").get("wert") == str(sum(range(500)))


def test_payment_review_and_breached_rules(spark, scratch):
    # Made-up observations for the test.
    obs = spark.createDataFrame(
        [("4a.21", "W0", "3", "1.50", None), ("4a.21", "W0", "2", "2.25", None), ("9.41219.mcc", "W0", "1", "1", "ZZZZ"),
         ("9.41219.mcc", "W0", "1", "1", "5411"), ("4a.21", "XX", "1", "1", None), ("4a.21", " es ", "1", "1", None)],
        "PSTN string, AREA string, NMBR string, VL string, MCC string")
    messages.write_observations(obs, f"{scratch}/msg")
    back = messages.read_observations(spark, f"{scratch}/msg", payment_review.SUBMISSION_ATTRIBUTES)
    review = {(r["finding"], r["key"]): r for r in payment_review.payment_output_review_of(back).collect()}
    assert ("area_outside_list", "XX") in review and ("area_outside_list", "ES") not in review
    assert ("merchant_code_outside_list", "ZZZZ") in review
    assert ("merchant_code_outside_list", "5411") not in review
    assert review[("position_total", "4a.21")]["count"] == 5
    assert review[("position_total", "4a.21")]["value"] == Decimal("3.75")
    feedback = spark.createDataFrame([("R1",), ("R2",), ("R1",), ("",), (None,)], "VLDTN_ID string")
    rules = payment_review.breached_rules_of(feedback).collect()
    assert sorted(r["rule_id"] for r in rules if r["kind"] == "rule") == ["R1", "R2"]
    assert [r["rules_breached"] for r in rules if r["kind"] == "count"] == [2]


def test_credit_monthly_reconciliation_counts_and_tolerance(spark):
    # Made-up observations and source sheets for the test: a blank counterparty,
    # a repeated instrument, malformed and not-applicable amounts.
    obs = spark.createDataFrame(
        [("f1", "T1M:BBK_RIAD_ENTTY_C", 1, "C1", None, None, None),
         ("f1", "T1M:BBK_RIAD_ENTTY_C", 2, " ", None, None, None),
         ("f2", "T1M:BBK_ANCRDT_INSTRMNT_C", 1, None, "I1", None, None),
         ("f2", "T1M:BBK_ANCRDT_INSTRMNT_C", 2, None, "I1", None, None),
         ("f2", "T1M:BBK_ANCRDT_FNNCL_C", 3, None, "I1", "10.005", "NOT_APPL"),
         ("f2", "T1M:BBK_ANCRDT_FNNCL_C", 4, None, "I2", "abc", "2"),
         ("f2", "T1M:BBK_ANCRDT_ENTTY_INSTRMNT_C", 5, "C1", "I1", None, None),
         ("f3", "T2M:BBK_ANCRDT_ENTTY_DFLT_C", 1, "C1", None, None, None),
         ("f9", "T1M:BBK_RIAD_ENTTY_C", 1, "C7", None, None, None)],
        "file_name string, dataset_type string, obs_no long, cp_id string, instrmnt_id string, "
        "otstndng_nmnl_amnt string, accrd_intrst string")
    obs = obs.withColumn("report_dt", F.when(F.col("file_name") == "f9", F.lit("2025-11-30"))
                         .otherwise(F.lit("2025-12-31")).cast("date"))
    sheet = "ID string, OTSTNDNG_NMNL_AMNT string, ACCRD_INTRST string"
    sheets = {
        "entity": spark.createDataFrame([("C1", None, None), ("C2", None, None)], sheet),
        "instrument": spark.createDataFrame([("I1", None, None)], sheet),
        "financial": spark.createDataFrame([("I1", "10", "n/a"), ("I2", None, "2.02")], sheet),
        "entity_instrument": spark.createDataFrame([("I1", None, None)], sheet),
        "entity_default": spark.createDataFrame([], sheet),
    }
    rows = {r["control"]: r for r in credit.credit_monthly_reconciliation_of(obs, sheets, "2025-12-31").collect()}
    assert (rows[1]["submitted"], rows[1]["source"], rows[1]["match"]) == (Decimal("1.00"), Decimal("2.00"), False)
    assert rows[2]["submitted"] == Decimal("1.00") and rows[2]["match"]
    assert rows[3]["submitted"] == Decimal("2.00") and rows[3]["match"]
    assert rows[4]["submitted"] == Decimal("10.01") and rows[4]["source"] == Decimal("10.00") and rows[4]["match"]
    assert rows[5]["difference"] == Decimal("-0.02") and not rows[5]["match"]
    assert rows[6]["match"] and not rows[7]["match"] and rows[7]["source"] == Decimal("0.00")
