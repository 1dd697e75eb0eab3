"""The check engine and the rule suites built on it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from vigilo.operators import checks as C
from vigilo.plans import payment_records, payments, securities


def _frame(spark):
    # Made-up rows for the test: two segments with data, one declared segment without.
    rows = [(1, "a", 5, "x"), (1, "b", None, "x"), (1, "b", 7, None), (2, "c", 1, "y")]
    return spark.createDataFrame(rows, "seg int, key string, amount int, tag string")


def _checks():
    out = [
        C.row_count("1.rows", "rows", segment=1),
        C.distinct_count("1.keys", "keys", F.col("key"), segment=1),
        C.all_rows("1.amount_set", "amount not null", F.col("amount").isNotNull(), segment=1),
        C.total("1.sum", "sum", F.col("amount"), segment=1),
        C.row_count("2.rows", "rows", segment=2),
        C.any_row("2.tag_y", "some tag y", F.col("tag") == "y", segment=2),
        C.row_count("3.rows", "rows", segment=3),
        C.all_rows("3.pass_empty", "passes when empty", F.lit(False), segment=3),
        C.all_rows("3.fail_empty", "fails when empty", F.lit(True), on_empty="fail", segment=3),
        C.total("3.sum", "sum", F.col("amount"), segment=3),
    ]
    return out


def test_segmented_suite_evaluates_every_check_including_empty_segments(spark):
    res = {r["check_id"]: r for r in C.run_suite(_frame(spark), _checks(), "t", segment="seg").collect()}
    assert len(res) == 10
    assert res["1.rows"]["value"] == Decimal("3.00")
    assert res["1.keys"]["value"] == Decimal("2.00")
    assert (res["1.amount_set"]["passed"], res["1.amount_set"]["violations"]) == (False, 1)
    assert res["1.sum"]["value"] == Decimal("12.00")
    assert res["2.rows"]["value"] == Decimal("1.00") and res["2.tag_y"]["passed"] is True
    assert res["3.rows"]["value"] == Decimal("0.00")
    assert res["3.pass_empty"]["passed"] is True and res["3.fail_empty"]["passed"] is False
    assert res["3.sum"]["value"] is None
    assert [r["ordinal"] for r in sorted(res.values(), key=lambda r: r["ordinal"])] == list(range(1, 11))


def test_segments_named_by_text_with_quotes(spark):
    # Made-up rows for the test: text segment values, one with a quote and a backslash.
    odd = "o'neil\\x"
    rows = [("plain", 1), (odd, 2), (odd, None)]
    df = spark.createDataFrame(rows, "seg string, amount int")
    checks = [C.row_count("plain.rows", "rows", segment="plain"),
              C.row_count("odd.rows", "rows", segment=odd),
              C.all_rows("odd.amount_set", "amount set", F.col("amount").isNotNull(), segment=odd),
              C.row_count("none.rows", "rows", segment="none")]
    res = {r["check_id"]: r for r in C.run_suite(df, checks, "t", segment="seg").collect()}
    assert res["plain.rows"]["value"] == Decimal("1.00") and res["odd.rows"]["value"] == Decimal("2.00")
    assert (res["odd.amount_set"]["passed"], res["odd.amount_set"]["violations"]) == (False, 1)
    assert res["none.rows"]["value"] == Decimal("0.00")
    assert res["odd.amount_set"]["label"] == "amount set" and res["odd.amount_set"]["kind"] == "check"
    assert {r["suite"] for r in res.values()} == {"t"}


def test_unsegmented_suite_by_group(spark):
    checks = [C.row_count("rows", "rows"), C.counts_match("match", "x = tag x", F.col("tag") == "x",
                                                           F.col("key") == "a")]
    res = C.run_suite(_frame(spark), checks, "t", by=["seg"]).collect()
    got = {(r["seg"], r["check_id"]): (r["passed"], r["value"]) for r in res}
    assert got[(1, "rows")] == (None, Decimal("3.00"))
    assert got[(1, "match")][0] is False and got[(2, "match")][0] is True


def test_suite_sizes_follow_the_catalogues(spark, sf0001):
    sizes = {job.__name__: job(spark, sf0001).count() for job in (
        payments.payment_accounts_suite, payments.payment_cards_suite, payments.payment_transactions_suite,
        payments.payment_fraud_suite, payments.payment_merchant_suite)}
    assert sizes == {"payment_accounts_suite": 8, "payment_cards_suite": 20, "payment_transactions_suite": 78,
                     "payment_fraud_suite": 327, "payment_merchant_suite": 28}
    records = spark.read.parquet(f"{sf0001}/slot_records.parquet")
    assert securities.securities_suite_of(records, securities.defaults.REPORT_DT,
                                          securities.defaults.SNAPSHOT_DT).count() == 80
    assert len(payment_records.catalogue()) == 278


def test_payment_records_suite_on_made_up_records(spark, scratch):
    # Made-up records for the test: one valid 5876002 row, one with a short
    # key and a junk amount, and nothing of the other 24 types.
    slots = ", ".join(f"slot{i} string" for i in range(1, 26))
    schema = f"record_type string, ndg string, rapp string, {slots}, report_dt date, snapshot_dt date"
    day, snap = securities.defaults.REPORT_DT, securities.defaults.SNAPSHOT_DT
    empty = (None,) * 24
    rows = [("5876002", "1" * 16, "2" * 16, "000000000001250X", *empty, day, snap),
            ("5876002", "1" * 15, "2" * 16, "ABC", *empty, day, snap)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    res = payment_records.payment_records_suite_of(records, day, snap)
    got = {r["check_id"]: r for r in res.collect()}
    assert len(got) == 278
    assert got["5876002.01.rows"]["value"] == Decimal("2.00")
    assert got["5876002.02.len_ndg"]["passed"] is False and got["5876002.02.len_ndg"]["violations"] == 1
    assert got["5876002.03.len_rapp"]["passed"] is True
    assert got["5876002.04.money_slot1"]["value"] == Decimal("12.50")
    assert got["5855001.01.rows"]["value"] == Decimal("0.00")
    assert got["5855001.03.len_ndg"]["passed"] is False


def test_segmented_suite_counts_distinct_values_apart(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 1, 6), ("a", 2, None), ("b", None, 7)], "kind string, account int, amount int")
    suite = [C.distinct_count("accounts", "accounts", F.col("account"), segment=s) for s in ("a", "b")]
    suite += [C.row_count("rows", "rows", segment=s) for s in ("a", "b", "c")]
    results = C.run_suite(rows, suite, "made up", segment="kind").orderBy("ordinal").collect()
    assert [int(r.value) for r in results] == [2, 0, 3, 1, 0]
