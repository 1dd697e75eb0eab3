"""The generic relational operators against plain-Python statements of the
same results, on small frames with nulls, repeats and blanks."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vigilo.operators import relational as R


@pytest.fixture(scope="module")
def parties(spark):
    # Made-up counterparties: a repeated row, a null name and a tie.
    rows = [("1", "Alpha", "EQ", 10.0), ("1", "Alpha", "EQ", 10.0), ("1", "ALPHA", "IR", -30.0),
            ("2", None, "EQ", 5.0), ("2", "Beta", "IR", 1.0), ("2", "Bet", "IR", 2.0),
            ("3", None, "FX", 7.0), (None, "Nobody", "EQ", 1.0)]
    return spark.createDataFrame(rows, "id string, name string, kind string, value double")


def test_column_range_and_shape(spark, parties):
    assert R.column_range(parties, "name", "kind").columns == ["name", "kind"]
    assert R.column_range(parties, "kind").columns == ["kind", "value"]
    with pytest.raises(KeyError):
        R.column_range(parties, "nope")
    shaped = R.shape_columns(parties, {"value": 3, "id": "id", "id_copy": 0})
    assert shaped.columns == ["value", "id", "id_copy"]
    assert all(r["id"] == r["id_copy"] for r in shaped.collect())


def test_drop_empty_amounts_keeps_text(spark):
    df = spark.createDataFrame([("a", "0"), ("b", None), ("c", "n/a"), ("d", "0.00"), ("e", "12")], "k string, v string")
    assert sorted(r["k"] for r in R.drop_empty_amounts(df, "v").collect()) == ["c", "e"]


def test_split_period_puts_nulls_in_others(spark):
    df = spark.createDataFrame([("31.12.2025",), ("30.11.2025",), (None,)], "d string")
    inside, others = R.split_period(df, "d", "31.12.2025")
    assert inside.count() == 1 and others.count() == 2


def test_filters(spark):
    df = spark.createDataFrame([("a", Decimal("0.49")), ("b", Decimal("0.50")), ("c", Decimal("-1.00"))],
                               "k string, v decimal(38,2)")
    assert sorted(r["k"] for r in R.threshold_filter(df, "v", "<", "0.50").collect()) == ["a", "c"]
    codes = spark.createDataFrame([(" 41.mcc",), ("4a.21",), ("9.x.mcc",), (None,)], "p string")
    assert R.code_filter(codes, "p", [".mcc"], "contains").count() == 2
    assert R.code_filter(codes, "p", ["41"], "prefix").count() == 1
    assert R.code_filter(codes, "p", ["4a.21", "zz"], "list").count() == 1


def test_merge_aliases(spark, parties):
    out = R.merge_aliases(parties, "id", {"2": "1"}, "name", {"1": "Alpha AG"})
    assert {r["id"] for r in out.collect()} == {"1", "3", None}
    assert {r["name"] for r in out.where(F.col("id") == "1").collect()} == {"Alpha AG"}


def test_canonical_name_most_frequent_then_smallest(spark, parties):
    got = {r["id"]: r["name"] for r in R.canonical_name(parties, "id", "name").collect()}
    counts = Counter((r["id"], r["name"]) for r in parties.collect() if r["name"] is not None)
    want = {}
    for (k, n), c in counts.items():
        if k not in want or (-c, n) < (-counts[(k, want[k])], want[k]):
            want[k] = n
    assert got == want and got["2"] == "Bet"


def test_pivot_and_net_nonnegative(spark, parties):
    pivot = {r["id"]: (r["eq"], r["ir"]) for r in R.pivot_sum(parties, ["id"], "kind", ["EQ", "IR"], "value",
                                                                 ["eq", "ir"]).collect()}
    assert pivot["1"] == (20.0, -30.0) and pivot["3"] == (0, 0)
    kept = R.keep_net_nonnegative(parties, "id", "kind", ["EQ", "IR"], "value")
    assert {r["id"] for r in kept.collect()} == {"2"}


def test_joins(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a", 5), ("a", 5), ("c", 1)], "k string, n int")
    enriched = sorted((r["k"] or "", r["n"]) for r in R.enrich(left, right.distinct(), "k").collect())
    assert enriched == [("", 0), ("a", 5), ("b", 0)]
    assert sorted(r["key"] for r in R.missing_keys(left, right, "k").collect()) == ["b"]
    assert R.restrict_to_keys(left, right.select("k"), "k").count() == 1
    aligned = {r["k"]: (r["x"], r["y"]) for r in R.align_by_key(
        left.withColumn("x", F.lit(1)), right.distinct().withColumnRenamed("n", "y"), ["k"], "x", "y").collect()}
    assert aligned["b"] == (1, 0) and aligned["c"] == (0, 1) and aligned["a"] == (1, 5)
    looked = {r["k"]: r["n"] for r in R.lookup(left.where(F.col("k").isNotNull()), right.distinct(), "k", "n",
                                              F.lit(-1)).collect()}
    assert looked == {"a": 5, "b": -1}


def test_expand_groups(spark):
    edges = spark.createDataFrame([("P", "P"), ("P", "x"), ("P", "y"), ("Q", "z"), ("Q", "z"), ("R", "w")],
                                  "parent string, member string")
    seeds = spark.createDataFrame([("y",), ("z",)], "id string")
    got = {(r["parent"], r["party_id"], r["is_parent"]) for r in R.expand_groups(seeds, edges).collect()}
    assert got == {("P", "P", True), ("P", "x", False), ("P", "y", False), ("Q", "Q", True), ("Q", "z", False)}


def test_combine_scalars_keeps_null(spark):
    a = spark.createDataFrame([(3,)], "a int")
    b = spark.createDataFrame([], "b int")
    row = R.combine_scalars(a, b).withColumn("s", F.col("a") + F.col("b")).collect()[0]
    assert row["a"] == 3 and row["b"] is None and row["s"] is None


def test_translate_labels(spark):
    df = spark.createDataFrame([("Titolo",), ("",), (None,), ("Other",)], "label string")
    glossary = spark.createDataFrame([("Titolo", "Security")], "source string, target string")
    got = sorted(r["label"] for r in R.translate_labels(df, "label", glossary).collect())
    assert got == ["", "", "Other", "Security"]


def test_totals_and_extremes(spark):
    df = spark.createDataFrame([("a", 1, 2), ("b", None, 3)], "id string, x int, y int")
    rows = R.append_total(df, ["x", "y"], "id").collect()
    assert rows[-1]["id"] == "TOTAL" and (rows[-1]["x"], rows[-1]["y"]) == (1, 5)
    ext = R.extremes(df, F.length("id")).collect()[0]
    assert (ext["min"], ext["max"]) == (1, 1)
    summed = {r["id"]: r["y"] for r in R.sum_by(df.unionByName(df), ["id"], ["y"]).collect()}
    assert summed == {"a": 4, "b": 6}


def test_lenient_sum(spark):
    df = spark.createDataFrame([("1.5",), ("NOT_APPL",), ("abc",), (None,), (" 2 ",)], "v string")
    total, rejected = R.lenient_sum("v")
    row = df.agg(total.alias("t"), rejected.alias("r")).collect()[0]
    assert row["t"] == Decimal("3.5") and row["r"] == 1
    empty = df.where(F.lit(False)).agg(total.alias("t")).collect()[0]
    assert empty["t"] == 0


def test_keep_last_first_and_number_rows(spark):
    df = spark.createDataFrame([("f", "010", 1, "a"), ("f", "010", 2, "b"), ("f", "020", 3, "c"), ("g", "010", 1, "d")],
                               "form string, line string, seq int, v string")
    last = {(r["form"], r["line"]): r["v"] for r in R.keep_last(df, ["form", "line"], "seq").collect()}
    first = {(r["form"], r["line"]): r["v"] for r in R.keep_first(df, ["form", "line"], "seq").collect()}
    assert last[("f", "010")] == "b" and first[("f", "010")] == "a" and len(last) == 3
    numbered = {r["v"]: r["n"] for r in R.number_rows(df, ["form"], ["seq"]).collect()}
    assert numbered == {"a": 1, "b": 2, "c": 3, "d": 1}
    assert [r["seq"] for r in R.ordered(df, ["seq"]).collect()][0] == 1


def test_set_operations(spark):
    a = spark.createDataFrame([("t", "x"), ("t", "x"), ("t", "y"), ("u", None)], "g string, key string")
    b = spark.createDataFrame([("t", "y"), ("t", "z")], "g string, key string")
    cmp = {r["g"]: r for r in R.compare_sets(a, b, "key", ["g"]).collect()}
    assert (cmp["t"]["left_keys"], cmp["t"]["right_keys"], cmp["t"]["missing"], cmp["t"]["extra"]) == (2, 2, 1, 1)
    assert not cmp["t"]["equal"]
    assert sorted(r["key"] for r in R.subtract_keys(a.select("key").where("key is not null"), b).collect()) == ["x", "x"]
    assert [r["key"] for r in R.common_keys(a, b).collect()] == ["y"]
    keys = R.distinct_keys([(a, "key"), (b, F.upper("key"))])
    assert sorted(r["key"] for r in keys.collect()) == ["Y", "Z", "x", "y"]
    stacked = R.stack({"A": a, "B": b})
    assert stacked.where(F.col("tag") == "A").count() == 4 and stacked.count() == 6
    assert R.distinct_rows(a, ["g"]).count() == 2
    edges = R.group_members(spark.createDataFrame([("P", "x"), ("P", "x"), ("P", None)], "p string, m string"),
                            "p", "m")
    assert [tuple(r) for r in edges.collect()] == [("P", "x")]


def test_reconcile_totals_and_lines(spark):
    sub = spark.createDataFrame([(10, Decimal("100.004"))], "n int, amt decimal(38,3)")
    src = spark.createDataFrame([(11, Decimal("100.000"))], "n int, amt decimal(38,3)")
    exact = {r["check"]: r["match"] for r in R.reconcile_totals(sub, src, ["n", "amt"]).collect()}
    close = {r["check"]: r["match"] for r in R.reconcile_totals(sub, src, ["n", "amt"], abs_tol=0.01).collect()}
    assert exact == {"n": False, "amt": False} and close == {"n": False, "amt": True}
    s = spark.createDataFrame([("F", "010", 1, 5), ("F", "010", 2, 7), ("F", "020", 1, 3)],
                              "form string, line string, seq int, v int")
    t = spark.createDataFrame([("F", "010", 1, 7), ("F", "030", 1, 4)], "form string, line string, seq int, v int")
    lines = {r["line"]: (r["submitted"], r["source"], r["match"])
             for r in R.reconcile_lines(s, t, ["form", "line"], "v", order="seq").collect()}
    assert lines == {"010": (7, 7, True), "020": (3, 0, False), "030": (0, 4, False)}
