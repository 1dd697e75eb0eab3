"""Streaming jobs: resume without double counting; merges are order-free and idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vigilo.plans import credit
from vigilo.streaming import credit_controls, snapshots

D1 = dt.date(2025, 1, 31)
D2 = dt.date(2025, 2, 28)


def _obs(spark, rows):
    return spark.createDataFrame(rows, credit_controls.OBS_SCHEMA)


def _land(df, path, unit):
    df.withColumn("unit", F.lit(unit)).write.mode("append").partitionBy("unit").parquet(path)


def test_credit_stream_resumes_without_double_counting(spark, scratch):
    # Made-up observations for the test: two message files per month, one
    # instrument repeated across files, one malformed and one NOT_APPL amount.
    fnncl, instr, riad = "T1M:BBK_ANCRDT_FNNCL_C", "T1M:BBK_ANCRDT_INSTRMNT_C", "T1M:BBK_RIAD_ENTTY_C"
    file_a = [("a.xml", instr, 0, None, "I1", None, None, D1), ("a.xml", fnncl, 1, None, "I1", "10.50", "NOT_APPL", D1),
              ("a.xml", riad, 2, "C1", None, None, None, D1), ("a.xml", riad, 3, " ", None, None, None, D1)]
    file_b = [("b.xml", instr, 0, None, "I1", None, None, D1), ("b.xml", instr, 1, None, "I2", None, None, D1),
              ("b.xml", fnncl, 2, None, None, "1,5O", "2.25", D1)]
    file_c = [("c.xml", instr, 0, None, "I1", None, None, D2), ("c.xml", fnncl, 1, None, "", "7", None, D2)]
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(_obs(spark, file_a), landing, "a")
    credit_controls.run_until_caught_up(spark, landing, state, files_per_batch=1)
    _land(_obs(spark, file_b), landing, "b")
    _land(_obs(spark, file_c), landing, "c")
    first = credit_controls.run_until_caught_up(spark, landing, state, files_per_batch=1)
    again = credit_controls.run_until_caught_up(spark, landing, state, files_per_batch=1)
    whole = credit.controls_of(_obs(spark, file_a + file_b + file_c), ["report_dt"])
    key = ["report_dt", "control"]
    got = sorted(tuple(r) for r in first.orderBy(key).collect())
    assert got == sorted(tuple(r) for r in whole.collect())
    assert got == sorted(tuple(r) for r in again.collect())
    by = {(r[0], r[1]): (r[2], r[3]) for r in got}
    assert by[(D1, 2)] == (Decimal("2.00"), 0)
    assert by[(D1, 1)] == (Decimal("1.00"), 0)
    assert by[(D1, 4)] == (Decimal("10.50"), 1)
    assert by[(D1, 5)] == (Decimal("2.25"), 0)
    assert by[(D2, 3)] == (Decimal("0.00"), 0)


def test_credit_stream_rounds_after_the_last_batch(spark, scratch):
    # Made-up amounts below half a cent: only their sum rounds up to a cent.
    landing = f"{scratch}/landing"
    files = [[(f"{n}.xml", "T1M:BBK_ANCRDT_FNNCL_C", 0, None, "I1", "0.004", None, D1)] for n in range(3)]
    for n, rows in enumerate(files):
        _land(_obs(spark, rows), landing, str(n))
    streamed = credit_controls.run_until_caught_up(spark, landing, f"{scratch}/state", files_per_batch=1)
    whole = credit.controls_of(_obs(spark, sum(files, [])), ["report_dt"])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect()))
    assert streamed.where("control = 4").first()["value"] == Decimal("0.01")


def _figures(spark, rows):
    schema = ("entidad string, periodo string, cuadro string, epigrafe bigint, geo string, pais_terminal string, "
              "desglose_regimen string, instrumento_pago string, mcc string, num_operaciones bigint, "
              "importe decimal(38,2), report_dt date, snapshot_dt date")
    return spark.createDataFrame(rows, schema)


def test_snapshot_merge_is_order_free_and_idempotent(spark, scratch):
    s1, s2 = dt.date(2025, 2, 10), dt.date(2025, 3, 12)
    cell = ("0999", "202501", "4a", 21, None, None, "VISA", "TARJETAS", None)
    other = ("0999", "202501", "4a", 22, "ES", None, "VISA", "TARJETAS", None)
    first = _figures(spark, [(*cell, 1, Decimal("1.00"), D1, s1), (*cell, 2, Decimal("2.00"), D1, s1),
                             (*other, 5, Decimal("5.00"), D1, s1)])
    late = _figures(spark, [(*cell, 7, Decimal("7.00"), D1, s2)])
    tables = []
    for order in ([first, late], [late, first], [first, late, first, late]):
        table = snapshots.CurrentTable(spark, f"{scratch}/t{len(tables)}")
        for delivery in order:
            table.merge(delivery)
        tables.append(sorted(tuple(r) for r in table.read().collect()))
    assert tables[0] == tables[1] == tables[2]
    rows = {r[3]: r for r in tables[0]}
    assert rows[21][-3:] == (s2, 7, Decimal("7.00"))
    assert rows[22][-3:] == (s1, 5, Decimal("5.00"))
    assert rows[22][4] == "ES" and rows[21][4] is None


def test_snapshot_stream_matches_batch_merge(spark, scratch):
    s1, s2 = dt.date(2025, 2, 10), dt.date(2025, 3, 12)
    cell = ("0999", "202501", "1", 102, None, None, "OTROS", "TARJETAS", None)
    rows = [(*cell, 1, Decimal("1.00"), D1, s1), (*cell, 3, Decimal("3.00"), D1, s2)]
    figures = _figures(spark, rows)
    landing = f"{scratch}/landing"
    _land(figures.where(F.col("snapshot_dt") == s2), landing, "late")
    snapshots.start(spark, landing, f"{scratch}/current", figures.schema).awaitTermination()
    _land(figures.where(F.col("snapshot_dt") == s1), landing, "early")
    snapshots.start(spark, landing, f"{scratch}/current", figures.schema).awaitTermination()
    got = snapshots.CurrentTable(spark, f"{scratch}/current").read().collect()
    assert [tuple(r)[-3:] for r in got] == [(s2, 3, Decimal("3.00"))]


def test_split_and_repeated_deliveries_count_once(spark, scratch):
    # Made-up figures: one snapshot of two rows, first split over two runs, then delivered again together with another month.
    s1 = dt.date(2025, 2, 10)
    cell = ("0999", "202501", "1", 102, None, None, "OTROS", "TARJETAS", None)
    one, two = (_figures(spark, [(*cell, n, Decimal(n), D1, s1)]) for n in (1, 2))
    other = _figures(spark, [(*cell, 9, Decimal(9), D2, s1)])
    landing, path = f"{scratch}/landing", f"{scratch}/current"
    for wave in ([(one, "a")], [(two, "a"), (one.union(two), "b"), (one.union(two), "c")], [(other, "d")]):
        for rows, delivery in wave:
            _land(rows, landing, delivery)
        snapshots.start(spark, landing, path, one.schema).awaitTermination()
    table = snapshots.CurrentTable(spark, path)
    assert {r.report_dt: r.num_operaciones for r in table.read().collect()} == {D1: 3, D2: 9}
    # The last run delivered one month and wrote no other.
    written = spark.read.parquet(f"{path}/v={table.version()}")
    assert [r.report_dt for r in written.select("report_dt").distinct().collect()] == [D2]
