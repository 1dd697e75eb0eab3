"""Message files: what is written comes back unchanged, and broken files are reported."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vigilo.plans import credit
from vigilo.sources import files, messages

COLUMNS = "file_name string, dataset_type string, obs_no long, A string, B string"


def test_messages_come_back_unchanged(spark, scratch):
    # Made-up values full of what XML has to escape.
    odd = [" x ", "a\n\tb\r", "<&>\"'", "é \U0001F600", "", None, "]]>", "/>", "&amp;#10;", "> /"]
    rows = [(f"m {n % 3}+%20é.xml", ("T:A", "T:<B>", None)[n // 9 % 3], 10 * n, odd[n % 10], odd[n * 7 % 10]) for n in range(90)]
    sent = spark.createDataFrame(rows, COLUMNS).repartition(5)
    messages.write_messages(sent, f"{scratch}/sent", ["A", "B"])
    assert sorted(p.name for p in Path(scratch, "sent").iterdir() if p.name[0] not in "._") == ["m 0+%20é.xml", "m 1+%20é.xml", "m 2+%20é.xml"]
    found, unreadable = messages.read_messages(spark, f"{scratch}/sent", ["A", "B"])
    assert unreadable.count() == 0
    expected = [(name, *row[1:2], at, *row[3:]) for name in {row[0] for row in rows}
                for at, row in enumerate(sorted((row for row in rows if row[0] == name), key=lambda row: row[2]))]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    # Cut into blocks of a few hundred bytes, the files still give the same.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert sorted(map(str, map(tuple, messages.read_messages(spark, f"{scratch}/sent", ["A", "B"])[0].collect()))) == sorted(map(str, expected))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_many_files_are_listed_together(spark, scratch, monkeypatch):
    # Made-up messages of one observation each.
    looked_up, find = [], files._fs
    monkeypatch.setattr(files, "_fs", lambda *given: looked_up.append(given) or find(*given))
    sent = spark.createDataFrame([(f"m{n}.xml", "T", 0, str(n), None) for n in range(40)], COLUMNS)
    messages.write_messages(sent, f"{scratch}/sent", ["A"])
    found, unreadable = messages.read_messages(spark, f"{scratch}/sent", ["A"])
    assert {(row.file_name, row.A) for row in found.collect()} == {(f"m{n}.xml", str(n)) for n in range(40)}
    assert unreadable.count() == 0 and len(looked_up) < 5


def test_characters_that_xml_cannot_hold_are_dropped(spark, scratch):
    messages.write_messages(spark.createDataFrame([("m", "T", 0, "a\x00\x0b\x1fb￾", "c")], COLUMNS), f"{scratch}/sent", ["A", "B"])
    assert messages.read_messages(spark, f"{scratch}/sent", ["A"])[0].first().A == "ab"


@pytest.mark.parametrize(("content", "reason"), [
    # Files broken on purpose for this test.
    ("", "empty"), ("<R><DataSet type='a'><Obs A='1'/><Obs A='", "cut off"), ("<R><DataSet type='a'><Obs A='1'/>", "not closed"),
    ("<R><DataSet><Obs A='1' A='2'/></DataSet></R>", "malformed"), ("no markup", "malformed"),
    ("<?xml version='1.0' encoding='UTF-16'?><R/>", "encoding is UTF-16"),
])
def test_unreadable_files_are_reported(spark, scratch, content, reason):
    folder = Path(scratch) / "received"
    folder.mkdir()
    (folder / "bad.xml").write_text(content)
    (folder / "good.xml").write_text('﻿<R>\n<x:DataSet y:type="T">\n<!-- note -->\n<Obs A="1 > 0"></Obs></x:DataSet><Obs/></R>\n')
    found, unreadable = messages.read_messages(spark, str(folder), ["A"])
    assert [tuple(row) for row in found.orderBy("obs_no").collect()] == [("good.xml", "T", 0, "1 > 0"), ("good.xml", None, 1, None)]
    ((name, why),) = unreadable.collect()
    assert name == "bad.xml" and reason in why


def test_controls_run_on_message_files(spark, sf0001, scratch):
    obs = spark.read.parquet(f"{sf0001}/credit_obs.parquet").where("report_dt = '2025-12-31'")
    named = obs.select("file_name", "dataset_type", "obs_no", *[F.col(name).alias(name.upper()) for name in credit.OBS_ATTRIBUTES])
    messages.write_messages(named, f"{scratch}/sent", [name.upper() for name in credit.OBS_ATTRIBUTES])
    found = credit.import_messages(spark, f"{scratch}/sent", f"{scratch}/out")
    assert sorted(credit.controls_of(found).collect()) == sorted(credit.controls_of(obs).collect())
    assert spark.read.parquet(f"{scratch}/out/unreadable").count() == 0
