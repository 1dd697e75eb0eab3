"""Result files are complete, in order and carry their header."""

from __future__ import annotations

from pathlib import Path

from vigilo.plans import ledger, payments, securities
from vigilo.sources.files import stage_once


def csv_lines(folder: Path) -> list[str]:
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("part-*.csv"))]
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *[line for part in parts for line in part[1:]]]


def test_broken_copy_is_not_taken_for_the_snapshot(spark, tmp_path):
    rows = spark.range(10).selectExpr("id", "id * 2 AS twice")
    # A copy whose writing broke off: files without the marker of success.
    rows.limit(3).write.parquet(f"{tmp_path}/staged/copy-broken")
    (tmp_path / "staged/copy-broken/_SUCCESS").unlink()
    assert stage_once(rows, ["id"], f"{tmp_path}/staged").count() == 10
    assert stage_once(rows.limit(1), ["id"], f"{tmp_path}/staged").count() == 10


def test_payment_accounts_are_written_in_entry_order(spark, sf0001, tmp_path):
    result = payments.payment_accounts_suite(spark, sf0001, out_dir=str(tmp_path))
    lines = csv_lines(tmp_path / "results")
    assert lines[0] == "entry,verdict,figure"
    assert [int(line.split(",")[0]) for line in lines[1:]] == [row.entry for row in result.collect()] == sorted(
        row.entry for row in result.collect())


def test_report_lines_are_written(spark, sf0001, tmp_path):
    result = securities.securities_line_items(spark, sf0001, out_dir=str(tmp_path))
    lines = csv_lines(tmp_path / "lines")
    assert lines[0].split(",") == result.columns
    assert len(lines) == 9


def test_every_row_check_has_a_row(spark, sf0001):
    assert ledger.ledger_row_checks(spark, sf0001).count() == 8
