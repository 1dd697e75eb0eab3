"""Payment-records suite: 278 entries over the 25 payment record types.

The payment records share the positional layout of the securities records
(``record_type``, ``ndg``, ``rapp`` and ``slot1``..``slot25`` as text), so the
suite reads the same records table and keeps the rows of these types.  Each
entry is a figure (row count, distinct accounts, slot sums) or a verdict over
every row of its type; codes compare as numbers after trimming, and a verdict
fails when its type has no rows.

All 278 entries are evaluated in one aggregation grouped by record type; a
type without rows still gets its entries, evaluated on empty partials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import code_in, code_is, fixed_number
from ..functions.text import is_blank
from ..operators import checks as C
from ..session import run_dir
from ..sources import files
from ..sources.tables import read_table, snapshot_scan
from . import defaults
from .codes import COUNTRY, COUNTRY_EXT, PROVINCE
from .securities import export_name, type_number

FAIL = "fail"


class _Type:
    """Entry builder for one record type; entries are numbered in order."""

    def __init__(self, record_type: str):
        self.t = record_type
        self.entries: list[C.Check] = []

    def _id(self, name: str) -> str:
        return f"{self.t}.{len(self.entries) + 1:02d}.{name}"

    def _add(self, check: C.Check) -> "_Type":
        self.entries.append(check)
        return self

    def rows(self):
        return self._add(C.row_count(self._id("rows"), "row count", segment=self.t))

    def accounts(self):
        return self._add(C.distinct_count(self._id("accounts"), "distinct rapp", F.col("rapp"), segment=self.t))

    def length(self, key: str):
        return self._add(C.all_rows(self._id(f"len_{key}"), f"length({key}) = 16", F.length(key) == 16,
                                    on_empty=FAIL, segment=self.t))

    def eq(self, slot: str, value: int):
        return self._add(C.all_rows(self._id(f"{slot}_is_{value}"), f"{slot} = {value}", code_is(slot, value),
                                    on_empty=FAIL, segment=self.t))

    def within(self, slot: str, values, label: str, where: Column | None = None):
        return self._add(C.all_rows(self._id(f"{slot}_in_{label}"), f"{slot} in {label}", code_in(slot, values),
                                    scope=where, on_empty=FAIL, segment=self.t))

    def same(self, a: str, b: str):
        return self._add(C.all_rows(self._id(f"{a}_eq_{b}"), f"{a} = {b}", F.col(a) == F.col(b),
                                    on_empty=FAIL, segment=self.t))

    def filled(self, slot: str):
        return self._add(C.all_rows(self._id(f"{slot}_filled"), f"{slot} not blank", ~is_blank(slot),
                                    on_empty=FAIL, segment=self.t))

    def units(self, slot: str):
        return self._add(C.total(self._id(f"units_{slot}"), f"sum {slot}", fixed_number(slot, 0), segment=self.t))

    def money(self, slot: str):
        return self._add(C.total(self._id(f"money_{slot}"), f"sum {slot} / 100", fixed_number(slot, 2),
                                 segment=self.t))


def _runs(text: str) -> tuple[int, ...]:
    """Numbers and inclusive ranges: ``"1-3 7"`` is 1, 2, 3, 7."""
    ranges = [[int(end) for end in token.split("-")] for token in text.split()]
    return tuple(n for ends in ranges for n in range(ends[0], ends[-1] + 1))


def _with_keys(t: _Type, rapp_length: bool = True) -> _Type:
    t.rows().accounts().length("ndg")
    return t.length("rapp") if rapp_length else t


def _short(t: str) -> _Type:
    """Types with rows, key lengths and one money slot."""
    return _Type(t).rows().length("ndg").length("rapp").money("slot1")


def _cross_border(t: str, tail: bool = True) -> _Type:
    """Types 5875315, 5875320 and 5876309: code 145 and two country slots."""
    b = _with_keys(_Type(t)).eq("slot1", 1).within("slot2", COUNTRY, "COUNTRY").units("slot3").money("slot4")
    if tail:
        b.eq("slot5", 145)
    return b.within("slot6", COUNTRY, "COUNTRY")


def _securities_services(t: str, slot8: tuple | None) -> _Type:
    """Types 5876321, 5876317, 5876807 and 5876313."""
    b = (_with_keys(_Type(t)).eq("slot1", 1).eq("slot2", 1).within("slot3", COUNTRY, "COUNTRY")
         .units("slot4").money("slot5").within("slot6", _runs("655-659"), "655-659").eq("slot7", 377))
    if slot8 is not None:
        b.within("slot8", _runs(slot8[0]), slot8[1]).within("slot9", COUNTRY, "COUNTRY")
    else:
        b.within("slot8", COUNTRY, "COUNTRY")
    return b


def catalogue() -> list[C.Check]:
    """The 278 entries in source order."""
    types = [
        _with_keys(_Type("5855001"), rapp_length=False)
        .eq("slot1", 1).eq("slot2", 1).eq("slot3", 600).same("slot4", "slot7").units("slot9").money("slot10")
        .eq("slot11", 41).eq("slot13", 777).eq("slot14", 396).eq("slot16", 1)
        .within("slot17", _runs("1 3"), "1,3").eq("slot18", 2).within("slot4", PROVINCE, "PROVINCE")
        .within("slot5", COUNTRY, "COUNTRY").eq("slot6", 4).within("slot8", _runs("66-67 89"), "66-67,89")
        .within("slot12", _runs("396-399"), "396-399"),
        _with_keys(_Type("5856501"), rapp_length=False)
        .eq("slot1", 1).eq("slot2", 1).eq("slot3", 600).within("slot4", COUNTRY, "COUNTRY")
        .within("slot5", PROVINCE, "PROVINCE").within("slot6", _runs("66-67 89"), "66-67,89")
        .units("slot7").money("slot8").eq("slot9", 68),
        _short("5876002"), _short("5878006"), _short("5877504"),
        _with_keys(_Type("5862591"))
        .eq("slot1", 1).eq("slot2", 600).within("slot3", COUNTRY, "COUNTRY")
        .within("slot4", _runs("4-5 7-8"), "4-5,7-8").within("slot5", _runs("1-2 9"), "1-2,9").eq("slot6", 1)
        .within("slot7", PROVINCE, "PROVINCE").units("slot8").money("slot9").eq("slot10", 145).eq("slot11", 377)
        .within("slot12", COUNTRY_EXT, "COUNTRY_EXT"),
        _with_keys(_Type("5862593"))
        .eq("slot1", 1).eq("slot2", 600).within("slot3", COUNTRY, "COUNTRY").within("slot4", _runs("1-2"), "1-2")
        .within("slot5", _runs("4-5 7-8"), "4-5,7-8").within("slot6", _runs("1-2 9"), "1-2,9")
        .units("slot7").money("slot8").within("slot9", _runs("1-2"), "1-2").filled("slot10")
        .eq("slot11", 145).eq("slot12", 377)
        .within("slot13", _runs("410-420 777"), "410-420,777_where_slot16_is_2", where=code_is("slot16", 2))
        .within("slot14", COUNTRY_EXT, "COUNTRY_EXT").within("slot15", _runs("34-35 38-39"), "34-35,38-39")
        .within("slot16", _runs("0-2"), "0-2").within("slot17", _runs("0-3"), "0-3"),
        _cross_border("5875315"),
        _cross_border("5875320"),
        _with_keys(_Type("5875911"))
        .eq("slot1", 1).within("slot2", COUNTRY, "COUNTRY").units("slot3").money("slot4")
        .within("slot6", COUNTRY, "COUNTRY").within("slot6", _runs("34-35 38-39"), "34-35,38-39"),
        _with_keys(_Type("5876311"))
        .eq("slot1", 1).eq("slot1", 1).within("slot3", COUNTRY, "COUNTRY").units("slot4").money("slot5")
        .within("slot6", _runs("655-659"), "655-659").eq("slot7", 377).within("slot8", COUNTRY_EXT, "COUNTRY_EXT"),
        _with_keys(_Type("5874751"))
        .eq("slot1", 1).eq("slot2", 1).within("slot3", PROVINCE, "PROVINCE").within("slot4", COUNTRY, "COUNTRY")
        .same("slot5", "slot3").units("slot6").money("slot7").eq("slot8", 41).eq("slot9", 1),
        _with_keys(_Type("5874817"))
        .eq("slot1", 1).eq("slot2", 1).within("slot3", PROVINCE, "PROVINCE").within("slot4", COUNTRY, "COUNTRY")
        .same("slot5", "slot3").units("slot6").money("slot7").eq("slot8", 1),
        _with_keys(_Type("5874921"))
        .eq("slot1", 1).within("slot2", COUNTRY, "COUNTRY").units("slot3").money("slot4")
        .within("slot5", _runs("650-652"), "650-652").within("slot6", _runs("396-399"), "396-399").eq("slot7", 396),
        _securities_services("5876321", ("410-420", "410-420")),
        _securities_services("5876317", None),
        _with_keys(_Type("5855501"), rapp_length=False)
        .eq("slot1", 1).eq("slot2", 1).eq("slot3", 600).within("slot4", COUNTRY, "COUNTRY")
        .within("slot5", PROVINCE, "PROVINCE").within("slot6", _runs("66-67 89"), "66-67,89")
        .units("slot7").money("slot8"),
        _with_keys(_Type("5862001"))
        .eq("slot1", 1).within("slot2", PROVINCE, "PROVINCE").eq("slot3", 1).units("slot4").eq("slot5", 65)
        .eq("slot6", 1).within("slot7", _runs("302-304"), "302-304").eq("slot8", 377).eq("slot9", 2)
        .eq("slot10", 2).eq("slot11", 1),
        _with_keys(_Type("5875110")).eq("slot1", 1).within("slot2", _runs("40-42"), "40-42").money("slot3"),
        _with_keys(_Type("5875116")).eq("slot1", 1).within("slot2", _runs("40-42"), "40-42").money("slot3"),
        _with_keys(_Type("5874501"))
        .eq("slot1", 1).eq("slot2", 1).within("slot3", _runs("1-2"), "1-2").within("slot4", _runs("0-1"), "0-1")
        .units("slot5").money("slot6"),
        _securities_services("5876807", None),
        _cross_border("5876309"),
        _with_keys(_Type("5875913"))
        .eq("slot1", 1).within("slot2", COUNTRY, "COUNTRY").units("slot3").money("slot4")
        .within("slot5", COUNTRY, "COUNTRY"),
        _securities_services("5876313", ("410-420 777", "410-420,777")),
    ]
    return [check for t in types for check in t.entries]


# The 25 payment record types, in suite order.
RECORD_TYPES = ("5855001", "5856501", "5876002", "5878006", "5877504", "5862591", "5862593", "5875315",
                "5875320", "5875911", "5876311", "5874751", "5874817", "5874921", "5876321", "5876317",
                "5855501", "5862001", "5875110", "5875116", "5874501", "5876807", "5876309", "5875913",
                "5876313")


def payment_records_suite_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """Run the 278 entries over one snapshot in one aggregation by record type."""
    checks = catalogue()
    for ch in checks:
        ch.segment = int(ch.segment)
    wanted = [F.lit(int(t)).cast("decimal(38,6)") for t in RECORD_TYPES]
    snap = (snapshot_scan(records, report_dt, snapshot_dt)
            .withColumn("_rt_number", type_number("record_type"))
            .where(F.col("_rt_number").isin(*wanted))
            .withColumn("_rt", F.col("_rt_number").cast("bigint")))
    res = C.run_suite(snap, checks, "payment records", segment="_rt")
    return res.withColumn("suite", F.concat(F.lit("payment records "), F.split("check_id", r"\.")[0]))


def payment_records_export_of(records: DataFrame, report_dt, snapshot_dt, path: str) -> None:
    """One CSV folder per payment record type present in the snapshot."""
    wanted = [F.lit(int(t)).cast("decimal(38,6)") for t in RECORD_TYPES]
    snap = snapshot_scan(records, report_dt, snapshot_dt).where(type_number("record_type").isin(*wanted))
    files.export_partitions(snap, export_name(F.col("record_type"), report_dt, snapshot_dt), path)


def payment_records_suite(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                          snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None,
                          run_at: dt.datetime | None = None) -> DataFrame:
    """Run the suite, write results and the per-type summary as a report and
    export the snapshot's payment records as CSV; return the results."""
    records = read_table(spark, data_dir, "slot_records")
    folder = out_dir or run_dir(spark, "payment_records_suite")
    report = files.write_report({"results": payment_records_suite_of(records, report_dt, snapshot_dt)},
                                f"{folder}/report", run_at)
    results = spark.read.parquet(f"{report}/results")
    C.summarize(results).write.mode("errorifexists").parquet(f"{report}/summary")
    payment_records_export_of(records, report_dt, snapshot_dt, f"{folder}/export")
    return results
