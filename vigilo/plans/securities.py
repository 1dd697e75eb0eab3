"""Securities records (positional "slot" records): report lines, variance
against the submitted totals, rule suite, exports and key checks.

Each row of ``slot_records`` is one record of one record type; the meaning of
``slot1``..``slot25`` depends on the type.  Amounts are fixed-width numbers
(first 15 characters, cents for money); codes compare as numbers, so ``06``
equals ``6``.

Every job reads one snapshot (``report_dt``, ``snapshot_dt``) by equality and
evaluates all of its lines or checks in a single aggregation over that slice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (MONEY, as_number, clean_key, code_in, code_is, fixed_is_invalid,
                         fixed_number, is_blank, safe_ratio, strip)
from ..operators import checks as C
from ..session import run_dir, work_dir
from ..sources import files
from ..sources.tables import as_date, read_table, snapshot_scan
from . import defaults
from .codes import PROVINCE

# The five record types and the slot holding each one's ISIN.
ISIN_SLOT = {
    "0162504": "slot6",
    "4140151": "slot4",
    "4140153": "slot4",
    "4141002": "slot1",
    "4141051": "slot3",
}
RECORD_TYPES = tuple(ISIN_SLOT)
# Rejection code of an unknown ISIN in the supervisor's feedback.
UNKNOWN_ISIN_ERROR = "00032E3"
# Own values under this amount are explained as rounding on submission.
SMALL_LIMIT = "0.50"


def type_number(c: Column | str = "record_type") -> Column:
    return as_number(c)


def is_type(record_type: str) -> Column:
    """Record type compared as a number, so ``162504`` matches ``0162504``."""
    return F.col("_rt") == F.lit(int(record_type)).cast("decimal(38,6)")


def with_record_keys(df: DataFrame) -> DataFrame:
    """Add ``_rt`` (numeric record type) and ``_isin`` (trimmed ISIN slot)."""
    rt = type_number("record_type")
    isin = F.lit(None).cast("string")
    for t, slot in ISIN_SLOT.items():
        isin = F.when(rt == F.lit(int(t)).cast("decimal(38,6)"), strip(F.col(slot))).otherwise(isin)
    return df.withColumn("_rt", rt).withColumn("_isin", isin)


def emitted_only(df: DataFrame, marker: str = "output_marker") -> DataFrame:
    """Rows that were emitted to the return (non-null output marker)."""
    return df.where(F.col(marker).isNotNull())


# --------------------------------------------------------------------------
# Report lines


@dataclass(frozen=True)
class LinePart:
    """One summed slot of one record type.

    ``scale`` is 2 for money in cents and 0 for counts; ``test_scale`` is the
    scale used when testing a row against the small-amount limit (counts are
    divided by 100 there too).  ``op_code`` restricts to one operation code in
    ``slot5``.
    """

    record_type: str
    slot: str
    scale: int
    test_scale: int = 2
    op_code: int | None = None


@dataclass(frozen=True)
class Line:
    """A report line: the sum of its parts (null if any part is null), or a
    distinct count of ``distinct`` over one record type."""

    code: str
    parts: tuple = ()
    distinct: str | None = None
    distinct_type: str | None = None


def report_lines(distinct_customers: str) -> tuple[Line, ...]:
    """The eight securities lines; line 41419.22 counts ``distinct_customers``
    (``rapp`` over all records, ``ndg`` over emitted records)."""
    return (
        Line("41401.09", (LinePart("4140151", "slot11", 2),)),
        Line("41401.13", (LinePart("4140153", "slot11", 2),)),
        Line("41401.17", (LinePart("4140151", "slot10", 0), LinePart("4140153", "slot10", 0))),
        Line("41410.03", (LinePart("4141002", "slot3", 0),)),
        Line("41410.09", (LinePart("4141051", "slot7", 2, op_code=6),)),
        Line("41410.15", (LinePart("4141051", "slot7", 2, op_code=10),)),
        Line("41419.10", (LinePart("0162504", "slot14", 2),)),
        Line("41419.22", distinct=distinct_customers, distinct_type="0162504"),
    )


def _part_scope(p: LinePart) -> Column:
    scope = is_type(p.record_type)
    if p.op_code is not None:
        scope = scope & code_is("slot5", p.op_code)
    return scope


def _part_sums(line: Line, row_filter: Column | None, small_limit: Column | None = None) -> list[Column]:
    """One sum per part of a summed line over the rows passing ``row_filter``.

    With ``small_limit``, only rows whose own value is under the limit count.
    """
    sums = []
    for p in line.parts:
        scope = _part_scope(p)
        if row_filter is not None:
            scope = scope & row_filter
        if small_limit is not None:
            scope = scope & (fixed_number(p.slot, p.test_scale) < small_limit)
        sums.append(F.sum(F.when(scope, fixed_number(p.slot, p.scale))))
    return sums


def _combine(parts: Sequence[Column]) -> Column:
    """A line's value from its part sums: null if any part is null."""
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total.cast(MONEY)


def _counted_line(rows: DataFrame, line: Line, variants: Sequence[str], rejected: Column | None) -> DataFrame:
    """A line that counts distinct keys: of all rows and of rejected ones; small amounts do not apply to it."""
    marked = F.coalesce(F.max(F.lit(False) if rejected is None else rejected), F.lit(False)).alias("_rejected")
    key = F.col(line.distinct)
    keys = rows.where(is_type(line.distinct_type) & key.isNotNull()).groupBy(key).agg(marked)
    counts = {"value": F.count("*"), "rejected": F.count_if(F.col("_rejected")), "small": F.lit(0)}
    return keys.agg(*[counts[name].cast(MONEY).alias(name) for name in variants]).select(
        F.lit(line.code).alias("line_code"), *variants)


def line_values(records: DataFrame, lines: Sequence[Line], rejected: Column | None = None,
                small_limit: str | None = None) -> DataFrame:
    """All lines in their order, and optionally their rejected and small parts.

    Output: ``line_code, value`` plus ``rejected`` and ``small`` when asked.

    All sums come from one aggregation without keys, which leaves each task as
    one row.  Distinct keys are almost as many as the rows, so they are counted
    apart, in an aggregation that shuffles nothing but the key and its mark.
    """
    rows = records if "_rt" in records.columns else with_record_keys(records)
    variants = {"value": (None, None)}
    if rejected is not None:
        variants["rejected"] = (rejected, None)
    if small_limit is not None:
        variants["small"] = (None, F.lit(small_limit).cast(MONEY))
    sums = [F.struct(F.lit(line.code).alias("line_code"), *[
        _combine(_part_sums(line, *limits)).alias(name) for name, limits in variants.items()])
        for line in lines if not line.distinct]
    values = rows.agg(F.array(*sums).alias("_lines")).select(F.inline("_lines"))
    for line in lines:
        if line.distinct:
            values = values.unionByName(_counted_line(rows, line, list(variants), rejected))
    place = F.array_position(F.array(*[F.lit(line.code) for line in lines]), F.col("line_code"))
    return values.orderBy(place)


def securities_line_items_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """The eight report lines from every record of one snapshot."""
    snap = snapshot_scan(records, report_dt, snapshot_dt)
    return line_values(snap, report_lines("rapp")).select("line_code", "value")


def rejected_isins(rejections: DataFrame, error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    """Distinct cleaned ISINs rejected with ``error_code`` (code compared trimmed)."""
    key = clean_key("valore_attributo")
    return (rejections.where(strip("cod_errore") == F.lit(error_code))
            .select(key.alias("isin")).where(F.col("isin").isNotNull() & (F.col("isin") != ""))
            .distinct())


def flag_rejected(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add boolean ``_rejected``: the row's trimmed ISIN slot was rejected.

    A left join against the distinct rejected keys; adaptive execution
    broadcasts the key side when it is small and splits skewed ISINs otherwise.
    """
    keys = rejected.select(F.col("isin").alias("_isin"), F.lit(True).alias("_rejected"))
    return (rows.join(keys, "_isin", "left")
            .withColumn("_rejected", F.coalesce(F.col("_rejected"), F.lit(False))))


def securities_variance_of(records: DataFrame, reported: DataFrame, rejections: DataFrame,
                           report_dt, snapshot_dt, small_limit: str = SMALL_LIMIT,
                           error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    """Reported totals against own totals of emitted records, with the part
    explained by rejected ISINs and by amounts under ``small_limit``."""
    snap = with_record_keys(emitted_only(snapshot_scan(records, report_dt, snapshot_dt)))
    flagged = flag_rejected(snap, rejected_isins(rejections, error_code))
    own = line_values(flagged, report_lines("ndg"), rejected=F.col("_rejected"),
                      small_limit=small_limit)
    rep = reported.select(clean_key("line_code").alias("line_code"), "description",
                          F.col("amount").cast(MONEY).alias("reported"))
    joined = rep.join(F.broadcast(own), "line_code", "left")
    variance = (F.col("value") - F.col("reported")).cast(MONEY)
    return joined.select(
        "line_code", "description", "reported",
        F.col("value").alias("own"),
        variance.alias("variance"),
        F.when(F.col("reported") != 0, safe_ratio(variance, F.col("reported"))).alias("share"),
        "rejected", "small")


def below_threshold_of(records: DataFrame, report_dt, snapshot_dt,
                       limit: str = SMALL_LIMIT) -> DataFrame:
    """Per line, the own total of emitted rows whose own value is under ``limit``."""
    snap = emitted_only(snapshot_scan(records, report_dt, snapshot_dt))
    return line_values(snap, report_lines("ndg"), small_limit=limit).select("line_code", "small")


# Money of emitted rejected rows per ISIN and tag: (tag, record type, slot, scale).
REJECTED_TAGS = (
    ("0162504", "0162504", "slot14", 2),
    ("4140151", "4140151", "slot11", 2),
    ("4140153", "4140153", "slot11", 2),
    ("4141002", "4141002", "slot3", 0),
    ("4141051", "4141051", "slot7", 2),
    ("4140151-count", "4140151", "slot10", 2),
    ("4140153-count", "4140153", "slot10", 2),
)


def rejected_isin_detail_of(records: DataFrame, rejections: DataFrame, report_dt, snapshot_dt,
                            error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    """Money of emitted records per rejected ISIN and record-type tag."""
    snap = with_record_keys(emitted_only(snapshot_scan(records, report_dt, snapshot_dt)))
    keys = rejected_isins(rejections, error_code).select(F.col("isin").alias("_isin"))
    hit = snap.join(keys, "_isin", "left_semi")
    entries = F.filter(F.array(*[
        F.when(is_type(rt), F.struct(F.lit(tag).alias("tag"), fixed_number(slot, scale).alias("amount")))
        for tag, rt, slot, scale in REJECTED_TAGS]), lambda x: x.isNotNull())
    exploded = hit.select(F.col("_isin").alias("isin"), F.inline(entries))
    return exploded.groupBy("isin", "tag").agg(F.sum("amount").cast(MONEY).alias("amount"))


# --------------------------------------------------------------------------
# Record-level checks


def record_counts_by_type_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = snapshot_scan(records, report_dt, snapshot_dt)
    return snap.groupBy("record_type").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("rapp").alias("accounts"))


def key_length_check_of(records: DataFrame, report_dt, snapshot_dt, width: int = 16) -> DataFrame:
    """Per record type and key: strict (null violates) and lenient (nulls
    ignored, all-null fails) verdicts that the key is ``width`` long."""
    snap = snapshot_scan(records, report_dt, snapshot_dt)
    aggs = []
    for key in ("ndg", "rapp"):
        good = F.length(key) == width
        aggs += [F.count_if(good).alias(f"{key}_good"),
                 F.count(key).alias(f"{key}_filled")]
    agg = snap.groupBy("record_type").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = [F.struct(F.lit(key).alias("key_name"),
                        (F.col(f"{key}_good") == F.col("_rows")).alias("strict_ok"),
                        ((F.col(f"{key}_good") == F.col(f"{key}_filled")) & (F.col(f"{key}_filled") > 0)).alias("lenient_ok"),
                        (F.col("_rows") - F.col(f"{key}_good")).alias("violations"))
               for key in ("ndg", "rapp")]
    return agg.select("record_type", F.inline(F.array(*structs)))


def slot_domain_check_of(records: DataFrame, report_dt, snapshot_dt,
                         provinces: Sequence[int] = PROVINCE) -> DataFrame:
    """Verdicts that coded slots of the custody record type hold allowed values."""
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt)).where(is_type("0162504"))
    checks = [
        C.all_rows("slot1_is_1", "slot1 = 1", code_is("slot1", 1), on_empty="fail"),
        C.all_rows("slot2_is_600", "slot2 = 600", code_is("slot2", 600), on_empty="fail"),
        C.all_rows("slot3_in_province", "slot3 in province list", code_in("slot3", provinces), on_empty="fail"),
        C.all_rows("slot11_in_0_2", "slot11 in 0-2", code_in("slot11", (0, 1, 2)), on_empty="fail"),
        C.all_rows("slot16_is_7", "slot16 = 7", code_is("slot16", 7), on_empty="fail"),
        C.all_rows("slot20_is_500", "slot20 = 500", code_is("slot20", 500), on_empty="fail"),
    ]
    res = C.run_suite(snap, checks, "slot_domain")
    return res.select(F.col("check_id").alias("check"), F.col("passed").alias("ok"), "violations")


def any_row_checks_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """Existence checks on the sales and purchases record type."""
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt)).where(is_type("4140151"))
    checks = [
        C.any_row("slot2_is_0", "some slot2 = 0", code_is("slot2", 0)),
        C.any_row("slot3_is_ndg", "some slot3 = ndg", F.col("slot3") == F.col("ndg")),
        C.any_row("slot5_is_0", "some slot5 = 0", code_is("slot5", 0)),
        C.any_row("slot7_is_0", "some slot7 = 0", code_is("slot7", 0)),
        C.any_row("slot13_is_884", "some slot13 = 884", code_is("slot13", 884)),
        C.any_row("slot14_is_297", "some slot14 = 297", code_is("slot14", 297)),
        C.any_row("slot15_is_7", "some slot15 = 7", code_is("slot15", 7)),
        C.any_row("slot16_is_500", "some slot16 = 500", code_is("slot16", 500)),
    ]
    res = C.run_suite(snap, checks, "any_row")
    return res.select(F.col("check_id").alias("check"), F.col("passed").alias("ok"),
                      F.col("value").cast("bigint").alias("matching"))


# (record type, slot, scale) of every control total.
SLOT_TOTALS = (
    ("0162504", "slot14", 2), ("0162504", "slot15", 2), ("0162504", "slot25", 0),
    ("4140151", "slot10", 0), ("4140151", "slot11", 2),
    ("4140153", "slot10", 0), ("4140153", "slot11", 2),
    ("4141002", "slot3", 0),
    ("4141051", "slot7", 2),
)


def slot_totals_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt))
    structs = [F.struct(F.lit(rt).alias("record_type"), F.lit(slot).alias("slot"),
                        F.sum(F.when(is_type(rt), fixed_number(slot, scale))).cast(MONEY).alias("total"),
                        F.count_if(is_type(rt) & fixed_is_invalid(slot)).alias("invalid"))
               for rt, slot, scale in SLOT_TOTALS]
    return snap.agg(F.array(*structs).alias("_t")).select(F.inline("_t"))


def breakdown(df: DataFrame, key: Column, measure: Column | None = None,
              key_name: str = "key") -> DataFrame:
    """Row count, and optionally a money total, per key value; null is a group."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if measure is not None:
        aggs.append(F.sum(measure).cast(MONEY).alias("amount"))
    return df.groupBy(key.alias(key_name)).agg(*aggs)


def breakdown_by_currency_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt)).where(is_type("4141051"))
    return breakdown(snap, strip("slot6"), fixed_number("slot7", 2), "slot6")


def operation_code_counts_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt)).where(is_type("4141051"))
    agg = snap.agg(F.count_if(code_is("slot5", 6)).alias("purchases"),
                   F.count_if(code_is("slot5", 10)).alias("sales"),
                   F.count(F.lit(1)).alias("_rows"))
    return agg.select("purchases", "sales",
                      (F.col("_rows") - F.col("purchases") - F.col("sales")).alias("other"))


def duplicate_load_rows_of(records: DataFrame) -> DataFrame:
    """Load sequences that occur more than once within a snapshot."""
    return (records.groupBy("report_dt", "snapshot_dt", "rec_seq")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def rejection_keys_clean_of(rejections: DataFrame, error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    return rejected_isins(rejections, error_code)


# --------------------------------------------------------------------------
# The 80-entry rule and control-figure suite


def _n(slot, value):
    return code_is(slot, value)


def securities_checks() -> list[C.Check]:
    """The securities suite: 27 + 17 + 17 + 7 + 12 entries, in order.

    Verdicts fail on an empty record type.  ``len*`` checks ignore null keys
    but fail when every key is null.
    """
    fail = "fail"

    def L16(c):
        return F.length(c) == 16

    def rows(t):
        return C.row_count(f"{t}.rows", "row count", segment=t)

    def accounts(t):
        return C.distinct_count(f"{t}.accounts", "distinct rapp", F.col("rapp"), segment=t)

    def eq(t, slot, v):
        return C.all_rows(f"{t}.{slot}_is_{v}", f"{slot} = {v}", _n(slot, v), on_empty=fail, segment=t)

    def length(t, key):
        return C.all_rows(f"{t}.len_{key}", f"length({key}) = 16", L16(key), on_empty=fail, segment=t)

    def length_lenient(t, key):
        def final(p):
            bad, filled = p["bad"], p["filled"]
            return (bad == 0) & (filled > 0), None, filled, bad
        return C.custom(f"{t}.len_{key}_nonnull", f"length({key}) = 16 ignoring nulls", "check",
                        {"bad": (C.COUNT, F.count_if(F.col(key).isNotNull() & ~L16(key))),
                         "filled": (C.COUNT, F.count(key))}, final, segment=t)

    def same(t, a, b):
        return C.all_rows(f"{t}.{a}_eq_{b}", f"{a} = {b}", F.col(a) == F.col(b), on_empty=fail, segment=t)

    def money(t, slot):
        return C.total(f"{t}.money_{slot}", f"sum {slot} / 100", fixed_number(slot, 2), segment=t)

    def units(t, slot):
        return C.total(f"{t}.units_{slot}", f"sum {slot}", fixed_number(slot, 0), segment=t)

    def any_eq(t, slot, v):
        return C.any_row(f"{t}.any_{slot}_is_{v}", f"some {slot} = {v}", _n(slot, v), segment=t)

    def blank(t, slot):
        return C.all_rows(f"{t}.{slot}_blank", f"{slot} blank", is_blank(slot), on_empty=fail, segment=t)

    def count(t, cid, label, pred):
        return C.row_count(f"{t}.{cid}", label, scope=pred, segment=t)

    t = "0162504"
    custody = [
        rows(t), accounts(t), length(t, "ndg"), length(t, "rapp"), eq(t, "slot1", 1), eq(t, "slot2", 600),
        C.all_rows(f"{t}.slot3_in_province", "slot3 in province list", code_in("slot3", PROVINCE),
                   on_empty=fail, segment=t),
        eq(t, "slot4", 86), same(t, "slot5", "ndg"), eq(t, "slot7", 0), eq(t, "slot8", 3), eq(t, "slot9", 0),
        C.all_rows(f"{t}.slot11_in_0_2", "slot11 in 0-2", code_in("slot11", (0, 1, 2)), on_empty=fail, segment=t),
        same(t, "slot12", "slot14"), same(t, "slot13", "slot15"), money(t, "slot14"), money(t, "slot15"),
        eq(t, "slot16", 7), eq(t, "slot17", 0), eq(t, "slot18", 83), blank(t, "slot19"), eq(t, "slot20", 500),
        eq(t, "slot21", 0), eq(t, "slot22", 0), eq(t, "slot23", 0), eq(t, "slot24", 0), units(t, "slot25"),
    ]

    def movements(t, strict_tail: bool):
        tail = (eq if strict_tail else any_eq)
        return [
            rows(t), accounts(t), length_lenient(t, "ndg"), length_lenient(t, "rapp"), eq(t, "slot1", 1),
            any_eq(t, "slot2", 0),
            C.any_row(f"{t}.any_slot3_is_ndg", "some slot3 = ndg", F.col("slot3") == F.col("ndg"), segment=t),
            any_eq(t, "slot5", 0), any_eq(t, "slot7", 0), blank(t, "slot8"),
            count(t, "rows_by_slot9", "rows by slot9 (breakdown)", None),
            units(t, "slot10"), money(t, "slot11"),
            tail(t, "slot13", 884), tail(t, "slot14", 297), tail(t, "slot15", 7), tail(t, "slot16", 500),
        ]

    t = "4141002"
    deposits = [
        rows(t), accounts(t), length(t, "ndg"),
        count(t, "slot2_starts_03", "rows with trimmed slot2 starting 03", strip("slot2").startswith("03")),
        units(t, "slot3"), eq(t, "slot4", 7), eq(t, "slot5", 500),
    ]
    t = "4141051"
    orders = [
        rows(t), accounts(t), eq(t, "slot1", 0), same(t, "slot2", "ndg"), length(t, "ndg"),
        count(t, "purchases", "rows with slot5 = 6", _n("slot5", 6)),
        count(t, "sales", "rows with slot5 = 10", _n("slot5", 10)),
        count(t, "rows_by_slot6", "rows by slot6 (breakdown)", None),
        money(t, "slot7"),
        eq(t, "slot8", 297), eq(t, "slot9", 7), eq(t, "slot10", 500),
    ]
    return custody + movements("4140151", False) + movements("4140153", True) + deposits + orders


def securities_suite_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """Run the securities suite over one snapshot in one aggregation."""
    checks = securities_checks()
    for ch in checks:
        ch.segment = int(ch.check_id.split(".")[0])
    snap = snapshot_scan(records, report_dt, snapshot_dt).withColumn(
        "_rt", type_number("record_type").cast("bigint"))
    res = C.run_suite(snap, checks, "securities", segment="_rt")
    return res.withColumn("suite", F.concat(F.lit("securities "), F.split("check_id", r"\.")[0]))


# Breakdowns written with the securities suite: (name, record type, key slot,
# money slot or None for a row count only).
BREAKDOWNS = (
    ("4140151_rows_by_slot9", "4140151", "slot9", None),
    ("4140153_rows_by_slot9", "4140153", "slot9", None),
    ("4141051_by_slot6", "4141051", "slot6", "slot7"),
)


def securities_breakdowns_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """Every breakdown of :data:`BREAKDOWNS` in one scan and one aggregation.

    Output ``breakdown, key, rows, amount``: rows per trimmed key value (null
    is a group) and, where a money slot is named, its total.  Each row carries
    at most one tagged entry, as the breakdowns' record types differ, so no row
    is copied; the aggregation combines map-side before its one shuffle.
    """
    snap = with_record_keys(snapshot_scan(records, report_dt, snapshot_dt))
    entries = [F.when(is_type(rt), F.struct(F.lit(name).alias("breakdown"), strip(key).alias("key"),
                                            (fixed_number(money, 2) if money else F.lit(None))
                                            .cast(MONEY).alias("measure")))
               for name, rt, key, money in BREAKDOWNS]
    tagged = snap.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return (tagged.groupBy(F.col("e.breakdown").alias("breakdown"), F.col("e.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("e.measure").cast(MONEY).alias("amount")))


# --------------------------------------------------------------------------
# Exports and staging


def export_name(record_type: Column, report_dt, snapshot_dt) -> Column:
    return F.concat(record_type, F.lit(f"_{as_date(snapshot_dt)}_{as_date(report_dt)}"))


def snapshot_csv_export_of(records: DataFrame, report_dt, snapshot_dt, path: str) -> DataFrame:
    """Write each record type's rows of one snapshot as a CSV folder named
    ``{record_type}_{snapshot_dt}_{report_dt}`` and return the manifest."""
    spark = records.sparkSession
    snap = snapshot_scan(records, report_dt, snapshot_dt)
    files.export_partitions(snap, export_name(F.col("record_type"), report_dt, snapshot_dt), path)
    manifest = snap.groupBy("record_type").agg(F.count(F.lit(1)).alias("rows"))
    manifest.write.mode("errorifexists").options(**files.EXACT_CSV).csv(f"{path}/_manifest")
    return spark.read.schema("record_type string, rows bigint").options(**files.EXACT_CSV).csv(f"{path}/_manifest")


def stage_path(base: str, report_dt, snapshot_dt, columns: Sequence[str]) -> str:
    digest = hashlib.sha1(",".join(columns).encode()).hexdigest()[:12]
    return f"{base}/report_dt={as_date(report_dt)}/snapshot_dt={as_date(snapshot_dt)}/cols={digest}"


def snapshot_stage_once_of(records: DataFrame, report_dt, snapshot_dt, columns: Sequence[str],
                           base: str) -> DataFrame:
    snap = snapshot_scan(records, report_dt, snapshot_dt)
    return files.stage_once(snap, columns, stage_path(base, report_dt, snapshot_dt, columns))


# --------------------------------------------------------------------------
# Request list of unknown instruments


def source_isins(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """Normalised ISINs of the emitted rows of one snapshot."""
    from ..functions import normalize_code
    snap = with_record_keys(emitted_only(snapshot_scan(records, report_dt, snapshot_dt)))
    key = normalize_code(F.col("_isin"))
    return snap.select(key.alias("isin")).where(F.col("isin").isNotNull() & (F.col("isin") != "")).distinct()


def instrument_request_list_of(records: DataFrame, registry: DataFrame, report_dt, snapshot_dt,
                               tracker: DataFrame | None = None) -> DataFrame:
    """ISINs of emitted records that are neither registered nor already requested.

    ``registry`` and ``tracker`` hold one key column ``key`` (see
    :func:`vigilo.sources.files.read_key_list`).  An empty registry or an
    empty source set stops the job.
    """
    from ..functions import normalize_code
    reg = registry.select(normalize_code(F.col(registry.columns[0])).alias("isin"))
    reg = reg.where(F.col("isin").isNotNull() & (F.col("isin") != ""))
    if reg.isEmpty():
        raise ValueError("the instrument registry is empty")
    src = source_isins(records, report_dt, snapshot_dt)
    if src.isEmpty():
        raise ValueError("no emitted instrument keys in the snapshot")
    out = src.join(reg, "isin", "left_anti")
    if tracker is not None:
        trk = tracker.select(normalize_code(F.col(tracker.columns[0])).alias("isin"))
        out = out.join(trk, "isin", "left_anti")
    return out.orderBy("isin")


def write_request_list(requests: DataFrame, path: str) -> DataFrame:
    """Write the list as CSV, sorted, and return it as written.  Files are not read in their order, so it is sorted again."""
    return files.write_result(requests.select("isin"), "isin", path)


def rejected_isin_followup_of(rejections: DataFrame, records: DataFrame, error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    """Each ISIN rejected with ``error_code`` and whether later returns reported it again.

    Only records with a rejected ISIN are kept, copies of one record are merged
    and the rest is counted per date, so that what is matched with the
    rejections is one row per ISIN and month, however often an ISIN was emitted.
    """
    key = clean_key("valore_attributo")
    rejected = (rejections.where(strip("cod_errore") == F.lit(error_code)).select(key.alias("isin"), "report_dt")
                .where(F.col("isin") != "").groupBy("isin").agg(
                    F.min("report_dt").alias("first_rejected"), F.max("report_dt").alias("last_rejected"),
                    F.count_distinct("report_dt").alias("months_rejected")))
    emitted = with_record_keys(emitted_only(records)).select(F.col("_isin").alias("isin"), "report_dt", "rec_seq")
    per_month = (emitted.join(rejected.select("isin"), "isin", "left_semi").distinct()
                 .groupBy("isin", "report_dt").agg(F.count(F.lit(1)).alias("records")))
    later = F.col("report_dt") > F.col("last_rejected")
    return rejected.join(per_month, "isin", "left").groupBy("isin", "first_rejected", "last_rejected", "months_rejected").agg(
        F.max("report_dt").alias("last_emitted"),
        F.coalesce(F.sum(F.when(later, F.col("records"))), F.lit(0)).cast("bigint").alias("later_records")
    ).withColumn("reported_again", F.col("later_records") > 0)


# --------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slot_records")


def securities_line_items(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                          snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None) -> DataFrame:
    """Eight report lines from every record of the snapshot, written as a result table."""
    lines = securities_line_items_of(_records(spark, data_dir), report_dt, snapshot_dt)
    folder = out_dir or run_dir(spark, "securities_line_items")
    return files.write_result(lines, lines.columns[0], f"{folder}/lines")


def securities_variance_job(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                            snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None) -> DataFrame:
    """Variance sheet and rejected detail, written as a report; returns the sheet."""
    records = _records(spark, data_dir)
    rejections = read_table(spark, data_dir, "isin_rejections")
    sheet = securities_variance_of(records, read_table(spark, data_dir, "reported_lines"),
                                   rejections, report_dt, snapshot_dt)
    detail = rejected_isin_detail_of(records, rejections, report_dt, snapshot_dt)
    folder = files.write_report({"variance": sheet, "rejected_detail": detail},
                                out_dir or run_dir(spark, "securities_variance"))
    return spark.read.parquet(f"{folder}/variance")


def below_threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return below_threshold_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def rejected_isin_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_isin_detail_of(_records(spark, data_dir), read_table(spark, data_dir, "isin_rejections"),
                                   defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def rejection_keys_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejection_keys_clean_of(read_table(spark, data_dir, "isin_rejections"))


def rejected_isin_followup(spark: SparkSession, data_dir: str, error_code: str = UNKNOWN_ISIN_ERROR) -> DataFrame:
    return rejected_isin_followup_of(read_table(spark, data_dir, "isin_rejections"), _records(spark, data_dir), error_code)


def record_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_counts_by_type_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def key_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_length_check_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def slot_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_domain_check_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def any_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return any_row_checks_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_totals_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def breakdown_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdown_by_currency_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def operation_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_code_counts_of(_records(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def duplicate_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_load_rows_of(_records(spark, data_dir))


def securities_breakdowns(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                           snapshot_dt=defaults.SNAPSHOT_DT) -> DataFrame:
    """The suite's breakdowns of one snapshot, without writing them."""
    return securities_breakdowns_of(_records(spark, data_dir), report_dt, snapshot_dt)


def securities_records_suite(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                             snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None) -> DataFrame:
    """Run the 80-entry suite, write results, per-type summary, breakdowns and
    the CSV export of the snapshot; return the results."""
    records = _records(spark, data_dir)
    folder = out_dir or run_dir(spark, "securities_records_suite")
    results = securities_suite_of(records, report_dt, snapshot_dt)
    report = files.write_report({"results": results}, f"{folder}/report")
    written = spark.read.parquet(f"{report}/results")
    parts = {"summary": C.summarize(written),
             "breakdowns": securities_breakdowns_of(records, report_dt, snapshot_dt)}
    writes = [lambda n=name, d=df: d.write.mode("errorifexists").parquet(f"{report}/{n}")
              for name, df in parts.items()]
    writes.append(lambda: snapshot_csv_export_of(records, report_dt, snapshot_dt, f"{folder}/export"))
    files.run_all(writes)
    return written


def snapshot_csv_export(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                        snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None) -> DataFrame:
    return snapshot_csv_export_of(_records(spark, data_dir), report_dt, snapshot_dt,
                                  out_dir or run_dir(spark, "snapshot_csv_export"))


STAGED_COLUMNS = ("record_type", "ndg", "rapp", "output_marker")


def snapshot_stage_once(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                        snapshot_dt=defaults.SNAPSHOT_DT, columns: Sequence[str] = STAGED_COLUMNS,
                        base: str | None = None) -> DataFrame:
    """Stage a narrow copy of the snapshot below the shared work folder, once.

    The staged location depends on the input folder, both dates and the
    columns, so a later run with the same parameters reuses it."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return snapshot_stage_once_of(_records(spark, data_dir), report_dt, snapshot_dt, list(columns),
                                  base or work_dir(spark, "stage", "slot_records", source))


# --------------------------------------------------------------------------
# Results stated in SQL (DuckDB dialect) for the default snapshot, for testing
# the jobs above.

def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"


def _fixed_sql(c: str, scale: int) -> str:
    head = _strip_sql(f"substring({c}, 1, 15)")
    value = f"CAST(CASE WHEN regexp_matches({head}, '^[+-]?[0-9]+$') THEN CAST({head} AS DECIMAL(20,0)) END AS DECIMAL(38,2))"
    return value if scale == 0 else f"CAST({value} * {10 ** -scale:.{scale}f} AS DECIMAL(38,2))"


def _invalid_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_matches({_strip_sql(f'substring({c}, 1, 15)')}, '^[+-]?[0-9]+$'))"


def _code_sql(c: str) -> str:
    return f"TRY_CAST({_strip_sql(c)} AS DECIMAL(38,6))"


_SNAPSHOT_SQL = f"""
  SELECT *, {_code_sql('record_type')} AS rt FROM slot_records
  WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-01-10'
"""

SECURITIES_LINE_ITEMS_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
SELECT '41401.09' AS line_code, CAST(sum({_fixed_sql('slot11', 2)}) FILTER (WHERE rt = 4140151) AS DECIMAL(38,2)) AS value FROM r
UNION ALL SELECT '41401.13', sum({_fixed_sql('slot11', 2)}) FILTER (WHERE rt = 4140153) FROM r
UNION ALL SELECT '41401.17', sum({_fixed_sql('slot10', 0)}) FILTER (WHERE rt = 4140151)
                             + sum({_fixed_sql('slot10', 0)}) FILTER (WHERE rt = 4140153) FROM r
UNION ALL SELECT '41410.03', sum({_fixed_sql('slot3', 0)}) FILTER (WHERE rt = 4141002) FROM r
UNION ALL SELECT '41410.09', sum({_fixed_sql('slot7', 2)}) FILTER (WHERE rt = 4141051 AND {_code_sql('slot5')} = 6) FROM r
UNION ALL SELECT '41410.15', sum({_fixed_sql('slot7', 2)}) FILTER (WHERE rt = 4141051 AND {_code_sql('slot5')} = 10) FROM r
UNION ALL SELECT '41419.10', sum({_fixed_sql('slot14', 2)}) FILTER (WHERE rt = 162504) FROM r
UNION ALL SELECT '41419.22', CAST(count(DISTINCT rapp) FILTER (WHERE rt = 162504) AS DECIMAL(38,2)) FROM r
"""

RECORD_COUNTS_BY_TYPE_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
SELECT record_type, count(*) AS rows, count(DISTINCT rapp) AS accounts FROM r GROUP BY record_type
"""

KEY_LENGTH_CHECK_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL}), k AS (
  SELECT record_type, 'ndg' AS key_name, ndg AS v FROM r
  UNION ALL SELECT record_type, 'rapp', rapp FROM r
)
SELECT record_type, key_name,
       count(*) FILTER (WHERE length(v) = 16) = count(*) AS strict_ok,
       count(*) FILTER (WHERE length(v) = 16) = count(v) AND count(v) > 0 AS lenient_ok,
       count(*) - count(*) FILTER (WHERE length(v) = 16) AS violations
FROM k GROUP BY record_type, key_name
"""

DUPLICATE_LOAD_ROWS_SQL = """
SELECT report_dt, snapshot_dt, rec_seq, count(*) AS copies
FROM slot_records GROUP BY report_dt, snapshot_dt, rec_seq HAVING count(*) > 1
"""

REJECTION_KEYS_CLEAN_SQL = f"""
SELECT DISTINCT isin FROM (
  SELECT {_strip_sql("replace(replace(valore_attributo, chr(160), ''), chr(8203), '')")} AS isin
  FROM isin_rejections WHERE {_strip_sql('cod_errore')} = '00032E3'
) WHERE isin IS NOT NULL AND isin <> ''
"""

BREAKDOWN_BY_CURRENCY_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
SELECT {_strip_sql('slot6')} AS slot6, count(*) AS rows,
       CAST(sum({_fixed_sql('slot7', 2)}) AS DECIMAL(38,2)) AS amount
FROM r WHERE rt = 4141051 GROUP BY 1
"""

SECURITIES_BREAKDOWNS_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
SELECT '4140151_rows_by_slot9' AS breakdown, {_strip_sql('slot9')} AS key, count(*) AS rows,
       CAST(NULL AS DECIMAL(38,2)) AS amount
FROM r WHERE rt = 4140151 GROUP BY 2
UNION ALL
SELECT '4140153_rows_by_slot9', {_strip_sql('slot9')}, count(*), CAST(NULL AS DECIMAL(38,2))
FROM r WHERE rt = 4140153 GROUP BY 2
UNION ALL
SELECT '4141051_by_slot6', {_strip_sql('slot6')}, count(*), CAST(sum({_fixed_sql('slot7', 2)}) AS DECIMAL(38,2))
FROM r WHERE rt = 4141051 GROUP BY 2
"""

OPERATION_CODE_COUNTS_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
SELECT count(*) FILTER (WHERE {_code_sql('slot5')} = 6) AS purchases,
       count(*) FILTER (WHERE {_code_sql('slot5')} = 10) AS sales,
       count(*) FILTER (WHERE {_code_sql('slot5')} IS NULL OR {_code_sql('slot5')} NOT IN (6, 10)) AS other
FROM r WHERE rt = 4141051
"""

SLOT_TOTALS_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{rt}' AS record_type, '{slot}' AS slot, "
    f"CAST(sum({_fixed_sql(slot, scale)}) FILTER (WHERE rt = {int(rt)}) AS DECIMAL(38,2)) AS total, "
    f"count(*) FILTER (WHERE rt = {int(rt)} AND {_invalid_sql(slot)}) AS invalid FROM r"
    for rt, slot, scale in SLOT_TOTALS)

_SLOT_DOMAIN = (
    ("slot1_is_1", "= 1"), ("slot2_is_600", "= 600"),
    ("slot3_in_province", "IN (" + ", ".join(str(p) for p in PROVINCE) + ")"),
    ("slot11_in_0_2", "IN (0, 1, 2)"), ("slot16_is_7", "= 7"), ("slot20_is_500", "= 500"),
)

SLOT_DOMAIN_CHECK_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL}), s AS (SELECT * FROM r WHERE rt = 162504)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", "
    f"count(*) > 0 AND count(*) FILTER (WHERE coalesce({_code_sql(name.split('_')[0])} {test}, false) = false) = 0 AS ok, "
    f"count(*) FILTER (WHERE coalesce({_code_sql(name.split('_')[0])} {test}, false) = false) AS violations FROM s"
    for name, test in _SLOT_DOMAIN)

_ANY_ROW = (
    ("slot2_is_0", f"{_code_sql('slot2')} = 0"), ("slot3_is_ndg", "slot3 = ndg"),
    ("slot5_is_0", f"{_code_sql('slot5')} = 0"), ("slot7_is_0", f"{_code_sql('slot7')} = 0"),
    ("slot13_is_884", f"{_code_sql('slot13')} = 884"), ("slot14_is_297", f"{_code_sql('slot14')} = 297"),
    ("slot15_is_7", f"{_code_sql('slot15')} = 7"), ("slot16_is_500", f"{_code_sql('slot16')} = 500"),
)

ANY_ROW_CHECKS_SQL = f"""
WITH r AS ({_SNAPSHOT_SQL}), s AS (SELECT * FROM r WHERE rt = 4140151)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {pred}) > 0 AS ok, "
    f"count(*) FILTER (WHERE {pred}) AS matching FROM s"
    for name, pred in _ANY_ROW)

_EMITTED_SQL = f"SELECT * FROM ({_SNAPSHOT_SQL}) WHERE output_marker IS NOT NULL"
_ISIN_SQL = ("CASE rt " + " ".join(f"WHEN {int(t)} THEN {_strip_sql(s)}" for t, s in ISIN_SLOT.items())
             + " END")
_REJECTED_KEYS_SQL = f"SELECT DISTINCT isin FROM ({REJECTION_KEYS_CLEAN_SQL})"

REJECTED_ISIN_DETAIL_SQL = f"""
WITH h AS (
  SELECT e.*, k.isin FROM (SELECT *, {_ISIN_SQL} AS isin_slot FROM ({_EMITTED_SQL})) e
  JOIN ({_REJECTED_KEYS_SQL}) k ON e.isin_slot = k.isin
), t AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT isin, '{tag}' AS tag, {_fixed_sql(slot, scale)} AS amount FROM h WHERE rt = {int(rt)}"
    for tag, rt, slot, scale in REJECTED_TAGS) + """
)
SELECT isin, tag, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM t GROUP BY isin, tag
"""


def _small_part_sql(p: LinePart) -> str:
    scope = f"rt = {int(p.record_type)}"
    if p.op_code is not None:
        scope += f" AND {_code_sql('slot5')} = {p.op_code}"
    test = f"{_fixed_sql(p.slot, p.test_scale)} < 0.50"
    return f"sum({_fixed_sql(p.slot, p.scale)}) FILTER (WHERE {scope} AND {test})"


BELOW_THRESHOLD_IMPACT_SQL = f"""
WITH r AS ({_EMITTED_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{line.code}' AS line_code, CAST(0 AS DECIMAL(38,2)) AS small"
    if line.distinct else
    f"SELECT '{line.code}' AS line_code, CAST({' + '.join(_small_part_sql(p) for p in line.parts)} "
    f"AS DECIMAL(38,2)) AS small FROM r"
    for line in report_lines("ndg"))


def _line_sql(line: Line, where: str, name: str) -> str:
    if line.distinct:
        return (f"SELECT '{line.code}' AS line_code, CAST(count(DISTINCT {line.distinct}) FILTER "
                f"(WHERE rt = {int(line.distinct_type)} AND {where}) AS DECIMAL(38,2)) AS {name} FROM r")
    parts = []
    for p in line.parts:
        scope = f"rt = {int(p.record_type)} AND {where}"
        if p.op_code is not None:
            scope += f" AND {_code_sql('slot5')} = {p.op_code}"
        parts.append(f"sum({_fixed_sql(p.slot, p.scale)}) FILTER (WHERE {scope})")
    return f"SELECT '{line.code}' AS line_code, CAST({' + '.join(parts)} AS DECIMAL(38,2)) AS {name} FROM r"


SECURITIES_VARIANCE_SQL = f"""
WITH r AS (
  SELECT *, {_ISIN_SQL} IN ({_REJECTED_KEYS_SQL}) AS rejected_row FROM ({_EMITTED_SQL})
), own AS (
""" + "\n  UNION ALL\n".join(_line_sql(line, "true", "own") for line in report_lines("ndg")) + """
), rej AS (
""" + "\n  UNION ALL\n".join(_line_sql(line, "coalesce(rejected_row, false)", "rejected")
                         for line in report_lines("ndg")) + f"""
), small AS ({BELOW_THRESHOLD_IMPACT_SQL}),
rep AS (
  SELECT {_strip_sql("replace(replace(line_code, chr(160), ''), chr(8203), '')")} AS line_code, description,
         CAST(amount AS DECIMAL(38,2)) AS reported FROM reported_lines
)
SELECT rep.line_code, rep.description, rep.reported, own.own,
       CAST(own.own - rep.reported AS DECIMAL(38,2)) AS variance,
       CASE WHEN rep.reported <> 0 THEN CAST(own.own - rep.reported AS DOUBLE) / CAST(rep.reported AS DOUBLE) END
         AS share,
       rej.rejected, small.small
FROM rep LEFT JOIN own USING (line_code) LEFT JOIN rej USING (line_code) LEFT JOIN small USING (line_code)
"""

REJECTED_ISIN_FOLLOWUP_SQL = f"""
WITH j AS (
  SELECT isin, min(report_dt) AS first_rejected, max(report_dt) AS last_rejected, count(DISTINCT report_dt) AS months_rejected
  FROM (SELECT {_strip_sql("replace(replace(valore_attributo, chr(160), ''), chr(8203), '')")} AS isin, report_dt
        FROM isin_rejections WHERE {_strip_sql('cod_errore')} = '00032E3')
  WHERE isin <> '' GROUP BY isin
), r AS (SELECT *, TRY_CAST({_strip_sql('record_type')} AS DECIMAL(38,6)) AS rt FROM slot_records WHERE output_marker IS NOT NULL),
e AS (SELECT {_ISIN_SQL} AS isin, report_dt, rec_seq FROM r)
SELECT j.isin, first_rejected, last_rejected, months_rejected, max(e.report_dt) AS last_emitted,
       count(DISTINCT CASE WHEN e.report_dt > last_rejected THEN rec_seq END) AS later_records,
       coalesce(max(e.report_dt) > last_rejected, false) AS reported_again
FROM j LEFT JOIN e ON e.isin = j.isin GROUP BY j.isin, first_rejected, last_rejected, months_rejected
"""
