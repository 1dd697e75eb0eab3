"""Snapshot extracts: cut one version of one period out of many tables.

A sheet names its source table, which snapshot keys select its rows
(``R`` report date, ``S`` snapshot date, ``G`` report granularity), the sort
order, the range of columns to keep (by name, first to last inclusive, in the
table's column order) and the date columns to reformat.  A sheet without a
source is an empty placeholder that keeps its place in the bundle.

Rows are sorted before the column range is cut, because a sort key may lie
outside the range.  Each sheet is written as its own dataset in bundle order,
with a manifest of positions, columns and row counts; no sheet passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import format_dates
from ..sources import files
from ..sources.tables import snapshot_scan
from . import relational as R


@dataclass(frozen=True)
class Sheet:
    name: str
    source: str | None = None
    keys: str = "RS"
    sort: tuple[str, ...] = ()
    first: str | None = None
    last: str | None = None
    dates: tuple[str, ...] = ()


def placeholder(name: str) -> Sheet:
    return Sheet(name)


def cut(table: DataFrame, sheet: Sheet, report_dt=None, snapshot_dt=None, granularity=None,
        date_layout: str | None = None) -> DataFrame:
    """The rows and columns of one sheet, sorted, dates reformatted."""
    rows = snapshot_scan(table, report_dt if "R" in sheet.keys else None,
                         snapshot_dt if "S" in sheet.keys else None,
                         granularity if "G" in sheet.keys else None)
    if sheet.sort:
        rows = R.ordered(rows, sheet.sort)
    out = R.column_range(rows, sheet.first, sheet.last)
    if sheet.dates and date_layout:
        out = format_dates(out, sheet.dates, date_layout)
    return out


def extract_bundles(tables: Mapping[str, DataFrame], bundles: Mapping[str, Sequence[Sheet]], path: str,
                    report_dt=None, snapshot_dt=None, granularity=None, date_layout: str | None = None,
                    literals: Mapping[str, DataFrame] | None = None,
                    headers: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Write every bundle below ``path``; return the manifests, one row per sheet.

    ``tables`` maps a sheet's source name to its DataFrame; ``literals`` gives
    caller-supplied tables by sheet name; ``headers`` gives the columns of
    empty placeholders.
    """
    literals = literals or {}
    headers = headers or {}
    manifests = []
    for bundle, sheets in bundles.items():
        content: dict[str, DataFrame | T.StructType | None] = {}
        for sheet in sheets:
            if sheet.name in literals:
                content[sheet.name] = literals[sheet.name]
            elif sheet.source is None:
                content[sheet.name] = headers.get(sheet.name)
            else:
                content[sheet.name] = cut(tables[sheet.source], sheet, report_dt, snapshot_dt, granularity,
                                          date_layout)
        manifest = files.write_bundle(content, f"{path}/{files.safe_name(bundle)}")
        manifests.append(manifest.withColumn("bundle", F.lit(bundle)))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out.select("bundle", "position", "name", "columns", "rows")
