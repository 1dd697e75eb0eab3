"""Workbooks as tables: a folder of xlsx files read into one long cell table.

``read_workbook_cells`` scans the files with Spark's ``binaryFile`` source and
turns each workbook into ``(file, sheet, sheet_index, row, col, value)`` rows
in a ``mapInPandas`` step: one task reads one file, so many workbooks spread
over the cluster, and everything after the scan (picking a sheet, a block of
cells, line items) is ordinary DataFrame work.  Rows and columns count from
1; values stay text as stored (numbers as written, shared and inline strings
resolved, booleans ``1``/``0``).  A number whose cell style shows a date or
time becomes ISO text (``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` with a time of
day, ``HH:MM:SS`` for a time alone), in the workbook's 1900 or 1904 date
system.  Cells that hold nothing are not listed.

``sheet_table`` turns one sheet into a wide table with a header row,
``cell_range`` cuts a block with an anchor cell copied to every row, and
``literal_table`` / ``empty_table`` build the constant and placeholder tables
that bundles carry.
"""

from __future__ import annotations

import io
from datetime import datetime, timedelta
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = "file string, sheet string, sheet_index int, row int, col int, value string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Cells are handed to Spark in batches of this many rows.
BATCH_CELLS = 50_000


def column_number(letters: str) -> int:
    """``A`` is 1, ``Z`` 26, ``AA`` 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


# Built-in number formats that show a date or time (ids 14-22 and 45-47 of
# the spreadsheet standard's predefined formats).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})
# Parts of a format code that show no date: quoted text, escaped characters
# and bracketed tags such as colours or locales.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_TOKEN = re.compile(r"[dmyhs]", re.IGNORECASE)


def is_date_format(code: str) -> bool:
    """A custom number format shows a date or time when its first section,
    without literals, has a day, month, year, hour or second token."""
    return bool(_DATE_TOKEN.search(_FORMAT_LITERAL.sub("", code.split(";")[0])))


def _date_styles(book: zipfile.ZipFile) -> frozenset[int]:
    """Positions of the cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return frozenset()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId")): n.get("formatCode") or "" for n in root.iter(f"{_MAIN}numFmt")}
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is None:
        return frozenset()
    out = set()
    for index, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
        fmt = int(xf.get("numFmtId") or 0)
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and is_date_format(custom[fmt])):
            out.add(index)
    return frozenset(out)


def _uses_1904(book: zipfile.ZipFile) -> bool:
    root = ElementTree.fromstring(book.read("xl/workbook.xml"))
    pr = root.find(f"{_MAIN}workbookPr")
    return pr is not None and (pr.get("date1904") or "").lower() in ("1", "true")


def serial_text(serial: float, date1904: bool = False) -> str:
    """A date serial number as ISO text.

    The 1900 system counts 1 for 1900-01-01 and keeps a 29 February 1900 that
    never was (serial 60), so serials from 61 on count from 1899-12-30; the
    1904 system counts 0 for 1904-01-01.  Serials under 1 are times of day.
    """
    seconds = round(serial * 86400)
    if 0 <= seconds < 86400:
        return (datetime.min + timedelta(seconds=seconds)).time().isoformat()
    if date1904:
        base = datetime(1904, 1, 1)
    else:
        base = datetime(1899, 12, 31) if serial < 60 else datetime(1899, 12, 30)
    moment = base + timedelta(seconds=seconds)
    if moment.time() == datetime.min.time():
        return moment.date().isoformat()
    return moment.isoformat(sep=" ")


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    root = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for s in root.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        part = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), part))
    return out


def workbook_cells(name: str, content: bytes) -> Iterator[tuple]:
    """Cells of one xlsx file as ``(file, sheet, sheet_index, row, col, value)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        dates, date1904 = _date_styles(book), _uses_1904(book)
        for index, (sheet, part) in enumerate(_sheets(book)):
            with book.open(part) as stream:
                for _, cell in ElementTree.iterparse(stream):
                    if cell.tag != f"{_MAIN}c":
                        continue
                    kind = cell.get("t")
                    v = cell.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        is_node = cell.find(f"{_MAIN}is")
                        value = _text(is_node) if is_node is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind in (None, "n") and int(cell.get("s") or 0) in dates:
                        try:
                            value = serial_text(float(v.text), date1904)
                        except (ValueError, OverflowError):
                            value = v.text
                    else:
                        value = v.text
                    m = _REF.fullmatch(cell.get("r") or "")
                    if value is not None and m:
                        yield name, sheet, index, int(m.group(2)), column_number(m.group(1)), value
                    cell.clear()


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "sheet", "sheet_index", "row", "col", "value"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for cell in workbook_cells(path, bytes(content)):
                rows.append(cell)
                if len(rows) >= BATCH_CELLS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def read_workbook_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every non-empty cell of the workbooks under ``path`` (a file or folder)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path", "content").mapInPandas(_cells_of_files, CELL_SCHEMA)


def _pick(cells: DataFrame, sheet: str | int) -> DataFrame:
    if isinstance(sheet, int):
        return cells.where(F.col("sheet_index") == sheet)
    return cells.where(F.col("sheet") == sheet)


def sheet_table(cells: DataFrame, sheet: str | int, header_row: int = 1,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One sheet as a table: row ``header_row`` names the columns, the rows
    below it are the data, one output row per ``(file, row)``.

    ``sheet`` is a name or a 0-based position.  ``columns`` keeps only those
    header names, in that order; without it the header cells are read first
    (one small query over a single row of the sheet).  Rows with no cell in
    the chosen columns are dropped.
    """
    picked = _pick(cells, sheet)
    header = picked.where(F.col("row") == header_row).select("col", F.trim("value").alias("name"))
    if columns is None:
        names = [(r["col"], r["name"]) for r in header.orderBy("col").collect()]
    else:
        found = {r["name"]: r["col"] for r in header.where(F.col("name").isin(*columns)).collect()}
        missing = [c for c in columns if c not in found]
        if missing:
            raise KeyError(f"columns {missing} not in the header of sheet {sheet!r}")
        names = [(found[c], c) for c in columns]
    body = picked.where(F.col("row") > header_row).where(F.col("col").isin(*[c for c, _ in names]))
    return body.groupBy("file", "row").agg(
        *[F.max(F.when(F.col("col") == c, F.col("value"))).alias(n) for c, n in names])


def cell_range(cells: DataFrame, sheet: str | int, rows: tuple[int, int], cols: Sequence[int],
               anchor: tuple[int, int] | None = None, anchor_name: str = "anchor") -> DataFrame:
    """The inclusive 1-based block ``rows`` x ``cols`` of one sheet, one
    output row per sheet row with columns ``c{col}``; the ``anchor`` cell's
    value is copied to every row.  A workbook without a value in the anchor
    cell fails the query."""
    picked = _pick(cells, sheet)
    first, last = rows
    block = (picked.where(F.col("row").between(first, last) & F.col("col").isin(*cols))
             .groupBy("file", "row")
             .agg(*[F.max(F.when(F.col("col") == c, F.col("value"))).alias(f"c{c}") for c in cols]))
    if anchor is None:
        return block
    a_row, a_col = anchor
    value = (picked.where((F.col("row") == a_row) & (F.col("col") == a_col))
             .groupBy("file").agg(F.max("value").alias("_anchor")))
    joined = block.join(value, "file", "left")
    checked = F.when(F.col("_anchor").isNull(),
                     F.raise_error(F.lit(f"anchor cell ({a_row}, {a_col}) of sheet {sheet!r} is empty"))
                     ).otherwise(F.col("_anchor"))
    return joined.withColumn(anchor_name, checked.cast("string")).drop("_anchor")


def literal_table(spark: SparkSession, columns: Mapping[str, object]) -> DataFrame:
    """A constant table: a list gives one value per row, a scalar repeats
    down every row (one row when every value is a scalar).  Column types
    follow the values; text is kept as given."""
    lengths = [len(v) for v in columns.values() if isinstance(v, (list, tuple))]
    n = max(lengths) if lengths else 1
    data = {k: (list(v) + [None] * (n - len(v)) if isinstance(v, (list, tuple)) else [v] * n)
            for k, v in columns.items()}
    return spark.createDataFrame(pd.DataFrame(data))


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A placeholder with a header and no rows."""
    return spark.createDataFrame([], schema)
