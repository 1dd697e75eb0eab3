"""Line items of the three risk forms, straight from delivered xlsx workbooks.

A workbook is a zip file of XML parts.  One small step unzips it; Spark's XML
functions read the parts and everything else is column work on one row per
workbook, so nothing is shuffled and any number of workbooks spreads over the
cluster.

On the forms ``GVKI``, ``GVKIP`` and ``SAKI`` column E holds the line item and
column F its amount.  A form that is missing, has no valid date or cannot be
read gives no line items and is listed with its reason, as is a workbook that
cannot be opened.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip, zero_pad
from ..session import run_dir
from ..sources import files
from ..sources.tables import read_table

# First and last row of each form, and the row whose amount column holds the date.
FORMS = (("GVKI", 5, 44, 44), ("GVKIP", 5, 44, 44), ("SAKI", 5, 65, None))
NUMBER = "decimal(38,10)"
XML = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true", "mode": "PERMISSIVE"}

# The parts of a workbook as far as they are read here. A text is whole or in runs of one format.
TEXT = "t: struct<_VALUE: string, _space: string>, r: array<struct<t: struct<_VALUE: string, _space: string>>>"
BOOK = "sheets struct<sheet: array<struct<_name: string, _id: string>>>"
LINKS = "Relationship array<struct<_Id: string, _Target: string>>"
STRINGS = f"si array<struct<{TEXT}>>"
SHEET = ("sheetData struct<row: array<struct<_r: int, c: array<struct<_r: string, _t: string, v: string, "
         f"is: struct<{TEXT}>>>>>>")


def unzipped(books: DataFrame) -> DataFrame:
    """Each row of ``books`` with its ``parts`` (name to XML text) instead of ``content``; null if it cannot be opened."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for content in batch.pop("content"):
                try:
                    with zipfile.ZipFile(io.BytesIO(content or b"")) as book:
                        found.append({name: book.read(name).decode() for name in book.namelist() if name.endswith((".xml", ".rels"))})
                except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, RuntimeError):
                    found.append(None)
            yield batch.assign(parts=found)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in books.schema if f.name != "content")
    return books.mapInPandas(parts, f"{schema}, parts map<string, string>")


def _text(item: Column) -> Column:
    """The text of a shared or inline string, whole or put together from its runs."""
    runs = F.array_join(F.transform(item["r"], lambda run: run["t"]["_VALUE"]), "")
    return F.coalesce(item["t"]["_VALUE"], F.when(item["r"].isNotNull(), runs), F.lit(""))


def _cell(row: Column, letter: str) -> Column:
    """(text, number) of a row's cell in one column; text cells have no number, empty cells neither."""
    cell = F.get(F.filter(row["c"], lambda c: F.regexp_extract(c["_r"], "^[A-Z]+", 0) == letter), F.lit(0))
    kind = F.coalesce(cell["_t"], F.lit("n"))
    text = (F.when(kind == "s", F.get(F.col("strings"), cell["v"].try_cast("int")))
            .when(kind == "inlineStr", _text(cell["is"])).otherwise(cell["v"]))
    number = F.when(kind.isin("n", "b"), cell["v"].try_cast(NUMBER))
    return F.struct(F.when(text != "", text).alias("text"), number.alias("number"))


def form_lines(books: DataFrame) -> DataFrame:
    """One row per workbook and form: ``date_bil``, its non-zero ``lines`` in order, and the ``reason`` if it is skipped."""
    opened = unzipped(books)
    part = F.col("parts").__getitem__
    parsed = opened.withColumns({
        "sheets": F.from_xml(part("xl/workbook.xml"), BOOK, XML)["sheets"]["sheet"],
        "links": F.from_xml(part("xl/_rels/workbook.xml.rels"), LINKS, XML)["Relationship"],
        "strings": F.transform(F.from_xml(part("xl/sharedStrings.xml"), STRINGS, XML)["si"], _text)})
    forms = F.explode(F.array(*[F.struct(F.lit(name).alias("form"), F.lit(first).alias("first"), F.lit(last).alias("last"),
                                         F.lit(dated).cast("int").alias("dated")) for name, first, last, dated in FORMS]))
    each = parsed.withColumn("f", forms).select("*", "f.*")
    sheet = F.get(F.filter("sheets", lambda s: s["_name"] == F.col("form")), F.lit(0))
    target = F.get(F.filter("links", lambda link: link["_Id"] == F.col("sheet_id")), F.lit(0))["_Target"]
    # A target is relative to the workbook's folder, or absolute.
    name = F.when(F.col("target").startswith("/"), F.substring("target", 2, 1000)).otherwise(F.concat(F.lit("xl/"), "target"))
    rows = (each.withColumn("sheet_id", sheet["_id"]).withColumn("target", target)
            .withColumn("rows", F.from_xml(F.col("parts")[name], SHEET, XML)["sheetData"]["row"]))
    inside = F.array_sort(F.transform(F.filter("rows", lambda r: r["_r"].between(F.col("first"), F.col("last"))),
                                      lambda r: F.struct(r["_r"].alias("row"), _cell(r, "E").alias("item"), _cell(r, "F").alias("amount"))))
    cells = rows.withColumn("cells", inside)
    dated = F.get(F.filter("cells", lambda line: line["row"] == F.col("dated")), F.lit(0))["amount"]
    digits = F.coalesce(dated["number"].cast("bigint").cast("string"), strip(dated["text"]))
    date = F.when(digits.rlike("^[0-9]{8}$"), F.date_format(F.try_to_date(digits, "yyyyMMdd"), "dd/MM/yyyy"))
    filled = F.filter("cells", lambda line: line["amount"]["text"].isNotNull() & (F.coalesce(line["amount"]["number"], F.lit(1)) != 0))
    reason = (F.when(F.col("parts").isNull(), "the workbook cannot be opened")
              .when(F.col("sheets").isNull(), "the workbook has no list of sheets")
              .when(F.col("sheet_id").isNull(), "the form is missing")
              .when(F.col("rows").isNull(), "the form cannot be read")
              .when(F.col("dated").isNotNull() & F.col("date_bil").isNull(), "the form has no valid date"))
    return cells.withColumn("date_bil", date).select(
        *[c for c in books.columns if c != "content"], "form", "date_bil", filled.alias("lines"), reason.alias("reason"))


def line_items_of(forms: DataFrame) -> DataFrame:
    """Numbered line items of all forms that were not skipped."""
    lines = forms.where("reason is null").select("file_name", "form", "entity", "date_bil", F.posexplode("lines").alias("at", "line"))
    item, amount = F.col("line.item"), F.col("line.amount")
    item_text = F.coalesce(item["number"].cast("bigint").cast("string"), item["text"])
    trimmed = strip(item_text)
    padded = F.when(trimmed.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                    zero_pad(trimmed.try_cast(NUMBER).cast("bigint").cast("string"), 3)).otherwise(trimmed)
    planned = F.col("form") == "GVKIP"
    whole = F.when(planned, F.bround(amount["number"], 0)).otherwise(amount["number"]).cast("bigint").cast("string")
    return lines.select("file_name", "form", (F.col("at") + 1).alias("id_number"), "entity",
                        F.when(planned, padded).otherwise(item_text).alias("line_item"),
                        F.coalesce(whole, amount["text"]).alias("amount"), "date_bil")


def risk_form_workbook_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line items of every delivered workbook; written with the list of skipped forms and workbooks."""
    folder = out_dir or run_dir(spark, "risk_form_workbook_items")
    books = read_table(spark, data_dir, "risk_workbooks").select("file_name", "entity", "content")
    form_lines(books).write.mode("errorifexists").parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    skipped = forms.where("reason is not null").select("file_name", "form", "reason")
    files.run_all([lambda: line_items_of(forms).write.mode("errorifexists").partitionBy("form").parquet(f"{folder}/items"),
                   lambda: skipped.write.mode("errorifexists").options(**files.EXACT_CSV).csv(f"{folder}/skipped")])
    return spark.read.parquet(f"{folder}/items").select("file_name", "form", "id_number", "entity", "line_item", "amount", "date_bil")
