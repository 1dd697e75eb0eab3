"""Risk-form returns: line items from workbook cells, and reconciliation of the
submitted XML fields with them.

A workbook arrives as a long table of cells ``(sheet, row, col, value)``,
rows and columns counted from 1, values as text.  Each form keeps the rows of
a fixed band; the line item is in column E, the amount in column F, and only
non-zero amounts become numbered line items:

=====  =======  ==========================  =================================
Form   Rows     Amount                      Line item and extra columns
=====  =======  ==========================  =================================
GVKI   5-44     truncated to an integer     unchanged; ``date_bil`` from F44
GVKIP  5-44     rounded half to even        padded to 3 if numeric; its
                                            planning date from F44
SAKI   5-65     truncated to an integer     unchanged; ``numb`` and ``perc``
                                            always null
=====  =======  ==========================  =================================

Text amounts pass through unchanged.  Numbering is per form in row order (a
window over one form's forty-odd rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip, zero_pad
from ..operators import relational as R

LINE_COL, AMOUNT_COL = 5, 6
# (form, first row, last row, row of the billing date or None)
LAYOUTS = (("GVKI", 5, 44, 44), ("GVKIP", 5, 44, 44), ("SAKI", 5, 65, None))
FORMS = tuple(f for f, *_ in LAYOUTS)


def _workbook_keys(cells: DataFrame) -> list[str]:
    """Cells read from several workbooks carry their ``file``; it keeps them apart."""
    return ["file"] if "file" in cells.columns else []


def _band(cells: DataFrame) -> DataFrame:
    """One row per (form, row) inside its band, with line item and amount text."""
    in_band = F.lit(False)
    for form, first, last, _ in LAYOUTS:
        in_band = in_band | ((F.col("sheet") == form) & F.col("row").between(first, last))
    return (cells.where(in_band & F.col("col").isin(LINE_COL, AMOUNT_COL))
            .groupBy(*_workbook_keys(cells), F.col("sheet").alias("form"), "row")
            .agg(F.max(F.when(F.col("col") == LINE_COL, F.col("value"))).alias("line_raw"),
                 F.max(F.when(F.col("col") == AMOUNT_COL, F.col("value"))).alias("amount_raw")))


def _dates(cells: DataFrame) -> DataFrame:
    """Billing date per form: ``yyyyMMdd`` number in column F of its date row."""
    cond = F.lit(False)
    for form, _, _, date_row in LAYOUTS:
        if date_row is not None:
            cond = cond | ((F.col("sheet") == form) & (F.col("row") == date_row))
    raw = strip(F.col("value")).try_cast("decimal(20,6)").cast("bigint").cast("string")
    return (cells.where(cond & (F.col("col") == AMOUNT_COL))
            .select(*_workbook_keys(cells), F.col("sheet").alias("form"),
                    F.date_format(F.try_to_date(raw, "yyyyMMdd"), "dd/MM/yyyy").alias("date_bil")))


def risk_form_inputs_of(cells: DataFrame, entity: str) -> DataFrame:
    """Numbered non-zero line items of the three forms in one table.

    Columns: ``form, id_number, entity, line_item, amount, date_bil, numb,
    perc``; ``date_bil`` holds the planning date for GVKIP and is null for
    SAKI.  Cells of several workbooks (with a ``file`` column, as
    :func:`~vigilo.sources.workbooks.read_workbook_cells` gives them) are
    numbered per workbook, and ``file`` leads the columns.
    """
    band = _band(cells)
    number = strip(F.col("amount_raw")).try_cast("decimal(38,6)")
    kept = band.where(F.col("amount_raw").isNotNull() & (number.isNull() | (number != 0)))
    truncated = number.cast("bigint").cast("string")
    rounded = F.bround(number, 0).cast("bigint").cast("string")
    amount = F.when(number.isNull(), F.col("amount_raw")).when(F.col("form") == "GVKIP", rounded).otherwise(truncated)
    line = strip(F.col("line_raw"))
    numeric_line = line.rlike(r"^[0-9]+(\.[0-9]*)?$")
    line_item = F.when((F.col("form") == "GVKIP") & numeric_line,
                       zero_pad(line.try_cast("decimal(38,6)").cast("bigint").cast("string"), 3)) \
        .otherwise(F.col("line_raw"))
    keys = _workbook_keys(cells)
    numbered = R.number_rows(kept, [*keys, "form"], ["row"], "id_number")
    out = numbered.join(_dates(cells), [*keys, "form"], "left").select(
        *keys, "form", "id_number", F.lit(entity).alias("entity"), line_item.alias("line_item"),
        amount.alias("amount"), "date_bil",
        F.lit(None).cast("string").alias("numb"), F.lit(None).cast("string").alias("perc"))
    return out


FIELD_SCHEMA = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("FELD", T.ArrayType(T.StructType([
        T.StructField("_pos", T.StringType()), T.StructField("_VALUE", T.StringType())]))),
])


def read_form_fields(spark: SparkSession, path: str) -> DataFrame:
    """``(form, ordinal, pos, value)`` of the fields of each form, numbered in document order.

    A form that is submitted again replaces the earlier one; of several files
    the last by name counts.
    """
    forms = spark.read.format("xml").option("rowTag", "FORMULAR").schema(FIELD_SCHEMA).load(path)
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    placed = forms.select(F.col("_name").alias("form"), "FELD", place.alias("place")).where(F.col("form").isin(*FORMS))
    return (placed.groupBy("form").agg(F.max_by("FELD", "place").alias("fields"))
            .select("form", F.posexplode("fields").alias("ordinal", "f"))
            .select("form", "ordinal", F.col("f._pos").alias("pos"), F.col("f._VALUE").alias("value")))


def risk_form_reconciliation_of(fields: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(totals per form, line differences)`` between submitted fields and line items.

    Positions compare as three-character numbers; values as decimals, text
    that is not a number left out.  Totals take every value; lines take those
    with a position.  The last of repeated positions counts, a position absent
    from one side is 0 there, and only lines that differ are returned.
    """
    xml = fields.select("form", "ordinal", zero_pad(F.col("pos"), 3).alias("pos"),
                        strip("value").try_cast("decimal(38,2)").alias("value"))
    src = items.select("form", F.struct(*_workbook_keys(items), "id_number").alias("ordinal"),
                       zero_pad(F.col("line_item"), 3).alias("pos"),
                       strip("amount").try_cast("decimal(38,2)").alias("value"))
    xml_t = xml.groupBy("form").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("submitted"))
    src_t = src.groupBy("form").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("input"))
    totals = (xml_t.join(src_t, "form", "full_outer")
              .select("form", F.coalesce("submitted", F.lit(0)).cast("decimal(38,2)").alias("submitted"),
                      F.coalesce("input", F.lit(0)).cast("decimal(38,2)").alias("input"))
              .withColumn("match", F.col("submitted") == F.col("input")))
    placed = F.col("pos").isNotNull() & F.col("value").isNotNull()
    lines = R.reconcile_lines(xml.where(placed), src.where(placed), ["form", "pos"], "value", "ordinal")
    return totals, lines.where(~F.col("match"))


def risk_form_reconciliation_report_of(fields: DataFrame, items: DataFrame) -> DataFrame:
    """Both levels of the reconciliation in one table.

    ``level`` is ``form`` for the totals of every form (``pos`` null) and
    ``line`` for each position that differs or lies on one side only.
    """
    totals, lines = risk_form_reconciliation_of(fields, items)
    by_form = totals.select(F.lit("form").alias("level"), "form", F.lit(None).cast("string").alias("pos"),
                            "submitted", "input", "match")
    by_line = lines.select(F.lit("line").alias("level"), "form", "pos",
                           F.col("submitted").cast("decimal(38,2)").alias("submitted"),
                           F.col("source").cast("decimal(38,2)").alias("input"), "match")
    return by_form.unionByName(by_line)


def write_form_fields(fields: DataFrame, path: str) -> None:
    """Write ``(form, pos, value)`` rows as one ``FORMULAR`` element per form, its fields by position.

    A form has as many fields as its layout has lines, so it fits one row.
    """
    field = F.struct(F.col("pos").alias("_pos"), F.col("value").alias("_VALUE"))
    rows = fields.groupBy(F.col("form").alias("_name")).agg(F.array_sort(F.collect_list(field)).alias("FELD"))
    rows.write.mode("errorifexists").format("xml").options(rowTag="FORMULAR", rootTag="WIDAT").save(path)
