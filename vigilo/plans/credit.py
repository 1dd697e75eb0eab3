"""Credit-register message controls.

``credit_obs`` holds one row per observation (``Obs``) of the credit-register
XML messages, tagged with the file it came from and the dataset it belongs to
(``T1M:BBK_ANCRDT_INSTRMNT_C`` and so on).  The controls are the submitted-side
figures a reporter compares with its source: observation counts per dataset,
one exact distinct count and two amount sums.

All seven controls come out of one aggregation, grouped by ``report_dt`` when
several months are wanted; the distinct count is the only non-additive part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import MONEY, is_close
from ..functions.text import is_blank
from ..session import run_dir
from ..sources import files
from ..sources.messages import read_messages
from ..sources.tables import as_date, read_table
from . import defaults

NOT_APPLICABLE = "NOT_APPL"
# Amount text accepted as a decimal number.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
AMOUNT_KIND = "decimal(38,6)"

# Dataset suffixes, matched on the part of dataset_type after the colon.
ENTITY = "RIAD_ENTTY_C"
INSTRUMENT = "ANCRDT_INSTRMNT_C"
FINANCIAL = "ANCRDT_FNNCL_C"
ENTITY_INSTRUMENT = "ANCRDT_ENTTY_INSTRMNT_C"
ENTITY_DEFAULT = "ANCRDT_ENTTY_DFLT_C"
ACCOUNTING = "ANCRDT_ACCNTNG_C"

OBS_ATTRIBUTES = ("cp_id", "instrmnt_id", "otstndng_nmnl_amnt", "accrd_intrst")
AMOUNT_ATTRIBUTES = ("otstndng_nmnl_amnt", "accrd_intrst")


def dataset_is(suffix: str) -> Column:
    return F.substring_index(F.col("dataset_type"), ":", -1).endswith(suffix)


def filled(c: str) -> Column:
    return ~is_blank(c)


def amount_value(c: str) -> Column:
    """Amount text as a number: ``NOT_APPL`` is 0, malformed text is null."""
    text = F.col(c)
    return (F.when(text == NOT_APPLICABLE, F.lit(0).cast(AMOUNT_KIND))
            .when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(AMOUNT_KIND)))


def amount_malformed(c: str) -> Column:
    text = F.col(c)
    return text.isNotNull() & (text != NOT_APPLICABLE) & ~text.rlike(DECIMAL_TEXT)


def control_aggregates() -> list[tuple[int, Column, Column]]:
    """``(control, value aggregate, rejected aggregate)`` for the seven controls.

    Amount sums keep all decimals, so that sums of parts can be added before
    they are rounded."""
    fin = dataset_is(FINANCIAL)
    zero = F.lit(0).cast("bigint")

    def amount_sum(c):
        return F.coalesce(F.sum(F.when(fin, amount_value(c))), F.lit(0)).cast(AMOUNT_KIND)

    return [
        (1, F.count_if(dataset_is(ENTITY) & filled("cp_id")), zero),
        (2, F.count_distinct(F.when(dataset_is(INSTRUMENT) & filled("instrmnt_id"), F.col("instrmnt_id"))), zero),
        (3, F.count_if(fin & filled("instrmnt_id")), zero),
        (4, amount_sum("otstndng_nmnl_amnt"), F.count_if(fin & amount_malformed("otstndng_nmnl_amnt"))),
        (5, amount_sum("accrd_intrst"), F.count_if(fin & amount_malformed("accrd_intrst"))),
        (6, F.count_if(dataset_is(ENTITY_INSTRUMENT) & filled("instrmnt_id")), zero),
        (7, F.count_if(dataset_is(ENTITY_DEFAULT) & filled("cp_id")), zero),
    ]


def controls_of(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The seven controls as rows ``(*by, control, value, rejected)``."""
    aggs = control_aggregates()
    wide = obs.groupBy(*by).agg(*[a.alias(f"v{n}") for n, a, _ in aggs],
                                *[r.alias(f"r{n}") for n, _, r in aggs])
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("control"), F.col(f"v{n}").cast(MONEY).alias("value"),
                 F.col(f"r{n}").cast("bigint").alias("rejected")) for n, _, _ in aggs]))
    return wide.select(*by, rows.alias("c")).select(*by, "c.control", "c.value", "c.rejected")


def credit_message_controls_of(obs: DataFrame, report_dt) -> DataFrame:
    return controls_of(obs.where(F.col("report_dt") == F.lit(as_date(report_dt))))


def credit_quarterly_count_of(obs: DataFrame) -> DataFrame:
    rows = obs.where(dataset_is(ACCOUNTING) & filled("instrmnt_id"))
    return rows.agg(F.count_distinct("instrmnt_id").alias("distinct_instruments"))


def credit_amount_rejects_of(obs: DataFrame, report_dt) -> DataFrame:
    """Financial observations whose amount text is neither a number nor
    ``NOT_APPL``: one row per observation and attribute, value as given."""
    rows = obs.where((F.col("report_dt") == F.lit(as_date(report_dt))) & dataset_is(FINANCIAL))
    bad = F.filter(F.array(*[
        F.when(amount_malformed(c), F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")))
        for c in AMOUNT_ATTRIBUTES]), lambda x: x.isNotNull())
    return (rows.select("file_name", "obs_no", F.explode(bad).alias("b"))
            .select("file_name", "obs_no", "b.attribute", "b.value"))


# --------------------------------------------------------------------------
# Monthly reconciliation: submitted controls against the source extract

# Control number, label, source sheet and what is taken from it: a row count,
# or the sum of one amount column of the financial sheet.
CONTROL_SOURCES = (
    (1, "RIAD CP_ID count", "entity", None),
    (2, "instrument ID count", "instrument", None),
    (3, "financial INSTRMNT_ID count", "financial", None),
    (4, "financial OTSTNDNG_NMNL_AMNT", "financial", "OTSTNDNG_NMNL_AMNT"),
    (5, "financial ACCRD_INTRST", "financial", "ACCRD_INTRST"),
    (6, "entity-instrument count", "entity_instrument", None),
    (7, "entity default CP_ID count", "entity_default", None),
)
# Amount sums agree when they are close (one cent, or a relative 1e-9 for
# large sums); counts must be equal.
AMOUNT_TOLERANCE = 0.01


def source_figures_of(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """``(control, source)``: the source-side figure of each control.

    Counts are sheet rows; amounts sum the column read as a number, text that
    is not a number counting as absent.  Each sheet is scanned once for all
    of its figures (one partial aggregate per partition), so only seven rows
    are combined.
    """
    parts = []
    for sheet in dict.fromkeys(s for _, _, s, _ in CONTROL_SOURCES):
        figures = []
        for control, _, of_sheet, column in CONTROL_SOURCES:
            if of_sheet != sheet:
                continue
            if column is None:
                value = F.count(F.lit(1)).cast(MONEY)
            else:
                number = F.trim(F.col(column).cast("string")).try_cast(AMOUNT_KIND)
                value = F.coalesce(F.sum(number), F.lit(0)).cast(MONEY)
            figures.append(F.struct(F.lit(control).alias("control"), value.alias("source")))
        parts.append(sheets[sheet].agg(F.array(*figures).alias("f"))
                     .select(F.inline("f")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def credit_monthly_reconciliation_of(obs: DataFrame, sheets: Mapping[str, DataFrame],
                                     report_dt) -> DataFrame:
    """The seven controls of one month's messages against the source sheets.

    ``sheets`` maps ``entity``, ``instrument``, ``financial``,
    ``entity_instrument`` and ``entity_default`` to the extract the messages
    were built from.  One row per control: ``control, check, submitted,
    source, difference, match``; counts match when equal, amounts when
    :func:`is_close` within ``AMOUNT_TOLERANCE``.
    """
    submitted = credit_message_controls_of(obs, report_dt).select(
        "control", F.col("value").alias("submitted"))
    labels = obs.sparkSession.createDataFrame(
        [(c, label, column is not None) for c, label, _, column in CONTROL_SOURCES],
        "control int, check string, is_amount boolean")
    both = F.broadcast(labels).join(submitted, "control", "left").join(source_figures_of(sheets), "control", "left")
    difference = (F.col("submitted") - F.col("source")).cast(MONEY)
    match = F.when(F.col("is_amount"), is_close("submitted", "source", AMOUNT_TOLERANCE)) \
        .otherwise(difference == 0)
    return both.select("control", "check", "submitted", "source", difference.alias("difference"),
                       F.coalesce(match, F.lit(False)).alias("match"))


# --------------------------------------------------------------------------
# Messages as received


def import_messages(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The observations of all message files in the folder ``path``, as the controls take them.

    Files that cannot be read are listed with their reason in the table
    ``unreadable`` of the output folder and give no observations.
    """
    folder = out_dir or run_dir(spark, "credit_messages")
    obs, unreadable = read_messages(spark, path, [name.upper() for name in OBS_ATTRIBUTES])
    files.run_all([lambda: obs.toDF("file_name", "dataset_type", "obs_no", *OBS_ATTRIBUTES).write.parquet(f"{folder}/observations"),
                   lambda: unreadable.write.parquet(f"{folder}/unreadable")])
    return spark.read.parquet(f"{folder}/observations")


# --------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def credit_message_controls(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT) -> DataFrame:
    return credit_message_controls_of(read_table(spark, data_dir, "credit_obs"), report_dt)


def credit_quarterly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_quarterly_count_of(read_table(spark, data_dir, "credit_obs"))


def credit_amount_rejects(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT) -> DataFrame:
    return credit_amount_rejects_of(read_table(spark, data_dir, "credit_obs"), report_dt)


# --------------------------------------------------------------------------
# The same figures stated in SQL (DuckDB dialect), for testing the jobs above.

_DS = "regexp_extract(dataset_type, '[^:]*$')"
_OK_AMOUNT = "regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')"


def _amount_sql(c: str) -> str:
    ok = _OK_AMOUNT.format(c=c)
    return (f"CAST(coalesce(sum(CASE WHEN {c} = 'NOT_APPL' THEN 0 WHEN {ok} THEN CAST(trim({c}) AS DECIMAL(38,6)) END)"
            f" FILTER (WHERE fin), 0) AS DECIMAL(38,2))")


def _rejected_sql(c: str) -> str:
    ok = _OK_AMOUNT.format(c=c)
    return f"count(*) FILTER (WHERE fin AND {c} IS NOT NULL AND {c} <> 'NOT_APPL' AND NOT {ok})"


CREDIT_MESSAGE_CONTROLS_SQL = f"""
WITH o AS (
  SELECT *, {_DS} AS ds, {_DS} LIKE '%ANCRDT_FNNCL_C' AS fin,
         cp_id IS NOT NULL AND trim(cp_id) <> '' AS has_cp,
         instrmnt_id IS NOT NULL AND trim(instrmnt_id) <> '' AS has_instr
  FROM credit_obs WHERE report_dt = DATE '2025-12-31'
), a AS (
  SELECT count(*) FILTER (WHERE ds LIKE '%RIAD_ENTTY_C' AND has_cp) AS v1,
         count(DISTINCT CASE WHEN ds LIKE '%ANCRDT_INSTRMNT_C' AND has_instr THEN instrmnt_id END) AS v2,
         count(*) FILTER (WHERE fin AND has_instr) AS v3,
         {_amount_sql('otstndng_nmnl_amnt')} AS v4, {_rejected_sql('otstndng_nmnl_amnt')} AS r4,
         {_amount_sql('accrd_intrst')} AS v5, {_rejected_sql('accrd_intrst')} AS r5,
         count(*) FILTER (WHERE ds LIKE '%ANCRDT_ENTTY_INSTRMNT_C' AND has_instr) AS v6,
         count(*) FILTER (WHERE ds LIKE '%ANCRDT_ENTTY_DFLT_C' AND has_cp) AS v7
  FROM o
)
SELECT 1 AS control, CAST(v1 AS DECIMAL(38,2)) AS value, CAST(0 AS BIGINT) AS rejected FROM a
UNION ALL SELECT 2, CAST(v2 AS DECIMAL(38,2)), 0 FROM a
UNION ALL SELECT 3, CAST(v3 AS DECIMAL(38,2)), 0 FROM a
UNION ALL SELECT 4, v4, r4 FROM a
UNION ALL SELECT 5, v5, r5 FROM a
UNION ALL SELECT 6, CAST(v6 AS DECIMAL(38,2)), 0 FROM a
UNION ALL SELECT 7, CAST(v7 AS DECIMAL(38,2)), 0 FROM a
"""

CREDIT_QUARTERLY_COUNT_SQL = f"""
SELECT count(DISTINCT instrmnt_id) AS distinct_instruments
FROM credit_obs
WHERE {_DS} LIKE '%ANCRDT_ACCNTNG_C' AND instrmnt_id IS NOT NULL AND trim(instrmnt_id) <> ''
"""

CREDIT_AMOUNT_REJECTS_SQL = f"""
WITH f AS (
  SELECT * FROM credit_obs
  WHERE report_dt = DATE '2025-12-31' AND {_DS} LIKE '%ANCRDT_FNNCL_C'
)
SELECT file_name, obs_no, 'otstndng_nmnl_amnt' AS attribute, otstndng_nmnl_amnt AS value FROM f
WHERE otstndng_nmnl_amnt IS NOT NULL AND otstndng_nmnl_amnt <> 'NOT_APPL'
  AND NOT {_OK_AMOUNT.format(c='otstndng_nmnl_amnt')}
UNION ALL
SELECT file_name, obs_no, 'accrd_intrst', accrd_intrst FROM f
WHERE accrd_intrst IS NOT NULL AND accrd_intrst <> 'NOT_APPL' AND NOT {_OK_AMOUNT.format(c='accrd_intrst')}
"""
