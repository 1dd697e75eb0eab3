"""Key reconciliation of the securities return against its submitted detail.

For every record type, the set of ISINs and the set of customers (``ndg``) in
the source records of a snapshot must equal the sets in the detail that was
submitted.  Record type ``4141002`` carries no ISIN check.  Keys compare after
trimming outer white space and upper-casing; null keys are left out.

The comparison works on distinct keys per (record type, key kind): both sides
are deduplicated map-side before one full outer join, so a customer holding a
tenth of all rows costs one row per side.  Source rows whose key went missing
are found with a semi join against the (small) set of missing keys and keep
their amounts as evidence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import fixed_number
from ..functions.text import normalize_code
from ..operators import relational as R
from ..session import run_dir
from ..sources import files
from ..sources.tables import read_table, snapshot_scan
from . import defaults
from .securities import ISIN_SLOT, emitted_only, type_number

# Record types whose ISIN set is not compared.
NO_ISIN_CHECK = ("4141002",)
# Money slots shown as evidence for each record type.
EVIDENCE_SLOTS = {
    "0162504": ("slot14", "slot25"),
    "4141051": ("slot7",),
    "4141002": ("slot3",),
    "4140151": ("slot10", "slot11"),
    "4140153": ("slot10", "slot11"),
}
KINDS = ("isin", "customer")


def _type_tag() -> Column:
    """The record type written as in the type list (numeric compare)."""
    rt = type_number("record_type")
    tag = F.lit(None).cast("string")
    for t in ISIN_SLOT:
        tag = F.when(rt == F.lit(int(t)).cast("decimal(38,6)"), F.lit(t)).otherwise(tag)
    return tag


def keyed_rows(records: DataFrame) -> DataFrame:
    """Rows with ``record_type_tag``, normalised ``isin`` and ``customer``."""
    tag = _type_tag()
    isin = F.lit(None).cast("string")
    for t, slot in ISIN_SLOT.items():
        isin = F.when(tag == t, normalize_code(F.col(slot))).otherwise(isin)
    return (records.withColumn("record_type_tag", tag).where(F.col("record_type_tag").isNotNull())
            .withColumn("isin", isin).withColumn("customer", normalize_code("ndg")))


def key_pairs(rows: DataFrame) -> DataFrame:
    """Distinct ``(record_type_tag, kind, key)`` of both key kinds."""
    isin = rows.where(~F.col("record_type_tag").isin(*NO_ISIN_CHECK)).select(
        "record_type_tag", F.lit("isin").alias("kind"), F.col("isin").alias("key"))
    customer = rows.select("record_type_tag", F.lit("customer").alias("kind"), F.col("customer").alias("key"))
    return isin.unionByName(customer).where(F.col("key").isNotNull()).distinct()


def submitted_detail_of(records: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    """The detail as submitted: keys of the emitted records of the snapshot."""
    return key_pairs(keyed_rows(emitted_only(snapshot_scan(records, report_dt, snapshot_dt))))


def compare_key_sets(source: DataFrame, detail: DataFrame) -> DataFrame:
    """Per (record type, kind): both set sizes, missing and extra counts, equality."""
    out = R.compare_sets(source, detail, "key", ["record_type_tag", "kind"])
    return out.select("record_type_tag", "kind", F.col("left_keys").alias("source_keys"),
                      F.col("right_keys").alias("detail_keys"), "missing", "extra", F.col("equal").alias("match"))


def missing_rows_of(rows: DataFrame, source: DataFrame, detail: DataFrame) -> DataFrame:
    """Source rows whose ISIN or customer is absent from the detail, with
    their money slots read as amounts (fixed-width cents)."""
    missing = source.join(detail, ["record_type_tag", "kind", "key"], "left_anti")
    evidence = F.lit(None).cast("string")
    for t, slots in EVIDENCE_SLOTS.items():
        text = F.concat_ws(" | ", *[F.concat(F.lit(f"{s}: "), F.coalesce(
            F.format_number(fixed_number(F.col(s), 2), 2), F.lit("N/A"))) for s in slots])
        evidence = F.when(F.col("record_type_tag") == t, text).otherwise(evidence)
    per_kind = [rows.select("record_type_tag", F.lit(k).alias("kind"), F.col(k).alias("key"), "rec_seq",
                            "ndg", evidence.alias("amounts")) for k in KINDS]
    candidates = per_kind[0].unionByName(per_kind[1])
    return candidates.join(missing, ["record_type_tag", "kind", "key"], "left_semi")


def securities_key_reconciliation_of(records: DataFrame, report_dt, snapshot_dt,
                                     detail: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(summary, missing rows)`` for one snapshot.

    ``detail`` holds ``record_type_tag, kind, key`` as submitted; by default
    it is the emitted records of the snapshot.
    """
    rows = keyed_rows(snapshot_scan(records, report_dt, snapshot_dt))
    source = key_pairs(rows)
    detail = detail if detail is not None else submitted_detail_of(records, report_dt, snapshot_dt)
    return compare_key_sets(source, detail), missing_rows_of(rows, source, detail)


def securities_key_reconciliation(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                                  snapshot_dt=defaults.SNAPSHOT_DT, out_dir: str | None = None,
                                  run_at: dt.datetime | None = None) -> DataFrame:
    """Write summary and missing rows as a report; return the summary."""
    summary, missing = securities_key_reconciliation_of(read_table(spark, data_dir, "slot_records"),
                                                        report_dt, snapshot_dt)
    folder = files.write_report({"summary": summary, "missing_rows": missing},
                                out_dir or run_dir(spark, "securities_key_reconciliation"), run_at)
    return spark.read.parquet(f"{folder}/summary")


# The summary stated in SQL (DuckDB) for the default snapshot, for testing the job above.
_NORM = "upper(regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g'))"
_TYPE = "TRY_CAST(regexp_replace(record_type, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS DECIMAL(38,6))"
_ROWS = f"""
  SELECT *, CASE {_TYPE} WHEN 162504 THEN '0162504' WHEN 4140151 THEN '4140151' WHEN 4140153 THEN '4140153'
                 WHEN 4141002 THEN '4141002' WHEN 4141051 THEN '4141051' END AS tag,
            CASE {_TYPE} WHEN 162504 THEN {_NORM.format(c='slot6')} WHEN 4140151 THEN {_NORM.format(c='slot4')}
                 WHEN 4140153 THEN {_NORM.format(c='slot4')} WHEN 4141002 THEN {_NORM.format(c='slot1')}
                 WHEN 4141051 THEN {_NORM.format(c='slot3')} END AS isin,
            {_NORM.format(c='ndg')} AS customer
  FROM slot_records WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-01-10'
"""


def _pairs_sql(where: str) -> str:
    return f"""
  SELECT DISTINCT tag, 'isin' AS kind, isin AS key FROM r WHERE tag IS NOT NULL AND tag <> '4141002'
    AND isin IS NOT NULL {where}
  UNION
  SELECT DISTINCT tag, 'customer', customer FROM r WHERE tag IS NOT NULL AND customer IS NOT NULL {where}"""


SECURITIES_KEY_RECONCILIATION_SQL = f"""
WITH r AS ({_ROWS}),
s AS ({_pairs_sql('')}),
d AS ({_pairs_sql('AND output_marker IS NOT NULL')}),
j AS (
  SELECT coalesce(s.tag, d.tag) AS tag, coalesce(s.kind, d.kind) AS kind,
         s.key IS NOT NULL AS in_s, d.key IS NOT NULL AS in_d
  FROM s FULL OUTER JOIN d ON s.tag = d.tag AND s.kind = d.kind AND s.key = d.key
)
SELECT tag AS record_type_tag, kind, count(*) FILTER (WHERE in_s) AS source_keys,
       count(*) FILTER (WHERE in_d) AS detail_keys,
       count(*) FILTER (WHERE in_s AND NOT in_d) AS missing, count(*) FILTER (WHERE in_d AND NOT in_s) AS extra,
       count(*) FILTER (WHERE in_s AND NOT in_d) = 0 AND count(*) FILTER (WHERE in_d AND NOT in_s) = 0 AS match
FROM j GROUP BY 1, 2
"""
