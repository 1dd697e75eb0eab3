"""Month-end validation of the hand-kept subledger.

The subledger arrives as text: dates written ``dd.MM.yyyy``, IDs that a
spreadsheet may have turned into floats (``4711.0``) and amounts that may be
``n/a``.  The validation

* splits the rows by reporting period (counted before any filtering),
* checks that every general-ledger account and every counterparty of the
  in-period rows exists in the reference tables at that month end, and
* runs eight row checks in one scan, keeping each offending row as evidence.

Reference tables are keyed by month end; they are read with an equality
filter on ``snapshot_dt`` and deduplicated before the anti joins, so the
joins shuffle (or broadcast, when adaptive execution sees they are small)
distinct keys only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.numbers import to_number
from ..operators import predicates as P
from ..session import run_dir
from ..sources import files
from ..sources.tables import as_date, read_table
from . import defaults

MATURITY_TYPES = ("Open-ended", "Fixed end date", "Overnight")
# Maturity types whose end date must be the day after the reporting date.
OPEN_MATURITIES = ("Open-ended", "Overnight")
# Currencies the subledger may book in (ISO 4217 codes).
CURRENCIES = ("EUR", "USD", "GBP", "CHF", "JPY", "PLN", "SEK", "DKK", "NOK", "CZK", "HUF", "RON",
              "CAD", "AUD", "CNY", "HKD", "SGD")

ROW_CHECKS = ("eur_amounts_equal", "currency_domain", "start_ok", "end_ok", "maturity_domain",
              "maturity_end", "encumbrance", "id_or_country")
REFERENTIAL_CHECKS = ("missing_accounts", "missing_sap", "missing_cp")
PERIOD_CHECK = "period"

ROW_KEY = ("reference_date", "gl_account", "sap_id_counterparty", "cp_id")


def period_text(period) -> str:
    return as_date(period).strftime("%d.%m.%Y")


def in_period(period) -> Column:
    """Rows whose reference date text is exactly the period; null is out."""
    return F.col("reference_date").eqNullSafe(F.lit(period_text(period)))


def ledger_period_split_of(ledger: DataFrame, period) -> DataFrame:
    inside = in_period(period)
    counts = ledger.agg(F.count_if(inside).alias("in_period"),
                        F.count_if(~inside).alias("out_period"))
    return counts.withColumn("ok", F.col("out_period") == 0)


def in_period_rows(ledger: DataFrame, period) -> DataFrame:
    return ledger.where(in_period(period))


def _at_month_end(table: DataFrame, period) -> DataFrame:
    return table.where(F.col("snapshot_dt") == F.lit(as_date(period)))


def ledger_missing_accounts_of(ledger: DataFrame, accounts: DataFrame, period) -> DataFrame:
    missing = P.references(in_period_rows(ledger, period), "gl_account",
                           _at_month_end(accounts, period), "gl_account")
    return missing.select(F.col("id").alias("gl_account"))


def ledger_missing_parties_of(ledger: DataFrame, parties: DataFrame, period) -> DataFrame:
    rows = in_period_rows(ledger, period)
    at_end = _at_month_end(parties, period)
    sap = P.references(rows, "sap_id_counterparty", at_end, "sap_id")
    cp = P.references(rows, "cp_id", at_end, "counterparty_id")
    return (sap.select(F.lit("sap").alias("kind"), "id")
            .unionByName(cp.select(F.lit("cp").alias("kind"), "id")))


def row_rules(period, currencies: Sequence[str] = CURRENCIES) -> list[tuple[str, Column]]:
    """The eight row checks as ``(name, predicate of a violating row)``."""
    p = as_date(period)
    end = parse_date("end_date")
    orig = to_number("exposure_amt_original_ccy", default=0)
    eur = to_number("exposure_amt_eur", default=0)
    eur_row = F.coalesce(F.col("original_ccy") == "EUR", F.lit(False))
    maturity_outside, maturity_end = P.maturity_inconsistent("maturity_type", end, p, MATURITY_TYPES,
                                                            OPEN_MATURITIES)
    return [
        ("eur_amounts_equal", eur_row & P.differs(orig, eur)),
        ("currency_domain", P.outside_domain("original_ccy", currencies)),
        ("start_ok", P.date_out_of_bound(parse_date("start_date"), "<=", p, on_invalid="pass")),
        ("end_ok", P.date_out_of_bound(end, ">", p, on_invalid="fail")),
        ("maturity_domain", maturity_outside),
        ("maturity_end", maturity_end),
        ("encumbrance", P.presence_mismatch("encumbrance_indicator", "type_encumbrance",
                                            "encumbered", "unencumbered")),
        ("id_or_country", P.none_filled(["cp_id", "country_region"])),
    ]


def _evidence(df: DataFrame) -> DataFrame:
    """Identifying values and the fields the row checks look at."""
    return df.select(
        *ROW_KEY, "original_ccy", "exposure_amt_original_ccy", "exposure_amt_eur", "start_date",
        "end_date", "maturity_type", "encumbrance_indicator", "type_encumbrance", "country_region")


def ledger_violation_detail_of(ledger: DataFrame, period,
                               currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """One row per (row check, offending in-period row); repeats are kept."""
    rows = _evidence(in_period_rows(ledger, period))
    rules = [(name, F.coalesce(bad, F.lit(False))) for name, bad in row_rules(period, currencies)]
    tags = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]),
                    lambda x: x.isNotNull())
    return rows.select(F.explode(tags).alias("check"), *rows.columns)


def ledger_row_checks_of(ledger: DataFrame, period, currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """Violations per row check, one row for each of the eight checks.

    All eight counts come from one aggregation over the in-period rows.
    """
    rows = in_period_rows(ledger, period)
    rules = row_rules(period, currencies)
    counts = rows.agg(*[F.count_if(F.coalesce(bad, F.lit(False))).alias(name) for name, bad in rules])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("violations")) for name, _ in rules
    ])).alias("r")).select("r.check", "r.violations")


def ledger_implied_fx_of(ledger: DataFrame, period) -> DataFrame:
    rows = in_period_rows(ledger, period).where(~F.col("original_ccy").eqNullSafe(F.lit("EUR")))
    orig = to_number("exposure_amt_original_ccy")
    eur = to_number("exposure_amt_eur")
    return rows.select(
        "original_ccy", "gl_account", "sap_id_counterparty",
        orig.alias("amount_original"), eur.alias("amount_eur"),
        F.when(eur != 0, orig.cast("double") / eur.cast("double")).alias("rate"))


def ledger_check_summary_of(ledger: DataFrame, accounts: DataFrame, parties: DataFrame, period,
                            currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """One line per check: the period check, three referential, eight row checks."""
    split = ledger_period_split_of(ledger, period).select(
        F.lit(PERIOD_CHECK).alias("check"), F.col("out_period").alias("issues"))
    accounts_n = ledger_missing_accounts_of(ledger, accounts, period).agg(
        F.lit("missing_accounts").alias("check"), F.count(F.lit(1)).alias("issues"))
    party_n = (ledger_missing_parties_of(ledger, parties, period)
               .groupBy(F.concat(F.lit("missing_"), F.col("kind")).alias("check"))
               .agg(F.count(F.lit(1)).alias("issues")))
    rows_n = ledger_row_checks_of(ledger, period, currencies).select("check", F.col("violations").alias("issues"))
    return _summary_lines(split, accounts_n, party_n, rows_n)


def _summary_lines(split: DataFrame, accounts_n: DataFrame, party_n: DataFrame,
                   rows_n: DataFrame) -> DataFrame:
    """Every check in its fixed order with its issue count (0 when absent)."""
    spark = split.sparkSession
    names = [PERIOD_CHECK, *REFERENTIAL_CHECKS, *ROW_CHECKS]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "ordinal int, check string")
    found = split.unionByName(accounts_n).unionByName(party_n).unionByName(rows_n)
    out = frame.join(found, "check", "left").select(
        "ordinal", "check", F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"))
    return out.withColumn("passed", F.col("issues") == 0).orderBy("ordinal").drop("ordinal")


def month_end_validation_of(ledger: DataFrame, accounts: DataFrame, parties: DataFrame, period,
                            out_dir: str, currencies: Sequence[str] = CURRENCIES,
                            run_at: dt.datetime | None = None) -> DataFrame:
    """Run every check and write a time-stamped report; return its summary.

    The report holds ``summary``, ``violations`` (row-check evidence),
    ``missing_accounts``, ``missing_parties``, ``implied_fx`` and
    ``period_split``.
    """
    parts = {
        "period_split": ledger_period_split_of(ledger, period),
        "missing_accounts": ledger_missing_accounts_of(ledger, accounts, period),
        "missing_parties": ledger_missing_parties_of(ledger, parties, period),
        "violations": ledger_violation_detail_of(ledger, period, currencies),
        "implied_fx": ledger_implied_fx_of(ledger, period),
    }
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    folder = files.write_report(parts, out_dir, run_at)
    files.write_report({"summary": summary_of_report(ledger.sparkSession, folder)}, out_dir, run_at)
    return ledger.sparkSession.read.parquet(f"{folder}/summary")


def summary_of_report(spark: SparkSession, folder: str) -> DataFrame:
    """The check summary counted from a report's written parts.

    The same counts as :func:`ledger_check_summary_of`, without reading the
    ledger again: one row check's count is its number of violation rows.
    """
    def part(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    split = part("period_split").select(F.lit(PERIOD_CHECK).alias("check"), F.col("out_period").alias("issues"))
    accounts_n = part("missing_accounts").agg(F.lit("missing_accounts").alias("check"),
                                              F.count(F.lit(1)).alias("issues"))
    party_n = (part("missing_parties").groupBy(F.concat(F.lit("missing_"), F.col("kind")).alias("check"))
               .agg(F.count(F.lit(1)).alias("issues")))
    rows_n = part("violations").groupBy("check").agg(F.count(F.lit(1)).alias("issues"))
    return _summary_lines(split, accounts_n, party_n, rows_n)


# --------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_entries")


def ledger_period_split(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_period_split_of(_ledger(spark, data_dir), period)


def ledger_missing_accounts(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_missing_accounts_of(_ledger(spark, data_dir), read_table(spark, data_dir, "gl_accounts"),
                                      period)


def ledger_missing_parties(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_missing_parties_of(_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_parties"),
                                     period)


def ledger_row_checks(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_row_checks_of(_ledger(spark, data_dir), period)


def ledger_violation_detail(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_violation_detail_of(_ledger(spark, data_dir), period)


def ledger_implied_fx(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT) -> DataFrame:
    return ledger_implied_fx_of(_ledger(spark, data_dir), period)


def ledger_check_summary(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT,
                         out_dir: str | None = None) -> DataFrame:
    """The check summary, written with the violation details as a time-stamped report."""
    ledger = _ledger(spark, data_dir)
    summary = ledger_check_summary_of(ledger, read_table(spark, data_dir, "gl_accounts"),
                                      read_table(spark, data_dir, "ledger_parties"), period)
    folder = files.write_report({"summary": summary, "details": ledger_violation_detail_of(ledger, period)},
                          out_dir or run_dir(spark, "ledger_check_summary"))
    return spark.read.parquet(f"{folder}/summary")


def month_end_validation(spark: SparkSession, data_dir: str, period=defaults.REPORT_DT,
                         out_dir: str | None = None) -> DataFrame:
    return month_end_validation_of(_ledger(spark, data_dir), read_table(spark, data_dir, "gl_accounts"),
                                   read_table(spark, data_dir, "ledger_parties"), period,
                                   out_dir or run_dir(spark, "month_end_validation"))



# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), for testing the jobs above;
# the period is the default reporting date, 31.12.2025.

_STRIP = "regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"


def _clean_id_sql(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_matches({s}, '^[0-9]+\\.0+$') THEN regexp_replace({s}, '\\.0+$', '') ELSE {s} END"


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {_STRIP.format(c=c)} = '')"


def _date_sql(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_matches({s}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') " \
           f"THEN CAST(try_strptime({s}, '%d.%m.%Y') AS DATE) END"


def _num_sql(c: str) -> str:
    return f"TRY_CAST({_STRIP.format(c=c)} AS DECIMAL(38,2))"


_IN_PERIOD = "SELECT * FROM ledger_entries WHERE reference_date = '31.12.2025'"

LEDGER_PERIOD_SPLIT_SQL = """
SELECT count(*) FILTER (WHERE reference_date = '31.12.2025') AS in_period,
       count(*) FILTER (WHERE reference_date IS DISTINCT FROM '31.12.2025') AS out_period,
       count(*) FILTER (WHERE reference_date IS DISTINCT FROM '31.12.2025') = 0 AS ok
FROM ledger_entries
"""

LEDGER_MISSING_ACCOUNTS_SQL = f"""
SELECT DISTINCT {_clean_id_sql('gl_account')} AS gl_account
FROM ({_IN_PERIOD}) e
WHERE NOT {_blank_sql('gl_account')}
  AND {_clean_id_sql('gl_account')} NOT IN (
    SELECT {_clean_id_sql('gl_account')} FROM gl_accounts
    WHERE snapshot_dt = DATE '2025-12-31' AND gl_account IS NOT NULL)
"""

LEDGER_MISSING_PARTIES_SQL = f"""
SELECT DISTINCT 'sap' AS kind, {_clean_id_sql('sap_id_counterparty')} AS id
FROM ({_IN_PERIOD}) e
WHERE NOT {_blank_sql('sap_id_counterparty')}
  AND {_clean_id_sql('sap_id_counterparty')} NOT IN (
    SELECT {_clean_id_sql('sap_id')} FROM ledger_parties
    WHERE snapshot_dt = DATE '2025-12-31' AND sap_id IS NOT NULL)
UNION
SELECT DISTINCT 'cp', {_clean_id_sql('cp_id')}
FROM ({_IN_PERIOD}) e
WHERE NOT {_blank_sql('cp_id')}
  AND {_clean_id_sql('cp_id')} NOT IN (
    SELECT {_clean_id_sql('counterparty_id')} FROM ledger_parties
    WHERE snapshot_dt = DATE '2025-12-31' AND counterparty_id IS NOT NULL)
"""

_CURRENCY_LIST = ", ".join(f"'{c}'" for c in CURRENCIES)

# The eight row rules as (check, condition of a violating row) over r.
_ROW_RULES_SQL = (
    ("eur_amounts_equal", "original_ccy = 'EUR' AND o <> eur"),
    ("currency_domain", f"original_ccy IS NULL OR original_ccy NOT IN ({_CURRENCY_LIST})"),
    ("start_ok", "s > DATE '2025-12-31'"),
    ("end_ok", "e IS NULL OR e <= DATE '2025-12-31'"),
    ("maturity_domain", "maturity_type IS NULL OR maturity_type NOT IN ('Open-ended', 'Fixed end date', 'Overnight')"),
    ("maturity_end", "maturity_type IN ('Open-ended', 'Overnight') AND (e IS NULL OR e <> DATE '2026-01-01')"),
    ("encumbrance", f"(encumbrance_indicator = 'encumbered' AND {_blank_sql('type_encumbrance')}) "
                    f"OR (encumbrance_indicator = 'unencumbered' AND NOT {_blank_sql('type_encumbrance')})"),
    ("id_or_country", f"{_blank_sql('cp_id')} AND {_blank_sql('country_region')}"),
)

_RULE_ROWS_SQL = f"""
  SELECT *, {_date_sql('start_date')} AS s, {_date_sql('end_date')} AS e,
         coalesce({_num_sql('exposure_amt_original_ccy')}, 0) AS o,
         coalesce({_num_sql('exposure_amt_eur')}, 0) AS eur
  FROM ({_IN_PERIOD}) x
"""

_ROW_COUNTS_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}), c AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {cond}) AS violations FROM r"
    for name, cond in _ROW_RULES_SQL) + """
)
SELECT "check", violations FROM c
"""

_EVIDENCE_SQL = ", ".join((*ROW_KEY, "original_ccy", "exposure_amt_original_ccy", "exposure_amt_eur", "start_date",
                           "end_date", "maturity_type", "encumbrance_indicator", "type_encumbrance",
                           "country_region"))

LEDGER_VIOLATION_DETAIL_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", {_EVIDENCE_SQL} FROM r WHERE {cond}" for name, cond in _ROW_RULES_SQL)

LEDGER_ROW_CHECKS_SQL = f"""
SELECT "check", violations FROM ({_ROW_COUNTS_SQL})
"""

LEDGER_IMPLIED_FX_SQL = f"""
SELECT original_ccy, gl_account, sap_id_counterparty,
       {_num_sql('exposure_amt_original_ccy')} AS amount_original,
       {_num_sql('exposure_amt_eur')} AS amount_eur,
       CASE WHEN {_num_sql('exposure_amt_eur')} <> 0
            THEN CAST({_num_sql('exposure_amt_original_ccy')} AS DOUBLE) / CAST({_num_sql('exposure_amt_eur')} AS DOUBLE)
       END AS rate
FROM ({_IN_PERIOD}) x
WHERE original_ccy IS DISTINCT FROM 'EUR'
"""

LEDGER_CHECK_SUMMARY_SQL = f"""
WITH found AS (
  SELECT 'period' AS "check", out_period AS issues FROM ({LEDGER_PERIOD_SPLIT_SQL})
  UNION ALL SELECT 'missing_accounts', count(*) FROM ({LEDGER_MISSING_ACCOUNTS_SQL})
  UNION ALL SELECT 'missing_' || kind, count(*) FROM ({LEDGER_MISSING_PARTIES_SQL}) GROUP BY kind
  UNION ALL SELECT "check", violations FROM ({_ROW_COUNTS_SQL})
), names AS (
  SELECT unnest([{", ".join(f"'{n}'" for n in (PERIOD_CHECK, *REFERENTIAL_CHECKS, *ROW_CHECKS))}]) AS "check"
)
SELECT names."check", CAST(coalesce(found.issues, 0) AS BIGINT) AS issues, coalesce(found.issues, 0) = 0 AS passed
FROM names LEFT JOIN found USING ("check")
"""
