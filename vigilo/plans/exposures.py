"""Monthly large-exposure analysis: reportable borrowers and connected parties.

The analysis for one reporting date

1. gives every counterparty one canonical name (its most frequent one),
2. pivots trading positions into equity (``EQ``) and interest-rate (``IR``)
   market value per counterparty and drops parties whose net is negative,
3. selects borrowers whose ultimate parent's exposure reaches the limit and
   sums their own exposure,
4. adds the parents and members of every party group that has a borrower
   among its members, valued by their trading positions, and
5. converts the positions to thousands and appends a total row.

Everything is an aggregation to one row per counterparty before any join, so
a counterparty that recurs across the data costs one row in each shuffle;
partial aggregation absorbs its weight map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import MONEY, in_thousands
from ..operators import relational as R
from ..operators.components import connected_components
from ..session import run_dir
from ..sources import files
from ..sources.tables import as_date, read_table
from . import defaults

LIMIT = 1_000_000
TOTAL_ID = "TOTAL"

# Positions of the monthly large-exposure return, with the measure each reports.
POSITIONS = (
    ("pos100_total_exposure", "exposure"),
    ("pos111_debt_securities", "ir"),
    ("pos112_debt_trading_book", "ir"),
    ("pos113_equity", "eq"),
    ("pos114_equity_trading_book", "eq"),
)


def _on(df: DataFrame, report_dt) -> DataFrame:
    return df.where(F.col("report_dt") == F.lit(as_date(report_dt)))


def canonical_names_of(exposures: DataFrame, report_dt) -> DataFrame:
    """Most frequent non-null name per counterparty; ties to the smallest name.

    Two aggregations: counts per (id, name), then the best pair per id.  The
    first is combined map-side, so a counterparty with many rows sends only
    one row per spelling through the shuffle.
    """
    per_name = (_on(exposures, report_dt)
                .groupBy("counterparty_id", "counterparty_name").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("counterparty_name").isNotNull(),
                        F.struct((-F.col("n")).alias("rank"), F.col("counterparty_name").alias("name"))))
    return per_name.groupBy("counterparty_id").agg(best["name"].alias("name"))


def apply_aliases(exposures: DataFrame, aliases: Mapping[str, str], names: Mapping[str, str] | None = None
                  ) -> DataFrame:
    """Rewrite alias IDs to their main ID, one hop, and set a fixed name.

    ``aliases`` maps alias ID to main ID; ``names`` maps a main ID to the name
    every row with that ID should carry.  Both are small parameter tables.
    """
    return R.merge_aliases(exposures, "counterparty_id", aliases, "counterparty_name", names)


def trading_pivot_of(positions: DataFrame, report_dt) -> DataFrame:
    """EQ and IR market value per counterparty, zero-filled; net < 0 removed."""
    rows = _on(positions, report_dt).where(F.col("security_type").isin("EQ", "IR"))
    value = F.col("total_market_value")
    pivot = rows.groupBy("counterparty_id").agg(
        F.coalesce(F.sum(F.when(F.col("security_type") == "EQ", value)), F.lit(0)).cast(MONEY).alias("eq"),
        F.coalesce(F.sum(F.when(F.col("security_type") == "IR", value)), F.lit(0)).cast(MONEY).alias("ir"))
    return pivot.where(F.col("eq") + F.col("ir") >= 0)


def trading_names_of(positions: DataFrame, report_dt) -> DataFrame:
    """One trading-side name per counterparty (the smallest non-null one)."""
    return _on(positions, report_dt).groupBy("counterparty_id").agg(F.min("name").alias("trading_name"))


def reportable_borrowers_of(exposures: DataFrame, positions: DataFrame, report_dt,
                            limit=LIMIT) -> DataFrame:
    """Borrowers whose ultimate parent's exposure reaches ``limit``.

    Own exposure is summed over the qualifying rows; equity and interest-rate
    values come from the trading pivot, 0 when the party has none.
    """
    rows = _on(exposures, report_dt).where(
        F.col("exposure_amt_eur_ultmt_prnt") >= F.lit(limit).cast(MONEY))
    own = rows.groupBy("counterparty_id").agg(F.sum("exposure_amt_eur").cast(MONEY).alias("exposure"))
    pivot = trading_pivot_of(positions, report_dt)
    return own.join(pivot, "counterparty_id", "left").select(
        "counterparty_id", "exposure",
        F.coalesce("eq", F.lit(0).cast(MONEY)).alias("eq"),
        F.coalesce("ir", F.lit(0).cast(MONEY)).alias("ir"))


def group_edges(groups: DataFrame) -> DataFrame:
    """Distinct one-level edges ``(id_ultmt_prnt, id_prty)``."""
    return groups.select("id_ultmt_prnt", "id_prty").distinct()


def active_group_members_of(borrowers: DataFrame, groups: DataFrame) -> DataFrame:
    """Parent and members of every group with a borrower among its members.

    Two semi joins on the distinct edge table: edges whose member is a
    borrower name the active parents; edges of active parents name their
    members.  A parent is a member only when it lists itself.
    """
    return R.expand_groups(borrowers, groups, seed="counterparty_id", parent="id_ultmt_prnt", member="id_prty")


def exposure_in_thousands_of(borrowers: DataFrame) -> DataFrame:
    """Amounts in thousands (half to even, exact 0 as null) and a total row
    of the rounded values."""
    rows = borrowers.select("counterparty_id",
                            in_thousands("exposure").alias("exposure_k"),
                            in_thousands("eq").alias("eq_k"),
                            in_thousands("ir").alias("ir_k"))
    total = rows.agg(F.lit(TOTAL_ID).alias("counterparty_id"),
                     *[F.sum(c).cast("bigint").alias(c) for c in ("exposure_k", "eq_k", "ir_k")])
    return rows.unionByName(total)


def _group_position(groups: DataFrame) -> DataFrame:
    """Where a party sits in the listing: its first group, parent before members.

    For each party the smallest ``(parent, is_member)`` over the groups it
    heads or belongs to.
    """
    edges = group_edges(groups)
    heads = edges.select(F.col("id_ultmt_prnt").alias("counterparty_id"), "id_ultmt_prnt",
                         F.lit(1).alias("member_rank")).distinct()
    members = edges.select(F.col("id_prty").alias("counterparty_id"), "id_ultmt_prnt",
                           F.lit(2).alias("member_rank"))
    both = heads.unionByName(members)
    first = F.min(F.struct("id_ultmt_prnt", "member_rank"))
    return both.groupBy("counterparty_id").agg(first.alias("pos")).select(
        "counterparty_id", F.col("pos.id_ultmt_prnt").alias("group_id"),
        F.col("pos.member_rank").alias("member_rank"))


def connected_parties_of(borrowers: DataFrame, positions: DataFrame, groups: DataFrame, report_dt) -> DataFrame:
    """Parents and members of active groups that are not borrowers themselves
    but hold positive trading positions; their exposure is EQ + IR."""
    members = active_group_members_of(borrowers, groups)
    first_group = members.groupBy("party_id").agg(
        F.min(F.struct(F.col("is_parent").cast("int").__neg__().alias("p"), "id_ultmt_prnt")).alias("g"))
    candidates = (first_group.select(F.col("party_id").alias("counterparty_id"),
                                     F.col("g.id_ultmt_prnt").alias("parent"),
                                     (F.col("g.p") == -1).alias("is_parent"))
                  .join(borrowers.select("counterparty_id"), "counterparty_id", "left_anti"))
    pivot = trading_pivot_of(positions, report_dt).where((F.col("eq") > 0) | (F.col("ir") > 0))
    names = trading_names_of(positions, report_dt)
    valued = candidates.join(pivot, "counterparty_id").join(names, "counterparty_id", "left")
    fallback = F.when(F.col("is_parent"), F.concat(F.lit("Ultimate Parent "), "counterparty_id")) \
        .otherwise(F.concat(F.lit("Grouped under "), "parent"))
    return valued.select("counterparty_id", F.coalesce("trading_name", fallback).alias("name"),
                         (F.col("eq") + F.col("ir")).cast(MONEY).alias("exposure"), "eq", "ir")


def _positions(value_of) -> list[Column]:
    return [value_of(measure).alias(name) for name, measure in POSITIONS]


def large_exposure_analysis_of(exposures: DataFrame, positions: DataFrame, groups: DataFrame, report_dt,
                               limit=LIMIT, aliases: Mapping[str, str] | None = None,
                               alias_names: Mapping[str, str] | None = None) -> DataFrame:
    """The monthly listing: borrowers and connected parties, positions in
    thousands, ordered by group (parent first, then members by ID; ungrouped
    parties last by name), and a final ``TOTAL`` row of the rounded values."""
    exposures = apply_aliases(exposures, aliases or {}, alias_names)
    # Borrowers and listing rows are small (one row per listed party) and each
    # feeds several branches; checkpointing them to the shared checkpoint
    # folder computes each once and cuts the lineage.
    borrowers = reportable_borrowers_of(exposures, positions, report_dt, limit).checkpoint()
    names = canonical_names_of(exposures, report_dt)
    listed = (borrowers.join(names, "counterparty_id", "left")
              .select("counterparty_id", "name", "exposure", "eq", "ir")
              .unionByName(connected_parties_of(borrowers, positions, groups, report_dt)))
    placed = listed.join(_group_position(groups), "counterparty_id", "left")
    rows = placed.select(
        "counterparty_id", F.col("name").alias("counterparty_name"), "group_id", "member_rank",
        *_positions(lambda m: in_thousands(m))).checkpoint()
    total = rows.agg(F.lit(TOTAL_ID).alias("counterparty_id"), F.lit("").alias("counterparty_name"),
                     F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("int").alias("member_rank"),
                     *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name, _ in POSITIONS])
    return listing_order(rows.unionByName(total))


def listing_order(listing: DataFrame) -> DataFrame:
    """Sort a listing: groups by parent ID, the parent first, then members by
    ID; ungrouped parties by name; the total last.  ``group_id`` and
    ``member_rank`` stay in the rows so a stored listing can be re-sorted."""
    return listing.orderBy(
        (F.col("counterparty_id") == TOTAL_ID) & F.col("group_id").isNull(),
        F.col("group_id").asc_nulls_last(), "member_rank",
        F.when(F.col("group_id").isNull(), F.col("counterparty_name")), "counterparty_id")


def connected_client_groups_of(exposures: DataFrame, groups: DataFrame, limit=LIMIT) -> DataFrame:
    """Exposure of every group of connected clients per reporting date.

    Each row of ``groups`` connects two parties, and parties connected over any
    number of others are one group, named by its smallest party.  A party that
    nothing connects is a group of its own.  ``members`` counts all parties of a
    group, ``reportable`` tells whether its exposure reaches ``limit``.
    """
    parties = connected_components(groups.select(F.col("id_ultmt_prnt").alias("a"), F.col("id_prty").alias("b")))
    sizes = parties.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("members"))
    # One row per party and date before any join, however many facilities a party has.
    own = exposures.groupBy("report_dt", "counterparty_id").agg(F.sum("exposure_amt_eur").alias("exposure"))
    placed = own.join(parties.withColumnRenamed("node", "counterparty_id"), "counterparty_id", "left")
    totals = placed.groupBy("report_dt", F.coalesce("component", "counterparty_id").alias("group_id")).agg(
        F.sum("exposure").cast(MONEY).alias("exposure"))
    return totals.join(sizes, "group_id", "left").select(
        "report_dt", "group_id", F.coalesce("members", F.lit(1)).cast("bigint").alias("members"), "exposure",
        (F.col("exposure") >= F.lit(limit).cast(MONEY)).alias("reportable"))


def reportable_borrower_changes_of(exposures: DataFrame, limit=LIMIT) -> DataFrame:
    """Who entered, stayed on or left the large-exposure list at each reporting date.

    Dates are irregular, so each is compared with the one before it in
    ``exposures``, even if nobody was listed then.  A listed party's exposure
    counts once for its own date and once as the previous one of the next date.
    """
    dates = exposures.select("report_dt").distinct()
    # One row per reporting date, so one task orders them all.
    order = Window.orderBy("report_dt")
    calendar = dates.select("report_dt", F.lag("report_dt").over(order).alias("before"), F.lead("report_dt").over(order).alias("after"))
    listed = (exposures.where(F.col("exposure_amt_eur_ultmt_prnt") >= F.lit(limit).cast(MONEY))
              .groupBy("report_dt", "counterparty_id").agg(F.sum("exposure_amt_eur").cast(MONEY).alias("amount"))
              .join(calendar, "report_dt"))
    none = F.lit(None).cast(MONEY)
    sides = F.array(
        F.when(F.col("before").isNotNull(), F.struct("report_dt", F.col("amount").alias("exposure"), none.alias("previous_exposure"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("report_dt"), none.alias("exposure"), F.col("amount").alias("previous_exposure"))))
    compared = listed.select("counterparty_id", F.explode(F.filter(sides, lambda side: side.isNotNull())).alias("side")).groupBy(
        "side.report_dt", "counterparty_id").agg(F.max("side.exposure").alias("exposure"), F.max("side.previous_exposure").alias("previous_exposure"))
    status = F.when(F.col("previous_exposure").isNull(), "entered").when(F.col("exposure").isNull(), "left").otherwise("stayed")
    change = F.coalesce("exposure", F.lit(0).cast(MONEY)) - F.coalesce("previous_exposure", F.lit(0).cast(MONEY))
    return compared.select("report_dt", "counterparty_id", status.alias("status"), "exposure", "previous_exposure",
                           change.cast(MONEY).alias("change"))


# --------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "exposures"), read_table(spark, data_dir, "trading_positions"),
            read_table(spark, data_dir, "party_groups"))


def canonical_counterparty_names(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT) -> DataFrame:
    return canonical_names_of(read_table(spark, data_dir, "exposures"), report_dt)


def trading_pivot(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT) -> DataFrame:
    return trading_pivot_of(read_table(spark, data_dir, "trading_positions"), report_dt)


def reportable_borrowers(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                         limit=LIMIT) -> DataFrame:
    exposures, positions, _ = _tables(spark, data_dir)
    return reportable_borrowers_of(exposures, positions, report_dt, limit)


def active_group_members(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                         limit=LIMIT) -> DataFrame:
    exposures, positions, groups = _tables(spark, data_dir)
    return active_group_members_of(reportable_borrowers_of(exposures, positions, report_dt, limit), groups)


def connected_client_groups(spark: SparkSession, data_dir: str, limit=LIMIT) -> DataFrame:
    exposures, _, groups = _tables(spark, data_dir)
    return connected_client_groups_of(exposures, groups, limit)


def reportable_borrower_changes(spark: SparkSession, data_dir: str, limit=LIMIT) -> DataFrame:
    return reportable_borrower_changes_of(read_table(spark, data_dir, "exposures"), limit)


def exposure_in_thousands(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                          limit=LIMIT) -> DataFrame:
    exposures, positions, _ = _tables(spark, data_dir)
    return exposure_in_thousands_of(reportable_borrowers_of(exposures, positions, report_dt, limit))


def large_exposure_analysis(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                            limit=LIMIT, out_dir: str | None = None,
                            run_at: dt.datetime | None = None) -> DataFrame:
    """Write the listing with its inputs as a time-stamped report; return the listing."""
    exposures, positions, groups = _tables(spark, data_dir)
    listing = large_exposure_analysis_of(exposures, positions, groups, report_dt, limit)
    folder = files.write_report({"analysis": listing}, out_dir or run_dir(spark, "large_exposure_analysis"),
                                run_at)
    return listing_order(spark.read.parquet(f"{folder}/analysis"))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), for testing the jobs above;
# the reporting date is the default, 2025-12-31, and the limit 1,000,000.

CANONICAL_COUNTERPARTY_NAMES_SQL = """
WITH c AS (
  SELECT counterparty_id, counterparty_name, count(*) AS n
  FROM exposures WHERE report_dt = DATE '2025-12-31' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY counterparty_id
                               ORDER BY counterparty_name IS NULL, n DESC, counterparty_name) AS k
  FROM c
)
SELECT counterparty_id, counterparty_name AS name FROM r WHERE k = 1
"""

TRADING_PIVOT_SQL = """
SELECT * FROM (
  SELECT counterparty_id,
         CAST(coalesce(sum(total_market_value) FILTER (WHERE security_type = 'EQ'), 0) AS DECIMAL(38,2)) AS eq,
         CAST(coalesce(sum(total_market_value) FILTER (WHERE security_type = 'IR'), 0) AS DECIMAL(38,2)) AS ir
  FROM trading_positions
  WHERE report_dt = DATE '2025-12-31' AND security_type IN ('EQ', 'IR')
  GROUP BY 1
) WHERE eq + ir >= 0
"""

REPORTABLE_BORROWERS_SQL = f"""
WITH own AS (
  SELECT counterparty_id, CAST(sum(exposure_amt_eur) AS DECIMAL(38,2)) AS exposure
  FROM exposures
  WHERE report_dt = DATE '2025-12-31' AND exposure_amt_eur_ultmt_prnt >= 1000000
  GROUP BY 1
), p AS ({TRADING_PIVOT_SQL})
SELECT own.counterparty_id, exposure,
       coalesce(p.eq, CAST(0 AS DECIMAL(38,2))) AS eq, coalesce(p.ir, CAST(0 AS DECIMAL(38,2))) AS ir
FROM own LEFT JOIN p USING (counterparty_id)
"""

ACTIVE_GROUP_MEMBERS_SQL = f"""
WITH b AS ({REPORTABLE_BORROWERS_SQL}),
e AS (SELECT DISTINCT id_ultmt_prnt, id_prty FROM party_groups),
a AS (SELECT DISTINCT id_ultmt_prnt FROM e WHERE id_prty IN (SELECT counterparty_id FROM b))
SELECT id_ultmt_prnt, id_ultmt_prnt AS party_id, true AS is_parent FROM a
UNION ALL
SELECT e.id_ultmt_prnt, e.id_prty, false FROM e JOIN a USING (id_ultmt_prnt) WHERE e.id_prty <> e.id_ultmt_prnt
"""

_K = "CAST(CASE WHEN {c} <> 0 THEN round_even({c} / 1000, 0) END AS BIGINT)"

EXPOSURE_IN_THOUSANDS_SQL = f"""
WITH b AS ({REPORTABLE_BORROWERS_SQL}),
k AS (
  SELECT counterparty_id, {_K.format(c='exposure')} AS exposure_k, {_K.format(c='eq')} AS eq_k,
         {_K.format(c='ir')} AS ir_k
  FROM b
)
SELECT * FROM k
UNION ALL
SELECT 'TOTAL', CAST(sum(exposure_k) AS BIGINT), CAST(sum(eq_k) AS BIGINT), CAST(sum(ir_k) AS BIGINT) FROM k
"""

_POSITIONS_SQL = ", ".join(f"{_K.format(c=measure)} AS {name}" for name, measure in POSITIONS)

LARGE_EXPOSURE_ANALYSIS_SQL = f"""
WITH b AS ({REPORTABLE_BORROWERS_SQL}),
names AS ({CANONICAL_COUNTERPARTY_NAMES_SQL}),
m AS ({ACTIVE_GROUP_MEMBERS_SQL}),
ranked AS (
  SELECT party_id, id_ultmt_prnt, CASE WHEN is_parent THEN 0 ELSE 1 END AS r,
         min(CASE WHEN is_parent THEN 0 ELSE 1 END) OVER (PARTITION BY party_id) AS best
  FROM m
),
fg AS (SELECT party_id, r, min(id_ultmt_prnt) AS parent FROM ranked WHERE r = best GROUP BY party_id, r),
p AS (SELECT * FROM ({TRADING_PIVOT_SQL}) WHERE eq > 0 OR ir > 0),
tn AS (
  SELECT counterparty_id, min(name) AS trading_name FROM trading_positions
  WHERE report_dt = DATE '2025-12-31' GROUP BY 1
),
conn AS (
  SELECT fg.party_id AS counterparty_id,
         coalesce(tn.trading_name, CASE WHEN fg.r = 0 THEN 'Ultimate Parent ' || fg.party_id
                                        ELSE 'Grouped under ' || fg.parent END) AS name,
         CAST(p.eq + p.ir AS DECIMAL(38,2)) AS exposure, p.eq, p.ir
  FROM fg JOIN p ON p.counterparty_id = fg.party_id
  LEFT JOIN tn ON tn.counterparty_id = fg.party_id
  WHERE fg.party_id NOT IN (SELECT counterparty_id FROM b)
),
listed AS (
  SELECT b.counterparty_id, names.name, b.exposure, b.eq, b.ir FROM b LEFT JOIN names USING (counterparty_id)
  UNION ALL SELECT counterparty_id, name, exposure, eq, ir FROM conn
),
e AS (SELECT DISTINCT id_ultmt_prnt, id_prty FROM party_groups),
place AS (
  SELECT id_ultmt_prnt AS cid, id_ultmt_prnt AS g, 1 AS mr FROM e
  UNION ALL SELECT id_prty, id_ultmt_prnt, 2 FROM e
),
gp AS (
  SELECT cid, g, mr FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY g, mr) AS k FROM place)
  WHERE k = 1
),
rows AS (
  SELECT l.counterparty_id, l.name AS counterparty_name, gp.g AS group_id, gp.mr AS member_rank, {_POSITIONS_SQL}
  FROM listed l LEFT JOIN gp ON gp.cid = l.counterparty_id
)
SELECT * FROM rows
UNION ALL
SELECT 'TOTAL', '', NULL, NULL, {", ".join(f"CAST(coalesce(sum({name}), 0) AS BIGINT)" for name, _ in POSITIONS)}
FROM rows
"""

CONNECTED_CLIENT_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT id_ultmt_prnt AS a, id_prty AS b FROM party_groups UNION SELECT id_prty, id_ultmt_prnt FROM party_groups
), r(id, g) AS (
  SELECT a, a FROM e UNION SELECT e.b, r.g FROM r JOIN e ON e.a = r.id WHERE r.g < e.b
), c AS (SELECT id, min(g) AS g FROM r GROUP BY id),
m AS (SELECT g, count(*) AS members FROM c GROUP BY g),
t AS (
  SELECT report_dt, coalesce(c.g, counterparty_id) AS group_id, CAST(sum(exposure_amt_eur) AS DECIMAL(38,2)) AS exposure
  FROM exposures LEFT JOIN c ON c.id = counterparty_id GROUP BY 1, 2
)
SELECT report_dt, group_id, coalesce(members, 1) AS members, exposure, exposure >= 1000000 AS reportable
FROM t LEFT JOIN m ON m.g = group_id
"""

REPORTABLE_BORROWER_CHANGES_SQL = """
WITH d AS (SELECT report_dt, lag(report_dt) OVER (ORDER BY report_dt) AS before FROM (SELECT DISTINCT report_dt FROM exposures)),
l AS (
  SELECT report_dt, counterparty_id, CAST(sum(exposure_amt_eur) AS DECIMAL(38,2)) AS x
  FROM exposures WHERE exposure_amt_eur_ultmt_prnt >= 1000000 GROUP BY 1, 2
), now AS (SELECT d.report_dt, counterparty_id, x FROM l JOIN d USING (report_dt) WHERE before IS NOT NULL),
old AS (SELECT d.report_dt, counterparty_id, x FROM l JOIN d ON l.report_dt = d.before)
SELECT report_dt, counterparty_id,
       CASE WHEN old.x IS NULL THEN 'entered' WHEN now.x IS NULL THEN 'left' ELSE 'stayed' END AS status,
       now.x AS exposure, old.x AS previous_exposure,
       CAST(coalesce(now.x, 0) - coalesce(old.x, 0) AS DECIMAL(38,2)) AS change
FROM now FULL JOIN old USING (report_dt, counterparty_id)
"""
