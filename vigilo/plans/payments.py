"""Spanish payment statistics: rule suites of tables 1, 2, 4a, 5a and 9.

``payment_figures`` is long-format: one figure (count ``num_operaciones`` and
amount ``importe``) per item code (``epigrafe``) and dimension cell.  Subtotals
are stored rows, and a parent may have several independent breakdowns, so
the hierarchy is declared as identities (see :mod:`payment_rules`) rather than
derived from code prefixes.

A suite runs in one scan of its table slice: rows are aggregated once per item
code together with every row check's partial counts; the row verdicts, the
identities and the figures are all computed from that small per-code table,
which Spark shares between the three branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MONEY
from ..operators import checks as C
from ..session import run_dir
from ..sources.files import write_result
from ..sources.tables import as_date, read_table, snapshot_scan
from ..streaming.snapshots import current_of
from . import defaults
from . import payment_rules as R
from .codes import GEO, MCC, TERMINAL

N, A = "num_operaciones", "importe"
CELL = ("entidad", "periodo", "cuadro", "epigrafe", "geo", "pais_terminal", "desglose_regimen",
        "instrumento_pago", "mcc")


def table_slice(figures: DataFrame, cuadro: str, report_dt, snapshot_dt) -> DataFrame:
    """Rows of one payment table in one snapshot."""
    return snapshot_scan(figures, report_dt, snapshot_dt).where(F.col("cuadro") == F.lit(cuadro))


def code(c) -> Column:
    return F.col("epigrafe") == F.lit(int(c))


def codes(cs) -> Column:
    return F.col("epigrafe").isin([int(c) for c in cs])


# --------------------------------------------------------------------------
# Suite evaluation


def code_partials(df: DataFrame, checks: Sequence[C.Check]) -> DataFrame:
    """One row per item code: totals and every check's partial aggregates."""
    return df.groupBy(F.col("epigrafe").alias("code")).agg(
        F.sum(N).cast(MONEY).alias("n"), F.sum(A).cast(MONEY).alias("a"),
        F.count(F.lit(1)).alias("rows"), *C.partial_aggregates(checks))


def figure_rows(code_totals: DataFrame, figure_codes: Sequence[int], suite: str,
                first_ordinal: int) -> DataFrame:
    """Suite rows for the N and A figure of every listed code, absent as null."""
    spark = code_totals.sparkSession
    spec = []
    for i, c in enumerate(figure_codes):
        spec.append((first_ordinal + 2 * i, f"N{c}", f"N({c})", int(c), "n"))
        spec.append((first_ordinal + 2 * i + 1, f"A{c}", f"A({c})", int(c), "a"))
    s = F.broadcast(spark.createDataFrame(spec, "ordinal int, check_id string, label string, code bigint, m string"))
    t = s.join(code_totals.select("code", "n", "a"), "code", "left")
    return t.select(F.lit(suite).alias("suite"), "ordinal", "check_id", "label", F.lit("figure").alias("kind"),
                    F.lit(None).cast("boolean").alias("passed"),
                    F.when(F.col("m") == "n", F.col("n")).otherwise(F.col("a")).cast(MONEY).alias("value"),
                    F.lit(None).cast("bigint").alias("rows_in_scope"),
                    F.lit(None).cast("bigint").alias("violations"))


def identity_rows(code_totals: DataFrame, rules: Sequence[C.Identity], suite: str,
                  first_ordinal: int) -> DataFrame:
    spark = code_totals.sparkSession
    res = C.code_identities(code_totals, rules)
    spec = F.broadcast(spark.createDataFrame(
        [(r.rule_id, first_ordinal + i, r.label) for i, r in enumerate(rules)],
        "rule_id string, ordinal int, label string"))
    j = spec.join(res, "rule_id", "left")
    return j.select(F.lit(suite).alias("suite"), "ordinal", F.col("rule_id").alias("check_id"), "label",
                    F.lit("check").alias("kind"), F.col("ok").alias("passed"),
                    (F.col("lhs_n") - F.col("rhs_n")).cast(MONEY).alias("value"),
                    F.lit(None).cast("bigint").alias("rows_in_scope"),
                    F.lit(None).cast("bigint").alias("violations"))


def run_payment_suite(df: DataFrame, checks: Sequence[C.Check], suite: str,
                      rules: Sequence[C.Identity] = (), figure_codes: Sequence[int] = ()) -> DataFrame:
    """Row checks, then identities, then figures, from one per-code aggregation."""
    partials = code_partials(df, checks)
    parts = [C.results_from_partials(C.rollup_partials(partials, checks, []), checks, suite)]
    nxt = len(checks) + 1
    if rules:
        parts.append(identity_rows(partials, rules, suite, nxt))
        nxt += len(rules)
    if figure_codes:
        parts.append(figure_rows(partials, figure_codes, suite, nxt))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_check(rule: C.Identity, suite_id: str | None = None) -> C.Check:
    """An identity as a row-level check (used where it sits among general entries)."""
    def side(cs, col):
        return F.sum(F.when(codes(cs), F.col(col))).cast(MONEY)

    parts = {}
    for m, col in (("n", N), ("a", A)):
        if m in rule.measures:
            parts[f"l{m}"] = (C.SUM, side(rule.lhs, col))
            parts[f"r{m}"] = (C.SUM, side(rule.rhs, col))

    def final(p):
        ok = None
        for m in ("n", "a"):
            if f"l{m}" not in p:
                continue
            lv, rv = p[f"l{m}"], p[f"r{m}"]
            if rule.missing == "zero":
                lv, rv = F.coalesce(lv, F.lit(0)), F.coalesce(rv, F.lit(0))
            holds = C._cmp(lv, rule.op, rv)
            ok = holds if ok is None else (ok & holds)
        return ok, None, None, None

    return C.custom(suite_id or rule.rule_id, rule.label, "check", parts, final)


def general_checks(entity: str, cuadro: str) -> list[C.Check]:
    """The four opening entries of every payment table."""
    return [
        C.row_count("01.01", "number of rows"),
        C.all_rows("01.02", f"entidad is {entity}", F.col("entidad") == F.lit(entity)),
        C.all_rows("01.03", "periodo is not null", F.col("periodo").isNotNull()),
        C.all_rows("01.04", f"cuadro is {cuadro}", F.col("cuadro") == F.lit(cuadro)),
    ]


def period_check(check_id: str, period: str) -> C.Check:
    return C.all_rows(check_id, f"periodo is {period}", F.col("periodo") == F.lit(period))


def scheme_check(check_id: str, label: str, cs, schemes) -> C.Check:
    return C.all_rows(check_id, label, F.col("desglose_regimen").isin(list(schemes)), scope=codes(cs))


def accounts_checks(entity: str, period: str) -> list[C.Check]:
    return general_checks(entity, "1") + [
        period_check("01.05", period),
        C.all_rows("01.06", "epigrafe is 102", code(102)),
        C.all_rows("01.07", "geo is null", F.col("geo").isNull()),
        C.total("01.08", "N(102)", F.col(N), scope=code(102)),
    ]


def cards_checks(entity: str, period: str) -> list[C.Check]:
    visa = F.col("desglose_regimen") == "VISA"
    n_only = ("n",)
    rules = [
        R.parse_identity("200 <= 2001+2002+2003", "02.03", "null", n_only),
        R.parse_identity("2001 <= 200", "02.04", "null", n_only),
        R.parse_identity("2002 >= 20021", "02.05", "null", n_only),
        R.parse_identity("2002 >= 20022", "02.06", "zero", n_only),
        R.parse_identity("2002 <= 20021+20022", "02.07", "null", n_only),
        R.parse_identity("2002 <= 200", "02.08", "null", n_only),
    ]
    return general_checks(entity, "2") + [
        period_check("01.05", period),
        C.all_rows("01.06", "geo is ES", F.col("geo") == "ES"),
        C.all_rows("02.01", "200211 has scheme VISA", visa, scope=code(200211)),
        C.counts_match("02.02", "#(200211 and VISA) = #(200211 and TARJETAS)", code(200211) & visa,
                       code(200211) & (F.col("instrumento_pago") == "TARJETAS")),
        *[identity_check(r) for r in rules],
        *[C.total(f"03.0{i + 1}", f"N({c})", F.col(N), scope=code(c))
          for i, c in enumerate((200, 2001, 2002, 20021, 200211, 2005))],
    ]


def transactions_checks(entity: str, period: str) -> list[C.Check]:
    visa = F.col("desglose_regimen") == "VISA"
    return general_checks(entity, "4a") + [
        C.counts_match("01.05", "#(card codes) = #(terminal country listed)", codes(R.CARD_CODES_4A),
                       F.col("pais_terminal").isin(list(TERMINAL))),
        C.counts_match("01.06", "#(transfer and debit codes) = #(no terminal country)",
                       codes(R.TRANSFER_CODES_4A), F.col("pais_terminal").isNull()),
        period_check("01.07", period),
        scheme_check("01.08", "21231 has scheme SEPA or SEPAI", (21231,), ("SEPA", "SEPAI")),
        identity_check(R.parse_identity("41 = 41214+41223", "01.09")),
        identity_check(R.parse_identity("42 = 42214+42221", "01.10")),
        C.all_rows("01.11", "scheme codes have scheme VISA", visa, scope=codes(R.SCHEME_CODES_4A)),
        C.all_rows("01.12", "511 has scheme VISA", visa, scope=code(511)),
    ]


def fraud_checks(entity: str, period: str) -> list[C.Check]:
    scheme = F.col("desglose_regimen")
    return general_checks(entity, "5a") + [
        C.counts_match("01.05", "#(card codes) = #(terminal country listed)", codes(R.CARD_CODES_5A),
                       F.col("pais_terminal").isin(list(TERMINAL))),
        C.counts_match("01.06", "#(transfer and debit codes) = #(no terminal country)",
                       codes(R.TRANSFER_CODES_5A), F.col("pais_terminal").isNull()),
        period_check("01.07", period),
        C.counts_match("01.08", "#(21231, 212311) = #(scheme SEPA or SEPAI)", codes((21231, 212311)),
                       scheme.isin("SEPA", "SEPAI")),
        C.counts_match("01.09", "#(scheme codes) = #(scheme VISA)", codes(R.SCHEME_CODES_5A), scheme == "VISA"),
        C.counts_match("01.10", "#(313, 3131, 3132, 314, 3141, 3142) = #(scheme SEPAC)",
                       codes((313, 3131, 3132, 314, 3141, 3142)), scheme == "SEPAC"),
    ]


def merchant_checks(entity: str, period: str, geo: Sequence[str] = GEO,
                    mcc: Sequence[str] = MCC) -> list[C.Check]:
    def agree(check_id, label, col):
        parts = {f"c{c}": (C.SUM, F.sum(F.when(code(c), F.col(col))).cast(MONEY)) for c in (21, 212, 2123)}
        parts["rows"] = (C.COUNT, F.count_if(codes((21, 212, 2123))))

        def final(p):
            vals = [F.coalesce(p[f"c{c}"], F.lit(0)) for c in (21, 212, 2123)]
            return (F.greatest(*vals) == F.least(*vals)) & (p["rows"] > 0), None, p["rows"], None
        return C.custom(check_id, label, "check", parts, final)

    card = (41, 412, 4121, 41219, 4122, 41229)
    idents = []
    for i, (text, m) in enumerate([("41 = 4121+4122", "n"), ("41 = 4121+4122", "a"), ("4121 = 41219", "n"),
                                   ("4121 = 41219", "a"), ("4122 = 41229", "n"), ("4122 = 41229", "a")]):
        idents.append(identity_check(R.parse_identity(text, f"04.{i + 5:02d}", "zero", (m,))))
    return general_checks(entity, "9") + [
        C.all_rows("01.05", "geo in the country list", F.col("geo").isin(list(geo))),
        period_check("01.06", period),
        C.row_count("02.01", "rows of 21, 212, 2123", scope=codes((21, 212, 2123))),
        *[C.total(f"02.0{i + 2}", f"N({c})", F.col(N), scope=code(c)) for i, c in enumerate((21, 212, 2123))],
        *[C.total(f"02.0{i + 5}", f"A({c})", F.col(A), scope=code(c)) for i, c in enumerate((21, 212, 2123))],
        agree("02.08", "21, 212 and 2123 agree on N", N),
        agree("02.09", "21, 212 and 2123 agree on A", A),
        C.row_count("03.01", "rows of 31", scope=code(31)),
        C.total("03.02", "N(31)", F.col(N), scope=code(31)),
        C.total("03.03", "A(31)", F.col(A), scope=code(31)),
        C.row_count("04.01", "rows of card codes", scope=codes(card)),
        C.all_rows("04.02", "41219 and 41229 have a listed merchant code", F.col("mcc").isin(list(mcc)),
                   scope=codes((41219, 41229))),
        C.total("04.03", "N(41)", F.col(N), scope=code(41)),
        C.total("04.04", "A(41)", F.col(A), scope=code(41)),
        *idents,
    ]


def payment_suite_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                     entity: str = defaults.ENTITY, period: str = defaults.PERIOD) -> DataFrame:
    """Suite of one payment table (``1``, ``2``, ``4a``, ``5a`` or ``9``)."""
    df = table_slice(figures, cuadro, report_dt, snapshot_dt)
    suite = f"payment table {cuadro}"
    if cuadro == "1":
        return run_payment_suite(df, accounts_checks(entity, period), suite)
    if cuadro == "2":
        return run_payment_suite(df, cards_checks(entity, period), suite)
    if cuadro == "4a":
        return run_payment_suite(df, transactions_checks(entity, period), suite,
                                 R.identities_of("4a"), R.FIGURES_4A)
    if cuadro == "5a":
        return run_payment_suite(df, fraud_checks(entity, period), suite,
                                 R.identities_of("5a"), R.FIGURES_5A)
    if cuadro == "9":
        return run_payment_suite(df, merchant_checks(entity, period), suite)
    raise ValueError(f"no suite for table {cuadro!r}")


# --------------------------------------------------------------------------
# Single operators


def figures_by_code_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                       wanted: Sequence[int]) -> DataFrame:
    """Count and amount per requested code; an absent code gives nulls."""
    spark = figures.sparkSession
    df = table_slice(figures, cuadro, report_dt, snapshot_dt).where(codes(wanted))
    totals = df.groupBy("epigrafe").agg(F.sum(N).cast(MONEY).alias("n"), F.sum(A).cast(MONEY).alias("a"))
    req = F.broadcast(spark.createDataFrame([(int(c),) for c in dict.fromkeys(wanted)], "epigrafe bigint"))
    return req.join(totals, "epigrafe", "left")


def code_totals_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt, wanted=None) -> DataFrame:
    df = table_slice(figures, cuadro, report_dt, snapshot_dt)
    if wanted is not None:
        df = df.where(codes(wanted))
    return df.groupBy(F.col("epigrafe").alias("code")).agg(
        F.sum(N).cast(MONEY).alias("n"), F.sum(A).cast(MONEY).alias("a"), F.count(F.lit(1)).alias("rows"))


def code_identity_check_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                           rules: Sequence[C.Identity]) -> DataFrame:
    used = sorted({c for r in rules for c in (*r.lhs, *r.rhs)})
    return C.code_identities(code_totals_of(figures, cuadro, report_dt, snapshot_dt, used), rules)


def codes_agree_check_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                         measure: str, wanted: Sequence[int]) -> DataFrame:
    m = {"num_operaciones": "n", "importe": "a", "n": "n", "a": "a"}[measure]
    return C.codes_agree(code_totals_of(figures, cuadro, report_dt, snapshot_dt, wanted), wanted, m)


def counts_match_check_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                          p: Column, q: Column) -> DataFrame:
    df = table_slice(figures, cuadro, report_dt, snapshot_dt)
    agg = df.agg(F.count_if(p).alias("count_p"), F.count_if(q).alias("count_q"))
    return agg.select("count_p", "count_q", (F.col("count_p") == F.col("count_q")).alias("ok"))


def scheme_consistency_check_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                                cs: Sequence[int], schemes: Sequence[str]) -> DataFrame:
    df = table_slice(figures, cuadro, report_dt, snapshot_dt).where(codes(cs))
    ok = F.col("desglose_regimen").isin(list(schemes))
    agg = df.agg((F.count(F.lit(1)) - F.count_if(ok)).alias("violations"))
    return agg.select("violations", (F.col("violations") == 0).alias("ok"))


def merchant_code_domain_of(figures: DataFrame, report_dt, snapshot_dt, mcc: Sequence[str] = MCC) -> DataFrame:
    spark = figures.sparkSession
    df = table_slice(figures, "9", report_dt, snapshot_dt).where(codes((41219, 41229)))
    allowed = F.broadcast(spark.createDataFrame([(m,) for m in mcc], "mcc string"))
    return (df.join(allowed, "mcc", "left_anti").groupBy("mcc").agg(F.count(F.lit(1)).alias("rows")))


def geo_domain_check_of(figures: DataFrame, cuadro: str, report_dt, snapshot_dt,
                        geo: Sequence[str] = GEO) -> DataFrame:
    spark = figures.sparkSession
    df = table_slice(figures, cuadro, report_dt, snapshot_dt)
    allowed = F.broadcast(spark.createDataFrame([(g,) for g in geo], "geo string"))
    return df.join(allowed, "geo", "left_anti").groupBy("geo").agg(F.count(F.lit(1)).alias("rows"))


def payment_general_checks_of(figures: DataFrame, report_dt, snapshot_dt, entity: str,
                              period: str) -> DataFrame:
    """The opening entries per table present in the snapshot."""
    df = snapshot_scan(figures, report_dt, snapshot_dt)
    rows = F.count(F.lit(1))
    agg = df.groupBy("cuadro").agg(
        rows.alias("rows"),
        (F.count_if(F.col("entidad") == F.lit(entity)) == rows).alias("entity_ok"),
        (F.count("periodo") == rows).alias("period_filled"),
        F.lit(True).alias("table_ok"),
        (F.count_if(F.col("periodo") == F.lit(period)) == rows).alias("period_ok"))
    return agg


def payment_snapshot_diff_of(figures: DataFrame, report_dt, old_snapshot_dt, new_snapshot_dt) -> DataFrame:
    """Cells whose figures differ between two snapshots of one reporting date.

    One aggregation over both snapshots keyed by the cell (null dimensions
    group together, as in a null-safe comparison): each side's totals are
    conditional sums, so the plan shuffles once, with map-side combining, and
    needs no join.  A cell present on one side only is a difference.
    """
    old_dt, new_dt = as_date(old_snapshot_dt), as_date(new_snapshot_dt)
    rows = figures.where((F.col("report_dt") == F.lit(as_date(report_dt)))
                         & F.col("snapshot_dt").isin(F.lit(old_dt), F.lit(new_dt)))
    is_old, is_new = F.col("snapshot_dt") == F.lit(old_dt), F.col("snapshot_dt") == F.lit(new_dt)
    sides = rows.groupBy(*CELL).agg(
        F.count_if(is_old).alias("_old_rows"), F.count_if(is_new).alias("_new_rows"),
        F.sum(F.when(is_old, F.col(N))).alias("old_n"), F.sum(F.when(is_new, F.col(N))).alias("new_n"),
        F.sum(F.when(is_old, F.col(A))).cast(MONEY).alias("old_a"),
        F.sum(F.when(is_new, F.col(A))).cast(MONEY).alias("new_a"))
    one_side = (F.col("_old_rows") == 0) | (F.col("_new_rows") == 0)
    changed = ~F.col("old_n").eqNullSafe(F.col("new_n")) | ~F.col("old_a").eqNullSafe(F.col("new_a"))
    # Table and item code first, then the dimensions, entity and period.
    order = ("cuadro", "epigrafe", "geo", "pais_terminal", "desglose_regimen", "instrumento_pago", "mcc",
             "entidad", "periodo")
    return sides.where(one_side | changed).select(*order, "old_n", "new_n", "old_a", "new_a")


def identity_terms(spark: SparkSession, tables: Sequence[str] = ("4a", "5a")) -> DataFrame:
    """The code identities as rows: table, identity, comparison, item code and the side it is on."""
    rows = []
    for table in tables:
        for rule in R.identities_of(table):
            left, right = ("+".join(map(str, sorted(side))) for side in (rule.lhs, rule.rhs))
            rows += [(table, f"{left} {rule.op} {right}", rule.op, code, code in rule.lhs) for code in (*rule.lhs, *rule.rhs)]
    return spark.createDataFrame(rows, "cuadro string, identity string, op string, epigrafe bigint, is_left boolean")


def payment_identity_breaks_of(figures: DataFrame, tables: Sequence[str] = ("4a", "5a")) -> DataFrame:
    """Where the code identities of ``tables`` fail in the current figures, by month and country.

    A suite compares totals over all countries, in which errors may cancel.
    Here the identities are rows, joined to the sums per month, country and
    code; one aggregation then tests all of them everywhere.  Where none of an
    identity's codes has a figure both sides are 0 and it holds.
    """
    sums = current_of(figures).groupBy("cuadro", "report_dt", "geo", "epigrafe").agg(
        F.sum(N).cast(MONEY).alias("N"), F.sum(A).cast(MONEY).alias("A"))
    # The catalogue has a few hundred rows, whatever the data.
    terms = sums.join(F.broadcast(identity_terms(figures.sparkSession, tables)), ["cuadro", "epigrafe"])

    def side(measure: str, left: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_left") == left, F.col(measure))), F.lit(0)).cast(MONEY)

    sides = [F.struct(F.lit(m).alias("measure"), side(m, True).alias("lhs"), side(m, False).alias("rhs")) for m in ("N", "A")]
    tested = terms.groupBy("cuadro", "identity", "op", "report_dt", "geo").agg(F.array(*sides).alias("sides")).select(
        "cuadro", "identity", "op", "report_dt", "geo", F.inline("sides"))
    holds = F.when(F.col("op") == "=", F.col("lhs") == F.col("rhs")).when(F.col("op") == ">=", F.col("lhs") >= F.col("rhs")).otherwise(
        F.col("lhs") <= F.col("rhs"))
    return tested.where(~holds).select("cuadro", "identity", "report_dt", "geo", "measure", "lhs", "rhs",
                                       (F.col("lhs") - F.col("rhs")).cast(MONEY).alias("difference"))


def payment_identity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_identity_breaks_of(read_table(spark, data_dir, "payment_figures"))


# --------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_figures")


def payment_accounts_suite(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                           snapshot_dt=defaults.SNAPSHOT_DT, entity: str = defaults.ENTITY,
                           period: str = defaults.PERIOD, out_dir: str | None = None) -> DataFrame:
    """Table 1: eight entries of verdicts and one figure, written and returned in entry order."""
    res = payment_suite_of(_figures(spark, data_dir), "1", report_dt, snapshot_dt, entity, period)
    entries = res.select(F.col("ordinal").alias("entry"), F.col("passed").alias("verdict"),
                         F.when(F.col("kind") == "figure", F.col("value")).alias("figure"))
    return write_result(entries, "entry", f"{out_dir or run_dir(spark, 'payment_accounts_suite')}/results")


def payment_cards_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_suite_of(_figures(spark, data_dir), "2", defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def payment_transactions_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_suite_of(_figures(spark, data_dir), "4a", defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def payment_fraud_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_suite_of(_figures(spark, data_dir), "5a", defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def payment_merchant_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_suite_of(_figures(spark, data_dir), "9", defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def figures_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table 4a figure codes."""
    return figures_by_code_of(_figures(spark, data_dir), "4a", defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                              R.FIGURES_4A)


def code_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36 identities of table 4a."""
    return code_identity_check_of(_figures(spark, data_dir), "4a", defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                  R.identities_of("4a"))


def codes_agree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 9: codes 21, 212 and 2123 carry the same count."""
    return codes_agree_check_of(_figures(spark, data_dir), "9", defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                N, (21, 212, 2123))


def counts_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 4a: rows of card codes against rows with a listed terminal country."""
    return counts_match_check_of(_figures(spark, data_dir), "4a", defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                 codes(R.CARD_CODES_4A), F.col("pais_terminal").isin(list(TERMINAL)))


def scheme_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 4a: code 21231 rows name scheme SEPA or SEPAI."""
    return scheme_consistency_check_of(_figures(spark, data_dir), "4a", defaults.REPORT_DT,
                                       defaults.SNAPSHOT_DT, (21231,), ("SEPA", "SEPAI"))


def merchant_code_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_code_domain_of(_figures(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def geo_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_domain_check_of(_figures(spark, data_dir), "9", defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def payment_general_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_general_checks_of(_figures(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                     defaults.ENTITY, defaults.PERIOD)


def payment_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2025 as first delivered against its late re-delivery."""
    return payment_snapshot_diff_of(_figures(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                    defaults.LATE_SNAPSHOT_DT)



# --------------------------------------------------------------------------
# Results of the registered jobs stated in SQL (DuckDB dialect), for testing.

def _in_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


_SNAPSHOT_SQL = ("SELECT * FROM payment_figures "
                 "WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-01-10'")

FIGURES_BY_CODE_SQL = f"""
WITH f AS ({_SNAPSHOT_SQL} AND cuadro = '4a'),
c AS (SELECT DISTINCT unnest([{_in_list(R.FIGURES_4A)}]) AS epigrafe)
SELECT c.epigrafe, CAST(sum(f.num_operaciones) AS DECIMAL(38,2)) AS n, CAST(sum(f.importe) AS DECIMAL(38,2)) AS a
FROM c LEFT JOIN f ON f.epigrafe = c.epigrafe GROUP BY c.epigrafe
"""

PAYMENT_GENERAL_CHECKS_SQL = f"""
SELECT cuadro, count(*) AS rows,
       count(*) FILTER (WHERE entidad = '{defaults.ENTITY}') = count(*) AS entity_ok,
       count(periodo) = count(*) AS period_filled,
       true AS table_ok,
       count(*) FILTER (WHERE periodo = '{defaults.PERIOD}') = count(*) AS period_ok
FROM ({_SNAPSHOT_SQL}) f GROUP BY cuadro
"""

GEO_DOMAIN_CHECK_SQL = f"""
SELECT geo, count(*) AS rows FROM ({_SNAPSHOT_SQL} AND cuadro = '9') f
WHERE geo IS NULL OR geo NOT IN ({_in_list(GEO)}) GROUP BY geo
"""

MERCHANT_CODE_DOMAIN_SQL = f"""
SELECT mcc, count(*) AS rows FROM ({_SNAPSHOT_SQL} AND cuadro = '9' AND epigrafe IN (41219, 41229)) f
WHERE mcc IS NULL OR mcc NOT IN ({_in_list(MCC)}) GROUP BY mcc
"""

COUNTS_MATCH_CHECK_SQL = f"""
SELECT count(*) FILTER (WHERE epigrafe IN ({_in_list(R.CARD_CODES_4A)})) AS count_p,
       count(*) FILTER (WHERE pais_terminal IN ({_in_list(TERMINAL)})) AS count_q,
       count(*) FILTER (WHERE epigrafe IN ({_in_list(R.CARD_CODES_4A)}))
         = count(*) FILTER (WHERE pais_terminal IN ({_in_list(TERMINAL)})) AS ok
FROM ({_SNAPSHOT_SQL} AND cuadro = '4a') f
"""

SCHEME_CONSISTENCY_CHECK_SQL = f"""
SELECT count(*) AS violations, count(*) = 0 AS ok FROM ({_SNAPSHOT_SQL} AND cuadro = '4a') f
WHERE epigrafe IN (21231) AND (desglose_regimen IS NULL OR desglose_regimen NOT IN ('SEPA', 'SEPAI'))
"""

CODES_AGREE_CHECK_SQL = f"""
WITH f AS ({_SNAPSHOT_SQL} AND cuadro = '9'),
c AS (SELECT unnest([21, 212, 2123]) AS epigrafe),
t AS (SELECT c.epigrafe, coalesce(sum(f.num_operaciones), 0) AS total, count(f.epigrafe) AS rows
      FROM c LEFT JOIN f ON f.epigrafe = c.epigrafe GROUP BY c.epigrafe)
SELECT min(total) = max(total) AND sum(rows) > 0 AS ok, CAST(min(total) AS DECIMAL(38,2)) AS min_total,
       CAST(max(total) AS DECIMAL(38,2)) AS max_total
FROM t
"""

_CELL_SQL = ", ".join(CELL)

PAYMENT_SNAPSHOT_DIFF_SQL = f"""
WITH o AS (
  SELECT {_CELL_SQL}, sum(num_operaciones) AS n, CAST(sum(importe) AS DECIMAL(38,2)) AS a FROM payment_figures
  WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-01-10' GROUP BY ALL
), w AS (
  SELECT {_CELL_SQL}, sum(num_operaciones) AS n, CAST(sum(importe) AS DECIMAL(38,2)) AS a FROM payment_figures
  WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-02-09' GROUP BY ALL
)
SELECT coalesce(o.cuadro, w.cuadro) AS cuadro,
       CASE WHEN o.cuadro IS NOT NULL THEN o.epigrafe ELSE w.epigrafe END AS epigrafe,
       CASE WHEN o.cuadro IS NOT NULL THEN o.geo ELSE w.geo END AS geo,
       CASE WHEN o.cuadro IS NOT NULL THEN o.pais_terminal ELSE w.pais_terminal END AS pais_terminal,
       CASE WHEN o.cuadro IS NOT NULL THEN o.desglose_regimen ELSE w.desglose_regimen END AS desglose_regimen,
       CASE WHEN o.cuadro IS NOT NULL THEN o.instrumento_pago ELSE w.instrumento_pago END AS instrumento_pago,
       CASE WHEN o.cuadro IS NOT NULL THEN o.mcc ELSE w.mcc END AS mcc,
       CASE WHEN o.cuadro IS NOT NULL THEN o.entidad ELSE w.entidad END AS entidad,
       CASE WHEN o.cuadro IS NOT NULL THEN o.periodo ELSE w.periodo END AS periodo,
       CAST(o.n AS BIGINT) AS old_n, CAST(w.n AS BIGINT) AS new_n, o.a AS old_a, w.a AS new_a
FROM o FULL OUTER JOIN w ON """ + " AND ".join(f"o.{c} IS NOT DISTINCT FROM w.{c}" for c in CELL) + """
WHERE o.cuadro IS NULL OR w.cuadro IS NULL OR o.n IS DISTINCT FROM w.n OR o.a IS DISTINCT FROM w.a
"""

PAYMENT_ACCOUNTS_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL} AND cuadro = '1')
SELECT 1 AS entry, CAST(NULL AS BOOLEAN) AS verdict, CAST(count(*) AS DECIMAL(38,2)) AS figure FROM s
UNION ALL SELECT 2, count(*) FILTER (WHERE entidad = '{defaults.ENTITY}') = count(*), NULL FROM s
UNION ALL SELECT 3, count(periodo) = count(*), NULL FROM s
UNION ALL SELECT 4, count(*) FILTER (WHERE cuadro = '1') = count(*), NULL FROM s
UNION ALL SELECT 5, count(*) FILTER (WHERE periodo = '{defaults.PERIOD}') = count(*), NULL FROM s
UNION ALL SELECT 6, count(*) FILTER (WHERE epigrafe = 102) = count(*), NULL FROM s
UNION ALL SELECT 7, count(*) FILTER (WHERE geo IS NULL) = count(*), NULL FROM s
UNION ALL SELECT 8, NULL, CAST(sum(num_operaciones) FILTER (WHERE epigrafe = 102) AS DECIMAL(38,2)) FROM s
"""


def _identity_sql(rule) -> str:
    def side(codes, m):
        return f"sum({m}) FILTER (WHERE epigrafe IN ({_in_list(codes)}))"
    cols = []
    for m in ("n", "a"):
        cols.append(f"CAST({side(rule.lhs, m)} AS DECIMAL(38,2)) AS lhs_{m}")
        cols.append(f"CAST({side(rule.rhs, m)} AS DECIMAL(38,2)) AS rhs_{m}")
    return f"SELECT '{rule.rule_id}' AS rule_id, '{rule.op}' AS op, {', '.join(cols)} FROM t"


CODE_IDENTITY_CHECK_SQL = (
    f"WITH t AS (SELECT epigrafe, sum(num_operaciones) AS n, sum(importe) AS a "
    f"FROM ({_SNAPSHOT_SQL} AND cuadro = '4a') f GROUP BY epigrafe),\n"
    f"s AS (" + "\nUNION ALL\n".join(_identity_sql(r) for r in R.identities_of("4a")) + ")\n"
    "SELECT rule_id, CASE op "
    "WHEN '=' THEN coalesce(lhs_n, 0) = coalesce(rhs_n, 0) AND coalesce(lhs_a, 0) = coalesce(rhs_a, 0) "
    "WHEN '>=' THEN coalesce(lhs_n, 0) >= coalesce(rhs_n, 0) AND coalesce(lhs_a, 0) >= coalesce(rhs_a, 0) "
    "ELSE coalesce(lhs_n, 0) <= coalesce(rhs_n, 0) AND coalesce(lhs_a, 0) <= coalesce(rhs_a, 0) END AS ok, "
    "lhs_n, rhs_n, lhs_a, rhs_a FROM s")

# Table 2 suite, entry by entry: (entry, label, kind, arguments).  Kinds: rows;
# every (predicate, scope); counts (two filters); identity (left codes, op,
# right codes, missing side as null or zero, on the count measure); total of
# the count measure over one code.
_CARDS_SQL_ENTRIES = (
    ("01.01", "number of rows", "rows", None),
    ("01.02", f"entidad is {defaults.ENTITY}", "every", (f"entidad = '{defaults.ENTITY}'", None)),
    ("01.03", "periodo is not null", "every", ("periodo IS NOT NULL", None)),
    ("01.04", "cuadro is 2", "every", ("cuadro = '2'", None)),
    ("01.05", f"periodo is {defaults.PERIOD}", "every", (f"periodo = '{defaults.PERIOD}'", None)),
    ("01.06", "geo is ES", "every", ("geo = 'ES'", None)),
    ("02.01", "200211 has scheme VISA", "every", ("desglose_regimen = 'VISA'", "epigrafe = 200211")),
    ("02.02", "#(200211 and VISA) = #(200211 and TARJETAS)", "counts",
     ("epigrafe = 200211 AND desglose_regimen = 'VISA'", "epigrafe = 200211 AND instrumento_pago = 'TARJETAS'")),
    ("02.03", "200 <= 2001+2002+2003", "identity", ((200,), "<=", (2001, 2002, 2003), "null", ("n",))),
    ("02.04", "2001 <= 200", "identity", ((2001,), "<=", (200,), "null", ("n",))),
    ("02.05", "2002 >= 20021", "identity", ((2002,), ">=", (20021,), "null", ("n",))),
    ("02.06", "2002 >= 20022", "identity", ((2002,), ">=", (20022,), "zero", ("n",))),
    ("02.07", "2002 <= 20021+20022", "identity", ((2002,), "<=", (20021, 20022), "null", ("n",))),
    ("02.08", "2002 <= 200", "identity", ((2002,), "<=", (200,), "null", ("n",))),
    *[(f"03.0{i + 1}", f"N({c})", "total", (c, "n")) for i, c in enumerate((200, 2001, 2002, 20021, 200211, 2005))],
)


def _measure_sql(m: str) -> str:
    return "num_operaciones" if m == "n" else "importe"


def _entry_sql(suite: str, ordinal: int, entry: str, label: str, kind: str, args) -> str:
    """One suite result row in SQL over the table slice ``s``."""
    head = f"SELECT '{suite}' AS suite, {ordinal} AS ordinal, '{entry}' AS check_id, '{label}' AS label"
    none_n, none_b = "CAST(NULL AS DECIMAL(38,2))", "CAST(NULL AS BIGINT)"
    if kind == "rows":
        n = f"count(*) FILTER (WHERE {args or 'true'})"
        return (f"{head}, 'figure' AS kind, CAST(NULL AS BOOLEAN) AS passed, CAST({n} AS DECIMAL(38,2)) AS value,"
                f" {n} AS rows_in_scope, {none_b} AS violations FROM s")
    if kind == "every":
        pred, scope = args
        bad = f"count(*) FILTER (WHERE {scope or 'true'} AND coalesce({pred}, false) = false)"
        return f"{head}, 'check', {bad} = 0, {none_n}, count(*) FILTER (WHERE {scope or 'true'}), {bad} FROM s"
    if kind == "counts":
        p, q = (f"count(*) FILTER (WHERE {c})" for c in args)
        return f"{head}, 'check', {p} = {q}, CAST({q} AS DECIMAL(38,2)), {p}, abs({p} - {q}) FROM s"
    if kind in ("identity", "identity_row"):
        lhs, op, rhs, missing, measures = args

        def side(cs, m, fill=True):
            total = (f"CAST(sum({_measure_sql(m)}) FILTER (WHERE epigrafe IN ({', '.join(map(str, cs))})) "
                     f"AS DECIMAL(38,2))")
            return f"coalesce({total}, 0)" if missing == "zero" and fill else total

        holds = " AND ".join(f"({side(lhs, m)} {op} {side(rhs, m)})" for m in measures)
        value = (f"CAST({side(lhs, 'n', False)} - {side(rhs, 'n', False)} AS DECIMAL(38,2))"
                 if kind == "identity_row" else none_n)
        return f"{head}, 'check', {holds}, {value}, {none_b}, {none_b} FROM s"
    if kind == "agree":
        cs, m = args
        vals = [f"coalesce(CAST(sum({_measure_sql(m)}) FILTER (WHERE epigrafe = {c}) AS DECIMAL(38,2)), 0)"
                for c in cs]
        rows = f"count(*) FILTER (WHERE epigrafe IN ({', '.join(map(str, cs))}))"
        return (f"{head}, 'check', greatest({', '.join(vals)}) = least({', '.join(vals)}) AND {rows} > 0, "
                f"{none_n}, {rows}, {none_b} FROM s")
    c, m = args
    total = f"CAST(sum({_measure_sql(m)}) FILTER (WHERE epigrafe = {c}) AS DECIMAL(38,2))"
    return f"{head}, 'figure', CAST(NULL AS BOOLEAN), {total}, {none_b}, {none_b} FROM s"


PAYMENT_CARDS_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL} AND cuadro = '2')
""" + "\nUNION ALL\n".join(_entry_sql("payment table 2", i, *e) for i, e in enumerate(_CARDS_SQL_ENTRIES, start=1))

# Table 9 suite, entry by entry (kinds as for table 2, plus agreement of codes).
_CARD_CODES_SQL = "epigrafe IN (41, 412, 4121, 41219, 4122, 41229)"
_MERCHANT_SQL_ENTRIES = (
    ("01.01", "number of rows", "rows", None),
    ("01.02", f"entidad is {defaults.ENTITY}", "every", (f"entidad = '{defaults.ENTITY}'", None)),
    ("01.03", "periodo is not null", "every", ("periodo IS NOT NULL", None)),
    ("01.04", "cuadro is 9", "every", ("cuadro = '9'", None)),
    ("01.05", "geo in the country list", "every", (f"geo IN ({_in_list(GEO)})", None)),
    ("01.06", f"periodo is {defaults.PERIOD}", "every", (f"periodo = '{defaults.PERIOD}'", None)),
    ("02.01", "rows of 21, 212, 2123", "rows", "epigrafe IN (21, 212, 2123)"),
    ("02.02", "N(21)", "total", (21, "n")), ("02.03", "N(212)", "total", (212, "n")),
    ("02.04", "N(2123)", "total", (2123, "n")),
    ("02.05", "A(21)", "total", (21, "a")), ("02.06", "A(212)", "total", (212, "a")),
    ("02.07", "A(2123)", "total", (2123, "a")),
    ("02.08", "21, 212 and 2123 agree on N", "agree", ((21, 212, 2123), "n")),
    ("02.09", "21, 212 and 2123 agree on A", "agree", ((21, 212, 2123), "a")),
    ("03.01", "rows of 31", "rows", "epigrafe = 31"),
    ("03.02", "N(31)", "total", (31, "n")), ("03.03", "A(31)", "total", (31, "a")),
    ("04.01", "rows of card codes", "rows", _CARD_CODES_SQL),
    ("04.02", "41219 and 41229 have a listed merchant code", "every",
     (f"mcc IN ({_in_list(MCC)})", "epigrafe IN (41219, 41229)")),
    ("04.03", "N(41)", "total", (41, "n")), ("04.04", "A(41)", "total", (41, "a")),
    ("04.05", "41 = 4121+4122", "identity", ((41,), "=", (4121, 4122), "zero", ("n",))),
    ("04.06", "41 = 4121+4122", "identity", ((41,), "=", (4121, 4122), "zero", ("a",))),
    ("04.07", "4121 = 41219", "identity", ((4121,), "=", (41219,), "zero", ("n",))),
    ("04.08", "4121 = 41219", "identity", ((4121,), "=", (41219,), "zero", ("a",))),
    ("04.09", "4122 = 41229", "identity", ((4122,), "=", (41229,), "zero", ("n",))),
    ("04.10", "4122 = 41229", "identity", ((4122,), "=", (41229,), "zero", ("a",))),
)

PAYMENT_MERCHANT_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL} AND cuadro = '9')
""" + "\nUNION ALL\n".join(_entry_sql("payment table 9", i, *e) for i, e in enumerate(_MERCHANT_SQL_ENTRIES, start=1))


def _opening_sql(cuadro: str) -> tuple:
    """The four opening entries every payment table shares."""
    return (
        ("01.01", "number of rows", "rows", None),
        ("01.02", f"entidad is {defaults.ENTITY}", "every", (f"entidad = '{defaults.ENTITY}'", None)),
        ("01.03", "periodo is not null", "every", ("periodo IS NOT NULL", None)),
        ("01.04", f"cuadro is {cuadro}", "every", (f"cuadro = '{cuadro}'", None)),
    )


def _codes_sql(cs) -> str:
    return f"epigrafe IN ({_in_list(cs)})"


def _identity_and_figure_entries(cuadro: str, figure_codes) -> list:
    """Identity rows of the catalogue, then the N and A figure of every code."""
    out = [(r.rule_id, r.label, "identity_row", (r.lhs, r.op, r.rhs, r.missing, r.measures))
           for r in R.identities_of(cuadro)]
    for c in figure_codes:
        out += [(f"N{c}", f"N({c})", "total", (c, "n")), (f"A{c}", f"A({c})", "total", (c, "a"))]
    return out


_TRANSACTIONS_SQL_ENTRIES = (
    *_opening_sql("4a"),
    ("01.05", "#(card codes) = #(terminal country listed)", "counts",
     (_codes_sql(R.CARD_CODES_4A), f"pais_terminal IN ({_in_list(TERMINAL)})")),
    ("01.06", "#(transfer and debit codes) = #(no terminal country)", "counts",
     (_codes_sql(R.TRANSFER_CODES_4A), "pais_terminal IS NULL")),
    ("01.07", f"periodo is {defaults.PERIOD}", "every", (f"periodo = '{defaults.PERIOD}'", None)),
    ("01.08", "21231 has scheme SEPA or SEPAI", "every", ("desglose_regimen IN ('SEPA', 'SEPAI')", "epigrafe = 21231")),
    ("01.09", "41 = 41214+41223", "identity", ((41,), "=", (41214, 41223), "zero", ("n", "a"))),
    ("01.10", "42 = 42214+42221", "identity", ((42,), "=", (42214, 42221), "zero", ("n", "a"))),
    ("01.11", "scheme codes have scheme VISA", "every", ("desglose_regimen = 'VISA'", _codes_sql(R.SCHEME_CODES_4A))),
    ("01.12", "511 has scheme VISA", "every", ("desglose_regimen = 'VISA'", "epigrafe = 511")),
    *_identity_and_figure_entries("4a", R.FIGURES_4A),
)

_FRAUD_SQL_ENTRIES = (
    *_opening_sql("5a"),
    ("01.05", "#(card codes) = #(terminal country listed)", "counts",
     (_codes_sql(R.CARD_CODES_5A), f"pais_terminal IN ({_in_list(TERMINAL)})")),
    ("01.06", "#(transfer and debit codes) = #(no terminal country)", "counts",
     (_codes_sql(R.TRANSFER_CODES_5A), "pais_terminal IS NULL")),
    ("01.07", f"periodo is {defaults.PERIOD}", "every", (f"periodo = '{defaults.PERIOD}'", None)),
    ("01.08", "#(21231, 212311) = #(scheme SEPA or SEPAI)", "counts",
     ("epigrafe IN (21231, 212311)", "desglose_regimen IN ('SEPA', 'SEPAI')")),
    ("01.09", "#(scheme codes) = #(scheme VISA)", "counts", (_codes_sql(R.SCHEME_CODES_5A), "desglose_regimen = 'VISA'")),
    ("01.10", "#(313, 3131, 3132, 314, 3141, 3142) = #(scheme SEPAC)", "counts",
     ("epigrafe IN (313, 3131, 3132, 314, 3141, 3142)", "desglose_regimen = 'SEPAC'")),
    *_identity_and_figure_entries("5a", R.FIGURES_5A),
)

PAYMENT_TRANSACTIONS_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL} AND cuadro = '4a')
""" + "\nUNION ALL\n".join(_entry_sql("payment table 4a", i, *e)
                           for i, e in enumerate(_TRANSACTIONS_SQL_ENTRIES, start=1))

PAYMENT_FRAUD_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL} AND cuadro = '5a')
""" + "\nUNION ALL\n".join(_entry_sql("payment table 5a", i, *e) for i, e in enumerate(_FRAUD_SQL_ENTRIES, start=1))


def _identity_values() -> str:
    return ", ".join(f"('{t}', '{'+'.join(map(str, r.lhs))} {r.op} {'+'.join(map(str, sorted(r.rhs)))}', '{r.op}', {c}, {c in r.lhs})"
                     for t in ("4a", "5a") for r in R.identities_of(t) for c in (*r.lhs, *r.rhs))


PAYMENT_IDENTITY_BREAKS_SQL = f"""
WITH latest AS (
  SELECT *, max(snapshot_dt) OVER (PARTITION BY {", ".join(CELL)}, report_dt) AS latest FROM payment_figures
), i(cuadro, identity, op, epigrafe, is_left) AS (VALUES {_identity_values()}),
s AS (
  SELECT i.cuadro, identity, op, report_dt, geo, measure, sum(CASE WHEN is_left THEN v ELSE 0 END) AS lhs,
         sum(CASE WHEN is_left THEN 0 ELSE v END) AS rhs
  FROM i JOIN latest f ON f.cuadro = i.cuadro AND f.epigrafe = i.epigrafe,
       LATERAL (SELECT 'N' AS measure, CAST(num_operaciones AS DECIMAL(38,2)) AS v UNION ALL SELECT 'A', importe) m
  WHERE snapshot_dt = latest GROUP BY ALL
)
SELECT cuadro, identity, report_dt, geo, measure, CAST(lhs AS DECIMAL(38,2)) AS lhs, CAST(rhs AS DECIMAL(38,2)) AS rhs,
       CAST(lhs - rhs AS DECIMAL(38,2)) AS difference
FROM s WHERE NOT CASE op WHEN '=' THEN lhs = rhs ELSE lhs >= rhs END
"""
