"""Declarative checks evaluated in a fixed number of passes.

A check is a value: it names the additive partial aggregates it needs
(row counts, money sums, distinct counts) and how its verdict and figure
follow from them.  :func:`run_suite` folds any number of checks into one
``groupBy().agg()`` over the table, so the table is scanned once however many
checks the suite holds, partial aggregation runs map-side, and only one small
row per group crosses the shuffle.

Results have one row per check::

    suite, ordinal, check_id, label, kind, passed, value, rows_in_scope, violations

``kind`` is ``check`` for verdicts and ``figure`` for control figures; figures
have a null ``passed``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import MONEY

# Partial aggregate kinds and the value each has over no rows (0 for counts,
# null for the others).
COUNT, SUM, DISTINCT, MIN, MAX = "count", "sum", "distinct", "min", "max"

RESULT_FIELDS = [
    T.StructField("suite", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("check_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("value", T.DecimalType(38, 2)),
    T.StructField("rows_in_scope", T.LongType()),
    T.StructField("violations", T.LongType()),
]
RESULT_COLUMNS = [f.name for f in RESULT_FIELDS]

Final = Callable[[dict], tuple]


@dataclass(eq=False)
class Check:
    """One verdict or control figure.

    ``parts`` maps a name to ``(kind, aggregate Column)``; ``final`` turns the
    aggregated parts into ``(passed, value, rows_in_scope, violations)``.
    ``segment`` names the group (for example a record type) the check reads
    when the suite runs segmented.
    """

    check_id: str
    label: str
    kind: str
    parts: dict
    final: Final
    segment: str | None = None
    meta: dict = field(default_factory=dict)


def _scope_count(scope: Column | None) -> Column:
    return F.count(F.lit(1)) if scope is None else F.count_if(scope)


def _and(scope: Column | None, pred: Column) -> Column:
    return pred if scope is None else (scope & pred)


def all_rows(check_id: str, label: str, pred: Column, scope: Column | None = None,
             on_empty: str = "pass", segment: str | None = None) -> Check:
    """Every in-scope row satisfies ``pred``; a null ``pred`` violates.

    ``on_empty='fail'`` makes an empty scope fail instead of pass.
    """
    fail_empty = on_empty == "fail"

    def final(p):
        s, ok = p["scope"], p["ok"]
        viol = s - ok
        passed = (viol == 0) & (s > 0) if fail_empty else (viol == 0)
        return passed, None, s, viol

    return Check(check_id, label, "check",
                 {"scope": (COUNT, _scope_count(scope)), "ok": (COUNT, F.count_if(_and(scope, pred)))},
                 final, segment)


def any_row(check_id: str, label: str, pred: Column, scope: Column | None = None,
            segment: str | None = None) -> Check:
    """At least one in-scope row satisfies ``pred``; ``value`` is the match count."""
    def final(p):
        return p["hit"] > 0, p["hit"], p["scope"], None

    return Check(check_id, label, "check",
                 {"scope": (COUNT, _scope_count(scope)), "hit": (COUNT, F.count_if(_and(scope, pred)))},
                 final, segment)


def counts_match(check_id: str, label: str, p: Column, q: Column, scope: Column | None = None,
                 segment: str | None = None) -> Check:
    """Two filters select equally many rows (not necessarily the same rows)."""
    def final(x):
        return x["p"] == x["q"], x["q"], x["p"], F.abs(x["p"] - x["q"])

    return Check(check_id, label, "check",
                 {"p": (COUNT, F.count_if(_and(scope, p))), "q": (COUNT, F.count_if(_and(scope, q)))},
                 final, segment)


def row_count(check_id: str, label: str, scope: Column | None = None,
              segment: str | None = None) -> Check:
    def final(p):
        return None, p["scope"], p["scope"], None

    return Check(check_id, label, "figure", {"scope": (COUNT, _scope_count(scope))}, final, segment)


def distinct_count(check_id: str, label: str, column: Column, scope: Column | None = None,
                   segment: str | None = None) -> Check:
    """Distinct non-null values; in a segmented suite all segments share one distinct aggregate."""
    target = column if scope is None else F.when(scope, column)

    def final(p):
        return None, p["d"], None, None

    return Check(check_id, label, "figure", {"d": (DISTINCT, F.count_distinct(target))}, final, segment)


def total(check_id: str, label: str, value: Column, scope: Column | None = None,
          segment: str | None = None) -> Check:
    """Sum of ``value`` over the scope; null when there is no non-null value."""
    target = value if scope is None else F.when(scope, value)

    def final(p):
        return None, p["t"], None, None

    return Check(check_id, label, "figure", {"t": (SUM, F.sum(target.cast(MONEY)))}, final, segment)


def custom(check_id: str, label: str, kind: str, parts: dict, final: Final,
           segment: str | None = None) -> Check:
    return Check(check_id, label, kind, parts, final, segment)


# --------------------------------------------------------------------------
# Evaluation


def _part_alias(i: int, name: str) -> str:
    return f"_p{i}_{name}"


def partial_aggregates(checks: Sequence[Check], distinct: bool | None = None) -> list[Column]:
    """The aggregates of all parts, or only those that count distinct values, or only the others."""
    return [col.alias(_part_alias(i, name))
            for i, ch in enumerate(checks) for name, (kind, col) in ch.parts.items()
            if distinct is None or distinct == (kind == DISTINCT)]


def segment_partials(df: DataFrame, checks: Sequence[Check], segment: str) -> DataFrame:
    """Partial aggregates per segment, distinct counts in rows of their own.

    One aggregation for both would group every sum by the counted column and
    shuffle nearly every row at full width.  Apart, the sums leave each task as
    one row per segment and the distinct counts shuffle two columns.
    """
    counted = partial_aggregates(checks, distinct=True)
    others = df.groupBy(segment).agg(*partial_aggregates(checks, distinct=False))
    if not counted:
        return others
    return others.unionByName(df.groupBy(segment).agg(*counted), allowMissingColumns=True)


def rollup_partials(partials: DataFrame, checks: Sequence[Check], by: Sequence[str]) -> DataFrame:
    """Combine partials computed per finer key into per-``by`` partials.

    Only count and sum parts combine this way; a distinct part would need its
    column in the finer key.
    """
    aggs = []
    for i, ch in enumerate(checks):
        for name, (kind, _) in ch.parts.items():
            a = _part_alias(i, name)
            if kind == DISTINCT:
                raise ValueError(f"check {ch.check_id}: distinct parts cannot be rolled up")
            s = F.min(a) if kind == MIN else F.max(a) if kind == MAX else F.sum(a)
            aggs.append((F.coalesce(s, F.lit(0)) if kind == COUNT else s).alias(a))
    return partials.groupBy(*by).agg(*aggs)


def _result_struct(ordinal: int, ch: Check, parts: dict, nulls: dict) -> Column:
    """The computed fields of one check's result; its fixed text comes from
    :func:`_catalogue` so each check costs few expressions to build.  ``nulls``
    holds the typed null columns the checks of one suite share."""
    passed, value, scope, viol = ch.final(parts)

    def typed(c, kind):
        if c is None:
            if kind not in nulls:
                nulls[kind] = F.lit(None).cast(kind)
            return nulls[kind]
        return c.cast(kind)

    return F.struct(F.lit(ordinal).alias("ordinal"), typed(passed, "boolean").alias("passed"),
                    typed(value, MONEY).alias("value"), typed(scope, "bigint").alias("rows_in_scope"),
                    typed(viol, "bigint").alias("violations"))


def _catalogue(spark, suite: str, checks: Sequence[Check], ordinals: Sequence[int]) -> DataFrame:
    """One row per check with its fixed text, keyed by ordinal.

    Its size is the rule list's, never the data's, so it is broadcast."""
    rows = [(suite, o, ch.check_id, ch.label, ch.kind) for o, ch in zip(ordinals, checks)]
    return F.broadcast(spark.createDataFrame(
        rows, "suite string, ordinal int, check_id string, label string, kind string"))


def _with_text(computed: DataFrame, suite: str, checks: Sequence[Check], ordinals: Sequence[int],
               by: Sequence[str] = ()) -> DataFrame:
    cat = _catalogue(computed.sparkSession, suite, checks, ordinals)
    return computed.join(cat, "ordinal").select(*by, *RESULT_COLUMNS)


def results_from_partials(partials: DataFrame, checks: Sequence[Check], suite: str,
                          by: Sequence[str] = (), segment: str | None = None,
                          first_ordinal: int = 1) -> DataFrame:
    """Turn one row of partial aggregates per group into one row per check."""
    if segment:
        if by:
            raise ValueError("segmented suites run one snapshot at a time")
        return _segmented_results(partials, checks, suite, segment, first_ordinal)
    ordinals = [first_ordinal + i for i in range(len(checks))]
    nulls: dict = {}
    structs = [_result_struct(o, ch, {name: F.col(_part_alias(i, name)) for name in ch.parts}, nulls)
               for i, (o, ch) in enumerate(zip(ordinals, checks))]
    computed = partials.select(*by, F.inline(F.array(*structs)))
    return _with_text(computed, suite, checks, ordinals, by)


def _sql_literal(value) -> str:
    """A segment value as a SQL literal (integers as numbers, text quoted)."""
    if isinstance(value, bool) or not isinstance(value, (int, str)):
        raise TypeError(f"segment values are integers or text, not {type(value).__name__}")
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _segmented_results(partials: DataFrame, checks: Sequence[Check], suite: str, segment: str,
                       first_ordinal: int) -> DataFrame:
    """Pick each check's partials from its own segment's row, in one pass.

    ``partials`` has one or two small rows per segment value.  A second aggregation
    folds them into one row, each part taken from the row of its check's
    segment, so a segment without data gets the empty partials (counts 0,
    sums null) and still owes every one of its results.  The table is scanned
    once: no per-segment filter reaches the scan, and the number of
    expressions grows linearly with the checks.
    """
    members: dict = {}
    for i, ch in enumerate(checks):
        members.setdefault(ch.segment, []).append(i)
    order = [i for indexes in members.values() for i in indexes]
    # Each folding aggregate is one SQL expression: the parts are plain
    # columns here, and one expression per part keeps building a suite of
    # hundreds of parts cheap.
    aggs = []
    for i in order:
        here = f"`{segment}` = {_sql_literal(checks[i].segment)}"
        for name, (kind, _) in checks[i].parts.items():
            a = _part_alias(i, name)
            picked = f"{'sum' if kind in (COUNT, SUM) else 'max'}(CASE WHEN {here} THEN `{a}` END)"
            aggs.append(F.expr(f"coalesce({picked}, 0L)" if kind == COUNT else picked).alias(a))
    one = partials.agg(*aggs)
    ordinals = [first_ordinal + i for i in order]
    nulls: dict = {}
    structs = [_result_struct(o, checks[i], {name: F.col(_part_alias(i, name)) for name in checks[i].parts},
                              nulls)
               for o, i in zip(ordinals, order)]
    computed = one.select(F.inline(F.array(*structs)))
    return _with_text(computed, suite, [checks[i] for i in order], ordinals)


def run_suite(df: DataFrame, checks: Sequence[Check], suite: str, by: Sequence[str] = (),
              segment: str | None = None, pre_key: str | None = None) -> DataFrame:
    """Evaluate every check over ``df`` in one aggregation, or two if a segmented suite counts distinct values.

    ``by``      group columns kept in the output (for example both snapshot dates).
    ``segment`` column whose value each check names in ``Check.segment``; the
                suite groups by it, so distinct counts of one column share one
                aggregate across segments.
    ``pre_key`` optional finer key to aggregate by first (for example an item
                code) so the result can share that aggregation with other work.
    """
    keys = list(by) + ([segment] if segment else [])
    if pre_key:
        partials = df.groupBy(*keys, pre_key).agg(*partial_aggregates(checks))
        partials = rollup_partials(partials, checks, keys)
    elif segment and not by:
        partials = segment_partials(df, checks, segment)
    else:
        partials = df.groupBy(*keys).agg(*partial_aggregates(checks))
    return results_from_partials(partials, checks, suite, by, segment)


def summarize(results: DataFrame, by: Sequence[str] = ("suite",)) -> DataFrame:
    """Per suite: ``PASS`` when every verdict passes, ``FAIL`` when one fails,
    ``UNKNOWN`` when a verdict is null and none fails, ``N/A`` without verdicts.
    Figures do not count."""
    checks = results.where(F.col("kind") == "check")
    agg = results.groupBy(*by).agg(
        F.count_if(F.col("kind") == "check").alias("checks"),
        F.count_if((F.col("kind") == "check") & (F.col("passed") == F.lit(True))).alias("passed_checks"),
        F.count_if((F.col("kind") == "check") & (F.col("passed") == F.lit(False))).alias("failed_checks"),
        F.count_if((F.col("kind") == "check") & F.col("passed").isNull()).alias("unknown_checks"),
    )
    del checks
    status = (F.when(F.col("checks") == 0, "N/A")
              .when(F.col("failed_checks") > 0, "FAIL")
              .when(F.col("unknown_checks") > 0, "UNKNOWN")
              .otherwise("PASS"))
    return agg.withColumn("status", status)


def violations(df: DataFrame, rules: Sequence[tuple[str, Column]], key: Sequence[str],
               evidence: Sequence[str] = ()) -> DataFrame:
    """Offending rows for every row rule, in one scan.

    ``rules`` are ``(check name, predicate that marks a violating row)``.
    Each input row yields one output row per rule it violates.
    """
    tags = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]),
                    lambda x: x.isNotNull())
    cols = list(dict.fromkeys([*key, *evidence]))
    return df.select(*cols, F.explode(tags).alias("check")).select("check", *cols)


# --------------------------------------------------------------------------
# Code identities over coded statistics


@dataclass(frozen=True)
class Identity:
    """``sum(lhs codes) op sum(rhs codes)`` for every measure.

    ``missing='zero'`` counts a side without rows as 0; ``missing='null'``
    makes the verdict unknown instead.
    """

    rule_id: str
    lhs: tuple
    op: str
    rhs: tuple
    missing: str = "zero"
    measures: tuple = ("n", "a")

    @property
    def label(self) -> str:
        return f"{'+'.join(map(str, self.lhs))} {self.op} {'+'.join(map(str, self.rhs))}"


def _cmp(a: Column, op: str, b: Column) -> Column:
    if op == "=":
        return a == b
    if op == ">=":
        return a >= b
    if op == "<=":
        return a <= b
    raise ValueError(op)


def rule_terms(spark, rules: Sequence[Identity]) -> DataFrame:
    """The identities as ``(rule_id, side, code)`` rows; bounded by the catalogue."""
    rows = [(r.rule_id, side, int(code)) for r in rules
            for side, codes in (("L", r.lhs), ("R", r.rhs)) for code in codes]
    schema = "rule_id string, side string, code bigint"
    return spark.createDataFrame(rows, schema)


def code_identities(code_totals: DataFrame, rules: Sequence[Identity], code: str = "code",
                    n: str = "n", a: str = "a", rows: str = "rows") -> DataFrame:
    """Evaluate identities against per-code totals.

    ``code_totals`` has one row per code with its count total ``n``, amount
    total ``a`` and row count.  Terms drive the join, so absent codes survive
    as sides without rows.  Output: ``rule_id, ok, lhs_n, rhs_n, lhs_a, rhs_a``.
    """
    spark = code_totals.sparkSession
    terms = F.broadcast(rule_terms(spark, rules))
    t = terms.join(code_totals.select(F.col(code).alias("code"), F.col(n).alias("_n"),
                                      F.col(a).alias("_a"), F.col(rows).alias("_rows")),
                   "code", "left")
    side_l, side_r = F.col("side") == "L", F.col("side") == "R"
    agg = t.groupBy("rule_id").agg(
        F.sum(F.when(side_l, F.col("_n"))).cast(MONEY).alias("lhs_n"),
        F.sum(F.when(side_r, F.col("_n"))).cast(MONEY).alias("rhs_n"),
        F.sum(F.when(side_l, F.col("_a"))).cast(MONEY).alias("lhs_a"),
        F.sum(F.when(side_r, F.col("_a"))).cast(MONEY).alias("rhs_a"),
    )
    spec = spark.createDataFrame([(r.rule_id, r.op, r.missing, ",".join(r.measures)) for r in rules],
                                 "rule_id string, op string, missing string, measures string")
    agg = F.broadcast(spec).join(agg, "rule_id", "left")

    def holds(lhs, rhs):
        zero = F.col("missing") == "zero"
        lz = F.when(zero, F.coalesce(lhs, F.lit(0))).otherwise(lhs)
        rz = F.when(zero, F.coalesce(rhs, F.lit(0))).otherwise(rhs)
        return (F.when(F.col("op") == "=", lz == rz)
                .when(F.col("op") == ">=", lz >= rz)
                .when(F.col("op") == "<=", lz <= rz))

    ok_n = holds(F.col("lhs_n"), F.col("rhs_n"))
    ok_a = holds(F.col("lhs_a"), F.col("rhs_a"))
    ok = (F.when(F.col("measures") == "n", ok_n)
          .when(F.col("measures") == "a", ok_a)
          .otherwise(ok_n & ok_a))
    return agg.select("rule_id", ok.alias("ok"), "lhs_n", "rhs_n", "lhs_a", "rhs_a")


def codes_agree(code_totals: DataFrame, codes: Sequence[int], measure: str,
                code: str = "code") -> DataFrame:
    """Several codes carry the same total of one measure (absent codes count 0,
    but all absent fails).  One row: ``ok, min_total, max_total``."""
    spark = code_totals.sparkSession
    wanted = F.broadcast(spark.createDataFrame([(int(c),) for c in dict.fromkeys(codes)], "code bigint"))
    t = wanted.join(code_totals.select(F.col(code).alias("code"), F.col(measure).alias("_m")), "code", "left")
    per_code = t.groupBy("code").agg(F.sum("_m").alias("_t"), F.count("_m").alias("_rows"))
    v = F.coalesce(F.col("_t"), F.lit(0)).cast(MONEY)
    agg = per_code.agg(F.min(v).alias("min_total"), F.max(v).alias("max_total"),
                       F.sum("_rows").alias("_rows"))
    return agg.select(((F.col("min_total") == F.col("max_total")) & (F.col("_rows") > 0)).alias("ok"),
                      "min_total", "max_total")
