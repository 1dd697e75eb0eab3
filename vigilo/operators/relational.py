"""Generic relational operators the reporting jobs are built from.

Each operator is a short composition of DataFrame operations, so Catalyst
plans it together with the job around it: filters and column choices reach
the scan, and joins get their physical strategy from runtime sizes.

Where an operator must pick one row per key (first name, last repeated line,
most frequent spelling) it does so with an aggregate (``min_by``, ``max_by``,
``min`` of a struct) rather than a window: aggregates combine map-side, so a
key that holds a large share of the rows sends one row per task through the
shuffle instead of all of its rows into one task.  The only window,
:func:`number_rows`, is meant for partitions whose size the layout fixes
(the rows of one form).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import is_close
from ..functions.text import col_of, strip

# --------------------------------------------------------------------------
# Projections and filters


def _position(names: Sequence[str], name: str) -> int:
    """Index of ``name`` among ``names``, ignoring case; unknown names raise."""
    lowered = [n.lower() for n in names]
    if name.lower() not in lowered:
        raise KeyError(f"column {name!r} not in {list(names)}")
    return lowered.index(name.lower())


def column_range(df: DataFrame, first: str | None, last: str | None = None) -> DataFrame:
    """The inclusive run of columns from ``first`` (the first column when
    None) to ``last`` (the end when None), names compared ignoring case.  An
    unknown name raises ``KeyError``."""
    names = df.columns
    start = _position(names, first) if first is not None else 0
    stop = _position(names, last) + 1 if last is not None else len(names)
    return df.select(*[F.col(f"`{n}`") for n in names[start:stop]])


def shape_columns(df: DataFrame, mapping: Mapping[str, str | int]) -> DataFrame:
    """One ``select`` that picks, renames, duplicates, drops and reorders.

    ``mapping`` names each output column after its source: a column name, or
    a 0-based position in ``df``.  Columns not named are dropped.
    """
    names = df.columns
    out = []
    for target, source in mapping.items():
        name = names[source] if isinstance(source, int) else source
        if name not in names:
            raise KeyError(f"column {name!r} not in {names}")
        out.append(F.col(f"`{name}`").alias(target))
    return df.select(*out)


def drop_empty_amounts(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose amount is null or numerically zero; text that is not
    a number stays."""
    c = F.col(column)
    zero = F.coalesce(F.trim(c.cast("string")).try_cast("double") == 0, F.lit(False))
    return df.where(c.isNotNull() & ~zero)


def split_period(df: DataFrame, column: str, period: str) -> tuple[DataFrame, DataFrame]:
    """``(rows of the period, all other rows)``; a null value is another period."""
    same = F.col(column).eqNullSafe(F.lit(period))
    return df.where(same), df.where(~same)


_OPS = {
    "=": lambda a, b: a == b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    ">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, "<": lambda a, b: a < b,
}


def compare(a: Column, op: str, b: Column) -> Column:
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}")
    return _OPS[op](a, b)


def threshold_filter(df: DataFrame, value: Column | str, op: str, limit, kind: str = "decimal(38,2)") -> DataFrame:
    """Rows whose ``value`` compares with ``limit`` by ``op`` (signed, exact
    decimals): ``>=`` for exposure limits, strict ``<`` for small amounts."""
    return df.where(compare(col_of(value), op, F.lit(str(limit)).cast(kind)))


def code_matches(column: Column | str, codes, match: str = "equal") -> Column:
    """Code predicate: ``equal`` (one value), ``list``, trimmed ``prefix`` or
    literal ``contains`` (no pattern characters)."""
    c = col_of(column)
    values = [codes] if isinstance(codes, str) else list(codes)
    if match == "equal":
        return c == F.lit(values[0])
    if match == "list":
        return c.isin(*values)
    if match == "prefix":
        return reduce(lambda x, y: x | y, [strip(c).startswith(v) for v in values])
    if match == "contains":
        return reduce(lambda x, y: x | y, [c.contains(v) for v in values])
    raise ValueError(f"unknown match {match!r}")


def code_filter(df: DataFrame, column: str, codes, match: str = "equal") -> DataFrame:
    return df.where(code_matches(column, codes, match))


def merge_aliases(df: DataFrame, key: str, aliases: Mapping[str, str], name: str | None = None,
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Rewrite alias IDs to their main ID (one hop) and set a fixed name on
    every row of a named ID.  Both mappings are small parameter tables and
    become literal maps, so no join is needed."""
    out = df
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        out = out.withColumn(key, F.coalesce(mapping[F.col(key)], F.col(key)))
    if name and names:
        fixed = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        out = out.withColumn(name, F.coalesce(fixed[F.col(key)], F.col(name)))
    return out


# --------------------------------------------------------------------------
# Joins (all on equality; the planner picks broadcast or shuffle from sizes)


def enrich(left: DataFrame, right: DataFrame, key: str | Sequence[str], fill=0) -> DataFrame:
    """Left join; the right side's measures are ``fill`` where unmatched."""
    keys = [key] if isinstance(key, str) else list(key)
    measures = [c for c in right.columns if c not in keys]
    joined = left.join(right, keys, "left")
    return joined.select(*[c for c in left.columns],
                         *[F.coalesce(F.col(m), F.lit(fill).cast(right.schema[m].dataType)).alias(m)
                           for m in measures if m not in left.columns])


def attach_measures(base: DataFrame, measures: Sequence[DataFrame], key: str) -> DataFrame:
    """A chain of left joins on ``key``; unmatched measures stay null."""
    return reduce(lambda acc, m: acc.join(m, key, "left"), measures, base)


def missing_keys(df: DataFrame, ref: DataFrame, key: str, ref_key: str | None = None) -> DataFrame:
    """Distinct non-null keys of ``df`` absent from ``ref``.

    Both sides are made distinct first, so a hot key costs one row per task
    in the shuffle."""
    mine = df.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    theirs = ref.select(F.col(ref_key or key).alias("key")).where(F.col("key").isNotNull()).distinct()
    return mine.join(theirs, "key", "left_anti")


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``, never duplicated."""
    return df.join(keys, on, "left_semi")


def align_by_key(a: DataFrame, b: DataFrame, keys: Sequence[str], a_value: str, b_value: str,
                 fill=0) -> DataFrame:
    """Every key of either side with both values; an absent side is ``fill``."""
    both = a.select(*keys, a_value).join(b.select(*keys, b_value), list(keys), "full_outer")
    return both.select(*keys, F.coalesce(a_value, F.lit(fill)).alias(a_value),
                       F.coalesce(b_value, F.lit(fill)).alias(b_value))


def lookup(df: DataFrame, dim: DataFrame, key: str, value: str, default: Column) -> DataFrame:
    """Attach ``value`` from a dimension by ``key``, or ``default`` (computed
    from the row) where the dimension has none."""
    joined = df.join(dim.select(key, F.col(value).alias("_found")), key, "left")
    return joined.withColumn(value, F.coalesce(F.col("_found"), default)).drop("_found")


def expand_groups(seeds: DataFrame, edges: DataFrame, seed: str = "id", parent: str = "parent",
                  member: str = "member") -> DataFrame:
    """Parent and members of every group with a seed among its members.

    ``(parent, party_id, is_parent)``: two semi joins over distinct edges; a
    parent is listed as a member only when it lists itself."""
    distinct_edges = edges.select(parent, member).distinct()
    seeds = seeds.select(F.col(seed).alias(member)).distinct()
    active = distinct_edges.join(seeds, member, "left_semi").select(parent).distinct()
    members = distinct_edges.join(active, parent, "left_semi")
    heads = active.select(parent, F.col(parent).alias("party_id"), F.lit(True).alias("is_parent"))
    rest = (members.where(F.col(member) != F.col(parent))
            .select(parent, F.col(member).alias("party_id"), F.lit(False).alias("is_parent")))
    return heads.unionByName(rest)


def combine_scalars(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames.

    The frames are unioned (each fills only its own columns) and folded by
    one tiny aggregation, so no cartesian product is planned.  Column names
    must differ between frames.  A frame without rows contributes nulls, so
    arithmetic over them stays null as in a scalar subquery.
    """
    names = [c for f in frames for c in f.columns]
    if len(names) != len(set(names)):
        raise ValueError(f"column names repeat across frames: {names}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def translate_labels(df: DataFrame, column: str, glossary: DataFrame, source: str = "source",
                     target: str = "target") -> DataFrame:
    """Replace labels through a glossary: blank gives ``''``; a label the
    glossary lacks stays as it is."""
    g = glossary.select(F.col(source).alias("_label"), F.col(target).alias("_translated")).dropDuplicates(["_label"])
    joined = df.join(g, F.col(column) == F.col("_label"), "left")
    value = (F.when(F.col(column).isNull() | (F.trim(F.col(column)) == ""), F.lit(""))
             .otherwise(F.coalesce(F.col("_translated"), F.col(column))))
    return joined.withColumn(column, value).drop("_label", "_translated")


# --------------------------------------------------------------------------
# Aggregations


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of several measures per key; null keys form their own group."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def pivot_sum(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str], measure: str,
              names: Sequence[str] | None = None) -> DataFrame:
    """One zero-filled column per listed value of ``column`` holding the sum
    of ``measure``.  The values are given, so no extra pass finds them."""
    names = list(names or values)
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col(measure))), F.lit(0)).alias(n)
        for v, n in zip(values, names)])


def canonical_name(df: DataFrame, key: str, name: str) -> DataFrame:
    """The most frequent non-null ``name`` per ``key``; ties go to the
    smallest name.  Counts per spelling are combined map-side first."""
    per_name = df.where(F.col(name).isNotNull()).groupBy(key, name).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("rank"), F.col(name).alias("name")))
    return per_name.groupBy(key).agg(best["name"].alias(name))


def group_members(edges: DataFrame, parent: str, member: str) -> DataFrame:
    """Distinct ``(parent, member)`` edges, sorted by parent then member.

    The listing stays in edge form rather than one array per parent, so a
    group of any size spreads over tasks."""
    return edges.select(parent, member).where(F.col(member).isNotNull()).distinct().orderBy(parent, member)


def keep_net_nonnegative(df: DataFrame, key: str, part: str, parts: Sequence[str], measure: str) -> DataFrame:
    """Rows of the listed parts for the keys whose total over those parts is
    at least zero.  Rows without a key are never kept."""
    rows = df.where(F.col(part).isin(*parts))
    keep = rows.groupBy(key).agg(F.coalesce(F.sum(measure), F.lit(0)).alias("_net")).where(F.col("_net") >= 0)
    return rows.join(keep.select(key), key, "left_semi")


def lenient_sum(column: str, sentinels: Mapping[str, float] | None = None,
                kind: str = "decimal(38,6)") -> tuple[Column, Column]:
    """``(sum, rejected)`` aggregates over a text amount column.

    A sentinel counts as its value (``NOT_APPL`` is 0), decimal text as its
    number; other text is skipped and counted in ``rejected``.  No rows sum
    to 0."""
    text = F.col(column)
    number = F.trim(text).try_cast(kind)
    value = number
    for word, v in (sentinels or {"NOT_APPL": 0}).items():
        value = F.when(text == F.lit(word), F.lit(v).cast(kind)).otherwise(value)
    rejected = text.isNotNull() & value.isNull()
    return F.coalesce(F.sum(value), F.lit(0).cast(kind)), F.count_if(rejected)


def append_total(df: DataFrame, measures: Sequence[str], label_column: str, label: str = "TOTAL") -> DataFrame:
    """Append one row summing ``measures`` as they stand (already rounded
    values are summed, not re-rounded)."""
    total = df.agg(*[F.sum(m).alias(m) for m in measures])
    others = [c for c in df.columns if c not in measures and c != label_column]
    total = total.select(F.lit(label).alias(label_column), *[F.lit(None).alias(c) for c in others],
                         *measures)
    return df.unionByName(total.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns]))


def extremes(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of ``value`` (overall or per group)."""
    v = col_of(value)
    return df.groupBy(*by).agg(F.min(v).alias("min"), F.max(v).alias("max"))


# --------------------------------------------------------------------------
# Order-dependent steps


def number_rows(df: DataFrame, partition: Sequence[str], order: Sequence[str], name: str = "n") -> DataFrame:
    """Gap-free numbers from 1 in ``order`` within each partition.

    Meant for partitions whose size the layout bounds (the rows of one form);
    a whole partition is numbered in one task."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a later repeat
    replaces an earlier one).  An aggregate, so it combines map-side."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order``."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort, nulls last (sort before cutting the column range,
    since a key may lie outside it).

    Rows with equal keys are ordered by a hash of all columns and then by
    their place in the input, so a key that most rows share is still sorted by
    many tasks."""
    ties = [F.xxhash64(*df.columns).alias("_tie"), F.monotonically_increasing_id().alias("_place")]
    return df.select("*", *ties).orderBy(*[F.col(k).asc_nulls_last() for k in keys], "_tie", "_place").drop("_tie", "_place")


# --------------------------------------------------------------------------
# Set operations


def stack(frames: Mapping[str, DataFrame], tag: str = "tag") -> DataFrame:
    """Union keeping duplicates, each branch tagged."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def distinct_keys(sources: Sequence[tuple[DataFrame, Column | str]], name: str = "key") -> DataFrame:
    """Distinct non-null union of one column (or expression) from each table."""
    parts = [df.select(col_of(c).alias(name)) for df, c in sources]
    return reduce(DataFrame.unionByName, parts).where(F.col(name).isNotNull()).distinct()


def subtract_keys(a: DataFrame, *others: DataFrame, key: str = "key") -> DataFrame:
    """Keys of ``a`` in none of ``others`` (chained anti joins)."""
    return reduce(lambda acc, o: acc.join(o.select(key), key, "left_anti"), others, a)


def common_keys(a: DataFrame, b: DataFrame, key: str = "key") -> DataFrame:
    """Distinct keys present in both."""
    return a.select(key).distinct().join(b.select(key), key, "left_semi")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def compare_sets(a: DataFrame, b: DataFrame, key: str = "key", by: Sequence[str] = ()) -> DataFrame:
    """Per group: both set sizes, keys missing from ``b``, extra keys in
    ``b`` and set equality.  Nulls are not keys.

    Both sides are tagged and unioned, then aggregated per key and per
    group: two map-side-combined aggregations and no join, so a key repeated
    on many rows costs one row per task.
    """
    cols = [*by, key]
    tagged = (a.select(*cols, F.lit(True).alias("_in_a"))
              .unionByName(b.select(*cols, F.lit(False).alias("_in_a")))
              .where(F.col(key).isNotNull()))
    per_key = tagged.groupBy(*cols).agg(F.bool_or("_in_a").alias("_a"), F.bool_or(~F.col("_in_a")).alias("_b"))
    return per_key.groupBy(*by).agg(
        F.count_if(F.col("_a")).alias("left_keys"),
        F.count_if(F.col("_b")).alias("right_keys"),
        F.count_if(F.col("_a") & ~F.col("_b")).alias("missing"),
        F.count_if(F.col("_b") & ~F.col("_a")).alias("extra"),
    ).withColumn("equal", (F.col("missing") == 0) & (F.col("extra") == 0))


# --------------------------------------------------------------------------
# Reconciliation


def _long(one_row: DataFrame, measures: Sequence[str], name: str) -> DataFrame:
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("check"), F.col(m).cast("decimal(38,6)").alias(name)) for m in measures])))


def reconcile_totals(submitted: DataFrame, source: DataFrame, measures: Sequence[str],
                     abs_tol: float | None = None) -> DataFrame:
    """``(check, submitted, source, match)`` for one-row totals of both sides.

    Exact by default; with ``abs_tol`` the sides match when :func:`is_close`.
    """
    both = _long(submitted, measures, "submitted").join(_long(source, measures, "source"), "check", "full_outer")
    if abs_tol is None:
        match = F.col("submitted").eqNullSafe(F.col("source"))
    else:
        match = F.coalesce(is_close("submitted", "source", abs_tol), F.lit(False))
    return both.select("check", "submitted", "source", match.alias("match"))


def reconcile_lines(submitted: DataFrame, source: DataFrame, keys: Sequence[str], value: str,
                    order: str | None = None) -> DataFrame:
    """Lines compared exactly: ``(*keys, submitted, source, match)``.

    With ``order`` a repeated line keeps its last occurrence on each side;
    a line absent from one side counts as 0 there."""
    def side(df, name):
        rows = keep_last(df.select(*keys, order, value), keys, order) if order else df
        return rows.select(*keys, F.col(value).alias(name))

    aligned = align_by_key(side(submitted, "submitted"), side(source, "source"), keys, "submitted", "source")
    return aligned.withColumn("match", F.col("submitted") == F.col("source"))
