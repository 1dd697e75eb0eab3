"""Row rules of the validation suites, as predicates of a violating row.

Every function here returns a ``Column`` that is true for a row breaking the
rule and never null, so the same predicate serves :func:`checks.violations`
(one evidence row per offending row, in one scan) and a suite check through
:func:`as_check` (one count in the suite's single aggregation).  How a null
or unreadable value is judged is part of each rule and stated in its
docstring.

Rules that look at the whole column rather than at one row (the min/max
length form, footing of column sums) are suite checks directly, and
:func:`references` is the referential check against another table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY, code_in
from ..functions.text import clean_id, col_of, is_blank
from . import checks as C
from .relational import compare


def _never_null(c: Column, when_null: bool) -> Column:
    return F.coalesce(c, F.lit(when_null))


def as_check(check_id: str, label: str, violation: Column, scope: Column | None = None,
             on_empty: str = "pass", segment: str | None = None) -> C.Check:
    """A suite check that passes when no in-scope row violates."""
    return C.all_rows(check_id, label, ~violation, scope, on_empty, segment)


def not_equal_to(column: Column | str, value) -> Column:
    """The column is not the constant (a null is not it)."""
    return _never_null(col_of(column) != F.lit(value), True)


def outside_domain(column: Column | str, codes: Sequence, numeric: bool = False) -> Column:
    """The value is not in the code list; a null is outside.  With
    ``numeric`` codes compare as numbers (``6`` and ``06`` are one code)."""
    c = col_of(column)
    inside = code_in(c, codes) if numeric else c.isin(*codes)
    return _never_null(~inside, True)


def not_populated(column: Column | str, blank_is_null: bool = True) -> Column:
    """The value is null (or blank text when ``blank_is_null``)."""
    return is_blank(column) if blank_is_null else col_of(column).isNull()


def populated_any(columns: Sequence[str], blank_is_null: bool = True) -> Column:
    """At least one of the columns expected empty holds a value."""
    filled = [~not_populated(c, blank_is_null) for c in columns]
    return F.coalesce(F.greatest(*filled), F.lit(False)) if len(filled) > 1 else filled[0]


def wrong_length(column: Column | str, n: int) -> Column:
    """The value is not exactly ``n`` characters; null violates."""
    return _never_null(F.length(col_of(column)) != n, True)


def differs(a: Column | str, b: Column | str, null_as_zero: bool = False) -> Column:
    """The two columns disagree; with ``null_as_zero`` nulls compare as 0,
    otherwise a null on either side disagrees."""
    x, y = col_of(a), col_of(b)
    if null_as_zero:
        x, y = F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))
    return _never_null(x != y, True)


def date_out_of_bound(column: Column, op: str, reference, on_invalid: str = "pass") -> Column:
    """The date does not satisfy ``date op reference``.  A null or
    unreadable date passes with ``on_invalid='pass'`` and fails otherwise."""
    ok = compare(column, op, F.lit(reference))
    return _never_null(~ok, on_invalid != "pass")


def maturity_inconsistent(kind: Column | str, end: Column, reference, kinds: Sequence[str],
                          next_day_kinds: Sequence[str]) -> tuple[Column, Column]:
    """``(kind outside its list, end date wrong for the kind)``.

    Kinds in ``next_day_kinds`` must end on the day after the reference date;
    an unreadable end date of such a kind is wrong."""
    k = col_of(kind)
    outside = _never_null(~k.isin(*kinds), True)
    wrong_end = (_never_null(k.isin(*next_day_kinds), False)
                 & _never_null(end != F.date_add(F.lit(reference), 1), True))
    return outside, wrong_end


def presence_mismatch(flag: Column | str, column: Column | str, required: str, forbidden: str) -> Column:
    """The column is blank although the flag is ``required``, or filled
    although it is ``forbidden``; other flags pass."""
    f = col_of(flag)
    blank = is_blank(column)
    return _never_null(((f == required) & blank) | ((f == forbidden) & ~blank), False)


def none_filled(columns: Sequence[str]) -> Column:
    """Every one of the columns is blank."""
    out = is_blank(columns[0])
    for c in columns[1:]:
        out = out & is_blank(c)
    return out


# --------------------------------------------------------------------------
# Column-level rules


def has_length(check_id: str, label: str, column: Column | str, n: int, scope: Column | None = None,
               ignore_nulls: bool = False, segment: str | None = None) -> C.Check:
    """Row form: every in-scope value has ``n`` characters (null
    violates).  With ``ignore_nulls`` the min/max form: the shortest and the
    longest non-null value both have ``n`` characters, which fails when every
    value is null."""
    if not ignore_nulls:
        return as_check(check_id, label, wrong_length(column, n), scope, segment=segment)
    length = F.length(col_of(column))
    target = length if scope is None else F.when(scope, length)

    def final(p):
        lo, hi = p["lo"], p["hi"]
        return F.coalesce((lo == n) & (hi == n), F.lit(False)), None, None, None

    parts = {"lo": (C.MIN, F.min(target)), "hi": (C.MAX, F.max(target))}
    return C.custom(check_id, label, "check", parts, final, segment)


def columns_foot(check_id: str, label: str, total: Column | str, parts: Sequence[Column | str],
                 scope: Column | None = None, segment: str | None = None) -> C.Check:
    """The sum of ``total`` equals the sum of the parts' sums; a column
    without any value makes the verdict fail.  ``value`` is the difference."""
    def summed(c):
        v = col_of(c).cast(MONEY)
        return F.sum(v if scope is None else F.when(scope, v))

    sums = {"t": (C.SUM, summed(total)), **{f"p{i}": (C.SUM, summed(p)) for i, p in enumerate(parts)}}

    def final(p):
        rest = p["p0"]
        for i in range(1, len(parts)):
            rest = rest + p[f"p{i}"]
        return F.coalesce(p["t"] == rest, F.lit(False)), p["t"] - rest, None, None

    return C.custom(check_id, label, "check", sums, final, segment)


def references(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Distinct IDs of ``column`` that ``ref`` lacks, both sides cleaned
    (``4711.0`` reads as ``4711``, leading zeros kept); blank IDs are ignored.

    Both sides are made distinct before the anti join, so a frequent ID costs
    one row per task in the shuffle.  Count the result for the check's figure.
    """
    mine = df.select(clean_id(column).alias("id")).where(~is_blank("id")).distinct()
    theirs = ref.select(clean_id(ref_column).alias("id")).where(~is_blank("id")).distinct()
    return mine.join(theirs, "id", "left_anti")
