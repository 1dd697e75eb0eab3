"""Numeric parsing, rounding and formatting expressions.

Money is exact: text is parsed to ``decimal`` before any sum, so totals do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip

MONEY = "decimal(38,2)"
# Scale wide enough that '6.4' does not compare equal to 6.
CODE_NUMBER = "decimal(38,6)"


def as_number(c: Column | str) -> Column:
    """Trimmed text as a number for code comparisons; junk becomes null."""
    return strip(col_of(c).cast("string")).try_cast(CODE_NUMBER)


def code_is(c: Column | str, value) -> Column:
    """Slot compared with a numeric code, so ``'06'`` equals 6."""
    return as_number(c) == F.lit(value).cast(CODE_NUMBER)


# Literal columns of each code list, built once per SparkContext: the large
# suites test the same lists many times, and every literal costs a JVM call.
_CODE_LISTS: dict = {"context": None, "lists": {}}


def _code_literals(values) -> list[Column]:
    context = SparkContext._active_spark_context
    if _CODE_LISTS["context"] is not context:
        _CODE_LISTS["context"], _CODE_LISTS["lists"] = context, {}
    key = tuple(values)
    found = _CODE_LISTS["lists"].get(key)
    if found is None:
        found = _CODE_LISTS["lists"][key] = [F.lit(v).cast(CODE_NUMBER) for v in key]
    return found


def code_in(c: Column | str, values) -> Column:
    """Slot compared as a number with a list of codes."""
    return as_number(c).isin(_code_literals(values))


def fixed_number(c: Column | str, scale: int = 0, width: int = 15) -> Column:
    """Leading ``width`` characters as an integer with ``scale`` implied decimals.

    The characters after ``width`` are ignored; text that is not an optionally
    signed run of digits gives null.
    """
    head = strip(F.substring(col_of(c), 1, width))
    value = F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("decimal(20,0)"))
    if scale == 0:
        return value.cast(MONEY)
    return (value * F.lit(10 ** -scale).cast(f"decimal(3,{scale})")).cast(MONEY)


def fixed_is_invalid(c: Column | str, width: int = 15) -> Column:
    """Non-null slot whose leading characters are not a number."""
    c = col_of(c)
    head = strip(F.substring(c, 1, width))
    return c.isNotNull() & ~head.rlike(r"^[+-]?[0-9]+$")


def to_number(c: Column | str, default=None, kind: str = MONEY) -> Column:
    """Text as a number; invalid input becomes ``default`` (null by default)."""
    v = strip(col_of(c).cast("string")).try_cast(kind)
    return v if default is None else F.coalesce(v, F.lit(default).cast(kind))


def round_amount(c: Column | str, mode: str, scale: int = 0) -> Column:
    """Round with one of three rules: ``truncate``, ``half_even`` or ``half_up``."""
    c = col_of(c)
    if mode == "truncate":
        factor = F.lit(10 ** scale).cast("decimal(38,0)")
        return F.when(c >= 0, F.floor(c * factor)).otherwise(F.ceil(c * factor)) / factor
    if mode == "half_even":
        return F.bround(c, scale)
    if mode == "half_up":
        return F.round(c, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")


def in_thousands(c: Column | str) -> Column:
    """Amount in thousands, half to even; exactly 0 becomes null, 400 becomes 0."""
    c = col_of(c)
    return F.when(c != 0, F.bround(c / F.lit(1000), 0).cast("bigint"))


def format_amount(c: Column | str, places: int = 2, grouping: bool = True) -> Column:
    """``1,234.50`` or, without grouping, ``1234.50``: rounded half to even, with every digit of a decimal."""
    c = col_of(c)
    if grouping:
        return F.format_number(c, places)
    return F.bround(c, places).cast(f"decimal(38,{places})").cast("string")


def to_decimal_comma(c: Column | str, places: int = 5) -> Column:
    """Write ``0,12500`` style text; null is written as zero."""
    v = F.coalesce(col_of(c).cast(f"decimal(38,{places})"), F.lit(0).cast(f"decimal(38,{places})"))
    return F.translate(v.cast("string"), ".", ",")


def from_decimal_comma(c: Column | str, kind: str = "decimal(38,5)") -> Column:
    """Read ``1.234,5`` style text."""
    s = F.regexp_replace(strip(col_of(c)), r"\.", "")
    return F.translate(s, ",", ".").try_cast(kind)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double; null when ``b`` is 0 or either side is null."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def is_close(a: Column | str, b: Column | str, abs_tol: float = 0.01,
             rel_tol: float = 1e-9) -> Column:
    """``|a-b| <= max(abs_tol, rel_tol * max(|a|, |b|))``."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    return F.abs(a - b) <= F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
