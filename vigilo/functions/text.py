"""Text and key cleaning expressions.

Every function takes and returns a ``Column`` so it runs inside whole-stage
codegen; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as the source systems pad it: ASCII white space plus the
# no-break space.
_OUTER_WS = r"^[\s\u00A0]+|[\s\u00A0]+$"
# Invisible characters that copy-and-paste leaves inside keys.
_INVISIBLE = "\u00a0\u200b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Backtick-quote a column name that holds dots, spaces or quotes."""
    return "`" + name.replace("`", "``") + "`"


def strip(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks, no-break space)."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def normalize_code(c: Column | str) -> Column:
    """Strip outer white space and upper-case. ``NA`` stays a value."""
    return F.upper(strip(c))


def clean_key(c: Column | str) -> Column:
    """Remove no-break and zero-width spaces anywhere, then strip."""
    return strip(F.translate(col_of(c), _INVISIBLE, ""))


def is_blank(c: Column | str) -> Column:
    """True for null or text that is empty after trimming."""
    c = col_of(c)
    return c.isNull() | (strip(c.cast("string")) == "")


def is_filled(c: Column | str) -> Column:
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def clean_id(c: Column | str) -> Column:
    """Identifier text as a spreadsheet would have delivered it, made canonical.

    Whole numbers written as floats (``4711.0``) become integer text
    (``4711``); other text is only stripped, so leading zeros survive.
    """
    return F.regexp_replace(strip(col_of(c).cast("string")), r"^([0-9]+)\.0+$", "$1")


def pair_key(a: Column | str, b: Column | str) -> Column:
    """Join two IDs with ``_``; null is empty; float-looking IDs become integers."""
    return F.concat(F.coalesce(clean_id(a), F.lit("")), F.lit("_"),
                    F.coalesce(clean_id(b), F.lit("")))


def zero_pad(c: Column | str, width: int) -> Column:
    """Pad integer text with zeros to ``width``; never shorten longer values."""
    s = clean_id(c)
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def fit_width(c: Column | str, width: int) -> Column:
    """Cut or right-pad with spaces to exactly ``width`` characters."""
    return F.rpad(col_of(c).cast("string"), width, " ")


def attr(m: Column | str, name: str) -> Column:
    """Attribute of a map column where empty text counts as absent."""
    v = F.try_element_at(col_of(m), F.lit(name))
    return F.when(v != "", v)


def join_sorted(arr: Column | str, sep: str = ", ") -> Column:
    return F.array_join(F.array_sort(col_of(arr)), sep)
