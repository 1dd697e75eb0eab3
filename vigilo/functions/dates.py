"""Date parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import col_of, strip

# Output layouts used by the returns, in Spark pattern syntax.
LAYOUTS = {
    "dd-MMM-yyyy": "dd-MMM-yyyy",
    "yyyyMMdd": "yyyyMMdd",
    "dd/MM/yyyy": "dd/MM/yyyy",
    "dd.MM.yyyy": "dd.MM.yyyy",
    "yyyy-MM": "yyyy-MM",
    "yyyyMM": "yyyyMM",
}


def parse_date(c: Column | str, layout: str = "dd.MM.yyyy") -> Column:
    """Text as a date; impossible dates such as 31.02.2025 give null."""
    s = strip(col_of(c).cast("string"))
    if layout == "dd.MM.yyyy":
        # Day and month of one or two digits, as hand-kept sheets write them.
        ok = s.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$")
        return F.when(ok, F.try_to_date(s, "d.M.yyyy"))
    return F.try_to_date(s, layout)


def format_date(c: Column | str, layout: str) -> Column:
    return F.date_format(col_of(c), LAYOUTS.get(layout, layout))


def format_dates(df: DataFrame, columns, layout: str) -> DataFrame:
    """Reformat the named date columns that exist; absent names are skipped."""
    present = set(df.columns)
    out = df
    for name in columns:
        if name in present:
            out = out.withColumn(name, format_date(F.col(name).cast(T.DateType()), layout))
    return out


def next_calendar_day(c: Column | str) -> Column:
    return F.date_add(col_of(c), 1)


def drop_timezone(df: DataFrame) -> DataFrame:
    """Keep the wall-clock value of every timestamp column, without its zone."""
    cols = [F.col(f.name).cast("timestamp_ntz").alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)
