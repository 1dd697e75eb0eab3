"""Words and runs of words, built from column functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: Column, separators: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return _split(text, SPACES)


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, in their own case; none for a null text."""
    return _split(text, SEPARATORS)


def over_windows(df: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace the array ``column`` by ``combine`` over every ``width`` consecutive elements.

    Each pass doubles the span that an element covers; the last two parts may
    overlap. That suits minima and hashes and takes log2(width) passes. An array
    shorter than ``width`` becomes empty. Each pass is its own projection, so
    that no pass is computed once per element of the next.
    """
    def joined(step: int) -> Column:
        return F.zip_with(column, F.slice(column, step + 1, F.size(column)), combine)

    span = 1
    while 2 * span <= width:
        df = df.withColumn(column, joined(span))
        span *= 2
    if span < width:
        df = df.withColumn(column, joined(width - span))
    return df.withColumn(column, F.slice(column, 1, F.greatest(F.size(column) - (width - 1), F.lit(0))))


def hash_runs(df: DataFrame, column: str, width: int) -> DataFrame:
    """Replace the word hashes in ``column`` by a hash of every run of ``width`` words."""
    return over_windows(df, column, width, lambda a, b: F.xxhash64(a, b))
