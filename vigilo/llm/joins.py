"""Joins that keep long texts in place when the other side is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each, so that the copy sent to every executor stays near 20 MB.
SENT_ROWS = 500_000


def join_keys(texts: DataFrame, keys: DataFrame, on: str | Column, how: str = "inner", listed: str | None = None) -> DataFrame:
    """Join ``texts`` with narrow, stored ``keys``: sent to all tasks up to ``SENT_ROWS`` rows, shuffled beyond.

    If ``keys`` have an array column, ``listed`` names it and its elements count as rows.
    """
    if listed:
        few = (keys.agg(F.sum(F.size(listed) + 1)).first()[0] or 0) <= SENT_ROWS
    else:
        few = keys.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    return texts.join(F.broadcast(keys) if few else keys, on, how)
