"""Whole-number vectors, and their comparison with a set of queries block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def whole_vectors(rows: DataFrame, embedding: str, *columns: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, weights, columns) with each component x of ``embedding`` as floor(scale * x).

    Inner products of whole numbers are exact, so equal scores are equal on
    every machine; they must stay below 2**63. Rows with a null vec_id, a null
    vector, or a null or non-finite component take no part.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = rows.where(F.col("vec_id").isNotNull() & F.col(embedding).isNotNull() & F.forall(embedding, finite))
    weights = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.select("vec_id", weights.alias("weights"), *columns)


def table(columns: str, parts: list[tuple]) -> pd.DataFrame:
    """One frame of whole numbers from parts of equally long columns; single numbers hold for a whole part."""
    made = [np.broadcast_arrays(*part) for part in parts]
    return pd.DataFrame({name: np.concatenate([part[at] for part in made] or [[]]).astype(np.int64)
                         for at, name in enumerate(columns.split())})


def in_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
              schema: str) -> DataFrame:
    """Compare every query with all ``rows``: ``compare`` gets a block of rows and up to about ``QUERY_ROWS`` queries.

    ``rows`` carry the number of their ``block``, from 0. Both sides must be
    stored, so that a lost task deals its rows out as before. Rows are copied
    once per part of the queries, queries once per block.
    """
    blocks = (rows.agg(F.max("block")).first()[0] or 0) + 1
    parts = queries.count() // QUERY_ROWS + 1
    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(compare, schema)


def best(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, ranked from 1; ties go to the smaller ``tie``.

    Spark cuts each task's rows down to ``k`` per key before it shuffles them.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
