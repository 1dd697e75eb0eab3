"""Exact top-k search by inner product, one term at a time.

Every block of rows is turned into posting lists: for each coordinate the rows
that are not zero there, with their weights. A query takes its own non-zero
coordinates one after another and scatters weight times posting into a dense
array of scores. Partition selection then finds the block's best rows, and the
best of all blocks are merged. Every row is scored, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.vector_blocks import BLOCK_ROWS, best, in_blocks, table


def post(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and weights per coordinate, zeros left out; vectors may differ in length."""
    lengths = np.array([len(vector) for vector in vectors])
    weights = np.concatenate(vectors)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(terms, kind="stable")
    order = order[weights[order] != 0]
    found, starts = np.unique(terms[order], return_index=True)
    return {int(term): (rows[at], weights[at]) for term, at in zip(found, np.split(order, starts[1:]), strict=False)}


def accumulate(postings: dict[int, tuple[np.ndarray, np.ndarray]], query: np.ndarray, n_rows: int) -> np.ndarray:
    """The inner product of ``query`` with every row of the postings."""
    scores = np.zeros(n_rows, np.int64)
    for term in np.flatnonzero(query):
        if term in postings:
            rows, weights = postings[term]
            scores[rows] += weights * query[term]
    return scores


def select(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first; of equal scores the earlier position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.argsort(-scores[chosen], kind="stable")][:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows of ``vectors`` with the highest inner product per query.

    Both tables hold (vec_id, weights) with whole numbers. A query never finds
    rows under its own id. Ties go to the smaller vec_id; with fewer than ``k``
    other rows all are returned. Where vectors differ in length, missing
    coordinates count as zero. Queries share one id at most once.
    """
    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id")
            ids, postings = rows["vec_id"].to_numpy(), post(list(rows["weights"]))
            for query_id, query in zip(asked["vec_id"], asked["weights"], strict=True):
                own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
                scores = np.delete(accumulate(postings, query, len(ids)), own)
                chosen = select(scores, k)
                found.append((query_id, np.delete(ids, own)[chosen], scores[chosen]))
        return table("query_id vec_id score", found)

    stored = vectors.select("vec_id", "weights").checkpoint()
    blocks = stored.count() // BLOCK_ROWS + 1
    dealt = stored.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    asked = queries.select("vec_id", "weights").checkpoint()
    found = in_blocks(dealt, asked, search, "query_id long, vec_id long, score long")
    return best(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")
