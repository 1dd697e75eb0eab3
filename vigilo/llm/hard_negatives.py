"""Hard negatives for contrastive training, found with packed R-trees.

An anchor's positives are the rows of its own label with the highest inner
product. Its hard negatives are rows of other labels that score nearly as high
as a positive, but not so high that they may be positives without the label.

The vectors are packed by sort-tile-recursive order: Spark's range partitions
cut the first coordinate into slabs, and each slab is tiled by its own
coordinates, widest first, until a box holds ``LEAF_ROWS`` rows. A box bounds
every coordinate, so it bounds each product and thereby the score. A queue
takes the box with the highest bound first and leaves out boxes outside all
score windows or strictly below the last score still wanted.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.vector_blocks import BLOCK_ROWS, best, in_blocks, table

LEAF_ROWS = 256
FANOUT = 4
UNBOUNDED = 2**62


def tile(points: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``LEAF_ROWS`` of them lie close together."""
    def cut(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        pages = math.ceil(len(rows) / LEAF_ROWS)
        if pages <= 1 or not len(axes):
            return [rows]
        slabs = math.ceil(pages ** (1 / len(axes)))
        rows, size = rows[np.argsort(points[rows, axes[0]], kind="stable")], math.ceil(pages / slabs) * LEAF_ROWS
        return [part for at in range(0, len(rows), size) for part in cut(rows[at:at + size], axes[1:])]

    return np.concatenate(cut(np.arange(len(points)), np.argsort(-np.ptp(points, axis=0), kind="stable")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, cut or filled with zeros to ``width``."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors, strict=True):
        row[:len(vector)] = vector[:width]
    return table


class Tree:
    """Rows of (vec_id, weights, label) in boxes, and boxes of boxes up to one root."""

    def __init__(self, rows: pd.DataFrame):
        self.points = matrix(rows["weights"], max(1, *map(len, rows["weights"])))
        order = tile(self.points)
        self.points, self.ids, self.labels = self.points[order], rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        starts = np.arange(0, len(order), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.levels[-1][0]) > 1:
            lows, highs = self.levels[-1]
            starts = np.arange(0, len(lows), FANOUT)
            self.levels.append((np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)))

    def score_ranges(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level the least and greatest score that each query can reach in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T) for lows, highs in self.levels]

    def search(self, query: np.ndarray, ranges: list[tuple[np.ndarray, np.ndarray]], usable: np.ndarray,
               windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``k`` best usable rows in each inclusive score window; ties go to the smaller id."""
        floor, ceiling = (np.array(side, np.int64) for side in zip(*windows, strict=True))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        top = len(self.levels) - 1
        queue = [(-int(ranges[top][1][0]), top, 0)]
        while queue:
            most, level, box = heapq.heappop(queue)
            if -most < floor.min():
                break
            wanted = np.flatnonzero((floor <= -most) & (ceiling >= ranges[level][0][box]))
            if level and len(wanted):
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(ranges[level - 1][1]))):
                    heapq.heappush(queue, (-int(ranges[level - 1][1][child]), level - 1, child))
            elif len(wanted):
                part = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
                keep = usable[part]
                ids, scores = self.ids[part][keep], self.points[part][keep] @ query
                for at in wanted:
                    inside = (scores >= floor[at]) & (scores <= ceiling[at])
                    if inside.any():
                        both = [np.concatenate(pair) for pair in zip(found[at], (ids[inside], scores[inside]), strict=True)]
                        order = np.lexsort((both[0], -both[1]))[:k]
                        found[at] = both[0][order], both[1][order]
                        if len(order) == k:
                            floor[at] = found[at][1][-1]
        return found


def packed(vectors: DataFrame) -> DataFrame:
    """The rows with the number of their slab as ``block``, stored; equal vectors spread over slabs."""
    slabs = vectors.count() // BLOCK_ROWS + 1
    return vectors.repartitionByRange(slabs, F.get("weights", F.lit(0)), "vec_id").withColumn(
        "block", F.spark_partition_id()).checkpoint()


def closest_of_label(slabs: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """(anchor_id, rank, positive_id, positive_score) of the ``k`` best other rows of each anchor's label."""
    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(asked):
            tree = Tree(rows)
            queries = matrix(asked["weights"], tree.points.shape[1])
            ranges = tree.score_ranges(queries)
            for at, (anchor, label) in enumerate(zip(asked["vec_id"], asked["label"], strict=True)):
                usable = (tree.labels == label) & (tree.ids != anchor)
                own = [(low[at], high[at]) for low, high in ranges]
                ids, scores = tree.search(queries[at], own, usable, [(-UNBOUNDED, UNBOUNDED)], k)[0]
                parts.append((anchor, ids, scores))
        return table("anchor_id positive_id positive_score", parts)

    found = in_blocks(slabs, anchors, search, "anchor_id long, positive_id long, positive_score long")
    return best(found, ["anchor_id"], "positive_score", "positive_id", k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of hard negatives.

    Both tables hold (vec_id, weights, label) with whole numbers; anchors have
    distinct ids. Each anchor is paired with its ``positives`` best other rows
    of its label. For every pair the best ``negatives`` rows of other labels are
    returned whose score is between ``least_percent`` and ``most_percent`` of
    the positive's. Ties go to the smaller vec_id, and where fewer rows qualify
    all are returned. Rows without a label take no part. Missing coordinates
    count as zero.
    """
    slabs = packed(vectors.where("label is not null").select("vec_id", "weights", "label"))
    asked = anchors.where("label is not null").select("vec_id", "weights", "label").checkpoint()
    pairs = closest_of_label(slabs, asked, positives)
    per_anchor = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    paired = asked.join(per_anchor, "vec_id").checkpoint()

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(asked):
            tree = Tree(rows)
            queries = matrix(asked["weights"], tree.points.shape[1])
            ranges = tree.score_ranges(queries)
            for at, (anchor, label, own) in enumerate(zip(asked["vec_id"], asked["label"], asked["positives"], strict=True)):
                # A negative score has no score between these shares of it.
                own = [pair for pair in own if pair["positive_score"] >= 0]
                if not own:
                    continue
                windows = [(-(-least_percent * pair["positive_score"] // 100), most_percent * pair["positive_score"] // 100)
                           for pair in own]
                found = tree.search(queries[at], [(low[at], high[at]) for low, high in ranges], tree.labels != label, windows, negatives)
                parts += [(anchor, pair["positive_id"], pair["positive_score"], ids, scores)
                          for pair, (ids, scores) in zip(own, found, strict=True)]
        return table("anchor_id positive_id positive_score negative_id negative_score", parts)

    found = in_blocks(slabs, paired, search,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
