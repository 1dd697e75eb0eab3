"""Exact search and hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from vigilo.llm import exact_search, hard_negatives, vector_blocks


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ties, copies, zeros, unusable components and missing labels."""
    chance = np.random.default_rng(4)
    centres = chance.normal(0, 0.1, (5, 12))
    made = [(i, (centres[i % 5] + chance.normal(0, 0.06, 12)).round(2).tolist(), i % 5) for i in range(1200)]
    made += [(2000 + i, made[7][1], 3) for i in range(300)]
    odd = [None, [], [0.0] * 12, [0.1, None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.5, -0.5]]
    made += [(3000 + i, vector, 1) for i, vector in enumerate(odd)]
    return [*made, (4000, made[3][1], None), (None, made[3][1], 2)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<float>, label int, score string")
    return vector_blocks.whole_vectors(table, "embedding", "label")


@pytest.fixture(scope="module")
def scored(rows):
    """Ids, labels and all inner products of the usable rows."""
    usable = [row for row in rows if row[0] is not None and row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])]
    table = np.zeros((len(usable), 12), np.int64)
    for at, (_, vector, _) in enumerate(usable):
        table[at, :len(vector)] = np.floor(256 * np.array(vector, np.float32).astype(float))
    return [row[0] for row in usable], [row[2] for row in usable], (table @ table.T).tolist()


def ranked(ids, scores):
    return sorted(range(len(ids)), key=lambda at: (-scores[at], ids[at]))


def test_nearest_rows(vectors, scored):
    ids, _, products = scored
    expected = []
    for at in [at for at, vec_id in enumerate(ids) if vec_id % 50 == 0]:
        others = [other for other in ranked(ids, products[at]) if other != at][:5]
        expected += [(ids[at], rank, ids[other], products[at][other]) for rank, other in enumerate(others, 1)]
    queries = vectors.where("vec_id % 50 = 0")
    assert sorted(map(tuple, exact_search.nearest(vectors, queries, 5).collect())) == sorted(expected)
    assert exact_search.nearest(vectors.limit(0), queries, 5).count() == 0
    assert exact_search.nearest(vectors, queries.limit(0), 5).count() == 0


def test_nearest_returns_all_rows_if_there_are_few(vectors):
    few = vectors.where("vec_id in (0, 1, 2)")
    assert exact_search.nearest(few, few.where("vec_id = 0"), 5).count() == 2


def test_hard_negatives(vectors, scored):
    ids, labels, products = scored
    expected = []
    for at in [at for at, vec_id in enumerate(ids) if vec_id % 100 == 0 and labels[at] is not None]:
        order = [other for other in ranked(ids, products[at]) if labels[other] is not None and other != at]
        for positive in [other for other in order if labels[other] == labels[at]][:5]:
            most = products[at][positive]
            inside = [other for other in order if labels[other] != labels[at] and 30 * most <= 100 * products[at][other] <= 90 * most]
            expected += [(ids[at], ids[positive], rank, ids[other], most, products[at][other]) for rank, other in enumerate(inside[:10], 1)]
    anchors = vectors.where("vec_id % 100 = 0")
    assert sorted(map(tuple, hard_negatives.hard_negatives(vectors, anchors).collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(vectors.limit(0), anchors).count() == 0


def test_tiles_hold_every_row_and_queues_leave_boxes_out():
    chance = np.random.default_rng(1)
    points = chance.integers(-50, 50, (3000, 2)) + np.repeat([[0, 0], [2000, 2000], [-2000, 500]], 1000, axis=0)
    assert sorted(hard_negatives.tile(points)) == list(range(3000))

    class Counted(np.ndarray):
        """Counts how many leaves are scored."""
        seen = 0

        def __getitem__(self, key):
            Counted.seen += isinstance(key, slice)
            return np.asarray(super().__getitem__(key))

    tree = hard_negatives.Tree(pd.DataFrame({"vec_id": range(3000), "weights": [*points], "label": 0}))
    tree.points = tree.points.view(Counted)
    query = np.array([[1, 1]])
    ranges = [(low[0], high[0]) for low, high in tree.score_ranges(query)]
    ids, scores = tree.search(query[0], ranges, np.ones(3000, bool), [(-10**6, 10**6)], 5)[0]
    assert scores.tolist() == sorted(points.sum(1).tolist(), reverse=True)[:5]
    assert Counted.seen < len(tree.levels[0][0]) / 2
