"""The trie of conversation openings against one built from dictionaries."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np

from vigilo.llm.prefix_trie import RangeMinimum, ordered_turns, prefix_trie


def brute_trie(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved, rows = collections.Counter(node[:-1] for node in members if node), {}, {}, []
    below = collections.defaultdict(list)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        if node:
            below[node[:-1]].append(node)
        ends = ",".join(str(conv_id) for conv_id in members[node] if len(conversations[conv_id]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[1], row[0]))


def made_up_conversations():
    """Invented turns: few different ones, a large group of copies, one long conversation and some without turns."""
    chance = random.Random(8)
    words = [("user", "é"), ("user", "yes"), ("assistant", "yes"), ("", "why not"), ("user", "")]
    made = {n: chance.choices(words, k=chance.randint(1, 6)) for n in range(400)}
    made |= {n: made[3] for n in range(500, 900)}
    made[1000] = chance.choices(words, k=700)
    made[1001] = made[1000][:650]
    return made


def test_trie_of_openings(spark):
    made = made_up_conversations()
    rows = [(n, turn if turn else None, role or None, text or None, 1) for n, turns in made.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    conversations = ordered_turns(turns)
    blank = spark.createDataFrame([(n, []) for n in range(2000, 2100)], conversations.schema)
    everything = conversations.unionByName(blank)
    expected = in_order(brute_trie({**made, **{n: [] for n in range(2000, 2100)}}))
    assert in_order(prefix_trie(everything).collect()) == expected
    # Over many partitions most nodes touch an edge and have to be added up.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert in_order(prefix_trie(everything).collect()) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert prefix_trie(conversations.limit(0)).count() == 0
    assert [tuple(row)[:7] for row in prefix_trie(blank).collect()] == [(2000, 0, None, 100, 0, 1, 0)]


def test_stretches_end_where_values_fall_below():
    values = np.array([-1, 3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5])
    table = RangeMinimum(values)
    at, least = (grid.ravel() for grid in np.meshgrid(np.arange(len(values)), np.arange(10)))
    for position, bound, first, last in zip(at, least, table.first_in_reach(at, least), table.last_in_reach(at, least), strict=True):
        assert (values[first + 1:last + 1] >= bound).all()
        assert values[first] < bound
        assert last + 1 == len(values) or values[last + 1] < bound
        assert first <= position <= last
