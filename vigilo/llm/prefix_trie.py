"""The trie of all conversation openings, from sorted conversations.

Conversations are sorted by the digests of their turns, longer ones first, so
that all members of a trie node stand together. With the number of turns that
each shares with the one before it (its LCP), a node of depth d is a stretch
inside which every LCP is at least d. A sparse table of LCP minima lets every
prefix of every conversation find both ends of its stretch by binary search.

All counts of a node are sums over its stretch, so the sorted rows are worked
on in bounded chunks: a node inside a chunk is finished there, and only the few
that touch a chunk's edge are added up afterwards. A group of copies may spread
over any number of chunks and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.joins import join_keys

DIGEST_BYTES = 16
CHUNK_TURNS = 1 << 19
NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) with a digest and the code points of each (conv_id, turn, role, text) row, in order of ``turn``.

    A null turn comes first; equal turns are ordered by their digest. A null role
    or text counts as empty. Texts are digested where they lie, never shuffled.
    A conversation's digests, about 30 bytes a turn, have to fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    found = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("one"))
    return found.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))


class RangeMinimum:
    """Sparse table: the minimum of every run of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each run from ``first`` to ``last``, both included, from two overlapping halves."""
        found, level = np.empty(len(first), self.levels[0].dtype), np.frexp(last - first + 1)[1] - 1
        for k, table in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(table[first[at]], table[last[at] - 2 ** k + 1])
        return found

    def last_in_reach(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position up to which all values after ``at`` are at least ``least``."""
        at = at.copy()
        for k, table in reversed([*enumerate(self.levels)]):
            inside = np.flatnonzero(at + 1 < len(table))
            inside = inside[table[at[inside] + 1] >= least[inside]]
            at[inside] += 2 ** k
        return at

    def first_in_reach(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position after which all values up to ``at`` are at least ``least``."""
        at = at.copy()
        for k, table in reversed([*enumerate(self.levels)]):
            inside = np.flatnonzero(at + 1 >= 2 ** k)
            inside = inside[table[at[inside] + 1 - 2 ** k] >= least[inside]]
            at[inside] -= 2 ** k
        return at


def common_turns(a: bytes, b: bytes) -> int:
    """How many leading turns two conversations share."""
    size = min(len(a), len(b)) // DIGEST_BYTES
    same = (np.frombuffer(a, np.uint64, 2 * size) == np.frombuffer(b, np.uint64, 2 * size)).reshape(-1, 2).all(1)
    return int(size if same.all() else same.argmin())


def neighbour_lcps(turns: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The number of turns each conversation shares with the one before it; -1 for the first."""
    lcps = np.append(-1, np.minimum(depths[1:], depths[:-1]))
    sizes = np.maximum(lcps, 0)
    owner = np.repeat(np.arange(len(depths)), sizes)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differ = np.flatnonzero((turns[starts[owner] + turn] != turns[starts[owner - 1] + turn]).any(1))
    changed, first = np.unique(owner[differ], return_index=True)
    lcps[changed] = turn[differ[first]]
    return lcps


def path_digests(key: bytes) -> np.ndarray:
    """One name for each prefix of a conversation, the empty one first."""
    path = hashlib.blake2b(digest_size=DIGEST_BYTES)
    names = [path.digest()]
    for at in range(0, len(key), DIGEST_BYTES):
        path.update(key[at:at + DIGEST_BYTES])
        names.append(path.copy().digest())
    return np.array(names, object)


def id_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def chunk_nodes(keys: list[bytes], sizes: list[np.ndarray], ids: np.ndarray, before: int) -> pd.DataFrame:
    """The nodes of consecutive sorted conversations; ``before`` is the first one's LCP with its global predecessor.

    A node at an edge of the chunk has a name, and its sums may be partial.
    """
    n = len(keys)
    depths = np.array([len(key) // DIGEST_BYTES for key in keys])
    starts = np.cumsum(depths) - depths
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    points = np.append(0, np.cumsum(np.concatenate(sizes).astype(np.int64)))
    lcps = neighbour_lcps(turns, starts, depths)
    shared = np.append(before, lcps[1:])

    # Every prefix of every conversation is a candidate; the first member's stands for the node.
    table = RangeMinimum(lcps)
    member = np.repeat(np.arange(n), depths + 1)
    depth = np.arange(len(member)) - np.repeat(np.cumsum(depths + 1) - depths - 1, depths + 1)
    first, last = table.first_in_reach(member, depth), table.last_in_reach(member, depth)
    own = np.flatnonzero(first == member)
    first, last, depth = first[own], last[own], depth[own]
    smallest = RangeMinimum(ids)

    # Code points: each turn counts once per member beyond the node's first, which is once per LCP that covers it.
    saved = points[starts + np.maximum(shared, 0)] - points[starts]
    total = np.append(0, np.cumsum(saved))
    continued = shared[first] >= depth
    above = points[starts[first] + np.maximum(depth - 1, 0)] - points[starts[first]]
    saved_tokens = total[last + 1] - total[first + 1] + continued * saved[first] - (last - first + continued) * above

    # A member starts a new child where its LCP ends and it goes on; it starts a leaf where it is no prefix of the one before.
    begins = np.flatnonzero((depths > lcps) & (np.arange(n) > 0))
    begins = np.sort(lcps[begins] * n + begins)
    children = np.searchsorted(begins, depth * n + last, "right") - np.searchsorted(begins, depth * n + first, "right")
    children += (depths[first] > depth) & (shared[first] <= depth)
    leaves = np.append(0, np.cumsum(shared < depths))

    # Members that end at a node come last in its stretch, as copies of each other.
    copies = np.append(False, (lcps[1:] == depths[1:]) & (depths[1:] == depths[:-1]))
    run = np.maximum.accumulate(np.where(copies, 0, np.arange(n)))
    ends = [ids[run[at]:at + 1] if depths[at] == d else ids[:0] for at, d in zip(last, depth, strict=True)]

    left, right = path_digests(keys[0]), path_digests(keys[-1])

    def name(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        names = np.full(len(first), None, object)
        names[last == n - 1] = right[depth[last == n - 1]]
        names[first == 0] = left[depth[first == 0]]
        return names

    node = name(first, last, depth)
    up = np.flatnonzero(depth > 0)
    up_first, up_last = table.first_in_reach(first[up], depth[up] - 1), table.last_in_reach(first[up], depth[up] - 1)
    parent, parent_id = np.full(len(node), None, object), np.full(len(node), None, object)
    parent[up] = name(up_first, up_last, depth[up] - 1)
    inside = (up_first > 0) & (up_last < n - 1)
    parent_id[up[inside]] = smallest.least(up_first, up_last)[inside]
    return pd.DataFrame({
        "node": node, "parent": parent, "conv_id": smallest.least(first, last), "depth": depth, "parent_conv_id": parent_id,
        "n_convs": last - first + 1, "n_children": children, "n_leaves": leaves[last + 1] - leaves[first],
        "saved_tokens": saved_tokens,
        "ends_sha256": [id_digest(found) if edge is None else None for edge, found in zip(node, ends, strict=True)],
        "ends": [None if edge is None else found for edge, found in zip(node, ends, strict=True)]})


def sorted_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, key, sizes, part) sorted by descending key over numbered, consecutive partitions, stored."""
    keyed = conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda turn: turn["digest"]), "")).alias("key"),
        F.transform("turns", lambda turn: turn["size"]).alias("sizes"))
    order = [F.desc("key"), F.asc("conv_id")]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def lcps_between_parts(ordered: DataFrame) -> dict[int, int]:
    """The LCP of each partition's first conversation with the last one before it; two keys a partition reach the driver."""
    edges = ordered.groupBy("part").agg(F.max("key").alias("first"), F.min("key").alias("last")).orderBy("part").collect()
    return {edge.part: common_turns(bytes(before.last), bytes(edge.first)) if before else -1
            for before, edge in zip([None, *edges], edges, strict=False)}


def in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``CHUNK_TURNS`` turns."""
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += sum(map(len, batch["sizes"])) + len(batch)
        if turns >= CHUNK_TURNS:
            yield pd.concat(held)
            held, turns = [], 0
    if turns:
        yield pd.concat(held)


def digest_sorted_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node of (node, end) rows sorted by both, without holding a node's ids."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, ends in batch.groupby("node", sort=False)["end"]:
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def merged_edges(partial: DataFrame) -> DataFrame:
    """The nodes at chunk edges with their parts added up. The ids that end at one node are digested in order, by one task."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = partial.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                         F.first("depth").alias("depth"), *sums)
    ends = partial.select("node", F.explode("ends").alias("end")).repartition("node").sortWithinPartitions("node", "end")
    digests = ends.mapInPandas(digest_sorted_ids, "node binary, ends_sha256 string")
    return merged.join(digests, "node", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the (conv_id, turns) conversations, the empty one included.

    ``turns`` are as from :func:`ordered_turns`. A node's members are the
    conversations that begin with it. Per node: conv_id, its smallest member;
    depth, its number of turns; parent_conv_id, the smallest member of the
    opening one turn shorter (null for the root); n_convs, its members;
    n_children; n_leaves, the openings at or below it that nothing continues;
    saved_tokens, the code points at or below it that need no second copy; and
    ends_sha256, the digest of the ascending ids that end there. Conversations
    without turns belong to the root alone; conv_ids are distinct. Without
    conversations there are no rows.
    """
    ordered = sorted_conversations(conversations)
    before = lcps_between_parts(ordered)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous = None
        for chunk in in_chunks(batches):
            keys = [*chunk["key"]]
            lcp = before[chunk["part"].iloc[0]] if previous is None else common_turns(previous, keys[0])
            yield chunk_nodes(keys, [*chunk["sizes"]], chunk["conv_id"].to_numpy(), lcp)
            previous = keys[-1]

    nodes = ordered.mapInPandas(walk, NODES).checkpoint()
    edges = merged_edges(nodes.where("node is not null")).checkpoint()
    found = nodes.where("node is null").unionByName(edges, allowMissingColumns=True).drop("node", "ends")
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_parent_id"))
    return join_keys(found, parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_parent_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
