"""Near-duplicate documents by an inverted join over MinHash signatures.

A signature has 32 coordinates; two texts agree on each with a probability equal
to the Jaccard similarity of their shingle sets. Documents are posted under
their (coordinate, value) pairs. To agree on ``MATCHES`` coordinates two
documents must share one of their rarest values, so only that prefix is posted,
and a document with fewer than ``MATCHES`` shared values is skipped altogether.

Copies with equal shingle sets are one node. Nodes that agree on enough
coordinates, directly or over others, are a family: each is first matched with
the leaders of its posting lists, and only lists that still hold several
families are searched pair by pair. All links lie within families. There the
full shingle sets are compared, and of the links found only those are given out
that join two groups, never all pairs of a group.

At a similarity of 0.8 a pair misses ``MATCHES`` of 32 with a probability below
one in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.hashing import mix, word_hashes
from vigilo.llm.joins import join_keys
from vigilo.operators.components import connected_components

COORDINATES = 32
MATCHES = 15
LIST_PART = 1000
BUNDLE_ROWS = 20_000
LEADERS_TRIED = 3
# A family is compared in parts of at most about so many members and shingles.
PART_NODES = 1000
PART_SHINGLES = 1 << 20


def shingles(text: str, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words_each`` words; a shorter text is one run, no words none."""
    words = word_hashes(text)
    size = min(words_each, len(words))
    if not size:
        return words
    runs = words[:len(words) - size + 1]
    for k in range(1, size):
        runs = mix(runs * np.uint64(31) + words[k:len(words) - size + 1 + k])
    # The length keeps a short text apart from a run of a longer one.
    return np.unique(mix(runs + np.uint64(size)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """One value per coordinate: the least of the hashes under that coordinate's permutation."""
    coordinate = np.arange(1, COORDINATES + 1, dtype=np.uint64)
    factors = mix(coordinate) | np.uint64(1)
    least = np.array([(hashes * factor).min() for factor in factors])
    return mix(least + coordinate).view(np.int64)


def sketch(docs: DataFrame, words_each: int) -> DataFrame:
    """Per row of (doc_id, text): its row key, shingle count, set node and signature."""
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                found = shingles(text or "", words_each)
                if len(found):
                    digest = hashlib.blake2b(found.tobytes(), digest_size=8).digest()
                    rows.append((len(found), int.from_bytes(digest, "little", signed=True), signature(found)))
                else:
                    rows.append((0, None, None))
            made = pd.DataFrame(rows, columns=["n_shingles", "node", "signature"], index=batch.index).astype({"node": "Int64"})
            yield pd.concat([batch, made], axis=1)

    keyed = docs.select(F.col("doc_id").cast("long"), row_key(docs).alias("row_key"), "text")
    return keyed.mapInPandas(
        sketched, "doc_id long, row_key long, n_shingles long, node long, signature array<long>")


def post_prefixes(classes: DataFrame) -> DataFrame:
    """(value, node) for the rarest shared values of each node, enough to meet every match."""
    values = classes.select("node", F.explode("signature").alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    ranked = values.join(shared, "value").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("count", "value"))).alias("shared")).where(F.size("shared") >= MATCHES)
    return ranked.select("node", F.explode(F.slice("shared", 1, F.size("shared") - (MATCHES - 1))["value"]).alias("value"))


def compact_signatures(classes: DataFrame) -> DataFrame:
    """(node, signature) with 27 bits of each value and its coordinate, enough to compare and half the size."""
    return classes.select("node", F.transform("signature", lambda value, at: (
        value.bitwiseAND(F.lit(2**26 - 1)) * COORDINATES + at).cast("int")).alias("signature"))


def leader_pairs(postings: DataFrame, signatures: DataFrame) -> DataFrame:
    """(a, b) for each node and those leaders of its posting lists that agree with it, of the ones it meets most often."""
    leaders = postings.groupBy("value").agg(F.min_by("node", F.xxhash64("value", "node")).alias("leader"))
    met = postings.join(leaders, "value").where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("lists"))
    best = met.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("lists", "leader")), False), 1, LEADERS_TRIED).alias("best"))
    pairs = best.select(F.col("node").alias("a"), F.explode("best.leader").alias("b"))
    both = pairs.join(signatures.toDF("a", "of_a"), "a").join(signatures.toDF("b", "of_b"), "b")
    return both.where(F.size(F.array_intersect("of_a", "of_b")) >= MATCHES).select("a", "b")


def joined(groups: np.ndarray, one: int, other: np.ndarray) -> np.ndarray:
    """Merge the groups of the rows ``other`` into that of row ``one``; returns one row per merged group."""
    _, first = np.unique(groups[other], return_index=True)
    groups[np.isin(groups, groups[other])] = groups[one]
    return other[first]


def unmatched_pairs(postings: DataFrame, signatures: DataFrame, families: DataFrame) -> DataFrame:
    """(a, b) pairs that agree on enough coordinates and join all families of each posting list that belong together.

    Lists within one family are done. Others are compared in blocks of up to
    twice ``LIST_PART`` nodes, so a long list is spread over many tasks.
    """
    placed = postings.join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    lists = placed.groupBy("value").agg(F.count("*").alias("n"), F.min("family").alias("low"), F.max("family").alias("high")).where("low != high")
    parts = F.ceil(F.col("n") / LIST_PART).cast("int")
    dealt = placed.join(lists.select("value", parts.alias("parts")), "value").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int")).checkpoint()
    blocks = dealt.join(signatures, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "family", "signature")

    # Most lists are short, so thousands of rows are handed over at a time.
    bundles = dealt.count() // BUNDLE_ROWS + 1
    bundled = blocks.withColumn("bundle", F.pmod(F.xxhash64("value", "low", "high"), F.lit(bundles)))

    def compare(bundle: pd.DataFrame) -> pd.DataFrame:
        nodes, groups, pairs = bundle["node"].to_numpy(), bundle["family"].to_numpy(), []
        table = np.stack(bundle["signature"])
        for rows in bundle.groupby(["value", "low", "high"]).indices.values():
            own, inside = groups[rows], table[rows]
            for at in range(len(rows) - 1):
                other = at + 1 + np.flatnonzero(own[at + 1:] != own[at])
                if len(other):
                    other = other[(inside[other] == inside[at]).sum(1) >= MATCHES]
                    pairs += [(nodes[rows[at]], nodes[rows[found]]) for found in joined(own, at, other)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return bundled.groupBy("bundle").applyInPandas(compare, "a long, b long").distinct()


def families_of(classes: DataFrame) -> DataFrame:
    """(node, family) of all nodes that may be linked with another; both ends of every link share a family."""
    def labelled(pairs: DataFrame) -> DataFrame:
        return connected_components(pairs).withColumnRenamed("component", "family")

    postings = post_prefixes(classes).checkpoint()
    signatures = compact_signatures(classes)
    pairs = leader_pairs(postings, signatures).checkpoint()
    families = labelled(pairs)
    rest = unmatched_pairs(postings, signatures, families).checkpoint()
    return families if rest.isEmpty() else labelled(pairs.unionByName(rest))


def joining_links(members: DataFrame, shingles_sent: int, percent: int) -> DataFrame:
    """(a, b) links that connect whatever is linked within the families of (family, part, parts, node, found) rows.

    ``found`` is the full shingle set. Every two members of a family meet in one
    block, made of two of its parts. ``shingles_sent`` counts those of all blocks.
    """
    blocks = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "found")
    # Small families are handed over together, as many as make up one part.
    bundles = shingles_sent // PART_SHINGLES + 1
    bundled = blocks.withColumn("bundle", F.pmod(F.xxhash64("family", "low", "high"), F.lit(bundles)))

    def compare(bundle: pd.DataFrame) -> pd.DataFrame:
        nodes, sets, pairs = bundle["node"].to_numpy(), bundle["found"].to_numpy(), []
        for rows in bundle.groupby(["family", "low", "high"]).indices.values():
            sizes = np.array([len(sets[row]) for row in rows])
            rows, sizes = rows[np.argsort(sizes, kind="stable")], np.sort(sizes)
            # Shingles get small numbers, so that one look-up tells which of them a set has.
            numbers = np.unique(np.concatenate(sets[rows]), return_inverse=True)[1]
            starts = np.cumsum(sizes) - sizes
            groups, has = np.arange(len(rows)), np.zeros(len(numbers), bool)
            for at, size in enumerate(sizes[:-1]):
                # A set more than a fifth larger cannot be similar enough.
                end = np.searchsorted(percent * sizes, 100 * size, "right")
                if end <= at + 1 or (groups[at + 1:end] == groups[at]).all():
                    continue
                own = numbers[starts[at]:starts[at] + size]
                has[own] = True
                later = has[numbers[starts[at + 1]:starts[end - 1] + sizes[end - 1]]]
                common = np.add.reduceat(later, starts[at + 1:end] - starts[at + 1], dtype=np.int64)
                has[own] = False
                linked = at + 1 + np.flatnonzero(100 * common >= percent * (size + sizes[at + 1:end] - common))
                linked = linked[groups[linked] != groups[at]]
                pairs += [(nodes[rows[at]], nodes[rows[found]]) for found in joined(groups, at, linked)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return bundled.groupBy("bundle").applyInPandas(compare, "a long, b long")


def links_of(docs: DataFrame, classes: DataFrame, rows_repeat: bool, words_each: int, percent: int) -> DataFrame:
    """(a, b) links, confirmed on the full sets, that connect all near duplicates among the ``classes``.

    ``rows_repeat`` tells that several rows of ``docs`` may share a row key.
    """
    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(found=[shingles(text or "", words_each).view(np.int64) for text in batch.pop("text")])

    families = families_of(classes)
    sizes = families.join(classes, "node").groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / PART_NODES), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    rows = families.join(sizes, "family").join(classes.select("node", "row_key", "n_shingles"), "node").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int")).checkpoint()
    texts = join_keys(docs.select(row_key(docs).alias("row_key"), "text"), rows, "row_key")
    members = texts.select("family", "part", "parts", "node", "text").mapInPandas(
        full_sets, "family long, part int, parts int, node long, found array<long>")
    sent = rows.agg(F.sum(F.col("n_shingles") * F.col("parts"))).first()[0] or 0
    return joining_links(members.dropDuplicates(["node"]) if rows_repeat else members, sent, percent)


def row_key(docs: DataFrame) -> Column:
    """A name for each row by its id and text; only repeated rows share one."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def grouped(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, kept_key) per row; ``kept_key`` is the row of its group that stays."""
    sketches = sketch(docs, words_each).checkpoint()
    # Rows without an id come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    classes = sketches.where("node is not null").groupBy("node").agg(
        first, F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")).select("*", "first.row_key").checkpoint()
    rows_repeat = not sketches.groupBy("row_key").count().where("count > 1").isEmpty()
    linked = connected_components(links_of(docs, classes, rows_repeat, words_each, percent))
    members = classes.select("node", "first").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("first").alias("kept"))
    named = members.join(names, "component").select("node", "kept")
    alone = F.struct(F.lit(False).alias("unnamed"), "doc_id", "row_key")
    return sketches.select("doc_id", "row_key", "n_shingles", "node").join(named, "node", "left").withColumn(
        "kept", F.coalesce("kept", alone)).select(
            "doc_id", "row_key", "n_shingles", F.col("kept.doc_id").alias("component_id"), F.col("kept.row_key").alias("kept_key"))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when at least ``percent`` of their distinct runs of
    ``words_each`` words are common. ``component_id`` is the smallest doc_id
    reachable over links; only that document is kept. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with a null doc_id
    take part but never name a component unless all of its ids are null.
    """
    return grouped(docs, words_each, percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One document per group of near duplicates, with its columns unchanged.

    Different texts stay, also if they share a doc_id or have none; of rows that
    repeat both id and text one stays.
    """
    kept = grouped(docs, words_each, percent).where("row_key = kept_key").groupBy(F.col("row_key").alias("__kept")).agg(
        F.count("*").alias("__rows")).checkpoint()
    once, repeated = kept.where("__rows = 1"), kept.where("__rows > 1")
    same = row_key(docs) == F.col("__kept")
    result = join_keys(docs, once, same, "left_semi")
    if not repeated.isEmpty():
        result = result.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return result
