"""Removal of passages that occur more than once anywhere in a corpus.

A passage is any string of ``LENGTH`` bytes. Every start position of a text is
assigned to the smallest hash of ``GRAM`` bytes inside its passage, its anchor. Equal
passages have equal anchors, so positions whose anchor is unique in the corpus
cannot repeat and are done. They come in runs that share one anchor, and a run
whose bytes recur as a whole is done as well. Only runs that share an anchor but
not their bytes, at the edges of repeated text, are compared start by start.

Texts are identified by their hash; passages never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigilo.llm.hashing import prefix_hashes, slice_hashes

LENGTH = 200
# Longer anchors are seldom shared by chance and leave fewer starts to compare, but give more runs.
GRAM = 100
BLOCK = 1 << 19
FRAME_ROWS = 1 << 19


def anchor_runs(data: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, anchor hash) for each run of passage starts with one anchor.

    Of equal hashes the leftmost is the anchor, which makes the choice depend on
    the passage's bytes alone.
    """
    width = LENGTH - GRAM + 1
    firsts, anchors, hashes = [], [], []
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        starts = min(BLOCK, len(data) - LENGTH + 1 - begin)
        at = np.arange(begin, begin + starts + width - 1)
        grams = slice_hashes(sums, at, at + GRAM)
        # The low bits hold the position, so that one minimum finds both.
        ranked = np.full(-(-len(at) // width) * width, np.uint64(2**64 - 1))
        ranked[:len(at)] = grams & np.uint64(2**64 - 2**20) | np.arange(len(at), dtype=np.uint64)
        rows = ranked.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(2**20 - 1)
        changed = np.flatnonzero(np.diff(least, prepend=np.uint64(2**20)))
        firsts.append(changed + begin)
        anchors.append(least[changed].astype(np.int64) + begin)
        hashes.append(grams[least[changed].astype(np.int64)])
    first = np.concatenate(firsts)
    return first, np.diff(first, append=len(data) - LENGTH + 1), np.concatenate(hashes)


def encoded(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def in_frames(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Join the columns found in each text into frames of about ``FRAME_ROWS`` rows.

    A frame per text would cost more than hashing it.
    """
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part["start"])
        if rows >= FRAME_ROWS:
            yield pd.DataFrame({name: np.concatenate([one[name] for one in held]) for name in part})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({name: np.concatenate([one[name] for one in held]) for name in held[0]})


def all_runs(texts: DataFrame) -> DataFrame:
    """(key, start, starts, anchor, content) of every run of every (key, text) row."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                data = encoded(text)
                if len(data) >= LENGTH:
                    sums = prefix_hashes(data)
                    first, starts, anchor = anchor_runs(data, sums)
                    content = slice_hashes(sums, first, first + starts + LENGTH - 1)
                    yield {"key": np.full(len(first), key), "start": first, "starts": starts,
                           "anchor": anchor.view(np.int64), "content": content.view(np.int64)}

    return texts.mapInPandas(lambda batches: in_frames(runs(batches)), "key long, start int, starts int, anchor long, content long")


def passages_of(texts: DataFrame) -> DataFrame:
    """(passage, key, start) for every start of the ``runs`` listed with each (key, text) row."""
    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for key, text, runs in batch[["key", "text", "runs"]].itertuples(index=False):
                sums = prefix_hashes(encoded(text))
                at = np.unique(np.concatenate([np.arange(run["start"], run["start"] + run["starts"]) for run in runs]))
                yield {"passage": slice_hashes(sums, at, at + LENGTH).view(np.int64), "key": np.full(len(at), key), "start": at}

    return texts.mapInPandas(lambda batches: in_frames(passages(batches)), "passage long, key long, start int")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """(key, found) with the [start, starts] runs of passages that also start elsewhere.

    ``texts`` has doc_id, text and key. All its columns go into the join with
    open runs, so that Spark can use one shuffle of the texts for this join and
    for the caller's.
    """
    same_anchor, same_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    shared = all_runs(texts.select("key", "text")).withColumns({
        "low": F.min("content").over(same_anchor), "high": F.max("content").over(same_anchor),
        "n": F.count("*").over(same_content), "place": F.row_number().over(same_content.orderBy("key", "start"))})
    shared = shared.where("n > 1 or low != high").select(
        "key", "start", "starts", (F.col("n") > 1).alias("whole"), ((F.col("low") != F.col("high")) & (F.col("place") == 1)).alias("compare"))
    shared = shared.checkpoint()
    # One run stands for all with the same bytes.
    open_runs = shared.where("compare").groupBy("key").agg(F.collect_set(F.struct("start", "starts")).alias("runs"))
    compared = passages_of(texts.join(open_runs, "key").dropDuplicates(["key"]))
    again = compared.withColumn("n", F.count("*").over(Window.partitionBy("passage"))).where("n > 1")
    found = shared.where("whole").select("key", "start", "starts").unionByName(again.select("key", "start", F.lit(1).alias("starts")))
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "starts")).alias("found"))


def covered_bytes(size: int, runs: list) -> np.ndarray:
    """Which of ``size`` bytes lie in a passage that starts in one of the runs."""
    edges = np.zeros(size + 1, np.int64)
    for run in runs:
        edges[run["start"]] += 1
        edges[run["start"] + run["starts"] + LENGTH - 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed ``spans``.

    Every byte is removed that lies in a string of ``LENGTH`` bytes that also
    starts anywhere else, in the same document or another; copies lose all of
    it. Spans are maximal [start, end) runs. Null texts count as empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in batch[["doc_id", "text", "found"]].itertuples(index=False):
                data = encoded(text)
                removed = covered_bytes(len(data), [] if found is None else found)
                edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
                rows.append((doc_id, len(data), int(removed.sum()), len(edges) // 2,
                             hashlib.sha256(data[~removed].tobytes()).hexdigest(), edges))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]).astype(
                {"doc_id": "Int64"})

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("key"))
    return keyed.join(repeated_starts(keyed), "key", "left").select("doc_id", "text", "found").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>")
