"""Packing documents into training sequences of a fixed number of tokens.

Packing is bin packing: as few sequences as possible, no document cut that fits
one. A grouping genetic algorithm searches for it. An individual is a whole
packing; crossover injects the best-filled sequences of one parent into the
other, drops the sequences that now repeat a document and places the displaced
documents by best fit.

The corpus is dealt at random into districts of a few thousand pieces, so every
task has a small problem of the same shape. Each district evolves on several
islands; their elites then migrate to a common island for a last round.
Sequences that stay loose are dissolved and packed again together with those of
other districts.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
DISTRICT = 3000
ISLANDS = 2
POPULATION = 4
GENERATIONS = 6
LOOSE = 0.995

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each text, end it with the end-of-text id and cut it every ``capacity`` ids.

    A null or empty text is the end-of-text id alone.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + END_OF_TEXT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


Packing = list[list[int]]


def best_fit(items: list[int], lengths: list[int], bins: Packing, capacity: int) -> Packing:
    """Add ``items``, longest first, each to the fullest bin that has room for it, else to a new one."""
    room = sorted((capacity - sum(lengths[i] for i in group), b) for b, group in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        if left > lengths[item]:
            insort(room, (left - lengths[item], b))
    return bins


def fitness(bins: Packing, lengths: list[int], capacity: int) -> float:
    """Fewer bins first, then unequal filling, which leaves room where it can be used."""
    return sum((sum(lengths[i] for i in group) / capacity) ** 2 for group in bins) / max(1, len(bins))


def cross(giver: Packing, taker: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """Inject well-filled bins of ``giver`` into ``taker`` and best-fit what that displaces."""
    filled = sorted(giver, key=lambda group: -sum(lengths[i] for i in group))
    injected = chance.sample(filled[:len(filled) // 2 + 1], len(filled) // 4 + 1)
    placed = {i for group in injected for i in group}
    kept, displaced = [], []
    for group in taker:
        if placed.isdisjoint(group):
            kept.append(list(group))
        else:
            displaced += [i for i in group if i not in placed]
    # Dissolving the loosest bin lets its documents fill gaps elsewhere.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda b: sum(lengths[i] for i in kept[b])))
    return best_fit(displaced, lengths, [list(group) for group in injected] + kept, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int) -> Packing:
    """The fittest packing of ``lengths`` after a few generations, starting from ``elites`` and best fit."""
    chance = random.Random(seed)
    everything = list(range(len(lengths)))
    fewest = -(-sum(lengths) // capacity)

    def rated(bins: Packing) -> tuple[float, Packing]:
        return fitness(bins, lengths, capacity), bins

    population = [rated(bins) for bins in elites]
    while len(population) < POPULATION:
        # Individuals differ by a random share of documents that is placed first.
        first = chance.sample(everything, len(everything) // 10 * len(population))
        rest = set(everything).difference(first)
        population.append(rated(best_fit(list(rest), lengths, best_fit(first, lengths, [], capacity), capacity)))
    for _ in range(GENERATIONS):
        population.sort(key=lambda one: -one[0])
        if len(population[0][1]) <= fewest:
            break
        parents = population[:POPULATION // 2 + 1]
        children = [rated(cross(*(p[1] for p in chance.sample(parents, 2)), lengths, capacity, chance))
                    for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=lambda one: -one[0])[:POPULATION]
    return max(population, key=lambda one: one[0])[1]


def _place(pieces: pd.DataFrame, bins: Packing, column: str) -> pd.DataFrame:
    order = pd.Series(0, index=range(len(pieces)))
    for b, group in enumerate(bins):
        order.iloc[group] = b
    return pieces.assign(**{column: order.to_numpy()})


def pack_districts(pieces: DataFrame, districts: int, capacity: int) -> DataFrame:
    """Pack (id, length) rows within random districts; adds district, bin and the bin's fill."""
    dealt = pieces.select("id", "length", F.pmod(F.xxhash64("id", F.lit(districts)), F.lit(districts)).alias("district"))

    def island(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        return _place(group, evolve(group["length"].tolist(), [], capacity, hash(key)), "bin")

    def last_round(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        elites, own = [], None
        for _, elite in group.groupby("island"):
            own = elite.sort_values("id", ignore_index=True)
            elites.append([list(found) for found in own.groupby("bin").indices.values()])
        best = _place(own, evolve(own["length"].tolist(), elites, capacity, hash(key)), "bin")
        filled = best.groupby("bin")["length"]
        return best.assign(fill=filled.transform("sum"), offset=filled.cumsum() - best["length"]).drop(columns="island")

    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))))
    evolved = islands.groupBy("district", "island").applyInPandas(
        island, "id long, length long, district long, island int, bin long")
    return evolved.groupBy("district").applyInPandas(
        last_round, "id long, length long, district long, bin long, fill long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and its offset there.

    Only documents longer than a sequence are cut. Repeated rows are packed each
    on their own, also under one ``doc_id``. An empty table gives no rows.
    """
    pieces = cut_into_pieces(docs, tokenizer_file, capacity).withColumn("id", F.monotonically_increasing_id())
    pieces = pieces.checkpoint()
    open_pieces = pieces.where(F.col("length") < capacity)
    placed = pieces.where(F.col("length") == capacity).select(
        "id", F.lit(0).alias("level"), F.lit(0).cast("long").alias("district"), F.col("id").alias("bin"), F.lit(0).cast("long").alias("offset"))
    level, count = 1, open_pieces.count()
    while count:
        districts = -(-count // DISTRICT)
        packed = pack_districts(open_pieces, districts, capacity).checkpoint()
        # One district holds all that is left, so nothing could be gained from another round.
        final = (F.col("fill") >= LOOSE * capacity) if districts > 1 else F.lit(True)
        placed = placed.unionByName(packed.where(final).select("id", F.lit(level).alias("level"), "district", "bin", "offset"))
        open_pieces = packed.where(~final).select("id", "length")
        remaining = open_pieces.count()
        # Too many loose sequences mean that lengths, not luck, leave the gaps.
        if remaining > count // 2:
            placed = placed.unionByName(packed.where(~final).select("id", F.lit(level).alias("level"), "district", "bin", "offset"))
            break
        level, count = level + 1, remaining
    number = F.when(F.col("level") == 0, -1 - F.col("bin")).otherwise(
        (F.col("level") * 2**40 + F.col("district")) * DISTRICT * 4 + F.col("bin"))
    return pieces.join(placed, "id").select(
        "doc_id", "piece", "start", "length", "ids_crc32", number.cast("long").alias("sequence_id"), "offset")
