"""Benchmark decontamination by winnowed fingerprints.

Training texts and benchmark items are compared by runs of 13 words. Shipping
every run would copy each text many times over, so both sides keep only the
smallest six-word hash of every window of 13 words. Equal windows keep equal
hashes, so each shared run of 13 words or more meets in the join of the two
fingerprint tables. The hits are then extended to whole windows and compared
word by word. Items shorter than a window are matched whole.

Everything is built from column functions. Texts are identified by their MD5
digest, so copies are looked up once and repeated ``doc_id`` values stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.joins import join_keys
from vigilo.llm.words import hash_runs, lower_ascii, over_windows, plain_words

WINDOW = 13
GRAM = 6


def text_key(text: str = "text") -> Column:
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def folded_hashes(words: Column) -> Column:
    """One hash per word without regard to case, for candidates only."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def fingerprints(texts: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Distinct fingerprint hashes of (key, text) rows as (key, gram).

    Every window of 13 words keeps its smallest six-word hash. For each of
    ``short_lengths`` all runs of that many words are added, because a run
    shorter than the window has no guaranteed minimum.
    """
    hashed = texts.select("key", folded_hashes(plain_words(F.col("text"))).alias("grams"))
    hashed = hashed.select("key", "grams", *[F.col("grams").alias(f"grams_{n}") for n in short_lengths])
    hashed = over_windows(hash_runs(hashed, "grams", GRAM), "grams", WINDOW - GRAM + 1,
                          lambda a, b: F.least(a, b))
    for n in short_lengths:
        hashed = hash_runs(hashed, f"grams_{n}", n)
    grams = F.concat("grams", *[f"grams_{n}" for n in short_lengths])
    return hashed.select("key", F.explode(F.array_distinct(grams)).alias("gram"))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, length, window) for every window of every item; an item below 13 words is one window."""
    words = benchmark.select("item_id", plain_words(lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))
    return words.select("item_id", length.alias("length"), F.explode(windows).alias("window")).distinct()


def windows_at_hits(hits: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Extend the fingerprint hits of (key, text, found) rows to (key, start, length, window)."""
    words, count = F.col("words"), F.size("words")
    hits = hits.select("key", "found", plain_words(lower_ascii(F.col("text"))).alias("words"))
    hits = hits.select("*", *[folded_hashes(words).alias(f"grams_{n}") for n in (WINDOW, *short_lengths)])
    for n in (WINDOW, *short_lengths):
        hits = hash_runs(hits, f"grams_{n}", GRAM if n == WINDOW else n)

    def places(length: int) -> Column:
        return F.array_compact(F.transform(f"grams_{length}", lambda gram, i: F.when(F.array_contains("found", gram), i)))

    def spans(starts: Column, length: int) -> Column:
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, i + 1, length), " ").alias("window")))

    around = F.flatten(F.transform(places(WINDOW), lambda p: F.sequence(
        F.greatest(p - (WINDOW - GRAM), F.lit(0)), F.least(p, count - WINDOW))))
    whole = F.when(count >= WINDOW, F.array_distinct(around)).otherwise(F.array().cast("array<int>"))
    parts = [spans(whole, WINDOW)] + [spans(places(n), n) for n in short_lengths]
    return hits.select("key", F.explode(F.concat(*parts)).alias("span")).select("key", "span.*").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per distinct text with a shared window: key, n_hit words and the sorted ids of the items found."""
    windows = item_windows(benchmark)
    # At most twelve numbers: the item lengths below one window.
    short_lengths = sorted(row.length for row in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    texts = docs.select(text_key().alias("key"), "text")
    items = benchmark.select(F.lit("").alias("key"), "text")
    item_grams = fingerprints(items, short_lengths).select("gram").distinct()
    shared = (fingerprints(texts, short_lengths).join(item_grams, "gram")
              .groupBy("key").agg(F.collect_set("gram").alias("found"))).checkpoint()
    matches = windows_at_hits(join_keys(texts, shared, "key", listed="found"), short_lengths).join(windows, ["length", "window"])
    found = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return found.select("key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside shared windows, items found and the verdict.

    A document is contaminated when at least one word in twenty lies in a shared
    window. Null, empty and wordless texts have no words and are clean. Items
    with a null id count as hits but are not listed. An empty benchmark leaves
    every document clean.
    """
    items = F.col("items")
    found = benchmark_hits(docs, benchmark).select(
        "key", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256")).checkpoint()
    counted = docs.select("doc_id", text_key().alias("key"), F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    zero = F.lit(0).cast("long")
    n_hit = F.coalesce("n_hit", zero)
    return join_keys(counted, found, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    counted = benchmark_hits(docs, benchmark).select("key", "n_hit").checkpoint()
    sizes = docs.select(text_key().alias("key"), F.size(plain_words(F.col("text"))).alias("n_words"))
    contaminated = join_keys(sizes, counted, "key").where(20 * F.col("n_hit") >= F.col("n_words")).select(
        F.col("key").alias("__text_key")).distinct().checkpoint()
    return join_keys(docs, contaminated, text_key() == F.col("__text_key"), "left_anti")
