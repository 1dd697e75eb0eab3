"""Toxicity scores from two class-conditional language models that share their backoff.

One model is trained on toxic and one on ordinary documents. As in Kneser-Ney
smoothing both count after how many different words an expression occurs, not
how often, take a discount from each count and give it to one shared backoff:
for words the number of different words that precede them anywhere in the
corpus. An expression too rare to tell the classes apart therefore gets about
the same probability from both.

Two things differ from a plain bigram model, whose scores were far worse: a known
pair of words is judged by its share of all pairs, not given its first word, and
the discount grows with the class, so that words of a few documents say nothing.
A document's evidence is its best passage: the highest mean log-likelihood ratio
over ``PASSAGE`` words, so length does not dilute it.

Words and pairs are counted in tables of fixed size under their hashes. That
bounds the model, whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.hashing import NOT_PLAIN, mix, word_hashes
from vigilo.llm.labels import held_out, training_rows

WORDS = 1 << 21
PAIRS = 1 << 21
PASSAGE = 6
# Taken from each count and given to the backoff: this share of a class's contexts, at
# least LEAST_DISCOUNT for the smaller class. Rarer words say nothing about a class.
DISCOUNT = 3e-5
LEAST_DISCOUNT = 3
TRAINING_ROWS = 10_000
# Texts whose words are in memory at once.
TEXTS_AT_ONCE = 500


def few_at_a_time(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[at:at + TEXTS_AT_ONCE]


def word_ids(text: str | None) -> np.ndarray:
    return (word_hashes(text or "", NOT_PLAIN) % np.uint64(WORDS)).astype(np.int64)


def pair_ids(words: np.ndarray) -> np.ndarray:
    """One slot per pair of neighbouring words."""
    return (mix(words[:-1].astype(np.uint64) * np.uint64(WORDS) + words[1:].astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)


def count_classes(training: DataFrame) -> DataFrame:
    """(kind, slot, ordinary, toxic): after how many different words each word or pair occurs in each class.

    Counting contexts and not occurrences keeps copies of one document from
    making its words look typical of its class.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            for label, texts in batch.groupby("label")["text"]:
                words = [word_ids(text) for text in texts]
                for kind, slots, before in (("word", [w[1:] for w in words], [w[:-1] for w in words]),
                                            ("pair", [pair_ids(w[1:]) for w in words], [w[:-2] for w in words])):
                    context = mix(np.concatenate(before).astype(np.uint64)) >> np.uint64(40)
                    keys = np.unique(np.concatenate(slots).astype(np.uint64) << np.uint64(24) | context)
                    yield pd.DataFrame({"label": label, "kind": kind, "slot": keys >> np.uint64(24),
                                        "context": keys & np.uint64(2**24 - 1)})

    found = training.mapInPandas(contexts, "label int, kind string, slot int, context int")
    return found.distinct().groupBy("kind", "slot").agg(
        F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))


def continuation_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """After how many different words each word of ``vocabulary`` occurs in ``docs``, and the sum over all words.

    The vocabulary is sorted and ends with a value that no word exceeds. Each
    pair of neighbours travels as one number: the place of a listed word with
    32 bits for the word before it, or below zero a hash of any other pair.
    """
    listed = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def numbered(texts: pd.Series) -> np.ndarray:
        words = [word_hashes(text or "", NOT_PLAIN) for text in texts]
        before = mix(np.concatenate([w[:-1] for w in words]))
        whole = np.concatenate([w[1:] for w in words])
        after = (whole % np.uint64(WORDS)).astype(np.int64)
        place = np.searchsorted(listed.value, after)
        known = place.astype(np.int64) << 32 | (before >> np.uint64(32)).astype(np.int64)
        return np.unique(np.where(listed.value[place] == after, known, -1 - (mix(before + whole) >> np.uint64(16)).astype(np.int64)))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Sorted and with few leading bits, the numbers take less room on their way.
            found = [numbered(part["text"]) for part in few_at_a_time([batch])]
            yield pd.DataFrame({"pair": np.unique(np.concatenate(found))}) if found else pd.DataFrame({"pair": []}, dtype="int64")

    pairs = docs.select("text").mapInPandas(neighbours, "pair long").distinct()
    counts = pairs.groupBy(F.greatest(F.shiftright("pair", 32), F.lit(-1)).alias("place")).agg(F.count("*").alias("seen")).toPandas()
    seen = np.zeros(len(vocabulary), np.int64)
    own = counts[counts["place"] >= 0]
    seen[own["place"]] = own["seen"]
    return seen, int(counts["seen"].sum())


def log_ratios(counts: pd.DataFrame, sizes: np.ndarray, share: float, backoff: np.ndarray) -> tuple[np.ndarray, float]:
    """Log-likelihood ratio, toxic to ordinary, of each row of ``counts`` and of everything not in it."""
    kept = np.maximum(counts[["ordinary", "toxic"]].to_numpy(float) - sizes * share, 0) / sizes
    # The same share of either class backs off, so unknown words favour neither.
    left = 1 - kept.sum(0)
    ordinary, toxic = (kept + left * backoff[:, None]).T
    return np.log(toxic / ordinary), float(np.log(left[1] / left[0]))


class ClassModels:
    """Both language models over shared backoff counts, as one log-likelihood ratio per slot."""

    def __init__(self, words: tuple[pd.Series, np.ndarray, float], pairs: tuple[pd.Series, np.ndarray, float]):
        self.words = np.full(WORDS, words[2], np.float32)
        self.words[words[0]] = words[1]
        self.pairs = np.zeros(PAIRS, np.float32)
        self.pairs[pairs[0]] = pairs[1]
        self.known = np.zeros(PAIRS, bool)
        self.known[pairs[0]] = True

    def evidence(self, text: str | None) -> float:
        """Highest mean log-likelihood ratio, toxic to ordinary, of any passage; 0 for a text without words.

        A word is judged together with the one before it if that pair is known, else alone.
        """
        words = word_ids(text)
        if not len(words):
            return 0.0
        ratios = self.words[words].astype(float)
        pairs = pair_ids(words)
        ratios[1:] = np.where(self.known[pairs], self.pairs[pairs], ratios[1:])
        sums = np.concatenate([[0.0], np.cumsum(ratios)])
        width = min(PASSAGE, len(words))
        return float((sums[width:] - sums[:-width]).max() / PASSAGE)


def fit_models(training: DataFrame, docs: DataFrame) -> ClassModels:
    """Train on ``training``, with the continuation counts of all ``docs`` as backoff.

    Only slots with a count above the discount leave the cluster. Each holds at
    least the share ``DISCOUNT`` of a class, so there are at most 2 / DISCOUNT of
    each kind. All other slots have one common ratio.
    """
    counts = count_classes(training).checkpoint()
    totals = {row.kind: (row.ordinary, row.toxic) for row in counts.groupBy("kind").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).collect()}
    fitted = {}
    for kind in ("word", "pair"):
        sizes = np.maximum(totals.get(kind, (0, 0)), 1)
        share = float(max(DISCOUNT, LEAST_DISCOUNT / sizes.min()))
        kept = counts.where((F.col("kind") == kind) & (
            (F.col("ordinary") > float(sizes[0] * share)) | (F.col("toxic") > float(sizes[1] * share)))).drop("kind")
        found = kept.toPandas().sort_values("slot")
        if kind == "pair":
            shared = (found["ordinary"] + found["toxic"] + 0.5).to_numpy(float)
            total = sum(totals.get(kind, (0, 0))) + 0.5 * PAIRS
        else:
            seen, total = continuation_counts(docs, np.append(found["slot"].to_numpy(np.int64), WORDS))
            shared, total = seen[:-1] + 0.5, total + 0.5 * WORDS
        fitted[kind] = (found["slot"], *log_ratios(found, sizes, share, shared / total))
    return ClassModels(fitted["word"], fitted["pair"])


def fit_logistic(bins: pd.DataFrame) -> tuple[float, float]:
    """Intercept and slope of P(label = 1) from (x, label, n) counts, by Newton's method."""
    x, y, n = (bins[c].to_numpy(float) for c in ("x", "label", "n"))
    design, weights = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(weights @ design, -30, 30)))
        hessian = (design * (n * p * (1 - p))) @ design.T + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(hessian, design @ (n * (y - p)) - 1e-3 * weights)
    return float(weights[0]), float(weights[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_limit: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Learns from ``labels.toxic`` of at most ``training_limit`` documents outside
    the held-out fifth. Texts without words get the score of no evidence. Without
    labels every score is 0.5.
    """
    training = training_rows(docs, labels, "toxic", training_limit)
    models = docs.sparkSession.sparkContext.broadcast(fit_models(training, docs))

    @F.pandas_udf("double")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(models.value.evidence).astype(float)

    bins = training.select(F.round(evidence("text"), 2).alias("x"), "label").groupBy("x", "label").agg(F.count("*").alias("n"))
    intercept, slope = fit_logistic(bins.toPandas())
    score = 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * evidence("text"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
