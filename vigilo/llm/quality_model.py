"""A learned quality score from statistics of each text.

Random Fourier features approximate a Gaussian kernel over the statistics, so a
kernel classifier becomes a linear one. Each partition sums its part of the
normal equations, whose size depends on the number of features alone, and ridge
regression solves them. Isotonic regression turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vigilo.llm.hashing import WHITE, mix, word_hashes
from vigilo.llm.labels import held_out, training_rows

FEATURES = 160
BANDWIDTH = 3.0
RIDGE = 1e-2
TRAINING_ROWS = 20_000

GROUPS = {
    "upper": range(65, 91), "digits": range(48, 58), "sentence": b".,;:", "calls": b"!?", "symbols": b"#*$%&|<>",
    "brackets": b"(){}[]=\"'_/\\", "beyond_ascii": range(128, 256), "line_ends": b"\n",
}


def text_statistics(text: str | None) -> np.ndarray:
    """Length, character shares, repetition and variety of one text; zeros for a null or blank one."""
    words = word_hashes(text or "")
    if not len(words):
        return np.zeros(6 + len(GROUPS))
    data = np.frombuffer(text.encode(), np.uint8)
    bytes_seen = np.bincount(data, minlength=256)
    inked = bytes_seen[~WHITE].sum()
    runs = mix(words[:-1] * np.uint64(31) + words[1:])
    lines = [line for line in text.split("\n") if line.strip()]
    return np.array([
        np.log1p(len(words)), inked / len(words) / 10,
        len(np.unique(words)) / len(words), len(np.unique(runs)) / max(1, len(runs)),
        (words[:-1] == words[1:]).mean() if len(words) > 1 else 0, len(set(lines)) / len(lines),
        *[np.sqrt(bytes_seen[list(group)].sum() / inked) for group in GROUPS.values()]])


class KernelModel:
    """Ridge regression on random Fourier features of standardised statistics, then isotonic steps."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        chance = np.random.RandomState(17)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-3)
        self.directions = chance.normal(size=(len(mean), FEATURES)) / BANDWIDTH
        self.phases = chance.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        return np.interp(self.raw(np.stack([text_statistics(text) for text in texts])), *self.steps)


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(text) for text in texts])


def column_moments(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each statistic over the training rows."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["statistics"])
                yield pd.DataFrame({"at": range(values.shape[1]), "n": len(values), "one": values.sum(0), "two": (values**2).sum(0)})

    sums = training.select("statistics").mapInPandas(moments, "at int, n long, one double, two double").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("one").alias("one"), F.sum("two").alias("two")).orderBy("at").toPandas()
    if sums.empty:
        return np.zeros(6 + len(GROUPS)), np.ones(6 + len(GROUPS))
    mean = (sums["one"] / sums["n"]).to_numpy()
    return mean, np.sqrt(np.maximum((sums["two"] / sums["n"]).to_numpy() - mean**2, 0))


def fit_ridge(training: DataFrame, model: KernelModel) -> np.ndarray:
    """Solve the normal equations summed over partitions; those without training rows send nothing."""
    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                features = model.features(np.stack(batch["statistics"]))
                part = features.T @ np.column_stack([features, batch["label"]])
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": range(FEATURES + 1), "sums": list(total)})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    rows = training.mapInPandas(partial_sums, "at int, sums array<double>").groupBy("at").applyInPandas(
        add, "at int, sums array<double>").orderBy("at").toPandas()
    if rows.empty:
        return np.zeros(FEATURES + 1)
    equations = np.stack(rows["sums"])
    return np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])


def isotonic_steps(bins: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing label shares over the scores, from (x, ones, n) counts, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for x, ones, n in bins.sort_values("x")[["x", "ones", "n"]].itertuples(index=False):
        pools.append([x, x, ones, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            last = pools.pop()
            pools[-1] = [pools[-1][0], last[1], pools[-1][2] + last[2], pools[-1][3] + last[3]]
    # One added case of each kind keeps small pools from claiming certainty.
    return (np.array([edge for low, high, _, _ in pools for edge in (low, high)]),
            np.maximum.accumulate([(ones + 0.5) / (n + 1) for _, _, ones, n in pools for _ in range(2)]))


def quality_scores(docs: DataFrame, labels: DataFrame, training_limit: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Learns from ``labels.quality`` of at most ``training_limit`` documents
    outside the held-out fifth. Null and blank texts are scored from all-zero
    statistics. Without labels every score is 0.5.
    """
    # A few numbers for each training row, stored so that the texts are read once.
    training = training_rows(docs, labels, "quality", training_limit).select(
        statistics_of("text").alias("statistics"), "label").checkpoint()
    model = KernelModel(*column_moments(training))
    model.weights = fit_ridge(training, model)

    @F.pandas_udf("double")
    def raw(statistics: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in statistics:
            yield pd.Series(model.raw(np.stack(batch)) if len(batch) else [], dtype=float)

    bins = training.select(F.round(raw("statistics"), 2).alias("x"), "label").groupBy("x").agg(
        F.sum("label").alias("ones"), F.count("*").alias("n")).toPandas()
    if len(bins):
        model.steps = isotonic_steps(bins)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch))

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
