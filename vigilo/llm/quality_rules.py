"""Heuristic quality rules as a short-circuit cascade.

A document is judged by rules that each reject it for one reason. Rules differ
in what they cost and in how many documents they reject, so they are measured
on a small sample and ordered by rejections per second. ``CASE WHEN`` evaluates
them lazily in that order: a document that an early rule rejects never pays for
the later ones. The order changes the cost and the reported reason, never the
verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import WHITE_SPACE, hash_runs, spaced_words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Reject a document when ``rejects`` is true; null counts as false."""

    name: str
    rejects: Column


def text_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add the struct column ``into`` with counts over each whole text.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (of those, equal to an earlier line) and n_repeat_words
    (words inside a five-word run that the text holds at least twice). A null or
    blank text has zeros. Input columns pass through packed in one struct, so
    none can clash with a working column.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    staged = docs.select(F.struct("*").alias("row"), F.regexp_count(body, F.lit(SYMBOLS)).alias("n_symbols"),
                         spaced_words(F.col(text)).alias("words"), lines.alias("lines"))
    staged = staged.select(
        "row", "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"))
    staged = hash_runs(staged, "runs", REPEAT_WINDOW)
    # Only texts that repeat a run sort their runs to find where.
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    staged = staged.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    repeated = F.filter("runs", lambda x, k: (x["run"] == F.get("runs", k - 1)["run"])
                        | (x["run"] == F.get("runs", k + 1)["run"]))
    staged = staged.withColumn("runs", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    whole = F.lit(REPEAT_WINDOW)
    covered = F.zip_with("runs", F.slice("runs", 2, F.size("runs") + 1), lambda start, following: F.when(
        start.isNotNull(), F.least(whole, F.coalesce(following - start, whole))))
    total = F.aggregate(covered, F.lit(0), lambda words, more: words + more)
    counts = {name: F.col(name) for name in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")}
    counts["n_repeat_words"] = F.coalesce(total, F.lit(0))
    return staged.select("row", F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]).alias(
        "counts")).select("row.*", F.col("counts").alias(into))


def base_rules(statistics: str = "statistics", min_words: int = 10, max_repeat_percent: int = 20) -> list[Rule]:
    """The two rules that no document may fail: length and repetition."""
    s = F.col(statistics)
    return [Rule("too_few_words", s["n_words"] < min_words),
            Rule("repeated_runs", 100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])]


def extra_rules(text: str = "text", statistics: str = "statistics") -> list[Rule]:
    """Rules against markup, menus, shouting and repeated lines, loose enough to keep ordinary prose."""
    s = F.col(statistics)
    body = F.coalesce(F.col(text), F.lit(""))

    def count(characters: str) -> Column:
        return F.regexp_count(body, F.lit(characters))

    return [
        Rule("symbols", 10 * s["n_symbols"] > s["n_words"]),
        Rule("repeated_lines", 2 * s["n_dup_lines"] > s["n_lines"]),
        Rule("word_length", (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 20 * s["n_words"])),
        Rule("capitals", 2 * count("[A-Z]") > s["word_chars"]),
        Rule("exclamations", 2 * count("[!?]") > s["n_words"]),
        Rule("digits", 2 * count("[0-9]") > s["word_chars"]),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 400) -> list[Rule]:
    """``rules`` by rejections per second, measured on at most ``sample_rows`` documents.

    The sample only sets the order in which rules are tried. An empty table
    keeps the given order.
    """
    sample = docs.limit(sample_rows).cache()
    try:
        rejected = sample.agg(*[F.count_if(rule.rejects).alias(f"r{i}") for i, rule in enumerate(rules)]).first()
        gain = {}
        for i, rule in enumerate(rules):
            began = time.perf_counter()
            sample.agg(F.count_if(rule.rejects)).first()
            gain[rule.name] = (rejected[i] or 0) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, in the given order; null if none does."""
    cascade = F.lit(None).cast("string")
    for rule in reversed(rules):
        cascade = F.when(rule.rejects, rule.name).otherwise(cascade)
    return cascade


def judge_quality(docs: DataFrame, text: str = "text", statistics: str = "statistics",
                  rejected_by: str = "rejected_by", sample_rows: int = 400) -> DataFrame:
    """Add ``statistics`` and ``rejected_by`` (null for a document to keep) to every row.

    Null and blank texts are rejected as too short. Repeated rows are judged
    alike. An empty table gives an empty result.
    """
    measured = text_statistics(docs, text, statistics)
    rules = base_rules(statistics) + extra_rules(text, statistics)
    return measured.withColumn(rejected_by, first_rejection(order_rules(measured, rules, sample_rows)))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics, the base verdict and whether all rules keep it."""
    judged = judge_quality(docs.select("doc_id", "text"))
    s = F.col("statistics")
    base_failed = F.lit(False)
    for rule in base_rules():
        base_failed = base_failed | rule.rejects
    return judged.select("doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
                         s["n_symbols"].alias("n_symbols"), s["n_dup_lines"].alias("n_dup_lines"),
                         s["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    judged = judge_quality(docs, statistics="__quality", rejected_by="__rejected_by")
    # The row number keeps the optimizer from moving the filter below the statistics,
    # where it would repeat their whole computation once per use.
    numbered = judged.withColumn("__row", F.monotonically_increasing_id())
    return numbered.where(F.col("__rejected_by").isNull() & (F.col("__row") >= 0)).select(*docs.columns)
