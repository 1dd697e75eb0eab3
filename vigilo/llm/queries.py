"""Jobs over the corpus tables of one folder, each a thin call of its operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigilo.llm import (decontamination, exact_search, near_duplicates, packing, personal_data, quality_model,
                        quality_rules, repeated_passages, toxicity, vector_blocks, web_archive)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words and benchmark items it shares in runs of 13 words."""
    return decontamination.contamination_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the places of personal data in it."""
    return personal_data.personal_data_report(table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text statistics and the verdict of the quality rules."""
    return quality_rules.quality_report(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, sf_dir, "documents"), vocabulary)


def archive_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metadata and plain-text records of every page."""
    return web_archive.derive_records(table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), words_each=2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the probability that it is toxic."""
    return toxicity.toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the probability that it is of good quality."""
    return quality_model.quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with what is left of it without passages that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_blocks.whole_vectors(table(spark, sf_dir, "embeddings"), "embedding")
    return exact_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
