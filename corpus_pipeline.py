"""Prepares a document table for training: filter, deduplicate, decontaminate, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.llm import contamination, line_dedup, mixing, near_duplicates, toxicity
from adverselens.llm.tables import keep, limit_batches, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    limit_batches(spark)
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, but for one copy."""
    limit_batches(spark)
    return line_dedup.without_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture uses, with how often and how far it uses them.

    The mixture's ``n_tokens``, ``repeats`` and ``tail_tokens`` take the place of columns of these names.
    """
    used = mixing.mix_sources(docs, weights=mixing.LANGUAGE_WEIGHTS).where("repeats > 0 or tail_tokens > 0")
    own = ("n_tokens", "repeats", "tail_tokens")
    return used.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in own], *own)


STAGES = [("toxicity", without_toxic), ("repeated lines", without_repeated_lines),
          ("near duplicates", without_near_duplicates), ("benchmark passages", without_benchmarks), ("mixing", mixed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each stage reads what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
