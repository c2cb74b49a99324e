"""Prepare a text corpus for training: five stages, each over all that the last one kept.

A stage takes (spark, docs, root), where ``root`` holds the side tables, and returns a
DataFrame. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, jobs, mixing, near_text, pseudonyms, toxicity
from tidemark.sources.store import materialize, scratch

#: A text with a larger part of its words inside benchmark passages is left out.
MOST_BENCHMARK_WORDS = 0.0


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), output="__toxicity")
    return scored.filter(F.col("__toxicity") < jobs.TOXIC_FROM).drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose texts share three quarters of their five-word runs."""
    return near_text.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"), output="__overlap")
    share = F.col("__overlap.n_hit") / F.greatest("__overlap.n_words", F.lit(1))
    return found.filter(share <= MOST_BENCHMARK_WORDS).drop("__overlap")


def hide_personal_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def set_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add how often to use each document so that the domains meet their target shares."""
    labels = jobs.quality_domains(spark.read.parquet(f"{root}/labels.parquet"))
    return mixing.mix_to_targets(docs, labels, jobs.DOMAIN_TARGETS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal values", hide_personal_values),
    ("mixture", set_mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read back as the next one's input."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), scratch(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
