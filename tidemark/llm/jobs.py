"""The corpus operators with production settings, one function per named query.

Each takes (spark, root), where ``root`` holds the tables ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``, and covers every
row and whole texts.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, katz, mixing, near_text, nearest, page_text, pseudonyms, token_counts, toxicity, url_rules
from tidemark.llm.near_vectors import near_duplicates as near_vectors_of
from tidemark.sources.store import materialize, scratch

#: (host, start of the path, verdict); the longest fitting entry decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Share of the training tokens that each kind of text should have.
DOMAIN_TARGETS = {"curated": 0.9, "rough": 0.1}

#: A text with a higher toxicity score is taken as toxic.
TOXIC_FROM = 0.3

MAX_TOKENS = 2048


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


@functools.cache
def pseudonym_key() -> str:
    """The secret behind the pseudonyms: ``PSEUDONYM_KEY``, or else a new one for this process.

    Without the setting nobody can undo the pseudonyms, but another run gives others.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def quality_domains(labels: DataFrame) -> DataFrame:
    """``id`` and ``domain`` from the quality labels."""
    return labels.select(
        F.col("doc_id").alias("id"), F.when(F.col("quality") == 1, "curated").when(F.col("quality") == 0, "rough").alias("domain")
    )


def mixture_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that curated and rough text meet their target shares."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = mixing.with_domains(docs, quality_domains(_table(spark, root, "labels")), list(DOMAIN_TARGETS)).drop("text")
    return mixing.with_rates(materialize(scored, scratch(spark, "domains")), list(DOMAIN_TARGETS.values()))


def token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count of every document, and whether it is over the model's limit."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = token_counts.with_prefix_counts(_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > MAX_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the list entry that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, root, "documents"), pseudonym_key())


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, learnt without the held-out fourth of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").filter(_fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), output="score")
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, named by its least id."""
    return near_text.near_copies(_table(spark, root, "documents").select("doc_id", "text"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links and group of near duplicates within its label."""
    return near_vectors_of(_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model learnt from nine tenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return katz.score_texts(docs, _fold(10) != 0).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
