"""Mix documents so that each domain gets its target share of the tokens.

A document rarely belongs to one domain alone, so a classifier learnt from labelled
documents gives it a probability per domain, and its tokens count for each domain by
that probability. A nonnegative rate per document (how often it is used on average) is
then fitted by projected-gradient least squares, so that the expected tokens of every
domain meet the targets while rates stay as close to 1 as the targets allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spelling import fit_spelling, labelled_sample
from tidemark.llm.words import WordMemo
from tidemark.sources.store import materialize, scratch


def _features(scores_of: WordMemo, domains: int, texts: Iterator[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and per domain the mean log-likelihood with the share of repeated words."""
    counts, rows = [], []
    for text in texts:
        words = (text or b"").lower().split()
        counts.append(len(words))
        repeated = 1 - len(set(words)) / max(len(words), 1)
        rows.append([*(scores_of(words).mean(axis=0) if words else np.zeros(domains)), repeated, 1.0])
    return np.array(counts, dtype=np.int64), np.array(rows).reshape(len(counts), -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _softmax_regression(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 3000) -> np.ndarray:
    """Weights by gradient descent on scaled features, with a small penalty."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9) if len(x) else np.ones(x.shape[1])
    weights, target = np.zeros((x.shape[1], classes)), np.eye(classes)[y]
    for _ in range(steps if len(x) else 0):
        weights -= (x / scale).T @ (_softmax(x / scale @ weights) - target) / len(x) + 1e-4 * weights
    return weights / scale[:, None]


def with_domains(
    docs: DataFrame,
    labelled: DataFrame,
    domains: list[str],
    doc_id: str = "doc_id",
    text: str = "text",
    rows_per_domain: int = 2000,
) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``domains``, a probability for each of ``domains`` in order.

    ``labelled`` has ``id`` and ``domain``; rows with a null or another domain are ignored.
    The classifier is fitted to at most ``rows_per_domain`` labelled documents of each.
    Null texts have no words and get the probabilities of an empty text.
    """
    number = F.create_map(*[F.lit(x) for i, d in enumerate(domains) for x in (d, i)])
    labels = labelled.select("id", F.try_element_at(number, "domain").alias("label")).dropna()
    sample = labelled_sample(docs, labels, len(domains), rows_per_domain, doc_id, text)
    aside = F.pmod(F.xxhash64("id", F.lit("posterior")), F.lit(3)) == 0
    spelling = fit_spelling(sample.filter(~aside), len(domains))

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordMemo(spelling.word_scores)
        for batch in batches:
            yield pa.array(_features(scores, len(domains), (x.as_py() for x in batch.cast(pa.large_binary())))[1].tolist(), pa.list_(pa.float64()))

    rows = sample.filter(aside).select("label", features("text").alias("x")).collect()
    weights = _softmax_regression(
        np.array([r.x for r in rows]).reshape(len(rows), len(domains) + 2), np.array([r.label for r in rows], dtype=int), len(domains)
    )

    @F.arrow_udf("struct<n: bigint, p: array<double>>")
    def posterior(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordMemo(spelling.word_scores)
        for batch in batches:
            n, x = _features(scores, len(domains), (v.as_py() for v in batch.cast(pa.large_binary())))
            p = pa.array(_softmax(x @ weights).tolist() if len(n) else [], pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays([pa.array(n), p], names=["n", "p"])

    return (
        docs.withColumn("__domains", posterior(F.col(text)))
        .withColumns({"n_tokens": F.col("__domains.n"), "domains": F.col("__domains.p")})
        .drop("__domains")
    )


def with_rates(docs: DataFrame, targets: list[float], max_steps: int = 40, tolerance: float = 1e-6) -> DataFrame:
    """``docs`` (with ``n_tokens`` and ``domains``) with ``rate``, each document's expected number of uses.

    ``targets`` are the domains' shares of all tokens; they are scaled to sum to 1, and
    the mixture keeps the corpus's size. Targets that no rates can meet, such as one for
    a domain without documents, are met as nearly as least squares allows.

    The only state is the list of past gradients, one number per domain and step. Every
    task replays it from a rate of 1, so no step writes anything and a lost task simply
    runs again. The documents are read once per step; pass them written, not as a plan.
    """
    k = len(targets)
    goal = np.array(targets, dtype=float) / np.sum(targets)
    steps: list[np.ndarray] = []

    def rate(history: np.ndarray):
        @F.arrow_udf("double")
        def replay(domains: pa.Array) -> pa.Array:
            p = domains.flatten().to_numpy(zero_copy_only=False).reshape(len(domains), k)
            r = np.ones(len(p))
            for gradient in history:
                r = np.maximum(r - p @ gradient, 0)
            return pa.array(r)

        return replay(F.col("domains"))

    share = [F.col("domains")[i] * F.col("n_tokens") for i in range(k)]
    sums = docs.agg(F.sum("n_tokens").alias("n"), *[F.sum(share[i] * F.col("domains")[j]) for i in range(k) for j in range(k)]).first()
    total = float(sums[0] or 0)
    if total:
        # scale the domains so that one step of length 1 is right wherever no rate hits 0
        inverse = np.linalg.pinv(np.array(sums[1:], dtype=float).reshape(k, k) / total, rcond=1e-9)
        for _ in range(max_steps):
            now = docs.withColumn("r", rate(np.array(steps).reshape(len(steps), k))).agg(*[F.sum(F.col("r") * s) for s in share]).first()
            gap = np.array(now, dtype=float) / total - goal
            if np.abs(gap).max() < tolerance:
                break
            steps.append(inverse @ gap)
    return docs.withColumn("rate", rate(np.array(steps).reshape(len(steps), k)))


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domains`` and ``rate``, replacing columns of those names."""
    scored = with_domains(docs, labelled, list(targets), doc_id, text)
    written = materialize(scored, scratch(docs.sparkSession, "domains"))
    return with_rates(written, list(targets.values()))
