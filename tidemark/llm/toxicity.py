"""Score texts for toxicity by comparing a toxic and an ordinary language model.

Both are Kneser-Ney models of word spelling (see ``spelling``), learnt from labelled
documents. A word speaks for toxicity by how many times likelier the toxic model finds
it, beyond a margin that chance differences between two small samples rarely pass. The
sum over a text is divided by the square root of its length, the scale on which chance
alone would move it, and a logistic curve fitted to labelled rows turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spelling import SpellingModels, fit_spelling, labelled_sample
from tidemark.llm.words import WordMemo

#: Natural log of how many times likelier a word must be under the toxic model to count.
MARGIN = 3.0


@dataclass
class ToxicityModel:
    """The two spelling models (0 ordinary, 1 toxic) and the logistic curve's slope and offset."""

    spelling: SpellingModels
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, texts: Iterator[bytes | None]) -> Iterator[float]:
        """The length-normalised evidence for toxicity in each text; 0 for an empty one."""
        def excess(words: list[bytes]) -> np.ndarray:
            score = self.spelling.word_scores(words)
            return np.maximum(score[:, 1] - score[:, 0] - MARGIN, 0)

        excess_of = WordMemo(excess)
        for text in texts:
            words = (text or b"").lower().split()
            yield float(excess_of(words).sum() / np.sqrt(len(words) + 1))


def _evidence_column(model: ToxicityModel, scored: bool):
    @F.arrow_udf("double")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = []

        def texts() -> Iterator[bytes | None]:
            for batch in batches:
                lengths.append(len(batch))
                yield from (x.as_py() for x in batch.cast(pa.large_binary()))

        out = []
        for value in model.evidence(texts()):
            out.append(value)
            if len(out) == lengths[0]:
                x = np.array(out)
                lengths.pop(0)
                out = []
                yield pa.array(1 / (1 + np.exp(-(model.slope * x + model.offset))) if scored else x)

    return column


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 2000,
) -> ToxicityModel:
    """Learn from ``labels`` (``id``, ``label``: 1 toxic, 0 not; other values are ignored).

    At most ``rows_per_class`` documents of each class are used: three quarters for the
    language models and the rest for the curve. Without toxic rows, or without ordinary
    ones, everything scores low.
    """
    sample = labelled_sample(
        docs, labels.dropna().withColumn("label", F.col("label").cast("int")), 2, rows_per_class, doc_id, text
    )
    aside = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0
    model = ToxicityModel(fit_spelling(sample.filter(~aside), 2))
    rows = sample.filter(aside).select("label", _evidence_column(model, scored=False)("text").alias("x")).collect()
    model.slope, model.offset = _logistic([r.x for r in rows], [r.label for r in rows])
    return model


def _logistic(x: list[float], y: list[int], strength: float = 0.02, steps: int = 50) -> tuple[float, float]:
    """Slope and offset by Newton's method; a small penalty on the slope keeps them finite.

    Both classes weigh the same. With one class missing the curve stays low everywhere.
    """
    y = np.array(y, dtype=float)
    if not 0 < y.sum() < len(y):
        return 1.0, -3.0
    rows = np.stack([np.array(x), np.ones(len(y))], axis=1)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    penalty, at = np.diag([strength / 100, 1e-6]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (weight * (p - y)) + penalty @ at
        curve = rows.T @ (rows * (weight * p * (1 - p))[:, None]) + penalty
        at = at - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(at[0], 0.0)), float(at[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``output``; a null text scores as an empty one."""
    return docs.withColumn(output, _evidence_column(model, scored=True)(F.col(text)))
