"""Class-conditional Kneser-Ney models of how words are spelled.

One model per class of labelled texts gives the probability of each letter after the
letters before it in its word. The classes share their lower orders: where a spelling
is rare, all models fall back to the same counts and so agree, and only spellings with
evidence in one class tell the classes apart. A word counts once per distinct word
before it, so copies of a text add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.url_rules import LOWER, UPPER

#: Letters (UTF-8 bytes) that a letter's probability depends on, and Kneser-Ney's discount.
CONTEXT, DISCOUNT = 4, 0.75

_U = np.uint64


def letter_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and the word's end, with the bytes before it; and its word's number.

    A gram is a 64-bit number of ``CONTEXT + 1`` bytes; words start and end with a blank.
    """
    letters = np.frombuffer(b"".join(b" %s " % w for w in words), np.uint8).astype(_U)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    gram = letters.copy()
    for back in range(1, CONTEXT + 1):
        before = np.zeros_like(letters)
        before[back:] = letters[:-back]
        gram |= np.where(place >= back, before, _U(0)) << _U(8 * back)
    return gram[place > 0], owner[place > 0]


@dataclass
class SpellingModels:
    """``likelier``: log of how much likelier each class finds a seen gram than the shared
    lower order does; ``unseen``: the same for grams that are new after a seen context."""

    grams: np.ndarray
    likelier: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word under each class, relative to the shared lower order."""
        classes = self.likelier.shape[1]
        if not words or not len(self.grams):
            return np.zeros((len(words), classes))
        gram, owner = letter_grams(words)
        before = gram >> _U(8)
        i = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        j = np.minimum(np.searchsorted(self.contexts, before), len(self.contexts) - 1)
        known, begun = self.grams[i] == gram, self.contexts[j] == before
        return np.stack([
            np.bincount(owner, np.where(known, self.likelier[i, c], np.where(begun, self.unseen[j, c], 0)), len(words))
            for c in range(classes)
        ], axis=1)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, classes: int, rows_per_class: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id``, ``label``, ``text`` of up to ``rows_per_class`` labelled documents of each class.

    ``labels`` has ``id`` and ``label`` (0 to ``classes - 1``). The choice depends on the
    ids alone. Equal numbers per class keep a rare class from looking likelier for
    everything unknown.
    """
    order = (F.xxhash64("id"), "id")
    chosen = labels.filter("label = 0").orderBy(*order).limit(rows_per_class)
    for c in range(1, classes):
        chosen = chosen.unionByName(labels.filter(F.col("label") == c).orderBy(*order).limit(rows_per_class))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")


def fit_spelling(sample: DataFrame, classes: int) -> SpellingModels:
    """Count the sample's letter grams on the executors and build a model per class."""
    words = F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), r"[\x20\x09-\x0D]+")
    contexts = (
        sample.select("label", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("a"), words.alias("b"))).alias("w"))
        .select("label", F.col("w.a").alias("before"), F.col("w.b").alias("word"))
        .filter("word <> ''")
        .distinct()
        .groupBy("label", "word")
        .count()
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, owner = letter_grams(batch["word"].cast(pa.binary()).to_pylist())
            label = batch["label"].to_numpy(zero_copy_only=False)[owner]
            count = batch["count"].to_numpy(zero_copy_only=False)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(label.astype(np.int32)), pa.array(count)], ["gram", "label", "n"]
            )

    table = contexts.mapInArrow(grams, "gram long, label int, n long").groupBy("gram", "label").agg(F.sum("n").alias("n")).toArrow()
    gram = table["gram"].to_numpy().view(_U)
    seen, place = np.unique(gram, return_inverse=True)
    counts = np.zeros((len(seen), classes))
    counts[place, table["label"].to_numpy()] = table["n"].to_numpy()
    return _smoothed(seen, counts)


def _smoothed(seen: np.ndarray, counts: np.ndarray) -> SpellingModels:
    classes = counts.shape[1]
    if not len(seen):
        return SpellingModels(seen, np.zeros((0, classes)), seen, np.zeros((0, classes)))
    # shared lower order: in how many longer contexts a letter follows the shorter one
    shorter, i = np.unique(seen & _U((1 << 8 * CONTEXT) - 1), return_inverse=True)
    follows = np.bincount(i).astype(float)
    _, j = np.unique(shorter >> _U(8), return_inverse=True)
    lower = (follows / np.bincount(j, follows)[j])[i]
    contexts, at = np.unique(seen >> _U(8), return_inverse=True)
    likelier, unseen = np.empty_like(counts), np.empty((len(contexts), classes))
    for c in range(classes):
        total = np.bincount(at, counts[:, c])
        kept_back = np.bincount(at, np.minimum(counts[:, c], DISCOUNT))
        weight = np.where(total > 0, kept_back / np.maximum(total, 1), 1.0)
        own = np.maximum(counts[:, c] - DISCOUNT, 0) / np.maximum(total, 1)[at]
        likelier[:, c] = np.log(own / lower + weight[at])
        unseen[:, c] = np.log(weight)
    return SpellingModels(seen, likelier, contexts, unseen)
