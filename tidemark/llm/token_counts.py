"""Exact token counts at every prefix of a text, computed once and then only read.

The vocabulary splits text at white space before it merges anything, so the count of
a prefix that ends between two words is the count of the prefix before it plus the
tokens of one more word: a running sum over the words. The store keeps, per document,
where each word ends and the running count there. "How long is it?", "does it fit in
n tokens?" and "where must it be cut?" are then lookups, not encodings.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WordMemo


def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Token counts of separate words by the tokenizer file (``.json`` or ``.model``)."""
    if path.endswith(".model"):
        raise ValueError("a vocabulary that joins words across white space has no per-word prefix counts")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda words: [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)] if words else []


def with_prefix_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``prefix_ends`` and ``prefix_tokens``, replacing columns of those names.

    ``prefix_ends[i]`` is the number of characters up to the end of piece i, where
    pieces are cut at blanks, tabs and line breaks; ``prefix_tokens[i]`` is the exact
    number of tokens of that prefix. Special strings inside a text count as the
    tokenizer's default has them. A null or empty text has one empty piece with 0
    tokens. The file must be readable under the same path on every executor.
    """

    @F.arrow_udf("struct<ends: array<int>, tokens: array<int>>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        tokens_of = WordMemo(_counter(tokenizer_path))
        cut = str.maketrans("\n\t\r", "   ")
        for batch in batches:
            ends, tokens, bounds = [], [], [0]
            for value in batch:
                pieces = (value.as_py() or "").translate(cut).split(" ")
                ends.append(np.cumsum(np.fromiter(map(len, pieces), np.int32, len(pieces)) + 1) - 1)
                tokens.append(np.cumsum(tokens_of(pieces)))
                bounds.append(bounds[-1] + len(pieces))
            bounds = pa.array(bounds, pa.int32())
            lists = [
                pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.empty(0), *x]).astype(np.int32)))
                for x in (ends, tokens)
            ]
            yield pa.StructArray.from_arrays(lists, names=["ends", "tokens"])

    name = "__prefix_counts"
    return (
        docs.withColumn(name, counts(F.col(text)))
        .withColumns({"prefix_ends": F.col(f"{name}.ends"), "prefix_tokens": F.col(f"{name}.tokens")})
        .drop(name)
    )


def total_tokens() -> Column:
    """Tokens of the whole text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def characters_within(budget: int) -> Column:
    """Characters of the longest prefix of whole words with at most ``budget`` tokens."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.when(fitting == 0, 0).otherwise(F.element_at("prefix_ends", F.greatest(fitting, F.lit(1))))
