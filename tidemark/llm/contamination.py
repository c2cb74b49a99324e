"""Find passages of benchmark items in documents with a Wu-Manber search.

Every run of ten item words is a pattern. The search looks at the last few bytes under
the end of its window: a shift table says how far the window can move before any
pattern could end there, and text that shares nothing with the items is crossed in
steps of nearly a pattern's length. Where no shift is possible, the block's bucket
lists the patterns that end in it, and comparing bytes confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z to a-z; 0-9, a-z and all bytes of non-ASCII characters stay; the rest parts words.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normalised(text: bytes | None) -> bytes:
    """Words with one blank before, between and after them; one blank if there are none."""
    words = (text or b"").translate(TO_WORDS).split()
    return b" %s " % b" ".join(words) if words else b" "


class WuManber:
    """Search for many byte strings at once; strings of like length share a shift table."""

    def __init__(self, patterns: set[bytes], block: int = 8):
        classes = defaultdict(list)
        for p in patterns:
            classes[len(p).bit_length()].append(p)
        self.tables = []
        for group in classes.values():
            shortest = min(map(len, group))
            size = min(block, shortest)
            shift, buckets = {}, defaultdict(list)
            for p in group:
                for end in range(size, shortest + 1):
                    key = p[end - size:end]
                    shift[key] = min(shift.get(key, shortest), shortest - end)
                buckets[p[shortest - size:shortest]].append(p)
            self.tables.append((shortest, size, shift, dict(buckets)))

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence."""
        for shortest, size, shift, buckets in self.tables:
            free, end, stop, step = shortest - size + 1, shortest, len(text), shift.get
            while end <= stop:
                key = text[end - size:end]
                move = step(key, free)
                if move:
                    end += move
                    continue
                start = end - shortest
                for p in buckets[key]:
                    if text.startswith(p, start):
                        yield start, p
                end += 1


def item_windows(items: list[tuple[str | None, bytes | None]], words: int) -> dict[bytes, set[str]]:
    """Each window of ``words`` item words, with the ids of the items that hold it."""
    windows = defaultdict(set)
    for item, text in items:
        own = normalised(text).split()
        for i in range(max(1, len(own) - words + 1) if own else 0):
            windows[b" %s " % b" ".join(own[i:i + words])].update([item] if item is not None else [])
    return dict(windows)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 10,
    max_item_bytes: int = 256 << 20,
    output: str = "overlap",
) -> DataFrame:
    """``docs`` with the struct column ``output``: what each text shares with the items.

    It replaces a column of that name.

    Fields: ``n_words``; ``n_hit``, words inside any occurrence of an item's window;
    ``items``, the sorted ids (as strings) of items with an occurring window. An item
    shorter than a window, but not empty, is one window. Null texts have no words. An
    item without an id still marks words, but is not listed.

    The items, a fixed test suite, go to every task; more than ``max_item_bytes`` of
    them is refused rather than broadcast.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"the items hold {size} bytes, more than max_item_bytes={max_item_bytes}; split them")
    windows = item_windows([(r.id, bytes(r.text or b"")) for r in items.collect()], words)
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf("struct<n_words: bigint, n_hit: bigint, items: array<string>>")
    def overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = shared.value
        search = WuManber(set(windows))
        for batch in batches:
            counts, hits, found = [], [], []
            for value in batch.cast(pa.large_binary()):
                body = normalised(value.as_py())
                ids, marks = set(), []
                for start, p in search.occurrences(body):
                    ids |= windows[p]
                    marks.append((start, start + len(p) - 1))
                counts.append(body.count(b" ") - 1)
                hits.append(_words_inside(body, marks) if marks else 0)
                found.append(sorted(ids))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))],
                names=["n_words", "n_hit", "items"],
            )

    return docs.withColumn(output, overlap(F.col(text)))


def _words_inside(body: bytes, marks: list[tuple[int, int]]) -> int:
    """Words of ``body`` within any mark; marks run from a blank to a blank."""
    blanks = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    spans = np.searchsorted(blanks, np.array(marks))
    depth = np.zeros(len(blanks) + 1, dtype=np.int64)
    np.add.at(depth, spans[:, 0], 1)
    np.add.at(depth, spans[:, 1], -1)
    return int((np.cumsum(depth) > 0).sum())
