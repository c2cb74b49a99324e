"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

Everything here works on the UTF-8 bytes of an Arrow string array, so a batch of
documents costs a handful of NumPy passes instead of one Python object per word.
Lower-casing touches A-Z only; words are runs of bytes other than the ASCII white
space 0x20 and 0x09-0x0D. Hashes depend on the bytes alone and are equal on every
machine. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE = (0x20, *range(0x09, 0x0E))

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the usual xor-shift and multiply finaliser)."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte: 0 for white space, equal for a letter's two cases."""
    values = mix(np.arange(1, 257, dtype=_U))
    values[65:91] = values[97:123]
    values[list(WHITE)] = 0
    return values


_VALUES = _byte_values()
_POWERS = np.ones(1, dtype=_U)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        out = np.full(max(n, 1 << 20), _STEP, dtype=_U)
        out[0] = 1
        _POWERS = np.multiply.accumulate(out)
    return _POWERS[:n]


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of at most ``max_bytes`` (a longer text stands alone).

    Yields (position of the first text, run).
    """
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts: text i holds the
    words ``bounds[i]:bounds[i + 1]``.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    size = int(ends[-1] - ends[0])
    if size == 0:
        return np.empty(0, dtype=_U), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(ends[0]))
    ends = ends - ends[0]
    values = _VALUES[raw]
    inside = np.zeros(size + 1, dtype=bool)
    np.not_equal(values, 0, out=inside[:size])
    cut = np.zeros(size + 1, dtype=bool)  # a text's first byte always starts anew
    cut[ends] = True
    first = inside[:size].copy()
    first[1:] &= ~inside[: size - 1] | cut[1:size]
    last = inside[:size] & (~inside[1:] | cut[1:])
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    # weigh each byte by its distance from the word's start, then sum the word's stretch
    length = stops - starts
    if len(starts) == 0:
        return np.empty(0, dtype=_U), np.zeros(len(texts) + 1, dtype=np.int64)
    place = np.int32 if size < 1 << 31 else np.int64
    begun = np.zeros(size, dtype=place)
    begun[starts] = starts
    np.maximum.accumulate(begun, out=begun)
    offset = np.arange(size, dtype=place)
    offset -= begun
    del begun
    values *= _powers(int(offset.max()) + 1)[offset]
    total = np.zeros(size + 1, dtype=_U)
    np.cumsum(values, out=total[1:])
    hashes = mix(total[stops] - total[starts] + length.astype(_U))
    return hashes, np.searchsorted(starts, ends)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words within one text.

    A text of fewer words, but not none, gives its whole sequence as one run.
    Returns the hashes and each one's text number, in text order.
    """
    count = np.diff(bounds)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), runs)
    begin = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(len(owner))
    width = np.minimum(count, n)[owner]
    out = width.astype(_U)
    padded = np.concatenate((words, np.zeros(n, dtype=_U)))
    for k in range(n):
        out = np.where(k < width, (out ^ padded[begin + k]) * _U(_STEP) + _U(k + 1), out)
        out ^= out >> _U(29)
    return mix(out), owner


class WordMemo:
    """The values of distinct words, computed once and then looked up.

    ``compute`` takes a list of new words and returns an array with one row (or one
    number) each. The memory is cleared when it holds ``limit`` words, so it stays
    bounded on any corpus.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 1 << 20):
        self.compute, self.limit = compute, limit
        self.places, self.values = {}, None

    def __call__(self, words: list) -> np.ndarray:
        new = set(words).difference(self.places)
        if new or self.values is None:
            if len(self.places) + len(new) > self.limit:
                self.places, new = {}, set(words)
            self._add(list(new))
        return self.values[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def _add(self, new: list) -> None:
        values = np.asarray(self.compute(new), dtype=np.float64)
        known, total = len(self.places), len(self.places) + len(new)
        if self.values is None or total > len(self.values):
            grown = np.empty((max(2 * total, 1 << 12), *values.shape[1:]))
            if known:
                grown[:known] = self.values[:known]
            self.values = grown
        self.values[known:total] = values
        self.places.update(zip(new, range(known, total), strict=True))
