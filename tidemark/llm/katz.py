"""Score texts with a Katz backoff model learnt from the corpus itself.

A word that has followed the two words before it gets its Good-Turing discounted share of
their continuations. Any other word gets its probability after the last word alone, times
the backoff weight of the two, and so on down to its share in the whole corpus. Weights are
set so that the probabilities after every context sum to exactly 1. At the bottom, counts
are smoothed by adding 0.1, with one more place for all unknown words.

Texts are worked on in blocks of bounded size, each held as one row of word numbers. A
block asks for the corpus-wide counts of its distinct words, word pairs and triples;
requests are dealt out by key, so a frequent pair costs each block one entry and no task
more than its share. Two written tables (blocks and answers) carry the work, and a lost
executor repeats only its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, word_hashes
from tidemark.sources.store import materialize, scratch

BLOCK_BYTES = 5 << 20
#: Counts up to this one are discounted by Good-Turing; above, half a count is kept back.
DISCOUNTED = 5
#: Keys of word sequences have this many bits more than it takes to number all tokens, so
#: that about one sequence in a million shares its key with another, whatever the corpus's size.
SPARE_BITS = 20
#: Probabilities are summed in steps of 2**-40, which pack better than floats.
STEPS = 1 << 40
#: Keys of a text's end and of the place before its first word.
END, START = 1, 2

_U = np.uint64


def _packed(x: np.ndarray) -> bytes:
    """Numbers of equal width, byte by byte across the array, which compresses where they are small."""
    return pa.compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T), codec="zstd", asbytes=True) if len(x) else b""


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    if not n:
        return np.empty(0, dtype=kind)
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, width * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, n).T).view(kind).ravel()


_BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learns", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
    ("n_words", pa.int64()), ("vocabulary", pa.binary()), ("words", pa.binary()),
])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into their block's sorted vocabulary; every text ends with END."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, texts in slices(batch["text"].fill_null(""), BLOCK_BYTES):
            hashes, bounds = word_hashes(texts)
            hashes = np.insert(hashes, bounds[1:], _U(END))
            vocabulary, words = np.unique(hashes, return_inverse=True)
            row = {
                "block": block,
                "doc_ids": batch["doc_id"].slice(start, len(texts)).to_pylist(),
                "learns": batch["learns"].slice(start, len(texts)).to_pylist(),
                "lengths": np.diff(bounds) + 1,
                "n_words": len(vocabulary),
                "vocabulary": _packed(np.diff(vocabulary, prepend=_U(0))),
                "words": _packed(words.astype(np.int32)),
            }
            block += 1
            yield pa.RecordBatch.from_pylist([row], _BLOCK)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as a block's row is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


class _Grams(NamedTuple):
    """A block's distinct word sequences of one length, by ascending key."""

    keys: np.ndarray
    #: the tokens that end such a sequence, and which one
    at: np.ndarray
    place: np.ndarray
    #: for each sequence, its place without the last word and without the first one
    context: np.ndarray | None = None
    shorter: np.ndarray | None = None


class _Block:
    """A block's word sequences of each length up to ``order``, shortest first.

    Of the keys of two and more words, only the first ``bits`` bits are used.
    """

    def __init__(self, row: dict, order: int, bits: int):
        self.lengths = np.array(row["lengths"])
        n = int(self.lengths.sum())
        vocabulary = np.cumsum(_unpacked(row["vocabulary"], row["n_words"], _U), dtype=_U)
        words = _unpacked(row["words"], n, np.int32)
        self.owner = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        self.learns = np.array(row["learns"], dtype=bool)[self.owner]
        begins = np.cumsum(self.lengths) - self.lengths
        at = np.arange(n, dtype=np.int32)
        self.grams = [_Grams(vocabulary, at, words)]
        # the context of a word is the one before it; place len(vocabulary) stands for START
        self.context_keys = [np.append(vocabulary, _U(START))]
        ending, before = words, np.roll(words, 1)
        before[begins] = row["n_words"]
        for length in range(2, order + 1):
            keys = mix(self.context_keys[-1][before] * _U(0x9E3779B97F4A7C15) + vocabulary[words[at]])
            keys = keys >> _U(64 - bits) << _U(64 - bits)
            keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
            place = place.astype(np.int32)
            self.grams.append(_Grams(keys, at, place, before[first], ending[at[first]]))
            self.context_keys.append(keys)
            ending = np.zeros(n, dtype=np.int32)
            ending[at] = place
            at = np.flatnonzero(np.arange(n) - begins[self.owner] >= length - 1).astype(np.int32)
            before = ending[at - 1]


def _dealt(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's stretch of the ascending ``keys`` begins, and the end."""
    edges = [-(-(b << 64) // buckets) for b in range(1, buckets)]
    return np.r_[0, np.searchsorted(keys, np.array(edges, dtype=_U)), len(keys)]


def _requests(buckets: int, order: int, bits: int):
    """For each bucket: a block's keys, how often its learning texts have them, and if others do."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row, order, bits)
            for length, grams in enumerate(b.grams, 1):
                keys, learns = grams.keys, b.learns[grams.at]
                learnt = np.bincount(grams.place[learns], minlength=len(keys))
                other = np.bincount(grams.place[~learns], minlength=len(keys)) > 0
                at = _dealt(keys, buckets)
                rows = [
                    {
                        "bucket": i, "length": length, "block": row["block"], "n": int(at[i + 1] - at[i]),
                        "keys": _packed(np.diff(keys[at[i]:at[i + 1]], prepend=_U(0))),
                        "counts": _packed((2 * learnt + other)[at[i]:at[i + 1]]),
                    }
                    for i in range(buckets) if at[i + 1] > at[i]
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("bucket", pa.int32()), ("length", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())
                ]))
    return ask


def _answers(table: pa.Table) -> pa.Table:
    """Corpus-wide counts for each request, in its own order, and the bucket's statistics.

    A count is sent as 4 * count, plus 2 for the one block that accounts for the key, plus
    1 if texts outside the learning set hold it.
    """
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(r["keys"], r["n"], _U), dtype=_U) for r in rows])
    counts = np.concatenate([_unpacked(r["counts"], r["n"], np.int64) for r in rows])
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(place, counts >> 1).astype(np.int64)
    answer = 4 * total[place] + (np.bincount(place, counts & 1) > 0)[place]
    answer[first] += 2
    ends = np.cumsum([r["n"] for r in rows])
    length, bucket = rows[0]["length"], rows[0]["bucket"]
    stats = [int(total.sum()), int((total > 0).sum()), *np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()]
    out = [{"block": r["block"], "n": r["n"], "counts": _packed(answer[e - r["n"]:e]), "stats": None} for r, e in zip(rows, ends, strict=True)]
    out.append({"block": None, "n": 0, "counts": None, "stats": stats})
    return pa.Table.from_pylist([{"length": length, "bucket": bucket, **r} for r in out], pa.schema([
        ("length", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("counts", pa.binary()), ("stats", pa.list_(pa.int64()))
    ]))


def discounted_counts(of_counts: list[int]) -> np.ndarray:
    """What remains of a count of 0, 1, ... ``DISCOUNTED``, from how many sequences occur 1, 2, ... times.

    Where these are too few for Good-Turing's estimate to lie between 0 and the count,
    half a count is kept back, as for all higher counts.
    """
    n = np.array(of_counts, dtype=float)
    kept = np.maximum(np.arange(DISCOUNTED + 1) - 0.5, 0)
    if n[0]:
        beyond = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        for r in range(1, DISCOUNTED + 1):
            if n[r - 1] and beyond < 1:
                share = ((r + 1) * n[r] / (r * n[r - 1]) - beyond) / (1 - beyond)
                kept[r] = r * share if 0 < share < 1 else kept[r]
    return kept


_PARTIAL = pa.schema([
    ("bucket", pa.int32()), ("block", pa.int64()), ("docs", pa.list_(pa.struct([
        ("doc_id", pa.int64()), ("learns", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())
    ]))),
    ("n", pa.int64()), ("keys", pa.binary()), ("totals", pa.binary()), ("kept", pa.binary()), ("lower", pa.binary()),
    ("asked", pa.int64()), ("asked_keys", pa.binary()), ("asked_docs", pa.binary()),
])
_SCORED = pa.schema([("block", pa.int64()), ("place", pa.int32()), *_PARTIAL.field("docs").type.value_type])


def _partial_scores(buckets: int, bits: int, tokens: int, types: int, kept_counts: list[np.ndarray]):
    """Scores but for the backoff weights, each context's share of them, and who needs them.

    ``kept_counts`` holds the discounted counts of word pairs, of triples, and so on.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row, len(kept_counts) + 1, bits)
            answers = [[] for _ in b.grams]
            for a in sorted(row["answers"], key=lambda a: a["bucket"]):
                answers[a["length"] - 1].append(_unpacked(a["counts"], a["n"], np.int64))
            answers = [np.concatenate(a) if a else np.empty(0, dtype=np.int64) for a in answers]
            words, count = b.grams[0].place, answers[0] >> 2
            chance = (count + 0.1) / (tokens + 0.1 * (types + 1))
            base = np.log10(chance)[words]
            value = base.copy()
            # every text begins once and ends once, so START counts as END does, and all texts hold it
            end = np.searchsorted(b.grams[0].keys, _U(END))
            context = np.append(answers[0], answers[0][end] | 1)
            shares, needs = [], []
            for grams, keys, answer, kept_count in zip(b.grams[1:], b.context_keys, answers[1:], kept_counts, strict=False):
                count, total = answer >> 2, (context >> 2)[grams.context]
                follows = count > 0
                kept = np.where(count <= DISCOUNTED, kept_count[np.minimum(count, DISCOUNTED)], count - 0.5)
                lower, chance = chance[grams.shorter], np.where(follows, kept, 1) / np.maximum(total, 1)
                value[grams.at] = np.where(follows[grams.place], np.log10(chance)[grams.place], value[grams.at])
                # weights are needed only after contexts that texts outside the learning set hold
                own = follows & (answer & 2 > 0) & (context & 1 > 0)[grams.context]
                known = np.zeros(len(keys), dtype=bool)
                known[grams.context[own]] = True
                places = np.flatnonzero(known)
                sums = [np.bincount(grams.context[own], x[own], len(keys))[places] for x in (kept, lower)]
                shares.append((keys[places], (context >> 2)[places], *sums))
                lacking = np.flatnonzero((~follows & (total > 0))[grams.place])
                needs.append((keys[grams.context[grams.place[lacking]]], b.owner[grams.at[lacking]]))
                context = answer
            size = len(b.lengths)
            columns = zip(
                row["doc_ids"], row["learns"], b.lengths.tolist(), np.bincount(b.owner, (answers[0] >> 2 > 0)[words], size).astype(int).tolist(),
                np.bincount(b.owner, base, size).tolist(), np.bincount(b.owner, value, size).tolist(), strict=True,
            )
            names = ("doc_id", "learns", "n_tokens", "n_known", "base_score", "score")
            yield pa.RecordBatch.from_pylist([{
                "bucket": row["block"] % buckets, "block": row["block"], "docs": [dict(zip(names, c, strict=True)) for c in columns], "n": 0, "asked": 0,
            }], _PARTIAL)
            if shares:
                yield from dealt(row["block"], *map(np.concatenate, zip(*shares, strict=True)), *map(np.concatenate, zip(*needs, strict=True)))

    def dealt(block, keys, totals, kept, lower, needs, docs) -> Iterator[pa.RecordBatch]:
        keys_order, needs_order = np.argsort(keys), np.argsort(needs, kind="stable")
        a, n = _dealt(keys[keys_order], buckets), _dealt(needs[needs_order], buckets)
        lower = np.rint(lower * STEPS).astype(np.int64)
        rows = []
        for i in range(buckets):
            k, d = keys_order[a[i]:a[i + 1]], needs_order[n[i]:n[i + 1]]
            if len(k) or len(d):
                rows.append({
                    "bucket": i, "block": block, "n": len(k), "keys": _packed(np.diff(keys[k], prepend=_U(0))), "totals": _packed(totals[k]),
                    "kept": _packed(kept[k]), "lower": _packed(lower[k]),
                    "asked": len(d), "asked_keys": _packed(np.diff(needs[d], prepend=_U(0))), "asked_docs": _packed(docs[d].astype(np.int32)),
                })
        yield pa.RecordBatch.from_pylist(rows, _PARTIAL)

    return score


def _with_backoff(table: pa.Table) -> pa.Table:
    """The scores so far, and the log10 backoff weights of a bucket's contexts, summed for each text that needs them."""
    rows = table.to_pylist()
    out = [{"block": r["block"], "place": place, **doc} for r in rows for place, doc in enumerate(r["docs"] or [])]
    scored = pa.Table.from_pylist(out, _SCORED)
    part = lambda name, kind: np.concatenate([_unpacked(r[name], r["n"], kind) for r in rows])
    keys, place = np.unique(np.concatenate([np.cumsum(_unpacked(r["keys"], r["n"], _U), dtype=_U) for r in rows]), return_inverse=True)
    total = np.zeros(len(keys))
    total[place] = part("totals", np.int64)
    unseen = 1 - np.bincount(place, part("kept", np.float64), len(keys)) / total
    lower = 1 - np.bincount(place, part("lower", np.int64), len(keys)) / STEPS
    # sequences that share a key can leave less than nothing; half a count is kept back then
    sound = (unseen > 0) & (lower > 0)
    weight = np.log10(np.where(sound, unseen, 0.5 / total) / np.where(sound, lower, 1))
    tables = [scored]
    for r in rows:
        if r["asked"]:
            value = weight[np.searchsorted(keys, np.cumsum(_unpacked(r["asked_keys"], r["asked"], _U), dtype=_U))]
            docs, at = np.unique(_unpacked(r["asked_docs"], r["asked"], np.int32), return_inverse=True)
            sums = {"block": pa.array(np.full(len(docs), r["block"])), "place": pa.array(docs), "score": pa.array(np.bincount(at, value))}
            tables.append(pa.table([sums.get(f.name, pa.nulls(len(docs), f.type)) for f in _SCORED], schema=_SCORED))
    return pa.concat_tables(tables)


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """The log10 probability of every whole text, learnt from the rows where ``learns`` is true.

    Returns ``doc_id``, ``learns``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen while learning), ``train_tokens`` (all that were), ``base_score`` (by single
    words alone) and ``score``. A null text is empty: one end. A row whose ``learns`` is
    null isn't learnt from. Without any learning rows, both scores are those of unknown words.
    ``order`` is the length of the longest word sequences counted.
    """
    spark = docs.sparkSession
    folder = scratch(spark, "katz")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text).alias("text"))
    blocks = materialize(
        rows.mapInArrow(
            _blocks,
            "block long, doc_ids array<long>, learns array<boolean>, lengths array<long>, n_words long, vocabulary binary, words binary",
        ),
        f"{folder}/blocks",
    )
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    bits = min(64, size.bit_length() + SPARE_BITS)
    answers = materialize(
        blocks.mapInArrow(_requests(buckets, order, bits), "bucket int, length int, block long, n long, keys binary, counts binary")
        .groupBy("length", "bucket")
        .applyInArrow(_answers, "length int, bucket int, block long, n long, counts binary, stats array<long>"),
        f"{folder}/answers",
    )
    stats = {
        r[0]: [x or 0 for x in r[1:]]
        for r in answers.filter("stats is not null").groupBy("length").agg(*[F.sum(F.col("stats")[i]) for i in range(DISCOUNTED + 3)]).collect()
    }
    tokens, types = stats.get(1, [0, 0])[:2]
    kept = [discounted_counts(stats.get(length, [0] * (DISCOUNTED + 3))[2:]) for length in range(2, order + 1)]
    given = answers.filter("stats is null").groupBy("block").agg(F.collect_list(F.struct("length", "bucket", "n", "counts")).alias("answers"))
    partial = blocks.join(given, "block").mapInArrow(
        _partial_scores(buckets, bits, tokens, types, kept),
        "bucket int, block long, docs array<struct<doc_id: long, learns: boolean, n_tokens: long, n_known: long, base_score: double, score: double>>, "
        "n long, keys binary, totals binary, kept binary, lower binary, asked long, asked_keys binary, asked_docs binary",
    )
    scored = partial.groupBy("bucket").applyInArrow(
        _with_backoff, "block long, place int, doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double"
    )
    once = [F.max(c).alias(c) for c in ("doc_id", "learns", "n_tokens", "n_known", "base_score")]
    return scored.groupBy("block", "place").agg(*once, F.sum("score").alias("score")).select(
        "doc_id", "learns", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
