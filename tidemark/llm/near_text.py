"""Join documents that share most of their five-word runs.

Two texts are linked when the runs they share are at least three quarters of the runs
that either has. Finding them takes three steps:

1. Texts with equal sets of runs become one. The runs are counted across all texts, which
   tells common runs from rare ones.
2. Of a linked text's rarer runs (about half of them), a good third must also stand
   among another text's. The other texts are out; those left that share such a run form
   a cell, named after the least text with it.
3. Within a cell, a T-occurrence search finds all links: it merges the short inverted
   lists of a text's runs, looks the survivors up in the long lists by binary search
   (DivideSkip), and keeps those that reach the required overlap.

A large cell is searched in parts. Each part is first searched by itself, with a few
texts that all parts have in common and that tie their groups together; then only texts
outside the cell's largest group are compared with the other parts. So a group of near
copies costs about as much as its size, and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import Labels, connected_groups
from tidemark.llm.words import mix, ngram_hashes, slices, word_hashes
from tidemark.sources.store import materialize, scratch

RUN = 5
#: Linked when 100 * shared >= SIMILAR * union.
SIMILAR = 75
#: Runs that are sent and that are counted together, about (4 bytes each), and the fewest groups for counting.
BLOCK_RUNS, BUCKET_RUNS, FEWEST_BUCKETS = 1 << 20, 1 << 22, 32
#: Texts of a cell that one task compares with each other.
PART = 1024
#: Texts of a large cell that take part in the search of every part.
ANCHORS = 8
#: Entries from which an inverted list is quicker to look up in than to merge.
LONG_LIST = 512
SLICE_BYTES = 4 << 20
#: Up to this many ids, a join sends them to every task (16 bytes each) instead of moving the texts.
SMALL = 2_000_000
#: A text is frequent when more than one document in this many has it, so there are fewer frequent texts than this.
FREQUENT = 1000

_U = np.uint64


def run_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs; empty for a text without words."""
    for _, some in slices(texts.fill_null(""), SLICE_BYTES):
        runs, owner = ngram_hashes(*word_hashes(some), RUN)
        bounds = np.searchsorted(owner, np.arange(len(some) + 1))
        for i in range(len(some)):
            yield np.unique(runs[bounds[i]:bounds[i + 1]])


def _key(runs: np.ndarray) -> int | None:
    """One number for a set of runs."""
    if not len(runs):
        return None
    whole = np.array([np.bitwise_xor.reduce(runs), mix(runs).sum(), len(runs)], dtype=_U)
    return int(mix(whole * np.array([1, 3, 5], dtype=_U)).sum().view(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and key of each text."""
    for batch in batches:
        sizes, keys = [], []
        for runs in run_sets(batch["text"]):
            sizes.append(len(runs))
            keys.append(_key(runs))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "text_key"])


def _required(size: int) -> int:
    """The overlap that a set of ``size`` runs needs with any set it is linked to."""
    return -(-SIMILAR * size // 100)


def _spare(size: int) -> int:
    """Runs of a set of ``size`` that a linked set may lack, but 1 at least."""
    return max(1, size - _required(size))


_BLOCK = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "sizes", "runs", "owners", "bounds"))])
_ASKED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("runs", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("ranks", pa.binary())])


def _blocks(buckets: int):
    """Texts' runs, about BLOCK_RUNS in a row, ordered by bucket; 32 bits of each will do, as a false match only adds a text to compare."""
    def block(number: int, keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        hashes = mix(np.concatenate(sets))
        bucket = hashes % _U(buckets)
        order = np.argsort(bucket, kind="stable")
        row = {
            "block": number, "keys": np.array(keys, dtype=np.int64), "sizes": sizes, "runs": (hashes >> _U(32)).astype(np.uint32)[order],
            "owners": np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], "bounds": np.searchsorted(bucket[order], np.arange(buckets + 1)),
        }
        row = {c: v if c == "block" else v.tobytes() for c, v in row.items()}
        row["owners"] = pa.compress(row["owners"], "zstd", asbytes=True)
        return pa.RecordBatch.from_pylist([row], _BLOCK)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, sets, held = [], [], 0
        for batch in batches:
            for key, own in zip(batch["text_key"].to_pylist(), run_sets(batch["text"]), strict=True):
                if _key(own) == key:  # a repeated id may have another text
                    keys.append(key)
                    sets.append(own)
                    held += len(own)
                if held >= BLOCK_RUNS:
                    yield block(number, keys, sets)
                    keys, sets, held, number = [], [], 0, number + 1
        if keys:
            yield block(number, keys, sets)

    return blocks


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's runs, bucket by bucket."""
    for batch in batches:
        for row in batch.to_pylist():
            at = np.frombuffer(row["bounds"], np.int64) * 4
            yield pa.RecordBatch.from_pylist(
                [{"bucket": i, "block": row["block"], "runs": row["runs"][at[i]:at[i + 1]]} for i in range(len(at) - 1) if at[i + 1] > at[i]], _ASKED
            )


def _ranked(table: pa.Table) -> pa.Table:
    """A rank for each run of a bucket, in the order in which each block asks: 0 if one text has it, then growing with the texts that do."""
    asked = [np.frombuffer(r, np.uint32) for r in table["runs"].to_pylist()]
    _, place, n = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    ranks = np.minimum(np.ceil(np.log2(n) * 8), 255).astype(np.uint8)[place]
    ends = np.cumsum([len(a) for a in asked])
    return pa.table(
        {"block": table["block"], "bucket": table["bucket"], "ranks": [pa.compress(ranks[e - len(a):e].tobytes(), "zstd", asbytes=True) for a, e in zip(asked, ends, strict=True)]},
        _ANSWER,
    )


def _cells(texts: DataFrame, n_runs: int) -> DataFrame:
    """(cell, text_key): texts that share one of their rarer runs, under the least text with it.

    ``texts`` has one row per distinct text and ``n_runs`` runs in all. The runs are dealt
    out and counted, and their ranks go back to the texts.

    Take the ``_spare`` rarest runs that two linked sets share. Each set lacks so few of
    the other's that these are among its own ``size - required + spare`` rarest. So a set
    with fewer shared ones than its smallest possible partner spares has no partner.

    A text also leaves its smallest cells, as long as they hold less than half of those
    runs: two linked texts then leave fewer than they share, and still meet in a cell.
    """
    folder = scratch(texts.sparkSession, "near-text-runs")
    buckets = max(FEWEST_BUCKETS, -(-n_runs // BUCKET_RUNS))
    blocks = materialize(
        texts.mapInArrow(_blocks(buckets), "block long, keys binary, sizes binary, runs binary, owners binary, bounds binary"), f"{folder}/blocks"
    )
    ranks = (
        blocks.select("block", "runs", "bounds").mapInArrow(_asked, "bucket int, block long, runs binary")
        .groupBy("bucket").applyInArrow(_ranked, "block long, bucket int, ranks binary")
        .groupBy("block").agg(F.collect_list(F.struct("bucket", "ranks")).alias("answers"))
    )

    def rare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield chosen(batch.slice(i, 1).to_pylist()[0])

    def chosen(row: dict) -> pa.RecordBatch:
        """The shared ones among each text's rarest runs, by bucket, if they are enough for a partner."""
        keys, sizes, bounds = (np.frombuffer(row[c], np.int64) for c in ("keys", "sizes", "bounds"))
        runs = np.frombuffer(row["runs"], np.uint32)
        owner = np.frombuffer(pa.decompress(row["owners"], 4 * len(runs), "zstd", asbytes=True), np.int32)
        rank = np.zeros(len(runs), dtype=np.uint8)
        for a in row["answers"]:
            at = slice(bounds[a["bucket"]], bounds[a["bucket"] + 1])
            rank[at] = np.frombuffer(pa.decompress(a["ranks"], at.stop - at.start, "zstd", asbytes=True), np.uint8)
        order = np.argsort((owner.astype(_U) << _U(40)) | (rank.astype(_U) << _U(32)) | runs, kind="stable")
        place = np.empty(len(runs), dtype=np.int64)
        place[order] = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        needs = np.array([_spare(_required(n)) for n in sizes])
        most = np.array([n - _required(n) + _spare(n) for n in sizes])
        kept = (rank > 0) & (place < most[owner])
        kept &= (np.bincount(owner[kept], minlength=len(sizes)) >= needs)[owner]
        rows = []
        for b in range(buckets):
            part = bounds[b] + np.flatnonzero(kept[bounds[b]:bounds[b + 1]])
            if len(part):
                texts, counts = np.unique(owner[part], return_counts=True)
                known = np.stack((counts, needs[texts])).astype(np.int32)
                rows.append({"bucket": b, "runs": runs[part].tobytes(), "texts": keys[texts].tobytes(), "sizes": pa.compress(known.tobytes(), "zstd", asbytes=True)})
        return pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("bucket", pa.int32()), ("runs", pa.binary()), ("texts", pa.binary()), ("sizes", pa.binary())])

    def shared_runs(table: pa.Table) -> pa.Table:
        runs, texts = [], []
        for r, t, s in zip(*(table[c].to_pylist() for c in ("runs", "texts", "sizes")), strict=True):
            counts, needs = np.frombuffer(pa.decompress(s, len(t), "zstd", asbytes=True), np.int32).reshape(2, -1)
            runs.append(np.frombuffer(r, np.uint32))
            texts.append(np.repeat(np.stack((np.frombuffer(t, np.int64), needs), axis=1), counts, axis=0))
        runs, texts = np.concatenate(runs), np.concatenate(texts)
        order = np.lexsort((texts[:, 0], runs))
        runs, texts = runs[order], texts[order]
        new = np.r_[True, (runs[1:] != runs[:-1]) | (texts[1:, 0] != texts[:-1, 0])]  # equal texts are one
        runs, texts = runs[new], texts[new]
        first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        holders = np.diff(np.r_[first, len(runs)])
        least, shared = np.repeat(texts[first, 0], holders), np.repeat(holders > 1, holders)
        rows, n = np.unique(np.column_stack((least, texts))[shared], axis=0, return_counts=True)
        return pa.table({"cell": rows[:, 0], "text_key": rows[:, 1], "needs": rows[:, 2], "shared": n})

    found = materialize(
        blocks.join(ranks, "block")
        .mapInArrow(rare_runs, "bucket int, runs binary, texts binary, sizes binary")
        .groupBy("bucket")
        .applyInArrow(shared_runs, "cell long, text_key long, needs long, shared long")
        .groupBy("cell", "text_key")
        .agg(F.max("needs").alias("needs"), F.sum("shared").alias("shared")),
        f"{folder}/shared",
    )
    own = Window.partitionBy("text_key")
    smallest_first = own.orderBy("shared", "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = (
        found.withColumn("all", F.sum("shared").over(own)).withColumn("so_far", F.sum("shared").over(smallest_first))
        .filter("all >= needs and 2 * so_far >= needs").select("cell", "text_key")
    )
    return kept.join(kept.groupBy("cell").count().filter("count > 1"), "cell", "left_semi")


class InvertedLists:
    """Which of some run sets hold a run, and a search for sets with enough in common."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        runs = np.concatenate(sets)
        order = np.argsort(runs, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.runs, start = np.unique(runs[order], return_index=True)
        self.bounds = np.r_[start, len(runs)]

    def linked(self, runs: np.ndarray) -> np.ndarray:
        """Numbers of the sets, one of which is ``runs`` itself, that are linked to it."""
        need = _required(len(runs))
        at = np.searchsorted(self.runs, runs)
        length = self.bounds[at + 1] - self.bounds[at]
        at = at[length > 1]
        if len(at) < need:
            return np.empty(0, dtype=np.int64)
        # leave out the longest lists where looking up beats merging; a linked set is still on a short one
        at = at[np.argsort(self.bounds[at + 1] - self.bounds[at], kind="stable")]
        length = self.bounds[at + 1] - self.bounds[at]
        short = len(at) - min(need - 1, int((length > LONG_LIST).sum()))
        begin = np.repeat(self.bounds[at[:short]] - np.r_[0, np.cumsum(length[:short])[:-1]], length[:short])
        shared = np.bincount(self.owner[begin + np.arange(len(begin))], minlength=len(self.sizes))
        left = np.flatnonzero(shared >= max(need - (len(at) - short), 1))
        count = shared[left]
        for i in range(short, len(at)):
            entries = self.owner[self.bounds[at[i]]:self.bounds[at[i] + 1]]
            count = count + (entries[np.minimum(np.searchsorted(entries, left), len(entries) - 1)] == left)
            if i % 16 == 0:
                able = count + len(at) - 1 - i >= need
                left, count = left[able], count[able]
        return left[100 * count >= SIMILAR * (len(runs) + self.sizes[left] - count)]


def _search(table: pa.Table) -> pa.Table:
    """Links among one task's texts: each grouped text with the first of its group.

    Texts marked ``asks`` are looked up among all; the others only answer.
    """
    keys = table["text_key"].to_numpy()
    sets = [np.frombuffer(r, _U) for r in table["runs"].to_pylist()]
    labels, lists = Labels(len(keys)), InvertedLists(sets)
    for i in np.flatnonzero(table["asks"].to_numpy()):
        found = lists.linked(sets[i])
        if len(found):
            labels.link(np.append(found, i))
    grouped = labels.of != np.arange(len(keys))
    return pa.table({"a": keys[labels.of[grouped]], "b": keys[grouped]})


def _sets(docs: DataFrame, texts: DataFrame, cells: DataFrame) -> DataFrame:
    """(text_key, runs) of every text in a cell, read from one document that has it."""
    wanted = cells.select("text_key").distinct()
    folder = scratch(docs.sparkSession, "near-text-holders")
    holders = materialize(texts.join(wanted, "text_key").select(F.col("least").alias("doc_id"), "text_key"), folder)
    if holders.count() <= SMALL:
        holders = F.broadcast(holders)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = [], []
            for key, own in zip(batch["text_key"].to_pylist(), run_sets(batch["text"]), strict=True):
                if _key(own) == key:  # a repeated id may have another text
                    keys.append(key)
                    runs.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(runs, pa.binary())], ["text_key", "runs"])

    return docs.join(holders, "doc_id").select("text_key", "text").mapInArrow(sets, "text_key long, runs binary")


def _links(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Enough of the links within the cells to connect every group: (a, b)."""
    spark = cells.sparkSession
    folder = scratch(spark, "near-text-links")
    is_anchor = lambda k: F.pmod(F.xxhash64("text_key"), F.lit(ANCHORS)) == k
    anchors = F.array_compact(F.array(*[F.min(F.when(is_anchor(k), F.col("text_key"))) for k in range(ANCHORS)]))
    sized = cells.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("parts"), anchors.alias("anchors"))
    members = cells.join(sized, "cell").withColumn("part", F.pmod(F.xxhash64("text_key", F.lit(0)), F.col("parts")))
    everywhere = sized.withColumn("text_key", F.explode("anchors")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    within = (
        members.filter(~F.array_contains("anchors", F.col("text_key"))).select("cell", "part", "text_key")
        .unionByName(everywhere.select("cell", "part", "text_key")).withColumn("asks", F.lit(True))
    )
    task = ["cell", "part"]
    first = materialize(
        within.join(sets, "text_key").select(*task, "text_key", "asks", "runs").groupBy(*task).applyInArrow(_search, "a long, b long"),
        f"{folder}/parts",
    )
    large = materialize(members.filter("parts > 1").drop("anchors"), f"{folder}/large")
    if large.isEmpty():
        return first
    # texts outside the largest group of a large cell ask in all other parts
    rooted = (
        large.join(connected_groups(first).withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    largest = rooted.groupBy("cell", "root").agg(F.count("*").alias("n")).groupBy("cell").agg(F.max(F.struct("n", "root")).alias("most"))
    loose = (
        rooted.join(largest, "cell").filter(F.col("root") != F.col("most.root"))
        .select("cell", "text_key", F.col("part").alias("asking"), "parts")
    )
    loose = materialize(loose, f"{folder}/loose")
    asking = loose.select("cell", "asking", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "text_key").withColumn("asks", F.lit(True))
    answering = (
        large.join(loose.select("cell", "asking").distinct(), "cell").filter("part <> asking")
        .select("cell", "asking", "part", "text_key").withColumn("asks", F.lit(False))
    )
    task = ["cell", "asking", "part"]
    across = asking.filter("part <> asking").unionByName(answering).join(sets, "text_key")
    second = across.select(*task, "text_key", "asks", "runs").groupBy(*task).applyInArrow(_search, "a long, b long")
    return first.unionByName(materialize(second, f"{folder}/across"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``n_shingles`` is the number of distinct runs of five words; a shorter text is one
    run. ``component_id`` is the least id that links lead to, the document's own
    included. Null and empty texts are linked with nothing. Rows without an id get no
    ``component_id`` and tie no others together; rows with equal ids are one document.
    """
    spark = docs.sparkSession
    folder = scratch(spark, "near-text")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    summaries = materialize(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, text_key long"), f"{folder}/summaries")
    named = docs.filter("doc_id is not null")
    texts = materialize(
        summaries.dropna().groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"), F.first("n_shingles").alias("runs")),
        f"{folder}/texts",
    )
    once = named.join(_small_or_not(texts.select(F.col("least").alias("doc_id"), "text_key")), "doc_id").select("text_key", "text")
    cells = materialize(_cells(once, texts.agg(F.sum("runs")).first()[0] or 0), f"{folder}/cells")
    sets = materialize(_sets(named, texts, cells), f"{folder}/sets")
    groups = connected_groups(_links(cells, sets))

    rooted = (
        texts.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = materialize(rooted.join(least, "root").select("text_key", "component_id", "copies"), f"{folder}/components")
    return _with_component(summaries, component).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _with_component(summaries: DataFrame, component: DataFrame) -> DataFrame:
    """``summaries`` with each text's ``component_id``, without moving the copies of a frequent text to one task."""
    frequent = F.col("copies") * FREQUENT > summaries.count()
    few = F.broadcast(component.filter(frequent).drop("copies"))
    known = summaries.filter("text_key is not null")
    rest = known.join(few, "text_key", "left_anti").join(component.filter(~frequent).drop("copies"), "text_key", "left")
    empty = summaries.filter("text_key is null").withColumn("component_id", F.lit(None).cast("long"))
    return known.join(few, "text_key").unionByName(rest).unionByName(empty)


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without documents that are linked to one with a lesser id.

    Of rows with the same id and text, one stays; different texts under one id all do. A
    row without an id goes by its text and gives way to rows with one. Null and empty
    texts without an id stay.
    """
    folder = scratch(docs.sparkSession, "near-text-copies")
    # ids made from a text lie in the upper half of the positive numbers
    by_text = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    docs = docs.withColumn("__id", F.coalesce(F.col(doc_id).cast("long"), F.when(F.col(text).rlike(r"\S"), by_text)))
    copies = near_copies(docs, "__id", text).filter("doc_id <> component_id").select(F.col("doc_id").alias("__id")).distinct()
    kept = docs.join(_small_or_not(materialize(copies, f"{folder}/copies")), "__id", "left_anti")
    repeated = materialize(docs.filter("__id is not null").groupBy("__id").count().filter("count > 1").select("__id"), f"{folder}/repeated")
    if not repeated.isEmpty():
        repeated = _small_or_not(repeated)
        once = kept.join(repeated, "__id", "left_semi").dropDuplicates(["__id", text])
        kept = kept.join(repeated, "__id", "left_anti").unionByName(once)
    return kept.drop("__id")


def _small_or_not(ids: DataFrame) -> DataFrame:
    """``ids``, sent whole to every task if they are few."""
    return F.broadcast(ids) if ids.count() <= SMALL else ids
