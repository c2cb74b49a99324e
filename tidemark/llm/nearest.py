"""Nearest neighbours of many query vectors, by multi-index hashing.

The vectors are dealt out to blocks of bounded size. Each block learns a rotation from a
sample of its own rows, so that the signs of the rotated numbers, one bit each, keep
angles well. The codes are split into parts, and each part has an index of its own.
Two codes that differ in at most r bits differ in at most r / PARTS bits of some part;
so looking up all near values of every part retrieves every code within the radius.
What is retrieved is ranked by the cosine of the vectors themselves.

The radius grows step by step for each query, until vectors outside it are unlikely to
be nearer than the k found. A block that holds fewer than k others returns them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS, PARTS = 64, 4
#: Numbers in a block of vectors (8 bytes each); query vectors that meet a block in one task.
BLOCK_NUMBERS, BLOCK_QUERIES = 1 << 23, 4096
#: Blocks at least, so that all cores take part.
FEWEST_BLOCKS = 8
#: Rows of a block that its rotation is learnt from, and rounds of learning.
SAMPLE, ROUNDS = 8192, 20
#: Standard deviations by which a near vector's code may lie further off than its angle says.
SLACK = 2.0


def learn_projection(sample: np.ndarray, bits: int = BITS) -> np.ndarray:
    """A projection to ``bits`` numbers whose signs keep the angles of the sampled unit vectors.

    The main axes of the sample are turned until its vectors lie close to the corners of
    a cube (iterative quantisation). Short vectors get several such turns.
    """
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    low, turned = sample @ axes, []
    for seed in range(-(-bits // axes.shape[1])):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(low @ rotation > 0, 1.0, -1.0).T @ low)
            rotation = (left @ right).T
        turned.append(axes @ rotation)
    return np.hstack(turned)[:, :bits]


class CodeIndex:
    """The vectors of one block, found through the parts of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.lengths[:, None]
        self.projection = learn_projection(unit[:: -(-len(unit) // SAMPLE)])
        codes = self._codes(vectors)
        self.whole = codes.view(np.uint64).ravel()
        self.tables = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, start = np.unique(part[order], return_index=True)
            self.tables.append((values, np.r_[start, len(part)], order))

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(vectors @ self.projection > 0, axis=1)).view(np.uint16)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first, ties by id; the query's own id is left out."""
        code = self._codes(query[None])
        own, length = code.view(np.uint64)[0, 0], np.sqrt((query * query).sum())
        apart = [np.bitwise_count(values ^ part) for (values, _, _), part in zip(self.tables, code[0], strict=True)]
        seen = self.ids == query_id
        waiting, ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
        for step in range(BITS // PARTS + 1):
            for (_, start, order), far in zip(self.tables, apart, strict=True):
                at = np.flatnonzero(far == step)
                size = start[at + 1] - start[at]
                found = order[np.repeat(start[at] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())] if len(at) else at
                found = found[~seen[found]]
                seen[found] = True
                waiting = np.concatenate((waiting, found))
            radius = PARTS * (step + 1) - 1
            within = np.bitwise_count(self.whole[waiting] ^ own) <= radius
            new, waiting = waiting[within], waiting[~within]
            ids = np.concatenate((ids, self.ids[new]))
            scores = np.concatenate((scores, (self.vectors[new] * query).sum(axis=1) / (self.lengths[new] * length)))
            if len(ids):
                order = np.lexsort((ids, -scores))
                ids, scores = ids[order], scores[order]
                once = np.r_[True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])]  # a repeated row counts once
                ids, scores = ids[once][:k], scores[once][:k]
            if len(ids) == k and radius >= _reach(scores[-1]):
                break
        return ids, scores


def _reach(cosine: float) -> float:
    """Bits in which the code of a vector at this cosine may differ."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return BITS * share + SLACK * np.sqrt(BITS * share * (1 - share))


def _sound(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    value = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), value.alias("vector"))
    return rows.filter("id is not null").filter(finite & F.exists(value, lambda x: x != 0)).withColumn("width", F.size("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, width)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the cosine in double precision; ties go to the lesser id. A query never
    finds rows with its own id; a repeated row counts once, and so does a repeated query.
    Rows without an id, and vectors that are null, empty, zero or have null or non-finite
    parts, take no part. Vectors of different lengths aren't compared. A query has fewer
    than ``k`` rows only if there are fewer others.
    """
    rows, asked = _sound(vectors, vec_id, vector), _sound(queries, vec_id, vector).dropDuplicates(["id"])
    sizes = rows.groupBy("width").agg(
        F.greatest(F.lit(FEWEST_BLOCKS), F.ceil(F.count("*") * F.col("width") / BLOCK_NUMBERS)).alias("blocks")
    )
    rounds = asked.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("rounds"))
    sizes = sizes.join(rounds, "width")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    task = ["width", "block", "round"]
    columns = [*task, "asks", "id", "vector"]
    held = rows.join(sizes, "width").withColumn("block", part("blocks")).withColumn("round", every("rounds")).withColumn("asks", F.lit(False))
    asking = asked.join(sizes, "width").withColumn("round", part("rounds")).withColumn("block", every("blocks")).withColumn("asks", F.lit(True))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        width = table["width"][0].as_py()
        asks = table["asks"].to_numpy()
        ids, values = table["id"].to_numpy(), _matrix(table["vector"], width)
        found = {"query_id": [], "vec_id": [], "score": []}
        if not asks.all():
            index = CodeIndex(ids[~asks], values[~asks])
            for i in np.flatnonzero(asks):
                near, scores = index.nearest(ids[i], values[i], k)
                found["query_id"].append(np.full(len(near), ids[i]))
                found["vec_id"].append(near)
                found["score"].append(scores)
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, dtype=kinds[c]), *parts]) for c, parts in found.items()})

    # a block is small but takes long to search, so the blocks are dealt to as many tasks as there are
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = held.select(*columns).unionByName(asking.select(*columns)).repartition(tasks, *task)
    found = work.groupBy(*task).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
