"""Find near-duplicate embeddings and keep one of each group.

Spherical k-means, fitted to a bounded sample, gives every vector a home cell. A vector
close to the border of another cell also visits it: two linked vectors are at most a
known distance apart, so a linked neighbour can only live in cells whose border is within
that distance. Each cell then compares its residents and visitors with its residents in
blocks of one matrix product each, which finds every link exactly once per side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import Labels, connected_groups
from tidemark.sources.store import materialize, scratch

#: Vectors for each cell, up to a number of cells; sampled vectors for each cell; k-means rounds.
PER_CELL, MOST_CELLS, SAMPLE_PER_CELL, ROUNDS = 5000, 1024, 100, 12
#: Rows and columns of a block of products.
BLOCK = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of up to ``cells`` cells of the given vectors."""
    vectors = _unit(vectors)
    centres = np.unique(vectors, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:cells]]
    for _ in range(ROUNDS):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _with_cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vectors`` (with ``width`` and ``unit``) with ``home`` and ``visits``, an array with home in it."""
    n = vectors.count()
    cells = max(1, min(MOST_CELLS, math.ceil(n / PER_CELL)))
    width = vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    centres = None
    if width and cells > 1:
        sample = (
            vectors.filter(F.col("width") == width[0]).orderBy(F.xxhash64("node")).limit(cells * SAMPLE_PER_CELL).select("vector").toArrow()
        )
        centres = spherical_kmeans(np.array(sample["vector"].to_pylist(), dtype=float), cells)
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-6

    @F.arrow_udf("struct<home: int, visits: array<int>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            homes, visits = np.zeros(len(batch), dtype=np.int32), [[0]] * len(batch)
            lengths = np.diff(batch.offsets.to_numpy())
            fits = np.flatnonzero(lengths == (centres.shape[1] if centres is not None else -1))
            if len(fits):
                near = _unit(np.array(batch.take(pa.array(fits)).to_pylist(), dtype=float)) @ centres.T
                homes[fits] = home = np.argmax(near, axis=1)
                apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
                open_to = near[np.arange(len(fits)), home][:, None] - near <= apart[home] * reach
                for i, row in zip(fits, open_to, strict=True):
                    visits[i] = np.flatnonzero(row).tolist()
            yield pa.StructArray.from_arrays([pa.array(homes), pa.array(visits, pa.list_(pa.int32()))], names=["home", "visits"])

    return vectors.withColumn("at", place("vector")).select("*", "at.*").drop("at")


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the least id that links lead to (the vector's own
    included), and ``kept`` marks the vector that stands for its group. A vector that is
    null, empty, zero or has null or non-finite parts, and one without a label, is linked
    with nothing; so are vectors of different lengths. A row without an id has no
    ``component_id`` and isn't kept, but counts as a link.
    """
    spark = vectors.sparkSession
    folder = scratch(spark, "near-vectors")
    value = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(F.coalesce(sound, F.lit(False)) & F.col(label).isNotNull(), F.xxhash64(label, vector)).alias("node"),
        F.col(label).alias("label"),
        value.alias("vector"),
    )
    # equal vectors are compared once and counted by their number
    nodes = (
        rows.filter("node is not null").groupBy("node")
        .agg(F.count("*").alias("n"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("width", F.size("vector"))
    )
    nodes = materialize(nodes, f"{folder}/nodes")
    placed = materialize(_with_cells(nodes, cosine), f"{folder}/placed")

    cell = ["label", "width", "cell"]
    residents = placed.withColumn("cell", F.col("home"))
    visitors = placed.withColumn("cell", F.explode("visits"))
    blocks = lambda side, name: side.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = blocks(residents, "across").join(blocks(visitors, "down"), cell)
    part = lambda n: F.pmod(F.xxhash64("node", F.lit(7)), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*cell, "i", "j", "asks", "node", "n", "vector"]
    work = (
        visitors.join(sizes, cell).withColumn("i", part("down")).withColumn("j", every("across")).withColumn("asks", F.lit(True)).select(*columns)
        .unionByName(residents.join(sizes, cell).withColumn("j", part("across")).withColumn("i", every("down")).withColumn("asks", F.lit(False)).select(*columns))
    )

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        node, n = table["node"].to_numpy(), table["n"].to_numpy()
        unit = _unit(np.array(table["vector"].to_pylist(), dtype=float))
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        links, labels = np.zeros(len(node), dtype=np.int64), Labels(len(node))
        near = unit[left] @ unit[right].T >= cosine if len(left) and len(right) else np.zeros((0, 0), dtype=bool)
        near &= node[left][:len(near), None] != node[right][None, :near.shape[1]]
        for i in np.flatnonzero(near.any(axis=1)):
            found = right[near[i]]
            links[left[i]] = n[found].sum()
            labels.link(np.append(found, left[i]))
        told = (links > 0) | (labels.of != np.arange(len(node)))
        return pa.table({"node": node[told], "links": links[told], "root": node[labels.of[told]]})

    found = materialize(
        work.groupBy(*cell, "i", "j").applyInArrow(compare, "node long, links long, root long"), f"{folder}/links"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_groups(found.select("node", "root"))
    known = (
        nodes.select("node", "n", "least").join(links, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(least, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
