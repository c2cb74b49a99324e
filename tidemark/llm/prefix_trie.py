"""The trie of conversation openings: who shares how many first turns, and what sharing saves.

Every distinct sequence of first turns is a node. Its key is a hash chained over the
turns, so texts are read once and never moved. Totals over a node's subtree need sums
along paths that may be long and through nodes that may have a third of all
conversations below them. They are taken in pieces:

1. The trie is cut wherever the number of members passes a power of a hundred, and every
   BAND turns. Such a component has at most 100 nodes of equal depth, so it fits a task.
2. Components are rolled up from the leaves towards the root; each hands its total to
   the node that it hangs on.
3. Within a component, centroid decomposition keeps the work balanced: the piece is
   split at the node that leaves no part with more than half of it, that node's total is
   added to all nodes on the path from it to the top of the piece, and the parts go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.streams import dealt, joined_digests, whole_groups
from tidemark.sources.store import materialize, scratch

#: Turns after which a component ends at the latest.
BAND = 10_000
#: Nodes that one task rolls up at a time; a component is never split.
NODES = 100_000
#: A node is frequent when more than one path entry in this many is its own, so there are fewer frequent ones than this.
FREQUENT = 1000

ROOT = b""


def subtree_sums(parents: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sums of ``values`` over each node's subtree, by centroid decomposition.

    ``parents`` holds the position of each node's parent, which stands before it, or -1.
    """
    up, size = list(parents), [1] * len(parents)
    first, second = [0] * len(parents), [0] * len(parents)
    top, trees = [0] * len(parents), {}
    for v, p in enumerate(parents):
        top[v] = v if p < 0 else top[p]
        trees.setdefault(top[v], []).append(v)
    pieces = list(trees.values())
    while pieces:
        piece = pieces.pop()
        for v in piece:
            size[v] = 1
        for v in reversed(piece):
            if up[v] >= 0:
                size[up[v]] += size[v]
        centre = next(v for v in reversed(piece) if 2 * size[v] >= len(piece))
        part, parts, above = {}, {}, []
        a, b = values[centre]
        for v in piece:
            if up[v] == centre:
                part[v] = v
            elif up[v] in part:
                part[v] = part[up[v]]
            elif v != centre:
                above.append(v)
                continue
            else:
                continue
            parts.setdefault(part[v], []).append(v)
            a, b = a + values[v][0], b + values[v][1]
        v = centre
        while v >= 0:
            first[v] += a
            second[v] += b
            v = up[v]
        for child in parts:
            up[child] = -1
        pieces.extend(parts.values())
        if above:
            pieces.append(above)
    return list(zip(first, second, strict=True))


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes below the root: conv_id, depth, key, parent, size of the last text, ``ends`` at its last turn."""

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, depth, key, held = None, 0, ROOT, None
        for batch in batches:
            ids, rows = batch["conv_id"].to_pylist(), []
            if not ids:
                continue
            if held:
                yield finished(*held, ids[0])
            for own, step in zip(ids, batch["step"].to_pylist(), strict=True):
                if own != now:
                    now, depth, key = own, 0, ROOT
                parent, depth = key, depth + 1
                key = hashlib.blake2b(parent + step, digest_size=16).digest()
                rows.append((depth, key, parent))
            held = batch, ids, rows
        if held:
            yield finished(*held, None)

    def finished(batch: pa.RecordBatch, ids: list, rows: list, following: int | None) -> pa.RecordBatch:
        depth, key, parent = zip(*rows, strict=True)
        ends = [a != b for a, b in zip(ids, [*ids[1:], following], strict=True)]
        arrays = [batch["conv_id"], pa.array(depth, pa.int64()), pa.array(key, pa.binary()), pa.array(parent, pa.binary()), batch["size"], pa.array(ends)]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "depth", "key", "parent", "size", "ends"])

    return dealt(turns, "conv_id", F.asc_nulls_first("turn"), "step").mapInArrow(chained, "conv_id long, depth long, key binary, parent binary, size long, ends boolean")


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``paths`` with the columns of ``nodes``, without moving all entries of a frequent node to one task."""
    frequent = F.col("n_convs") * FREQUENT > paths.count()
    few = nodes.filter(frequent)
    rest = paths.join(F.broadcast(few.select("key")), "key", "left_anti").join(nodes.filter(~frequent), "key")
    return paths.join(F.broadcast(few), "key").unionByName(rest)


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``n_children``, ``n_leaves`` and ``saved_tokens`` made whole; components come together, parents first."""
    for table in whole_groups(batches, "top", NODES):
        keys = table["key"].to_pylist()
        place = {k: i for i, k in enumerate(keys)}
        parents = [-1 if k == t else place[p] for k, t, p in zip(keys, table["top"].to_pylist(), table["parent"].to_pylist(), strict=True)]
        children = table["n_children"].to_pylist()
        for p in parents:
            if p >= 0:
                children[p] += 1
        sums = subtree_sums(parents, list(zip(table["n_leaves"].to_pylist(), table["saved_tokens"].to_pylist(), strict=True)))
        leaves, saved = zip(*sums, strict=True)
        for name, column in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(column, pa.int64()))
        yield from table.to_batches()


def _level(n: Column) -> Column:
    """How many powers of a hundred are below ``n``."""
    return F.floor((F.length((n - 1).cast("string")) - 1) / 2)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one included.

    ``key`` and ``parent`` name the node and the one above it; ``conv_id`` is its least
    member, ``depth`` its number of turns and ``parent_conv_id`` the parent's least member.
    ``n_convs`` counts members, ``n_children`` longer openings by one turn, ``n_leaves``
    childless nodes of its subtree, and ``saved_tokens`` the characters that its subtree
    saves by storing each last text once. ``ends_sha256`` is the SHA-256 of the ids of the
    conversations that end here, in ascending order and joined by commas.

    Turns are taken in order, null first; equal turns go by a hash of their role and text.
    Null roles and texts are empty ones. ``conversations`` may list ids of conversations
    that have no turns. Rows without an id belong to no conversation. Without any
    conversation the result is empty.
    """
    spark = turns.sparkSession
    folder = scratch(spark, "prefix-trie")
    said = lambda c: F.coalesce(F.col(c), F.lit(""))
    ids = turns.select(F.col(conv_id).cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_id).cast("long").alias("conv_id")))
    ids = ids.filter("conv_id is not null").distinct()
    step = F.unhex(F.sha2(F.concat(F.char_length(said(role)), F.lit(":"), said(role), said(text)), 256))
    steps = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.char_length(said(text)).cast("long").alias("size"),
        F.substring(step, 1, 16).alias("step"),
    ).filter("conv_id is not null")
    paths = materialize(_paths(steps), f"{folder}/paths")
    nodes = materialize(
        paths.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("least"), F.count_if("ends").alias("n_ends")), f"{folder}/nodes"
    )
    turnless = ids.join(paths.select("conv_id").distinct(), "conv_id", "left_anti")
    least, everyone = ids.agg(F.min("conv_id"), F.count("*")).first()

    # the least member's own path tells a node's parent and component
    path = Window.partitionBy("conv_id").orderBy("depth")
    area = F.struct("level", "band")
    placed = (
        _with_nodes(paths, nodes).withColumn("level", _level(F.col("n_convs"))).withColumn("band", F.floor((F.col("depth") - 1) / BAND))
        .withColumn("starts", ~area.eqNullSafe(F.lag(area).over(path)))
        .withColumn("top", F.last(F.when(F.col("starts"), F.col("key")), ignorenulls=True).over(path))
        .withColumn("parent_conv_id", F.coalesce(F.lag("least").over(path), F.lit(least)))
        .filter("conv_id = least")
        .select(
            "key", "parent", "top", "level", "band", "conv_id", "depth", "parent_conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"),
            (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        )
    )
    placed = materialize(placed, f"{folder}/placed")

    sums = ["n_children", "n_leaves", "saved_tokens"]
    done = [placed.limit(0)]
    handed = lambda: reduce(DataFrame.unionByName, done).filter("key = top").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("__0"), F.sum("n_leaves").alias("__1"), F.sum("saved_tokens").alias("__2")
    )
    for level, band in placed.select("level", "band").distinct().orderBy("level", F.desc("band")).collect():
        due = placed.filter((F.col("level") == level) & (F.col("band") == band))
        if len(done) > 1:
            due = due.join(handed(), "key", "left").select(
                *[(F.col(c) + F.coalesce(f"__{sums.index(c)}", F.lit(0))).alias(c) if c in sums else c for c in placed.columns]
            )
        rolled = dealt(due, "top", "depth").mapInArrow(_roll_up, placed.schema)
        done.append(materialize(rolled, f"{folder}/rolled-{level}-{band}"))

    root = handed().filter(F.col("key") == F.lit(ROOT))
    whole = spark.range(1 if everyone else 0).select(F.lit(ROOT).alias("key")).join(root, "key", "left").select(
        "key", F.lit(None).cast("binary").alias("parent"), F.lit(least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(everyone).cast("long").alias("n_convs"), F.coalesce("__0", F.lit(0)).alias("n_children"),
        F.coalesce("__1", F.lit(1)).alias("n_leaves"), F.coalesce("__2", F.lit(0)).alias("saved_tokens"),
    )
    ending = paths.filter("ends").select("key", "conv_id").unionByName(turnless.select(F.lit(ROOT).alias("key"), "conv_id"))
    ending = dealt(ending, "key", "conv_id").select("key", F.col("conv_id").cast("string").alias("piece"))
    ends = joined_digests(ending, "key", "piece", ",").withColumnRenamed("sha256", "ends_sha256")
    every = whole.unionByName(reduce(DataFrame.unionByName, done).select(*whole.columns))
    return every.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
