"""Passes over sorted partitions that keep one group's state at a time, however large the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """``rows`` with equal keys adjacent in one partition, and each key's rows in ``order``.

    They are dealt by a hash of the key. Where they were dealt by the key itself before,
    Spark leaves out a second shuffle by it and may still split its partitions while it
    adapts the plan, as nothing that follows asks for whole keys.
    """
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but the last) that never cut a group of equal, adjacent keys."""
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        last, cut = batch[key][-1], batch.num_rows
        while cut and batch[key][cut - 1] == last:
            cut -= 1
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, n = [batch.slice(cut)], batch.num_rows - cut
        elif len(held) > 1 and held[-2][key][-1] != last:
            yield pa.Table.from_batches(held[:-1])
            held, n = [batch], batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def joined_digests(rows: DataFrame, key: str, piece: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lower-case hex) of each key's pieces, joined by ``separator``.

    Equal keys must be adjacent within one partition and their pieces in order, as after
    ``dealt``. The pieces of a key are hashed as they pass, so their number and length
    don't matter.
    """
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        now, state = None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            keys, done = batch[0].to_pylist(), []
            for own, text in zip(keys, batch[1].to_pylist(), strict=True):
                if state is not None and own == now:
                    state.update(between)
                else:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = own, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], [key, "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, piece).mapInArrow(digests, f"`{key}` {kind}, sha256 string")
