"""Repair the turns of conversations at the least cost, and tell what was wrong.

A conversation should be an optional system turn followed by user and assistant turns in
alternation. Turns that are blank or repeat an earlier one must go; others may be kept,
given another role or deleted, and empty turns may be inserted. All that the costs depend
on is each turn's role and fault, one of nine symbols. Few sequences of symbols are
distinct and they share most of their parts, so a grammar compresses them (Re-Pair: the
most frequent pair of neighbours becomes a new symbol, again and again). Each symbol has
one table: the least cost of getting from every state of the conversation to every other,
with the edits that achieve it. A rule's table is the min-plus product of the tables of
its two halves. It is computed once and serves all conversations in which the rule occurs.

Edit lists are ropes: a rule's list is a pair of the lists of its halves, with a hash, so
joining and comparing them doesn't depend on their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.streams import dealt, whole_groups
from tidemark.sources.store import materialize, scratch

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: White space that doesn't count as text.
WHITE = " \t\n\x0b\x0c\r"
#: Turns that one task repairs at a time; a conversation is never split.
TURNS = 500_000

# A symbol is 2 * role + (1 if truncated) with these roles, or GONE for a turn that must go.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
GONE = 8
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
_AFTER = {(0, SYSTEM): 1, (0, USER): 2, (1, USER): 2, (3, USER): 2, (2, ASSISTANT): 3}
_DUE = (USER, USER, ASSISTANT, USER)
# (inserted turns, state reached) from each state
_INSERTS = (((0, 0), (1, 2), (2, 3)), ((0, 1), (1, 2), (2, 3)), ((0, 2), (1, 3)), ((0, 3), (1, 2)))
_ENDS = (0, 3)

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003

# A rope is (length, hash, power of the base, left half or letter, right half or None).
Rope = tuple
EMPTY: Rope = (0, 0, 1, "", None)


def _letter(c: str) -> Rope:
    return (1, ord(c), _BASE, c, None)


def _join(a: Rope, b: Rope) -> Rope:
    if not a[0] or not b[0]:
        return a if a[0] else b
    return (a[0] + b[0], (a[1] * b[2] + b[1]) % _MODULUS, a[2] * b[2] % _MODULUS, a, b)


def _precedes(a: Rope, b: Rope) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``; equal stretches are skipped by their hashes."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x[4] is None and y[4] is None:
            return x[3] < y[3]
        for rope, stack, other, rest in ((x, left, y, right), (y, right, x, left)):
            if rope[4] is not None and rope[0] >= other[0]:
                stack += [rope[4], rope[3]]
                rest.append(other)
                break
    return not left and bool(right)


def _letters(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        rope = stack.pop()
        if rope[4] is None:
            out.append(rope[3])
        else:
            stack += [rope[4], rope[3]]
    return "".join(out)


def _better(now: tuple | None, cost: int, edits: Rope) -> tuple:
    if now is None or cost < now[0] or cost == now[0] and _precedes(edits, now[1]):
        return cost, edits
    return now


def _table_of(symbol: int) -> dict:
    """(from, to): (cost, edits) for one turn and any turns inserted before it."""
    role, cut = (None, 0) if symbol == GONE else (symbol // 2, TRUNCATED * (symbol % 2))
    table: dict = {}
    for start in STATES:
        for n, state in _INSERTS[start]:
            options = [(DELETE, "D", state)]
            if symbol != GONE:
                options.append((REROLE + cut, "R", _AFTER[state, _DUE[state]]))
                if (state, role) in _AFTER:
                    options.append((cut, "K", _AFTER[state, role]))
            for cost, letter, end in options:
                edits = _letter(letter)
                for _ in range(n):
                    edits = _join(_letter("I"), edits)
                table[start, end] = _better(table.get((start, end)), cost + INSERT * n, edits)
    return table


def _product(a: dict, b: dict) -> dict:
    """The min-plus product of two tables; equal costs go to the edits that sort first."""
    out: dict = {}
    for (start, middle), (cost, edits) in a.items():
        for (other, end), (more, rest) in b.items():
            if other == middle:
                now = out.get((start, end))
                if now is None or cost + more <= now[0]:
                    out[start, end] = _better(now, cost + more, _join(edits, rest))
    return out


def _outcome(table: dict | None) -> tuple[int, str]:
    """Least cost and edits of a whole conversation."""
    best = None
    for state in STATES:
        cost, edits = (0, EMPTY) if table is None and state == 0 else (table or {}).get((0, state), (None, None))
        if cost is None:
            continue
        for n, end in _INSERTS[state]:
            if end in _ENDS:
                tail = EMPTY
                for _ in range(n):
                    tail = _join(tail, _letter("I"))
                best = _better(best, cost + INSERT * n, _join(edits, tail))
    return best[0], _letters(best[1])


def _chosen(pairs: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], int]:
    """The most frequent pairs that can't overlap each other: no symbol is first in one and second in another."""
    side, chosen = {}, {}
    for i in np.argsort(-counts, kind="stable"):
        a, b = int(pairs[i, 0]), int(pairs[i, 1])
        if a == b:
            if a not in side:
                side[a] = "both"
                chosen[a, b] = len(chosen)
        elif side.get(a, "first") == "first" and side.get(b, "second") == "second":
            side[a], side[b] = "first", "second"
            chosen[a, b] = len(chosen)
    return chosen


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Least cost and edits (one letter each: Keep, Rerole, Delete, Insert) of every sequence of symbols.

    Edits of equal cost go to those whose letters sort first.
    """
    tables = [_table_of(s) for s in range(GONE + 1)]
    line = np.frombuffer(b"\xff".join([*sequences, b""]), dtype=np.uint8).astype(np.int64)
    line[line == 255] = -1  # ends a sequence
    while True:
        joined = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
        if not len(joined):
            break
        codes = line[joined] * len(tables) + line[joined + 1]
        found, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
        pairs = np.stack(np.divmod(found, len(tables)), axis=1)
        rules = _chosen(pairs, counts)
        name = np.array([rules.get((int(a), int(b)), -1) for a, b in pairs])[which]
        at, name = joined[name >= 0], name[name >= 0] + len(tables)
        # in a run of one symbol every other pair counts
        twin = line[at] == line[at + 1]
        new = np.r_[True, (at[1:] != at[:-1] + 1) | ~twin[1:] | ~twin[:-1]]
        run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, name = at[taken], name[taken]
        tables += [_product(tables[a], tables[b]) for a, b in rules]
        line[at] = name
        line = np.delete(line, at + 1)
    out, i = [], 0
    for sequence in sequences:
        out.append(_outcome(tables[line[i]] if sequence else None))
        i += 2 if sequence else 1
    return out


def _facts(table: pa.Table) -> pa.Table:
    """Faults, cost and edits of each conversation in a table of whole ones."""
    conv, role, fault, said = (table[c].to_numpy() for c in ("conv_id", "role", "fault", "said"))
    known = table["turn"].is_valid().to_numpy()
    turn = table["turn"].fill_null(0).to_numpy()
    n = len(conv)
    follows = np.r_[False, conv[1:] == conv[:-1]]
    start = np.flatnonzero(~follows)
    total = lambda x: np.add.reduceat(x.astype(np.int64), start)

    order = np.lexsort((np.arange(n), said, conv))
    seen = np.zeros(n, dtype=bool)
    seen[order[1:]] = (said[order[1:]] == said[order[:-1]]) & (conv[order[1:]] == conv[order[:-1]])
    blank = fault == 2
    repeated = seen & ~blank
    cut = (fault == 1) & ~seen
    before = np.r_[OTHER, role[:-1]]
    legal = ((role == USER) & ((before == SYSTEM) | (before == ASSISTANT))) | ((role == ASSISTANT) & (before == USER))
    newly = known & ~(follows & np.r_[False, known[:-1]] & np.r_[False, turn[1:] == turn[:-1]])
    least = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), start)
    most = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), start)
    gaps = np.where(total(known) > 0, most - least + 1 - total(newly), 0)

    symbols = np.where(blank | repeated, GONE, 2 * role + cut).astype(np.uint8).tobytes()
    own = [symbols[a:b] for a, b in zip(start, [*start[1:], n], strict=True)]
    distinct = list(dict.fromkeys(own))
    answers = dict(zip(distinct, cheapest_edits(distinct), strict=True))
    return pa.table({
        "conv_id": conv[start], "gaps": gaps, "blank": total(blank), "duplicate": total(repeated), "truncated": total(cut),
        "illegal": total(follows & ~legal), "cost": np.array([answers[s][0] for s in own], dtype=np.int64),
        "audit": pa.array([answers[s][1] for s in own], pa.string()),
    })


_FACTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave. Each conversation's edits stand before its turns."""
    now, edits, at, due, place = None, "", 0, USER, 0
    names = {USER: "user", ASSISTANT: "assistant"}
    for batch in batches:
        out = []

        def say(conv: int, role: str | None, text: str) -> None:
            nonlocal due, place
            role = names[due] if role is None else role
            due = ASSISTANT if role[:1] == "u" else USER
            out.append((conv, place, role, text))
            place += 1

        def insert(conv: int) -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                say(conv, None, "")
                at += 1

        for conv, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                now, edits, at, due, place = conv, audit, 0, USER, 0
                insert(conv)
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                say(conv, role if edit == "K" else None, text)
            insert(conv)
        if out:
            conv, places, roles, texts = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv, pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                ["conv_id", "place", "role", "text"],
            )


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its turns after the cheapest repair.

    The first result has one row per conversation: ``gaps`` (missing turn numbers), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns (a turn counts once, in this
    order), ``illegal`` (neighbours whose roles don't follow each other), the ``cost`` of
    the repair and its ``audit``, one letter per edit: Keep, Rerole, Delete, Insert. The
    second has ``conv_id``, ``place`` (from 0), ``role`` and ``text``; the turns of a
    conversation lie together and in order in one partition.

    Turns are taken in order, null first; equal turns go by role and then by a hash of the
    text. Null roles and texts count as one space; a role is known by its first letter
    (s, u or a). Rows without an id belong to no conversation and are left out.
    """
    folder = scratch(turns.sparkSession, "chat-repair")
    said = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), said(role).alias("role"), said(text).alias("text")
    ).filter("conv_id is not null").withColumn("said", F.xxhash64("role", "text"))
    shown = F.rtrim("text", F.lit(WHITE))
    letter = F.substring("role", 1, 1)
    known = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(shown == "", 2).when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)
    order = [F.asc_nulls_first("turn"), "role", "said"]

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id", TURNS):
            yield from _facts(table).to_batches()

    brief = rows.select("conv_id", "turn", "role", "said", fault.alias("fault"), known.alias("known"))
    brief = dealt(brief, "conv_id", *order).select("conv_id", "turn", "said", "fault", F.col("known").alias("role"))
    found = materialize(brief.mapInArrow(facts, _FACTS), f"{folder}/facts")

    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(found.select("conv_id", "audit"), allowMissingColumns=True)
    both = dealt(both, "conv_id", F.col("audit").isNull(), *order).select("conv_id", "audit", "role", "text")
    return found, both.mapInArrow(_edited, "conv_id long, place long, role string, text string")
