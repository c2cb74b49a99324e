"""Conversation repair and the trie of openings, against plain versions on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from tidemark.llm import prefix_trie
from tidemark.llm.chat_repair import cheapest_edits, repair_conversations
from tidemark.llm.streams import whole_groups

TURNS = "conv_id long, turn long, role string, text string"


def slowly(symbols: bytes) -> tuple[int, str]:
    """Least cost and edits by trying every edit of every turn from every state."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    best = {"": (0, "")}

    def offer(to: dict, state: str, value: tuple[int, str]) -> bool:
        if state not in to or value < to[state]:
            to[state] = value
            return True
        return False

    def insert(now: dict) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, edits) in list(now.items()):
                for role in "ua":
                    if (state, role) in after:
                        changed |= offer(now, after[state, role], (cost + 2, edits + "I"))

    insert(best)
    for x in symbols:
        following: dict = {}
        for state, (cost, edits) in best.items():
            offer(following, state, (cost + 3, edits + "D"))
            if x < 8:
                for role in "sua":
                    if (state, role) in after:
                        if "suao"[x // 2] == role:
                            offer(following, after[state, role], (cost + x % 2, edits + "K"))
                        if role != "s":
                            offer(following, after[state, role], (cost + 2 + x % 2, edits + "R"))
        insert(following)
        best = following
    return min(best[state] for state in ("", "a") if state in best)


def test_edits_are_the_cheapest_and_sort_first():
    pick = random.Random(5)
    sequences = [bytes(pick.choice(range(9)) for _ in range(pick.randrange(14))) for _ in range(400)]
    sequences += [b"", bytes([2] * 41), bytes([2, 4] * 30), bytes(pick.choice([2, 3, 4, 8]) for _ in range(3000))]
    assert cheapest_edits(sequences) == [slowly(s) for s in sequences]


def test_repaired_turns(spark):
    rows = [  # made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 3, "user", "Well"), (1, 3, "user", "Well"), (1, None, "user", " "),
        (2, 0, None, "Who?"), (2, 1, "assistant", None), (3, 0, "user", "Yes!"), (3, 1, "assistant", "No. \n"), (None, 0, "user", "Lost."),
    ]
    facts, turns = repair_conversations(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as audit"))
    assert {r.conv_id: tuple(r)[1:] for r in facts.collect()} == {
        1: (1, 1, 1, 1, 3, 3 + 2 + 3 + 3, "DKIKDD"),  # keeping "Well" and adding an answer costs as much, but K sorts after D
        2: (0, 1, 0, 0, 1, 6, "DD"),  # less than giving the first turn a role and adding an answer
        3: (0, 0, 0, 0, 0, 0, "KK"),
    }
    said = {}
    for r in turns.orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {1: ["system:Be kind.", "user:", "assistant:Hello."], 3: ["user:Yes!", "assistant:No. \n"]}


def test_repair_of_nothing(spark):
    facts, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert facts.count() == turns.count() == 0


def brute_trie(talks: dict[int, list]) -> dict:
    """Every node of the trie, from all prefixes of all conversations."""
    members: dict = {}
    for c, steps in talks.items():
        for d in range(len(steps) + 1):
            members.setdefault(tuple(steps[:d]), []).append(c)
    nodes = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        nodes[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None, len(own), sum(1 for m in members if m and m[:-1] == node), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


@pytest.mark.parametrize("band", [4, 10_000])
def test_trie_of_openings(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    pick = random.Random(8)
    talks = {c: [("user", pick.choice("ab") * pick.randrange(3)) for _ in range(pick.randrange(7))] for c in range(240)}
    talks[500] = [("user", "\U0001f600x")] * 10
    rows = [(c, t, role if text else None, text or None) for c, steps in talks.items() for t, (role, text) in enumerate(steps)]
    talks = {c: [(role if text else "", text) for role, text in steps] for c, steps in talks.items()}
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as key", "2 as depth"), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect()}
    assert found == brute_trie(talks)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    root = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (3,), (3,)], "conv_id long")).collect()
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.ends_sha256) for r in root] == [(3, 2, 0, 1, hashlib.sha256(b"3,4").hexdigest())]


def test_subtree_sums_of_a_forest():
    pick = random.Random(2)
    parents = [-1 if v == 0 or pick.random() < 0.05 else pick.randrange(max(0, v - 5), v) for v in range(500)]
    values = [(pick.randrange(9), 1) for _ in parents]
    sums = [list(v) for v in values]
    for v in range(len(parents) - 1, -1, -1):
        if parents[v] >= 0:
            sums[parents[v]] = [a + b for a, b in zip(sums[parents[v]], sums[v])]
    assert prefix_trie.subtree_sums(parents, values) == [tuple(s) for s in sums]


def test_groups_are_never_cut():
    keys = sorted(random.Random(1).choices(range(9), k=200)) + [99] * 50 + [100]
    batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + 7]}) for i in range(0, len(keys), 7)]
    tables = [t["k"].to_pylist() for t in whole_groups(batches, "k", 20)]
    assert sum(tables, []) == keys and len(tables) > 3
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
