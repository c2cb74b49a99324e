"""Suggestions for the dictionaries, against all pairs of text and name; the texts are made up for the test."""

from __future__ import annotations

import os
import re
from collections import Counter

from builders import make_inputs
from tidemark.plans import review
from tidemark.sources.tables import DECLARED, load_inputs


def entry(kind, name, code=None, port=None):
    given = {"kind": kind, "name": name, "code": code, "port_code": port}
    return tuple(given.get(c) for c, _ in DECLARED["lookups"])


def all_pairs(texts, entries):
    """(text, name, code) -> score for the best names of each text of one field."""
    split = lambda t: set(re.findall(r"[^\W_]+", t))
    names = {n for n, _ in entries}
    count = Counter(w for n in names for w in split(n))
    weight = lambda words: sum(1 / count[w] for w in words if count[w])
    found = {}
    for text in texts:
        score = {n: weight(split(text) & split(n)) / (weight(split(text) | split(n)) or 1) for n in names}
        best = max(score.values(), default=0)
        if best >= 0.5 - 1e-9:
            found |= {(text, n, c): score[n] for n, c in entries if score[n] >= best - 1e-9}
    return found


def test_suggestions_by_hand(spark):
    inp = make_inputs(spark, lookups=[
        entry("company_alias", " Acme Oil, Ltd", "ACM"), entry("company_alias", "acme oil, ltd", "AC2"), entry("company_alias", "Borealis Ltd", "BOR"),
        entry("company_alias", "Nameless Ltd", ""), entry("port_alias", "Porto Sol", port=77), entry("port_alias", "Porto Mar"), entry("product_alias", "..", "X"),
    ])
    texts = [("shipper", "LTD OIL-ACME", 3), ("shipper", "LTD", 9), ("consignee", "NAMELESS", 1), ("port", "SOL (PORTO)", 0), ("vessel", "ACME OIL LTD", 5), ("grade", "--", 2)]
    got = review.suggest_aliases(spark.createDataFrame(texts, "field string, text string, files bigint"), inp).collect()
    assert sorted(tuple(r) for r in got) == [
        ("port", "SOL (PORTO)", 0, "PORTO SOL", "77", 1.0),
        ("shipper", "LTD OIL-ACME", 3, "ACME OIL, LTD", "AC2", 1.0), ("shipper", "LTD OIL-ACME", 3, "ACME OIL, LTD", "ACM", 1.0),
    ]


def test_suggestions_equal_all_pairs(spark, data_dir):
    inp = load_inputs(spark, os.path.join(data_dir, "sf0.001"), ["lookups"])
    known = {(r.n, r.parent_code) for r in inp.company_aliases.selectExpr("upper(trim(shipper_consignee)) n", "parent_code").collect() if r.n is not None and r.parent_code}
    words = sorted({w for n, _ in known for w in n.split()})
    texts = {f"{words[i % len(words)]} {words[i * 7 % len(words)]} {words[i * 3 % len(words)]}" for i in range(300)} | {f"{n} INC" for n, _ in known}
    rows = spark.createDataFrame([("consignee", t, 1) for t in texts], "field string, text string, files bigint")
    got = {(r.text, r.name, r.code): r.score for r in review.suggest_aliases(rows, inp).collect()}
    want = all_pairs(texts, known)
    assert want and got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
