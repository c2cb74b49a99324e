"""The corpus pipeline and the domains of its mixture, on texts, labels and insults made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tidemark.llm import mixing

ENDINGS = {"curated": ("ara", "elo", "ino"), "rough": ("zk", "xq", "wv")}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, overlap string, n_tokens string"


def text(seed: int, n: int, domain: str = "curated") -> str:
    r = random.Random(seed)
    return " ".join(r.choice("bcdfglmnprst") + r.choice("aeiou") + r.choice("bdglmnrst") + r.choice(ENDINGS[domain]) for _ in range(n))


def test_domains_of_held_out_texts(spark):
    kinds = ["curated", "rough"]
    docs = spark.createDataFrame([(i, text(i, 40, kinds[i % 2])) for i in range(400)] + [(400, None), (401, ""), (0, text(0, 40))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, kinds[i % 2]) for i in range(200)] + [(1, None), (None, "rough"), (3, "unheard of")], "id long, domain string")
    got = mixing.with_domains(docs, labels, kinds).collect()
    assert len(got) == 403 and all(sum(r.domains) == pytest.approx(1) for r in got)
    assert all((r.domains[r.doc_id % 2] > 0.5) and r.n_tokens == 40 for r in got if r.doc_id < 400)
    empty = [r for r in got if r.doc_id >= 400]
    assert [r.n_tokens for r in empty] == [0, 0] and empty[0].domains == empty[1].domains
    mixed = mixing.mix_to_targets(docs, labels, {"curated": 0.8, "rough": 0.2}).collect()
    share = sum(r.rate * r.n_tokens * r.domains[0] for r in mixed) / sum(r.n_tokens for r in mixed)
    assert share == pytest.approx(0.8, abs=1e-3) and min(r.rate for r in mixed) >= 0
    assert mixing.mix_to_targets(docs.limit(0), labels.limit(0), {"curated": 0.8, "rough": 0.2}).count() == 0


def test_every_stage_takes_effect(spark, tmp_path):
    passage, insults = text(9000, 14), ["grobwort", "fieswort"]
    base = text(9001, 100)
    rows = [(i, f"{text(i, 60, ['curated', 'rough'][i // 2 % 2])} {' '.join(insults) if i % 2 else ''}") for i in range(600)]
    odd = [
        (1000, base), (1001, base), (1002, base + " and more"), (1003, f"{text(9002, 30)} {passage} {text(9003, 30)}"),
        (1004, f"{text(9004, 40)} jo.doe@mail.example.org"), (1005, None), (1006, ""), (None, text(9005, 50)), (None, text(9005, 50)), (1004, f"{text(9004, 40)} jo.doe@mail.example.org"),
    ]
    docs = spark.createDataFrame([(i, t, None, "web", None, "mine", "also mine") for i, t in rows + odd], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i // 2 % 2, i % 2) for i in range(400)] + [(None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in got]
    clean = {i for i in range(0, 600, 2)}
    assert clean <= set(ids) and sum(i in ids for i in range(1, 600, 2)) < 15
    assert sorted(i for i in ids if i is not None and i >= 1000) == [1000, 1004, 1005, 1006] and ids.count(None) == 1
    hidden = next(r.text for r in got if r.doc_id == 1004)
    assert hidden.startswith(text(9004, 40)) and hidden.endswith("@mail.example.org") and "jo.doe" not in hidden
    assert {r.overlap for r in got} == {"mine"} and all(r.rate >= 0 for r in got)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_of_no_documents(spark, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = spark.createDataFrame([], SCHEMA)
    out = stage(spark, none, str(tmp_path))
    assert out.count() == 0 and set(none.columns) <= set(out.columns)
