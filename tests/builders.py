"""Build small input bundles by hand for edge-case tests."""

from __future__ import annotations

from tidemark.sources.tables import DECLARED, Inputs


def ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in DECLARED[name])


def make_inputs(spark, **tables) -> Inputs:
    """An Inputs bundle; tables not given are empty with their declared schema."""
    frames = {}
    for name in DECLARED:
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, ddl(name))
    return Inputs(**frames)
