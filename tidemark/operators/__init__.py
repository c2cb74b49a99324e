"""Generic DataFrame operators the shipping plans are built from."""

from tidemark.operators.relational import (
    except_distinct,
    flag_membership,
    keep_latest_with_ties,
)
from tidemark.operators.temporal import asof_nearest, asof_time, band_join

__all__ = [
    "asof_nearest",
    "asof_time",
    "band_join",
    "except_distinct",
    "flag_membership",
    "keep_latest_with_ties",
]
