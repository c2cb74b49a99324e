"""Relational helpers where SQL semantics differ from the obvious Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, col: str, members: DataFrame, member_col: str, flag: str):
    """Add boolean ``flag``: is ``df[col]`` among ``members[member_col]``?

    NULL when ``df[col]`` is NULL, as SQL ``IN`` over a list without NULLs.
    The member list is de-duplicated first, so the join never multiplies rows.
    """
    m = (
        members.select(F.col(member_col).alias("__m"))
        .where(F.col("__m").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    out = df.join(m, df[col] == m["__m"], "left")
    return out.withColumn(
        flag, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.coalesce("__hit", F.lit(False)))
    ).drop("__m", "__hit")


def except_distinct(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """SQL ``EXCEPT`` on ``cols``: distinct rows of ``a`` absent from ``b``, NULL equal to NULL."""
    return a.select(*cols).subtract(b.select(*cols))


def keep_latest_with_ties(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest value of their key group.

    Rows with NULL keys or a NULL ``order_col`` never qualify; ties are kept.
    """
    w = Window.partitionBy(*keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond & F.col(order_col).isNotNull())
        .withColumn("__max", F.max(order_col).over(w))
        .where(F.col(order_col) == F.col("__max"))
        .drop("__max")
    )
