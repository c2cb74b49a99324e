"""Reconciling a fresh shipment snapshot with the published table.

Rows compare on the 20 columns other than ``update_time_arr``, NULL equal to
NULL (SQL ``EXCEPT``). The order is: retract stale files, detect changed files,
divert rows with no IMO to the alert table, withhold files that still have
several rows, reject implausible dates, and publish the rest. Each step depends on the
rows of one file alone, so a run brings both tables together by file once, for all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, Params
from tidemark.operators import except_distinct
from tidemark.sources.tables import COMPARED_COLUMNS, SHIPMENT_COLUMNS


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both tables that have a file, marked by how their file differs between the two.

    ``__new`` tells the table of a row. ``__gone`` says that its file has an old row which the
    new table lacks, ``__came`` the reverse, and ``__known`` counts the file's new rows with an
    IMO. All of it follows from the rows of one file, which are few, so either table is gathered
    by file and the two are joined. A table that is dealt out by file already stays where it is.
    """
    def of_file(rows: DataFrame, is_new: bool, name: str) -> DataFrame:
        row = F.struct(F.lit(is_new).alias("__new"), *[c for c in SHIPMENT_COLUMNS if c != "file"])
        return rows.where(F.col("file").isNotNull()).repartition("file").groupBy("file").agg(F.collect_list(row).alias(name))

    def compared(rows: str) -> Column:
        return F.transform(rows, lambda x: F.struct(*[x[c].alias(c) for c in COMPARED_COLUMNS if c != "file"]))

    def lacks(rows: str, others: str) -> Column:
        """Whether some of ``rows`` has no equal among ``others``."""
        missing = F.size(F.array_except(compared(rows), compared(others))) > 0
        return F.col(rows).isNotNull() & (F.col(others).isNull() | missing)

    known = F.size(F.filter("__fresh", lambda x: x["imo"].isNotNull())).cast("bigint")
    return (
        of_file(old, False, "__old").join(of_file(new, True, "__fresh"), "file", "full")
        .select(
            "file", lacks("__old", "__fresh").alias("__gone"), lacks("__fresh", "__old").alias("__came"),
            F.when(F.col("__fresh").isNotNull(), known).otherwise(0).alias("__known"),
            F.inline(F.flatten(F.array_compact(F.array("__old", "__fresh")))),
        )
        .select(*SHIPMENT_COLUMNS, "__new", "__gone", "__came", "__known")
    )


def with_rows_without_file(rows: DataFrame, published: DataFrame) -> DataFrame:
    """``rows`` and the published rows without a file, which no comparison by file covers and no run removes."""
    return rows.unionByName(published.where(F.col("file").isNull()).select(*SHIPMENT_COLUMNS))


def _digest(columns: list[str]) -> Column:
    """128 bits that stand for the values of ``columns``; where NULLs lie counts, as hashes skip them."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))


def changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Retained published rows and changed fresh rows, marked by ``__new``, with ``__known`` as by :func:`compare`.

    A published row is retained only if the fresh table has its equal. So digests of the
    published rows are enough to compare the two by file, and a retained row is its equal
    with its own ``update_time_arr``.
    """
    others = [c for c in SHIPMENT_COLUMNS if c not in ("file", "update_time_arr")]

    def of_file(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        row = F.struct(_digest(others).alias("__row"), *columns, "update_time_arr")
        dealt = rows.where(F.col("file").isNotNull()).select("file", row.alias("__r")).repartition("file")
        return dealt.groupBy("file").agg(F.collect_list("__r").alias(name))

    def digests(rows: str) -> Column:
        return F.coalesce(F.col(rows)["__row"], F.array())

    def as_rows(x: Column, is_new: bool, stamp: Column) -> Column:
        return F.struct(F.lit(is_new).alias("__new"), *[x[c].alias(c) for c in others], stamp.alias("update_time_arr"))

    def equal_of(old: Column) -> Column:
        return F.filter("__fresh", lambda x: x["__row"] == old["__row"])[0]

    both = of_file(published, "__old").join(of_file(fresh, "__fresh", *others), "file", "right")
    gone = F.size(F.array_except(digests("__old"), digests("__fresh"))) > 0
    came = F.size(F.array_except(digests("__fresh"), digests("__old"))) > 0
    known = F.size(F.filter("__fresh", lambda x: x["imo"].isNotNull())).cast("bigint")
    marked = both.withColumn("__gone", gone).withColumn("__changed", gone | came)
    added = F.when(F.col("__changed"), F.transform("__fresh", lambda x: as_rows(x, True, x["update_time_arr"])))
    retained = F.when(~F.col("__gone"), F.transform("__old", lambda x: as_rows(equal_of(x), False, x["update_time_arr"])))
    return marked.select(
        "file", F.when(F.col("__changed"), known).otherwise(0).alias("__known"), F.inline(F.flatten(F.array_compact(F.array(added, retained))))
    ).select(*SHIPMENT_COLUMNS, "__new", "__known")


def retract_stale(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Published rows of files whose every published row is still in the fresh snapshot."""
    kept = compare(published, fresh).where("not __new and not __gone").select(*SHIPMENT_COLUMNS)
    return with_rows_without_file(kept, published)


def changed_rows(fresh: DataFrame, retained: DataFrame) -> DataFrame:
    """All fresh rows of files with any fresh row absent from the retained table."""
    return compare(retained, fresh).where("__new and __came").select(*SHIPMENT_COLUMNS)


def missing_imo_alerts(changed: DataFrame, bills: DataFrame) -> DataFrame:
    """Changed rows with no IMO, with six fields of each raw bill row of the file."""
    raw = bills.select("file", "vessel", "flag", "grade", "port", "update_time")
    return changed.where(F.col("imo").isNull()).select("file").join(raw, "file").select(
        "file", "vessel", "flag", "grade", "port", "update_time"
    )


def with_imo(changed: DataFrame) -> DataFrame:
    """The change set once rows with no IMO have gone to the alert table."""
    return changed.where(F.col("imo").isNotNull())


def _counted(changed: DataFrame) -> DataFrame:
    """The change set with ``__known``, its file's rows with an IMO, unless a comparison has counted them."""
    if "__known" in changed.columns:
        return changed
    return changed.withColumn("__known", F.count_if(F.col("imo").isNotNull()).over(Window.partitionBy("file")))


def reject_ambiguous_keys(changed: DataFrame) -> DataFrame:
    """Rows of the change set (IMO known) whose file still has several rows."""
    return with_imo(_counted(changed)).where(F.col("__known") > 1).select(*SHIPMENT_COLUMNS)


def _horizon(as_of: dt.date, years: int):
    day = F.lit(as_of.isoformat()).cast("date")
    return F.add_months(day, -12 * years), F.add_months(day, 12 * years)


def out_of_range_rows(changed: DataFrame, as_of: dt.date = DEFAULT_AS_OF, p: Params = Params()) -> DataFrame:
    """Rows of the change set (IMO known) dated outside the closed horizon around ``as_of``."""
    lo, hi = _horizon(as_of, p.horizon_years)
    return with_imo(changed).where((F.col("date") < lo) | (F.col("date") > hi)).select(*SHIPMENT_COLUMNS)


def to_publish(compared: DataFrame, as_of: dt.date = DEFAULT_AS_OF, p: Params = Params()) -> DataFrame:
    """Of retained and changed rows, compared with each other, those of the next table.

    That is, changed rows with an IMO, an unambiguous file and a date in the horizon, and
    retained rows of files without a changed row that has an IMO.
    """
    lo, hi = _horizon(as_of, p.horizon_years)
    added = F.col("__new") & F.col("imo").isNotNull() & (F.col("__known") == 1) & F.col("date").between(lo, hi)
    return compared.where(added | (~F.col("__new") & (F.col("__known") == 0))).select(*SHIPMENT_COLUMNS)


def next_snapshot(
    retained: DataFrame, changed: DataFrame, as_of: dt.date = DEFAULT_AS_OF, p: Params = Params()
) -> DataFrame:
    """Retained rows of files outside the change set, plus the publishable changed rows."""
    return with_rows_without_file(to_publish(compare(retained, changed), as_of, p), retained)


def withheld_bills(changed: DataFrame, as_of: dt.date = DEFAULT_AS_OF, p: Params = Params()) -> DataFrame:
    """Every changed row that is not published, with the first reason that applies."""
    lo, hi = _horizon(as_of, p.horizon_years)
    known = F.col("imo").isNotNull()
    reason = (
        F.when(~known, F.lit("no_imo"))
        .when(F.col("__known") > 1, F.lit("ambiguous"))
        .when(F.col("date").isNull(), F.lit("no_date"))
        .when(~F.col("date").between(lo, hi), F.lit("out_of_range"))
    )
    return (
        _counted(changed)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*SHIPMENT_COLUMNS, "reason")
    )


def snapshot_diff(fresh: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct compared rows found in only one of the two tables, with their side."""
    only_fresh = except_distinct(fresh, published, COMPARED_COLUMNS).withColumn("side", F.lit("fresh"))
    only_pub = except_distinct(published, fresh, COMPARED_COLUMNS).withColumn("side", F.lit("published"))
    return only_fresh.unionByName(only_pub)
