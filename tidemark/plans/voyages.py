"""Matching each resolved bill to its ship's departure and next foreign arrival.

* The departure is the latest loading departure of the ship strictly inside
  ``(date - band, date + band)``, the date taken at midnight. It is found with
  a strict backward as-of lookup from ``date + band`` that reaches back to
  ``date - band``, so no bill is ever paired with a ship's history.
* An analyst's manual departure POI and time each win, column by column.
* The arrival is the earliest foreign arrival strictly after that departure
  (forward as-of lookup). Grades starting with the no-lightering prefix only
  discharge at terminals, so they look among terminal arrivals.
* Ties at the chosen instant are kept: every POI at that instant is returned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_RUN_TS, Params
from tidemark.functions import DAY_US, from_micros, micros, midnight
from tidemark.operators import asof_nearest, asof_time
from tidemark.sources.tables import SHIPMENT_COLUMNS

DEPARTURE_MATCH_COLUMNS = ["imo", "file", "grade", "poi_depart", "date_depart"]


def _departure_events(departures: DataFrame) -> DataFrame:
    return departures.select("imo", "poi_depart", "date_depart").withColumn(
        "__dep_us", micros("date_depart")
    )


def last_departure_in_band(
    resolved: DataFrame, departures: DataFrame, p: Params = Params(), days: int | None = None
) -> DataFrame:
    """Per (imo, file, grade), every departure at the latest in-band instant.

    A group with no departure in the open band (or with NULL imo or date)
    gives one row with NULL ``poi_depart`` and ``date_depart``.
    """
    days = p.band_days if days is None else days
    band = days * DAY_US
    probes = (
        resolved.select("imo", "file", "grade", "date")
        .distinct()
        .withColumn("__day_us", micros(midnight("date")))
        .withColumn("__hi", F.col("__day_us") + F.lit(band))
    )
    ev = _departure_events(departures)
    found = asof_time(
        probes, ev, ["imo"], "__hi", "__dep_us", "__prev", inclusive=False, bucket_us=p.bucket_us, carry=["poi_depart", "date_depart"],
        within_us=2 * band,
    )
    in_band = F.when(F.col("__prev") > F.col("__day_us") - F.lit(band), F.struct("__prev", "__prev_rows"))
    best = (
        found.select("imo", "file", "grade", in_band.alias("__found")).repartition("file")  # later steps join by file
        .groupBy("imo", "file", "grade").agg(F.max("__found").alias("__best"))
    )
    return best.select(F.col("imo").cast("int").alias("imo"), "file", "grade", F.inline_outer("__best.__prev_rows"))


def override_departures(resolved: DataFrame, matched: DataFrame, departure_overrides: DataFrame) -> DataFrame:
    """Per resolved bill row, matched departure row of its file and manual entry (or none).

    The manual POI and time each win when non-NULL. Rows with NULL file drop.
    """
    m = matched.select("file", F.col("poi_depart").alias("__poi"), F.col("date_depart").alias("__at"))
    x = departure_overrides.select("file", F.col("poi").alias("__xpoi"), F.col("date_depart").alias("__xat"))
    return (
        resolved.select("imo", "file", "grade")
        .join(m, "file")
        .join(x, "file", "left")
        .select(
            "imo",
            "file",
            "grade",
            F.coalesce("__xpoi", "__poi").alias("poi_depart"),
            F.coalesce("__xat", "__at").alias("date_depart"),
        )
    )


def first_arrival_after(
    departed: DataFrame,
    arrivals: DataFrame,
    terminal_arrivals: DataFrame,
    p: Params = Params(),
    prefix_rule: bool = True,
) -> DataFrame:
    """Earliest foreign arrival strictly after each departure, by grade class.

    One row per distinct (imo, poi_depart, date_depart, file) within each
    grade class; with ``prefix_rule`` off every grade uses ``arrivals``.
    """
    is_pc = (
        F.coalesce(F.col("grade").ilike(p.no_lightering_prefix + "%"), F.lit(False))
        if prefix_rule
        else F.lit(False)
    )
    probes = (
        departed.select("imo", "poi_depart", "date_depart", "file", is_pc.alias("__pc"))
        .distinct()
        .withColumn("__dep_us", micros("date_depart"))
    )
    ev = arrivals.select("imo", micros("date_arrive").alias("__arr_us"), F.lit(False).alias("__pc"))
    if prefix_rule:
        ev = ev.unionByName(
            terminal_arrivals.select("imo", micros("date_arrive").alias("__arr_us"), F.lit(True).alias("__pc"))
        )
    found = asof_time(
        probes, ev, ["imo", "__pc"], "__dep_us", "__arr_us", "__next", forward=True,
        inclusive=False, bucket_us=p.bucket_us,
    )
    return found.select(
        F.col("imo").cast("int").alias("imo"),
        "file",
        "poi_depart",
        "date_depart",
        from_micros("__next").alias("date_arrive"),
    )


def recovered_arrivals(first_arrivals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per file, the foreign arrival rows at its first-arrival instants (all POIs)."""
    instants = (
        first_arrivals.where(F.col("date_arrive").isNotNull())
        .select("file", "imo", "date_arrive")
        .distinct()
    )
    return instants.join(arrivals.select("imo", "poi_arrive", "date_arrive"), ["imo", "date_arrive"]).select(
        "file", "poi_arrive", "date_arrive"
    )


def resolve_arrival(
    resolved: DataFrame, first_arrivals: DataFrame, arrivals: DataFrame, arrival_overrides: DataFrame
) -> DataFrame:
    """Per resolved bill row, its file's manual arrival (or none) and recovered arrival (or none).

    The manual POI and time each win when non-NULL, even with no departure.
    """
    x = arrival_overrides.select("file", F.col("poi").alias("__xpoi"), F.col("date_arrive").alias("__xat"))
    y = recovered_arrivals(first_arrivals, arrivals).select(
        "file", F.col("poi_arrive").alias("__poi"), F.col("date_arrive").alias("__at")
    )
    return (
        resolved.select("imo", "file")
        .join(x, "file", "left")
        .join(y, "file", "left")
        .select(
            "imo",
            "file",
            F.coalesce("__xpoi", "__poi").alias("poi_arrive"),
            F.coalesce("__xat", "__at").alias("date_arrive"),
        )
    )


def assemble_shipments(
    resolved: DataFrame,
    departed: DataFrame,
    arrived: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Distinct resolved bill + departure + arrival rows, stamped with ``run_ts``.

    ``resolved`` has no row twice, as :func:`tidemark.plans.resolve.resolve_bills` gives it.
    Departures and arrivals belong to a bill's (imo, file), and arrivals only count with a
    departure; so a bill with NULL imo has no voyage, even a manual one. The distinct ones of a
    file are gathered first: they are few, and bills then join by file alone, as they are stored.
    The result has every column of all three, so it is distinct without comparing whole rows again.
    """
    def of_file(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        known = rows.where(F.col("file").isNotNull() & F.col("imo").isNotNull())
        return known.groupBy("file").agg(F.collect_set(F.struct(F.col("imo").alias("__imo"), *columns)).alias(name))

    def of_ship(name: str) -> Column:
        return F.filter(name, lambda x: x["__imo"] == F.col("imo"))

    rows = (
        resolved.join(of_file(departed, "__departed", "poi_depart", "date_depart"), "file", "left")
        .join(of_file(arrived, "__arrived", "poi_arrive", "date_arrive"), "file", "left")
        .select(*resolved.columns, "__arrived", F.inline_outer(of_ship("__departed"))).withColumnRenamed("__imo", "__left")
    )
    rows = rows.select(
        *resolved.columns, "poi_depart", "date_depart", F.inline_outer(F.when(F.col("__left").isNotNull(), of_ship("__arrived")))
    )
    stamp = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return rows.select(
        *[c for c in SHIPMENT_COLUMNS if c != "update_time_arr"], stamp.alias("update_time_arr")
    )


def band_width_sensitivity(
    resolved: DataFrame,
    departures: DataFrame,
    widths: Sequence[int] = (1, 2, 3, 4, 5, 7, 10, 14),
    p: Params = Params(),
) -> DataFrame:
    """Files with a departure in the open band, for each band half-width in days.

    A file matches at width w when some departure of one of its ships lies
    strictly within w days of the bill's midnight. The nearest departure on
    either side is found once per bill by as-of lookups; each file then counts
    from its smallest matching width upward.
    """
    spark = resolved.sparkSession
    widths = sorted(set(int(w) for w in widths))
    probes = (
        resolved.where(F.col("file").isNotNull())
        .select("imo", "file", "date")
        .distinct()
        .withColumn("__t", micros(midnight("date")))
    )
    ev = _departure_events(departures)
    both = asof_nearest(probes, ev, ["imo"], "__t", "__dep_us", "__prev", "__next", bucket_us=p.bucket_us)
    gap = F.least(F.col("__t") - F.col("__prev"), F.col("__next") - F.col("__t"))
    per_file = both.groupBy("file").agg(F.min(gap).alias("__gap"))
    first = None
    for w in widths:
        cond = F.col("__gap") < F.lit(w * DAY_US)
        first = F.when(cond, F.lit(w)) if first is None else first.when(cond, F.lit(w))
    counts = per_file.select(first.alias("days")).where(F.col("days").isNotNull()).groupBy("days").count()
    grid = spark.createDataFrame([(w,) for w in widths], "days int")
    running = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(counts, "days", "left").select(
        "days", F.sum(F.coalesce("count", F.lit(0))).over(running).cast("bigint").alias("matched_files")
    )


def override_conflicts(matched: DataFrame, departure_overrides: DataFrame) -> DataFrame:
    """Manual departures that disagree with the tracked in-band match of their file."""
    x = departure_overrides.select(
        "file", F.col("poi").alias("manual_poi"), F.col("date_depart").alias("manual_at")
    )
    m = matched.where(F.col("date_depart").isNotNull()).select(
        "file", F.col("poi_depart").alias("tracked_poi"), F.col("date_depart").alias("tracked_depart")
    )
    j = x.join(m, "file")
    differs = (F.col("manual_poi").isNotNull() & ~F.col("manual_poi").eqNullSafe(F.col("tracked_poi"))) | (
        F.col("manual_at").isNotNull() & ~F.col("manual_at").eqNullSafe(F.col("tracked_depart"))
    )
    return j.where(differs).select(
        "file", "tracked_poi", "tracked_depart", "manual_poi", "manual_at"
    ).distinct()
