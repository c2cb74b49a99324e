"""Reports over the shipment table and the data behind it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import Params
from tidemark.functions import DAY_US, from_micros, micros, midnight
from tidemark.functions.text import norm
from tidemark.operators import asof_time, band_join
from tidemark.sources.tables import COMPARED_COLUMNS, Inputs


def arrival_override_conflicts(first_arrivals: DataFrame, arrivals: DataFrame, arrival_overrides: DataFrame) -> DataFrame:
    """Manual arrivals that disagree with a tracked first foreign arrival of their file."""
    tracked = first_arrivals.select("file", "imo", "date_arrive").join(arrivals, ["imo", "date_arrive"]).select(
        "file", F.col("poi_arrive").alias("tracked_poi"), F.col("date_arrive").alias("tracked_arrive")
    )
    manual = arrival_overrides.select("file", F.col("poi").alias("manual_poi"), F.col("date_arrive").alias("manual_at"))
    differs = (F.col("manual_poi").isNotNull() & ~F.col("manual_poi").eqNullSafe(F.col("tracked_poi"))) | (
        F.col("manual_at").isNotNull() & (F.col("manual_at") != F.col("tracked_arrive"))
    )
    return tracked.join(manual, "file").where(differs).select(
        "file", "tracked_poi", "tracked_arrive", "manual_poi", "manual_at"
    ).distinct()


def stale_published_columns(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per compared column, the stale published rows that differ in it, and that differ in it alone.

    A published row is stale if no fresh row equals it. ``file`` counts stale rows whose
    file has no fresh row; they count for no other column.
    """
    old = published.groupBy(*COMPARED_COLUMNS).agg(F.count("*").alias("copies")).select(
        F.struct(*COMPARED_COLUMNS).alias("old"), "copies"
    )
    new = fresh.select(F.struct(*COMPARED_COLUMNS).alias("new")).distinct()
    same = {c: F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in COMPARED_COLUMNS}
    n_same = sum((s.cast("int") for s in same.values()), F.lit(0))
    others = [c for c in COMPARED_COLUMNS if c != "file"]
    each = old.join(new, same["file"], "left").groupBy("old").agg(
        F.first("copies").alias("copies"),
        F.count("new").alias("n_new"),
        F.max(n_same).alias("most"),
        *[F.max(same[c]).alias(f"same_{c}") for c in others],
        *[F.max((n_same == len(COMPARED_COLUMNS) - 1) & ~same[c]).alias(f"only_{c}") for c in others],
    ).where((F.col("n_new") == 0) | (F.col("most") < len(COMPARED_COLUMNS)))
    gone = F.col("n_new") == 0
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("copies"))), F.lit(0)).cast("bigint")
    row = lambda c, differing, only: F.struct(
        F.lit(c).alias("column_name"), count(differing).alias("differing_rows"), count(only).alias("only_difference_rows")
    )
    rows = [row(c, gone, gone) if c == "file" else row(c, ~gone & ~F.col(f"same_{c}"), ~gone & F.col(f"only_{c}")) for c in COMPARED_COLUMNS]
    return each.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def with_destination(shipments: DataFrame, pois: DataFrame) -> DataFrame:
    """``shipments`` with ``destination``: the tracked arrival's country (``__tracked`` is 1), else the declared one."""
    places = pois.select(F.col("poi").alias("poi_arrive"), F.col("lo_country_code").alias("__country"), F.lit(1).alias("__tracked"))
    return shipments.join(places, "poi_arrive", "left").withColumn(
        "destination", F.when(F.col("__tracked") == 1, F.col("__country")).otherwise(F.col("dis_country_decl"))
    )


def monthly_export_volumes(shipments: DataFrame, pois: DataFrame) -> DataFrame:
    """Shipments and quantities by month, destination country and grade."""
    return (
        with_destination(shipments, pois)
        .groupBy(F.trunc("date", "month").alias("month"), "destination", "grade")
        .agg(
            F.count("*").alias("shipments"),
            F.count("__tracked").alias("tracked_shipments"),
            F.sum("bbls").cast("bigint").alias("bbls"),
            F.sum("weight_mt").cast("decimal(28,6)").alias("weight_mt"),
        )
    )


def cargo_by_departure(departures: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments, barrels and tonnes per distinct departure of a known ship; zeros where no cargo was declared."""
    departure = ["imo", "poi_depart", "date_depart"]
    cargo = shipments.withColumn("imo", F.col("imo").cast("bigint")).groupBy(*departure).agg(
        F.count("*").alias("shipments"), F.sum("bbls").alias("bbls"), F.sum("weight_mt").alias("weight_mt")
    )
    known = departures.select(*departure).where("imo is not null and date_depart is not null").distinct()
    amount = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return known.join(cargo, departure, "left").select(
        *departure, amount("shipments", "bigint"), amount("bbls", "bigint"), amount("weight_mt", "decimal(28,6)")
    )


def destination_mismatches(
    shipments: DataFrame, departures: DataFrame, arrivals: DataFrame, pois: DataFrame, p: Params = Params()
) -> DataFrame:
    """Shipments that arrived in another country than declared.

    ``declared_arrive`` is when the ship reached the declared country later on the same
    voyage, before its next loading departure: a stop on the way. NULL points to a
    diversion or a wrong match.
    """
    places = pois.select(F.col("poi").alias("poi_arrive"), F.col("lo_country_code").alias("arrived_country"))
    rows = (
        shipments.select(F.col("imo").cast("bigint").alias("imo"), "file", "dis_country_decl", "poi_arrive", "date_arrive")
        .join(places, "poi_arrive")
        .where((F.col("dis_country_decl") != "") & (F.col("dis_country_decl") != F.col("arrived_country")))
        .withColumn("__at", micros("date_arrive"))
    )
    reached = arrivals.join(places, "poi_arrive").select(
        "imo", F.col("arrived_country").alias("dis_country_decl"), micros("date_arrive").alias("__t")
    )
    sailed = departures.select("imo", micros("date_depart").alias("__t"))
    later = dict(forward=True, inclusive=False, bucket_us=p.bucket_us)
    rows = asof_time(rows, reached, ["imo", "dis_country_decl"], "__at", "__t", "__reached", **later)
    rows = asof_time(rows, sailed, ["imo"], "__at", "__t", "__sailed", **later)
    same_voyage = F.col("__sailed").isNull() | (F.col("__reached") < F.col("__sailed"))
    return rows.select(
        "file", F.col("imo").cast("int").alias("imo"), "dis_country_decl", "arrived_country", "poi_arrive", "date_arrive",
        F.when(same_voyage, from_micros("__reached")).alias("declared_arrive"),
    )


def ship_skew_report(inp: Inputs, bill_ships: DataFrame) -> DataFrame:
    """Calls, busiest day, bills and encounters per IMO number; unidentified ships share the NULL row.

    ``bill_ships`` gives (file, imo). A tracking id counts for every IMO number it is listed with.
    """
    ships = inp.vessels.groupBy("vessel").agg(F.array_distinct(F.collect_list(F.struct("imo"))).alias("ships"))
    unknown = F.array(F.struct(F.lit(None).cast("bigint").alias("imo")))
    calls = (
        inp.port_calls.join(ships, "vessel", "left")
        .select(F.to_date("date_arrive").alias("day"), F.inline(F.coalesce("ships", unknown)))
        .groupBy("imo", "day").count()
        .groupBy("imo").agg(F.sum("count").alias("calls"), F.max("count").alias("busiest_day_calls"))
    )
    side = lambda n: ships.select(F.col("vessel").alias(f"vessel{n}"), F.col("ships").alias(f"ships{n}"))
    named = lambda n: F.when(F.col(f"vessel{n}").isNull(), F.slice(unknown, 1, 0)).otherwise(F.coalesce(f"ships{n}", unknown))
    encounters = (
        inp.encounters.join(side(1), "vessel1", "left").join(side(2), "vessel2", "left")
        .select(F.inline(F.array_distinct(F.concat(named(1), named(2)))))
        .groupBy("imo").agg(F.count("*").alias("encounters"))
    )
    bills = (
        bill_ships.where(F.col("file").isNotNull()).select(F.col("imo").cast("bigint").alias("imo"), "file").distinct()
        .groupBy("imo").agg(F.count("*").alias("bills"))
    )
    counts = ["calls", "busiest_day_calls", "bills", "encounters"]
    rows = calls.unionByName(encounters, allowMissingColumns=True).unionByName(bills, allowMissingColumns=True)
    return rows.groupBy("imo").agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def corrected_voyages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files of ``before`` that ``after`` lacks or holds with another departure or arrival."""
    voyage = ["poi_depart", "date_depart", "poi_arrive", "date_arrive"]
    old = before.select("file", "imo", *[F.col(c).alias(f"old_{c}") for c in voyage])
    new = after.select("file", F.lit(False).alias("withdrawn"), *[F.col(c).alias(f"new_{c}") for c in voyage])
    same = F.lit(True)
    for c in voyage:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return (
        old.join(new, "file", "left").withColumn("withdrawn", F.coalesce("withdrawn", F.lit(True))).where(F.col("withdrawn") | ~same)
        .select("file", "imo", *[f"old_{c}" for c in voyage], *[f"new_{c}" for c in voyage], "withdrawn")
    )


def cargo_at_sea(shipments: DataFrame, pois: DataFrame, last_day: dt.date) -> DataFrame:
    """Shipments and quantities under way at midnight of each day up to ``last_day``, by destination and grade.

    A shipment is under way from the first midnight at or after its departure to the last
    one before its arrival. It counts on the first and is taken off on the day after the
    last, and running sums over the days of a destination and grade give the rest, so no
    shipment is repeated for every day at sea. Unknown quantities count as zero.
    """
    day = lambda c: F.date_add(F.to_date(c), F.when(F.col(c) == F.to_timestamp_ntz(F.to_date(c).cast("string")), 0).otherwise(1))
    end = F.date_add(F.lit(last_day), 1)
    spans = (
        with_destination(shipments, pois).where("date_depart is not null")
        .withColumn("__from", day("date_depart")).withColumn("__to", F.least(F.coalesce(day("date_arrive"), end), end)).where("__from < __to")
    )
    amounts = {"shipments": F.lit(1), "bbls": F.coalesce("bbls", F.lit(0)), "weight_mt": F.coalesce("weight_mt", F.lit(0))}
    group = ["destination", "grade"]
    changes = spans.select(*group, *[v.alias(c) for c, v in amounts.items()], F.inline(F.array(
        F.struct(F.col("__from").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("__to").alias("day"), F.lit(-1).alias("sign"))
    ))).groupBy(*group, "day").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in amounts])
    so_far = Window.partitionBy(*group).orderBy("day")
    steps = changes.select(*group, "day", *[F.sum(c).over(so_far).alias(c) for c in amounts], F.lead("day").over(so_far).alias("__next"))
    return steps.where("shipments > 0").withColumn("day", F.explode(F.sequence("day", F.date_sub("__next", 1)))).select(
        "day", *group, F.col("shipments").cast("bigint"), F.col("bbls").cast("bigint"), F.col("weight_mt").cast("decimal(28,6)")
    )


def estimate_undeclared_cargo(departures: DataFrame, shipments: DataFrame) -> DataFrame:
    """Tonnes loaded at departures without declared cargo, from the rise in draught.

    A ship's tonnes per metre come from its departures with declared cargo (``basis`` is
    ``ship``); a ship without any takes those of all ships together (``fleet``).
    """
    departure = ["imo", "poi_depart", "date_depart"]
    rises = departures.groupBy(*departure).agg(F.max(F.col("draught_depart") - F.col("draught_arrive")).cast("decimal(18,6)").alias("draught_rise"))
    rows = cargo_by_departure(departures, shipments).join(rises, departure).where("draught_rise > 0")
    per_ship = rows.where("weight_mt > 0").groupBy("imo").agg(F.sum("weight_mt").alias("__mt"), F.sum("draught_rise").alias("__rise"))
    quotient = lambda mt, rise: mt.cast("double") / rise.cast("double")
    fleet = per_ship.agg(quotient(F.sum("__mt"), F.sum("__rise"))).scalar()
    known = per_ship.select("imo", quotient(F.col("__mt"), F.col("__rise")).alias("__own"))
    return rows.where("shipments = 0").join(known, "imo", "left").withColumn("tonnes_per_metre", F.coalesce(F.col("__own"), fleet)).select(
        *departure, "draught_rise", "tonnes_per_metre", (F.col("draught_rise").cast("double") * F.col("tonnes_per_metre")).alias("estimated_mt"),
        F.when(F.col("__own").isNull(), "fleet").otherwise("ship").alias("basis"),
    )


def split_cargo_by_discharge(
    shipments: DataFrame, clean_calls: DataFrame, vessels: DataFrame, departures: DataFrame, arrivals: DataFrame, terminal_arrivals: DataFrame,
    p: Params = Params(),
) -> DataFrame:
    """Each shipment's cargo shared out over the foreign ports where its ship discharged on the voyage.

    A voyage's calls have the same latest loading departure before them as the shipment's
    arrival has, so one as-of lookup for each side turns "until the ship next loads" into
    an equal key. Each port's share is its fall in draught over the sum of all falls. A
    shipment without such a call stays whole at its own arrival.
    """
    leaving = departures.select("imo", micros("date_depart").alias("__left")).distinct()
    fall = F.col("draught_arrive") - F.col("draught_depart")
    falls = (
        clean_calls.where(fall > 0).join(vessels.select("vessel", "imo"), "vessel")
        .groupBy("imo", F.col("poi").alias("poi_arrive"), "date_arrive").agg(F.max(fall).cast("decimal(18,6)").alias("draught_drop"))
    )
    classes = arrivals.withColumn("__pc", F.lit(False)).unionByName(terminal_arrivals.withColumn("__pc", F.lit(True))).distinct()
    discharges = classes.join(falls, ["imo", "poi_arrive", "date_arrive"]).withColumn("__at", micros("date_arrive"))
    own = shipments.select("file", "imo", "grade", "poi_arrive", "date_arrive", "bbls", "weight_mt").withColumn("__first", micros("date_arrive"))
    own = own.withColumn("imo", F.col("imo").cast("bigint")).withColumn("__pc", F.coalesce(F.col("grade").ilike(f"{p.no_lightering_prefix}%"), F.lit(False)))

    def on_leg(rows: DataFrame, at: str) -> DataFrame:
        """``rows`` with the ship's latest loading departure at or before ``at``; -1 stands for none."""
        return asof_time(rows, leaving, ["imo"], at, "__left", "__leg", bucket_us=p.bucket_us).withColumn("__leg", F.coalesce("__leg", F.lit(-1)))

    calls = on_leg(discharges, "__at").select(
        F.struct("poi_arrive", "date_arrive", "draught_drop").alias("__call"), "__at", "imo", "__pc", "__leg"
    )
    leg = ["imo", "__pc", "__leg"]
    own = on_leg(own, "__first")
    parts = own.join(calls, leg).where("__at >= __first")
    total = F.sum("__call.draught_drop").over(Window.partitionBy("file"))
    shared = parts.withColumn("share", F.col("__call.draught_drop").cast("double") / total.cast("double")).select(
        "file", "imo", "grade", "__call.*", "share", "bbls", "weight_mt"
    )
    whole = own.join(parts.select("file").distinct(), "file", "left_anti").select(
        "file", "imo", "grade", "poi_arrive", "date_arrive", F.lit(None).cast("decimal(18,6)").alias("draught_drop"), F.lit(1.0).alias("share"), "bbls", "weight_mt"
    )
    return shared.unionByName(whole).select(
        "file", F.col("imo").cast("int").alias("imo"), "grade", "poi_arrive", "date_arrive", "draught_drop", "share",
        *[(F.col(c).cast("double") * F.col("share")).alias(c) for c in ("bbls", "weight_mt")],
    )


def identify_ships_by_departure(
    bills: DataFrame, resolved: DataFrame, filings: DataFrame, port_aliases: DataFrame, departures: DataFrame, days: int = 4, max_edits: int = 2,
    p: Params = Params(),
) -> DataFrame:
    """Ships that bills without a known one may mean: those that left the declared port around the bill's date under a similar name.

    ``resolved`` has every bill's ``file``, ``vessel`` and ``imo``. Names are compared once
    for each distinct name, port and day, as soon as a departure in those days is found: a busy
    port pairs a name with very many ships, and only similar ones go on. The ships with the
    fewest edits stay, ties included.
    """
    bill = ["file", "vessel", "date"]
    unknown = resolved.groupBy("file", "vessel").agg(F.count("imo").alias("__n")).where("__n = 0").select("file", "vessel")
    ports = port_aliases.select(norm("name").alias("__port"), F.col("code").alias("port_code")).dropna().distinct()
    lost = (
        bills.select(*bill, norm("port").alias("__port")).dropna().distinct().join(unknown, ["file", "vessel"]).join(ports, "__port")
        .select(*bill, "port_code", norm("vessel").alias("__name")).distinct()
    )
    day = micros(midnight("date"))
    asked = lost.select("__name", "port_code", "date").distinct().withColumn("__lo", day - days * DAY_US + 1).withColumn("__hi", day + days * DAY_US - 1)
    names = filings.select("imo", norm("vessel_name").alias("__filed")).dropna().distinct()
    left = departures.select("imo", "port_code", micros("date_depart").alias("__at")).dropna().distinct().join(names, "imo")
    alike = (
        band_join(asked, left, ["port_code"], "__lo", "__hi", "__at", bucket_us=p.bucket_us)
        .withColumn("edits", F.levenshtein("__name", "__filed", max_edits)).where("edits >= 0")
    )
    fewest = Window.partitionBy(*bill)
    return (
        lost.join(alike.groupBy("__name", "port_code", "date", "imo").agg(F.min("edits").alias("edits")), ["__name", "port_code", "date"])
        .groupBy(*bill, "imo").agg(F.min("edits").alias("edits"))
        .withColumn("__least", F.min("edits").over(fewest)).where("edits = __least").select(*bill, "imo", "edits")
    )
