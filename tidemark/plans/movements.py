"""Cleaning vessel movements and deriving departures and arrivals.

Port calls arrive from ship tracking with two known faults: offshore
lightering-zone calls that are only ships passing by, and LPG carriers
recorded at terminals that cannot handle LPG. The cleaned calls feed every
later matching step, so a run computes them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import Params
from tidemark.functions import DAY_US, HOUR_US, micros
from tidemark.operators import asof_time, band_join, flag_membership
from tidemark.sources.tables import Inputs

CALL_COLUMNS = ["vessel", "poi", "date_arrive", "date_depart", "draught_arrive", "draught_depart"]


def _members(vessels: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Distinct tracking ids whose IMO has at least one of the given registry rows."""
    imos = registry_rows.select("imo").where(F.col("imo").isNotNull()).distinct()
    return vessels.join(imos, "imo", "left_semi").select("vessel").distinct()


def lpg_vessels(vessels: DataFrame, tankers: DataFrame, p: Params = Params()) -> DataFrame:
    """Tracking ids of LPG ships: registry type contains the LPG pattern, any case."""
    return _members(vessels, tankers.where(F.col("type").ilike(p.lpg_pattern)))


def active_seagoing_vessels(vessels: DataFrame, tankers: DataFrame, p: Params = Params()) -> DataFrame:
    """Tracking ids of ships in service (or of unknown status) that are not inland tankers."""
    rows = tankers.where(
        ((F.col("status") == p.active_status) | F.col("status").isNull())
        & F.col("type").isNotNull()
        & (F.col("type") != p.inland_type)
    )
    return _members(vessels, rows)


def drop_mixed_class_encounters(encounters: DataFrame, lpg: DataFrame) -> DataFrame:
    """Drop encounters where exactly one ship is LPG; NULL partners are kept."""
    flagged = flag_membership(encounters, "vessel1", lpg, "vessel", "__l1")
    flagged = flag_membership(flagged, "vessel2", lpg, "vessel", "__l2")
    mixed = F.coalesce(F.col("__l1") != F.col("__l2"), F.lit(False))
    return flagged.where(~mixed).drop("__l1", "__l2")


def zone_pois(pois: DataFrame, p: Params = Params()) -> DataFrame:
    """The offshore zones whose calls need a corroborating encounter."""
    return (
        pois.where((F.col("type") == p.zone_type) & F.col("poi").isin(*p.zone_pois))
        .select("poi")
        .distinct()
    )


def corroborate_zone_calls(
    calls: DataFrame,
    encounters: DataFrame,
    pois: DataFrame,
    partners: DataFrame,
    p: Params = Params(),
) -> DataFrame:
    """Keep a zone call only if an encounter with an active partner confirms it.

    ``encounters`` are the kept encounters; ``partners`` the tracking ids that
    may be ``vessel2``. An encounter confirms a call when its ``vessel1`` is
    the call's ship and it starts within the call's stay padded by the slack
    on both sides (closed). Calls at other non-NULL POIs pass. The result is
    de-duplicated.

    The existence test is an as-of lookup: the first qualifying encounter at
    or after ``arrive - slack`` must start no later than ``depart + slack``.
    """
    slack = p.zone_slack_hours * HOUR_US
    zones = zone_pois(pois, p).withColumn("__zone", F.lit(True))
    calls = calls.select(*CALL_COLUMNS).where(F.col("poi").isNotNull())
    tagged = calls.join(zones, "poi", "left").select(*CALL_COLUMNS, "__zone")
    others = tagged.where(F.col("__zone").isNull()).select(*CALL_COLUMNS)

    confirming = encounters.join(
        partners.select(F.col("vessel").alias("vessel2")).distinct(), "vessel2", "left_semi"
    ).select(F.col("vessel1").alias("vessel"), micros("date_start").alias("__start_us"))
    zone_calls = (
        tagged.where(F.col("__zone"))
        .select(*CALL_COLUMNS)
        .withColumn("__lo", micros("date_arrive") - F.lit(slack))
        .withColumn("__hi", micros("date_depart") + F.lit(slack))
    )
    found = asof_time(
        zone_calls, confirming, ["vessel"], "__lo", "__start_us", "__next", forward=True,
        bucket_us=p.bucket_us,
    )
    confirmed = found.where(F.col("__next") <= F.col("__hi")).select(*CALL_COLUMNS)
    return others.unionByName(confirmed).distinct()


def drop_incompatible_calls(
    calls: DataFrame, lpg: DataFrame, poi_commodities: DataFrame, p: Params = Params()
) -> DataFrame:
    """Drop calls by LPG ships at POIs the directory does not list for LPG.

    SQL ``NOT IN`` semantics: if a directory row for the LPG commodity has a
    NULL poi, nothing is removed; a call with NULL poi is kept.
    """
    lpg_dir = poi_commodities.where(F.col("cmdty") == p.lpg_cmdty)
    # a NULL poi in the LPG directory makes NOT IN unknown for every call
    unknown = lpg_dir.agg(F.count_if(F.col("poi").isNull()) > 0).scalar()
    flagged = flag_membership(calls, "vessel", lpg, "vessel", "__lpg")
    flagged = flag_membership(flagged, "poi", lpg_dir, "poi", "__handles")
    drop = F.coalesce(F.col("__lpg"), F.lit(False)) & F.coalesce(~F.col("__handles"), F.lit(False))
    return flagged.where(~drop | unknown).drop("__lpg", "__handles")


def clean_port_calls(inp: Inputs, p: Params = Params()) -> DataFrame:
    """Port calls with unconfirmed zone calls and incompatible LPG calls removed."""
    lpg = lpg_vessels(inp.vessels, inp.tankers, p)
    partners = active_seagoing_vessels(inp.vessels, inp.tankers, p)
    kept = drop_mixed_class_encounters(inp.encounters, lpg)
    calls = corroborate_zone_calls(inp.port_calls, kept, inp.pois, partners, p)
    return drop_incompatible_calls(calls, lpg, inp.poi_commodities, p)


def _located(calls: DataFrame, inp: Inputs) -> DataFrame:
    """Calls with the ship's IMO, the POI and its port (inner joins)."""
    pois = inp.pois.select(
        "poi",
        F.col("port").alias("__port"),
        F.col("type").alias("__poi_type"),
        F.col("cmdty").alias("__poi_cmdty"),
        "lo_city_code",
        "lo_country_code",
    )
    ports = inp.ports.select(
        F.col("code").alias("__port"), F.col("name").alias("port_name"), F.col("country").alias("__country")
    )
    return (
        calls.join(inp.vessels.select("vessel", "imo"), "vessel")
        .join(pois, "poi")
        .join(ports, "__port")
    )


def loading_departures(clean_calls: DataFrame, inp: Inputs, p: Params = Params(), strict=None) -> DataFrame:
    """Departures from US cargo terminals where the draught did not fall.

    ``strict`` (default ``p.strict_loading``) requires a strict rise instead.
    """
    strict = p.strict_loading if strict is None else strict
    rose = (
        F.col("draught_depart") > F.col("draught_arrive")
        if strict
        else F.col("draught_depart") >= F.col("draught_arrive")
    )
    return (
        _located(clean_calls, inp)
        .where(
            (F.col("__poi_cmdty") != "")
            & (F.col("__poi_type") != p.zone_type)
            & (F.col("__country") == p.home_country)
            & rose
        )
        .select(
            "imo",
            F.col("poi").alias("poi_depart"),
            F.col("__port").alias("port_code"),
            "port_name",
            "date_depart",
            "lo_city_code",
            "lo_country_code",
            "draught_arrive",
            "draught_depart",
        )
    )


def foreign_arrivals(
    clean_calls: DataFrame, inp: Inputs, p: Params = Params(), terminals_only: bool = False
) -> DataFrame:
    """Arrivals at non-US POIs listed in the terminal directory (any commodity).

    ``terminals_only`` also excludes lightering zones and POIs of unknown type.
    """
    listed = inp.poi_commodities.select("poi").where(F.col("poi").isNotNull()).distinct()
    rows = _located(clean_calls, inp).where(F.col("__country") != p.home_country)
    if terminals_only:
        rows = rows.where(F.col("__poi_type") != p.zone_type)
    return rows.join(listed, "poi", "left_semi").select(
        "imo", F.col("poi").alias("poi_arrive"), "date_arrive"
    )


def voyage_legs(departures: DataFrame, arrivals: DataFrame, p: Params = Params()) -> DataFrame:
    """Each distinct US loading departure with the ship's next foreign arrival.

    One row per arrival POI at the earliest arrival instant strictly after the
    departure; a departure with no later arrival gets NULLs.
    """
    legs = (
        departures.select("imo", "poi_depart", "date_depart")
        .where(F.col("imo").isNotNull() & F.col("date_depart").isNotNull())
        .distinct()
        .withColumn("__dep_us", micros("date_depart"))
    )
    arr = arrivals.select("imo", "poi_arrive", "date_arrive").withColumn("__arr_us", micros("date_arrive"))
    nxt = asof_time(
        legs, arr, ["imo"], "__dep_us", "__arr_us", "__next", forward=True, inclusive=False,
        bucket_us=p.bucket_us, carry=["poi_arrive", "date_arrive"],
    )
    return nxt.select("imo", "poi_depart", "date_depart", F.inline_outer("__next_rows")).distinct()


def zone_call_encounters(calls: DataFrame, encounters: DataFrame, pois: DataFrame, p: Params = Params()):
    """Pairs of lightering-zone calls and encounters of the same ship in the padded stay.

    Every call at a POI typed as a lightering zone, paired with every encounter
    whose ``vessel1`` is the call's ship and which starts within
    ``[arrive - slack, depart + slack]``. Repeated rows repeat. The range is
    joined through time buckets, so only encounters of overlapping days meet.
    """
    slack = p.zone_slack_hours * HOUR_US
    zones = pois.where(F.col("type") == p.zone_type).select("poi").distinct()
    zc = (
        calls.join(zones, "poi", "left_semi")
        .select("vessel", "poi", "date_arrive", "date_depart")
        .withColumn("__lo", micros("date_arrive") - F.lit(slack))
        .withColumn("__hi", micros("date_depart") + F.lit(slack))
    )
    enc = encounters.select(
        F.col("vessel1").alias("vessel"), "vessel2", "date_start", micros("date_start").alias("__s")
    )
    pairs = band_join(zc, enc, ["vessel"], "__lo", "__hi", "__s", bucket_us=p.bucket_us)
    return pairs.select("vessel", "poi", "date_arrive", "date_depart", "vessel2", "date_start")


def unloading_encounters(calls: DataFrame, encounters: DataFrame, pois: DataFrame, p: Params = Params()) -> DataFrame:
    """Distinct encounters in which ``vessel1`` gave cargo away at a lightering zone.

    That is, the encounter starts within the padded stay of one of its zone calls in
    which the draught fell. Stays are dealt out to the days they touch. Within a ship's
    day one sorted pass carries the latest end of the stays begun so far, so no stay is
    paired with an encounter, however busy the ship.
    """
    slack = p.zone_slack_hours * HOUR_US
    day = lambda us: F.floor(us / F.lit(DAY_US)).cast("bigint")
    zones = pois.where(F.col("type") == p.zone_type).select("poi").distinct()
    stays = (
        calls.where(F.col("draught_depart") < F.col("draught_arrive"))
        .join(zones, "poi", "left_semi")
        .select(
            F.col("vessel").alias("vessel1"),
            (micros("date_arrive") - F.lit(slack)).alias("__at"),
            (micros("date_depart") + F.lit(slack)).alias("__end"),
        )
        .where(F.col("__at") <= F.col("__end")).distinct()
        .withColumn("__day", F.explode(F.sequence(day(F.col("__at")), day(F.col("__end")))))
    )
    met = (
        encounters.where(F.col("vessel2").isNotNull()).select("vessel1", "vessel2", "date_start").distinct()
        .withColumn("__at", micros("date_start"))
        .withColumn("__day", day(F.col("__at")))
    )
    begun = Window.partitionBy("vessel1", "__day").orderBy("__at").rangeBetween(Window.unboundedPreceding, 0)
    return (
        met.unionByName(stays, allowMissingColumns=True)
        .withColumn("__latest", F.max("__end").over(begun))
        .where(F.col("date_start").isNotNull() & (F.col("__latest") >= F.col("__at")))
        .select("vessel1", "vessel2", "date_start")
    )


def follow_lightered_cargo(
    transfers: DataFrame, vessels: DataFrame, departures: DataFrame, arrivals: DataFrame, p: Params = Params()
) -> DataFrame:
    """Where cargo handed over at sea was loaded, and where the receiving ship took it.

    ``transfers`` are encounters whose ``vessel1`` gave cargo to ``vessel2``. The giving
    ship's latest loading departure before the encounter and the receiving ship's next
    foreign arrival after it are NULL if there is none; POIs tied at that instant give
    one row each. Ships without an IMO, or with the same one, are left out.
    """
    ships = vessels.where(F.col("imo").isNotNull()).select("vessel", "imo").distinct()
    side = lambda n, name: ships.select(F.col("vessel").alias(f"vessel{n}"), F.col("imo").alias(name))
    met = (
        transfers.join(side(1, "imo_from"), "vessel1").join(side(2, "imo_to"), "vessel2")
        .where(F.col("imo_from") != F.col("imo_to"))
        .select("imo_from", "imo_to", "date_start").distinct()
        .withColumn("__met", micros("date_start"))
    )
    left = departures.select(F.col("imo").alias("imo_from"), "poi_depart", "date_depart", micros("date_depart").alias("__left")).distinct()
    came = arrivals.select(F.col("imo").alias("imo_to"), "poi_arrive", "date_arrive", micros("date_arrive").alias("__came")).distinct()
    rows = asof_time(met, left, ["imo_from"], "__met", "__left", "__left", inclusive=False, bucket_us=p.bucket_us)
    rows = asof_time(rows, came, ["imo_to"], "__met", "__came", "__came", forward=True, inclusive=False, bucket_us=p.bucket_us)
    return rows.join(left, ["imo_from", "__left"], "left").join(came, ["imo_to", "__came"], "left").select(
        "imo_from", "poi_depart", "date_depart", "date_start", "imo_to", "poi_arrive", "date_arrive"
    )
