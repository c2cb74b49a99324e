"""Edge cases of the matching rules, on small hand-built inputs.

All ship, port, bill and correction rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import make_inputs
from tidemark.config import Params
from tidemark.functions import days_rounded
from tidemark.plans import movements, reconcile, refresh, resolve, voyages

T = dt.datetime
DAY = dt.timedelta(days=1)


def test_time_diff_rounds_to_4_places_half_away_from_zero(spark):
    base = T(2024, 3, 10)
    rows = [(base + 14 * DAY + dt.timedelta(seconds=4),), (base + 14 * DAY + dt.timedelta(seconds=5),),
            (base - 14 * DAY - dt.timedelta(seconds=5),)]
    df = spark.createDataFrame(rows, "d timestamp_ntz").withColumn("b", F.lit(dt.date(2024, 3, 10)))
    got = [r.x for r in df.select(days_rounded("b", "d").alias("x")).collect()]
    assert got == [D("14.0000"), D("14.0001"), D("-14.0001")]


def test_impute_quantities_examples(spark):
    # (declared barrels, declared tonnes, factor) -> (barrels, tonnes)
    rows = [("a", None, D("1"), D("2.5")), ("b", D("15"), None, D("7.5")), ("c", D("10"), None, D("0")),
            ("d", None, D("5"), None)]
    df = spark.createDataFrame(rows, "file string, bbls decimal(18,6), weight_mt decimal(18,6), __factor decimal(18,6)")
    got = {r.file: (r.bbls, r.weight_mt) for r in resolve.impute(df).collect()}
    assert got == {"a": (3, D("1.000000")), "b": (15, D("2.000000")), "c": (10, D("0E-6")), "d": (0, D("5.000000"))}


def test_mixed_class_encounters(spark):
    inp = make_inputs(
        spark,
        vessels=[(1, 101), (2, 102), (3, 103), (4, 104)],
        tankers=[(101, "LPG Tanker", "In Service"), (102, "lpg carrier", None), (103, "Crude Tanker", None),
                 (104, "Crude Tanker", None)],
        encounters=[(1, 2, T(2024, 1, 1)), (3, 4, T(2024, 1, 1)), (1, None, T(2024, 1, 1)),
                    (1, 3, T(2024, 1, 1)), (3, 1, T(2024, 1, 1))],
    )
    lpg = movements.lpg_vessels(inp.vessels, inp.tankers)
    kept = {(r.vessel1, r.vessel2) for r in movements.drop_mixed_class_encounters(inp.encounters, lpg).collect()}
    assert kept == {(1, 2), (3, 4), (1, None)}


def test_zone_call_needs_encounter_in_padded_stay(spark):
    zone = 104142
    call = (7, zone, T(2024, 1, 1, 10), T(2024, 1, 1, 12), D(1), D(1))
    base = dict(
        vessels=[(7, 107), (8, 108), (9, 109)],
        tankers=[(107, "Crude Tanker", "In Service"), (108, "Crude Tanker", None), (109, None, None)],
        pois=[(zone, 1, "Lightering Zone", "X", "C1", "US")],
        port_calls=[call, call],
    )

    def survivors(encounters):
        inp = make_inputs(spark, encounters=encounters, **base)
        return movements.clean_port_calls(inp).count()

    assert survivors([(7, 8, T(2024, 1, 1, 9))]) == 1
    assert survivors([(7, 8, T(2024, 1, 1, 13)), (7, 8, T(2024, 1, 1, 9))]) == 1
    assert survivors([(7, 8, T(2024, 1, 1, 8, 59, 59))]) == 0
    assert survivors([(7, 9, T(2024, 1, 1, 11))]) == 0  # partner of unknown type
    assert survivors([(8, 7, T(2024, 1, 1, 11))]) == 0  # the ship only as vessel2


def _voyage_inputs(spark, departures, arrivals, grade="Grade A", dep_fix=None):
    us, foreign = 1000, 2000
    pois = [(104100, us, "Terminal", "X", "C1", "US"), (104200, foreign, "Terminal", "X", "C9", "XX"),
            (104201, foreign, "Lightering Zone", "X", "C9", "XX")]
    calls = [(5, 104100, d - dt.timedelta(hours=6), d, D(8), D(9)) for d in departures]
    calls += [(5, poi, a, a + DAY, D(9), D(8)) for poi, a in arrivals]
    return make_inputs(
        spark,
        bills=[("F1", dt.date(2024, 3, 10), "SHIP ONE", "XX", grade, None, None, None, None, None,
                D(100), None, T(2024, 3, 1))],
        filings=[("SHIP ONE", 9000001, "111", dt.date(2024, 1, 1))],
        vessels=[(5, 9000001)],
        tankers=[(9000001, "Crude Tanker", "In Service")],
        ports=[(us, "HOME", "UNITED STATES", "TX"), (foreign, "AWAY", "ELSEWHERE", None)],
        pois=pois,
        poi_commodities=[(104200, "D", "U"), (104201, "D", "U")],
        lookups=[("product_alias", "GRADE A", "DSL", None, None, None, None, None, None, None),
                 ("product_alias", "PC GRADE", "PC01", None, None, None, None, None, None, None),
                 ("product", None, "DSL", None, None, None, D("7.5"), None, "R0", None)],
        port_calls=calls,
        corrections=dep_fix or [],
    )


def test_latest_departure_strictly_inside_band(spark):
    deps = [T(2024, 3, 6), T(2024, 3, 10, 1), T(2024, 3, 13, 23), T(2024, 3, 14)]
    inp = _voyage_inputs(spark, deps, [])
    snap = refresh.build_snapshot(inp)
    got = [(r.file, r.date_depart) for r in snap.matched.collect()]
    assert got == [("F1", T(2024, 3, 13, 23))]


def test_first_arrival_skips_zones_for_pc_grades(spark):
    t = T(2024, 3, 10, 12)
    arrivals = [(104200, t), (104201, t + DAY), (104200, t + 3 * DAY)]
    for grade, want in [("Grade A", t + DAY), ("pc grade", t + 3 * DAY)]:
        inp = _voyage_inputs(spark, [t], arrivals, grade=grade)
        snap = refresh.build_snapshot(inp)
        got = [r.date_arrive for r in snap.first_arrivals.collect()]
        assert got == [want], grade


def test_manual_poi_with_null_time_keeps_tracked_time(spark):
    t = T(2024, 3, 10, 12)
    fix = [("F1", "departure", None, 104999, None)]
    inp = _voyage_inputs(spark, [t], [], dep_fix=fix)
    snap = refresh.build_snapshot(inp)
    assert [(r.poi_depart, r.date_depart) for r in snap.departed.collect()] == [(104999, t)]


def _shipment(file, date, imo=1, update=T(2024, 1, 1), bbls=10, stamp=T(2024, 12, 1)):
    return (date, imo, "G", "D", "", "", "", "", "", None, "", "", bbls, D(1), update, file,
            None, None, None, None, stamp)


def test_reconcile_retracts_changed_and_vanished_files(spark):
    from builders import ddl

    cols = ddl("published")
    published = spark.createDataFrame(
        [_shipment("same", dt.date(2024, 1, 1)), _shipment("edited", dt.date(2024, 1, 1)),
         _shipment("gone", dt.date(2024, 1, 1))], cols)
    fresh = spark.createDataFrame(
        [_shipment("same", dt.date(2024, 1, 1), stamp=T(2025, 1, 1)),
         _shipment("edited", dt.date(2024, 1, 1), update=T(2024, 2, 1), stamp=T(2025, 1, 1))], cols)
    retained = reconcile.retract_stale(published, fresh)
    assert sorted(r.file for r in retained.collect()) == ["same"]
    changed = reconcile.changed_rows(fresh, retained)
    assert sorted(r.file for r in changed.collect()) == ["edited"]
    out = {r.file: r.update_time_arr for r in reconcile.next_snapshot(retained, changed).collect()}
    assert out == {"same": T(2024, 12, 1), "edited": T(2025, 1, 1)}


def test_date_horizon_and_ambiguous_files(spark):
    from builders import ddl

    cols = ddl("published")
    changed = spark.createDataFrame(
        [_shipment("in", dt.date(2020, 1, 1)), _shipment("out", dt.date(2019, 12, 31)),
         _shipment("nodate", None), _shipment("two", dt.date(2024, 1, 1), bbls=1),
         _shipment("two", dt.date(2024, 1, 1), bbls=2), _shipment("noimo", dt.date(2024, 1, 1), imo=None),
         _shipment("mixed", dt.date(2024, 1, 1), imo=None), _shipment("mixed", dt.date(2024, 1, 1))], cols)
    empty = spark.createDataFrame([], cols)
    published = sorted(r.file for r in reconcile.next_snapshot(empty, changed, dt.date(2025, 1, 1)).collect())
    assert published == ["in", "mixed"]
    assert [r.file for r in reconcile.out_of_range_rows(changed, dt.date(2025, 1, 1)).collect()] == ["out"]
    reasons = sorted((r.file, r.reason) for r in reconcile.withheld_bills(changed, dt.date(2025, 1, 1)).collect())
    assert reasons == sorted([("mixed", "no_imo"), ("noimo", "no_imo"), ("nodate", "no_date"),
                              ("out", "out_of_range"), ("two", "ambiguous"), ("two", "ambiguous")])


def test_renamed_ship_resolves_only_under_current_name(spark):
    inp = make_inputs(
        spark,
        bills=[("F1", dt.date(2024, 1, 1), " old name ", None, None, None, None, None, None, None, None, None,
                T(2024, 1, 1)),
               ("F2", dt.date(2024, 1, 1), "new name", None, None, None, None, None, None, None, None, None,
                T(2024, 1, 1))],
        filings=[("OLD NAME", 77, "111", dt.date(2022, 1, 1)), ("NEW NAME", 77, "111", dt.date(2023, 1, 1))],
    )
    got = {r.file: r.imo for r in resolve.resolve_vessel_imo(inp.bills, inp.filings, inp.imo_overrides).collect()}
    assert got == {"F1": None, "F2": 77}
