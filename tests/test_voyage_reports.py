"""Reports that follow ships beyond their bills, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from builders import make_inputs
from tidemark.plans import movements, reports, resolve
from tidemark.sources.tables import SHIPMENT_COLUMNS

T = dt.datetime
DAY = dt.timedelta(days=1)
NTZ = "timestamp_ntz"


def calls_table(spark, name, *rows):
    return spark.createDataFrame(list(rows), f"imo bigint, poi_{name} bigint, date_{name} {NTZ}")


def test_only_unloading_stays_make_a_transfer(spark):
    at = T(2024, 3, 1, 23)
    stays = [
        (1, 50, at, at + 3 * DAY, D(9), D(5)), (1, 50, at, at + 3 * DAY, D(9), D(5)), (1, 50, at + DAY, at + 2 * DAY, D(9), D(8)),
        (2, 50, at, at + DAY, D(5), D(9)), (3, 60, at, at + DAY, D(9), D(5)), (4, 50, at, None, D(9), D(5)),
    ]
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    met = [
        (1, 9, at - hour), (1, 9, at - hour), (1, 9, at - hour - second), (1, 9, at + 3 * DAY + hour), (1, 9, at + 3 * DAY + hour + second),
        (1, 8, at + 2.5 * DAY), (1, None, at), (9, 1, at), (2, 9, at), (3, 9, at), (4, 9, at),
    ]
    inp = make_inputs(spark, port_calls=stays, encounters=met, pois=[(50, 1, "Lightering Zone", None, None, "US"), (60, 1, "Terminal", None, None, "US")])
    got = movements.unloading_encounters(inp.port_calls, inp.encounters, inp.pois).collect()
    assert sorted(tuple(r) for r in got) == [(1, 8, at + 2.5 * DAY), (1, 9, at - hour), (1, 9, at + 3 * DAY + hour)]


def test_lightered_cargo_is_followed_both_ways(spark):
    met = T(2024, 3, 10)
    transfers = spark.createDataFrame([(1, 2, met), (1, 3, met), (1, 4, met), (2, 1, met)], f"vessel1 bigint, vessel2 bigint, date_start {NTZ}")
    vessels = make_inputs(spark, vessels=[(1, 10), (1, 10), (2, 20), (3, None), (4, 10)]).vessels
    left = calls_table(spark, "depart", (10, 5, met - 40 * DAY), (10, 6, met - 2 * DAY), (10, 7, met - 2 * DAY), (10, 8, met), (10, 9, None))
    came = calls_table(spark, "arrive", (20, 70, met), (20, 71, met + 9 * DAY), (20, 72, met + 10 * DAY))
    got = movements.follow_lightered_cargo(transfers, vessels, left, came).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (10, 6, met - 2 * DAY, met, 20, 71, met + 9 * DAY), (10, 7, met - 2 * DAY, met, 20, 71, met + 9 * DAY), (20, None, None, met, 10, None, None),
    ], key=str)


def test_next_arrival_of_each_departure(spark):
    t = T(2024, 3, 1)
    left = calls_table(spark, "depart", (1, 5, t), (1, 5, t), (1, 6, t + 20 * DAY), (None, 5, t))
    came = calls_table(spark, "arrive", (1, 70, t), (1, 71, t + 9 * DAY), (1, 72, t + 9 * DAY), (2, 73, t + DAY))
    got = {tuple(r) for r in movements.voyage_legs(left, came).collect()}
    assert got == {(1, 5, t, 71, t + 9 * DAY), (1, 5, t, 72, t + 9 * DAY), (1, 6, t + 20 * DAY, None, None)}


def test_a_stop_on_the_way_differs_from_a_diversion(spark):
    t = T(2024, 3, 1)
    rows = [("stop", 1, "JP", 70, t), ("diverted", 2, "JP", 70, t), ("right", 1, "SG", 70, t), ("undeclared", 1, "", 70, t),
            ("unlisted", 1, "JP", 99, t), ("manual", 1, "JP", 70, None), ("never", 3, "JP", 70, t)]
    shipments = spark.createDataFrame(rows, f"file string, imo int, dis_country_decl string, poi_arrive bigint, date_arrive {NTZ}")
    pois = make_inputs(spark, pois=[(70, 1, None, None, None, "SG"), (71, 1, None, None, None, "JP")]).pois
    came = calls_table(spark, "arrive", (1, 71, t), (1, 71, t + 4 * DAY), (1, 71, t + 6 * DAY), (2, 71, t + 30 * DAY), (1, 70, t + DAY))
    left = calls_table(spark, "depart", (1, 5, t), (1, 5, t + 29 * DAY), (2, 5, t + 30 * DAY))
    got = {r.file: (r.arrived_country, r.declared_arrive) for r in reports.destination_mismatches(shipments, left, came, pois).collect()}
    assert got == {"stop": ("SG", t + 4 * DAY), "diverted": ("SG", None), "manual": ("SG", None), "never": ("SG", None)}


def test_former_names_stand_for_the_ship_of_their_day(spark):
    day = dt.date
    none = [None] * 10

    def bill(file, date, vessel):
        return (file, date, vessel, *none[:9], T(2024, 1, 1))

    inp = make_inputs(
        spark,
        bills=[bill("a", day(2022, 6, 1), " old name"), bill("a", day(2022, 6, 1), " old name"), bill("early", day(2020, 1, 1), "OLD NAME"),
               bill("late", day(2024, 1, 1), "old name"), bill("known", day(2023, 6, 1), "new name"), bill("fixed", day(2022, 6, 1), "old name"),
               bill(None, day(2022, 6, 1), "old name"), bill("undated", None, "old name"), bill("shared", day(2022, 1, 1), "old name")],
        filings=[("OLD NAME", 77, "111", day(2022, 1, 1)), ("old name ", 78, "210", day(2022, 1, 1)), ("OLD NAME", 77, "140", day(2022, 6, 1)),
                 ("OLD NAME", 79, "999", day(2023, 12, 1)), ("NEW NAME", 77, "111", day(2023, 1, 1)), ("OTHER", 78, "111", day(2023, 1, 1))],
        corrections=[("fixed", "imo", 5, None, None)],
    )
    got = {tuple(r) for r in resolve.resolve_former_ship_names(inp.bills, inp.filings, inp.imo_overrides).collect()}
    first, second = day(2022, 1, 1), day(2022, 6, 1)
    assert got == {("a", " old name", second, 77, second), ("shared", "old name", first, 77, first), ("shared", "old name", first, 78, first)}


def shipments(spark, *rows):
    """Shipments from dicts; columns not given are NULL."""
    inp = make_inputs(spark, published=[tuple(r.get(c) for c in SHIPMENT_COLUMNS) for r in rows])
    return inp.published


def loadings(spark, *rows):
    return spark.createDataFrame(list(rows), f"imo bigint, poi_depart bigint, date_depart {NTZ}, draught_arrive decimal(18,6), draught_depart decimal(18,6), port_code bigint")


def test_cargo_at_sea_on_each_day(spark):
    at = lambda day, hour=0: T(2024, 3, day, hour)
    rows = [
        dict(file="a", grade="g", date_depart=at(1, 10), date_arrive=at(4), poi_arrive=1, dis_country_decl="XX", bbls=10, weight_mt=D(1)),
        dict(file="b", grade="g", date_depart=at(3), date_arrive=None, dis_country_decl="DE", bbls=5, weight_mt=None),
        dict(file="c", grade="g", date_depart=at(3, 1), date_arrive=at(3, 23), dis_country_decl="DE", bbls=5),
        dict(file="d", grade="g", date_depart=None, date_arrive=at(3), dis_country_decl="DE", bbls=5),
        dict(file="e", grade=None, date_depart=at(5, 1), date_arrive=at(9), dis_country_decl="DE", bbls=7),
    ]
    pois = make_inputs(spark, pois=[(1, 1, "Terminal", None, None, "DE")]).pois
    found = reports.cargo_at_sea(shipments(spark, *rows), pois, dt.date(2024, 3, 6)).collect()
    assert sorted((r.day.day, r.grade or "", r.destination, r.shipments, r.bbls, r.weight_mt) for r in found) == [
        (2, "g", "DE", 1, 10, 1), (3, "g", "DE", 2, 15, 1), (4, "g", "DE", 1, 5, 0), (5, "g", "DE", 1, 5, 0),
        (6, "", "DE", 1, 7, 0), (6, "g", "DE", 1, 5, 0),
    ]


def test_changed_and_withdrawn_voyages(spark):
    t = T(2024, 3, 1)
    before = shipments(spark, *[dict(file=f, imo=1, poi_depart=5, date_depart=t) for f in "abc"])
    after = shipments(spark, dict(file="a", imo=1, poi_depart=5, date_depart=t, bbls=7), dict(file="b", imo=1, poi_depart=6, date_depart=t), dict(file="d", imo=1))
    found = {r.file: (r.old_poi_depart, r.new_poi_depart, r.withdrawn) for r in reports.corrected_voyages(before, after).collect()}
    assert found == {"b": (5, 6, False), "c": (5, None, True)}


def test_undeclared_cargo_from_draught(spark):
    t = T(2024, 3, 1)
    left = loadings(
        spark, (1, 5, t, D(5), D(8), 1), (1, 5, t, D(5), D(6), 1), (1, 5, t + DAY, D(5), D(7), 1), (1, 5, t + 2 * DAY, D(5), D("6.5"), 1),
        (2, 5, t, D(5), D(7), 1), (2, 5, t + DAY, D(5), D(5), 1), (None, 5, t, D(5), D(7), 1),
    )
    declared = [dict(file=str(i), imo=1, poi_depart=5, date_depart=t + i * DAY, weight_mt=D(30000), bbls=1) for i in (0, 1)]
    found = {r.imo: (r.date_depart, r.tonnes_per_metre, r.estimated_mt, r.basis) for r in reports.estimate_undeclared_cargo(left, shipments(spark, *declared)).collect()}
    assert found == {1: (t + 2 * DAY, 12000.0, 18000.0, "ship"), 2: (t, 12000.0, 24000.0, "fleet")}
    none = reports.estimate_undeclared_cargo(left, shipments(spark)).collect()
    assert {(r.tonnes_per_metre, r.basis) for r in none} == {(None, "fleet")} and len(none) == 4


def test_cargo_split_over_discharges(spark):
    t = T(2024, 3, 1)
    calls = [
        (7, 50, t, t + DAY, D(9), D(6)), (7, 51, t + 2 * DAY, t + 3 * DAY, D(6), D(5)), (7, 52, t + 4 * DAY, None, D(5), D(5)),
        (7, 50, t + 9 * DAY, t + 10 * DAY, D(9), D(5)), (7, 50, t - DAY, t, D(9), D(5)),
    ]
    inp = make_inputs(spark, port_calls=calls, vessels=[(7, 70), (7, 70)])
    came = calls_table(spark, "arrive", *[(70, poi, at) for _, poi, at, *_ in calls])
    left = loadings(spark, (70, 1, t - 5 * DAY, D(5), D(9), 1), (70, 1, t + 9 * DAY, D(5), D(9), 1))
    own = dict(imo=70, date_arrive=t, poi_arrive=50, bbls=400, weight_mt=D(40000))
    rows = shipments(spark, dict(file="a", grade="XX", **own), dict(file="b", grade="pcx", **own), dict(file="c", imo=70, bbls=4), dict(file="d", imo=8, bbls=4))
    found = reports.split_cargo_by_discharge(rows, inp.port_calls, inp.vessels, left, came, came.where("poi_arrive <> 50"))
    assert sorted((r.file, r.poi_arrive, r.draught_drop, r.share, r.weight_mt) for r in found.collect() if r.file in "ab") == [
        ("a", 50, 3, 0.75, 30000.0), ("a", 51, 1, 0.25, 10000.0), ("b", 51, 1, 1.0, 40000.0),
    ]
    assert sorted((r.file, r.poi_arrive, r.share, r.bbls) for r in found.collect() if r.file in "cd") == [("c", None, 1.0, 4.0), ("d", None, 1.0, 4.0)]


def test_ships_that_left_under_a_similar_name(spark):
    day, t = dt.date(2024, 3, 10), T(2024, 3, 10)
    bill = lambda file, vessel, port, date=day: (file, date, vessel, None, None, None, None, None, port, None, None, None, t)
    inp = make_inputs(
        spark, bills=[bill("a", " Sea Sta", "houston "), bill("a", " Sea Sta", "Galveston"), bill("b", "Known", "HOUSTON"), bill("c", "Sea Star", "Elsewhere"), bill("d", None, "HOUSTON")],
        filings=[("SEA STAR", 1, "1", None), ("SEA STAN", 2, "1", None), ("SEA STA", 3, "1", None), ("SEA", 4, "1", None), ("KNOWN", 5, "1", None)],
        lookups=[("port_alias", name, None, code, None, None, None, None, None, None) for name, code in (("Houston", 1), ("GALVESTON", 2))],
    )
    known = spark.createDataFrame([("a", " Sea Sta", None), ("b", "Known", 5), ("c", "Sea Star", None)], "file string, vessel string, imo int")
    left = loadings(spark, *[(imo, 9, at, D(1), D(2), port) for imo, at, port in ((1, t + 3 * DAY, 1), (2, t - 3 * DAY, 2), (3, t + 4 * DAY, 1), (4, t, 1), (5, t, 1))])
    found = reports.identify_ships_by_departure(inp.bills, known, inp.filings, inp.port_aliases, left).collect()
    assert sorted(tuple(r) for r in found) == [("a", " Sea Sta", day, 1, 1), ("a", " Sea Sta", day, 2, 1)]
    plan = reports.identify_ships_by_departure(inp.bills, known, inp.filings, inp.port_aliases, left)._jdf.queryExecution().optimizedPlan().toString()
    # names are compared where departures are found, so pairs of a name and another ship go no further
    assert any("Join" in line and "port_code" in line and "levenshtein" in line for line in plan.splitlines())
