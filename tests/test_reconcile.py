"""Reconciliation, publication, streaming refresh and reports, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from builders import ddl, make_inputs
from tidemark.config import Params
from tidemark.plans import jobs, movements, reconcile, refresh, reports, resolve, review
from tidemark.sources.store import SnapshotStore, materialize
from tidemark.sources.tables import load_inputs
from tidemark.streaming import start_shipment_refresh

T = dt.datetime
NOW = T(2025, 1, 1)


def shipments(spark, *rows):
    """Shipment rows from dicts; columns not given have a fixed value."""
    usual = dict(
        date=dt.date(2024, 6, 1), imo=1, grade="", description="", shipper="", consignee="", notification="", ld_city_decl="",
        ld_country_decl="", port_custom=0, dis_city_decl="", dis_country_decl="", bbls=0, weight_mt=D(5), update_time=None,
        poi_depart=None, date_depart=None, poi_arrive=None, date_arrive=None, update_time_arr=NOW,
    )
    schema = ddl("published")
    order = [c.split()[0].strip("`") for c in schema.split(", ")]
    return spark.createDataFrame([tuple({**usual, **r}[c] for c in order) for r in rows], schema)


def files(df):
    return sorted(r.file for r in df.select("file").collect())


def test_changed_ambiguous_and_rejected_rows(spark):
    published = shipments(spark, {"file": "same"}, {"file": "stale"}, {"file": "gone"})
    fresh = shipments(
        spark, {"file": "same"}, {"file": "stale", "weight_mt": D(6)}, {"file": "twice"}, {"file": "twice", "imo": 2},
        {"file": "noship", "imo": None}, {"file": "late", "date": dt.date(2031, 1, 2)}, {"file": "edge", "date": dt.date(2030, 1, 1)},
    )
    retained = reconcile.retract_stale(published, fresh)
    assert files(retained) == ["same"]
    changed = reconcile.changed_rows(fresh, retained)
    assert files(changed) == ["edge", "late", "noship", "stale", "twice", "twice"]
    assert files(reconcile.reject_ambiguous_keys(changed)) == ["twice", "twice"]
    assert files(reconcile.out_of_range_rows(changed, NOW.date())) == ["late"]
    assert files(reconcile.next_snapshot(retained, changed, NOW.date())) == ["edge", "same", "stale"]


def test_one_comparison_by_file_gives_every_output(spark, tmp_dir):
    published = shipments(spark, {"file": "same"}, {"file": "more"}, {"file": "stale"}, {"file": "gone"}, {"file": None})
    fresh = shipments(
        spark, {"file": "same"}, {"file": "more"}, {"file": "more", "imo": None}, {"file": "stale", "weight_mt": D(6)},
        {"file": "twice"}, {"file": "twice", "imo": 2}, {"file": "late", "date": dt.date(2031, 1, 2)}, {"file": None, "imo": 9},
    )
    bills = spark.createDataFrame([], ddl("bills"))
    run = refresh.reconcile_run(fresh, published, bills, NOW.date(), keep=lambda df, name: materialize(df, f"{tmp_dir}/{name}"))
    named = lambda df: sorted(str(r.file) for r in df.collect())
    assert named(run.retained) == ["None", "more", "same"]
    assert named(run.changed) == ["late", "more", "more", "stale", "twice", "twice"]
    assert named(run.shipments) == ["None", "more", "same", "stale"]
    assert named(run.ambiguous) == ["twice", "twice"] and named(run.out_of_range) == ["late"]
    assert sorted((r.file, r.reason) for r in run.withheld.collect()) == [
        ("late", "out_of_range"), ("more", "no_imo"), ("twice", "ambiguous"), ("twice", "ambiguous"),
    ]
    for output in (run.retained, run.changed, run.shipments, run.ambiguous, run.out_of_range, run.withheld):
        assert "Exchange" not in output._jdf.queryExecution().executedPlan().toString()


def test_a_table_stored_by_file_stays_in_place_in_the_comparison(spark, tmp_dir):
    rows = shipments(spark, {"file": "a"}, {"file": "a", "imo": None}, {"file": "b"})
    stored = [materialize(rows, f"{tmp_dir}/{n}", by="file") for n in ("old", "new")]
    marked = reconcile.compare(*stored)
    assert "Exchange" not in marked._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.file, r["__new"], r["__gone"], r["__came"], r["__known"]) for r in marked.collect()) == [
        ("a", False, False, False, 1), ("a", False, False, False, 1), ("a", True, False, False, 1), ("a", True, False, False, 1),
        ("b", False, False, False, 1), ("b", True, False, False, 1),
    ]


def steps(df, kind):
    """The steps of this kind in the optimised plan of ``df``."""
    def walk(step):
        children = step.children()
        return [step] * (step.nodeName() == kind) + [s for i in range(children.size()) for s in walk(children.apply(i))]

    return walk(df._jdf.queryExecution().optimizedPlan())


def test_published_rows_are_dealt_out_as_digests(spark):
    old = T(2024, 1, 1)
    published = shipments(
        spark, {"file": "same", "update_time_arr": old}, {"file": "same", "update_time_arr": old}, {"file": "moved", "poi_depart": 5},
        {"file": "more", "update_time_arr": old}, {"file": "gone"},
    )
    fresh = shipments(spark, {"file": "same"}, {"file": "moved", "poi_arrive": 5}, {"file": "more"}, {"file": "more", "imo": None})
    marked = reconcile.changes(published, fresh)
    dealt = [s.schema().catalogString() for s in steps(marked, "RepartitionByExpression")]
    assert len(dealt) == 2 and sum("description" in columns for columns in dealt) == 1
    assert sorted((r.file, r["__new"], r["__known"], r.imo or 0, r.update_time_arr) for r in marked.collect()) == [
        ("more", False, 1, 1, old), ("more", True, 1, 0, NOW), ("more", True, 1, 1, NOW), ("moved", True, 1, 1, NOW),
        ("same", False, 0, 1, old), ("same", False, 0, 1, old),
    ]


def test_only_files_and_names_are_dealt_out_by_ship_name(spark):
    bill = lambda file, vessel: (file, dt.date(2024, 6, 1), vessel, None, "oil", None, None, None, None, None, D(1), D(1), NOW)
    filed = lambda name, imo: (name, imo, "111", dt.date(2024, 1, 1))
    inp = make_inputs(
        spark, filings=[filed("Alpha", 1), filed("Beta", 2), filed("beta", 3)], corrections=[("fixed", "imo", 9, None, None)],
        bills=[bill("a", " alpha"), bill("a", "BETA"), bill("b", "gamma"), bill("c", None), bill(None, "Alpha"), bill("fixed", "beta")],
    )
    resolved = resolve.resolve_bills(inp)
    for join in steps(resolved, "Join"):
        rows = join.children().apply(0)
        if "__vkey" in str(join.condition()) and "consignee" in rows.schema().catalogString():
            assert "isnull(file" in rows.toString()
    got = sorted((r.file or "", r.imo or 0) for r in resolved.collect())
    assert got == [("", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 0), ("c", 0), ("fixed", 9)]


def test_reports_share_the_stages_of_the_run(spark, data_dir, monkeypatch):
    cleaned = []
    clean = movements.clean_port_calls
    monkeypatch.setattr(movements, "clean_port_calls", lambda *given: cleaned.append(1) or clean(*given))
    assert not jobs.cargo_by_departure(spark, f"{data_dir}/sf0.001").isEmpty() and len(cleaned) == 1


def test_two_runs_leave_one_set_of_alerts_and_both_sets_of_rejects(spark, tmp_dir):
    store = SnapshotStore(spark, tmp_dir, base=shipments(spark, {"file": "a"}))
    for run in ("one", "two"):
        alerts = spark.createDataFrame([(run,)], "file string")
        store.publish(store.current(), alerts, shipments(spark, {"file": run}), run_id=run)
    assert files(store.missing_imo()) == ["two"]
    assert files(store.out_of_range()) == ["one", "two"]
    assert store.has_run("one") and not store.has_run("three")


def test_an_unreadable_commit_log_stops_the_run(spark, tmp_dir):
    store = SnapshotStore(spark, tmp_dir, base=shipments(spark, {"file": "base"}))
    none = spark.createDataFrame([], "file string")
    store.publish(shipments(spark, {"file": "first"}), none, none, run_id="one")
    written = f"{tmp_dir}/runs/{store.versions()[-1].folder}/shipments"
    spark.createDataFrame([("{not json",)], "value string").write.text(f"{tmp_dir}/commits/damaged")
    with pytest.raises(Exception):
        store.publish(shipments(spark, {"file": "second"}), none, none, run_id="two")
    assert files(spark.read.parquet(written)) == ["first"]


def test_a_run_without_dates_is_stamped_now(spark, tmp_dir):
    bill = ("b1", dt.date(2024, 6, 1), "ship", None, None, None, None, None, None, None, None, D(5), NOW)
    inp = make_inputs(spark, bills=[bill], corrections=[("b1", "imo", 77, None, None)])
    store = SnapshotStore(spark, tmp_dir, base=inp.published)
    row = refresh.run_refresh(spark, inp, store).first()
    assert row.file == "b1" and abs(row.update_time_arr - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(hours=1)


def test_streamed_bills_and_calls_leave_other_published_files_alone(spark, tmp_dir):
    # a made-up ship, terminal and bill
    def bill(weight, at):
        return ("new", dt.date(2024, 6, 1), "ship", None, None, None, None, None, None, None, None, D(weight), at)

    inp = make_inputs(
        spark, corrections=[("new", "imo", 77, None, None)], vessels=[(7, 77)], ports=[(1, "HOUSTON", "UNITED STATES", "TX")],
        pois=[(10, 1, "Terminal", "D", "HOU", "US")], poi_commodities=[(10, "D", "L")],
    )
    store = SnapshotStore(spark, f"{tmp_dir}/store", base=shipments(spark, {"file": "old"}))

    def stream():
        source = lambda name: spark.readStream.schema(ddl(name)).parquet(f"{tmp_dir}/{name}")
        start_shipment_refresh(
            spark, source("bills"), source("port_calls"), lambda: inp, store, f"{tmp_dir}/arrived", f"{tmp_dir}/checkpoint", lambda: NOW
        ).awaitTermination()
        return {r.file: (r.weight_mt, r.date_depart) for r in store.current().collect()}

    old = shipments(spark, {"file": "old"}).first()
    spark.createDataFrame([bill(5, NOW)], ddl("bills")).write.parquet(f"{tmp_dir}/bills")
    spark.createDataFrame([], ddl("port_calls")).write.parquet(f"{tmp_dir}/port_calls")
    assert stream() == {"old": (5, old.date_depart), "new": (5, None)}
    assert stream() == {"old": (5, old.date_depart), "new": (5, None)} and store.current_seq() == 1  # a restart repeats nothing
    left = dt.datetime(2024, 6, 2, 8)
    call = (7, 10, left - dt.timedelta(days=1), left, D(5), D(9))
    spark.createDataFrame([call], ddl("port_calls")).write.mode("append").parquet(f"{tmp_dir}/port_calls")
    assert stream() == {"old": (5, old.date_depart), "new": (5, left)}  # a late call alone updates its shipment


def test_stale_columns(spark):
    published = shipments(spark, {"file": "a"}, {"file": "b"}, {"file": "gone"}, {"file": "same"})
    fresh = shipments(spark, {"file": "a", "weight_mt": D(6)}, {"file": "b", "imo": 2, "bbls": 9}, {"file": "same"})
    got = {r[0]: (r[1], r[2]) for r in reports.stale_published_columns(published, fresh).collect()}
    assert len(got) == 20
    assert {c: n for c, n in got.items() if n != (0, 0)} == {"file": (1, 1), "weight_mt": (1, 1), "imo": (1, 0), "bbls": (1, 0)}


def test_arrival_conflicts(spark):
    at, later = T(2024, 1, 1, 10), T(2024, 1, 1, 11)
    first = spark.createDataFrame([("f", 1, at), ("g", 1, at), ("h", 1, at), ("i", 1, None)], "file string, imo int, date_arrive timestamp_ntz")
    arrivals = spark.createDataFrame([(1, 7, at), (1, 9, later)], "imo bigint, poi_arrive bigint, date_arrive timestamp_ntz")
    manual = spark.createDataFrame([("f", 7, None), ("g", 7, later), ("h", 8, None), ("i", 8, at)], "file string, poi bigint, date_arrive timestamp_ntz")
    got = reports.arrival_override_conflicts(first, arrivals, manual).collect()
    assert sorted((r.file, r.tracked_poi, r.manual_poi, r.manual_at) for r in got) == [("g", 7, 7, later), ("h", 7, 8, None)]


def test_ship_skew(spark):
    day = T(2024, 1, 1)
    inp = make_inputs(
        spark, vessels=[(1, 10), (1, 10), (2, 10), (3, None)],
        port_calls=[(1, 5, day, None, None, None), (2, 5, day, None, None, None), (1, 5, T(2024, 1, 2), None, None, None), (9, 5, day, None, None, None)],
        encounters=[(1, 2, day), (1, None, day), (3, 9, day)],
    )
    bills = spark.createDataFrame([("a", 10), ("a", 10), ("a", 20), (None, 10)], "file string, imo bigint")
    got = {r.imo: tuple(r)[1:] for r in reports.ship_skew_report(inp, bills).collect()}
    assert got == {10: (3, 2, 1, 2), None: (1, 1, 0, 1), 20: (0, 0, 1, 0)}


def test_monthly_volumes(spark):
    rows = shipments(
        spark, {"file": "a", "poi_arrive": 1, "bbls": 2}, {"file": "b", "date": dt.date(2024, 6, 30), "dis_country_decl": "NL", "bbls": 3},
        {"file": "c", "poi_arrive": 2, "dis_country_decl": "FR"},
    )
    pois = make_inputs(spark, pois=[(1, 1, None, None, None, "NL")]).pois
    got = {(r.month, r.destination): (r.shipments, r.tracked_shipments, r.bbls) for r in reports.monthly_export_volumes(rows, pois).collect()}
    assert got == {(dt.date(2024, 6, 1), "NL"): (2, 1, 5), (dt.date(2024, 6, 1), "FR"): (1, 0, 0)}


def test_cargo_by_departure(spark):
    sailed, later = T(2024, 1, 1), T(2024, 1, 2)
    departures = spark.createDataFrame(
        [(1, 5, sailed), (1, 5, sailed), (1, 5, later), (None, 5, sailed), (2, 5, None)], "imo bigint, poi_depart bigint, date_depart timestamp_ntz"
    )
    matched = {"poi_depart": 5, "date_depart": sailed, "bbls": 3}
    rows = shipments(spark, {"file": "a", **matched}, {"file": "b", **matched}, {"file": "c", "poi_depart": 6, "date_depart": sailed})
    got = sorted(tuple(r) for r in reports.cargo_by_departure(departures, rows).collect())
    assert got == [(1, 5, sailed, 2, 6, 10), (1, 5, later, 0, 0, 0)]


def test_unresolved_names(spark):
    def bill(file, ship, grade=None, shipper=None, port=None, destination=None):
        return (file, None, ship, None, grade, shipper, None, None, port, destination, None, None, None)

    def alias(kind, name, code=None, port=None):
        return (kind, name, code, port, None, None, None, None, None, None)

    inp = make_inputs(
        spark,
        bills=[
            bill("a", " lost ", "oil", "Acme", "here", "there"), bill("a", "LOST", "gas", "Nobody", "nowhere", "here"),
            bill("b", "lost", "GAS ", "half", "open", "open"), bill("c", "lost"), bill("c", "known"), bill(None, "stray"), bill("d", " "),
        ],
        filings=[("KNOWN", 7, "111", dt.date(2024, 1, 1))],
        lookups=[
            alias("product_alias", "Oil", "P"), alias("company_alias", "ACME", "A"), alias("company_alias", "HALF", "H"),
            alias("company_alias", "half", None), alias("port_alias", "here", port=3), alias("port_alias", "open"),
        ],
    )
    got = {(r.field, r.text): r.files for r in review.unresolved_names(inp).collect()}
    assert got == {
        ("vessel", "LOST"): 2, ("vessel", "STRAY"): 0, ("grade", "GAS"): 2, ("shipper", "NOBODY"): 1, ("shipper", "HALF"): 1,
        ("port", "NOWHERE"): 1, ("port", "OPEN"): 1, ("destination", "THERE"): 1,
    }
    assert [tuple(r) for r in review.top_unresolved_vessel_names(inp, k=1).collect()] == [("LOST", 2)]


def test_loading_adds_no_exchange(spark, data_dir):
    inp = load_inputs(spark, f"{data_dir}/sf0.001")
    for table in (inp.bills, inp.port_calls, inp.published):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
