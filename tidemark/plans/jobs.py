"""Named jobs: each reads the input tables under a root folder and returns a result.

Every function has the signature ``(spark, root) -> DataFrame`` and reads only
the tables it needs. A job that writes intermediate tables removes them once its
result is written. Parameters take the values the published table has
always been produced with; call the plan functions directly to vary them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, Params
from tidemark.plans import matching, movements, reconcile, refresh, reports, resolve, review, voyages
from tidemark.sources.store import SnapshotStore, leaves_result, scratch
from tidemark.sources.tables import load_inputs, read_table, schema_report
from tidemark.streaming import read_stream, start_bill_resolution, start_call_cleaning, start_shipment_refresh

MOVEMENT_TABLES = ["port_calls", "encounters", "vessels", "tankers", "pois", "poi_commodities", "ports"]
BILL_TABLES = ["bills", "filings", "lookups", "corrections"]
ALL_TABLES = MOVEMENT_TABLES + BILL_TABLES
RUN_TS2 = dt.datetime(2025, 1, 2, 0, 0, 0)

P = Params()


def _snapshot(spark, root, tables=ALL_TABLES, prefix_rule=True, corrections=True):
    inp = load_inputs(spark, root, tables)
    if not corrections:
        inp = inp.without_corrections()
    keep = refresh.materializer(spark, "job")
    return inp, refresh.build_snapshot(inp, P, DEFAULT_RUN_TS, keep=keep, prefix_rule=prefix_rule)


def _last_stage(spark, root, name):
    """A stage as a job's result: the job writes it, so it is not kept as a stage as well."""
    keep = refresh.materializer(spark, "job")
    snap = refresh.build_snapshot(
        load_inputs(spark, root, ALL_TABLES), P, DEFAULT_RUN_TS, keep=lambda df, stage: df if stage == name else keep(df, stage)
    )
    return getattr(snap, name)


# --- movements -----------------------------------------------------------------

def lpg_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Tracking ids of LPG ships."""
    i = load_inputs(spark, root, ["vessels", "tankers"])
    return movements.lpg_vessels(i.vessels, i.tankers, P)


def active_seagoing_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Tracking ids of ships that can confirm a lightering call."""
    i = load_inputs(spark, root, ["vessels", "tankers"])
    return movements.active_seagoing_vessels(i.vessels, i.tankers, P)


def drop_mixed_class_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters without LPG / non-LPG pairs."""
    i = load_inputs(spark, root, ["encounters", "vessels", "tankers"])
    return movements.drop_mixed_class_encounters(i.encounters, movements.lpg_vessels(i.vessels, i.tankers, P))


def corroborate_zone_calls(spark: SparkSession, root: str) -> DataFrame:
    """Port calls with unconfirmed lightering-zone calls removed, de-duplicated."""
    i = load_inputs(spark, root, ["port_calls", "encounters", "vessels", "tankers", "pois"])
    lpg = movements.lpg_vessels(i.vessels, i.tankers, P)
    kept = movements.drop_mixed_class_encounters(i.encounters, lpg)
    partners = movements.active_seagoing_vessels(i.vessels, i.tankers, P)
    return movements.corroborate_zone_calls(i.port_calls, kept, i.pois, partners, P)


def drop_incompatible_calls(spark: SparkSession, root: str) -> DataFrame:
    """Port calls without LPG ships at POIs that do not handle LPG."""
    i = load_inputs(spark, root, ["port_calls", "vessels", "tankers", "poi_commodities"])
    lpg = movements.lpg_vessels(i.vessels, i.tankers, P)
    return movements.drop_incompatible_calls(i.port_calls, lpg, i.poi_commodities, P)


def clean_port_calls(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned port calls every matching step uses."""
    i = load_inputs(spark, root, MOVEMENT_TABLES)
    return movements.clean_port_calls(i, P)


def _departures(spark, root, strict):
    i = load_inputs(spark, root, MOVEMENT_TABLES)
    return movements.loading_departures(movements.clean_port_calls(i, P), i, P, strict=strict)


def loading_departures(spark: SparkSession, root: str) -> DataFrame:
    """US loading departures (draught did not fall)."""
    return _departures(spark, root, strict=False)


def loading_departures_strict(spark: SparkSession, root: str) -> DataFrame:
    """US loading departures where the draught strictly rose."""
    return _departures(spark, root, strict=True)


def _arrivals(spark, root, terminals_only):
    i = load_inputs(spark, root, MOVEMENT_TABLES)
    return movements.foreign_arrivals(movements.clean_port_calls(i, P), i, P, terminals_only)


def foreign_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at listed foreign POIs."""
    return _arrivals(spark, root, terminals_only=False)


def foreign_terminal_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at listed foreign POIs other than lightering zones."""
    return _arrivals(spark, root, terminals_only=True)


@leaves_result
def voyage_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every US loading departure with the ship's next foreign arrival."""
    snap = _snapshot(spark, root, MOVEMENT_TABLES)[1]
    return movements.voyage_legs(snap.departures, snap.arrivals, P)


@leaves_result
def follow_lightered_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Where cargo handed over at sea was loaded, and where the receiving ship took it."""
    i, snap = _snapshot(spark, root, MOVEMENT_TABLES)
    kept = movements.drop_mixed_class_encounters(i.encounters, movements.lpg_vessels(i.vessels, i.tankers, P))
    transfers = movements.unloading_encounters(snap.clean_calls, kept, i.pois, P)
    return movements.follow_lightered_cargo(transfers, i.vessels, snap.departures, snap.arrivals, P)


def zone_call_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Lightering-zone calls paired with encounters inside the padded stay."""
    i = load_inputs(spark, root, ["port_calls", "encounters", "pois"])
    return movements.zone_call_encounters(i.port_calls, i.encounters, i.pois, P)


# --- resolution ----------------------------------------------------------------

def latest_filing_per_name(spark: SparkSession, root: str) -> DataFrame:
    """Latest filing date per normalised ship name."""
    return resolve.latest_filing_per_name(load_inputs(spark, root, ["filings"]).filings)


def latest_filing_per_imo(spark: SparkSession, root: str) -> DataFrame:
    """Each IMO's latest filing rows."""
    return resolve.latest_filing_per_imo(load_inputs(spark, root, ["filings"]).filings)


def resolve_vessel_imo(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's ship IMO from current filings or a manual correction."""
    i = load_inputs(spark, root, ["bills", "filings", "corrections"])
    return resolve.resolve_vessel_imo(i.bills, i.filings, i.imo_overrides, P)


def resolve_former_ship_names(spark: SparkSession, root: str) -> DataFrame:
    """Ships of unresolved bills, from the name each ship filed under when the bill was dated."""
    i = load_inputs(spark, root, ["bills", "filings", "corrections"])
    return resolve.resolve_former_ship_names(i.bills, i.filings, i.imo_overrides, P)


def build_grade_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Alias text to product or crude code with barrels per tonne."""
    return resolve.build_grade_dictionary(load_inputs(spark, root, ["lookups"]))


def crude_barrels_per_tonne(spark: SparkSession, root: str) -> DataFrame:
    """Barrels per tonne of each crude from its API gravity."""
    return resolve.crude_barrels_per_tonne(load_inputs(spark, root, ["lookups"]).crudes)


def resolve_grade(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's cargo description mapped to a grade code."""
    i = load_inputs(spark, root, ["bills", "lookups"])
    return resolve.resolve_grade(i.bills, resolve.build_grade_dictionary(i))


def resolve_parties(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's parties mapped to parent company codes."""
    i = load_inputs(spark, root, ["bills", "lookups"])
    return resolve.resolve_parties(i.bills, i.company_aliases)


def resolve_declared_ports(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's declared ports mapped to city, country and customs codes."""
    i = load_inputs(spark, root, ["bills", "lookups"])
    return resolve.resolve_declared_ports(i.bills, i.port_aliases)


def impute_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's barrels and tonnes with missing values imputed."""
    i = load_inputs(spark, root, ["bills", "lookups"])
    return resolve.impute_quantities(i.bills, resolve.build_grade_dictionary(i))


def resolve_bills(spark: SparkSession, root: str) -> DataFrame:
    """Raw bills resolved to codes, with quantities filled in."""
    return resolve.resolve_bills(load_inputs(spark, root, BILL_TABLES), P)


def conflicting_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary names that map to more than one target."""
    return review.conflicting_aliases(load_inputs(spark, root, ["lookups"]))


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Free-text values no dictionary resolves, with their file counts."""
    return review.unresolved_names(load_inputs(spark, root, BILL_TABLES), P)


@leaves_result
def suggest_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary names that unresolved cargo, company and port texts probably stand for."""
    inp = load_inputs(spark, root, BILL_TABLES)
    return review.suggest_aliases(refresh.materializer(spark, "aliases")(review.unresolved_names(inp, P), "unresolved"), inp)


def top_unresolved_vessel_names(spark: SparkSession, root: str) -> DataFrame:
    """The ship names that most often leave bills without an IMO (ties kept)."""
    return review.top_unresolved_vessel_names(load_inputs(spark, root, ["bills", "filings", "corrections"]), P)


def repeated_bill_files(spark: SparkSession, root: str) -> DataFrame:
    """Bill numbers filed more than once."""
    return review.repeated_bill_files(load_inputs(spark, root, ["bills"]).bills)


# --- voyages -------------------------------------------------------------------

@leaves_result
def last_departure_in_band(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's latest loading departure within the band around its date."""
    return _last_stage(spark, root, "matched")


@leaves_result
def override_departures(spark: SparkSession, root: str) -> DataFrame:
    """Matched departures with manual POI and time winning column by column."""
    return _last_stage(spark, root, "departed")


@leaves_result
def first_arrival_after(spark: SparkSession, root: str) -> DataFrame:
    """The first foreign arrival after each matched departure."""
    return _last_stage(spark, root, "first_arrivals")


@leaves_result
def resolve_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's arrival POI and time, with manual values winning."""
    return _last_stage(spark, root, "arrived")


@leaves_result
def assemble_shipments(spark: SparkSession, root: str) -> DataFrame:
    """The fresh shipment snapshot before reconciliation."""
    return _last_stage(spark, root, "fresh")


@leaves_result
def core_voyage_match(spark: SparkSession, root: str) -> DataFrame:
    """Where each bill's ship loaded and went next, without corrections or grade routing."""
    snap = _snapshot(spark, root, prefix_rule=False, corrections=False)[1]
    return snap.fresh.select("file", "imo", "poi_depart", "date_depart", "poi_arrive", "date_arrive").distinct()


@leaves_result
def band_width_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Files with a departure in the band, for several band widths."""
    snap = _snapshot(spark, root)[1]
    return voyages.band_width_sensitivity(snap.resolved, snap.departures, p=P)


@leaves_result
def override_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Manual departures that disagree with the tracked band match."""
    inp, snap = _snapshot(spark, root)
    return voyages.override_conflicts(snap.matched, inp.departure_overrides)


# --- reconciliation --------------------------------------------------------------

def _reconciled(spark, root):
    inp, snap = _snapshot(spark, root, tables=None)
    return refresh.reconcile_run(snap.fresh, inp.published, inp.bills, DEFAULT_AS_OF, P)


@leaves_result
def retract_stale(spark: SparkSession, root: str) -> DataFrame:
    """Published rows that survive retraction."""
    return _reconciled(spark, root).retained


@leaves_result
def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fresh rows of every changed file."""
    return _reconciled(spark, root).changed


def missing_imo_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table after a run: changed bills with no identified ship."""
    return _refreshed(spark, root).missing_imo()


@leaves_result
def reject_ambiguous_keys(spark: SparkSession, root: str) -> DataFrame:
    """Changed rows of files that still have several rows."""
    return _reconciled(spark, root).ambiguous


def out_of_range_rows(spark: SparkSession, root: str) -> DataFrame:
    """The date-reject table after a run: changed rows dated outside the horizon around the run date."""
    return _refreshed(spark, root).out_of_range()


@leaves_result
def withheld_bills(spark: SparkSession, root: str) -> DataFrame:
    """Every changed row that is not published, with its reason."""
    return _reconciled(spark, root).withheld


@leaves_result
def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows found in only one of the fresh snapshot and the published table."""
    inp, snap = _snapshot(spark, root, tables=None)
    return reconcile.snapshot_diff(refresh.materializer(spark, "diff")(snap.fresh, "fresh"), inp.published)


def _refreshed(spark, root, snap=None) -> SnapshotStore:
    inp = load_inputs(spark, root, strict=True)
    store = SnapshotStore(spark, scratch(spark, "shipments"), base=inp.published)
    refresh.run_refresh(spark, inp, store, DEFAULT_AS_OF, DEFAULT_RUN_TS, P, snap=snap)
    return store


def _refreshed_with_stages(spark, root):
    """The inputs, the stages of a run and its shipment table, for reports that need more than the table."""
    inp, snap = _snapshot(spark, root, tables=None)
    return inp, snap, _refreshed(spark, root, snap).current()


def shipment_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job once and return the newly committed shipment table."""
    return _refreshed(spark, root).current()


@leaves_result
def monthly_export_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Exports by month, destination and grade, from the refreshed shipment table."""
    return reports.monthly_export_volumes(shipment_snapshot_refresh(spark, root), load_inputs(spark, root, ["pois"]).pois)


@leaves_result
def cargo_by_departure(spark: SparkSession, root: str) -> DataFrame:
    """Every US loading departure with the cargo of the published shipments matched to it."""
    _, snap, shipments = _refreshed_with_stages(spark, root)
    return reports.cargo_by_departure(snap.departures, shipments)


@leaves_result
def estimate_undeclared_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Tonnes loaded at US departures without declared cargo, estimated from the ship's draught."""
    _, snap, shipments = _refreshed_with_stages(spark, root)
    return reports.estimate_undeclared_cargo(snap.departures, shipments)


@leaves_result
def split_cargo_by_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Published shipments shared out over the foreign ports where their ship discharged."""
    i, snap, shipments = _refreshed_with_stages(spark, root)
    return reports.split_cargo_by_discharge(shipments, snap.clean_calls, i.vessels, snap.departures, snap.arrivals, snap.terminal_arrivals, P)


@leaves_result
def identify_ships_by_departure(spark: SparkSession, root: str) -> DataFrame:
    """Ships of bills without an IMO, among those that left the declared port under a similar name."""
    i, snap = _snapshot(spark, root)
    known = resolve.resolve_vessel_imo(i.bills, i.filings, i.imo_overrides, P)
    return reports.identify_ships_by_departure(i.bills, known, i.filings, i.port_aliases, snap.departures, p=P)


@leaves_result
def destination_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Published shipments that arrived in another country than declared."""
    i, snap, shipments = _refreshed_with_stages(spark, root)
    return reports.destination_mismatches(shipments, snap.departures, snap.arrivals, i.pois, P)


@leaves_result
def stale_published_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns make published rows stale."""
    inp, snap = _snapshot(spark, root, tables=None)
    return reports.stale_published_columns(inp.published, snap.fresh)


@leaves_result
def arrival_override_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Manual arrivals that disagree with the tracked first foreign arrival."""
    inp, snap = _snapshot(spark, root)
    return reports.arrival_override_conflicts(snap.first_arrivals, snap.arrivals, inp.arrival_overrides)


def ship_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly calls, bills and encounters fall on ships."""
    inp = load_inputs(spark, root, ["port_calls", "encounters", "vessels"])
    return reports.ship_skew_report(inp, resolve_vessel_imo(spark, root))


@leaves_result
def late_call_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish the shipment table, correct it by the late port calls, and return what changed."""
    inp, snap = _snapshot(spark, root, tables=None)
    store = _refreshed(spark, root, snap)
    before = store.current()
    late = read_table(spark, root, "late_calls", strict=True, like="port_calls")
    after = refresh.add_late_calls(spark, inp, late, store, DEFAULT_AS_OF, RUN_TS2, P, resolved=snap.resolved)
    return reports.corrected_voyages(before, after)


@leaves_result
def cargo_at_sea(spark: SparkSession, root: str) -> DataFrame:
    """Exported cargo on the water on each day, by destination and grade."""
    return reports.cargo_at_sea(shipment_snapshot_refresh(spark, root), load_inputs(spark, root, ["pois"]).pois, DEFAULT_AS_OF)


def refresh_rerun_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Run the job twice, the second time against the first run's table."""
    inp = load_inputs(spark, root, strict=True)
    store = SnapshotStore(spark, scratch(spark, "shipments"), base=inp.published)
    refresh.run_refresh(spark, inp, store, DEFAULT_AS_OF, DEFAULT_RUN_TS, P)
    return refresh.run_refresh(spark, inp, store, DEFAULT_AS_OF, RUN_TS2, P)


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared input columns with the types found and a status."""
    return schema_report(spark, root)


# --- place cascade ---------------------------------------------------------------

def _cascade(spark, root):
    inp, snap = _snapshot(spark, root)
    return matching.Cascade(inp, snap.resolved, snap.departures, P, keep=refresh.materializer(spark, "cascade"))


def departure_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every resolved bill paired with every loading departure of its ship."""
    return _cascade(spark, root).candidates()


def classify_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Candidates with the grade's report category and commodity letter."""
    return _cascade(spark, root).classified_candidates()


def annotate_poi_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Classified candidates with the departure POI's own commodity."""
    return _cascade(spark, root).annotated_candidates()


def fill_missing_departures(spark: SparkSession, root: str) -> DataFrame:
    """Candidates plus rows built from manual departures where none was tracked."""
    return _cascade(spark, root).filled_candidates()


def filter_capable_pois(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose POI handles the bill's commodity."""
    return _cascade(spark, root).capable_candidates()


def bill_departure_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Capable candidates with the signed day gap to the bill date."""
    return _cascade(spark, root).gaps()


@leaves_result
def nearest_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Nearest capable departures from the declared load city."""
    return _cascade(spark, root).nearest_by_city()


@leaves_result
def nearest_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Nearest capable departures from the declared customs port."""
    return _cascade(spark, root).nearest_by_port()


@leaves_result
def nearest_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Nearest capable departures from a port in the declared port's state."""
    return _cascade(spark, root).nearest_by_state()


@leaves_result
def nearest_overall(spark: SparkSession, root: str) -> DataFrame:
    """Nearest candidate departures with no place or commodity test."""
    return _cascade(spark, root).nearest_overall()


@leaves_result
def departure_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Bills matched by city, then customs port, then state."""
    return _cascade(spark, root).cascade()


@leaves_result
def unmatched_departure_report(spark: SparkSession, root: str) -> DataFrame:
    """City-nearest rows that fail every tier, with the nearest overall match."""
    return _cascade(spark, root).unmatched_report()


@leaves_result
def band_vs_cascade_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures chosen by the band versus the place cascade, bill by bill."""
    inp, snap = _snapshot(spark, root)
    keep = refresh.materializer(spark, "cascade")
    cascade = matching.Cascade(inp, snap.resolved, snap.departures, P, keep=keep).cascade()
    return review.band_vs_cascade(snap.matched, cascade)


# --- streaming ---------------------------------------------------------------------

def streaming_bill_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve bills read as a stream; the result once the stream is exhausted."""
    inp = load_inputs(spark, root, BILL_TABLES)
    work = scratch(spark, "stream-bills")
    q = start_bill_resolution(read_stream(spark, root, "bills"), inp, f"{work}/out", f"{work}/checkpoint", P)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_call_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Clean port calls and encounters read as streams; the result once both are exhausted."""
    inp = load_inputs(spark, root, MOVEMENT_TABLES)
    work = scratch(spark, "stream-calls")
    q = start_call_cleaning(
        read_stream(spark, root, "port_calls"),
        read_stream(spark, root, "encounters"),
        inp,
        f"{work}/out",
        f"{work}/checkpoint",
        P,
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_shipment_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the shipment table for each micro-batch of streamed bills and port calls."""
    inp = load_inputs(spark, root)
    work = scratch(spark, "stream-refresh")
    store = SnapshotStore(spark, f"{work}/store", base=inp.published)
    q = start_shipment_refresh(
        spark, read_stream(spark, root, "bills"), read_stream(spark, root, "port_calls"), lambda: load_inputs(spark, root), store,
        f"{work}/arrived", f"{work}/checkpoint", lambda: DEFAULT_RUN_TS, P,
    )
    q.awaitTermination()
    return store.current()
