"""The shipment refresh job: from raw inputs to the next published version.

Stages are lazy plans. A run writes those that several later stages read to the
shared work folder and reads them back, which cuts their lineage so a lost executor
re-reads them instead of recomputing the run from the raw tables. The folder is
removed once the run has committed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, Params
from tidemark.functions import DAY_US, micros, midnight
from tidemark.operators import asof_time
from tidemark.plans import movements, reconcile, resolve, voyages
from tidemark.sources.store import OvertakenError, SnapshotStore, discard, materialize, scratch
from tidemark.sources.tables import SHIPMENT_COLUMNS, Inputs, require_valid_schema


class Snapshot:
    """The stages of one run, each built on first use and kept for later ones.

    ``keep(df, name)`` may materialise a stage (default: leave it lazy) that several
    later ones read; materialising them keeps every plan short and lets a lost executor
    re-read a stage instead of recomputing it. A stage with one reader stays part of
    the reader's plan. A stage nobody reads is never computed.
    """

    def __init__(self, inp: Inputs, p: Params, run_ts: dt.datetime, keep=None, prefix_rule: bool = True):
        self.inp, self.p, self.run_ts, self.prefix_rule = inp, p, run_ts, prefix_rule
        self._keep = keep or (lambda df, name: df)
        self._stages: dict[str, DataFrame] = {}

    def _stage(self, name: str, build, shared: bool = True) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = self._keep(build(), name) if shared else build()
        return self._stages[name]

    @property
    def clean_calls(self) -> DataFrame:
        return self._stage("clean_calls", lambda: movements.clean_port_calls(self.inp, self.p))

    @property
    def resolved(self) -> DataFrame:
        return self._stage("resolved", lambda: resolve.resolve_bills(self.inp, self.p))

    @property
    def departures(self) -> DataFrame:
        return self._stage(
            "departures", lambda: movements.loading_departures(self.clean_calls, self.inp, self.p)
        )

    @property
    def arrivals(self) -> DataFrame:
        return self._stage("arrivals", lambda: movements.foreign_arrivals(self.clean_calls, self.inp, self.p))

    @property
    def terminal_arrivals(self) -> DataFrame:
        return self._stage(
            "terminal_arrivals",
            lambda: movements.foreign_arrivals(self.clean_calls, self.inp, self.p, terminals_only=True),
        )

    @property
    def matched(self) -> DataFrame:
        return self._stage(
            "matched", lambda: voyages.last_departure_in_band(self.resolved, self.departures, self.p), shared=False
        )

    @property
    def departed(self) -> DataFrame:
        return self._stage(
            "departed",
            lambda: voyages.override_departures(self.resolved, self.matched, self.inp.departure_overrides),
        )

    @property
    def first_arrivals(self) -> DataFrame:
        return self._stage(
            "first_arrivals",
            lambda: voyages.first_arrival_after(
                self.departed, self.arrivals, self.terminal_arrivals, self.p, prefix_rule=self.prefix_rule
            ),
            shared=False,
        )

    @property
    def arrived(self) -> DataFrame:
        return self._stage(
            "arrived",
            lambda: voyages.resolve_arrival(
                self.resolved, self.first_arrivals, self.arrivals, self.inp.arrival_overrides
            ),
            shared=False,
        )

    @property
    def fresh(self) -> DataFrame:
        """Read by one comparison alone, so it isn't kept as a stage."""
        return voyages.assemble_shipments(self.resolved, self.departed, self.arrived, self.run_ts)

    def take_resolved(self, resolved: DataFrame, files: DataFrame | None = None) -> None:
        """Use bills that are resolved already, of all files or only of ``files``."""
        if files is not None:
            resolved = resolved.join(files, "file", "left_semi")
        self._stage("resolved", lambda: resolved, shared=files is not None)

    def keep_ships_of_bills(self) -> None:
        """Leave out the calls of ships that none of the bills is for."""
        imos = self.resolved.select(F.col("imo").cast("bigint").alias("imo")).distinct()
        ships = self.inp.vessels.join(imos, "imo", "left_semi").select("vessel").distinct()
        self.inp = self.inp.with_tables(port_calls=self.inp.port_calls.join(ships, "vessel", "left_semi"))


def build_snapshot(
    inp: Inputs,
    p: Params = Params(),
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    keep=None,
    prefix_rule: bool = True,
) -> Snapshot:
    """Clean calls, resolve bills and match voyages into a fresh snapshot (lazily)."""
    return Snapshot(inp, p, run_ts, keep, prefix_rule)


def materializer(spark: SparkSession, label: str):
    """A ``keep`` function writing each stage to a new folder under the work folder."""
    return _stages_under(scratch(spark, label))


def _stages_under(work: str):
    """``keep`` for stages in the folder ``work``; those that later ones join by file are bucketed by it."""
    by_file = ("resolved", "departed", "classified_bills")
    return lambda df, name: materialize(df, f"{work}/{name}", by="file" if name in by_file else None)


@dataclass
class RunResult:
    """What one refresh run produces."""

    retained: DataFrame
    changed: DataFrame
    shipments: DataFrame
    missing_imo: DataFrame
    ambiguous: DataFrame
    out_of_range: DataFrame
    withheld: DataFrame


def reconcile_run(
    fresh: DataFrame,
    published: DataFrame,
    bills: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    p: Params = Params(),
    keep=None,
) -> RunResult:
    """The reconciliation stages over a fresh snapshot and the current table.

    ``keep`` may materialise the comparison of the two, which all outputs read.
    """
    keep = keep or (lambda df, name: df)
    compared = keep(reconcile.changes(published, fresh), "compared")
    changed = compared.where("__new")
    retained = compared.where("not __new").select(*SHIPMENT_COLUMNS)
    return RunResult(
        retained=reconcile.with_rows_without_file(retained, published),
        changed=changed.select(*SHIPMENT_COLUMNS),
        shipments=reconcile.with_rows_without_file(reconcile.to_publish(compared, as_of, p), published),
        missing_imo=reconcile.missing_imo_alerts(changed, bills),
        ambiguous=reconcile.reject_ambiguous_keys(changed),
        out_of_range=reconcile.out_of_range_rows(changed, as_of, p),
        withheld=reconcile.withheld_bills(changed, as_of, p),
    )


def run_refresh(
    spark: SparkSession,
    inp: Inputs,
    store: SnapshotStore,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    p: Params = Params(),
    input_root: str | None = None,
    files: DataFrame | None = None,
    run_id: str | None = None,
    snap: Snapshot | None = None,
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Run the whole job once against the store's current table and commit a version.

    ``input_root``, when given, is schema-checked first and the run stops on
    any missing or mistyped column (inputs loaded with ``strict=True`` are
    already checked). Without dates the run is stamped, and dates are judged, as
    of now (UTC). With ``files`` (one column) only those files are matched and
    reconciled; published rows and alerts of all others stay. ``run_id`` names the run
    in the commit record (default: its time stamp). ``snap`` may hold the stages of these inputs,
    if the caller needs them as well; it goes with no ``files``. ``resolved`` may hold their
    resolved bills alone, of all files. If another run commits first, this
    one compares with the new table and tries again. Returns the newly committed table.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    as_of = as_of or run_ts.date()
    if input_root is not None:
        require_valid_schema(spark, input_root)
    if snap is not None and files is not None:
        raise ValueError("a run over some files builds its own stages")
    work = scratch(spark, "run")
    keep = _stages_under(work)
    try:
        if files is not None:
            files = keep(files.select("file").where("file is not null").distinct(), "files")
            inp = inp.with_tables(bills=inp.bills.join(files, "file", "left_semi"))
        snap = snap or build_snapshot(inp, p, run_ts, keep=keep)
        if resolved is not None:
            snap.take_resolved(resolved, files)
        if files is not None:
            snap.keep_ships_of_bills()
        attempt = 0
        while True:
            seq, attempt = store.current_seq(), attempt + 1
            try:
                _reconcile_and_publish(
                    snap, store, seq, as_of, p, lambda df, name: keep(df, f"{name}-{attempt}"), files, run_id or run_ts.isoformat()
                )
            except OvertakenError:
                continue
            return store.current()
    finally:
        discard(spark, work)


def _reconcile_and_publish(
    snap: Snapshot, store: SnapshotStore, seq: int, as_of: dt.date, p: Params, keep, files: DataFrame | None, run_id: str
) -> None:
    """Compare the fresh snapshot with version ``seq`` and commit the next one."""
    buckets = None
    if files is not None and seq:
        buckets = [r[0] for r in files.select(store.bucket()).distinct().collect()]
    published = store.table(seq, buckets)
    due = published
    if files is not None:  # told apart once, as several steps read either side
        marked = keep(published.join(files.withColumn("__due", F.lit(True)), "file", "left"), "published")
        due, others = (marked.where(test).select(*published.columns) for test in ("__due", "__due is null"))
    result = reconcile_run(snap.fresh, due, snap.inp.bills, as_of, p, keep=keep)
    shipments, alerts = result.shipments, result.missing_imo
    if files is not None:
        shipments = shipments.unionByName(others.select(*shipments.columns))
        if seq:
            alerts = alerts.unionByName(store.missing_imo().join(files, "file", "left_anti"))
    store.publish(shipments, alerts, result.out_of_range, run_id, after=seq, buckets=buckets)


def files_of_calls(
    calls: DataFrame, inp: Inputs, published: DataFrame, p: Params = Params(), resolved: DataFrame | None = None
) -> DataFrame:
    """``file`` of every bill whose departure or arrival new port calls can change.

    A bill's voyage begins at the earliest when its departure band does (or with its
    manual departure), and nothing after its first arrival matters to it. So a call
    counts if the ship arrives or departs between the two; a bill that isn't published,
    or has no arrival, waits for any later call. One as-of lookup per bill finds the
    first call from the voyage's beginning on. ``resolved`` may hold the bills of ``inp``
    as resolved before.
    """
    resolved = resolved if resolved is not None else resolve.resolve_bills(inp, p)
    times = calls.join(inp.vessels, "vessel").select("imo", F.explode(F.array("date_arrive", "date_depart")).alias("at"))
    times = times.select("imo", micros("at").alias("__at")).distinct()
    known = published.groupBy("file").agg(F.min(micros("date_depart")).alias("__departed"), F.max(micros("date_arrive")).alias("__arrived"))
    manual = inp.departure_overrides.groupBy("file").agg(F.min(micros("date_depart")).alias("__manual"))
    band = F.lit(p.band_days * DAY_US)
    bills = (
        resolved.select("file", F.col("imo").cast("bigint").alias("imo"), micros(midnight("date")).alias("__day")).distinct()
        .join(known, "file", "left").join(manual, "file", "left")
        .withColumn("__from", F.least(F.col("__day") - band, "__departed", "__manual"))
        .withColumn("__to", F.when(F.col("__arrived").isNotNull(), F.greatest(F.col("__day") + band, "__arrived")))
    )
    found = asof_time(bills, times, ["imo"], "__from", "__at", "__first", forward=True, bucket_us=p.bucket_us)
    return found.where("__first <= __to or (__first is not null and __to is null)").select("file").distinct()


def add_late_calls(
    spark: SparkSession,
    inp: Inputs,
    late_calls: DataFrame,
    store: SnapshotStore,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    p: Params = Params(),
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Correct the published table by port calls that came in late, and commit a version.

    ``inp`` holds the calls known so far. Only files that the late calls can change are
    matched again. ``resolved`` may hold the bills of ``inp`` as an earlier run resolved
    them; late calls don't change those. Returns the new table.
    """
    files = files_of_calls(late_calls, inp, store.current(), p, resolved)
    known = inp.with_tables(port_calls=inp.port_calls.unionByName(late_calls.select(*inp.port_calls.columns)))
    return run_refresh(spark, known, store, as_of, run_ts, p, files=files, resolved=resolved)
