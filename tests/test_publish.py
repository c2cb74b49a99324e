"""Versioned publication and the refresh run end to end."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs, refresh
from tidemark.sources.store import OvertakenError, SnapshotStore, leaves_result, scratch, work_dir
from tidemark.sources.tables import COMPARED_COLUMNS, SchemaError, load_inputs, read_table, schema_report


def test_store_reads_only_committed_versions(spark, tmp_dir):
    base = spark.createDataFrame([(1, "a")], "k int, v string")
    store = SnapshotStore(spark, tmp_dir, base=base, key="k")
    assert store.current_seq() == 0 and store.current().count() == 1
    two = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    none = spark.createDataFrame([], "k int")
    assert store.publish(two, none, none, run_id="r1") == 1
    # A stopped run: its tables are written but never committed.
    two.write.parquet(f"{tmp_dir}/runs/00000002-stopped/shipments/bucket=0")
    assert store.current_seq() == 1 and store.current().count() == 2
    three = two.union(spark.createDataFrame([(3, "c")], "k int, v string"))
    assert store.publish(three, none, none, run_id="r2") == 2
    assert store.current().count() == 3
    assert store.out_of_range().count() == 0


def test_one_of_two_overlapping_runs_starts_again(spark, tmp_dir):
    base = spark.createDataFrame([(k, "a") for k in range(100)], "k int, v string")
    none = spark.createDataFrame([], "k int")
    one, two = (SnapshotStore(spark, tmp_dir, base=base, key="k") for _ in range(2))
    assert one.publish(base, none, none, "first") == 1
    seen = one.current_seq(), two.current_seq()
    changed = lambda table, k, v: table.withColumn("v", F.when(F.col("k") == k, v).otherwise(F.col("v")))
    one.publish(changed(one.current(), 3, "b"), none, none, "one", after=seen[0])
    with pytest.raises(OvertakenError):
        two.publish(changed(base, 4, "c"), none, none, "two", after=seen[1])
    late = replace(two.versions()[-1], run_id="two", folder="late")
    with pytest.raises(OvertakenError):  # the record itself can be created only once, even by a run that looked before
        two._commit(late)
    two.publish(changed(two.current(), 4, "c"), none, none, "two", after=two.current_seq())
    assert [v.run_id for v in one.versions()] == ["first", "one", "two"]
    assert {r.k: r.v for r in one.current().where("v <> 'a'").collect()} == {3: "b", 4: "c"} and one.current().count() == 100


def test_a_version_takes_over_unchanged_buckets(spark, tmp_dir):
    table = spark.createDataFrame([(str(k), k) for k in range(500)], "file string, n int")
    none = spark.createDataFrame([], "k int")
    store = SnapshotStore(spark, tmp_dir, buckets=16)
    store.publish(table, none, none, "first")
    store.publish(table.withColumn("n", F.when(F.col("file") == "7", -1).otherwise(F.col("n"))), none, none, "second")
    first, second = store.versions()
    bucket = table.where("file = '7'").select(store.bucket()).first()[0]
    assert [b for b in first.buckets if first.buckets[b] != second.buckets[b]] == [str(bucket)]
    store.publish(store.table(2, [bucket]).where("file <> '7'"), none, none, "third", after=2, buckets=[bucket])
    assert store.current().count() == 499 and store.table(2).count() == 500 and store.table(1).where("n < 0").isEmpty()


def test_rerun_keeps_the_table_stable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = jobs.shipment_snapshot_refresh(spark, root)
    second = jobs.refresh_rerun_idempotent(spark, root)
    assert first.count() == second.count() > 0
    assert first.select("file").distinct().count() == first.count()  # one row per file
    a = first.select(*COMPARED_COLUMNS)
    b = second.select(*COMPARED_COLUMNS)
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_schema_check_reports_and_stops(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    report = schema_report(spark, root)
    assert report.where(F.col("status") != "ok").count() == 0
    spark.read.parquet(f"{root}/vessels.parquet").drop("imo").write.parquet(f"{tmp_dir}/vessels.parquet")
    bad = {r.column_name: r.status for r in schema_report(spark, tmp_dir, ["vessels"]).collect()}
    assert bad == {"vessel": "ok", "imo": "missing"}
    try:
        read_table(spark, tmp_dir, "vessels")
    except SchemaError:
        pass
    else:
        raise AssertionError("missing column not reported")


def test_refresh_plan_has_no_python_or_cartesian_steps(spark, data_dir):
    inp = load_inputs(spark, os.path.join(data_dir, "sf0.001"))
    snap = refresh.build_snapshot(inp, run_ts=dt.datetime(2025, 1, 1))
    plan = snap.fresh._jdf.queryExecution().executedPlan().toString()
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_strict_load_stops_on_a_mistyped_column(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("vessels", "tankers"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "vessels":
            df = df.withColumn("imo", F.col("imo").cast("string"))
        df.write.parquet(f"{tmp_dir}/{name}.parquet")
    statuses = {r.column_name: r.status for r in schema_report(spark, tmp_dir, ["vessels"]).collect()}
    assert statuses == {"vessel": "ok", "imo": "mistyped"}
    assert load_inputs(spark, tmp_dir, ["vessels", "tankers"]).vessels.schema["imo"].dataType.simpleString() == "bigint"
    try:
        load_inputs(spark, tmp_dir, ["vessels", "tankers"], strict=True)
    except SchemaError as e:
        assert "mistyped" in str(e)
    else:
        raise AssertionError("mistyped column not reported")


def test_late_calls_alone_give_what_a_full_run_gives(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    inp = load_inputs(spark, root)
    late = read_table(spark, root, "late_calls", like="port_calls")
    store = SnapshotStore(spark, scratch(spark, "test-late"), base=inp.published)
    day = dt.datetime(2025, 1, 1)
    before = refresh.run_refresh(spark, inp, store, run_ts=day)
    files = refresh.files_of_calls(late, inp, before)
    assert 0 < files.count() < inp.bills.select("file").distinct().count()
    after = refresh.add_late_calls(spark, inp, late, store, run_ts=day + dt.timedelta(days=1)).select(*COMPARED_COLUMNS)
    whole = SnapshotStore(spark, scratch(spark, "test-late-whole"), base=before)
    want = refresh.run_refresh(spark, inp.with_tables(port_calls=inp.port_calls.unionByName(late)), whole, run_ts=day + dt.timedelta(days=1))
    want = want.select(*COMPARED_COLUMNS)
    assert after.exceptAll(want).isEmpty() and want.exceptAll(after).isEmpty()
    assert not after.exceptAll(before.select(*COMPARED_COLUMNS)).isEmpty()
    assert sorted(store.missing_imo().collect(), key=str) == sorted(whole.missing_imo().collect(), key=str)


def test_late_calls_reuse_resolved_bills(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    inp = load_inputs(spark, root)
    late = read_table(spark, root, "late_calls", like="port_calls")
    day = dt.datetime(2025, 1, 1)
    snap = refresh.build_snapshot(inp, run_ts=day, keep=refresh.materializer(spark, "test-reuse"))
    stores = [SnapshotStore(spark, scratch(spark, "test-reuse"), base=inp.published) for _ in range(2)]
    for store in stores:
        refresh.run_refresh(spark, inp, store, run_ts=day, snap=snap)
    want = refresh.add_late_calls(spark, inp, late, stores[0], run_ts=day)
    monkeypatch.delattr(refresh.resolve, "resolve_bills")
    got = refresh.add_late_calls(spark, inp, late, stores[1], run_ts=day, resolved=snap.resolved)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_stored_bills_meet_their_voyages_without_a_shuffle(spark, data_dir):
    inp = load_inputs(spark, os.path.join(data_dir, "sf0.001"))
    snap = refresh.build_snapshot(inp, keep=refresh.materializer(spark, "test-buckets"))
    assert snap.resolved.exceptAll(refresh.build_snapshot(inp).resolved).isEmpty()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("tidemark_")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = snap.fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("update_time" in line and "Bucketed: true" in line for line in plan.splitlines())


def test_a_job_leaves_nothing_but_its_result(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = f"{work_dir(spark)}/tidemark".removeprefix("file:")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    legs = jobs.voyage_legs(spark, root)
    (left,) = set(os.listdir(base)) - before
    assert left.startswith("voyage_legs") and legs.count() > 0

    @leaves_result
    def nested_then_stopped(spark, root):
        assert not jobs.voyage_legs(spark, root).isEmpty()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        nested_then_stopped(spark, root)
    assert set(os.listdir(base)) - before == {left}
