"""Streaming jobs restart from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import os

from tidemark.plans import resolve
from tidemark.sources.tables import load_inputs
from tidemark.streaming import read_stream, start_bill_resolution


def test_bill_stream_restarts_without_loss_or_repeats(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    inp = load_inputs(spark, root, ["bills", "filings", "lookups", "corrections"])
    src = f"{tmp_dir}/src"
    parts = inp.bills.randomSplit([1.0, 1.0, 1.0], seed=5)
    # Repeat some rows across files, as repeated filings would.
    parts[2] = parts[2].unionByName(parts[0].limit(20))
    parts[0].write.parquet(f"{src}/bills.parquet/part=0")
    sink, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"

    def run():
        bills = spark.readStream.schema(inp.bills.schema).option("maxFilesPerTrigger", 1).parquet(
            f"{src}/bills.parquet/*"
        )
        start_bill_resolution(bills, inp, sink, ckpt).awaitTermination()

    run()
    first = spark.read.parquet(sink).count()
    parts[1].write.parquet(f"{src}/bills.parquet/part=1")
    parts[2].write.parquet(f"{src}/bills.parquet/part=2")
    run()  # restart from the checkpoint; only new files are read
    out = spark.read.parquet(sink)
    want = resolve.resolve_bills(inp)
    assert 0 < first < out.count()
    assert out.count() == out.distinct().count() == want.count()
    assert out.subtract(want).count() == 0 and want.subtract(out).count() == 0


def test_read_stream_of_single_file_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert read_stream(spark, root, "bills").isStreaming


def test_small_files_share_a_batch_up_to_its_size(spark, data_dir, tmp_dir):
    bills = load_inputs(spark, os.path.join(data_dir, "sf0.001"), ["bills"]).bills
    bills.repartition(6).write.parquet(f"{tmp_dir}/bills.parquet")

    def batches(**size):
        rows = []
        stream = read_stream(spark, tmp_dir, "bills", **size).writeStream.foreachBatch(lambda df, _: rows.append(df.count()))
        stream.trigger(availableNow=True).start().awaitTermination()
        return rows

    assert batches() == [bills.count()]
    single = batches(bytes_per_trigger=1)
    assert len(single) == 6 and sum(single) == bills.count()


def test_late_encounter_confirms_zone_call_once(spark, tmp_dir):
    import datetime as dt
    from decimal import Decimal as D

    from builders import ddl, make_inputs
    from tidemark.streaming import start_call_cleaning

    # Made-up ships, zone and stays for the test.
    t = dt.datetime(2024, 1, 1, 10)
    zone_call = (7, 104142, t, t + dt.timedelta(hours=2), D(1), D(1))
    other_call = (7, 104100, t + dt.timedelta(days=1), t + dt.timedelta(days=2), D(1), D(2))
    inp = make_inputs(
        spark,
        vessels=[(7, 107), (8, 108)],
        tankers=[(107, "Crude Tanker", "In Service"), (108, "Crude Tanker", None)],
        pois=[(104142, 1, "Lightering Zone", "X", "C1", "US"), (104100, 1, "Terminal", "X", "C1", "US")],
    )
    calls_dir, enc_dir = f"{tmp_dir}/calls", f"{tmp_dir}/enc"
    spark.createDataFrame([zone_call, other_call, zone_call], ddl("port_calls")).write.parquet(f"{calls_dir}/p=0")
    spark.createDataFrame([(8, 9, t)], ddl("encounters")).write.parquet(f"{enc_dir}/p=0")
    sink, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"

    def run():
        calls = spark.readStream.schema(ddl("port_calls")).parquet(f"{calls_dir}/*")
        enc = spark.readStream.schema(ddl("encounters")).parquet(f"{enc_dir}/*")
        start_call_cleaning(calls, enc, inp, sink, ckpt).awaitTermination()
        return sorted(r.poi for r in spark.read.parquet(sink).collect())

    assert run() == [104100]
    spark.createDataFrame([(7, 8, t + dt.timedelta(hours=1))], ddl("encounters")).write.parquet(f"{enc_dir}/p=1")
    assert run() == [104100, 104142]
    spark.createDataFrame([(7, 8, t + dt.timedelta(minutes=90))], ddl("encounters")).write.parquet(f"{enc_dir}/p=2")
    assert run() == [104100, 104142]


def test_calls_are_looked_up_for_earlier_bills_alone(spark, data_dir, tmp_dir, monkeypatch):
    from tidemark.plans import refresh
    from tidemark.sources.store import SnapshotStore
    from tidemark.streaming import start_shipment_refresh

    root = os.path.join(data_dir, "sf0.001")
    inp = load_inputs(spark, root)
    asked, find = [], refresh.files_of_calls
    monkeypatch.setattr(refresh, "files_of_calls", lambda calls, inp, *rest: asked.append(inp.bills.count()) or find(calls, inp, *rest))
    store = SnapshotStore(spark, f"{tmp_dir}/store", base=inp.published)
    start_shipment_refresh(
        spark, read_stream(spark, root, "bills"), read_stream(spark, root, "port_calls"), lambda: inp, store, f"{tmp_dir}/arrived", f"{tmp_dir}/ckpt"
    ).awaitTermination()
    assert asked == [0] and store.current().count() > 0
