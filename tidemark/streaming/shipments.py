"""Keeping the shipment table current as bills and port calls arrive.

New filings, late amendments and port calls stream in, in any order. Every micro-batch
is added to the run's tables. Only files that it can change are matched again: those of
its bills, and those of earlier bills whose voyage one of its calls falls into. All other
published shipments stay as they are. A batch that has committed before a restart is not
run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import Params
from tidemark.plans import refresh
from tidemark.sources.store import SnapshotStore
from tidemark.sources.tables import DECLARED, Inputs

STREAMED = {"bills": "bill", "port_calls": "call"}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def start_shipment_refresh(
    spark: SparkSession,
    bills: DataFrame,
    calls: DataFrame,
    read_inputs: Callable[[], Inputs],
    store: SnapshotStore,
    arrived: str,
    checkpoint: str,
    clock: Callable[[], dt.datetime] = _now,
    p: Params = Params(),
    available_now=True,
) -> StreamingQuery:
    """Start the query; the folder ``arrived`` gathers streamed bills and calls by epoch.

    ``read_inputs`` is called for every batch and reads the other tables afresh.
    ``clock`` gives the time that a batch's run is stamped with and dates are judged by.
    """
    columns = {name: [c for c, _ in DECLARED[name]] for name in STREAMED}
    packed = lambda df, name: df.select(F.struct(*columns[name]).alias(STREAMED[name]))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        run_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch}"
        if store.has_run(run_id):
            return
        seen = {}
        for name, kind in STREAMED.items():
            rows = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
            rows.write.mode("overwrite").parquet(f"{arrived}/{name}/epoch={epoch}")
            seen[name] = spark.read.parquet(f"{arrived}/{name}")
        new = {name: df.where(F.col("epoch") == epoch).select(*columns[name]) for name, df in seen.items()}
        inp = read_inputs().with_tables(**{name: df.select(*columns[name]) for name, df in seen.items()})
        earlier = inp.with_tables(bills=seen["bills"].where(F.col("epoch") != epoch).select(*columns["bills"]))
        files = new["bills"].select("file").unionByName(refresh.files_of_calls(new["port_calls"], earlier, store.current(), p))
        refresh.run_refresh(spark, inp, store, run_ts=clock(), p=p, files=files, run_id=run_id)

    events = packed(bills, "bills").unionByName(packed(calls, "port_calls"), allowMissingColumns=True)
    writer = events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
