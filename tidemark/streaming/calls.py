"""Cleaning port calls read as a stream.

Calls and encounters both stream, in file order, not time order: an encounter
may arrive after the call it confirms. Zone calls are joined with encounters
by a stream-stream join, whose state keeps both sides, so the call is emitted
as soon as its encounter arrives, whichever comes first. They meet by ship and
time bucket, so a busy ship's history is spread over the tasks. Other calls pass
through. One de-duplication over the call columns emits every surviving call
exactly once. The ship classes, zones and terminal directory are static.

Neither stream is in time order and lateness is unbounded, so the join and
de-duplication state is not expired by a watermark; a state store on disk
(RocksDB) is the intended provider at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import Params
from tidemark.functions import HOUR_US, micros
from tidemark.operators import band_join
from tidemark.plans import movements
from tidemark.sources.tables import Inputs

CALLS = movements.CALL_COLUMNS


def clean_stream(calls: DataFrame, encounters: DataFrame, inp: Inputs, p: Params = Params()) -> DataFrame:
    """The streaming plan of the cleaned calls."""
    lpg = movements.lpg_vessels(inp.vessels, inp.tankers, p)
    partners = movements.active_seagoing_vessels(inp.vessels, inp.tankers, p)
    zones = movements.zone_pois(inp.pois, p).withColumn("__zone", F.lit(True))
    slack = p.zone_slack_hours * HOUR_US

    calls = calls.select(*CALLS).where(F.col("poi").isNotNull()).join(zones, "poi", "left")
    others = calls.where(F.col("__zone").isNull()).select(*CALLS)
    zone_calls = (
        calls.where(F.col("__zone"))
        .select(*CALLS, (micros("date_arrive") - slack).alias("__lo"), (micros("date_depart") + slack).alias("__hi"))
        .where("__lo <= __hi")
    )

    kept = movements.drop_mixed_class_encounters(encounters, lpg)
    confirming = kept.join(
        partners.select(F.col("vessel").alias("vessel2")).distinct(), "vessel2", "left_semi"
    ).select(F.col("vessel1").alias("vessel"), micros("date_start").alias("__start"))
    confirmed = band_join(zone_calls, confirming, ["vessel"], "__lo", "__hi", "__start", bucket_us=p.bucket_us).select(*CALLS)

    survivors = others.unionByName(confirmed)
    survivors = movements.drop_incompatible_calls(survivors, lpg, inp.poi_commodities, p)
    return survivors.dropDuplicates(CALLS)


def start_call_cleaning(
    calls: DataFrame,
    encounters: DataFrame,
    inp: Inputs,
    sink: str,
    checkpoint: str,
    p: Params = Params(),
    available_now=True,
) -> StreamingQuery:
    """Start the query writing cleaned calls to ``sink``; restartable from ``checkpoint``."""
    writer = (
        clean_stream(calls, encounters, inp, p)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
