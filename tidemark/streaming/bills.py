"""Resolving bills as they are filed.

Bills stream in; ship names, grades, parties and ports resolve against static
dictionaries and filings (stream-static joins). Identical resolved rows are
dropped with streaming de-duplication, so a repeated bill row or a replayed
micro-batch never adds a second copy. The sink is a Parquet folder written
with a checkpoint, which makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import Params
from tidemark.plans import resolve
from tidemark.sources.tables import Inputs


def resolve_stream(bills: DataFrame, inp: Inputs, p: Params = Params()) -> DataFrame:
    """The streaming plan: each streamed bill row resolved, distinct over the 16 columns."""
    dictionary = resolve.build_grade_dictionary(inp)
    rows = resolve._with_imo(bills, inp.filings, inp.imo_overrides, p)
    rows = resolve._with_grade(rows, dictionary)
    rows = resolve.impute(rows)
    rows = resolve._with_parties(rows, inp.company_aliases)
    rows = resolve._with_ports(rows, inp.port_aliases)
    return rows.select(*resolve.RESOLVED_COLUMNS).dropDuplicates(resolve.RESOLVED_COLUMNS)


def start_bill_resolution(
    bills: DataFrame, inp: Inputs, sink: str, checkpoint: str, p: Params = Params(), available_now=True
) -> StreamingQuery:
    """Start the query writing resolved bills to ``sink``; restartable from ``checkpoint``."""
    writer = (
        resolve_stream(bills, inp, p)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
