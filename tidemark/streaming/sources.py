"""File stream sources over the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import DECLARED, table_path


def read_stream(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files of an input table, oldest file first.

    A micro-batch takes files up to ``bytes_per_trigger`` together, and at least one. A
    backlog thus costs batches by its size, however many small files it came in.

    A table is ``<root>/<name>.parquet``: a folder of part files, or (on a
    local file system) one file, streamed from its folder with a file-name
    filter. New files that
    appear later are picked up by the next micro-batch.
    """
    ddl = ", ".join(f"`{c}` {t}" for c, t in DECLARED[name])
    reader = (
        spark.readStream.schema(ddl)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("latestFirst", "false")
    )
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
