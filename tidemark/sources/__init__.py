"""Reading the input tables and writing the published outputs."""

from tidemark.sources.tables import (
    DECLARED,
    Inputs,
    SchemaError,
    load_inputs,
    read_table,
    schema_report,
)
from tidemark.sources.store import SnapshotStore, work_dir

__all__ = [
    "DECLARED",
    "Inputs",
    "SchemaError",
    "SnapshotStore",
    "load_inputs",
    "read_table",
    "schema_report",
    "work_dir",
]
