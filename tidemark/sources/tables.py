"""Input tables: declared columns and types, loading, and the schema check.

Each input is a Parquet table ``<root>/<name>.parquet`` (a file or a folder of
part files). Only declared columns are read, so Parquet column pruning applies
from the first step. The dictionary table ``lookups`` and the analysts'
``corrections`` each hold several logical tables told apart by ``kind``; they
are exposed under their own names here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEC = "decimal(18,6)"
TS = "timestamp_ntz"

# Declared columns and Spark types of every input table, in table order.
DECLARED: dict[str, list[tuple[str, str]]] = {
    "bills": [
        ("file", "string"), ("date", "date"), ("vessel", "string"), ("flag", "string"),
        ("grade", "string"), ("shipper", "string"), ("consignee", "string"),
        ("notification", "string"), ("port", "string"), ("destination", "string"),
        ("bbls", DEC), ("weight_mt", DEC), ("update_time", TS),
    ],
    "port_calls": [
        ("vessel", "bigint"), ("poi", "bigint"), ("date_arrive", TS), ("date_depart", TS),
        ("draught_arrive", DEC), ("draught_depart", DEC),
    ],
    "encounters": [("vessel1", "bigint"), ("vessel2", "bigint"), ("date_start", TS)],
    "filings": [
        ("vessel_name", "string"), ("imo", "bigint"), ("vessel_type", "string"),
        ("filing_date", "date"),
    ],
    "vessels": [("vessel", "bigint"), ("imo", "bigint")],
    "tankers": [("imo", "bigint"), ("type", "string"), ("status", "string")],
    "ports": [("code", "bigint"), ("name", "string"), ("country", "string"), ("state", "string")],
    "pois": [
        ("poi", "bigint"), ("port", "bigint"), ("type", "string"), ("cmdty", "string"),
        ("lo_city_code", "string"), ("lo_country_code", "string"),
    ],
    "poi_commodities": [("poi", "bigint"), ("cmdty", "string"), ("loadunl", "string")],
    "lookups": [
        ("kind", "string"), ("name", "string"), ("code", "string"), ("port_code", "bigint"),
        ("city_code", "string"), ("country_code", "string"), ("factor", DEC), ("api", DEC),
        ("category", "string"), ("cmdty", "string"),
    ],
    "corrections": [
        ("file", "string"), ("kind", "string"), ("imo", "bigint"), ("poi", "bigint"),
        ("at", TS),
    ],
    "published": [
        ("date", "date"), ("imo", "int"), ("grade", "string"), ("description", "string"),
        ("shipper", "string"), ("consignee", "string"), ("notification", "string"),
        ("ld_city_decl", "string"), ("ld_country_decl", "string"), ("port_custom", "int"),
        ("dis_city_decl", "string"), ("dis_country_decl", "string"), ("bbls", "int"),
        ("weight_mt", DEC), ("update_time", TS), ("file", "string"), ("poi_depart", "bigint"),
        ("date_depart", TS), ("poi_arrive", "bigint"), ("date_arrive", TS),
        ("update_time_arr", TS),
    ],
}

# Columns of the published shipment table, in order.
SHIPMENT_COLUMNS = [c for c, _ in DECLARED["published"]]
# Columns compared when diffing two snapshots: all but the publication time.
COMPARED_COLUMNS = [c for c in SHIPMENT_COLUMNS if c != "update_time_arr"]


class SchemaError(ValueError):
    """An input table lacks a declared column or has it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False, like: str | None = None) -> DataFrame:
    """Read one input table with its declared columns, cast to the declared types.

    ``like`` names the declared table that it has the columns of, if it isn't one itself. Raises :class:`SchemaError` if a declared column is missing, or, when
    ``strict``, if one has another type than declared.
    """
    df = spark.read.parquet(table_path(root, name))
    declared = DECLARED[like or name]
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c, _ in declared if c not in found]
    if missing:
        raise SchemaError(f"table {name} lacks column(s) {', '.join(missing)}")
    mistyped = [f"{c} ({found[c]}, not {t})" for c, t in declared if found[c] != t]
    if strict and mistyped:
        raise SchemaError(f"table {name} has mistyped column(s) {', '.join(mistyped)}")
    return df.select(
        *[
            F.col(c) if found[c] == t else F.col(c).cast(t).alias(c)
            for c, t in declared
        ]
    )


def schema_report(spark: SparkSession, root: str, names=None) -> DataFrame:
    """One row per declared table and column with the type found and a status.

    status is ``ok`` when the column is present with the declared type,
    ``missing`` when absent, ``mistyped`` otherwise. Only table footers are read.
    """
    rows = []
    for name in names or DECLARED:
        try:
            schema = spark.read.parquet(table_path(root, name)).schema
            found = {f.name: f.dataType.simpleString() for f in schema.fields}
        except Exception:  # an absent table reports every column as missing
            found = {}
        for col, expected in DECLARED[name]:
            got = found.get(col)
            status = "missing" if got is None else ("ok" if got == expected else "mistyped")
            rows.append((name, col, expected, got, status))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, expected_type string, "
        "found_type string, status string",
    )


def require_valid_schema(spark: SparkSession, root: str) -> None:
    """Stop a run before any work when an input column is missing or mistyped."""
    bad = [r for r in schema_report(spark, root).collect() if r.status != "ok"]
    if bad:
        desc = "; ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad)
        raise SchemaError(f"input schema check failed: {desc}")


@dataclass(frozen=True)
class Inputs:
    """The named input tables of one run."""

    bills: DataFrame
    port_calls: DataFrame
    encounters: DataFrame
    filings: DataFrame
    vessels: DataFrame
    tankers: DataFrame
    ports: DataFrame
    pois: DataFrame
    poi_commodities: DataFrame
    lookups: DataFrame
    corrections: DataFrame
    published: DataFrame | None = None

    # Dictionaries held in ``lookups``.
    def _kind(self, kind: str) -> DataFrame:
        return self.lookups.where(F.col("kind") == kind)

    @property
    def products(self) -> DataFrame:
        return self._kind("product").select(
            F.col("code").alias("product_code"),
            F.col("factor").alias("t_to_b"),
            F.col("category").alias("cd_report"),
        )

    @property
    def crudes(self) -> DataFrame:
        return self._kind("crude").select(F.col("code").alias("crude_code"), "api")

    @property
    def commodity_map(self) -> DataFrame:
        return self._kind("category").select(F.col("category").alias("cd_report"), "cmdty")

    @property
    def product_aliases(self) -> DataFrame:
        return self._kind("product_alias").select(
            F.col("name").alias("dm_name"), F.col("code").alias("product_code")
        )

    @property
    def crude_aliases(self) -> DataFrame:
        return self._kind("crude_alias").select(
            F.col("name").alias("variety"), F.col("code").alias("crude_code")
        )

    @property
    def company_aliases(self) -> DataFrame:
        return self._kind("company_alias").select(
            F.col("name").alias("shipper_consignee"), F.col("code").alias("parent_code")
        )

    @property
    def port_aliases(self) -> DataFrame:
        return self._kind("port_alias").select(
            "name",
            F.col("port_code").alias("code"),
            F.col("city_code").alias("lo_city_code"),
            F.col("country_code").alias("lo_country_code"),
        )

    # Analysts' corrections held in ``corrections``.
    def _fix(self, kind: str) -> DataFrame:
        return self.corrections.where(F.col("kind") == kind)

    @property
    def imo_overrides(self) -> DataFrame:
        return self._fix("imo").select("file", "imo")

    @property
    def departure_overrides(self) -> DataFrame:
        return self._fix("departure").select("file", "poi", F.col("at").alias("date_depart"))

    @property
    def arrival_overrides(self) -> DataFrame:
        return self._fix("arrival").select("file", "poi", F.col("at").alias("date_arrive"))

    def without_corrections(self) -> "Inputs":
        """The same inputs with no analyst corrections at all."""
        return replace(self, corrections=self.corrections.where(F.lit(False)))

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        return replace(self, **tables)


def load_inputs(spark: SparkSession, root: str, names=None, strict: bool = False) -> Inputs:
    """Load the input tables found under ``root``.

    ``names`` limits which tables are read; the others are left as empty
    DataFrames with the declared schema, so a job that needs only the
    movement tables never touches the bills. ``strict`` stops on any missing
    or mistyped column, before any work is planned.
    """
    wanted = set(names or DECLARED)
    tables = {}
    for name, cols in DECLARED.items():
        if name in wanted:
            tables[name] = read_table(spark, root, name, strict)
        else:
            ddl = ", ".join(f"`{c}` {t}" for c, t in cols)
            tables[name] = spark.createDataFrame([], ddl)
    return Inputs(**tables)
