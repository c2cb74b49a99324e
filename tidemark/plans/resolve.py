"""Resolving a bill's free text to codes and filling in quantities.

Every lookup compares normalised text (spaces trimmed at both ends,
upper-cased) on both sides. Dictionaries are left-joined, so a name that
matches several entries gives one row per entry, and an unmatched text code
becomes ``''``. Dictionaries are reduced to their distinct (key, value) pairs
before joining, which keeps repeated entries from multiplying bill rows that
the final ``distinct`` would collapse anyway. They are small, so Spark
broadcasts them when its size estimate allows and falls back to a shuffle
join when not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import Params
from tidemark.functions import api_to_barrels_per_tonne, from_micros, micros, midnight, norm
from tidemark.operators import asof_time, keep_latest_with_ties
from tidemark.sources.tables import Inputs

RESOLVED_COLUMNS = [
    "date", "imo", "grade", "description", "shipper", "consignee", "notification",
    "ld_city_decl", "ld_country_decl", "port_custom", "dis_city_decl", "dis_country_decl",
    "bbls", "weight_mt", "update_time", "file",
]
DEC = "decimal(18,6)"


# --- ship identity -----------------------------------------------------------

def latest_filing_per_name(filings: DataFrame) -> DataFrame:
    """Latest filing date per normalised ship name, over all IMOs and ship types."""
    return filings.groupBy(norm("vessel_name").alias("vessel")).agg(
        F.max("filing_date").alias("max_filing_date")
    )


def latest_filing_per_imo(filings: DataFrame) -> DataFrame:
    """Each IMO's filing rows at its latest filing date (ties and repeats kept)."""
    return keep_latest_with_ties(filings, ["imo"], "filing_date")


def current_registry(filings: DataFrame, p: Params = Params()) -> DataFrame:
    """Distinct (name key, IMO) pairs a ship name resolves to.

    A name resolves to an IMO when that IMO's latest filing carries the name
    on the latest date the name was filed by anyone, and that filing's ship
    type is an accepted one. The type test comes after picking the latest, so
    a name last filed by an unaccepted type resolves to nothing.
    """
    per_imo = latest_filing_per_imo(filings).select(
        norm("vessel_name").alias("__vkey"), "imo", "vessel_type", "filing_date"
    )
    per_name = latest_filing_per_name(filings).withColumnRenamed("vessel", "__vkey")
    return (
        per_imo.join(per_name, "__vkey")
        .where(
            (F.col("filing_date") == F.col("max_filing_date"))
            & F.col("vessel_type").isin(*p.vessel_types)
        )
        .select("__vkey", F.col("imo").alias("__reg_imo"))
        .distinct()
    )


def _with_registered_imo(bills: DataFrame, filings: DataFrame, p: Params) -> DataFrame:
    """Bill rows with ``__reg_imo``, the IMO that the registry gives for the ship's name."""
    reg = current_registry(filings, p)
    return bills.withColumn("__vkey", norm("vessel")).join(reg, "__vkey", "left").drop("__vkey")


def _with_imo_of_file(rows: DataFrame, bills: DataFrame, registry: DataFrame) -> DataFrame:
    """``rows``, dealt out by file, with ``__reg_imo`` for their ship name ``__vkey``; one given before stays.

    Only files and names are dealt out by name to meet the registry. A file has few names, so
    their ships are gathered by file and the wide rows stay where they are.
    """
    named = bills.select("file", norm("vessel").alias("__vkey")).where(F.col("file").isNotNull()).join(registry, "__vkey")
    ships = named.repartition("file").groupBy("file").agg(F.collect_set(F.struct("__vkey", F.col("__reg_imo").alias("__found"))).alias("__ships"))
    own = F.transform(F.filter("__ships", lambda x: x["__vkey"] == F.col("__vkey")), lambda x: F.struct(x["__found"].alias("__found")))
    return (
        rows.join(ships, "file", "left").select(*rows.columns, F.inline_outer(own))
        .withColumn("__reg_imo", F.coalesce("__reg_imo", "__found")).drop("__vkey", "__found")
    )


def _with_manual_imo(rows: DataFrame, imo_overrides: DataFrame) -> DataFrame:
    """Rows with column ``imo``: a manual IMO for the file wins over ``__reg_imo``."""
    fixes = imo_overrides.select("file", F.col("imo").alias("__fix_imo")).distinct()
    return (
        rows.join(fixes, "file", "left")
        .withColumn("imo", F.coalesce("__fix_imo", "__reg_imo").cast("int"))
        .drop("__reg_imo", "__fix_imo")
    )


def _with_imo(bills: DataFrame, filings: DataFrame, imo_overrides: DataFrame, p: Params) -> DataFrame:
    """Bill rows with column ``imo``: a manual IMO for the file wins over the registry."""
    return _with_manual_imo(_with_registered_imo(bills, filings, p), imo_overrides)


def resolve_vessel_imo(bills, filings, imo_overrides, p: Params = Params()) -> DataFrame:
    """Distinct (file, vessel as typed, resolved IMO)."""
    return _with_imo(bills.select("file", "vessel"), filings, imo_overrides, p).select(
        "file", "vessel", "imo"
    ).distinct()


def resolve_former_ship_names(bills, filings, imo_overrides, p: Params = Params()) -> DataFrame:
    """Ships of bills that the current registry leaves unresolved, from the names of the bill's day.

    A name stands for the ships that filed under it on its latest filing date up to the
    bill's date, if they are of an accepted type. Distinct (file, vessel as typed, date,
    imo, filing_date); bills without such a ship are left out.
    """
    unresolved = (
        resolve_vessel_imo(bills, filings, imo_overrides, p).groupBy("file", "vessel")
        .agg(F.count("imo").alias("__known")).where(F.col("__known") == 0)
    )
    due = (
        bills.select("file", "vessel", "date").where(F.col("date").isNotNull()).distinct()
        .join(unresolved, ["file", "vessel"], "left_semi")
        .withColumn("__name", norm("vessel"))
    )
    filed = filings.select(norm("vessel_name").alias("__name"), "filing_date", "imo", "vessel_type").distinct()
    asked = due.select("__name", "date").distinct().withColumn("__day", micros(midnight("date")))
    days = filed.select("__name", micros(midnight("filing_date")).alias("__filed")).distinct()
    latest = asof_time(asked, days, ["__name"], "__day", "__filed", "__latest", bucket_us=p.bucket_us).select(
        "__name", "date", from_micros("__latest").cast("date").alias("filing_date")
    )
    ships = filed.where(F.col("imo").isNotNull() & F.col("vessel_type").isin(*p.vessel_types)).drop("vessel_type").distinct()
    return due.join(latest.join(ships, ["__name", "filing_date"]), ["__name", "date"]).select(
        "file", "vessel", "date", "imo", "filing_date"
    )


# --- grades --------------------------------------------------------------------

def crude_barrels_per_tonne(crudes: DataFrame) -> DataFrame:
    """Each crude row with its barrels-per-tonne factor from API gravity."""
    return crudes.select("crude_code", "api", api_to_barrels_per_tonne("api").alias("t_to_b"))


def build_grade_dictionary(inp: Inputs) -> DataFrame:
    """Distinct (alias, product or crude code, barrels per tonne).

    A product alias takes its product's factor (0 when missing); a crude alias
    takes the factor of its crude's API gravity (NULL when missing).
    """
    products = inp.products.select("product_code", "t_to_b")
    from_products = inp.product_aliases.join(products, "product_code", "left").select(
        "dm_name", "product_code", F.coalesce("t_to_b", F.lit(0)).cast(DEC).alias("t_to_b")
    )
    crudes = crude_barrels_per_tonne(inp.crudes).select("crude_code", "t_to_b")
    from_crudes = inp.crude_aliases.join(crudes, "crude_code", "left").select(
        F.col("variety").alias("dm_name"), F.col("crude_code").alias("product_code"), "t_to_b"
    )
    return from_products.unionByName(from_crudes).distinct()


def _grade_keys(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(
        norm("dm_name").alias("__gkey"),
        F.col("product_code").alias("__code"),
        F.col("t_to_b").alias("__factor"),
    ).distinct()


def _with_grade(bills: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Bill rows with the matched grade code, description and factor ``__factor``."""
    return (
        bills.withColumn("__gkey", norm("grade"))
        .join(_grade_keys(dictionary), "__gkey", "left")
        .withColumn("description", F.upper("grade"))
        .withColumn("grade", F.coalesce("__code", F.lit("")))
        .drop("__gkey", "__code")
    )


def resolve_grade(bills: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (file, grade code or '', upper-cased untrimmed description)."""
    return _with_grade(bills.select("file", "grade"), dictionary).select(
        "file", "grade", "description"
    ).distinct()


def impute(bills_with_factor: DataFrame, factor: str = "__factor") -> DataFrame:
    """Replace ``bbls`` and ``weight_mt`` by their imputed values.

    bbls: declared, else weight x factor, else 0, rounded to an integer.
    weight_mt: declared, else declared barrels / factor (factor not 0), else 0.
    Both read the declared values.
    """
    f = F.col(factor)
    bbls = F.coalesce(F.col("bbls"), F.col("weight_mt") * f, F.lit(0))
    weight = F.coalesce(F.col("weight_mt"), F.try_divide(F.col("bbls"), F.nullif(f, F.lit(0))), F.lit(0))
    return bills_with_factor.withColumn("__b", F.round(bbls, 0).cast("int")).withColumn(
        "__w", F.round(weight, 6).cast(DEC)
    ).drop("bbls", "weight_mt").withColumnRenamed("__b", "bbls").withColumnRenamed("__w", "weight_mt")


def impute_quantities(bills: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (file, imputed barrels, imputed tonnes) over each bill's grade matches."""
    rows = _with_grade(bills.select("file", "grade", "bbls", "weight_mt"), dictionary)
    return impute(rows).select("file", "bbls", "weight_mt").distinct()


# --- parties and ports ---------------------------------------------------------

def _company_keys(company_aliases: DataFrame, role: str) -> DataFrame:
    return company_aliases.select(
        norm("shipper_consignee").alias(f"__k_{role}"), F.col("parent_code").alias(f"__c_{role}")
    ).distinct()


def _with_parties(bills: DataFrame, company_aliases: DataFrame) -> DataFrame:
    out = bills
    for role in ("shipper", "consignee", "notification"):
        out = (
            out.withColumn(f"__k_{role}", norm(role))
            .join(_company_keys(company_aliases, role), f"__k_{role}", "left")
            .withColumn(role, F.coalesce(f"__c_{role}", F.lit("")))
            .drop(f"__k_{role}", f"__c_{role}")
        )
    return out


def resolve_parties(bills: DataFrame, company_aliases: DataFrame) -> DataFrame:
    """Distinct (file, shipper, consignee, notify-party parent codes or '')."""
    return _with_parties(
        bills.select("file", "shipper", "consignee", "notification"), company_aliases
    ).select("file", "shipper", "consignee", "notification").distinct()


def _port_keys(port_aliases: DataFrame, prefix: str) -> DataFrame:
    return port_aliases.select(
        norm("name").alias(f"__k_{prefix}"),
        F.col("code").alias(f"__code_{prefix}"),
        F.col("lo_city_code").alias(f"__city_{prefix}"),
        F.col("lo_country_code").alias(f"__country_{prefix}"),
    ).distinct()


def _with_ports(bills: DataFrame, port_aliases: DataFrame) -> DataFrame:
    load = _port_keys(port_aliases, "ld")
    dest = _port_keys(port_aliases, "dis").drop("__code_dis").distinct()
    return (
        bills.withColumn("__k_ld", norm("port"))
        .withColumn("__k_dis", norm("destination"))
        .join(load, "__k_ld", "left")
        .join(dest, "__k_dis", "left")
        .withColumn("ld_city_decl", F.coalesce("__city_ld", F.lit("")))
        .withColumn("ld_country_decl", F.coalesce("__country_ld", F.lit("")))
        .withColumn("port_custom", F.col("__code_ld").cast("int"))
        .withColumn("dis_city_decl", F.coalesce("__city_dis", F.lit("")))
        .withColumn("dis_country_decl", F.coalesce("__country_dis", F.lit("")))
        .drop("__k_ld", "__k_dis", "__city_ld", "__country_ld", "__code_ld", "__city_dis", "__country_dis")
    )


def resolve_declared_ports(bills: DataFrame, port_aliases: DataFrame) -> DataFrame:
    """Distinct (file, load city, load country, customs port, destination city and country)."""
    return _with_ports(bills.select("file", "port", "destination"), port_aliases).select(
        "file", "ld_city_decl", "ld_country_decl", "port_custom", "dis_city_decl", "dis_country_decl"
    ).distinct()


# --- all together --------------------------------------------------------------

def resolve_bills(inp: Inputs, p: Params = Params(), dictionary: DataFrame | None = None) -> DataFrame:
    """Each distinct combination of the 16 resolved bill columns.

    Ship IMO, grade, parties and ports are resolved in one pass over the bills;
    quantities are imputed with the factor of the matched grade entry. One
    file can have several rows when a name matches several dictionary entries.
    Rows are dealt out by file before they meet the ships of their file and the manual IMOs,
    which also brings equal rows together, so ``distinct`` doesn't deal them out again. The
    few rows without a file meet the registry by name.
    """
    dictionary = dictionary if dictionary is not None else build_grade_dictionary(inp)
    unfiled = _with_registered_imo(inp.bills.where(F.col("file").isNull()), inp.filings, p)
    rows = inp.bills.where(F.col("file").isNotNull()).unionByName(unfiled, allowMissingColumns=True)
    rows = _with_grade(rows.withColumn("__vkey", norm("vessel")), dictionary)
    rows = impute(rows)
    rows = _with_parties(rows, inp.company_aliases)
    rows = _with_ports(rows, inp.port_aliases)
    rows = rows.select("__vkey", "__reg_imo", *[c for c in RESOLVED_COLUMNS if c != "imo"]).repartition("file")
    rows = _with_imo_of_file(rows, inp.bills, current_registry(inp.filings, p))
    return _with_manual_imo(rows, inp.imo_overrides).select(*RESOLVED_COLUMNS).distinct()
