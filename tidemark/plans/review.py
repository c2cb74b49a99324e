"""Review reports for the analysts who maintain dictionaries and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import Params
from tidemark.functions import norm
from tidemark.plans import resolve
from tidemark.sources.tables import DECLARED, Inputs

BILL_COLUMNS = [c for c, _ in DECLARED["bills"]]
PARTIES = ["shipper", "consignee", "notification"]


def conflicting_aliases(inp: Inputs) -> DataFrame:
    """Normalised dictionary names with more than one distinct target (NULL equal to NULL)."""
    grade = resolve.build_grade_dictionary(inp).select(
        F.lit("grade").alias("dictionary"),
        norm("dm_name").alias("name"),
        F.struct("product_code", "t_to_b").alias("target"),
    )
    company = inp.company_aliases.select(
        F.lit("company").alias("dictionary"),
        norm("shipper_consignee").alias("name"),
        F.struct("parent_code").alias("target"),
    )
    port = inp.port_aliases.select(
        F.lit("port").alias("dictionary"),
        norm("name").alias("name"),
        F.struct("code", "lo_city_code", "lo_country_code").alias("target"),
    )
    targets = (
        grade.unionByName(company, allowMissingColumns=True)
        .unionByName(port, allowMissingColumns=True)
        .where(F.col("name").isNotNull())
        .select("dictionary", "name", F.to_json("target").alias("target"))
        .distinct()
    )
    return (
        targets.groupBy("dictionary", "name")
        .agg(F.count(F.lit(1)).alias("targets"))
        .where(F.col("targets") > 1)
    )


def _says_something(column: Column) -> Column:
    """Whether a normalised text says anything."""
    return column.isNotNull() & (column != "")


def unresolved_vessel_names(inp: Inputs, p: Params = Params()) -> DataFrame:
    """Per normalised ship name, the distinct files without an IMO on any row that carry it.

    A row without a file number is judged by itself; names found only on such rows count 0 files.
    """
    rows = resolve.resolve_vessel_imo(inp.bills, inp.filings, inp.imo_overrides, p)
    found = rows.where(F.col("imo").isNotNull()).select("file")
    return (
        rows.where(F.col("imo").isNull())
        .join(found, "file", "left_anti")
        .select(norm("vessel").alias("text"), "file")
        .where(_says_something(F.col("text")))
        .groupBy("text")
        .agg(F.count_distinct("file").alias("files"))
    )


def _resolved_names(inp: Inputs) -> DataFrame:
    """(field, text) of the dictionary names whose every entry gives a code."""
    def names(fields, entries, name, good):
        per_name = entries.groupBy(norm(name).alias("text")).agg(F.min(good).alias("good")).where("good")
        return per_name.select(F.explode(F.array(*map(F.lit, fields))).alias("field"), "text")

    def given(code):
        return F.coalesce(F.col(code), F.lit("")) != ""

    return (
        names(["grade"], resolve.build_grade_dictionary(inp), "dm_name", given("product_code"))
        .unionByName(names(PARTIES, inp.company_aliases, "shipper_consignee", given("parent_code")))
        .unionByName(names(["port"], inp.port_aliases, "name", F.col("code").isNotNull()))
        .unionByName(names(["destination"], inp.port_aliases, "name", F.lit(True)))
    )


def unresolved_names(inp: Inputs, p: Params = Params()) -> DataFrame:
    """Per field and normalised text left unresolved on some bill, the distinct files carrying it.

    Whether a dictionary resolves a text depends on the text alone, so files are
    counted first and only the distinct texts meet the dictionaries. Ship names
    depend on the file too, see :func:`unresolved_vessel_names`. Bills are dealt out by
    file, so that a file's repeats meet before its texts are spread over rows; what is
    dealt out by text are counts.
    """
    fields = ["grade", *PARTIES, "port", "destination"]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), norm(f).alias("text")) for f in fields])
    texts = lambda bills: bills.select("file", F.explode(pairs).alias("__p")).select("file", "__p.*").where(_says_something(F.col("text")))
    bills = inp.bills.select("file", *fields)
    numbered = texts(bills.where(F.col("file").isNotNull()).repartition("file")).distinct()
    counted = (
        numbered.unionByName(texts(bills.where(F.col("file").isNull())))
        .groupBy("field", "text").agg(F.count("file").alias("files"))
    )
    ships = unresolved_vessel_names(inp, p).select(F.lit("vessel").alias("field"), "text", "files")
    return counted.join(_resolved_names(inp), ["field", "text"], "left_anti").unionByName(ships)


def suggest_aliases(unresolved: DataFrame, inp: Inputs, least: float = 0.5) -> DataFrame:
    """Dictionary names that share most of their telling words with an unresolved text.

    ``unresolved`` has the columns of :func:`unresolved_names`; ship names have no dictionary
    and get no suggestion. A word weighs 1 / the number of names that hold it. The score is the
    weight of the words in both over that of the words in either; each text gets the names with
    its highest score, ties included, if it is at least ``least``. A text meets only names that
    share one of its heaviest words: the lightest ones, with too little weight between them to
    reach ``least``, are left out of the search. A word of many names thus rarely brings any.
    """
    def entries(fields, rows, name, code):
        field = F.explode(F.array(*map(F.lit, fields))).alias("field")
        return rows.select(norm(name).alias("name"), F.col(code).cast("string").alias("code"), field)

    names = (
        entries(["grade"], inp.product_aliases, "dm_name", "product_code")
        .unionByName(entries(["grade"], inp.crude_aliases, "variety", "crude_code"))
        .unionByName(entries(PARTIES, inp.company_aliases, "shipper_consignee", "parent_code"))
        .unionByName(entries(["port", "destination"], inp.port_aliases, "name", "code"))
        .where(_says_something(F.col("code")) & F.col("name").isNotNull())
        .distinct()
    )

    def words(rows, text):
        found = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
        return rows.select("field", text, F.explode(found).alias("word"))

    held = words(names.select("field", "name").distinct(), "name")
    weights = held.groupBy("field", "word").agg((1 / F.count(F.lit(1))).alias("weight"))

    def weighed(rows, text, output):
        """Each text with its words that some name holds, lightest first."""
        known = rows.join(weights, ["field", "word"])
        return known.groupBy("field", text).agg(F.sort_array(F.collect_list(F.struct("weight", "word"))).alias(output))

    def weight(of):
        return F.aggregate(of, F.lit(0.0), lambda total, w: total + w["weight"])

    texts = weighed(words(unresolved.where(F.col("field") != "vessel"), "text"), "text", "mine")
    close = 1e-9
    needed = F.filter("mine", lambda w, i: weight(F.slice("mine", 1, i + 1)) >= least * weight(F.col("mine")) - close)
    pairs = (
        texts.select("field", "text", F.explode(needed).alias("heavy")).select("field", "text", "heavy.word")
        .join(held, ["field", "word"]).select("field", "text", "name").distinct()
    )
    scored = (
        pairs.join(texts, ["field", "text"]).join(weighed(held, "name", "theirs"), ["field", "name"])
        .withColumn("score", weight(F.array_intersect("mine", "theirs")) / weight(F.array_union("mine", "theirs")))
        .where(F.col("score") >= least - close)
    )
    best = scored.groupBy("field", "text").agg(F.max("score").alias("best"))
    return (
        scored.join(best, ["field", "text"]).where(F.col("score") >= F.col("best") - close)
        .join(unresolved, ["field", "text"]).join(names, ["field", "name"])
        .select("field", "text", "files", "name", "code", "score")
    )


def top_unresolved_vessel_names(inp: Inputs, p: Params = Params(), k: int = 100) -> DataFrame:
    """The ``k`` unresolved ship names on most files; names tied with the k-th are kept."""
    names = unresolved_vessel_names(inp, p)
    kth = names.orderBy(F.col("files").desc()).limit(k).agg(F.min("files"))
    return names.where(F.col("files") >= kth.scalar())


def repeated_bill_files(bills: DataFrame) -> DataFrame:
    """Bill numbers with more than one row: row count, distinct versions, latest filing time."""
    keyed = bills.where(F.col("file").isNotNull())
    totals = keyed.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("update_time").alias("latest_update")
    )
    versions = keyed.select(*BILL_COLUMNS).distinct().groupBy("file").agg(F.count(F.lit(1)).alias("versions"))
    return (
        totals.where(F.col("rows") > 1)
        .join(versions, "file")
        .select("file", "rows", "versions", "latest_update")
    )


def band_vs_cascade(matched: DataFrame, cascade: DataFrame) -> DataFrame:
    """Union of band and cascade departure triples, with membership flags."""
    cols = ["file", "poi_depart", "date_depart"]
    band = (
        matched.where(F.col("date_depart").isNotNull())
        .select(*cols)
        .withColumn("__band", F.lit(True))
        .withColumn("__cas", F.lit(False))
    )
    cas = cascade.select(*cols).withColumn("__band", F.lit(False)).withColumn("__cas", F.lit(True))
    return (
        band.unionByName(cas)
        .where(F.col("file").isNotNull())
        .groupBy(*cols)
        .agg(F.max("__band").alias("in_band"), F.max("__cas").alias("in_cascade"))
    )
