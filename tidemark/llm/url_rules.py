"""Allow and block lists for web addresses, by host and path.

A list entry names a host, which stands for all its subdomains too, and the start of
a path: ``example.net/en/``. Every address is looked up under each entry that could
fit it (each parent domain with each path length in use). A blocked Bloom filter drops
nearly all of those keys; the few that pass are joined with the list itself, which
removes the filter's false hits. The longest fitting entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits that an entry sets in its block of 64, and entries that a block is sized for.
BITS_PER_KEY, KEYS_PER_BLOCK = 4, 6


def url_host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    """The bits of a key within its block."""
    spread = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        position = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return mask


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_blocks: int = 1 << 18,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). Entries
    with a null count for nothing; of equal entries, ``block`` wins. ``rule`` is the
    longest entry that fits, null if none does, and then the verdict is ``default``. A
    null address, or one without ``://``, has an empty host and path and fits nothing.

    The Bloom filter is broadcast. It never has more than ``max_blocks`` blocks (16
    bytes each), whatever the list's length: beyond that it lets more false hits
    through to the join, and the result stays exact.
    """
    listed = (
        rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("length"), F.size(F.split("host", r"\.")).alias("labels"), "verdict")
        .dropna()
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"), F.max("length").alias("length"), F.max("labels").alias("labels"))
    )
    sizes = listed.agg(F.count("*").alias("n"), F.collect_set("length").alias("lengths"), F.collect_set("labels").alias("labels")).first()
    blocks = max(1, min(max_blocks, sizes.n // KEYS_PER_BLOCK + 1))
    bloom = listed.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(
        F.bit_or(_mask(F.col("rule"))).alias("bits")
    )

    parts = F.split("host", r"\.")
    # only domains with as many labels as some listed host has
    domains = F.array(*[
        F.when(F.size(parts) >= n, F.array_join(F.slice(parts, -n, n), ".")) for n in sorted(sizes.labels)
    ]).cast("array<string>")
    prefixes = F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(sizes.lengths)
    ]).cast("array<string>")
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    possible = (
        pages.select(F.col(url).alias("url"))
        .distinct()
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .filter("host <> ''")
        .select("url", F.explode(keys).alias("rule"))
        .dropna()
        .withColumn("block", _block(F.col("rule"), blocks))
        .join(F.broadcast(bloom), "block")
        .filter(F.col("bits").bitwiseAND(_mask(F.col("rule"))) == _mask(F.col("rule")))
        .select("url", "rule")
    )
    decided = (
        possible.join(listed, "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("__best"))
        .withColumnRenamed("url", "__url")
    )
    columns = {
        "host": url_host(F.col(url)),
        "path": url_path(F.col(url)),
        "rule": F.col("__best.rule"),
        "verdict": F.coalesce("__best.verdict", F.lit(default)),
    }
    return pages.join(decided, F.col(url) == F.col("__url"), "left").withColumns(columns).drop("__url", "__best")
