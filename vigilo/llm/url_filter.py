"""Verdicts on web addresses by rules and by a list of blocked addresses.

A rule names a host with a path prefix and fits the host and its subdomains. An
address that no rule fits is looked up whole in the list, both in canonical form.
Almost all addresses are unlisted, so a blocked Bloom filter, 64 bytes for about
32 listed addresses, drops them before the exact hash join, which removes the
filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import lower_ascii

LANES = 8
LISTED_PER_BLOCK = 32


def host_of(url: Column) -> Column:
    """Host after the first ``://`` with A-Z in lower case; empty for null or no scheme."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty for null or no scheme."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page; null for null or no scheme.

    Leaves out the scheme, user, usual ports, a final dot of the host, slashes at
    the path's end, an empty query and the fragment.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^[^@]*@", ""), r"\.?(:(80|443)?)?\z", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.when(url.contains("://"), F.concat(host, F.rtrim(path_of(url), F.lit("/")), query))


def _lane_bit(lane: int) -> Column:
    """The bit that an address sets in one 64-bit lane of its block."""
    place = F.shiftright(F.xxhash64(F.lit("bits"), "address"), 6 * lane).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("address"), F.lit(blocks))


def blocked_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the ``address`` column: one row of eight 64-bit lanes per used block."""
    lanes = [F.bit_or(_lane_bit(i)).alias(f"lane_{i}") for i in range(LANES)]
    return listed.groupBy(_block(blocks).alias("block")).agg(*lanes)


def possibly_listed(addresses: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose address has all its bits set; every listed one passes."""
    joined = addresses.withColumn("block", _block(blocks)).join(bloom, "block")
    for i in range(LANES):
        joined = joined.where(F.col(f"lane_{i}").bitwiseAND(_lane_bit(i)) != 0)
    return joined.select(*addresses.columns)


def listed_urls(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``urls`` whose page is in ``listed``; both have a column ``url``."""
    wanted = listed.select(canonical(F.col("url")).alias("address")).where("address is not null").distinct()
    blocks = max(1, -(-wanted.count() // LISTED_PER_BLOCK))
    addresses = urls.withColumn("address", canonical(F.col("url"))).where("address is not null")
    return possibly_listed(addresses, blocked_filter(wanted, blocks), blocks).join(wanted, "address", "left_semi").drop("address")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits; of equally long ones ``block`` wins.

    Looks each address up under every host suffix and path prefix of a size that rules have.
    """
    # A few numbers, bounded by the longest host and path of a rule.
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    parts = urls.select("url", F.split(host_of(F.col("url")), r"\.").alias("labels"), path_of(F.col("url")).alias("whole"))
    counts = F.filter(F.lit(sizes["labels"]).cast("array<int>"), lambda n: n <= F.size("labels"))
    lengths = F.filter(F.lit(sizes["lengths"]).cast("array<int>"), lambda n: n <= F.length("whole"))
    hosts = parts.select("url", "whole", lengths.alias("lengths"), F.explode(F.transform(
        counts, lambda n: F.array_join(F.slice("labels", -n, n), "."))).alias("host"))
    pairs = hosts.select("url", "host", F.explode(F.transform(
        "lengths", lambda n: F.substring(F.col("whole"), F.lit(1), n))).alias("path"))
    name = F.concat("host", "path")
    best = pairs.join(rules, ["host", "path"]).groupBy("url").agg(F.max(F.struct(
        F.length(name).alias("length"), F.col("verdict") == "block", name.alias("rule"), "verdict")).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page of (page_id, url).

    ``rules`` has host, path and verdict (``block`` or ``allow``); the longest
    fitting one decides. Where none fits, the rule is null, and the verdict is
    ``block`` for pages in ``listed`` (url) and ``allow`` for others, null and
    malformed addresses among them. Rules or listed addresses with nulls count
    as absent.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select("host", "path", "verdict").distinct()
    urls = pages.where("url is not null").select("url").distinct()
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).join(
        fitting_rules(urls, rules), "url", "left")
    if listed is None:
        unruled = F.lit("allow")
    else:
        judged = judged.join(listed_urls(urls, listed).withColumn("is_listed", F.lit(True)), "url", "left")
        unruled = F.when(F.col("is_listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", unruled).alias("verdict"))
