"""Verdicts on URLs: host and path rules first, then a list of blocked URLs.

The list may hold any number of URLs.  A blocked Bloom filter of bounded size, sent to every
executor, lets nearly all unlisted URLs pass without a shuffle; possible hits go to an exact
hash join with the list, which removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrack.llm.columns import without
from followtrack.session import checkpoint_root

BITS_PER_URL = 16
MAX_BLOCKS = 1 << 18  # of 8 x 32 bits: a filter of 8 MB at most, whatever the list holds
# Odd multipliers that pick one bit in each of a block's eight words.
SALTS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_\w*|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


# Site rules of the crawl; the longest that fits decides.
RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, with A-Z in lower case; empty
    without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for URLs that lead to the same page: no scheme, default port, fragment,
    closing slash or tracking parameters; the other parameters in order.  NULL without a host."""
    host = F.regexp_replace(host_of(url), r"^(.*@)?(.*?)\.?(:80|:443)?$", "$2")
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda q: (q != "") & ~q.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(
        host, F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest fitting rule, written host and path together, and its verdict."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _bits(key: Column) -> list[Column]:
    """One bit for each of the eight words of a key's block."""
    low = key.bitwiseAND(F.lit(0x7FFFFFFF))
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(
            (low * F.lit(salt)).bitwiseAND(F.lit(0xFFFFFFFF)), 27).cast("int"))
        for salt in SALTS
    ]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The non-empty blocks (block, w0 to w7) of the filter over the hashes in ``key``."""
    bits = _bits(F.col("key"))
    return keys.select(_block(blocks), *[b.alias(f"w{i}") for i, b in enumerate(bits)]).groupBy("block").agg(
        *[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(len(SALTS))])


def _block(blocks: int) -> Column:
    return F.pmod(F.shiftright("key", 32), F.lit(blocks)).alias("block")


def judge(df: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``df``.

    The longest fitting rule decides; without one, URLs in ``listed`` (url) are blocked and
    others allowed.  URLs that are NULL or have no host are allowed.  Repeated rows each get
    their verdict; columns of the same names are replaced.
    """
    checkpoint_root(df.sparkSession)
    blocked = listed.select(canonical(F.col("url")).alias("listed")).where("listed is not null").distinct().checkpoint()
    blocks = min(MAX_BLOCKS, max(1, blocked.count() * BITS_PER_URL // 256 + 1))
    bloom = bloom_filter(blocked.select(F.xxhash64("listed").alias("key")), blocks)
    # The caller's columns travel in one, so that no name can clash with those used here.
    rest = without(df, ["host", "path", "rule", "verdict"])
    taken = df.select(F.struct(*[rest[f"`{c}`"] for c in rest.columns]).alias("row"), df[url].alias("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    read = (
        taken.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("_url"))
        .withColumns({"rule": rule, "verdict": verdict, "key": F.xxhash64("_url")})
    )
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        hit = hit & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    tested = read.withColumn("block", _block(blocks)).join(F.broadcast(bloom), "block", "left").withColumn(
        "_maybe", F.col("verdict").isNull() & F.col("_url").isNotNull() & F.coalesce(hit, F.lit(False)))
    shown = ["row.*", "host", "path", "rule"]
    sure = tested.where(~F.col("_maybe")).select(*shown, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = tested.where("_maybe").join(blocked, F.col("_url") == F.col("listed"), "left").select(
        *shown, F.when(F.col("listed").isNotNull(), "block").otherwise("allow").alias("verdict"))
    return sure.union(checked)
