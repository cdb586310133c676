"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and the start of a path:
``example.org/en/`` holds for ``http://www.example.org/en/7``.  Every address is
expanded into the rules that could hold for it, its host suffixes combined with
its path prefixes.  These meet the rule list in an equi-join on a short prefix
of their digests, the full digests confirm a match, and the longest rule wins.

Addresses that occur often are judged once.  A rule list of any size works:
neither side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: str) -> Column:
    return F.sha2(F.col(expression), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``, hosts in lower case.  Of rules that
    hold, the one with the longest text wins; of equal ones, ``block``.  Without a
    rule the verdict is ``otherwise``.  Missing addresses and those without
    ``://`` have an empty host and path, which no rule fits.  Other columns are
    ignored.
    """
    listed = (rules.where("host is not null and host <> ''")
              .select(F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict", "host", "path")
              .groupBy("rule").agg(F.max("verdict").alias("verdict"),
                                   F.max(F.size(F.split("host", r"\."))).alias("labels"),
                                   F.max(F.length(F.coalesce("path", F.lit("")))).alias("length")))
    # Only lengths that rules have are worth expanding: at most as many as the longest rule has characters.
    seen = listed.agg(F.collect_set("length"), F.max("labels")).first()
    lengths, labels = sorted(seen[0]), seen[1] or 0

    addressed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    # The last k labels of the host, and the path's first characters.
    suffixes = F.filter(F.array(*[F.substring_index("host", ".", -k) for k in range(1, labels + 1)]), lambda s: s != "")
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (addressed.where("host <> ''").select("host", "path").distinct()
                .withColumn("suffix", F.explode(F.array_distinct(suffixes)))
                .withColumn("prefix", F.explode(prefixes)).withColumn("rule", F.concat("suffix", "prefix"))
                .select("host", "path", _digest("rule").alias("digest")))
    short = F.substring("digest", 1, PREFIX_DIGITS).alias("short")
    found = (expanded.select("*", short)
             .join(listed.select("rule", "verdict", _digest("rule").alias("full"))
                   .select("*", F.substring("full", 1, PREFIX_DIGITS).alias("short")), "short")
             .where("digest = full")
             .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")))
    return (addressed.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
